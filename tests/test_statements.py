"""Tests that every query expressible in SQL matches its reference SQL statement."""

import pytest

from tests.support import assert_matches_sql
from tillwright.cli import QUERIES
from tillwright.queries.statements import list_statement_names


@pytest.mark.parametrize(
    "name", [name for name in list_statement_names() if name in QUERIES]
)
def test_query_matches_reference_sql(spark, small_tables, name):
    assert_matches_sql(QUERIES[name](spark, small_tables), name, small_tables)
