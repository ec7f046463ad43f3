"""Helpers for adding columns from SQL expressions and naming temporary columns without collisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_sql(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions, each evaluated against the input columns.

    A SQL string reaches the JVM in one call, whereas a `Column` needs several per operator. This matters
    for long expressions that a streaming job replans for every micro-batch.
    """
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
