"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwright.queries.statements import load_statement
from tillwright.sources.schemas import TABLES


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from a DDL schema or an input table name. Fields missing from a mapping are null."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), TABLES.get(schema, schema)
    )


def write_tables(folder: Path, **rows_by_table: Iterable[Mapping | tuple]) -> str:
    """Write every input table to `folder` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        write_file(folder / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(folder)


def write_file(path: Path, table: str, rows: Iterable[Mapping | tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def records(df: DataFrame, *order_by: str) -> list[dict]:
    rows = df.toArrow().to_pylist()
    return sorted(rows, key=lambda row: [row[name] for name in order_by])


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, with nulls first."""
    rows = (tuple(row) for row in df.select(*columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate_expression(
    spark: SparkSession, expression: Column, inputs: Iterable, data_type: str = "string"
) -> list:
    """Evaluate an expression over column `x` for each input and return the results in input order."""
    df = create_df(spark, f"place int, x {data_type}", enumerate(inputs)).select(
        "place", expression.alias("result")
    )
    return [row["result"] for row in records(df, "place")]


def run_sql(folder: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_matches_sql(result_df: DataFrame, statement_name: str, folder: str) -> None:
    assert_same_rows(
        records(result_df), run_sql(folder, load_statement(statement_name))
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match, ignoring row order. Column names and column order must be identical."""

    def sort_key(row: dict) -> list:
        return [
            (value is not None, value)
            for value in row.values()
            if not isinstance(value, (float, list))
        ]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} differs from {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return found == wanted


def _to_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(TABLES.get(schema, schema)))
    row_dicts = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)
