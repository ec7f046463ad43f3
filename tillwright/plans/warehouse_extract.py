"""Extract the seven warehouse tables to Parquet and report load statistics."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    NumericType,
    TimestampNTZType,
)

from tillwright.session import run_concurrently
from tillwright.sources import files
from tillwright.sources.database import Database
from tillwright.sources.schemas import WAREHOUSE_TABLES, get_table_schema
from tillwright.sources.tables import Tables, overwrite_table


def extract_warehouse(source: Database | Tables, output_folder: str) -> DataFrame:
    """Overwrite the tables in `output_folder`, and return the row, distinct key and null counts for each.

    All schemas are validated before any table is written.
    """
    spark = source.spark
    landing_zone = Tables(source.spark, output_folder)
    if isinstance(source, Tables) and files.is_same_path(
        spark, source.folder, output_folder
    ):
        raise ValueError(
            "The tables can't be landed in the folder that they are read from."
        )
    validated_tables = run_concurrently(
        spark,
        *(partial(_read_validated_table, source, name) for name in WAREHOUSE_TABLES),
    )
    load_tasks = (
        partial(_land, table, name, landing_zone)
        for table, name in zip(validated_tables, WAREHOUSE_TABLES, strict=True)
    )
    return reduce(DataFrame.unionByName, run_concurrently(spark, *load_tasks))


def _read_validated_table(source: Database | Tables, name: str) -> DataFrame:
    table = source.as_stored(name)
    expected_schema = get_table_schema(name)
    source_types = {field.name.lower(): field.dataType for field in table.schema}
    for field in expected_schema:
        if field.name not in source_types:
            raise ValueError(f"The table {name} lacks the column {field.name}.")
        if not _is_compatible_type(source_types[field.name], field.dataType):
            actual = source_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            raise ValueError(
                f"The column {name}.{field.name} is {actual}, but has to be {expected}."
            )
    return table.to(expected_schema)


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    """Check whether a source type is compatible with the expected type. Overflow during the cast fails the job."""
    if isinstance(expected, DecimalType) and isinstance(actual, DecimalType):
        return actual.scale <= expected.scale
    if isinstance(expected, (IntegralType, DecimalType)):
        return isinstance(actual, IntegralType) or (
            isinstance(actual, DecimalType) and actual.scale == 0
        )
    compatible_types = {DoubleType: NumericType, TimestampNTZType: DateType}
    return actual == expected or isinstance(
        actual, compatible_types.get(type(expected), ())
    )


def _land(table: DataFrame, name: str, landing_zone: Tables) -> DataFrame:
    written_table = overwrite_table(table, landing_zone.path(name))
    null_count_expr = " + ".join(
        f"int({column} is null)" for column in written_table.columns
    )
    return written_table.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_distinct(written_table.columns[0]).alias("key_count"),
        F.expr(f"coalesce(sum({null_count_expr}), 0)").alias("null_cells"),
    )
