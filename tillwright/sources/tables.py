"""Readers and writers for Parquet tables."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tillwright.sources import files
from tillwright.sources.schemas import TABLES


@dataclass(frozen=True)
class Tables:
    """A folder of input tables, each stored as a file or folder named NAME.parquet."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    def as_stored(self, name: str) -> DataFrame:
        """Read the table with the schema inferred from its files."""
        return self.spark.read.parquet(self.path(name))


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. A missing table fails fast, with its path in the error."""
    return spark.read.schema(TABLES[name]).parquet(path)


def overwrite_table(
    df: DataFrame, path: str, partition_by: str | None = None, rebalance: bool = True
) -> DataFrame:
    """Overwrite a Snappy-compressed Parquet table and return a DataFrame that reads it back.

    Pass `rebalance=False` if `df` is already partitioned by `partition_by`.
    """
    writer = (
        partitioned_writer(df, partition_by) if partition_by and rebalance else df.write
    )
    writer = writer.mode("overwrite").options(
        compression="snappy", partitionOverwriteMode="static"
    )
    writer.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def partitioned_writer(df: DataFrame, partition_col: str) -> DataFrameWriter:
    """Return a writer partitioned by `partition_col`. Rebalancing splits skewed partitions and avoids small files."""
    return df.hint("rebalance", partition_col).write.partitionBy(partition_col)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema. `limit(0)` lets the optimizer prune joins and unions with it."""
    return (
        spark.range(0)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it doesn't exist yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else empty_table(spark, schema)
    )


def read_partitions(
    spark: SparkSession, path: str, schema: str, partition_folders: Collection[str]
) -> DataFrame:
    """Read the given partition folders, skipping any that don't exist. Files in other partitions are not listed."""
    partition_paths = [
        f"{path}/{name}"
        for name in files.list_names(spark, path)
        if name in partition_folders
    ]
    reader = spark.read.schema(schema).option("basePath", path)
    return (
        reader.parquet(*partition_paths)
        if partition_paths
        else empty_table(spark, schema)
    )
