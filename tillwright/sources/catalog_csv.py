"""Catalog CSV I/O: UTF-8 with a header row, preserving whitespace, commas, quotes and line breaks in values."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"'}
_WRITE_OPTIONS = _DIALECT | {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "partitionOverwriteMode": "static",
}
_READ_OPTIONS = _DIALECT | {
    "multiLine": True,
    "recursiveFileLookup": True,
    # Fail on a file whose header differs from the schema, instead of reading shifted columns.
    "enforceSchema": False,
    # Use a null sentinel that appears in no file, so quoted empty strings stay distinct from missing values.
    "nullValue": uuid.uuid4().hex,
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files to a new folder, one per partition."""
    df.write.options(**_WRITE_OPTIONS).csv(folder)


def write_chunks(catalog_df: DataFrame, folder: str) -> None:
    """Overwrite a folder with one file per `chunk_no` (under chunk=000001, etc.), sorted by `catalog_pos`."""
    (
        catalog_df.withColumn("chunk", F.format_string("%06d", "chunk_no"))
        .repartition("chunk")
        .sortWithinPartitions("chunk", "catalog_pos")
        .write.mode("overwrite")
        .partitionBy("chunk")
        .options(**_WRITE_OPTIONS)
        .csv(folder)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV file, or all files under a folder recursively. A byte-order mark is accepted.

    Multiline CSV files are not splittable, so a large catalog should be supplied as many files.
    """
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)
