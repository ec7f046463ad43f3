"""Clean catalog CSV files and publish them as a Parquet table with a manifest."""

import logging
from datetime import datetime, timezone
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.numbers import PRICE_TYPE
from tillwright.operators.catalog import RANKED_SCHEMA
from tillwright.operators.cleaning import (
    LOSSLESS_NARROWING,
    clean_products,
    narrow_types,
    with_price_cost_ratio,
)
from tillwright.operators.velocity import with_sales_velocity
from tillwright.session import run_concurrently
from tillwright.sources import files
from tillwright.sources.catalog_csv import read_csv
from tillwright.sources.schemas import TABLES
from tillwright.sources.scratch import materialize, scratch_scope
from tillwright.sources.tables import overwrite_table

logger = logging.getLogger(__name__)

# "feed" is the shop's 15-column file; "export" is the catalog exported from the warehouse.
Layout = Literal["feed", "export"]

_MANIFEST_SCHEMA = """
    run_time string, rows_in bigint, product_count bigint, category_count bigint, column_names array<string>"""


def read_catalog_files(
    spark: SparkSession, csv_folder: str, layout: Layout = "feed"
) -> DataFrame:
    """Read the raw rows of all CSV files in a folder, with their order as `row_no`."""
    if layout == "feed":
        return read_csv(spark, csv_folder, TABLES["catalog_feed"])
    export_df = (
        read_csv(spark, csv_folder, RANKED_SCHEMA)
        .drop("chunk_no")
        .withColumnRenamed("catalog_pos", "row_no")
    )
    return export_df.withColumns(
        {
            name: F.col(name).try_cast(PRICE_TYPE)
            for name in ("standard_cost", "list_price")
        }
    )


def publish_catalog(
    spark: SparkSession, csv_folder: str, output_folder: str, layout: Layout = "feed"
) -> DataFrame:
    """Clean the files in `csv_folder`, overwrite the catalog in `output_folder`, and return it."""
    with scratch_scope(spark):
        # The files aren't splittable, so parse them once and reuse the result for cleaning and counting.
        return publish_raw_catalog(
            materialize(read_catalog_files(spark, csv_folder, layout)), output_folder
        )


def publish_raw_catalog(raw_df: DataFrame, output_folder: str) -> DataFrame:
    """Write `products` and `manifest.json` from catalog cells of any origin, and return the products."""
    spark = raw_df.sparkSession
    cleaned_df = materialize(with_price_cost_ratio(clean_products(raw_df)))

    def publish_products() -> DataFrame:
        enriched_df = with_sales_velocity(
            narrow_types(cleaned_df, LOSSLESS_NARROWING)
        ).drop("bin")
        return overwrite_table(enriched_df, f"{output_folder}/products")

    published_df, input_count, (product_count, category_count) = run_concurrently(
        spark,
        publish_products,
        raw_df.count,
        cleaned_df.agg(F.count("*"), F.count_distinct("category")).first,
    )
    manifest = {
        "run_time": datetime.now(timezone.utc).isoformat(),
        "rows_in": input_count,
        "product_count": product_count,
        "category_count": category_count,
        "column_names": published_df.columns,
    }
    files.write_json(spark, f"{output_folder}/manifest.json", manifest)
    logger.info("Validation kept %d of %d catalog rows.", product_count, input_count)
    return _widen_types(published_df)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.json(f"{folder}/manifest.json", _MANIFEST_SCHEMA, multiLine=True)


def read_published_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return _widen_types(spark.read.parquet(f"{folder}/products"))


def _widen_types(published_df: DataFrame) -> DataFrame:
    """Upcast to bigint so readers get a stable schema, whichever columns were downcast for storage."""
    return published_df.withColumns(
        {name: F.col(name).cast("bigint") for name in LOSSLESS_NARROWING}
    )
