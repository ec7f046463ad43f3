"""Queries that clean and publish the shop's catalog file and inspect the serving store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators import cleaning, serving, velocity
from tillwright.operators.descriptions import with_description
from tillwright.operators.encoding import DEFAULT_ENCODER
from tillwright.operators.scaling import FEATURES, fit_scaler
from tillwright.operators.skew import repartition_small_scan
from tillwright.plans.catalog_export import compute_warehouse_metrics
from tillwright.plans.catalog_publish import (
    publish_catalog,
    publish_raw_catalog,
    read_catalog_files,
    read_manifest,
)
from tillwright.plans.full_refresh import refresh_from_warehouse
from tillwright.plans.index_build import build_search_index
from tillwright.plans.serving_refresh import refresh_records
from tillwright.queries import FIXED_CELL_COUNT, RULES, open_tables
from tillwright.sources.catalog_csv import write_csv
from tillwright.sources.scratch import materialize, create_scratch_folder
from tillwright.sources.tables import overwrite_table
from tillwright.sources.vector_index import VectorIndex


def catalog_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the catalog CSV files into typed columns, counting the unparseable numeric values in each row."""
    return cleaning.parse_raw_columns(
        read_catalog_files(spark, _write_feed_csv(spark, data_dir))
    )


def catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each catalog row, with the reason for any rejection."""
    return cleaning.get_validation_results(open_tables(spark, data_dir)["catalog_feed"])


def catalog_clean_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the catalog files and publish them as Parquet with a manifest."""
    return publish_catalog(
        spark, _write_feed_csv(spark, data_dir), create_scratch_folder(spark, "catalog")
    )


def catalog_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest of a cleaning run: input and output row counts, category count and column names."""
    folder = create_scratch_folder(spark, "catalog")
    publish_raw_catalog(open_tables(spark, data_dir)["catalog_feed"], folder)
    rows_out = F.col("product_count").alias("rows_out")
    return read_manifest(spark, folder).select(
        "rows_in", rows_out, "category_count", "column_names"
    )


def catalog_type_narrowing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned catalog with columns downcast to 32 bits where possible, and report on each column."""
    products = materialize(_load_cleaned_products(spark, data_dir))
    overwrite_table(
        cleaning.narrow_types(products), create_scratch_folder(spark, "catalog")
    )
    return cleaning.build_narrowing_report(products)


def sales_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product's sales velocity using exact quintiles of units sold."""
    return velocity.with_sales_velocity(
        materialize(
            _load_cleaned_products(spark, data_dir).select("product_id", "units_sold")
        )
    )


def sales_velocity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five sales velocity bins with their approximate boundaries and product counts."""
    return velocity.estimate_velocity_bins(
        materialize(_load_cleaned_products(spark, data_dir).select("units_sold"))
    )


def product_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a short Spanish description for each cleaned product."""
    return with_description(_load_cleaned_products(spark, data_dir)).select(
        "product_id", "description"
    )


def text_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each product description as a unit-length vector."""
    return product_descriptions(spark, data_dir).withColumn(
        "text_vector", DEFAULT_ENCODER.encode("description")
    )


def item_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item id that an index build assigns to each cleaned product, with its name and description."""
    products = with_description(_load_cleaned_products(spark, data_dir)).select(
        "row_no", "product_id", "product_name", "description"
    )
    return serving.item_id_map(serving.with_item_ids(products))


def feature_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the mean and scale of the five numeric product features."""
    return VectorIndex(spark, create_scratch_folder(spark, "index")).save_scaler(
        fit_scaler(_load_cleaned_products(spark, data_dir))
    )


def feature_scaler_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the warehouse catalog using the saved scaler fitted on the shop catalog."""
    index = VectorIndex(spark, create_scratch_folder(spark, "index"))
    index.save_scaler(fit_scaler(_load_cleaned_products(spark, data_dir)))
    standardized = index.scaler().standardize(
        compute_warehouse_metrics(open_tables(spark, data_dir), RULES)
    )
    return standardized.select("product_id", *FEATURES.values())


def search_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search index from the catalog files, and return its records with their vectors and cell ids."""
    feed_folder = _write_feed_csv(spark, data_dir)
    index_folder = create_scratch_folder(spark, "search")
    edition = build_search_index(
        spark, feed_folder, index_folder, max_cells=FIXED_CELL_COUNT
    )
    return edition.records().join(edition.index.vectors(), "item_id")


def warehouse_to_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse catalog, clean it and publish it for search."""
    return refresh_from_warehouse(
        open_tables(spark, data_dir), create_scratch_folder(spark, "search"), RULES
    )


def serving_refresh_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the catalog file into the live records, preserving their item ids."""
    tables = open_tables(spark, data_dir)
    return refresh_records(
        tables["product_store"],
        tables["catalog_feed"],
        f"{create_scratch_folder(spark, 'store')}/items",
    )


def category_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the store's items by category and by subcategory."""
    return serving.list_category_members(open_tables(spark, data_dir)["product_store"])


def products_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the store's items by ascending price."""
    return serving.rank_products_by_price(open_tables(spark, data_dir)["product_store"])


def missing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the expected item ids that have no record in the serving store."""
    return serving.find_missing_items(open_tables(spark, data_dir)["product_store"])


def _load_cleaned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_products(open_tables(spark, data_dir)["catalog_feed"])


def _write_feed_csv(spark: SparkSession, data_dir: str) -> str:
    """Write the catalog feed unchanged as CSV files to a scratch folder, and return the folder's path."""
    folder = f"{create_scratch_folder(spark, 'feed')}/files"
    write_csv(
        repartition_small_scan(open_tables(spark, data_dir)["catalog_feed"]), folder
    )
    return folder
