"""End-to-end pipeline: export the warehouse catalog, clean the export, and publish it for search."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.catalog import CHUNK_ROWS, CatalogRules
from tillwright.operators.encoding import DEFAULT_ENCODER, TextEncoder
from tillwright.operators.scaling import FEATURES
from tillwright.plans.catalog_export import CHUNKS_FOLDER, export_catalog
from tillwright.plans.catalog_publish import publish_catalog, read_published_catalog
from tillwright.plans.index_build import SearchStore
from tillwright.sources import files
from tillwright.sources.tables import Tables

logger = logging.getLogger(__name__)

_ITEM_COLUMNS = (
    "item_id",
    "product_id",
    "catalog_pos",
    "product_code",
    "product_name",
    "category",
    "subcategory",
    "list_price",
    "stock",
    "margin_pct",
    "price_cost_ratio",
    "sales_velocity",
    "description",
    "color",
    "size",
    "sales_class",
    *FEATURES.values(),
)


def refresh_from_warehouse(
    warehouse: Tables,
    output_folder: str,
    rules: CatalogRules,
    encoder: TextEncoder = DEFAULT_ENCODER,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Run the export, clean and index stages in order, and return the published items.

    An interrupted run resumes after its last completed stage, provided the source, rules and
    chunk size are unchanged. After a complete run, the next one starts from the first stage.
    """
    spark = warehouse.spark
    export_folder = f"{output_folder}/export"
    catalog_folder = f"{output_folder}/catalog"
    store = SearchStore(spark, output_folder)
    stages = {
        "export": lambda: export_catalog(warehouse, export_folder, rules, chunk_rows),
        "clean": lambda: publish_catalog(
            spark, f"{export_folder}/{CHUNKS_FOLDER}", catalog_folder, "export"
        ),
        "index": lambda: store.publish(
            read_published_catalog(spark, catalog_folder), encoder
        ),
    }

    progress_path = f"{output_folder}/progress.json"
    settings = repr((warehouse.folder, rules, chunk_rows))
    saved_progress = files.read_json(spark, progress_path)
    should_resume = (
        saved_progress
        and saved_progress["settings"] == settings
        and saved_progress["finished"] != list(stages)
    )
    finished_stages = saved_progress["finished"] if should_resume else []
    files.write_json(
        spark, progress_path, {"settings": settings, "finished": finished_stages}
    )
    for stage_name, run_stage in stages.items():
        if stage_name in finished_stages:
            logger.info("Keeping the finished %s stage.", stage_name)
            continue
        run_stage()
        finished_stages.append(stage_name)
        files.write_json(
            spark, progress_path, {"settings": settings, "finished": finished_stages}
        )

    features_df = read_published_catalog(spark, catalog_folder).select(
        "product_id",
        F.col("row_no").alias("catalog_pos"),
        "price_cost_ratio",
        "sales_velocity",
    )
    return (
        store.current().records().join(features_df, "product_id").select(*_ITEM_COLUMNS)
    )
