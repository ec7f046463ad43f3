"""Build the sales catalog from the warehouse tables and export it as chunked CSV."""

import logging

from pyspark.sql import DataFrame

from tillwright.operators import catalog, catalog_reports
from tillwright.operators.catalog import CHUNK_ROWS, CatalogRules
from tillwright.operators.sales import compute_sales_totals
from tillwright.session import run_concurrently
from tillwright.sources import files
from tillwright.sources.catalog_csv import write_chunks
from tillwright.sources.tables import Tables

logger = logging.getLogger(__name__)

CHUNKS_FOLDER = "chunks"
REPORT_FILE = "report.json"


def compute_warehouse_metrics(warehouse: Tables, rules: CatalogRules) -> DataFrame:
    """Compute the catalog metrics per sellable product, without the labels from the lookup tables."""
    sales_totals_df = compute_sales_totals(
        warehouse["order_detail"], warehouse["order_header"], rules.sales_start
    )
    return catalog.compute_product_metrics(
        warehouse["product"], warehouse["product_inventory"], sales_totals_df, rules
    )


def with_labels(products_df: DataFrame, warehouse: Tables) -> DataFrame:
    return catalog.with_hierarchy(
        products_df, warehouse["product_subcategory"], warehouse["product_category"]
    )


def build_warehouse_catalog(warehouse: Tables, rules: CatalogRules) -> DataFrame:
    """Build the catalog with the metrics, labels and attributes of each sellable product."""
    labelled_df = with_labels(compute_warehouse_metrics(warehouse, rules), warehouse)
    return catalog.with_attributes(labelled_df, warehouse["unit_measure"])


def export_catalog(
    warehouse: Tables,
    output_folder: str,
    rules: CatalogRules,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Overwrite the CSV chunks and the report of totals, classes and top products; return the ranked catalog."""
    ranked_df = catalog.rank_catalog(
        build_warehouse_catalog(warehouse, rules), chunk_rows
    )
    _, totals, class_rows, top_product_rows = run_concurrently(
        warehouse.spark,
        lambda: write_chunks(ranked_df, f"{output_folder}/{CHUNKS_FOLDER}"),
        lambda: catalog_reports.catalog_kpis(ranked_df).first(),
        lambda: catalog_reports.class_distribution(ranked_df).collect(),
        lambda: catalog_reports.top_products(ranked_df).collect(),
    )
    report = {
        "as_of": rules.as_of.isoformat(),
        "totals": totals.asDict(),
        "classes": [
            row.asDict()
            for row in sorted(class_rows, key=lambda row: (row.dimension, row.position))
        ],
        "top_products": [row.asDict() for row in top_product_rows],
    }
    files.write_json(warehouse.spark, f"{output_folder}/{REPORT_FILE}", report)
    logger.info("Exported %d products to %s.", totals.product_count, output_folder)
    return ranked_df
