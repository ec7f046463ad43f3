"""Queries over the seven warehouse tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.times import timestamp_ntz_literal
from tillwright.operators import catalog, catalog_reports, sales, sales_reports
from tillwright.operators.skew import find_hot_keys
from tillwright.plans.catalog_export import (
    export_catalog,
    build_warehouse_catalog,
    compute_warehouse_metrics,
    with_labels,
)
from tillwright.plans.sales_refresh import SalesLedger
from tillwright.plans.warehouse_extract import extract_warehouse
from tillwright.queries import RULES, open_tables
from tillwright.sources.scratch import create_scratch_folder
from tillwright.streaming.sales import start_sales_stream

INCREMENTAL_LOAD_START = datetime(2025, 10, 1)


def warehouse_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and validate the warehouse tables, and return each table's row, key and null counts."""
    return extract_warehouse(
        open_tables(spark, data_dir), create_scratch_folder(spark, "warehouse")
    )


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 50-column sales catalog."""
    return catalog.select_catalog_columns(
        build_warehouse_catalog(open_tables(spark, data_dir), RULES)
    )


def catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sales catalog as chunked CSV, best-selling products first."""
    return export_catalog(
        open_tables(spark, data_dir), create_scratch_folder(spark, "export"), RULES
    )


def sellable_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products on sale now or in the last two years, with their labels and sourcing."""
    tables = open_tables(spark, data_dir)
    labelled_df = with_labels(catalog.filter_sellable(tables["product"], RULES), tables)
    return catalog.with_published_prices(
        catalog.with_attributes(labelled_df, tables["unit_measure"])
    ).select(
        "product_id",
        "product_code",
        "product_name",
        "category",
        "subcategory",
        "color",
        "size",
        "weight",
        "size_unit",
        "product_line",
        "product_class",
        "style",
        "standard_cost",
        "list_price",
        "sourcing",
        "days_to_manufacture",
        "reorder_point",
        "safety_stock",
        "sell_start_date",
        "sell_end_date",
        "discontinued_date",
    )


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines since the sales start date, with their order dates."""
    tables = open_tables(spark, data_dir)
    return sales.build_sales_lines(
        tables["order_detail"], tables["order_header"], RULES.sales_start
    )


def sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units, prices, discounts, revenue and recency per product."""
    tables = open_tables(spark, data_dir)
    totals_df = sales.compute_sales_totals(
        tables["order_detail"], tables["order_header"], RULES.sales_start
    )
    return sales.sales_history(totals_df, RULES.as_of)


def inventory_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sellable product's stock level, stock value and inventory status."""
    return _load_products_with_stock(spark, data_dir).select(
        "product_id",
        "stock",
        "location_count",
        "stock_value_cost",
        "stock_value_list",
        "revenue_potential",
        "inventory_status",
    )


def margin_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sellable product's margin, discount band, and price and profit at the min and max discount."""
    return catalog.with_discount_prices(
        _load_products_with_margins(spark, data_dir)
    ).select(
        "product_id",
        "margin_amount",
        "margin_pct",
        "margin_class",
        "suggested_min_pct",
        "suggested_max_pct",
        "price_at_min_discount",
        "price_at_max_discount",
        "profit_at_min_discount",
        "profit_at_max_discount",
    )


def sales_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sellable product's turnover, sales class and priority score."""
    return compute_warehouse_metrics(open_tables(spark, data_dir), RULES).select(
        "product_id",
        "stock",
        "order_count",
        "units_sold",
        "turnover",
        "sales_class",
        "priority_score",
    )


def catalog_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the catalog-level KPIs."""
    return catalog_reports.catalog_kpis(
        compute_warehouse_metrics(open_tables(spark, data_dir), RULES)
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products per sales class and per margin class."""
    return catalog_reports.class_distribution(
        compute_warehouse_metrics(open_tables(spark, data_dir), RULES)
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-earning products."""
    return catalog_reports.top_products(_load_labelled_metrics(spark, data_dir))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up KPIs and revenue by subcategory, by category and overall."""
    return catalog_reports.category_rollup(_load_labelled_metrics(spark, data_dir))


def priority_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-priority products in each subcategory."""
    return catalog_reports.rank_products_by_subcategory(
        _load_labelled_metrics(spark, data_dir)
    )


def reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products to reorder, with their demand over the trailing year."""
    tables = open_tables(spark, data_dir)
    year_ago = RULES.as_of.replace(year=RULES.as_of.year - 1)
    lines_df = sales.build_sales_lines(
        tables["order_detail"], tables["order_header"], year_ago, before=RULES.as_of
    )
    return catalog_reports.build_reorder_alerts(
        _load_products_with_stock(spark, data_dir), lines_df
    )


def discount_band_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per product, the sales that exceed its discount band and those priced below cost."""
    lines_df = sales_lines(spark, data_dir)
    products_df = _load_products_with_margins(spark, data_dir)
    return sales_reports.discount_band_breaches(
        lines_df, products_df, _find_hot_product_ids(spark, data_dir)
    )


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units and revenue by category and month."""
    tables = open_tables(spark, data_dir)
    products_df = with_labels(tables["product"], tables)
    lines_df = sales_lines(spark, data_dir)
    line_count = tables["order_detail"].count()
    return sales_reports.monthly_category_sales(
        lines_df, products_df, _find_hot_product_ids(spark, data_dir), line_count
    )


def order_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of orders and products per subcategory and year."""
    tables = open_tables(spark, data_dir)
    products_df = tables["product"].join(
        tables["product_subcategory"], "subcategory_id", "left"
    )
    return sales_reports.estimate_order_reach(
        sales_lines(spark, data_dir),
        products_df,
        _find_hot_product_ids(spark, data_dir),
    )


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products most often ordered together with each product, for cross-selling."""
    return sales_reports.bought_together(sales_lines(spark, data_dir))


def catalog_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last month's loads into the stored sales totals, and return the products whose metrics changed."""
    tables = open_tables(spark, data_dir)
    ledger = SalesLedger(spark, create_scratch_folder(spark, "sales"))
    is_initial_load = F.col("loaded_at") < timestamp_ntz_literal(INCREMENTAL_LOAD_START)
    for batch_id, batch_filter in enumerate((is_initial_load, ~is_initial_load)):
        ledger.merge(
            tables["order_detail"].filter(batch_filter),
            tables["order_header"],
            batch_id,
        )
    return ledger.movements(
        batch_id, tables["product"], tables["product_inventory"], RULES
    )


def _find_hot_product_ids(spark: SparkSession, data_dir: str) -> list[int]:
    return find_hot_keys(open_tables(spark, data_dir)["order_detail"], "product_id")


def _load_products_with_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = open_tables(spark, data_dir)
    return catalog.with_stock(
        catalog.filter_sellable(tables["product"], RULES),
        tables["product_inventory"],
        RULES,
    )


def _load_products_with_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.with_margins(
        catalog.filter_sellable(open_tables(spark, data_dir)["product"], RULES), RULES
    )


def _load_labelled_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = open_tables(spark, data_dir)
    return with_labels(compute_warehouse_metrics(tables, RULES), tables)
