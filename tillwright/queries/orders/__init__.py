"""Queries over the order write log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators import customers, order_reports, orders
from tillwright.operators.commands import LOOKUP, get_valid_commands
from tillwright.operators.orders import ORDER_FIELDS
from tillwright.queries import (
    CHAT_LINK_BASE,
    RULES,
    SELLER_CONTACT,
    catalog,
    open_tables,
)
from tillwright.sources.scratch import create_scratch_folder
from tillwright.sources.tables import overwrite_table
from tillwright.streaming.orders import DailyOrderStats


def order_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all orders by descending order id."""
    return order_reports.order_listing(_load_current_orders(spark, data_dir))


def order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the order for each id entered by staff."""
    lookups = get_valid_commands(open_tables(spark, data_dir)["chat_commands"], LOOKUP)
    return order_reports.order_lookup(lookups, _load_current_orders(spark, data_dir))


def order_lookup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer and all line items for each order that staff looked up."""
    lookups = get_valid_commands(open_tables(spark, data_dir)["chat_commands"], LOOKUP)
    return order_reports.lookup_order_lines(
        lookups, _load_current_orders(spark, data_dir)
    )


def order_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall and reporting-date order counts, total sales and average order value."""
    return order_reports.compute_order_stats(
        _load_current_orders(spark, data_dir), RULES.as_of.date()
    )


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the product and order stores, reporting counts, id range and the latest order."""
    return order_reports.audit_stores(
        open_tables(spark, data_dir)["product_store"],
        _load_current_orders(spark, data_dir),
    )


def order_item_relink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored order line to its product and to the item id that a new index build assigns to it."""
    old_items = open_tables(spark, data_dir)["product_store"]
    return order_reports.relink_order_lines(
        _load_current_orders(spark, data_dir),
        old_items,
        catalog.item_id_map(spark, data_dir),
    )


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the order documents into numbered order lines."""
    return orders.extract_order_lines(_load_current_orders(spark, data_dir))


def orders_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order index, partitioned by order date."""
    index = order_reports.index_orders_by_date(_load_current_orders(spark, data_dir))
    return overwrite_table(
        index, create_scratch_folder(spark, "days"), partition_by="order_date"
    )


def orders_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the orders by customer key."""
    return order_reports.orders_by_customer(_load_current_orders(spark, data_dir))


def orders_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the orders by ascending total."""
    return order_reports.rank_orders_by_amount(_load_current_orders(spark, data_dir))


def latest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recent order with its items."""
    return order_reports.get_latest_order(_load_current_orders(spark, data_dir))


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each order's flat fields, document and items are consistent."""
    return order_reports.reconcile_orders(_load_current_orders(spark, data_dir))


def customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each order's customer identity by transitively matching names and phone numbers."""
    return customers.customer_identities(_load_current_orders(spark, data_dir))


def _load_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.get_current_orders(open_tables(spark, data_dir)["order_writes"])
