"""Listings, lookups, statistics and indexes built from current orders (one input row per order)."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.numbers import AMOUNT_TYPE, TOTAL_TYPE, zero_if_null
from tillwright.functions.text import strip
from tillwright.operators.orders import (
    ITEM_FIELDS,
    ORDER_PREFIX,
    filter_confirmed_orders,
    customer_key,
    document_values,
    flat_values,
    item_value,
    order_details,
    extract_order_lines,
    order_summaries,
    with_document,
    explode_items,
)
from tillwright.operators.ranking import number_rows
from tillwright.operators.sequences import (
    apply_ordered_steps,
    with_running_aggregates,
    total,
)
from tillwright.operators.serving import get_product_records
from tillwright.operators.skew import (
    find_hot_keys,
    prefilter_by_keys,
    salted_join,
    with_group_size,
)
from tillwright.sources.scratch import materialize

INDEX_SCHEMA = f"index_name string, order_id string, index_key string, total_amount {AMOUNT_TYPE}, order_date date"


def order_listing(orders: DataFrame) -> DataFrame:
    """List confirmed orders with their customer, total and creation time, numbered by descending order ID."""
    # A sort scans its input twice, so materialize these few columns to avoid rereading the documents.
    summaries = materialize(
        order_summaries(filter_confirmed_orders(orders)).drop(
            "customer_phone", "item_count", "status"
        )
    )
    numbered = number_rows(summaries, [F.desc("order_id")], "position", start=1)
    return numbered.select(
        "order_id",
        "position",
        "source",
        "customer_name",
        "total_amount",
        "created_text",
    )


def order_lookup(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Look up each `command_id`'s user-entered `order_id` (prefix optional). Unmatched rows get source 'missing'."""
    return _join_requested_orders(requests, orders, order_summaries)


def lookup_order_lines(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Like `order_lookup`, with a row per item. Missing orders and those without parsable items get a single line 0."""
    customer_cols = ("customer_name", "customer_phone", "customer_email")
    order_cols = ("total_amount", "status", "created_text")
    lines = _join_requested_orders(requests, orders, order_details).fillna(
        {"line_no": 0}
    )
    return lines.select(
        "command_id",
        "line_no",
        "order_id",
        "source",
        *customer_cols,
        "item_count",
        *ITEM_FIELDS,
        *order_cols,
    )


def compute_order_stats(orders: DataFrame, today: date) -> DataFrame:
    """Return one row with the order count, today's order count, total sales across all statuses, and average ticket."""
    totals = filter_confirmed_orders(orders).agg(
        F.count("*").alias("order_count"),
        F.count_if(
            F.col("created_at").cast("date") == F.lit(today.isoformat()).cast("date")
        ).alias("orders_today"),
        zero_if_null(F.sum("total_amount")).cast(TOTAL_TYPE).alias("total_sales"),
    )
    return with_average_ticket(totals)


def with_average_ticket(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "avg_ticket", F.try_divide(F.col("total_sales").cast("double"), "order_count")
    )


def index_orders_by_date(orders: DataFrame) -> DataFrame:
    """Index orders by creation date, with each day's order count. Orders without a date are excluded."""
    dated = orders.select(
        "order_id", F.col("created_at").cast("date").alias("order_date")
    ).dropna()
    return with_group_size(dated, ["order_date"], "order_id", "day_orders").select(
        *dated.columns, "day_orders"
    )


def orders_by_customer(orders: DataFrame) -> DataFrame:
    """Index and number orders by customer key, skipping null names. Customers with the same name share a key."""

    def with_order_no(df: DataFrame) -> DataFrame:
        return with_running_aggregates(
            df, ["customer_key"], ["order_id"], order_no=total("1")
        )

    keyed = materialize(
        orders.select(
            "order_id", customer_key("customer_name").alias("customer_key")
        ).dropna()
    )
    hot_keys = find_hot_keys(keyed, "customer_key")
    order_counts = keyed.groupBy("customer_key").agg(
        F.count("*").alias("customer_orders")
    )
    numbered = apply_ordered_steps(
        keyed, "customer_key", ["order_id"], [with_order_no], hot=hot_keys
    )
    joined = salted_join(
        numbered, order_counts, "customer_key", spread_by="order_id", hot=hot_keys
    )
    return joined.select("order_id", "customer_key", "order_no", "customer_orders")


def rank_orders_by_amount(orders: DataFrame) -> DataFrame:
    """Rank all orders by total amount, ascending."""
    amounts = orders.select(
        "order_id", zero_if_null("total_amount").alias("total_amount")
    )
    numbered = number_rows(amounts, ["total_amount", "order_id"], "position", start=1)
    return numbered.select("order_id", "position", "total_amount")


def build_index_entries(orders: DataFrame) -> DataFrame:
    """Build the 'day', 'customer' and 'amount' index entries for each stored order, with its `order_date`.

    An entry is independent of other orders, so it changes only when its own order does. An order with no
    timestamp or customer name is omitted from the corresponding index, and a null amount is treated as 0.
    """
    day = F.col("order_date")
    customer = customer_key("customer_name")

    def make_entry(
        name: str, key: Column | None = None, amount: Column | None = None
    ) -> Column:
        key = F.lit(key).cast("string").alias("index_key")
        amount = F.lit(amount).cast(AMOUNT_TYPE).alias("total_amount")
        return F.struct(F.lit(name).alias("index_name"), "order_id", key, amount)

    entries = F.array(
        make_entry("day", day),
        make_entry("customer", customer),
        make_entry("amount", amount=zero_if_null("total_amount")),
    )
    exploded = orders.select(F.inline(entries), day)
    return exploded.filter(F.isnotnull("index_key") | F.isnotnull("total_amount"))


def relink_order_lines(
    orders: DataFrame, old_items: DataFrame, new_items: DataFrame
) -> DataFrame:
    """Map each order line to its product and that product's new item ID after a rebuild reassigns the IDs.

    Both item tables have a unique `item_id` and a `product_id`, which is the only join key between them.
    """
    lines = (
        extract_order_lines(orders)
        .filter(F.col("line_no") > 0)
        .withColumnRenamed("item_id", "old_item_id")
    )
    lines = materialize(
        lines.select("order_id", "line_no", "old_item_id", "quantity", "subtotal")
    )
    old_ids, new_ids = (
        get_product_records(items).select(F.col("item_id").alias(id_col), "product_id")
        for items, id_col in ((old_items, "old_item_id"), (new_items, "new_item_id"))
    )
    id_mapping = salted_join(old_ids, new_ids, "product_id", "old_item_id", "left")
    status = (
        F.when(F.isnull("old_item_id"), "no_item")
        .when(F.isnull("product_id"), "no_record")
        .when(F.isnull("new_item_id"), "not_in_catalog")
        .otherwise("linked")
    )
    linked = salted_join(
        lines, id_mapping, "old_item_id", "order_id", "left"
    ).withColumn("status", status)
    return linked.select(
        "order_id",
        "line_no",
        "old_item_id",
        "product_id",
        "new_item_id",
        "status",
        "quantity",
        "subtotal",
    )


def get_latest_order(orders: DataFrame) -> DataFrame:
    """Return the most recent order, one row per item."""
    # Resolve the ID first so that only this order's document is shuffled.
    latest = orders.filter(
        F.col("order_id") == orders.agg(_latest_order_id()).first()[0]
    )
    return explode_items(with_document(latest)).select(
        "order_id",
        "line_no",
        "customer_name",
        "customer_phone",
        "total_amount",
        "status",
        "created_at",
        "name",
        "quantity",
        "subtotal",
    )


def reconcile_orders(orders: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Report the first mismatch between each order's flat fields, JSON document and line items."""

    def add_subtotal(acc: Column, item: Column) -> Column:
        return (acc + zero_if_null(item_value(item, "subtotal"))).try_cast(AMOUNT_TYPE)

    def differs_from_doc_total(amount_col: str) -> Column:
        return F.abs(F.col(amount_col) - F.col("doc_total")) > F.lit(tolerance).cast(
            AMOUNT_TYPE
        )

    flat = flat_values()
    document = document_values()
    is_valid = F.isnotnull("document")
    metrics = {
        "flat_total": flat["total_amount"],
        "doc_total": F.when(is_valid, document["total_amount"]),
        "lines_total": F.when(
            is_valid,
            zero_if_null(
                F.aggregate("items", F.lit(0).cast(AMOUNT_TYPE), add_subtotal)
            ),
        ),
        "item_count": F.when(is_valid, document["item_count"]),
    }
    verdict = (
        F.when(F.isnull("order_json"), "no_document")
        .when(~is_valid, "broken_document")
        .when(flat["item_count"] != F.col("item_count"), "item_count")
        .when(differs_from_doc_total("flat_total"), "flat_total")
        .when(differs_from_doc_total("lines_total"), "lines_total")
        .when(flat["status"] != document["status"], "status")
        .otherwise("ok")
    )
    return (
        with_document(orders)
        .withColumns(metrics)
        .select("order_id", *metrics, verdict.alias("verdict"))
    )


def audit_stores(
    store: DataFrame, orders: DataFrame, max_listed_ids: int = 10
) -> DataFrame:
    """Return one row of health metrics for the product and order stores."""
    item_id = F.col("item_id")
    ids = get_product_records(store).select(item_id)
    indexed_count = F.lit(store.count()).cast("bigint")
    lowest_ids = (
        ids.orderBy(item_id)
        .limit(max_listed_ids)
        .agg(F.sort_array(F.collect_list(item_id)))
    )
    order_metrics = orders.agg(
        F.struct(
            F.count("*").alias("order_count"),
            _latest_order_id().alias("latest_order_id"),
        )
    )
    product_metrics = ids.agg(
        F.count("*").alias("product_count"),
        F.min(item_id).alias("min_item_id"),
        F.max(item_id).alias("max_item_id"),
        F.count_if((item_id >= 0) & (item_id < indexed_count)).alias("in_range"),
    )
    return product_metrics.withColumn("orders", order_metrics.scalar()).select(
        indexed_count.alias("indexed_count"),
        "product_count",
        "min_item_id",
        "max_item_id",
        lowest_ids.scalar().alias("lowest_ids"),
        (indexed_count - F.col("in_range")).alias("missing_count"),
        "orders.*",
    )


def audit_stores_with_latest_order(store: DataFrame, orders: DataFrame) -> DataFrame:
    """Join the `audit_stores` metrics to each item of the latest order. With no orders, return a single line 0."""
    metrics = (
        audit_stores(store, orders)
        .drop("lowest_ids")
        .withColumnRenamed("latest_order_id", "order_id")
    )
    items = get_latest_order(orders)
    joined = metrics.join(items, "order_id", "left").fillna({"line_no": 0})
    return joined.select(
        "line_no", *metrics.columns, *items.drop("order_id", "line_no").columns
    )


def _join_requested_orders(
    requests: DataFrame, orders: DataFrame, formatter: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    input_id = strip(F.coalesce("order_id", F.lit("")))
    full_id = F.when(input_id.startswith(ORDER_PREFIX), input_id).otherwise(
        F.concat(F.lit(ORDER_PREFIX), input_id)
    )
    lookup_keys = materialize(requests.select("command_id", full_id.alias("order_id")))
    matched = formatter(prefilter_by_keys(orders, lookup_keys, "order_id"))
    joined = salted_join(
        lookup_keys, matched, "order_id", spread_by="command_id", how="left"
    )
    return joined.select("command_id", *matched.columns).fillna({"source": "missing"})


def _latest_order_id() -> Column:
    """Aggregate to the latest order's ID, treating null timestamps as oldest and breaking ties by highest ID."""
    return F.max(F.struct("created_at", "order_id"))["order_id"]
