"""The sales fact table and per-product sales history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.numbers import zero_if_null, divide_to_cents, round_to_cents
from tillwright.functions.times import timestamp_ntz_literal
from tillwright.operators.skew import in_bounded_tasks

SALES_START = datetime(2013, 1, 1)

LINE_COLUMNS = (
    "line_id",
    "order_id",
    "order_date",
    "product_id",
    "quantity",
    "unit_price",
    "discount",
    "line_total",
)
HISTORY_COLUMNS = (
    "product_id",
    "order_count",
    "units_sold",
    "avg_sold_price",
    "min_sold_price",
    "max_sold_price",
    "revenue",
    "avg_discount_pct",
    "max_discount_pct",
    "first_sale_date",
    "last_sale_date",
    "days_since_sale",
)

# Exact per-product totals, as column name -> (data type, per-line SQL expression, aggregate function).
_TOTAL_SPECS = {
    "line_count": ("bigint", "1", F.sum),
    "units": ("bigint", "quantity", F.sum),
    "price_sum": ("decimal(32,4)", "unit_price", F.sum),
    "price_count": ("bigint", "int(unit_price is not null)", F.sum),
    "price_min": ("decimal(19,4)", "unit_price", F.min),
    "price_max": ("decimal(19,4)", "unit_price", F.max),
    "discount_sum": ("decimal(22,4)", "cast(discount as decimal(12,4))", F.sum),
    "discount_count": ("bigint", "int(discount is not null)", F.sum),
    "discount_max": ("decimal(5,4)", "discount", F.max),
    "exact_revenue": ("decimal(38,6)", "line_total", F.sum),
    "first_sale_date": ("date", "date(order_date)", F.min),
    "last_sale_date": ("date", "date(order_date)", F.max),
}
TOTALS_SCHEMA = "product_id bigint, order_count bigint, " + ", ".join(
    f"{name} {data_type}" for name, (data_type, _, _) in _TOTAL_SPECS.items()
)


def build_sales_lines(
    details: DataFrame,
    headers: DataFrame,
    since: datetime = SALES_START,
    before: datetime | None = None,
    size: int | None = None,
) -> DataFrame:
    """Join order lines to their headers to add the order date, keeping orders placed in [`since`, `before`).

    Both tables are counted first so that large inputs can be partitioned by order into tasks of bounded size.
    Pass their combined row count as `size` if it is already known. It only affects task sizing.
    """
    orders = headers.filter(F.col("order_date") >= timestamp_ntz_literal(since))
    if before is not None:
        orders = orders.filter(F.col("order_date") < timestamp_ntz_literal(before))
    if size is None:
        size = (
            0
            if details.isStreaming or headers.isStreaming
            else details.select().union(headers.select()).count()
        )
    details, orders = (
        in_bounded_tasks(df, size, "order_id") for df in (details, orders)
    )
    return details.join(orders, "order_id").select(*LINE_COLUMNS)


def compute_sales_totals(
    details: DataFrame, headers: DataFrame, since: datetime = SALES_START
) -> DataFrame:
    """Compute exact totals per product. Values are left unrounded so totals from separate loads can be merged."""
    # The sort-merge join already partitions lines by order, so counting distinct orders needs no extra shuffle.
    lines = build_sales_lines(details, headers.hint("merge"), since)
    # Use row_number because a distinct count would make Spark keep every aggregate per (order, product) pair.
    row_num = F.row_number().over(
        Window.partitionBy("order_id", "product_id").orderBy("order_date")
    )
    ranked = lines.withColumn("place", row_num)
    return ranked.groupBy("product_id").agg(
        F.count_if(F.col("place") == 1).alias("order_count"), *line_aggregates()
    )


def line_aggregates() -> list[Column]:
    """Return the aggregate expressions for `compute_sales_totals`, excluding the order count."""
    return [
        agg_func(F.expr(expr)).cast(dtype).alias(name)
        for name, (dtype, expr, agg_func) in _TOTAL_SPECS.items()
    ]


def merge_totals(partials: DataFrame) -> DataFrame:
    """Merge partial totals per product. The inputs must not count any order twice."""
    aggregates = (
        agg_func(name).cast(dtype).alias(name)
        for name, (dtype, _, agg_func) in _TOTAL_SPECS.items()
    )
    return partials.groupBy("product_id").agg(
        F.sum("order_count").alias("order_count"), *aggregates
    )


def with_sales_metrics(totals: DataFrame, as_of: datetime) -> DataFrame:
    """Derive the published metrics from totals. Averages are per line, and null counts and amounts become 0."""
    return totals.withColumns(
        {
            "order_count": zero_if_null("order_count"),
            "units_sold": zero_if_null("units"),
            "avg_sold_price": zero_if_null(
                divide_to_cents(F.col("price_sum"), F.col("price_count"))
            ),
            "min_sold_price": zero_if_null(round_to_cents("price_min")),
            "max_sold_price": zero_if_null(round_to_cents("price_max")),
            "exact_revenue": zero_if_null("exact_revenue"),
            "revenue": zero_if_null(round_to_cents("exact_revenue")),
            "avg_discount_pct": zero_if_null(
                divide_to_cents(F.col("discount_sum") * 100, F.col("discount_count"))
            ),
            "max_discount_pct": zero_if_null(
                round_to_cents(F.col("discount_max") * 100)
            ),
            "days_since_sale": F.datediff(
                timestamp_ntz_literal(as_of).cast("date"), "last_sale_date"
            ),
        }
    )


def sales_history(totals: DataFrame, as_of: datetime) -> DataFrame:
    """Return order, unit, price, discount, revenue and recency metrics for each product with sales."""
    return with_sales_metrics(totals, as_of).select(*HISTORY_COLUMNS)
