"""Reports over sales lines.

Joins to products are salted for the keys in `hot_product_ids`. Detect those by running `find_hot_keys` on the
source order lines: sampling the joined sales lines would recompute the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.numbers import zero_if_null
from tillwright.functions.text import fill_not_available
from tillwright.operators.catalog_reports import ALL
from tillwright.operators.ranking import top_per_group
from tillwright.operators.skew import (
    MAX_HOT_KEYS,
    in_bounded_tasks,
    lookup_join,
    salted_join,
)
from tillwright.session import HOT_KEY_ROWS, TASK_ROWS
from tillwright.sources.scratch import materialize

# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def discount_band_breaches(
    lines: DataFrame, priced_products: DataFrame, hot_product_ids: Sequence[int]
) -> DataFrame:
    """Summarize, per product, the sales that exceed its suggested maximum discount and those made below cost."""
    limits = priced_products.select(
        "product_id",
        "standard_cost",
        "suggested_max_pct",
        F.col("suggested_max_pct").cast("decimal(28,2)").alias("exact_max_pct"),
    )
    discount = zero_if_null("discount")
    is_breach = (discount > 0) & (discount * 100 > F.col("exact_max_pct"))
    return (
        salted_join(
            lines.filter(F.col("quantity") > 0),
            limits,
            "product_id",
            spread_by="line_id",
            hot=hot_product_ids,
        )
        .groupBy("product_id", "suggested_max_pct")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_breach).alias("breach_count"),
            zero_if_null(F.sum(F.when(is_breach, F.col("line_total")))).alias(
                "breach_revenue"
            ),
            F.count_if(
                F.col("unit_price") * (1 - discount) < F.col("standard_cost")
            ).alias("below_cost_count"),
        )
    )


def monthly_category_sales(
    lines: DataFrame,
    products: DataFrame,
    hot_product_ids: Sequence[int],
    line_count: int | None = None,
) -> DataFrame:
    """Aggregate orders, products, units and revenue by category and month, with month-over-month revenue change.

    The category join already partitions lines by product, so each product is counted on its first line of the month.
    Each line then emits an entry for its order, and entries with the same key are aggregated in tasks of bounded size.
    `line_count` only affects task sizing. Pass the source order line count to avoid counting `lines`.
    """
    # Each line is sorted twice in the join task and emits at most two entries.
    size = 2 * (lines.count() if line_count is None else line_count)
    dated = lines.withColumn("month", F.expr("trunc(date(order_date), 'month')"))
    # Salt by order_id so that line_id doesn't have to be carried through both joins.
    labeled = _with_label(
        dated,
        products,
        "category",
        hot_product_ids,
        size,
        spread_by="order_id",
        keep_salt="salt",
    )

    product_month_window = Window.partitionBy(
        "product_id", "salt", "category", "month"
    ).orderBy("order_id")
    is_first = (F.col("place") == 1) & F.isnotnull("product_id")
    # Hot products have one first line per salt, so each emits an extra entry to deduplicate. Others have only one.
    is_salted = F.col("product_id").isin(list(hot_product_ids))
    entries = (
        labeled.withColumn("place", F.row_number().over(product_month_window))
        .withColumns(
            {
                "products": (is_first & ~is_salted).cast("int"),
                "first_of_salt": is_first & is_salted,
            }
        )
        .selectExpr(
            "category",
            "month",
            """stack(2, true, order_id, quantity, line_total, products, null, null,
                        first_of_salt, null, null, null, 0, product_id, salt)
               as (needed, order_id, quantity, line_total, products, product_id, salt)""",
        )
        .filter("needed")
    )
    keys = "month", "order_id", "product_id", "salt"
    monthly = (
        in_bounded_tasks(entries, size, *keys)
        .groupBy("category", *keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("quantity", "line_total", "products")
            )
        )
        .groupBy("category", "month")
        .agg(
            F.count("order_id").alias("order_count"),
            (zero_if_null(F.sum("products")) + F.count_distinct("product_id")).alias(
                "product_count"
            ),
            zero_if_null(F.sum("quantity")).alias("units_sold"),
            zero_if_null(F.sum("line_total")).alias("revenue"),
        )
    )
    category_window = Window.partitionBy("category").orderBy("month")
    has_previous_month = F.lag("month").over(category_window) == F.add_months(
        "month", -1
    )
    revenue_change = F.col("revenue") - F.lag("revenue").over(category_window)
    return monthly.withColumn(
        "revenue_change", F.when(has_previous_month, revenue_change)
    )


def estimate_order_reach(
    lines: DataFrame, products: DataFrame, hot_product_ids: Sequence[int]
) -> DataFrame:
    """Estimate distinct orders and products per subcategory, for each year and across all years.

    The lines are scanned once: the all-years estimates come from merging the yearly HyperLogLog sketches.
    """
    yearly = (
        _with_label(lines, products, "subcategory", hot_product_ids)
        .groupBy("subcategory", F.year("order_date").alias("year"))
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("order_id", _SKETCH_BITS).alias("orders"),
            F.hll_sketch_agg("product_id", _SKETCH_BITS).alias("products"),
        )
    )
    return (
        yearly.withColumn(
            "period", F.explode(F.array(F.col("year").cast("string"), F.lit(ALL)))
        )
        .groupBy("subcategory", "period")
        .agg(
            F.sum("lines").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("products")).alias("approx_products"),
        )
    )


def bought_together(lines: DataFrame, count: int = 5) -> DataFrame:
    """Return the `count` products most often bought with each product, with confidence and lift.

    A basket is an order's distinct products with a positive quantity. Each product's pairs are counted and ranked
    in a single task of bounded size. Pairs from hot products or very large baskets are salted across many tasks.
    """
    baskets = materialize(
        lines.filter(F.col("quantity") > 0).select("order_id", "product_id").distinct()
    )
    order_counts = materialize(
        baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    )
    basket_sizes = materialize(baskets.groupBy("order_id").count())
    co_occurrences = _count_co_occurrences(baskets, basket_sizes, order_counts)
    top_pairs = materialize(
        top_per_group(
            co_occurrences, ["product_id"], [F.desc("count"), "other_id"], count
        )
    )

    recommendations = lookup_join(
        top_pairs,
        order_counts.toDF("other_id", "other_orders"),
        "other_id",
        "product_id",
    )
    confidence = F.col("count") / F.col("orders")
    return recommendations.join(order_counts, "product_id").select(
        "product_id",
        "rank",
        "other_id",
        F.col("count").alias("shared_orders"),
        confidence.alias("confidence"),
        (confidence / (F.col("other_orders") / basket_sizes.count())).alias("lift"),
    )


def _count_co_occurrences(
    baskets: DataFrame, basket_sizes: DataFrame, order_counts: DataFrame
) -> DataFrame:
    """Count the baskets containing each ordered pair of different products (`product_id`, `other_id`)."""
    spark, size = baskets.sparkSession, F.col("count")
    large_baskets = basket_sizes.filter(size**2 > HOT_KEY_ROWS.of(spark)).orderBy(
        F.desc("count")
    )
    hot_order_ids = [order_id for order_id, _ in large_baskets.take(MAX_HOT_KEYS)]
    row_count, pair_count = (
        basket_sizes.dropna()
        .agg(zero_if_null(F.sum(size)), zero_if_null(F.sum(size * (size - 1))))
        .first()
    )

    other_products = baskets.toDF("order_id", "other_id")
    pairs = salted_join(
        baskets,
        other_products,
        "order_id",
        "product_id",
        hot=hot_order_ids,
        size=row_count,
    )
    pairs = pairs.filter(F.col("product_id") != F.col("other_id")).select(
        "product_id", "other_id"
    )

    # A product is hot if its estimated pair count exceeds half the row limit of a task.
    frequent = order_counts.dropna().filter(
        F.col("orders") * (pair_count / max(row_count, 1)) > TASK_ROWS.of(spark) / 2
    )
    hot_product_ids = [
        product_id
        for product_id, _ in frequent.orderBy(F.desc("orders")).take(MAX_HOT_KEYS)
    ]
    if not hot_product_ids:
        return (
            in_bounded_tasks(pairs, pair_count, "product_id")
            .groupBy(*pairs.columns)
            .count()
        )

    is_hot = F.col("product_id").isin(hot_product_ids)
    is_hot_pair = is_hot & F.col("other_id").isin(hot_product_ids)
    salted = pairs.filter(~is_hot_pair).withColumn(
        "salt", F.when(is_hot, F.col("other_id"))
    )
    counted = (
        in_bounded_tasks(salted, pair_count, "product_id", "salt")
        .groupBy(*salted.columns)
        .count()
    )
    # Salting can't split the rows of a hot-hot pair. Few such pairs exist, so pre-aggregate them before the shuffle.
    return counted.drop("salt").union(
        pairs.filter(is_hot_pair).groupBy(*pairs.columns).count()
    )


def _with_label(
    lines: DataFrame,
    products: DataFrame,
    label: str,
    hot_product_ids: Sequence[int],
    size: int = 0,
    spread_by: str = "line_id",
    keep_salt: str | None = None,
) -> DataFrame:
    labels = products.select("product_id", label)
    labeled = salted_join(
        lines, labels, "product_id", spread_by, "left", hot_product_ids, size, keep_salt
    )
    return labeled.withColumn(label, fill_not_available(label))
