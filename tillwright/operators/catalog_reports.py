"""Summary reports built from the product catalog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.numbers import zero_if_null
from tillwright.functions.text import fill_not_available
from tillwright.operators.catalog import ON_SALE_STATUSES, catalog_sort_keys
from tillwright.operators.ranking import top_per_group

ALL = "ALL"


def catalog_kpis(catalog: DataFrame) -> DataFrame:
    """Return a single row of catalog-wide KPIs."""
    return catalog.agg(*_kpi_aggregates())


def category_rollup(catalog: DataFrame) -> DataFrame:
    """Roll up the KPIs and revenue by subcategory, category and grand total in one pass."""
    filled = catalog.withColumns(
        {name: fill_not_available(name) for name in ("category", "subcategory")}
    )
    totals = filled.rollup("category", "subcategory").agg(
        *_kpi_aggregates(), zero_if_null(_decimal_sum("revenue")).alias("revenue")
    )
    level = F.when(F.col("category").isNull(), "total").when(
        F.col("subcategory").isNull(), "category"
    )
    return totals.select(level.otherwise("subcategory").alias("level"), "*").fillna(
        ALL, ["category", "subcategory"]
    )


def class_distribution(catalog: DataFrame) -> DataFrame:
    """Count the products in each sales class and each margin class, ranked by descending count."""
    dimensions = ["sales_class", "margin_class"]
    counts = (
        catalog.unpivot([], dimensions, "dimension", "label")
        .groupBy("dimension", "label")
        .agg(F.count("*").alias("product_count"))
    )
    rank_window = Window.partitionBy("dimension").orderBy(
        F.desc("product_count"), "label"
    )
    return counts.withColumn("position", F.row_number().over(rank_window))


def top_products(catalog: DataFrame, count: int = 5) -> DataFrame:
    """Return the top `count` products by revenue, ordering by `catalog_pos` if the catalog is already ranked."""
    sort_keys = (
        [F.col("catalog_pos")]
        if "catalog_pos" in catalog.columns
        else catalog_sort_keys()
    )
    product = F.struct(
        "product_id",
        "product_name",
        "category",
        F.col("list_price").cast("double").alias("list_price"),
        "stock",
        "margin_pct",
        "avg_discount_pct",
        "priority_score",
    )
    top_n = (
        catalog.select(F.struct(*sort_keys).alias("place"), product.alias("product"))
        .orderBy("place")
        .limit(count)
    )
    sorted_products = top_n.agg(
        F.sort_array(F.collect_list(F.struct("place", "product")))["product"].alias(
            "products"
        )
    )
    numbered = sorted_products.select(
        F.posexplode("products").alias("index", "product")
    )
    return numbered.select((F.col("index") + 1).alias("position"), "product.*")


def rank_products_by_subcategory(catalog: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` on-sale, in-stock products in each subcategory by priority score."""
    available = catalog.filter(
        (F.col("stock") > 0) & F.col("inventory_status").isin(*ON_SALE_STATUSES)
    )
    scored = available.dropna(subset=["subcategory", "priority_score"])
    return top_per_group(
        scored, ["subcategory"], [F.desc("priority_score"), "product_id"], count
    ).select(
        "subcategory",
        "rank",
        "product_id",
        "product_name",
        "priority_score",
        "stock",
        F.col("list_price").cast("double"),
        "suggested_min_pct",
        "suggested_max_pct",
    )


def build_reorder_alerts(
    products_with_stock: DataFrame, last_year_lines: DataFrame
) -> DataFrame:
    """Return on-sale products at or below their reorder point, with days of cover based on last year's demand."""
    stock = F.col("stock")
    demand = zero_if_null("units_last_year")
    low_stock = products_with_stock.filter(
        F.col("inventory_status").isin(*ON_SALE_STATUSES)
        & (stock <= F.col("reorder_point"))
    )
    units_sold = last_year_lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units_last_year")
    )
    return low_stock.join(units_sold, "product_id", "left").select(
        "product_id",
        "stock",
        "reorder_point",
        (F.col("reorder_point") - stock).alias("shortfall"),
        F.coalesce(stock < F.col("safety_stock"), F.lit(False)).alias("below_safety"),
        demand.alias("units_last_year"),
        F.when(demand > 0, stock * 365.0 / demand).alias("days_of_cover"),
    )


def _kpi_aggregates() -> list[Column]:
    return [
        F.count("*").alias("product_count"),
        F.count_if(F.col("stock") > 0).alias("in_stock_count"),
        zero_if_null(_decimal_sum("stock_value_cost")).alias("stock_value_cost"),
        zero_if_null(_decimal_sum("stock_value_list")).alias("stock_value_list"),
        F.try_divide(_decimal_sum("margin_pct"), F.count("margin_pct")).alias(
            "avg_margin_pct"
        ),
        F.try_divide(
            _decimal_sum("avg_discount_pct"), F.count("avg_discount_pct")
        ).alias("avg_discount_pct"),
    ]


def _decimal_sum(column: str) -> Column:
    """Sum a column with two decimal places as a decimal, so the result doesn't depend on partitioning."""
    return F.sum(F.col(column).cast("decimal(38,2)")).cast("double")
