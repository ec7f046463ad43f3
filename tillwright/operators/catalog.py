"""Build the sales catalog: one row per product with margin, stock, sales history and priority score."""

from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwright.functions.numbers import (
    round_float_to_cents,
    zero_if_null,
    divide_to_cents,
    round_to_cents,
)
from tillwright.functions.times import timestamp_ntz_literal
from tillwright.operators.ranking import number_rows
from tillwright.operators.sales import SALES_START, with_sales_metrics
from tillwright.sources.scratch import materialize

CATALOG_SCHEMA = """
    product_id bigint, product_code string, product_name string, category string, subcategory string,
    color string, size string, weight double, size_unit string,
    product_line string, product_class string, style string,
    standard_cost double, list_price double, margin_amount double, margin_pct double,
    stock bigint, stock_value_cost double, stock_value_list double, location_count bigint,
    inventory_status string, sourcing string, days_to_manufacture int, reorder_point int, safety_stock int,
    order_count bigint, units_sold bigint, avg_sold_price double, min_sold_price double, max_sold_price double,
    revenue double, avg_discount_pct double, max_discount_pct double,
    suggested_min_pct double, suggested_max_pct double, turnover bigint, days_since_sale int,
    sell_start_date date, sell_end_date date, discontinued_date date, first_sale_date date, last_sale_date date,
    sales_class string, margin_class string,
    price_at_min_discount double, price_at_max_discount double,
    profit_at_min_discount double, profit_at_max_discount double,
    revenue_potential double, priority_score double"""
RANKED_SCHEMA = f"{CATALOG_SCHEMA}, catalog_pos bigint, chunk_no int"

CHUNK_ROWS = 10_000

# Inventory statuses for products currently on sale, ordered from out of stock to high stock.
ON_SALE_STATUSES = ("Sin_Stock", "Stock_Bajo", "Stock_Medio", "Stock_Alto")


@dataclass(frozen=True)
class CatalogRules:
    """Reference time and business thresholds for the catalog. A fixed `as_of` makes a run reproducible."""

    as_of: datetime
    sales_start: datetime = SALES_START
    listed_years_after_end: int = 2
    low_stock: int = 50
    medium_stock: int = 200
    high_margin_pct: int = 50
    medium_margin_pct: int = 30
    min_discount_pct_of_margin: int = 30
    max_discount_pct_of_margin: int = 70
    high_demand_orders: int = 100
    star_stock: int = 100
    low_demand_orders: int = 50
    overstock: int = 200


def filter_sellable(products: DataFrame, rules: CatalogRules) -> DataFrame:
    """Keep products whose `sell_end` is null or at most `listed_years_after_end` years before `as_of`."""
    cutoff = timestamp_ntz_literal(rules.as_of) - F.make_ym_interval(
        F.lit(rules.listed_years_after_end)
    )
    return products.filter(F.col("sell_end").isNull() | (F.col("sell_end") >= cutoff))


def with_hierarchy(
    products: DataFrame, subcategories: DataFrame, categories: DataFrame
) -> DataFrame:
    """Left join the subcategory and category names. Products with unmatched keys are kept with nulls."""
    return products.join(subcategories, "subcategory_id", "left").join(
        categories, "category_id", "left"
    )


def with_attributes(products: DataFrame, units: DataFrame) -> DataFrame:
    """Add the size unit, sourcing type and lifecycle dates."""
    return products.join(units, "size_unit_code", "left").withColumns(
        {
            "sourcing": F.when(F.col("make_flag"), "Fabricado_Interno").otherwise(
                "Comprado_Externo"
            ),
            "sell_start_date": F.col("sell_start").cast("date"),
            "sell_end_date": F.col("sell_end").cast("date"),
            "discontinued_date": F.col("discontinued_at").cast("date"),
        }
    )


def with_margins(products: DataFrame, rules: CatalogRules) -> DataFrame:
    """Add the gross margin, margin class and suggested discount range."""
    price = F.col("list_price")
    margin = price - F.col("standard_cost")

    def margin_at_least(threshold_pct: int) -> Column:
        # Cross-multiply instead of dividing so rounding can't misclassify a margin exactly on the threshold.
        surplus = margin * 100 - price * threshold_pct
        return ((price > 0) & (surplus >= 0)) | ((price < 0) & (surplus <= 0))

    return products.withColumns(
        {
            "margin_amount": round_to_cents(margin),
            "margin_pct": divide_to_cents(margin * 100, price),
            "suggested_min_pct": divide_to_cents(
                margin * rules.min_discount_pct_of_margin, price
            ),
            "suggested_max_pct": divide_to_cents(
                margin * rules.max_discount_pct_of_margin, price
            ),
            "margin_class": F.when(
                margin_at_least(rules.high_margin_pct), "Margen_Alto"
            )
            .when(margin_at_least(rules.medium_margin_pct), "Margen_Medio")
            .otherwise("Margen_Bajo"),
        }
    )


def with_discount_prices(products: DataFrame) -> DataFrame:
    """Add the price and unit profit at the minimum and maximum discounts suggested by `with_margins`."""
    columns = {}
    for bound in ("min", "max"):
        price = round_float_to_cents(
            F.col("list_price").cast("double")
            * (1 - F.col(f"suggested_{bound}_pct") / 100)
        )
        columns[f"price_at_{bound}_discount"] = price
        columns[f"profit_at_{bound}_discount"] = round_float_to_cents(
            price - F.col("standard_cost").cast("double")
        )
    return products.withColumns(columns)


def aggregate_inventory(inventory: DataFrame) -> DataFrame:
    """Return each product's total stock across all bins and its distinct location count."""
    return inventory.groupBy("product_id").agg(
        F.sum("quantity").alias("stock"),
        F.count_distinct("location_id").alias("location_count"),
    )


def with_stock(
    products: DataFrame, inventory: DataFrame, rules: CatalogRules
) -> DataFrame:
    """Add the stock, its value at cost and at list price, and the inventory status."""
    stock = zero_if_null("stock")
    as_of = timestamp_ntz_literal(rules.as_of)
    sold_out, low, medium, high = ON_SALE_STATUSES
    return products.join(
        aggregate_inventory(inventory), "product_id", "left"
    ).withColumns(
        {
            "stock": stock,
            "location_count": zero_if_null("location_count"),
            "stock_value_cost": round_to_cents(stock * F.col("standard_cost")),
            "stock_value_list": round_to_cents(stock * F.col("list_price")),
            "revenue_potential": round_float_to_cents(
                stock * F.col("list_price").cast("double")
            ),
            "inventory_status": F.when(
                F.col("discontinued_at").isNotNull(), "Descontinuado"
            )
            .when(F.col("sell_start") > as_of, "Proximo_Lanzamiento")
            .when(F.col("sell_end") < as_of, "Fuera_Catalogo")
            .when(stock == 0, sold_out)
            .when(stock <= rules.low_stock, low)
            .when(stock <= rules.medium_stock, medium)
            .otherwise(high),
        }
    )


def with_sales(
    products: DataFrame, totals: DataFrame, rules: CatalogRules
) -> DataFrame:
    """Add the sales history, turnover, sales class and priority score. Requires the margin and stock columns."""
    stock = F.col("stock")
    order_count = F.col("order_count")
    # Turnover isn't meaningful with a single unit in stock, so both turnover and score are null in that case.
    turnover = F.when(stock == 0, 0).when(stock != 1, F.expr("units_sold div stock"))
    recency = (100 - F.coalesce("days_since_sale", F.lit(365))) / 100
    score = (
        F.col("margin_pct") * 0.3
        + stock / 100 * 0.2
        + turnover * 10.0 * 0.3
        + recency * 0.2
    )
    is_high_demand = order_count >= rules.high_demand_orders
    return with_sales_metrics(
        products.join(totals, "product_id", "left"), rules.as_of
    ).withColumns(
        {
            "turnover": turnover,
            "priority_score": round_float_to_cents(score),
            "sales_class": F.when(
                is_high_demand & (stock >= rules.star_stock), "Estrella"
            )
            .when(is_high_demand, "Alta_Demanda_Bajo_Stock")
            .when(
                (order_count < rules.low_demand_orders) & (stock >= rules.overstock),
                "Sobrestockeado",
            )
            .when(order_count == 0, "Sin_Ventas")
            .otherwise("Normal"),
        }
    )


def compute_product_metrics(
    products: DataFrame, inventory: DataFrame, totals: DataFrame, rules: CatalogRules
) -> DataFrame:
    """Compute all catalog metrics for each sellable product.

    Stock and sales are each aggregated to one row per product before joining, which avoids
    join fan-out and keeps best sellers from skewing the join.
    """
    return (
        filter_sellable(products, rules)
        .transform(with_stock, inventory, rules)
        .transform(with_margins, rules)
        .transform(with_discount_prices)
        .transform(with_sales, totals, rules)
    )


def catalog_sort_keys() -> list[Column]:
    """Return ascending sort keys that order by highest unrounded revenue, then highest stock, then product ID."""
    return [-F.col("exact_revenue"), -F.col("stock"), F.col("product_id")]


def with_published_prices(products: DataFrame) -> DataFrame:
    """Cast cost and price to double for the catalog schema. Apply after all exact decimal calculations."""
    return products.withColumns(
        {name: F.col(name).cast("double") for name in ("standard_cost", "list_price")}
    )


def select_catalog_columns(products: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the 50 published columns plus `extra_columns`. Requires the hierarchy, attributes and metrics."""
    return with_published_prices(products).select(
        *StructType.fromDDL(CATALOG_SCHEMA).names, *extra_columns
    )


def rank_catalog(products: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Return the published columns with a 0-based catalog position and a 1-based export chunk number."""
    if chunk_rows < 1:
        raise ValueError(f"A chunk needs at least one row, not {chunk_rows}.")
    # Persist to disk so the rows are computed once and keep the partitioning of the upstream joins.
    catalog = select_catalog_columns(products, "exact_revenue").persist(
        StorageLevel.DISK_ONLY
    )
    try:
        ranked = materialize(_with_catalog_pos(catalog).drop("exact_revenue"))
    finally:
        catalog.unpersist()
    return ranked.withColumn(
        "chunk_no", F.expr(f"int(catalog_pos div {chunk_rows} + 1)")
    )


def _with_catalog_pos(catalog: DataFrame) -> DataFrame:
    """Add `catalog_pos` by ranking only the `catalog_sort_keys` columns and joining back to the wide rows."""
    positions = number_rows(
        catalog.select("product_id", "exact_revenue", "stock"),
        catalog_sort_keys(),
        "place",
    )
    first_positions = positions.groupBy("product_id").agg(F.min("place").alias("place"))
    # Rows with the same ID (including null) have the same revenue and stock, so their positions are consecutive.
    null_id_position = (
        first_positions.filter(F.isnull("product_id")).select("place").scalar()
    )
    duplicate_offset = (
        F.row_number().over(Window.partitionBy("product_id").orderBy(F.lit(0))) - 1
    )
    joined = catalog.join(first_positions, "product_id", "left")
    return joined.select(
        *catalog.columns,
        (F.coalesce("place", null_id_position) + duplicate_offset).alias("catalog_pos"),
    )
