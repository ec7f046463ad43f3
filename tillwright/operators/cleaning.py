"""Parse, validate and normalize the rows of a catalog file. `row_no` is the row's position in the file."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.numbers import parse_double, parse_price, parse_whole
from tillwright.functions.text import strip, title_case
from tillwright.operators.ranking import first_per_group
from tillwright.operators.skew import with_group_aggregate

# Placeholders that spreadsheets and data tools write for missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
NUMERIC_PARSERS = {
    "standard_cost": parse_price,
    "list_price": parse_price,
    "margin_pct": parse_double,
    "stock": parse_whole,
    "units_sold": parse_whole,
    "priority_score": parse_double,
}
REQUIRED_FIELDS = (
    "product_id",
    "product_code",
    "product_name",
    "category",
    "subcategory",
    "list_price",
)
LABEL_FIELDS = ("product_name", "category", "subcategory")

# Downcasting integers is lossless. Downcasting monetary columns loses precision, so the published table skips it.
LOSSLESS_NARROWING = {"product_id": "int", "stock": "int"}
FULL_NARROWING = LOSSLESS_NARROWING | {
    "list_price": "float",
    "standard_cost": "float",
    "margin_pct": "float",
}


def parse_raw_columns(raw_products: DataFrame) -> DataFrame:
    """Replace missing-value tokens with nulls and parse numeric strings.

    `bad_cells` counts the non-null values in each row that fail to parse as their numeric type.
    """
    string_columns = [
        name for name, data_type in raw_products.dtypes if data_type == "string"
    ]
    numeric_columns = [name for name in NUMERIC_PARSERS if name in string_columns]
    missing_tokens = F.lit(list(MISSING_TOKENS))
    nullified = raw_products.withColumns(
        {
            name: F.when(~F.array_contains(missing_tokens, F.col(name)), F.col(name))
            for name in string_columns
        }
    )
    non_null_count = sum(
        (F.col(name).isNotNull().cast("int") for name in numeric_columns), F.lit(0)
    )
    parsed = nullified.withColumns(
        {name: NUMERIC_PARSERS[name](F.col(name)) for name in numeric_columns}
        | {"bad_cells": non_null_count}
    )
    return parsed.withColumn("bad_cells", F.col("bad_cells") - non_null_count)


def deduplicate_products(raw_products: DataFrame) -> DataFrame:
    """Keep the first row in file order for each non-null product ID."""
    return first_per_group(
        raw_products.filter(F.col("product_id").isNotNull()), ["product_id"], ["row_no"]
    )


def filter_valid_products(parsed_products: DataFrame) -> DataFrame:
    """Keep rows that have all required fields and a positive price."""
    return parsed_products.dropna(subset=list(REQUIRED_FIELDS)).filter(
        F.col("list_price") > 0
    )


def normalize_labels(products: DataFrame) -> DataFrame:
    """Strip and title-case names, categories and subcategories."""
    return products.withColumns(
        {name: title_case(strip(name)) for name in LABEL_FIELDS}
    )


def clean_products(raw_products: DataFrame) -> DataFrame:
    """Deduplicate, parse, validate and normalize products. A product is dropped if its first row is invalid."""
    return normalize_labels(
        filter_valid_products(parse_raw_columns(deduplicate_products(raw_products)))
    ).drop("bad_cells")


def get_validation_results(raw_products: DataFrame) -> DataFrame:
    """Return a `verdict` for each row: 'ok', or the reason `clean_products` drops it."""
    missing_field = F.coalesce(
        *(F.when(F.col(name).isNull(), name) for name in REQUIRED_FIELDS)
    )
    checked = parse_raw_columns(raw_products).select(
        "row_no", "product_id", "list_price", missing_field.alias("missing_field")
    )
    return with_group_aggregate(
        checked, ["product_id"], "row_no", "first_row_no", F.min, F.col("row_no")
    ).select(
        "row_no",
        "product_id",
        "first_row_no",
        "missing_field",
        F.when(F.col("row_no") > F.col("first_row_no"), "duplicate")
        .when(F.col("missing_field").isNotNull(), "missing_field")
        .when(F.col("list_price") <= 0, "bad_price")
        .otherwise("ok")
        .alias("verdict"),
    )


def with_price_cost_ratio(products: DataFrame) -> DataFrame:
    """Add the price-to-cost ratio, treating a cost of 0 as 1. No-op if either column is missing."""
    if not {"list_price", "standard_cost"} <= set(products.columns):
        return products
    cost = F.col("standard_cost").cast("double")
    ratio = F.col("list_price").cast("double") / F.when(cost == 0, 1.0).otherwise(cost)
    return products.withColumn("price_cost_ratio", ratio)


def build_narrowing_report(
    products: DataFrame, target_types: Mapping[str, str] = FULL_NARROWING
) -> DataFrame:
    """Report whether each listed column can be downcast to its target, `int` or `float`. Skips absent columns."""
    column_stats = (
        F.struct(
            F.lit(name),
            F.lit(target_type),
            F.count_if(F.isnull(name)),
            F.count_if(_cast_fails(F.col(name), target_type)),
        )
        for name, target_type in target_types.items()
        if name in products.columns
    )
    report_schema = (
        "column_name string, target_type string, null_count bigint, failed_count bigint"
    )
    report = products.agg(
        F.array(*column_stats).cast(f"array<struct<{report_schema}>>").alias("outcomes")
    )
    return report.select(F.inline("outcomes")).withColumn(
        "narrowed", F.col("failed_count") == 0
    )


def narrow_types(
    products: DataFrame, target_types: Mapping[str, str] = FULL_NARROWING
) -> DataFrame:
    """Downcast the listed columns, leaving a column unchanged if any of its values fails to convert."""
    convertible = (
        build_narrowing_report(products, target_types).filter("narrowed").collect()
    )
    return products.withColumns(
        {
            row.column_name: F.col(row.column_name).cast(row.target_type)
            for row in convertible
        }
    )


def _cast_fails(value: Column, target_type: str) -> Column:
    if target_type == "int":
        return value.try_cast("int").isNull()
    if target_type == "float":
        return F.abs(value.cast("float")) == float("inf")
    raise ValueError(f"Columns narrow to int or float, not to {target_type}.")
