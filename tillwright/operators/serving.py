"""Build, index and update the product records served by search.

A row in the store counts as a product record only if its `product_id` is non-null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.ranking import number_rows
from tillwright.operators.skew import with_group_size

RECORD_FIELDS = (
    "product_code",
    "product_name",
    "category",
    "subcategory",
    "list_price",
    "stock",
    "color",
    "size",
)
SERVING_SCHEMA = """
    item_id bigint, product_id bigint, product_code string, product_name string, category string,
    subcategory string, list_price decimal(19,4), stock bigint, margin_pct double, description string,
    color string, size string, sales_class string"""


def get_product_records(store: DataFrame) -> DataFrame:
    return store.filter(F.col("product_id").isNotNull())


def with_item_ids(products: DataFrame, start: int = 0) -> DataFrame:
    """Assign sequential item IDs in source file order. Search hits and carts reference products by these IDs."""
    return number_rows(products, ["row_no"], "item_id", start)


def item_id_map(records: DataFrame) -> DataFrame:
    return records.select("item_id", "product_id", "product_name", "description")


def list_category_members(store: DataFrame) -> DataFrame:
    """List the members of each category and subcategory, one row per member because a category can be very large."""
    members = (
        get_product_records(store)
        .unpivot("item_id", ["category", "subcategory"], "facet", "label")
        .dropna()
    )
    counted = with_group_size(members, ["facet", "label"], "item_id", "member_count")
    return counted.select("facet", "item_id", "label", "member_count")


def rank_products_by_price(store: DataFrame) -> DataFrame:
    """Rank records by ascending list price, excluding those without a price."""
    priced = (
        get_product_records(store)
        .select("item_id", "product_id", "list_price")
        .dropna()
    )
    ranked = number_rows(priced, ["list_price", "item_id"], "position", start=1)
    return ranked.select("item_id", "position", "product_id", "list_price")


def find_missing_items(store: DataFrame) -> DataFrame:
    """Return the item IDs in [0, row count) that are missing from the store or have no product record."""
    expected = store.sparkSession.range(store.count()).toDF("item_id")
    actual = store.select(
        "item_id", F.col("product_id").isNotNull().alias("has_record")
    )
    problem = F.when(F.col("has_record").isNull(), "no_row").when(
        ~F.col("has_record"), "no_record"
    )
    return (
        expected.join(actual, "item_id", "left")
        .select("item_id", problem.alias("problem"))
        .dropna()
    )


def diff_records(store: DataFrame, products: DataFrame) -> DataFrame:
    """Diff the store's records against the cleaned `products`, returning an `action` with `old` and `new` values.

    Each product keeps its lowest item ID, and its duplicate records are marked for deletion. New products
    get IDs above the store's current maximum, in source file order.
    """
    fields = F.struct(*RECORD_FIELDS)
    records = get_product_records(store).select(
        "item_id", "product_id", fields.alias("old")
    )
    min_item_ids = records.groupBy("product_id").agg(F.min("item_id").alias("item_id"))
    incoming = products.select("product_id", "row_no", fields.alias("new")).join(
        min_item_ids, "product_id", "left"
    )

    max_item_id = store.agg(F.max("item_id")).first()[0]
    inserts = with_item_ids(
        incoming.filter(F.col("item_id").isNull()),
        0 if max_item_id is None else max_item_id + 1,
    )
    # Join on item_id rather than product_id, since a product can have any number of records.
    compared = records.join(
        incoming.select("item_id", "new").dropna(subset=["item_id"]), "item_id", "left"
    )
    action = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("update")
    )
    return compared.unionByName(
        inserts.drop("row_no"), allowMissingColumns=True
    ).withColumn("action", action)


def summarize_changes(changes: DataFrame) -> DataFrame:
    return changes.select(
        "item_id",
        "product_id",
        "action",
        F.col("old.list_price").alias("old_price"),
        "new.list_price",
        F.col("old.stock").alias("old_stock"),
        "new.stock",
    )


def apply_changes(store: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the output of `diff_records` to the store, leaving its other columns unchanged.

    A deleted record remains as a tombstone row with a null `product_id`, so its item ID is never reused.
    """
    active_records = changes.filter(F.col("action") != "delete").select(
        "item_id", "product_id", "new.*"
    )
    return (
        store.drop("product_id", *RECORD_FIELDS)
        .join(active_records, "item_id", "full")
        .select(*store.columns)
    )
