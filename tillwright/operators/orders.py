"""Build and parse stored orders, each consisting of nine flat fields and a JSON document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.json_values import (
    allow_duplicate_json_keys,
    parse_wrapped_json,
    unwrap_json_object,
    get_json_field,
    cast_json_value,
)
from tillwright.functions.numbers import AMOUNT_TYPE, PRICE_TYPE, zero_if_null
from tillwright.functions.text import fill_not_available
from tillwright.functions.times import ISO_SECONDS_LENGTH, format_iso_seconds
from tillwright.operators.ranking import first_per_group

ORDER_PREFIX = "ORD-"

ORDER_FIELDS = (
    "order_id",
    "customer_name",
    "customer_phone",
    "customer_email",
    "customer_address",
    "total_amount",
    "total_items",
    "status",
    "created_at",
    "order_json",
)
ITEM_FIELDS = {
    "item_id": "bigint",
    "name": "string",
    "color": "string",
    "size": "string",
    "price": PRICE_TYPE,
    "quantity": "bigint",
    "subtotal": AMOUNT_TYPE,
}

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def get_current_orders(writes: DataFrame) -> DataFrame:
    """Deduplicate writes by order, keeping the one with the highest `write_id`."""
    return first_per_group(writes, ["order_id"], [F.desc("write_id")])


def filter_confirmed_orders(orders: DataFrame) -> DataFrame:
    """Filter out drafts and other records whose ID lacks the order prefix."""
    return orders.filter(F.col("order_id").startswith(ORDER_PREFIX))


def customer_key(name: Column | str) -> Column:
    """Lowercase the name and replace spaces with underscores."""
    return F.translate(F.lower(name), " ", "_")


def assemble_orders(lines: DataFrame, seller_contact: str) -> DataFrame:
    """Aggregate new order lines into one row per order with its flat fields, JSON document and `session_id`."""
    header_cols = [
        name for name in lines.columns if name != "line_no" and name not in ITEM_FIELDS
    ]
    numbered_items = F.collect_list(
        F.struct("line_no", F.struct(*ITEM_FIELDS).alias("item"))
    )
    orders = lines.groupBy(*header_cols).agg(
        F.sort_array(numbered_items)["item"].alias("items")
    )
    null_string = F.lit(None).cast("string")
    customer = F.struct(
        F.col("customer_name").alias("name"),
        F.col("customer_phone").alias("phone"),
        null_string.alias("email"),
        null_string.alias("address"),
        "collected_at",
    )
    document = F.struct(
        "order_id",
        customer.alias("customer"),
        "items",
        "total_items",
        "total_amount",
        "currency",
        "status",
        "created_at",
        F.lit(seller_contact).alias("seller_contact"),
    )
    return orders.withColumns(
        {
            "customer_email": F.lit(""),
            "customer_address": F.lit(""),
            "order_json": F.to_json(document, _JSON_OPTIONS),
        }
    ).select(*ORDER_FIELDS, "session_id")


def with_document(orders: DataFrame) -> DataFrame:
    """Parse `order_json` into `document` (null if invalid) and add its `items` as an array of variants."""
    # The generator blocks predicate pushdown, which would otherwise repeat the parsing in every downstream filter.
    parsed = allow_duplicate_json_keys(orders).withColumn(
        "document", F.explode_outer(F.array(parse_wrapped_json("order_json")))
    )
    unwrapped = parsed.withColumn("document", unwrap_json_object("document"))
    return unwrapped.withColumn(
        "items", F.col("document")["items"].try_cast("array<variant>")
    )


def document_values() -> dict[str, Column]:
    """Return display columns from the document added by `with_document`, treating wrongly typed values as missing."""
    document = F.col("document")
    return _display_columns(
        name=cast_json_value(get_json_field(document["customer"], "name"), "string"),
        phone=cast_json_value(get_json_field(document["customer"], "phone"), "string"),
        item_count=F.array_size("items"),
        amount=cast_json_value(document["total_amount"], AMOUNT_TYPE),
        status=cast_json_value(document["status"], "string"),
        created=F.substring(
            cast_json_value(document["created_at"], "string"), 1, ISO_SECONDS_LENGTH
        ),
    )


def flat_values() -> dict[str, Column]:
    """Return display columns from the flat fields, with the same keys as `document_values`."""
    return _display_columns(
        name=F.col("customer_name"),
        phone=F.col("customer_phone"),
        item_count=F.col("total_items"),
        amount=F.col("total_amount"),
        status=F.col("status"),
        created=format_iso_seconds(F.col("created_at")),
    )


def item_value(item: Column, field: str) -> Column:
    """Extract a typed field from an element of `items`, filling missing strings with a placeholder."""
    value = cast_json_value(get_json_field(item, field), ITEM_FIELDS[field])
    return fill_not_available(value) if ITEM_FIELDS[field] == "string" else value


def order_summaries(orders: DataFrame) -> DataFrame:
    """Summarize each order from its document if valid, or else its flat fields. `source` records which was used."""
    summary_cols = _summary_columns()
    return (
        with_document(orders)
        .withColumns(summary_cols)
        .select("order_id", *summary_cols)
    )


def order_details(orders: DataFrame) -> DataFrame:
    """Like `order_summaries`, with one row per item and the customer's email (null if empty)."""
    document_email = cast_json_value(
        get_json_field(F.col("document")["customer"], "email"), "string"
    )
    email = F.when(F.isnotnull("document"), document_email).otherwise(
        F.col("customer_email")
    )
    columns = _summary_columns() | {"customer_email": F.nullif(email, F.lit(""))}
    return explode_items(with_document(orders).withColumns(columns)).select(
        "order_id", "line_no", *columns, *ITEM_FIELDS
    )


def explode_items(parsed_orders: DataFrame) -> DataFrame:
    """Explode `items` into rows with typed fields and a 1-based `line_no`. Orders without items get a single line 0."""
    exploded = parsed_orders.select(
        "*", F.posexplode_outer("items").alias("line_no", "item")
    )
    fields = {
        field: F.when(F.isnotnull("line_no"), item_value(F.col("item"), field))
        for field in ITEM_FIELDS
    }
    return exploded.withColumns(
        fields | {"line_no": zero_if_null(F.col("line_no") + 1)}
    )


def extract_order_lines(orders: DataFrame) -> DataFrame:
    """Extract numbered lines from orders with a valid document. Amounts are returned as stored, never recomputed."""
    valid_orders = (
        with_document(orders)
        .filter(F.isnotnull("document"))
        .withColumns(document_values())
    )
    return explode_items(valid_orders).select(
        "order_id",
        "line_no",
        "customer_name",
        "customer_phone",
        *ITEM_FIELDS,
        "total_amount",
        "status",
        "created_text",
    )


def extract_chat_order_lines(orders: DataFrame) -> DataFrame:
    """Extract the lines of stored orders placed in a shopper session. This is the inverse of `assemble_orders`."""
    chat_orders = with_document(orders.filter(F.isnotnull("session_id")))
    return explode_items(
        chat_orders.withColumn(
            "currency", cast_json_value(F.col("document")["currency"], "string")
        )
    ).select(
        "order_id",
        "line_no",
        "session_id",
        "created_at",
        "customer_name",
        "customer_phone",
        *ITEM_FIELDS,
        "total_items",
        "total_amount",
        "currency",
        "status",
    )


def _summary_columns() -> dict[str, Column]:
    is_valid = F.isnotnull("document")
    flat = flat_values()
    values = {
        name: F.when(is_valid, value).otherwise(flat[name])
        for name, value in document_values().items()
    }
    return {"source": F.when(is_valid, "document").otherwise("flat"), **values}


def _display_columns(
    name: Column,
    phone: Column,
    item_count: Column,
    amount: Column,
    status: Column,
    created: Column,
) -> dict[str, Column]:
    return {
        "customer_name": fill_not_available(name),
        "customer_phone": fill_not_available(phone),
        "item_count": zero_if_null(item_count),
        "total_amount": zero_if_null(amount),
        "status": fill_not_available(F.upper(status)),
        "created_text": fill_not_available(created),
    }
