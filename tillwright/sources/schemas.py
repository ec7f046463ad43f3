"""Declared schemas of the input tables. The first column of each table is its key."""

from pyspark.sql.types import StructType

WAREHOUSE_TABLES = {
    "product": """
        product_id bigint, product_code string, product_name string, subcategory_id bigint,
        color string, size string, size_unit_code string, weight double,
        product_line string, product_class string, style string,
        standard_cost decimal(19,4), list_price decimal(19,4), make_flag boolean,
        days_to_manufacture int, reorder_point int, safety_stock int,
        sell_start timestamp_ntz, sell_end timestamp_ntz, discontinued_at timestamp_ntz""",
    "product_subcategory": "subcategory_id bigint, category_id bigint, subcategory string",
    "product_category": "category_id bigint, category string",
    "unit_measure": "size_unit_code string, size_unit string",
    "product_inventory": "product_id bigint, location_id bigint, quantity int",
    "order_header": "order_id bigint, order_date timestamp_ntz",
    "order_detail": """
        line_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(19,4),
        discount decimal(5,4), line_total decimal(28,6), loaded_at timestamp_ntz""",
}

HIT_STRUCT = "struct<item_id: bigint, name: string, price: decimal(19,4), stock: bigint, color: string, size: string>"

SHOP_TABLES = {
    "catalog_feed": """
        row_no bigint, product_id bigint, product_code string, product_name string, category string,
        subcategory string, color string, size string, standard_cost string, list_price string,
        margin_pct string, stock string, units_sold string, sales_class string, priority_score string""",
    "product_store": """
        item_id bigint, product_id bigint, product_code string, product_name string, category string,
        subcategory string, list_price decimal(19,4), stock bigint, color string, size string,
        embedding array<float>""",
    "search_requests": """
        query_id bigint, asked_at timestamp_ntz, query_text string, top_k int, text_vector array<float>""",
    "chat_commands": f"""
        command_id bigint, session_id bigint, ts timestamp_ntz, received_at timestamp_ntz,
        tool string, arguments string, hits array<{HIT_STRUCT}>""",
    "order_writes": """
        write_id bigint, order_id string, customer_name string, customer_phone string,
        customer_email string, customer_address string, total_amount decimal(28,4), total_items int,
        status string, created_at timestamp_ntz, order_json string""",
    "catalog_vectors": "product_id bigint, text_vector array<float>",
    "command_vectors": "command_id bigint, text_vector array<float>",
}

TABLES = WAREHOUSE_TABLES | SHOP_TABLES


def get_table_schema(table_name: str) -> StructType:
    return StructType.fromDDL(TABLES[table_name])
