"""Test shuffle behavior and edge cases of the monthly sales report."""

from datetime import date, datetime

import pytest

from tests.support import create_df, get_physical_plan, values
from tillwright.operators import sales_reports
from tillwright.queries import warehouse
from tillwright.session import HOT_KEY_ROWS, TASK_ROWS

LINES_SCHEMA = "order_id bigint, order_date timestamp_ntz, product_id bigint, quantity int, line_total decimal(28,6)"
PRODUCTS_SCHEMA = "product_id bigint, category string"
JANUARY = datetime(2025, 1, 9)
FEBRUARY = datetime(2025, 2, 9)


def create_sales_lines_df(spark, rows):
    return create_df(
        spark,
        f"line_id bigint, {LINES_SCHEMA}",
        [(line_id, *row) for line_id, row in enumerate(rows)],
    )


def test_only_hot_products_add_shuffle_rows_beyond_the_order_rows(spark, monkeypatch):
    shuffled_dfs = []
    monkeypatch.setattr(
        sales_reports, "in_bounded_tasks", lambda df, *_: shuffled_dfs.append(df) or df
    )
    lines = create_sales_lines_df(
        spark,
        [
            (order_id, JANUARY, product_id, 1, 2)
            for order_id in range(50)
            for product_id in (7, 8)
        ],
    )
    monthly_sales = sales_reports.monthly_category_sales(
        lines, create_df(spark, PRODUCTS_SCHEMA, [(7, "a"), (8, "a")]), [7]
    )
    assert values(
        monthly_sales, "order_count", "product_count", "units_sold", "revenue"
    ) == [(50, 2, 100, 200)]
    assert values(shuffled_dfs[0], "product_id", "salt") == [(None, None)] * 100 + [
        (7, salt) for salt in range(4)
    ]


@pytest.mark.parametrize("hot_rows", [HOT_KEY_ROWS.default, 100])
def test_product_count_reuses_join_partitioning_and_line_id_is_pruned(
    spark, configure, tiny_tables, hot_rows
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(HOT_KEY_ROWS, hot_rows)
    configure(TASK_ROWS, 400)
    plan = get_physical_plan(warehouse.monthly_category_sales(spark, tiny_tables))
    assert (
        plan.count("Exchange hashpartitioning(product_id") == 2
        and "line_id" not in plan
    )


@pytest.mark.parametrize("best_sellers", [[], [7, 9]])
def test_handles_null_keys_duplicate_products_and_empty_input(spark, best_sellers):
    products = create_df(
        spark,
        PRODUCTS_SCHEMA,
        [(7, "a"), (7, "a"), (7, "b"), (8, None), (8, "N/A"), (None, "c")],
    )
    january_rows = [
        (1, JANUARY, 7, 1, 2),
        (1, JANUARY, 7, 1, 2),
        (None, JANUARY, 7, None, None),
        (2, JANUARY, None, 3, 4),
    ]
    lines = create_sales_lines_df(
        spark,
        [
            *january_rows,
            (3, FEBRUARY, 8, -1, -1),
            (3, FEBRUARY, 9, None, None),
            (4, None, 9, 1, 1),
        ],
    )
    assert values(
        sales_reports.monthly_category_sales(lines, products, best_sellers), "*"
    ) == [
        ("N/A", None, 1, 1, 1, 1, None),
        ("N/A", date(2025, 1, 1), 1, 0, 3, 4, None),
        ("N/A", date(2025, 2, 1), 1, 2, -2, -2, -6),
        ("a", date(2025, 1, 1), 1, 1, 4, 8, None),
        ("b", date(2025, 1, 1), 1, 1, 2, 4, None),
    ]
    assert (
        values(
            sales_reports.monthly_category_sales(
                create_sales_lines_df(spark, []), products, best_sellers
            ),
            "*",
        )
        == []
    )


def test_hot_key_salt_count_scales_with_task_count(spark, configure):
    configure(TASK_ROWS, 50)
    lines = create_sales_lines_df(
        spark, [(order_id, JANUARY, 7, 1, 2) for order_id in range(500)]
    )
    products = create_df(spark, PRODUCTS_SCHEMA, [(7, "a")])
    joined = sales_reports.salted_join(
        lines, products, "product_id", "order_id", hot=[7], size=500, keep_salt="salt"
    )
    assert max(count for _, count in joined.groupBy("salt").count().collect()) < 25
