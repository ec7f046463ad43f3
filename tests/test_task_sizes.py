"""Tests that shuffle partition counts scale with input size, keeping tasks bounded and results unchanged."""

import re
from datetime import datetime

import pytest

from tests.support import assert_matches_sql, create_df, get_physical_plan, values
from tillwright.plans.sales_refresh import SalesLedger
from tillwright.queries import catalog, warehouse
from tillwright.session import HOT_KEY_ROWS, TASK_ROWS
from tillwright.sources.tables import Tables

ROWS_PER_TASK = 400


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure(TASK_ROWS, ROWS_PER_TASK)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test."""
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(get_physical_plan(df)) or original_write(df)),
    )
    return plans


@pytest.fixture
def line_count(spark, tiny_tables) -> int:
    return Tables(spark, tiny_tables)["order_detail"].count()


def min_shuffle_capacity(plans: list[str], *keys: str) -> int:
    """Return the row capacity (partitions * ROWS_PER_TASK) of the smallest shuffle on the given keys."""
    shuffle_pattern = (
        r"hashpartitioning\(" + "".join(rf"{key}#\w+, " for key in keys) + r"(\d+)\)"
    )
    return ROWS_PER_TASK * min(map(int, re.findall(shuffle_pattern, "".join(plans))))


def test_catalog_export_joins_and_aggregates_sales_in_bounded_tasks(
    spark, tiny_tables, written_plans, line_count
):
    assert_matches_sql(
        warehouse.catalog_export(spark, tiny_tables), "catalog_export", tiny_tables
    )
    assert min_shuffle_capacity(written_plans, "order_id") >= line_count


def test_full_refresh_joins_and_aggregates_sales_in_bounded_tasks(
    spark, tiny_tables, written_plans, line_count
):
    published_df = catalog.warehouse_to_search_index(spark, tiny_tables)
    assert_matches_sql(published_df, "warehouse_to_search_index", tiny_tables)
    assert min_shuffle_capacity(written_plans, "order_id") >= line_count


def test_product_catalog_joins_and_aggregates_sales_in_bounded_tasks(
    spark, tiny_tables, line_count
):
    products_df = warehouse.product_catalog(spark, tiny_tables)
    assert (
        min_shuffle_capacity([get_physical_plan(products_df)], "order_id") >= line_count
    )
    assert_matches_sql(products_df, "product_catalog", tiny_tables)


def test_sales_history_avoids_per_order_aggregation(spark, tiny_tables, line_count):
    history_df = warehouse.sales_history(spark, tiny_tables)
    plan = get_physical_plan(history_df)
    assert (
        min_shuffle_capacity([plan], "order_id") >= line_count
        and plan.count("Exchange") == 3
    )
    assert not re.search(r"Aggregate\(keys?=\[[^\]]*order_id", plan)
    assert_matches_sql(history_df, "sales_history", tiny_tables)


@pytest.mark.parametrize("hot_rows", [HOT_KEY_ROWS.default, 100])
def test_bought_together_partitions_scale_with_pair_count(
    spark, configure, tiny_tables, written_plans, hot_rows
):
    configure(HOT_KEY_ROWS, hot_rows)
    assert_matches_sql(
        warehouse.bought_together(spark, tiny_tables), "bought_together", tiny_tables
    )
    baskets_df = (
        warehouse.sales_lines(spark, tiny_tables)
        .filter("quantity > 0")
        .select("order_id", "product_id")
    )
    pair_count = sum(
        size * (size - 1)
        for _, size in baskets_df.distinct().groupBy("order_id").count().collect()
    )
    assert min_shuffle_capacity(written_plans, "product_id", "salt") >= pair_count


def test_incremental_merge_deduplicates_orders_in_bounded_tasks(
    spark, tmp_path, written_plans
):
    order_count = 10 * ROWS_PER_TASK
    headers_df = create_df(
        spark,
        "order_header",
        [(order_id, datetime(2025, 1, 1)) for order_id in range(order_count)],
    )
    lines_df = create_df(
        spark,
        "order_detail",
        [{"line_id": i, "order_id": i, "product_id": 7} for i in range(order_count)],
    )
    ledger = SalesLedger(spark, str(tmp_path))
    for load_no in range(2):
        ledger.merge(lines_df, headers_df, load_no)
    assert values(ledger.totals.read(), "order_count", "line_count") == [
        (order_count, 2 * order_count)
    ]
    assert min_shuffle_capacity(written_plans, "order_id") >= 2 * order_count
    assert (
        min_shuffle_capacity(written_plans, "product_id", "order_id") >= 2 * order_count
    )


@pytest.mark.parametrize(
    ("hot_rows", "salt"), [(HOT_KEY_ROWS.default, []), (100, ["_*salt"])]
)
def test_monthly_sales_are_aggregated_in_bounded_tasks(
    spark, configure, tiny_tables, line_count, hot_rows, salt
):
    configure(HOT_KEY_ROWS, hot_rows)
    monthly_df = warehouse.monthly_category_sales(spark, tiny_tables)
    plans = [get_physical_plan(monthly_df)]
    assert min_shuffle_capacity(plans, "product_id", *salt) >= line_count
    assert (
        min_shuffle_capacity(plans, "month", "order_id", "product_id", "salt")
        >= 2 * line_count
    )
    assert_matches_sql(monthly_df, "monthly_category_sales", tiny_tables)
