"""Test the query plan properties that keep queries efficient on large tables."""

import re

import pytest

from tests.support import get_physical_plan
from tillwright.operators.sessions import build_chat_order_lines
from tillwright.queries import catalog, orders, warehouse
from tillwright.sources.tables import Tables


@pytest.fixture(autouse=True)
def large_table_plans(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)


def shuffle_keys(plan: str) -> list[str]:
    return sorted(re.findall(r"Exchange \w+\((\w+)#", plan))


def test_sales_history_shuffles_lines_once_and_pushes_down_date_filter(
    spark, tiny_tables
):
    plan = get_physical_plan(warehouse.sales_history(spark, tiny_tables))
    assert shuffle_keys(plan) == ["order_id", "order_id", "product_id"]
    assert (
        "GreaterThanOrEqual(order_date,2013-01-01T00:00)" in plan
        and "loaded_at" not in plan
    )


def test_session_replay_shuffles_once_and_parses_each_command_once(spark, tiny_tables):
    plan = get_physical_plan(
        build_chat_order_lines(Tables(spark, tiny_tables)["chat_commands"])
    )
    assert shuffle_keys(plan) == ["session_id"] and plan.count("parseJson") == 1


def test_order_json_is_parsed_once_and_pruned_when_unused(spark, tiny_tables):
    assert (
        get_physical_plan(orders.order_lines(spark, tiny_tables)).count("parseJson")
        == 1
    )
    assert "order_json" not in get_physical_plan(orders.order_stats(spark, tiny_tables))


def test_category_members_prunes_embedding_column(spark, tiny_tables):
    assert "embedding" not in get_physical_plan(
        catalog.category_members(spark, tiny_tables)
    )


@pytest.mark.parametrize(
    "name", ["discount_band_breaches", "monthly_category_sales", "order_reach_approx"]
)
def test_sales_reports_sample_only_order_detail_to_detect_hot_keys(
    spark, tiny_tables, monkeypatch, name
):
    dataframe_cls = type(spark.range(0))
    sampled_dfs = []
    original_sample = dataframe_cls.sample
    monkeypatch.setattr(
        dataframe_cls,
        "sample",
        lambda df, *args, **kwargs: sampled_dfs.append(df)
        or original_sample(df, *args, **kwargs),
    )
    getattr(warehouse, name)(spark, tiny_tables)
    assert [
        [path.rpartition("/")[2] for path in df.inputFiles()] for df in sampled_dfs
    ] == [["order_detail.parquet"]]
