"""Tests that skew-aware operators match their standard equivalents and spread hot keys across partitions."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, create_df, get_physical_plan, values
from tillwright.cli import QUERIES
from tillwright.operators.ranking import number_rows, top_per_group
from tillwright.operators.sequences import (
    first_non_null,
    apply_ordered_steps,
    last_non_null,
    with_running_aggregates,
    total,
)
from tillwright.operators.skew import (
    has_at_most_rows,
    find_hot_keys,
    salted_join,
    with_group_size,
)
from tillwright.session import BROADCAST_ROWS, HOT_KEY_ROWS, SUMMARY_ROWS

SKEWED_ROWS = [(row_id, 0 if row_id % 3 == 0 else row_id % 40) for row_id in range(600)]


@pytest.fixture
def skewed(spark, configure):
    configure(HOT_KEY_ROWS, 50)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return create_df(spark, "id bigint, key bigint", SKEWED_ROWS)


def count_hot_key_partitions(df) -> int:
    return len(
        {
            partition_id
            for key, partition_id in df.select("key", F.spark_partition_id()).collect()
            if key == 0
        }
    )


def test_row_limit_check_and_hot_key_detection(skewed):
    assert has_at_most_rows(skewed, 600) and not has_at_most_rows(skewed, 599)
    assert find_hot_keys(skewed, "key") == [0]


def test_default_hot_key_threshold_flags_only_keys_that_cause_stragglers(spark):
    keys_df = spark.range(6_000_000).selectExpr(
        "case when id % 3 = 0 then 0 when id % 30 = 1 then 1 else id end as key"
    )
    assert find_hot_keys(keys_df, "key") == [0]
    assert (
        find_hot_keys(keys_df.limit(1000), "key")
        == find_hot_keys(keys_df.limit(0), "key")
        == []
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = create_df(
        spark,
        "key bigint, label string",
        [(0, "a"), (0, "b"), (1, "c"), (99, "d"), (None, "e")],
    )
    salted_df = salted_join(skewed, lookup_df, "key", "id", how)
    assert values(salted_df, "id", "label") == values(
        skewed.join(lookup_df, "key", how), "id", "label"
    )
    assert count_hot_key_partitions(salted_df) > 1


def test_group_sizes_are_correct_when_hot_key_spans_partitions(skewed):
    expected_sizes = Counter(key for _, key in SKEWED_ROWS)
    result_df = with_group_size(skewed, ["key"], "id", "size")
    assert values(result_df, "id", "size") == [
        (row_id, expected_sizes[key]) for row_id, key in SKEWED_ROWS
    ]
    assert count_hot_key_partitions(result_df.filter("size > 0")) > 1


def test_rows_are_numbered_across_partitions(skewed):
    numbered_df = number_rows(skewed, [F.desc("key"), "id"], "position", start=5)
    sorted_rows = sorted(SKEWED_ROWS, key=lambda row: (-row[1], row[0]))
    assert values(numbered_df, "position", "id") == [
        (position, row[0]) for position, row in enumerate(sorted_rows, start=5)
    ]
    assert len(numbered_df.inputFiles()) > 1
    assert number_rows(skewed.limit(0), ["id"], "position").count() == 0


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 2, Partial" in get_physical_plan(
        top_per_group(skewed, ["key"], ["id"], 2)
    )


def test_running_aggregates_carry_over_between_slices(spark, configure):
    configure(HOT_KEY_ROWS, 50)
    rng = random.Random(3)
    rows = [
        (key, row_id, row_id // 150 % 2, rng.choice([None] * 12 + [-2, 5, 7]))
        for row_id, key in SKEWED_ROWS
    ]

    def add_aggregates(df):
        aggregates = {
            "sum": total("x"),
            "first": first_non_null("x"),
            "last": last_non_null("x"),
            "before": last_non_null("x", False),
        }
        return with_running_aggregates(df, ["key", "lane"], ["id"], **aggregates)

    events_df = create_df(
        spark, "key bigint, id bigint, lane int, x int", rows + rows[:90]
    )
    result_df = apply_ordered_steps(
        events_df, "key", ["id"], [add_aggregates], drop_copies=True
    )

    expected, history_by_group = [], defaultdict(list)
    for key, row_id, subgroup, value in rows:
        history = history_by_group[key, subgroup]
        previous = history[-1] if history else None
        history += [] if value is None else [value]
        expected.append(
            (
                row_id,
                sum(history),
                history[0] if history else None,
                history[-1] if history else None,
                previous,
            )
        )
    assert values(result_df, "id", "sum", "first", "last", "before") == expected
    assert "_slice" in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "name",
    [
        "discount_band_breaches",
        "monthly_category_sales",
        "sales_velocity",
        "description_search",
        "command_columns",
        "order_lookup",
        "orders_by_customer",
        "customer_identities",
    ],
)
def test_queries_match_reference_sql_with_low_skew_thresholds(
    spark, configure, tiny_tables, name
):
    for setting in (BROADCAST_ROWS, HOT_KEY_ROWS, SUMMARY_ROWS):
        configure(setting, 1 if name in ("order_lookup", "customer_identities") else 3)
    assert_matches_sql(QUERIES[name](spark, tiny_tables), name, tiny_tables)
