"""Test scan counts and edge cases when merging a batch of order lines into the sales ledger."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, get_physical_plan, values
from tillwright.plans.sales_refresh import SalesLedger
from tillwright.session import TASK_ROWS

DAY = datetime(2025, 1, 1)


def load(spark, *pairs: tuple):
    """Create an order_detail DataFrame from (order_id, product_id) pairs."""
    return create_df(
        spark,
        "order_detail",
        [
            {"order_id": order_id, "product_id": product_id}
            for order_id, product_id in pairs
        ],
    )


def test_batch_is_scanned_once_for_key_range_and_once_for_join(spark, tmp_path):
    headers = create_df(
        spark, "order_header", [(order_id, DAY) for order_id in range(10)]
    )
    details = load(spark, *((order_id, 7) for order_id in range(10)))
    ledger = SalesLedger(spark, str(tmp_path))
    ledger.merge(details.filter(F.col("order_id") < 5), headers, 0)

    rows_read = spark.sparkContext.accumulator(0)
    ledger.merge(
        details.rdd.map(lambda row: rows_read.add(1) or row).toDF(details.schema),
        headers,
        1,
    )
    assert rows_read.value == 2 * 10
    assert values(ledger.totals.read(), "order_count", "line_count") == [(10, 15)]


@pytest.mark.parametrize("task_rows", [TASK_ROWS.default, 2], ids=["small", "large"])
def test_orders_are_counted_once_despite_duplicate_late_and_missing_headers(
    spark, configure, tmp_path, task_rows
):
    configure(TASK_ROWS, task_rows)
    headers = [(1, DAY), (1, DAY), (3, None), (None, DAY)]
    details = load(
        spark, (1, 7), (1, 7), (2, 7), (3, 7), (None, 7), (1, None), (1, None)
    )
    ledger = SalesLedger(spark, str(tmp_path))
    columns = "product_id", "order_count", "line_count"

    ledger.merge(details, create_df(spark, "order_header", headers), 0)
    assert values(ledger.totals.last_written(), *columns) == [(None, 1, 4), (7, 1, 4)]
    # The header for order 2 arrives late. A null product_id never matches a stored row.
    ledger.merge(details, create_df(spark, "order_header", [*headers, (2, DAY)]), 1)
    assert values(ledger.totals.last_written(), *columns) == [(None, 1, 4), (7, 2, 9)]
    ledger.merge(load(spark), create_df(spark, "order_header", headers), 2)
    assert values(ledger.totals.read(), *columns) == [(7, 2, 9)]


def test_merge_leaves_no_persisted_rdds(spark, tmp_path):
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    rdd_ids_before = set(get_persistent_rdds())
    SalesLedger(spark, str(tmp_path)).merge(
        load(spark, (1, 7)), create_df(spark, "order_header", [(1, DAY)]), 0
    )
    assert set(get_persistent_rdds()) <= rdd_ids_before


@pytest.mark.parametrize(
    ("step", "passes"), [(1, 1), (10**15, 2)], ids=["close", "far apart"]
)
def test_headers_are_counted_only_when_order_ids_are_sparse(
    spark, tmp_path, step, passes
):
    order_ids = range(0, 10 * step, step)
    rows_read = spark.sparkContext.accumulator(0)
    headers = create_df(
        spark, "order_header", [(order_id, DAY) for order_id in order_ids]
    )
    instrumented_headers = headers.rdd.map(lambda row: rows_read.add(1) or row).toDF(
        headers.schema
    )
    ledger = SalesLedger(spark, str(tmp_path))
    ledger.merge(
        load(spark, *((order_id, 7) for order_id in order_ids)), instrumented_headers, 0
    )
    assert rows_read.value == passes * 10
    assert values(ledger.totals.read(), "order_count") == [(10,)]


def test_stored_totals_are_scanned_once(spark, tmp_path):
    totals = SalesLedger(spark, str(tmp_path)).totals
    updates = create_df(spark, totals.schema, [{"product_id": 7}])
    for batch_id in range(2):
        totals.upsert(updates, batch_id)
    assert (
        get_physical_plan(totals.read()).count("FileScan")
        == get_physical_plan(totals.read(keys=updates)).count("FileScan")
        == 1
    )
