"""Tests for stored orders. All customer details and phone numbers are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from tests.support import create_df, records, values, write_tables
from tillwright.operators import order_reports, orders
from tillwright.operators.customers import customer_identities
from tillwright.queries.orders import store_audit
from tillwright.session import SUMMARY_ROWS


def write(write_id: int, order_id: str, day: int | None = 1, **fields) -> dict:
    return {
        "write_id": write_id,
        "order_id": order_id,
        "created_at": day and datetime(2025, 1, day, 9, 5),
        **fields,
    }


def test_store_audit_reports_id_gaps_and_raises_on_missing_table(spark, tmp_path):
    items = [
        {"item_id": item_id, "product_id": product_id}
        for item_id, product_id in [(0, None), (2, 5), (9, 6)]
    ]
    writes = [
        write(1, "ORD-A", 9),
        write(2, "ORD-A", 1),
        write(3, "TMP-B", 2),
        write(4, "ORD-Z", None),
    ]
    input_dir = write_tables(tmp_path, product_store=items, order_writes=writes)
    assert values(store_audit(spark, input_dir), "*") == [
        (3, 2, 2, 9, [2, 9], 2, 3, "TMP-B")
    ]
    with pytest.raises(AnalysisException, match="product_store"):
        store_audit(spark, str(tmp_path / "elsewhere"))


def test_order_stats_with_no_matching_orders(spark):
    drafts = create_df(spark, "order_writes", [write(1, "TMP-1"), write(2, "ord-2")])
    assert values(order_reports.compute_order_stats(drafts, date(2025, 1, 1)), "*") == [
        (0, 0, 0, None)
    ]


@pytest.mark.parametrize(
    "limit", [SUMMARY_ROWS.default, 20], ids=["small", "contracted"]
)
def test_identity_resolution_links_transitively_and_ignores_placeholders(
    spark, configure, limit
):
    configure(SUMMARY_ROWS, limit)
    chained_writes = [
        write(
            n,
            f"A{n * 37 % 200:03}",
            customer_name=f"Name {n // 2}",
            customer_phone=f"7{(n + 1) // 2}",
        )
        for n in range(200)
    ]
    other_writes = [
        write(201, "B1", customer_name="", customer_phone="000"),
        write(202, "B2", customer_name="", customer_phone="000"),
        write(203, "C1", customer_phone="55", total_amount=Decimal(2)),
        write(
            204,
            "C2",
            customer_name="ANA PAZ",
            customer_phone="55",
            total_amount=Decimal(3),
        ),
        write(205, "C3", customer_name="ana_paz", customer_phone=""),
    ]
    identities = customer_identities(
        create_df(spark, "order_writes", chained_writes + other_writes)
    )
    assert values(identities, "customer_id", "customer_orders", "customer_sales") == [
        *[("A000", 200, 0)] * 200,
        ("B1", 1, 0),
        ("B2", 1, 0),
        *[("C1", 3, 5)] * 3,
    ]


def test_lookup_returns_all_lines_of_the_current_order_version(spark):
    items = [{"item_id": 3, "name": "Aero", "quantity": 2, "subtotal": 9}] * 2
    document = json.dumps({"customer": {"email": "a@shop.invalid"}, "items": items})
    writes = [
        write(1, "ORD-1", order_json=document),
        write(2, "ORD-2", order_json=document),
    ]
    writes += [
        write(3, "ORD-2", order_json="{", customer_email=""),
        write(4, "ORD-3", order_json='{"customer": {"email": 5}}'),
    ]
    requests = create_df(
        spark,
        "command_id bigint, order_id string",
        enumerate([" 1", "ORD-2", "3", "ord-1"]),
    )
    order_lines = order_reports.lookup_order_lines(
        requests, orders.get_current_orders(create_df(spark, "order_writes", writes))
    )
    assert values(
        order_lines,
        "command_id",
        "line_no",
        "source",
        "customer_email",
        "item_count",
        "name",
        "subtotal",
    ) == [
        (0, 1, "document", "a@shop.invalid", 2, "Aero", 9),
        (0, 2, "document", "a@shop.invalid", 2, "Aero", 9),
        (1, 0, "flat", None, 0, None, None),
        (2, 0, "document", None, 0, None, None),
        (3, 0, "missing", None, None, None, None),
    ]


def test_store_audit_includes_lines_of_the_latest_order(spark):
    document = json.dumps(
        {"items": [{"name": "Aero", "quantity": 2, "subtotal": 9}, {}]}
    )
    writes = [
        write(1, "ORD-Z", None),
        write(2, "ORD-B", 5),
        write(3, "ORD-a", 5, order_json=document),
        write(4, "TMP", 4),
    ]
    order_writes = create_df(spark, "order_writes", writes)
    items = create_df(spark, "product_store", [{"item_id": 1, "product_id": 5}])
    columns = "line_no", "missing_count", "order_count", "order_id", "name", "quantity"
    actual = values(
        order_reports.audit_stores_with_latest_order(items, order_writes), *columns
    )
    assert actual == [(1, 1, 4, "ORD-a", "Aero", 2), (2, 1, 4, "ORD-a", "N/A", None)]
    assert values(
        order_reports.audit_stores_with_latest_order(items, order_writes.limit(0)),
        *columns,
    ) == [(0, 1, 0, None, None, None)]
    actual = values(
        order_reports.get_latest_order(order_writes.filter("write_id < 3")),
        "order_id",
        "line_no",
        "name",
    )
    assert actual == [("ORD-B", 0, None)]


def test_relink_maps_old_items_to_new_items_by_product_id_only(spark):
    document = json.dumps(
        {"items": [{"item_id": item_id} for item_id in (None, 1, 9, 2, 3, 4)]}
    )
    order_writes = create_df(
        spark,
        "order_writes",
        [write(1, "ORD-1", order_json=document), write(2, "ORD-2", order_json="{}")],
    )
    old_items, new_items = (
        create_df(spark, "item_id bigint, product_id bigint", rows)
        for rows in ([(1, None), (2, 50), (3, 60), (4, 60)], [(2, 60)])
    )
    assert values(
        order_reports.relink_order_lines(order_writes, old_items, new_items),
        "line_no",
        "product_id",
        "new_item_id",
        "status",
    ) == [
        (1, None, None, "no_item"),
        (2, None, None, "no_record"),
        (3, None, None, "no_record"),
        (4, 50, None, "not_in_catalog"),
        (5, 60, 2, "linked"),
        (6, 60, 2, "linked"),
    ]


def test_reconciliation_reports_first_mismatch_with_one_cent_tolerance(spark):
    def make_order_fields(
        subtotal: float = 10, flat_total: str = "10", **overrides
    ) -> dict:
        document = json.dumps(
            {
                "items": [{"subtotal": subtotal}, {}],
                "total_amount": 10,
                "status": "paid",
            }
        )
        return {
            "order_json": document,
            "total_amount": Decimal(flat_total),
            "total_items": 2,
            "status": "PAID",
        } | overrides

    cases = {
        "no_document": make_order_fields(order_json=None),
        "broken_document": make_order_fields(order_json="[]"),
        "item_count": make_order_fields(flat_total="99", total_items=None),
        "flat_total": make_order_fields(subtotal=99, flat_total="10.0101"),
        "lines_total": make_order_fields(subtotal=9.9899, status=None),
        "status": make_order_fields(status=None),
        "ok": make_order_fields(subtotal=9.99, flat_total="10.01"),
    }
    order_writes = create_df(
        spark,
        "order_writes",
        [write(1, verdict, **fields) for verdict, fields in cases.items()],
    )
    actual = values(order_reports.reconcile_orders(order_writes), "order_id", "verdict")
    assert actual == [(name, name) for name in sorted(cases)]
