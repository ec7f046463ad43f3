import csv
import json
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    records,
    run_sql,
    values,
    write_tables,
)
from tillwright.operators import catalog
from tillwright.operators.catalog import RANKED_SCHEMA, CatalogRules
from tillwright.operators.sales import sales_history, compute_sales_totals
from tillwright.plans.catalog_export import (
    CHUNKS_FOLDER,
    REPORT_FILE,
    export_catalog,
    compute_warehouse_metrics,
)
from tillwright.plans.sales_refresh import SalesLedger
from tillwright.queries import warehouse
from tillwright.sources.catalog_csv import read_csv
from tillwright.sources.tables import Tables

NOW = datetime(2025, 11, 1)
RULES = CatalogRules(NOW)


def make_product(
    product_id: int, price: int | None = 100, cost: int = 60, **fields
) -> dict:
    list_price = None if price is None else Decimal(price)
    return {
        "product_id": product_id,
        "list_price": list_price,
        "standard_cost": Decimal(cost),
        **fields,
    }


def test_classification_turnover_and_priority_at_thresholds(spark, tmp_path):
    # Each case is (price, cost, stock, order count, units sold, days since last sale).
    cases = [
        (100, 60, 120, 150, 500, 30),
        (100, 70, 1, 100, 500, 30),
        (100, 50, 200, 0, 0, 0),
        (100, 120, 201, 50, 200, 100),
        (0, 0, 0, 0, 0, 0),
        (-100, -20, -4, 1, 7, -5),
        (None, 5, 2, 1, 5, 0),
    ]
    orders = [
        (product_id, 1000 * product_id + i)
        for product_id, case in enumerate(cases)
        for i in range(case[3])
    ]
    folder = write_tables(
        tmp_path,
        product=[
            make_product(product_id, *case[:2]) for product_id, case in enumerate(cases)
        ],
        product_inventory=[
            (i, 1, quantity)
            for i, case in enumerate(cases)
            for quantity in (case[2] + 3, -3, None)
        ],
        order_header=[
            (order_id, NOW - timedelta(cases[product_id][5]))
            for product_id, order_id in orders
        ],
        order_detail=[
            {
                "order_id": order_id,
                "product_id": product_id,
                "quantity": 0 if order_id % 1000 else cases[product_id][4],
            }
            for product_id, order_id in orders
        ],
    )
    columns = (
        "margin_pct",
        "turnover",
        "priority_score",
        "inventory_status",
        "sales_class",
        "margin_class",
    )
    assert values(
        compute_warehouse_metrics(Tables(spark, folder), RULES), "product_id", *columns
    ) == [
        (0, 40, 4, 24.38, "Stock_Medio", "Estrella", "Margen_Medio"),
        (1, 30, None, None, "Stock_Bajo", "Alta_Demanda_Bajo_Stock", "Margen_Medio"),
        (2, 50, 0, 14.87, "Stock_Medio", "Sobrestockeado", "Margen_Alto"),
        (3, -20, 0, -5.6, "Stock_Alto", "Normal", "Margen_Bajo"),
        (4, None, 0, None, "Sin_Stock", "Sin_Ventas", "Margen_Bajo"),
        (5, 80, -1, 21.2, "Stock_Bajo", "Normal", "Margen_Alto"),
        (6, None, 2, None, "Stock_Bajo", "Normal", "Margen_Bajo"),
    ]


def test_computes_discount_band_and_discounted_prices(spark):
    priced_df = catalog.with_discount_prices(
        catalog.with_margins(create_df(spark, "product", [make_product(1)]), RULES)
    )
    columns = (
        "suggested_min_pct",
        "suggested_max_pct",
        "price_at_min_discount",
        "profit_at_max_discount",
    )
    assert values(priced_df, *columns) == [(12, 28, 88, 12)]


def test_lifecycle_dates_determine_sellability_and_inventory_status(spark):
    cutoff = datetime(2023, 11, 1)
    epsilon = timedelta(microseconds=1)
    products = [
        make_product(1, sell_end=cutoff - epsilon),
        make_product(2, sell_end=cutoff),
        make_product(3, sell_start=NOW, sell_end=NOW),
        make_product(4, sell_start=NOW + epsilon, sell_end=cutoff),
        make_product(5, sell_start=NOW + epsilon, discontinued_at=NOW + epsilon),
    ]
    sellable_df = catalog.filter_sellable(create_df(spark, "product", products), RULES)
    stock_df = catalog.with_stock(
        sellable_df, create_df(spark, "product_inventory", []), RULES
    )
    assert values(stock_df, "product_id", "inventory_status") == [
        (2, "Fuera_Catalogo"),
        (3, "Sin_Stock"),
        (4, "Proximo_Lanzamiento"),
        (5, "Descontinuado"),
    ]


def test_export_writes_ordered_chunks_and_preserves_special_characters(spark, tmp_path):
    names = [
        '26" a,b',
        "two\nlines",
        "cr\r\nlf",
        " padded\t",
        "back\\",
        "",
        None,
        "軽量🙂",
    ]
    input_dir = write_tables(
        tmp_path / "in",
        product=[
            make_product(product_id, product_name=name)
            for product_id, name in enumerate(names)
        ],
        product_inventory=[
            (product_id, 1, 10 - product_id) for product_id in range(len(names))
        ],
    )
    output_dir = tmp_path / "out"

    def read_names_by_chunk() -> list[list[str]]:
        chunks = [
            path.read_bytes().decode().splitlines(keepends=True)
            for path in sorted(output_dir.rglob("*.csv"))
        ]
        return [
            [row["product_name"] for row in csv.DictReader(chunk)] for chunk in chunks
        ]

    exported_df = export_catalog(
        Tables(spark, input_dir), str(output_dir), RULES, chunk_rows=3
    )
    assert read_names_by_chunk() == [names[:3], names[3:6], ["", names[7]]]
    assert_same_rows(
        records(read_csv(spark, str(output_dir / CHUNKS_FOLDER), RANKED_SCHEMA)),
        records(exported_df),
    )
    report = json.loads((output_dir / REPORT_FILE).read_text(encoding="utf-8"))
    assert report["totals"]["product_count"] == 8
    assert [row["product_id"] for row in report["top_products"]] == [0, 1, 2, 3, 4]

    export_catalog(Tables(spark, input_dir), str(output_dir), RULES, chunk_rows=4)
    assert [len(chunk) for chunk in read_names_by_chunk()] == [4, 4]


def test_incremental_merge_is_idempotent_and_matches_full_rebuild(spark, tmp_path):
    def make_order_line(order_id: int, product_id: int, price: str | None) -> dict:
        amount = price and Decimal(price)
        return {
            "order_id": order_id,
            "product_id": product_id,
            "unit_price": amount,
            "line_total": amount,
        }

    headers_df = create_df(
        spark,
        "order_header",
        [(1, NOW), (2, NOW - timedelta(9)), (3, None), (4, datetime(2012, 1, 1))],
    )
    loads = [
        [
            make_order_line(1, 7, "0.004"),
            make_order_line(1, 8, None),
            make_order_line(3, 7, "5"),
        ],
        [make_order_line(1, 7, "0.001"), make_order_line(2, 7, None)],
        [],
    ]
    ledger = SalesLedger(spark, str(tmp_path))
    for load_no in (0, 1, 1, 2):
        ledger.merge(
            create_df(spark, "order_detail", loads[load_no]), headers_df, load_no
        )

    merged_df = sales_history(ledger.totals.read(), NOW)
    rebuilt_df = sales_history(
        compute_sales_totals(
            create_df(spark, "order_detail", loads[0] + loads[1]), headers_df
        ),
        NOW,
    )
    assert_same_rows(records(merged_df), records(rebuilt_df))
    assert values(merged_df, "product_id", "order_count", "revenue") == [
        (7, 2, 0.01),
        (8, 1, 0),
    ]


def test_approx_distinct_counts_are_within_five_percent(spark, small_tables):
    exact_rows = run_sql(
        small_tables,
        """
        SELECT coalesce(subcategory, 'N/A') AS label, coalesce(year(order_date)::VARCHAR, 'ALL') AS period,
            count(*) AS lines, count(DISTINCT order_id) AS orders, count(DISTINCT product_id) AS products
        FROM order_detail JOIN order_header USING (order_id)
        LEFT JOIN product USING (product_id) LEFT JOIN product_subcategory USING (subcategory_id)
        WHERE order_date >= '2013-01-01'
        GROUP BY label, ROLLUP (year(order_date)) ORDER BY label, period
        """,
    )
    approx_rows = records(
        warehouse.order_reach_approx(spark, small_tables), "subcategory", "period"
    )
    for actual, expected in zip(approx_rows, exact_rows, strict=True):
        assert list(actual.values())[:3] == list(expected.values())[:3]
        assert actual["approx_orders"] == pytest.approx(
            expected["orders"], rel=0.05, abs=2
        )
        assert actual["approx_products"] == pytest.approx(
            expected["products"], rel=0.05, abs=2
        )
