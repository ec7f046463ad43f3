"""Check the warehouse and product store reports against hand-calculated values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import records, values, write_tables
from tillwright.queries import catalog, warehouse
from tillwright.session import BROADCAST_ROWS, HOT_KEY_ROWS


def make_product(
    product_id: int, price: str | None, cost: str | None, **fields
) -> dict:
    return {
        "product_id": product_id,
        "list_price": price and Decimal(price),
        "standard_cost": cost and Decimal(cost),
        **fields,
    }


def make_sales_lines(*rows: tuple) -> list[dict]:
    """Build order lines from (order_id, product_id, quantity[, unit_price, discount, line_total]) tuples."""
    columns = (
        "line_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount",
        "line_total",
    )
    typed_rows = (
        (line_id, *row[:3], *(value and Decimal(value) for value in row[3:]))
        for line_id, row in enumerate(rows)
    )
    return [dict(zip(columns, row, strict=False)) for row in typed_rows]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    first_product_fields = {
        "subcategory_id": 1,
        "size_unit_code": "CM",
        "make_flag": True,
        "product_name": " aero ",
    }
    return write_tables(
        tmp_path_factory.mktemp("warehouse"),
        product=[
            make_product(
                1,
                "100",
                "60",
                reorder_point=50,
                safety_stock=51,
                **first_product_fields
            ),
            make_product(
                2,
                "10.125",
                "8.1",
                subcategory_id=1,
                size_unit_code="cm",
                make_flag=False,
                reorder_point=5,
            ),
            make_product(
                3, None, "1", subcategory_id=2, reorder_point=0, safety_stock=0
            ),
            make_product(
                4,
                "20",
                None,
                subcategory_id=9,
                sell_end=datetime(2023, 11, 1),
                reorder_point=999,
            ),
            make_product(
                5, "20", "10", subcategory_id=1, sell_end=datetime(2023, 10, 31, 23, 59)
            ),
        ],
        product_subcategory=[(1, 1, "Helmets"), (2, None, "Loose")],
        product_category=[(1, "Accessories")],
        unit_measure=[("CM", "Centimeter")],
        product_inventory=[
            (1, 1, 25),
            (1, 1, 25),
            (1, 2, None),
            (2, 1, 8),
            (2, 2, -3),
            (4, 1, 201),
            (5, 1, 9),
        ],
        order_header=[
            (1, datetime(2024, 10, 31, 23, 59)),
            (2, datetime(2024, 11, 1)),
            (3, datetime(2025, 11, 1)),
            (4, datetime(2012, 12, 31)),
            (5, None),
        ],
        order_detail=make_sales_lines(
            (1, 1, 2, "100", "0.28", "144"),
            (2, 1, 12, "90.005", "0.2801", "700.005"),
            (2, 1, -2, "50", "0.9", "-10"),
            (3, 1, 1, "59.9999", None, None),
            (2, 5, 1, "20", "0", "20"),
            (3, 77, None, None, None, None),
            (4, 2, 9, "1", "0", "9"),
            (5, 2, 9, "1", "0", "9"),
        ),
    )


def test_attribute_lookups_use_exact_join_keys_and_preserve_nulls(spark, folder):
    columns = (
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "size_unit",
        "sourcing",
        "sell_end_date",
    )
    assert values(warehouse.sellable_products(spark, folder), *columns) == [
        (
            1,
            " aero ",
            "Accessories",
            "Helmets",
            "Centimeter",
            "Fabricado_Interno",
            None,
        ),
        (2, None, "Accessories", "Helmets", None, "Comprado_Externo", None),
        (3, None, None, "Loose", None, "Comprado_Externo", None),
        (4, None, None, None, None, "Comprado_Externo", date(2023, 11, 1)),
    ]


def test_stock_value_rounds_half_up_and_revenue_potential_half_to_even(spark, folder):
    assert values(warehouse.inventory_valuation(spark, folder), "*") == [
        (1, 50, 2, 3000, 5000, 5000, "Stock_Bajo"),
        (2, 5, 2, 40.5, 50.63, 50.62, "Stock_Bajo"),
        (3, 0, 0, 0, None, None, "Sin_Stock"),
        (4, 201, 1, None, 4020, 4020, "Fuera_Catalogo"),
    ]


def test_price_and_discount_aggregates_are_per_line_and_ignore_nulls(spark, folder):
    assert [row[:9] for row in values(warehouse.sales_history(spark, folder), "*")] == [
        (1, 3, 13, 75, 50, 100, 834.01, 48.67, 90),
        (5, 1, 1, 20, 20, 20, 20, 0, 0),
        (77, 1, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_kpis_reconcile_across_rollup_levels(spark, folder):
    total = (4, 3, 3040.5, 9070.63, 30, 48.67 / 4)
    helmets = (2, 2, 3040.5, 5050.63, 30, 48.67 / 2, 834.01)
    assert values(warehouse.catalog_kpis(spark, folder), "*") == [pytest.approx(total)]
    assert {
        row[:3]: row[3:]
        for row in values(warehouse.category_rollup(spark, folder), "*")
    } == {
        ("total", "ALL", "ALL"): pytest.approx((*total, 834.01)),
        ("category", "Accessories", "ALL"): pytest.approx(helmets),
        ("category", "N/A", "ALL"): (2, 1, 0, 4020, None, 0, 0),
        ("subcategory", "Accessories", "Helmets"): pytest.approx(helmets),
        ("subcategory", "N/A", "Loose"): (1, 0, 0, 0, None, 0, 0),
        ("subcategory", "N/A", "N/A"): (1, 1, 0, 4020, None, 0, 0),
    }


def test_classes_are_ranked_by_product_count_then_label(spark, folder):
    assert values(
        warehouse.class_distribution(spark, folder),
        "dimension",
        "position",
        "label",
        "product_count",
    ) == [
        ("margin_class", 1, "Margen_Bajo", 3),
        ("margin_class", 2, "Margen_Medio", 1),
        ("sales_class", 1, "Sin_Ventas", 2),
        ("sales_class", 2, "Normal", 1),
        ("sales_class", 3, "Sobrestockeado", 1),
    ]


def test_priority_ranking_includes_only_scored_in_stock_products(spark, folder):
    columns = (
        "subcategory",
        "rank",
        "product_id",
        "priority_score",
        "suggested_min_pct",
        "suggested_max_pct",
    )
    ranked_rows = values(warehouse.priority_by_subcategory(spark, folder), *columns)
    assert ranked_rows == [
        ("Helmets", 1, 1, 12.3, 12, 28),
        ("Helmets", 2, 2, 5.48, 6, 14),
    ]


def test_reorder_alerts_trigger_at_reorder_point_and_use_one_year_lookback(
    spark, folder
):
    assert values(warehouse.reorder_alerts(spark, folder), "*") == [
        (1, 50, 50, 0, True, 10, 1825),
        (2, 5, 5, 0, False, 0, None),
        (3, 0, 0, 0, False, 0, None),
    ]


def test_discount_breaches_exclude_returns_and_discounts_at_the_limit(spark, folder):
    assert values(warehouse.discount_band_breaches(spark, folder), "*") == [
        (1, 28, 3, 1, Decimal("700.005"), 1)
    ]


def test_month_over_month_change_requires_consecutive_months(spark, folder):
    assert values(warehouse.monthly_category_sales(spark, folder), "*") == [
        ("Accessories", date(2024, 10, 1), 1, 1, 2, 144, None),
        (
            "Accessories",
            date(2024, 11, 1),
            1,
            2,
            11,
            Decimal("710.005"),
            Decimal("566.005"),
        ),
        ("Accessories", date(2025, 11, 1), 1, 1, 1, 0, None),
        ("N/A", date(2025, 11, 1), 1, 1, 0, 0, None),
    ]


@pytest.mark.parametrize("limit", [None, 1], ids=["plain", "salted"])
def test_bought_together_counts_each_basket_once(spark, configure, tmp_path, limit):
    if limit:
        configure(HOT_KEY_ROWS, limit)
        configure(BROADCAST_ROWS, limit)
    order_lines = [
        *((1, product_id, 1) for product_id in range(1, 8)),
        (2, 1, 1),
        (2, 1, 4),
        (2, 7, 1),
        (2, 2, 0),
        (3, 7, 1),
        (4, 1, -1),
    ]
    folder = write_tables(
        tmp_path,
        order_header=[(n, datetime(2025, 1, 1)) for n in range(5)],
        order_detail=make_sales_lines(*order_lines),
    )
    recommendations = values(warehouse.bought_together(spark, folder), "*")
    assert recommendations[:5] == [
        (1, 1, 7, 2, 1, 1),
        *((1, other_id, other_id, 1, 0.5, 1.5) for other_id in range(2, 6)),
    ]
    assert len(recommendations) == 35


def test_product_store_reports_missing_items_price_order_and_category_members(
    spark, tmp_path
):
    columns = ("item_id", "product_id", "category", "subcategory", "list_price")
    rows = [
        (0, 7, "Bikes", "Road", Decimal(5)),
        (1, None, "Bikes", "Road", Decimal(1)),
        (3, 7, "Bikes", None, Decimal(5)),
    ]
    rows += [(4, 8, "bikes", "Road", None), (9, 9, None, None, Decimal(-2))]
    folder = write_tables(
        tmp_path, product_store=[dict(zip(columns, row, strict=True)) for row in rows]
    )
    assert values(catalog.missing_items(spark, folder), "*") == [
        (1, "no_record"),
        (2, "no_row"),
    ]
    assert [
        row["item_id"]
        for row in records(catalog.products_by_price(spark, folder), "position")
    ] == [9, 0, 3]
    assert values(catalog.category_members(spark, folder), "*") == [
        ("category", 0, "Bikes", 2),
        ("category", 3, "Bikes", 2),
        ("category", 4, "bikes", 1),
        ("subcategory", 0, "Road", 2),
        ("subcategory", 4, "Road", 2),
    ]
