import json
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from tests.support import create_df, records, values
from tillwright.operators import cleaning, serving
from tillwright.operators.descriptions import with_description
from tillwright.operators.scaling import Scaler, fit_scaler
from tillwright.operators.velocity import estimate_velocity_bins, with_sales_velocity
from tillwright.plans.catalog_publish import publish_catalog, read_catalog_files
from tillwright.plans.serving_refresh import refresh_records
from tillwright.session import SUMMARY_ROWS
from tillwright.sources.catalog_csv import write_csv
from tillwright.sources.schemas import get_table_schema
from tillwright.sources.tables import read_table

LABELS = {
    "product_code": "C",
    "product_name": "Aero",
    "category": "Bikes",
    "subcategory": "Road Bikes",
}


def make_feed_row(row_no: int, product_id: int | None, **overrides) -> dict:
    return {
        "row_no": row_no,
        "product_id": product_id,
        **LABELS,
        "list_price": "10",
        **overrides,
    }


def create_units_sold_df(spark, units_sold):
    return create_df(
        spark, "product_id bigint, units_sold bigint", enumerate(units_sold)
    )


def test_drops_product_when_its_first_row_is_invalid(spark):
    rows = [
        make_feed_row(9, 1),
        make_feed_row(2, 1, list_price="0.00004"),
        make_feed_row(3, None),
        make_feed_row(4, None),
        make_feed_row(5, 2, category="N/A", list_price="agotado"),
        make_feed_row(6, 3, product_name=" \xa0"),
    ]
    feed_df = create_df(spark, "catalog_feed", rows)
    assert values(
        cleaning.get_validation_results(feed_df),
        "row_no",
        "first_row_no",
        "missing_field",
        "verdict",
    ) == [
        (2, 2, None, "bad_price"),
        (3, None, "product_id", "missing_field"),
        (4, None, "product_id", "missing_field"),
        (5, 5, "category", "missing_field"),
        (6, 6, None, "ok"),
        (9, 2, None, "duplicate"),
    ]
    assert values(cleaning.clean_products(feed_df), "product_id", "product_name") == [
        (3, "")
    ]


def test_bad_cells_counts_unparseable_values_but_not_missing_values(spark):
    row = make_feed_row(
        1,
        1,
        color=" NA",
        size="NA",
        stock="1.5",
        units_sold="nan",
        margin_pct=" ",
        standard_cost="1e20",
    )
    parsed_df = cleaning.parse_raw_columns(create_df(spark, "catalog_feed", [row]))
    assert values(parsed_df, "color", "size", "stock", "list_price", "bad_cells") == [
        (" NA", None, None, 10, 3)
    ]


def test_csv_round_trip_distinguishes_strings_from_nulls(spark, tmp_path):
    names = [None, "", "\uffff", "\0", '""']
    rows = [make_feed_row(i, i, product_name=name) for i, name in enumerate(names)]
    write_csv(create_df(spark, "catalog_feed", rows), f"{tmp_path}/csv")
    assert values(
        read_catalog_files(spark, f"{tmp_path}/csv"), "row_no", "product_name"
    ) == list(enumerate(names))


def test_csv_reader_accepts_bom_and_rejects_mismatched_header(spark, tmp_path):
    header = ",".join(get_table_schema("catalog_feed").names)
    (tmp_path / "good.csv").write_bytes(
        f'{header}\r\n1,7,C,"a ""b"",\nc\\",,,,,,,,,,,\r\n'.encode("utf-8-sig")
    )
    assert values(
        read_catalog_files(spark, str(tmp_path)), "row_no", "product_name"
    ) == [(1, 'a "b",\nc\\')]

    (tmp_path / "swapped.csv").write_text(
        header.replace("color,size", "size,color") + "\n2,8,,,,,,,,,,,,,\n"
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_catalog_files(spark, str(tmp_path)).collect()


def test_failed_downcast_skips_only_the_affected_column(spark):
    rows = [(2**31 - 1, None, 1e39), (-5, 2**31, 1.0)]
    df = create_df(spark, "product_id bigint, stock bigint, margin_pct double", rows)
    report_df = cleaning.build_narrowing_report(df)
    assert values(
        report_df, "column_name", "null_count", "failed_count", "narrowed"
    ) == [
        ("margin_pct", 0, 1, False),
        ("product_id", 0, 0, True),
        ("stock", 1, 2, False),
    ]
    assert cleaning.narrow_types(df).dtypes == [
        ("product_id", "int"),
        ("stock", "bigint"),
        ("margin_pct", "double"),
    ]
    assert cleaning.narrow_types(df, {"absent": "int"}).dtypes == df.dtypes


def test_publish_overwrites_table_and_preserves_decimal_precision(spark, tmp_path):
    output_dir = tmp_path / "out"
    rows = [
        make_feed_row(1, 1, list_price="24.49", standard_cost="0", stock="3"),
        make_feed_row(2, 1),
        make_feed_row(3, 2),
    ]
    for batch in (rows, rows[:2]):
        source_dir = str(tmp_path / f"csv{len(batch)}")
        write_csv(create_df(spark, "catalog_feed", batch), source_dir)
        published_df = publish_catalog(spark, source_dir, str(output_dir))

    assert values(published_df, "list_price", "price_cost_ratio", "sales_velocity") == [
        (Decimal("24.49"), 24.49, None)
    ]
    stored_schema = pq.read_table(output_dir / "products").schema
    assert [
        str(stored_schema.field(name).type) for name in ("product_id", "stock")
    ] == ["int32", "int32"]
    manifest = json.loads((output_dir / "manifest.json").read_text(encoding="utf-8"))
    assert (
        manifest["rows_in"],
        manifest["product_count"],
        manifest["column_names"],
    ) == (2, 1, published_df.columns)
    assert manifest["run_time"]


@pytest.mark.parametrize("limit", [SUMMARY_ROWS.default, 5])
def test_sales_velocity_bins_match_pandas_qcut(spark, configure, limit):
    configure(SUMMARY_ROWS, limit)
    units = np.random.default_rng(2).integers(-5, 60, 203).tolist()
    bins = [
        row["bin"]
        for row in records(
            with_sales_velocity(create_units_sold_df(spark, [*units, None])),
            "product_id",
        )
    ]
    assert bins == [*pd.qcut(units, 5, labels=False).tolist(), None]


def test_duplicate_bin_edges_assign_ties_to_the_lowest_bin(spark):
    assert set(
        values(
            with_sales_velocity(create_units_sold_df(spark, [0] * 9 + [4])),
            "units_sold",
            "bin",
        )
    ) == {(0, 0), (4, 4)}


def test_approx_bin_edges_are_within_tolerance_and_counts_are_exact(spark):
    units = np.random.default_rng(4).geometric(0.002, 30_000)
    bins = records(
        estimate_velocity_bins(create_units_sold_df(spark, [*units.tolist(), None])),
        "bin",
    )
    edges = [row["upper_edge"] for row in bins]
    assert [np.mean(units <= edge) for edge in edges] == pytest.approx(
        [0.2, 0.4, 0.6, 0.8, 1], abs=0.01
    )
    assert edges[-1] == units.max()
    assert [row["product_count"] for row in bins] == np.bincount(
        np.searchsorted(edges, units)
    ).tolist()
    assert estimate_velocity_bins(create_units_sold_df(spark, [None])).count() == 0


def test_descriptions_translate_exact_labels_only(spark):
    rows = [
        make_feed_row(
            1,
            1,
            subcategory=" mountain BIKES",
            color="Black",
            size="42",
            sales_class="High",
        ),
        make_feed_row(
            2,
            2,
            category="Workshop",
            subcategory="Brakes",
            color="BLACK ",
            sales_class="Sin_Ventas",
        ),
    ]
    assert values(
        with_description(
            cleaning.clean_products(create_df(spark, "catalog_feed", rows))
        ),
        "description",
    ) == [
        ("bicicleta de montaña Aero color negro talla 42 más vendido",),
        ("workshop brakes Aero color black  sin_ventas",),
    ]


def test_scaler_uses_population_stddev_and_fills_missing_values_with_zero(spark):
    products_df = create_df(
        spark,
        "stock bigint, margin_pct double",
        [(stock or None, 0.1) for stock in range(11)],
    )
    scaler = Scaler.from_table(fit_scaler(products_df))
    assert scaler.fits["stock"] == pytest.approx((5, 10**0.5))
    assert (scaler.fits["margin_pct"], scaler.fits["units_sold"]) == ((0.1, 1), (0, 1))
    scaled_df = scaler.standardize(create_df(spark, "stock bigint", [(15,)]))
    assert values(scaled_df, "stock_z", "margin_z", "price_z") == [
        pytest.approx((10**0.5, -0.1, 0))
    ]
    assert set(
        values(fit_scaler(products_df.limit(0)), "row_count", "mean", "scale")
    ) == {(0, 0, 1)}


def test_constant_feature_has_unit_scale_regardless_of_partitioning(spark):
    constant_df = spark.range(0, 77, numPartitions=7).selectExpr(
        "0.1d as margin_pct", "59.14d as priority_score"
    )
    assert set(values(fit_scaler(constant_df), "scale")) == {(1,)}


def test_refresh_preserves_item_ids_and_is_idempotent(spark, tmp_path):
    def make_item(item_id: int, product_id: int | None, price: int = 10) -> dict:
        return LABELS | {
            "item_id": item_id,
            "product_id": product_id,
            "list_price": Decimal(price),
            "embedding": [1],
        }

    store_df = create_df(
        spark,
        "product_store",
        [
            make_item(0, 1),
            make_item(1, 2, 11),
            make_item(2, 1),
            make_item(3, 9),
            make_item(6, None),
        ],
    )
    feed_df = create_df(
        spark,
        "catalog_feed",
        [
            make_feed_row(1, 1),
            make_feed_row(2, 2),
            make_feed_row(3, 5),
            make_feed_row(4, 4),
        ],
    )
    assert values(
        refresh_records(store_df, feed_df, str(tmp_path / "first")),
        "item_id",
        "product_id",
        "action",
    ) == [
        (0, 1, "unchanged"),
        (1, 2, "update"),
        (2, 1, "delete"),
        (3, 9, "delete"),
        (7, 5, "insert"),
        (8, 4, "insert"),
    ]

    refreshed_df = read_table(spark, str(tmp_path / "first"), "product_store")
    assert values(
        serving.get_product_records(refreshed_df), "item_id", "embedding"
    ) == [(0, [1]), (1, [1]), (7, None), (8, None)]
    assert set(
        values(
            refresh_records(refreshed_df, feed_df, str(tmp_path / "second")), "action"
        )
    ) == {("unchanged",)}
    rerun_df = read_table(spark, str(tmp_path / "second"), "product_store")
    assert records(rerun_df, "item_id") == records(refreshed_df, "item_id")
