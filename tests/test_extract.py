from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, records, values, write_tables
from tillwright.plans.warehouse_extract import extract_warehouse
from tillwright.sources.database import Database
from tillwright.sources.tables import Tables


class RecordingReader:
    """Fake Spark JDBC reader that returns a fixed key range for queries and the recorded options for table reads."""

    def __init__(self, key_range: tuple, options: dict | None = None) -> None:
        self.key_range = key_range
        self.chosen = options or {}

    def format(self, name: str) -> "RecordingReader":
        return self.options(format=name)

    def options(self, **options) -> "RecordingReader":
        return RecordingReader(self.key_range, self.chosen | options)

    def load(self):
        return (
            SimpleNamespace(first=lambda: self.key_range)
            if "query" in self.chosen
            else self.chosen
        )


def make_database(lower_bound: int | None, upper_bound: int | None) -> Database:
    # The JDBC URL and password are dummy test values.
    session = SimpleNamespace(read=RecordingReader((lower_bound, upper_bound)))
    return Database(
        session,
        "jdbc:example://db.invalid",
        {"password": "made-up"},
        {"product": "sales.items"},
    )


def test_large_table_reads_are_partitioned_by_key_range():
    options = make_database(5, 350_000).as_stored("product")
    expected = {
        "dbtable": "sales.items",
        "partitionColumn": "product_id",
        "lowerBound": 5,
        "numPartitions": 4,
    }
    assert (
        options.items()
        >= (expected | {"format": "jdbc", "password": "made-up"}).items()
    )
    assert make_database(1, 10**12).as_stored("order_detail")["numPartitions"] == 32
    assert "partitionColumn" not in make_database(None, None).as_stored(
        "product"
    ) | make_database(1, 9).as_stored("unit_measure")


def test_repr_hides_connection_settings():
    assert "made-up" not in repr(make_database(1, 2)) and "db.invalid" not in repr(
        make_database(1, 2)
    )


def test_extract_preserves_values_and_overwrites_previous_output(spark, tmp_path):
    edge_values = {
        "color": "",
        "style": "U ",
        "list_price": Decimal("0.0001"),
        "sell_start": datetime(2025, 9, 7, 0, 0, 0, 1),
    }
    rows = {
        "product": [{"product_id": 1, **edge_values}],
        "product_inventory": [(1, 1, None)] * 2,
    }
    source = Tables(spark, write_tables(tmp_path / "in", **rows))
    output_dir = str(tmp_path / "out")
    with pytest.raises(ValueError, match="read from"):
        extract_warehouse(source, f"file://{source.folder}/")
    extract_warehouse(source, output_dir)
    report = extract_warehouse(source, output_dir)
    assert values(report.filter("row_count > 0"), "*") == [
        ("product", 1, 1, 15),
        ("product_inventory", 2, 1, 2),
    ]
    assert records(Tables(spark, output_dir)["product"]) == records(source["product"])


@pytest.mark.parametrize(
    ("alter", "complaint"),
    [
        (lambda df: df.drop("discount"), "order_detail lacks the column discount"),
        (
            lambda df: df.withColumn("discount", F.lit(0.1)),
            "order_detail.discount is double",
        ),
        (
            lambda df: df.withColumn("discount", F.lit(Decimal("0.12345"))),
            r"has to be decimal\(5,4\)",
        ),
    ],
)
def test_lossy_schema_fails_before_writing(spark, tmp_path, alter, complaint):
    source = SimpleNamespace(
        spark=spark, as_stored=lambda name: alter(create_df(spark, name, []))
    )
    with pytest.raises(ValueError, match=complaint):
        extract_warehouse(source, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_accepts_different_column_case_and_compatible_types(spark, tmp_path):
    def read_source_table(name: str):
        if name == "product_inventory":
            return create_df(
                spark,
                "QUANTITY smallint, LOCATION_ID int, PRODUCT_ID decimal(10,0)",
                [(3, 2, Decimal(1))],
            )
        if name == "order_header":
            return create_df(
                spark,
                "order_id int, order_date date",
                [(1, datetime(2025, 9, 7).date())],
            )
        return create_df(spark, name, [])

    extract_warehouse(
        SimpleNamespace(spark=spark, as_stored=read_source_table), str(tmp_path)
    )
    assert values(Tables(spark, str(tmp_path))["product_inventory"], "*") == [(1, 2, 3)]
    assert values(Tables(spark, str(tmp_path))["order_header"], "*") == [
        (1, datetime(2025, 9, 7))
    ]
