"""Catalog ranking tests covering recomputation, shuffles and edge-case rows."""

from tests.support import get_physical_plan, values, write_tables
from tillwright.operators import catalog
from tillwright.plans.catalog_export import build_warehouse_catalog
from tillwright.queries import RULES
from tillwright.sources.tables import Tables


def create_stocked_catalog(spark, folder, product_ids: list):
    """Build a catalog of products with no sales, where each product's stock equals its ID."""
    input_dir = write_tables(
        folder,
        product=[{"product_id": product_id} for product_id in product_ids],
        product_inventory=[
            (product_id, 1, product_id) for product_id in set(product_ids)
        ],
    )
    return build_warehouse_catalog(Tables(spark, input_dir), RULES)


def test_products_are_computed_once_and_not_left_cached(spark, tmp_path):
    products_df = create_stocked_catalog(spark, tmp_path, [1, 2, 3])
    rows_read = spark.sparkContext.accumulator(0)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    ranked_df = catalog.rank_catalog(
        products_df.rdd.map(lambda row: rows_read.add(1) or row).toDF(
            products_df.schema
        )
    )
    assert values(ranked_df, "catalog_pos", "product_id") == [(0, 3), (1, 2), (2, 1)]
    assert rows_read.value == 3 and set(get_cached_rdds()) <= cached_before


def test_shuffles_only_sort_keys_and_positions(
    spark, configure, monkeypatch, tiny_tables
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    number_rows = catalog.number_rows
    materialize = catalog.materialize
    captured_dfs = []
    plans = []
    monkeypatch.setattr(
        catalog,
        "number_rows",
        lambda df, *args: captured_dfs.append(df) or number_rows(df, *args),
    )
    monkeypatch.setattr(
        catalog,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    # Reproduce the partitioning that the products have when the small name lookup tables are broadcast.
    catalog.rank_catalog(
        build_warehouse_catalog(Tables(spark, tiny_tables), RULES).repartition(
            "product_id"
        )
    )
    assert [df.columns for df in captured_dfs] == [
        ["product_id", "exact_revenue", "stock"]
    ]
    plan_above_cached_scan, _ = plans[0].split("InMemoryTableScan", 1)
    assert "Exchange" not in plan_above_cached_scan.rpartition("SortMergeJoin")[2]


def test_duplicate_and_null_ids_get_consecutive_positions(spark, tmp_path):
    ranked_df = catalog.rank_catalog(
        create_stocked_catalog(spark, tmp_path, [0, 5, None, 9, 5, None]), chunk_rows=4
    )
    expected = [(0, 9, 1), (1, 5, 1), (2, 5, 1), (3, None, 1), (4, None, 2), (5, 0, 2)]
    assert values(ranked_df, "catalog_pos", "product_id", "chunk_no") == expected


def test_empty_catalog_preserves_schema(spark, tmp_path):
    ranked_df = catalog.rank_catalog(create_stocked_catalog(spark, tmp_path, []))
    assert (
        ranked_df.count() == 0
        and ranked_df.dtypes == spark.createDataFrame([], catalog.RANKED_SCHEMA).dtypes
    )
