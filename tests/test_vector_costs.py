"""Tests for the shuffle and per-task memory costs of vector search. All vectors and texts are synthetic."""

import re
import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import create_df, get_physical_plan, records, values
from tillwright.operators import matching
from tillwright.operators.cleaning import clean_products
from tillwright.operators.clustering import top_cells
from tillwright.operators.encoding import (
    DEFAULT_ENCODER,
    TextEncoder,
    load_hashing_model,
)
from tillwright.operators.matrices import to_list_array, normalize_rows
from tillwright.plans.index_build import SearchStore
from tillwright.queries import search
from tillwright.session import BLOCK_VECTORS
from tillwright.sources.vector_index import VectorIndex


@pytest.mark.parametrize("metric", ["inner_product", "cosine", "distance"])
def test_large_batch_search_does_not_shuffle_vectors(
    spark, configure, tmp_path, metric
):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-2, 3, (300, 4)).astype(float)
    vectors[::3] = vectors[0]
    items_df = create_df(
        spark, "item_id bigint, vector array<float>", enumerate(vectors.tolist())
    )
    queries_df = items_df.selectExpr(
        "item_id as query_id", "1 + item_id % 7 as k", "vector"
    )
    index = VectorIndex(spark, str(tmp_path))
    index.save(items_df, normalize_rows(rng.normal(size=(12, 4))).astype(np.float32))
    columns = "query_id", "rank", "item_id", "score"
    broadcast_hits = values(index.search(queries_df, 6, metric), *columns)

    configure(BLOCK_VECTORS, 10)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    hits_df = index.search(queries_df, 6, metric)
    assert re.findall(r"Exchange \w+\((\w+)#", get_physical_plan(hits_df)) == [
        "query_id"
    ]
    assert values(hits_df, *columns) == broadcast_hits


def test_queries_are_materialized_once_regardless_of_region_count(
    spark, configure, monkeypatch, tmp_path
):
    rng = np.random.default_rng(5)
    items_df = create_df(
        spark,
        "item_id bigint, vector array<float>",
        enumerate(rng.normal(size=(200, 8)).tolist()),
    )
    queries_df = items_df.selectExpr("item_id as query_id", "3 as k", "vector")
    index = VectorIndex(spark, str(tmp_path))
    index.save(items_df, normalize_rows(rng.normal(size=(12, 8))).astype(np.float32))
    broadcast_hits = records(index.search(queries_df, 4), "query_id", "rank")

    materialized_dfs = []
    original_materialize = matching.materialize
    monkeypatch.setattr(
        matching,
        "materialize",
        lambda df, **kwargs: materialized_dfs.append(df)
        or original_materialize(df, **kwargs),
    )
    configure(BLOCK_VECTORS, 3)
    assert records(index.search(queries_df, 4), "query_id", "rank") == broadcast_hits
    assert [df.count() for df in materialized_dfs] == [200]


def test_publish_shuffles_descriptions_instead_of_embeddings(
    spark, configure, monkeypatch, tmp_path
):
    names = ["Casco" if i % 2 else f"Bolso {i % 90}" for i in range(1_200)]
    common_fields = {
        "product_code": "B1",
        "category": "Gear",
        "subcategory": "Bags",
        "standard_cost": "2",
        "list_price": "3",
    }
    common_fields |= {"stock": "4", "margin_pct": "33.33", "units_sold": "5"}
    feed_rows = [
        common_fields | {"row_no": i, "product_id": i, "product_name": name}
        for i, name in enumerate(names, 1)
    ]
    products_df = clean_products(create_df(spark, "catalog_feed", feed_rows))
    store = SearchStore(spark, str(tmp_path))
    expected_df = store.publish(
        products_df, TextEncoder(partial(load_hashing_model))
    ).index.vectors()

    plans = []
    original_write = type(products_df).write.fget
    monkeypatch.setattr(
        type(products_df),
        "write",
        property(lambda df: plans.append(get_physical_plan(df)) or original_write(df)),
    )
    configure(BLOCK_VECTORS, 15)
    actual_df = store.publish(products_df).index.vectors()
    shuffle_pattern = re.compile(r"Exchange \w+\(cell_id#")
    ((post_shuffle_plan, _),) = (
        shuffle_pattern.split(plan) for plan in plans if shuffle_pattern.search(plan)
    )
    assert "encode_texts" in post_shuffle_plan
    assert actual_df.count() == len(feed_rows) and records(
        actual_df, "item_id"
    ) == records(expected_df, "item_id")
    assert (
        max(
            count
            for _, count in actual_df.groupBy("_metadata.file_path").count().collect()
        )
        < 200
    )


def test_per_region_semantic_search_matches_broadcast_search(
    spark, configure, monkeypatch, small_tables
):
    columns = "command_id", "rank", "item_id", "score"
    broadcast_hits = values(search.semantic_text_search(spark, small_tables), *columns)
    configure(BLOCK_VECTORS, 100)
    monkeypatch.delattr("pyspark.sql.pandas.group_ops.PandasGroupedOpsMixin.cogroup")
    assert (
        values(search.semantic_text_search(spark, small_tables), *columns)
        == broadcast_hits
    )


@pytest.fixture
def plain_functions(spark, monkeypatch):
    """Patch Arrow UDFs to return their Python function instead of a Column, so memory use can be traced."""
    monkeypatch.setattr(
        F, "arrow_udf", lambda data_type: lambda func: lambda column: func
    )


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_cell_assignment_does_not_copy_entire_batch(plain_functions):
    vectors = np.random.default_rng(4).normal(size=(10_000, 389)).astype(np.float32)
    assign_cells = top_cells("vector", vectors[:20])
    batch = to_list_array(vectors)
    cell_ids, peak_bytes = measure_peak_memory(lambda: assign_cells(batch))
    assert (
        cell_ids.flatten().to_pylist()
        == (vectors.astype(float) @ vectors[:20].T).argmax(axis=1).tolist()
    )
    assert peak_bytes < vectors.nbytes


def test_encoding_does_not_buffer_vectors_for_entire_batch(plain_functions):
    encode = DEFAULT_ENCODER.encode("text")
    texts = pa.array([f"casco {i % 50}" for i in range(10_000)])
    vector_count, peak_bytes = measure_peak_memory(
        lambda: sum(map(len, encode(iter([texts]))))
    )
    assert vector_count == len(texts) and peak_bytes < len(texts) * 384 * 4
