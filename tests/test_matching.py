"""Test similarity joins and clustering against brute-force results."""

import logging

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from tests.support import create_df, get_physical_plan, records, values
from tillwright.operators import recommendations
from tillwright.operators.clustering import train_centroids
from tillwright.operators.matching import _select_top_k_scores, find_top_matches
from tillwright.operators.matrices import squared_distances, normalize_rows
from tillwright.operators.neighbors import DEFAULT_RECALL, find_approximate_matches
from tillwright.queries import search
from tillwright.session import BLOCK_VECTORS
from tillwright.sources.tables import Tables

QUERIES_SCHEMA = (
    "query_id bigint, k bigint, vector array<float>, cells array<int>, owner bigint"
)
ITEMS_SCHEMA = "item_id bigint, vector array<float>, cell int, owner bigint"


def brute_force_top_k(
    queries: list[tuple], items: list[tuple], metric: str
) -> list[tuple]:
    expected = []
    for query_id, k, vector, cells, owner in queries:
        query_vector = normalize_rows(np.array([vector]))[0]
        candidates = []
        for item_id, item_vector, cell, item_owner in items:
            item_vector = (
                normalize_rows(np.array([item_vector]))[0]
                if metric == "cosine"
                else np.array(item_vector)
            )
            score = (
                -np.sum((query_vector - item_vector) ** 2)
                if metric == "distance"
                else query_vector @ item_vector
            )
            if cell in cells and owner != item_owner:
                candidates.append((-round(float(score), 6), item_id))
        expected += [
            (query_id, rank, item, -neg_score)
            for rank, (neg_score, item) in enumerate(sorted(candidates)[:k], start=1)
        ]
    return expected


def make_blobs(count: int, dim: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(25, dim))
    return (
        centers[rng.integers(25, size=count)] + 0.3 * rng.normal(size=(count, dim))
    ).astype(np.float32)


def get_text_vectors(store_rows: list[dict]) -> tuple[list[dict], np.ndarray]:
    valid_rows = [
        row
        for row in store_rows
        if row["product_id"] is not None
        and len(row["embedding"] or []) == 389
        and np.isfinite(row["embedding"]).all()
        and any(row["embedding"][:384])
    ]
    return valid_rows, normalize_rows(
        np.array([row["embedding"][:384] for row in valid_rows])
    )


@pytest.mark.parametrize("metric", ["inner_product", "cosine", "distance"])
@pytest.mark.parametrize(
    ("query_count", "item_count", "step"),
    [(12, 90, "MapInArrow"), (50, 14, "MapInArrow"), (50, 90, "CoGroups")],
)
def test_every_join_strategy_matches_brute_force_with_ties(
    spark, configure, metric, query_count, item_count, step
):
    configure(BLOCK_VECTORS, 16)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = np.random.default_rng(item_count)

    def random_vector() -> list[float]:
        return rng.integers(-1, 2, 3).astype(float).tolist()

    probe_cells = [[0], [0, 1], [2, 1], [9], []]
    queries = [
        (n, [1, 3, 2**33][n % 3], random_vector(), probe_cells[n % 5], n % 4)
        for n in range(query_count - 1)
    ]
    queries.append((query_count, 4, [0.0, 0.0, 0.0], [0, 2], 0))
    items = [
        (int(n), random_vector(), max(0, int(n) % 5 - 2), int(n) % 4)
        for n in rng.permutation(item_count)
    ]

    matches = find_top_matches(
        create_df(spark, QUERIES_SCHEMA, queries),
        create_df(spark, ITEMS_SCHEMA, items),
        metric,
    )
    assert values(matches, "query_id", "rank", "item_id", "score") == brute_force_top_k(
        queries, items, metric
    )
    assert step in get_physical_plan(matches)


def test_empty_queries_or_items_return_no_matches(spark, configure):
    configure(BLOCK_VECTORS, 1)
    queries = create_df(
        spark, QUERIES_SCHEMA, [(query_id, 1, [1.0], [0], 0) for query_id in range(3)]
    )
    items = create_df(
        spark, ITEMS_SCHEMA, [(item_id, [1.0], 0, 1) for item_id in range(3)]
    )
    assert (
        find_top_matches(queries.limit(0), items).count()
        == find_top_matches(queries, items.limit(0)).count()
        == 0
    )


@settings(deadline=None, database=None)
@given(arrays(np.int64, (3, 12), elements=st.integers(-14, 14)), st.integers(1, 12))
def test_top_k_selection_handles_score_differences_below_rounding_precision(
    multipliers, k
):
    scores = multipliers * 1.7e-7
    row_indices, column_indices, _ = _select_top_k_scores(scores, k)
    for i, row_scores in enumerate(scores):
        assert set(np.argsort(-np.round(row_scores, 6), kind="stable")[:k]) <= set(
            column_indices[row_indices == i]
        )


def test_approximate_search_maintains_recall_and_prunes_most_pairs_with_duplicate_vectors(
    spark, configure
):
    configure(BLOCK_VECTORS, 200)
    vectors = make_blobs(1200, 16, seed=5)
    vectors[::3] = vectors[0]
    items = create_df(
        spark, "item_id bigint, vector array<float>", enumerate(vectors.tolist())
    )
    items = items.withColumn("owner", F.expr("item_id div 6"))
    queries = items.withColumnRenamed("item_id", "query_id").withColumn("k", F.lit(5))
    neighbors = find_approximate_matches(queries, items)
    actual = values(neighbors.matches, "query_id", "rank", "item_id", "score")
    assert 0 < neighbors.scored_share < 0.2

    exact_scores = (
        normalize_rows(vectors.astype(float)) @ normalize_rows(vectors.astype(float)).T
    )
    exact_scores[np.arange(1200)[:, None] // 6 == np.arange(1200) // 6] = -2
    top_k_thresholds = np.sort(exact_scores)[:, -5]
    assert all(
        score == pytest.approx(exact_scores[query, item], abs=1e-6)
        for query, _, item, score in actual
    )
    assert (
        sum(score >= top_k_thresholds[query] - 1e-6 for query, _, _, score in actual)
        >= 0.9 * 5 * 1200
    )
    assert [item for query, _, item, _ in actual if query == 3] == [6, 9, 12, 15, 18]


def test_training_gives_unsampled_outliers_their_own_centroids(spark):
    vectors = np.random.default_rng(6).normal(size=(5000, 4)).astype(np.float32)
    vectors[:3] = 1000 * np.eye(3, 4)
    items = create_df(
        spark, "item_id bigint, vector array<float>", enumerate(vectors.tolist())
    )
    centroids = train_centroids(items, len(vectors), cell_count=5)
    assert squared_distances(vectors.astype(float), centroids.astype(float)).min(
        axis=1
    ).sum() < 4 * len(vectors)


def test_training_handles_fewer_distinct_vectors_than_cells(spark):
    items = create_df(
        spark,
        "item_id bigint, vector array<float>",
        [(item_id, [2.0, 1.0]) for item_id in range(40)],
    )
    assert train_centroids(items, 40, cell_count=4).tolist() == [[2, 1]] * 4


def test_similar_products_finds_nearest_other_products_regardless_of_block_size(
    spark, configure, small_tables, caplog
):
    rows, vectors = get_text_vectors(
        records(Tables(spark, small_tables)["product_store"])
    )
    index_by_id = {row["item_id"]: i for i, row in enumerate(rows)}
    product_ids = np.array([row["product_id"] for row in rows])
    exact_scores = np.where(
        product_ids[:, None] == product_ids, -2, vectors @ vectors.T
    )
    top_k_thresholds = np.sort(exact_scores)[:, -5]

    with caplog.at_level(logging.INFO, "tillwright"):
        actual = values(
            search.similar_products(spark, small_tables),
            "item_id",
            "neighbor_id",
            "similarity",
        )
    assert "cells per query scores" in caplog.text
    assert len({pair[:2] for pair in actual}) == len(actual) <= 5 * len(rows)
    assert all(
        score
        == pytest.approx(
            exact_scores[index_by_id[item], index_by_id[neighbor]], abs=1e-6
        )
        for item, neighbor, score in actual
    )
    assert sum(
        score >= top_k_thresholds[index_by_id[item]] - 1e-6 for item, _, score in actual
    ) >= 0.8 * 5 * len(rows)

    configure(BLOCK_VECTORS, 40)
    assert (
        values(
            search.similar_products(spark, small_tables),
            "item_id",
            "neighbor_id",
            "similarity",
        )
        == actual
    )


@pytest.mark.parametrize(("recall", "least_recall"), [(1, 1), (DEFAULT_RECALL, 0.8)])
def test_substitutes_are_in_stock_items_from_the_same_subcategory(
    spark, configure, small_tables, recall, least_recall
):
    configure(BLOCK_VECTORS, 80)
    store = Tables(spark, small_tables)["product_store"]
    store = store.withColumn(
        "stock", F.when(F.col("subcategory") != "Lamps", F.col("stock"))
    )
    rows, vectors = get_text_vectors(records(store))
    substitutes = {
        row["item_id"]: row
        for row in records(recommendations.find_out_of_stock_substitutes(store, recall))
    }

    recall_hits = []
    for row, vector in zip(rows, vectors, strict=True):
        if row["subcategory"] is None or (row["stock"] or 0) > 0:
            assert row["item_id"] not in substitutes
            continue
        candidate_mask = [
            (other["stock"] or 0) > 0 and other["subcategory"] == row["subcategory"]
            for other in rows
        ]
        scores = {
            rows[i]["item_id"]: vectors[i] @ vector
            for i in np.flatnonzero(candidate_mask)
        }
        substitute = substitutes[row["item_id"]]
        if scores:
            assert substitute["similarity"] == pytest.approx(
                scores[substitute["substitute_id"]], abs=1e-6
            )
            recall_hits.append(substitute["similarity"] >= max(scores.values()) - 1e-6)
        else:
            assert substitute["substitute_id"] is substitute["similarity"] is None
    assert np.mean(recall_hits) >= least_recall


def test_suggestions_are_accurate_and_independent_of_partitioning(spark, small_tables):
    suggestions = search.subcategory_suggestions(spark, small_tables)
    labelled_rows = [row for row in records(suggestions) if row["subcategory"]]
    accuracy = np.mean(
        [row["subcategory"] == row["suggested_subcategory"] for row in labelled_rows]
    )
    assert accuracy >= 0.9 and all(0 <= row["confidence"] <= 1 for row in labelled_rows)
    assert tuple(
        recommendations.compute_suggestion_accuracy(suggestions).first()
    ) == pytest.approx((len(labelled_rows), accuracy))

    repartitioned_suggestions = recommendations.suggest_subcategories(
        Tables(spark, small_tables)["product_store"].repartition(3)
    )
    assert records(repartitioned_suggestions, "item_id") == records(
        suggestions, "item_id"
    )


def test_suggestion_excludes_the_items_own_label(spark):
    rows = [
        {"item_id": i, "product_id": i, "embedding": [1.0] * 389} for i in range(30)
    ]
    rows[0]["subcategory"] = "Lamps"
    suggestions = records(
        recommendations.suggest_subcategories(create_df(spark, "product_store", rows)),
        "item_id",
    )
    assert [row["suggested_subcategory"] for row in suggestions] == [None] + [
        "Lamps"
    ] * 29
