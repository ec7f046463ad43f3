import json
import logging
from collections import Counter
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import PythonException
from tests.support import (
    assert_same_rows,
    evaluate_expression,
    create_df,
    records,
    run_sql,
    values,
    write_tables,
)
from tillwright.operators import cells
from tillwright.operators.catalog import CatalogRules
from tillwright.operators.encoding import DEFAULT_ENCODER, TextEncoder
from tillwright.operators.matrices import squared_distances
from tillwright.operators.scaling import FEATURES
from tillwright.operators.search import (
    search_by_distance,
    search_by_inner_product,
    get_searchable_items,
    get_searchable_queries,
)
from tillwright.operators.word_search import description_search, learn_lexicon
from tillwright.plans.catalog_publish import read_published_catalog
from tillwright.plans.full_refresh import refresh_from_warehouse
from tillwright.plans.product_search import answer_requests, get_logged_searches
from tillwright.queries import catalog, search
from tillwright.queries.statements import load_statement
from tillwright.session import BLOCK_VECTORS
from tillwright.sources.tables import Tables
from tillwright.sources.vector_index import VectorIndex


def make_embedding(*text_values: float, feature: float = 0.0) -> list[float]:
    return [
        *text_values,
        *[0.0] * (384 - len(text_values)),
        feature,
        0.0,
        0.0,
        0.0,
        0.0,
    ]


def make_request(
    query_id: int,
    *text_values: float,
    top_k: int | None = None,
    query_text: str | None = "casco",
) -> dict:
    return {
        "query_id": query_id,
        "query_text": query_text,
        "top_k": top_k,
        "text_vector": make_embedding(*text_values)[:384],
    }


def read_stored_vectors(spark, input_dir: str, condition: str = "true") -> np.ndarray:
    items_df = get_searchable_items(
        Tables(spark, input_dir)["product_store"].filter(condition)
    )
    return np.array([row["vector"] for row in records(items_df)])


def cell_sizes(vectors: np.ndarray, centroids: np.ndarray) -> list[int]:
    return np.bincount(
        (vectors @ centroids.T).argmax(axis=1), minlength=len(centroids)
    ).tolist()


def test_numeric_features_affect_distance_but_not_inner_product(spark):
    rows = [
        {"item_id": 1, "embedding": make_embedding(1, feature=3)},
        {"item_id": 2, "embedding": make_embedding(0.6, 0.8)},
    ]
    store_df = create_df(spark, "product_store", rows)
    requests_df = create_df(spark, "search_requests", [make_request(1, 5)])
    assert values(
        search_by_inner_product(requests_df, store_df), "rank", "item_id", "score"
    ) == [(1, 1, 1), (2, 2, 0.6)]
    assert values(
        search_by_distance(requests_df, store_df), "rank", "item_id", "distance"
    ) == [(1, 2, 0.8), (2, 1, 9)]


def test_query_vectors_are_normalized_or_flagged_invalid(spark, tmp_path):
    requests = [
        make_request(1, 30, 40),
        make_request(2),
        make_request(3, float("nan"), top_k=0),
        make_request(4, 1, top_k=0),
    ]
    requests += [
        make_request(5, None, query_text="\u3000"),
        make_request(6, 1) | {"text_vector": [1.0]},
    ]
    rows = values(
        search.query_vectors(spark, write_tables(tmp_path, search_requests=requests)),
        "*",
    )
    actual = [row[1:3] for row in rows]
    assert actual == [
        (5, "ok"),
        (5, "ok"),
        (0, "bad_vector"),
        (0, "bad_k"),
        (5, "blank"),
        (5, "bad_vector"),
    ]
    assert [row[3] for row in rows] == [
        pytest.approx(make_embedding(0.6, 0.8)),
        make_embedding(),
        None,
        None,
        None,
        None,
    ]


def test_in_stock_search_filters_unavailable_items_before_top_k(spark, tmp_path):
    offers = [
        (None, 1, 1, 0.9),
        (1, 0, 1, 0.9),
        (1, None, 1, 0.9),
        (1, 1, 0, 0.9),
        (1, 1, 1, 0.5),
        (2, 7, 3, 0.5),
        (3, 1, 1, 0.25),
    ]
    store_rows = [
        {
            "item_id": item_id,
            "product_id": product_id,
            "stock": stock,
            "list_price": Decimal(price),
            "embedding": make_embedding(score),
        }
        for item_id, (product_id, stock, price, score) in enumerate(offers)
    ]
    input_dir = write_tables(
        tmp_path,
        product_store=store_rows,
        search_requests=[make_request(1, 2, top_k=2)],
    )
    assert values(search.in_stock_search(spark, input_dir), "*") == [
        (1, 1, 4, 1, 1, 1, 0.5),
        (1, 2, 5, 2, 3, 7, 0.5),
    ]


@pytest.mark.parametrize("top_k", [3, 5_000])
def test_word_search_scores_by_term_frequency_cosine_similarity(spark, top_k):
    descriptions = [
        "casco rojo",
        "ROJO, casco!",
        "casco casco azul",
        "cascó",
        "x " * 128 + "casco",
    ]
    descriptions_df = create_df(
        spark, "product_id bigint, description string", enumerate(descriptions)
    )
    requests = [
        make_request(1, query_text="Casco  rojo", top_k=top_k),
        make_request(2, query_text="¿?"),
        make_request(3, top_k=0),
    ]
    hits_df = description_search(
        create_df(spark, "search_requests", requests), descriptions_df
    )
    assert values(hits_df, "*") == [(1, 1, 0, 1), (1, 2, 1, 1), (1, 3, 2, 0.632456)]


def test_every_request_gets_one_response(spark, tmp_path, caplog):
    store_rows = [
        {"item_id": 1, "embedding": make_embedding(0.9)},
        {"item_id": 2, "embedding": make_embedding(0.8)},
        {
            "item_id": 3,
            "product_id": 7,
            "list_price": Decimal("1234.565"),
            "embedding": make_embedding(0.7),
        },
        {"item_id": 4, "product_id": 7, "embedding": make_embedding(-0.5)},
        {"item_id": 5, "product_id": 8, "embedding": [1.0] * 384},
    ]
    requests = [
        make_request(1, 1, top_k=2),
        make_request(2, 1, top_k=1),
        make_request(3, 1, query_text="　"),
        make_request(4, top_k=0),
    ]
    with caplog.at_level(logging.WARNING):
        answer_requests(
            create_df(spark, "product_store", store_rows),
            create_df(spark, "search_requests", requests),
            str(tmp_path),
        )
    assert "1 vectors don't have 389 values" in caplog.text

    lines = [
        line
        for path in tmp_path.rglob("*.json")
        for line in path.read_text(encoding="utf-8").splitlines()
    ]
    first_response, *other_responses = sorted(
        map(json.loads, lines), key=lambda response: response["query_id"]
    )
    assert [
        (product["id"], product["price"], product["category"])
        for product in first_response["products"]
    ] == [
        (3, "$1234.57", "N/A > N/A"),
        (4, "$0.00", "N/A > N/A"),
    ]
    assert [
        (response["status"], response["products"]) for response in other_responses
    ] == [("no_results", [])] * 3


def test_encoding_depends_only_on_tokens_in_context_window(spark):
    texts = [
        "Casco ROJO",
        "rojo, cascó!",
        "guantes",
        "w " * 128 + "casco",
        "w " * 128,
        "¿?",
        None,
    ]
    original, variant, unrelated, over_limit, at_limit, *empty = np.array(
        evaluate_expression(spark, DEFAULT_ENCODER.encode("x"), texts)
    )
    assert original @ variant == pytest.approx(1) and abs(original @ unrelated) < 0.3
    assert (over_limit == at_limit).all() and not np.any(empty)


def test_chunked_encoding_matches_untruncated_encoding(spark):
    texts = [" ".join(f"w{i}," for i in range(300)), "casco", "", None]
    expected = evaluate_expression(
        spark, TextEncoder(max_tokens=1_000).encode("x"), texts
    )
    np.testing.assert_allclose(
        evaluate_expression(spark, DEFAULT_ENCODER.encode("x", whole=True), texts),
        expected,
        atol=1e-6,
    )


def test_custom_model_input_is_batched_and_output_is_validated(spark):
    def load_model(_max_tokens: int):
        return lambda texts: np.full(
            (len(texts), 384), 2.0 if len(texts) <= 3 else np.nan
        )

    vectors = evaluate_expression(
        spark, TextEncoder(load_model, batch_size=3).encode("x"), ["a"] * 40
    )
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-6)
    with pytest.raises(PythonException, match="384 finite values"):
        evaluate_expression(
            spark,
            TextEncoder(lambda _: lambda texts: np.ones((len(texts), 10))).encode("x"),
            ["a"],
        )


def test_embeddings_are_more_similar_within_a_subcategory(spark, small_tables):
    rows = records(catalog.text_embeddings(spark, small_tables), "product_id")
    cleaned_rows = sorted(
        run_sql(small_tables, load_statement("catalog_clean_publish")),
        key=lambda row: row["product_id"],
    )
    vectors = np.array([row["text_vector"] for row in rows])
    labels = np.array([row["subcategory"] for row in cleaned_rows])
    similarities = vectors @ vectors.T
    same_subcategory = labels[:, None] == labels
    assert similarities.diagonal() == pytest.approx(1, abs=1e-4)
    assert (
        similarities[same_subcategory & ~np.eye(len(rows), dtype=bool)].mean()
        > similarities[~same_subcategory].mean() + 0.05
    )


def test_index_build_assigns_each_product_to_highest_scoring_cell(spark, small_tables):
    index_df = catalog.search_index_build(spark, small_tables)
    rows = records(index_df, "item_id")
    columns = ("item_id", "product_id", "product_name", "description")
    assert_same_rows(
        [{c: row[c] for c in columns} for row in rows],
        run_sql(small_tables, load_statement("item_id_map")),
    )

    cleaned_rows = sorted(
        run_sql(small_tables, load_statement("catalog_clean_publish")),
        key=lambda row: row["row_no"],
    )
    raw_features = np.array(
        [[float(row[feature] or 0) for feature in FEATURES] for row in cleaned_rows]
    )
    standardized = (raw_features - raw_features.mean(0)) / raw_features.std(0)
    vectors = np.array([row["vector"] for row in rows])
    np.testing.assert_allclose(
        [[row[column] for column in FEATURES.values()] for row in rows],
        standardized,
        atol=1e-9,
    )
    np.testing.assert_allclose(vectors[:, 384:], standardized, atol=1e-5)
    text_vectors = evaluate_expression(
        spark, DEFAULT_ENCODER.encode("x"), [row["description"] for row in rows]
    )
    assert (vectors[:, :384] == text_vectors).all()

    index_dir = next(
        path for path in index_df.inputFiles() if "/vectors/" in path
    ).partition("/vectors/")[0]
    index = VectorIndex(spark, index_dir)
    assert index.centroids().shape == (50, 389) and index.load().scaler is not None
    assert [row["cell_id"] for row in rows] == (vectors @ index.centroids().T).argmax(
        axis=1
    ).tolist()


def test_failed_refresh_resumes_and_preserves_orders(spark, tmp_path):
    def create_warehouse(product_name: str) -> Tables:
        row = {
            "product_id": 1,
            "product_code": "C",
            "product_name": product_name,
            "subcategory_id": 1,
        }
        row["list_price"] = Decimal(5)
        category_tables = {
            "product_subcategory": [(1, 1, "Lamps")],
            "product_category": [(1, "Accessories")],
        }
        return Tables(
            spark, write_tables(tmp_path / "in", product=[row], **category_tables)
        )

    def load_missing_model(_max_tokens: int):
        raise OSError("no model")

    output_dir = tmp_path / "out"
    rules = CatalogRules(datetime(2025, 11, 1))
    (output_dir / "orders").mkdir(parents=True)
    with pytest.raises(PythonException, match="no model"):
        refresh_from_warehouse(
            create_warehouse("first"),
            str(output_dir),
            rules,
            TextEncoder(load_missing_model),
        )
    assert values(
        refresh_from_warehouse(create_warehouse("second"), str(output_dir), rules),
        "product_name",
    ) == [("First",)]
    assert values(
        refresh_from_warehouse(create_warehouse("second"), str(output_dir), rules),
        "product_name",
    ) == [("Second",)]
    assert (
        len(
            read_published_catalog(spark, str(output_dir / "catalog"))
            .drop("row_no")
            .columns
        )
        == 52
    )
    published_names = {
        path.name for path in max(output_dir.glob("editions/*")).iterdir()
    }
    assert (output_dir / "orders").exists() and {
        "records",
        "item_ids",
        "by_category",
        "by_price",
    } <= published_names


def test_clustering_cost_is_close_to_converged_kmeans(spark, small_tables):
    vectors = read_stored_vectors(spark, small_tables)
    cell_rows = records(search.vector_cluster(spark, small_tables), "cell_id")
    centroids = np.array([row["centroid"] for row in cell_rows])
    assert [row["item_count"] for row in cell_rows] == cell_sizes(
        vectors, centroids
    ) and len(cell_rows) == 50

    reference_centroids = vectors[
        np.random.default_rng(0).choice(len(vectors), 50, replace=False)
    ]
    for _ in range(60):
        assignments = squared_distances(vectors, reference_centroids).argmin(axis=1)
        reference_centroids = np.array(
            [
                vectors[assignments == cell].mean(axis=0)
                for cell in np.unique(assignments)
            ]
        )
    cost, reference_cost = (
        squared_distances(vectors, centers).min(axis=1).sum()
        for centers in (centroids, reference_centroids)
    )
    assert cost <= 1.1 * reference_cost


def test_small_index_uses_one_cell_and_matches_exact_search(spark, tiny_tables):
    assert [
        cells.choose_cell_count(count, max_cells=50)
        for count in (0, 1, 999, 1000, 10**9)
    ] == [0, 1, 1, 50, 50]
    assert_same_rows(
        records(search.knn_indexed(spark, tiny_tables)),
        run_sql(tiny_tables, load_statement("knn_exact")),
    )


def test_probed_cell_fraction_decreases_with_store_size():
    cell_counts = [cells.choose_cell_count(10**power) for power in range(3, 8)]
    fractions = [cells.default_probe_count(count) / count for count in cell_counts]
    assert (
        cell_counts == [50, 100, 316, 1000, 3162]
        and fractions == sorted(set(fractions), reverse=True)
        and fractions[-1] < 0.05
    )


def test_single_and_batched_queries_return_same_hits(
    spark, configure, small_tables, tmp_path
):
    tables = Tables(spark, small_tables)
    index = VectorIndex(spark, str(tmp_path))
    items_df = get_searchable_items(tables["product_store"])
    queries_df = get_searchable_queries(tables["search_requests"])
    index.save(items_df, cells.train_text_centroids(items_df))
    configure(BLOCK_VECTORS, 40)
    batch_hits = values(index.search(queries_df, probes=3), "*")
    indexed_rows = records(index.vectors())
    centroids = index.centroids()
    for query in records(queries_df.filter("k = 5"), "query_id")[:2]:
        single_hits = values(
            index.search(
                queries_df.filter(f"query_id = {query['query_id']}"), probes=3
            ),
            "*",
        )
        probed_cells = np.argsort(-(centroids @ query["vector"]))[:3]
        scores = [
            np.dot(row["vector"], query["vector"])
            for row in indexed_rows
            if row["cell_id"] in probed_cells
        ]
        expected_scores = np.sort(scores)[::-1][:5] / np.linalg.norm(query["vector"])
        assert single_hits == [row for row in batch_hits if row[0] == query["query_id"]]
        assert [row[3] for row in single_hits] == pytest.approx(
            expected_scores, abs=1e-6
        )


def test_indexed_search_recall_is_at_least_90_percent(spark, small_tables):
    exact_hits = sorted(
        run_sql(small_tables, load_statement("knn_exact")), key=lambda row: row["rank"]
    )
    min_scores = {row["query_id"]: row["score"] for row in exact_hits}
    exact_scores = {
        (row["query_id"], row["item_id"]): row["score"] for row in exact_hits
    }
    indexed_hits = records(search.knn_indexed(spark, small_tables))
    assert all(
        exact_scores.get((row["query_id"], row["item_id"]), row["score"])
        == row["score"]
        for row in indexed_hits
    )
    assert sum(
        row["score"] >= min_scores[row["query_id"]] - 1e-6 for row in indexed_hits
    ) >= 0.9 * len(exact_hits)

    recall_curve = records(search.knn_recall_by_probes(spark, small_tables), "probes")
    assert {(row["request_count"], row["exact_hits"]) for row in recall_curve} == {
        (len(min_scores), len(exact_hits))
    }
    for metric in ("recall", "scanned_share"):
        series = [row[metric] for row in recall_curve]
        assert series == sorted(series) and 0 < series[0] < series[-1] == 1


def test_appended_items_are_assigned_to_existing_cells(spark, tiny_tables):
    cell_rows = records(search.vector_index_append(spark, tiny_tables), "cell_id")
    centroids = np.array([row["centroid"] for row in cell_rows])
    base_vectors, appended_vectors = (
        read_stored_vectors(spark, tiny_tables, condition)
        for condition in ("stock > 0", "nvl(stock, 0) <= 0")
    )
    assert len(cell_rows) == len(base_vectors) // 10
    assert [row["base_count"] for row in cell_rows] == cell_sizes(
        base_vectors, centroids
    )
    assert [row["appended_count"] for row in cell_rows] == cell_sizes(
        appended_vectors, centroids
    )


def test_append_is_idempotent(spark, tmp_path):
    items_df = create_df(
        spark,
        "item_id bigint, vector array<float>",
        [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])],
    )
    index = VectorIndex(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no saved search index"):
        index.load()
    index.save(items_df.filter("item_id = 1"), np.eye(2, dtype=np.float32))
    index.append(items_df)
    index.append(items_df)
    assert values(index.vectors(), "item_id", "cell_id") == [(1, 0), (2, 1), (3, 0)]
    assert index.centroids().tolist() == [[1, 0], [0, 1]] and index.scaler() is None


def test_index_reload_reports_vector_validation_status(spark, tmp_path):
    vectors = [
        make_embedding(3, 4, feature=0.1),
        None,
        [1.0],
        make_embedding(float("nan")),
        make_embedding(None),
    ]
    input_dir = write_tables(
        tmp_path,
        product_store=[{"item_id": i, "embedding": v} for i, v in enumerate(vectors)],
    )
    assert values(search.vector_index_reload(spark, input_dir), "*") == [
        (0, 389, "ok", 5, [float(np.float32(0.1)), 0, 0, 0, 0]),
        (1, None, "missing", None, None),
        (2, 1, "wrong_dimension", None, None),
        (3, 389, "not_finite", None, None),
        (4, 389, "not_finite", None, None),
    ]


def test_spanish_queries_match_english_descriptions(spark, small_tables):
    expected_subcategories = {
        "linterna": "Lamps",
        "aro": "Rims",
        "buje": "Hubs",
        "espejo": "Mirrors",
        "casco": "Helmets",
    }
    hits = values(
        search.semantic_text_search(spark, small_tables),
        "command_id",
        "rank",
        "query",
        "subcategory",
    )
    assert set(Counter(row[:2] for row in hits).values()) == {1}
    for word, subcategory in expected_subcategories.items():
        assert (
            np.mean(
                [actual == subcategory for _, _, query, actual in hits if query == word]
            )
            >= 0.9
        )


def test_lexicon_predicts_top_hits_for_held_out_sessions(spark, small_tables):
    searches_df = get_logged_searches(Tables(spark, small_tables)["chat_commands"])
    lexicon = dict(
        values(
            learn_lexicon(searches_df.filter("session_id % 2 = 0")), "word", "meaning"
        )
    )
    held_out = records(
        searches_df.filter(
            "session_id % 2 = 1 and query is not null and get(hits, 0).name is not null"
        )
    )
    translations = [
        [lexicon[word] for word in row["query"].lower().split() if word in lexicon]
        for row in held_out
    ]
    top_hit_names = [row["hits"][0]["name"].lower() for row in held_out]
    assert (
        np.mean(
            [
                any(word in name for word in words)
                for words, name in zip(translations, top_hit_names, strict=True)
            ]
        )
        >= 0.85
    )
