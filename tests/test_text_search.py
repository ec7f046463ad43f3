"""Tests for free-text search over a published store. The catalog and sessions are synthetic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.shoppers import make_command, make_hit
from tests.support import create_df, records, run_sql, values, write_tables
from tillwright.operators.cleaning import clean_products
from tillwright.operators.encoding import TextEncoder
from tillwright.operators.word_search import learn_lexicon
from tillwright.plans.index_build import SearchStore
from tillwright.plans.product_search import (
    answer_searches,
    find_products,
    get_logged_searches,
)
from tillwright.queries import search
from tillwright.queries.statements import load_statement
from tillwright.sources.tables import Tables

PRODUCTS = [
    ("aero glove", "Gloves", "7"),
    ("dome helmet", "Helmets", "30"),
    ("beam lamp", "Lamps", "12"),
]


def make_feed_rows(products: list[tuple]) -> list[dict]:
    common_fields = {"product_code": "C", "category": "Accessories", "stock": "9"}
    return [
        {
            "row_no": row_no,
            "product_id": int(price),
            "product_name": name,
            "subcategory": subcategory,
            "list_price": price,
            **common_fields,
        }
        for row_no, (name, subcategory, price) in enumerate(products)
    ]


def search_product_names(
    store: SearchStore, *texts: str | None, top_k: int = 1
) -> list[str | None]:
    requests = [
        {"query_id": query_id, "query_text": text, "top_k": top_k}
        for query_id, text in enumerate(texts)
    ]
    results = records(
        find_products(store, create_df(store.spark, "search_requests", requests)),
        "query_id",
    )
    assert all(
        (row["status"] == "no_results")
        == (row["rank"] == 0)
        == (row["item_id"] is None)
        for row in results
    )
    return [row["product_name"] for row in results]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> SearchStore:
    command_log = [
        make_command(
            i,
            "search_products",
            query="linterna",
            hits=[make_hit(5, "1", 1, f"{brand} Lamp")],
        )
        for i, brand in enumerate(["Ax", "Bo", "Cy"])
    ]
    search_store = SearchStore(spark, str(tmp_path_factory.mktemp("store")))
    lexicon_df = learn_lexicon(
        get_logged_searches(create_df(spark, "chat_commands", command_log))
    )
    search_store.publish(
        clean_products(create_df(spark, "catalog_feed", make_feed_rows(PRODUCTS))),
        lexicon=lexicon_df,
    )
    return search_store


def test_search_matches_known_terms_and_ignores_unknown_terms(store):
    assert search_product_names(store, "linterna", " LINTERNA de kayak", "casco") == [
        "Beam Lamp",
        "Beam Lamp",
        "Dome Helmet",
    ]
    assert search_product_names(store, "kayak", "¿?", " ", None) == [
        None
    ] * 4 and search_product_names(store, "casco", top_k=0) == [None]


def test_long_queries_are_not_truncated(store):
    filler = "accesorio " + " ".join(f"x{i}" for i in range(300))
    assert search_product_names(store, f"{filler} linterna", f"{filler} guantes") == [
        "Beam Lamp",
        "Aero Glove",
    ]


def test_search_raises_on_missing_store_or_encoder_mismatch(spark, store, tmp_path):
    with pytest.raises(FileNotFoundError, match="no published search store"):
        search_product_names(SearchStore(spark, str(tmp_path)), "casco")
    with pytest.raises(ValueError, match="built with the encoder"):
        find_products(
            store, create_df(spark, "search_requests", []), TextEncoder(label="other")
        )


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    def load_missing_model(_max_tokens: int):
        raise OSError("no model")

    store = SearchStore(spark, str(tmp_path))
    initial_df, updated_df = (
        clean_products(create_df(spark, "catalog_feed", make_feed_rows(rows)))
        for rows in (PRODUCTS[:2], PRODUCTS[1:])
    )
    store.publish(initial_df)
    with pytest.raises(PythonException, match="no model"):
        store.publish(updated_df, TextEncoder(load_missing_model))
    assert search_product_names(store, "casco", "lamp") == ["Dome Helmet", None]
    store.publish(updated_df)
    assert search_product_names(store, "casco", "lamp") == ["Dome Helmet", "Beam Lamp"]


def test_held_out_searches_match_subcategory_of_logged_top_hit(
    spark, small_tables, tmp_path
):
    tables = Tables(spark, small_tables)
    store = SearchStore(spark, str(tmp_path))
    searches_df = get_logged_searches(tables["chat_commands"])
    store.publish(
        clean_products(tables["catalog_feed"]),
        lexicon=learn_lexicon(searches_df.filter("session_id % 2 = 0")),
    )
    held_out_df = searches_df.filter("session_id % 2 = 1 and top_k > 0")
    logged_hits_df = held_out_df.selectExpr(
        "command_id", "get(hits, 0).item_id as item_id"
    ).join(tables["product_store"], "item_id")
    predictions = dict(
        values(
            answer_searches(store, held_out_df).filter("rank = 1"),
            "command_id",
            "subcategory",
        )
    )
    labels = values(
        logged_hits_df.dropna(subset=["subcategory"]), "command_id", "subcategory"
    )
    assert (
        np.mean(
            [
                predictions.get(command_id, "").lower() == label.lower()
                for command_id, label in labels
            ]
        )
        >= 0.85
    )


def test_text_search_matches_subcategory_of_top_vector_search_hit(spark, small_tables):
    expected_subcategories = {
        row["query_id"]: row["subcategory"].lower()
        for row in run_sql(small_tables, load_statement("search_hits"))
        if row["rank"] == 1
    }
    subcategory_sizes = Counter(
        row["subcategory"].lower()
        for row in run_sql(small_tables, load_statement("catalog_clean_publish"))
    )
    k_by_query = {
        row["query_id"]: row["k"]
        for row in run_sql(small_tables, load_statement("query_vectors"))
    }
    results = records(search.store_text_search(spark, small_tables))
    match_count = sum(
        (row["subcategory"] or "").lower()
        == expected_subcategories.get(row["query_id"])
        for row in results
    )
    assert {row["query_id"] for row in results} == k_by_query.keys()
    assert match_count >= 0.85 * sum(
        min(k_by_query[query_id], subcategory_sizes[subcategory])
        for query_id, subcategory in expected_subcategories.items()
    )


def test_encoded_text_search_returns_hits_only_for_valid_queries(spark, tmp_path):
    def pad_vector(*prefix: float) -> list[float]:
        return [*prefix, *[0.0] * (384 - len(prefix))]

    command_log = [
        make_command(i, "search_products", query="luz", top_k=k)
        for i, k in enumerate([1, 5, 0, 5, 5, 5])
    ]
    input_dir = write_tables(
        tmp_path,
        catalog_feed=make_feed_rows(PRODUCTS),
        catalog_vectors=[
            (7, pad_vector(0.6, 0.8)),
            (30, pad_vector()),
            (12, pad_vector(1)),
            (99, pad_vector(1)),
        ],
        chat_commands=command_log + command_log[:1],
        command_vectors=[
            (0, pad_vector(2)),
            (1, pad_vector(2)),
            (2, pad_vector(2)),
            (3, pad_vector(float("nan"))),
            (4, [1.0]),
        ],
    )
    hits = values(
        search.encoded_text_search(spark, input_dir),
        "command_id",
        "rank",
        "name",
        "score",
    )
    assert hits == [
        (0, 1, "Beam Lamp", 1),
        (1, 1, "Beam Lamp", 1),
        (1, 2, "Aero Glove", 0.6),
    ]
