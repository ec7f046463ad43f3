"""Queries for product search, index tuning and item similarity."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.numbers import zero_if_null
from tillwright.functions.vectors import is_nonzero_vector, pad_zero_features
from tillwright.operators import cells, recommendations, search, word_search
from tillwright.operators.cleaning import clean_products
from tillwright.operators.commands import SEARCH, get_valid_commands
from tillwright.operators.descriptions import with_description
from tillwright.operators.serving import with_item_ids
from tillwright.plans.index_build import SearchStore
from tillwright.plans.product_search import (
    answer_encoded_searches,
    answer_requests,
    answer_searches,
    find_products,
    get_logged_searches,
)
from tillwright.queries import FIXED_CELL_COUNT, open_tables
from tillwright.session import run_concurrently
from tillwright.sources.scratch import checkpoint, materialize, create_scratch_folder
from tillwright.sources.vector_index import VectorIndex
from tillwright.streaming.search import start_search_stream, read_hits

logger = logging.getLogger(__name__)


def query_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each request to a normalized vector in the index's layout, or report why it is invalid."""
    return search.query_vectors(open_tables(spark, data_dir)["search_requests"])


def knn_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top-k items for each request by inner product."""
    return search.search_by_inner_product(*_load_requests_and_store(spark, data_dir))


def knn_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact nearest neighbors for each request by squared distance."""
    return search.search_by_distance(*_load_requests_and_store(spark, data_dir))


def in_stock_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top-k in-stock items for each request."""
    return search.search_in_stock(*_load_requests_and_store(spark, data_dir))


def search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's hits with their product records."""
    return search.search_hits(*_load_requests_and_store(spark, data_dir))


def product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every request with a status and display-ready products, and write the responses as JSON."""
    requests, store = _load_requests_and_store(spark, data_dir)
    return answer_requests(store, requests, create_scratch_folder(spark, "responses"))


def description_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top products for each request by keyword search over their descriptions."""
    tables = open_tables(spark, data_dir)
    products = with_description(clean_products(tables["catalog_feed"]))
    return word_search.description_search(tables["search_requests"], products)


def search_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a mapping from shopper query terms to catalog terms from the logged searches."""
    return word_search.learn_lexicon(
        get_valid_commands(open_tables(spark, data_dir)["chat_commands"], SEARCH)
    )


def semantic_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the catalog and run every logged search cross-lingually, returning one row per search and hit."""
    searches = get_logged_searches(open_tables(spark, data_dir)["chat_commands"])
    return answer_searches(
        _build_store_with_lexicon(spark, data_dir, searches), searches
    )


def encoded_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `semantic_text_search`, but use a pretrained model's stored description and query embeddings."""
    tables = open_tables(spark, data_dir)
    index = _create_scratch_index(spark)
    records = with_item_ids(clean_products(tables["catalog_feed"]))
    encoded_records = records.join(
        tables["catalog_vectors"].filter(is_nonzero_vector("text_vector")), "product_id"
    )
    items = checkpoint(
        search.get_searchable_items(
            encoded_records.withColumn("embedding", pad_zero_features("text_vector"))
        )
    )
    _, searches = run_concurrently(
        spark,
        lambda: index.save(items, cells.train_text_centroids(items)),
        lambda: get_logged_searches(tables["chat_commands"]),
    )
    return answer_encoded_searches(index, records, searches, tables["command_vectors"])


def store_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a store with a lexicon learned from the logged searches, and search it for each request's text."""
    tables = open_tables(spark, data_dir)
    store = _build_store_with_lexicon(
        spark, data_dir, get_valid_commands(tables["chat_commands"], SEARCH)
    )
    return find_products(store, tables["search_requests"])


def vector_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored vectors, save them by cell, and return each cell's centroid and size."""
    items = _load_searchable_items(spark, data_dir)
    index = _create_scratch_index(spark)
    index.save(items, cells.train_full_vector_centroids(items, FIXED_CELL_COUNT))
    cell_sizes = (
        index.vectors().groupBy("cell_id").agg(F.count("*").alias("item_count"))
    )
    return index.cells().join(cell_sizes, "cell_id", "left").fillna(0)


def vector_index_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the in-stock items, append the rest without retraining, and count both groups per cell."""
    store = open_tables(spark, data_dir)["product_store"]
    index = _create_scratch_index(spark)
    is_in_stock = zero_if_null("stock") > 0
    base_items = search.get_searchable_items(store.filter(is_in_stock))
    centroids = cells.train_full_vector_centroids(
        base_items, FIXED_CELL_COUNT, min_items=0
    )
    index.save(base_items, centroids)
    if len(centroids):
        index.append(search.get_searchable_items(store.filter(~is_in_stock)))
    cell_sizes = (
        index.vectors()
        .join(store, "item_id")
        .groupBy("cell_id")
        .agg(
            F.count_if(is_in_stock).alias("base_count"),
            F.count_if(~is_in_stock).alias("appended_count"),
        )
    )
    return index.cells().join(cell_sizes, "cell_id", "left").fillna(0)


def vector_index_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all stored vectors to an index, reload it as a search would, and run a health check."""
    index = _create_scratch_index(spark)
    index.save_unclustered(
        open_tables(spark, data_dir)["product_store"].withColumnRenamed(
            "embedding", "vector"
        )
    )
    return search.check_vector_health(index.load().vectors)


def knn_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save an inverted file (IVF) index, and answer each request by probing its nearest cells."""
    items = _load_searchable_items(spark, data_dir)
    index = _create_scratch_index(spark)
    index.save(items, cells.train_text_centroids(items))
    return index.search(
        search.get_searchable_queries(open_tables(spark, data_dir)["search_requests"])
    )


def knn_recall_by_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recall and the fraction of items scanned as the number of probed cells grows."""
    items = _load_searchable_items(spark, data_dir)
    queries = search.get_searchable_queries(
        open_tables(spark, data_dir)["search_requests"]
    )
    return cells.evaluate_recall_by_probes(
        queries, items, cells.train_text_centroids(items, FIXED_CELL_COUNT)
    )


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar other products for each item."""
    return recommendations.find_similar_products(
        open_tables(spark, data_dir)["product_store"]
    )


def out_of_stock_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each out-of-stock item, find the most similar in-stock item in the same subcategory."""
    return recommendations.find_out_of_stock_substitutes(
        open_tables(spark, data_dir)["product_store"]
    )


def subcategory_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each item's subcategory from its vector, and log the accuracy on labelled items."""
    suggestions = materialize(
        recommendations.suggest_subcategories(
            open_tables(spark, data_dir)["product_store"]
        )
    )
    labelled_count, accuracy = recommendations.compute_suggestion_accuracy(
        suggestions
    ).first()
    logger.info("Held-out accuracy on %d labelled items: %s", labelled_count, accuracy)
    return suggestions


def _build_store_with_lexicon(
    spark: SparkSession, data_dir: str, searches: DataFrame
) -> SearchStore:
    """Publish the catalog to a scratch search store, with a lexicon learned from `searches`."""
    products, lexicon = run_concurrently(
        spark,
        lambda: materialize(
            clean_products(open_tables(spark, data_dir)["catalog_feed"])
        ),
        lambda: materialize(word_search.learn_lexicon(searches)),
    )
    store = SearchStore(spark, create_scratch_folder(spark, "search"))
    store.publish(products, lexicon=lexicon)
    return store


def _load_requests_and_store(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = open_tables(spark, data_dir)
    return tables["search_requests"], tables["product_store"]


def _load_searchable_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.get_searchable_items(open_tables(spark, data_dir)["product_store"])


def _create_scratch_index(spark: SparkSession) -> VectorIndex:
    return VectorIndex(spark, create_scratch_folder(spark, "index"))
