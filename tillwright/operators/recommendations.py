"""Item recommendations and subcategory suggestions based on text embeddings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.numbers import zero_if_null
from tillwright.functions.vectors import (
    is_nonzero_vector,
    is_valid_vector,
    slice_text_embedding,
)
from tillwright.operators.clustering import vector_sum
from tillwright.operators.matching import find_top_matches
from tillwright.operators.neighbors import DEFAULT_RECALL, find_approximate_matches
from tillwright.sources.scratch import checkpoint, materialize

# Sigmoid temperature: a cosine margin of this size over the second-best subcategory gives odds of e to 1.
_CONFIDENCE_SCALE = 0.05


def find_similar_products(
    store: DataFrame, top_k: int = 5, recall: float = DEFAULT_RECALL
) -> DataFrame:
    """Return the `top_k` most similar items for each item, excluding items of the same product."""
    items = (
        _prepare_text_vectors(store)
        .filter("has_text")
        .withColumnRenamed("product_id", "owner")
    )
    queries = items.withColumnRenamed("item_id", "query_id").withColumn(
        "k", F.lit(top_k)
    )
    return find_approximate_matches(queries, items, recall).matches.toDF(
        "item_id", "rank", "neighbor_id", "similarity"
    )


def find_out_of_stock_substitutes(
    store: DataFrame, recall: float = DEFAULT_RECALL
) -> DataFrame:
    """Match each out-of-stock item to the most similar in-stock item in its subcategory, if any."""
    items = _prepare_text_vectors(store).filter(
        F.col("has_text") & F.col("subcategory").isNotNull()
    )
    in_stock = zero_if_null("stock") > 0
    subcategory_hash = F.xxhash64("subcategory")
    out_of_stock = items.filter(~in_stock).withColumnRenamed("item_id", "query_id")
    queries = out_of_stock.withColumns(
        {"k": F.lit(1), "cells": F.array(subcategory_hash)}
    )
    best = find_approximate_matches(
        queries, items.filter(in_stock).withColumn("cell", subcategory_hash), recall
    ).matches
    substitutes = out_of_stock.select("query_id", "subcategory").join(
        best.drop("rank"), "query_id", "left"
    )
    return substitutes.toDF("item_id", "subcategory", "substitute_id", "similarity")


def suggest_subcategories(store: DataFrame, num_folds: int = 10) -> DataFrame:
    """Suggest a subcategory for each item using nearest-centroid classification by cosine similarity.

    Items are hashed into folds and scored against out-of-fold centroids, so an item's own
    (possibly wrong) label can't leak into its prediction. Unlabeled items form a separate fold.
    """
    fold = F.when(F.isnull("subcategory"), num_folds).otherwise(
        F.pmod(F.xxhash64("item_id"), F.lit(num_folds))
    )
    items = _prepare_text_vectors(store).withColumn("fold", fold)
    by_fold = (
        items.dropna(subset=["subcategory"])
        .groupBy("subcategory", "fold")
        .agg(vector_sum("vector").alias("sum"))
    )
    centroids = materialize(
        by_fold.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(num_folds))))
        .filter(F.col("cell") != F.col("fold"))
        .groupBy("subcategory", "cell")
        .agg(vector_sum("sum").cast("array<float>").alias("vector"))
        .withColumn("item_id", F.xxhash64("subcategory"))
    )
    queries = items.select(
        F.col("item_id").alias("query_id"),
        F.lit(2).alias("k"),
        "vector",
        F.array("fold").alias("cells"),
    )
    score_margin = F.max("score") - F.coalesce(
        F.max(F.when(F.col("rank") == 2, F.col("score"))), F.lit(0.0)
    )
    predictions = (
        find_top_matches(queries, centroids, "cosine")
        .groupBy(F.col("query_id").alias("item_id"))
        .agg(
            F.min_by("item_id", "rank").alias("label_id"),
            (1 / (1 + F.exp(-score_margin / _CONFIDENCE_SCALE))).alias("confidence"),
        )
    )
    labels = centroids.select("item_id", "cell", "subcategory").toDF(
        "label_id", "fold", "suggested_subcategory"
    )
    suggested = items.join(predictions, "item_id", "left").join(
        labels, ["label_id", "fold"], "left"
    )
    return suggested.select(
        "item_id", "subcategory", "suggested_subcategory", "confidence"
    ).fillna({"confidence": 0.0})


def compute_suggestion_accuracy(suggestions: DataFrame) -> DataFrame:
    """Return the number of labeled items and the fraction whose suggestion matches the label."""
    is_correct = (
        F.col("subcategory").eqNullSafe(F.col("suggested_subcategory")).cast("int")
    )
    return suggestions.dropna(subset=["subcategory"]).agg(
        F.count("*").alias("labelled_count"), F.avg(is_correct).alias("accuracy")
    )


def _prepare_text_vectors(store: DataFrame) -> DataFrame:
    records = store.filter(
        F.col("product_id").isNotNull() & is_valid_vector("embedding")
    )
    vector = slice_text_embedding("embedding").alias("vector")
    # Matching scans its inputs several times, so checkpoint to avoid revalidating every vector.
    validated = records.select("item_id", "product_id", "subcategory", "stock", vector)
    return checkpoint(validated.withColumn("has_text", is_nonzero_vector("vector")))
