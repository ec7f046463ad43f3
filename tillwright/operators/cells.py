"""Train, populate and search the cells of an inverted file (IVF) index (Jégou et al., 2011)."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.vectors import FEATURE_DIM, VECTOR_DIM, slice_text_embedding
from tillwright.operators.clustering import top_cells, cluster_sample, train_centroids
from tillwright.operators.matching import Metric, find_top_matches
from tillwright.operators.matrices import squared_distances, normalize_rows
from tillwright.sources.scratch import materialize

# Centroids are shipped to every task and take 6 MB at this limit.
MAX_CELLS = 4_096
# Below this item count the index uses a single cell, which makes search exact.
MIN_ITEMS_FOR_CELLS = 1_000
MIN_ITEMS_PER_CELL = 10
_MAX_REGIONS = 64


def choose_cell_count(
    item_count: int, max_cells: int = MAX_CELLS, min_items: int = MIN_ITEMS_FOR_CELLS
) -> int:
    """Scale the cell count with the square root of the item count to balance cell selection and scan costs."""
    if item_count < max(min_items, MIN_ITEMS_PER_CELL):
        return min(item_count, 1)
    return min(
        max_cells, item_count // MIN_ITEMS_PER_CELL, max(50, math.isqrt(item_count))
    )


def default_probe_count(cell_count: int) -> int:
    """Return the default number of cells to probe, which grows sublinearly with the cell count."""
    return math.ceil(max(cell_count, 1) ** 0.6)


def train_full_vector_centroids(
    items: DataFrame, max_cells: int = MAX_CELLS, min_items: int = MIN_ITEMS_FOR_CELLS
) -> np.ndarray:
    """Train k-means centroids on the full vectors, clustering on both numeric features and text embeddings."""
    item_count = items.count()
    if item_count == 0:
        return np.empty((0, VECTOR_DIM), np.float32)
    return train_centroids(
        items, item_count, choose_cell_count(item_count, max_cells, min_items)
    )


def train_text_centroids(items: DataFrame, max_cells: int = MAX_CELLS) -> np.ndarray:
    """Train unit-length centroids on the text embeddings only, zero-padding the numeric feature dimensions.

    The five numeric features have much higher variance and would dominate the clustering, but queries
    don't use them. Clustering on text keeps a query's best matches in the same cells.
    """
    item_count = items.count()
    if item_count == 0:
        return np.empty((0, VECTOR_DIM), np.float32)
    text_embeddings = items.withColumn("vector", slice_text_embedding("vector"))
    centroids = train_centroids(
        text_embeddings,
        item_count,
        choose_cell_count(item_count, max_cells),
        tolerance=0.05,
    )
    return np.pad(normalize_rows(centroids), ((0, 0), (0, FEATURE_DIM)))


def with_cell_id(items: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add `cell_id`: the cell whose centroid has the greatest inner product with the vector."""
    return items.withColumn("cell_id", top_cells("vector", centroids)[0])


def search_cells(
    queries: DataFrame,
    indexed_items: DataFrame,
    centroids: np.ndarray,
    probe_count: int | None = None,
    metric: Metric = "inner_product",
) -> DataFrame:
    """Return each query's top matches within its `probe_count` best cells, independently of other queries.

    Tasks read `indexed_items` a few cells at a time, so the table should be stored by `cell_id`.
    """
    probe_count = (
        default_probe_count(len(centroids)) if probe_count is None else probe_count
    )
    if probe_count < 1:
        raise ValueError(f"A search looks in at least one cell, not {probe_count}.")
    if len(centroids) <= probe_count:
        return find_top_matches(queries, indexed_items, metric)
    queries_with_cells = queries.withColumn(
        "cells", top_cells("vector", centroids, probe_count)
    )
    return find_top_matches(
        queries_with_cells,
        indexed_items.withColumnRenamed("cell_id", "cell"),
        metric,
        _assign_regions(centroids, probe_count),
    )


def evaluate_recall_by_probes(
    queries: DataFrame,
    items: DataFrame,
    centroids: np.ndarray,
    probe_counts: Sequence[int] = (1, 2, 5, 10, 50),
) -> DataFrame:
    """Compute recall against exact search and the fraction of items scanned for each probe count."""
    probe_order = queries.select(
        "query_id",
        F.posexplode_outer(top_cells("vector", centroids, len(centroids))).alias(
            "turn", "cell_id"
        ),
    )
    assignments = materialize(
        with_cell_id(items, centroids).select("item_id", "cell_id")
    )
    cell_sizes = assignments.groupBy("cell_id").agg(F.count("*").alias("items"))
    hit_counts = (
        find_top_matches(queries, items)
        .join(assignments, "item_id")
        .groupBy("query_id", "cell_id")
        .count()
    )
    probe_stats = (
        probe_order.join(cell_sizes, "cell_id", "left")
        .join(hit_counts, ["query_id", "cell_id"], "left")
        .fillna(0)
    )

    def sum_over_probes(probe_count: int, column: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("turn") < probe_count, F.col(column))), F.lit(0)
        )

    exact_hits = sum_over_probes(len(centroids), "count")
    recall_curve = (
        F.struct(
            F.lit(probe_count).alias("probes"),
            F.count_if(F.col("turn") == 0).alias("request_count"),
            exact_hits.alias("exact_hits"),
            sum_over_probes(probe_count, "count").alias("found_hits"),
            F.try_divide(sum_over_probes(probe_count, "count"), exact_hits).alias(
                "recall"
            ),
            F.try_divide(sum_over_probes(probe_count, "items"), F.sum("items")).alias(
                "scanned_share"
            ),
        )
        for probe_count in probe_counts
    )
    return probe_stats.agg(F.array(*recall_curve).alias("curve")).select(
        F.inline("curve")
    )


def _assign_regions(centroids: np.ndarray, probe_count: int) -> list[int]:
    """Assign each cell to a region of neighbors. Regions grow with `probe_count` so a query spans few of them."""
    cell_centroids = centroids.astype(np.float64)
    region_centroids = cluster_sample(
        cell_centroids,
        min(_MAX_REGIONS, len(cell_centroids), 2 * len(cell_centroids) // probe_count),
    )
    return squared_distances(cell_centroids, region_centroids).argmin(axis=1).tolist()
