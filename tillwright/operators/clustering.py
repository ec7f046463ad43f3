"""K-means clustering over a DataFrame of `item_id` and `vector`.

Centroids are initialized from a fixed-size sample and refined with Lloyd iterations over all vectors.
Each pass runs matrix multiplications on Arrow batches and shuffles one partial sum per task and cell.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.operators.matrices import (
    group_indices_by_label,
    squared_distances,
    squared_norms,
    to_list_array,
    to_matrix,
)
from tillwright.session import get_shuffle_partitions

logger = logging.getLogger(__name__)

_SAMPLE_PER_CELL = 64
_MAX_SAMPLE = 65_536
_SEED_TRIALS = 6
_SAMPLE_ITERATIONS = 12
# Number of vectors compared against all centroids at a time.
_VECTOR_BATCH_SIZE = 1_024


def train_centroids(
    items: DataFrame,
    item_count: int,
    cell_count: int,
    tolerance: float = 0.01,
    max_passes: int = 20,
) -> np.ndarray:
    """Train `cell_count` centroids on `item_count` items until the relative cost reduction is at most `tolerance`."""
    sample_size = min(_MAX_SAMPLE, _SAMPLE_PER_CELL * cell_count)
    sample = items.orderBy(F.xxhash64("item_id"), "item_id").select("vector")
    if item_count > 2 * sample_size:
        sample = sample.filter(
            F.pmod(F.xxhash64("item_id"), F.lit(item_count)) < 2 * sample_size
        )
    centroids = cluster_sample(
        to_matrix(sample.limit(sample_size).toArrow()["vector"]), cell_count
    )
    for _ in range(max_passes):
        centroids, improvement = _update_centroids(items, centroids)
        if improvement <= tolerance:
            break
    else:
        logger.warning(
            "Training stopped at %d passes while cells were still improving.",
            max_passes,
        )
    return centroids.astype(np.float32)


def top_cells(vector: Column | str, centroids: np.ndarray, count: int = 1) -> Column:
    """Return the top `count` cells by inner product of centroid and vector, breaking ties by lowest cell ID."""

    def top_indices(scores: np.ndarray) -> np.ndarray:
        ranked = (
            scores.argmax(axis=1)[:, None]
            if count == 1
            else np.argsort(-scores, axis=1, kind="stable")
        )
        return ranked[:, :count].astype(np.int32)

    @F.arrow_udf("array<int>")
    def rank_cells(vectors: pa.Array) -> pa.Array:
        return to_list_array(
            np.concatenate(
                [
                    top_indices(chunk @ centroids.T)
                    for chunk in _iter_vector_batches(to_matrix(vectors, None))
                ]
            )
        )

    return rank_cells(vector)


def vector_sum(vector: Column | str) -> Column:
    """Return an aggregate expression for the element-wise sum of a group's vectors."""
    return vector_to_array(Summarizer.sum(array_to_vector(vector)))


def cluster_sample(sample: np.ndarray, cell_count: int) -> np.ndarray:
    """Fit centroids to a small sample: greedy k-means++ (Arthur and Vassilvitskii, 2007), then Lloyd's algorithm."""
    rng = np.random.default_rng(0)
    sq_norms = squared_norms(sample)
    nearest = squared_distances(sample[:1], sample)[0]
    seed_indices = [0]
    while len(seed_indices) < cell_count:
        cumulative_weights = np.cumsum(nearest, dtype=np.float64)
        candidates = np.searchsorted(
            cumulative_weights, rng.random(_SEED_TRIALS) * cumulative_weights[-1]
        )
        candidate_distances = np.clip(
            sq_norms[candidates, None] - 2 * sample[candidates] @ sample.T + sq_norms,
            0,
            nearest,
        )
        best_candidate = candidate_distances.sum(axis=1).argmin()
        seed_indices.append(candidates[best_candidate])
        nearest = candidate_distances[best_candidate]

    centroids = sample[seed_indices]
    for _ in range(_SAMPLE_ITERATIONS):
        nearest = np.concatenate(
            [
                squared_distances(centroids, chunk).argmin(axis=0)
                for chunk in _iter_vector_batches(sample)
            ]
        )
        for cell, members in group_indices_by_label(nearest).items():
            centroids[cell] = sample[members].mean(axis=0)
    return centroids


def _iter_vector_batches(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the vectors in small float64 chunks to avoid copying the whole input at once."""
    for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
        yield vectors[start : start + _VECTOR_BATCH_SIZE].astype(np.float64, copy=False)


def _update_centroids(
    items: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run one Lloyd iteration. Return the new centroids and a lower bound on the relative cost reduction."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sizes, costs, max_distances = np.zeros((3, len(centroids)))
        sums, farthest_vectors = np.zeros((2, *centroids.shape))
        for vectors in (
            chunk
            for batch in batches
            for chunk in _iter_vector_batches(to_matrix(batch["vector"], None))
        ):
            distances = squared_distances(centroids, vectors)
            for cell, members in group_indices_by_label(
                distances.argmin(axis=0)
            ).items():
                errors = distances[cell, members]
                sizes[cell] += len(members)
                costs[cell] += errors.sum()
                sums[cell] += vectors[members].sum(axis=0)
                if errors.max() > max_distances[cell]:
                    max_distances[cell], farthest_vectors[cell] = (
                        errors.max(),
                        vectors[members[errors.argmax()]],
                    )
        partial_stats = {
            "cell": np.arange(len(centroids)),
            "size": sizes,
            "cost": costs,
            "reach": max_distances,
        }
        yield pa.record_batch(
            partial_stats
            | {
                "total": to_list_array(sums),
                "farthest": to_list_array(farthest_vectors),
            }
        )

    schema = "cell bigint, size double, cost double, reach double, total array<double>, farthest array<double>"
    cell_stats = (
        items.select("vector")
        .coalesce(4 * get_shuffle_partitions(items.sparkSession))
        .mapInArrow(summarize_partition, schema)
        .groupBy("cell")
        .agg(
            F.sum("size").alias("size"),
            F.sum("cost").alias("cost"),
            F.max("reach").alias("reach"),
            vector_sum("total").alias("total"),
            F.max_by("farthest", "reach").alias("farthest"),
        )
        .toArrow()
        .sort_by("cell")
    )
    sizes = cell_stats["size"].to_numpy().copy()
    total_cost = cell_stats["cost"].to_numpy().sum()
    means = np.where(
        sizes[:, None] > 0,
        to_matrix(cell_stats["total"]) / np.maximum(sizes, 1)[:, None],
        centroids,
    )
    cost_reduction = sizes @ squared_norms(means - centroids)
    cost_reduction += _reassign_centroids_to_outliers(
        means, sizes, cell_stats["reach"].to_numpy(), to_matrix(cell_stats["farthest"])
    )
    return means, cost_reduction / total_cost if total_cost > 0 else 0.0


def _reassign_centroids_to_outliers(
    centroids: np.ndarray,
    sizes: np.ndarray,
    max_distances: np.ndarray,
    farthest_vectors: np.ndarray,
) -> float:
    """Merge two cells to free a centroid for an outlier the sample missed, as long as that lowers the cost.

    Modifies `centroids` and `sizes` in place and returns the cost reduction.
    """
    cost_reduction = 0.0
    for outlier in farthest_vectors[np.argsort(-max_distances)][
        : np.count_nonzero(max_distances)
    ]:
        weights = np.outer(sizes, sizes) / np.maximum(sizes[:, None] + sizes, 1)
        merge_costs = weights * squared_distances(centroids, centroids)
        np.fill_diagonal(merge_costs, np.inf)
        target_cell, source_cell = np.unravel_index(
            merge_costs.argmin(), merge_costs.shape
        )
        net_gain = (
            squared_norms(centroids - outlier).min()
            - merge_costs[target_cell, source_cell]
        )
        if net_gain <= 0:
            break
        sizes[target_cell] += sizes[source_cell]
        centroids[target_cell] += (
            (centroids[source_cell] - centroids[target_cell])
            * sizes[source_cell]
            / max(sizes[target_cell], 1)
        )
        centroids[source_cell], sizes[source_cell] = outlier, 1
        cost_reduction += net_gain
    return cost_reduction
