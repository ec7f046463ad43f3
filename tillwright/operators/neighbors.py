"""Approximate nearest neighbor join between two large vector tables, using the same algorithm at any scale.

Items are clustered into about √n cells with k-means, and each query probes only its nearest cells. The number
of probes depends on the data, so it is calibrated by running an exact search on a sample of queries and checking
how the cells of their true matches rank. The fraction of all pairs that still has to be scored is reported.
"""

import logging
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.cells import MAX_CELLS, choose_cell_count
from tillwright.operators.clustering import top_cells, train_centroids, vector_sum
from tillwright.operators.matching import find_top_matches, normalize_cell_columns
from tillwright.operators.matrices import normalize_rows
from tillwright.operators.ranking import top_per_group
from tillwright.session import run_concurrently
from tillwright.sources.scratch import checkpoint, materialize

logger = logging.getLogger(__name__)

DEFAULT_RECALL = 0.9


class Neighbors(NamedTuple):
    matches: DataFrame
    # Number of cells probed per query, and the fraction of pairs scored relative to an exact search.
    probes: int
    scored_share: float


def find_approximate_matches(
    queries: DataFrame,
    items: DataFrame,
    recall: float = DEFAULT_RECALL,
    sample_size: int = 500,
    max_cells: int = MAX_CELLS,
) -> Neighbors:
    """Approximate `find_top_matches` by cosine similarity, with exact scores and an expected recall of at least `recall`.

    Every item in a probed cell is scored, and queries only probe cells containing items they are allowed to match.
    """
    spark = items.sparkSession
    queries, items = normalize_cell_columns(queries, items)
    n_items, (k,), total_pairs = run_concurrently(
        spark,
        items.count,
        queries.agg(F.max("k")).first,
        lambda: _count_candidate_pairs(queries, _count_items_per_cell(items)),
    )
    if not total_pairs:
        return Neighbors(find_top_matches(queries, items, "cosine"), 0, 0.0)

    centroids, pruned_items = run_concurrently(
        spark,
        lambda: normalize_rows(
            train_centroids(
                items,
                n_items,
                choose_cell_count(n_items, max_cells, min_items=0),
                tolerance=0.05,
            )
        ),
        lambda: _drop_excess_duplicates(items, k),
    )
    clustered = checkpoint(
        pruned_items.withColumn(
            "home", F.xxhash64("cell", top_cells("vector", centroids)[0])
        )
    )
    # Treat the new cells as items so the same top-k join can select the cells each query probes.
    center = vector_sum("vector").cast("array<float>").alias("vector")
    clusters = materialize(
        clustered.groupBy(F.col("home").alias("item_id"), "cell").agg(
            center, F.count("*").alias("size")
        )
    )

    sample_ids = (
        queries.select("query_id").orderBy(F.xxhash64("query_id")).limit(sample_size)
    )
    probes = _estimate_required_probes(
        materialize(queries.join(F.broadcast(sample_ids), "query_id")),
        clustered,
        clusters,
        recall,
    )
    nearest_cells = find_top_matches(
        queries.withColumn("k", F.lit(probes)), clusters, "cosine"
    )
    probe_lists = materialize(
        nearest_cells.groupBy("query_id").agg(F.collect_list("item_id").alias("cells"))
    )

    scored_share = (
        _count_candidate_pairs(
            probe_lists, clusters.selectExpr("item_id as cell", "size")
        )
        / total_pairs
    )
    # Poorly clustered vectors allow little pruning, so the cost approaches that of a brute-force search.
    level = (
        logging.WARNING if scored_share > 0.5 and total_pairs > 10**9 else logging.INFO
    )
    logger.log(
        level,
        "Searching %d cells per query scores %.2f%% of %d pairs.",
        probes,
        100 * scored_share,
        total_pairs,
    )
    routed = queries.drop("cells").join(probe_lists, "query_id")
    return Neighbors(
        find_top_matches(routed, clustered.withColumn("cell", F.col("home")), "cosine"),
        probes,
        scored_share,
    )


def _count_items_per_cell(items: DataFrame) -> DataFrame:
    return items.groupBy("cell").agg(F.count("*").alias("size"))


def _count_candidate_pairs(queries: DataFrame, cell_sizes: DataFrame) -> float:
    probe_counts = (
        queries.select(F.explode("cells").alias("cell")).groupBy("cell").count()
    )
    return (
        probe_counts.join(cell_sizes, "cell")
        .agg(F.sum(F.col("count").cast("double") * F.col("size")))
        .first()[0]
        or 0
    )


def _estimate_required_probes(
    sample: DataFrame, clustered: DataFrame, clusters: DataFrame, recall: float
) -> int:
    """Return the minimum number of nearest cells to probe to reach `recall` on the sampled queries."""
    ground_truth = find_top_matches(sample, clustered, "cosine").join(
        clustered.select("item_id", "home"), "item_id"
    )
    ranked_cells = find_top_matches(
        sample.withColumn("k", F.lit(np.iinfo(np.int32).max)), clusters, "cosine"
    )
    hit_ranks = ranked_cells.selectExpr("query_id", "item_id as home", "rank").join(
        ground_truth.select("query_id", "home"), ["query_id", "home"]
    )
    return int(
        hit_ranks.agg(
            F.expr(f"percentile_disc({float(recall)}) within group (order by rank)")
        ).first()[0]
        or 1
    )


def _drop_excess_duplicates(items: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that can never make a top k, since clustering cannot split them across cells.

    Duplicates tie on score and the lowest item ID wins, so only the lowest k can match. When a query
    excludes one owner's items, the candidates are the lowest 2k after taking each owner's lowest k.
    """
    hashed = items.withColumn("vector", F.xxhash64("vector"))
    if "owner" in items.columns:
        hashed = top_per_group(hashed, ["cell", "vector", "owner"], ["item_id"], k)
    candidates = top_per_group(hashed, ["cell", "vector"], ["item_id"], 2 * k)
    return items.join(materialize(candidates.select("item_id")), "item_id", "left_semi")
