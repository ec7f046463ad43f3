"""Top-k similarity join: find the highest-scoring item vectors in the cells that each query probes.

Queries have `query_id`, `k` (at least 1), `vector` and optionally `cells`. Items have `item_id`,
`vector` and optionally `cell`. Without cells, all rows share one cell and the join is exact. If both
sides have an `owner`, pairs with the same owner are excluded. Vectors must be finite and of equal dimension.

The cross product is never materialized as rows: each task multiplies two vector blocks and emits the top k per query.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import product
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillwright.operators.matrices import (
    group_indices_by_label,
    squared_distances,
    to_matrix,
    normalize_rows,
)
from tillwright.operators.skew import has_at_most_rows
from tillwright.session import BLOCK_VECTORS, BROADCAST_ROWS, get_shuffle_partitions
from tillwright.sources.scratch import materialize

# Queries are always L2-normalized. "cosine" also normalizes the items, and "distance" uses
# the negated squared distance, so a higher score is better under every metric.
Metric = Literal["inner_product", "cosine", "distance"]

_MATCHES_SCHEMA = "query_id bigint, k bigint, item_id bigint, score double"
_EMPTY_MATCHES = pa.schema(
    {"query_id": "int64", "k": "int64", "item_id": "int64", "score": "float64"}
).empty_table()
# Scores are compared at six decimal places so that floating-point summation order can't affect ranks.
_SCORE_SCALE = 1e6
_MAX_SCORES_PER_BATCH = 1 << 20
# Maximum number of query blocks a task buffers while streaming its items.
_MAX_BUFFERED_BLOCKS = 16


def find_top_matches(
    queries: DataFrame,
    items: DataFrame,
    metric: Metric = "inner_product",
    regions: Sequence[int] | None = None,
) -> DataFrame:
    """Return each query's top k as `query_id`, 1-based `rank`, `item_id` and `score`, breaking ties by lowest item ID.

    If a row count check shows that one side is small, it is broadcast and the other is scored without a shuffle.
    Otherwise both are shuffled in bounded blocks. For items stored by cell, `regions` can map each 0-based cell
    to a region, a group of cells that are often probed together. This avoids shuffling any vectors.
    """
    owner_cols = (
        ["owner"] if "owner" in queries.columns and "owner" in items.columns else []
    )
    queries, items = normalize_cell_columns(queries, items)
    queries = queries.select(
        "query_id", F.col("k").cast("bigint"), "vector", "cells", *owner_cols
    )
    items = items.select("item_id", "vector", "cell", *owner_cols)

    limit = BLOCK_VECTORS.of(queries.sparkSession)
    if has_at_most_rows(queries, limit):
        candidates = _match_broadcast_queries(queries.toArrow(), items, metric)
    elif has_at_most_rows(items, limit):
        candidates = _match_broadcast_items(queries, items.toArrow(), metric)
    elif regions is not None:
        candidates = _match_regions(queries, items, metric, limit, regions)
    else:
        candidates = _match_blocks(queries, items, metric, limit)

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "item_id")
    ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= F.col("k")).select(
        "query_id", "rank", "item_id", "score"
    )


def normalize_cell_columns(
    queries: DataFrame, items: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Cast cell IDs to bigint on both sides, or assign all rows to cell 0 if the queries have no `cells`."""
    if "cells" in queries.columns:
        cells, cell = F.col("cells"), F.col("cell")
    else:
        cells, cell = F.array(F.lit(0)), F.lit(0)
    return queries.withColumn("cells", cells.cast("array<bigint>")), items.withColumn(
        "cell", cell.cast("bigint")
    )


def _match_broadcast_queries(
    queries: pa.Table, items: DataFrame, metric: Metric
) -> DataFrame:
    spark = items.sparkSession
    broadcast_queries = spark.sparkContext.broadcast(queries)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, top_k = None, []
        for batch in batches:
            block = block or _build_query_block(broadcast_queries.value)
            top_k = [
                _merge_top_k(
                    [
                        *top_k,
                        *_generate_candidates(block, _build_item_block(batch), metric),
                    ],
                    block.k,
                )
            ]
        yield from (_to_record_batch(block, matches) for matches in top_k)

    # The filter prunes an index stored by cell. Coalescing leaves fewer partial top-k lists to merge.
    probed_cells = pc.unique(pc.list_flatten(queries["cells"])).to_pylist()
    probed_items = items.filter(
        f"cell in ({', '.join(map(str, probed_cells))})" if probed_cells else "false"
    )
    return probed_items.coalesce(4 * get_shuffle_partitions(spark)).mapInArrow(
        match_partition, _MATCHES_SCHEMA
    )


def _match_broadcast_items(
    queries: DataFrame, items: pa.Table, metric: Metric
) -> DataFrame:
    broadcast_items = queries.sparkSession.sparkContext.broadcast(items)

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_block = None
        for batch in batches:
            item_block = item_block or _build_item_block(broadcast_items.value)
            yield _match_block_pair(_build_query_block(batch), item_block, metric)

    return queries.filter(F.lit(items.num_rows > 0)).mapInArrow(
        match_partition, _MATCHES_SCHEMA
    )


def _match_blocks(
    queries: DataFrame, items: DataFrame, metric: Metric, limit: int
) -> DataFrame:
    """Split both sides of each cell into blocks and match every pair, spreading hot cells over normal-sized tasks."""
    probes = queries.withColumn("cell", F.explode("cells")).drop("cells")

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count("*") / limit).alias(output_col))

    block_counts = materialize(
        count_blocks(probes, "query_blocks").join(
            count_blocks(items, "item_blocks"), "cell"
        )
    )
    if has_at_most_rows(block_counts, BROADCAST_ROWS.of(items.sparkSession)):
        block_counts = F.broadcast(block_counts)

    def group_by_block_pair(df: DataFrame, side: str, other_side: str) -> GroupedData:
        block = F.pmod(F.xxhash64(f"{side}_id"), F.col(f"{side}_blocks")).alias(
            f"{side}_block"
        )
        other_block = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)
        ).alias(f"{other_side}_block")
        replicated = df.join(block_counts, "cell").select(
            *df.columns, block, other_block
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
        return replicated.toDF(*replicated.columns).groupBy(
            "cell", "query_block", "item_block"
        )

    def match_pair(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return _EMPTY_MATCHES
        return pa.Table.from_batches(
            [
                _match_block_pair(
                    _build_query_block(left), _build_item_block(right), metric
                )
            ]
        )

    query_groups = group_by_block_pair(
        probes.withColumn("cells", F.array("cell")), "query", "item"
    )
    return query_groups.cogroup(
        group_by_block_pair(items, "item", "query")
    ).applyInArrow(match_pair, _MATCHES_SCHEMA)


def _match_regions(
    queries: DataFrame,
    items: DataFrame,
    metric: Metric,
    limit: int,
    regions: Sequence[int],
) -> DataFrame:
    """Match by region without shuffling items, writing each query once regardless of how many regions it probes.

    Each task buffers a bounded number of one region's queries and streams that region's items against them. A region
    that exceeds this bound, or holds more than one core's share of the items, is split into several tasks.
    """
    spark = items.sparkSession
    cell_to_region = F.expr(f"array({', '.join(map(str, regions))})")
    capacity = _MAX_BUFFERED_BLOCKS * limit
    # Hash-partition the queries into buckets (`pile`) that each fit in a task, so tasks read only the ones they need.
    buckets = range(math.ceil(queries.count() / capacity))
    probed = F.array_distinct(
        F.transform("cells", lambda cell: F.get(cell_to_region, cell))
    )
    bucketed = queries.withColumns(
        {"regions": probed, "pile": F.pmod(F.xxhash64("query_id"), F.lit(len(buckets)))}
    )
    bucketed = materialize(bucketed, partition_by="pile")

    n_queries = dict(
        bucketed.select(F.explode("regions").alias("region"))
        .groupBy("region")
        .count()
        .collect()
    )
    n_items = dict(
        items.select(F.get(cell_to_region, "cell").alias("region"))
        .dropna()
        .groupBy("region")
        .count()
        .collect()
    )
    items_per_task = max(
        limit, sum(n_items.values()) / spark.sparkContext.defaultParallelism
    )

    def split_queries(region: int, cells: str) -> list[DataFrame]:
        df = bucketed.filter(F.array_contains("regions", region)).drop("regions")
        df = df.withColumn(
            "cells",
            F.expr(f"array_intersect(cells, cast(array({cells}) as array<bigint>))"),
        )
        step = capacity * len(buckets) // n_queries[region]
        return [
            df.filter(F.col("pile").between(start, start + step - 1)).drop("pile")
            for start in buckets[::step]
        ]

    def split_items(region: int, cells: str) -> list[DataFrame]:
        region_items = items.filter(f"cell in ({cells})")
        n_blocks = math.ceil(n_items[region] / items_per_task)
        return [
            region_items.filter(f"pmod(xxhash64(item_id), {n_blocks}) = {block}")
            for block in range(n_blocks)
        ]

    def build_tasks(region: int) -> Iterator[DataFrame]:
        cells = ", ".join(
            str(cell)
            for cell, cell_region in enumerate(regions)
            if cell_region == region
        )
        for query_split, item_split in product(
            split_queries(region, cells), split_items(region, cells)
        ):
            combined = query_split.unionByName(item_split, allowMissingColumns=True)
            yield combined.coalesce(1).sortWithinPartitions("cell").mapInArrow(
                match_partition, _MATCHES_SCHEMA
            )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_blocks, top_k = [], []
        for batch in batches:
            # Query rows have a null `cell`, so they sort before all item rows.
            if query_count := batch["cell"].null_count:
                query_blocks.append(_build_query_block(batch.slice(0, query_count)))
                top_k.append(_merge_top_k([], query_blocks[-1].k))
            if query_count < batch.num_rows:
                item_block = _build_item_block(batch.slice(query_count))
                for i, block in enumerate(query_blocks):
                    top_k[i] = _merge_top_k(
                        [top_k[i], *_generate_candidates(block, item_block, metric)],
                        block.k,
                    )
        yield from map(_to_record_batch, query_blocks, top_k)

    regions_by_cost = sorted(
        n_queries.keys() & n_items.keys(),
        key=lambda region: -n_queries[region] * n_items[region],
    )
    # Without the leading empty DataFrame, Spark would run a union of single-partition inputs as one task.
    dfs = [
        spark.createDataFrame([], _MATCHES_SCHEMA),
        *(df for region in regions_by_cost for df in build_tasks(region)),
    ]
    return _union_all(dfs)


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames as a balanced tree to avoid reanalyzing the whole plan for each input."""
    mid = len(dfs) // 2
    return _union_all(dfs[:mid]).union(_union_all(dfs[mid:])) if mid else dfs[0]


class _VectorBlock(NamedTuple):
    """A block of query or item vectors in a task, with the indices of the rows that probe or belong to each cell.

    Vectors are stored as received. Only those being scored are cast to float64 and normalized.
    """

    ids: np.ndarray
    vectors: np.ndarray
    cells: dict[int, np.ndarray]
    owners: np.ndarray | None
    k: np.ndarray | None = None


class _Candidates(NamedTuple):
    """Candidate matches as parallel arrays: query row index, item ID, and score quantized to millionths."""

    rows: np.ndarray
    item_ids: np.ndarray
    units: np.ndarray


def _build_query_block(batch: pa.Table | pa.RecordBatch) -> _VectorBlock:
    query_rows = np.asarray(pc.list_parent_indices(batch["cells"]))
    probes = group_indices_by_label(np.asarray(pc.list_flatten(batch["cells"])))
    cells = {cell: query_rows[indices] for cell, indices in probes.items()}
    vectors = to_matrix(batch["vector"], None)
    return _VectorBlock(
        np.asarray(batch["query_id"]),
        vectors,
        cells,
        _get_owner_ids(batch),
        np.asarray(batch["k"]),
    )


def _build_item_block(batch: pa.Table | pa.RecordBatch) -> _VectorBlock:
    ids = np.asarray(batch["item_id"])
    vectors = to_matrix(batch["vector"], None)
    cells = {
        cell: rows[np.argsort(ids[rows])]
        for cell, rows in group_indices_by_label(np.asarray(batch["cell"])).items()
    }
    return _VectorBlock(ids, vectors, cells, _get_owner_ids(batch))


def _get_owner_ids(batch: pa.Table | pa.RecordBatch) -> np.ndarray | None:
    return np.asarray(batch["owner"]) if "owner" in batch.schema.names else None


def _match_block_pair(
    queries: _VectorBlock, items: _VectorBlock, metric: Metric
) -> pa.RecordBatch:
    return _to_record_batch(
        queries, _merge_top_k(_generate_candidates(queries, items, metric), queries.k)
    )


def _generate_candidates(
    queries: _VectorBlock, items: _VectorBlock, metric: Metric
) -> Iterator[_Candidates]:
    for cell in items.cells.keys() & queries.cells.keys():
        item_rows = items.cells[cell]
        query_rows = queries.cells[cell]
        item_vecs = items.vectors[item_rows].astype(np.float64)
        item_vecs = normalize_rows(item_vecs) if metric == "cosine" else item_vecs
        step = max(1, _MAX_SCORES_PER_BATCH // max(item_vecs.shape))
        for start in range(0, len(query_rows), step):
            rows = query_rows[start : start + step]
            query_vecs = normalize_rows(queries.vectors[rows].astype(np.float64))
            scores = (
                -squared_distances(query_vecs, item_vecs)
                if metric == "distance"
                else query_vecs @ item_vecs.T
            )
            if queries.owners is not None:
                scores[queries.owners[rows, None] == items.owners[item_rows]] = -np.inf
            row, column, quantized = _select_top_k_scores(
                scores, min(len(item_rows), queries.k[rows].max())
            )
            yield _Candidates(rows[row], items.ids[item_rows[column]], quantized)


def _select_top_k_scores(
    scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select each row's top-k candidates. Among entries tied with the k-th score, keep the first k columns."""
    kth_score = np.partition(scores, -k, axis=1)[:, -k]
    threshold = np.nextafter(kth_score - 1 / _SCORE_SCALE, -np.inf)
    row, column = np.divmod(
        np.flatnonzero(scores > threshold[:, None]), scores.shape[1]
    )
    quantized = _quantize_scores(scores[row, column])
    kth_quantized = _quantize_scores(kth_score)[row]
    keep = quantized > kth_quantized
    tied = np.flatnonzero(quantized == kth_quantized)
    keep[tied[_rank_within_rows(row[tied]) < k]] = True
    return row[keep], column[keep], quantized[keep]


def _merge_top_k(partials: Iterable[_Candidates], k: np.ndarray) -> _Candidates:
    empty = _Candidates(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    rows, item_ids, scores = (
        np.concatenate(column) for column in zip(empty, *partials, strict=True)
    )
    order = np.lexsort((item_ids, -scores, rows))
    top_k = order[_rank_within_rows(rows[order]) < k[rows[order]]]
    return _Candidates(rows[top_k], item_ids[top_k], scores[top_k])


def _rank_within_rows(sorted_rows: np.ndarray) -> np.ndarray:
    """Return each entry's 0-based position among the entries with the same row index."""
    return np.arange(len(sorted_rows)) - np.searchsorted(sorted_rows, sorted_rows)


def _quantize_scores(scores: np.ndarray) -> np.ndarray:
    return np.trunc(scores * _SCORE_SCALE + np.copysign(0.5, scores))


def _to_record_batch(queries: _VectorBlock, found: _Candidates) -> pa.RecordBatch:
    query_cols = {"query_id": queries.ids[found.rows], "k": queries.k[found.rows]}
    return pa.record_batch(
        query_cols
        | {"item_id": found.item_ids, "score": found.units / _SCORE_SCALE + 0.0}
    )
