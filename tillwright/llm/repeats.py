"""Exact substring deduplication using suffix arrays.

A suffix array over the whole corpus would not fit in one task, and isn't needed: suffixes only have to be
compared if they share a full *window*, their first `min_bytes` bytes. Windows are therefore partitioned by content.

1. A window's *anchor* (minimizer) is its substring with the lowest hash, so equal windows have equal anchors.
   Adjacent windows usually share an anchor, and are shuffled together as one *fragment* of text.
2. Windows whose anchor is unique in the corpus can't be duplicates. All others are *candidates*.
3. Candidate fragments are deduplicated, keeping the earliest copy, and partitioned by anchor.
   Each task builds the suffix array of a block of fragments, and uses the LCP array to find equal
   windows. The earliest window in each group is the *first occurrence*.
4. Candidates that aren't first occurrences are removed from their documents.

Hashes are only used for partitioning: a collision adds work but never changes the result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.sql import unique_column_name
from tillwright.llm.batches import (
    merge_spans,
    to_list_array,
    concat_ranges,
    get_bytes_and_offsets,
    records,
    is_run_start,
    iter_weighted_slices,
    rebatch_by_group,
)
from tillwright.llm.columns import SPANS_TYPE, let, to_utf8_bytes, remove_spans
from tillwright.llm.suffix_sort import lcp_array, suffix_array
from tillwright.operators.skew import lookup_join, repartition_small_scan
from tillwright.session import Limit, releasing_shuffles, get_shuffle_partitions
from tillwright.sources.scratch import materialize

# Maximum distinct fragments per anchor that a task sorts together. Above this, their windows are shuffled individually.
MAX_ANCHOR_FRAGMENTS = Limit("spark.tillwright.llm.maxAnchorFragments", 4_096)

# Chunk sizes for hashing and suffix sorting. Both are small enough to keep the arrays in the CPU cache.
_HASH_CHUNK_BYTES = 1 << 15
_SORT_BLOCK_BYTES = 1 << 19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(0xFFFFFFFF)

# Documents are ordered by `rank`, with `tie` as tiebreaker. A run is `windows` consecutive windows from byte `start`.
_DOCUMENT_KEYS = ["rank", "tie"]
_RUNS_SCHEMA = "rank long, tie long, start int, windows int"


def remove_repeats(
    docs_df: DataFrame, min_bytes: int = 100, anchor_bytes: int = 32
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller `doc_id`, or at a smaller offset in the same document. Matches may
    overlap, never cross documents, and are evaluated on the original input. Adds `removed_spans`, the merged byte
    ranges removed, and `kept`, the remaining bytes. A span may split a multibyte character, so `kept` is binary.

    `anchor_bytes` only affects performance: longer anchors match less often by chance, but cover fewer windows each.

    Null, empty and short texts are unchanged, and long texts are not truncated. Null ids sort last, texts with the
    same id are ordered by hash, and rows with the same id and text count as one document and get the same result.
    """
    if min(min_bytes, anchor_bytes) < 1:
        raise ValueError("min_bytes and anchor_bytes must be positive.")
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    tiebreaker = F.xxhash64(to_utf8_bytes())
    texts_df = docs_df.select(
        rank.alias("rank"), tiebreaker.alias("tie"), to_utf8_bytes().alias("data")
    ).filter(F.length("data") >= min_bytes)

    with releasing_shuffles(docs_df.sparkSession):
        candidates_df = materialize(
            _find_candidate_runs(texts_df, min_bytes, min(anchor_bytes, min_bytes))
        )
        fragments_df = materialize(
            _extract_fragments(texts_df, candidates_df, min_bytes)
        )
        fragments_df = _split_skewed_anchors(
            materialize(_deduplicate_fragments(fragments_df)), min_bytes
        )
        blocks_df = fragments_df.repartition(
            get_shuffle_partitions(docs_df.sparkSession), "anchor"
        ).sortWithinPartitions("anchor")
        first_occurrences_df = blocks_df.mapInArrow(
            partial(_emit_first_occurrence_runs, min_bytes=min_bytes), _RUNS_SCHEMA
        )
        spans_df = materialize(
            _compute_repeated_spans(candidates_df, first_occurrences_df, min_bytes)
        )

    join_keys = [unique_column_name(docs_df, name) for name in _DOCUMENT_KEYS]
    keyed_df = docs_df.drop("removed_spans").withColumns(
        dict(zip(join_keys, (rank, tiebreaker), strict=True))
    )
    joined_df = keyed_df.join(
        spans_df.toDF(*join_keys, "removed_spans"), join_keys, "left"
    ).drop(*join_keys)
    joined_df = joined_df.withColumn(
        "removed_spans", F.coalesce("removed_spans", F.array().cast(SPANS_TYPE))
    )
    return joined_df.withColumn(
        "kept", remove_spans(to_utf8_bytes(), F.col("removed_spans"))
    )


def _find_candidate_runs(
    texts_df: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return each document's `runs` of windows whose anchor occurs more than once."""
    # Sort so that a retried task forms the same batches, and therefore partitions its output deterministically.
    sorted_df = repartition_small_scan(texts_df).sortWithinPartitions(*_DOCUMENT_KEYS)
    runs_df = sorted_df.mapInArrow(
        partial(_emit_anchor_runs, min_bytes=min_bytes, anchor_bytes=anchor_bytes),
        f"{_RUNS_SCHEMA}, anchor long, lane int",
    )
    counted_df = runs_df.withColumn(
        "seen", F.count("*").over(Window.partitionBy("anchor", "lane"))
    )
    repeated_df = counted_df.filter((F.col("seen") > 1) | (F.col("lane") > 0))
    # Use a set because duplicate rows emit the same runs. Sort so that overlapping fragments compress well.
    distinct_runs = F.sort_array(F.collect_set(F.struct("start", "windows", "anchor")))
    return repeated_df.groupBy(*_DOCUMENT_KEYS).agg(distinct_runs.alias("runs"))


def _emit_anchor_runs(
    batches: Iterator[pa.RecordBatch], min_bytes: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield every run of consecutive windows that share an anchor.

    Two occurrences prove that an anchor repeats, so each batch sends at most two to be counted, with salt (`lane`) 0.
    The rest get distinct salts, so a very frequent passage doesn't skew a single task.
    """
    for batch in batches:
        data, offsets = get_bytes_and_offsets(batch["data"])
        starts, anchors = _find_anchor_changes(data, min_bytes, anchor_bytes)
        first_window, last_window = offsets[:-1], offsets[1:] - min_bytes
        first_run, last_run = (
            np.searchsorted(starts, window, "right") - 1
            for window in (first_window, last_window)
        )
        run_idx = concat_ranges(first_run, last_run - first_run + 1)
        doc_idx = np.repeat(np.arange(len(first_window)), last_run - first_run + 1)
        start = np.maximum(starts[run_idx], first_window[doc_idx])
        stop = np.minimum(
            np.append(starts[1:], len(data))[run_idx], last_window[doc_idx] + 1
        )
        run_columns = _build_run_columns(
            batch, doc_idx, start - first_window[doc_idx], stop - start
        )
        yield pa.record_batch(
            {
                **run_columns,
                "anchor": anchors[run_idx],
                "lane": _assign_salts(anchors[run_idx]),
            }
        )


def _find_anchor_changes(
    data: np.ndarray, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of windows whose anchor position differs from the previous window's, and their anchor hashes."""
    starts, anchors = [], []
    for offset in range(0, len(data) - min_bytes + 1, _HASH_CHUNK_BYTES):
        chunk_start = max(offset - 1, 0)
        hashes = _rolling_hashes(
            data[chunk_start : offset + _HASH_CHUNK_BYTES + min_bytes - 1], anchor_bytes
        )
        # Pack the position into the low 32 bits, so the minimum identifies the leftmost of the lowest hashes.
        minimizers = (hashes & ~_LOW_HALF_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in _doubling_steps(min_bytes - anchor_bytes + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        changes = np.flatnonzero(is_run_start(minimizers))[offset - chunk_start :]
        starts.append(chunk_start + changes)
        anchors.append(hashes[minimizers[changes] & _LOW_HALF_MASK].view(np.int64))
    return np.concatenate(starts), np.concatenate(anchors)


def _rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash the `size` bytes starting at each position."""
    hashes = data.astype(np.uint64)
    for step in _doubling_steps(size):
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> _HALF_BITS
        hashes = np.add(mixed, hashes[step:], out=mixed)
    return hashes * _HASH_MULTIPLIER


def _doubling_steps(size: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from one element to `size` elements by doubling."""
    width = 1
    while width < size:
        step = min(width, size - width)
        yield step
        width += step


def _assign_salts(anchors: np.ndarray) -> np.ndarray:
    """Assign salt 0 to up to two occurrences of each anchor, and a unique salt to every additional one."""
    order = np.argsort(anchors)
    sorted_anchors = anchors[order]
    extra_idx = order[2:][sorted_anchors[2:] == sorted_anchors[:-2]]
    salts = np.zeros(len(anchors), np.int32)
    salts[extra_idx] = extra_idx + 1
    return salts


def _extract_fragments(
    texts_df: DataFrame, candidates_df: DataFrame, min_bytes: int
) -> DataFrame:
    """Extract the text covered by each candidate run."""

    def slice_runs(data: Column) -> Column:
        return F.transform(
            "runs",
            lambda run: F.struct(
                run["start"].alias("start"),
                run["anchor"].alias("anchor"),
                F.substring(
                    data, run["start"] + 1, run["windows"] + min_bytes - 1
                ).alias("data"),
            ),
        )

    joined_df = texts_df.join(candidates_df, _DOCUMENT_KEYS)
    return joined_df.select(
        *_DOCUMENT_KEYS, F.inline_outer(let(F.col("data"), slice_runs))
    )


def _deduplicate_fragments(fragments_df: DataFrame) -> DataFrame:
    """Keep the earliest copy of each fragment. Later copies contain no first occurrences, so they can skip the sort."""
    earliest_df = fragments_df.groupBy("anchor", "data").agg(
        F.min(F.struct(*_DOCUMENT_KEYS, "start")).alias("place")
    )
    return earliest_df.select("anchor", "data", "place.*")


def _split_skewed_anchors(fragments_df: DataFrame, min_bytes: int) -> DataFrame:
    """Split the fragments of anchors that have too many, such as a common line that appears in many contexts.

    Each of their windows becomes a separate fragment, with the hash of the whole window as its anchor.
    """
    counts_df = fragments_df.groupBy("anchor").count()
    skewed_df = materialize(
        counts_df.filter(
            F.col("count") > MAX_ANCHOR_FRAGMENTS.of(fragments_df.sparkSession)
        ).select("anchor")
    )
    if skewed_df.isEmpty():
        return fragments_df
    shifts = F.explode(F.sequence(F.lit(0), F.length("data") - min_bytes))
    window = F.substring("data", F.col("shift") + 1, min_bytes)
    exploded_df = lookup_join(
        fragments_df, skewed_df, "anchor", "data", "left_semi"
    ).withColumn("shift", shifts)
    windows_df = exploded_df.withColumns(
        {"anchor": F.xxhash64(window), "data": window, "start": F.expr("start + shift")}
    )
    return lookup_join(
        fragments_df, skewed_df, "anchor", "data", "left_anti"
    ).unionByName(_deduplicate_fragments(windows_df))


def _emit_first_occurrence_runs(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["anchor"]):
        bounds = np.append(
            np.flatnonzero(is_run_start(batch["anchor"].to_numpy())), batch.num_rows
        )
        anchor_sizes = np.diff(get_bytes_and_offsets(batch["data"])[1][bounds])
        for anchor_slice in iter_weighted_slices(anchor_sizes, _SORT_BLOCK_BYTES):
            yield _find_first_occurrences(
                batch[bounds[anchor_slice.start] : bounds[anchor_slice.stop]], min_bytes
            )


def _find_first_occurrences(block: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Return the runs of windows in a block of fragments that have no earlier duplicate."""
    # Sort into corpus order, so the earliest of a group of equal windows is the one at the lowest position.
    block = block.sort_by([(name, "ascending") for name in (*_DOCUMENT_KEYS, "start")])
    data, offsets = get_bytes_and_offsets(block["data"])
    suffixes = suffix_array(data, min_bytes)
    group_ids = np.cumsum(lcp_array(data, suffixes, min_bytes) < min_bytes)

    is_window = np.zeros(len(data), bool)
    is_window[concat_ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)] = True
    is_valid = is_window[suffixes]
    first_positions = np.sort(
        np.minimum.reduceat(
            suffixes[is_valid], np.flatnonzero(is_run_start(group_ids[is_valid]))
        )
    )

    fragment_idx = np.searchsorted(offsets, first_positions, "right") - 1
    run_starts = np.flatnonzero(
        is_run_start(fragment_idx, first_positions - np.arange(len(first_positions)))
    )
    row_idx = fragment_idx[run_starts]
    start = (
        block["start"].to_numpy()[row_idx]
        + first_positions[run_starts]
        - offsets[row_idx]
    )
    return pa.record_batch(
        _build_run_columns(
            block, row_idx, start, np.diff(run_starts, append=len(first_positions))
        )
    )


def _build_run_columns(
    batch: pa.RecordBatch,
    row_idx: np.ndarray,
    start: np.ndarray,
    num_windows: np.ndarray,
) -> dict:
    key_columns = {name: batch[name].take(row_idx) for name in _DOCUMENT_KEYS}
    return {
        **key_columns,
        "start": start.astype(np.int32),
        "windows": num_windows.astype(np.int32),
    }


def _compute_repeated_spans(
    candidates_df: DataFrame, first_occurrences_df: DataFrame, min_bytes: int
) -> DataFrame:
    """Return each document's byte spans covered by candidate windows that aren't first occurrences."""

    @F.arrow_udf(SPANS_TYPE)
    def compute_spans(changes: pa.Array) -> pa.Array:
        runs = changes.flatten()
        position = (
            pc.list_parent_indices(changes).to_numpy().astype(np.int64) << 32
        ) + runs.field("start").to_numpy()
        weight = runs.field("weight").to_numpy()
        bounds, bound_idx = np.unique(
            np.append(position, position + runs.field("windows").to_numpy()),
            return_inverse=True,
        )
        repeated = np.flatnonzero(
            np.cumsum(np.bincount(bound_idx, np.append(weight, -weight))) > 0
        )
        start, stop = merge_spans(
            bounds[repeated], bounds[repeated + 1] + min_bytes - 1
        )
        return to_list_array(
            records(start=start.astype(np.int32), stop=stop.astype(np.int32)),
            start >> 32,
            len(changes),
        )

    candidate_runs_df = (
        candidates_df.select(*_DOCUMENT_KEYS, F.inline("runs"))
        .drop("anchor")
        .withColumn("weight", F.lit(1))
    )
    runs_df = candidate_runs_df.unionByName(
        first_occurrences_df.withColumn("weight", F.lit(-1))
    )
    changes_df = runs_df.groupBy(*_DOCUMENT_KEYS).agg(
        F.collect_list(F.struct("start", "windows", "weight")).alias("changes")
    )
    return changes_df.select(*_DOCUMENT_KEYS, compute_spans("changes").alias("spans"))
