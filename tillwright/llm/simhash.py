"""Near-duplicate detection with SimHash (Charikar, 2002) and an inverted index on fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their eight bytes. The index maps each
(position, byte) to a posting list; pairs that appear together in at least 8 - d lists are then verified.

A global index would have only 2,048 posting lists, so it is partitioned into *blocks*: d differing bits leave at
least 4 - d of the four byte pairs unchanged, and a block holds the fingerprints that match on one such combination
(Manku et al., 2007). Each task indexes the remaining bytes of its blocks, and returns a spanning forest of the
matches rather than all pairs. Fingerprints are deduplicated first, so exact duplicates cost the same as one text.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillwright.functions.sql import unique_column_name
from tillwright.llm.batches import (
    concat_ranges,
    is_run_start,
    iter_weighted_slices,
    rebatch_by_group,
)
from tillwright.llm.columns import to_utf8_bytes
from tillwright.operators.graph import connected_components, merge_components
from tillwright.operators.skew import lookup_join, repartition_small_scan
from tillwright.session import Limit, get_shuffle_partitions
from tillwright.sources.scratch import materialize

# Larger blocks are split on additional bytes. With max_bits=2, a sub-block has at most 65,536 fingerprints.
MAX_BLOCK_FINGERPRINTS = Limit("spark.tillwright.llm.maxBlockFingerprints", 4_096)

_SEED = 42
_FINGERPRINT_BYTES = 8
# Chunk sizes for summing the bits of shingle hashes and for counting candidate pairs.
_VOTE_CHUNK_SIZE = 1 << 15
_MAX_PAIRS_PER_CHUNK = 1 << 20


def simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute a 64-bit fingerprint as the bitwise majority of the XXH64 hashes of the text's shingles.

    Words are split on ASCII whitespace with A-Z lowercased, and repeated shingles count each time. A text with
    fewer than `shingle_words` words is one shingle. Null or blank text has fingerprint 0, and a tied bit is 0.
    """

    def compute_fingerprint(data: bytes) -> int:
        words = data.lower().split()
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(
                *(islice(words, offset, None) for offset in range(shingle_size)),
                strict=False,
            ),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
        votes = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _VOTE_CHUNK_SIZE):
            votes += (
                np.unpackbits(hashes[start : start + _VOTE_CHUNK_SIZE].view(np.uint8))
                .reshape(-1, 64)
                .sum(0, np.uint16)
            )
        return int.from_bytes(
            np.packbits(2 * votes > len(hashes)).tobytes(), signed=True
        )

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(data.as_py()) for data in texts], pa.int64()
        )

    if shingle_words < 1:
        raise ValueError("shingle_words must be positive.")
    return fingerprints(to_utf8_bytes(text))


def near_duplicate_groups(
    docs_df: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_bits` (0 to 3). Null and blank texts are
    matched like any other. Rows with a null id are included; `component_id` is null only if all ids in the group are.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        repartition_small_scan(docs_df.select("doc_id", "text")).select(
            "doc_id", fingerprint
        )
    )
    grouped_df = _with_component_min(fingerprints_df, "doc_id", max_bits)
    return grouped_df.select(
        "doc_id", "fingerprint", F.col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Keep one row from each group of `near_duplicate_groups`, with all its columns.

    The row with the smallest id is kept, nulls last. Ties between texts with the same id are broken by hash,
    and among rows with the same id and text an arbitrary one is kept.
    """
    key_col = unique_column_name(docs_df, "key")
    row_key = F.concat_ws(":", F.xxhash64(to_utf8_bytes()), "doc_id")
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", row_key.alias(key_col)
    ).alias("place")
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        repartition_small_scan(docs_df.select("doc_id", "text")).select(
            sort_key, fingerprint
        )
    )

    is_canonical = (F.col("place") == F.col("first")).alias("stays")
    counts_df = (
        _with_component_min(fingerprints_df, "place", max_bits)
        .groupBy(F.col("place")[key_col].alias(key_col), is_canonical)
        .count()
    )
    duplicates_df = materialize(
        counts_df.filter(~F.col("stays") | (F.col("count") > 1))
    )

    keyed_df = docs_df.withColumn(key_col, row_key)
    salt = F.spark_partition_id()
    deduped_df = lookup_join(
        keyed_df, duplicates_df.select(key_col), key_col, salt, "left_anti"
    )
    repeated_keys_df = duplicates_df.filter("stays").select(key_col)
    if not repeated_keys_df.isEmpty():
        deduped_df = deduped_df.unionByName(
            lookup_join(
                keyed_df, repeated_keys_df, key_col, salt, "left_semi"
            ).dropDuplicates([key_col])
        )
    return deduped_df.drop(key_col)


def build_fingerprint_edges(fingerprints_df: DataFrame, max_bits: int) -> DataFrame:
    """Build (`node`, `other`) edges with the same connectivity as all pairs of distinct fingerprints within `max_bits`."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3.")
    spark = fingerprints_df.sparkSession
    byte_pairs = [
        (position, position + 1) for position in range(0, _FINGERPRINT_BYTES, 2)
    ]
    bands = [
        set(chain(*pairs))
        for pairs in combinations(byte_pairs, len(byte_pairs) - max_bits)
    ]
    # Near duplicates that match on a band also match on at least `max_bits` of the bytes outside it.
    sub_block_masks = [
        _byte_masks(
            band.union(extra)
            for extra in combinations(
                sorted(set(range(_FINGERPRINT_BYTES)) - band), max_bits
            )
        )
        for band in bands
    ]

    def block_key(mask_col: str) -> Column:
        return F.xxhash64(
            "route", mask_col, F.col("fingerprint").bitwiseAND(F.col(mask_col))
        )

    members_df = fingerprints_df.select(
        "fingerprint", F.posexplode(_byte_masks(bands)).alias("route", "mask")
    )
    members_df = members_df.withColumn("block", block_key("mask"))
    skewed_df = materialize(
        members_df.groupBy("block")
        .count()
        .filter(F.col("count") > MAX_BLOCK_FINGERPRINTS.of(spark))
    )
    if not skewed_df.isEmpty():
        split_masks = F.when(F.isnull("count"), F.array("mask")).otherwise(
            F.array(*sub_block_masks)[F.col("route")]
        )
        members_df = lookup_join(
            members_df, skewed_df, "block", "fingerprint", "left"
        ).withColumn("cut", F.explode(split_masks))
        members_df = members_df.withColumn("block", block_key("cut"))

    partitioned_df = members_df.select("block", "mask", "fingerprint").repartition(
        get_shuffle_partitions(spark), "block"
    )
    return partitioned_df.sortWithinPartitions("block").mapInArrow(
        partial(_emit_block_edges, max_bits), "node long, other long"
    )


def _with_component_min(
    fingerprints_df: DataFrame, order_col: str, max_bits: int
) -> DataFrame:
    """Add `first`, the minimum of `order_col` over the connected component of each row's fingerprint."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(order_col).alias("first"), F.count("*").alias("rows")
        )
    )
    roots_df = connected_components(
        build_fingerprint_edges(distinct_df, max_bits)
    ).withColumnRenamed("node", "fingerprint")
    duplicates_df = distinct_df.join(roots_df, "fingerprint", "left").filter(
        F.isnotnull("root") | (F.col("rows") > 1)
    )
    members_df = materialize(
        duplicates_df.select(
            "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
        )
    )
    component_min_df = materialize(
        members_df.groupBy("root").agg(F.min("first").alias("first"))
    )
    lookup_df = materialize(
        lookup_join(
            members_df.drop("first"), component_min_df, "root", "fingerprint"
        ).drop("root")
    )
    return lookup_join(
        fingerprints_df, lookup_df, "fingerprint", order_col, "left"
    ).withColumn("first", F.coalesce("first", order_col))


def _byte_masks(position_sets: Iterable[set[int]]) -> Column:
    """Return an array with one 64-bit mask for each set of byte positions."""
    masks = (
        bytes(255 * (position in positions) for position in range(_FINGERPRINT_BYTES))
        for positions in position_sets
    )
    return F.lit(np.frombuffer(b"".join(masks), "<i8"))


def _emit_block_edges(
    max_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["block"]):
        mask = batch["mask"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        block_ids = np.cumsum(is_run_start(batch["block"].to_numpy()))
        in_band = _to_byte_matrix(mask) > 0
        band_bytes = in_band.sum(axis=1)
        roots = np.arange(len(fingerprints))
        for left, right, shared_bytes in _count_shared_bytes(
            block_ids, _to_byte_matrix(fingerprints), ~in_band
        ):
            is_candidate = (
                band_bytes[left] + shared_bytes >= _FINGERPRINT_BYTES - max_bits
            )
            left = left[is_candidate]
            right = right[is_candidate]
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_bits
            )
            roots = merge_components(roots, left[is_match], right[is_match])
        non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
        yield pa.record_batch(
            {"node": fingerprints[non_roots], "other": fingerprints[roots[non_roots]]}
        )


def _count_shared_bytes(
    block_ids: np.ndarray, values: np.ndarray, is_indexed: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield pairs of rows from the same block with the number of indexed bytes they share, in bounded chunks."""
    row, position = np.nonzero(is_indexed)
    term = (block_ids[row] * _FINGERPRINT_BYTES + position) * 256 + values[
        row, position
    ]
    postings = np.argsort(term, kind="stable")
    # Pair each posting with the ones after it in its posting list.
    next_posting = np.empty(len(term), np.int64)
    next_posting[postings] = np.arange(1, len(term) + 1)
    num_pairs = np.searchsorted(term[postings], term, "right") - next_posting

    for row_slice in iter_weighted_slices(
        np.bincount(row, num_pairs), _MAX_PAIRS_PER_CHUNK
    ):
        chunk = slice(*np.searchsorted(row, [row_slice.start, row_slice.stop]))
        left = np.repeat(row[chunk], num_pairs[chunk])
        right = row[postings[concat_ranges(next_posting[chunk], num_pairs[chunk])]]
        pairs, counts = np.unique(left * len(block_ids) + right, return_counts=True)
        yield *np.divmod(pairs, len(block_ids)), counts


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.astype("<i8").view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)
