"""Predefined corpus reports. Each takes a SparkSession and a data directory, and processes its entire input table.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic),
`benchmark` (item_id, text) and `pages` (page_id, url, html).
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.llm.columns import total_span_length, to_utf8_bytes, word_count
from tillwright.llm.decontamination import find_contamination
from tillwright.llm.licenses import fit_license_model
from tillwright.llm.mixing import plan_mix
from tillwright.llm.repeats import remove_repeats
from tillwright.llm.sharding import assign_shards, build_uniform_tree, shard_for_key
from tillwright.llm.simhash import near_duplicate_groups
from tillwright.llm.tokens import count_tokens
from tillwright.llm.toxicity import ToxicityModel, fit_toxicity_model
from tillwright.llm.warc import page_index, read_archives, write_archives
from tillwright.operators.skew import repartition_small_scan
from tillwright.sources.scratch import materialize, create_scratch_folder
from tillwright.sources.tables import Tables

TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
# Exactly three full regions, so adding a shard starts a fourth region and rows move only to the new shard.
NUM_SHARDS = 24
CRAWL_TIME = datetime(2025, 11, 1)

# Each record is stored as an 8-byte length prefix followed by its text.
_RECORD_OVERHEAD = 8


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return Tables(spark, data_dir).as_stored(table)


def is_held_out() -> Column:
    """Return a predicate for the third of the documents that is held out from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in `data_dir`, excluding the held-out set."""
    return fit_toxicity_model(
        read(spark, data_dir), read(spark, data_dir, "labels").filter(~is_held_out())
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count, words overlapping benchmark items, matched items and contamination flag."""
    return find_contamination(
        _read_texts(spark, data_dir), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hex and the smallest id in its connected component (Hamming distance <= 2)."""
    groups_df = near_duplicate_groups(read(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability, predicted label and nearest labeled examples."""
    scored_df = train_toxicity_model(spark, data_dir).score(
        _read_texts(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "evidence"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count, its source's total and target, and its words sampled into a corpus-sized mix."""
    docs_df = read(spark, data_dir)
    # Materialize so that words are counted only once. The text is only needed for hashing rows with a null id.
    fallback_text = F.when(F.isnull("doc_id"), F.col("text")).alias("text")
    sizes_df = materialize(
        docs_df.select("doc_id", "source", fallback_text, word_count().alias("size"))
    )
    return plan_mix(sizes_df, "size", SOURCE_WEIGHTS).select(
        "doc_id",
        "size",
        "source_size",
        F.col("targets")[0].alias("target"),
        (F.col("copies")[0] * F.col("size")).alias("taken"),
        "source",
    )


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives and report each page's payload size, digest and record type."""
    archive_dir = f"{create_scratch_folder(spark, 'archives')}/warc"
    write_archives(read(spark, data_dir, "pages"), archive_dir, CRAWL_TIME)
    return page_index(read_archives(spark, archive_dir)).drop(
        "archive", "start", "stop"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's most likely license family, all confirmed families and the lines that mention them."""
    docs_df = _read_texts(spark, data_dir)
    return (
        fit_license_model(docs_df)
        .scan(docs_df)
        .select("doc_id", "license", "licenses", "n_paragraphs", "findings")
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's stored size, checksum, shard and slot, and its shard after scaling out by one shard."""
    docs_df = read(spark, data_dir).select(
        "doc_id",
        (F.length(to_utf8_bytes()).cast("long") + _RECORD_OVERHEAD).alias("size"),
        F.crc32(to_utf8_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assigned_df = assign_shards(materialize(docs_df), build_uniform_tree(NUM_SHARDS))
    return assigned_df.withColumn(
        "grown_shard", shard_for_key("doc_id", build_uniform_tree(NUM_SHARDS + 1))
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte-level BPE token count, in total and per line."""
    counts_df = count_tokens(_read_texts(spark, data_dir))
    return counts_df.select(
        "doc_id", "n_tokens", "n_crossing", "n_unassigned", "sections"
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes and spans removed as duplicates of 100+ bytes, and a digest of the remaining text."""
    return remove_repeats(read(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        F.length(to_utf8_bytes()).cast("long").alias("n_bytes"),
        total_span_length(F.col("removed_spans")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read(spark, data_dir).select("doc_id", "text"))
