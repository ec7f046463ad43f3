"""Build training shards from raw documents: filter toxicity, deduplicate, decontaminate, mix sources, and shard.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last preserves its input columns. All stages accept an empty DataFrame;
see each operator's docstring for how it handles nulls, ties and duplicate rows.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwright.llm.chains import CheckpointChain
from tillwright.llm.columns import word_count
from tillwright.llm.decontamination import decontaminate
from tillwright.llm.mixing import mix_sources
from tillwright.llm.queries import (
    NUM_SHARDS,
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    read,
    train_toxicity_model,
)
from tillwright.llm.sharding import assign_shards, build_uniform_tree, write_shards
from tillwright.llm.simhash import drop_near_duplicates
from tillwright.operators.skew import repartition_small_scan
from tillwright.session import build_session
from tillwright.sources import files
from tillwright.sources.scratch import scratch_scope


def without_toxic(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `sf_dir`. Null text is scored as an empty string."""
    return train_toxicity_model(spark, sf_dir).drop_toxic(
        repartition_small_scan(docs_df), TOXICITY_THRESHOLD
    )


def without_near_duplicates(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group. Null and blank texts form a single group."""
    return drop_near_duplicates(docs_df, shingle_words=3, max_bits=2)


def without_test_items(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark spans from the rest. Null text is treated as clean."""
    return decontaminate(docs_df, read(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match its weight. Upsampling adds rows with the same document ID."""
    return mix_sources(docs_df, word_count(), SOURCE_WEIGHTS)


def sharded(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Add the `shard` and `slot` columns. All copies of a document are assigned to the same shard."""
    return assign_shards(docs_df, build_uniform_tree(NUM_SHARDS))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_test_items),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each result as Parquet in shared storage.

    When a stage finishes, its intermediate tables are deleted and its checkpoint replaces the one from two stages back.
    """
    docs_df = read(spark, sf_dir)
    checkpoints = CheckpointChain(spark)
    for _, stage in STAGES:
        docs_df = checkpoints.store(stage, spark, docs_df, sf_dir)
    return docs_df


def main(argv: Sequence[str] | None = None) -> None:
    """Run all stages on a folder of tables, and write the shards to a new folder."""
    parser = argparse.ArgumentParser("corpus_pipeline", description=main.__doc__)
    parser.add_argument("--tables", required=True, metavar="PATH")
    parser.add_argument("--output", required=True, metavar="PATH")
    args = parser.parse_args(argv)
    spark = build_session()
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already.")
    with scratch_scope(spark):
        write_shards(run(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
