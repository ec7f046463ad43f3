"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [None, "", " \t\n", "\0", "a", "ñandú 漢字 🙂\r\n İ x"]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "_key _salt _record _findings _order _plan _rank _tie key rank tie data count first place whole size draw plan"
).split()


def create_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, DOCS_SCHEMA, enumerate(texts))


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def list_intermediate_tables(spark: SparkSession) -> set[Path]:
    """Return the paths of the intermediate tables in the session's checkpoint directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return {
        marker.parent
        for marker in Path(checkpoint_dir.removeprefix("file:")).glob(
            "tillwright-*/*/_SUCCESS"
        )
    }


def with_clashing_columns(docs_df: DataFrame, *output_columns: str) -> DataFrame:
    """Add sentinel columns whose names collide with the internal columns and the given output columns."""
    return docs_df.withColumns(
        {name: F.lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *output_columns)}
    )


def preserves_clashing_columns(df: DataFrame) -> bool:
    return {tuple(row) for row in df.select(*INTERNAL_COLUMN_NAMES).collect()} == {
        ("mine",) * len(INTERNAL_COLUMN_NAMES)
    }
