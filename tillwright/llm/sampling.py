"""Bounded sampling for model training."""

from pyspark.sql import Column, DataFrame


def sample_by_hash(df: DataFrame, hash_col: Column, expected_rows: int) -> DataFrame:
    """Sample about `expected_rows` rows by applying a threshold to the 64-bit hash `hash_col`.

    Use as a prefilter for a top-n on the same hash, which would otherwise send n rows from every partition to one node.
    """
    fraction = min(1.0, expected_rows / max(df.count(), 1))
    return df.filter(hash_col <= int(fraction * 2**64) - 2**63 - 1)
