"""Skew-resistant joins and group aggregates, for data where one key holds a large share of the rows."""

import math
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.sql import unique_column_name
from tillwright.session import (
    BROADCAST_ROWS,
    HOT_KEY_ROWS,
    TASK_ROWS,
    get_shuffle_partitions,
)

# Any key outside the 1,000 most frequent holds less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
# Expected number of sampled rows for a key exactly at the hot key threshold.
_EXPECTED_SAMPLES_AT_LIMIT = 200


def has_at_most_rows(df: DataFrame, limit: int) -> bool:
    """Return whether `df` has at most `limit` rows, without running a full count."""
    return not df.select().offset(limit).take(1)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter `df` to the keys in `keys_df` before joining them, if those keys are few enough to broadcast."""
    join_keys_df = keys_df.select(key)
    if not has_at_most_rows(join_keys_df, BROADCAST_ROWS.of(df.sparkSession)):
        return df
    return df.join(F.broadcast(join_keys_df), key, "left_semi")


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. A large scan isn't shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def in_bounded_tasks(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition by `keys` to bound the rows per task in a join or aggregation over `size` rows.

    The session's shuffle partition count is fixed, so its partitions would otherwise grow with the table.
    The partition count is rounded up to a multiple of the cores. Input that fits in one task is returned unchanged.
    """
    spark = df.sparkSession
    rows_per_task = TASK_ROWS.of(spark)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df
        if size <= rows_per_task
        else df.repartition(
            num_cores * math.ceil(size / rows_per_task / num_cores), *keys
        )
    )


def find_hot_keys(df: DataFrame, key: str) -> list[Any]:
    """Return the non-null values of `key` that have too many rows for one task.

    By default a hot key exceeds both `HOT_KEY_ROWS` and half the rows of an average task. Counts are
    estimated from a sample, which only affects partitioning, never which rows are kept.
    """
    spark = df.sparkSession
    threshold = HOT_KEY_ROWS.of(spark)
    fraction = min(1.0, _EXPECTED_SAMPLES_AT_LIMIT / threshold)
    counts_df = df.select(key).dropna().sample(fraction, seed=0).rollup(key).count()
    top_key_counts = dict(
        counts_df.filter(F.col("count") > threshold * fraction)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS + 1)
    )
    sample_size = top_key_counts.pop(None, 0)
    skew_threshold = (
        0
        if HOT_KEY_ROWS.is_set(spark)
        else sample_size / get_shuffle_partitions(spark) / 2
    )
    return [value for value, count in top_key_counts.items() if count > skew_threshold]


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
    hot: Sequence[Any] | None = None,
    size: int = 0,
    keep_salt: str | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to spread their fact rows across all tasks.

    The salt is a hash of the `spread_by` column, and only the lookup rows of hot keys are replicated.
    `hot` supplies precomputed hot keys, which skips detection.
    `size` is the number of rows to join, used to scale the partition count.
    `keep_salt` names an output column for the salt (0 for non-hot keys), so a later step by key and salt needs no shuffle.
    """
    hot = find_hot_keys(facts_df, key) if hot is None else hot
    if not hot:
        joined_df = in_bounded_tasks(facts_df, size, key).join(
            in_bounded_tasks(lookup_df, size, key), key, how
        )
        return joined_df.withColumn(keep_salt, F.lit(0)) if keep_salt else joined_df
    salt_column = keep_salt or unique_column_name(facts_df, "salt")
    num_salts = get_shuffle_partitions(facts_df.sparkSession)
    if keep_salt:
        # The next step reuses this partitioning, so give each task several small salt buckets to keep the load even.
        num_salts = max(num_salts, 8 * size // TASK_ROWS.of(facts_df.sparkSession))
    salts_per_key = F.when(F.col(key).isin(list(hot)), num_salts).otherwise(1)
    salted_df = facts_df.withColumn(
        salt_column, F.pmod(F.xxhash64(spread_by), salts_per_key).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    salted_df, replicated_df = (
        in_bounded_tasks(df, size, key, salt_column)
        for df in (salted_df, replicated_df)
    )
    joined_df = salted_df.join(replicated_df, [key, salt_column], how)
    return joined_df if keep_salt else joined_df.drop(salt_column)


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join a stored lookup table, using a broadcast join if it is small enough and a salted join otherwise."""
    if has_at_most_rows(lookup_df, BROADCAST_ROWS.of(facts_df.sparkSession)):
        return facts_df.join(F.broadcast(lookup_df), key, how)
    return salted_join(facts_df, lookup_df, key, spread_by, how)


def with_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    output_column: str,
    agg_func: Callable[[Column], Column],
    value: Column,
) -> DataFrame:
    """Add the sum, minimum or maximum of `value` over each row's group, or null where a key is null.

    A plain window would put the whole group in one task. Instead, partial aggregates are computed
    per salt bucket, merged per group, and joined back on the keys and salt.
    """
    salted_keys = [*keys, "_salt"]
    salted_df = df.withColumn(
        "_salt",
        F.pmod(
            F.xxhash64(spread_by), F.lit(4 * get_shuffle_partitions(df.sparkSession))
        ),
    )
    partial_agg_df = (
        salted_df.dropna(subset=list(keys))
        .groupBy(*salted_keys)
        .agg(agg_func(value).alias(output_column))
    )
    group_agg_df = partial_agg_df.withColumn(
        output_column, agg_func(F.col(output_column)).over(Window.partitionBy(*keys))
    )
    return salted_df.join(group_agg_df, salted_keys, "left").drop("_salt")


def with_group_size(
    df: DataFrame, keys: Sequence[str], spread_by: str, output_column: str
) -> DataFrame:
    """Add the row count of each row's group."""
    return with_group_aggregate(df, keys, spread_by, output_column, F.sum, F.lit(1))
