"""Weighted source mixing using hash thresholds, without sorting the documents.

Each source meets its target with some number of full passes, plus the documents whose hash is below a threshold.
The threshold comes from a histogram of sizes by hash bucket: buckets before the one that exhausts the budget
are included, later ones are excluded, and only that boundary bucket is split into finer buckets. All budgets
use the same hashes, so a smaller mix is a subset of every larger one. No Python code runs on the executors.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.sql import unique_column_name
from tillwright.operators.ranking import number_rows
from tillwright.operators.skew import lookup_join
from tillwright.sources.scratch import materialize

_HASH_BITS = 60
_BUCKET_BITS = 12

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs_df: DataFrame,
    size: Column | str,
    weights: Weights,
    budgets: Sequence[float] = (1.0,),
    max_passes: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document go into each mix. The input must also have a `source` column.

    `weights` is either a mapping from source to weight (missing sources get 0) or a sequence that is assigned
    round-robin to the sources in name order. Each of `budgets` is the size of a mix as a fraction of total `size`.
    A source is capped at `max_passes` times its own size; any shortfall is redistributed to the others by weight.

    Adds `source_size` and two arrays with one entry per budget: the source's `targets` and the document's `copies`.
    Each source ends up within half a document of its target. Results depend on `seed`, not on partitioning.

    A null source is treated as its own source and sorts last. Null and negative sizes count as 0, and a source of
    total size 0 is never sampled. Rows with the same id are sampled together, as are null-id rows with the same text.
    """
    if (
        min(
            [
                *budgets,
                max_passes,
                *(weights.values() if isinstance(weights, Mapping) else weights),
            ]
        )
        < 0
    ):
        raise ValueError("Weights, budgets and max_passes can't be negative.")
    if not budgets or not weights:
        raise ValueError("A mix needs weights and at least one budget.")
    # Non-null join key that preserves the sort order of the sources.
    source_key = F.coalesce(F.concat(F.lit("named "), "source"), F.lit("unnamed"))
    doc_hash = F.when(F.isnull("doc_id"), F.xxhash64("text")).otherwise(
        F.xxhash64("doc_id")
    )
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(doc_hash, F.lit(seed)), 64 - _HASH_BITS
    )

    sizes_df = materialize(
        docs_df.select(
            source_key.alias("key"),
            sample_hash.alias("draw"),
            _non_negative_size(size).alias("size"),
        )
    )
    sources_df = _with_source_weights(
        sizes_df.groupBy("key").agg(F.sum("size").alias("source_size")), weights
    )
    thresholds_df = _compute_thresholds(
        sizes_df, _compute_targets(sources_df, budgets, max_passes)
    )
    per_budget = F.sort_array(
        F.collect_list(F.struct("budget", "target", "passes", "threshold"))
    )
    key_col = unique_column_name(docs_df, "key")
    plan_col = unique_column_name(docs_df, "plan")
    plans_df = materialize(
        thresholds_df.groupBy(F.col("key").alias(key_col), "source_size").agg(
            per_budget.alias(plan_col)
        )
    )

    joined_df = lookup_join(
        docs_df.withColumn(key_col, source_key).drop("source_size"),
        plans_df,
        key_col,
        sample_hash,
    )
    copies = F.transform(
        plan_col,
        lambda plan: plan["passes"] + (sample_hash < plan["threshold"]).cast("int"),
    )
    return joined_df.withColumns(
        {"targets": F.col(plan_col)["target"], "copies": copies}
    ).drop(key_col, plan_col)


def mix_sources(
    docs_df: DataFrame,
    size: Column | str,
    weights: Weights,
    budget: float = 1.0,
    max_passes: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed dataset: each input row, unchanged, repeated as many times as `plan_mix` specifies."""
    packed_df = docs_df.select(
        "doc_id",
        "text",
        "source",
        _non_negative_size(size).alias("size"),
        F.struct("*").alias("whole"),
    )
    plan_df = plan_mix(packed_df, "size", weights, [budget], max_passes, seed)
    return plan_df.select(
        "whole", F.explode(F.array_repeat(F.lit(0), F.col("copies")[0]))
    ).select("whole.*")


def _non_negative_size(size: Column | str) -> Column:
    return F.greatest(size, F.lit(0)).cast("long")


def _with_source_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    """Return the materialized sources with a `weight` column added."""
    if isinstance(weights, Mapping):
        keys = F.lit(
            ["unnamed" if name is None else f"named {name}" for name in weights]
        )
        weight_map = F.map_from_arrays(
            keys, F.lit([float(weight) for weight in weights.values()])
        )
        return materialize(
            sources_df.withColumn(
                "weight", F.coalesce(F.try_element_at(weight_map, "key"), F.lit(0.0))
            )
        )
    weight_index = (F.col("place") % len(weights)).cast("int")
    return number_rows(sources_df, ["key"], "place").withColumn(
        "weight", F.lit(list(map(float, weights)))[weight_index]
    )


def _compute_targets(
    sources_df: DataFrame, budgets: Sequence[float], max_passes: float
) -> DataFrame:
    """Compute the `target` size, number of full `passes` and remaining size (`wanted`) per source and budget."""
    size = F.col("source_size")
    weight = F.col("weight")
    max_size = size * float(max_passes)

    def solve_size_per_weight(budget: float) -> float:
        """Raise the size per unit weight until no more sources hit their cap (water-filling). Collects only sums."""
        level = 0.0
        while True:
            is_capped = weight * level >= max_size
            sums = (
                F.sum(size),
                F.sum(F.when(is_capped, max_size)),
                F.sum(F.when(~is_capped, weight)),
            )
            total_size, capped_size, uncapped_weight = (
                value or 0 for value in sources_df.agg(*sums).first()
            )
            next_level = (
                (budget * total_size - capped_size) / uncapped_weight
                if uncapped_weight
                else level
            )
            if next_level <= level:
                return level
            level = next_level

    levels = F.posexplode(
        F.lit([solve_size_per_weight(budget) for budget in budgets])
    ).alias("budget", "level")
    targets_df = sources_df.select("*", levels).withColumn(
        "target", F.least(weight * F.col("level"), max_size)
    )
    passes = F.coalesce(F.floor(F.try_divide("target", size)), F.lit(0)).cast("int")
    remainder = F.col("target") - passes * size
    return targets_df.select(
        "key",
        "source_size",
        "budget",
        "target",
        passes.alias("passes"),
        remainder.alias("wanted"),
    )


def _compute_thresholds(sizes_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Add the hash `threshold` that brings each source's sampled size closest to `wanted`.

    Until a row is `settled`, its threshold is the lower bound of the bucket in which that size is reached.
    """
    thresholds_df = targets_df.withColumns(
        {"threshold": F.lit(0).cast("long"), "settled": F.col("wanted") <= 0}
    )
    for bits in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        pending_df = thresholds_df.filter(~F.col("settled"))
        if pending_df.isEmpty():
            break
        thresholds_df = materialize(
            thresholds_df.filter("settled").unionByName(
                _refine_thresholds(sizes_df, pending_df, bits)
            )
        )
    return thresholds_df


def _refine_thresholds(
    sizes_df: DataFrame, thresholds_df: DataFrame, bits: int
) -> DataFrame:
    """Narrow each boundary bucket to the sub-bucket, `bits` wide, in which the cumulative size reaches `wanted`."""
    joined_df = lookup_join(sizes_df.filter("size > 0"), thresholds_df, "key", "draw")
    in_bucket_df = joined_df.filter(
        F.shiftright(F.col("draw") - F.col("threshold"), bits + _BUCKET_BITS) == 0
    )
    histogram_df = in_bucket_df.groupBy(
        *thresholds_df.columns, F.shiftright("draw", bits).alias("bucket")
    ).agg(F.sum("size").alias("held"), (F.min("draw") == F.max("draw")).alias("single"))

    # Each window partition is one histogram, so it has at most 4,096 rows.
    preceding_size = F.sum("held").over(
        Window.partitionBy("key", "budget").orderBy("bucket")
    ) - F.col("held")
    boundary_df = histogram_df.withColumn(
        "wanted", F.col("wanted") - preceding_size
    ).filter("wanted > 0 AND wanted <= held")
    # Include a single-document bucket if that gets at least as close to the target as excluding it.
    include_bucket = (F.col("single") & (2 * F.col("wanted") >= F.col("held"))).cast(
        "long"
    )
    updated_cols = {
        "threshold": F.shiftleft(F.col("bucket") + include_bucket, bits),
        "settled": F.col("single"),
    }
    return boundary_df.withColumns(updated_cols).select(*thresholds_df.columns)
