"""Skew-tolerant running aggregates over each key's ordered rows.

A window processes all rows of a key in one task. That works for non-skewed keys, which need only one
shuffle for any number of `with_running_aggregates` steps. Hot keys are instead range-partitioned into
consecutive slices. Each slice runs its own window, starting from a seed row that aggregates the preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.sql import with_sql
from tillwright.operators.skew import find_hot_keys
from tillwright.session import get_shuffle_partitions
from tillwright.sources.scratch import materialize

_SLICE_COLUMN = "_slice"

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RunningAggregate:
    """SQL templates to aggregate `value` over a window (`along`) and per slice (`summary`, with sort key `place`)."""

    value: str
    along: str
    summary: str
    up_to: str = "current row"


def total(value: str) -> RunningAggregate:
    """Define a running sum that includes the current row and treats nulls as 0."""
    return RunningAggregate(f"nvl({value}, 0)", "sum({value})", "sum({value})")


def first_non_null(value: str) -> RunningAggregate:
    """Define an aggregate for the first non-null value up to and including the current row."""
    return RunningAggregate(
        value, "first({value}) ignore nulls", "min_by({value}, {place})"
    )


def last_non_null(value: str, including_own: bool = True) -> RunningAggregate:
    """Define an aggregate for the last non-null value so far, including the current row if `including_own` is set."""
    frame_end = "current row" if including_own else "1 preceding"
    return RunningAggregate(
        value, "last({value}) ignore nulls", "max_by({value}, {place})", frame_end
    )


def apply_ordered_steps(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    steps: Sequence[Step],
    drop_copies: bool = False,
    hot: Sequence[Any] | None = None,
) -> DataFrame:
    """Apply steps that call `with_running_aggregates`, range-partitioning hot keys into slices.

    `key` must be non-null, and only duplicate rows may tie on `order`. Steps must pass through
    columns they don't use. Provide `hot` to skip detection if the hot keys are already known.
    """
    hot = find_hot_keys(df, key) if hot is None else hot
    if not hot:
        return _apply(_partition_by_key(df, key, order, drop_copies), steps)
    is_hot = F.col(key).isin(list(hot))
    non_hot_df = _apply(
        _partition_by_key(df.filter(~is_hot), key, order, drop_copies), steps
    )
    hot_df = _apply(
        _range_partition_hot_keys(df.filter(is_hot), key, order, drop_copies), steps
    )
    return non_hot_df.unionByName(hot_df.drop(_SLICE_COLUMN))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group, as a step of `apply_ordered_steps` whose key is one of `keys`.

    Rows with a null in any of `keys` belong to no group. They are kept, but their aggregate values are undefined.
    """
    input_df = with_sql(df, **{name: agg.value for name, agg in aggregates.items()})
    if _SLICE_COLUMN not in df.columns:
        return _apply_window_aggregates(input_df, keys, order, aggregates)

    # Range boundaries are sampled, so materialize to ensure that both downstream reads see the same slices.
    input_df = materialize(input_df)
    slice_keys = [*keys, _SLICE_COLUMN]
    sort_key = f"struct({', '.join(order)})"
    summaries = input_df.groupBy(*slice_keys).agg(
        *(
            F.expr(
                agg.summary.format(value=name, place=f"nvl2({name}, {sort_key}, null)")
            ).alias(name)
            for name, agg in aggregates.items()
        )
    )
    preceding_aggs = {
        name: replace(agg, up_to="1 preceding") for name, agg in aggregates.items()
    }
    seed_rows = _apply_window_aggregates(
        summaries, keys, [_SLICE_COLUMN], preceding_aggs
    ).withColumn("_opens", F.lit(True))
    seeded_df = input_df.unionByName(seed_rows, allowMissingColumns=True)
    slices = seeded_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), _SLICE_COLUMN
    )
    return (
        _apply_window_aggregates(
            slices, slice_keys, ["_opens desc", *order], aggregates
        )
        .filter("_opens is null")
        .drop("_opens")
    )


def _apply_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    window = f"partition by {', '.join(keys)} order by {', '.join(order)}"
    columns = {
        name: f"{agg.along.format(value=name)} over ({window} rows between unbounded preceding and {agg.up_to})"
        for name, agg in aggregates.items()
    }
    return with_sql(df, **columns)


def _apply(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    for step in steps:
        df = step(df)
    return df


def _partition_by_key(
    df: DataFrame, key: str, order: Sequence[str], drop_copies: bool
) -> DataFrame:
    if not drop_copies:
        return df
    # Deduplicate with lag(), since duplicates are adjacent in the sort that the steps already require.
    sort_key = ", ".join(order)
    is_duplicate = f"struct({sort_key}) <=> lag(struct({sort_key})) over (partition by {key} order by {sort_key})"
    return with_sql(df, _repeats=is_duplicate).filter("not _repeats").drop("_repeats")


def _range_partition_hot_keys(
    df: DataFrame, key: str, order: Sequence[str], drop_copies: bool
) -> DataFrame:
    if drop_copies:
        df = df.dropDuplicates([key, *order])
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), key, *order
    )
    return partitioned_df.withColumn(_SLICE_COLUMN, F.spark_partition_id())
