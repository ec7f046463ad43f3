"""Bin products into five sales velocity classes by quintile of units sold."""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.operators.ranking import number_rows
from tillwright.session import SUMMARY_ROWS

# Ordered from slowest to fastest.
VELOCITY_LABELS = ("Muy_Lenta", "Lenta", "Media", "Rápida", "Muy_Rápida")

_QUINTILE_INDICES = range(1, len(VELOCITY_LABELS))


def with_sales_velocity(products_df: DataFrame) -> DataFrame:
    """Add each product's `bin`, from 0 to 4, and its `sales_velocity`. Equal values share a bin."""
    binned_df = products_df.withColumn(
        "bin",
        _bin_index(
            F.col("units_sold"), compute_quintile_floors(products_df, "units_sold")
        ),
    )
    return binned_df.withColumn(
        "sales_velocity", F.get(F.lit(list(VELOCITY_LABELS)), "bin")
    )


def compute_quintile_floors(df: DataFrame, column: str) -> list[int]:
    """Return the largest value at or below each exact, linearly interpolated quintile, or [] if there are no values.

    No value lies between a quintile and its floor, so both produce the same bins. Spark's exact
    `percentile` would gather all distinct values in one task. Here they are only collected when
    cardinality is low. Otherwise the floors are selected by position from a distributed sort.
    """
    max_distinct = SUMMARY_ROWS.of(df.sparkSession)
    non_null_df = df.filter(F.col(column).isNotNull())
    histogram = sorted(non_null_df.groupBy(column).count().take(max_distinct + 1))
    if not histogram:
        return []
    if len(histogram) <= max_distinct:
        cumulative_counts = list(accumulate(count for _, count in histogram))
        return [
            histogram[bisect_right(cumulative_counts, position)][0]
            for position in _quintile_positions(cumulative_counts[-1])
        ]

    numbered_df = number_rows(
        non_null_df.select(column, "product_id"), [column, "product_id"], "position"
    )
    positions = _quintile_positions(numbered_df.count())
    value_by_position = dict(
        numbered_df.filter(F.col("position").isin(positions))
        .select("position", column)
        .collect()
    )
    return [value_by_position[position] for position in positions]


def estimate_velocity_bins(products_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Return each bin's upper edge, approximated with a single-pass quantile sketch, and its exact product count."""
    units_sold = F.col("units_sold")
    probabilities = [i / len(VELOCITY_LABELS) for i in _QUINTILE_INDICES]
    edges, max_units = products_df.agg(
        F.percentile_approx(units_sold, probabilities, accuracy), F.max(units_sold)
    ).first()
    edges = edges or [None] * len(probabilities)
    bin_structs = (
        F.struct(
            F.lit(bin_index).alias("bin"),
            F.lit(label).alias("sales_velocity"),
            F.lit(edge).cast("double").alias("upper_edge"),
            F.count_if(F.col("bin") == bin_index).alias("product_count"),
        )
        for bin_index, (label, edge) in enumerate(
            zip(VELOCITY_LABELS, [*edges, max_units], strict=True)
        )
    )
    bin_counts_df = products_df.select(_bin_index(units_sold, edges).alias("bin")).agg(
        F.array(*bin_structs).alias("bins")
    )
    return bin_counts_df.select(F.inline("bins")).dropna(subset=["upper_edge"])


def _quintile_positions(row_count: int) -> list[int]:
    return [(row_count - 1) * i // len(VELOCITY_LABELS) for i in _QUINTILE_INDICES]


def _bin_index(value: Column, edges: Sequence[int | None]) -> Column:
    """Return the number of edges strictly below `value`."""
    return F.when(
        value.isNotNull(),
        sum(((value > F.lit(edge)).cast("int") for edge in edges), F.lit(0)),
    )
