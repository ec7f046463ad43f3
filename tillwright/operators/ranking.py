"""Global row numbering and top-N selection per group."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.session import get_shuffle_partitions
from tillwright.sources.scratch import materialize

# `monotonically_increasing_id` stores the row index in the lower 33 bits and the partition ID in the upper bits.
_ROW_BITS = 33


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], name: str, start: int = 0
) -> DataFrame:
    """Assign consecutive row numbers beginning at `start`. `order` must not produce ties.

    After a distributed sort, each partition numbers its rows locally and adds the row count of
    the preceding partitions as an offset. Only the partition sizes are collected to the driver.
    """
    sorted_df = materialize(
        rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    offset_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return sorted_df.withColumn(
        name, offset_array[partition_id] + F.col(name) % (1 << _ROW_BITS)
    )


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    name: str = "rank",
) -> DataFrame:
    """Return the top `limit` rows of each group, ranked from 1.

    Spark pushes a literal limit down to each input partition, which shrinks skewed groups before the shuffle.
    That optimization is disabled above `windowGroupLimitThreshold`, so larger limits are first applied per salt.
    """
    spark = rows.sparkSession
    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(F.xxhash64(*rows.columns), F.lit(get_shuffle_partitions(spark)))
        local_rank = F.row_number().over(
            Window.partitionBy(*keys, salt).orderBy(*order)
        )
        rows = (
            rows.withColumn("_in_part", local_rank)
            .filter(F.col("_in_part") <= limit)
            .drop("_in_part")
        )
    ranked = rows.withColumn(
        name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(name) <= limit)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, keys, order, 1, "_rank").drop("_rank")
