"""Daily order aggregates, updated incrementally from the stream of order writes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwright.functions.numbers import AMOUNT_TYPE, TOTAL_TYPE, zero_if_null
from tillwright.operators.order_reports import with_average_ticket
from tillwright.operators.orders import filter_confirmed_orders, get_current_orders
from tillwright.sources.change_log import ChangeLog
from tillwright.streaming.runner import start_job


@dataclass(frozen=True)
class DailyOrderStats:
    """Daily order totals. Each order's contribution (`share`) is also stored, so an update can retract it."""

    spark: SparkSession
    folder: str

    def start(
        self, writes_df: DataFrame, checkpoint_folder: str, interval: str | None = None
    ) -> StreamingQuery:
        contribution = F.struct(
            F.col("created_at").cast("date").alias("day"),
            zero_if_null("total_amount").alias("amount"),
        )
        contributions_df = filter_confirmed_orders(writes_df).select(
            "order_id", "write_id", contribution.alias("share")
        )
        return start_job(contributions_df, self._apply, checkpoint_folder, interval)

    def read(self) -> DataFrame:
        """Return the order count, total sales and average ticket for each day with at least one order."""
        return with_average_ticket(self._days.read().filter(F.col("order_count") > 0))

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self._shares.read(before=batch_id, keys=batch_df).select(
            "order_id",
            F.col("write_id").alias("known_write_id"),
            F.col("share").alias("replaced"),
        )
        is_newer = F.isnull("known_write_id") | (
            F.col("write_id") > F.col("known_write_id")
        )
        updates_df = (
            get_current_orders(batch_df)
            .join(existing_df, "order_id", "left")
            .filter(is_newer)
            .drop("known_write_id")
        )
        upserted_df = self._shares.upsert(updates_df, batch_id)

        def build_delta(contribution_col: str, sign: int) -> Column:
            day = F.col(f"{contribution_col}.day")
            amount = F.col(f"{contribution_col}.amount") * sign
            return F.struct(
                day.alias("order_date"),
                F.lit(sign).alias("order_count"),
                amount.alias("total_sales"),
            )

        deltas_df = upserted_df.select(
            F.inline(F.array(build_delta("share", 1), build_delta("replaced", -1)))
        ).dropna()
        daily_totals_df = (
            self._days.read(before=batch_id)
            .unionByName(deltas_df)
            .groupBy("order_date")
            .agg(
                F.sum("order_count").alias("order_count"),
                F.sum("total_sales").cast(TOTAL_TYPE).alias("total_sales"),
            )
        )
        # With one row per day, this table is small enough to rewrite in full.
        self._days.replace(daily_totals_df, batch_id)

    @property
    def _shares(self) -> ChangeLog:
        contribution_type = f"struct<day: date, amount: {AMOUNT_TYPE}>"
        schema = f"order_id string, write_id bigint, share {contribution_type}, replaced {contribution_type}"
        return ChangeLog(self.spark, f"{self.folder}/orders", "order_id", schema)

    @property
    def _days(self) -> ChangeLog:
        schema = f"order_date date, order_count bigint, total_sales {TOTAL_TYPE}"
        return ChangeLog(self.spark, f"{self.folder}/days", "order_date", schema)
