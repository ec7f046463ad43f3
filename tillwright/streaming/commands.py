"""Ingest the command stream into a typed landing table, quarantining invalid commands."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwright.functions.times import timestamp_ntz_literal
from tillwright.operators.commands import ARGUMENTS, parse_commands
from tillwright.sources import files
from tillwright.sources.tables import empty_table, read_table_or_empty
from tillwright.streaming.runner import start_job

_COMMAND_METADATA_FIELDS = ("command_id", "session_id", "ts", "received_at", "tool")
_LANDING_SCHEMA = f"""
    command_id bigint, session_id bigint, ts timestamp_ntz, received_at timestamp_ntz, tool string, status string,
    {", ".join(f"{name} {data_type}" for name, (data_type, _, _) in ARGUMENTS.items())}, raw_arguments string,
    received_on date, batch_id bigint, landed_in string"""


@dataclass(frozen=True)
class CommandLandingTable:
    """A Parquet table partitioned by received date, batch ID and destination (`commands` or `quarantine`).

    Duplicates of a command have the same `received_at`, so each batch is deduplicated against only the few
    files in its own time range. A watermark would also bound the work, but would drop late-arriving files.
    """

    spark: SparkSession
    folder: str

    def start(
        self,
        commands_df: DataFrame,
        checkpoint_folder: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        return start_job(
            commands_df.select(*_COMMAND_METADATA_FIELDS, "arguments"),
            self._land,
            checkpoint_folder,
            interval,
        )

    def commands(self) -> DataFrame:
        """Return the valid commands with their typed arguments."""
        return self._read("commands").select(
            *_COMMAND_METADATA_FIELDS, "status", *ARGUMENTS
        )

    def quarantine(self) -> DataFrame:
        """Return the unknown and malformed commands with their raw arguments."""
        return self._read("quarantine").select(
            *_COMMAND_METADATA_FIELDS, "status", "raw_arguments"
        )

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        min_ts, max_ts = batch_df.agg(
            F.min("received_at"), F.max("received_at")
        ).first()
        if min_ts is None:
            return
        partition_paths = [
            f"{self.folder}/{name}"
            for name in files.list_names(self.spark, self.folder)
            if f"received_on={min_ts.date()}" <= name <= f"received_on={max_ts.date()}"
        ]
        reader = self.spark.read.schema(_LANDING_SCHEMA).option("basePath", self.folder)
        existing_df = (
            reader.parquet(*partition_paths)
            if partition_paths
            else empty_table(self.spark, _LANDING_SCHEMA)
        )
        in_time_range = F.col("received_at").between(
            timestamp_ntz_literal(min_ts), timestamp_ntz_literal(max_ts)
        )
        seen_df = existing_df.filter(
            in_time_range & (F.col("batch_id") < batch_id)
        ).select("command_id", "batch_id")

        # Use a left join and null filter: Spark would push an anti join below the deduplication and shuffle duplicates.
        new_df = (
            batch_df.dropDuplicates(["command_id"])
            .join(seen_df, "command_id", "left")
            .filter(F.isnull("batch_id"))
        )
        is_valid = F.col("status") == "ok"
        partition_cols = {
            "received_on": F.col("received_at").cast("date"),
            "batch_id": F.lit(batch_id),
            "landed_in": F.when(is_valid, "commands").otherwise("quarantine"),
        }
        parsed_df = parse_commands(new_df).withColumns(
            {"raw_arguments": F.when(~is_valid, F.col("arguments")), **partition_cols}
        )
        writer = parsed_df.drop("arguments").write.partitionBy(*partition_cols)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.folder
        )

    def _read(self, destination: str) -> DataFrame:
        return read_table_or_empty(self.spark, self.folder, _LANDING_SCHEMA).filter(
            F.col("landed_in") == destination
        )
