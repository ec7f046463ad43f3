"""Run exact search over a stream of search requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwright.operators.search import HITS_SCHEMA, search_hits
from tillwright.sources.tables import read_table_or_empty, overwrite_table
from tillwright.streaming.runner import start_job


def start_search_stream(
    requests_df: DataFrame,
    store_df: DataFrame,
    output_folder: str,
    checkpoint_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Write each micro-batch's hits to its own partition. A batch replayed after a restart overwrites its partition."""

    def write_batch_hits(batch_df: DataFrame, batch_id: int) -> None:
        overwrite_table(
            search_hits(batch_df, store_df), f"{output_folder}/batch_id={batch_id}"
        )

    return start_job(requests_df, write_batch_hits, checkpoint_folder, interval)


def read_hits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_or_empty(spark, folder, f"{HITS_SCHEMA}, batch_id bigint").drop(
        "batch_id"
    )
