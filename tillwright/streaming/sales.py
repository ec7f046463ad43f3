"""Per-product sales totals, updated incrementally from the stream of order lines."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwright.plans.sales_refresh import SalesLedger
from tillwright.streaming.runner import start_job


def start_sales_stream(
    details_df: DataFrame,
    headers_df: DataFrame,
    ledger: SalesLedger,
    checkpoint_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of order lines into the ledger. There is no watermark, so late data is always counted."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Persist the batch; otherwise every action re-reads it from the source without column pruning.
        batch_df.persist(StorageLevel.DISK_ONLY)
        try:
            ledger.merge(batch_df, headers_df, batch_id)
        finally:
            batch_df.unpersist()

    return start_job(
        details_df.drop("loaded_at"), merge_batch, checkpoint_folder, interval
    )
