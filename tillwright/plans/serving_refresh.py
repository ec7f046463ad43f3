"""Refresh the live product records from a new catalog file, preserving their item ids."""

from pyspark.sql import DataFrame

from tillwright.operators import serving
from tillwright.operators.cleaning import clean_products
from tillwright.sources.scratch import materialize


def refresh_records(
    store: DataFrame, raw_catalog: DataFrame, output_path: str
) -> DataFrame:
    """Write the refreshed store to `output_path`, which must not exist, and return each record's change status.

    The live table is left intact until its readers are switched to the new one.
    Inserted items have no embedding yet.
    """
    products = materialize(
        clean_products(raw_catalog).select(
            "product_id", "row_no", *serving.RECORD_FIELDS
        )
    )
    changes = materialize(serving.diff_records(store, products))
    serving.apply_changes(store, changes).write.parquet(output_path)
    return serving.summarize_changes(changes)
