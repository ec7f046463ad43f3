"""Predefined queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Queries that run a full job write to a scratch folder; use `tillwright.plans` and
`tillwright.streaming` to choose the output folders.
"""

from datetime import datetime

from pyspark.sql import SparkSession

from tillwright.operators.catalog import CatalogRules
from tillwright.session import apply_defaults
from tillwright.sources.tables import Tables

# Reporting date and placeholder seller details used by the predefined queries.
RULES = CatalogRules(as_of=datetime(2025, 11, 1))
SELLER_CONTACT = "000000001"
CHAT_LINK_BASE = f"https://chat.invalid/{SELLER_CONTACT}?text="
# Index build and tuning queries use a fixed number of index cells so that runs are comparable.
FIXED_CELL_COUNT = 50


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Apply the library's default session config and return the input tables."""
    return Tables(apply_defaults(spark), data_dir)
