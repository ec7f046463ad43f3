"""Incrementally update the catalog's sales metrics from nightly loads, without rescanning old order lines."""

from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.numbers import zero_if_null
from tillwright.operators import catalog
from tillwright.operators.catalog import CatalogRules
from tillwright.operators.ranking import first_per_group
from tillwright.operators.sales import (
    SALES_START,
    TOTALS_SCHEMA,
    line_aggregates,
    merge_totals,
    build_sales_lines,
)
from tillwright.operators.skew import in_bounded_tasks
from tillwright.session import run_concurrently
from tillwright.sources.change_log import ChangeLog
from tillwright.sources.scratch import materialize
from tillwright.sources.tables import read_table_or_empty, overwrite_table

_CHANGE_TRACKED_METRICS = ("order_count", "revenue", "sales_class", "priority_score")


@dataclass(frozen=True)
class SalesLedger:
    """Stores exact totals per product, and tracks the orders already counted for each to prevent double counting."""

    spark: SparkSession
    folder: str
    since: datetime = SALES_START

    @property
    def totals(self) -> ChangeLog:
        return ChangeLog(
            self.spark,
            f"{self.folder}/totals",
            "product_id",
            TOTALS_SCHEMA,
            one_row_per_key=True,
        )

    def merge(self, details: DataFrame, headers: DataFrame, load_no: int) -> None:
        """Merge a load of order lines. `load_no` must increase between loads; rerunning a load is idempotent."""
        min_id, max_id, line_count = details.agg(
            F.min("order_id"), F.max("order_id"), F.count("*")
        ).first()
        # A load contains recent orders, so filtering on its id range prunes most header and counted-order files.
        in_range = F.col("order_id").between(min_id, max_id)
        headers = headers.filter(in_range)
        # Each order has one header, so the id range bounds the header count. Count only if it exceeds the line count.
        id_range_size = 0 if min_id is None else max_id - min_id + 1
        header_count = id_range_size if id_range_size <= line_count else headers.count()
        lines = build_sales_lines(
            details, headers, self.since, size=line_count + header_count
        ).drop("line_id")

        counted_orders_path = f"{self.folder}/counted_orders"
        counted_orders = read_table_or_empty(
            self.spark,
            counted_orders_path,
            "product_id bigint, order_id bigint, load_no bigint",
        )
        prior_pairs = counted_orders.filter(in_range & (F.col("load_no") < load_no))
        # Persist so the totals and order counts reuse one join. DISK_ONLY handles loads of any size.
        lines.persist(StorageLevel.DISK_ONLY)
        try:
            load_totals, prior_count = run_concurrently(
                self.spark,
                lambda: materialize(
                    lines.groupBy("product_id").agg(*line_aggregates())
                ),
                prior_pairs.count,
            )
            new_pairs = _find_new_pairs(lines, line_count, prior_pairs, prior_count)
            written_pairs = overwrite_table(
                new_pairs, f"{counted_orders_path}/load_no={load_no}"
            )
        finally:
            lines.unpersist()

        new_order_counts = written_pairs.groupBy("product_id").agg(
            F.count("*").alias("order_count")
        )
        deltas = load_totals.unionByName(new_order_counts, allowMissingColumns=True)
        self.totals.upsert(
            merge_totals(
                self.totals.read(before=load_no, keys=load_totals).unionByName(deltas)
            ),
            load_no,
        )

    def movements(
        self,
        load_no: int,
        products: DataFrame,
        inventory: DataFrame,
        rules: CatalogRules,
    ) -> DataFrame:
        """Return the catalog metrics before and after a merged load, for the products in that load."""
        enriched = catalog.with_margins(
            catalog.with_stock(
                catalog.filter_sellable(products, rules), inventory, rules
            ),
            rules,
        )
        before = catalog.with_sales(
            enriched, self.totals.read(before=load_no), rules
        ).select(
            *enriched.columns,
            *(
                F.col(name).alias(f"old_{name}")
                for name in ("line_count", *_CHANGE_TRACKED_METRICS)
            ),
        )
        after = catalog.with_sales(
            before, self.totals.last_written(before=load_no + 1), rules
        )
        new_lines = F.col("line_count") - zero_if_null("old_line_count")
        metric_columns = (
            column
            for name in _CHANGE_TRACKED_METRICS
            for column in (f"old_{name}", name)
        )
        return after.select(
            "product_id", new_lines.alias("new_lines"), *metric_columns
        ).filter(F.col("new_lines") > 0)


def _find_new_pairs(
    lines: DataFrame, line_count: int, prior_pairs: DataFrame, prior_count: int
) -> DataFrame:
    """Return the distinct (product_id, order_id) pairs in `lines` that are not in `prior_pairs`.

    Rows are sorted by order id within each partition, so a later load's id range filter can skip most of them.
    """
    key_columns = ["product_id", "order_id"]
    pairs = lines.select(*key_columns, F.lit(False).alias("seen"))
    if prior_count:
        seen_pairs = prior_pairs.select(
            *key_columns, F.lit(True).alias("seen")
        ).dropna()
        pairs = in_bounded_tasks(
            pairs.union(seen_pairs), line_count + prior_count, *key_columns
        )
    return (
        first_per_group(pairs, ["order_id", "product_id"], [F.desc("seen")])
        .filter(~F.col("seen"))
        .select(*key_columns)
    )
