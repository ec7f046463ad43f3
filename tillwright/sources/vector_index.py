"""The persisted search index: vectors partitioned by cell, the cell centroids, and the fitted scaler."""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.vectors import VECTOR_DIM
from tillwright.operators.cells import search_cells, with_cell_id
from tillwright.operators.matching import Metric
from tillwright.operators.matrices import to_list_array, to_matrix
from tillwright.operators.scaling import SCALER_SCHEMA, Scaler
from tillwright.session import BLOCK_VECTORS, run_concurrently
from tillwright.sources import files
from tillwright.sources.scratch import materialize
from tillwright.sources.tables import partitioned_writer, overwrite_table

logger = logging.getLogger(__name__)

_VECTORS_SCHEMA = "item_id bigint, vector array<float>, cell_id int"
_CENTROIDS_SCHEMA = "cell_id int, centroid array<float>"
# Approximate number of vector blocks that each task encodes and writes.
_BLOCKS_PER_WRITE_TASK = 8

# Adds a `vector` column computed from the items' other columns.
EncodeFn = Callable[[DataFrame], DataFrame]


class LoadedIndex(NamedTuple):
    vectors: DataFrame
    scaler: Scaler | None


@dataclass(frozen=True)
class VectorIndex:
    """A vector index stored as a folder of Parquet tables: `vectors`, `centroids` and, optionally, `scaler`."""

    spark: SparkSession
    folder: str

    def save(
        self, items_df: DataFrame, centroids: np.ndarray, encode: EncodeFn | None = None
    ) -> None:
        """Overwrite the index with the given centroids and items, assigning each item to its cell.

        If `encode` is given, vectors are dropped before the shuffle and recomputed after it,
        so it must reproduce the original vectors.
        """
        table = pa.table(
            {
                "cell_id": np.arange(len(centroids), dtype=np.int32),
                "centroid": to_list_array(centroids),
            }
        )
        centroids_df = self.spark.createDataFrame(table, _CENTROIDS_SCHEMA).coalesce(1)
        if encode is None:
            vectors_df = with_cell_id(items_df.select("item_id", "vector"), centroids)
        else:
            vectors_df = _repartition_and_encode(items_df, centroids, encode)
        run_concurrently(
            self.spark,
            lambda: overwrite_table(centroids_df, f"{self.folder}/centroids"),
            lambda: overwrite_table(
                vectors_df,
                f"{self.folder}/vectors",
                partition_by="cell_id",
                rebalance=encode is None,
            ),
        )

    def save_unclustered(self, items_df: DataFrame) -> None:
        """Overwrite the stored vectors with the given ones, unmodified and without cells, for exact search."""
        overwrite_table(items_df.select("item_id", "vector"), f"{self.folder}/vectors")

    def append(self, items_df: DataFrame) -> None:
        """Append items that are not yet indexed to the existing trained cells. This is idempotent."""
        centroids = self.centroids()
        if not len(centroids):
            raise ValueError(f"The index at {self.folder} has no cells to add to.")
        new_df = items_df.select("item_id", "vector").join(
            self.vectors(), "item_id", "left_anti"
        )
        partitioned_writer(with_cell_id(new_df, centroids), "cell_id").mode(
            "append"
        ).parquet(f"{self.folder}/vectors")

    def vectors(self) -> DataFrame:
        return self._table("vectors", _VECTORS_SCHEMA)

    def load(self) -> LoadedIndex:
        """Load the index as search does at startup. Only a missing `vectors` table is an error."""
        vectors_df = self.vectors()
        warn_on_dimension_mismatch(vectors_df, "vector")
        return LoadedIndex(vectors_df, self.scaler())

    def cells(self) -> DataFrame:
        return self._table("centroids", _CENTROIDS_SCHEMA)

    def centroids(self) -> np.ndarray:
        cells = self.cells().toArrow().sort_by("cell_id")
        return (
            to_matrix(cells["centroid"], np.float32)
            if cells.num_rows
            else np.empty((0, VECTOR_DIM), np.float32)
        )

    def search(
        self,
        queries_df: DataFrame,
        probes: int | None = None,
        metric: Metric = "inner_product",
    ) -> DataFrame:
        """Return each query's top matches from its `probes` nearest cells."""
        return search_cells(
            queries_df, self.vectors(), self.centroids(), probes, metric
        )

    def save_scaler(self, scaler_df: DataFrame) -> DataFrame:
        return overwrite_table(scaler_df, f"{self.folder}/scaler")

    def scaler(self) -> Scaler | None:
        """Load the saved scaler, or return None if there isn't one. Search does not require it."""
        if not files.is_committed(self.spark, f"{self.folder}/scaler"):
            return None
        return Scaler.from_table(self._table("scaler", SCALER_SCHEMA))

    def _table(self, name: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        if not files.is_committed(self.spark, path):
            raise FileNotFoundError(f"There is no saved search index at {path}.")
        return self.spark.read.schema(schema).parquet(path)


def warn_on_dimension_mismatch(items_df: DataFrame, vector_col: str) -> None:
    num_invalid = items_df.filter(F.array_size(vector_col) != VECTOR_DIM).count()
    if num_invalid:
        logger.warning(
            "%d vectors don't have %d values and can't be found; rebuild the index.",
            num_invalid,
            VECTOR_DIM,
        )


def _repartition_and_encode(
    items_df: DataFrame, centroids: np.ndarray, encode: EncodeFn
) -> DataFrame:
    """Range-partition items by cell into partitions of bounded size, splitting skewed cells, then encode them."""
    spark = items_df.sparkSession
    assigned_df = materialize(with_cell_id(items_df, centroids).drop("vector"))
    rows_per_task = _BLOCKS_PER_WRITE_TASK * BLOCK_VECTORS.of(spark)
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = assigned_df.repartitionByRange(
        max(cores, math.ceil(assigned_df.count() / rows_per_task)), "cell_id", "item_id"
    )
    return encode(partitioned_df).select("item_id", "vector", "cell_id")
