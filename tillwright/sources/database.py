"""JDBC source for the warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import LongType

from tillwright.sources.schemas import get_table_schema


@dataclass(frozen=True)
class Database:
    """Caller-supplied JDBC connection settings. The URL and options are excluded from the repr.

    `options` are Spark JDBC options, such as user and password. `relations` maps a warehouse table
    to its source table, view or aliased subquery when the names differ.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    relations: Mapping[str, str] = field(default_factory=dict)
    max_connections: int = 32
    keys_per_connection: int = 100_000

    def as_stored(self, name: str) -> DataFrame:
        """Read a full table. Tables with a numeric key are read in parallel, partitioned by key range."""
        relation = self.relations.get(name, name)
        return (
            self._reader()
            .options(dbtable=relation, **self._key_ranges(name, relation))
            .load()
        )

    def _key_ranges(self, name: str, relation: str) -> dict[str, str | int]:
        key_field = get_table_schema(name)[0]
        if key_field.dataType != LongType():
            return {}
        bounds_query = f"SELECT MIN({key_field.name}) AS low_key, MAX({key_field.name}) AS high_key FROM {relation}"
        min_key, max_key = self._reader().options(query=bounds_query).load().first()
        if min_key is None:
            return {}
        num_partitions = min(
            self.max_connections, int(max_key - min_key) // self.keys_per_connection + 1
        )
        return {
            "partitionColumn": key_field.name,
            "lowerBound": int(min_key),
            "upperBound": int(max_key),
            "numPartitions": num_partitions,
        }

    def _reader(self) -> DataFrameReader:
        options = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.options,
            "url": self.url,
        }
        return self.spark.read.format("jdbc").options(**options)
