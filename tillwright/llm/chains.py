"""Checkpoint successive versions of a corpus without retaining a copy of each."""

from collections.abc import Callable
from functools import cached_property
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

from tillwright.sources.scratch import create_scratch_folder, scratch_scope


class CheckpointChain:
    """Parquet checkpoints, each derived from the previous one, that alternate between two shared scratch folders."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._turns = cycle(("even", "odd"))

    def store(self, step: Callable[..., DataFrame], *args: object) -> DataFrame:
        """Run a step, checkpoint its result and return it reloaded. The step's intermediate tables are deleted.

        This overwrites the second-to-last checkpoint, which can no longer be read afterwards.
        """
        path = f"{self._folder}/{next(self._turns)}"
        with scratch_scope(self._spark):
            df = step(*args)
            df.write.mode("overwrite").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    @cached_property
    def _folder(self) -> str:
        return create_scratch_folder(self._spark, "chain")
