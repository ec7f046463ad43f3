"""Intermediate tables kept on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillwright.sources import files

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under `spark.checkpoint.dir`, which lasts until the application ends."""
    folder = f"{_get_scratch_root(spark)}/tillwright-{purpose}-{uuid.uuid4().hex}"
    files.make_folder(spark, folder)
    _register_for_cleanup(spark, folder)
    return folder


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `rows` to scratch Parquet to truncate lineage. Later reads benefit from column and partition pruning."""
    spark = rows.sparkSession
    table_path = f"{create_scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(table_path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(table_path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but use Spark's row format, which is several times faster to write for vectors."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_scratch_root(rows.sparkSession))
    checkpointed_df = rows.checkpoint()
    # Spark would not clean up this checkpoint folder on its own.
    _register_for_cleanup(
        rows.sparkSession,
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    )
    return checkpointed_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created inside the block, so streaming jobs don't accumulate them."""
    scoped_folders: list[str] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            fs, hadoop_path = files.resolve_path(spark, folder)
            fs.delete(hadoop_path, True)


def _register_for_cleanup(spark: SparkSession, scratch_folder: str) -> None:
    scoped_folders = _scoped_scratch_folders.get()
    if scoped_folders is None:
        fs, hadoop_path = files.resolve_path(spark, scratch_folder)
        fs.deleteOnExit(hadoop_path)
    else:
        scoped_folders.append(scratch_folder)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file://{tempfile.gettempdir()}"
