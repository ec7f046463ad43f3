"""Helpers for small files and folder listings on any Hadoop-compatible file system."""

import json
from typing import Any

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_same_path(spark: SparkSession, first_path: str, second_path: str) -> bool:
    resolved = (resolve_path(spark, path) for path in (first_path, second_path))
    return (
        len({fs.makeQualified(hadoop_path).toString() for fs, hadoop_path in resolved})
        == 1
    )


def is_committed(spark: SparkSession, table_path: str) -> bool:
    """Return whether the folder has the `_SUCCESS` marker of a committed Spark write."""
    return exists(spark, f"{table_path}/_SUCCESS")


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, so that all its files appear under the new name at once."""
    fs, hadoop_path = resolve_path(spark, source)
    if not fs.rename(hadoop_path, resolve_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small UTF-8 JSON file, overwriting any existing file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(
            json.dumps(content, ensure_ascii=False, indent=2, default=str).encode()
        )
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a small JSON file. Return None if it is missing or invalid, e.g. after an interrupted write."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    finally:
        stream.close()
