"""Hadoop FileSystem helpers for listing and moving files on local disk, HDFS or object stores."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    return sorted(
        status.getPath().toString() for status in _glob_statuses(spark, pattern)
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    return len(_glob_statuses(spark, pattern)) > 0


def literal(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_files(
    reader: DataFrameReader | DataStreamReader, path: str, names: str
) -> DataFrame:
    """Recursively list files matching the ``names`` glob. Only selecting ``content`` reads them."""
    options = {"recursiveFileLookup": "true", "pathGlobFilter": names}
    return (
        reader.format("binaryFile").schema(_FILE_SCHEMA).options(**options).load(path)
    )


def has_matching_files(spark: SparkSession, path: str, names: str) -> bool:
    """Return whether any file under ``path``, at any depth, matches the ``names`` glob."""
    return (
        exists(spark, path)
        and len(list_files(spark.read, path, names)._jdf.inputFiles()) > 0
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to ``target``, which must not already exist."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"{source} could not be moved to {target}.")


def _glob_statuses(spark: SparkSession, pattern: str) -> Sequence:
    fs, path = _get_filesystem_and_path(spark, pattern)
    return fs.globStatus(path) or ()


def _get_filesystem_and_path(spark: SparkSession, name: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
