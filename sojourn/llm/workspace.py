"""Intermediate tables materialized to shared storage so they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from sojourn import scratch

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A scratch directory for one operator's intermediate results, deleted on context exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = scratch.new_folder(spark)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``. The result is only readable inside the ``with`` block."""
        return _write_and_read(df, f"{self._folder}/{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a scratch table that stays readable after the operator returns."""
    return _write_and_read(df, scratch.new_folder(df.sparkSession))


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Shuffle files are not needed once a table is written, so only one step's are kept on disk.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
