"""Scratch storage for intermediate results that survives executor loss.

Data is written under ``spark.checkpoint.dir``, which must be accessible from every cluster node.
Only a local session without that setting falls back to a temporary directory.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the shared scratch directory, setting the checkpoint directory if it is unset."""
    context = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if scratch_dir is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        scratch_dir = tempfile.mkdtemp(prefix="sojourn-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{shared_folder(spark)}/sojourn-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared scratch directory, preserving partitioning."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Checkpoint a large DataFrame as compressed Parquet. Partitioning is not preserved."""
    return _write_and_read_back(rows, new_folder(rows.sparkSession))


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` like ``checkpoint_to_parquet`` and delete the files on exit."""
    spark = rows.sparkSession
    temp_dir = new_folder(spark)
    try:
        yield _write_and_read_back(rows, temp_dir)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
