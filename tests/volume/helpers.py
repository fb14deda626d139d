"""Helpers for generating synthetic bookings and tracking Spark shuffles and checkpoints."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import BOOKING

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def generate_bookings(
    spark: SparkSession, count: int, duplicates: int = 0
) -> DataFrame:
    """Generate ``count`` valid raw bookings, plus a later copy of the first ``duplicates``."""
    index = F.col("id") % count
    columns = {name: F.lit(value) for name, value in BOOKING.items()} | {
        "reservation_id": F.format_string("RES%07d", index),
        "client_id": F.format_string("CLI%d", index % 7),
        "landed_at": F.timestamp_seconds(1_700_000_000 + F.col("id")),
    }
    return spark.range(count + duplicates).select(
        *(c.alias(name) for name, c in columns.items())
    )


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Collect shuffle write metrics for the Spark jobs run inside the block.

    The yielded counter's ``shuffled_rows`` and ``shuffled_bytes`` are only populated on exit.
    """
    jvm_context = spark._jsc.sc()
    metrics = Counter()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    for stage_id in {stage_id for job in jobs if job for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics["shuffled_rows"] += stage.shuffleWriteRecords()
            metrics["shuffled_bytes"] += stage.shuffleWriteBytes()


def checkpointed_columns(spark: SparkSession, monkeypatch) -> set[str]:
    """Patch ``DataFrame.checkpoint`` to record checkpointed column names in the returned set."""
    df_class = type(spark.range(1))
    column_names = set()
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        column_names.update(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return column_names
