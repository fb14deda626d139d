"""SparkSession helpers. The CLI creates a session; library callers supply their own."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins between two large tables rely on adaptive query execution to handle skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this type has the statistics that let Parquet readers skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile larger methods, so keep generated code under this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def create_session(
    name: str = "sojourn", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set master, memory and shuffle partitions via ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map=SETTINGS | dict(settings or {})
    )
    return builder.getOrCreate()


def fork_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session on the same cluster with config overrides, leaving ``spark`` unchanged."""
    new_session = spark.newSession()
    for key, value in (spark.conf.getAll | dict(settings)).items():
        # Static configs cannot be set per session, but are already shared cluster-wide.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    return new_session
