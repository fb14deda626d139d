"""Booking version history with validity intervals (SCD Type 2)."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sojourn.functions.dates import utc_date
from sojourn.operators.cleaning import BOOKING_COLUMNS, RESERVATION_RULES
from sojourn.operators.dedup import ascending, keep_first


def build_booking_versions(raw: DataFrame) -> DataFrame:
    """Build a version for each reservation's first valid record and each later change.

    Ties on ``landed_at`` go to the smallest column values, as in cleaning. ``valid_to`` is the
    start of the next version, or null for the current one. Unchanged records are dropped within
    each day first, so a repeatedly resent id adds only one row per day to its window partition.
    """
    valid = RESERVATION_RULES.valid_rows(raw).filter("reservation_id IS NOT NULL")
    projected = valid.select("reservation_id", *BOOKING_COLUMNS, "landed_at")
    deduplicated = keep_first(
        projected, ["reservation_id", "landed_at"], ascending(BOOKING_COLUMNS)
    )
    daily_changes = _drop_unchanged(
        deduplicated.withColumn("day", utc_date("landed_at")), "reservation_id", "day"
    )
    version_window = Window.partitionBy("reservation_id").orderBy("landed_at")
    return _drop_unchanged(daily_changes, "reservation_id").select(
        "reservation_id",
        F.row_number().over(version_window).alias("version_no"),
        *BOOKING_COLUMNS,
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(version_window).alias("valid_to"),
    )


def as_of(versions: DataFrame, timestamp: datetime.datetime) -> DataFrame:
    """Return the version of each booking that was valid at ``timestamp``."""
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > timestamp)
    return versions.filter((F.col("valid_from") <= timestamp) & not_expired)


def _drop_unchanged(df: DataFrame, *partition_cols: str) -> DataFrame:
    values = F.struct(*BOOKING_COLUMNS)
    previous_values = F.lag(values).over(
        Window.partitionBy(*partition_cols).orderBy("landed_at")
    )
    return (
        df.withColumn("same", values.eqNullSafe(previous_values))
        .filter("NOT same")
        .drop("same")
    )
