"""Upsert rules for merging incoming records into stored tables.

Conflicts are resolved from row values alone, so merges are idempotent and give the same result
however the batches are split or ordered.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions.columns import quoted
from sojourn.operators.cleaning import (
    BOOKING_COLUMNS,
    READINGS,
    RESERVATION_RULES,
    lead_time_days,
)
from sojourn.operators.dedup import keep_first, split_duplicate_candidates

BOOKING_KEY = ["reservation_id"]
WEATHER_KEY = ["destination", "date"]

_DELIVERY_COLUMNS = (*BOOKING_COLUMNS, "landed_at")
# Lineage of a reading, in the sort order used to determine the latest fetch.
_LINEAGE_COLUMNS = {"fetched_at": "timestamp", "fetch_id": "bigint", "position": "int"}


def get_latest_bookings(raw: DataFrame, rescan: bool = False) -> DataFrame:
    """Return the latest valid record and earliest landing time per reservation id in a batch.

    Ties on ``landed_at`` go to the smallest column values, as in cleaning. Set ``rescan`` if
    ``raw`` is cheap to scan several times, so that only duplicate candidates are shuffled.
    """
    valid = RESERVATION_RULES.valid_rows(raw).filter("reservation_id IS NOT NULL")
    if rescan:
        duplicate_candidates, unique = split_duplicate_candidates(valid, BOOKING_KEY)
        unique_bookings = unique.select(
            *BOOKING_KEY,
            *_DELIVERY_COLUMNS,
            F.col("landed_at").alias("first_landed_at"),
        )
        latest = unique_bookings.unionByName(
            _get_latest_deliveries(duplicate_candidates)
        )
    else:
        latest = _get_latest_deliveries(valid)
    lead_time = lead_time_days().alias("lead_time_days")
    return latest.select(*BOOKING_KEY, *_DELIVERY_COLUMNS, lead_time, "first_landed_at")


def _get_latest_deliveries(valid: DataFrame) -> DataFrame:
    delivery = F.struct(*_DELIVERY_COLUMNS).alias("delivery")
    latest = F.min_by("delivery", _version_sort_key("delivery")).alias("latest")
    return (
        valid.select(*BOOKING_KEY, delivery)
        .groupBy(*BOOKING_KEY)
        .agg(latest, F.min("delivery.landed_at").alias("first_landed_at"))
        .select(*BOOKING_KEY, "latest.*", "first_landed_at")
    )


def _version_sort_key(struct_col: str) -> Column:
    """Build a sort key: ``landed_at`` descending, then booking columns ascending, nulls last."""
    tiebreakers = (
        f"isnull({struct_col}.{name}), {struct_col}.{name}" for name in BOOKING_COLUMNS
    )
    landed_at_desc = (
        f"isnull({struct_col}.landed_at), -unix_micros({struct_col}.landed_at)"
    )
    return F.expr(f"struct({landed_at_desc}, {', '.join(tiebreakers)})")


def booking_changes(stored: DataFrame, offered: DataFrame) -> DataFrame:
    """Return the rows to upsert into ``stored``, given the output of ``get_latest_bookings``."""
    new, old = F.col("new"), F.col("old")
    should_replace = old.isNull() | (
        _version_sort_key("new") < _version_sort_key("old")
    )
    first_landed_at = F.least(new["first_landed_at"], old["first_landed_at"])
    winner_cols = (f"winner.{name}" for name in offered.drop("first_landed_at").columns)
    return (
        offered.select(*BOOKING_KEY, F.struct("*").alias("new"))
        .join(
            stored.select(*BOOKING_KEY, F.struct("*").alias("old")), BOOKING_KEY, "left"
        )
        .filter(should_replace | (first_landed_at < old["first_landed_at"]))
        .withColumns(
            {
                "winner": F.when(should_replace, new).otherwise(old),
                "first_landed_at": first_landed_at,
            }
        )
        .select(*winner_cols, "first_landed_at")
    )


def init_merged_weather(weather: DataFrame) -> DataFrame:
    """Initialize the merged table from curated weather rows that have a date, with null lineage."""
    null_lineage = (
        F.lit(None).cast(data_type).alias(name)
        for name, data_type in _LINEAGE_COLUMNS.items()
    )
    return weather.dropna(subset=["date"]).select(
        *WEATHER_KEY, *READINGS, *null_lineage
    )


def apply_weather_updates(weather: DataFrame, merged: DataFrame) -> DataFrame:
    """Upsert the fetched readings in ``merged`` into curated weather by destination and date."""
    fetched = merged.dropna(subset=["fetch_id"]).select(*WEATHER_KEY, *READINGS)
    unchanged = weather.join(fetched, WEATHER_KEY, "left_anti")
    updated = unchanged.unionByName(fetched, allowMissingColumns=True)
    return updated.select(*map(quoted, weather.columns))


def get_latest_readings(fetched: DataFrame) -> DataFrame:
    """Return the most recently fetched valid reading for each destination and date."""
    valid = fetched.filter(
        (F.col("destination") != "")
        & F.col("date").isNotNull()
        & F.col("temp_max").isNotNull()
    )
    latest = keep_first(
        valid, WEATHER_KEY, [f"{name} DESC" for name in _LINEAGE_COLUMNS]
    )
    return latest.select(*WEATHER_KEY, *READINGS, *_LINEAGE_COLUMNS)


def weather_changes(stored: DataFrame, offered: DataFrame) -> DataFrame:
    """Return the rows from ``get_latest_readings`` that are new or supersede the stored reading."""
    lineage = F.struct(*_LINEAGE_COLUMNS)
    stored_lineage = stored.dropna(subset=["fetch_id"]).select(
        *WEATHER_KEY, lineage.alias("_stored")
    )
    return (
        offered.join(stored_lineage, WEATHER_KEY, "left")
        .filter(F.col("_stored").isNull() | (lineage > F.col("_stored")))
        .drop("_stored")
    )
