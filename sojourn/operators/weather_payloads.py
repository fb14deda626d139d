"""Parse stored weather API responses: JSON objects with one parallel array per measurement."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.functions.columns import with_pushdown_barrier
from sojourn.functions.parsing import parse_date

# The API's array names for the dates and for each reading.
TIME_ARRAY = "time"
READING_ARRAYS = {
    "temp_max": "temperature_2m_max",
    "temp_min": "temperature_2m_min",
    "precipitation": "precipitation_sum",
}
# An array with a reading of the wrong type parses as null. Dates are read as a variant, because
# array<string> would coerce the number 5 to the string "5".
_READINGS = ", ".join(f"{name}: array<double>" for name in READING_ARRAYS.values())
_SCHEMA = f"array<struct<daily: struct<{TIME_ARRAY}: variant, {_READINGS}>, end_marker: bigint>>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Add each payload's validation ``status`` and, if ``ok``, its readings as a ``days`` array.

    The error statuses, in the order checked, are ``not_json``, ``no_daily``, ``bad_array`` and
    ``uneven``. Invalid payloads are never padded or partially loaded.
    """
    # Spark stops parsing after one JSON value and ignores trailing content. Wrapping the payload
    # as the first of two array elements detects both truncation and trailing content.
    payload = F.col("payload")
    end_marker = F.xxhash64(payload)
    wrapped_json = F.concat(
        F.lit("["), payload, F.lit(',{"end_marker":'), end_marker, F.lit("}]")
    )
    parsed = F.col("_parsed")
    is_object = (F.get(parsed, 1)["end_marker"] == end_marker) & F.get(
        parsed, 0
    ).isNotNull()
    is_json = is_object & (F.json_array_length(wrapped_json) == 2)

    daily = F.get(parsed, 0)["daily"]
    is_string_array = F.schema_of_variant(daily[TIME_ARRAY]).isin(
        "ARRAY<STRING>", "ARRAY<VOID>"
    )
    date_strings = F.when(is_string_array, daily[TIME_ARRAY].cast("array<string>"))
    arrays = F.struct(
        F.transform(date_strings, parse_date).alias("date"),
        *(daily[name].alias(reading) for reading, name in READING_ARRAYS.items()),
    )
    not_null_checks = (
        F.isnotnull(f"_arrays.{name}") for name in ("date", *READING_ARRAYS)
    )
    length_checks = (
        F.size(f"_arrays.{name}") == F.size("_arrays.date") for name in READING_ARRAYS
    )
    status = (
        F.when(~is_json.eqNullSafe(True), "not_json")
        .when(daily.isNull(), "no_daily")
        .when(~reduce(and_, not_null_checks), "bad_array")
        .when(~reduce(and_, length_checks), "uneven")
        .otherwise("ok")
    )
    days = F.arrays_zip(*(f"_arrays.{name}" for name in ("date", *READING_ARRAYS)))
    return (
        payloads.withColumn(
            "_parsed",
            with_pushdown_barrier(F.from_json(wrapped_json, _SCHEMA, _STRICT_JSON)),
        )
        .withColumn("_arrays", arrays)
        .withColumn("status", status)
        .withColumn("days", F.when(F.col("status") == "ok", days))
        .drop("_parsed", "_arrays")
    )


def daily_readings(classified: DataFrame) -> DataFrame:
    """Explode each valid payload into one row per array ``position``, with its fetch metadata."""
    fetch_columns = ("destination", "fetch_id", "fetched_at")
    return classified.select(
        *fetch_columns, F.posexplode("days").alias("position", "day")
    ).select("day.*", *fetch_columns, "position")


def unsound(classified: DataFrame) -> DataFrame:
    """Return the invalid payloads in full, with their status."""
    return classified.filter(F.col("status") != "ok").drop("days")


def audit(classified: DataFrame) -> DataFrame:
    """Return each fetch's status and, for valid payloads, its day counts and date range."""
    usable_days = F.filter(
        "days", lambda day: day["date"].isNotNull() & day["temp_max"].isNotNull()
    )
    return classified.select(
        "fetch_id",
        "destination",
        "status",
        F.array_size("days").alias("n_days"),
        F.array_size(usable_days).alias("usable_days"),
        F.array_min("days.date").alias("first_date"),
        F.array_max("days.date").alias("last_date"),
    )
