"""Data quality audits of the raw feeds: rejected rows, duplicates and anomalies that pass cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions.columns import is_finite, concat_matching_names, quoted
from sojourn.functions.pricing import EXTRA_TRAVELER_RATE
from sojourn.operators.cleaning import BOOKING_COLUMNS, RESERVATION_RULES, CleaningRules
from sojourn.operators.dedup import (
    get_duplicate_rows,
    ascending,
    get_duplicate_candidates,
)
from sojourn.operators.joins import skew_aware_left_join
from sojourn.operators.official_stats import place_key

EXPECTED_AGE_RANGE = (18, 75)
PRICE_TOLERANCE = 0.01


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's position, name, type, row count and count of null or empty values."""

    def profile_column(position: int, name: str, data_type: str) -> Column:
        value = F.col(quoted(name))
        is_missing = (
            value.isNull() | (value == "") if data_type == "string" else value.isNull()
        )
        return F.struct(
            F.lit(position).alias("column_no"),
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(is_missing).alias("missing_count"),
        )

    profiles = (
        profile_column(position, *column)
        for position, column in enumerate(df.dtypes, start=1)
    )
    return df.agg(F.array(*profiles).alias("columns")).select(F.inline("columns"))


def reconcile(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Count a feed's rows as invalid, duplicate or kept, in one scan that shuffles only keys."""
    is_valid = F.col("_valid")
    key_counts = (
        rules.parse(raw)
        .withColumn("_valid", rules.rejection().isNull())
        .groupBy(is_valid, *(F.when(is_valid, F.col(name)) for name in rules.key))
        .agg(F.count("*").alias("copies"))
    )

    def sum_or_zero(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    return key_counts.agg(
        sum_or_zero(F.col("copies")).alias("input_rows"),
        sum_or_zero(F.when(~is_valid, F.col("copies"))).alias("invalid_rows"),
        sum_or_zero(F.when(is_valid, F.col("copies") - 1)).alias("duplicate_rows"),
        F.count_if(is_valid).alias("kept_rows"),
    )


def find_duplicate_files(fingerprints: DataFrame) -> DataFrame:
    """Return files that duplicate earlier content in the same feed, each with the original file."""
    earliest = F.min(F.struct("landed_at", "file_id"))
    originals = fingerprints.groupBy("feed", "digest").agg(
        earliest["file_id"].alias("first_file_id"),
        earliest["landed_at"].alias("first_landed_at"),
    )
    return (
        skew_aware_left_join(fingerprints, originals, ["feed", "digest"])
        .filter(F.col("file_id") != F.col("first_file_id"))
        .drop("digest")
    )


def reservation_rejects(raw: DataFrame) -> DataFrame:
    """Return every row that cleaning rejects, with its raw values and a ``reason``.

    The reason is the first validation rule the row fails, or ``duplicate`` for a valid row
    removed by deduplication on its id.
    """
    rules = RESERVATION_RULES
    parsed = rules.parse(raw.withColumn("_raw", F.struct("*")))
    validated = parsed.withColumn("_reason", rules.rejection())
    invalid = validated.filter(F.col("_reason").isNotNull())
    valid = validated.filter(F.col("_reason").isNull())
    duplicates = get_duplicate_rows(valid, rules.key, ascending(rules.order(raw)))
    reason = F.coalesce("_reason", F.lit("duplicate"))
    return invalid.unionByName(duplicates).select("_raw.*", reason.alias("reason"))


def conflicting_reservations(raw: DataFrame) -> DataFrame:
    """Return reservations with conflicting valid versions, listing the columns that differ."""
    candidates = get_duplicate_candidates(
        raw.filter(F.col("reservation_id") != ""), RESERVATION_RULES.key
    )
    versions = (
        RESERVATION_RULES.valid_rows(candidates)
        .groupBy("reservation_id", *BOOKING_COLUMNS)
        .agg(
            F.count("*").alias("deliveries"),
            F.min("landed_at").alias("first"),
            F.max("landed_at").alias("last"),
        )
    )

    def has_conflict(name: str) -> Column:
        is_partially_null = F.count(name).between(1, F.count("*") - 1)
        return is_partially_null | (F.min(name) != F.max(name))

    return (
        versions.groupBy("reservation_id")
        .agg(
            F.sum("deliveries").alias("n_deliveries"),
            F.count("*").alias("n_versions"),
            concat_matching_names(
                {name: has_conflict(name) for name in BOOKING_COLUMNS}
            ).alias("changed_columns"),
            F.min("first").alias("first_landed_at"),
            F.max("last").alias("last_landed_at"),
        )
        .filter(F.col("n_versions") > 1)
    )


def double_bookings(reservations: DataFrame) -> DataFrame:
    """Find reservations that share a client, destination and travel date, which cleaning keeps.

    ``identical`` means nights, party size and price also match, suggesting a duplicate entry.
    """
    booking_details = F.struct("duration_nights", "n_travelers", "total_price")
    return (
        reservations.dropna(subset=["reservation_id", "client_id", "travel_date"])
        .groupBy("client_id", "destination", "travel_date")
        .agg(
            F.count("*").alias("reservations"),
            F.min("reservation_id").alias("first_id"),
            F.max("reservation_id").alias("last_id"),
            F.sum("total_price").alias("revenue"),
            (F.min(booking_details) == F.max(booking_details)).alias("identical"),
        )
        .filter(F.col("reservations") > 1)
    )


def reservation_quality(reservations: DataFrame, destinations: DataFrame) -> DataFrame:
    """Count data quality issues in the curated reservations per destination."""
    nightly_price = F.col("price_per_night")
    total_price = F.col("total_price")
    party_multiplier = 1 + float(EXTRA_TRAVELER_RATE) * (F.col("n_travelers") - 1)
    price_diff = F.abs(
        total_price - nightly_price * F.col("duration_nights") * party_multiplier
    )
    checks = {
        "missing_client": F.col("client_id").isNull(),
        "missing_date": F.col("booking_date").isNull() | F.col("travel_date").isNull(),
        "negative_lead": F.col("lead_time_days") < 0,
        "odd_age": ~F.col("client_age").between(*EXPECTED_AGE_RANGE),
        "price_mismatch": is_finite(nightly_price)
        & is_finite(total_price)
        & (price_diff > PRICE_TOLERANCE),
    }
    counts = reservations.groupBy("destination").agg(
        F.count("*").alias("reservations"),
        *(F.count_if(condition).alias(name) for name, condition in checks.items()),
    )
    known_destinations = destinations.select("destination", F.lit(True).alias("listed"))
    return counts.join(known_destinations, "destination", "left").select(
        "destination",
        F.col("listed").isNotNull().alias("is_known"),
        "reservations",
        *checks,
    )


def unknown_destinations(reservations: DataFrame, destinations: DataFrame) -> DataFrame:
    """Return booked names missing from ``destinations``, with their totals and a ``suggestion``.

    Unmatched reservations get no weather or list price. A suggestion is made when exactly one
    known name matches, ignoring case, accents, surrounding spaces and any suffix after a hyphen.
    """
    join_key = place_key(F.col("destination"))
    unique_match = F.when(F.count("*") == 1, F.min("destination"))
    suggestions = destinations.groupBy(join_key.alias("place")).agg(
        unique_match.alias("suggestion")
    )
    known_destinations = destinations.select("destination", F.lit(True).alias("listed"))
    return (
        reservations.groupBy("destination")
        .agg(F.count("*").alias("reservations"), F.sum("total_price").alias("revenue"))
        .join(known_destinations, "destination", "left")
        .filter(F.col("listed").isNull())
        .withColumn("place", join_key)
        .join(suggestions, "place", "left")
        .select("destination", "reservations", "revenue", "suggestion")
    )


def weather_quality(weather: DataFrame) -> DataFrame:
    """Report date coverage and data quality issues in the curated weather per destination."""
    expected_days = F.datediff(F.max("date"), F.min("date")) + 1
    return weather.groupBy("destination").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("date").alias("n_days"),
        (F.count("date") / expected_days).alias("coverage"),
        F.count_if(F.isnull("temp_min") | F.isnull("precipitation")).alias(
            "incomplete"
        ),
        F.count_if(F.col("temp_min") > F.col("temp_max")).alias("swapped"),
        F.count_if(F.col("precipitation") < 0).alias("negative_rain"),
    )
