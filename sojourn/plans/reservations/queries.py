"""Queries on reservations."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.functions.parsing import empty_as_null
from sojourn.operators import booking_reports, cleaning, quality, sketches
from sojourn.plans import inputs, loads
from sojourn.plans.reservations import jobs
from sojourn.plans.runs import Run
from sojourn.sources import dimensions, feeds

LATEST_FILES_FROM = datetime.datetime(2026, 7, 1, tzinfo=datetime.UTC)


def clean_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated reservations table from the raw booking feed."""
    return jobs.publish_reservations(Run.in_scratch(spark, data_dir)).rows


def reservations_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank destinations by valid reservation count, in descending order."""
    return booking_reports.rank_destinations(
        inputs.reservations(spark, data_dir, "destination")
    )


def reservation_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined bookings with their identifiers, validated columns and reject reason."""
    rejects = jobs.publish_reservation_rejects(Run.in_scratch(spark, data_dir)).rows
    column_names = ("reservation_id", "client_id", "destination")
    string_cols = (empty_as_null(F.col(name)).alias(name) for name in column_names)
    return rejects.select(
        *string_cols,
        "duration_nights",
        "n_travelers",
        "total_price",
        "landed_at",
        "reason"
    )


def conflicting_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reservations with conflicting versions, where deduplication loses information."""
    raw = feeds.read_feed(spark, data_dir, feeds.RESERVATIONS)
    return quality.conflicting_reservations(raw)


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients with multiple reservations for the same destination and arrival date."""
    arrival_cols = ("reservation_id", "client_id", "destination", "travel_date")
    measures = ("duration_nights", "n_travelers", "total_price")
    return quality.double_bookings(
        inputs.reservations(spark, data_dir, *arrival_cols, *measures)
    )


def reservation_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report suspicious values that remain after cleaning, per destination."""
    reservations = inputs.reservations(
        spark, data_dir, *cleaning.BOOKING_COLUMNS, "lead_time_days"
    )
    return quality.reservation_quality(
        reservations, dimensions.destinations(spark, data_dir)
    )


def unknown_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find booked destinations missing from the dimension table and suggest a likely match."""
    reservations = inputs.reservations(spark, data_dir, "destination", "total_price")
    return quality.unknown_destinations(
        reservations, dimensions.destinations(spark, data_dir)
    )


def upsert_reservations(
    spark: SparkSession, data_dir: str, n_loads: int = 3
) -> DataFrame:
    """Backfill the current version of each booking by upserting the feed in successive batches."""
    run = Run.in_scratch(spark, data_dir)
    with run.columnar_feed(feeds.RESERVATIONS) as raw:
        batches = loads.split_evenly(raw, n_loads)
        return jobs.update_current_bookings(run, batches, rescan=True).rows


def reservation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history table with every booking version and its validity period."""
    return jobs.publish_reservation_history(Run.in_scratch(spark, data_dir)).rows


def refresh_reservation_months(
    spark: SparkSession, data_dir: str, cut: datetime.datetime = LATEST_FILES_FROM
) -> DataFrame:
    """Summarize each travel month and count the rows added by files landed since ``cut``."""
    run = Run.in_scratch(spark, data_dir)
    published = jobs.update_reservation_months(
        run, loads.split_at_cutoff(run.feed(feeds.RESERVATIONS), cut)
    )
    return published.rows.groupBy("travel_month").agg(
        F.count("*").alias("reservations"),
        F.sum("total_price").alias("revenue"),
        F.count_if(F.col("load_no") > 1).alias("added"),
    )


def export_reservations_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export curated reservations to CSV in booking order and return them numbered from 1."""
    reservations = inputs.reservations(
        spark, data_dir, "reservation_id", *cleaning.BOOKING_COLUMNS
    )
    run = Run.in_scratch(spark, data_dir)
    export = run.publish(
        "reservations_export", jobs.sort_by_booking_order(reservations)
    )
    return jobs.number_exported_rows(export.rows)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up reservations, nights and revenue by destination, year and month, with subtotals."""
    columns = ("destination", "travel_date", "duration_nights", "total_price")
    return booking_reports.revenue_rollup(
        inputs.reservations(spark, data_dir, *columns)
    )


def nightly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stays, guests and revenue by destination and night."""
    columns = (
        "destination",
        "travel_date",
        "duration_nights",
        "n_travelers",
        "total_price",
    )
    return booking_reports.nightly_occupancy(
        inputs.reservations(spark, data_dir, *columns)
    )


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how far in advance each month's demand was booked, year over year."""
    columns = ("destination", "booking_date", "travel_date")
    return booking_reports.booking_pace(inputs.reservations(spark, data_dir, *columns))


def top_source_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three nationalities by bookings for each destination and travel year."""
    columns = ("destination", "travel_date", "nationality", "total_price")
    return booking_reports.top_source_markets(
        inputs.reservations(spark, data_dir, *columns)
    )


def client_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute client retention for cohorts defined by first booking month."""
    columns = ("client_id", "booking_date", "total_price")
    return booking_reports.cohort_retention(
        inputs.reservations(spark, data_dir, *columns)
    )


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients by destination and year, with totals, from stored sketches."""
    reservations = inputs.reservations(
        spark, data_dir, "client_id", "destination", "travel_date"
    )
    run = Run.in_scratch(spark, data_dir)
    published = run.publish("client_sketches", sketches.client_sketches(reservations))
    return sketches.distinct_clients(published.rows)


def approx_booking_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of spend and lead time per destination."""
    columns = ("destination", "total_price", "lead_time_days")
    return sketches.booking_quantiles(inputs.reservations(spark, data_dir, *columns))
