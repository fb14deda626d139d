"""Queries on the raw data in the landing folder."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.operators import cleaning, landed_files, quality
from sojourn.plans.landing import jobs
from sojourn.plans.runs import Run
from sojourn.sources import feeds, landed

log = logging.getLogger(__name__)

SAMPLE_ROWS = 5


def profile_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw review feed's schema, size and missing values, and log five sample rows."""
    raw = feeds.read_feed(spark, data_dir, feeds.REVIEWS)
    for row in raw.take(SAMPLE_ROWS):
        log.info("Sample: %s", row.asDict())
    return quality.profile_table(raw)


def cleaning_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts with invalid, duplicate and kept rows in the three cleaned feeds."""
    reconciliations = (
        quality.reconcile(feeds.read_feed(spark, data_dir, feed), rules).select(
            F.lit(feed.name).alias("feed"), "*"
        )
        for feed, rules in (
            (feeds.RESERVATIONS, cleaning.RESERVATION_RULES),
            (feeds.REVIEWS, cleaning.REVIEW_RULES),
            (feeds.WEATHER, cleaning.WEATHER_RULES),
        )
    )
    return reduce(DataFrame.unionByName, reconciliations)


def read_reservation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed reservation files into typed columns, flagging malformed records."""
    return landed_files.read_reservations(
        _read_feed_records(spark, data_dir, feeds.RESERVATIONS)
    )


def read_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed review files, preserving the text verbatim."""
    return landed_files.read_reviews(_read_feed_records(spark, data_dir, feeds.REVIEWS))


def read_stats_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed statistics files into one long-format table, whichever years each covers."""
    return landed_files.read_stats(
        _read_feed_records(spark, data_dir, feeds.TOURISM_STATS)
    )


def union_weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all landed weather files by column name."""
    return landed_files.read_weather(_read_feed_records(spark, data_dir, feeds.WEATHER))


def infer_landing_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landed file's column types to detect schema drift before loading."""
    source_files = landed.landed_files(spark, data_dir)
    stats_feed = feeds.TOURISM_STATS.name
    records = source_files.records(";", only=stats_feed).union(
        source_files.records(",", but=stats_feed)
    )
    return landed_files.infer_schemas(records)


def curate_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the landed files and return the reconciliation counts per file."""
    reconciliation = jobs.curate_landed_files(Run.in_scratch(spark, data_dir)).rows
    count_columns = ("n_records", "n_invalid", "n_duplicate", "n_kept", "control_total")
    return reconciliation.select("file_id", "feed", "broken", *count_columns)


def repeated_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate file deliveries within a feed, each with the delivery it duplicates."""
    return quality.find_duplicate_files(
        landed.landed_files(spark, data_dir).fingerprints()
    )


def _read_feed_records(
    spark: SparkSession, data_dir: str, feed: feeds.Feed
) -> DataFrame:
    return landed.landed_files(spark, data_dir).records(
        feed.separators[0], only=feed.name
    )
