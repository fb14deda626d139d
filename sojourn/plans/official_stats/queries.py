"""Queries on the official statistics of overnight stays."""

from pyspark.sql import DataFrame, SparkSession

from sojourn.operators import official_stats
from sojourn.plans import inputs
from sojourn.plans.official_stats import jobs
from sojourn.plans.runs import Run
from sojourn.sources import feeds


def normalize_tourism_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table with integer values, in year columns named ``y2012`` and so on."""
    wide_df = jobs.publish_clean_stats(Run.in_scratch(spark, data_dir)).rows
    year_columns = official_stats.year_columns(wide_df)
    return wide_df.withColumnsRenamed(
        {name: f"y{year}" for year, name in year_columns.items()}
    )


def unparsed_stats_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows in which at least one year's value failed to parse as an integer."""
    return official_stats.find_unparsed_rows(
        feeds.read_feed(spark, data_dir, feeds.TOURISM_STATS)
    )


def tourism_stats_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published table of overnight stays per destination and year."""
    return jobs.publish_official_nights(Run.in_scratch(spark, data_dir)).rows


def official_nights_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each province's yearly growth, national share and rank."""
    return official_stats.nights_trend(inputs.official_nights(spark, data_dir))


def booked_vs_official_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare booked guest nights with official overnight stays, matching spelling variants."""
    columns = ("destination", "travel_date", "duration_nights", "n_travelers")
    reservations = inputs.reservations(spark, data_dir, *columns)
    return official_stats.booked_vs_official(
        reservations, inputs.official_nights(spark, data_dir)
    )
