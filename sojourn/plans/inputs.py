"""Curated input DataFrames for queries.

A data folder may be a curated folder or a landing folder. Published tables and plain Parquet
folders with a curated schema are read directly. Otherwise the query derives the same rows by
cleaning the landed feed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sojourn.operators import cleaning, merging, official_stats, sentiment
from sojourn.plans.runs import Run
from sojourn.sources import dimensions, feeds, files
from sojourn.sources.tables import Table

# The column that distinguishes a curated table from the raw feed of the same name. Weather does
# not need one, because its cleaning is idempotent.
_CURATED_COLUMN = {
    "reservations": "lead_time_days",
    "reviews": "review_text",
    "reviews_sentiment": "sentiment",
    "tourism_stats_officielles": "nuitees",
}


def reservations(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the given columns of the curated reservations."""

    def clean_feed() -> DataFrame:
        raw = feeds.read_feed(spark, data_dir, feeds.RESERVATIONS)
        return cleaning.clean_reservation_columns(raw, columns)

    return _read_published_or_derive(
        spark, data_dir, "reservations", clean_feed
    ).select(*columns)


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the curated reviews."""

    def clean_feed() -> DataFrame:
        raw = feeds.read_feed(spark, data_dir, feeds.REVIEWS)
        return cleaning.clean_reviews(raw)

    return _read_published_or_derive(spark, data_dir, "reviews", clean_feed)


def scored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the curated reviews with their polarity and sentiment."""

    def score_sentiment() -> DataFrame:
        lexicon = dimensions.sentiment_lexicon(spark, data_dir)
        return sentiment.score_reviews(reviews(spark, data_dir), lexicon)

    return _read_published_or_derive(
        spark, data_dir, "reviews_sentiment", score_sentiment
    )


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the curated weather and apply any subsequently merged revisions."""

    def clean_feed() -> DataFrame:
        raw = feeds.read_feed(spark, data_dir, feeds.WEATHER)
        return cleaning.clean_weather(raw)

    return _apply_weather_revisions(
        Run(spark, "", data_dir),
        _read_published_or_derive(spark, data_dir, "weather", clean_feed),
    )


def curated_weather(run: Run) -> DataFrame:
    """Read a run's ``weather`` table and apply any subsequently merged revisions."""
    return _apply_weather_revisions(run, run.table("weather").read())


def _apply_weather_revisions(run: Run, base_weather: DataFrame) -> DataFrame:
    revisions = run.table("current_weather")
    return (
        merging.apply_weather_updates(base_weather, revisions.read())
        if revisions.writes()
        else base_weather
    )


def official_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the official overnight stays per destination and year."""

    def unpivot_feed() -> DataFrame:
        return official_stats.to_long(
            feeds.read_feed(spark, data_dir, feeds.TOURISM_STATS)
        )

    return _read_published_or_derive(
        spark, data_dir, "tourism_stats_officielles", unpivot_feed
    )


def _read_published_or_derive(
    spark: SparkSession, data_dir: str, name: str, derive: Callable[[], DataFrame]
) -> DataFrame:
    table = Table(spark, data_dir, name)
    if table.is_published():
        return table.read()
    if name in _CURATED_COLUMN and files.has_matching_files(
        spark, table.path, feeds.PARQUET_GLOB
    ):
        parquet_df = feeds.read_parquet_folder(spark, table.path)
        if _CURATED_COLUMN[name] in parquet_df.columns:
            return parquet_df
    return derive()
