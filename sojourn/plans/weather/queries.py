"""Queries on weather and weather-enriched reservations."""

from pyspark.sql import DataFrame, SparkSession

from sojourn import scratch
from sojourn.operators import quality, weather, weather_payloads
from sojourn.operators.cleaning import READINGS
from sojourn.operators.weather import ARRIVAL_KEY
from sojourn.plans import inputs
from sojourn.plans.refresh.jobs import rebuild_from_landing
from sojourn.plans.runs import Run
from sojourn.plans.weather import jobs
from sojourn.sources import feeds


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily readings from valid API responses to a scratch directory and return them."""
    return jobs.ingest_weather(
        Run.in_scratch(spark, data_dir), scratch.new_folder(spark)
    ).rows


def weather_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored API response with its status, so failed fetches can be retried."""
    payloads = feeds.read_weather_payloads(spark, data_dir)
    return weather_payloads.audit(weather_payloads.classify_payloads(payloads))


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated weather table from the raw weather feed."""
    return jobs.publish_weather(Run.in_scratch(spark, data_dir)).rows


def weather_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weather data coverage and suspicious readings per destination."""
    return quality.weather_quality(inputs.weather(spark, data_dir))


def upsert_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all fetches into the curated weather, recording the fetch ID of each changed row."""
    run = Run.in_scratch(spark, data_dir)
    jobs.publish_weather(run)
    merged = jobs.update_current_weather(run).rows
    return merged.select("destination", "date", *READINGS, "fetch_id")


def reservations_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of curated reservations enriched with arrival-day weather."""
    return rebuild_from_landing(
        Run.in_scratch(spark, data_dir), "reservations_weather"
    ).rows


def weather_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many reservations match a weather reading on their arrival date."""
    return weather.match_rate(_arrival_days(spark, data_dir), "arrivals")


def avg_temp_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average arrival-day temperature per destination."""
    return weather.avg_temp_by_destination(_arrival_days(spark, data_dir), "arrivals")


def destination_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, clients, revenue, lead time and arrival weather.

    Returns one row per destination and travel year.
    """
    measures = (
        "client_id",
        "total_price",
        "duration_nights",
        "n_travelers",
        "lead_time_days",
    )
    reservations = inputs.reservations(spark, data_dir, *ARRIVAL_KEY, *measures)
    enriched = weather.attach_weather(reservations, inputs.weather(spark, data_dir))
    return weather.destination_scorecard(enriched)


def arrival_weather_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reservation to the latest reading as of arrival, with a one-week lookback."""
    reservations = inputs.reservations(spark, data_dir, "reservation_id", *ARRIVAL_KEY)
    return weather.attach_recent_weather(reservations, inputs.weather(spark, data_dir))


def stay_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather readings over each reservation's full stay."""
    stays = inputs.reservations(
        spark, data_dir, "reservation_id", *ARRIVAL_KEY, "duration_nights"
    )
    return weather.stay_weather(stays, inputs.weather(spark, data_dir))


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing date ranges in each destination's weather and the reservations they affect."""
    reservations = inputs.reservations(spark, data_dir, *ARRIVAL_KEY)
    return weather.weather_gaps(inputs.weather(spark, data_dir), reservations)


def demand_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily arrivals across temperature bands and between wet and dry days."""
    reservations = inputs.reservations(spark, data_dir, *ARRIVAL_KEY)
    return weather.demand_by_weather(reservations, inputs.weather(spark, data_dir))


def _arrival_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate arrival counts by destination and date, then join the daily weather."""
    arrivals = weather.daily_arrivals(
        inputs.reservations(spark, data_dir, *ARRIVAL_KEY)
    )
    return weather.attach_weather(arrivals, inputs.weather(spark, data_dir))
