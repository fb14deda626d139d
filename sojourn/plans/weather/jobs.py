"""Jobs that build the weather tables."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn import scratch
from sojourn.operators import cleaning, merging, weather, weather_payloads
from sojourn.plans import inputs, loads
from sojourn.plans.runs import Published, Run
from sojourn.sources import feeds


def ingest_weather(run: Run, into: str | None = None) -> Published:
    """Convert stored API responses to weather feed CSV files, overwriting previous output.

    ``into`` sets the output landing directory, which defaults to the one holding the responses.
    """
    readings, invalid_counts = _read_payloads(run)
    target_run = replace(run, landing=into or run.landing)
    published = target_run.land(feeds.WEATHER, readings.select(*feeds.WEATHER.columns))
    return published.with_reports(unsound=invalid_counts)


def publish_weather(run: Run) -> Published:
    """Rebuild ``weather`` from the full weather feed."""
    return run.publish("weather", cleaning.clean_weather(run.feed(feeds.WEATHER)))


def publish_reservations_weather(run: Run) -> Published:
    """Rebuild ``reservations_weather`` by joining curated reservations to arrival-day weather."""
    enriched = weather.attach_weather(
        run.table("reservations").read(), inputs.curated_weather(run)
    )
    published = run.publish("reservations_weather", enriched)
    return published.with_reports(
        match_rate=weather.match_rate(published.rows),
        temperature=weather.avg_temp_by_destination(published.rows).orderBy(
            "destination"
        ),
    )


def update_current_weather(run: Run) -> Published:
    """Upsert stored API responses into ``current_weather``, keeping each day's latest fetch.

    The table is initialized from the curated weather. From then on, all jobs and queries that
    use weather see the fetched readings, even after ``weather`` is rebuilt.
    """
    table = run.table("current_weather")
    if not table.writes():
        table.replace(merging.init_merged_weather(run.table("weather").read()))
    readings, invalid_counts = _read_payloads(run)
    loads.merge(table, merging.get_latest_readings(readings), merging.weather_changes)
    return run.published(table).with_reports(unsound=invalid_counts)


def _read_payloads(run: Run) -> tuple[DataFrame, DataFrame]:
    """Parse the payloads once and return daily readings and invalid payload counts by status.

    Invalid payloads are quarantined in ``unsound_weather_payloads``.
    """
    parsed = weather_payloads.classify_payloads(
        feeds.read_weather_payloads(run.spark, run.landing)
    )
    unparsed_payload = F.when(F.col("days").isNull(), F.col("payload"))
    classified = scratch.checkpoint(parsed.withColumn("payload", unparsed_payload))
    quarantined = run.publish(
        "unsound_weather_payloads", weather_payloads.unsound(classified)
    )
    return (
        weather_payloads.daily_readings(classified),
        quarantined.rows.groupBy("status").count(),
    )
