"""Queries that run a refresh end to end and summarize the published tables."""

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn import scratch
from sojourn.operators import cleaning
from sojourn.plans import loads
from sojourn.plans.refresh import dashboards, jobs
from sojourn.plans.reservations.queries import LATEST_FILES_FROM
from sojourn.plans.runs import Published, Run
from sojourn.plans.weather.jobs import publish_weather
from sojourn.sources import feeds


def refresh_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh and return row counts and control totals for its four tables."""
    outcomes = jobs.refresh_curated(Run.in_scratch(spark, data_dir))
    control_values = {
        "reservations": F.col("duration_nights"),
        "client_segments": F.when(
            F.col("segment").isNotNull(), F.col("nb_reservations")
        ),
        "reviews": F.col("review_length"),
        "reviews_sentiment": F.when(F.col("sentiment") == "positive", 1),
    }
    summaries = (
        _summarize_table(
            outcomes[name].published,
            F.zeroifnull(F.sum(control_value)).alias("control_total"),
        )
        for name, control_value in control_values.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def rebuild_all_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full rebuild and return row counts for the eight published outputs."""
    outcomes = jobs.rebuild_all_outputs(Run.in_scratch(spark, data_dir)).values()
    return reduce(
        DataFrame.unionByName,
        (_summarize_table(outcome.published) for outcome in outcomes),
    )


def publish_dashboard_tables(
    spark: SparkSession, data_dir: str, cut: datetime.datetime = LATEST_FILES_FROM
) -> DataFrame:
    """Publish the dashboard tables as of ``cut``, then in full, and return both runs' changes."""
    run = Run.in_scratch(spark, data_dir)
    publish_weather(run)
    changes = []
    with run.columnar_feed(feeds.RESERVATIONS) as bookings:
        for run_no, snapshot in enumerate(
            [loads.split_at_cutoff(bookings, cut)[0], bookings], start=1
        ):
            run.publish(
                "reservations", cleaning.clean_reservations(snapshot, rescan=True)
            )
            run_changes = dashboards.publish_dashboard_tables(run).rows
            changes.append(
                scratch.checkpoint(
                    run_changes.select(F.lit(run_no).alias("run_no"), "*")
                )
            )
    return reduce(DataFrame.union, changes)


def _summarize_table(published: Published, *totals: Column) -> DataFrame:
    table_name = F.lit(published.table.name).alias("table_name")
    return published.rows.agg(table_name, F.count("*").alias("row_count"), *totals)
