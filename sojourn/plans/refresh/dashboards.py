"""Publish the dashboard tables and summarize the changes from each refresh."""

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn import scratch
from sojourn.plans.demand.jobs import publish_demand_forecast
from sojourn.plans.refresh.jobs import Output, build_outputs
from sojourn.plans.runs import Published, Run
from sojourn.plans.segments.jobs import publish_client_segments
from sojourn.plans.weather.jobs import publish_reservations_weather

OUTPUTS = (
    Output("reservations_weather", publish_reservations_weather),
    Output("client_segments", publish_client_segments),
    Output("demand_forecast", publish_demand_forecast),
)
KEYS = {
    "reservations_weather": ["reservation_id"],
    "client_segments": ["client_id"],
    "demand_forecast": ["destination", "ds"],
}


def publish_dashboard_tables(run: Run) -> Published:
    """Publish enriched reservations, segments, forecasts and a ``dashboard_changes`` summary.

    ``reservations`` and ``weather`` must exist in the curated folder, and may be Parquet folders
    written by any tool. Each table overwrites the plain files in the folder of the same name. The
    summary holds each table's row count and the number of keys added and removed.
    """
    with ExitStack() as stack:
        previous_keys = {
            name: stack.enter_context(
                scratch.temporary_table(_read_keys(run, name, now=False))
            )
            for name in KEYS
            if run.table(name).writes()
        }
        build_outputs(run, OUTPUTS)
        changes = (
            _summarize_key_changes(
                name, _read_keys(run, name, now=True), previous_keys.get(name)
            )
            for name in KEYS
        )
        return run.publish("dashboard_changes", reduce(DataFrame.union, changes))


def _read_keys(run: Run, name: str, now: bool) -> DataFrame:
    key_columns = (F.col(column).cast("string") for column in KEYS[name])
    return run.table(name).read().select(*key_columns, F.lit(now).alias("now"))


def _summarize_key_changes(
    name: str, now: DataFrame, previous_keys: DataFrame | None
) -> DataFrame:
    """Return one row comparing a table's current keys with its previous keys, if any."""
    return (
        (now if previous_keys is None else now.union(previous_keys))
        .groupBy(*KEYS[name])
        .agg(F.count_if("now").alias("rows"), F.bool_and("now").alias("is_new"))
        .agg(
            F.lit(name).alias("table_name"),
            F.zeroifnull(F.sum("rows")).alias("row_count"),
            F.count_if("is_new").alias("added"),
            F.count_if(F.col("rows") == 0).alias("removed"),
        )
    )
