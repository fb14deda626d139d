"""Test curated tables with external readers, downstream queries and repeated incremental loads."""

import csv
import json
from pathlib import Path

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sojourn import cli
from sojourn.functions.text import words
from sojourn.operators import cleaning, merging
from sojourn.plans import loads
from sojourn.plans.catalog import QUERIES
from sojourn.plans.refresh.dashboards import publish_dashboard_tables
from sojourn.plans.reservations.jobs import publish_reservations
from sojourn.plans.runs import Run
from sojourn.plans.weather import jobs as weather
from sojourn.sources import feeds, files, tables
from tests.helpers import (
    assert_same_rows,
    make_bookings,
    executed_plan,
    land_csv,
    to_tuples,
    write_text,
)


def test_table_path_exposes_only_current_version_to_any_reader(run, capsys):
    for size in (5, 3):
        run.publish("numbers", run.spark.range(size))
    path = f"{run.curated}/numbers"
    assert pq.read_table(path).to_pydict() == {"id": [0, 1, 2]}
    assert run.spark.read.parquet(path).count() == 3
    [previous_version] = run.table("numbers").superseded()
    assert pq.read_table(previous_version.path).num_rows == 5
    cli.main(["profile", path], run.spark)
    assert "bigint   |3" in capsys.readouterr().out


@pytest.mark.parametrize("moves_done", [0, 1])
def test_publish_interrupted_between_moves_leaves_complete_table(
    run, monkeypatch, moves_done
):
    run.publish("numbers", run.spark.range(5))
    original_move, completed_moves = files.move, []

    def move_or_fail(*args):
        if len(completed_moves) == moves_done:
            raise OSError("stopped for the test")
        completed_moves.append(original_move(*args))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "move", move_or_fail)
        run.publish("numbers", run.spark.range(4))
    assert run.table("numbers").read().count() == 4
    run.publish("numbers", run.spark.range(3))
    assert pq.read_table(f"{run.curated}/numbers").num_rows == 3


def test_publish_succeeds_with_directory_moves_disabled(run):
    run.spark.conf.set(tables.MOVE_FOLDERS_KEY, "false")
    try:
        versions = [run.publish("numbers", run.spark.range(size)) for size in (1, 2, 3)]
    finally:
        run.spark.conf.unset(tables.MOVE_FOLDERS_KEY)
    assert [version.row_count for version in versions] == [1, 2, 3]


def test_external_tables_feed_dashboards_and_are_not_overwritten(run, tmp_path):
    with pytest.raises(Exception, match="reservations_weather failed"):
        publish_dashboard_tables(run)
    bookings = [
        {
            "reservation_id": f"R{n}",
            "client_id": f"C{n}",
            "travel_date": f"2024-0{n}-01",
        }
        for n in range(1, 9)
    ]
    curated_df = cleaning.clean_reservations(make_bookings(run.spark, *bookings))
    weather_df = run.spark.createDataFrame([], feeds.WEATHER.schema)
    cleaning.clean_weather(weather_df).write.parquet(f"{run.curated}/weather")
    for month_filter in ("< 7", ">= 7"):
        batch_df = curated_df.filter(f"month(travel_date) {month_filter}")
        batch_df.write.mode("append").parquet(f"{run.curated}/reservations")
        changes = to_tuples(publish_dashboard_tables(run).rows)

    expected = [("reservations_weather", 8, 2, 0), ("client_segments", 8, 2, 0)]
    assert_same_rows(changes, [*expected, ("demand_forecast", 6, 2, 2)])
    assert ds.dataset(f"{run.curated}/demand_forecast", format="csv").count_rows() == 6
    assert QUERIES["revenue_rollup"](run.spark, run.curated).count() == 8 + 3
    with pytest.raises(FileExistsError, match="another tool"):
        run.publish("reservations", curated_df)


def test_reports_are_written_without_truncation(run):
    bookings = [
        {"reservation_id": str(n), "destination": f"Place {n}"} for n in range(50)
    ]
    land_csv(run, feeds.RESERVATIONS, make_bookings(run.spark, *bookings))
    publish_reservations(run)
    [report_path] = Path(run.curated, "_reports/reservations/by_destination").glob(
        "*.csv"
    )
    assert len(list(csv.DictReader(report_path.read_text().splitlines()))) == 50


def test_price_stays_matches_for_curated_and_landing_sources(
    spark, awkward_dir, tmp_path
):
    publish_reservations(Run(spark, awkward_dir, str(tmp_path)))
    landed_df, curated_df = (
        QUERIES["price_stays"](spark, str(d)) for d in (awkward_dir, tmp_path)
    )
    assert_same_rows(to_tuples(curated_df), to_tuples(landed_df))


def test_revised_weather_propagates_to_enriched_reservations(run):
    metrics = ("temperature_2m_max", "temperature_2m_min", "precipitation_sum")
    daily = {"time": ["2024-03-01"]} | dict.fromkeys(metrics, [25])
    write_text(f"{run.landing}/weather_payloads/Fes.json", json.dumps({"daily": daily}))
    write_text(
        f"{run.landing}/weather/a.csv", "date,temp_max,destination\n2024-03-01,21,Fes\n"
    )
    later_booking = {"reservation_id": "RES2", "travel_date": "2024-03-02"}
    land_csv(run, feeds.RESERVATIONS, make_bookings(run.spark, {}, later_booking))
    for job in (
        publish_reservations,
        weather.publish_weather,
        weather.update_current_weather,
    ):
        job(run)
    write_text(
        f"{run.landing}/weather/b.csv", "date,temp_max,destination\n2024-03-02,15,Fes\n"
    )
    weather.publish_weather(run)
    enriched_df = weather.publish_reservations_weather(run).rows
    assert dict(enriched_df.select("reservation_id", "temp_max").collect()) == {
        "RES1": 25,
        "RES2": 15,
    }
    assert (
        QUERIES["destination_scorecard"](run.spark, run.curated).first().avg_temp_max
        == 20
    )


def test_compaction_bounds_directory_count_and_preserves_incremental_reads(run):
    table, checkpoint = run.table("numbers"), None
    for batch_id in range(100):
        table.add(
            run.spark.range(batch_id, batch_id + 1, numPartitions=1),
            f"batch-{batch_id}",
        )
        [latest_write], is_full_reload = table.writes_since(checkpoint)
        assert (latest_write.label, is_full_reload) == (
            f"batch-{batch_id}",
            batch_id == 0,
        )
        assert len(table.writes()) < 2 * tables.COMPACTION_FACTOR
        checkpoint = latest_write.number
    assert (
        len(list(Path(run.curated, "_writes/numbers").iterdir()))
        < 3 * tables.COMPACTION_FACTOR
    )
    assert sorted(row.id for row in table.read().collect()) == list(range(100))
    assert table.writes_since(15) == (table.writes(), True)


def test_key_index_avoids_recomputing_stored_keys(run):
    table = run.table("texts")
    index = run.table("digests")
    for batch in ("ab", "bc", "ad"):
        batch_df = run.spark.createDataFrame([(text,) for text in batch], "text string")
        new_df = loads.filter_new_rows_by_index(table, index, batch_df, F.sha1("text"))
        assert "FileScan parquet [text" not in executed_plan(new_df)
        table.add(new_df)
    assert sorted(row.text for row in table.read().collect()) == list("abcd")
    assert [index.read_writes([write]).count() for write in index.writes()] == [2, 1]


def test_get_latest_bookings_scans_and_shuffles_once(spark, small_dir):
    batch_df = feeds.read_feed(spark, small_dir, feeds.RESERVATIONS)
    plan = executed_plan(merging.get_latest_bookings(batch_df))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_export_assigns_row_numbers_without_shuffle(spark, small_dir):
    plan = executed_plan(QUERIES["export_reservations_sorted"](spark, small_dir))
    assert "Exchange" not in plan.partition("BroadcastQueryStage")[0]


def test_default_vocabulary_has_broad_coverage_and_agrees_with_ratings(
    spark, sample_dir
):
    vocabulary_df = QUERIES["publish_default_vocabulary"](spark, sample_dir)
    rows = vocabulary_df.withColumn("parts", words(F.col("word"))).collect()
    assert all(row.parts == [row.word] and abs(row.polarity) <= 1 for row in rows)
    assert min(sum(row.polarity * sign > 0 for row in rows) for sign in (1, -1)) >= 500
    mean_rating = (
        QUERIES["clean_reviews"](spark, sample_dir).agg(F.avg("rating")).first()[0]
    )
    frequent_words = [
        row for row in rows if row.n_reviews >= 20 and abs(row.polarity) > 0.3
    ]
    n_agreeing = sum(
        row.polarity * (row.avg_rating - mean_rating) > 0 for row in frequent_words
    )
    assert n_agreeing >= max(30, 0.9 * len(frequent_words))
