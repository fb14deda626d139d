"""End-to-end job tests from landed CSVs to published tables, including reruns and failures."""

import csv
import dataclasses
import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sojourn.plans import loads
from sojourn.plans.catalog import QUERIES
from sojourn.plans.official_stats import jobs as stats
from sojourn.plans.refresh import jobs as refresh
from sojourn.plans.reservations import jobs as reservations
from sojourn.plans.reviews import jobs as reviews
from sojourn.plans.runs import Run
from sojourn.plans.statements import statement
from sojourn.plans.synthetic.jobs import generate_reservations
from sojourn.plans.weather import jobs as weather
from sojourn.sources import feeds
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_bookings,
    executed_plan,
    land_csv,
    run_sql,
    to_tuples,
    utc,
    write_text,
)

STATEMENTS = {
    "reservations": "clean_reservations",
    "reviews": "clean_reviews",
    "reviews_sentiment": "review_sentiment",
    "weather": "clean_weather",
    "reservations_weather": "reservations_weather",
    "tourism_stats_officielles": "tourism_stats_long",
}


def land(run, data_dir, *source_feeds):
    for feed in source_feeds:
        land_csv(run, feed, feeds.read_feed(run.spark, data_dir, feed))


def statuses(outcomes):
    return {name: outcome.status for name, outcome in outcomes.items()}


def data_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def test_failed_rebuild_blocks_only_dependents_and_resumes_on_rerun(run, awkward_dir):
    run = dataclasses.replace(run, run_id="2026-08-02")
    land(run, awkward_dir, feeds.RESERVATIONS, feeds.REVIEWS, feeds.TOURISM_STATS)
    land(run, awkward_dir, feeds.SENTIMENT_LEXICON)
    with pytest.raises(refresh.IncompleteRunError, match="weather failed") as exc_info:
        refresh.rebuild_all_outputs(run)
    incomplete = {"weather": "failed", "reservations_weather": "blocked"}
    names = [output.name for output in refresh.ALL_OUTPUTS]
    assert (
        statuses(exc_info.value.outcomes) == dict.fromkeys(names, "built") | incomplete
    )

    mtimes_before = data_file_mtimes(run.curated)
    land(run, awkward_dir, feeds.WEATHER)
    rerun_statuses = statuses(refresh.rebuild_all_outputs(run))
    assert rerun_statuses == dict.fromkeys(names, "kept") | dict.fromkeys(
        incomplete, "built"
    )
    assert mtimes_before.items() <= data_file_mtimes(run.curated).items()
    for table, name in STATEMENTS.items():
        assert_matches_sql(run.table(table).read(), awkward_dir, statement(name))
    for name in (
        "destination_scorecard",
        "polarity_by_rating",
        "official_nights_trend",
    ):
        assert_matches_sql(
            QUERIES[name](run.spark, run.curated), awkward_dir, statement(name)
        )


def test_refresh_ingests_late_arriving_files_and_overwrites_tables(run):
    write_text(f"{run.landing}/reviews/a.csv", "Review,Rating\nA very good riad,5\n")
    land_csv(run, feeds.RESERVATIONS, make_bookings(run.spark, {}))
    refresh.refresh_curated(run)
    land_csv(
        run,
        feeds.RESERVATIONS,
        make_bookings(run.spark, {}, {"reservation_id": "RES2"}),
    )
    counts = {
        name: o.published.row_count for name, o in refresh.refresh_curated(run).items()
    }
    assert counts == {
        "reservations": 2,
        "client_segments": 1,
        "reviews": 1,
        "reviews_sentiment": 1,
    }


def test_generated_reservations_overwrite_previous_batch_and_are_published(run):
    generate_reservations(run, rows=500)
    generate_reservations(run, rows=300)
    land_csv(
        run,
        feeds.RESERVATIONS,
        make_bookings(run.spark, {"reservation_id": "delivered"}),
    )
    published = reservations.publish_reservations(run)
    assert published.row_count == 301
    assert published.reports["by_destination"].first().destination == "Marrakech"


def test_ingest_weather_lands_readings_and_quarantines_invalid_payloads(
    run, awkward_dir
):
    land(run, awkward_dir, feeds.WEATHER_PAYLOADS)
    weather.ingest_weather(run)
    landed = weather.ingest_weather(run)
    audit = to_tuples(run_sql(awkward_dir, statement("weather_payload_audit")))
    invalid_df = (
        run.table("unsound_weather_payloads").read().select("fetch_id", "status")
    )
    assert_same_rows(
        to_tuples(invalid_df), [(row[0], row[2]) for row in audit if row[2] != "ok"]
    )
    assert (
        run.feed(feeds.WEATHER).count()
        == landed.row_count
        == sum(row[3] or 0 for row in audit)
    )
    assert 0 < weather.publish_weather(run).row_count < landed.row_count


def test_stats_files_can_add_year_columns(run):
    write_text(
        f"{run.landing}/tourism_stats/a.csv", "provinces;2020;2019\nFès;1 000;n/d\n;;\n"
    )
    write_text(
        f"{run.landing}/tourism_stats/b.csv", "provinces;2025\nAl Haouz, sud;5\xa0000\n"
    )
    wide_stats = stats.publish_clean_stats(run)
    expected_wide = [("Fès", 1000, None, None), ("Al Haouz, sud", None, None, 5000)]
    assert_same_rows(to_tuples(wide_stats.rows), expected_wide)
    assert ("Fès", "2025", "2019") in to_tuples(wide_stats.reports["unparsed"])
    long_df = stats.publish_official_nights(run).rows.dropna()
    assert_same_rows(
        to_tuples(long_df), [("Fès", "2020", 1000), ("Al Haouz, sud", "2025", 5000)]
    )


def test_clean_comma_separated_stats_are_unpivoted(run):
    write_text(
        f"{run.landing}/tourism_stats/a.csv", "provinces,2012,2013\nRabat,5000000000,\n"
    )
    rows = to_tuples(stats.publish_official_nights(run).rows)
    assert_same_rows(rows, [("Rabat", "2012", 5_000_000_000), ("Rabat", "2013", None)])


@pytest.mark.parametrize("single_file", [False, True])
def test_export_is_sorted_across_part_files(run, settings, awkward_dir, single_file):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    reservations.publish_reservations(Run(run.spark, awkward_dir, run.curated))
    reservations.export_reservations(run, single_file)
    part_files = sorted(data_file_mtimes(Path(run.curated, "reservations_export")))
    exported = []
    for path in part_files:
        with path.open(newline="", encoding="utf-8") as file:
            exported += [
                (r["reservation_id"], r["destination"]) for r in csv.DictReader(file)
            ]
    expected = sorted(
        to_tuples(run_sql(awkward_dir, statement("export_reservations_sorted")))
    )
    assert (len(part_files) == 1) == single_file
    assert exported == [(row[1] or "", row[3]) for row in expected]


def test_booking_upsert_is_idempotent_and_order_independent(run, awkward_dir):
    raw_df = feeds.read_feed(run.spark, awkward_dir, feeds.RESERVATIONS)
    batches = [
        raw_df.filter(F.pmod(F.hash("*"), F.lit(3)) == bucket) for bucket in range(3)
    ]
    reservations.update_current_bookings(run, [batches[2], batches[0]])
    published = reservations.update_current_bookings(run, [batches[1], batches[2]])
    assert_matches_sql(published.rows, awkward_dir, statement("upsert_reservations"))
    assert published.table.read_writes(published.table.writes()[-1:]).isEmpty()


def test_weather_upsert_keeps_newer_readings_when_older_fetch_arrives_late(
    run, awkward_dir
):
    land(run, awkward_dir, feeds.WEATHER)
    weather.publish_weather(run)
    payloads_df = feeds.read_feed(run.spark, awkward_dir, feeds.WEATHER_PAYLOADS)
    is_recent = F.col("fetched_at") > utc(2026, 1, 1)
    for condition in (is_recent, ~is_recent):
        land_csv(run, feeds.WEATHER_PAYLOADS, payloads_df.filter(condition))
        merged_df = weather.update_current_weather(run).rows.drop(
            "fetched_at", "position"
        )
    assert_matches_sql(merged_df, awkward_dir, statement("upsert_weather"))


def test_incremental_load_writes_only_changed_month_partitions(run):
    march = {"reservation_id": "a"}
    april = {"reservation_id": "b", "travel_date": "2024-04-02"}
    reservations.update_reservation_months(
        run, [make_bookings(run.spark, march, april)]
    )
    before = data_file_mtimes(run.curated)
    rescheduled = march | {"travel_date": "2024-09-09", "landed_at": utc(2025, 1, 1)}
    batch_df = make_bookings(run.spark, rescheduled, april | {"reservation_id": "c"})
    stored_df = reservations.update_reservation_months(run, [batch_df, batch_df]).rows

    after = data_file_mtimes(run.curated)
    assert before.items() <= after.items()
    assert [path.parent.name for path in after.keys() - before] == [
        "travel_month=2024-04-01"
    ]
    april_df = stored_df.filter(F.col("travel_month") == datetime.date(2024, 4, 1))
    assert_same_rows(
        to_tuples(april_df.select("reservation_id", "load_no")), [("b", 1), ("c", 2)]
    )
    assert "PartitionFilters: [isnotnull(travel_month" in executed_plan(april_df)


def test_existing_reviews_are_not_rescored(run, awkward_dir):
    raw_df = feeds.read_feed(run.spark, awkward_dir, feeds.REVIEWS)
    first_df, second_df = loads.split_at_cutoff(raw_df, utc(2026, 1, 1))
    existing = to_tuples(reviews.update_review_sentiment(run, [first_df]).rows)
    write_text(
        f"{run.landing}/sentiment_lexicon/a.csv", "word,polarity,intensity\nroom,-1,1\n"
    )
    updated = to_tuples(
        reviews.update_review_sentiment(run, [second_df, first_df, second_df]).rows
    )
    assert set(existing) < set(updated)
    assert len(updated) == len(run_sql(awkward_dir, statement("clean_reviews")))
