"""Tests that streaming and batch results match regardless of batch boundaries and restarts."""

import datetime
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sojourn.operators.clients import FEATURES
from sojourn.plans import loads
from sojourn.plans.reservations.jobs import publish_reservations
from sojourn.plans.runs import Run
from sojourn.plans.statements import statement
from sojourn.plans.weather.jobs import publish_weather
from sojourn.sources import feeds
from sojourn.sources.tables import Table
from sojourn.streaming import jobs, summaries
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_bookings,
    land_csv,
    run_sql,
    to_tuples,
    utc,
    write_text,
)

MARCH = datetime.date(2024, 3, 1)


def land_in_batches(run, data_dir, feed):
    """Write a feed to the landing directory in three CSV batches, yielding after each."""
    for batch in loads.split_evenly(feeds.read_feed(run.spark, data_dir, feed), 3):
        land_csv(run, feed, batch)
        yield


def test_streamed_booking_tables_match_batch_results(run, awkward_dir):
    for _ in land_in_batches(run, awkward_dir, feeds.RESERVATIONS):
        jobs.stream_booking_summaries(run).awaitTermination()
    assert len(run.table("reservations").writes()) == 3
    stored = run.table("reservations").read()
    assert_matches_sql(stored, awkward_dir, statement("clean_reservations"))
    profiles = run.table("client_profiles").read().select("client_id", *FEATURES)
    assert_matches_sql(profiles, awkward_dir, statement("client_profiles"))
    nonzero_demand = [
        row
        for row in to_tuples(run_sql(awkward_dir, statement("monthly_demand")))
        if row[2]
    ]
    assert_same_rows(
        to_tuples(run.table("monthly_demand").read().drop("revenue")), nonzero_demand
    )


def test_streamed_reviews_are_counted_once_in_first_landing_month(run, awkward_dir):
    lexicon = feeds.read_feed(run.spark, awkward_dir, feeds.SENTIMENT_LEXICON)
    land_csv(run, feeds.SENTIMENT_LEXICON, lexicon)
    for _ in land_in_batches(run, awkward_dir, feeds.REVIEWS):
        jobs.stream_review_sentiment(run).awaitTermination()
    scores = defaultdict(list)
    for row in run_sql(awkward_dir, statement("review_sentiment")).to_pylist():
        month = row["landed_at"].astimezone(datetime.UTC).date().replace(day=1)
        scores[month, row["sentiment"]].append(row["polarity"])
    expected = [
        (*key, len(values), sum(values) / len(values)) for key, values in scores.items()
    ]
    monthly_sentiment = run.table("monthly_sentiment").read().drop("sum_polarity")
    assert_same_rows(to_tuples(monthly_sentiment), expected)


@pytest.mark.parametrize("summary_written", [False, True])
def test_replay_of_partially_processed_batch_is_idempotent(
    run, monkeypatch, summary_written
):
    demand = summaries.monthly_demand()
    land_csv(run, feeds.RESERVATIONS, make_bookings(run.spark, {}))
    jobs.stream_reservations(run, keep_current=[demand]).awaitTermination()
    land_csv(
        run,
        feeds.RESERVATIONS,
        make_bookings(run.spark, {}, {"reservation_id": "RES2"}),
    )
    original_catch_up = summaries.Summary.catch_up

    def fail_on_second_batch(summary, run):
        if run.table("reservations").read().count() == 2:
            if summary_written:
                original_catch_up(summary, run)
            raise OSError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(summaries.Summary, "catch_up", fail_on_second_batch)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            jobs.stream_reservations(run, keep_current=[demand]).awaitTermination()

    jobs.stream_reservations(run, keep_current=[demand]).awaitTermination()
    assert run.table("reservations").read().count() == 2
    assert to_tuples(demand.table(run).read()) == [("Fes", MARCH, 2, 400.0)]


def test_streaming_and_batch_jobs_can_be_interleaved(run):
    demand = summaries.monthly_demand()
    for batch_no in (1, 2, 3):
        land_csv(
            run,
            feeds.RESERVATIONS,
            make_bookings(run.spark, {"reservation_id": f"RES{batch_no}"}),
        )
        if batch_no == 2:
            publish_reservations(run)
        jobs.stream_reservations(run, keep_current=[demand]).awaitTermination()
        assert to_tuples(demand.table(run).read()) == [
            ("Fes", MARCH, batch_no, 200.0 * batch_no)
        ]


def test_amendment_updates_current_booking_but_not_monthly_table(run):
    amendment = {"travel_date": "2024-05-05", "landed_at": utc(2024, 2, 25)}
    for overrides in ({}, amendment):
        land_csv(run, feeds.RESERVATIONS, make_bookings(run.spark, overrides))
        jobs.stream_current_bookings(run).awaitTermination()
        jobs.stream_reservation_months(run).awaitTermination()
    current, by_month = (
        run.table(n).read() for n in ("current_bookings", "reservations_by_month")
    )
    assert to_tuples(current.select("lead_time_days", "first_landed_at")) == [
        (75, utc(2024, 2, 21))
    ]
    assert to_tuples(by_month.select("travel_month", "load_no")) == [(MARCH, 1)]


def test_each_valid_delivery_is_enriched_with_weather_once(run):
    weather_csv = "date,temp_max,destination\n2024-03-01,21,Fes\n,9,Fes\n"
    write_text(f"{run.landing}/weather/a.csv", weather_csv)
    publish_weather(run)
    for batch in ([{}, {}, {"n_travelers": 0}], [{}, {"travel_date": None}]):
        land_csv(run, feeds.RESERVATIONS, make_bookings(run.spark, *batch))
        jobs.stream_deliveries_weather(run).awaitTermination()
    stored = run.table("deliveries_weather").read()
    expected = [(MARCH, 21.0)] * 3 + [(None, None)]
    assert_same_rows(to_tuples(stored.select("travel_date", "temp_max")), expected)


def test_replay_of_deliveries_batch_is_idempotent(run, monkeypatch):
    write_text(
        f"{run.landing}/weather/a.csv", "date,temp_max,destination\n2024-03-01,21,Fes\n"
    )
    publish_weather(run)
    land_csv(run, feeds.RESERVATIONS, make_bookings(run.spark, {}, {}))
    original_add = Table.add

    def add_then_fail(*args):
        original_add(*args)
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(Table, "add", add_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            jobs.stream_deliveries_weather(run).awaitTermination()
    jobs.stream_deliveries_weather(run).awaitTermination()
    assert run.table("deliveries_weather").read().count() == 2


def test_landing_monitor_aggregates_by_day_across_batches_and_restarts(run):
    on_time = {"landed_at": utc(2024, 2, 27, 23, 59)}
    late = {"landed_at": utc(2024, 2, 28)}
    batches = [
        [on_time, late],
        [late | {"total_price": None}, late | {"booking_date": "?"}],
    ]
    for batch in batches:
        land_csv(run, feeds.RESERVATIONS, make_bookings(run.spark, *batch).coalesce(2))
        jobs.stream_landing_monitor(
            run, jobs.TriggerConfig(files_per_batch=1)
        ).awaitTermination()
    daily_metrics = (
        run.table("landing_monitor")
        .read()
        .withColumn("landed_day", F.day("landed_day"))
    )
    assert_same_rows(to_tuples(daily_metrics), [(27, 1, 0, 0, 7), (28, 3, 1, 2, 8)])


def test_running_stream_picks_up_new_files(spark, tmp_path):
    run = Run(spark, str(tmp_path), str(tmp_path / "curated"))
    write_text(
        tmp_path / "reviews" / "a.csv", "Review,Rating\r\nA very good riad,5\r\n"
    )
    query = jobs.stream_review_sentiment(run, jobs.TriggerConfig(every="1 second"))
    try:
        query.processAllAvailable()
        write_text(
            tmp_path / "b.csv", "Review,Rating\nA very good riad,1\nRude and dirty,1\n"
        )
        (tmp_path / "reviews" / "b.csv").hardlink_to(tmp_path / "b.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    stored = run.table("reviews_sentiment").read().select("rating", "sentiment")
    assert_same_rows(to_tuples(stored), [(5, "positive"), (1, "negative")])
