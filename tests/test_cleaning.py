"""Tests for reservation, review and weather cleaning, and the related data quality checks."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from sojourn.operators import cleaning, quality
from sojourn.sources import feeds
from tests.helpers import assert_same_rows, make_bookings, to_tuples, utc

NOW = utc(2026, 9, 1)


def test_booking_validation_checks_only_required_columns(spark):
    invalid_rows = [{"destination": None}, {"destination": ""}]
    for column, zero in (
        ("total_price", 0.0),
        ("duration_nights", 0),
        ("n_travelers", 0),
    ):
        invalid_rows += [{column: None}, {column: zero}, {column: zero - 1}]
    valid_edge_cases = [
        {"reservation_id": "a", "total_price": math.nan},
        {"reservation_id": "b", "booking_date": "2024-02-30"},
        {"reservation_id": "c", "booking_date": "2024-03-04", "client_id": None},
    ]
    cleaned_df = cleaning.clean_reservations(
        make_bookings(spark, *invalid_rows, *valid_edge_cases)
    )
    lead_times = dict(cleaned_df.select("reservation_id", "lead_time_days").collect())
    assert lead_times == {"a": 10, "b": None, "c": -3}


def test_deduplication_keeps_earliest_valid_record(spark):
    raw_df = make_bookings(
        spark,
        {"landed_at": utc(2024, 1, 1), "client_age": 1, "total_price": 0.0},
        {"landed_at": utc(2024, 1, 2), "client_age": None},
        {"landed_at": utc(2024, 1, 2), "client_age": 40},
        {"landed_at": utc(2024, 1, 3), "client_age": 2},
    )
    cleaned_df = cleaning.clean_reservations(raw_df, at=NOW).select(
        "client_age", "ingested_at"
    )
    assert to_tuples(cleaned_df) == [(40, NOW)]


def test_null_and_empty_ids_are_treated_as_duplicates(spark):
    raw_df = make_bookings(
        spark, {"reservation_id": None}, {"reservation_id": "", "client_id": "A"}
    )
    cleaned_df = cleaning.clean_reservations(raw_df).select(
        "reservation_id", "client_id"
    )
    assert to_tuples(cleaned_df) == [(None, "A")]


def test_unknown_columns_pass_through_and_break_ties(spark):
    raw_df = make_bookings(spark, {}).withColumns(
        {
            "sales.channel": F.explode(F.lit(["web", "desk"])),
            "tags": F.expr("map('a', 1)"),
        }
    )
    [row] = cleaning.clean_reservations(raw_df).collect()
    assert (row["sales.channel"], row.tags) == ("desk", {"a": 1})


def test_review_cleaning_trims_only_leading_and_trailing_spaces(spark):
    texts = [
        "  ten chars.  ",
        "eleven char",
        " eleven char ",
        "Eleven char",
        "\televen char",
    ]
    raw_df = spark.createDataFrame(
        [(text, 3) for text in texts], "Review string, Rating int"
    )
    cleaned_df = cleaning.clean_reviews(raw_df)
    assert cleaned_df.columns == [
        "review_text",
        "rating",
        "review_length",
        "ingested_at",
    ]
    assert sorted(row.review_text for row in cleaned_df.collect()) == sorted(
        set(texts[3:] + texts[1:2])
    )


def test_weather_deduplication_keeps_lowest_reading_intact(spark):
    rows = [
        ("2024-01-01", None, 1.0, 0.0, "Fes"),
        ("2024-01-01", math.nan, 1.0, 0.0, "Fes"),
        ("2024-01-01", 20.0, None, 0.0, "Fes"),
        ("2024-01-01T10:00", 20.0, 25.0, None, "Fes"),
    ]
    cleaned_df = cleaning.clean_weather(
        spark.createDataFrame(rows, feeds.WEATHER.schema)
    )
    assert to_tuples(cleaned_df) == [
        (datetime.date(2024, 1, 1), 20.0, 25.0, None, "Fes")
    ]


@pytest.mark.parametrize(
    ("feed", "clean"),
    [
        (feeds.RESERVATIONS, cleaning.clean_reservations),
        (feeds.REVIEWS, cleaning.clean_reviews),
        (feeds.WEATHER, cleaning.clean_weather),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_cleaning_is_invariant_to_order_duplicates_and_partitioning(
    spark, awkward_dir, feed, clean
):
    raw_df = feeds.read_feed(spark, awkward_dir, feed)
    shuffled_df = (
        raw_df.unionByName(raw_df).repartition(5).sortWithinPartitions(F.rand(3))
    )
    assert_same_rows(
        to_tuples(clean(shuffled_df).drop("ingested_at")),
        to_tuples(clean(raw_df).drop("ingested_at")),
    )


@pytest.mark.parametrize(
    "column", [*cleaning.BOOKING_COLUMNS, "landed_at", "lead_time_days"]
)
def test_cleaning_column_subset_matches_full_cleaning(spark, awkward_dir, column):
    raw_df = feeds.read_feed(spark, awkward_dir, feeds.RESERVATIONS)
    subset_df = cleaning.clean_reservation_columns(raw_df, ["reservation_id", column])
    full_df = cleaning.clean_reservations(raw_df)
    assert_same_rows(to_tuples(subset_df), to_tuples(full_df.select(subset_df.columns)))


def test_rejected_rows_preserve_raw_values(spark):
    raw_df = make_bookings(
        spark, {}, {}, {"booking_date": "soon", "destination": "", "n_travelers": 0}
    )
    rejected_df = quality.reservation_rejects(raw_df.repartition(3))
    assert rejected_df.columns == [*raw_df.columns, "reason"]
    assert_same_rows(
        to_tuples(rejected_df.select("booking_date", "destination", "reason")),
        [("2024-02-20", "Fes", "duplicate"), ("soon", "", "no_destination")],
    )


def test_profiling_supports_arbitrary_schemas(spark):
    rows = [("", [1], None), (" ", None, 2.0)]
    df = spark.createDataFrame(rows, "`a.b` string, months array<int>, price double")
    assert to_tuples(quality.profile_table(df)) == [
        (1, "a.b", "string", 2, 1),
        (2, "months", "array<int>", 2, 1),
        (3, "price", "double", 2, 1),
    ]
