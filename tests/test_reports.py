"""Test report and audit queries on small synthetic inputs with hand-computed results."""

import datetime
import itertools
import math

import pytest
from pyspark.sql import functions as F

from sojourn.plans.catalog import QUERIES
from tests import awkward_data
from tests.helpers import BOOKING, assert_same_rows, to_tuples, utc

day = datetime.date.fromisoformat
LANDED_AT = BOOKING["landed_at"]
FES = ("Fes", 1, 400, [3], 34.0, -5.0)
LEXICON = [("good", 0.6, 1.0), ("bad", -0.8, 1.0), ("very", 0.0, 1.5)]
_numbers = itertools.count()


def booking(travel_date="2024-03-01", **changes) -> tuple:
    """Build a booking row. Defaults: a unique ID, two nights in Fes, one guest, total price 200."""
    base_fields = {"reservation_id": f"R{next(_numbers)}", "travel_date": travel_date}
    return tuple((BOOKING | base_fields | changes).values())


def make_weather_row(
    date, temp_max=20.0, temp_min=10.0, precipitation=0.0, destination="Fes"
) -> tuple:
    return date, temp_max, temp_min, precipitation, destination


def make_province_row(name, *year_values) -> tuple:
    return name, *year_values, *[None] * (len(awkward_data.YEARS) - len(year_values))


@pytest.fixture
def query(spark, tmp_path):
    """Run a query on the given feeds, leaving all other feeds empty."""

    def run_query(name: str, *args, **feeds):
        return QUERIES[name](spark, awkward_data.write(tmp_path, feeds), *args)

    return run_query


def assert_result_rows(result_df, *expected_rows) -> None:
    assert_same_rows(to_tuples(result_df), expected_rows)


def test_rollup_distinguishes_subtotals_from_null_date_group(query):
    rows = [
        booking(),
        booking("2024-04-30", duration_nights=6),
        booking(None, total_price=50.0),
    ]
    assert_result_rows(
        query("revenue_rollup", reservations=rows),
        ("month", "Fes", 2024, 3, 1, 2, 200.0, 100.0),
        ("month", "Fes", 2024, 4, 1, 6, 200.0, 200 / 6),
        ("month", "Fes", None, None, 1, 2, 50.0, 25.0),
        ("year", "Fes", 2024, None, 2, 8, 400.0, 50.0),
        ("year", "Fes", None, None, 1, 2, 50.0, 25.0),
        ("destination", "Fes", None, None, 3, 10, 450.0, 45.0),
        ("all", None, None, None, 3, 10, 450.0, 45.0),
    )


def test_occupancy_excludes_departure_day(query):
    rows = [
        booking("2024-02-29", n_travelers=3),
        booking(total_price=50.0),
        booking(None),
    ]
    assert_result_rows(
        query("nightly_occupancy", reservations=rows),
        ("Fes", day("2024-02-29"), 1, 3, 1, 100.0),
        ("Fes", day("2024-03-01"), 2, 4, 1, 125.0),
        ("Fes", day("2024-03-02"), 1, 1, 0, 25.0),
    )


def test_occupancy_caps_stays_at_max_date(query):
    occupancy_df = query(
        "nightly_occupancy", reservations=[booking(duration_nights=2**31 - 1)]
    )
    assert_result_rows(
        occupancy_df.agg(F.count("*"), F.sum("arrivals"), F.max("night")),
        ((datetime.date.max - day("2024-02-29")).days, 1, datetime.date.max),
    )


def test_booking_pace_includes_cutoff_date_and_compares_to_prior_year(query):
    rows = [
        booking("2023-03-20", booking_date="2023-02-22"),
        booking("2024-03-31", booking_date="2024-02-24"),
        booking("2024-03-31", booking_date="2024-03-02"),
        booking(booking_date=None),
    ]
    assert_result_rows(
        query("booking_pace", reservations=rows).filter("days_before <= 30"),
        ("Fes", day("2023-03-01"), 0, 1, 1, None),
        ("Fes", day("2023-03-01"), 7, 1, 1, None),
        ("Fes", day("2023-03-01"), 30, 0, 1, None),
        ("Fes", day("2024-03-01"), 0, 1, 2, 1),
        ("Fes", day("2024-03-01"), 7, 0, 2, 1),
        ("Fes", day("2024-03-01"), 30, 0, 2, 0),
    )


def test_top_markets_break_ties_by_code_point_and_compute_share_over_all_markets(query):
    rows = [
        booking(nationality=n)
        for n in ("maroc", "maroc", "Éire", "Zambie", "Peru", None)
    ]
    assert_result_rows(
        query("top_source_markets", reservations=rows),
        ("Fes", 2024, 1, "maroc", 2, 400.0, 0.4),
        ("Fes", 2024, 2, "Peru", 1, 200.0, 0.2),
        ("Fes", 2024, 3, "Zambie", 1, 200.0, 0.2),
    )


def test_retention_counts_distinct_clients_per_calendar_month(query):
    booked = [
        ("a", "2023-12-31"),
        ("a", "2024-01-01"),
        ("a", "2024-01-31"),
        ("b", "2023-12-01"),
    ]
    rows = [
        booking(client_id=c, booking_date=d) for c, d in [*booked, (None, "2023-12-01")]
    ]
    assert_result_rows(
        query("client_cohort_retention", reservations=rows),
        (day("2023-12-01"), 0, 2, 2, 2, 400.0, 1.0),
        (day("2023-12-01"), 1, 2, 1, 2, 400.0, 0.5),
    )


def test_conflicts_require_valid_records_with_different_values(query):
    later = utc(2024, 5, 1)
    rows = [
        *[booking(reservation_id="a")] * 2,
        booking(
            reservation_id="a", client_age=None, duration_nights=3, landed_at=later
        ),
        booking(reservation_id="b"),
        booking("2024-03-01T10:00", reservation_id="b", landed_at=later),
        booking(reservation_id="b", total_price=0.0),
    ]
    assert_result_rows(
        query("conflicting_reservations", reservations=rows),
        ("a", 3, 2, "duration_nights,client_age", LANDED_AT, later),
    )


def test_history_creates_new_version_when_values_revert(query):
    updates = [
        (1, 0, 2),
        (1, 0, 9),
        (1, 5, 2),
        (2, 0, 3),
        (2, 5, 2),
        (3, 0, 2),
        (4, 0, 0),
    ]
    rows = [
        booking(
            reservation_id="a",
            landed_at=utc(2024, 1, date, hour),
            duration_nights=nights,
        )
        for date, hour, nights in updates
    ]
    history_df = query(
        "reservation_history", reservations=[*rows, booking(reservation_id=None)]
    )
    assert_result_rows(
        history_df.select("version_no", "duration_nights", "valid_from", "valid_to"),
        (1, 2, utc(2024, 1, 1), utc(2024, 1, 2)),
        (2, 3, utc(2024, 1, 2), utc(2024, 1, 2, 5)),
        (3, 2, utc(2024, 1, 2, 5), None),
    )


def test_reconciliation_does_not_count_invalid_rows_as_duplicates(query):
    rows = [booking(reservation_id=key) for key in ("a", "a", None, "")]
    assert_result_rows(
        query(
            "cleaning_reconciliation",
            reservations=[*rows, booking(reservation_id="a", n_travelers=0)],
            reviews=[
                ("eleven long", 5, LANDED_AT),
                (" eleven long ", 1, LANDED_AT),
                ("tiny", 3, LANDED_AT),
            ],
        ),
        ("reservations", 5, 1, 2, 2),
        ("reviews", 3, 1, 1, 1),
        ("weather", 0, 0, 0, 0),
    )


def test_weather_gaps_are_bounded_by_readings_and_include_invalid_days(query):
    readings = [
        make_weather_row(d)
        for d in ("2024-02-27", "2024-03-02", "2024-03-03", "2024-03-05", None)
    ]
    arrivals = ["2024-02-27", "2024-02-28", "2024-03-01", "2024-03-02", "2024-03-09"]
    assert_result_rows(
        query(
            "weather_gaps",
            weather=[*readings, make_weather_row("2024-03-04", temp_max=None)],
            reservations=[*map(booking, arrivals), booking(destination="FES")],
        ),
        ("Fes", day("2024-02-28"), day("2024-03-01"), 3, 2),
        ("Fes", day("2024-03-04"), day("2024-03-04"), 1, 0),
    )


def test_temperature_bands_round_down_and_count_days_without_arrivals(query):
    readings = [
        make_weather_row("2024-03-01", 5.0),
        make_weather_row("2024-03-02", 9.9),
        make_weather_row("2024-03-03", -0.1, precipitation=0.1),
        make_weather_row("2024-03-04", 5.0, precipitation=None),
        make_weather_row("2024-03-05", math.nan),
    ]
    assert_result_rows(
        query(
            "demand_by_weather",
            weather=readings,
            reservations=[booking(), booking("2024-03-05")],
        ),
        ("Fes", 5, False, 2, 1, 0.5),
        ("Fes", -5, True, 1, 0, 0.0),
        ("Fes", 5, None, 1, 0, 0.0),
    )


def test_seasonality_includes_months_without_bookings(query):
    rows = [booking("2024-01-31"), booking(), booking(), booking(destination="Safi")]
    readings = [
        make_weather_row("2020-03-01", 10.0),
        make_weather_row("2024-03-09", 30.0),
    ]
    assert_result_rows(
        query(
            "destination_seasonality",
            reservations=rows,
            weather=readings,
            destinations=[FES],
        ),
        ("Fes", 1, 1.0, 1.0, False, None),
        ("Fes", 2, 0.0, 0.0, False, None),
        ("Fes", 3, 2.0, 2.0, True, 20.0),
        ("Safi", 3, 1.0, 1.0, None, None),
    )


def test_scorecard_keeps_negative_lead_times_and_null_year(query):
    rows = [
        booking(n_travelers=3),
        booking("2024-02-18"),
        booking(None, client_id=None),
    ]
    assert_result_rows(
        query(
            "destination_scorecard",
            reservations=rows,
            weather=[make_weather_row("2024-03-01")],
        ),
        ("Fes", 2024, 2, 1, 400.0, 8, 4.0, 1, 20.0),
        ("Fes", None, 1, 0, 200.0, 2, None, 0, None),
    )


def test_demand_history_must_span_six_calendar_months(query):
    trips = [
        ("a", "2024-01-31"),
        ("a", "2024-06-01"),
        ("b", "2024-01-01"),
        ("b", "2024-05-31"),
    ]
    rows = [
        booking(date, destination=destination)
        for destination, date in [*trips, ("c", None)]
    ]
    january = day("2024-01-01")
    assert_result_rows(
        query("demand_history_check", reservations=rows),
        (
            "a",
            january,
            day("2024-06-01"),
            6,
            4,
            True,
            day("2024-07-01"),
            day("2024-12-01"),
        ),
        ("b", january, day("2024-05-01"), 5, 3, False, None, None),
        ("c", None, None, 0, 0, False, None, None),
    )


def test_duplicate_province_rows_are_not_summed_and_ties_share_rank(query):
    stats_rows = [
        make_province_row("a", "100", "150"),
        make_province_row("a", "80", "n/d"),
    ]
    stats_rows += [
        make_province_row("b", "100", "50"),
        make_province_row("c", "0", "200"),
    ]
    assert_result_rows(
        query("official_nights_trend", tourism_stats=stats_rows).filter(
            "year <= '2014'"
        ),
        ("a", "2012", 100, None, 0.5, 1),
        ("b", "2012", 100, None, 0.5, 1),
        ("c", "2012", 0, None, 0.0, 3),
        ("a", "2013", 150, 0.5, 0.375, 2),
        ("b", "2013", 50, -0.5, 0.125, 3),
        ("c", "2013", 200, None, 0.5, 1),
        *[(name, "2014", None, None, None, None) for name in "abc"],
    )


def test_province_join_key_ignores_accents_case_and_hyphenated_suffix(query):
    stats_rows = [
        make_province_row("Fès", "10", "20"),
        make_province_row("FES -Nord", "90"),
        make_province_row("Fesa", "7"),
    ]
    rows = [booking(n_travelers=2), booking(destination="Safi"), booking(None)]
    assert_result_rows(
        query("booked_vs_official_nights", reservations=rows, tourism_stats=stats_rows),
        ("Fes", 2024, 4, 2, 40.0, 0.1),
        ("Safi", 2024, 2, 0, None, None),
    )


def test_opinion_words_rank_by_review_count_then_word(query):
    reviews = [
        ("Good, not good, very good", 3, LANDED_AT),
        ("A bad breakfast", 3, LANDED_AT),
    ]
    assert_result_rows(
        query("top_opinion_words", reviews=reviews, sentiment_lexicon=LEXICON),
        (3, 1, "bad", 1, 1, 0, -0.8),
        (3, 2, "good", 1, 3, 1, (0.6 - 0.3 + 0.9) / 3),
    )


def test_topic_sentiment_is_scored_per_sentence(query):
    text = "Good ROOM and bed. Not! Bad room and café?\nThe rooms are bad. The bed"
    assert_result_rows(
        query(
            "review_topic_sentiment",
            reviews=[(text, 3, LANDED_AT)],
            sentiment_lexicon=LEXICON,
        ),
        ("room", day("2024-02-01"), 3, 1, 1, 1, (0.6 - 0.8 + 0) / 3),
        ("food", day("2024-02-01"), 1, 1, 0, 1, -0.8),
    )


def test_same_arrival_with_distinct_ids_is_flagged_as_double_booking(query):
    rows = [booking(reservation_id=key) for key in ("a", "b", "b")]
    rows += [
        booking(reservation_id=k, client_id="other", n_travelers=len(k))
        for k in ("c", "dd")
    ]
    rows += [booking(client_id=None), booking(client_id=None), booking("2024-03-02")]
    assert_result_rows(
        query("double_bookings", reservations=rows),
        ("CLI1", "Fes", day("2024-03-01"), 2, "a", "b", 400.0, True),
        ("other", "Fes", day("2024-03-01"), 2, "c", "dd", 400.0, False),
    )


def test_unknown_destinations_suggests_only_unambiguous_matches(query):
    known_destinations = [FES, ("Safi-Nord", *FES[1:]), ("Safi-Sud", *FES[1:])]
    rows = [booking(destination=name) for name in ("Fes", " FÈS", " FÈS", "Safi")]
    assert_result_rows(
        query(
            "unknown_destinations", reservations=rows, destinations=known_destinations
        ),
        (" FÈS", 2, 400.0, "Fes"),
        ("Safi", 1, 200.0, None),
    )


def test_weather_quality_report_counts_anomalous_readings(query):
    readings = [
        make_weather_row("2024-03-01", temp_min=25.0),
        make_weather_row("2024-03-02", temp_min=None),
        make_weather_row("2024-03-04", precipitation=-1.0),
    ]
    assert_result_rows(
        query("weather_quality_report", weather=readings),
        ("Fes", day("2024-03-01"), day("2024-03-04"), 3, 0.75, 1, 1, 1),
    )


def test_duplicate_file_references_earliest_file_with_same_feed_and_content(query):
    later = utc(2024, 5, 1)
    files = [
        (1, "reviews", "again.csv", later, "a\n"),
        (2, "reviews", "first.csv", LANDED_AT, "a\n"),
        (3, "weather", "first.csv", later, "a\n"),
        *[(file_id, "reviews", "empty.csv", LANDED_AT, "") for file_id in (4, 5)],
    ]
    assert_result_rows(
        query("repeated_landing_files", landing_files=files),
        (1, "reviews", "again.csv", later, 2, LANDED_AT),
    )


def test_rating_mismatch_requires_opposite_sentiment(query):
    samples = [
        ("A good hotel", 2),
        ("A bad hotel", 4),
        ("A good hostel", 3),
        ("Just a hotel", 1),
    ]
    reviews = [(text, rating, LANDED_AT) for text, rating in samples]
    assert_result_rows(
        query("rating_mismatches", reviews=reviews, sentiment_lexicon=LEXICON).drop(
            "polarity"
        ),
        ("A good hotel", 2, "positive"),
        ("A bad hotel", 4, "negative"),
    )


def test_lexicon_candidate_thresholds_are_configurable(query):
    samples = [
        ("good snug hotel", 5),
        ("snug snug good hotel", 4),
        ("not swish hotel", 3),
    ]
    feeds = {
        "reviews": [(*row, LANDED_AT) for row in samples],
        "sentiment_lexicon": LEXICON,
    }
    assert_result_rows(
        query("lexicon_candidates", 2, 0.5, **feeds), ("snug", 2, 4.5, 0.5)
    )
    assert_result_rows(
        query("lexicon_candidates", 1, 0.6, **feeds), ("swish", 1, 3.0, -1.0)
    )


def test_forecast_uses_bookings_as_of_latest_landing_date(query):
    rows = [
        booking("2024-03-05", booking_date="2024-02-21"),
        booking("2024-03-05", booking_date="2024-02-22"),
        booking("2023-03-05", booking_date="2023-02-21"),
        booking("2023-03-05", booking_date="2023-02-22"),
        booking("2024-08-31"),
        booking("2024-09-01"),
    ]
    assert_result_rows(
        query("forecast_from_bookings", reservations=rows),
        ("Fes", day("2024-03-01"), 1, 1, 2),
        ("Fes", day("2024-08-01"), 1, 0, 1),
    )


def test_price_realization_compares_revenue_to_seasonal_list_price(query):
    rows = [booking(total_price=price) for price in (600.0, 1200.0, math.inf)]
    rows += [booking("2024-04-01", total_price=500.0), booking(destination="Safi")]
    assert_result_rows(
        query("price_realization", reservations=rows, destinations=[FES]),
        ("Fes", True, 2, 1, 1800.0, 2400.0, 0.75),
        ("Fes", False, 1, 0, 500.0, 400.0, 1.25),
    )


def test_recommendations_use_max_similarity_and_break_ties_by_name(query):
    destinations_by_client = {
        "one": "AAB",
        "two": "ABC",
        "three": "CD",
        "alone": "E",
        None: "AD",
    }
    rows = [
        booking(client_id=c, destination=d)
        for c, names in destinations_by_client.items()
        for d in names
    ]
    assert_result_rows(
        query("recommend_destinations", reservations=rows),
        ("one", 1, "C", 1 / 3, "A", 1),
        ("two", 1, "D", 1 / 2, "C", 1),
        ("three", 1, "A", 1 / 3, "C", 1),
        ("three", 2, "B", 1 / 3, "C", 1),
    )
