"""Tests for weather joins and API payload parsing, using hand-computed cases."""

import datetime
import json
import random

import pytest

from sojourn.operators import cleaning, weather, weather_payloads
from sojourn.plans.weather import queries
from sojourn.sources import feeds
from tests.helpers import assert_same_rows, make_bookings, to_tuples, write_text

ARRAYS = ["time", "temperature_2m_max", "temperature_2m_min", "precipitation_sum"]
VALID_PAYLOAD = json.dumps(
    {
        "daily": {
            "time": ["2024-03-01", None],
            "temperature_2m_max": [21, 1e2],
            "temperature_2m_min": [None, None],
            "precipitation_sum": [0.5, 7],
        }
    }
)


@pytest.fixture
def days(spark):
    readings = [
        ("2024-03-01", 30.0, 10.0, 0.0, "Fes"),
        ("2024-03-02", 15.0, None, 2.5, "Fes"),
        ("2024-06-01", 36.0, 5.0, None, "Fes"),
        (None, 99.0, 99.0, 99.0, "Fes"),
    ]
    return cleaning.clean_weather(spark.createDataFrame(readings, feeds.WEATHER.schema))


def make_stays(spark, *arrivals_and_nights):
    overrides = (
        {
            "reservation_id": str(index),
            "travel_date": arrival,
            "duration_nights": nights,
        }
        for index, (arrival, nights) in enumerate(arrivals_and_nights)
    )
    return cleaning.clean_reservations(make_bookings(spark, *overrides))


def test_mean_temperature_is_weighted_by_reservation_count(spark, days):
    stays = make_stays(
        spark, ("2024-03-01", 1), ("2024-03-01", 1), ("2024-03-02", 1), (None, 1)
    )
    enriched = weather.attach_weather(stays, days)
    assert to_tuples(weather.match_rate(enriched)) == [(3, 4, 75.0)]
    assert to_tuples(weather.avg_temp_by_destination(enriched)) == [("Fes", 25.0)]


def test_match_rate_rounds_half_up(spark):
    arrival_counts = spark.createDataFrame(
        [(20.0, 23), (None, 57)], "temp_max double, arrivals bigint"
    )
    assert to_tuples(weather.match_rate(arrival_counts, "arrivals")) == [(23, 80, 28.8)]


def test_readings_are_forward_filled_for_seven_days_and_never_backfilled(spark, days):
    dates = ("2024-02-29", "2024-03-01", "2024-03-09", "2024-03-10", None)
    enriched = weather.attach_recent_weather(
        make_stays(spark, *((date, 1) for date in dates)), days
    )
    actual = to_tuples(
        enriched.orderBy("reservation_id").select("age_days", "temp_max", "temp_min")
    )
    unmatched = (None, None, None)
    assert actual == [unmatched, (0, 30.0, 10.0), (7, 15.0, None), unmatched, unmatched]


def test_stay_weather_excludes_departure_day_for_any_duration(spark, days):
    stays = make_stays(
        spark, ("2024-03-01", 1), ("2024-01-01", 2**31 - 1), ("2024-03-03", 90)
    )
    assert_same_rows(
        to_tuples(weather.stay_weather(stays, days).drop("duration_nights")),
        [
            ("0", 1, 30.0, 10.0, 0.0, 0),
            ("1", 3, 27.0, 5.0, 2.5, 1),
            ("2", 0, None, None, None, 0),
        ],
    )


def test_valid_payload_requires_single_strict_json_object(spark):
    # Synthetic payloads, deliberately malformed.
    not_json = [
        VALID_PAYLOAD + "]",
        VALID_PAYLOAD + "," + VALID_PAYLOAD,
        VALID_PAYLOAD + VALID_PAYLOAD,
        f"[{VALID_PAYLOAD}]",
        "7",
        '"text"',
    ]
    not_json += [
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD.replace("21", "NaN"),
        VALID_PAYLOAD.replace("7]", "7,]"),
    ]
    expected = dict.fromkeys(not_json, "not_json") | {
        json.dumps({"daily": VALID_PAYLOAD}): "no_daily",
        VALID_PAYLOAD.replace("daily", "Daily"): "no_daily",
        VALID_PAYLOAD.replace("21", '"21"'): "bad_array",
        VALID_PAYLOAD.replace('"2024-03-01"', "20240301"): "bad_array",
        VALID_PAYLOAD.replace("[0.5, 7]", "[0.5]"): "uneven",
        f" {VALID_PAYLOAD}\n": "ok",
        '{"end_marker": "x", ' + VALID_PAYLOAD[1:]: "ok",
    }
    rows = [(index, "Fes", None, text) for index, text in enumerate(expected)]
    payloads = spark.createDataFrame(rows, feeds.WEATHER_PAYLOADS.schema)
    classified = weather_payloads.classify_payloads(payloads)
    assert dict(classified.select("payload", "status").collect()) == expected
    readings = {
        row[:4] for row in to_tuples(weather_payloads.daily_readings(classified))
    }
    assert readings == {
        (datetime.date(2024, 3, 1), 21.0, None, 0.5),
        (None, 100.0, None, 7.0),
    }


def test_payloads_can_be_read_from_json_files(run):
    write_text(f"{run.landing}/weather_payloads/El Jadida.json", VALID_PAYLOAD)
    write_text(
        f"{run.landing}/weather_payloads/Fes@2024-03-02.json", VALID_PAYLOAD[:-1]
    )
    audit = queries.weather_payload_audit(run.spark, run.landing)
    actual = to_tuples(audit.select("destination", "status", "n_days"))
    assert_same_rows(actual, [("El Jadida", "ok", 2), ("Fes", "not_json", None)])


def random_json(rng: random.Random, depth: int = 0):
    kind = rng.randrange(10 if depth < 3 else 7)
    if kind < 7:
        return [None, 1, 2.5, "x", "", True, "NaN"][kind]
    values = [random_json(rng, depth + 1) for _ in range(rng.randrange(3))]
    return (
        values
        if kind < 9
        else {rng.choice([*ARRAYS, "daily"]): value for value in values}
    )


def make_fuzzed_payload(rng: random.Random) -> str:
    """Generate a synthetic payload that often contains an invalid value or corrupted character."""
    n_days = rng.randrange(1, 3)
    daily = {
        name: ["day" if name == "time" else 1.5] * n_days
        for name in rng.sample(ARRAYS, 4)
    }
    if rng.random() < 0.4:
        daily[rng.choice(ARRAYS)][rng.randrange(n_days)] = random_json(rng)
    if rng.random() < 0.4:
        daily[rng.choice([*ARRAYS, "wind"])] = random_json(rng)
    daily_field = daily if rng.random() < 0.9 else random_json(rng)
    text = json.dumps(
        {"before": random_json(rng), "daily": daily_field, "after": random_json(rng)}
    )
    position = rng.randrange(4 * len(text))
    return text[:position] + rng.choice(["", " ", *']},"\n']) + text[position + 1 :]


def reference_status(text: str) -> str:
    try:
        daily = json.loads(text).get("daily")
    except ValueError:
        return "not_json"
    if not isinstance(daily, dict):
        return "no_daily"
    for name in ARRAYS:
        allowed_types = {type(None), *([str] if name == "time" else [int, float])}
        if (
            not isinstance(daily.get(name), list)
            or not set(map(type, daily[name])) <= allowed_types
        ):
            return "bad_array"
    return "ok" if len({len(daily[name]) for name in ARRAYS}) == 1 else "uneven"


def test_fuzzed_payload_statuses_match_python_reference(spark):
    rng = random.Random(1)
    payloads = spark.createDataFrame(
        [(make_fuzzed_payload(rng),) for _ in range(5000)], ["payload"]
    )
    statuses = dict(
        weather_payloads.classify_payloads(payloads)
        .select("payload", "status")
        .collect()
    )
    assert len(set(statuses.values())) == 5
    assert statuses == {text: reference_status(text) for text in statuses}
