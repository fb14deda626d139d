"""Tests for scratch storage and shuffle volume when publishing the dashboard tables."""

from pathlib import Path

import pytest

from sojourn import scratch
from sojourn.operators import cleaning
from sojourn.plans.refresh.dashboards import publish_dashboard_tables
from sojourn.sources import feeds
from tests.helpers import assert_same_rows, to_tuples, utc
from tests.volume.helpers import checkpointed_columns, generate_bookings, traffic


def test_publish_does_not_checkpoint_keys_or_profiles(spark, run, monkeypatch):
    run.publish(
        "weather",
        cleaning.clean_weather(spark.createDataFrame([], feeds.WEATHER.schema)),
    )
    run.publish(
        "reservations", cleaning.clean_reservations(generate_bookings(spark, 14))
    )
    run.publish("reservations_weather", generate_bookings(spark, 20))
    checkpointed = checkpointed_columns(spark, monkeypatch)
    assert_same_rows(
        to_tuples(publish_dashboard_tables(run).rows),
        [
            ("reservations_weather", 14, 0, 6),
            ("client_segments", 7, 7, 0),
            ("demand_forecast", 0, 0, 0),
        ],
    )
    assert not checkpointed


def test_clean_reservations_shuffles_less_with_rescan(spark):
    df = generate_bookings(spark, 20_000, 100).selectExpr(
        "*", "sha2(reservation_id, 512) AS note"
    )
    with traffic(spark) as baseline_metrics:
        expected = to_tuples(cleaning.clean_reservations(df, utc(2026, 1, 1)))
    with traffic(spark) as rescan_metrics:
        actual = to_tuples(
            cleaning.clean_reservations(df, utc(2026, 1, 1), rescan=True)
        )
    assert sorted(actual) == sorted(expected)
    assert rescan_metrics["shuffled_bytes"] < baseline_metrics["shuffled_bytes"] / 5


def test_temporary_table_is_cleaned_up_on_error(spark):
    with pytest.raises(ZeroDivisionError), scratch.temporary_table(
        spark.range(5)
    ) as df:
        table_dir = Path(df.inputFiles()[0].removeprefix("file:")).parent
        assert df.count() == 5
        raise ZeroDivisionError
    assert table_dir.parent.exists() and not table_dir.exists()
