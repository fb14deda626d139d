"""Tests for shuffle volume and checkpointing when merging booking batches."""

from sojourn.operators import merging
from sojourn.plans.reservations.jobs import update_current_bookings
from tests.helpers import to_tuples
from tests.volume.helpers import checkpointed_columns, generate_bookings, traffic


def test_merge_does_not_checkpoint_full_booking_rows(spark, run, monkeypatch):
    checkpointed = checkpointed_columns(spark, monkeypatch)
    batches = [generate_bookings(spark, 10), generate_bookings(spark, 30, 5)]
    assert update_current_bookings(run, batches).row_count == 30
    assert "total_price" not in checkpointed


def test_get_latest_bookings_shuffles_less_with_rescan(spark):
    raw_df = generate_bookings(spark, 20_000, 100).drop("nationality")
    raw_df = raw_df.selectExpr("*", "sha2(reservation_id, 512) AS nationality")
    with traffic(spark) as baseline_metrics:
        expected = to_tuples(merging.get_latest_bookings(raw_df))
    with traffic(spark) as rescan_metrics:
        actual = to_tuples(merging.get_latest_bookings(raw_df, rescan=True))
    assert sorted(actual) == sorted(expected)
    assert rescan_metrics["shuffled_bytes"] < baseline_metrics["shuffled_bytes"] / 5
