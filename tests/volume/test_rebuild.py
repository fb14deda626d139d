"""Tests for shuffle volume when rebuilding from landing files."""

import gzip
from pathlib import Path

from sojourn.plans.reservations.jobs import publish_reservations
from sojourn.sources import feeds
from tests.helpers import land_csv, to_tuples
from tests.volume.helpers import generate_bookings, traffic


def test_large_gzip_file_is_parsed_without_shuffle(run, settings):
    settings({"spark.sql.files.maxPartitionBytes": "100"})
    # The review texts are synthetic test data.
    reviews = [f"stay {i}\nwas fine" for i in range(500)]
    path = Path(run.landing, "reviews", "a.csv.gz")
    path.parent.mkdir()
    lines = ["Review,Rating", *(f'"{review}",4' for review in reviews)]
    path.write_bytes(gzip.compress("\n".join(lines).encode()))
    with traffic(run.spark) as metrics:
        actual = to_tuples(run.feed(feeds.REVIEWS).select("review", "rating"))
    assert actual == [(review, 4) for review in reviews]
    assert metrics["shuffled_bytes"] < 1000


def test_publish_does_not_shuffle_non_duplicate_bookings(run):
    df = generate_bookings(run.spark, 5000, 50).selectExpr(
        "*", "sha2(reservation_id, 512) AS note"
    )
    land_csv(run, feeds.RESERVATIONS, df)
    with traffic(run.spark) as metrics:
        published = publish_reservations(run)
    assert published.row_count == 5000
    assert metrics["shuffled_bytes"] < 5000 * 32
