"""Tests for reading CSV files that Spark splits across partitions."""

from sojourn.sources import csv_records, feeds
from tests.helpers import to_tuples, write_text


def test_reassembles_only_quoted_records_spanning_splits(run, settings, monkeypatch):
    settings({"spark.sql.files.maxPartitionBytes": "10k"})
    # The review texts are synthetic test data.
    reviews = [f"stay {i}\nwas fine" for i in range(2000)]
    lines = ["Review,Rating", *(f'"{review}",4' for review in reviews)]
    write_text(f"{run.landing}/reviews/a.csv", "\n".join(lines))
    original_assemble = csv_records._assemble
    record_count = run.spark.sparkContext.accumulator(0)

    def assemble_spy(batches, heads):
        for records in original_assemble(batches, heads):
            record_count.add(len(records))
            yield records

    monkeypatch.setattr(csv_records, "_assemble", assemble_spy)
    assert sorted(to_tuples(run.feed(feeds.REVIEWS).select("review"))) == sorted(
        zip(reviews)
    )
    assert record_count.value < 10
