"""Structured Streaming jobs over the landing directory. Each returns its started query.

A duplicate can arrive months after the original and late rows must not be dropped, so there is no
watermark. Deduplication therefore looks up existing keys in the curated table instead of keeping
them in streaming state, which would grow unbounded. This also makes batch replays idempotent, and
lets a stream continue from a table built by the daily job.

The streams carry only the paths of new files. Each micro-batch is loaded with the daily job's
reader, so both see the same rows regardless of the files' columns, delimiters and compression.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sojourn.operators import cleaning, weather
from sojourn.operators.cleaning import RESERVATION_RULES
from sojourn.plans import inputs, loads
from sojourn.plans.reservations.jobs import (
    update_current_bookings,
    update_reservation_months,
)
from sojourn.plans.reviews.jobs import add_new_reviews
from sojourn.plans.runs import Run
from sojourn.sources import dimensions, feeds
from sojourn.sources.tables import Table
from sojourn.streaming import summaries
from sojourn.streaming.summaries import Summary

LATE_AFTER_DAYS = 7


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a stream. By default it processes the available files and then stops.

    With ``every``, such as ``"5 minutes"``, it keeps running and polls for files at that interval.
    """

    every: str | None = None
    files_per_batch: int | None = None

    def start(
        self,
        run: Run,
        name: str,
        feed: feeds.Feed,
        handler: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with the rows and ID of each micro-batch.

        A restarted stream resumes from its checkpoint in the curated directory.
        """

        def process_batch(files_df: DataFrame, batch_id: int) -> None:
            paths = [file.path for file in files_df.collect()]
            handler(feeds.read_files(run.spark, feed, paths), batch_id)

        file_stream = feeds.stream_files(
            run.spark, run.landing, feed, self.files_per_batch
        )
        writer = file_stream.writeStream.foreachBatch(process_batch)
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpoint = f"{run.curated}/_checkpoints/{name}"
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def stream_reservations(
    run: Run,
    pace: TriggerConfig = TriggerConfig(),
    keep_current: Sequence[Summary] = (),
) -> StreamingQuery:
    """Append newly landed bookings to ``reservations`` and refresh the given summaries."""
    run.carry_over(feeds.DESTINATIONS, feeds.NATIONALITIES)

    def append_batch(batch_df: DataFrame) -> None:
        table = run.table("reservations")
        cleaned_df = cleaning.clean_reservations(batch_df)
        table.add(loads.filter_new_rows(table, cleaned_df, F.col("reservation_id")))

    return _start_feed_stream(run, pace, feeds.RESERVATIONS, append_batch, keep_current)


def stream_booking_summaries(
    run: Run, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Incrementally update ``reservations``, ``monthly_demand`` and ``client_profiles``."""
    return stream_reservations(
        run, pace, [summaries.monthly_demand(), summaries.client_profiles()]
    )


def stream_current_bookings(
    run: Run, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Upsert newly landed bookings into ``current_bookings``; amendments replace earlier rows."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        update_current_bookings(run, [batch_df])

    return pace.start(run, "current_bookings", feeds.RESERVATIONS, upsert_batch)


def stream_reservation_months(
    run: Run, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Incrementally load newly landed bookings into ``reservations_by_month``."""

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        update_reservation_months(run, [batch_df])

    return pace.start(run, "reservations_by_month", feeds.RESERVATIONS, load_batch)


def stream_review_sentiment(
    run: Run, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Score new reviews into ``reviews_sentiment`` and refresh ``monthly_sentiment``."""
    run.carry_over(feeds.SENTIMENT_LEXICON)
    lexicon = dimensions.sentiment_lexicon(run.spark, run.landing)

    def score_batch(batch_df: DataFrame) -> None:
        add_new_reviews(run, batch_df, lexicon)

    return _start_feed_stream(
        run, pace, feeds.REVIEWS, score_batch, [summaries.monthly_sentiment()]
    )


def stream_deliveries_weather(
    run: Run, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Append every valid booking delivery, with its arrival weather, to ``deliveries_weather``.

    The curated weather is first filtered to each batch's arrival dates, so a small batch does not
    shuffle the whole table.
    """
    table = run.table("deliveries_weather")

    def append_batch(batch_df: DataFrame, label: str) -> None:
        deliveries_df = RESERVATION_RULES.valid_rows(batch_df).select(
            "reservation_id", "destination", "travel_date", "total_price", "landed_at"
        )
        weather_df = weather.filter_to_arrival_days(
            inputs.curated_weather(run), deliveries_df
        )
        table.add(weather.attach_weather(deliveries_df, weather_df), label)

    return pace.start(
        run,
        table.name,
        feeds.RESERVATIONS,
        _make_idempotent_writer(table, append_batch),
    )


def stream_landing_monitor(
    run: Run,
    pace: TriggerConfig = TriggerConfig(),
    late_after_days: int = LATE_AFTER_DAYS,
) -> StreamingQuery:
    """Maintain total, invalid and late booking row counts per UTC day in ``landing_monitor``."""
    monitor = summaries.landing_monitor(late_after_days)

    def count_batch(batch_df: DataFrame, label: str) -> None:
        monitor.take_in(run, RESERVATION_RULES.parse(batch_df), label)

    return pace.start(
        run,
        monitor.name,
        feeds.RESERVATIONS,
        _make_idempotent_writer(monitor.table(run), count_batch),
    )


def _make_idempotent_writer(
    table: Table, write_batch: Callable[[DataFrame, str], None]
) -> Callable[[DataFrame, int], None]:
    """Skip replayed batches by checking the last write's label, for sinks that keep duplicates."""

    def write_if_new(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if label not in (write.label for write in table.writes()[-1:]):
            write_batch(batch_df, label)

    return write_if_new


def _start_feed_stream(
    run: Run,
    pace: TriggerConfig,
    feed: feeds.Feed,
    handler: Callable[[DataFrame], None],
    keep_current: Sequence[Summary],
) -> StreamingQuery:
    """Stream a feed to ``handler``, refreshing the summaries at startup and after each batch."""

    def refresh_summaries() -> None:
        for summary in keep_current:
            summary.catch_up(run)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        handler(batch_df)
        refresh_summaries()

    refresh_summaries()
    return pace.start(run, feed.name, feed, process_batch)
