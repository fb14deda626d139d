"""Jobs that build, update and export the reservation tables."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn import scratch
from sojourn.functions.dates import month_start
from sojourn.operators import (
    booking_reports,
    cleaning,
    history,
    merging,
    quality,
    sketches,
)
from sojourn.operators.ordering import with_running_total
from sojourn.plans import loads
from sojourn.plans.runs import Published, Run
from sojourn.sources import feeds

BOOKING_ORDER = ("booking_date", "reservation_id")
# Spark pads part file numbers to five digits, so names sort incorrectly above this limit.
MAX_EXPORT_FILES = 100_000


def publish_reservations(run: Run) -> Published:
    """Rebuild ``reservations`` from the full booking feed and publish its dimension tables."""
    run.carry_over(feeds.DESTINATIONS, feeds.NATIONALITIES)
    with run.columnar_feed(feeds.RESERVATIONS) as raw:
        published = run.publish(
            "reservations", cleaning.clean_reservations(raw, rescan=True)
        )
    counts = booking_reports.reservations_by_destination(published.rows)
    sorted_counts = counts.orderBy(F.desc("reservations"), "destination")
    return published.with_reports(by_destination=sorted_counts)


def publish_reservation_rejects(run: Run) -> Published:
    """Rebuild ``reservation_rejects`` with the raw rows dropped by cleaning and the reasons."""
    rejects = quality.reservation_rejects(run.feed(feeds.RESERVATIONS))
    published = run.publish("reservation_rejects", rejects)
    return published.with_reports(by_reason=published.rows.groupBy("reason").count())


def publish_client_sketches(run: Run) -> Published:
    """Rebuild ``client_sketches``, used to estimate distinct client counts at any grain."""
    reservations = run.table("reservations").read()
    return run.publish("client_sketches", sketches.client_sketches(reservations))


def publish_reservation_history(run: Run) -> Published:
    """Rebuild ``reservation_history`` with every booking version and its validity period."""
    versions = history.build_booking_versions(run.feed(feeds.RESERVATIONS))
    return run.publish("reservation_history", versions)


def publish_bookings_as_of(
    run: Run, moment: datetime.datetime | None = None
) -> Published:
    """Rebuild ``bookings_as_of`` as a snapshot of the history at ``moment`` (default: now)."""
    versions = run.table("reservation_history").read()
    now = datetime.datetime.now(datetime.UTC)
    return run.publish("bookings_as_of", history.as_of(versions, moment or now))


def update_current_bookings(
    run: Run, deliveries: Sequence[DataFrame] = (), rescan: bool = False
) -> Published:
    """Upsert batches into ``current_bookings``, keeping the latest version of each booking.

    If ``deliveries`` is empty, the full booking feed is processed as one batch. ``rescan`` avoids
    most of the shuffle by scanning each batch three times, which suits Parquet but not CSV.
    """
    table = run.table("current_bookings")
    for batch in deliveries or [run.feed(feeds.RESERVATIONS)]:
        loads.merge(
            table, merging.get_latest_bookings(batch, rescan), merging.booking_changes
        )
    return run.published(table)


def update_reservation_months(
    run: Run, deliveries: Sequence[DataFrame] = ()
) -> Published:
    """Append new reservations to ``reservations_by_month``, partitioned by ``travel_month``.

    Only partitions with new rows are written to, and ``load_no`` identifies each row's batch. If
    ``deliveries`` is empty, the full booking feed is processed as one batch.
    """
    table = run.table("reservations_by_month")
    for batch in deliveries or [run.feed(feeds.RESERVATIONS)]:
        load_no = F.lit(1 + max((write.number for write in table.writes()), default=0))
        cleaned = cleaning.clean_reservations(batch).withColumns(
            {"load_no": load_no, "travel_month": month_start("travel_date")}
        )
        # Pass the schema explicitly: an empty partitioned table has no files to infer it from.
        table = run.table(table.name, cleaned.schema)
        new_rows = loads.filter_new_rows(table, cleaned, F.col("reservation_id"))
        # Rebalance so that small months get one file and large months are split across tasks.
        table.add(new_rows.hint("rebalance", "travel_month"))
    return run.published(table)


def export_reservations(run: Run, single_file: bool = False) -> Published:
    """Rebuild ``reservations_export`` as CSV files, in booking order when read by file name."""
    reservations = run.table("reservations").read()
    return run.publish(
        "reservations_export", sort_by_booking_order(reservations, single_file)
    )


def sort_by_booking_order(
    reservations: DataFrame, single_file: bool = False
) -> DataFrame:
    """Select the booking columns, sort the rows globally and format dates as strings."""
    df = reservations.select("reservation_id", *cleaning.BOOKING_COLUMNS)
    sort_keys = [F.asc_nulls_last(name) for name in BOOKING_ORDER]
    max_files = 1 if single_file else MAX_EXPORT_FILES
    if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) >= max_files:
        df = df.repartitionByRange(max_files, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
    else:
        df = df.orderBy(*sort_keys)
    return df.withColumns(
        {
            name: F.date_format(name, "yyyy-MM-dd")
            for name in ("booking_date", "travel_date")
        }
    )


def number_exported_rows(exported: DataFrame) -> DataFrame:
    """Add a global ``row_no`` to an export read back from disk, in file name order.

    Each file is read by one task, which assigns consecutive IDs, so only a per-file offset is
    needed. The export is parsed once and its rows are never shuffled.
    """
    position_cols = {
        "file": F.col("_metadata.file_name"),
        "place": F.monotonically_increasing_id(),
    }
    df = scratch.checkpoint(exported.withColumns(position_cols))
    file_stats = df.groupBy("file").agg(
        F.count("*").alias("size"), F.max("place").alias("last")
    )
    running_totals = with_running_total(
        file_stats, "end", F.col("size"), [F.asc("file")]
    )
    offsets = running_totals.select(
        "file", (F.col("end") - F.col("last")).alias("shift")
    )
    row_no = F.col("place") + F.col("shift")
    # Safe to broadcast: there are at most MAX_EXPORT_FILES offsets.
    return df.join(F.broadcast(offsets), "file").select(
        row_no.alias("row_no"), *exported.columns
    )
