"""Helpers for incremental loads into stored tables."""

import datetime
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn import scratch
from sojourn.operators.joins import filter_new_keys
from sojourn.sources.tables import KeyedTable, Table


def split_at_cutoff(
    df: DataFrame, cutoff: datetime.datetime | Column
) -> tuple[DataFrame, DataFrame]:
    """Split into rows that landed before ``cutoff`` and the rest, including null ``landed_at``."""
    landed_at = F.col("landed_at")
    return df.filter(landed_at < cutoff), df.filter(
        (landed_at >= cutoff) | landed_at.isNull()
    )


def split_evenly(df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a backlog by ``landed_at`` into similarly sized batches. Ties stay in one batch."""
    quantiles = [i / n_batches for i in range(n_batches)]
    lower_bounds = df.agg(
        F.percentile_approx(F.unix_micros("landed_at"), quantiles, 100)
    ).first()[0]
    batches = []
    for cutoff in (lower_bounds or [])[1:]:
        batch, df = split_at_cutoff(df, F.timestamp_micros(F.lit(cutoff)))
        batches.append(batch)
    return [*batches, df]


def filter_new_rows(table: Table, df: DataFrame, key: Column) -> DataFrame:
    """Return the rows whose key is not yet in the table, for idempotent appends."""
    return filter_new_keys(df, table.read(), key) if table.writes() else df


def filter_new_rows_by_index(
    table: Table, index: Table, df: DataFrame, key: Column
) -> DataFrame:
    """Like ``filter_new_rows``, but for a key that is expensive to compute, such as a text hash.

    ``index`` holds the table's keys and is first updated from any unprocessed writes, so each
    stored row's key is computed once and the lookup reads no stored text.
    """
    pending_writes, needs_rebuild = table.writes_since(get_last_processed_write(index))
    if pending_writes:
        keys = table.read_writes(pending_writes).select(key.alias("key"))
        (index.replace if needs_rebuild else index.add)(
            keys, str(pending_writes[-1].number)
        )
    return (
        filter_new_keys(df, index.read(), key, F.col("key")) if table.writes() else df
    )


def get_last_processed_write(downstream_table: Table) -> int | None:
    """Return the last source write number a table processed, stored as its latest write's label."""
    writes = downstream_table.writes()
    return int(writes[-1].label) if writes else None


def merge(
    table: KeyedTable,
    incoming: DataFrame,
    compute_changes: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Upsert the result of ``compute_changes`` on the matching stored rows and incoming rows."""
    if table.writes():
        with scratch.temporary_table(incoming) as staged:
            table.add(compute_changes(table.read_matching(staged), staged))
    else:
        table.replace(incoming)
