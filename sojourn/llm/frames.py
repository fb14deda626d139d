"""Shared DataFrame helpers for prefiltering rows, merging ranges and joining results."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sojourn.functions.columns import quoted
from sojourn.operators.joins import lookup

# Maximum number of rows (two longs each) in a Bloom filter, which bounds its broadcast size. The
# filter is selective up to about ten million keys; beyond that it only yields more false positives.
_FILTER_SLOTS = 1 << 20


def join_results(
    df: DataFrame,
    key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    salts: int | None = None,
) -> DataFrame:
    """Add columns to ``df`` by left-joining ``results``, whose first column is a unique join key.

    ``build_columns`` receives the remaining result columns as a struct, null for unmatched rows.
    Both sides are packed into structs to avoid column name collisions. Adaptive query execution
    handles skewed keys. Set ``salts`` when ``results`` is much smaller than ``df``: its size is
    then checked, and it is broadcast if small or replicated ``salts`` times otherwise.
    """
    key_col, *value_cols = results.columns
    left = df.select(key.alias("key"), F.struct("*").alias("row"))
    right = results.select(
        F.col(key_col).alias("key"), F.struct(*value_cols).alias("found")
    )
    joined = (
        lookup(left, right, "key", salts=salts)
        if salts
        else left.join(right, "key", "left")
    )
    result_col = _temp_column_name()
    unpacked = joined.select("row.*", F.col("found").alias(result_col))
    return unpacked.withColumns(build_columns(F.col(result_col))).drop(result_col)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` with a Bloom filter built from the single column of ``keys_df``.

    Avoids shuffling ``df``. All matching rows are kept, along with possible false positives.
    """
    key_hash = F.xxhash64(*keys_df.columns).alias("_hash")
    slot = F.pmod("_hash", F.lit(_FILTER_SLOTS)).alias("_slot")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(_hash >> {shift} & 63))" for shift in (32, 40, 48)
        )
    )
    bloom = (
        keys_df.select(key_hash).groupBy(slot).agg(F.bit_or(mask).alias("_set_bits"))
    )
    probed = (
        df.select("*", key_hash).select("*", slot).join(F.broadcast(bloom), "_slot")
    )
    return probed.filter(F.col("_set_bits").bitwiseAND(mask) == mask).select(
        *df.columns
    )


def pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Pack all columns but ``doc_id`` and ``text`` into a struct so they cannot be overwritten."""
    extra_cols = map(quoted, docs.drop("doc_id", "text").columns)
    return docs.select("doc_id", "text", F.struct(*extra_cols).alias("others"))


def restore_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Undo ``pack_extra_columns(docs)``, restoring the columns of ``docs`` in order."""
    return packed_df.select("doc_id", "text", "others.*").select(
        *map(quoted, docs.columns)
    )


def merge_ranges(ranges: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent half-open ranges ``[start, end)`` for each key."""
    window = Window.partitionBy(*key_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_start = F.when(
        prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        ranges.withColumn("opens", new_start)
        .select(*key_cols, F.max("opens").over(running_window).alias("start"), "end")
        .groupBy(*key_cols, "start")
        .agg(F.max("end").alias("end"))
    )


def collect_spans(ranges: DataFrame, key_col: str) -> DataFrame:
    """Collect the merged ranges of each key into a sorted ``spans`` array."""
    spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    return merge_ranges(ranges, [key_col]).groupBy(key_col).agg(spans.alias("spans"))


def total_span_length(spans: Column) -> Column:
    """Return the total length of an array of disjoint ranges."""
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
