"""Deterministic deduplication by key.

Sort orders are lists of SQL sort expressions, such as ``"rating DESC"``.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions.columns import quoted
from sojourn.operators import key_filters

_FINAL = -1


def ascending(columns: Iterable[str]) -> list[str]:
    """Build ascending, nulls-last sort expressions, the order used for all tie-breaking."""
    return [f"{quoted(name)} ASC NULLS LAST" for name in columns]


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key in the given sort order. Null is treated as a key value.

    Spark applies the window group limit both before and after the shuffle, so even a heavily
    skewed key shuffles only one row per input partition.
    """
    return (
        df.withColumn("_place", _row_number(keys, order_by))
        .filter("_place = 1")
        .drop("_place")
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible duplicates and rows whose key is guaranteed to be unique.

    A first pass counts key hashes, so full rows are never sorted or shuffled.
    """
    key_hash = key_filters.fingerprint(*keys)
    duplicate_hashes = df.groupBy(key_hash.alias("mark")).count().filter("count > 1")
    return key_filters.split(df, key_hash, duplicate_hashes.select("mark"))


def get_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, possibly including false positives.

    This lets a duplicate audit filter out most of the data before sorting or shuffling full rows.
    """
    return split_duplicate_candidates(df, keys)[0]


def get_duplicate_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return exactly the rows that ``keep_first`` drops.

    The duplicates are the output, so they cannot be filtered out before the shuffle. Each key is
    instead ranked in two stages: within each input partition, then globally across the first row
    from each partition. This avoids skew by keeping a hot key's rows as distributed as the input.
    """
    row_number = _row_number([*keys, "_heat"], order_by)
    return (
        get_duplicate_candidates(df, keys)
        .withColumn("_heat", F.spark_partition_id())
        .withColumn("_heat", F.when(row_number == 1, _FINAL).otherwise(F.col("_heat")))
        .withColumn("_place", row_number)
        .filter(f"_heat != {_FINAL} OR _place > 1")
        .drop("_heat", "_place")
    )


def _row_number(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    return F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    )
