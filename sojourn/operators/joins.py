"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions.columns import quoted

BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024
SALT_BUCKETS = 64


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    salts: int = SALT_BUCKETS,
) -> DataFrame:
    """Join a fact table to a much smaller dimension table that may grow with it.

    The dimension's size is estimated first. Up to ``broadcast_bytes``, it is broadcast to avoid
    shuffling the facts. Above that, a salted join replicates the dimension once per salt and
    distributes each key's fact rows across the salt buckets.
    """
    size_bytes = dimension.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[
        0
    ]
    if (size_bytes or 0) <= broadcast_bytes:
        return facts.join(F.broadcast(dimension), key, how)
    # Include the partition id in the salt so that even identical rows spread across buckets.
    salted = facts.withColumn(
        "_salt", F.pmod(F.hash("*", F.spark_partition_id()), F.lit(salts))
    )
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def skew_aware_left_join(
    facts: DataFrame, details: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left-join two large tables so that AQE can split the hot keys of ``facts``.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffle.
    A side already grouped by the join key would skip that shuffle and silently disable skew
    handling. Adding a hash of the key to the join condition prevents this, and sorts faster than
    a string shared by many rows. The hash is not added as a column because it would not compress.
    """
    detail_keys = [f"_detail_{name}" for name in key]
    conditions = [F.xxhash64(*key) == F.xxhash64(*detail_keys)]
    conditions += [F.col(left) == F.col(right) for left, right in zip(key, detail_keys)]
    joined = facts.join(
        details.withColumnsRenamed(dict(zip(key, detail_keys))), conditions, "left"
    )
    return joined.selectExpr(*map(quoted, facts.columns + details.drop(*key).columns))


def filter_new_keys(
    incoming: DataFrame,
    stored: DataFrame,
    key: Column,
    stored_key: Column | None = None,
) -> DataFrame:
    """Return incoming rows whose key is not in ``stored``, using null-safe equality.

    Both inputs must have one row per key. Stored keys are first semi-joined to the incoming keys,
    so a small batch scans one column of the stored table without shuffling it. The last step is
    an outer join because Spark would push an anti join below the deduplication of ``incoming``,
    where keys can still be skewed.
    """
    incoming_keys = incoming.select(key.alias("_offered"))
    stored_key = key if stored_key is None else stored_key
    existing_keys = stored.select(
        stored_key.alias("_stored"), F.lit(True).alias("_known")
    ).join(incoming_keys, F.col("_stored").eqNullSafe(F.col("_offered")), "left_semi")
    return (
        incoming.join(existing_keys, key.eqNullSafe(F.col("_stored")), "left")
        .filter(F.col("_known").isNull())
        .drop("_stored", "_known")
    )
