"""Tests for merging a large batch into a keyed table."""

from pyspark.sql import functions as F

from sojourn import scratch
from sojourn.sources.tables import KeyedTable
from tests.helpers import executed_plan, to_tuples


def test_large_key_set_is_not_broadcast_when_spark_underestimates_its_size(spark, run):
    table = KeyedTable(spark, run.curated, "days", ["day"])
    table.replace(
        spark.createDataFrame([(None, 1), (5, 2), (-1, 3)], "day bigint, value int")
    )
    days = F.array_append(
        F.sequence(F.lit(0), (F.col("id") + 250_000).cast("int")), None
    )
    keys_df = scratch.checkpoint(spark.range(1).select(F.explode(days).alias("day")))
    matched_df = table.read_matching(keys_df)
    assert "SortMergeJoin" in executed_plan(matched_df)
    assert set(to_tuples(matched_df)) == {(None, 1), (5, 2)}
