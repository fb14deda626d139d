"""Tests for shuffle volume when joining two large tables."""

from pyspark.sql import functions as F

from sojourn.operators import joins
from tests.helpers import to_tuples
from tests.volume.helpers import NO_BROADCAST, traffic


def test_skew_aware_join_has_minimal_shuffle_overhead(spark, settings):
    settings(NO_BROADCAST)
    fact_df = spark.range(50_000)
    dim_df = spark.range(40_000).withColumn("known", F.lit(True))
    with traffic(spark) as baseline_metrics:
        expected = to_tuples(fact_df.join(dim_df, "id", "left"))
    with traffic(spark) as skew_aware_metrics:
        actual = to_tuples(joins.skew_aware_left_join(fact_df, dim_df, ["id"]))
    assert sorted(actual) == sorted(expected)
    assert (
        skew_aware_metrics["shuffled_bytes"] < 1.1 * baseline_metrics["shuffled_bytes"]
    )
