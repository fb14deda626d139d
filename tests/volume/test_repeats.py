"""Tests for duplicate key detection in a large feed."""

from pyspark.sql import functions as F

from sojourn.operators import dedup
from tests.volume.helpers import NO_BROADCAST, traffic


def test_filters_on_over_a_million_duplicate_keys_without_shuffle(spark, settings):
    settings(NO_BROADCAST)
    df = spark.range(2_500_000).withColumn("key", F.col("id") % 1_400_000)
    candidates_df = dedup.get_duplicate_candidates(df, ["key"])
    with traffic(spark) as metrics:
        dupes, total = candidates_df.agg(
            F.count_if(F.col("key") < 1_100_000), F.count("*")
        ).first()
    assert dupes == 2_200_000
    assert total - dupes < 3000
    assert metrics["shuffled_rows"] < 100
