"""Tests for gap detection in a long weather time series."""

import datetime
import re

from pyspark.sql import functions as F

from sojourn.operators import weather
from tests.helpers import executed_plan, to_tuples


def test_gap_detection_avoids_hash_aggregation_by_observation_date(spark):
    day = F.date_from_unix_date(F.col("id").cast("int"))
    df = spark.range(-2, 1003).select(
        "id", F.lit("Fes").alias("destination"), day.alias("date")
    )
    observations_df = df.filter("id BETWEEN 0 AND 1000 AND id NOT IN (3, 4, 5, 7)")
    arrivals_df = df.filter("id != 7").withColumnRenamed("date", "travel_date")
    gaps_df = weather.weather_gaps(observations_df, arrivals_df.union(arrivals_df))
    assert sorted(to_tuples(gaps_df)) == [
        ("Fes", datetime.date(1970, 1, 4), datetime.date(1970, 1, 6), 3, 6),
        ("Fes", datetime.date(1970, 1, 8), datetime.date(1970, 1, 8), 1, 0),
    ]
    assert not re.search(r"Aggregate\(keys=\[[^\]]*\bdate#", executed_plan(gaps_df))
