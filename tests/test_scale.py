"""Scalability tests for physical plans, data skew handling and executor loss."""

import datetime
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from sojourn.operators import cleaning, dedup, joins, weather, weather_payloads
from sojourn.operators.ordering import with_running_total
from sojourn.plans.catalog import QUERIES
from sojourn.sources import feeds
from tests.helpers import assert_same_rows, executed_plan, to_tuples

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
# Lower the AQE size thresholds so they apply to test-sized data.
SMALL_PARTITIONS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(90_000, numPartitions=30).withColumn("key", key)


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("feed", "clean"),
    [
        (feeds.RESERVATIONS, cleaning.clean_reservations),
        (feeds.REVIEWS, cleaning.clean_reviews),
        (feeds.WEATHER, cleaning.clean_weather),
    ],
    ids=["reservations", "reviews", "weather"],
)
def test_cleaning_deduplicates_before_single_shuffle(spark, small_dir, feed, clean):
    plan = executed_plan(clean(feeds.read_feed(spark, small_dir, feed)))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)
    assert "PushedFilters: [IsNotNull" in plan


def test_report_prunes_unused_columns(spark, settings, small_dir):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(QUERIES["monthly_demand"](spark, small_dir))
    [read_schema] = re.findall("ReadSchema: (.*)", plan)
    assert not re.search("nationality|client_age|price_per_night", read_schema)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("read_reservation_files", 0),
        ("read_stats_files", 0),
        ("weather_payload_audit", 0),
        ("price_stays", 1),
        ("sentiment_distribution", 2),
        ("forecast_demand_linear", 3),
        ("forecast_backtest", 3),
    ],
)
def test_queries_have_expected_shuffle_count_and_no_python_udfs(
    spark, small_dir, name, shuffles
):
    plan = executed_plan(QUERIES[name](spark, small_dir))
    assert len(re.findall(r"\bExchange", plan)) == shuffles
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["stay_weather", "sample_uniform"])
def test_reused_input_is_scanned_once(spark, small_dir, name):
    scans = re.findall(
        r"FileScan parquet \[(\w+)", executed_plan(QUERIES[name](spark, small_dir))
    )
    assert len(scans) == len(set(scans))


def test_payload_is_parsed_once(spark, small_dir):
    payloads = feeds.read_feed(spark, small_dir, feeds.WEATHER_PAYLOADS)
    classified = weather_payloads.classify_payloads(payloads)
    for transform in (
        weather_payloads.audit,
        weather_payloads.unsound,
        weather_payloads.daily_readings,
    ):
        assert executed_plan(transform(classified)).count("from_json") == 1


def test_sentiment_filter_does_not_repeat_tokenization(spark, small_dir):
    plan = executed_plan(QUERIES["rating_mismatches"](spark, small_dir))
    assert plan.count("regexp_extract_all") == 1


def test_lookup_broadcasts_small_dimensions_and_salts_large_ones(
    spark, settings, skewed
):
    settings(NO_BROADCAST | NO_COALESCING)
    dimension = spark.range(900).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("twice")
    )
    broadcast_result = joins.lookup(skewed, dimension, "key", broadcast_bytes=10**6)
    salted_result = joins.lookup(skewed, dimension, "key", broadcast_bytes=10**3)
    assert "BroadcastHashJoin" in executed_plan(broadcast_result)
    assert "Broadcast" not in executed_plan(salted_result)
    assert largest_partition_share(salted_result) < 0.25
    assert_same_rows(to_tuples(salted_result), to_tuples(broadcast_result))


@pytest.mark.parametrize(
    ("join", "reading"),
    [
        (weather.attach_weather, "temp_max"),
        (weather.attach_recent_weather, "temp_max"),
        (weather.stay_weather, "avg_temp_max"),
    ],
)
def test_weather_joins_split_skewed_arrival_date_partition(
    settings, skewed, join, reading
):
    settings(NO_BROADCAST | SMALL_PARTITIONS)
    day = F.date_add(F.lit(datetime.date(2024, 1, 1)), F.col("key").cast("int"))
    destination = (
        F.when(F.col("key") < 500, "Fes").otherwise("Rabat").alias("destination")
    )
    readings = (F.col("key").cast("double").alias(name) for name in cleaning.READINGS)
    daily_weather = cleaning.clean_weather(
        skewed.select(day.alias("date"), destination, *readings)
    )
    stays = skewed.select(
        F.col("id").alias("reservation_id"), destination, day.alias("travel_date")
    )
    enriched = join(stays.withColumn("duration_nights", F.lit(1)), daily_weather)
    assert "skew=true" in executed_plan(enriched)
    assert sorted(to_tuples(enriched.select("reservation_id", reading))) == sorted(
        to_tuples(skewed)
    )


def test_duplicates_of_skewed_key_are_spread_across_partitions(settings, skewed):
    settings(NO_COALESCING)
    duplicates = dedup.get_duplicate_rows(skewed, ["key"], ["id"])
    assert largest_partition_share(duplicates) < 0.25
    deduplicated = dedup.keep_first(skewed, ["key"], ["id"])
    assert_same_rows(to_tuples(duplicates) + to_tuples(deduplicated), to_tuples(skewed))


def test_small_incremental_load_does_not_shuffle_existing_table(spark):
    existing = spark.range(0, 30_000_000, 2)
    incoming = spark.range(6)
    new_rows = joins.filter_new_keys(incoming, existing, F.col("id"))
    assert re.search(r"BroadcastHashJoin[^\n]*LeftSemi", executed_plan(new_rows))
    assert sorted(to_tuples(new_rows)) == [(1,), (3,), (5,)]


def simulate_executor_loss(spark) -> None:
    """Simulate executor loss by unregistering all shuffle outputs and removing cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name",
    [
        "reservations_by_destination",
        "official_nights_trend",
        "segment_clients_repeatable",
    ],
)
def test_results_are_unchanged_after_executor_loss(
    spark, monkeypatch, awkward_dir, name
):
    expected = to_tuples(QUERIES[name](spark, awkward_dir))
    dataframe_cls = type(spark.range(1))
    original_collect = dataframe_cls.collect

    def collect_with_executor_loss(df):
        rows = original_collect(df)
        simulate_executor_loss(spark)
        return rows

    monkeypatch.setattr(dataframe_cls, "collect", collect_with_executor_loss)
    assert_same_rows(to_tuples(QUERIES[name](spark, awkward_dir)), expected)


def test_running_totals_continue_across_range_partitions(spark, settings):
    settings(NO_COALESCING)
    totals = with_running_total(spark.range(500), "total", F.col("id"), [F.desc("id")])
    ids = range(499, -1, -1)
    assert "SinglePartition" not in executed_plan(totals)
    assert_same_rows(to_tuples(totals), zip(ids, accumulate(ids)))
