"""Joins and aggregations over curated reservations and curated weather.

Weather has one row per destination and day. It grows with the number of destinations, so it never
gets a broadcast hint. A window partitioned by destination is bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sojourn.functions.columns import is_finite
from sojourn.functions.dates import MAX_EPOCH_DAY
from sojourn.functions.pricing import guest_nights
from sojourn.operators.cleaning import READINGS
from sojourn.operators.joins import skew_aware_left_join

ARRIVAL_KEY = ("destination", "travel_date")
BAND_DEGREES = 5
BLOCK_DAYS = 16


def _drop_null_dates(weather: DataFrame) -> DataFrame:
    return weather.filter(F.col("date").isNotNull())


def daily_arrivals(reservations: DataFrame) -> DataFrame:
    """Count ``arrivals`` per destination and travel date, including null dates."""
    return reservations.groupBy(*ARRIVAL_KEY).agg(F.count("*").alias("arrivals"))


def filter_to_arrival_days(weather: DataFrame, reservations: DataFrame) -> DataFrame:
    """Filter weather to the destinations and dates that have at least one arrival."""
    arrival_days = reservations.select(
        "destination", F.col("travel_date").alias("date")
    ).distinct()
    return weather.join(arrival_days, ["destination", "date"], "left_semi")


def attach_weather(reservations: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join the arrival day's three readings without dropping or duplicating reservations."""
    daily_weather = _drop_null_dates(weather).select(
        "destination", F.col("date").alias("travel_date"), *READINGS
    )
    return skew_aware_left_join(reservations, daily_weather, ARRIVAL_KEY)


def match_rate(enriched: DataFrame, count_column: str | None = None) -> DataFrame:
    """Return the count and percentage of reservations with weather, rounded half up to one decimal.

    For pre-aggregated input, ``count_column`` holds the number of reservations per row.
    """
    weight = F.col(count_column) if count_column else F.lit(1)
    counts = enriched.agg(
        F.zeroifnull(F.sum(F.when(F.col("temp_max").isNotNull(), weight))).alias(
            "matched"
        ),
        F.zeroifnull(F.sum(weight)).alias("total"),
    )
    per_mille = F.expr("(2000 * matched + total) div nullif(2 * total, 0)")
    return counts.withColumn("match_pct", per_mille / 10)


def avg_temp_by_destination(
    enriched: DataFrame, count_column: str | None = None
) -> DataFrame:
    """Average the arrival-day ``temp_max`` per destination, weighted by reservation, not by day.

    For pre-aggregated input, ``count_column`` holds the number of reservations per row.
    """
    weight = F.col(count_column) if count_column else F.lit(1)
    temp_max = F.col("temp_max")
    weighted_mean = F.sum(temp_max * weight) / F.sum(
        F.when(temp_max.isNotNull(), weight)
    )
    return enriched.groupBy("destination").agg(weighted_mean.alias("temp_moyenne"))


def destination_scorecard(enriched: DataFrame) -> DataFrame:
    """Aggregate volume, clients, revenue, lead time and weather per destination and travel year."""
    return enriched.groupBy(
        "destination", F.year("travel_date").alias("travel_year")
    ).agg(
        F.count("*").alias("reservations"),
        F.count_distinct("client_id").alias("n_clients"),
        F.sum("total_price").alias("revenue"),
        F.sum(guest_nights()).alias("guest_nights"),
        F.avg("lead_time_days").alias("avg_lead_time"),
        F.count("temp_max").alias("with_weather"),
        F.avg("temp_max").alias("avg_temp_max"),
    )


def attach_recent_weather(
    reservations: DataFrame, weather: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Add the latest reading on or at most ``max_age_days`` before the arrival day, and its age.

    Each reading is forward-filled over the missing days after it. This turns the as-of join
    into an equi-join with at most one match per reservation.
    """
    next_date = F.lead("date").over(Window.partitionBy("destination").orderBy("date"))
    fill_days = F.least(F.datediff(next_date, "date") - 1, F.lit(max_age_days))
    forward_filled = (
        _drop_null_dates(weather)
        .withColumn("oldest", fill_days)
        .withColumn("age_days", F.explode(F.sequence(F.lit(0), "oldest")))
        .select(
            "destination",
            F.date_add("date", "age_days").alias("travel_date"),
            F.col("date").alias("weather_date"),
            "age_days",
            *READINGS,
        )
    )
    return skew_aware_left_join(reservations, forward_filled, ARRIVAL_KEY)


def stay_weather(reservations: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate the weather over each stay, from arrival (inclusive) to departure (exclusive).

    This is a binned range join. Readings are grouped into fixed-size date blocks, each an array
    indexed by day. A stay is equi-joined to the blocks it overlaps and sliced out of their arrays.
    """

    def get_block_id(epoch_day: Column) -> Column:
        return F.floor(epoch_day / BLOCK_DAYS)

    epoch_day = F.unix_date("date")
    map_entry = F.struct(F.pmod(epoch_day, BLOCK_DAYS), F.struct("date", *READINGS))
    offsets = F.sequence(F.lit(0), F.lit(BLOCK_DAYS - 1))
    weather_blocks = (
        _drop_null_dates(weather)
        .groupBy("destination", get_block_id(epoch_day).alias("block"))
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("days"))
        .withColumn("days", F.transform(offsets, lambda offset: F.col("days")[offset]))
    )

    arrival = F.unix_date("travel_date").cast("bigint")
    last_night = F.least(arrival + F.col("duration_nights") - 1, F.lit(MAX_EPOCH_DAY))
    block_id = F.explode_outer(
        F.sequence(get_block_id(arrival), get_block_id(last_night))
    ).alias("block")
    stays = reservations.select(
        "reservation_id", *ARRIVAL_KEY, "duration_nights", block_id
    )

    block_start = F.col("block") * BLOCK_DAYS
    overlap_start = F.greatest(arrival, block_start)
    stay_readings = F.slice(
        "days",
        (overlap_start - block_start + 1).cast("int"),
        (last_night - overlap_start + 1).cast("int"),
    )
    return (
        skew_aware_left_join(stays, weather_blocks, ["destination", "block"])
        .select("reservation_id", "duration_nights", F.inline_outer(stay_readings))
        .groupBy("reservation_id", "duration_nights")
        .agg(
            F.count("date").cast("int").alias("weather_days"),
            F.avg("temp_max").alias("avg_temp_max"),
            F.min("temp_min").alias("lowest_temp_min"),
            F.sum("precipitation").alias("total_precipitation"),
            F.count_if(F.col("precipitation") > 0).cast("int").alias("rainy_days"),
        )
    )


def weather_gaps(weather: DataFrame, reservations: DataFrame) -> DataFrame:
    """Find the date gaps in each destination's weather history and count the arrivals in each.

    Gaps and daily arrivals are unioned, and the latest gap is forward-filled in date order. This
    avoids a range join between gaps and arrivals, and only the days inside a gap are aggregated.
    """
    destination_window = Window.partitionBy("destination")
    gap = F.struct(
        F.date_add(F.lag("date").over(destination_window.orderBy("date")), 1).alias(
            "gap_start"
        ),
        F.date_sub("date", 1).alias("gap_end"),
    )
    gaps = (
        _drop_null_dates(weather)
        .select("destination", gap.alias("gap"))
        .filter("gap.gap_start <= gap.gap_end")
        .withColumns({"date": F.col("gap.gap_start"), "arrivals": F.lit(0)})
    )
    arrivals = daily_arrivals(reservations).withColumnRenamed("travel_date", "date")
    # A gap row has zero arrivals, so it sorts before the arrivals row for its start date.
    running_window = destination_window.orderBy("date", "arrivals").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        gaps.unionByName(_drop_null_dates(arrivals), allowMissingColumns=True)
        .withColumn("gap", F.last("gap", ignorenulls=True).over(running_window))
        .filter("date <= gap.gap_end")
        .select("destination", "gap.*", "arrivals")
        .groupBy("destination", "gap_start", "gap_end")
        .agg(
            (F.datediff("gap_end", "gap_start") + 1).alias("n_days"),
            F.sum("arrivals").alias("reservations"),
        )
    )


def demand_by_weather(reservations: DataFrame, weather: DataFrame) -> DataFrame:
    """Average daily arrivals by destination, 5-degree band and rain, counting zero-arrival days."""
    daily_conditions = (
        _drop_null_dates(weather)
        .filter(is_finite(F.col("temp_max")))
        .select(
            "destination",
            F.col("date").alias("travel_date"),
            F.try_multiply(
                F.floor(F.col("temp_max") / BAND_DEGREES), F.lit(BAND_DEGREES)
            )
            .try_cast("int")
            .alias("temp_band"),
            (F.col("precipitation") > 0).alias("is_rainy"),
        )
    )
    return (
        daily_conditions.join(daily_arrivals(reservations), list(ARRIVAL_KEY), "left")
        .groupBy("destination", "temp_band", "is_rainy")
        .agg(
            F.count("*").alias("n_days"),
            F.zeroifnull(F.sum("arrivals")).alias("arrivals"),
        )
        .withColumn("arrivals_per_day", F.col("arrivals") / F.col("n_days"))
    )
