"""Monthly demand time series, the input to every forecast.

A series has one row per calendar month, so per-destination windows stay small regardless of
reservation volume. The output is partitioned by destination, so downstream steps need no
further shuffle.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sojourn.functions.dates import month_number, month_start

MIN_HISTORY_MONTHS = 6
HORIZON_MONTHS = 6
# The backtest's seasonal naive baseline needs a full year of history.
MIN_TRAIN_MONTHS = 12
# The 90th percentile of the standard normal distribution, which bounds an 80% interval.
Z_80 = 1.2816

# Floating-point tolerance, so that a value exactly on an interval bound counts as covered.
_EPSILON = 1e-6


def _count_monthly_bookings(reservations: DataFrame) -> DataFrame:
    month = month_start("travel_date").alias("ds")
    return reservations.groupBy("destination", month).agg(F.count("*").alias("y"))


def monthly_demand(
    reservations: DataFrame, through: datetime.date | None = None
) -> DataFrame:
    """Count reservations ``y`` per destination and travel month ``ds``.

    Gaps between a destination's first and last month are filled with 0. ``through`` excludes
    months that start after that date, such as an incomplete final month.
    """
    next_month = F.lead(month_number("ds")).over(
        Window.partitionBy("destination").orderBy("ds")
    )
    step = F.col("step")
    series = (
        _count_monthly_bookings(reservations.filter(F.col("travel_date").isNotNull()))
        .withColumn("empty_after", F.zeroifnull(next_month - month_number("ds") - 1))
        .withColumn("step", F.explode(F.sequence(F.lit(0), "empty_after")))
        .select(
            "destination",
            F.add_months("ds", step).alias("ds"),
            F.when(step == 0, F.col("y")).otherwise(0).alias("y"),
        )
    )
    return series.filter(F.col("ds") <= through) if through else series


def filter_by_min_history(
    monthly: DataFrame, min_months: int = MIN_HISTORY_MONTHS
) -> DataFrame:
    """Keep series with at least ``min_months`` rows, adding their length and month index ``t``."""
    series_window = Window.partitionBy("destination")
    return monthly.withColumns(
        {
            "n_months": F.count("*").over(series_window).cast("int"),
            "t": month_number("ds") - F.min(month_number("ds")).over(series_window),
        }
    ).filter(F.col("n_months") >= min_months)


def history_check(
    reservations: DataFrame,
    min_months: int = MIN_HISTORY_MONTHS,
    periods: int = HORIZON_MONTHS,
) -> DataFrame:
    """Report each destination's history range, forecast eligibility and forecast horizon."""
    first_month = F.col("first_month")
    last_month = F.col("last_month")
    n_months = F.zeroifnull(month_number(last_month) - month_number(first_month) + 1)
    is_forecastable = n_months >= min_months
    history_ranges = (
        _count_monthly_bookings(reservations)
        .groupBy("destination")
        .agg(
            F.min("ds").alias("first_month"),
            F.max("ds").alias("last_month"),
            F.count("ds").cast("int").alias("booked_months"),
        )
    )
    return history_ranges.select(
        "destination",
        first_month,
        last_month,
        n_months.alias("n_months"),
        (n_months - F.col("booked_months")).alias("empty_months"),
        is_forecastable.alias("forecastable"),
        F.when(is_forecastable, F.add_months(last_month, 1)).alias("horizon_start"),
        F.when(is_forecastable, F.add_months(last_month, periods)).alias("horizon_end"),
    )


def pickup_forecast(
    reservations: DataFrame, as_of: datetime.date, periods: int = HORIZON_MONTHS
) -> DataFrame:
    """Forecast the months following the ``as_of`` month using the additive pickup method.

    ``yhat`` is the reservations ``on_books`` plus the ``pickup``: those made for the same month
    last year after the equivalent cutoff date. Unlike a trend model, this can anticipate a weak
    season. Months with neither component are omitted. Bookings made after ``as_of`` are ignored.
    """
    cutoff_date = F.lit(as_of)
    booking_date = F.col("booking_date")
    months_ahead = month_number("travel_date") - month_number(cutoff_date)
    is_on_books = months_ahead.between(1, periods)
    is_pickup = (months_ahead + 12).between(1, periods) & (
        booking_date > F.add_months(cutoff_date, -12)
    )
    # A reservation counts in its travel month, 12 months later, or both if the horizon is long.
    month_offsets = F.array_compact(
        F.array(F.when(is_on_books, 0), F.when(is_pickup, 12))
    )
    return (
        reservations.filter(booking_date <= cutoff_date)
        .withColumn("shift", F.explode(month_offsets))
        .groupBy(
            "destination", F.add_months(month_start("travel_date"), "shift").alias("ds")
        )
        .agg(
            F.count_if(F.col("shift") == 0).alias("on_books"),
            F.count_if(F.col("shift") == 12).alias("pickup"),
            F.count("*").alias("yhat"),
        )
    )


def score_backtest(fitted: DataFrame, yhat: Column, margin: Column) -> DataFrame:
    """Compute forecast error metrics on the holdout months, where ``t >= n_months``.

    ``naive_mae`` is the error of the seasonal naive baseline (same month last year), and
    ``covered`` counts the months whose actual value is within ``margin`` of the forecast.
    """
    seasonal_naive = F.lag("y", 12).over(Window.partitionBy("destination").orderBy("t"))
    error = yhat - F.col("y")
    return (
        fitted.withColumn("naive", seasonal_naive)
        .filter(F.col("t") >= F.col("n_months"))
        .groupBy("destination", F.col("n_months").alias("train_months"))
        .agg(
            F.sum("y").alias("actual_total"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(F.col("y") - F.col("naive"))).alias("naive_mae"),
            F.count_if(F.abs(error) <= margin + _EPSILON).cast("int").alias("covered"),
        )
    )


def seasonality(
    monthly: DataFrame, weather: DataFrame, destinations: DataFrame
) -> DataFrame:
    """Compute each destination's monthly seasonal index, joined with declared peaks and climate."""
    series_window = Window.partitionBy("destination")
    series_mean = F.sum("demand").over(series_window) / F.sum("years").over(
        series_window
    )
    avg_demand = F.col("demand") / F.col("years")
    observed = (
        monthly.groupBy("destination", F.month("ds").alias("month_no"))
        .agg(F.sum("y").alias("demand"), F.count("*").alias("years"))
        .withColumns(
            {"avg_demand": avg_demand, "seasonal_index": avg_demand / series_mean}
        )
    )
    climate = weather.groupBy("destination", F.month("date").alias("month_no")).agg(
        F.avg("temp_max").alias("avg_temp_max")
    )
    is_declared_peak = F.array_contains(
        F.array_compact("peak_months"), F.col("month_no")
    )
    return (
        observed.join(
            destinations.select("destination", "peak_months"), "destination", "left"
        )
        .join(climate, ["destination", "month_no"], "left")
        .select(
            "destination",
            "month_no",
            "avg_demand",
            "seasonal_index",
            is_declared_peak.alias("declared_peak"),
            "avg_temp_max",
        )
    )
