"""Queries on monthly demand and its forecasts."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.functions.dates import utc_date
from sojourn.operators import changepoint_forecast, demand, linear_forecast
from sojourn.plans import inputs
from sojourn.plans.refresh.jobs import rebuild_from_landing
from sojourn.plans.runs import Run
from sojourn.sources import dimensions

LAST_COMPLETE_DAY = datetime.date(2026, 7, 31)


def monthly_demand(
    spark: SparkSession, data_dir: str, through: datetime.date | None = None
) -> DataFrame:
    """Count reservations per destination and travel month, filling missing months with zero."""
    reservations = inputs.reservations(spark, data_dir, "destination", "travel_date")
    return demand.monthly_demand(reservations, through)


def demand_history_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which destinations have enough history to forecast, and their forecast horizons."""
    return demand.history_check(
        inputs.reservations(spark, data_dir, "destination", "travel_date")
    )


def destination_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each destination's observed high season with its declared peak months and climate."""
    return demand.seasonality(
        monthly_demand(spark, data_dir),
        inputs.weather(spark, data_dir),
        dimensions.destinations(spark, data_dir),
    )


def forecast_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published six-month forecast per destination (seasonal changepoint model)."""
    return rebuild_from_landing(Run.in_scratch(spark, data_dir), "demand_forecast").rows


def demand_trend_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the forecast by month into trend, changepoints, seasonality and residual."""
    return changepoint_forecast.explain(monthly_demand(spark, data_dir))


def fit_seasonal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each destination's linear trend and monthly levels and return the stored coefficients."""
    coefficients = linear_forecast.fit(monthly_demand(spark, data_dir))
    published = Run.in_scratch(spark, data_dir).publish(
        "demand_coefficients", coefficients
    )
    return published.rows.select(*linear_forecast.COEFFICIENTS)


def forecast_demand_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months per destination using the linear model, with exact 80% intervals."""
    return linear_forecast.predict(linear_forecast.fit(monthly_demand(spark, data_dir)))


def forecast_from_bookings(
    spark: SparkSession, data_dir: str, as_of: datetime.date | None = None
) -> DataFrame:
    """Forecast six months per destination from bookings held on ``as_of`` plus last year's pickup.

    ``as_of`` defaults to the latest date on which a reservation landed.
    """
    columns = ("destination", "booking_date", "travel_date")
    if as_of is None:
        latest = inputs.reservations(spark, data_dir, "landed_at").agg(
            F.max(utc_date("landed_at"))
        )
        as_of = latest.first()[0] or datetime.date.today()
    return demand.pickup_forecast(inputs.reservations(spark, data_dir, *columns), as_of)


def forecast_backtest(
    spark: SparkSession, data_dir: str, through: datetime.date = LAST_COMPLETE_DAY
) -> DataFrame:
    """Backtest the linear model on each destination's last six complete months."""
    return linear_forecast.backtest(monthly_demand(spark, data_dir, through))


def forecast_backtest_changepoint(
    spark: SparkSession, data_dir: str, through: datetime.date = LAST_COMPLETE_DAY
) -> DataFrame:
    """Backtest the published (changepoint) model on each destination's last six complete months."""
    return changepoint_forecast.backtest(monthly_demand(spark, data_dir, through))
