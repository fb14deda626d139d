"""Jobs that forecast demand from the curated reservations."""

import datetime

from pyspark.sql import functions as F

from sojourn.operators import changepoint_forecast, demand, linear_forecast
from sojourn.plans.runs import Published, Run


def publish_demand_forecast(
    run: Run,
    periods: int = demand.HORIZON_MONTHS,
    min_months: int = demand.MIN_HISTORY_MONTHS,
    through: datetime.date | None = None,
    linear: bool = False,
) -> Published:
    """Rebuild the ``demand_forecast`` CSV table using the changepoint or linear trend model.

    A partial final month is treated as a full month; use ``through`` to exclude it.
    """
    reservations = run.table("reservations").read()
    monthly = demand.monthly_demand(reservations, through)
    if linear:
        forecast = linear_forecast.predict(
            linear_forecast.fit(monthly, min_months), periods
        )
    else:
        forecast = changepoint_forecast.forecast(monthly, periods, min_months)
    published = run.publish("demand_forecast", forecast)
    history = demand.history_check(reservations).select("destination", "n_months")
    skipped = history.join(published.rows, "destination", "left_anti")
    return published.with_reports(
        skipped=skipped.orderBy(F.desc("n_months"), "destination")
    )


def publish_demand_coefficients(
    run: Run, through: datetime.date | None = None
) -> Published:
    """Rebuild ``demand_coefficients`` with each destination's linear trend and monthly levels."""
    monthly = demand.monthly_demand(run.table("reservations").read(), through)
    return run.publish("demand_coefficients", linear_forecast.fit(monthly))
