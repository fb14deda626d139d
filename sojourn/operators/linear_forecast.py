"""Ordinary least squares demand model with a linear trend and an intercept per calendar month.

Demeaning time and demand within each intercept group (``level``) reduces the fit to a simple
linear regression, which takes a few sums per destination and runs entirely in the JVM. Series
shorter than two years lack two observations of every month and use a single intercept.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sojourn.operators.demand import (
    HORIZON_MONTHS,
    MIN_HISTORY_MONTHS,
    MIN_TRAIN_MONTHS,
    Z_80,
    score_backtest,
    filter_by_min_history,
)

SEASONAL_MONTHS = 24
COEFFICIENTS = (
    "destination",
    "month_no",
    "n_months",
    "slope",
    "month_level",
    "residual_sd",
)


def fit(monthly: DataFrame, min_months: int = MIN_HISTORY_MONTHS) -> DataFrame:
    """Fit each destination with enough history, returning twelve rows of ``COEFFICIENTS`` each.

    The rows also hold the inputs for prediction intervals: ``last_month``, each level's
    observation count and mean time, and ``time_spread``, the sum of squares of demeaned time.
    """
    fitted = _with_fit(filter_by_min_history(monthly, min_months))
    level_cols = (*COEFFICIENTS[2:], "level_months", "level_time", "time_spread")
    level = F.col("level")
    months = F.when(level == 0, F.sequence(F.lit(1), F.lit(12))).otherwise(
        F.array(level)
    )
    return (
        fitted.withColumn(
            "last_month", F.add_months("ds", F.col("n_months") - 1 - F.col("t"))
        )
        .groupBy("destination", "level", "last_month")
        .agg(*(F.max(name).alias(name) for name in level_cols))
        .select(
            "destination",
            F.explode(months).alias("month_no"),
            *level_cols,
            "last_month"
        )
    )


def predict(coefficients: DataFrame, periods: int = HORIZON_MONTHS) -> DataFrame:
    """Forecast ``periods`` months past each destination's last month, with 80% intervals."""
    ds = F.add_months("last_month", F.col("step"))
    future = (
        coefficients.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(periods))))
        .withColumns({"ds": ds, "t": F.col("n_months") - 1 + F.col("step")})
        .filter(F.month("ds") == F.col("month_no"))
    )
    yhat, margin = _prediction()
    return future.select(
        "ds",
        yhat.alias("yhat"),
        (yhat - margin).alias("yhat_lower"),
        (yhat + margin).alias("yhat_upper"),
        "destination",
    )


def backtest(
    monthly: DataFrame,
    periods: int = HORIZON_MONTHS,
    min_train_months: int = MIN_TRAIN_MONTHS,
) -> DataFrame:
    """Hold out the last ``periods`` months and score the model and a seasonal naive baseline."""
    series = filter_by_min_history(monthly, min_train_months + periods)
    fitted = _with_fit(series.withColumn("n_months", F.col("n_months") - periods))
    return score_backtest(fitted, *_prediction())


def _with_fit(series: DataFrame) -> DataFrame:
    """Fit each series on its first ``n_months`` and add the coefficients to all of its rows."""
    t = F.col("t")
    y = F.col("y")
    n_months = F.col("n_months")
    series_window = Window.partitionBy("destination")
    level_window = Window.partitionBy("destination", "level")
    is_seasonal = n_months >= SEASONAL_MONTHS

    def mask_holdout(value: Column) -> Column:
        return F.when(t < n_months, value)

    t_demeaned = mask_holdout(t - F.col("level_time"))
    y_demeaned = y - F.col("level_demand")
    residual = y_demeaned - F.col("slope") * t_demeaned
    residual_dof = n_months - F.when(is_seasonal, 13).otherwise(2)
    return (
        series.withColumn("level", F.when(is_seasonal, F.month("ds")).otherwise(0))
        .withColumns(
            {
                "level_months": F.count(mask_holdout(t)).over(level_window),
                "level_time": F.avg(mask_holdout(t)).over(level_window),
                "level_demand": F.avg(mask_holdout(y)).over(level_window),
            }
        )
        .withColumns(
            {
                "time_spread": F.sum(t_demeaned * t_demeaned).over(series_window),
                "covariation": F.sum(t_demeaned * y_demeaned).over(series_window),
            }
        )
        .withColumn("slope", F.try_divide("covariation", "time_spread"))
        .withColumns(
            {
                "month_level": F.col("level_demand")
                - F.col("slope") * F.col("level_time"),
                "residual_sd": F.sqrt(
                    F.try_divide(F.sum(residual**2).over(series_window), residual_dof)
                ),
            }
        )
    )


def _prediction() -> tuple[Column, Column]:
    """Return the point forecast at time ``t`` and the half-width of its 80% prediction interval."""
    t = F.col("t")
    trend_leverage = F.try_divide((t - F.col("level_time")) ** 2, "time_spread")
    leverage = 1 / F.col("level_months") + trend_leverage
    yhat = F.col("slope") * t + F.col("month_level")
    return yhat, Z_80 * F.col("residual_sd") * F.sqrt(1 + leverage)
