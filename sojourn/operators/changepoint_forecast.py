"""Demand forecasting with a piecewise-linear trend and yearly Fourier seasonality.

Fits the additive model of Taylor and Letham, "Forecasting at Scale" (2018), by maximum a posteriori
(MAP) estimation. Spark aggregates reservations by month and distributes the destinations across
the cluster; NumPy then solves a system of a few dozen equations per destination.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.operators.demand import (
    HORIZON_MONTHS,
    MIN_HISTORY_MONTHS,
    MIN_TRAIN_MONTHS,
    Z_80,
    score_backtest,
)

# The slope may change at up to 25 evenly spaced months in the first 80% of the history.
MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
# Prior scales, with time normalized to [0, 1] and demand divided by its maximum. Slope changes
# have a Laplace prior; the base trend and seasonal terms have normal priors.
CHANGEPOINT_PRIOR_SCALE = 0.05
TREND_PRIOR_SCALE = 5.0
SEASONALITY_PRIOR_SCALE = 10.0

# Fits typically converge within a few hundred iterations. Exceeding this limit raises an error.
_MAX_ITERATIONS = 200_000
_TOLERANCE = 1e-5
_MIN_SLOPE_CHANGE = 1e-3
_MIN_VARIANCE = 1e-10
_COMPONENTS = ("trend", "season", "slope", "slope_change", "margin")

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def forecast(
    monthly_demand: DataFrame,
    periods: int = HORIZON_MONTHS,
    min_months: int = MIN_HISTORY_MONTHS,
) -> DataFrame:
    """Forecast demand after each destination's last observed month, with 80% prediction intervals.

    The intervals account for observation noise, parameter uncertainty and future trend changes.
    """
    yhat = F.col("trend") + F.col("season")
    margin = F.col("margin")
    return (
        _fit_all(monthly_demand, periods, min_months)
        .where(F.col("y").isNull())
        .select(
            "ds",
            yhat.alias("yhat"),
            (yhat - margin).alias("yhat_lower"),
            (yhat + margin).alias("yhat_upper"),
            "destination",
        )
    )


def explain(
    monthly_demand: DataFrame,
    periods: int = HORIZON_MONTHS,
    min_months: int = MIN_HISTORY_MONTHS,
) -> DataFrame:
    """Decompose each historical and forecast month into trend, seasonality and residual.

    ``slope`` is the trend's growth in reservations per month from ``ds`` onward, and
    ``slope_change`` is the change in slope at ``ds``. Forecast months have a null ``y``.
    """
    return _fit_all(monthly_demand, periods, min_months).select(
        "destination",
        "ds",
        "y",
        "trend",
        "season",
        (F.col("y") - F.col("trend") - F.col("season")).alias("residual"),
        "slope",
        "slope_change",
        (F.col("slope_change") != 0).alias("is_changepoint"),
    )


def backtest(
    monthly_demand: DataFrame,
    periods: int = HORIZON_MONTHS,
    min_train_months: int = MIN_TRAIN_MONTHS,
) -> DataFrame:
    """Backtest on each series' last ``periods`` months against a seasonal naive baseline."""
    fitted = _fit_all(
        monthly_demand, periods, min_train_months + periods, held_out=periods
    )
    return score_backtest(fitted, F.col("trend") + F.col("season"), F.col("margin"))


def _fit_all(
    monthly_demand: DataFrame, periods: int, min_months: int, held_out: int = 0
) -> DataFrame:
    """Fit each series and return its ``_COMPONENTS`` for every month ``t``.

    The last ``held_out`` months of each series are excluded from training.
    """

    @F.pandas_udf(", ".join(f"{component} array<double>" for component in _COMPONENTS))
    def decompose(histories: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_decompose(y, periods) for y in histories], columns=list(_COMPONENTS)
        )

    # The series are small but expensive to fit. Set the partition count explicitly, or Spark's
    # size-based coalescing would put them all in one task.
    spark = monthly_demand.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(spark.sparkContext.defaultParallelism, shuffle_partitions // 32)
    series = (
        monthly_demand.groupBy("destination")
        .agg(
            F.min("ds").alias("first_month"),
            F.sort_array(F.collect_list(F.struct("ds", "y")))["y"].alias("y"),
        )
        .where(F.size("y") >= min_months)
        .repartition(n_partitions, F.xxhash64("destination"))
    )
    monthly_values = F.arrays_zip(
        "y", *(f"parts.{component}" for component in _COMPONENTS)
    )
    return (
        series.withColumn("n_months", F.size("y") - held_out)
        .withColumn("parts", decompose(F.slice("y", 1, "n_months")))
        .select(
            "destination",
            "first_month",
            "n_months",
            F.posexplode(monthly_values).alias("t", "month"),
        )
        .withColumn("ds", F.add_months("first_month", "t"))
        .select("destination", "ds", "t", "n_months", "month.*")
    )


def _decompose(history: np.ndarray, periods: int) -> tuple[np.ndarray, ...]:
    """Fit one series and return its ``_COMPONENTS`` for the history plus ``periods`` months."""
    n = len(history)
    y_scale = max(np.abs(history).max(), 1)
    t_scale = max(n - 1, 1)
    months = np.arange(n + periods)
    fourier_terms = _yearly_fourier_terms(months, n)
    changepoints = _candidate_changepoints(n, spare=n - 2 - fourier_terms.shape[1])
    hinge_terms = np.maximum(months[:, None] - changepoints, 0) / t_scale
    design = np.column_stack(
        [np.ones(len(months)), months / t_scale, fourier_terms, hinge_terms]
    )
    seasonal_slice = slice(2, 2 + fourier_terms.shape[1])
    changepoint_slice = slice(2 + fourier_terms.shape[1], None)

    weights, covariance, noise_variance, dof = _posterior_mode(
        design[:n], history / y_scale, changepoint_slice
    )
    season = fourier_terms @ weights[seasonal_slice]
    slope_change = np.zeros(len(months))
    slope_change[changepoints] = weights[changepoint_slice] / t_scale
    slope = weights[1] / t_scale + np.cumsum(slope_change)

    # Assume future slope changes have the same frequency and magnitude as historical ones.
    mean_change = np.abs(slope_change).sum() / max(len(changepoints), 1)
    horizon = np.maximum(months - (n - 1), 0)
    trend_variance = 2 * mean_change**2 * len(changepoints) / t_scale * horizon**3 / 3
    stddev = np.sqrt(
        noise_variance
        + np.abs(np.sum(design @ covariance * design, axis=1))
        + trend_variance
    )
    components = (
        design @ weights - season,
        season,
        slope,
        slope_change,
        _t_critical_80(dof) * stddev,
    )
    return tuple(component * y_scale for component in components)


def _t_critical_80(dof: float) -> float:
    """Approximate the Student's t equivalent of ``Z_80`` with a Cornish-Fisher expansion.

    Short histories have fewer degrees of freedom and therefore wider intervals.
    """
    z = Z_80
    return z + (z**3 + z) / (4 * dof) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * dof**2)


def _yearly_fourier_terms(months: np.ndarray, n: int) -> np.ndarray:
    """Build one sine/cosine pair per four months of history. Monthly data allows up to 11 terms."""
    harmonics = np.arange(1, min(n // 4, 6) + 1)
    angles = 2 * np.pi * np.outer(months, harmonics) / 12
    return np.column_stack([np.cos(angles), np.sin(angles[:, :5])])


def _candidate_changepoints(n: int, spare: int) -> np.ndarray:
    """Return evenly spaced month indices, using at most half the ``spare`` degrees of freedom."""
    last_index = int(n * CHANGEPOINT_RANGE) - 1
    n_changepoints = max(min(MAX_CHANGEPOINTS, last_index, spare // 2), 0)
    return np.linspace(0, last_index, n_changepoints + 1).round().astype(int)[1:]


def _posterior_mode(
    design: np.ndarray, target: np.ndarray, changepoint_slice: slice
) -> tuple[np.ndarray, np.ndarray, float, float]:
    """Return the MAP weights, their covariance, the noise variance and residual degrees of freedom.

    A Laplace prior acts like a normal prior whose variance scales with the weight's magnitude.
    Iteratively reweighted ridge regression therefore converges to the posterior mode, where most
    slope changes are zero.
    """
    n, n_features = design.shape
    gram = design.T @ design
    moments = design.T @ target
    prior_scales = np.full(n_features, SEASONALITY_PRIOR_SCALE)
    prior_scales[:2], prior_scales[changepoint_slice] = (
        TREND_PRIOR_SCALE,
        np.sqrt(2) * CHANGEPOINT_PRIOR_SCALE,
    )
    weights, variance = np.zeros(n_features), max(target.var(), _MIN_VARIANCE)

    def build_ridge_matrix() -> np.ndarray:
        return gram * np.outer(prior_scales, prior_scales) + variance * np.eye(
            n_features
        )

    for _ in range(_MAX_ITERATIONS):
        previous_weights = weights
        weights = prior_scales * np.linalg.solve(
            build_ridge_matrix(), prior_scales * moments
        )
        variance = max(np.mean((target - design @ weights) ** 2), _MIN_VARIANCE)
        prior_scales[changepoint_slice] = np.sqrt(
            CHANGEPOINT_PRIOR_SCALE * np.abs(weights[changepoint_slice])
        )
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    else:
        raise ArithmeticError(
            f"The fit of the scaled series {target.tolist()} does not converge."
        )

    prior_scales[changepoint_slice] *= (
        np.abs(weights[changepoint_slice]) >= _MIN_SLOPE_CHANGE
    )
    inverse = np.linalg.inv(build_ridge_matrix()) * np.outer(prior_scales, prior_scales)
    weights = inverse @ moments
    dof = max(n - np.sum(inverse * gram), 1.0)
    noise_variance = np.sum((target - design @ weights) ** 2) / dof
    return weights, noise_variance * inverse, noise_variance, dof
