"""Tests for demand series and both forecast models, using NumPy least squares and synthetic data."""

import datetime
from collections import defaultdict

import numpy as np
import pytest

from sojourn.operators import changepoint_forecast, cleaning, demand, linear_forecast
from sojourn.plans.demand import jobs, queries
from sojourn.plans.statements import statement
from tests.helpers import assert_same_rows, make_bookings, run_sql, to_tuples

START = datetime.date(2021, 3, 1)
SEASON = np.array([0, 40, 90, 10, -30, -60, 0, 120, 20, -80, -70, -40])


def add_months(month: datetime.date, n_months: int) -> datetime.date:
    year, month_index = divmod(month.year * 12 + month.month - 1 + n_months, 12)
    return datetime.date(year, month_index + 1, 1)


def make_series(spark, **series):
    rows = [
        (name, add_months(START, t), int(y))
        for name, values in series.items()
        for t, y in enumerate(values)
    ]
    return spark.createDataFrame(rows, "destination string, ds date, y bigint")


def fit_least_squares(start_month: datetime.date, y: list[int]):
    """Return the slope, 12 monthly levels, residual std, six forecasts and their interval margins."""
    n = len(y)
    month_indices = [add_months(start_month, t).month - 1 for t in range(n + 6)]
    design = np.column_stack(
        [np.arange(n + 6), np.eye(12)[month_indices] if n >= 24 else np.ones(n + 6)]
    )
    x_train, x_future = design[:n], design[n:]
    coefs = np.linalg.lstsq(x_train, y)[0]
    residual_std = np.sqrt(((y - x_train @ coefs) ** 2).sum() / (n - len(coefs)))
    leverage = np.diag(x_future @ np.linalg.inv(x_train.T @ x_train) @ x_future.T)
    margins = 1.2816 * residual_std * np.sqrt(1 + leverage)
    return coefs[0], np.resize(coefs[1:], 12), residual_std, x_future @ coefs, margins


@pytest.fixture(scope="module", params=["small_dir", "sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_histories(data_dir, min_months, end_date=datetime.date.max):
    """Return (destination, start month, counts) for each series with at least `min_months` months."""
    monthly_counts = defaultdict(dict)
    for destination, ds, y in sorted(
        to_tuples(run_sql(data_dir, statement("monthly_demand")))
    ):
        if ds <= end_date:
            monthly_counts[destination][ds] = y
    return [
        (name, min(counts), list(counts.values()))
        for name, counts in monthly_counts.items()
        if len(counts) >= min_months
    ]


def test_coefficients_match_least_squares(spark, data_dir):
    expected = []
    for destination, start_month, y in load_histories(data_dir, 6):
        slope, levels, residual_std, _, _ = fit_least_squares(start_month, y)
        expected += [
            (destination, n + 1, len(y), slope, levels[n], residual_std)
            for n in range(12)
        ]
    assert_same_rows(to_tuples(queries.fit_seasonal_trend(spark, data_dir)), expected)


def test_linear_prediction_intervals_account_for_leverage(spark, data_dir):
    expected = [
        (
            add_months(start_month, len(y) + step),
            yhat,
            yhat - margin,
            yhat + margin,
            destination,
        )
        for destination, start_month, y in load_histories(data_dir, 6)
        for step, (yhat, margin) in enumerate(
            zip(*fit_least_squares(start_month, y)[3:])
        )
    ]
    assert_same_rows(
        to_tuples(queries.forecast_demand_linear(spark, data_dir)), expected
    )


def test_backtest_holds_out_last_six_months(spark, data_dir):
    expected = []
    for destination, start_month, y in load_histories(
        data_dir, 18, datetime.date(2026, 7, 31)
    ):
        yhat, margins = fit_least_squares(start_month, y[:-6])[3:]
        errors = yhat - y[-6:]
        naive_errors = np.subtract(y[-6:], y[-18:-12])
        metrics = (np.abs(errors).mean(), errors.mean(), np.abs(naive_errors).mean())
        n_covered = int((np.abs(errors) <= margins + 1e-6).sum())
        expected.append((destination, len(y) - 6, sum(y[-6:]), *metrics, n_covered))
    assert_same_rows(to_tuples(queries.forecast_backtest(spark, data_dir)), expected)


def test_changepoint_backtest_matches_forecast_on_truncated_history(spark, sample_dir):
    series = {
        name: y
        for name, _, y in load_histories(sample_dir, 18, datetime.date(2026, 7, 31))
    }
    train_df = make_series(spark, **{name: y[:-6] for name, y in series.items()})
    forecast = changepoint_forecast.forecast(train_df).orderBy("ds").collect()
    expected = []
    for name, y in series.items():
        yhat, lower, upper = np.array(
            [row[1:4] for row in forecast if row.destination == name]
        ).T
        errors = yhat - y[-6:]
        naive_errors = np.subtract(y[-6:], y[-18:-12])
        metrics = (np.abs(errors).mean(), errors.mean(), np.abs(naive_errors).mean())
        n_covered = int(((lower - 1e-6 <= y[-6:]) & (y[-6:] <= upper + 1e-6)).sum())
        expected.append((name, len(y) - 6, sum(y[-6:]), *metrics, n_covered))
    assert_same_rows(
        to_tuples(queries.forecast_backtest_changepoint(spark, sample_dir)), expected
    )
    assert sum(row[3] for row in expected) < sum(row[5] for row in expected)


def test_changepoint_forecast_is_close_to_linear_forecast(spark, data_dir):
    rows = {
        (r.destination, r.ds): r
        for r in queries.forecast_demand(spark, data_dir).collect()
    }
    total_abs_diff = total_abs_linear = 0.0
    for destination, start_month, y in load_histories(data_dir, 6):
        for step, linear_yhat in enumerate(fit_least_squares(start_month, y)[3]):
            row = rows.pop((destination, add_months(start_month, len(y) + step)))
            assert -np.inf < row.yhat_lower <= row.yhat <= row.yhat_upper < np.inf
            if len(y) >= 36:
                total_abs_diff = total_abs_diff + abs(row.yhat - linear_yhat)
                total_abs_linear = total_abs_linear + abs(linear_yhat)
    assert not rows
    assert total_abs_diff <= 0.25 * total_abs_linear


def test_decomposition_sums_to_history_and_forecast(spark, sample_dir):
    rows = sorted(queries.demand_trend_changepoints(spark, sample_dir).collect())
    reconstructed_history = [
        (*r[:2], r.trend + r.season + r.residual) for r in rows if r.y is not None
    ]
    assert_same_rows(
        reconstructed_history,
        [
            (destination, add_months(start_month, t), float(count))
            for destination, start_month, y in load_histories(sample_dir, 6)
            for t, count in enumerate(y)
        ],
    )
    forecast_df = queries.forecast_demand(spark, sample_dir).select(
        "destination", "ds", "yhat"
    )
    assert_same_rows(
        [(*r[:2], r.trend + r.season) for r in rows if r.y is None],
        to_tuples(forecast_df),
    )
    for row, next_row in zip(rows, rows[1:]):
        if row.destination == next_row.destination:
            assert next_row.trend - row.trend == pytest.approx(row.slope, abs=1e-9)
            assert next_row.slope - row.slope == pytest.approx(
                next_row.slope_change, abs=1e-9
            )


def test_extrapolates_noise_free_trend_and_seasonality(spark):
    y_true = 500 + 3 * np.arange(42) + np.resize(SEASON, 42)
    monthly_df = make_series(spark, exact=y_true[:36], flat=[7] * 6)
    linear_df = linear_forecast.predict(linear_forecast.fit(monthly_df))
    for forecast_df, tolerance in (
        (linear_df, 1e-9),
        (changepoint_forecast.forecast(monthly_df), 1e-2),
    ):
        rows = forecast_df.orderBy("destination", "ds").collect()
        for column in ("yhat", "yhat_lower", "yhat_upper"):
            assert [r[column] for r in rows] == pytest.approx(
                [*y_true[36:], *[7] * 6], abs=tolerance
            )


def test_detects_injected_changepoint_and_extrapolates_new_trend(spark):
    t = np.arange(66)
    y_true = 400 + 12 * t - 20 * np.maximum(t - 30, 0) + np.resize(SEASON, 66)
    monthly_df = make_series(
        spark, bent=y_true[:60] + np.random.default_rng(1).normal(0, 5, 60)
    )
    rows = sorted(changepoint_forecast.explain(monthly_df).collect())
    assert sum(row.slope_change for row in rows[27:34]) == pytest.approx(-20, abs=1.5)
    assert sum(row.is_changepoint for row in rows) <= 6
    assert [row.season for row in rows[:12]] == pytest.approx(SEASON, abs=8)
    assert [row.trend + row.season for row in rows[60:]] == pytest.approx(
        y_true[60:], abs=12
    )


@pytest.mark.parametrize("length", [14, 30, 56])
def test_prediction_interval_coverage_is_near_80_percent(spark, length):
    rng = np.random.default_rng(length)
    t = np.arange(length + 6)
    mean_demand = 300 + t + 60 * np.sin(t * np.pi / 6)
    series = {f"d{i}": rng.poisson(mean_demand) for i in range(150)}
    monthly_df = make_series(spark, **{name: y[:length] for name, y in series.items()})
    rows = (
        changepoint_forecast.forecast(monthly_df).orderBy("destination", "ds").collect()
    )
    actual = np.concatenate([series[name][length:] for name in sorted(series)])
    covered = [
        row.yhat_lower <= y <= row.yhat_upper
        for row, y in zip(rows, actual, strict=True)
    ]
    assert 0.73 < np.mean(covered) < 0.87


def test_forecast_is_independent_of_other_destinations(spark):
    rng = np.random.default_rng(3)
    target_series = rng.poisson(40, 30)
    expected_df = changepoint_forecast.forecast(make_series(spark, own=target_series))
    multi_series_df = make_series(
        spark, own=target_series, same=rng.poisson(900, 30), other=rng.poisson(2, 50)
    )
    actual_df = changepoint_forecast.forecast(multi_series_df.repartition(5)).filter(
        "destination = 'own'"
    )
    assert_same_rows(to_tuples(actual_df), to_tuples(expected_df), tolerance=0)


@pytest.mark.parametrize("linear", [False, True])
def test_zero_filled_months_count_as_history_and_short_series_are_reported(run, linear):
    arrivals = [
        ("Fes", "01"),
        ("Fes", "06"),
        ("Rabat", "01"),
        ("Rabat", "05"),
        ("Safi", "13"),
    ]
    overrides = (
        {
            "reservation_id": destination + month,
            "destination": destination,
            "travel_date": f"2024-{month}-09",
        }
        for destination, month in arrivals
    )
    reservations = run.publish(
        "reservations",
        cleaning.clean_reservations(make_bookings(run.spark, *overrides)),
    )
    monthly_df = (
        demand.monthly_demand(reservations.rows)
        .filter("destination = 'Fes'")
        .orderBy("ds")
    )
    assert [row.y for row in monthly_df.collect()] == [1, 0, 0, 0, 0, 1]
    published = jobs.publish_demand_forecast(run, periods=14, linear=linear)
    horizon = [
        ("Fes", add_months(datetime.date(2024, 7, 1), step)) for step in range(14)
    ]
    assert_same_rows(to_tuples(published.rows.select("destination", "ds")), horizon)
    assert to_tuples(published.reports["skipped"]) == [("Rabat", 5), ("Safi", 0)]
