"""Tests for the error bounds of approximate distinct counts and quantiles."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sojourn.operators import sketches
from sojourn.plans.reservations import queries
from sojourn.plans.statements import prepend_dependency_ctes
from tests.helpers import run_sql, to_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def curated(data_dir, columns):
    return to_tuples(
        run_sql(
            data_dir,
            prepend_dependency_ctes(f"SELECT {columns} FROM clean_reservations"),
        )
    )


def test_approx_distinct_clients_is_within_tolerance_at_every_grain(spark, data_dir):
    clients_by_group = defaultdict(list)
    for destination, year, client_id in curated(
        data_dir, "destination, year(travel_date), client_id"
    ):
        if year is not None and client_id is not None:
            clients_by_group["destination_year", destination, year].append(client_id)
            clients_by_group["destination", destination, None].append(client_id)
            clients_by_group["year", None, year].append(client_id)
            clients_by_group["all", None, None].append(client_id)
    rows = to_tuples(queries.approx_distinct_clients(spark, data_dir))
    assert len(rows) == len(clients_by_group)
    for *group_key, n_reservations, estimate in rows:
        client_ids = clients_by_group[tuple(group_key)]
        assert n_reservations == len(client_ids)
        assert estimate == pytest.approx(len(set(client_ids)), rel=0.03, abs=1)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    values = defaultdict(list)
    for destination, *metric_values in curated(
        data_dir, "destination, total_price, lead_time_days"
    ):
        for metric, value in zip(("total_price", "lead_time_days"), metric_values):
            if value is not None and not math.isnan(value):
                values[destination, metric].append(value)
    rows = queries.approx_booking_quantiles(spark, data_dir).collect()
    expected = [(*group_key, pct) for group_key in values for pct in (10, 50, 90, 99)]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    for row in rows:
        ordered = sorted(values[row.destination, row.metric])
        min_rank = bisect_left(ordered, row.estimate) + 1
        max_rank = bisect_right(ordered, row.estimate)
        tolerance = 1 + 0.001 * len(ordered)
        assert row.n_values == len(ordered)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance <= row.pct / 100 * len(ordered) <= max_rank + tolerance
        )


def test_quantiles_stay_accurate_when_merging_many_partitions(spark):
    n = 1_000_003
    permuted_price = (F.col("id") * 7919 % n).alias("total_price")
    bookings = spark.range(n, numPartitions=40).select(
        F.lit("Fes").alias("destination"), permuted_price
    )
    for row in sketches.booking_quantiles(bookings, ["total_price"]).collect():
        assert row.estimate == pytest.approx(row.pct / 100 * n, abs=0.001 * n)
