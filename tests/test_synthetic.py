"""Tests that random samples match their distributions and depend only on the seed and key."""

import datetime
import math
from collections import Counter
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from sojourn.functions.draws import Draws
from sojourn.operators import cleaning, quality, synthetic
from sojourn.plans.synthetic import queries
from sojourn.sources import dimensions
from tests.helpers import assert_same_rows, to_tuples

DAYS = [
    datetime.date(2022, 1, 1) + datetime.timedelta(offset) for offset in range(1674)
]
PARTY_SIZES = {1: 15, 2: 40, 3: 15, 4: 20, 5: 5, 6: 5}


def assert_in_proportion(values: list, weights: dict) -> None:
    """Assert that each value's count is within five standard errors of its weighted expectation."""
    counts = Counter(values)
    total_weight = sum(weights.values())
    assert set(counts) <= set(weights)
    for value, weight in weights.items():
        expected = len(values) * weight / total_weight
        assert abs(counts[value] - expected) <= 3 + 5 * math.sqrt(expected), value


def test_weighted_samples_are_independent_and_match_weights(spark, sample_dir):
    rows = queries.assign_weighted(spark, sample_dir).collect()
    destination_weights = dict(
        dimensions.destinations(spark, sample_dir)["destination", "weight"].collect()
    )
    nationalities = dict(dimensions.nationalities(spark, sample_dir).collect())
    joint_weights = {
        (n, size): nationalities[n] * PARTY_SIZES[size]
        for n in nationalities
        for size in PARTY_SIZES
    }
    assert len({row.reservation_id for row in rows} - {None, ""}) == len(rows) > 25_000
    assert_in_proportion([row.destination for row in rows], destination_weights)
    assert_in_proportion(
        [(row.nationality, row.n_travelers) for row in rows], joint_weights
    )


def draw_weighted_places(spark, weights, **options):
    weight_table = spark.createDataFrame(
        list(weights.items()), "place string, weight int"
    )
    keys = spark.range(20_000)
    rng = Draws(F.col("id"), 42)
    return to_tuples(
        synthetic.assign_weighted(keys, rng, weight_table, "place", **options)
    )


def test_joined_and_inline_weight_tables_produce_same_samples(spark):
    weights = {f"place {n}": n % 7 - 1 for n in range(60)} | {
        "é": 400,
        "😀": 30,
        "\uffff": 9,
    }
    joined = draw_weighted_places(spark, weights, inline_tickets=3)
    assert_same_rows(joined, draw_weighted_places(spark, weights))
    assert_in_proportion(
        [row[1] for row in joined], {n: w for n, w in weights.items() if w > 0}
    )


def test_total_weight_can_exceed_32_bits(spark):
    weights = {"a": 2**31 - 1, "b": 1, "c": 2**31 - 1, "d": 2**30}
    samples = draw_weighted_places(spark, weights)
    assert len(samples) == 20_000
    assert_in_proportion([row[1] for row in samples], weights)


def test_weighted_sample_is_null_without_positive_weights(spark):
    weight_table = spark.createDataFrame(
        [("a", 0), ("b", -2)], "place string, weight int"
    )
    samples = synthetic.assign_weighted(
        spark.range(1), Draws(F.col("id"), 42), weight_table, "place"
    )
    assert (samples.dtypes[1], to_tuples(samples)) == (("place", "string"), [(0, None)])


def test_dates_and_client_ids_are_uniformly_distributed(spark, sample_dir):
    rows = queries.sample_uniform(spark, sample_dir).collect()
    n_clients = len(rows) // 3
    client_ids = [int(row.drawn_client_id.removeprefix("CLI")) for row in rows]
    assert_in_proportion([row.drawn_date for row in rows], dict.fromkeys(DAYS, 1))
    assert {DAYS[0], DAYS[-1]} <= {row.drawn_date for row in rows}
    assert_in_proportion(
        [(n - 1) * 10 // n_clients for n in client_ids], dict.fromkeys(range(10), 1)
    )
    assert {len(row.drawn_client_id) for row in rows} == {8}


def test_seasonal_dates_favour_peak_months(spark, sample_dir):
    rows = queries.sample_seasonal_date(spark, sample_dir).collect()
    for dest in dimensions.destinations(spark, sample_dir).collect():
        peak_fraction = sum(day.month in dest.peak_months for day in DAYS) / len(DAYS)
        reject_prob = (1 - peak_fraction) * 2 / 3
        peak_prob = peak_fraction * (1 - reject_prob**5) / (1 - reject_prob)
        month_weights = Counter()
        for day in DAYS:
            is_peak = day.month in dest.peak_months
            month_weights[day.month] += (
                peak_prob / peak_fraction
                if is_peak
                else (1 - peak_prob) / (1 - peak_fraction)
            )
        samples = [row for row in rows if row.destination == dest.destination]
        assert all(
            row.is_peak == (row.drawn_date.month in dest.peak_months) for row in samples
        )
        assert_in_proportion([row.drawn_date.month for row in samples], month_weights)
        assert_in_proportion(
            [r.is_peak for r in samples], {True: peak_prob, False: 1 - peak_prob}
        )


def test_bounded_samples_are_clipped_then_truncated(spark, sample_dir):
    samples = queries.sample_distribution(spark, sample_dir)
    arrow_table = samples.toArrow()
    integer_specs = {
        "drawn_lead_days": (lambda x: 1 - math.exp(-x / 30), 1, 180),
        "drawn_nights": (NormalDist(5, 2).cdf, 1, 14),
        "drawn_age": (NormalDist(38, 12).cdf, 18, 75),
    }
    tolerance = 2 / math.sqrt(len(arrow_table))
    for name, (cdf, lower, upper) in integer_specs.items():
        values = arrow_table[name].to_numpy()
        assert lower <= values.min() and values.max() <= upper
        assert all(
            abs((values <= v).mean() - cdf(v + 1)) < tolerance
            for v in range(lower, upper)
        )
    noise, cdf = arrow_table["price_noise"].to_numpy(), NormalDist(1, 0.15).cdf
    assert all(
        abs((noise <= x).mean() - cdf(x)) < tolerance for x in np.linspace(0.4, 1.6, 50)
    )
    correlations = np.corrcoef(
        [noise, *(arrow_table[name].to_numpy() for name in integer_specs)]
    )
    assert np.abs(correlations - np.eye(4)).max() < 2 * tolerance
    lead_days = F.datediff("travel_date", "drawn_booking_date")
    expected = F.when(F.col("travel_date").isNotNull(), F.col("drawn_lead_days"))
    assert samples.filter(~lead_days.eqNullSafe(expected)).isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        queries.assign_weighted,
        queries.sample_uniform,
        queries.sample_seasonal_date,
        queries.sample_distribution,
        queries.synthesize_reservations,
    ],
    ids=lambda query: query.__name__,
)
def test_samples_depend_on_seed_but_not_partitioning(
    spark, settings, awkward_dir, query
):
    baseline = to_tuples(query(spark, awkward_dir))
    settings({"spark.sql.shuffle.partitions": "3"})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(to_tuples(query(spark, awkward_dir)), baseline, tolerance=0)
    assert set(to_tuples(query(spark, awkward_dir, seed=7))) != set(baseline)


def test_synthetic_reservations_are_clean_and_realistic(spark):
    destinations = dimensions.destinations(spark)
    generated = synthetic.synthesize_reservations(
        25_000, destinations, dimensions.nationalities(spark)
    )
    cleaned = cleaning.clean_reservations(generated)
    report = quality.reservation_quality(cleaned, destinations).collect()
    assert all(row.is_known and not any(row[3:]) for row in report)

    rows = cleaned.collect()
    assert sorted(row.reservation_id for row in rows) == [
        f"RES{n:06d}" for n in range(1, 25_001)
    ]
    assert len({row.client_id for row in rows}) == pytest.approx(7918, abs=80)
    assert np.mean([row.lead_time_days for row in rows]) == pytest.approx(29.5, abs=0.7)
    assert np.mean([row.duration_nights for row in rows]) == pytest.approx(
        4.53, abs=0.05
    )
    assert np.mean([row.client_age for row in rows]) == pytest.approx(37.75, abs=0.3)

    marrakech = [row for row in rows if row.destination == "Marrakech"]
    peak_prices = [
        r.price_per_night
        for r in marrakech
        if r.travel_date.month in (3, 4, 5, 9, 10, 11)
    ]
    assert len(marrakech) / len(rows) == pytest.approx(0.30, abs=0.012)
    assert len(peak_prices) / len(marrakech) == pytest.approx(0.741, abs=0.02)
    assert (np.mean(peak_prices), np.std(peak_prices)) == pytest.approx(
        (675, 675 * 0.15), abs=6
    )
