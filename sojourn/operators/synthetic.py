"""Deterministic sampling and list pricing for keyed tables, and synthetic reservation generation."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions import pricing
from sojourn.functions.draws import Draws, clip_to_int
from sojourn.functions.text import format_id
from sojourn.operators.cleaning import BOOKING_COLUMNS
from sojourn.operators.joins import lookup
from sojourn.operators.ordering import with_running_total

# Synthetic data generation parameters.
SEED = 42
FIRST_DAY = datetime.date(2022, 1, 1)
LAST_DAY = datetime.date(2026, 8, 1)
RESERVATIONS_PER_CLIENT = 3
PARTY_SIZE_WEIGHTS = {1: 15, 2: 40, 3: 15, 4: 20, 5: 5, 6: 5}

# Weights that sum to at most this are inlined in the query plan. Otherwise they are joined.
MAX_INLINE_WEIGHT = 10_000


def draw_lead_days(rng: Draws) -> Column:
    """Sample the days from booking to travel: exponential with mean 30, clamped to 1..180."""
    return clip_to_int(rng.exponential("lead_days", 30), 1, 180)


def draw_nights(rng: Draws) -> Column:
    """Sample the length of stay: normal with mean 5 and standard deviation 2, clamped to 1..14."""
    return clip_to_int(rng.normal("nights", 5, 2), 1, 14)


def draw_age(rng: Draws) -> Column:
    """Sample the client age: normal with mean 38 and standard deviation 12, clamped to 18..75."""
    return clip_to_int(rng.normal("age", 38, 12), 18, 75)


def draw_price_noise(rng: Draws) -> Column:
    """Sample a list price multiplier: normal with mean 1 and standard deviation 0.15."""
    return rng.normal("price_noise", 1.0, 0.15)


def draw_client_id(rng: Draws, n_reservations: Column) -> Column:
    """Sample a client id from a pool of ``n_reservations / 3``, to simulate repeat clients."""
    n_clients = F.greatest(F.floor(n_reservations / RESERVATIONS_PER_CLIENT), F.lit(1))
    return format_id("CLI", 1 + rng.below("client", n_clients), 5)


def assign_weighted(
    rows: DataFrame,
    rng: Draws,
    weights: DataFrame,
    value_col: str,
    inline_tickets: int = MAX_INLINE_WEIGHT,
) -> DataFrame:
    """Add ``value_col``, sampled from ``weights`` in proportion to the integer ``weight`` column.

    Each value covers a cumulative weight range, and each row draws a random offset. For large
    weight tables, the total weight is split into equal-width buckets, about one per value, and
    rows are joined to ranges by bucket. Buckets are equally likely, so even skewed weights
    produce no hot join key.
    """
    positive_weights = weights.filter(F.col("weight") > 0).select(value_col, "weight")
    entries = positive_weights.take(inline_tickets + 1)
    if sum(weight for _, weight in entries) <= inline_tickets:
        return rows.withColumn(
            value_col,
            rng.choice(value_col, dict(entries), dict(weights.dtypes)[value_col]),
        )

    n_values, total_weight = positive_weights.agg(F.count("*"), F.sum("weight")).first()

    def to_bucket(offset: Column) -> Column:
        return F.floor(offset / (total_weight // n_values))

    start = F.col("_start")
    end = F.col("_end")
    offset = F.col("_ticket")
    ranges = (
        with_running_total(
            positive_weights, "_end", F.col("weight"), [F.asc(value_col)]
        )
        .select(value_col, end, (end - F.col("weight")).alias("_start"))
        .withColumn(
            "_cell", F.explode(F.sequence(to_bucket(start), to_bucket(end - 1)))
        )
    )
    bucketed = rows.withColumn(
        "_ticket", rng.below(value_col, total_weight)
    ).withColumn("_cell", to_bucket(offset))
    return (
        lookup(bucketed, ranges, "_cell", "inner")
        .filter((start <= offset) & (offset < end))
        .drop("_cell", "_ticket", "_start", "_end")
    )


def assign_market(
    rows: DataFrame, rng: Draws, destinations: DataFrame, nationalities: DataFrame
) -> DataFrame:
    """Add independent weighted samples of ``destination``, ``nationality`` and ``n_travelers``."""
    rows = assign_weighted(rows, rng, destinations, "destination")
    rows = assign_weighted(rows, rng, nationalities, "nationality")
    return rows.withColumn(
        "n_travelers", rng.choice("n_travelers", PARTY_SIZE_WEIGHTS, "int")
    )


def with_destination_pricing(
    rows: DataFrame, destinations: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the ``base_price`` and ``peak_months`` of each row's destination."""
    peak_months = F.array_compact("peak_months").alias("peak_months")
    destination_pricing = destinations.select("destination", "base_price", peak_months)
    return lookup(rows, destination_pricing, "destination", how)


def with_list_prices(stays: DataFrame, noise: Column | float = 1.0) -> DataFrame:
    """Add list prices to stays with destination pricing. Every night uses the arrival month's rate."""
    is_peak = pricing.is_peak(F.col("travel_date"), F.col("peak_months"))
    nightly_price = pricing.nightly_price(F.col("base_price"), F.col("is_peak"), noise)
    exact_nightly_price = F.col("list_price_per_night")
    total_price = pricing.stay_price(
        exact_nightly_price, F.col("duration_nights"), F.col("n_travelers")
    )
    return (
        stays.withColumn("is_peak", is_peak)
        .withColumn("list_price_per_night", nightly_price)
        .withColumns(
            {
                "list_price_per_night": exact_nightly_price.cast("double"),
                "list_total_price": total_price.cast("double"),
            }
        )
    )


def synthesize_reservations(
    n: int,
    destinations: DataFrame,
    nationalities: DataFrame,
    start_date: datetime.date = FIRST_DAY,
    end_date: datetime.date = LAST_DAY,
    seed: int = SEED,
) -> DataFrame:
    """Generate ``n`` seasonal reservations. The same arguments give the same rows on any cluster."""
    rng = Draws(F.col("reservation_id"), seed)
    id_range = destinations.sparkSession.range(1, n + 1)
    reservation_ids = id_range.select(
        format_id("RES", F.col("id"), 6).alias("reservation_id")
    )
    bookings = assign_market(
        reservation_ids, rng, destinations, nationalities
    ).withColumns(
        {
            "client_id": draw_client_id(rng, F.lit(n)),
            "client_age": draw_age(rng),
            "duration_nights": draw_nights(rng),
            "lead_days": draw_lead_days(rng),
            "price_noise": draw_price_noise(rng),
        }
    )
    travel_date = rng.seasonal_day(
        "travel_date", start_date, end_date, F.col("peak_months")
    )
    stays = with_destination_pricing(bookings, destinations).withColumn(
        "travel_date", travel_date
    )
    return (
        with_list_prices(stays, F.col("price_noise"))
        .withColumn("booking_date", F.date_sub("travel_date", "lead_days"))
        .withColumnsRenamed(
            {
                "list_price_per_night": "price_per_night",
                "list_total_price": "total_price",
            }
        )
        .select("reservation_id", *BOOKING_COLUMNS)
    )
