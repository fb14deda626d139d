"""Queries that add list prices and deterministically sampled values to reservations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.functions import pricing
from sojourn.functions.draws import Draws
from sojourn.operators import booking_reports, synthetic
from sojourn.operators.synthetic import FIRST_DAY, LAST_DAY, SEED
from sojourn.plans import inputs
from sojourn.sources import dimensions, feeds


def price_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reservation's actual price and its list price for the season and party size."""
    output_cols = ("reservation_id", "destination", "total_price")
    stays = inputs.reservations(
        spark, data_dir, *output_cols, "travel_date", "duration_nights", "n_travelers"
    )
    enriched = synthetic.with_destination_pricing(
        stays, dimensions.destinations(spark, data_dir)
    )
    priced = synthetic.with_list_prices(enriched)
    return priced.select(
        *output_cols, "is_peak", "list_price_per_night", "list_total_price"
    )


def price_realization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of actual revenue to list revenue per destination and season."""
    return booking_reports.price_realization(price_stays(spark, data_dir))


def assign_weighted(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign each reservation ID a destination, nationality and party size by weighted sampling."""
    return synthetic.assign_market(
        _reservation_ids(spark, data_dir),
        _draws(seed),
        dimensions.destinations(spark, data_dir),
        dimensions.nationalities(spark, data_dir),
    )


def sample_uniform(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Sample a date and client ID uniformly for each reservation ID."""
    ids = _reservation_ids(spark, data_dir)
    rng = _draws(seed)
    return ids.withColumns(
        {
            "drawn_date": rng.day("day", FIRST_DAY, LAST_DAY),
            "drawn_client_id": synthetic.draw_client_id(
                rng, ids.agg(F.count("*")).scalar()
            ),
        }
    )


def sample_seasonal_date(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Sample travel dates weighted towards peak months for reservations with known destinations."""
    reservations = inputs.reservations(spark, data_dir, "reservation_id", "destination")
    matched = synthetic.with_destination_pricing(
        reservations, dimensions.destinations(spark, data_dir), "inner"
    )
    peak_months = F.col("peak_months")
    sampled_date = _draws(seed).seasonal_day(
        "travel_date", FIRST_DAY, LAST_DAY, peak_months
    )
    is_peak = pricing.is_peak(F.col("drawn_date"), peak_months)
    return matched.withColumn("drawn_date", sampled_date).select(
        "reservation_id", "destination", "drawn_date", is_peak.alias("is_peak")
    )


def sample_distribution(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Sample a lead time, stay length, age and price noise for each reservation."""
    reservations = inputs.reservations(spark, data_dir, "reservation_id", "travel_date")
    rng = _draws(seed)
    return reservations.withColumn(
        "drawn_lead_days", synthetic.draw_lead_days(rng)
    ).withColumns(
        {
            "drawn_booking_date": F.date_sub("travel_date", "drawn_lead_days"),
            "drawn_nights": synthetic.draw_nights(rng),
            "drawn_age": synthetic.draw_age(rng),
            "price_noise": synthetic.draw_price_noise(rng),
        }
    )


def synthesize_reservations(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Generate bookings with the feed's row count and dimension tables but no real client data."""
    row_count = feeds.read_feed(spark, data_dir, feeds.RESERVATIONS).count()
    destinations = dimensions.destinations(spark, data_dir)
    nationalities = dimensions.nationalities(spark, data_dir)
    return synthetic.synthesize_reservations(
        row_count, destinations, nationalities, seed=seed
    )


def _draws(seed: int) -> Draws:
    return Draws(F.col("reservation_id"), seed)


def _reservation_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = feeds.read_feed(spark, data_dir, feeds.RESERVATIONS)
    return raw.select("reservation_id").filter(F.col("reservation_id") != "").distinct()
