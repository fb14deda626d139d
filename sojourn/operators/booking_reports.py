"""Reports on the curated reservations.

Every report aggregates before it ranks, joins or explodes. Downstream window partitions hold one
row per month or per rank, regardless of how many reservations a destination or client has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sojourn.functions.columns import is_finite
from sojourn.functions.dates import MAX_EPOCH_DAY, month_number, month_start
from sojourn.operators.ordering import with_running_total

PACE_DAYS = (0, 7, 30, 60, 90, 180)
# Stays are split into calendar blocks of this many days before being exploded into nights.
BLOCK_DAYS = 64


def reservations_by_destination(reservations: DataFrame) -> DataFrame:
    """Count reservations per destination."""
    return reservations.groupBy("destination").agg(F.count("*").alias("reservations"))


def rank_destinations(reservations: DataFrame) -> DataFrame:
    """Rank destinations by descending reservation count, then name, as a 1-based ``list_no``."""
    counts = reservations_by_destination(reservations)
    order_by = [F.desc("reservations"), F.asc("destination")]
    ranked = with_running_total(counts, "list_no", F.lit(1), order_by)
    return ranked.withColumn("list_no", F.col("list_no").cast("int"))


def revenue_rollup(reservations: DataFrame) -> DataFrame:
    """Roll up reservations, nights and revenue by destination, arrival year and arrival month.

    ``grain`` distinguishes subtotal rows from groups with a null travel date.
    """
    dimensions = ("destination", "travel_year", "travel_month")
    measures = ("reservations", "nights", "revenue")
    monthly_totals = reservations.groupBy(
        "destination",
        F.year("travel_date").alias("travel_year"),
        F.month("travel_date").alias("travel_month"),
    ).agg(
        F.count("*").alias("reservations"),
        F.sum("duration_nights").alias("nights"),
        F.sum("total_price").alias("revenue"),
    )
    grain = (
        F.when(F.grouping("destination") == 1, "all")
        .when(F.grouping("travel_year") == 1, "destination")
        .when(F.grouping("travel_month") == 1, "year")
        .otherwise("month")
    )
    return (
        monthly_totals.rollup(*dimensions)
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in measures))
        .select("grain", *dimensions, *measures)
        .withColumn("revenue_per_night", F.col("revenue") / F.col("nights"))
    )


def nightly_occupancy(reservations: DataFrame) -> DataFrame:
    """Aggregate stays, guests, arrivals and revenue per destination and occupied night.

    A stay's price is allocated evenly across its nights. Stays with the same arrival date and
    duration are pre-aggregated, so nights are exploded once per group rather than per reservation.
    Each stay is split across the calendar blocks it overlaps, capped at the end of year 9999, and
    repartitioned by destination and block. This handles stays of any length.
    """
    nights = F.col("duration_nights")
    block_start = F.col("block")
    first_day = F.unix_date("travel_date")
    last_day = F.least(
        first_day.cast("bigint") + nights - 1, F.lit(MAX_EPOCH_DAY)
    ).cast("int")
    block_starts = F.sequence(
        first_day - F.pmod(first_day, F.lit(BLOCK_DAYS)), last_day, F.lit(BLOCK_DAYS)
    )
    days = F.sequence(
        F.greatest(first_day, block_start),
        F.least(last_day, block_start + BLOCK_DAYS - 1),
    )
    stay_totals = (
        reservations.filter(F.col("travel_date").isNotNull())
        .groupBy("destination", "travel_date", nights)
        .agg(
            F.count("*").alias("stays"),
            F.sum("n_travelers").alias("guests"),
            F.sum(F.col("total_price") / nights).alias("revenue"),
        )
    )
    return (
        stay_totals.withColumn("block", F.explode(block_starts))
        .repartition("destination", block_start)
        .withColumn("day", F.explode(days))
        .groupBy(
            "destination", block_start, F.date_from_unix_date("day").alias("night")
        )
        .agg(
            F.sum("stays").alias("stays"),
            F.sum("guests").alias("guests"),
            F.sum(F.when(F.col("day") == first_day, F.col("stays")).otherwise(0)).alias(
                "arrivals"
            ),
            F.sum("revenue").alias("revenue"),
        )
        .drop("block")
    )


def booking_pace(
    reservations: DataFrame, days_before: Sequence[int] = PACE_DAYS
) -> DataFrame:
    """Count bookings made by each cutoff before a travel month starts, with prior-year counts."""
    dated = reservations.dropna(subset=["booking_date", "travel_date"]).withColumn(
        "ds", month_start("travel_date")
    )
    lead_days = F.datediff("ds", "booking_date")
    monthly_counts = dated.groupBy("destination", "ds").agg(
        F.array(*(F.count_if(lead_days >= days) for days in days_before)).alias(
            "booked"
        ),
        F.count("*").alias("final_count"),
    )
    month_window = Window.partitionBy("destination").orderBy(month_number("ds"))
    prior_year_window = month_window.rangeBetween(-12, -12)
    return (
        monthly_counts.withColumn(
            "booked_last_year", F.first("booked").over(prior_year_window)
        )
        .select(
            "*", F.posexplode(F.lit(list(days_before))).alias("place", "days_before")
        )
        .select(
            "destination",
            "ds",
            "days_before",
            F.get("booked", "place").alias("on_books"),
            "final_count",
            F.get("booked_last_year", "place").alias("on_books_last_year"),
        )
    )


def top_source_markets(reservations: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top nationalities by bookings per destination and travel year, with market share.

    The yearly total is ranked with the nationalities and always sorts first. This lets Spark apply
    the per-group limit before the shuffle while retaining the total needed for the share.
    """
    group_keys = ["destination", "travel_year"]
    markets = (
        reservations.dropna(subset=["travel_date", "nationality"])
        .withColumn("travel_year", F.year("travel_date"))
        .groupingSets(
            [[*group_keys, "nationality"], group_keys], *group_keys, "nationality"
        )
        .agg(F.count("*").alias("reservations"), F.sum("total_price").alias("revenue"))
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("reservations"), F.asc_nulls_first("nationality")
    )
    top_markets = markets.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_n + 1
    )
    return top_markets.select(
        *group_keys,
        (F.col("place") - 1).alias("market_rank"),
        "nationality",
        "reservations",
        "revenue",
        (F.col("reservations") / F.first("reservations").over(rank_window)).alias(
            "market_share"
        ),
    ).filter(F.col("market_rank") > 0)


def price_realization(priced_reservations: DataFrame) -> DataFrame:
    """Compare actual revenue with list-price revenue per destination, for peak and off-peak.

    Reservations with no list price or a non-finite total price are excluded.
    """
    return (
        priced_reservations.filter(
            F.col("list_total_price").isNotNull() & is_finite(F.col("total_price"))
        )
        .groupBy("destination", "is_peak")
        .agg(
            F.count("*").alias("reservations"),
            F.count_if(F.col("total_price") < F.col("list_total_price")).alias(
                "below_list"
            ),
            F.sum("total_price").alias("revenue"),
            F.sum("list_total_price").alias("list_revenue"),
        )
        .withColumn("realization", F.try_divide("revenue", "list_revenue"))
    )


def cohort_retention(reservations: DataFrame) -> DataFrame:
    """Compute monthly client retention, with cohorts defined by first booking month."""
    client_months = (
        reservations.dropna(subset=["client_id", "booking_date"])
        .groupBy("client_id", month_start("booking_date").alias("month"))
        .agg(F.count("*").alias("reservations"), F.sum("total_price").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("client_id"))
        )
    )
    months_since = month_number("month") - month_number("cohort_month")
    activity = client_months.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(
        F.count("*").alias("active_clients"),
        F.sum("reservations").alias("reservations"),
        F.sum("revenue").alias("revenue"),
    )
    # The whole cohort is active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_clients").over(Window.partitionBy("cohort_month"))
    return activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_clients",
        "reservations",
        "revenue",
        (F.col("active_clients") / cohort_size).alias("retention"),
    )
