"""Approximate aggregations using fixed-size sketches that can be merged across tasks and runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 registers: at most 8 KB per stored sketch and a standard error of about 0.8%.
SKETCH_BITS = 14
PERCENTILES = (10, 50, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def client_sketches(reservations: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of client ids for each destination and travel year."""
    return (
        reservations.dropna(subset=["client_id", "travel_date"])
        .groupBy("destination", F.year("travel_date").alias("travel_year"))
        .agg(
            F.count("*").alias("reservations"),
            F.hll_sketch_agg("client_id", SKETCH_BITS).alias("clients"),
        )
    )


def distinct_clients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients at each grain: destination-year, destination, year and overall."""
    grains = F.lit(["destination_year", "destination", "year", "all"])
    return (
        sketches.cube("destination", "travel_year")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("reservations").alias("reservations"),
            F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("approx_clients"),
        )
        .select("grain", "destination", "travel_year", "reservations", "approx_clients")
    )


def booking_quantiles(
    reservations: DataFrame,
    metrics: Sequence[str] = ("total_price", "lead_time_days"),
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of each metric per destination, ignoring nulls and NaN."""
    quantiles = [percentile / 100 for percentile in percentiles]
    summaries = []
    for metric in metrics:
        value = F.nanvl(F.col(metric).cast("double"), F.lit(None))
        summaries.append(
            F.struct(
                F.lit(metric).alias("metric"),
                F.count(value).alias("n_values"),
                F.percentile_approx(value, quantiles, QUANTILE_ACCURACY).alias(
                    "estimate"
                ),
            )
        )
    return (
        reservations.groupBy("destination")
        .agg(F.array(*summaries).alias("summaries"))
        .select(
            "destination", F.inline("summaries"), F.lit(list(percentiles)).alias("pct")
        )
        .filter(F.col("n_values") > 0)
        .select(
            "destination",
            "metric",
            "n_values",
            F.inline(F.arrays_zip("pct", "estimate")),
        )
        .select("destination", "metric", "pct", "n_values", "estimate")
    )
