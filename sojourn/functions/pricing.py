"""Column expressions for seasonality and stay pricing."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Demand weights for peak and off-peak months. The seasonal price multiplier is half the weight.
PEAK_WEIGHT = 3.0
OFF_PEAK_WEIGHT = 1.0
# Surcharge for each additional traveller, as a fraction of the nightly price.
EXTRA_TRAVELER_RATE = Decimal("0.15")


def is_peak(date: Column, peak_months: Column) -> Column:
    """Check whether the date is in a peak month; null if either input is null."""
    return F.array_contains(peak_months, F.month(date))


def seasonal_weight(is_peak_season: Column) -> Column:
    """Return the demand weight for a peak or off-peak day."""
    return OFF_PEAK_WEIGHT + is_peak_season.cast("int") * (
        PEAK_WEIGHT - OFF_PEAK_WEIGHT
    )


def party_size_multiplier(travelers: Column) -> Column:
    """Return a party's exact price multiplier relative to a single traveller."""
    return (1 + F.lit(EXTRA_TRAVELER_RATE) * (travelers - 1)).cast("decimal(12,2)")


def nightly_price(
    base_price: Column, is_peak_season: Column, noise: Column | float = 1.0
) -> Column:
    """Return the seasonal price per night, rounded to cents."""
    return (base_price * (seasonal_weight(is_peak_season) / 2) * noise).cast(
        "decimal(14,2)"
    )


def stay_price(nightly_rate: Column, nights: Column, travelers: Column) -> Column:
    """Return a stay's total price. Exact decimal arithmetic rounds half a cent away from zero."""
    return F.round(nightly_rate * nights * party_size_multiplier(travelers), 2)


def guest_nights() -> Column:
    """Return a reservation's nights multiplied by its traveller count, as a bigint."""
    return F.col("duration_nights").cast("bigint") * F.col("n_travelers")
