"""Client profiles with five booking behaviour features, in raw and standardized form."""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions.columns import is_finite

# Maps each mean feature to its source column in the reservations table.
MEAN_FEATURES = {
    "avg_spend": "total_price",
    "avg_duration": "duration_nights",
    "avg_lead_time": "lead_time_days",
    "avg_travelers": "n_travelers",
}
FEATURES = ("nb_reservations", *MEAN_FEATURES)
SCALED_FEATURES = (
    "z_reservations",
    "z_spend",
    "z_duration",
    "z_lead_time",
    "z_travelers",
)
PROFILE_INPUTS = ("client_id", "reservation_id", *MEAN_FEATURES.values())

# Means of equal values can differ due to floating-point rounding. A standard deviation this small
# relative to the mean is treated as zero.
_ROUNDING_TOLERANCE = 1e-13


def client_profiles(reservations: DataFrame) -> DataFrame:
    """Compute each client's reservation count and mean spend, duration, lead time and party size.

    All reservations with a null ``client_id`` are grouped as one client.
    """
    return reservations.groupBy("client_id").agg(
        F.count("reservation_id").alias("nb_reservations"),
        *(F.avg(source).alias(name) for name, source in MEAN_FEATURES.items()),
    )


def has_finite_features() -> Column:
    """Return whether all of a profile's features are finite. Only such clients are segmented."""
    return reduce(and_, (is_finite(F.col(name)) for name in FEATURES))


@dataclass(frozen=True)
class Scaling:
    """Per-feature means and sample standard deviations for z-score standardization.

    A feature with a standard deviation of 0 is scaled to 0.
    """

    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, profiles: DataFrame) -> "Scaling":
        """Compute statistics from profiles with finite features, weighting clients equally."""
        means, stddevs = (
            profiles.filter(has_finite_features())
            .agg(
                F.array(*(F.zeroifnull(F.avg(name)) for name in FEATURES)),
                F.array(*(F.zeroifnull(F.stddev_samp(name)) for name in FEATURES)),
            )
            .first()
        )
        sanitized_stddevs = (
            stddev if abs(mean) * _ROUNDING_TOLERANCE < stddev < math.inf else 0.0
            for mean, stddev in zip(means, stddevs)
        )
        return cls(tuple(means), tuple(sanitized_stddevs))

    def z_scores(self) -> dict[str, Column]:
        """Return z-score expressions keyed by output column name. Assumes finite features."""
        return {
            scaled_name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for scaled_name, name, mean, stddev in zip(
                SCALED_FEATURES, FEATURES, self.means, self.deviations
            )
        }

    def apply(self, profiles: DataFrame) -> DataFrame:
        """Return ``client_id`` and z-scores for each profile whose features are all finite."""
        scaled = profiles.filter(has_finite_features()).withColumns(self.z_scores())
        return scaled.select("client_id", *SCALED_FEATURES)
