"""Deterministic random sampling.

Every sample is a hash of a seed, a salt and the row's key. Unlike ``rand``, it is stable across
repartitioning and task retries. Different salts give independent samples.
"""

import datetime
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sojourn.functions import pricing
from sojourn.functions.literals import nested_literal

_MANTISSA_BITS = 52
_OFF_PEAK_PROBABILITY = pricing.OFF_PEAK_WEIGHT / pricing.PEAK_WEIGHT


@dataclass(frozen=True)
class Draws:
    """Deterministic random value generator for a key column and a seed."""

    key: Column
    seed: int

    def _bits(self, salt: str) -> Column:
        return F.xxhash64(self.key, F.xxhash64(F.lit(f"{self.seed}:{salt}")))

    def uniform(self, salt: str) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        mantissa = F.shiftrightunsigned(self._bits(salt), 64 - _MANTISSA_BITS)
        return (mantissa + 0.5) * 2.0**-_MANTISSA_BITS

    def below(self, salt: str, upper_bound: Column | int) -> Column:
        """Sample an integer from 0 to ``upper_bound - 1``."""
        return F.pmod(self._bits(salt), F.lit(upper_bound))

    def exponential(self, salt: str, mean: float) -> Column:
        """Sample from an exponential distribution."""
        return -mean * F.ln(self.uniform(salt))

    def normal(self, salt: str, mean: float, stddev: float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = F.sqrt(self.exponential(f"{salt}:radius", 2.0))
        standard_normal = radius * F.cos(math.tau * self.uniform(f"{salt}:angle"))
        # Never null. Marking it non-nullable lets Spark drop null checks that would recompute it.
        return mean + stddev * F.zeroifnull(standard_normal)

    def day(
        self, salt: str, start_date: datetime.date, end_date: datetime.date
    ) -> Column:
        """Sample a date from ``start_date`` to ``end_date`` inclusive."""
        return F.date_add(
            F.lit(start_date),
            self.below(salt, (end_date - start_date).days + 1).cast("int"),
        )

    def seasonal_day(
        self,
        salt: str,
        start_date: datetime.date,
        end_date: datetime.date,
        peak_months: Column,
        max_attempts: int = 5,
    ) -> Column:
        """Sample a date weighted towards the peak months, using rejection sampling.

        Each candidate is accepted in proportion to its seasonal weight, so peak dates always pass.
        Falls back to the last candidate if all earlier ones are rejected.
        """
        candidates = [
            self.day(f"{salt}:{attempt}", start_date, end_date)
            for attempt in range(max_attempts)
        ]
        accepted = []
        for attempt, day in enumerate(candidates[:-1]):
            accept_off_peak = (
                self.uniform(f"{salt}:{attempt}:accept") < _OFF_PEAK_PROBABILITY
            )
            accepted.append(
                F.when(accept_off_peak | pricing.is_peak(day, peak_months), day)
            )
        return F.coalesce(*accepted, candidates[-1])

    def choice(
        self, salt: str, weights: Mapping[str | int, int], data_type: str
    ) -> Column:
        """Sample a value in proportion to small integer weights; null if no weight is positive.

        Samples uniformly from a lookup array that repeats each sorted value's index by its weight.
        """
        values = sorted(weights)
        weighted_indices = [
            index for index, value in enumerate(values) for _ in range(weights[value])
        ]
        position = self.below(salt, max(len(weighted_indices), 1)).cast("int")
        value_index = F.get(nested_literal(weighted_indices, "array<int>"), position)
        return F.get(nested_literal(values, f"array<{data_type}>"), value_index)


def clip_to_int(number: Column, lower_bound: int, upper_bound: int) -> Column:
    """Clip a number to a range and truncate it to an integer. Nulls are preserved."""
    clipped = F.least(F.greatest(number, F.lit(lower_bound)), F.lit(upper_bound))
    return F.when(number.isNotNull(), clipped.cast("int"))
