"""General-purpose column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name for Spark, since CSV headers may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def with_pushdown_barrier(expr: Column) -> Column:
    """Return the same value behind a predicate pushdown barrier. Use as a top-level column only.

    To push a filter down, Spark inlines a column's expression at every reference, even inside
    a loop over an array. It cannot push the filter below a generator, here a one-element explode.
    """
    return F.explode(F.array(expr))


def is_finite(number: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(number) < math.inf


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
