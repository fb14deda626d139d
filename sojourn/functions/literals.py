"""Embed small Python values in a query plan as literals."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal that is sent to the JVM in one call, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], column_types: dict[str, str]
) -> DataFrame:
    """Inline a few rows in the query plan, so Spark knows their size and needs no Python worker."""
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in column_types.items()
    )
    records = nested_literal(
        [dict(zip(column_types, row)) for row in rows], f"array<struct<{fields}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))
