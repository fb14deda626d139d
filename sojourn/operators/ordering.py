"""Global running totals that avoid shuffling all rows into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sojourn import scratch
from sojourn.functions.literals import nested_literal


def with_running_total(
    df: DataFrame, output_col: str, amount: Column, order_by: Sequence[Column]
) -> DataFrame:
    """Add the inclusive cumulative sum of an integer ``amount`` as ``output_col``.

    Rows that tie on ``order_by`` get the same total. The data is range-partitioned and then
    checkpointed, because range bounds are sampled and must not change between the two passes.
    One subtotal per partition is collected, and each partition is offset by those before it.
    """
    partitioned = scratch.checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    subtotals = dict(partitioned.groupBy("_range").agg(F.sum(amount)).collect())
    preceding_subtotals = (
        subtotals.get(partition_id) or 0
        for partition_id in range(max(subtotals, default=0))
    )
    offsets = nested_literal(
        list(accumulate(preceding_subtotals, initial=0)), "array<bigint>"
    )
    local_total = F.sum(amount).over(Window.partitionBy("_range").orderBy(*order_by))
    return partitioned.withColumn(
        output_col, F.get(offsets, "_range") + local_total
    ).drop("_range")
