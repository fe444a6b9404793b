"""Running aggregates over sequences too long for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running(
    rows: DataFrame,
    name: str,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    combine: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add column `name`: `value` aggregated over all preceding rows per key, null for the first.

    A plain window would send a whole file or topic partition to one task. Instead, the sequence is
    split into blocks, and `block` must be non-decreasing along `order`. Only one partial aggregate
    per block is windowed by key; the result is prepended to the next block as its initial value.

    `combine` must be associative, like sum or max. Taking the max of a struct that starts with the
    order columns returns the previous row.
    """
    rows = rows.withColumns({"_block": block, "_value": value, "_is_row": F.lit(True)})
    block_window = _before(Window.partitionBy(*keys).orderBy("_block"))
    initial_values = (
        rows.groupBy(*keys, "_block")
        .agg(combine("_value").alias("_value"))
        .withColumns(
            {"_value": combine("_value").over(block_window), "_is_row": F.lit(False)}
        )
    )
    row_window = _before(Window.partitionBy(*keys, "_block").orderBy("_is_row", *order))
    return (
        rows.unionByName(initial_values, allowMissingColumns=True)
        .withColumn(name, combine("_value").over(row_window))
        .filter("_is_row")
        .drop("_block", "_value", "_is_row")
    )


def _before(window):
    return window.rowsBetween(Window.unboundedPreceding, -1)
