"""Running totals within a key, without gathering a key's rows in one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spread_for(rows: int) -> int:
    """Ranges per key so that neither the ranges nor the rows in one exceed about sqrt(rows)."""
    return max(16, math.isqrt(max(rows, 1)))


def running_total(
    df: DataFrame, keys: list[str], place: Column, ties: list[str], value: Column, spread: int, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one within ``keys``.

    Rows are ordered by ``place`` (a 64-bit hash, evenly spread) and then ``ties``,
    which must make the order total; the key columns must not be null.  Each key is
    cut into ``spread`` ranges of ``place``, and the sums of earlier ranges are added
    to the running sum inside a range.  A key that holds a third of all rows still
    spreads over many tasks.
    """
    width = 2**64 // spread + 1
    placed = df.withColumns({"_place": place, "_value": value.cast("long")})
    # Arithmetic shift first: the range number is floor((place + 2^63) / width) without leaving 64 bits.
    placed = placed.withColumn(
        "_range", F.floor((F.shiftright("_place", 11) + F.lit(2**52)) / F.lit(width / 2048)).cast("int")
    )
    before = Window.unboundedPreceding, -1
    sums = (
        placed.groupBy(*keys, "_range")
        .agg(F.sum("_value").alias("_sum"))
        .select(
            *keys,
            "_range",
            F.coalesce(F.sum("_sum").over(Window.partitionBy(*keys).orderBy("_range").rowsBetween(*before)), F.lit(0))
            .alias("_earlier"),
        )
    )
    inside = Window.partitionBy(*keys, "_range").orderBy("_place", *ties).rowsBetween(*before)
    return (
        placed.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .join(sums, [*keys, "_range"])
        .withColumn(name, F.col("_earlier") + F.col("_inside"))
        .select(*df.columns, name)
    )
