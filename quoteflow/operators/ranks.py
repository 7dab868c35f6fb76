"""Exact ranks and percentiles of large groups, from counts per distinct value.

Rows are counted by value first, so equal values are one row from then on.
Running counts are taken within narrow ranges of values and carried between
the ranges: no group is one task, and no buffer holds a group's values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_DOUBLING = 64
PAST_ALL = 1 << 40  # above the range of any finite number


def _range_of(value: Column) -> Column:
    """Number of the range that holds ``value``, ascending with it; NaN comes last, as in Spark's order."""
    size = F.floor((F.log2(F.abs(value)) + 1100) * RANGES_PER_DOUBLING)
    return (
        F.when(F.isnan(value) | (value == math.inf), PAST_ALL)
        .when(value == -math.inf, -PAST_ALL)
        .when(value > 0, size)
        .when(value < 0, -size)
        .otherwise(0)
    )


def smaller_share(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group and distinct ``value``: ``smaller`` of the group's ``total`` rows have less. Null values don't count."""
    keys = list(keys)
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("n"))
    counts = counts.withColumn("range", _range_of(F.col(value).cast("double")))
    ranges = counts.groupBy(*keys, "range").agg(F.sum("n").alias("n"))
    lower = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    below, total = F.coalesce(F.sum("n").over(lower), F.lit(0)), F.sum("n").over(Window.partitionBy(*keys))
    ranges = ranges.select(*keys, "range", below.alias("below"), total.alias("total"))
    less = Window.partitionBy(*keys, "range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    within = counts.withColumn("less", F.coalesce(F.sum("n").over(less), F.lit(0)))
    return within.join(ranges, [*keys, "range"]).select(*keys, value, (F.col("below") + F.col("less")).alias("smaller"), "total")


def exact_percentiles(rows: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """The percentiles ``q`` of ``value`` in each group, interpolated between neighbouring rows.

    Same results as Spark's ``percentile``. Groups without a value have no row.
    """
    ranked = smaller_share(rows, keys, value)

    def row_at(rank: Column) -> Column:
        return F.max(F.when(F.col("smaller") <= rank, F.col(value).cast("double")))

    found = []
    for p in probs:
        place = (F.col("total") - 1) * F.lit(float(p))
        low, high, part = row_at(F.floor(place)), row_at(F.ceil(place)), F.max(place - F.floor(place))
        found.append(F.when(low == high, low).otherwise(low * (1 - part) + high * part))
    return ranked.groupBy(*keys).agg(F.array(*found).alias("q"))
