"""Range joins without a nested loop: intervals are dealt into bins, and points meet them by equality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for a missing bound; half the range of a long, so that lengths fit too.
FAR = 2 ** 61


def join_range(points: DataFrame, intervals: DataFrame, on: Sequence[str], point: str | Column, low: str | Column, high: str | Column) -> DataFrame:
    """Each row of `points` with every row of `intervals` that has the same `on` columns and low <= point <= high.

    Bounds are whole numbers below 2**61 in size (for dates, take `unix_date`); a null bound is open, a null
    point meets nothing. Other columns must have different names on either side.

    An interval's bins are as wide as the next power of two above its length, so it lies in one or two of
    them however long it is. A point is looked up once for each width in use, of which there are at most 62:
    only these widths are collected. Of one key, long history or not, points are thus spread over many bins.
    """
    column = lambda c: F.col(c) if isinstance(c, str) else c
    bounded = intervals.withColumn("_low", F.coalesce(column(low).cast("long"), F.lit(-FAR))) \
                       .withColumn("_high", F.coalesce(column(high).cast("long"), F.lit(FAR))).where("_low <= _high")
    binned = bounded.withColumn("_width", F.length(F.bin(F.col("_high") - F.col("_low"))))
    widths = sorted(r[0] for r in binned.select("_width").distinct().collect())
    ends = F.array_distinct(F.array(F.expr("shiftright(_low, _width)"), F.expr("shiftright(_high, _width)")))
    binned = binned.withColumn("_bin", F.explode(ends))
    looked_up = (points.withColumn("_point", column(point).cast("long")).where(F.col("_point").isNotNull())
                 .withColumn("_width", F.explode(F.array(*[F.lit(w) for w in widths]).cast("array<int>")))
                 .withColumn("_bin", F.expr("shiftright(_point, _width)")))
    met = looked_up.join(binned, [*on, "_width", "_bin"]).where(F.col("_point").between(F.col("_low"), F.col("_high")))
    return met.drop("_width", "_bin", "_point", "_low", "_high")
