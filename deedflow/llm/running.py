"""Running totals within groups of any size.

A window over one group sends the whole group to one task.  Here each group is
cut into ranges of a hash of its rows; ranges are summed first, the sums are
added up per group, and rows are only ordered inside their range.  The number
of ranges is the square root of the row count, so neither a range nor the list
of ranges grows faster than that.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_hash(*cols: str | Column) -> Column:
    """A non-negative 62-bit hash that gives rows a fixed, mixed order."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 2)


def running_total(rows: DataFrame, group: str, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of ``group`` that come earlier.

    ``rows`` should be a written table, since it is read three times.
    ``order`` is an ``ordered_hash``; rows that agree in it are equal in every
    column it was taken over, so their order among themselves does not matter.
    Null groups form a group of their own.
    """
    ranges = max(1, math.isqrt(rows.count()))
    cut = F.floor(F.shiftrightunsigned(F.col(order), 31) * F.lit(ranges) / F.lit(1 << 31)).cast("int")
    rows = rows.withColumn("_range", cut)
    earlier = Window.orderBy("_range").partitionBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        rows.groupBy(F.col(group).alias("_group"), "_range").agg(F.sum(value).alias("_sum"))
        .select(F.col("_group"), F.col("_range").alias("_cut"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_outside"))
    )
    inside = Window.partitionBy(group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(before, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_cut")))
        .withColumn(out, F.col("_outside") + F.col("_inside"))
        .drop("_group", "_cut", "_range", "_outside", "_inside")
    )
