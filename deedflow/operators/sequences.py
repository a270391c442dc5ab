"""Previous-row lookups over long per-key sequences without one task per key.

``lag`` over ``Window.partitionBy(key)`` sorts every row of a key in one
task, so a parcel holding a large share of all sales becomes a straggler.
Here each key's rows are split into buckets (months of the sale date): the
previous row inside a bucket comes from a window over (key, bucket), and the
previous row of a bucket's first row is the last row of the key's latest
earlier bucket, found over a small per-(key, bucket) summary table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_row(df: DataFrame, key: str, order: str, bucket, values: Sequence[str]) -> DataFrame:
    """Add ``prev_<order>`` and ``prev_<value>`` from the row before each row.

    Rows are ordered by ``order`` (unique within a key) and ``bucket`` must
    be a non-decreasing function of ``order`` (for example the month of a date).
    """
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(key, "_bucket").orderBy(order)
    cols = [order, *values]
    b = b.withColumns({f"_in_{c}": F.lag(c).over(inner) for c in cols})
    last = b.groupBy(key, "_bucket").agg(F.max_by(F.struct(*cols), order).alias("_last"))
    outer = Window.partitionBy(key).orderBy("_bucket")
    summary = last.select(key, "_bucket", F.lag("_last").over(outer).alias("_before"))
    joined = b.join(summary, [key, "_bucket"])
    first_in_bucket = F.col(f"_in_{order}").isNull()
    out = joined.withColumns({
        f"prev_{c}": F.when(first_in_bucket, F.col(f"_before.{c}")).otherwise(F.col(f"_in_{c}")) for c in cols
    })
    return out.drop("_bucket", "_before", *[f"_in_{c}" for c in cols])
