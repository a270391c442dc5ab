"""Joins to a dimension when a few keys hold a large share of the rows.

A sort-merge join sends every row of a key to one task, so a parcel holding a
third of all sales becomes one straggler.  Here the big side's rows are
counted per key (combined map-side); a key is hot when it holds more than
``share`` of the rows, so there are fewer than ``1 / share`` hot keys at any
size.  Rows of hot keys join a broadcast copy of the dimension rows of those
keys (a bounded size, since the dimension has one row per key); all other
rows take the ordinary shuffle join.  Without hot keys it is a plain join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SHARE = 1e-3


def hot_keys(big: DataFrame, on: Sequence[str], share: float = DEFAULT_SHARE) -> DataFrame:
    """Keys of ``big`` holding more than ``share`` of its rows (fewer than 1/share keys).

    One aggregation counts the rows per key and in total.  The total is the
    largest count and the hot keys are the next ones, so no more than 1/share
    further rows need to be looked at.
    """
    counts = big.select(F.struct(*on).alias("_key")).rollup("_key").agg(F.count(F.lit(1)).alias("_n"), F.grouping("_key").alias("_total"))
    largest = counts.orderBy(F.desc("_n"), F.desc("_total")).limit(int(1 / share) + 1).collect()
    keys = [tuple(row["_key"]) for row in largest if not row["_total"] and row["_n"] > share * largest[0]["_n"]]
    return big.sparkSession.createDataFrame(keys, big.select(*on).schema)


def join_dimension(big: DataFrame, dim: DataFrame, on: Sequence[str] | str, how: str = "inner",
                   share: float = DEFAULT_SHARE, hot: DataFrame | None = None) -> DataFrame:
    """``big.join(dim, on, how)`` for a ``dim`` with one row per key, split around hot keys.

    ``hot`` may be given when hot keys are cheaper to find elsewhere (for
    example on the rows an aggregate was built from).
    """
    on = [on] if isinstance(on, str) else list(on)
    if how not in ("inner", "left"):
        raise ValueError("join_dimension supports inner and left joins")
    if hot is None:
        hot = hot_keys(big, on, share)
    if hot.isEmpty():
        return big.join(dim, on, how)
    hot = F.broadcast(hot)
    big_hot = big.join(hot, on, "left_semi")
    big_cold = big.join(hot, on, "left_anti")
    dim_hot = F.broadcast(dim.join(hot, on, "left_semi"))
    return big_hot.join(dim_hot, on, how).unionByName(big_cold.join(dim, on, how))
