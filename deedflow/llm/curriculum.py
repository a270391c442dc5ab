"""Mixing sources to target weights that change over training.

Each source has a weight for every moment of training, given by its values at
a few points and straight lines between them.  The area under that line is the
source's share of the tokens.  A document's place in the running total of its
source's tokens is turned back into the moment at which the schedule has asked
for that many tokens, and documents are range-sorted by that moment.  A source
smaller than its target is read again, up to a limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.loads import write
from ..session import run_dir
from ..sources.tables import read_table
from .expressions import let, words
from .running import ordered_hash, running_total

MOST_READS = 3
# Schedules by a source's place in code-point order, repeating: weight at the
# start, middle and end of training.  Their areas are 1, 2 and 3.
SCHEDULES = [
    [(0.0, 1.0), (0.5, 1.0), (1.0, 1.0)],
    [(0.0, 3.0), (0.5, 2.0), (1.0, 1.0)],
    [(0.0, 1.5), (0.5, 3.0), (1.0, 4.5)],
]


def area(points: list[tuple[float, float]]) -> float:
    """Area under a schedule: the source's weight."""
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(points, points[1:]))


def _schedule_column(schedules: list[list[tuple[float, float]]]) -> Column:
    """Schedules as an array of pieces: start, length, weight, slope and area before the piece."""
    all_pieces = []
    for points in schedules:
        before, pieces = 0.0, []
        for (t0, w0), (t1, w1) in zip(points, points[1:]):
            pieces.append(F.struct(*[F.lit(float(v)).alias(k) for k, v in {
                "start": t0, "weight": w0, "slope": (w1 - w0) / (t1 - t0), "before": before}.items()]))
            before += (t1 - t0) * (w0 + w1) / 2
        all_pieces.append(F.array(*pieces))
    return F.array(*all_pieces)


def source_targets(sizes: DataFrame, schedules: list, most_reads: int = MOST_READS) -> DataFrame:
    """Tokens to take from each source of ``sizes(source, source_size)``.

    All tokens are shared out by weight.  No source is asked for more than
    ``most_reads`` times its size; what it cannot give is shared by weight
    among the rest.  Ordered by how soon a source reaches that limit, the
    common level is found from running sums over the sources.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weights = F.array(*[F.lit(float(area(s))) for s in schedules])
    limit = F.col("source_size") * most_reads
    soonest = Window.orderBy("limit_level", "place")
    upto, after = soonest.rowsBetween(Window.unboundedPreceding, -1), soonest.rowsBetween(0, Window.unboundedFollowing)
    ranked = sizes.withColumn("place", place).withColumn("weight", F.get(weights, F.col("place") % len(schedules)))
    levels = ranked.withColumn("limit_level", limit / F.col("weight")).withColumn(
        "level", (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(upto), F.lit(0)))
        / F.sum("weight").over(after))
    # The level counts from the first source that stays below its limit.
    common = F.min(F.when(F.col("level") <= F.col("limit_level"), F.struct("limit_level", "place", "level"))).over(Window.partitionBy())
    return levels.withColumn("common", common["level"]).select(
        "source", "source_size", "place", F.least(limit, F.col("weight") * F.coalesce("common", F.lit(0.0))).cast("double").alias("target"))


def moment_of(share: Column, pieces: Column) -> Column:
    """Moment of training, 0 to 1, by which a schedule has asked for ``share`` of its area."""
    def invert(piece: Column) -> Column:
        rest = F.greatest(share - piece["before"], F.lit(0.0))
        root = F.sqrt(F.greatest(piece["weight"] * piece["weight"] + 2 * piece["slope"] * rest, F.lit(0.0)))
        return piece["start"] + F.coalesce(F.try_divide(2 * rest, piece["weight"] + root), F.lit(0.0))

    return let(F.element_at(F.filter(pieces, lambda p: (p["before"] <= share) | (p["before"] == 0)), -1), invert)


def plan_reads(docs: DataFrame, out_dir: str, schedules: list = SCHEDULES, most_reads: int = MOST_READS) -> DataFrame:
    """One row per document with the tokens taken from it and its moments of training.

    Size is the number of words; a null text has none and is never taken.
    Documents of a null source form the last source.  ``reads`` lists, per read,
    the moment and the words taken; the read that meets the source's target is
    cut there, so each source gives its target to the word.  ``moment`` is the
    first read's, and 2 for an untaken document.  Equal rows are interchangeable.
    """
    rows = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"),
                       ordered_hash("doc_id", "source", "text").alias("_order"))
    rows = write(rows, f"{out_dir}/sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = write(source_targets(totals, schedules, most_reads), f"{out_dir}/targets").withColumnRenamed("source", "_source")
    placed = running_total(rows, "source", "_order", "size", "_before").join(
        targets, F.col("source").eqNullSafe(F.col("_source")))
    pieces = F.get(_schedule_column(schedules), F.col("place") % len(schedules))
    weight = F.get(F.array(*[F.lit(float(area(s))) for s in schedules]), F.col("place") % len(schedules))
    asked = F.round("target").cast("long")
    reads = F.transform(F.sequence(F.lit(0), F.lit(most_reads - 1)), lambda i: F.struct(
        (i * F.col("source_size") + F.col("_before")).alias("at"),
        F.greatest(F.lit(0), F.least(F.col("size"), asked - i * F.col("source_size") - F.col("_before"))).alias("words")))
    reads = F.transform(F.filter(reads, lambda r: r["words"] > 0), lambda r: F.struct(
        moment_of((r["at"] + r["words"] / 2) / F.col("target") * weight, pieces).alias("moment"), r["words"].alias("words")))
    mixed = placed.select(
        "doc_id", "source", "size", "source_size", "target", reads.alias("reads"), "_order",
    ).withColumn("taken", F.aggregate("reads", F.lit(0).cast("long"), lambda total, r: total + r["words"])).withColumn(
        "moment", F.coalesce(F.get("reads", F.lit(0))["moment"], F.lit(2.0)))
    return write(mixed, f"{out_dir}/mixed")


def mix_sources(docs: DataFrame, out_dir: str, schedules: list = SCHEDULES, most_reads: int = MOST_READS) -> DataFrame:
    """The rows of ``plan_reads``, range-sorted by their first moment of training."""
    return plan_reads(docs, out_dir, schedules, most_reads).repartitionByRange("moment", "_order").sortWithinPartitions("moment", "_order")


def mixed_documents(docs: DataFrame, out_dir: str, schedules: list = SCHEDULES, most_reads: int = MOST_READS) -> DataFrame:
    """The documents in training order, columns unchanged, one row per read.

    Documents stay whole: a read that takes less than half of one is left out,
    so a source differs from its target by at most half a document.  Texts
    without words have no tokens to train on and are left out.
    """
    plan = plan_reads(docs, out_dir, schedules, most_reads)
    reads = F.filter("reads", lambda r: 2 * r["words"] >= F.col("size"))
    key = ["doc_id", "source", "_order"]
    plan = plan.select(*key, F.transform(reads, lambda r: r["moment"]).alias("moments")).where(F.size("moments") > 0).groupBy(*key).agg(
        F.flatten(F.collect_list("moments")).alias("_moments"), F.count(F.lit(1)).alias("_rows"))
    plan = write(plan.select(F.col("_order").alias("_key"), "_moments", "_rows"), f"{out_dir}/reads")
    # Equal rows share their reads: one of them stands for all.
    single, equal = plan.where("_rows = 1"), plan.where("_rows > 1")
    # The documents' own columns stay packed, so none can clash with those added here.
    rows = docs.select(F.struct("*").alias("document"), ordered_hash("doc_id", "source", "text").alias("_order"))
    once = rows.join(single, F.col("_order") == F.col("_key"))
    again = rows.join(equal, F.col("_order") == F.col("_key")).dropDuplicates(["_order"])
    spread = once.unionByName(again).withColumn("_moment", F.explode("_moments"))
    return spread.repartitionByRange("_moment", "_order").sortWithinPartitions("_moment", "_order").select("document.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed by the standing schedules."""
    return mix_sources(read_table(spark, data_dir, "documents"), run_dir(spark, "mix")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", F.when(F.col("taken") > 0, F.col("moment")).alias("moment"))
