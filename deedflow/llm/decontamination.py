"""Benchmark text inside documents, found by a prefix-filtered set join.

A benchmark item is cut into windows of 13 words, and each window into
shingles of five.  A document that holds a window holds all of its shingles, so
it is enough to look for one: the one that fewest windows share, since required
overlap minus one shingles may be left out of the join under any fixed order.  A hit fixes where the
window would start; the length and position bounds are checked, and then the
words themselves are compared.

The windows are broadcast in blocks of a fixed size, so the memory per task
does not depend on how many benchmarks are checked.  Each block reads the
documents once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.loads import write
from ..session import run_dir
from ..sources.tables import read_table
from .expressions import ascii_lower, positions

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
# Windows per broadcast: about 200 bytes each.
BLOCK_WINDOWS = 200_000
# What separates words once A to Z are lower-cased: ASCII other than letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def content_words(text: Column) -> Column:
    """Lower-cased words of letters and digits; none for a null text."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def with_shingles(rows: DataFrame, words: str, widths: list[int]) -> DataFrame:
    """Each row once per word ``at`` and width, with the hash of the ``shingle`` of that many words from there.

    Shingles that start too close to the end are cut short.
    """
    hashes = [F.xxhash64(*[F.get(words, F.col("at") + k) for k in range(width)]) for width in widths]
    shingle = hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes))
    return rows.select("*", F.posexplode(words).alias("at", "_word")).select("*", shingle.alias("shingle")).drop("_word")


def item_windows(benchmark: DataFrame) -> DataFrame:
    """(window, item_id, tokens) for each item's windows; a short item is one window, an empty one has none."""
    items = benchmark.select("item_id", content_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = positions(0, F.greatest(F.size("words") - WINDOW_WORDS, F.lit(0)))
    return items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i + 1, WINDOW_WORDS))).alias("tokens")).distinct(
    ).select(F.xxhash64("tokens").alias("window"), "item_id", "tokens")


def find_windows(docs: DataFrame, windows: DataFrame, out_dir: str, block: int = BLOCK_WINDOWS) -> DataFrame:
    """(doc_id, text_key, window, start, length) of every place where a document holds a window."""
    distinct = windows.select("window", "tokens", F.size("tokens").alias("length")).distinct()
    distinct = distinct.withColumn("width", F.least("length", F.lit(SHINGLE_WORDS)))
    # At most SHINGLE_WORDS different widths, one unless there are very short items.
    widths = sorted(r.width for r in distinct.select("width").distinct().collect())
    if not widths:
        return write(docs.sparkSession.createDataFrame([], "doc_id long, text_key long, window long, start int, length int"), f"{out_dir}/found")
    parts = reduce(DataFrame.unionByName, [with_shingles(distinct.where(F.col("width") == w), "tokens", [w]) for w in widths])
    parts = write(parts.where(F.col("at") + F.col("width") <= F.col("length")).drop("width"), f"{out_dir}/shingles")
    read = docs.select("doc_id", F.xxhash64("text").alias("text_key"), content_words(F.col("text")).alias("words"))
    held = with_shingles(read, "words", widths)

    rarity = parts.groupBy("shingle").agg(F.count_distinct("window").alias("windows"))
    rarest = parts.join(rarity, "shingle").groupBy("window").agg(
        F.min(F.struct("windows", "shingle", "at", "tokens", "length")).alias("r")
    ).select("window", "r.shingle", F.col("r.at").alias("offset"), "r.tokens", "r.length")
    rarest = write(rarest, f"{out_dir}/rarest")
    blocks = range(max(1, -(-rarest.count() // block)))
    in_block = lambda b: F.pmod("window", F.lit(len(blocks))) == b
    found = reduce(DataFrame.unionByName, [
        held.join(
            F.broadcast(rarest.where(in_block(b)).withColumnRenamed("shingle", "wanted")),
            (F.col("shingle") == F.col("wanted")) & (F.col("at") >= F.col("offset"))
            & (F.col("at") - F.col("offset") + F.col("length") <= F.size("words"))
            & (F.slice("words", F.greatest(F.col("at") - F.col("offset"), F.lit(0)) + 1, F.col("length")) == F.col("tokens")),
        ).select("doc_id", "text_key", "window", (F.col("at") - F.col("offset")).alias("start"), "length") for b in blocks])
    return write(found, f"{out_dir}/found")


def contamination(docs: DataFrame, benchmark: DataFrame, out_dir: str) -> DataFrame:
    """Per document that holds any window: words hit, items found and their digest.

    Keyed by doc_id and a hash of the text, so documents sharing an id stay
    apart and repeated rows count once.  Words under several windows count once.
    """
    windows = write(item_windows(benchmark), f"{out_dir}/windows")
    found = find_windows(docs, windows, out_dir)
    key = ["doc_id", "text_key"]
    spans = found.groupBy(*key, "start").agg(F.max(F.col("start") + F.col("length")).alias("end"))
    earlier = Window.partitionBy(*key).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    hits = spans.withColumn("done", F.coalesce(F.max("end").over(earlier), F.lit(0))).groupBy(*key).agg(
        F.sum(F.greatest(F.col("end") - F.greatest("start", "done"), F.lit(0))).cast("long").alias("n_hit"))
    items = found.select(*key, "window").distinct().join(windows.select("window", "item_id"), "window").groupBy(*key).agg(
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return hits.join(items, hits["doc_id"].eqNullSafe(items["doc_id"]) & (hits["text_key"] == items["text_key"]), "left").select(
        hits["doc_id"], hits["text_key"], "n_hit", F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty lies in benchmark text."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def with_contamination(docs: DataFrame, benchmark: DataFrame, out_dir: str) -> DataFrame:
    """One row per document: words, words hit, items found and the verdict.

    Null and empty texts have no words and are never contaminated; without
    benchmark items nothing is.
    """
    hits = write(contamination(docs, benchmark, out_dir), f"{out_dir}/hits").withColumnsRenamed({"doc_id": "_doc", "text_key": "_key"})
    n_words = F.size(content_words(F.col("text"))).cast("long")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), n_words.alias("n_words"))
    found = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return rows.join(hits, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key")), "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(found).cast("long").alias("n_items"),
        F.sha2(F.array_join(found, ","), 256).alias("items_sha256"), is_contaminated(n_hit, F.col("n_words")).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, out_dir: str) -> DataFrame:
    """The documents, columns unchanged, without those that are contaminated."""
    hits = contamination(docs, benchmark, out_dir).select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), "n_hit")
    hits = write(hits, f"{out_dir}/hits")
    n_words = F.size(content_words(docs["text"]))
    same = docs["doc_id"].eqNullSafe(hits["_doc"]) & (F.xxhash64(docs["text"]) == hits["_key"])
    return docs.join(hits, same & is_contaminated(hits["n_hit"], n_words), "left_anti")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents checked against all benchmark items."""
    return with_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), run_dir(spark, "contamination"))
