"""Quality selection by importance resampling with hashed n-gram models.

Two generative models count hashed words and word pairs: one over documents
labelled good, one over all documents.  A document's log weight is how much
more likely the first makes it than the second, per hundred tokens, so that length alone does not decide.
Documents are then drawn without replacement by adding Gumbel noise to the log
weight and keeping the largest.  How many are kept follows from labelled good
documents that the model was not fitted on: nearly all of those have to pass.

The raw model is counted over every document.  The target model and the cut use
a sample of labelled documents of a fixed size.  Either model has a fixed number
of buckets, so it is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.loads import write
from ..session import run_dir
from ..sources.tables import read_table
from .hashing import mix, text_chunks, token_hashes

BUCKETS = 1 << 16
FIT_DOCUMENTS = 20_000
# One labelled document in this many sets the cut; the others fit the model.
HELD_OUT = 4
# Share of held-out good documents that may fall below the cut.
LOST_SHARE = 0.002
# Target counts and the counts expected from the raw model both grow by this,
# so that buckets with little evidence weigh nothing.
SMOOTHING = 10.0
# Noise scale: 1 draws in proportion to the weights, less comes closer to a cut.
TEMPERATURE = 0.25

# Letters and digits form words, other marks form tokens of their own.
TOKEN_CLASS = np.full(256, 2, dtype=np.uint8)
TOKEN_CLASS[[0x20, *range(0x09, 0x0E)]] = 0
TOKEN_CLASS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
LOWER_BYTE = np.arange(256, dtype=np.uint8)
LOWER_BYTE[0x41:0x5B] += 0x20


def ngram_buckets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Buckets of each text's words (the first half) and word pairs (the second half)."""
    for _, data, offsets in text_chunks(texts):
        words, counts = token_hashes(LOWER_BYTE[data], offsets, TOKEN_CLASS)
        single = (words % np.uint64(BUCKETS)).astype(np.int64)
        pairs = (mix(words[:-1] * np.uint64(3) + words[1:]) % np.uint64(BUCKETS)).astype(np.int64) + BUCKETS
        first = 0
        for n in counts:
            yield np.concatenate([single[first:first + n], pairs[first:first + max(n - 1, 0)]])
            first += n


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(2 * BUCKETS, np.int64), np.zeros(2 * BUCKETS, np.int64)
    for batch in batches:
        for buckets, good in zip(ngram_buckets(batch.column("text")), batch.column("good").to_pylist()):
            np.add.at(raw, buckets, 1)
            if good:
                np.add.at(target, buckets, 1)
    met = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(raw[met]), pa.array(target[met])], names=["bucket", "raw", "target"])


def good_documents(labels: DataFrame, limit: int = FIT_DOCUMENTS) -> DataFrame:
    """(_good, held_out): ids labelled of good quality and not toxic, at most ``limit``, in a fixed random order."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).select(
        F.col("doc_id").alias("_good"), (F.pmod(F.xxhash64(F.lit("held out"), "doc_id"), F.lit(HELD_OUT)) == 0).alias("held_out"))


def fit_log_ratios(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """Log of target over raw probability per bucket; all zero without labelled documents."""
    fitted = F.broadcast(good.where("not held_out"))
    marked = docs.select("doc_id", "text").join(fitted, F.col("doc_id") == F.col("_good"), "left").select(
        "text", F.col("_good").isNotNull().alias("good"))
    counts = marked.mapInArrow(_count, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target"))
    raw, target = np.zeros(2 * BUCKETS), np.zeros(2 * BUCKETS)
    for bucket, n_raw, n_target in counts.collect():  # at most 2 * BUCKETS rows
        raw[bucket], target[bucket] = n_raw, n_target
    ratios = []
    for part in (slice(0, BUCKETS), slice(BUCKETS, None)):
        expected = raw[part] * (target[part].sum() / max(raw[part].sum(), 1))
        ratios.append(np.log((target[part] + SMOOTHING) / (expected + SMOOTHING)))
    return np.concatenate(ratios)


def log_weight(ratios: np.ndarray, text: str | Column = "text") -> Column:
    """A text's log weight per hundred tokens; null for a text without any token."""
    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        return pa.array([100 * float(ratios[b].mean()) if len(b) else None for b in ngram_buckets(texts)], pa.float64())

    return weigh(text)


def drawn(weight: str | Column, temperature: float = TEMPERATURE) -> Column:
    """Log weight plus Gumbel noise that depends on the document alone."""
    weight = F.col(weight) if isinstance(weight, str) else weight
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("gumbel"), "doc_id", "text"), 12) + 0.5) / float(1 << 52)
    return weight - F.log(-F.log(uniform)) * temperature


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column, to 2^-16, in three counting passes.

    Each pass counts 2^16 ranges of the range that holds it, so no more than
    that reaches the Spark driver, whatever the number of rows.
    """
    if k <= 0:
        return float("inf")
    bounded = F.greatest(F.lit(-2.0**30), F.least(F.lit(2.0**30), F.col(column)))
    keys = values.where(F.col(column).isNotNull()).select(F.floor((bounded + 2.0**31) * 65536).cast("long").alias("key"))
    prefix = 0
    for shift in (32, 16, 0):
        part = keys.where(F.shiftright("key", shift + 16) == prefix).groupBy(F.shiftright("key", shift).alias("range")).count()
        rows = sorted(part.collect(), reverse=True)
        for prefix, count in rows:
            if count >= k:
                break
            k -= count
    return prefix / 65536 - 2.0**31


def select_documents(docs: DataFrame, labels: DataFrame, out_dir: str) -> tuple[np.ndarray, float]:
    """The fitted ratios and the smallest drawn value that is kept."""
    good = write(good_documents(labels), f"{out_dir}/good")
    ratios = fit_log_ratios(docs, good)
    held_out = docs.select("doc_id", "text").join(F.broadcast(good.where("held_out")), F.col("doc_id") == F.col("_good")).select(log_weight(ratios).alias("log_weight"))
    least = held_out.agg(F.percentile("log_weight", F.lit(LOST_SHARE))).first()[0]
    weights = docs.select("doc_id", "text", log_weight(ratios).alias("log_weight")).where("log_weight is not null").select(
        "log_weight", drawn("log_weight").alias("drawn"))
    weights = write(weights, f"{out_dir}/weights")
    kept = weights if least is None else weights.where(F.col("log_weight") >= least)
    return ratios, kth_largest(weights, "drawn", kept.count())


def resample(docs: DataFrame, labels: DataFrame, out_dir: str) -> DataFrame:
    """One row per document: doc_id, log_weight and whether it is kept.

    Texts without tokens (null, empty, white space) have no weight and are not
    kept.  Rows that agree in doc_id and text are judged alike.
    """
    ratios, least = select_documents(docs, labels, out_dir)
    return docs.select("doc_id", "text", log_weight(ratios).alias("log_weight")).select(
        "doc_id", "log_weight", F.coalesce(drawn("log_weight") >= least, F.lit(False)).alias("kept"))


def keep_resampled(docs: DataFrame, labels: DataFrame, out_dir: str) -> DataFrame:
    """The documents that ``resample`` keeps, columns unchanged."""
    ratios, least = select_documents(docs, labels, out_dir)
    return docs.where(drawn(log_weight(ratios)) >= least)


def document_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents weighed against the labelled good ones."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), run_dir(spark, "importance"))
