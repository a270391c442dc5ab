"""How the sources of a language differ in the words they use.

Words are counted without hashing them.  Each task lays its texts end to end,
takes a pointer to every word's start and sorts the pointers by the letters they
point at, eight letters at a time and only where words still agree.  Equal words
end up next to each other, and each run of them gives the documents and
occurrences per source.  Runs of all tasks are then added up.

A term's share in a source is smoothed and scaled to whole billionths, so sums
are exact and do not depend on how the work is split.  Sources are compared in
blocks, and terms in parts of a fixed size, so no task holds a whole source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.loads import write
from ..session import run_dir
from ..sources.tables import read_table

MIN_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
SCALE = 1_000_000_000

# Text sorted at once; its pointers take some 20 times as much memory.
SLICE_BYTES = 8 << 20
# Sources compared in one task, and about how many counts it gets.
BLOCK_SOURCES = 256
PART_ROWS = 200_000

BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((BYTES >= ord("A")) & (BYTES <= ord("Z")), BYTES + 32, BYTES).astype(np.uint8)
IN_WORD = (BYTES >= 0x80) | ((LOWER >= ord("a")) & (LOWER <= ord("z")))
# Keeps the first 0 to 8 letters of eight.
FIRST_LETTERS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)

COUNTED = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("documents", pa.int64()), ("n", pa.int64())])
COUNTED_SQL = "lang string, source string, term string, documents long, n long"


def word_pointers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every word; a word lies within one text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = IN_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return starts, ends - starts


def equal_runs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A number per word, the same for equal words, by sorting the pointers on eight letters after another."""
    padded = np.append(data, np.zeros(8, np.uint8))
    letters = np.ndarray(len(data) + 1, np.dtype("<u8"), padded, strides=(1,))
    run = np.zeros(len(starts), np.int64)
    agreeing, depth, used = np.arange(len(starts)), 0, 0
    while len(agreeing):
        left = lengths[agreeing] - depth
        key = letters[starts[agreeing] + depth] & FIRST_LETTERS[np.minimum(left, 8)]
        order = np.lexsort((key, run[agreeing])) if depth else np.argsort(key)
        agreeing, key, left = agreeing[order], key[order], left[order]
        before = run[agreeing]
        first = np.ones(len(key), bool)
        first[1:] = (key[1:] != key[:-1]) | (before[1:] != before[:-1])
        number = np.cumsum(first)
        run[agreeing] = used + number
        used += number[-1]
        agreeing = agreeing[(left > 8) & (np.bincount(number)[number] > 1)]
        depth += 8
    return run


def count_slice(texts: pa.Table) -> pa.RecordBatch:
    """Documents and occurrences of each term per language and source of some whole texts."""
    keys = [texts.column(c).combine_chunks().dictionary_encode() for c in ("lang", "source")]
    codes = [k.indices.to_numpy(zero_copy_only=False).astype(np.int64) for k in keys]
    # Texts of a group side by side, so that a run of equal words has its groups in order.
    group = codes[0] * (len(keys[1].dictionary) + 1) + codes[1]
    rows = np.argsort(group, kind="stable")
    text = texts.column("text").combine_chunks().cast(pa.large_binary()).take(pa.array(rows))
    offsets = np.frombuffer(text.buffers()[1], np.int64)[:len(text) + 1]
    data = LOWER[np.frombuffer(text.buffers()[2] or b"", np.uint8)[:offsets[-1]]]
    starts, lengths = word_pointers(data, offsets)
    if not len(starts):
        return pa.RecordBatch.from_pylist([], COUNTED)

    n = len(starts)
    run, at = np.divmod(np.sort(equal_runs(data, starts, lengths) * n + np.arange(n)), n)
    document = np.searchsorted(offsets, starts[at], side="right") - 1
    changed = lambda *columns: np.append(True, np.logical_or.reduce([c[1:] != c[:-1] for c in columns]))
    firsts = np.flatnonzero(changed(run, group[rows][document]))
    begin, size = starts[at[firsts]], lengths[at[firsts]]
    ends = np.append(0, np.cumsum(size))
    terms = data[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)]
    where = rows[document[firsts]]
    return pa.RecordBatch.from_arrays([
        *(k.dictionary.take(pa.array(c[where])) for k, c in zip(keys, codes)),
        pa.Array.from_buffers(pa.large_string(), len(firsts), [None, pa.py_buffer(ends), pa.py_buffer(terms)]).cast(pa.string()),
        pa.array(np.add.reduceat(changed(run, document).astype(np.int64), firsts)),
        pa.array(np.diff(firsts, append=n)),
    ], schema=COUNTED)


def _count_slices(batches: Iterator[pa.RecordBatch], slice_bytes: int) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        # Arrow batches may hold many long texts; cut them to whole texts of about a slice.
        lengths = np.cumsum(batch.column("n_bytes").to_numpy())
        start = 0
        while start < batch.num_rows:
            done = lengths[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(lengths, done + slice_bytes - size, side="right")))
            held.append(batch.slice(start, end - start))
            size += lengths[end - 1] - done
            start = end
            if size >= slice_bytes or start < batch.num_rows:
                yield count_slice(pa.Table.from_batches(held))
                held, size = [], 0
    if held:
        yield count_slice(pa.Table.from_batches(held))


def term_counts(docs: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """(lang, source, term, documents, n): documents with the term and its occurrences.

    Terms are runs of letters and non-ASCII characters with A to Z lower-cased.
    A null text, language or source counts as an empty one.
    """
    filled = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    sized = filled.withColumn("n_bytes", F.octet_length("text").cast("long"))
    return sized.mapInArrow(lambda batches: _count_slices(batches, slice_bytes), COUNTED_SQL).groupBy("lang", "source", "term").agg(
        F.sum("documents").alias("documents"), F.sum("n").alias("n"))


def share(n: str, total: str, terms: str) -> Column:
    """Smoothed share of a term in whole billionths, 1 at least; null without terms."""
    return F.expr(f"1 + CAST({SCALE} AS DECIMAL(10, 0)) * CAST({n} + {SMOOTHING} AS DECIMAL(20, 0))"
                  f" DIV NULLIF(CAST({total} + {SMOOTHING} * {terms} AS DECIMAL(20, 0)), 0)")


def _distances(key: tuple, rows: pa.Table, block: int) -> pa.Table:
    """Summed differences of all pairs of sources of two blocks over some terms.

    Rows without a term hold each source's share of a term that it lacks.
    """
    lang, left, right, _ = (k.as_py() for k in key)
    source, value = rows.column("number").to_numpy(), rows.column("share").to_numpy()
    term = rows.column("term").combine_chunks().dictionary_encode()
    lacking = term.indices.is_null().to_numpy(zero_copy_only=False)
    present = np.sort(source[lacking])
    absent = value[lacking][np.argsort(source[lacking])]
    slot = np.searchsorted(present, source[~lacking])
    at, value = term.indices.drop_null().to_numpy(), value[~lacking]
    order = np.argsort(at, kind="stable")
    at, slot, value = at[order], slot[order], value[order]
    first, second = (np.flatnonzero(present // block == b) for b in (left, right))
    total = np.zeros((len(first), len(second)), np.int64)
    n_terms = len(term.dictionary)
    for start in range(0, n_terms, block):
        here = slice(*np.searchsorted(at, [start, start + block]))
        shares = np.tile(absent, (min(block, n_terms - start), 1))
        shares[at[here] - start, slot[here]] = value[here]
        for i, s in enumerate(first):
            total[i] += np.abs(shares[:, second] - shares[:, [s]]).sum(axis=0)
    a, b = np.repeat(present[first], len(second)), np.tile(present[second], len(first))
    kept = a < b
    return pa.table({"lang": pa.array([lang] * int(kept.sum()), pa.string()), "a": a[kept], "b": b[kept], "distance": total.ravel()[kept],
                     "seen": np.full(int(kept.sum()), n_terms)})


def source_distances(shares: DataFrame, groups: DataFrame, block: int, part_rows: int) -> DataFrame:
    """(lang, source, item, value): summed share differences of every two sources of a language, both ways round."""
    parts = max(1, -(-shares.count() // part_rows))
    rows = shares.select("lang", "number", "blocks", "term", "share", F.pmod(F.xxhash64("term"), F.lit(parts)).alias("part")).unionByName(
        groups.select("lang", "number", "blocks", F.lit(None).cast("string").alias("term"), F.coalesce("absent", F.lit(0)).alias("share"),
                      F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part")))
    own = F.floor(F.col("number") / block)
    paired = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    paired = paired.withColumns({"left": F.least(own, "other"), "right": F.greatest(own, "other")}).drop("other", "blocks")
    sums = paired.groupBy("lang", "left", "right", "part").applyInArrow(
        lambda key, rows: _distances(key, rows, block), "lang string, a long, b long, distance long, seen long")
    sums = sums.groupBy("lang", "a", "b").agg(F.sum("distance").alias("distance"), F.sum("seen").alias("seen"))
    named = lambda c: groups.select("lang", F.col("number").alias(c), F.col("source").alias(f"{c}_source"), F.coalesce("absent", F.lit(0)).alias(f"{c}_absent"), "terms")
    both = sums.join(named("a"), ["lang", "a"]).join(named("b").drop("terms"), ["lang", "b"])
    # Terms that neither block has differ by the same amount each.
    value = F.col("distance") + (F.col("terms") - F.col("seen")) * F.abs(F.col("a_absent") - F.col("b_absent"))
    ways = F.array(F.struct(F.col("a_source").alias("source"), F.col("b_source").alias("item")),
                   F.struct(F.col("b_source").alias("source"), F.col("a_source").alias("item")))
    return both.select("lang", value.alias("value"), F.explode(ways).alias("w")).select("lang", "w.source", "w.item", "value")


def source_divergence(docs: DataFrame, out_dir: str, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS, *,
                      slice_bytes: int = SLICE_BYTES, block: int = BLOCK_SOURCES, part_rows: int = PART_ROWS) -> DataFrame:
    """Distances between the sources of each language, and the terms each source overuses.

    Part ``pair`` ranks the other sources of the language by their summed share
    difference over all terms that at least ``min_documents`` documents of the
    language hold.  Part ``term`` ranks the ``top`` terms that a source uses more
    than its language does.  Repeated rows count each time.  A language with one
    source has no pairs; without kept terms distances are 0.
    """
    counts = term_counts(docs, slice_bytes)
    same_term = Window.partitionBy("lang", "term")
    kept = write(
        counts.select("lang", "source", "term", "n", F.sum("documents").over(same_term).alias("documents"), F.sum("n").over(same_term).alias("lang_n"),
                      (F.min("source").over(same_term) == F.col("source")).alias("first"))
        .where(F.col("documents") >= min_documents).drop("documents"), f"{out_dir}/kept")

    sources = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("first").alias("terms"))
    groups = sources.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["total", "lang_total", "terms"])
    groups = groups.withColumns({
        "number": (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).cast("long"),
        "blocks": F.ceil(F.count(F.lit(1)).over(Window.partitionBy("lang")) / block),
        "absent": share("0", "total", "terms")})
    groups = write(groups, f"{out_dir}/groups")
    shares = write(kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "number", "blocks", share("n", "total", "terms").alias("share"), share("lang_n", "lang_total", "terms").alias("usual")),
        f"{out_dir}/shares")

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_distances(shares, groups, block, part_rows).select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(ranked).alias("rank"))
    terms = shares.where("share > usual").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                                 (F.col("share") - F.col("usual")).alias("value"))
    return pairs.unionByName(terms.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word use of all documents compared between the sources of each language."""
    return source_divergence(read_table(spark, data_dir, "documents"), run_dir(spark, "source-terms"))
