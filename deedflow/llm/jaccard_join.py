"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

Documents and shingles form a sparse 0/1 matrix; two documents' overlap is an
entry of the matrix times its transpose.  The full product is never formed:

1.  Documents with the same shingle set become one class.
2.  Two linked sets must share shingles among the first of each in any fixed
    order (here the order of their hashes).  Counting which of those first
    shingles occur in another class leaves out every class that holds too few.
    Shingles that meet inside one batch are settled there, so a passage that
    many documents share does not send them all to one task.
    The same count over whole sets then leaves out all that hold less than the
    required share in common with any other.
3.  What is left falls into groups connected through shared first shingles.
    Each group is cut into blocks of documents, and each pair of blocks is one
    task, which adds up the overlap counts column block by column block and
    drops pairs that can no longer reach the bound given by their sizes.
4.  A task returns at most one link per document, enough to keep the
    components; exact copies and near copies are never expanded into pairs.

Shingles and sets are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.components import link_components
from ..operators.loads import write
from ..session import run_dir
from ..sources.tables import read_table
from .hashing import mix, text_chunks, token_hashes

SHINGLE_WORDS = 5
PERCENT = 80
# Further share of a set's shingles that step 2 looks at, in percent.
EXTRA_PERCENT = 10
BLOCK_DOCS = 512
COLUMN_BLOCK = 4096
# Whole sets held at once before they are passed on.
SET_ROWS = 500
# Keys up to this number are broadcast (two long values each at most); more take a shuffle join.
BROADCAST_ROWS = 1_000_000

# Bytes to token class: ASCII white space separates; A to Z count as a to z.
WORD_CLASS = np.ones(256, dtype=np.uint8)
WORD_CLASS[[0x20, *range(0x09, 0x0E)]] = 0
LOWER_BYTE = np.arange(256, dtype=np.uint8)
LOWER_BYTE[0x41:0x5B] += 0x20


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    weights = np.array([pow(0xD6E8FEB86659FD93, k + 1, 1 << 64) for k in range(SHINGLE_WORDS)], dtype=np.uint64)
    for _, data, offsets in text_chunks(texts):
        words, counts = token_hashes(LOWER_BYTE[data], offsets, WORD_CLASS)
        runs = np.zeros(len(words), dtype=np.uint64)
        for k, weight in enumerate(weights):
            runs[:max(len(words) - k, 0)] += words[k:] * weight
        runs = mix(runs)
        first = 0
        for n in counts:
            if n >= SHINGLE_WORDS:
                yield np.unique(runs[first:first + n - SHINGLE_WORDS + 1])
            elif n:
                yield mix(np.add.reduce(words[first:first + n] * weights[:n], keepdims=True) + np.uint64(n))
            else:
                yield np.empty(0, dtype=np.uint64)
            first += n


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit key of a shingle set."""
    return int(mix(np.add.reduce(mix(shingles + np.uint64(1)), keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _must_share(n: np.ndarray | int):
    """Shingles that a linked set has in common with a set of ``n``, at least."""
    return -(-n * PERCENT // 100)


def _arrow_ints(rows: list[int | None]) -> pa.Array:
    return pa.array(rows, pa.int64())


def _small(keys: DataFrame) -> DataFrame:
    """``keys``, a written table, marked for broadcast if its counted rows allow it, so that texts stay where they are."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def class_rows(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_shingles, set_key) of each document; set_key is null without words."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys = [], []
            for shingles in shingle_sets(batch.column("text")):
                sizes.append(len(shingles))
                keys.append(set_key(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), _arrow_ints(sizes), _arrow_ints(keys)],
                                             names=["doc_id", "text_key", "n_shingles", "set_key"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        read, "doc_id long, text_key long, n_shingles long, set_key long")


ENTRY_SCHEMA = "shingle long, set_key long, n_shingles int, known boolean, part int"


def _entries(classes: dict[int, np.ndarray], first_only: bool) -> pa.RecordBatch:
    """The matrix entries of a batch of classes: (shingle, set_key, n_shingles, known, part).

    A shingle that several classes of a batch hold is ``known`` to be shared; all
    but one of its rows get a part of their own, away from the shingle's group.
    """
    sizes = np.array([len(s) for s in classes.values()], dtype=np.int64)
    taken = np.minimum(sizes - _must_share(sizes) + 1 + sizes * EXTRA_PERCENT // 100, sizes) if first_only else sizes
    shingles = np.concatenate([*(s[:n] for s, n in zip(classes.values(), taken)), np.empty(0, np.uint64)])
    _, first, same, count = np.unique(shingles, return_index=True, return_inverse=True, return_counts=True)
    known = count[same] > 1
    part = np.where(known & (first[same] != np.arange(len(shingles))), 1 + np.arange(len(shingles)) % 65521, 0)
    return pa.RecordBatch.from_arrays([
        pa.array(shingles.view(np.int64)), pa.array(np.repeat(np.array(list(classes), dtype=np.int64), taken)),
        pa.array(np.repeat(sizes, taken).astype(np.int32)), pa.array(known), pa.array(part.astype(np.int32))],
        names=[c.split()[0] for c in ENTRY_SCHEMA.split(", ")])


def _shared(entries: DataFrame) -> DataFrame:
    """(shingle, set_key, n_shingles) of the entries whose shingle another class holds too."""
    holders = Window.partitionBy("shingle", "part")
    entries = entries.withColumns({"low": F.min("set_key").over(holders), "high": F.max("set_key").over(holders)})
    return entries.where("known or low <> high").select("shingle", "set_key", "n_shingles")


def first_shingles(docs: DataFrame) -> DataFrame:
    """Entries of the first shingles of each text's class."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _entries({set_key(s): s for s in shingle_sets(batch.column("text")) if len(s)}, first_only=True)

    return docs.select("text").mapInArrow(read, ENTRY_SCHEMA)


def all_shingles(sets: DataFrame) -> DataFrame:
    """Entries of all shingles of ``whole_sets``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, packed = batch.column("set_key").to_pylist(), batch.column("shingles").to_pylist()
            yield _entries({k: np.frombuffer(s, dtype=np.uint64) for k, s in zip(keys, packed)}, first_only=False)

    return sets.select("set_key", "shingles").mapInArrow(read, ENTRY_SCHEMA)


def whole_sets(texts: DataFrame) -> DataFrame:
    """(set_key, shingles) with all shingles of each text."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (b.column("text").slice(i, SET_ROWS) for b in batches for i in range(0, b.num_rows, SET_ROWS)):
            sets = list(shingle_sets(texts))
            yield pa.RecordBatch.from_arrays([_arrow_ints([set_key(s) for s in sets]), pa.array([s.tobytes() for s in sets], pa.binary())],
                                             names=["set_key", "shingles"])

    return texts.select("text").mapInArrow(read, "set_key long, shingles binary")


def _link_block(group: pd.DataFrame) -> pd.DataFrame:
    """Links between the rows of one pair of blocks, at most one per document.

    Overlap counts are summed over blocks of shingles (columns); a pair whose
    count cannot reach its bound with the shingles still to come is dropped.
    """
    while True:  # leave out sets with too many shingles that no other holds
        sets = [np.frombuffer(b, dtype=np.int64) for b in group["shingles"]]
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        rows = np.repeat(np.arange(len(sets)), sizes)
        _, column, seen = np.unique(np.concatenate([*sets, np.empty(0, np.int64)]), return_inverse=True, return_counts=True)
        shared = seen[column] > 1
        fits = np.bincount(rows[shared], minlength=len(sets)) >= _must_share(sizes)
        if fits.all():
            break
        group = group[fits]
    keys, sides = group["set_key"].to_numpy(), group["side"].to_numpy()
    if not len(keys):
        return pd.DataFrame({"node": keys, "via": keys})
    rows, column = rows[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    # Jaccard of p/100 at sizes x and y needs an overlap of p(x+y)/(100+p).
    need = -(-PERCENT * (sizes[:, None] + sizes[None, :]) // (100 + PERCENT))
    need[need > np.minimum(sizes[:, None], sizes[None, :])] = np.iinfo(np.int32).max
    if sides.any():
        need[sides[:, None] == sides[None, :]] = np.iinfo(np.int32).max
    np.fill_diagonal(need, np.iinfo(np.int32).max)
    left = np.bincount(rows, minlength=len(sets))
    live = np.arange(len(sets))
    overlap = np.zeros(need.shape, dtype=np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMN_BLOCK):
        a, b = np.searchsorted(column, [first, first + COLUMN_BLOCK])
        part = np.zeros((len(sets), COLUMN_BLOCK), dtype=np.float32)
        part[rows[a:b], column[a:b] - first] = 1
        overlap[np.ix_(live, live)] += part[live] @ part[live].T
        left = left - np.bincount(rows[a:b], minlength=len(sets))
        possible = overlap + np.minimum(left[:, None], left[None, :]) >= need
        live = np.flatnonzero(possible.any(axis=1))
        if not len(live):
            break
    linked = overlap >= need
    root = np.arange(len(sets))
    while True:  # smallest place around each document, until nothing changes
        near = np.minimum(root, np.where(linked, root[None, :], len(sets)).min(axis=1, initial=len(sets)))
        near = near[near]
        if (near == root).all():
            break
        root = near
    mine = linked.any(axis=1)
    return pd.DataFrame({"node": keys[mine], "via": keys[root[mine]]})


def rare_links(shared: DataFrame, out_dir: str) -> DataFrame:
    """(set_key, centre) pairs that connect every two sets which could be linked.

    Two linked sets have ``enough`` of the shared first shingles in common.
    Sets with fewer are left out.
    With the rarest first, each set may then skip its ``enough - 1`` commonest,
    which are the passages that otherwise unrelated documents share.
    """
    # The other set may be smaller by the similarity.
    enough = F.floor(F.floor(F.col("n_shingles") * PERCENT / 100) * EXTRA_PERCENT / 100) + 1
    classes = write(shared.groupBy("set_key", "n_shingles").count().where(F.col("count") >= enough).select("set_key"), f"{out_dir}/classes")
    shared = shared.join(classes, "set_key").distinct()
    holders = shared.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"), F.min("set_key").alias("centre")).where("holders > 1")
    shared = shared.join(holders, "shingle")
    mine = Window.partitionBy("set_key")
    ranked = shared.withColumns({"rank": F.row_number().over(mine.orderBy("holders", "shingle")), "all": F.count(F.lit(1)).over(mine)})
    return ranked.where(F.col("rank") <= F.col("all") - enough + 1).select("set_key", "centre").distinct()


def similar_sets(docs: DataFrame, rows: DataFrame, out_dir: str) -> DataFrame:
    """(node, label): classes of the documents that are linked to another class, with their component."""
    shared = write(_shared(first_shingles(docs)), f"{out_dir}/shared")
    links = write(rare_links(shared, out_dir), f"{out_dir}/rare")

    # One text per class, found by the hash of the text before any shingles are made again.
    classes = links.select(F.col("set_key").alias("_class")).distinct()
    chosen = rows.join(classes, F.col("set_key") == F.col("_class")).groupBy("set_key").agg(F.min("text_key").alias("wanted"))
    chosen = write(chosen.select("wanted"), f"{out_dir}/chosen")
    texts = docs.select("text", F.xxhash64("text").alias("text_key"))
    # Exact copies are combined where they are read, so none reaches a group.
    sets = whole_sets(texts.join(_small(chosen), F.col("text_key") == F.col("wanted")).select("text").distinct())
    sets = write(sets, f"{out_dir}/sets")

    # The whole sets are known now, and so is how many of their shingles any other set holds.
    must = F.ceil(F.col("n_shingles") * PERCENT / 100)
    fitting = _shared(all_shingles(sets)).groupBy("set_key", "n_shingles").count().where(F.col("count") >= must).select("set_key")
    links = links.join(write(fitting, f"{out_dir}/fitting"), "set_key")
    groups = link_components(links.select(F.col("set_key").alias("node"), F.col("centre").alias("via")), f"{out_dir}/groups")
    blocks = groups.groupBy("label").count().where("count > 1").select(
        "label", F.ceil(F.col("count") / BLOCK_DOCS).cast("int").alias("blocks"))
    members = write(groups.join(blocks, "label").withColumnRenamed("node", "set_key"), f"{out_dir}/members")
    full = sets.join(members, "set_key")

    block = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    pairs = full.withColumn("block", block).select(
        "label", "set_key", "block", "shingles", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    ).select("label", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "set_key",
             (F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2)).alias("side"), "shingles")
    return link_components(_product(pairs), f"{out_dir}/components")


def _product(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("label", "i", "j").applyInPandas(_link_block, "node long, via long")


def near_duplicates(docs: DataFrame, out_dir: str) -> DataFrame:
    """One row per document: its shingle count and the smallest doc_id of its component.

    Documents link when their sets of five-word shingles have a Jaccard
    similarity of 0.8 or more.  A text without words (or null) has an empty set
    and links with nothing, not even with its like.  A null doc_id takes part,
    but names a component only if no other id is there.
    """
    rows = write(class_rows(docs), f"{out_dir}/rows")
    labels = similar_sets(docs, rows, out_dir)
    classes = rows.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    classes = classes.join(labels, F.col("set_key") == F.col("node"), "left").withColumn("label", F.coalesce("label", "set_key"))
    classes = write(classes.select("set_key", "first_id", "label"), f"{out_dir}/labelled")
    named = classes.groupBy("label").agg(F.min("first_id").alias("component_id"))
    named = write(classes.join(named, "label").select(F.col("set_key").alias("_class"), "component_id"), f"{out_dir}/named")
    return rows.join(named, F.col("set_key") == F.col("_class"), "left").select(
        "doc_id", "text_key", "n_shingles", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, out_dir: str) -> DataFrame:
    """The documents, columns unchanged, with one left of each component: the one with the smallest doc_id.

    Of rows that agree in doc_id and text one stays.  Rows without a doc_id all stay.
    """
    found = near_duplicates(docs, out_dir).where("doc_id is not null")
    marks = found.groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")).agg(
        F.max(F.col("doc_id") != F.col("component_id")).alias("_gone"), (F.count(F.lit(1)) > 1).alias("_again")
    ).where("_gone or _again")
    marks = write(marks, f"{out_dir}/marks")
    repeated = write(marks.where("not _gone").select("_doc", "_key"), f"{out_dir}/repeated")
    # The documents' own columns stay packed, so none can clash with those added here.
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text"))
    same = (F.col("_id") == F.col("_doc")) & (F.col("_text") == F.col("_key"))
    once = rows.join(_small(marks.select("_doc", "_key")), same, "left_anti")
    again = rows.join(_small(repeated), same).dropDuplicates(["_doc", "_key"])
    return once.select("document.*").unionByName(again.select("document.*"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their near-duplicate component."""
    return near_duplicates(read_table(spark, data_dir, "documents"), run_dir(spark, "jaccard")).drop("text_key")
