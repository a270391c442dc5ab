"""How the tokens of one tokenizer map to those of another, over a whole corpus.

Copies are common, so texts are shuffled by their full wording and each distinct
text is tokenized and aligned once; its copies count as a weight.  Where tokens
of both tokenizers end at the same byte, the text is cut into groups, and tokens
of one group are linked.  A pair of token ids counts the documents that link it.
The measures of a text are then joined to the ids of its documents.

The table of pairs is broadcast in blocks of a fixed size, so memory does not
depend on how many pairs a corpus has.  Each block reads the aligned texts once.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ..operators.loads import write
from ..operators.skew import DEFAULT_SHARE, join_dimension
from ..session import run_dir
from ..sources.tables import read_table
from .token_counts import byte_letters

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"

# Pairs per broadcast: about 60 bytes each in memory.
BLOCK_PAIRS = 500_000
# Characters tokenized together, and links expanded together.
CHUNK_CHARS = 1 << 18
CHUNK_LINKS = 1 << 20

ALIGNED = pa.schema([
    ("text_key", pa.string()), ("copies", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("links", pa.list_(pa.int64())),
])
ALIGNED_SQL = ("text_key string, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
               "pairs array<long>, links array<long>")


class Vocabulary:
    """Bytes, lengths and printed ids of every token."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens])
        self.inside, self.closing = (np.array([f"{i}{mark}" for i in range(len(tokens))], dtype=object) for mark in ",|")

    def spells(self, ids: list[int], text: bytes) -> bool:
        return b"".join([self.tokens[i] for i in ids]) == text


class Aligner:
    """A byte-level tokenizer (its JSON) and a piece tokenizer (its model file's bytes), side by side."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        self.first, self.second = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.first.encode_special_tokens = True
        byte_of = {letter: bytes([b]) for b, letter in byte_letters().items()}
        special = {t["id"] for t in json.loads(byte_level)["added_tokens"]}
        names = [self.first.id_to_token(i) for i in range(self.first.get_vocab_size())]
        self.a = Vocabulary([name.encode() if i in special else b"".join([byte_of[c] for c in name]) for i, name in enumerate(names)])
        names = [(self.second.id_to_piece(i), self.second.is_byte(i)) for i in range(self.second.vocab_size())]
        self.b = Vocabulary([bytes([int(name[3:5], 16)]) if byte else name.replace("▁", " ").encode() for name, byte in names])
        self.b.closing = np.array([f"{i};" for i in range(len(names))], dtype=object)

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """Measures, digest, linked pairs and their link counts of each text, read as following a space.

        A text that either tokenizer does not reproduce byte for byte has no tokens.
        """
        firsts = self.first.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False)
        for text, first, b in zip(texts, firsts, self.second.encode(texts, num_threads=1)):
            data, a = f" {text}".encode(), first.ids
            yield self._aligned(np.array(a), np.array(b)) if self.a.spells(a, data) and self.b.spells(b, data) else (0, 0, 0, 0, "", [], [])

    def _aligned(self, a: np.ndarray, b: np.ndarray) -> tuple:
        ends_a, ends_b = np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b])
        closes_a = ends_b[np.searchsorted(ends_b, ends_a)] == ends_a
        closes_b = ends_a[np.searchsorted(ends_a, ends_b)] == ends_b
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        size_a, size_b = np.bincount(group_a), np.bincount(group_b)
        first_b = np.cumsum(size_b) - size_b
        printed = np.empty(len(a) + len(b), dtype=object)
        printed[np.arange(len(a)) + first_b[group_a]] = np.where(closes_a, self.a.closing[a], self.a.inside[a])
        printed[np.arange(len(b)) + np.cumsum(size_a)[group_b]] = np.where(closes_b, self.b.closing[b], self.b.inside[b])
        digest = hashlib.sha256("".join(printed.tolist())[:-1].encode()).hexdigest()
        pairs, links = linked_pairs(a, b, first_b[group_a], size_b[group_a])
        return len(a), len(b), len(size_a), int(links.sum()), digest, pairs, links


def linked_pairs(a: np.ndarray, b: np.ndarray, first: np.ndarray, partners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs (id in ``a`` times 2^32 plus id in ``b``) and how often each is linked.

    Token i of ``a`` is linked with the ``partners[i]`` tokens of ``b`` from ``first[i]`` on.
    """
    upto, start, found = np.cumsum(partners), 0, []
    while start < len(a):
        done = upto[start] - partners[start]
        end = max(start + 1, int(np.searchsorted(upto, done + CHUNK_LINKS, side="right")))
        n = partners[start:end]
        at = np.arange(upto[end - 1] - done) + np.repeat(first[start:end] - (upto[start:end] - n - done), n)
        found.append(np.unique((np.repeat(a[start:end], n) << 32) | b[at], return_counts=True))
        start = end
    if len(found) == 1:
        return found[0]
    pairs, which = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
    links = np.zeros(len(pairs), np.int64)
    np.add.at(links, which, np.concatenate([n for _, n in found]))
    return pairs, links


@lru_cache(1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of whole texts of about ``CHUNK_CHARS``."""
    start, size = 0, 0
    for i, n in enumerate(batch.column("n_chars").to_pylist()):
        if size and size + n > CHUNK_CHARS:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    yield batch.slice(start)


def align_texts(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Each distinct text once: its key, copies, measures and linked pairs.

    ``byte_level`` and ``pieces`` are the paths of the tokenizers' files, read
    once here and sent along with the tasks.  Null and empty texts are left out.
    """
    with open(byte_level, encoding="utf-8") as file:
        spec = file.read()
    with open(pieces, "rb") as file:
        model = file.read()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(spec, model)
        for batch in batches:
            for part in _chunks(batch) if batch.num_rows else ():
                columns = zip(*aligner.align(part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column("text_key"), part.column("copies"), *(
                    pa.array(values, field.type) for values, field in zip(columns, list(ALIGNED)[2:]))], schema=ALIGNED)

    texts = docs.where("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    return texts.select(F.md5("text").alias("text_key"), "copies", "text", F.length("text").alias("n_chars")).mapInArrow(aligned, ALIGNED_SQL)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, documents, best): documents that link the pair, and whether no pair of its first token has more."""
    counts = aligned.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("documents"))
    token = F.shiftright("pair", 32)
    most = counts.groupBy(token.alias("token")).agg(F.max("documents").alias("most"))
    return counts.join(most, token == F.col("token")).select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def alignment(docs: DataFrame, byte_level: str, pieces: str, out_dir: str, block: int = BLOCK_PAIRS) -> DataFrame:
    """One row per document: tokens of both tokenizers, groups, links and how usual its links are.

    ``n_best`` counts links to the partner that a first token has in most
    documents (ties included), ``count_sum`` sums the document counts over all
    links.  Texts that are null, empty or not reproduced by a tokenizer have no
    tokens: zeros and an empty digest.  Written under ``out_dir``: ``aligned``
    (distinct texts) and ``pairs``, the map between the vocabularies.
    """
    aligned = write(align_texts(docs, byte_level, pieces), f"{out_dir}/aligned")
    pairs = write(pair_counts(aligned), f"{out_dir}/pairs")
    blocks = max(1, -(-pairs.count() // block))
    links = aligned.select("text_key", F.explode(F.arrays_zip("pairs", "links")).alias("l")).select("text_key", "l.pairs", "l.links")
    rated = reduce(DataFrame.unionByName, [
        links.join(F.broadcast(pairs.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == b)), F.col("pairs") == F.col("pair")) for b in range(blocks)])
    rates = rated.groupBy("text_key").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("documents")).alias("count_sum"))
    measures = write(aligned.drop("pairs", "links").join(rates, "text_key", "left"), f"{out_dir}/measures")

    # A text with very many copies would send all of its documents to one task.
    total = measures.agg(F.sum("copies")).first()[0] or 0
    hot = measures.where(F.col("copies") > DEFAULT_SHARE * total).select("text_key")
    keyed = docs.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("text_key"))
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return join_dimension(keyed, measures.drop("copies"), "text_key", "left", hot=hot).select(
        "doc_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def document_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents aligned between the two tokenizers in folder ``tokenizers``."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return alignment(read_table(spark, data_dir, "documents"), os.path.join(folder, BYTE_LEVEL_FILE), os.path.join(folder, PIECES_FILE),
                     run_dir(spark, "alignment"))
