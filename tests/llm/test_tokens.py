"""Token counts and token alignment against the tokenizer libraries themselves."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from deedflow.llm import token_alignment, token_counts
from deedflow.session import run_dir

from . import brute

# Pieces that split differently when a text is cut after them, and odd characters.
PARTS = [" ", "  ", "\n", "\t", "\r\n", "'", "'re", "'l", "'ll", "a", "th", "e", " the", "ing", "1", "23", ".", "...", "===", "é", "漢字",
         "😀", "　", "\xa0", "́", "՘", "\x00", "\x1c", "▁", "<|endoftext|>", "<|endo", "<s>", "<0x0A>"]


@pytest.fixture(scope="module")
def folder():
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR is not set")
    return path


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    mixed = ["".join(rng.choices(PARTS, k=rng.randint(1, 14))) for _ in range(300)]
    return [None, "", " ", "word", "word", "word ", *mixed, *mixed[:40], "x" * 3000, "no spaces" * 400, "漢" * 500]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts under their position, with columns named like those the operators add."""
    rows = [(i, t, "own", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, text_key string, copies int")


def test_every_prefix_has_its_exact_count(spark, docs, texts, folder):
    path = os.path.join(folder, token_counts.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    counts = {r.doc_id: r.counts for r in docs.select("doc_id", token_counts.prefix_counts("text", path).alias("counts")).collect()}
    for i, text in enumerate(texts):
        cuts = range(1, len(text or "") + 1) if len(text or "") < 100 else [1, 17, len(text)]
        assert [counts[i][k - 1] for k in cuts] == [len(library.encode(text[:k], add_special_tokens=False).ids) for k in cuts]
        assert len(counts[i]) == len(text or "")


def test_budget_questions_are_answered_from_the_counts(spark):
    rows = spark.createDataFrame([(1, [1, 2, 1, 3]), (2, []), (3, None), (4, [5, 6])], "id int, counts array<int>")
    got = rows.select("id", token_counts.n_tokens("counts"), token_counts.chars_within("counts", 2)).collect()
    assert {tuple(r) for r in got} == {(1, 3, 3), (2, 0, 0), (3, 0, 0), (4, 6, 0)}


def test_alignment(spark, docs, texts, folder):
    paths = [os.path.join(folder, name) for name in (token_alignment.BYTE_LEVEL_FILE, token_alignment.PIECES_FILE)]
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    byte_of = {letter: b for b, letter in token_counts.byte_letters().items()}

    def encode_a(text):
        found = first.encode(f" {text}", add_special_tokens=False)
        return [(i, bytes(byte_of[c] for c in t)) for i, t in zip(found.ids, found.tokens)]

    def encode_b(text):
        ids = second.encode(text)
        return [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in zip(ids, map(second.id_to_piece, ids))]

    want = Counter(brute.alignments(enumerate(texts), encode_a, encode_b))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    for block in (token_alignment.BLOCK_PAIRS, 100):
        got = token_alignment.alignment(docs, *paths, run_dir(spark, "t"), block).select(columns)
        assert Counter(map(tuple, got.collect())) == want
    assert token_alignment.alignment(docs.limit(0), *paths, run_dir(spark, "t")).count() == 0


def test_links_are_counted_in_pieces(monkeypatch):
    import numpy as np

    a, b = np.array([1, 1, 2, 3]), np.array([5, 6, 5, 7])
    first, partners = np.array([0, 0, 0, 3]), np.array([3, 3, 3, 1])
    want = {(1, 5): 4, (1, 6): 2, (2, 5): 2, (2, 6): 1, (3, 7): 1}
    for size in (1, 4, 100):
        monkeypatch.setattr(token_alignment, "CHUNK_LINKS", size)
        pairs, links = token_alignment.linked_pairs(a, b, first, partners)
        assert {(p >> 32, p & 0xFFFFFFFF): n for p, n in zip(pairs.tolist(), links.tolist())} == want
