"""Word use per source against a plain-Python version."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from deedflow.llm import source_terms
from deedflow.session import run_dir

from . import brute

COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


@pytest.fixture(scope="module")
def rows():
    """Invented texts with long, accented and glued words, in groups of uneven size."""
    rng = random.Random(3)
    words = [w * k for w in ("ab", "abcdefgh", "été", "Ünder", "x") for k in (1, 2, 3, 5)] + ["abcdefghi", "abcdefghj", "It", "it", "漢字"]
    made = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", None, "Z"]), rng.choice([" ", "1", ", "]).join(rng.choices(words, k=rng.randint(0, 30))))
            for _ in range(400)]
    return made + made[:30] + [("fr", "only", "seul " * 40), ("en", "silent", None), ("en", "quiet", ""), ("", "a", "z" * 100_000)] + [("xx", s, "rare") for s in "abc"]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The texts with further columns, named like those the operator adds."""
    return spark.createDataFrame([(*r, 1, "own") for r in rows], "lang string, source string, text string, n int, term string").repartition(3)


@pytest.mark.parametrize("slice_bytes, block, part", [(8 << 20, 256, 200_000), (500, 2, 10)])
def test_divergence(spark, docs, rows, slice_bytes, block, part):
    got = source_terms.source_divergence(docs, run_dir(spark, "t"), 20, 7, slice_bytes=slice_bytes, block=block, part_rows=part).select(COLUMNS)
    assert Counter(map(tuple, got.collect())) == Counter(brute.source_divergence(rows, 20, 7))


def test_no_documents(spark, docs):
    assert source_terms.source_divergence(docs.limit(0), run_dir(spark, "t")).count() == 0
