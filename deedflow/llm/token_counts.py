"""Token counts of every prefix of a text, for byte-level BPE tokenizers.

The tokens of a prefix are those of a shorter prefix and one more.  Which one
follows from its neighbour alone: exactly one token ends at the prefix and may
stand after the last token before it.  So one pass over a word gives the count
at each of its positions.  Words recur, so each task keeps the counts it has
worked out, and a text's counts are the running sum over its words.

With a stored count per prefix, how long a text is, where to cut it for a limit
and what a span costs are array lookups.  Nothing is encoded again.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import sub

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024

# How byte-level BPE cuts a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACE_RUN = regex.compile(r"\s{2,}(?=\S)")
# Endings that are one word only once they are complete.
LONG_ENDINGS = ("'re", "'ve", "'ll")
# Words and token pairs a task remembers; when full, it starts afresh.
REMEMBERED = 500_000


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


@lru_cache(1)
def unassigned() -> np.ndarray:
    """Which characters are newer than this Python's Unicode tables; libraries may class those differently."""
    return np.array([unicodedata.category(chr(c)) == "Cn" for c in range(sys.maxunicode + 1)])


class PrefixCounter:
    """Counts tokens at every prefix as the tokenizer described by ``spec`` (its JSON) would."""

    def __init__(self, spec: str):
        described = json.loads(spec)
        if described["model"]["type"] != "BPE" or (described["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("prefix counts need a byte-level BPE tokenizer")
        tokenizer = Tokenizer.from_str(spec)
        self.merge, self.cut = tokenizer.model.tokenize, tokenizer.pre_tokenizer.pre_tokenize_str
        self.tokens = frozenset(described["model"]["vocab"])
        self.endings = frozenset(t[i:] for t in self.tokens for i in range(len(t)))
        special = sorted((t["content"] for t in described["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.letters = byte_letters()
        self.steps, self.pairs = {}, {}

    def _adjacent(self, left: str, right: str) -> bool:
        """Whether merging leaves the two tokens as they are."""
        if len(self.pairs) > REMEMBERED:
            self.pairs.clear()
        kept = self.pairs[left, right] = [t.value for t in self.merge(left + right)] == [left, right]
        return kept

    def _spelled_counts(self, spelled: str) -> list[int]:
        """Tokens of each prefix, from none to all bytes, of a word spelled in byte letters."""
        tokens, endings, pairs = self.tokens, self.endings, self.pairs
        last, counts = [""], [0]
        for end in range(1, len(spelled) + 1):
            start = end - 1
            token = spelled[start]
            while True:
                if token in tokens:
                    if start == 0:
                        break
                    kept = pairs.get((last[start], token))
                    if self._adjacent(last[start], token) if kept is None else kept:
                        break
                start -= 1
                token = spelled[start:end]
                if start < 0 or token not in endings:
                    raise ValueError("the tokenizer's merges do not reach all of its tokens")
            last.append(token)
            counts.append(counts[start] + 1)
        return counts

    def _steps(self, word: str) -> bytes:
        """How much each character of a word adds to the count."""
        found = self.steps.get(word)
        if found is None:
            if len(self.steps) > REMEMBERED:
                self.steps.clear()
            data = word.encode()
            counts = self._spelled_counts(data.decode("latin-1").translate(self.letters))
            if len(data) > len(word):
                counts = [n for n, byte in zip(counts, data) if byte & 0xC0 != 0x80] + counts[-1:]
            if word in LONG_ENDINGS:
                counts[2] = counts[1] + 1
            found = self.steps[word] = array("i", map(sub, counts[1:], counts)).tobytes()
        return found

    def _plain_counts(self, text: str) -> np.ndarray:
        if text.isascii() or not unassigned()[np.frombuffer(text.encode("utf-32-le"), np.uint32)].any():
            words = WORDS.findall(text)
        else:
            words = [text[a:z] for _, (a, z) in self.cut(text)]
        steps = np.frombuffer(b"".join([self._steps(w) for w in words]), np.int32).copy()
        # Where a prefix ends in white space, all of that space is one word; only
        # the next letter draws the last space to itself.
        for run in SPACE_RUN.finditer(text):
            at = run.end() - 1
            step = np.frombuffer(self._steps(run[0]), np.int32)[-1]
            steps[at + 1] += steps[at] - step
            steps[at] = step
        return np.cumsum(steps, dtype=np.int32)

    def counts(self, text: str) -> np.ndarray:
        """Element i is the number of tokens of the first i + 1 characters.

        A special token's text counts as one token once it is complete, and as
        ordinary text until then.
        """
        parts, start, before = [], 0, 0
        for found in self.special.finditer(text) if self.special else ():
            part = before + self._plain_counts(text[start:found.end() - 1])
            before = (part[found.start() - start - 1] if found.start() > start else before) + 1
            parts += [part, np.array([before], np.int32)]
            start = found.end()
        return np.concatenate([*parts, before + self._plain_counts(text[start:])]).astype(np.int32)


@lru_cache(2)
def _counter(spec: str) -> PrefixCounter:
    return PrefixCounter(spec)


def prefix_counts(text: str | Column, tokenizer: str) -> Column:
    """Array whose i-th element is the number of tokens of the first i characters; empty for a null text.

    ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file, read
    once here and sent along with the tasks.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()

    @F.arrow_udf("array<int>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(spec)
        for texts in batches:
            lists = [counter.counts(t.as_py() or "") for t in texts]
            ends = np.cumsum([0, *map(len, lists)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *lists])))

    return counted(text)


def n_tokens(counts: str | Column) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(counts, F.lit(-1)), F.lit(0)).cast("long")


def chars_within(counts: str | Column, limit: int) -> Column:
    """Length of the longest prefix that takes no more than ``limit`` tokens."""
    counts = F.col(counts) if isinstance(counts, str) else counts
    fitting = F.array_max(F.transform(counts, lambda n, i: F.when(n <= limit, i + 1)))
    return F.coalesce(F.when(n_tokens(counts) <= limit, F.size(counts)).otherwise(fitting), F.lit(0)).cast("long")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Tokens of every document, whether they exceed ``limit``, and how many characters stay within it.

    Null and empty texts have no tokens.  Repeated rows each give a row; only
    ``doc_id`` and ``text`` are read.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counted = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), prefix_counts("text", tokenizer).alias("counts"))
    return counted.select("doc_id", "n_bytes", n_tokens("counts").alias("n_tokens"), (n_tokens("counts") > limit).alias("over_limit"),
                          chars_within("counts", limit).alias("chars_within_limit"))
