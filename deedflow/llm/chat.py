"""Chat transcripts rebuilt from an event log and rendered for training.

The log holds what a chat service writes while people talk: a message starts,
text arrives in deltas, a message is edited as a whole, or an answer is thrown
away and generated again.  Events are partitioned by conversation and sorted by
message and sequence; one pass folds them into final messages and renders each.

A rendered turn is ``<|im_start|>ROLE\\nTEXT<|im_end|>\\n``.  Control strings that
occur inside a role or text get a backslash after their first character, one
more than they had, so texts cannot forge a turn and can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

# Control strings of this and other common chat templates.
CONTROL = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"
_INSIDE = "|".join(re.escape(c[1:]) for c in CONTROL)
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_INSIDE})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_INSIDE})")

EVENT_KINDS = ("start", "delta", "edit", "regenerate")
TURN_SCHEMA = "conv_id long, message long, rendered string, loss_start long, loss_end long"
DIGEST_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def escape(text: str) -> str:
    """Mark control strings inside a text so that they no longer read as control."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1\2", text)


def fold(events: Iterable[tuple]) -> Iterator[tuple]:
    """Final (conv_id, message, role, text) from sorted (conv_id, message, kind, role, text) events.

    ``start`` names the role, ``delta`` appends, ``edit`` replaces the whole
    text, and ``regenerate`` discards it before new deltas.  Null texts add
    nothing.  Only the message being folded is held.
    """
    current, role, parts = None, None, []
    for conv, message, kind, event_role, text in events:
        if current != (conv, message):
            if current is not None:
                yield *current, role, "".join(parts)
            current, role, parts = (conv, message), event_role, []
        if kind == "start":
            role = event_role
        elif kind in ("edit", "regenerate"):
            parts = []
        if text:
            parts.append(text)
    if current is not None:
        yield *current, role, "".join(parts)


def render(role: str | None, text: str) -> tuple[str, int, int]:
    """A turn in the template, and where its trained text starts and ends (equal if none)."""
    head, body = f"{OPEN}{escape(role or '')}\n", escape(text)
    end = len(head) + len(body)
    return head + body + CLOSE, len(head) if role == TRAINED_ROLE else end, end


def read_turn(rendered: str) -> tuple[str, str]:
    """Role and text of a rendered turn."""
    role, text = rendered[len(OPEN):-len(CLOSE)].split("\n", 1)
    return unescape(role), unescape(text)


def _rows(batches: Iterable[pd.DataFrame], columns: list[str]) -> Iterator[tuple]:
    for batch in batches:
        ids = [None if pd.isna(v) else int(v) for v in batch[columns[0]]]
        yield from zip(ids, *[batch[c] for c in columns[1:]])


def _frames(rows: Iterable[tuple], schema: str, size: int = 1000) -> Iterator[pd.DataFrame]:
    columns, kept = [c.split()[0] for c in schema.split(", ")], []
    for row in rows:
        kept.append(row)
        if len(kept) == size:
            yield pd.DataFrame(kept, columns=columns).astype({columns[0]: "Int64"})
            kept = []
    if kept:
        yield pd.DataFrame(kept, columns=columns).astype({columns[0]: "Int64"})


def format_conversations(events: DataFrame) -> DataFrame:
    """Rendered turns (conv_id, message, rendered, loss_start, loss_end), sorted within each conversation.

    ``events`` has conv_id, message, seq, kind, role and text; further columns
    are not read.  Events without a conv_id form one conversation.  The loss
    range counts code points within the rendered turn and is empty for turns
    that are not trained on.  An exact copy of an event is ignored.
    """
    def turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        folded = fold(_rows(batches, ["conv_id", "message", "kind", "role", "text"]))
        return _frames(((conv, message, *render(role, text)) for conv, message, role, text in folded), TURN_SCHEMA)

    events = events.select("conv_id", "message", "seq", "kind", "role", "text").repartition("conv_id")
    events = events.dropDuplicates(["conv_id", "message", "seq"]).sortWithinPartitions("conv_id", "message", "seq")
    return events.mapInPandas(turns, TURN_SCHEMA)


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, read back from the rendered turns: turn count, digests and lengths.

    ``turns`` must be sorted as ``format_conversations`` returns it.  Digests
    are updated turn by turn, so a long conversation needs no more memory.
    """
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            current, state = (), None
            for conv, rendered, start, end in _rows(batches, ["conv_id", "rendered", "loss_start", "loss_end"]):
                if current != (conv,):
                    if state:
                        yield _digest_row(current[0], *state)
                    current, state = (conv,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_turn(rendered)
                trained = unescape(rendered[start:end])
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                state[2] += len(trained)
                state[3].update(trained.encode("utf-8", "surrogatepass"))
                state[4] += len(rendered)
            if state:
                yield _digest_row(current[0], *state)

        return _frames(rows(), DIGEST_SCHEMA)

    return turns.mapInPandas(digests, DIGEST_SCHEMA)


def _digest_row(conv, n_turns, turns_hash, loss_chars, loss_hash, chars) -> tuple:
    return conv, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), chars
