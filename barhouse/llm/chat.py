"""Chat formatting at token level.

Every turn becomes::

    TURN role SAYS text END        (TRAIN instead of SAYS if the model is to learn the text)

TURN, SAYS, TRAIN and END are reserved ids above the tokenizer's own; roles and texts are encoded on
their own, so no text can produce a reserved id, nor merge with what stands beside it.  The loss mask is the
prefix sum of +1 after each TRAIN and -1 at the END that follows.

When ids are shown as text, the reserved ones read as control strings.  A text may hold the same strings, so
in texts they are escaped with a backslash, and backslashes before them are doubled; ``unescape``
restores the text exactly.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to byte-level rank files of this kind.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTROL = ("### ", ":\n", ":>\n", "</turn>\n")  # how TURN, SAYS, TRAIN and END read
_ESCAPED = re.compile(r"(\\*)(### |</turn>)")
PIECE = 1 << 16  # longest string encoded at once, in characters


def escape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1] * 2 + "\\" + m[2], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "\\" * (len(m[1]) // 2) + m[2], text)


@cache
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


@dataclass(frozen=True)
class ChatTemplate:
    """A byte-level rank file's content and the first of the four reserved ids."""

    ranks: bytes
    reserved: int
    learned_role: str = "assistant"

    @classmethod
    def from_file(cls, path: str | Path, **options) -> ChatTemplate:
        """Read a rank file on the driver; its content (about a megabyte) travels with the tasks."""
        ranks = Path(path).read_bytes()
        return cls(ranks, 1 + max(int(line.split()[1]) for line in ranks.splitlines()), **options)

    def encode(self, text: str) -> list[int]:
        """Ids of an escaped text."""
        said = escape(text.encode("utf-8", "replace").decode("utf-8"))
        encoding = _encoding(self.ranks)
        return [i for at in range(0, len(said), PIECE) for i in encoding.encode_ordinary(said[at : at + PIECE])]

    def turn(self, role: str | None, text: str | None) -> list[int]:
        """One turn's ids; a NULL role or text is empty."""
        says = 2 if role == self.learned_role else 1
        return [self.reserved, *self.encode(role or ""), self.reserved + says, *self.encode(text or ""), self.reserved + 3]

    def loss_mask(self, ids: np.ndarray) -> np.ndarray:
        """1 for each id of a text to learn, else 0."""
        change = np.zeros(len(ids) + 1, np.int8)
        opened, ends = np.flatnonzero(ids == self.reserved + 2), np.flatnonzero(ids == self.reserved + 3)
        change[opened + 1] += 1
        change[ends[np.searchsorted(ends, opened)]] -= 1
        return np.cumsum(change[:-1], dtype=np.int8)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids without reserved ones, still escaped."""
        return _encoding(self.ranks).decode_bytes(ids.tolist()).decode("utf-8", "replace")

    def turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """The roles and texts that ids were made from."""
        at = np.flatnonzero(ids >= self.reserved).reshape(-1, 3)
        return [(unescape(self.decode(ids[a + 1 : b])), unescape(self.decode(ids[b + 1 : c]))) for a, b, c in at]

    def shown(self, ids: np.ndarray) -> str:
        """The whole conversation as text, with control strings for the reserved ids."""
        parts, at = [], 0
        for stop in np.flatnonzero(ids >= self.reserved).tolist():
            parts += [self.decode(ids[at:stop]), CONTROL[ids[stop] - self.reserved]]
            at = stop + 1
        return "".join(parts)


def formatted(
    turns: DataFrame, template: ChatTemplate, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """``conversation``, ``ids`` and ``loss_mask`` per conversation, its rows in order of ``turn``.

    Rows with equal turns follow by role and text; repeated rows are repeated turns; a NULL turn comes first.
    Texts are encoded row by row, before a conversation's rows meet.
    """

    def encoded(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for roles, texts in batches:
            yield pd.Series([template.turn(r, t) for r, t in zip(roles, texts, strict=True)])

    def masks(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield ids.map(lambda x: template.loss_mask(np.asarray(x)))

    rows = turns.select(F.col(conversation), F.struct(
        F.col(turn).alias("turn"), F.col(role).alias("role"), F.xxhash64(text).alias("text"),
        F.pandas_udf(encoded, "array<int>")(role, text).alias("ids")).alias("row"))
    whole = rows.groupBy(conversation).agg(F.sort_array(F.collect_list("row")).alias("rows"))
    joined = whole.select(conversation, F.flatten("rows.ids").alias("ids"))
    return joined.withColumn("loss_mask", F.pandas_udf(masks, "array<tinyint>")("ids"))


def read_back(template: ChatTemplate, ids: Column | str, loss_mask: Column | str) -> Column:
    """Column ``struct<turns array<struct<role, text>>, learned array<string>, shown string>`` from formatted ids."""

    def one(ids: np.ndarray, mask: np.ndarray) -> dict:
        edge = np.flatnonzero(np.diff(mask, prepend=0, append=0))
        learned = [unescape(template.decode(ids[a:b])) for a, b in zip(edge[::2], edge[1::2], strict=True)]
        return {"turns": [{"role": r, "text": t} for r, t in template.turns(ids)], "learned": learned, "shown": template.shown(ids)}

    def read(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for ids, masks in batches:
            yield pd.DataFrame([one(np.asarray(i), np.asarray(m)) for i, m in zip(ids, masks, strict=True)], columns=["turns", "learned", "shown"])

    return F.pandas_udf(read, "turns array<struct<role:string,text:string>>, learned array<string>, shown string")(ids, loss_mask)


def round_trip(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Format conversations and sum up what the formatted ids hold: turns, learned text and length."""
    found = formatted(turns, template)
    read = found.select("conv_id", read_back(template, "ids", "loss_mask").alias("r"))
    said = F.array_join(F.transform("r.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("r.learned", "")
    return read.select(
        "conv_id", F.size("r.turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("r.shown").cast("long").alias("formatted_chars"))
