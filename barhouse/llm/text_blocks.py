"""Whole texts as numpy arrays: word boundaries and word hashes, in blocks of bounded memory.

The learned operators (quality, pseudo-likelihood) look at every word of every text.  A Python
loop over words would dominate their cost, so texts are laid end to end in blocks of at most
about one megabyte and split and hashed with array operations.  A text longer than a block is
continued in the next one, cut at white space; everything computed from blocks is a sum over words,
so the parts of a text add up to the whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SPACES = b" \t\n\v\f\r"

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(_SPACES)] = True


@dataclass
class Words:
    """The words of one block: which text (``row``) each belongs to, its byte range and its hash."""

    data: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


@cache
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits, so that any bits can serve as a bucket."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte range ``data[start:end]``; equal bytes give equal hashes wherever they stand."""
    n = 1 << max(10, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n)[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(pow(_BASE, -1, 1 << 64), n)[start])


def _pieces(texts: Iterable[str | None]) -> Iterator[tuple[int, bytes]]:
    for row, text in enumerate(texts):
        raw = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        at = 0
        while len(raw) - at > BLOCK_BYTES:
            cut = max(raw.rfind(s, at, at + BLOCK_BYTES) for s in (b" ", b"\n", b"\t"))
            cut = cut if cut > at else at + BLOCK_BYTES
            yield row, raw[at:cut]
            at = cut
        yield row, raw[at:]


def word_blocks(texts: Iterable[str | None]) -> Iterator[Words]:
    """The words (maximal runs without ASCII white space) of all texts, block by block, in order."""
    rows: list[int] = []
    parts: list[bytes] = []
    size = 0
    for row, piece in _pieces(texts):
        if parts and size + len(piece) > BLOCK_BYTES:
            yield _split(rows, parts)
            rows, parts, size = [], [], 0
        rows.append(row)
        parts.append(piece)
        size += len(piece) + 1
    if parts:
        yield _split(rows, parts)


def _split(rows: list[int], parts: list[bytes]) -> Words:
    data = np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)
    edge = np.flatnonzero(np.diff(IS_SPACE[data].view(np.int8)))
    start, end = edge[::2] + 1, edge[1::2] + 1
    first = 1 + np.cumsum([0, *(len(p) + 1 for p in parts[:-1])])
    row = np.asarray(rows)[np.searchsorted(first, start, "right") - 1]
    return Words(data, row, start, end, span_hashes(data, start, end))
