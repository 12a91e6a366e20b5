"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over a few bytes decides where a text is cut, so an insertion moves only the cuts
around it.  Each piece adds one character to the signature.  Cuts come about once per block size, which doubles
with the text's length; a fingerprint has the signatures for its block size and for twice that, so texts
up to twice as long can still be compared.  Likeness is one minus the edit distance of two signatures
of the same block size over the longer one's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
PIECES = 64  # a signature has 32 to 64 pieces in the mean, and at most four times as many
WINDOW = 7
SCANNED = 1 << 20


def _rolling(raw: np.ndarray) -> np.ndarray:
    """A well mixed hash of the ``WINDOW`` bytes that start at each position."""
    a = raw.astype(np.uint32)
    two = a[:-1] + a[1:] * np.uint32(0x01000193)
    four = two[:-2] + two[2:] * np.uint32(0x85EBCA6B)
    seven = four[:-3] + four[3:] * np.uint32(0xC2B2AE35)
    seven = (seven ^ (seven >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return seven ^ (seven >> np.uint32(13))


def fingerprint(text: str | None) -> str:
    """``size:signature:signature`` of a whole text; NULL is empty, and equal texts have equal fingerprints."""
    raw = (text or "").encode("utf-8", "replace")
    size = 1 << max(2, (len(raw) // PIECES).bit_length())
    data = np.frombuffer(raw, np.uint8)
    cuts, hashes = [], []
    for at in range(0, len(data) - WINDOW + 1, SCANNED):
        h = _rolling(data[at : at + SCANNED + WINDOW - 1])
        cut = np.flatnonzero((h & np.uint32(size - 1)) == size - 1)
        cuts.append(cut + at + WINDOW)
        hashes.append(h[cut])
    cut, h = (np.concatenate(cuts), np.concatenate(hashes)) if cuts else (np.zeros(0, np.int64), np.zeros(0, np.uint32))
    wide = cut[(h & np.uint32(2 * size - 1)) == 2 * size - 1]
    return f"{size}:{_signature(raw, _spaced(cut, size, len(raw)))}:{_signature(raw, _spaced(wide, 2 * size, len(raw)))}"


def _spaced(cuts: np.ndarray, size: int, end: int) -> list[int]:
    """Cuts at least a quarter and at most four times ``size`` apart, so monotonous texts have pieces too."""
    kept, last = [], 0
    while True:
        at = int(np.searchsorted(cuts, last + size // 4))
        last = min(int(cuts[at]) if at < len(cuts) else end, last + 4 * size)
        if last >= end:
            return kept
        kept.append(last)


def _signature(raw: bytes, cuts: list[int]) -> str:
    ends = [*cuts, len(raw)]
    view = memoryview(raw)
    return "".join(ALPHABET[xxhash.xxh32_intdigest(view[a:b]) & 63] for a, b in zip([0, *ends], ends) if b > a)


def piecewise_hash(text: Column | str) -> Column:
    """Column: the fingerprint of each text."""

    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(fingerprint, na_action=None).astype(object)

    return F.pandas_udf(fingerprints, "string")(text)


def _alike(a: Column, b: Column) -> Column:
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest == 0, 1.0).otherwise(1 - F.levenshtein(a, b) / longest)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; 0 if their block sizes are over a factor of two apart.

    NULL if either fingerprint is NULL; equal fingerprints give 1.
    """
    left, right = F.split(a, ":"), F.split(b, ":")
    size, other = left[0].cast("long"), right[0].cast("long")
    return (
        F.when(a == b, 1.0)
        .when(size == other, F.greatest(_alike(left[1], right[1]), _alike(left[2], right[2])))
        .when(size == 2 * other, _alike(left[1], right[2]))
        .when(2 * size == other, _alike(left[2], right[1]))
        .when(a.isNotNull() & b.isNotNull(), 0.0)
    )
