"""Text quality: random-indexing word vectors, pooled per document, scored by a two-layer network.

Random indexing gives every word bucket a fixed sparse random vector.  A word's vector is the sum of
the random vectors of the words next to it over the whole corpus, so words used alike get alike
vectors.  Buckets come in two kinds, the word's lower-case bytes and its written shape (capitals,
digits, symbols, ending), so words never seen before still say something.  The table of vectors has
a fixed size, whatever the corpus.

A document is the mean of its words' vectors plus how many words it has and how often a word repeats
the one before.  NULL and empty texts have no words; they pool to zeros and get a score like any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.llm.networks import TwoLayerNetwork
from barhouse.llm.stored import bounded_sample
from barhouse.llm.summed import summed_array
from barhouse.llm.text_blocks import Words, mix, span_hashes, word_blocks

DIMENSIONS = 32
WORD_BUCKETS = 1 << 13
SHAPE_BUCKETS = 1 << 10
BUCKETS = WORD_BUCKETS + SHAPE_BUCKETS
NONZEROS = 2

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KIND = np.full(256, 3, np.uint8)  # 0 lower or beyond ASCII, 1 capital, 2 digit, 3 symbol
_KIND[97:123] = 0
_KIND[128:] = 0
_KIND[65:91] = 1
_KIND[48:58] = 2


def _buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The word bucket and the shape bucket of every word."""
    lower = span_hashes(_LOWER[words.data], words.start, words.end)
    kind = _KIND[words.data]
    counts = []
    for k in (1, 2, 3):
        sums = np.concatenate(([0], np.cumsum(kind == k)))
        counts.append(np.minimum(sums[words.end] - sums[words.start], 3))
    length = np.minimum(np.log2(words.end - words.start).astype(np.int64), 5)
    last = words.data[words.end - 1].astype(np.int64)
    last = np.where(kind[words.end - 1] == 3, last, kind[words.end - 1])
    shape = (((counts[0] * 4 + counts[1]) * 4 + counts[2]) * 8 + length) * 256 + last
    return (
        (lower >> np.uint64(40)).astype(np.int64) % WORD_BUCKETS,
        WORD_BUCKETS + (mix(shape.astype(np.uint64)) >> np.uint64(20)).astype(np.int64) % SHAPE_BUCKETS,
    )


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the nonzero entries of each bucket's fixed random vector."""
    rng = np.random.default_rng(11)
    return rng.integers(0, DIMENSIONS, (BUCKETS, NONZEROS)), rng.choice([-1.0, 1.0], (BUCKETS, NONZEROS))


def _neighbour_sums(batches: Iterable[pd.DataFrame]) -> np.ndarray:
    """One task's share of the vector table: per bucket, the random vectors of the words beside it."""
    place, sign = _index_vectors()
    table = np.zeros(BUCKETS * DIMENSIONS)
    for batch in batches:
        for words in word_blocks(batch.iloc[:, 0]):
            both = _buckets(words)
            near = words.row[1:] == words.row[:-1]
            for own in both:
                for other in both:
                    for a, b in ((own[1:][near], other[:-1][near]), (own[:-1][near], other[1:][near])):
                        for k in range(NONZEROS):
                            table += np.bincount(a * DIMENSIONS + place[b, k], sign[b, k], len(table))
    return table


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The unit-length context vector of every bucket, summed over all ``docs`` (a table of fixed size)."""
    table = summed_array(docs.select(text), _neighbour_sums, BUCKETS * DIMENSIONS).reshape(BUCKETS, DIMENSIONS)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)


def pooled(texts: pd.Series, vectors: np.ndarray) -> np.ndarray:
    """One row of inputs per text: mean word and shape vectors, share of repeated words, log length."""
    out = np.zeros((len(texts), 2 * DIMENSIONS + 2))
    count = np.zeros(len(texts))
    for words in word_blocks(texts):
        if not len(words.row):
            continue
        first = np.flatnonzero(np.diff(words.row, prepend=-1))
        rows = words.row[first]
        for k, bucket in enumerate(_buckets(words)):
            out[rows, k * DIMENSIONS : (k + 1) * DIMENSIONS] += np.add.reduceat(vectors[bucket], first, axis=0)
        same = np.concatenate(([False], (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])))
        out[rows, -2] += np.add.reduceat(same.astype(float), first)
        count[rows] += np.diff(np.append(first, len(words.row)))
    out /= np.maximum(count, 1)[:, None]
    out[:, -1] = np.log1p(count)
    return out


@dataclass
class QualityModel:
    """Word vectors and the network that reads them."""

    vectors: np.ndarray
    network: TwoLayerNetwork | None
    constant: float = 0.5

    def score(self, text: Column | str) -> Column:
        """Column: the calibrated probability (0 to 1) that a text is of good quality."""
        vectors, network, constant = self.vectors, self.network, self.constant

        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                if network is None:
                    yield pd.Series(np.full(len(texts), constant))
                else:
                    yield pd.Series(network.probabilities(pooled(texts, vectors))[:, 1].astype(float))

        return F.pandas_udf(scores, "double")(text)


def fit_quality(
    docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "quality",
    sample_rows: int = 20_000,
) -> QualityModel:
    """Word vectors from all ``docs``; the network from at most ``sample_rows`` labelled ones.

    ``labels`` holds ``key`` and a 0/1 ``label``; NULL labels and labels without a document are left
    out.  With labels of one kind only, every text scores that kind's share (0.5 without any labels).
    """
    vectors = word_vectors(docs, text)
    chosen = bounded_sample(labels.where(F.col(label).isin(0, 1)).select(F.col(key), F.col(label).cast("int").alias("_y")), key, sample_rows)

    def inputs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"y": batch["_y"], "x": list(pooled(batch["_text"], vectors))})

    # The sample has at most ``sample_rows`` ids, so it is broadcast and no text is shuffled.
    labelled = docs.select(F.col(key), F.col(text).alias("_text")).join(F.broadcast(chosen), key)
    rows = labelled.select("_y", "_text").mapInPandas(inputs, "y int, x array<double>").collect()
    y = np.array([r["y"] for r in rows], np.int64)
    if len(set(y.tolist())) < 2:
        return QualityModel(vectors, None, float(y.mean()) if len(y) else 0.5)
    x = np.array([r["x"] for r in rows])
    order = np.lexsort((*x.T[:4], y))  # tasks finish in any order; training must not depend on it
    return QualityModel(vectors, TwoLayerNetwork().fit(x[order], y[order], 2))
