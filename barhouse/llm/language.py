"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Texts are lower-cased and cut into n-grams of 1 to 3 characters (code points), hashed to a fixed number of
features.  Document frequencies are counted over all training texts; the regression is trained online
with follow-the-regularised-leader (FTRL-proximal), whose L1 term keeps the weights sparse and whose
L2 term keeps them small, and its probabilities are calibrated with a temperature.

A NULL text, or one without any letter, is ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.llm.networks import calibrated_temperature, log_softmax
from barhouse.llm.stored import bounded_sample
from barhouse.llm.summed import summed_array

FEATURES = 1 << 13
PIECE = 1 << 20


def ngram_counts(text: str | None) -> np.ndarray:
    """How often each hashed 1- to 3-gram of the lower-cased text's characters occurs, whole text."""
    raw = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    counts = np.zeros(FEATURES, np.int64)
    for at in range(0, len(raw), PIECE):
        # Two more characters complete the n-grams that begin at the end of a piece.
        a = raw[at : at + PIECE + 2]
        n = min(PIECE, len(raw) - at)
        pair = a[:-1] * np.uint32(0x9E3779B1) + a[1:] * np.uint32(0x85EBCA6B)
        triple = pair[:-1] * np.uint32(0xC2B2AE35) + a[2:] * np.uint32(0x27D4EB2F)
        for grams in (a, pair, triple):
            h = ((grams[:n] ^ (grams[:n] >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(19)
            counts += np.bincount(h, minlength=FEATURES)
    return counts


def _document_frequencies(batches: Iterable[pd.DataFrame]) -> np.ndarray:
    """One task's number of texts, and of texts with each feature."""
    seen = np.zeros(1 + FEATURES, np.int64)
    for batch in batches:
        for text in batch.iloc[:, 0]:
            seen[0] += 1
            seen[1:] += ngram_counts(text) > 0
    return seen


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A text's features and their unit-length TF-IDF values."""
    at = np.flatnonzero(counts)
    values = np.log1p(counts[at]) * rarity[at]
    return at, values / max(np.linalg.norm(values), 1e-9)


def ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, *,
    rate: float = 0.5, l1: float = 0.02, l2: float = 0.1, epochs: int = 3,
) -> np.ndarray:
    """Weights (features by classes) after ``epochs`` passes of FTRL-proximal over the rows."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))
    order = np.random.default_rng(5)

    def solve(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0, (np.sign(z[at]) * l1 - z[at]) / ((1 + np.sqrt(n[at])) / rate + l2))

    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            w = solve(at)
            wrong = np.exp(log_softmax(values @ w))
            wrong[labels[i]] -= 1
            g = values[:, None] * wrong
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    return solve(slice(None))


@dataclass
class LanguageModel:
    """Language names, feature rarities, regression weights and the temperature."""

    names: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: Column | str) -> Column:
        """Column ``struct<lang_pred string, score double>`` for a text column."""
        names, rarity, weights, temperature = self.names, self.rarity, self.weights, self.temperature

        def one(text: str | None) -> tuple[str, float]:
            if not isinstance(text, str) or not names or not any(map(str.isalpha, text)):
                return "und", 0.0
            at, values = _weighted(ngram_counts(text), rarity)
            p = np.exp(log_softmax(values @ weights[at] / temperature))
            return names[int(p.argmax())], float(p.max())

        def predictions(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                yield pd.DataFrame([one(t) for t in texts], columns=["lang_pred", "score"])

        return F.pandas_udf(predictions, "lang_pred string, score double")(text)


def fit_language(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", lang: str = "lang", sample_rows: int = 6_000
) -> LanguageModel:
    """Learn from ``docs``: rarities from all texts, weights from at most ``sample_rows`` labelled ones.

    Rows with a NULL text or language teach nothing.  Without any labelled row every text is ``und``.
    """
    docs = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(key).alias("_key"), F.col(text).alias("_text"), F.col(lang).alias("_lang"))
    frequencies = summed_array(docs.select("_text"), _document_frequencies, 1 + FEATURES)
    rarity = np.log((1 + frequencies[0]) / (1 + frequencies[1:])) + 1

    def inputs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, text in zip(batch["_lang"], batch["_text"], strict=True):
                at, values = _weighted(ngram_counts(text), rarity)
                yield pd.DataFrame({"lang": [name], "at": [at.astype(np.int16).tobytes()],
                                    "value": [values.astype(np.float32).tobytes()]})

    # The sample has at most ``sample_rows`` ids, so it is broadcast and no text is shuffled.
    chosen = bounded_sample(docs.select("_key"), "_key", sample_rows).distinct()
    found = docs.join(F.broadcast(chosen), "_key").select("_lang", "_text")
    rows = sorted(found.mapInPandas(inputs, "lang string, at binary, value binary").collect())
    names = sorted({r["lang"] for r in rows})
    if not names:
        return LanguageModel([], rarity, np.zeros((FEATURES, 0)), 1.0)
    labels = np.array([names.index(r["lang"]) for r in rows])
    vectors = [(np.frombuffer(r["at"], np.int16).astype(np.int64), np.frombuffer(r["value"], np.float32)) for r in rows]
    held = np.random.default_rng(3).permutation(len(rows)) % 5 == 0
    kept = [v for v, out in zip(vectors, held, strict=True) if not out]
    weights = ftrl(kept, labels[~held], len(names))
    logits = np.array([v @ weights[at] for (at, v), out in zip(vectors, held, strict=True) if out]).reshape(-1, len(names))
    return LanguageModel(names, rarity, weights.astype(np.float32), calibrated_temperature(logits, labels[held]))
