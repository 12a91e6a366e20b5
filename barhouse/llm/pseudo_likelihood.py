"""Masked pseudo-likelihood: how well both neighbours' sides predict each word of a text.

A window network sees the two words before and after a masked one and predicts it; a text's score is the
sum of the log-probabilities of all its words, each given the true words around it.  Low means show
text unlike the rest of the corpus: noise, other languages, shuffled or garbled words.

All words of all texts are counted.  The most frequent have ids of their own, about as many as the square root
of the number of words, and rarer ones share ids by hash.  The network predicts ids; a shared id's probability is
dealt to its words by their counts, and a word that was never counted is taken as the id's next new word, seen once.
Every task holds the counts of the ``KEPT`` most frequent words; the texts' other words are joined with the stored counts.

An id is written with three digits, predicted one after the other, so a prediction costs three
softmaxes over one digit each.  Training predicts every word of every text in each round: each task takes gradient
steps on its own texts from common weights, and the tasks' weights are averaged by how many words they saw.  A step
changes only those rows of the large tables that its words use.  Probabilities of one digit at a time lie with the words
along their last axis, so that numpy runs over long rows that stay in the processor's cache.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.llm.networks import Adam
from barhouse.llm.stored import materialize
from barhouse.llm.summed import summed_array
from barhouse.llm.text_blocks import Words, word_blocks

DIGITS = 3
LEAST_SIDE = 11  # values of one digit in the smallest vocabulary
KEPT = 1 << 18
AROUND = (-2, -1, 1, 2)
EMBEDDED, HIDDEN = 8, 16
BATCH = 4096
ROW_RATE = 3  # how much longer first steps of single rows are than those of the common weights
LEAST = np.finfo(np.float32).tiny  # no probability counts as less
SCORED = 2048  # words scored at once, few enough for the processor's cache


def _shapes(side: int) -> dict[str, tuple[int, ...]]:
    return {
        "embedding": (side**DIGITS, EMBEDDED), "a": (len(AROUND) * EMBEDDED, HIDDEN), "b": (HIDDEN,),
        "out": (HIDDEN, DIGITS * side), **{f"bias{k}": (side**k, side) for k in range(DIGITS)},
    }


def _unpacked(flat: np.ndarray, side: int) -> dict[str, np.ndarray]:
    parts, at = {}, 0
    for name, shape in _shapes(side).items():
        n = int(np.prod(shape))
        parts[name] = flat[at : at + n].reshape(shape).astype(np.float32)
        at += n
    return parts


def _softmax(logits: np.ndarray) -> np.ndarray:
    """The probabilities of each row of logits, as columns."""
    found = np.empty(logits.shape[::-1], logits.dtype)
    with np.errstate(over="ignore", invalid="ignore"):
        total = np.exp(logits.T, out=found).sum(0)
    if not 1e-25 < total.min() <= total.max() < 1e25:  # some exponential may have left the range of its type
        total = np.exp(logits.T - logits.max(1), out=found).sum(0)
    found /= total
    return found


class RowSteps:
    """Steps for single rows of a large table, each shorter the more its row has been changed already."""

    def __init__(self, table: np.ndarray, rate: float) -> None:
        self.table, self.rate, self.moved = table, rate, np.full(len(table), 1e-12, np.float32)

    def apply(self, rows: np.ndarray, gradient: np.ndarray) -> None:
        """Take a step for each of ``rows``; its gradient is a column of ``gradient``."""
        moved = self.moved.take(rows) + np.einsum("ij,ij->j", gradient, gradient) / len(gradient)
        self.moved[rows] = moved
        self.table[rows] = self.table.take(rows, 0) - (gradient * (self.rate / np.sqrt(moved))).T


def _word_counts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [np.unique(w.hash, return_counts=True) for w in word_blocks(batch.iloc[:, 0])]
        for hashes, counts in found:
            yield pd.DataFrame({"word": hashes.view(np.int64), "n": counts})


@dataclass
class Vocabulary:
    """Ids of words: 0 beyond a text's ends, then those of single words by frequency, from ``shared`` on those shared by hash.

    ``words`` (ascending hashes) have their ids in ``ids`` and the logarithm of their share of it in ``shares``;
    ``unseen`` has that of a word without a count, by id.
    """

    side: int
    words: np.ndarray
    ids: np.ndarray
    shares: np.ndarray
    unseen: np.ndarray

    @property
    def shared(self) -> int:
        return self.size // 2

    @property
    def size(self) -> int:
        return self.side**DIGITS

    @cached_property
    def _begins(self) -> tuple[np.uint64, np.ndarray]:
        """How far to shift a hash for its first bits, and where in ``words`` each value of those begins."""
        bits = len(self.words).bit_length() + 1
        shift = np.uint64(64 - bits)
        sizes = np.bincount((self.words >> shift).view(np.int64), minlength=1 << bits)
        return shift, np.cumsum(sizes) - sizes

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's id, and its place in ``words`` or -1."""
        ids = self.shared + (hashes >> np.uint64(33)).view(np.int64) % (self.size - self.shared)
        if not len(self.words):
            return ids, np.full(len(ids), -1)
        # Hashes are spread evenly, so hardly any two words begin alike and the search ends after a few steps.
        shift, begins = self._begins
        last = len(self.words) - 1
        at = np.minimum(begins.take((hashes >> shift).view(np.int64)), last)
        before = np.flatnonzero((self.words.take(at) < hashes) & (at < last))
        while len(before):
            at[before] += 1
            now = at[before]
            before = before[(self.words.take(now) < hashes[before]) & (now < last)]
        known = self.words.take(at) == hashes
        return np.where(known, self.ids.take(at), ids), np.where(known, at, -1)


def count_words(docs: DataFrame, text: str = "text") -> tuple[Vocabulary, DataFrame]:
    """The vocabulary of all ``docs``, and the counted words it does not hold: ``word`` and by how much the logarithm
    of its share exceeds that of a word without a count (``more``)."""
    counts = materialize(docs.select(text).mapInPandas(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    levels = np.array(sorted(map(tuple, counts.groupBy("n").count().collect()), reverse=True), np.int64).reshape(-1, 2)
    side = max(LEAST_SIDE, int(np.ceil((4.0 * (levels[:, 0] * levels[:, 1]).sum()) ** (0.5 / DIGITS))))
    every = side**DIGITS
    shared = every // 2

    def least_count(most: int) -> int:
        """The least count at and above which there are at most ``most`` words."""
        fitting = int((levels[:, 1].cumsum() <= most).sum())
        return int(levels[fitting - 1, 0]) if fitting else int(levels[:1, 0].sum()) + 1

    least_own, least_kept = least_count(shared - 1), least_count(max(KEPT, shared - 1))
    rarer = counts.where(F.col("n") < least_own).withColumn("id", shared + F.shiftrightunsigned("word", 33) % (every - shared))
    sizes = rarer.groupBy("id").agg(F.sum("n").alias("size"))
    size = np.zeros(every)
    for row in sizes.collect():
        size[row["id"]] = row["size"]

    kept = counts.where(F.col("n") >= least_kept).toArrow()
    words, n = kept["word"].to_numpy().view(np.uint64), kept["n"].to_numpy()
    order = np.argsort(words)
    vocabulary = Vocabulary(side, np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0), -np.log1p(size))
    words, n = words[order], n[order]
    ids, _ = vocabulary.find(words)
    own = np.flatnonzero(n >= least_own)
    ids[own[np.argsort(-n[own], kind="stable")]] = np.arange(1, len(own) + 1)
    shares = np.log(n / np.where(n >= least_own, n, size[ids]))
    more = F.log("n") - F.log("size") + F.log1p("size")
    others = rarer.where(F.col("n") < least_kept).join(F.broadcast(sizes), "id").select("word", more.alias("more"))
    return replace(vocabulary, words=words, ids=ids, shares=shares), others


@dataclass
class WindowModel:
    """The vocabulary, the network's weights, and the counted words that the vocabulary does not hold."""

    vocabulary: Vocabulary
    weights: dict[str, np.ndarray]
    others: DataFrame | None = None

    @staticmethod
    def contexts(words: Words, ids: np.ndarray) -> np.ndarray:
        """Ids around every word, a row for each place; 0 where the text has no more words."""
        out = np.zeros((len(AROUND), len(ids)), np.int64)
        for k, step in enumerate(AROUND):
            n = abs(step)
            same = words.row[n:] == words.row[:-n]
            if step < 0:
                out[k, n:] = ids[:-n] * same
            else:
                out[k, :-n] = ids[n:] * same
        return out

    def hidden(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Inputs and hidden values, a row for each word."""
        w = self.weights
        x = w["embedding"].take(around.T, 0).reshape(around.shape[1], -1)
        return x, np.tanh(x @ w["a"] + w["b"])

    def digits(self, h: np.ndarray, target: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each digit: the target's digits before it, the probabilities of all its values after those, and where
        among them (flattened) the target's own is."""
        w, side = self.weights, self.vocabulary.side
        before, order = np.zeros_like(target), np.arange(len(target))
        for k in range(DIGITS):
            now = target // side ** (DIGITS - 1 - k)
            logits = h @ w["out"][:, k * side : (k + 1) * side]
            logits += w[f"bias{k}"].take(before, 0)
            yield before, _softmax(logits), (now - before * side) * len(target) + order
            before = now

    def log_likelihoods(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Words and summed log-probability per text, both 0 for NULL and empty texts, and the words taken as unseen."""
        count, total = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        v, rows_of, unseen = self.vocabulary, [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for words in word_blocks(texts):
            ids, known = v.find(words.hash)
            new = known < 0
            rows_of.append(words.row[new])
            unseen.append(words.hash[new].view(np.int64))
            share = v.unseen[ids]
            share[~new] = v.shares[known[~new]]
            around = self.contexts(words, ids)
            for start in range(0, len(ids), SCORED):
                at = slice(start, start + SCORED)
                likely = np.ones(len(ids[at]))
                for _, found, own in self.digits(self.hidden(around[:, at])[1], ids[at]):
                    likely *= np.maximum(found.take(own), LEAST)
                share[at] += np.log(likely)
            total += np.bincount(words.row, share, len(texts))
            count += np.bincount(words.row, minlength=len(texts))
        ends = np.searchsorted(np.concatenate(rows_of), np.arange(1, len(texts)))
        return count, total, np.split(np.concatenate(unseen), ends)

    def scored(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """``docs`` with ``n_tokens`` and ``log_likelihood`` in place of the text."""
        local = replace(self, others=None)

        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                count, total, unseen = local.log_likelihoods(texts)
                yield pd.DataFrame({"n_tokens": count, "log_likelihood": total, "unseen": unseen})

        score = F.pandas_udf(scores, "n_tokens long, log_likelihood double, unseen array<long>")(text)
        found = materialize(docs.select(F.struct(*(c for c in docs.columns if c != text)).alias("row"), score.alias("s")).select(
            "row", "s.*", F.monotonically_increasing_id().alias("at")))
        # A word outside the vocabulary is rare, so no key of this join has many rows.
        more = found.select("at", F.explode("unseen").alias("word")).join(self.others, "word").groupBy("at").agg(F.sum("more").alias("more"))
        return found.join(more, "at", "left").select(
            "row.*", "n_tokens", (F.col("log_likelihood") + F.coalesce("more", F.lit(0.0))).alias("log_likelihood"))


def _train(model: WindowModel, batches: Iterable[pd.DataFrame], rate: float) -> np.ndarray:
    """Weights after one task's steps, times the words it learned from, followed by that number."""
    w, side, seen = model.weights, model.vocabulary.side, 0
    adam = Adam({k: w[k] for k in ("a", "b", "out", "bias0")}, rate)
    rows = {k: RowSteps(w[k], ROW_RATE * rate) for k in ("bias1", "bias2", "embedding")}
    place, out = np.zeros(model.vocabulary.size, np.int64), np.empty(w["out"].shape[::-1], np.float32)
    for batch in batches:
        for words in word_blocks(batch.iloc[:, 0]):
            ids, _ = model.vocabulary.find(words.hash)
            contexts = model.contexts(words, ids)
            chosen = np.random.default_rng(len(ids)).permutation(len(ids))
            for start in range(0, len(chosen), BATCH):
                at = chosen[start : start + BATCH]
                at = at[np.argsort(ids[at])]  # words with the same first digits in one stretch
                target, around = ids[at], contexts.take(at, 1)
                x, h = model.hidden(around)
                back = np.zeros_like(h)
                for k, (before, error, own) in enumerate(model.digits(h, target)):
                    error.ravel()[own] -= 1
                    of_digit = slice(k * side, (k + 1) * side)
                    back += error.T @ w["out"].T[of_digit]
                    out[of_digit] = error @ h
                    if k:
                        first = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
                        rows[f"bias{k}"].apply(before[first], np.add.reduceat(error, first, axis=1))
                    else:
                        bias0 = error.sum(1)[None]
                back *= 1 - h * h
                adam.apply({"a": x.T @ back, "b": back.sum(0), "out": out.T, "bias0": bias0})
                inputs = (w["a"] @ back.T).reshape(len(AROUND), EMBEDDED, -1)
                # Each id around gets a column of the sums.
                met = np.zeros(len(place), bool)
                met[around] = True
                used = np.flatnonzero(met)
                place[used] = np.arange(len(used))
                near, sums = place.take(around.ravel()), np.empty((EMBEDDED, len(used)), np.float32)
                for k in range(EMBEDDED):
                    sums[k] = np.bincount(near, inputs[:, k].ravel(), len(used))
                rows["embedding"].apply(used, sums)
                seen += len(at)
    return np.append(np.concatenate([w[k].ravel() for k in _shapes(side)]) * seen, seen)


def fit_window_model(docs: DataFrame, *, text: str = "text", rounds: int = 2, rate: float = 0.01) -> WindowModel:
    """Vocabulary and weights from all ``docs``; without any word the network keeps its first weights."""
    rng = np.random.default_rng(17)
    vocabulary, others = count_words(docs, text)
    side = vocabulary.side
    flat = np.concatenate([(rng.normal(size=s) / np.sqrt(s[0]) if len(s) > 1 and not k.startswith("bias") else np.zeros(s)).ravel()
                           for k, s in _shapes(side).items()])
    model = WindowModel(vocabulary, _unpacked(flat, side))
    for k in range(rounds):
        found = summed_array(docs.select(text), lambda batches, k=k: _train(model, batches, rate / (1 + k)), len(flat) + 1)
        if found[-1]:
            model = WindowModel(vocabulary, _unpacked(found[:-1] / found[-1], side))
    return replace(model, others=others)
