"""Toxicity: a learned lexicon, found in misspelled words too, and windows that tell abuse from quotation.

The lexicon holds words, and stems of inflected words, that mark toxic documents among the labelled ones.  It is
kept as a trie.  Every distinct word of a text has a Levenshtein automaton, and all automata walk the trie
together, so a word is a hit if it is at most one edit away from a term.  Short words must match as they are.

A hit alone does not make abuse: the words around it and quotation marks give each hit a probability of
being meant.  A small network scores a document by how many such hits it has, how near and how telling they are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.llm.networks import TwoLayerNetwork
from barhouse.llm.stored import bounded_sample, materialize
from barhouse.llm.text_blocks import Words, word_blocks

READ = 20  # letters of a word that an automaton reads; longer terms are cut
SHORTEST_STEM, LONGEST_STEM = 4, 10
MISSPELT_FROM = 5  # letters from which a term may be one edit away
REACH = 4  # words on each side of a hit
CONTEXT_BUCKETS = 512
TRAINING_HITS = 8  # of one document that the window model learns from

CACHED_WORDS = 1 << 20  # whose terms a task remembers

_MARKS = "!#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_SPACED = bytes.maketrans(_MARKS.encode(), b" " * len(_MARKS))
_WIDE_MARKS = {**dict.fromkeys("“”„«»", '"'), **dict.fromkeys("…–—¡¿", " ")}


def _readable(texts: pd.Series) -> Iterator[str | None]:
    """Texts in lower case with punctuation as white space and quotation marks as words of their own."""
    for text in texts:
        if not isinstance(text, str):
            yield None
            continue
        for mark, plain in _WIDE_MARKS.items():
            text = text.replace(mark, plain)
        yield text.lower().encode("utf-8", "replace").translate(_SPACED).replace(b'"', b' " ').decode()


# -- lexicon -------------------------------------------------------------------------------


@dataclass
class Trie:
    """Terms letter by letter; ``ends`` maps whether a term is a stem to its number."""

    below: dict[str, Trie] = field(default_factory=dict)
    ends: dict[bool, int] = field(default_factory=dict)

    def add(self, term: str, stem: bool, number: int) -> None:
        node = self
        for letter in term[:READ]:
            node = node.below.setdefault(letter, Trie())
        node.ends[stem] = number


class Lexicon:
    """Terms (text, whether it is a stem, weight) with the trie that finds them."""

    def __init__(self, terms: Sequence[tuple[str, bool, float]]) -> None:
        self.terms = list(terms)
        self.weights = np.array([0.0, *(w for _, _, w in self.terms)])
        self.trie = Trie()
        for number, (term, stem, _) in enumerate(self.terms, 1):
            self.trie.add(term, stem, number)

    def find(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each word the number of its weightiest nearest term (0: none), and the edits between them.

        Bit ``i`` of a word's state is set if its first ``i`` letters can have been read with so many
        edits.  Words leave the walk as soon as no bit is left.
        """
        n = len(words)
        term, edits = np.zeros(n, np.int64), np.full(n, 2)
        letters = np.array([w[:READ + 1] for w in words], f"<U{READ + 1}").view(np.uint32).reshape(n, READ + 1)
        length = np.minimum((letters > 0).sum(1), READ)
        whole = np.uint32(1) << length.astype(np.uint32)
        bits = np.uint32(1) << np.arange(READ + 1, dtype=np.uint32)
        places: dict[str, np.ndarray] = {}

        def at(letter: str) -> np.ndarray:
            if letter not in places:
                places[letter] = (letters == ord(letter)) @ bits
            return places[letter]

        def hit(rows: np.ndarray, distance: int, number: int) -> None:
            better = (edits[rows] > distance) | ((edits[rows] == distance) & (self.weights[term[rows]] < self.weights[number]))
            term[rows[better]], edits[rows[better]] = number, distance

        def walk(node: Trie, rows: np.ndarray, exact: np.ndarray, near: np.ndarray, depth: int) -> None:
            for letter, below in node.below.items():
                here = at(letter)[rows]
                now = (exact & here) << 1
                # One edit: a letter of the word changed, left out of it, or put into it.
                once = (near & here) << 1 | exact << 1 | exact | now << 1
                alive = (now | once) > 0
                own, now, once = rows[alive], now[alive], once[alive]
                for stem, number in below.ends.items():
                    reached = np.uint32(0xFFFFFFFF) if stem else whole[own]
                    if depth + 1 >= MISSPELT_FROM + stem:
                        hit(own[(once & reached) > 0], 1, number)
                    hit(own[(now & reached) > 0], 0, number)
                if len(own) and below.below:
                    walk(below, own, now, once, depth + 1)

        if n and self.terms:
            walk(self.trie, np.arange(n), np.ones(n, np.uint32), np.full(n, 2, np.uint32), 0)
        return term, edits


def _evidence(toxic: np.ndarray, clean: np.ndarray, all_toxic: int, all_clean: int) -> np.ndarray:
    """Log ratio of how often toxic and clean documents hold a term, cautious about rare ones."""
    return np.log((toxic + 0.5) / (all_toxic + 1)) - np.log((clean + 1.5) / (all_clean + 3))


def _terms_of(word: str) -> list[tuple[str, bool]]:
    """The terms that would find a word as it is: itself and its stems."""
    word = word[:READ]
    return [(word, False), *((word[:k], True) for k in range(SHORTEST_STEM, min(len(word), LONGEST_STEM + 1)))] if len(word) > 2 else []


def _documents_with(labelled: DataFrame, wanted: set[tuple[str, bool]] | None = None) -> DataFrame:
    """In how many documents each term (of ``wanted``, if given) occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[tuple[str, bool]] = Counter()
        known: dict[str, list[tuple[str, bool]]] = {}
        for batch in batches:
            for text in _readable(batch["_text"]):
                terms = set()
                for word in set((text or "").split()):
                    if word not in known:
                        known[word] = [t for t in _terms_of(word) if wanted is None or t in wanted]
                    terms.update(known[word])
                found.update(terms)
        if found:
            yield pd.DataFrame([(*term, n) for term, n in found.items()], columns=["term", "stem", "n"])

    return labelled.mapInPandas(count, "term string, stem boolean, n long").groupBy("term", "stem").agg(F.sum("n").alias("n"))


def learn_lexicon(labelled: DataFrame, *, least_documents: int = 5, least_evidence: float = 2.5, most_terms: int = 2000) -> Lexicon:
    """Terms from documents with ``_text`` and ``_y`` (1: toxic); a stem replaces the words that it explains as well.

    ``labelled`` is a bounded sample, so its terms fit the driver.  Only terms of ``least_documents`` toxic
    documents are looked for in the clean ones.
    """
    toxic = _documents_with(labelled.where("_y = 1")).where(F.col("n") >= least_documents).toPandas()
    wanted = set(zip(toxic["term"], toxic["stem"]))
    clean = _documents_with(labelled.where("_y = 0"), wanted).withColumnRenamed("n", "clean").toPandas()
    found = toxic.merge(clean, "left", ["term", "stem"]).fillna({"clean": 0}).sort_values(["term", "stem"])
    sizes = {r["_y"]: r["count"] for r in labelled.groupBy("_y").count().collect()}
    found["weight"] = _evidence(found["n"], found["clean"], sizes.get(1, 0), sizes.get(0, 0))
    found = found[found["weight"] >= least_evidence]
    whole = ~found["stem"].astype(bool)
    stems = found[~whole]
    kept: dict[str, float] = {}
    for term, weight in zip(stems["term"], stems["weight"]):  # a longer stem only if it says clearly more
        if weight > max((kept[term[:k]] for k in range(SHORTEST_STEM, len(term)) if term[:k] in kept), default=-9) + 0.7:
            kept[term] = weight
    terms = [(t, True, w) for t, w in kept.items()]
    for term, weight in zip(found["term"][whole], found["weight"][whole]):
        if weight > max((kept[term[:k]] for k in range(SHORTEST_STEM, len(term)) if term[:k] in kept), default=-9) + 0.7:
            terms.append((term, False, weight))
    return Lexicon(sorted(terms, key=lambda t: (-t[2], t[0], t[1]))[:most_terms])


# -- hits and their windows ------------------------------------------------------------------


_QUOTE = next(word_blocks(['"'])).hash[0]


@dataclass
class Hits:
    """The hits of one block of texts: text number, term, edits, and the buckets of the words around (0: none)."""

    row: np.ndarray
    term: np.ndarray
    edits: np.ndarray
    around: np.ndarray
    texts: np.ndarray  # numbers of the texts in the block
    n_words: np.ndarray  # how many words each of them has there


class _Remembered:
    """The terms of the words that a task has met, so that common words walk the trie once."""

    def __init__(self, lexicon: Lexicon) -> None:
        self.lexicon = lexicon
        self.forget()

    def forget(self) -> None:
        self.hash, self.term, self.edits = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def find(self, words: Words, one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Term and edits of the words at ``one``, which are distinct and in the order of their hashes."""
        wanted = words.hash[one]
        new = one[~np.isin(wanted, self.hash, assume_unique=True)]
        if len(self.hash) + len(new) > CACHED_WORDS:
            self.forget()
            new = one
        raw = words.data.tobytes()
        stop = np.minimum(words.end[new], words.start[new] + 4 * READ + 4)  # a letter has four bytes at most
        term, edits = self.lexicon.find([raw[a:b].decode("utf-8", "replace") for a, b in zip(words.start[new].tolist(), stop.tolist())])
        place = np.searchsorted(self.hash, words.hash[new])
        self.hash = np.insert(self.hash, place, words.hash[new])
        self.term, self.edits = np.insert(self.term, place, term), np.insert(self.edits, place, edits)
        at = np.searchsorted(self.hash, wanted)
        return self.term[at], self.edits[at]


def _hits(texts: pd.Series, known: _Remembered) -> Iterator[Hits]:
    for words in word_blocks(_readable(texts)):
        yield _block_hits(words, known)


def _block_hits(words: Words, known: _Remembered) -> Hits:
    _, one, which = np.unique(words.hash, return_index=True, return_inverse=True)
    term, edits = known.find(words, one)
    hit = np.flatnonzero(term[which])
    bucket = np.where(words.hash[one] == _QUOTE, 1, 2 + (words.hash[one] % np.uint64(CONTEXT_BUCKETS - 2)).astype(np.int64))
    near = hit[:, None] + np.array([d for d in range(-REACH, REACH + 1) if d])
    inside = (near >= 0) & (near < len(which))
    near = np.clip(near, 0, max(len(which) - 1, 0))
    inside &= words.row[near] == words.row[hit][:, None]
    rows, n = np.unique(words.row, return_counts=True)
    return Hits(words.row[hit], term[which[hit]], edits[which[hit]], np.where(inside, bucket[which[near]], 0), rows, n)


@dataclass
class WindowModel:
    """The weight of each word bucket beside a hit; adds up to the log odds that the hit is meant."""

    weights: np.ndarray
    bias: float

    def meant(self, around: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[around].sum(1) + self.bias, -20, 20)))


def fit_windows(around: np.ndarray, toxic: np.ndarray, rounds: int = 200, rate: float = 0.5, decay: float = 0.02) -> WindowModel:
    """Logistic regression on the words beside hits; without hits in clean documents every hit counts as meant."""
    model = WindowModel(np.zeros(CONTEXT_BUCKETS), 0.0)
    if not len(toxic) or toxic.all():
        return WindowModel(model.weights, 20.0)
    for _ in range(rounds):
        error = (toxic - model.meant(around)) / len(toxic)
        step = np.bincount(around.ravel(), np.repeat(error, around.shape[1]), CONTEXT_BUCKETS) - decay * model.weights / len(toxic)
        step[0] = 0
        model = WindowModel(model.weights + rate * CONTEXT_BUCKETS**0.5 * step, model.bias + rate * error.sum())
    return model


# -- documents ---------------------------------------------------------------------------------


def inputs(texts: pd.Series, known: _Remembered, windows: WindowModel) -> np.ndarray:
    """Per text: hits as written and misspelt, their share of the words, their evidence, and its length."""
    out = np.zeros((len(texts), 7))
    strongest = np.zeros(len(texts))
    for hits in _hits(texts, known):
        meant = windows.meant(hits.around)
        weight = known.lexicon.weights[hits.term] * meant
        for column, value in enumerate((meant * (hits.edits == 0), meant * (hits.edits == 1), weight * (hits.edits == 0), weight * (hits.edits == 1))):
            np.add.at(out[:, column], hits.row, value)
        np.maximum.at(strongest, hits.row, weight / (1 + hits.edits))
        out[hits.texts, 6] += hits.n_words
    out[:, 4] = strongest
    out[:, 5] = out[:, 0] / np.maximum(out[:, 6], 1)
    out[:, [0, 1, 2, 3, 6]] = np.log1p(out[:, [0, 1, 2, 3, 6]])
    return out


@dataclass
class ToxicityModel:
    """The lexicon, the window weights and the network that reads what they find."""

    lexicon: Lexicon
    windows: WindowModel
    network: TwoLayerNetwork | None
    constant: float = 0.5

    def score(self, text: Column | str) -> Column:
        """Column: the calibrated probability (0 to 1) that a text is toxic."""

        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known = _Remembered(self.lexicon)
            for texts in batches:
                if self.network is None:
                    yield pd.Series(np.full(len(texts), self.constant))
                else:
                    yield pd.Series(self.network.probabilities(inputs(texts, known, self.windows))[:, 1].astype(float))

        return F.pandas_udf(scores, "double")(text)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic", sample_rows: int = 20_000,
) -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled documents.

    ``labels`` holds ``key`` and a 0/1 ``label``; NULL labels and labels without a document are left out.
    With labels of one kind only, every text scores that kind's share (0.5 without any labels).  NULL and empty
    texts have no hits and get the score of a text without any.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key), F.col(label).cast("int").alias("_y"))
    chosen = bounded_sample(known, key, sample_rows)
    labelled = materialize(docs.select(F.col(key), F.col(text).alias("_text")).join(F.broadcast(chosen), key).select("_y", "_text"))
    lexicon = learn_lexicon(labelled)

    def windows_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _Remembered(lexicon)
        for batch in batches:
            for hits in _hits(batch["_text"], known):
                place = np.arange(len(hits.row)) - np.searchsorted(hits.row, hits.row)
                used = place < TRAINING_HITS
                if used.any():
                    yield pd.DataFrame({"y": batch["_y"].to_numpy()[hits.row[used]], "around": list(hits.around[used])})

    found = labelled.mapInPandas(windows_of, "y int, around array<int>").toPandas()
    around = np.array(found["around"].tolist(), np.int64).reshape(len(found), 2 * REACH)
    windows = fit_windows(around, found["y"].to_numpy())

    def numbers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _Remembered(lexicon)
        for batch in batches:
            yield pd.DataFrame({"y": batch["_y"], "x": list(inputs(batch["_text"], known, windows))})

    rows = labelled.mapInPandas(numbers, "y int, x array<double>").collect()
    y = np.array([r["y"] for r in rows], np.int64)
    if len(set(y.tolist())) < 2:
        return ToxicityModel(lexicon, windows, None, float(y.mean()) if len(y) else 0.5)
    x = np.array([r["x"] for r in rows])
    order = np.lexsort((*x.T, y))  # tasks finish in any order; training must not depend on it
    return ToxicityModel(lexicon, windows, TwoLayerNetwork(hidden=16).fit(x[order], y[order], 2))
