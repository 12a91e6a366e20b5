"""Collocation mining: word pairs and triples that occur together far more often than apart.

Every phrase of one to three words is counted.  Each task cuts its texts into shards, sorts a shard's phrases
and builds a weighted acyclic automaton from them: reading a phrase word by word leads to its count, phrases
with a common beginning share its arcs, and beginnings that go on alike share one state.  Shards pass on
automata, not phrases, and one task per range of phrases unites them and adds their weights.

A range holds a slice of all phrases by their hash, so a very common word or pair is spread over all ranges.
A phrase found at least ``min_count`` times has only parts found at least that often, so the rest is
dropped once counts are complete, without loss.  Candidates are then composed with the counts of their parts by
joins, in which Spark splits the parts that very many candidates share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.llm.stored import materialize
from barhouse.llm.text_blocks import mix, span_hashes
from barhouse.session import default_partitions

LONGEST = 3
SHARD_BYTES = 8 << 20  # of text; its distinct words can be numbered in WORD_BITS bits
WORD_BITS = 21
LEAST_RANGES = 64
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CLASS = np.zeros(256, np.uint8)  # 0 in a word, 1 between words, 2 between pieces
_CLASS[list(b" \t")] = 1
_CLASS[list(b".,;:!?\n\v\f\r")] = 2

_SHARDS = "lang string, range int, words binary, counter binary"
_COUNTS = "lang string, w1 string, w2 string, w3 string, size int, count long"


def _pack(data: np.ndarray) -> bytes:
    return len(data.tobytes()).to_bytes(8, "little") + pa.compress(data.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True), dtype)


# -- words ---------------------------------------------------------------------------------


def _word_array(length: np.ndarray, letters: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(letters))])


def _buffers(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """End positions (after a leading 0) and letters of a word array made by this module or by ``take``."""
    _, ends, letters = words.buffers()
    ends = np.frombuffer(ends, np.int64)[words.offset : words.offset + len(words) + 1]
    return ends, np.frombuffer(letters, np.uint8) if letters is not None else np.zeros(0, np.uint8)


def _packed_words(words: pa.Array) -> bytes:
    ends, letters = _buffers(words)
    length = np.append(len(words), np.diff(ends)).astype(np.uint32)
    return _pack(np.concatenate([length.view(np.uint8), letters[: ends[-1]]]))


def _unpacked_words(packed: bytes) -> pa.Array:
    data = _unpack(packed, np.uint8)
    n = int(data[:4].view(np.uint32)[0])
    return _word_array(data[4 : 4 + 4 * n].view(np.uint32), data[4 + 4 * n :])


# -- counters --------------------------------------------------------------------------------


def _states(arcs: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the states with ``size`` consecutive arcs each from 1, equal ones alike; and which are the first of their kind."""
    first = np.cumsum(size) - size
    place = np.arange(len(arcs)) - np.repeat(first, size)
    mixed = mix(mix(mix(arcs[:, 0].astype(np.uint64)) + arcs[:, 1].astype(np.uint64)) + arcs[:, 2].astype(np.uint64) + place.astype(np.uint64))
    _, found, which = np.unique(np.add.reduceat(mixed, first), return_index=True, return_inverse=True)
    like = found[which]
    # States are shared only if all their arcs agree, not just their hashes.
    other = np.minimum(np.repeat(first[like], size) + place, len(arcs) - 1)
    same = np.logical_and.reduceat((arcs[other] == arcs).all(1), first) & (size == size[like])
    like = np.where(same, like, np.arange(len(size)))
    new = like == np.arange(len(size))
    return np.cumsum(new)[like], new


@dataclass
class PhraseCounter:
    """A weighted acyclic automaton that reads phrases of up to three words, given by number from 1.

    ``levels`` holds, for the first, second and third word, the number of arcs of each state (state 0 has
    none) and the arcs: word, next state, and the count of the phrase that ends there (0 if none does).
    """

    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, phrases: np.ndarray, counts: np.ndarray) -> PhraseCounter:
        """From distinct phrases in sorted order, one row each, with 0 after their last word."""
        levels: list[tuple[np.ndarray, np.ndarray]] = []
        changed = np.ones((len(phrases), LONGEST + 1), bool)  # whether the first d words differ from the row before
        changed[1:, 0] = False
        changed[1:, 1:] = np.logical_or.accumulate(phrases[1:] != phrases[:-1], axis=1)
        ahead = np.zeros(len(phrases), np.int64)  # the state behind each row's first d words
        for d in range(LONGEST, 0, -1):
            at = np.flatnonzero(changed[:, d] & (phrases[:, d - 1] > 0))
            ends = phrases[at, d] == 0 if d < LONGEST else np.ones(len(at), bool)
            arcs = np.column_stack([phrases[at, d - 1], ahead[at], np.where(ends, counts[at], 0)])
            # Rows that agree in their first d - 1 words form one state.
            group = np.cumsum(changed[:, d - 1]) - 1
            size = np.bincount(group[at], minlength=group[-1] + 1)
            used = np.flatnonzero(size)
            state = np.zeros(len(size), np.int64)
            number, new = _states(arcs, size[used])
            state[used] = number
            levels.append((np.append(0, size[used][new]), arcs[np.repeat(new, size[used])]))
            ahead = state[group]
        return cls(levels[::-1])

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """The phrases that have a count, one row each, and their counts."""
        state, begun = np.ones(1, np.int64), np.zeros((1, 0), np.int64)
        found, counts = [], []
        for size, arcs in self.levels:
            n = size[state]
            first = (np.cumsum(size) - size)[state]
            at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            begun = np.column_stack([np.repeat(begun, n, axis=0), arcs[at, 0]])
            state = arcs[at, 1]
            ends = arcs[at, 2] > 0
            found.append(np.pad(begun[ends], ((0, 0), (0, LONGEST - begun.shape[1]))))
            counts.append(arcs[at, 2][ends])
        return np.concatenate(found), np.concatenate(counts)

    def to_bytes(self) -> bytes:
        parts = [np.array([n for size, arcs in self.levels for n in (len(size), len(arcs))])]
        for size, arcs in self.levels:
            parts += [size, *arcs.T]
        return _pack(np.concatenate(parts).astype(np.uint32))

    @classmethod
    def from_bytes(cls, packed: bytes) -> PhraseCounter:
        data = _unpack(packed, np.uint32).astype(np.int64)
        levels, at = [], 2 * LONGEST
        for states, arcs in data[:at].reshape(-1, 2):
            levels.append((data[at : at + states], data[at + states : at + states + 3 * arcs].reshape(3, -1).T))
            at += states + 3 * arcs
        return cls(levels)


# -- shards ------------------------------------------------------------------------------------


def _shard(texts: list[bytes], ranges: int) -> Iterator[tuple[int, bytes, bytes]]:
    """The counters of all phrases in ``texts``, one per range, each with the words it uses."""
    data = _LOWER[np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)]
    kind = _CLASS[data]
    inside = kind == 0
    edge = np.flatnonzero(np.diff(inside.view(np.int8)))
    start, end = edge[::2] + 1, edge[1::2] + 1
    if not len(start):
        return
    found = _word_array(end - start, data[inside]).dictionary_encode()
    word = found.indices.to_numpy().astype(np.uint64) + np.uint64(1)
    ends, letters = _buffers(found.dictionary)
    hashes = np.append(np.uint64(0), span_hashes(letters, ends[:-1], ends[1:]))
    pieces = np.cumsum(kind == 2)[start]
    shift = np.uint64(WORD_BITS)
    one, two = word << shift + shift, word[:-1] << shift + shift | word[1:] << shift
    keys = [one, two[pieces[1:] == pieces[:-1]]]
    if len(word) > 2:
        keys.append((two[:-1] | word[2:])[pieces[2:] == pieces[:-2]])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    low = np.uint64((1 << WORD_BITS) - 1)
    phrases = np.column_stack([keys >> shift + shift, keys >> shift & low, keys & low]).astype(np.int64)
    mixed = mix(mix(mix(hashes[phrases[:, 0]]) + hashes[phrases[:, 1]]) + hashes[phrases[:, 2]])
    part = ((mixed >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(ranges + 1))
    for r in range(ranges):
        rows = order[bounds[r] : bounds[r + 1]]
        if len(rows):
            used, number = np.unique(phrases[rows], return_inverse=True)
            own = number.reshape(-1, LONGEST) + (used[0] > 0)  # 0 stays the mark of a short phrase
            words = found.dictionary.take(pa.array(used[used > 0] - 1))
            yield r, _packed_words(words), PhraseCounter.build(own, counts[rows]).to_bytes()


def _pieces(text: str) -> Iterator[bytes]:
    """A text in parts of about a shard's size, cut where no phrase runs across."""
    raw = text.encode("utf-8", "replace")
    at = 0
    while len(raw) - at > SHARD_BYTES:
        cut = max(raw.rfind(mark, at, at + SHARD_BYTES) for mark in (b".", b",", b"\n"))
        if cut <= at:
            break
        yield raw[at:cut]
        at = cut
    yield raw[at:]


def _counted_shards(docs: DataFrame, ranges: int) -> DataFrame:
    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[str, list[bytes]] = {}
        size: dict[str, int] = {}

        def flush(lang: str) -> pd.DataFrame:
            size.pop(lang)
            rows = [(lang, *row) for row in _shard(waiting.pop(lang), ranges)]
            return pd.DataFrame(rows, columns=["lang", "range", "words", "counter"])

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                for piece in _pieces(text):
                    if size.get(lang, 0) + len(piece) > SHARD_BYTES and lang in waiting:
                        yield flush(lang)
                    waiting.setdefault(lang, []).append(piece)
                    size[lang] = size.get(lang, 0) + len(piece)
                    if sum(size.values()) > 4 * SHARD_BYTES:
                        yield flush(max(size, key=size.get))
        for lang in list(waiting):
            yield flush(lang)

    return docs.mapInPandas(shards, _SHARDS)


def _united(shards: pd.DataFrame, min_count: int) -> pd.DataFrame:
    """The phrases of one range found ``min_count`` times or more, and (size 0) how many words it counted."""
    vocabularies = [_unpacked_words(w) for w in shards["words"]]
    every = pa.concat_arrays(vocabularies).dictionary_encode()
    number = np.append(0, every.indices.to_numpy().astype(np.int64) + 1)
    phrases, counts, first = [], [], 0
    for words, packed in zip(vocabularies, shards["counter"]):
        own, count = PhraseCounter.from_bytes(packed).phrases()
        phrases.append(number[np.where(own > 0, own + first, 0)].astype(np.int32))
        counts.append(count)
        first += len(words)
    phrases, counts = np.concatenate(phrases), np.concatenate(counts)
    total = counts[phrases[:, 1] == 0].sum()
    order = np.lexsort(phrases.T[::-1])
    phrases, counts = phrases[order], counts[order]
    new = np.flatnonzero(np.append(True, (phrases[1:] != phrases[:-1]).any(1)))
    phrases, counts = phrases[new], np.add.reduceat(counts, new)
    phrases, counts = phrases[counts >= min_count], counts[counts >= min_count]
    lang = shards["lang"].iloc[0]
    texts = [every.dictionary.cast(pa.large_string()).take(pa.array(np.where(c > 0, c - 1, 0), mask=c == 0)).to_pandas() for c in phrases.T]
    found = pd.DataFrame({"lang": lang, "w1": texts[0], "w2": texts[1], "w3": texts[2], "size": (phrases > 0).sum(1), "count": counts})
    return pd.concat([found, pd.DataFrame({"lang": [lang], "w1": [None], "w2": [None], "w3": [None], "size": [0], "count": [total]})])


def phrase_counts(docs: DataFrame, *, text: str = "text", lang: str = "lang", min_count: int = 10, ranges: int | None = None) -> DataFrame:
    """All phrases of one to three words (w1, w2, w3) found at least ``min_count`` times per language.

    Rows of size 0 add up to the number of words of their language.  ``ranges`` tasks unite the shards; by
    default as many as the session's shuffle partitions, which should grow with the input.
    """
    ranges = ranges or max(LEAST_RANGES, default_partitions(docs.sparkSession))
    texts = docs.where(F.col(text).isNotNull()).select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    return _counted_shards(texts, ranges).groupBy("lang", "range").applyInPandas(lambda shards: _united(shards, min_count), _COUNTS)


# -- scores --------------------------------------------------------------------------------------


def _exact(c: str) -> Column:
    return F.col(c).cast("decimal(15,0)")


def collocations(
    docs: DataFrame, *, text: str = "text", lang: str = "lang", min_count: int = 10, top: int = 2000, absorbed: int = 50,
    ranges: int | None = None,
) -> DataFrame:
    """Each language's ``top`` phrases of two or three words by how much more often they occur than their parts suggest.

    With a phrase found ``a`` times and its two parts ``l`` and ``r`` times, the score is a * a / (l * r) in
    millionths, rounded down, for the cut where it is least.  A pair is dropped if ``absorbed`` percent or more of
    its occurrences may lie inside one longer phrase.  Texts are lower-cased (A to Z), and no phrase runs across
    ``. , ; : ! ?`` or a line break.  A NULL language counts as "und"; NULL and empty texts hold no phrase.
    """
    counts = materialize(phrase_counts(docs, text=text, lang=lang, min_count=min_count, ranges=ranges))
    words = counts.where("size = 1").select("lang", F.col("w1").alias("w"), F.col("count").alias("f"))
    pairs = counts.where("size = 2").select("lang", "w1", "w2", F.col("count").alias("a"))
    triples = counts.where("size = 3").select("lang", "w1", "w2", "w3", F.col("count").alias("a"))

    def with_word(rows: DataFrame, word: str, name: str) -> DataFrame:
        return rows.join(words.select("lang", F.col("w").alias(word), F.col("f").alias(name)), ["lang", word])

    def with_pair(rows: DataFrame, first: str, second: str, name: str) -> DataFrame:
        return rows.join(pairs.select("lang", F.col("w1").alias(first), F.col("w2").alias(second), F.col("a").alias(name)), ["lang", first, second])

    def cut(k: int, left: str, right: str) -> Column:
        score = F.call_function("div", _exact("a") * _exact("a") * F.lit(1_000_000).cast("decimal(7,0)"), _exact(left) * _exact(right))
        return F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))

    longer = triples.select("lang", "w1", "w2", "a").unionAll(triples.select("lang", F.col("w2").alias("w1"), F.col("w3").alias("w2"), "a"))
    inside = longer.groupBy("lang", "w1", "w2").agg(F.max("a").alias("longer"))
    scored_pairs = (
        with_word(with_word(pairs, "w1", "f1"), "w2", "f2").join(inside, ["lang", "w1", "w2"], "left")
        .where(F.coalesce(F.col("longer") * 100 < F.col("a") * absorbed, F.lit(True)))
        .select("lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), "a", cut(1, "f1", "f2").alias("cut")))
    parts = with_pair(with_pair(with_word(with_word(triples, "w1", "f1"), "w3", "f3"), "w1", "w2", "f12"), "w2", "w3", "f23")
    scored_triples = parts.select("lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), "a",
                                  F.least(cut(1, "f1", "f23"), cut(2, "f12", "f3")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase"))
    ranked = scored_pairs.unionAll(scored_triples).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counts.where("size = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
