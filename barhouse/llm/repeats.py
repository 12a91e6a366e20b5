"""Removing passages that an earlier document already has, with merged Burrows-Wheeler transforms.

A byte goes if a string of ``length`` bytes that covers it also starts in a document with a smaller key.
Whether two strings are equal is read off the sorted suffixes of the texts, but no task can hold all of them, and
most text is not repeated at all.  So the work is cut down in steps that lose no repeat:

1. Every string of ``length`` bytes has an *anchor*, the least hash among its ``ANCHOR``-byte substrings.
   Equal strings have equal anchors.  Neighbouring strings mostly share theirs, so a text falls into runs of
   strings with one anchor.  Runs whose anchor no other document has are dropped, by a bitmap that grows with
   the anchors that several documents have; an accidental hit in the bitmap costs time and changes nothing.
2. What is left is cut into sections at certain anchors, so equal passages are cut alike.  Of equal sections the
   one with the smallest key goes on; the others are repeats as a whole.  Copies end here.
3. In the sections, runs are found again, of strings that also share a longer anchor with another section.  Equal
   runs are merged to one with the smallest key.  If an anchor has one run left, that run's key decides.
4. Otherwise the anchor's runs are compared as suffixes.  They are dealt into shards; each shard's suffixes are
   sorted and give its Burrows-Wheeler transform.  The transforms are merged by refining their interleave: each
   pass sorts it stably by the transforms' next two characters, after which it is right for two more.  After
   ``length`` characters, the blocks that never parted are the suffixes with a common prefix of that length: the
   repeated intervals.  The shards' suffixes are never sorted again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.llm.stored import discard, materialize
from barhouse.llm.text_blocks import mix, span_hashes

ANCHOR = 24  # bytes; shorter ones recur by chance in unrelated texts
LONG_ANCHOR = 40
LONGEST_RUN = 512  # strings in a run
SECTION_RUNS = 8  # in a section, on average
MARKED_AT_ONCE = 1 << 20
MARK_BITS = 38  # of an anchor; with fewer, different anchors of a large corpus would often pass for one
PARTS = 1 << 10  # of the marks, by their first bits
PART_SIZE = (1 << MARK_BITS) // PARTS
BITS_PER_MARK = 8  # in the bitmap, at least, unless it would be larger than 128 MB
LEAST_BITS, MOST_BITS = 1 << 10, 1 << 20  # of a part in the bitmap
SHARD_BYTES = 1 << 15
ROWS_AT_ONCE = 1000
CHUNK_BYTES = 1 << 17  # of runs that are compared at once, whole anchors
PIECE = 1 << 22
BLOCK_BYTES = 1 << 17  # hashes of a block fit a core's cache


def _anchors(data: np.ndarray, length: int, size: int) -> np.ndarray:
    """The anchor, of ``size`` bytes, of the string of ``length`` bytes at each position."""
    h = data.astype(np.uint64) + np.uint64(1)
    hashed = 1
    while hashed < size:  # hashes of 2, 4, 8, 16 and at last ``size`` bytes
        step = min(hashed, size - hashed)
        h = h[:-step] + h[step:] * np.uint64(pow(0x9E3779B97F4A7C15, hashed, 1 << 64))
        hashed += step
    least, wide, width = mix(h), 1, length - size + 1
    while 2 * wide <= width:
        least = np.minimum(least[:-wide], least[wide:])
        wide *= 2
    return np.minimum(least[: len(least) - (width - wide)], least[width - wide :])


def _mark(anchors: np.ndarray) -> np.ndarray:
    """``MARK_BITS`` bits of each anchor.  Anchors are least hashes, so their own first bits are mostly 0."""
    return mix(anchors * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - MARK_BITS)


def _places(marks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each mark within its part's ``size`` (a power of two) bits."""
    return marks & (size - 1), (marks >> 8) & (size - 1)


def _pieces(raw: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """A text in overlapping pieces that together hold each string of ``length`` bytes once."""
    for at in range(0, len(raw) - length + 1, PIECE):
        yield at, np.frombuffer(raw, np.uint8)[at : at + PIECE + length - 1]


def _blocks(raws: Iterable[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Many texts at once: their bytes end to end, which positions start a string inside one text, and of each
    piece the text's number, where it starts in the block and where in the text."""
    pieces: list[tuple[int, int, np.ndarray]] = []
    size = 0

    def block() -> tuple[np.ndarray, ...]:
        text, at, data = zip(*pieces, strict=True)
        ends = np.cumsum([len(d) for d in data])
        inside = np.ones(ends[-1], bool)
        inside[(ends[:, None] - np.arange(1, length)).ravel()] = False
        return np.concatenate(data), inside[: 1 - length], np.array(text), np.concatenate(([0], ends[:-1])), np.array(at)

    for number, raw in enumerate(raws):
        for at, data in _pieces(raw, length):
            pieces.append((number, at, data))
            size += len(data)
            if size > BLOCK_BYTES:
                yield block()
                pieces, size = [], 0
    if pieces:
        yield block()


def _runs(anchors: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of kept strings with one anchor."""
    new = (anchors[1:] != anchors[:-1]) | (kept[1:] != kept[:-1])
    starts = np.concatenate(([0], np.flatnonzero(new) + 1))
    ends = np.append(starts[1:], len(anchors))
    while (ends - starts).max() > LONGEST_RUN:
        starts = np.sort(np.concatenate((starts, starts[ends - starts > LONGEST_RUN] + LONGEST_RUN)))
        ends = np.append(starts[1:], len(anchors))
    return starts[kept[starts]], ends[kept[starts]]


def _shared_anchors(texts: DataFrame, length: int, size: int) -> np.ndarray:
    """A bitmap of the anchors that several rows of ``texts`` (one column of bytes) have."""

    def packed(found: list[np.ndarray]) -> pd.DataFrame:
        marks = np.sort(np.concatenate(found))
        marks = marks[np.append(marks[2:] != marks[:-2], [True] * min(2, len(marks)))]  # twice says enough
        part = marks // np.uint64(PART_SIZE)
        cuts = np.flatnonzero(np.diff(part.astype(np.int64), prepend=-1))
        # First all high bytes, then the next ones: sorted numbers then compress well.
        planes = (marks % np.uint64(PART_SIZE)).astype(">u4").view(np.uint8).reshape(-1, 4)
        return pd.DataFrame({"part": part[cuts].astype(np.int64), "marks": [x.T.tobytes() for x in np.split(planes, cuts[1:])]})

    def marked(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n = [], 0
        for batch in batches:
            for data, inside, text, starts, _ in _blocks(batch.iloc[:, 0], length):
                anchors = _anchors(data, length, size)
                new = np.flatnonzero(inside & np.append(True, (anchors[1:] != anchors[:-1]) | ~inside[:-1]))
                of = text[np.searchsorted(starts, new, "right") - 1].astype(np.uint64) << np.uint64(MARK_BITS)
                marks = np.sort(of | _mark(anchors[new]))
                found.append(marks[np.append(True, marks[1:] != marks[:-1])] & np.uint64((1 << MARK_BITS) - 1))  # once for each text
                n += len(found[-1])
                if n > MARKED_AT_ONCE:
                    yield packed(found)
                    found, n = [], 0
        if found:
            yield packed(found)

    def merged(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, at = [], None

        def several() -> pd.DataFrame:
            marks = np.sort(np.concatenate(held))
            twice = marks[1:][marks[1:] == marks[:-1]]
            twice = twice[np.append(True, twice[1:] != twice[:-1])[: len(twice)]]
            return pd.DataFrame({"part": [at], "n": [len(twice)], "marks": [twice.tobytes()]})

        for batch in batches:
            for part, raw in zip(batch["part"], batch["marks"], strict=True):
                if part != at:
                    if held:
                        yield several()
                    held, at = [], part
                held.append(np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(4, -1).T).view(">u4").ravel().astype(np.uint32))
        if held:
            yield several()

    marks = texts.mapInPandas(marked, "part long, marks binary").repartition("part").sortWithinPartitions("part")
    shared = materialize(marks.mapInPandas(merged, "part long, n long, marks binary"))
    wanted = (shared.agg(F.sum("n")).collect()[0][0] or 0) * BITS_PER_MARK // PARTS
    size = min(MOST_BITS, max(LEAST_BITS, 1 << wanted.bit_length()))

    def bits(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, raw in zip(batch["part"], batch["marks"], strict=True):
                told = np.zeros(size, bool)
                for place in _places(np.frombuffer(raw, np.uint32), size):
                    told[place] = True
                yield pd.DataFrame({"part": [part], "bits": [np.packbits(told).tobytes()]})

    bitmap = np.zeros((PARTS, size // 8), np.uint8)
    for row in shared.where("n > 0").mapInPandas(bits, "part long, bits binary").collect():  # PARTS rows at most
        bitmap[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    discard(shared)
    return bitmap.ravel()


def _shared(bitmap: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Whether each anchor is in the bitmap."""
    marks, size = _mark(anchors).view(np.int64), len(bitmap) * 8 // PARTS
    hit = np.arange(len(marks))
    for place in (0, 1):
        own = marks[hit]
        bit = own // PART_SIZE * size + _places(own, size)[place]
        hit = hit[(bitmap[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1]
    found = np.zeros(len(marks), bool)
    found[hit] = True
    return found


def _tables(rows: Iterable[tuple], columns: str, many: int) -> Iterator[pd.DataFrame]:
    """Tuples of equally long columns, joined to tables of about ``many`` rows."""
    names = [c.split()[0] for c in columns.split(", ")]
    found, n = [], 0
    for row in rows:
        found.append(row)
        n += len(row[0])
        if n > many:
            yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found)), strict=True)))
            found, n = [], 0
    if n:
        yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found)), strict=True)))


def _cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    said = np.empty(len(starts), object)
    said[:] = [data[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
    return said


def _sections(texts: DataFrame, length: int) -> DataFrame:
    """The parts of ``texts`` whose anchors other texts have, cut alike where they are alike."""
    bitmap = _shared_anchors(texts.select("text"), length, ANCHOR)
    columns = "row long, key long, start long, strings long, section long, bytes binary"

    def found(batches: Iterable[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            for row, key, raw in zip(batch["row"], batch["key"], batch["text"], strict=True):
                for at, data in _pieces(raw, length):
                    anchors = _anchors(data, length, ANCHOR)
                    new = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
                    ends, hit = np.append(new[1:], len(anchors)), _shared(bitmap, anchors[new])
                    opens = hit & (np.append(True, ~hit[:-1]) | (_mark(anchors[new]) % SECTION_RUNS == 0))
                    first = np.flatnonzero(opens)
                    if len(first):
                        last = np.maximum.reduceat(np.where(hit, ends, 0), first)
                        a, b = new[first], last + length - 1
                        yield (np.full(len(a), row), np.full(len(a), key), a + at, last - a,
                               span_hashes(data, a, b).view(np.int64), _cut(data, a, b))

    return materialize(texts.select("row", "key", "text").mapInPandas(lambda b: _tables(found(b), columns, 10_000), columns))


def _suffix_order(data: np.ndarray) -> np.ndarray:
    """Start positions of all rotations of ``data`` in sorted order, by doubling the compared length."""
    n, compared = len(data), 8
    eight = np.lib.stride_tricks.sliding_window_view(np.resize(data, n + 7), 8)
    key = np.ascontiguousarray(eight).view(">u8").ravel().astype(np.uint64)
    while True:
        order = np.argsort(key)
        said = key[order]
        new = np.concatenate(([0], np.cumsum(said[1:] != said[:-1])))
        if new[-1] == n - 1 or compared >= n:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = new
        key = rank * n + np.roll(rank, -compared)
        compared *= 2


def common_prefix_blocks(shards: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the joined shards, grouped by equal ``length`` first bytes, and each one's block number.

    Merges the shards' Burrows-Wheeler transforms: ``of`` is the interleave, the shard of each merged row.
    """
    orders = [_suffix_order(s) for s in shards]
    transform = np.concatenate([s[o - 1] for s, o in zip(shards, orders, strict=True)])
    pairs = transform | np.concatenate([s[o - 2] for s, o in zip(shards, orders, strict=True)]).astype(np.uint16) << 8
    first = np.cumsum([0, *map(len, shards[:-1])])
    positions = np.concatenate([o + f for o, f in zip(orders, first, strict=True)])
    of = np.repeat(np.arange(len(shards), dtype=np.min_scalar_type(len(shards))), list(map(len, shards)))
    row, block = np.arange(len(of)), np.zeros(len(of), np.int64)
    for step in range(0, length, 2):  # by two characters at once, but for an odd last one
        said = (pairs if step + 1 < length else transform)[row]
        order = np.argsort(said, kind="stable")
        said, block, of = said[order], block[order], of[order]
        # The n-th merged row of a shard is the shard's n-th row.
        row = np.empty(len(of), np.int64)
        row[np.argsort(of, kind="stable")] = np.arange(len(of))
        parted = (said[1:] != said[:-1]) | (block[1:] != block[:-1])
        block = np.zeros(len(of), np.int64)
        np.cumsum(parted, out=block[1:])
    return positions[row], block


def _lowest_keys(runs: list[bytes], keys: np.ndarray, length: int) -> list[np.ndarray]:
    """For each string in each run, the smallest key of a run that has the same string."""
    shards, size = [[]], 0
    for run in runs:
        if size > SHARD_BYTES:
            shards.append([])
            size = 0
        shards[-1].append(run)
        size += len(run) + 1
    joined = [np.frombuffer(b"\xff".join(s) + b"\xff", np.uint8) for s in shards]  # 0xff is in no UTF-8 text
    position, block = common_prefix_blocks(joined, length)
    sizes = np.array([len(r) + 1 for r in runs])
    starts = np.cumsum(sizes) - sizes
    run = np.searchsorted(starts, position, "right") - 1
    whole = position - starts[run] + length < sizes[run]
    low = np.where(whole, keys[run], np.iinfo(np.int64).max)
    least = np.minimum.reduceat(low, np.flatnonzero(np.diff(block, prepend=-1)))[block]
    found = np.empty(len(position), np.int64)
    found[position] = least
    return [found[a : a + n - length] for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)]


def _stretches(arrays: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of equal numbers end in each array, and their numbers."""
    joined, sizes = np.concatenate(arrays), np.array([len(a) for a in arrays])
    first = np.cumsum(sizes) - sizes
    new = np.append(True, joined[1:] != joined[:-1])
    new[first] = True
    at = np.flatnonzero(new)
    cuts = np.append(np.searchsorted(at, first), len(at)).tolist()
    stop = np.append(at[1:], len(joined)) - np.repeat(first, np.diff(cuts))
    ends, numbers = np.empty((2, len(arrays)), object)
    ends[:] = [stop[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    numbers[:] = [joined[at[a:b]] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return ends, numbers


def repeated_spans(docs: DataFrame, *, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """``row`` (the hash of key and text) and ``spans``: byte ranges that documents with smaller keys have too.

    ``length`` is at least ``LONG_ANCHOR``.  Spans may touch and overlap.  Texts shorter than ``length`` bytes,
    NULL texts and rows with a NULL key have none and cause none; rows that repeat a key cause none in each other.
    """
    texts = docs.where(F.octet_length(text) >= length).where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("key"), F.encode(text, "UTF-8").alias("text"), F.xxhash64(key, text).alias("row"))
    sections = _sections(texts, length)
    owners = sections.groupBy("section", "strings").agg(F.min("key").alias("owner"))
    owned = materialize(sections.join(owners, ["section", "strings"]).select(
        "row", "key", "start", "strings", "owner", F.when(F.col("key") == F.col("owner"), F.col("bytes")).alias("bytes")))
    discard(sections)
    first = owned.where("key = owner")
    bitmap = _shared_anchors(first.select("bytes"), length, LONG_ANCHOR)
    columns = "row long, key long, start long, strings long, anchor long, same long, bytes binary"

    def shared_runs(batches: Iterable[pd.DataFrame]) -> Iterator[tuple]:
        for batch in batches:
            rows, keys, starts = (batch[c].to_numpy() for c in ("row", "key", "start"))
            for data, inside, text, first_byte, at in _blocks(batch["bytes"], length):
                anchors = _anchors(data, length, ANCHOR)
                a, b = _runs(anchors, inside & _shared(bitmap, _anchors(data, length, LONG_ANCHOR)))
                if len(a):
                    piece = np.searchsorted(first_byte, a, "right") - 1
                    of = text[piece]
                    yield (rows[of], keys[of], a - first_byte[piece] + at[piece] + starts[of], b - a, anchors[a].view(np.int64),
                           span_hashes(data, a, b + length - 1).view(np.int64), _cut(data, a, b + length - 1))

    runs = materialize(first.select("row", "key", "start", "bytes").mapInPandas(
        lambda b: _tables(shared_runs(b), columns, 10_000), columns))
    distinct = runs.groupBy("anchor", "same").agg(F.min("key").alias("low"), F.first("bytes").alias("bytes"))

    def compared(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found(rows: pd.DataFrame) -> pd.DataFrame:
            several = rows["anchor"].duplicated(keep=False).to_numpy()
            ends, lows = np.full((2, len(rows)), None, object)
            if several.any():
                alike = rows[several]
                least = _lowest_keys(list(alike["bytes"]), alike["low"].to_numpy(), length)
                ends[several], lows[several] = _stretches(least)
            return rows[["anchor", "same", "low"]].assign(ends=ends, lows=lows)

        held, size = [], 0
        for batch in (b[at : at + ROWS_AT_ONCE] for b in batches for at in range(0, len(b), ROWS_AT_ONCE)):
            held.append(batch)
            size += batch["bytes"].str.len().sum()
            if size < CHUNK_BYTES:
                continue
            rows = pd.concat(held, ignore_index=True)
            last = rows["anchor"] == rows["anchor"].iloc[-1]  # its other runs may follow
            if not last.all():
                yield found(rows[~last])
            held = [rows[last]]
            size = held[0]["bytes"].str.len().sum()
        if held:
            yield found(pd.concat(held, ignore_index=True))

    # Strings next to each other with one smallest key are a stretch: ``ends`` in the run, and ``lows``.
    decided = materialize(distinct.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        compared, "anchor long, same long, low long, ends array<long>, lows array<long>"))

    judged = runs.drop("bytes").join(decided, ["anchor", "same"])
    whole = F.array(F.struct(F.col("start").alias("start"), (F.col("start") + F.col("strings") + length - 1).alias("end")))
    parts = F.array_compact(F.transform("lows", lambda low, i: F.when(low < F.col("key"), F.struct(
        (F.col("start") + F.coalesce(F.get("ends", i - 1), F.lit(0))).alias("start"),
        (F.col("start") + F.get("ends", i) + length - 1).alias("end")))))
    spans = judged.select("row", F.when(F.col("low") < F.col("key"), whole).otherwise(parts).alias("spans")).unionAll(
        owned.where("key > owner").select("row", whole.alias("spans")))
    return materialize(spans.where(F.size("spans") > 0).groupBy("row").agg(F.flatten(F.collect_set("spans")).alias("spans")))


def without_spans(text: Column, spans: Column) -> Column:
    """Column ``struct<kept binary, n_removed long, n_spans long>``: a text's bytes outside all spans."""

    def one(text: str | None, spans: Iterable[dict] | None) -> tuple[bytes, int, int]:
        raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        if spans is None or not len(spans):
            return raw.tobytes(), 0, 0
        change = np.zeros(len(raw) + 1, np.int32)
        np.add.at(change, [s["start"] for s in spans], 1)
        np.add.at(change, [s["end"] for s in spans], -1)
        gone = np.cumsum(change[:-1]) > 0
        return raw[~gone].tobytes(), int(gone.sum()), int((np.diff(gone.view(np.int8), prepend=0) == 1).sum())

    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans in batches:
            yield pd.DataFrame([one(t, s) for t, s in zip(texts, spans, strict=True)], columns=["kept", "n_removed", "n_spans"])

    return F.pandas_udf(cut, "kept binary, n_removed long, n_spans long")(text, spans)


def without_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """``key``, ``n_bytes``, ``kept`` (the remaining bytes), ``n_removed`` and ``n_spans`` per row of ``docs``."""
    spans = repeated_spans(docs, key=key, text=text, length=length)
    texts = docs.select(F.col(key), F.col(text).alias("_text"), F.xxhash64(key, text).alias("row"))
    cut = texts.join(spans, "row", "left").select(
        key, F.coalesce(F.octet_length("_text"), F.lit(0)).cast("long").alias("n_bytes"), without_spans(F.col("_text"), F.col("spans")).alias("cut"))
    return cut.select(key, "n_bytes", "cut.*")
