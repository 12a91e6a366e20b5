"""SimHash near-duplicates through multi-index hashing.

A document's fingerprint has a bit set where more than half of its word shingles' 64-bit hashes have
it.  Fingerprints that differ in at most ``max_bits`` bits are linked; linked documents form classes.

To find the links without comparing all pairs, a fingerprint is cut into three segments.  If two
fingerprints differ in at most four bits, then they differ in at most one bit of the first or of the
second segment, or agree in the third: otherwise they would differ in 2 + 2 + 1 bits.  So each fingerprint is
stored under its three segment values, looks up every value in the small Hamming ball around each of
its own segments, and the candidates found there are checked over all 64 bits.

Equal fingerprints are merged first, so thousands of copies cost one look-up.  A bucket's candidates
are linked as a spanning forest, never as all pairs, so a dense group of near copies yields as many
links as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.llm.components import components
from barhouse.llm.stored import materialize

SEGMENTS = ((0, 22), (22, 22), (44, 20))  # first bit and width
_SET = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 for NULL or no words."""
    words = text.encode("utf-8", "replace").lower().split() if isinstance(text, str) else []
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(1, len(words) - shingle + 1)
    spans = zip(starts[:count].tolist(), ends[-count:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, count).view(np.uint8)
    bits = np.concatenate([np.bincount(hashes[k::8], minlength=256) @ _SET for k in range(8)])
    return int(np.packbits(2 * bits > count, bitorder="little").view(np.int64)[0])


def simhash(text: Column | str, shingle: int) -> Column:
    """Column: the SimHash of a text's lower-case (A-Z) word shingles, as a signed long."""

    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return F.pandas_udf(fingerprints, "long")(text)


def _ball(value: Column, width: int, radius: int) -> Column:
    """The values within ``radius`` (0 or 1) bits of a segment value."""
    return F.array(value, *(value.bitwiseXOR(F.lit(1 << k)) for k in range(width if radius else 0)))


def _forest(stored: np.ndarray, sought: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all of one bucket's fingerprints connected within ``max_bits`` bits.

    A search from each fingerprint compares it with those not reached yet, so dense groups are
    reached at once and not compared again.
    """
    left = np.unique(np.concatenate((stored, sought)))
    links = []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            links += [(int(at), int(x)) for x in left[near]]
            queue += list(left[near])
            left = left[~near]
    return links


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` (at most 4) bits of each other.

    ``prints`` has one long column ``fp`` without repeats.  Links within a dense group form a forest;
    their connected components are those of all links.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("three segments with balls of radius 1, 1 and 0 find at most 4 differing bits")
    entries = []
    for k, ((first, width), radius) in enumerate(zip(SEGMENTS, (1, 1, 0), strict=True)):
        value = F.shiftrightunsigned("fp", first).bitwiseAND(F.lit((1 << width) - 1)) + F.lit(k << 22)
        stored = F.array(F.struct(value.alias("bucket"), F.lit(True).alias("stored")))
        if not radius:
            entries.append(stored)
            continue
        ball = F.slice(_ball(value, width, radius), 2, width)
        entries += [stored, F.transform(ball, lambda v: F.struct(v.alias("bucket"), F.lit(False).alias("stored")))]
    rows = prints.select("fp", F.inline(F.concat(*entries)))
    buckets = rows.groupBy("bucket").agg(
        F.collect_list(F.when(F.col("stored"), F.col("fp"))).alias("stored"),
        F.collect_list(F.when(~F.col("stored"), F.col("fp"))).alias("sought"),
    ).where((F.size("stored") > 0) & (F.size("stored") + F.size("sought") > 1))

    small = F.size("stored") * (F.size("stored") + F.size("sought")) <= 64

    def forests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for stored, sought in zip(batch["stored"], batch["sought"], strict=True):
                links = _forest(np.asarray(stored, np.int64), np.asarray(sought, np.int64), max_bits)
                if links:
                    yield pd.DataFrame(links, columns=["a", "b"])

    pairs = buckets.where(small).select(F.explode("stored").alias("a"), F.concat("stored", "sought").alias("others"))
    few = pairs.select("a", F.explode(F.filter(
        "others", lambda b: (b != F.col("a")) & (F.bit_count(b.bitwiseXOR(F.col("a"))) <= max_bits))).alias("b"))
    return few.unionAll(buckets.where(~small).mapInPandas(forests, "a long, b long"))


def near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """``key``, ``fp`` (long) and ``component`` per row of ``docs``: the smallest key reachable over links.

    NULL and empty texts have fingerprint 0 and are linked like any other.  Rows that repeat a key keep
    their own fingerprints and rows; a NULL key gets its component too.
    """
    prints = materialize(docs.select(F.col(key), simhash(text, shingle).alias("fp")))
    # One row per fingerprint from here on, so copies cost nothing.
    distinct = materialize(prints.groupBy("fp").agg(F.min(key).alias("least")))
    found = components(near_links(distinct.select("fp"), max_bits))
    rooted = distinct.join(found.select(F.col("a").alias("fp"), F.col("b").alias("root")), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component"))
    named = materialize(rooted.join(least, "root").select("fp", "component"))
    return prints.join(named, "fp").select(key, "fp", "component")


def one_row_per_key(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``docs`` with one row of each repeated key (the least text); rows with a NULL key all stay.

    Only the rows of repeated keys are moved, so a table without any is returned as it is.
    """
    repeated = docs.groupBy(key).count().where(F.col(key).isNotNull() & (F.col("count") > 1)).select(key)
    if repeated.isEmpty():
        return docs
    least = docs.join(repeated, key, "left_semi").groupBy(key).agg(
        F.min_by(F.struct(*docs.columns), F.struct(F.col(text), F.xxhash64(*docs.columns))).alias("_row"))
    return docs.join(repeated, key, "left_anti").unionByName(least.select("_row.*"))


def drop_near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """``docs`` with one row of each class kept, the one with the smallest key.

    Rows that repeat a key are one document, of which one row stays; rows with a NULL key all stay.
    """
    single = one_row_per_key(docs, key, text)
    found = near_duplicates(single, key=key, text=text, shingle=shingle, max_bits=max_bits)
    return single.join(found.where(F.col(key) > F.col("component")).select(key), key, "left_anti").select(*docs.columns)
