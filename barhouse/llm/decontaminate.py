"""Benchmark passages in training text, found through a positional inverted index.

A test item is cut into windows of consecutive words.  Every window is looked up by its rarest word: the
index stores, for just those words, where they stand in the training texts and the words around them.
A posting minus the word's offset in the window is where the window would have to start; the words
around it tell whether the whole window stands there (an exact match), or all its words do in another
order (a proximity match).  Common words are never posted unless a window has no other.

Everything is a DataFrame expression.  Words are compared with A-Z in lower case, and are runs of ASCII letters,
digits and all characters beyond ASCII.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.llm.stored import materialize

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def _lower(word: Column) -> Column:
    return F.translate(word, ascii_uppercase, ascii_lowercase)


def _key(word: Column | str) -> Column:
    """A quick key for looking words up; equal words have equal keys, and matches are compared in full."""
    return F.lower(word)


def item_windows(items: DataFrame, item: str, text: str, width: int) -> DataFrame:
    """``words`` (the window) and ``items`` (ids as sorted strings) per distinct window of the items.

    An item of fewer than ``width`` words is one window; one without words, or NULL, has none.
    """
    words = items.select(F.col(item).cast("string").alias("item"), F.transform(_words(text), _lower).alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - width + 1))
    cut = words.where(F.size("all") > 0).select("item", F.explode(F.transform(starts, lambda i: F.slice("all", i, width))).alias("words"))
    return cut.groupBy("words").agg(F.collect_set("item").alias("items"))


def phrase_matches(
    docs: DataFrame, items: DataFrame, *, key: str = "doc_id", text: str = "text", item: str = "item_id",
    item_text: str = "text", width: int = 13,
) -> DataFrame:
    """Where windows of ``items`` stand in ``docs``: ``key``, ``start`` and ``end`` (words, from 0), ``items``, ``exact``.

    ``exact`` is false for proximity matches: all words of the window stand within ``width`` words of its
    rarest one, but not as the phrase; ``start`` and ``end`` are where the phrase would be.
    """
    windows = materialize(item_windows(items, item, item_text, width).withColumn("window", F.xxhash64("words")))
    terms = materialize(windows.select(F.explode("words").alias("word")).select(_key("word").alias("term")).distinct())
    # The outer variants keep Spark from adding a size filter that would split every text twice.
    texts = docs.select(F.col(key).alias("doc"), _words(text).alias("all"))
    said = texts.select(F.explode_outer("all").alias("word")).select(_key("word").alias("term"))
    counts = materialize(said.join(terms, "term").groupBy("term").count())

    # A window with a word that no text has cannot occur, and is not looked up.
    spread = windows.select("window", F.posexplode("words").alias("offset", "word")).withColumn("term", _key("word"))
    anchors = spread.join(counts, "term").groupBy("window").agg(
        F.min(F.struct("count", "term", "offset")).alias("rarest"), F.count("*").alias("known"))
    looked_up = materialize(windows.join(anchors, "window").where(F.col("known") == F.size("words")).select(
        F.col("rarest.term").alias("term"), F.col("rarest.offset").alias("offset"), "words", "items"))

    rare = materialize(looked_up.select("term").distinct())
    postings = (
        texts.select("doc", "all", F.posexplode_outer("all").alias("at", "word"))
        .withColumn("term", _key("word"))
        .join(rare, "term")
        .select("doc", "at", "term", F.least("at", F.lit(width - 1)).alias("before"),
                F.slice("all", F.greatest(F.lit(1), F.col("at") - width + 2), 2 * width - 1).alias("around"))
    )
    postings = materialize(postings.withColumn("around", F.transform("around", _lower)))
    first = F.col("before") - F.col("offset")
    exact = (first >= 0) & (F.slice("around", F.greatest(first, F.lit(0)) + 1, F.size("words")) == F.col("words"))
    near = F.size(F.array_except("words", "around")) == 0
    return (
        postings.join(looked_up, "term")
        .where(exact | near)
        .select(F.col("doc").alias(key), (F.col("at") - F.col("offset")).alias("start"),
                (F.col("at") - F.col("offset") + F.size("words")).alias("end"), "items", exact.alias("exact"))
    )


def contamination(
    docs: DataFrame, items: DataFrame, *, key: str = "doc_id", text: str = "text", item: str = "item_id",
    item_text: str = "text", width: int = 13, share: int = 20,
) -> DataFrame:
    """How much of each text consists of test windows.

    Per row of ``docs``: ``key``, ``n_words``, ``n_hit`` (words inside exact matches), ``items`` (their
    ids, sorted as strings), ``n_near`` (proximity matches) and ``contaminated``: at least one word in
    ``share`` is hit.  A NULL text has no words.  Rows that repeat a key are judged by all their matches.
    """
    matches = materialize(phrase_matches(
        docs, items, key=key, text=text, item=item, item_text=item_text, width=width))
    before = Window.partitionBy(key).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = matches.where("exact").select(key, "start", "end").distinct()
    covered = F.greatest(F.lit(0), F.col("end") - F.greatest(F.col("start"), F.coalesce(F.max("end").over(before), F.lit(0))))
    hits = spans.withColumn("new", covered).groupBy(key).agg(F.sum("new").alias("n_hit"))
    found = matches.where("exact").select(key, F.explode("items").alias("item")).groupBy(key).agg(
        F.array_sort(F.collect_set("item")).alias("items"))
    near = matches.where("not exact").groupBy(key).agg(F.count("*").alias("n_near"))
    judged = hits.join(found, key).join(near, key, "full")
    sizes = docs.select(key, F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return sizes.join(judged, key, "left").select(
        key, "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"), ((n_hit > 0) & (n_hit * share >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, *, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without its contaminated rows; rows with a NULL key stay."""
    found = contamination(docs, items, key=key, text=text, **options).where("contaminated").select(key).distinct()
    return docs.join(materialize(found), key, "left_anti").select(*docs.columns)
