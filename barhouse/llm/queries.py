"""Jobs over the training-text tables; each takes (spark, tables_dir) and covers whole tables and texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barhouse.llm import (
    collocations, decontaminate, language, mixing, personal_data, pseudo_likelihood, quality, repeats, simhash, toxicity,
)
from barhouse.llm.stored import read_table

SPACED_WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5, 2, 1)
MIX_EPOCHS = 1.5
MAX_EPOCHS = 2.0
KEEP_SCORE = 0.7
TOXIC_SCORE = 0.5


def _bucket_of_id(buckets: int) -> Column:
    """A stable split of documents into ``buckets`` parts, for training and held-out rows."""
    return F.crc32(F.col("doc_id").cast("string")) % buckets


def word_count(text: str = "text") -> Column:
    return F.regexp_count(text, F.lit(SPACED_WORD))


def source_weights(docs: DataFrame) -> DataFrame:
    """One row per source with its weight: 5, 2, 1 and again, by source name, the NULL source last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    return docs.select("source").distinct().select(
        "source", F.element_at(weights, ((F.row_number().over(order) - 1) % len(SOURCE_WEIGHTS) + 1).cast("int")).alias("weight"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, with its source's size and target."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    plan = mixing.repetitions(docs, source_weights(docs), size=word_count(), epochs=MIX_EPOCHS, max_epochs=MAX_EPOCHS)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"), "source", "repeats")


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _how_many(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts and a digest of the strict spans, and all spans found."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_spans(docs))
    counts = [_how_many("strict", kind).alias(f"n_{kind}") for kind in personal_data.STRICT]
    return found.select("doc_id", *counts, F.sha2(_listed("strict"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash over 4-word shingles and its class of near-duplicates (4 bits or fewer apart)."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = simhash.near_duplicates(docs, shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels of three quarters of the documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(_bucket_of_id(4) != 2)
    model = quality.fit_quality(docs, labels)
    return docs.select("doc_id", (_bucket_of_id(4) == 2).alias("held_out"), model.score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each document's words lie in 13-word passages of benchmark items, and of which."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "n_near")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learned from the languages of four fifths of the documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_language(docs.where(_bucket_of_id(5) != 0))
    found = docs.select("doc_id", (_bucket_of_id(5) == 0).alias("held_out"), model.predict("text").alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def pseudo_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How predictable every document is: the summed log-probability of its words, and the mean per word."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = pseudo_likelihood.fit_window_model(docs).scored(docs)
    return found.withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_tokens"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte passages that earlier documents have."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = repeats.without_repeats(docs, length=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 strongest collocations of two or three words."""
    docs = read_table(spark, tables_dir, "documents").select("lang", "text")
    return collocations.collocations(docs, min_count=10, top=2000, absorbed=50)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from the labels of four fifths of the documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(_bucket_of_id(5) != 0)
    model = toxicity.fit_toxicity(docs, labels)
    return docs.select("doc_id", (_bucket_of_id(5) == 0).alias("held_out"), model.score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
