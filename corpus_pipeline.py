"""The training-corpus pipeline: from raw documents to a clean, deduplicated, mixed corpus.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which ``run`` stores in shared
storage before the next stage reads it.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.llm import decontaminate, mixing, personal_data, quality, queries, simhash
from barhouse.llm.stored import materialize, read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(model.score("text") >= queries.KEEP_SCORE)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_bits=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts, and bring ``n_chars`` up to date."""
    return personal_data.redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources meet their target weights."""
    return mixing.mixed(docs, queries.source_weights(docs), size=queries.word_count(),
                        epochs=queries.MIX_EPOCHS, max_epochs=queries.MAX_EPOCHS)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored before the next."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
