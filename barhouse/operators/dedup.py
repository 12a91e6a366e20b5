"""The raw layer's deduplication: the last stored version of every bar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("currency", "date")
VERSION = ("batch_id", "index")


def has_key() -> F.Column:
    return F.col("currency").isNotNull() & F.col("date").isNotNull()


def keep_latest(log: DataFrame) -> DataFrame:
    """raw_data over a bar log: per non-NULL (currency, date) the row with the greatest (batch_id, index).

    Exact copies (same batch_id and index) collapse to one row.  Rows with a NULL
    currency or date cannot be matched, so all of them stay, copies included.
    Currency matching is exact text.  Rows are dealt by bar, so a busy symbol spreads
    over all reducers.  They are dealt before the aggregate, which sorts its rows,
    so every row is sorted once.  Further columns stay with their row.
    """
    carried = [*VERSION, *(c for c in log.columns if c not in KEY + VERSION)]
    # Keyed rows share one value of ``_own``; every other row is a group of its own.
    told_apart = log.withColumn("_own", F.when(has_key(), F.lit(-1)).otherwise(F.monotonically_increasing_id()))
    latest = told_apart.repartition(*KEY, "_own").groupBy(*KEY, "_own").agg(F.max(F.struct(*carried)).alias("_v"))
    return latest.select(*[F.col(f"_v.{c}") if c in carried else F.col(c) for c in log.columns])


def null_key_rows(log: DataFrame) -> DataFrame:
    """Rows whose bar key is incomplete, with which part is missing."""
    missing = (
        F.when(F.col("currency").isNull() & F.col("date").isNull(), F.lit("both"))
        .when(F.col("currency").isNull(), F.lit("currency"))
        .otherwise(F.lit("date"))
    )
    return log.where(~has_key()).select("batch_id", "index", "currency", "date", missing.alias("missing"))
