"""Turning landed quote payloads into raw log batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse import schemas as S
from barhouse.functions import payloads as P


def decoded(payloads: DataFrame) -> DataFrame:
    """Landed payloads with their parsed document, response symbol and rejection reason."""
    return P.decode(payloads)


def parsed(payloads: DataFrame) -> DataFrame:
    """One row per series entry of a loadable payload, and one per rejected payload, from one pass over the bodies."""
    rows = P.flatten_all(P.decode(payloads))
    return rows.where(F.col("position").isNotNull() | F.col("reason").isNotNull())


def rejected(parsed_rows: DataFrame) -> DataFrame:
    """Quarantine rows (``schemas.QUARANTINE``) among ``parsed`` rows."""
    return parsed_rows.where(F.col("reason").isNotNull()).select(*S.QUARANTINE.fieldNames())


def accepted(parsed_rows: DataFrame) -> DataFrame:
    """Flattened entries (``schemas.PAYLOAD_BARS``) among ``parsed`` rows."""
    return parsed_rows.where(F.col("reason").isNull()).select(*S.PAYLOAD_BARS.fieldNames())


def payload_bars(decoded_payloads: DataFrame) -> DataFrame:
    """One row per series entry of every loadable payload (``schemas.PAYLOAD_BARS``)."""
    return P.flatten(decoded_payloads)


def raw_batches(decoded_payloads: DataFrame) -> DataFrame:
    """Raw log rows (``schemas.BAR_LOG``) for loadable payloads."""
    return number_batches(payload_bars(decoded_payloads)).select(*S.BAR_LOG.fieldNames())


def number_batches(payload_rows: DataFrame) -> DataFrame:
    """Raw log rows (``schemas.LANDED_BARS``) from flattened payload rows (``schemas.PAYLOAD_BARS``), numbered per batch.

    ``index`` counts a batch's rows from 0 by request_seq, then document order.  Rows logged twice (a
    replayed landing) collapse first.  A request starts where the earlier requests of its batch end,
    which is computed on one row per request, so a batch's bars never meet in one task.
    """
    unique = payload_rows.dropDuplicates(["batch_id", "request_seq", "position"])
    earlier = Window.partitionBy("batch_id").orderBy("request_seq").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        unique.groupBy("batch_id", "request_seq").agg(F.count(F.lit(1)).alias("_entries"))
        .withColumn("_start", F.coalesce(F.sum("_entries").over(earlier), F.lit(0)))
    )
    numbered = unique.join(starts, ["batch_id", "request_seq"]).withColumn("index", F.col("_start") + F.col("position"))
    return numbered.select(*S.LANDED_BARS.fieldNames())
