"""Bringing misspelt symbols back to the listed ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.measures import strip_space


def symbol_form(symbol: str) -> Column:
    """A symbol without surrounding white space, in upper case."""
    return F.upper(strip_space(symbol))


def crosswalk(delivered: DataFrame, listed: DataFrame) -> DataFrame:
    """(``received_as``, ``symbol``) for each delivered symbol that means exactly one listed symbol but is none itself.

    ``delivered`` has the column ``currency``, ``listed`` the column ``symbol``; both may repeat.
    """
    known = listed.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    forms = known.groupBy(symbol_form("symbol").alias("form")).agg(F.min("symbol").alias("symbol"), F.count("*").alias("n"))
    unlisted = delivered.select(F.col("currency").alias("received_as")).distinct().join(
        known.withColumnRenamed("symbol", "received_as"), "received_as", "left_anti")
    return unlisted.withColumn("form", symbol_form("received_as")).join(forms.where("n = 1"), "form").select("received_as", "symbol")


def repair_symbols(log: DataFrame, listed: DataFrame) -> DataFrame:
    """The bar log with ``currency`` repaired where the listing leaves no doubt; ``received_as`` keeps the delivered text.

    The crosswalk has one short row per misspelt symbol and goes to every task, so the bars of a busy symbol never
    meet in one.
    """
    renamed = F.broadcast(crosswalk(log, listed).withColumnRenamed("received_as", "_as"))
    return log.join(renamed, F.col("currency") == F.col("_as"), "left").select(
        *[F.coalesce("symbol", "currency").alias(c) if c == "currency" else c for c in log.columns], F.col("currency").alias("received_as"))
