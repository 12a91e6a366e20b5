"""Recomputing only the symbol-days that newly loaded bars touch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.measures import day_start
from barhouse.operators import bars as B
from barhouse.operators import marts
from barhouse.operators.dedup import keep_latest



def affected_days(changed: DataFrame) -> DataFrame:
    """(symbol, day) pairs that hold a changed bar; the day of a bar without a time is NULL."""
    return (
        changed.where(F.col("currency").isNotNull())
        .select(F.col("currency").alias("currency_name"), day_start("date").alias("datestamp"))
        .distinct()
    )


def _same_day(rows: DataFrame, pairs: DataFrame, symbol: str, day: Column) -> Column:
    return (rows[symbol] == pairs["currency_name"]) & day.eqNullSafe(pairs["datestamp"])


def scoped(raw: DataFrame, pairs: DataFrame) -> DataFrame:
    """The raw rows of the given symbol-days.

    Every version of a bar shares its symbol and day, so this may come before or after deduplication.
    """
    return raw.join(pairs, _same_day(raw, pairs, "currency", day_start(raw["date"])), "left_semi")


def daily_for(log: DataFrame, days: DataFrame) -> DataFrame:
    """Daily mart rows (keyed by symbol text, no ids) of the given symbol-days."""
    return marts.daily_rows(B.typed(keep_latest(scoped(log, days))))


def merge_daily(stored: DataFrame, recomputed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Stored daily rows with those of the given symbol-days replaced by their recomputed rows."""
    kept = stored.join(pairs, _same_day(stored, pairs, "currency_name", stored["datestamp"]), "left_anti")
    return kept.unionByName(recomputed)
