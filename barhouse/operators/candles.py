"""Price candles of any width, built from bars or from narrower candles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.measures import micros

DAY_MINUTES = 24 * 60


def bar_candles(bars: DataFrame) -> DataFrame:
    """Typed bars with a time as the narrowest candles, one each."""
    return bars.where(F.col("date").isNotNull()).select(
        "cur_name", F.col("date").alias("candle_end"), "open", "high", "low", "close", "volume", F.lit(1).cast("long").alias("bars"))


def _ending(minutes: int) -> Column:
    """The end of the interval of ``minutes``, counted from midnight, that a time falls in; an end belongs to its own."""
    at, width = micros("candle_end"), F.lit(minutes * 60_000_000).cast("long")
    return F.timestamp_micros(at + F.pmod(-at, width)).cast("timestamp_ntz")


def widen(candles: DataFrame, minutes: int) -> DataFrame:
    """Candles joined to a greater width, which must be a multiple of theirs and divide a day.

    Every column merges, so hourly candles made from half-hourly ones equal those made from the bars, and
    charts of several widths can build on each other.
    """
    if minutes <= 0 or DAY_MINUTES % minutes:
        raise ValueError(f"a day does not divide into candles of {minutes} minutes")
    return candles.withColumn("_end", _ending(minutes)).groupBy("cur_name", F.col("_end").alias("candle_end")).agg(
        F.min_by("open", candles["candle_end"]).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", candles["candle_end"]).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("bars").alias("bars"),
    )
