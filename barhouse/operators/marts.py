"""The mart layer: a daily summary per symbol and the change between its last two days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse import schemas as S
from barhouse.functions.measures import BAR_MINUTES, date_pair_label, day_start, interval_label, micros, percent_change
from barhouse.operators.bars import typed
from barhouse.operators.ordinal import global_ordinal

NUMERIC = "numeric"
TEXT = "text"

DAILY_VALUES = ("total_volume", "open_price", "close_price", "difference")
LABELS = ("max_value_time", "max_price_time", "min_price_time")


def _earliest_at_max(value: Column) -> Column:
    """Time of the earliest bar holding the group's greatest ``value``; NULL values never win."""
    return F.max_by("date", F.when(value.isNotNull(), F.struct(value, -micros("date"))))


def _earliest_at_min(value: Column) -> Column:
    """Time of the earliest bar holding the group's least ``value``; NULL values never win."""
    return F.min_by("date", F.when(value.isNotNull(), F.struct(value, micros("date"))))


def daily_rows(bars: DataFrame, compare: str = NUMERIC, bar_minutes: int = 15) -> DataFrame:
    """One row per (symbol, calendar day) of typed bars that have a time; see ``_summary``."""
    return _summary(bars.where(F.col("date").isNotNull()), compare, bar_minutes)


def daily_state(raw: DataFrame) -> DataFrame:
    """Daily rows of raw_data with ``first``, the smallest (batch_id, index) among each day's bars.

    Bars without a time have a row with a NULL datestamp, so that ``first`` covers all bars of a symbol
    and symbols can be numbered from this table alone.
    """
    return _summary(typed(raw), NUMERIC, BAR_MINUTES, F.min(F.struct("batch_id", "index")).alias("first"))


def _summary(bars: DataFrame, compare: str, bar_minutes: int, *more: Column) -> DataFrame:
    """One row per (symbol, calendar day) of typed bars, carrying cur_id when the bars have it.

    ``bars`` carries cur_id, cur_name, date and the measures as doubles; with
    ``compare='text'`` it also carries ``volume_text``, ``high_text`` and
    ``low_text`` and the three extremes compare those strings, byte by byte.
    A single aggregate computes every column, so the whole summary costs one
    shuffle on (symbol, day) with partial aggregation before it.  The hash in
    front of the keys makes the sort for it compare numbers, not symbol texts.
    """
    suffix = "_text" if compare == TEXT else ""
    ids = ["cur_id"] if "cur_id" in bars.columns else []
    symbol_day = F.xxhash64("cur_name", F.to_date("date"))
    grouped = bars.groupBy(
        symbol_day.alias("_hash"), *ids, F.col("cur_name").alias("currency_name"), day_start("date").alias("datestamp")
    )
    daily = grouped.agg(
        F.sum("volume").alias("total_volume"),
        F.min_by("open", "date").alias("open_price"),
        F.max_by("close", "date").alias("close_price"),
        _earliest_at_max(F.col("volume" + suffix)).alias("_t_volume"),
        _earliest_at_max(F.col("high" + suffix)).alias("_t_high"),
        _earliest_at_min(F.col("low" + suffix)).alias("_t_low"),
        *more,
    )
    return daily.select(
        *ids,
        "datestamp",
        "currency_name",
        "total_volume",
        "open_price",
        "close_price",
        percent_change("open_price", "close_price").alias("difference"),
        interval_label("_t_volume", bar_minutes).alias("max_value_time"),
        interval_label("_t_high", bar_minutes).alias("max_price_time"),
        interval_label("_t_low", bar_minutes).alias("min_price_time"),
        *(["first"] if more else []),
    )


def with_mart_index(daily: DataFrame) -> DataFrame:
    """Add the stored ``index``: rows numbered from 0 by cur_id descending, then day ascending."""
    return global_ordinal(daily, "index", [F.col("cur_id").desc(), F.col("datestamp").asc()])


def mart_full(bars: DataFrame, compare: str = NUMERIC) -> DataFrame:
    """mart_full (``schemas.MART_FULL``) from typed bars."""
    return with_mart_index(daily_rows(bars, compare)).select(*S.MART_FULL.fieldNames())


def last_days(daily: DataFrame, n: int = 2) -> DataFrame:
    """Each symbol's ``n`` latest observed days, with ``recency`` 1 for the latest."""
    w = Window.partitionBy("currency_name").orderBy(F.col("datestamp").desc())
    return daily.withColumn("recency", F.row_number().over(w)).where(F.col("recency") <= n)


def delta_rows(daily: DataFrame) -> DataFrame:
    """Per symbol: its latest observed day minus the one before, keyed by cur_id.

    The per-symbol top-2 runs as a group-limited window, then one aggregate picks
    the two rows apart.  A symbol with one day gets its single date and NULL deltas.
    """
    values = F.struct("datestamp", *DAILY_VALUES)
    pairs = last_days(daily, 2).groupBy("cur_id", "currency_name").agg(
        F.count(F.lit(1)).alias("_days"),
        F.max_by(values, "datestamp").alias("_cur"),
        F.min_by(values, "datestamp").alias("_prev"),
    )
    def prev(c):
        return F.when(F.col("_days") > 1, F.col(f"_prev.{c}"))

    return pairs.select(
        "cur_id",
        date_pair_label(prev("datestamp"), F.col("_cur.datestamp")).alias("dates_diff"),
        "currency_name",
        *[(F.col(f"_cur.{c}") - prev(c)).alias(c) for c in DAILY_VALUES],
    )


def mart_delta(daily: DataFrame) -> DataFrame:
    """mart_delta (``schemas.MART_DELTA``) from daily rows that still carry cur_id."""
    numbered = global_ordinal(delta_rows(daily), "index", [F.col("cur_id").desc()])
    return numbered.select(*S.MART_DELTA.fieldNames())


def day_over_day(daily: DataFrame) -> DataFrame:
    """Every symbol-day minus the symbol's previous observed day (NULL for its first day)."""
    w = Window.partitionBy("currency_name").orderBy("datestamp")
    return daily.select(
        "currency_name",
        "datestamp",
        F.lag("datestamp").over(w).alias("prev_datestamp"),
        *[(F.col(c) - F.lag(c).over(w)).alias(c) for c in DAILY_VALUES],
    )
