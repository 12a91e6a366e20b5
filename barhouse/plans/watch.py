"""Watchlist queries: who is requested when, and whether the history covers them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barhouse.functions.measures import bar_day
from barhouse.plans import layers
from barhouse.sources import tables

DEFAULT_AT = "2025-04-01 20:00:00"


def active_entries(watchlist: DataFrame, at: dt.datetime) -> DataFrame:
    """Entries listed at ``at``, numbered from 0 within their shard by position, then watch_id."""
    moment = F.lit(at).cast("timestamp_ntz")
    active = watchlist.where(
        (F.col("added_at") <= moment) & (F.col("removed_at").isNull() | (F.col("removed_at") > moment))
    )
    w = Window.partitionBy("shard_id").orderBy("position", "watch_id")
    return active.withColumn("rn", (F.row_number().over(w) - 1).cast("bigint"))


def active_watchlist(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """The symbols a run would request at a moment, by shard and request order."""
    moment = dt.datetime.fromisoformat(at)
    return active_entries(tables.watchlist(spark, tables_dir), moment).select(
        "watch_id", "symbol", "shard_id", "position", "rn"
    )


def watchlist_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per watchlist entry: bars of its symbol in the deduplicated history, and the last one."""
    raw = layers.raw_data(spark, tables_dir).where(F.col("currency").isNotNull() & F.col("date").isNotNull())
    per_symbol = raw.groupBy(F.col("currency").alias("symbol")).agg(
        F.count(F.lit(1)).alias("n_bars"), F.max("date").alias("last_bar")
    )
    wl = tables.watchlist(spark, tables_dir)
    return wl.join(per_symbol, "symbol", "left").select(
        "watch_id", "symbol", F.col("removed_at").isNull().alias("listed"),
        F.coalesce(F.col("n_bars"), F.lit(0)).alias("n_bars"), "last_bar",
    )


def daily_symbol_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of the history: listed symbols, how many have bars, unlisted symbols with bars, and who is missing.

    Each watchlist entry is expanded into the days it is listed, clipped to the
    history's day range, so listing is an equality join on (symbol, day) rather
    than a comparison of every entry with every day.
    """
    raw = layers.raw_data(spark, tables_dir).where(F.col("date").isNotNull())
    days = raw.select(bar_day("date").alias("day")).distinct()
    bounds = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    wl = tables.watchlist(spark, tables_dir)
    first = F.to_date("added_at")
    last = F.to_date(F.col("removed_at") - F.expr("INTERVAL 1 MICROSECOND"))
    spans = wl.crossJoin(F.broadcast(bounds)).select(
        "symbol",
        F.greatest(first, F.col("lo")).alias("a"),
        F.least(F.coalesce(last, F.col("hi")), F.col("hi")).alias("b"),
    ).where(F.col("a") <= F.col("b"))
    listed = spans.select("symbol", F.explode(F.sequence("a", "b")).alias("day")).distinct()
    with_bars = raw.where(F.col("currency").isNotNull()).select(
        F.col("currency").alias("symbol"), bar_day("date").alias("day")
    ).distinct()
    status = listed.withColumn("listed", F.lit(True)).join(
        with_bars.withColumn("has_bars", F.lit(True)), ["symbol", "day"], "full"
    ).select(
        "symbol",
        "day",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        F.coalesce(F.col("has_bars"), F.lit(False)).alias("has_bars"),
    )
    per_day = status.groupBy("day").agg(
        F.count(F.when(F.col("listed"), True)).alias("listed"),
        F.count(F.when(F.col("listed") & F.col("has_bars"), True)).alias("covered"),
        F.count(F.when(~F.col("listed") & F.col("has_bars"), True)).alias("unlisted_with_bars"),
        F.array_sort(F.collect_list(F.when(F.col("listed") & ~F.col("has_bars"), F.col("symbol")))).alias("missing"),
    )
    return days.join(per_day, "day", "left").select(
        "day",
        F.coalesce(F.col("listed"), F.lit(0)).alias("listed"),
        F.coalesce(F.col("covered"), F.lit(0)).alias("covered"),
        F.coalesce(F.col("unlisted_with_bars"), F.lit(0)).alias("unlisted_with_bars"),
        F.coalesce(F.col("missing"), F.array().cast("array<string>")).alias("missing"),
    )


# -- reference SQL (DuckDB) ----------------------------------------------------------

ACTIVE_WATCHLIST_SQL = f"""SELECT watch_id, symbol, shard_id, position,
  (row_number() OVER (PARTITION BY shard_id ORDER BY position, watch_id) - 1)::BIGINT AS rn
FROM watchlist WHERE added_at <= TIMESTAMP '{DEFAULT_AT}'
  AND (removed_at IS NULL OR removed_at > TIMESTAMP '{DEFAULT_AT}')"""

WATCHLIST_COVERAGE_SQL = f"""WITH {layers.raw_data_cte()},
s AS (SELECT currency, count(*) AS n, max("date") AS last_bar FROM raw_data
      WHERE currency IS NOT NULL AND "date" IS NOT NULL GROUP BY 1)
SELECT w.watch_id, w.symbol, w.removed_at IS NULL AS listed, coalesce(s.n, 0) AS n_bars, s.last_bar
FROM watchlist w LEFT JOIN s ON s.currency = w.symbol"""

DAILY_SYMBOL_COVERAGE_SQL = f"""WITH {layers.raw_data_cte()},
days AS (SELECT DISTINCT "date"::DATE AS day FROM raw_data WHERE "date" IS NOT NULL),
listed AS (SELECT DISTINCT d.day, w.symbol FROM days d JOIN watchlist w
           ON w.added_at < d.day + INTERVAL 1 DAY AND (w.removed_at IS NULL OR w.removed_at > d.day)),
bars AS (SELECT DISTINCT "date"::DATE AS day, currency AS symbol FROM raw_data
         WHERE currency IS NOT NULL AND "date" IS NOT NULL)
SELECT d.day,
  (SELECT count(*) FROM listed l WHERE l.day = d.day) AS listed,
  (SELECT count(*) FROM listed l JOIN bars b USING (day, symbol) WHERE l.day = d.day) AS covered,
  (SELECT count(*) FROM bars b WHERE b.day = d.day
     AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.day = b.day AND l.symbol = b.symbol)) AS unlisted_with_bars,
  coalesce((SELECT list(l.symbol ORDER BY l.symbol) FROM listed l WHERE l.day = d.day
     AND NOT EXISTS (SELECT 1 FROM bars b WHERE b.day = l.day AND b.symbol = l.symbol)), []::VARCHAR[]) AS missing
FROM days d"""
