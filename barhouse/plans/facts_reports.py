"""Reports over the core layer: symbol and day slices, extremes, gaps, keys and partitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barhouse import schemas as S
from barhouse.functions.measures import bar_day, interval_label, micros, safe_view_name, view_name
from barhouse.operators import bars as B
from barhouse.operators import checks, core
from barhouse.operators.dedup import keep_latest
from barhouse.operators.ordinal import global_ordinal
from barhouse.plans import layers
from barhouse.sources import tables

DEFAULT_SYMBOL = "QVXT"
DEFAULT_DAY = "2025-04-01"


def _symbol_raw(spark: SparkSession, tables_dir: str, symbol: str) -> DataFrame:
    """raw_data of one symbol.  Deduplication is keyed on the symbol, so the
    filter is applied first and reaches the Parquet scan."""
    return keep_latest(tables.bar_log(spark, tables_dir).where(F.col("currency") == F.lit(symbol)))


def symbol_bars(spark: SparkSession, tables_dir: str, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """All typed bars of one symbol (exact, case-sensitive text) with their fact ids."""
    bars = B.typed(_symbol_raw(spark, tables_dir, symbol)).withColumn("cur_id", F.lit(0))
    return core.number_facts(bars).select("id", "date", *S.MEASURES)


def day_bars(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """All typed bars of one calendar day; a bar stamped 00:00 belongs to the day it starts."""
    start = dt.datetime.combine(dt.date.fromisoformat(day), dt.time())
    end = start + dt.timedelta(days=1)
    in_day = (F.col("date") >= F.lit(start).cast("timestamp_ntz")) & (F.col("date") < F.lit(end).cast("timestamp_ntz"))
    raw = keep_latest(tables.bar_log(spark, tables_dir).where(in_day))
    return B.typed(raw).select("cur_name", "date", *S.MEASURES)


def sorted_symbol_bars(
    spark: SparkSession, tables_dir: str, symbol: str = DEFAULT_SYMBOL, ascending: bool = True
) -> DataFrame:
    """A symbol's bars in time order, either direction, with ``seq`` from 0."""
    bars = B.typed(_symbol_raw(spark, tables_dir, symbol)).where(F.col("date").isNotNull())
    order = F.col("date").asc() if ascending else F.col("date").desc()
    return global_ordinal(bars, "seq", [order]).select("seq", "date", *S.MEASURES)


def extreme_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars equal to their symbol-day's greatest volume, greatest high or least low, ties included."""
    bars = B.typed(layers.raw_data(spark, tables_dir)).where(F.col("date").isNotNull()).withColumn("day", bar_day("date"))
    w = Window.partitionBy("cur_name", "day")
    marked = bars.select(
        "cur_name", "day", "date", "volume", "high", "low",
        F.max("volume").over(w).alias("_vmax"), F.max("high").over(w).alias("_hmax"), F.min("low").over(w).alias("_lmin"),
    )
    hits = F.array(
        F.when(F.col("volume") == F.col("_vmax"), F.struct(F.lit("volume").alias("measure"), F.col("volume").alias("value"))),
        F.when(F.col("high") == F.col("_hmax"), F.struct(F.lit("high").alias("measure"), F.col("high").alias("value"))),
        F.when(F.col("low") == F.col("_lmin"), F.struct(F.lit("low").alias("measure"), F.col("low").alias("value"))),
    )
    return marked.select("cur_name", "day", "date", F.inline(F.filter(hits, lambda h: h.isNotNull()))).select(
        "cur_name", "day", "measure", "date", "value"
    )


def bar_interval_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every typed bar with its 15-minute interval label and calendar day."""
    bars = B.typed(layers.raw_data(spark, tables_dir)).where(F.col("date").isNotNull())
    return bars.select("cur_name", "date", bar_day("date").alias("day"), interval_label("date").alias("label"))


def intraday_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and day, the 15-minute bars missing between the day's first and last bar."""
    bars = B.typed(layers.raw_data(spark, tables_dir)).where(F.col("date").isNotNull())
    daily = bars.groupBy("cur_name", bar_day("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_bars"), F.min("date").alias("first_bar"), F.max("date").alias("last_bar")
    )
    steps = F.floor((micros("last_bar") - micros("first_bar")) / F.lit(15 * 60 * 1_000_000))
    return daily.select("cur_name", "day", "n_bars", "first_bar", "last_bar", (steps + 1 - F.col("n_bars")).alias("missing"))


def _per_symbol(raw: DataFrame) -> DataFrame:
    bars = B.typed(raw)
    return bars.groupBy("cur_name").agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.count_distinct(bar_day("date")).alias("n_days"),
        F.min("date").alias("first_bar"),
        F.max("date").alias("last_bar"),
        F.sum("volume").alias("total_volume"),
    )


def symbol_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per dimension symbol: bar span, bar and day counts, total traded volume."""
    raw = layers.raw_data(spark, tables_dir)
    dim = core.symbol_dimension(raw)
    return _per_symbol(raw).join(dim, "cur_name").select(
        "cur_id", "cur_name", "n_bars", "n_days", "first_bar", "last_bar", "total_volume"
    )


def symbol_view_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Safe per-symbol view names, whether two symbols collide on one, and each symbol's fact count."""
    raw = layers.raw_data(spark, tables_dir)
    dim = core.symbol_dimension(raw)
    counts = raw.where(F.col("currency").isNotNull()).groupBy(F.col("currency").alias("cur_name")).agg(
        F.count(F.lit(1)).alias("n_bars")
    )
    named = counts.join(dim, "cur_name").withColumn("view_name", safe_view_name("cur_name"))
    return named.select(
        "cur_id", "cur_name", "view_name",
        (F.count(F.lit(1)).over(Window.partitionBy("view_name")) > 1).alias("collides"),
        "n_bars",
    )


def symbol_fact_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the facts with one partition per symbol, then report what each stored partition holds."""
    wh = layers.seeded_warehouse(spark, tables_dir)
    wh.refresh_core()
    stored = wh.read("core_facts")
    return stored.groupBy("cur_id", "cur_name").agg(
        F.count(F.lit(1)).alias("bar_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    ).select("cur_id", "cur_name", "bar_rows", "first_date", "last_date", view_name("cur_name").alias("view_name"))


def dimension_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension rows whose key is NULL or repeated (none on a correct build)."""
    return checks.key_violations(layers.symbol_dimension(spark, tables_dir))


def orphan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts whose cur_id is missing from the dimension (none on a correct build)."""
    raw = layers.raw_data(spark, tables_dir)
    dim = core.symbol_dimension(raw)
    return checks.orphan_facts(core.core_facts(raw, dim), dim)


# -- reference SQL (DuckDB) ----------------------------------------------------------

_CORE = f"{layers.raw_data_cte()}, {layers.DIMENSION_CTE}, {layers.FACTS_CTE}"

SYMBOL_BARS_SQL = f"""WITH {_CORE}
SELECT id, "date", "open", high, low, "close", volume FROM facts WHERE cur_name = '{DEFAULT_SYMBOL}'"""

DAY_BARS_SQL = f"""WITH {_CORE}
SELECT cur_name, "date", "open", high, low, "close", volume FROM facts
WHERE "date" >= TIMESTAMP '{DEFAULT_DAY}' AND "date" < TIMESTAMP '{DEFAULT_DAY}' + INTERVAL 1 DAY"""

SORTED_SYMBOL_BARS_SQL = f"""WITH {_CORE}
SELECT (row_number() OVER (ORDER BY "date") - 1)::BIGINT AS seq, "date", "open", high, low, "close", volume
FROM facts WHERE cur_name = '{DEFAULT_SYMBOL}' AND "date" IS NOT NULL"""

EXTREME_BARS_SQL = f"""WITH {_CORE},
g AS (SELECT *, "date"::DATE AS day,
        max(volume) OVER w AS vmax, max(high) OVER w AS hmax, min(low) OVER w AS lmin
      FROM facts WHERE "date" IS NOT NULL WINDOW w AS (PARTITION BY cur_name, "date"::DATE))
SELECT cur_name, day, 'volume' AS measure, "date", volume AS value FROM g WHERE volume = vmax
UNION ALL SELECT cur_name, day, 'high', "date", high FROM g WHERE high = hmax
UNION ALL SELECT cur_name, day, 'low', "date", low FROM g WHERE low = lmin"""

BAR_INTERVAL_LABELS_SQL = f"""WITH {_CORE}
SELECT cur_name, "date", "date"::DATE AS day, {layers.sql_label('"date"')} AS label FROM facts WHERE "date" IS NOT NULL"""

INTRADAY_GAPS_SQL = f"""WITH {_CORE}
SELECT cur_name, "date"::DATE AS day, count(*) AS n_bars, min("date") AS first_bar, max("date") AS last_bar,
       (floor(epoch_us(max("date") - min("date")) / 900000000) + 1 - count(*))::BIGINT AS missing
FROM facts WHERE "date" IS NOT NULL GROUP BY ALL"""

SYMBOL_HISTORY_SUMMARY_SQL = f"""WITH {_CORE}
SELECT cur_id, cur_name, count(*) AS n_bars, count(DISTINCT "date"::DATE) AS n_days,
       min("date") AS first_bar, max("date") AS last_bar, sum(volume) AS total_volume
FROM facts GROUP BY ALL"""

SYMBOL_VIEW_NAMES_SQL = f"""WITH {_CORE},
v AS (SELECT d.cur_id, d.cur_name,
             regexp_replace('core_' || lower(d.cur_name) || '_curdata', '[^a-z0-9_]', '_', 'g') AS view_name,
             (SELECT count(*) FROM facts f WHERE f.cur_id = d.cur_id) AS n_bars
      FROM dim d)
SELECT cur_id, cur_name, view_name, count(*) OVER (PARTITION BY view_name) > 1 AS collides, n_bars FROM v"""

SYMBOL_FACT_PARTITIONS_SQL = f"""WITH {_CORE}
SELECT cur_id, cur_name, count(*) AS bar_rows, min("date") AS first_date, max("date") AS last_date,
       'core_' || lower(cur_name) || '_curdata' AS view_name
FROM facts GROUP BY ALL"""

DIMENSION_KEY_VIOLATIONS_SQL = f"""WITH {layers.raw_data_cte()}, {layers.DIMENSION_CTE}
SELECT cur_id, cur_name, count(*) OVER (PARTITION BY cur_id) AS count FROM dim
QUALIFY cur_id IS NULL OR count(*) OVER (PARTITION BY cur_id) > 1"""

ORPHAN_FACTS_SQL = f"""WITH {_CORE}
SELECT id, cur_id, "date" FROM facts WHERE cur_id IS NOT NULL AND cur_id NOT IN (SELECT cur_id FROM dim)"""
