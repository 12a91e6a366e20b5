"""Correcting the stored history: undone loads, repaired symbols, and the versions bars have had."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.operators.dedup import keep_latest
from barhouse.operators.symbols import repair_symbols
from barhouse.plans import layers
from barhouse.sources import tables

ARCHIVE_BEFORE = "2025-04-01 00:00:00"


def latest_loads(runs: DataFrame) -> DataFrame:
    """Each shard's latest batch that was loaded."""
    return runs.where(F.col("status") == "loaded").groupBy("shard_id").agg(F.max("batch_id").alias("batch_id")).select("batch_id")


def undo_loads(spark: SparkSession, tables_dir: str, batches: Sequence[int] | None = None) -> DataFrame:
    """Take load batches (by default each shard's latest) out of the history; return the republished daily mart."""
    wh = layers.seeded_warehouse(spark, tables_dir)
    if batches is None:
        undone = latest_loads(tables.load_runs(spark, tables_dir))
    else:
        undone = spark.createDataFrame([(b,) for b in batches], "batch_id long")
    wh.undo(undone)
    wh.refresh()
    return wh.read("mart_full")


def bar_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every version of every bar with the batches between which it was current; return the stored table."""
    wh = layers.seeded_warehouse(spark, tables_dir)
    wh.refresh_versions()
    return wh.read("bar_versions")


def raw_symbol_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The deduplicated history with bars of misspelt symbols back among those of the listed symbol."""
    log, listed = tables.bar_log(spark, tables_dir), tables.watchlist(spark, tables_dir)
    return keep_latest(repair_symbols(log, listed)).select(
        "batch_id", "index", "date", "currency", "received_as", "open", "high", "low", "close", "volume")


def raw_history_archive(spark: SparkSession, tables_dir: str, before: str = ARCHIVE_BEFORE) -> DataFrame:
    """Archive the bars from before a time, then load the landed payloads; return the archive as the load left it."""
    wh = layers.seeded_warehouse(spark, tables_dir)
    wh.archive(dt.datetime.fromisoformat(before))
    wh.land(tables.quote_payloads(spark, tables_dir))
    return wh.archived()


# -- reference SQL (DuckDB) -----------------------------------------------------------------------

UNDO_LOADS_SQL = f"""WITH undone AS (SELECT max(batch_id) AS batch_id FROM load_runs WHERE status = 'loaded' GROUP BY shard_id),
kept AS (SELECT * FROM bar_log WHERE batch_id NOT IN (FROM undone)),
{layers.raw_data_cte("kept")}, {layers.DIMENSION_CTE}, {layers.FACTS_CTE}, {layers.daily_cte()} {layers.MART_FULL_SELECT}"""

BAR_VERSION_HISTORY_SQL = """WITH delivered AS (
  SELECT currency, "date", batch_id, first(("open", high, low, "close", volume) ORDER BY "index" DESC) AS v
  FROM bar_log WHERE currency IS NOT NULL AND "date" IS NOT NULL GROUP BY ALL),
opened AS (
  SELECT *, lag(batch_id) OVER w AS earlier, lag(v) OVER w AS before FROM delivered
  WINDOW w AS (PARTITION BY currency, "date" ORDER BY batch_id) QUALIFY earlier IS NULL OR v IS DISTINCT FROM before)
SELECT currency, "date", row_number() OVER w AS version, v[1] AS "open", v[2] AS high, v[3] AS low, v[4] AS "close", v[5] AS volume,
       batch_id AS valid_from, lead(batch_id) OVER w AS valid_to
FROM opened WINDOW w AS (PARTITION BY currency, "date" ORDER BY batch_id)"""

RAW_SYMBOL_REPAIR_SQL = """WITH forms AS (
  SELECT upper(trim(symbol, E' \\t\\n\\r\\f')) AS form, min(symbol) AS symbol FROM watchlist GROUP BY 1 HAVING count(DISTINCT symbol) = 1),
repaired AS (
  SELECT b.batch_id, b."index", b."date",
         CASE WHEN b.currency IN (SELECT symbol FROM watchlist) THEN b.currency ELSE coalesce(f.symbol, b.currency) END AS currency,
         b.currency AS received_as, b."open", b.high, b.low, b."close", b.volume
  FROM bar_log b LEFT JOIN forms f ON upper(trim(b.currency, E' \\t\\n\\r\\f')) = f.form)
SELECT * FROM repaired WHERE currency IS NULL OR "date" IS NULL
UNION ALL
(SELECT * FROM repaired WHERE currency IS NOT NULL AND "date" IS NOT NULL
 QUALIFY row_number() OVER (PARTITION BY currency, "date" ORDER BY batch_id DESC, "index" DESC) = 1)"""

RAW_HISTORY_ARCHIVE_SQL = layers.combined_sql(
    f"""SELECT * FROM raw_data WHERE currency IS NOT NULL AND "date" < TIMESTAMP '{ARCHIVE_BEFORE}'""")
