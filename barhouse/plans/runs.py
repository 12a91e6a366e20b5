"""Reports that reconcile the load-run log with what the runs appended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barhouse.functions.measures import micros, strip_space
from barhouse.operators.dedup import has_key
from barhouse.plans import layers
from barhouse.sources import tables

_DAY_MICROS = 24 * 3600 * 1_000_000


def _rows_per_batch(log: DataFrame, distinct_rows: bool = False) -> DataFrame:
    """Rows per batch_id; with ``distinct_rows`` repeated appends count once."""
    if distinct_rows:
        return log.select("batch_id", "index").distinct().groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    return log.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))


def interrupted_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stopped and failed runs: rows they left in the raw log, and the run of their shard that recovered them.

    The recovering run is the earliest "loaded" run of the same shard that
    started later and within 24 hours.  It is found with one pass over each
    shard's runs in reverse time order (a running minimum), never by pairing runs.
    """
    runs = tables.load_runs(spark, tables_dir)
    t = micros("started_at")
    later_first = Window.partitionBy("shard_id").orderBy(t.desc()).rangeBetween(Window.unboundedPreceding, -1)
    loaded = F.when(F.col("status") == "loaded", F.struct(t.alias("t"), F.col("batch_id").alias("b")))
    marked = runs.withColumn("_next", F.min(loaded).over(later_first))
    bad = marked.where(F.col("status").isin("stopped", "failed"))
    recovered = F.when(F.col("_next.t") <= t + F.lit(_DAY_MICROS), F.col("_next.b"))
    left = _rows_per_batch(tables.bar_log(spark, tables_dir))
    return bad.join(left, "batch_id", "left").select(
        "batch_id", "shard_id", "status", "started_at",
        F.coalesce(F.col("rows"), F.lit(0)).alias("rows_left"), recovered.alias("recovered_by"),
    )


def shard_day_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shard and run day: attempts, retries, manual runs, loads, final status and rows appended."""
    runs = tables.load_runs(spark, tables_dir)
    appended = _rows_per_batch(tables.bar_log(spark, tables_dir), distinct_rows=True)
    with_rows = runs.join(appended, "batch_id", "left")
    return with_rows.groupBy("shard_id", F.to_date("started_at").alias("run_day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("attempt") > 1, True)).alias("retries"),
        F.count(F.when(F.col("trigger") == "manual", True)).alias("manual_runs"),
        F.count(F.when(F.col("status") == "loaded", True)).alias("loaded_runs"),
        F.max_by("status", "batch_id").alias("final_status"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("appended_rows"),
        F.max("finished_at").alias("last_finished"),
    )


def first_line(c) -> F.Column:
    """Text before the first line break, with surrounding white space removed."""
    return strip_space(F.split(F.col(c), r"\r\n|\r|\n", 2)[0])


def run_failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed and stopped runs grouped by status and the first line of their message."""
    runs = tables.load_runs(spark, tables_dir).where(F.col("status").isin("failed", "stopped"))
    return runs.groupBy("status", first_line("message").alias("reason")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("shard_id").alias("shards"),
        F.min("started_at").alias("first_seen"),
        F.max("started_at").alias("last_seen"),
    )


def bars_after_run_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appended bars stamped later than their run's start: still-forming bars or clock faults."""
    log = tables.bar_log(spark, tables_dir).where(F.col("date").isNotNull())
    runs = tables.load_runs(spark, tables_dir).select("batch_id", "started_at", "trigger")
    ahead = log.join(runs, "batch_id").where(F.col("date") > F.col("started_at"))
    return ahead.select(
        "batch_id", "index", "currency", "date", "started_at", "trigger",
        F.floor((micros("date") - micros("started_at")) / F.lit(1_000_000)).cast("bigint").alias("ahead_seconds"),
    ).dropDuplicates(["batch_id", "index"])


def late_bar_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose first delivery came more than a day after the bar ended."""
    log = tables.bar_log(spark, tables_dir).where(has_key())
    firsts = log.groupBy("currency", "date").agg(F.min("batch_id").alias("first_batch"))
    runs = tables.load_runs(spark, tables_dir).select(F.col("batch_id").alias("first_batch"), F.col("started_at").alias("first_seen"))
    seen = firsts.join(runs, "first_batch")
    late = seen.where(micros("first_seen") > micros("date") + F.lit(_DAY_MICROS))
    return late.select(
        "currency", "date", "first_batch", "first_seen",
        ((micros("first_seen") - micros("date")) / F.lit(3600 * 1_000_000)).alias("delay_hours"),
    )


def run_log_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches whose run record and appended rows disagree."""
    rows = _rows_per_batch(tables.bar_log(spark, tables_dir))
    runs = tables.load_runs(spark, tables_dir).select("batch_id", "status")
    both = rows.join(runs, "batch_id", "full")
    n = F.coalesce(F.col("rows"), F.lit(0))
    issue = (
        F.when(F.col("status").isNull() & (n > 0), F.lit("not_in_run_log"))
        .when((F.col("status") == "loaded") & (n == 0), F.lit("loaded_without_rows"))
        .when((F.col("status") == "failed") & (n > 0), F.lit("failed_with_rows"))
        .when((F.col("status") == "fetched") & (n > 0), F.lit("fetched_with_rows"))
    )
    return both.select("batch_id", issue.alias("issue"), "status", n.alias("rows")).where(F.col("issue").isNotNull())


def batch_load_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per appended batch: size, distinct bars, bars it still owns after deduplication, symbols and time range."""
    log = tables.bar_log(spark, tables_dir)
    keyed = F.when(has_key(), F.struct("currency", "date"))
    stats = log.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(keyed).alias("keys"),
        F.count_distinct("currency").alias("symbols"),
        F.min("date").alias("first_bar"),
        F.max("date").alias("last_bar"),
    )
    winning = layers.raw_data(spark, tables_dir).groupBy("batch_id").agg(F.count(F.lit(1)).alias("winning"))
    return stats.join(winning, "batch_id", "left").select(
        "batch_id", "rows", "keys", F.coalesce(F.col("winning"), F.lit(0)).alias("winning"),
        "symbols", "first_bar", "last_bar",
    )


# -- reference SQL (DuckDB) ----------------------------------------------------------

INTERRUPTED_LOAD_REPORT_SQL = """SELECT r.batch_id, r.shard_id, r.status, r.started_at,
  (SELECT count(*) FROM bar_log b WHERE b.batch_id = r.batch_id) AS rows_left,
  (SELECT first(l.batch_id ORDER BY l.started_at, l.batch_id) FROM load_runs l
    WHERE l.shard_id = r.shard_id AND l.status = 'loaded' AND l.started_at > r.started_at
      AND l.started_at <= r.started_at + INTERVAL 24 HOUR) AS recovered_by
FROM load_runs r WHERE r.status IN ('stopped', 'failed')"""

SHARD_DAY_OUTCOMES_SQL = """WITH a AS (SELECT batch_id, count(DISTINCT "index") AS n FROM bar_log GROUP BY 1)
SELECT shard_id, started_at::DATE AS run_day, count(*) AS runs,
  count(*) FILTER (WHERE attempt > 1) AS retries, count(*) FILTER (WHERE "trigger" = 'manual') AS manual_runs,
  count(*) FILTER (WHERE status = 'loaded') AS loaded_runs, first(status ORDER BY r.batch_id DESC) AS final_status,
  coalesce(sum(a.n), 0)::BIGINT AS appended_rows, max(finished_at) AS last_finished
FROM load_runs r LEFT JOIN a USING (batch_id) GROUP BY ALL"""

RUN_FAILURE_REASONS_SQL = """SELECT status,
  CASE WHEN message IS NULL THEN NULL
       ELSE regexp_replace(regexp_split_to_array(message, '\\r\\n|\\r|\\n')[1], '^\\s+|\\s+$', '', 'g') END AS reason,
  count(*) AS runs, count(DISTINCT shard_id) AS shards, min(started_at) AS first_seen, max(started_at) AS last_seen
FROM load_runs WHERE status IN ('failed', 'stopped') GROUP BY ALL"""

BARS_AFTER_RUN_START_SQL = """SELECT DISTINCT b.batch_id, b."index", b.currency, b."date", r.started_at, r."trigger",
  floor(epoch_us(b."date" - r.started_at) / 1000000)::BIGINT AS ahead_seconds
FROM bar_log b JOIN load_runs r USING (batch_id) WHERE b."date" IS NOT NULL AND b."date" > r.started_at"""

LATE_BAR_ARRIVALS_SQL = """WITH f AS (SELECT currency, "date", min(batch_id) AS first_batch FROM bar_log
  WHERE currency IS NOT NULL AND "date" IS NOT NULL GROUP BY ALL)
SELECT f.currency, f."date", f.first_batch, r.started_at AS first_seen,
  epoch_us(r.started_at - f."date") / 3600000000.0 AS delay_hours
FROM f JOIN load_runs r ON r.batch_id = f.first_batch WHERE r.started_at > f."date" + INTERVAL 24 HOUR"""

RUN_LOG_RECONCILIATION_SQL = """WITH c AS (SELECT batch_id, count(*) AS n FROM bar_log GROUP BY 1)
SELECT c.batch_id, 'not_in_run_log' AS issue, NULL::VARCHAR AS status, c.n AS rows FROM c
  WHERE c.batch_id NOT IN (SELECT batch_id FROM load_runs)
UNION ALL
SELECT r.batch_id, CASE r.status WHEN 'loaded' THEN 'loaded_without_rows' WHEN 'failed' THEN 'failed_with_rows'
                                 ELSE 'fetched_with_rows' END, r.status, coalesce(c.n, 0)
FROM load_runs r LEFT JOIN c USING (batch_id)
WHERE (r.status = 'loaded' AND c.n IS NULL) OR (r.status IN ('failed', 'fetched') AND c.n > 0)"""

BATCH_LOAD_STATS_SQL = f"""WITH {layers.raw_data_cte()},
w AS (SELECT batch_id, count(*) AS winning FROM raw_data GROUP BY 1)
SELECT b.batch_id, count(*) AS rows,
  count(DISTINCT (currency, "date")) FILTER (WHERE currency IS NOT NULL AND "date" IS NOT NULL) AS keys,
  coalesce(any_value(w.winning), 0) AS winning, count(DISTINCT currency) AS symbols,
  min("date") AS first_bar, max("date") AS last_bar
FROM bar_log b LEFT JOIN w USING (batch_id) GROUP BY b.batch_id"""
