"""Streaming jobs over the feed's tables: each runs until caught up and returns its published result.

The landed payloads (or run records) are streamed from their table's files; a
real deployment points the same jobs at its landing folder and leaves them
running.  Every job writes below a fresh folder in the shared checkpoint
location, including its streaming checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barhouse import schemas as S
from barhouse.plans import layers
from barhouse.plans.payload_sql import DECODED_CTE
from barhouse.plans.warehouse import Warehouse
from barhouse.session import configure, fresh_dir
from barhouse.streaming import alerts, ingest, runs_board


def _as_stream_path(tables_dir: str, name: str) -> str:
    # A glob over the table file lets the file source treat its folder as the landing location.
    return f"{tables_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


# Landed files merged at once, so that a backlog needs few micro-batches.
FILES_PER_TRIGGER = 1000


def _streamed(spark: SparkSession, tables_dir: str, step=None, files_per_trigger: int = FILES_PER_TRIGGER) -> Warehouse:
    wh = layers.seeded_warehouse(spark, tables_dir, "stream")
    payloads = ingest.payload_stream(spark, _as_stream_path(tables_dir, "quote_payloads"), files_per_trigger)
    ingest.run_ingest(wh, payloads, f"{wh.root}/_checkpoints/payloads", after_landing=step)
    return wh


def raw_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed payloads into the raw history; return the deduplicated raw table."""
    return _streamed(spark, tables_dir).raw_data()


def payload_quarantine_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed payloads and return the quarantine of those that cannot be loaded."""
    return _streamed(spark, tables_dir).quarantined()


def core_facts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed payloads, republishing dimension and facts after each micro-batch."""
    wh = _streamed(spark, tables_dir, ingest.refresh_core)
    return wh.read("core_facts")


def mart_full_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed payloads, updating the daily mart's touched symbol-days per micro-batch."""
    wh = _streamed(spark, tables_dir, ingest.update_marts)
    return wh.read("mart_full").drop("index")


def mart_delta_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed payloads, keeping the delta mart current per micro-batch."""
    wh = _streamed(spark, tables_dir, ingest.update_marts)
    return wh.read("mart_delta")


def latest_bar_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A last-price view per symbol, merged incrementally as payloads stream in."""
    wh = _streamed(spark, tables_dir, ingest.update_latest)
    path = wh.current_path("latest_state")
    state = ingest.latest_of(wh.raw_log()) if path is None else spark.read.parquet(path)
    return ingest.latest_view(state)


def shard_latest_run_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shard's most recent run and its open failures, from a stream of run records."""
    wh = Warehouse(spark, fresh_dir(spark, "runs"), new=True)
    runs = ingest.table_stream(spark, _as_stream_path(tables_dir, "load_runs"), S.LOAD_RUNS, FILES_PER_TRIGGER)
    runs_board.run_board(wh, runs, f"{wh.root}/_checkpoints/runs")
    return runs_board.read_board(spark, wh)


def price_alert_stream(spark: SparkSession, tables_dir: str, percent: float = alerts.PERCENT) -> DataFrame:
    """Stream the landed payloads and return the alerts raised, one per symbol and day."""
    root = fresh_dir(configure(spark), "alerts")
    payloads = ingest.payload_stream(spark, _as_stream_path(tables_dir, "quote_payloads"), FILES_PER_TRIGGER)
    alerts.run_alerts(payloads, f"{root}/price_alerts", f"{root}/_checkpoints/payloads", percent)
    return alerts.first_alerts(spark.read.parquet(f"{root}/price_alerts"))


# -- reference SQL (DuckDB): what each stream has published once it is caught up ------

_CORE = f"{layers.DIMENSION_CTE}, {layers.FACTS_CTE}"

RAW_STREAM_INGEST_SQL = layers.RAW_LAYER_LOAD_SQL

CORE_FACTS_STREAM_SQL = layers.combined_sql(
    'SELECT id, cur_id, cur_name, "date", "open", high, low, "close", volume FROM facts', _CORE
)

MART_FULL_STREAM_SQL = layers.combined_sql(f"SELECT {layers.MART_COLUMNS} FROM daily", f"{_CORE}, {layers.daily_cte()}")

MART_DELTA_STREAM_SQL = layers.combined_sql(
    """SELECT (row_number() OVER (ORDER BY cur_id DESC) - 1)::BIGINT AS "index", dates_diff, currency_name,
       total_volume, open_price, close_price, difference FROM delta""",
    f"{_CORE}, {layers.daily_cte()}, {layers.DELTA_CTE}",
)

LATEST_BAR_STREAM_SQL = layers.combined_sql(
    f"""SELECT currency, max("date") AS "date",
       {layers.sql_number('first("open" ORDER BY "date" DESC, batch_id DESC, "index" DESC)')} AS "open",
       {layers.sql_number('first(high ORDER BY "date" DESC, batch_id DESC, "index" DESC)')} AS high,
       {layers.sql_number('first(low ORDER BY "date" DESC, batch_id DESC, "index" DESC)')} AS low,
       {layers.sql_number('first("close" ORDER BY "date" DESC, batch_id DESC, "index" DESC)')} AS "close",
       {layers.sql_number('first(volume ORDER BY "date" DESC, batch_id DESC, "index" DESC)')} AS volume,
       first(batch_id ORDER BY "date" DESC, batch_id DESC, "index" DESC) AS batch_id
FROM raw_data WHERE currency IS NOT NULL AND "date" IS NOT NULL GROUP BY currency"""
)

SHARD_LATEST_RUN_STREAM_SQL = """WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY shard_id ORDER BY started_at DESC, batch_id DESC) AS rn,
         max(CASE WHEN status = 'loaded' THEN started_at END) OVER (PARTITION BY shard_id) AS loaded_at,
         count(*) OVER (PARTITION BY shard_id) AS runs_seen
  FROM load_runs)
SELECT shard_id, batch_id, "trigger", attempt, started_at, finished_at, status, runs_seen,
       (SELECT count(*) FROM load_runs f WHERE f.shard_id = r.shard_id AND f.status IN ('failed', 'stopped')
          AND (r.loaded_at IS NULL OR f.started_at > r.loaded_at)) AS open_failures
FROM ranked r WHERE rn = 1"""


PRICE_ALERT_STREAM_SQL = f"""WITH {DECODED_CTE},
today AS (
  SELECT b.request_seq, v.requested_at, b.currency, b."date", {layers.sql_number('b."open"')} AS o, {layers.sql_number('b."close"')} AS c
  FROM payload_bars b JOIN v USING (request_seq) WHERE b."date"::DATE = v.requested_at::DATE
  QUALIFY row_number() OVER (PARTITION BY b.request_seq, b."date" ORDER BY b.position DESC) = 1),
moved AS (SELECT *, first_value(o) OVER (PARTITION BY request_seq ORDER BY "date") AS day_open FROM today)
SELECT currency, requested_at::DATE AS day, request_seq, requested_at, "date" AS bar_time, day_open, c AS price,
       c / day_open * 100 - 100 AS difference
FROM moved WHERE day_open <> 0 AND abs(c / day_open * 100 - 100) >= 5
QUALIFY row_number() OVER (PARTITION BY currency, requested_at::DATE ORDER BY requested_at, request_seq, "date") = 1"""
