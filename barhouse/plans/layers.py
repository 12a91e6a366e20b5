"""The warehouse layers as jobs over the feed's tables.

Each function takes a session and the folder holding the tables and returns a
DataFrame.  Jobs that store layers write them below a fresh folder in the
cluster's shared checkpoint location and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse import schemas as S
from barhouse.operators import core, marts
from barhouse.operators.bars import typed
from barhouse.operators.dedup import keep_latest
from barhouse.plans.payload_sql import COMBINED_LOG_CTE
from barhouse.plans.warehouse import LAYER_SCHEMAS, Warehouse
from barhouse.session import fresh_dir
from barhouse.sources import tables


def raw_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """bar_log deduplicated: the latest version of every bar, NULL-key rows kept."""
    return keep_latest(tables.bar_log(spark, tables_dir))


def dimension_and_bars(spark: SparkSession, tables_dir: str, keep_text: bool = False):
    """raw_data's symbol dimension and its typed bars (with cur_id), without writing anything."""
    raw = raw_data(spark, tables_dir)
    dim = core.symbol_dimension(raw)
    return dim, core.typed_bars(raw, dim, keep_text=keep_text)


def facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed facts of raw_data, computed in place (``schemas.CORE_FACTS``)."""
    _, bars = dimension_and_bars(spark, tables_dir)
    return core.number_facts(bars).select(*S.CORE_FACTS.fieldNames())


def seeded_warehouse(spark: SparkSession, tables_dir: str, label: str = "warehouse") -> Warehouse:
    """A new warehouse whose history starts with the given bar_log."""
    return Warehouse(spark, fresh_dir(spark, label), seed_logs=[tables.table_path(tables_dir, "bar_log")], new=True)


# -- raw layer -------------------------------------------------------------------


def raw_latest_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last stored version of each (symbol, bar time) in the raw log."""
    return raw_data(spark, tables_dir)


def raw_layer_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load landed payloads into the raw log and return the deduplicated raw table."""
    wh = seeded_warehouse(spark, tables_dir)
    wh.land(tables.quote_payloads(spark, tables_dir))
    return wh.raw_data()


def raw_snapshot_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the raw log into a deduplicated snapshot and return the snapshot's rows."""
    wh = seeded_warehouse(spark, tables_dir)
    wh.compact_raw()
    return wh.raw_data()


# -- core layer ------------------------------------------------------------------


def symbol_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols of raw_data numbered from 0 in order of first appearance."""
    return core.symbol_dimension(raw_data(spark, tables_dir))


def core_layer_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and store the dimension and facts; return the stored facts."""
    wh = seeded_warehouse(spark, tables_dir)
    wh.refresh_core()
    return wh.read("core_facts")


# -- marts -------------------------------------------------------------------------


def mart_full_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and store both marts from bar_log; return the stored daily mart."""
    wh = seeded_warehouse(spark, tables_dir)
    wh.build_marts()
    return wh.read("mart_full")


def mart_delta_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild and store both marts from bar_log; return the stored delta mart."""
    wh = seeded_warehouse(spark, tables_dir)
    wh.build_marts()
    return wh.read("mart_delta")


def mart_full_query(spark: SparkSession, tables_dir: str, compare: str = marts.NUMERIC) -> DataFrame:
    """The daily mart computed in place from bar_log, without storing any layer."""
    _, bars = dimension_and_bars(spark, tables_dir, keep_text=compare == marts.TEXT)
    return marts.mart_full(bars, compare)


def mart_full_text_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily mart with extremes found on the raw measure text, as the original compared them."""
    return mart_full_query(spark, tables_dir, marts.TEXT)


def daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily mart's rows by symbol text, without ids, so that no dimension is built."""
    return marts.daily_rows(typed(raw_data(spark, tables_dir)))


def mart_last_two_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's two latest mart rows, with the mart's own index and a recency rank."""
    _, bars = dimension_and_bars(spark, tables_dir)
    full = marts.with_mart_index(marts.daily_rows(bars))
    return marts.last_days(full, 2).select(*S.MART_FULL.fieldNames(), F.col("recency").cast("int"))


def mart_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every symbol-day's change from the symbol's previous observed day."""
    return marts.day_over_day(daily(spark, tables_dir))


# -- whole refresh -----------------------------------------------------------------


def warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load landed payloads, rebuild core and both marts; return the stored daily mart."""
    wh = seeded_warehouse(spark, tables_dir)
    wh.refresh(tables.quote_payloads(spark, tables_dir))
    return wh.read("mart_full")


def layer_readback_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh twice, then read every stored layer back and report its size and schema check."""
    wh = seeded_warehouse(spark, tables_dir)
    payloads = tables.quote_payloads(spark, tables_dir)
    wh.refresh(payloads)
    wh.refresh(payloads)
    rows = []
    wh.compact_raw()
    for name in LAYER_SCHEMAS:
        rows.append((name, wh.read(name).count(), wh.schema_matches(name)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, schema_ok boolean")


# -- reference SQL (DuckDB, over views named after the tables) -------------------------
# These state each result independently of the Spark plans, for tests.


def sql_number(c: str) -> str:
    """DuckDB text-to-double rule matching ``measure_value``."""
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST({t} AS DOUBLE) END"


def sql_label(t: str) -> str:
    return f"strftime({t} - INTERVAL 15 MINUTE, '%H:%M:%S') || ' - ' || strftime({t}, '%H:%M:%S')"


def raw_data_cte(log: str = "bar_log", name: str = "raw_data") -> str:
    return f"""{name} AS (
  SELECT batch_id, "index", "date", currency, "open", high, low, "close", volume FROM (
    SELECT *, row_number() OVER (PARTITION BY currency, "date" ORDER BY batch_id DESC, "index" DESC) AS rn
    FROM {log} WHERE currency IS NOT NULL AND "date" IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT batch_id, "index", "date", currency, "open", high, low, "close", volume
  FROM {log} WHERE currency IS NULL OR "date" IS NULL)"""


DIMENSION_CTE = """dim AS (
  SELECT (row_number() OVER (ORDER BY batch_id, "index") - 1)::BIGINT AS cur_id, currency AS cur_name
  FROM (SELECT currency, batch_id, "index",
               row_number() OVER (PARTITION BY currency ORDER BY batch_id, "index") AS rn
        FROM raw_data WHERE currency IS NOT NULL) WHERE rn = 1)"""

FACTS_CTE = f"""facts AS (
  SELECT (row_number() OVER (PARTITION BY d.cur_id ORDER BY r.batch_id, r."index") - 1)::BIGINT AS id,
         d.cur_id, d.cur_name, r."date",
         {sql_number('r."open"')} AS "open", {sql_number('r.high')} AS high, {sql_number('r.low')} AS low,
         {sql_number('r."close"')} AS "close", {sql_number('r.volume')} AS volume,
         r."open" AS open_text, r.high AS high_text, r.low AS low_text, r.volume AS volume_text
  FROM raw_data r JOIN dim d ON r.currency = d.cur_name)"""


def daily_cte(suffix: str = "") -> str:
    v, h, lo = f"volume{suffix}", f"high{suffix}", f"low{suffix}"
    return f"""daily AS (
  SELECT cur_id, currency_name, datestamp, total_volume, open_price, close_price,
         CASE WHEN open_price <> 0 THEN close_price / open_price * 100 - 100 END AS difference,
         {sql_label('tv')} AS max_value_time, {sql_label('th')} AS max_price_time, {sql_label('tl')} AS min_price_time
  FROM (SELECT cur_id, cur_name AS currency_name, "date"::DATE::TIMESTAMP AS datestamp,
               sum(volume) AS total_volume,
               first("open" ORDER BY "date") AS open_price,
               first("close" ORDER BY "date" DESC) AS close_price,
               first("date" ORDER BY {v} DESC, "date") FILTER (WHERE {v} IS NOT NULL) AS tv,
               first("date" ORDER BY {h} DESC, "date") FILTER (WHERE {h} IS NOT NULL) AS th,
               first("date" ORDER BY {lo}, "date") FILTER (WHERE {lo} IS NOT NULL) AS tl
        FROM facts WHERE "date" IS NOT NULL GROUP BY ALL))"""


MART_COLUMNS = ("datestamp, currency_name, total_volume, open_price, close_price, difference, "
                "max_value_time, max_price_time, min_price_time")

MART_FULL_SELECT = f"""SELECT (row_number() OVER (ORDER BY cur_id DESC, datestamp) - 1)::BIGINT AS "index", {MART_COLUMNS}
FROM daily"""

DELTA_CTE = """delta AS (
  SELECT cur_id, currency_name,
         CASE WHEN d2 IS NULL THEN strftime(d1, '%Y-%m-%d')
              ELSE strftime(d2, '%Y-%m-%d') || ' - ' || strftime(d1, '%Y-%m-%d') END AS dates_diff,
         v1 - v2 AS total_volume, o1 - o2 AS open_price, c1 - c2 AS close_price, p1 - p2 AS difference
  FROM (SELECT cur_id, currency_name,
               max(datestamp) FILTER (WHERE rk = 1) AS d1, max(datestamp) FILTER (WHERE rk = 2) AS d2,
               max(total_volume) FILTER (WHERE rk = 1) AS v1, max(total_volume) FILTER (WHERE rk = 2) AS v2,
               max(open_price) FILTER (WHERE rk = 1) AS o1, max(open_price) FILTER (WHERE rk = 2) AS o2,
               max(close_price) FILTER (WHERE rk = 1) AS c1, max(close_price) FILTER (WHERE rk = 2) AS c2,
               max(difference) FILTER (WHERE rk = 1) AS p1, max(difference) FILTER (WHERE rk = 2) AS p2
        FROM (SELECT *, row_number() OVER (PARTITION BY currency_name ORDER BY datestamp DESC) AS rk FROM daily)
        WHERE rk <= 2 GROUP BY ALL))"""

RAW_LATEST_BARS_SQL = f"WITH {raw_data_cte()} SELECT * FROM raw_data"

SYMBOL_DIMENSION_SQL = f"WITH {raw_data_cte()}, {DIMENSION_CTE} SELECT cur_id, cur_name FROM dim"

CORE_FACTS_SQL = f"""WITH {raw_data_cte()}, {DIMENSION_CTE}, {FACTS_CTE}
SELECT id, cur_id, cur_name, "date", "open", high, low, "close", volume FROM facts"""

MART_FULL_SQL = f"WITH {raw_data_cte()}, {DIMENSION_CTE}, {FACTS_CTE}, {daily_cte()} {MART_FULL_SELECT}"

MART_FULL_TEXT_ORDER_SQL = f"WITH {raw_data_cte()}, {DIMENSION_CTE}, {FACTS_CTE}, {daily_cte('_text')} {MART_FULL_SELECT}"

MART_DELTA_SQL = f"""WITH {raw_data_cte()}, {DIMENSION_CTE}, {FACTS_CTE}, {daily_cte()}, {DELTA_CTE}
SELECT (row_number() OVER (ORDER BY cur_id DESC) - 1)::BIGINT AS "index", dates_diff, currency_name,
       total_volume, open_price, close_price, difference FROM delta"""

MART_LAST_TWO_DAYS_SQL = f"""WITH {raw_data_cte()}, {DIMENSION_CTE}, {FACTS_CTE}, {daily_cte()},
full_mart AS ({MART_FULL_SELECT})
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY currency_name ORDER BY datestamp DESC)::INTEGER AS recency
               FROM full_mart) WHERE recency <= 2"""

MART_DAY_OVER_DAY_SQL = f"""WITH {raw_data_cte()}, {DIMENSION_CTE}, {FACTS_CTE}, {daily_cte()}
SELECT currency_name, datestamp,
       lag(datestamp) OVER w AS prev_datestamp,
       total_volume - lag(total_volume) OVER w AS total_volume,
       open_price - lag(open_price) OVER w AS open_price,
       close_price - lag(close_price) OVER w AS close_price,
       difference - lag(difference) OVER w AS difference
FROM daily WINDOW w AS (PARTITION BY currency_name ORDER BY datestamp)"""


def combined_sql(select: str, ctes: str = "") -> str:
    """A query over raw_data of bar_log plus the valid payload rows (``combined``)."""
    extra = f", {ctes}" if ctes else ""
    return f"WITH {COMBINED_LOG_CTE}, {raw_data_cte('combined')}{extra} {select}"


RAW_LAYER_LOAD_SQL = combined_sql("SELECT * FROM raw_data")

WAREHOUSE_REFRESH_SQL = combined_sql(MART_FULL_SELECT, f"{DIMENSION_CTE}, {FACTS_CTE}, {daily_cte()}")

LAYER_READBACK_COUNTS_SQL = combined_sql(
    """SELECT * FROM (VALUES ('raw_data', (SELECT count(*) FROM raw_data), true),
                            ('core_currencies', (SELECT count(*) FROM dim), true),
                            ('core_facts', (SELECT count(*) FROM facts), true),
                            ('mart_full', (SELECT count(*) FROM daily), true),
                            ('mart_delta', (SELECT count(DISTINCT currency_name) FROM daily), true))
       t(table_name, row_count, schema_ok)""",
    f"{DIMENSION_CTE}, {FACTS_CTE}, {daily_cte()}",
)
