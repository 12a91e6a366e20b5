"""Restating the warehouse as of earlier loads, and what a load changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barhouse import schemas as S
from barhouse.operators import core, incremental, marts
from barhouse.operators.sizing import materialize
from barhouse.operators.dedup import has_key, keep_latest
from barhouse.plans import layers, loading
from barhouse.plans.payload_sql import COMBINED_LOG_CTE, DECODED_CTE
from barhouse.sources import tables

# Default restatement point: a batch id inside the history's span (it need not exist).
DEFAULT_AS_OF_BATCH = 2905000000000


def payload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log rows the landed payloads would append (valid payloads only)."""
    return loading.raw_batches(loading.decoded(tables.quote_payloads(spark, tables_dir)))


def combined_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """bar_log followed by the rows of every valid landed payload."""
    return tables.bar_log(spark, tables_dir).unionByName(payload_rows(spark, tables_dir))


def raw_as_of(log: DataFrame, as_of_batch: int) -> DataFrame:
    """raw_data as it stood right after ``as_of_batch``: later batches are pruned at the scan."""
    return keep_latest(log.where(F.col("batch_id") <= F.lit(as_of_batch)))


def raw_as_of_batch(spark: SparkSession, tables_dir: str, as_of_batch: int = DEFAULT_AS_OF_BATCH) -> DataFrame:
    """The deduplicated raw history right after a given load batch."""
    return raw_as_of(tables.bar_log(spark, tables_dir), as_of_batch)


def mart_full_over(raw: DataFrame) -> DataFrame:
    """mart_full computed in place over a raw_data frame."""
    dim = core.symbol_dimension(raw)
    return marts.mart_full(core.typed_bars(raw, dim))


def mart_full_as_of_batch(spark: SparkSession, tables_dir: str, as_of_batch: int = DEFAULT_AS_OF_BATCH) -> DataFrame:
    """The daily mart a refresh right after a given batch would have published."""
    return mart_full_over(raw_as_of_batch(spark, tables_dir, as_of_batch))


def batch_upsert_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, in batch order: bars it added, changed, re-delivered unchanged, repeated, or left keyless.

    Each key's deliveries are grouped per batch and compared with the key's
    previous delivering batch by ``lag`` over the key, which is exactly the
    history as of the batch before.  One shuffle on the bar key does the work.
    """
    log = tables.bar_log(spark, tables_dir)
    keyed = log.where(has_key())
    per_key_batch = keyed.groupBy("currency", "date", "batch_id").agg(
        F.count_distinct("index").alias("_rows"),
        F.max(F.struct("index", *S.MEASURES)).alias("_v"),
    )
    measures = F.struct(*[F.col(f"_v.{m}").alias(m) for m in S.MEASURES])
    w = Window.partitionBy("currency", "date").orderBy("batch_id")
    classed = per_key_batch.withColumn("_prev", F.lag(measures).over(w)).select(
        "batch_id",
        "_rows",
        F.when(F.col("_prev").isNull(), F.lit("new"))
        .when(F.col("_prev").eqNullSafe(measures), F.lit("unchanged"))
        .otherwise(F.lit("changed")).alias("_class"),
    )
    per_batch = classed.groupBy("batch_id").agg(
        F.count(F.when(F.col("_class") == "new", True)).alias("new_bars"),
        F.count(F.when(F.col("_class") == "changed", True)).alias("changed_bars"),
        F.count(F.when(F.col("_class") == "unchanged", True)).alias("unchanged_bars"),
        F.sum(F.col("_rows") - 1).alias("in_batch_repeats"),
    )
    rows = log.groupBy("batch_id").agg(
        F.count_distinct("index").alias("rows"),
        F.count_distinct(F.when(~has_key(), F.col("index"))).alias("null_key_rows"),
    )
    return rows.join(per_batch, "batch_id", "left").select(
        "batch_id",
        "rows",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("new_bars", "changed_bars", "unchanged_bars", "in_batch_repeats")],
        "null_key_rows",
    )


def upsert_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed bar classed new, same or changed against the current raw history, counted per batch."""
    incoming = materialize(loading.payload_bars(loading.decoded(tables.quote_payloads(spark, tables_dir))))
    # Only bars that arrive again are compared, so the rest of the log is left out before it is deduplicated.
    met = tables.bar_log(spark, tables_dir).join(incoming.select("currency", "date").distinct(), ["currency", "date"], "left_semi")
    current = keep_latest(met).select(
        "currency", "date", F.struct(*S.MEASURES).alias("_old")
    )
    new_vals = F.struct(*S.MEASURES)
    cls = (
        F.when(F.col("_old").isNull(), F.lit("new"))
        .when(F.col("_old").eqNullSafe(new_vals), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return (
        incoming.join(current, ["currency", "date"], "left")
        .groupBy("batch_id", cls.alias("class"))
        .agg(F.count(F.lit(1)).alias("bars"))
    )


def symbol_id_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols whose dimension id changes once the landed payloads are loaded (new symbols included)."""
    before = core.symbol_dimension(layers.raw_data(spark, tables_dir))
    after = core.symbol_dimension(keep_latest(combined_log(spark, tables_dir)))
    joined = after.withColumnRenamed("cur_id", "new_id").join(
        before.withColumnRenamed("cur_id", "old_id"), "cur_name", "left"
    )
    return joined.where(~F.col("old_id").eqNullSafe(F.col("new_id"))).select("cur_name", "old_id", "new_id")


_COMPARED = ("total_volume", "open_price", "close_price", "difference", "max_value_time", "max_price_time", "min_price_time")
_DOUBLES = {"total_volume", "open_price", "close_price", "difference"}


def _differs(c: str) -> F.Column:
    a, b = F.col(f"a.{c}"), F.col(f"b.{c}")
    if c in _DOUBLES:
        close = F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))
        same = (a.isNull() & b.isNull()) | (a.isNotNull() & b.isNotNull() & close)
        return ~same
    return ~a.eqNullSafe(b)


def mart_changes_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mart rows a load of the landed payloads adds or changes (index ignored).

    Only symbol-days that receive a loaded bar can change, so both sides are
    computed for those days alone.
    """
    new_rows = materialize(payload_rows(spark, tables_dir))
    days = materialize(incremental.affected_days(new_rows))
    log = tables.bar_log(spark, tables_dir)
    before = incremental.daily_for(log, days).withColumn("_seen", F.lit(True))
    after = incremental.daily_for(log.unionByName(new_rows), days)
    changed = F.concat_ws(",", *[F.when(_differs(c), F.lit(c)) for c in _COMPARED])
    is_new = F.col("b._seen").isNull()
    marked = after.alias("a").join(before.alias("b"), ["currency_name", "datestamp"], "left").select(
        "currency_name",
        "datestamp",
        F.when(is_new, F.lit("new")).otherwise(F.lit("changed")).alias("change"),
        F.when(is_new, F.lit("")).otherwise(changed).alias("changed_columns"),
    )
    return marked.where((F.col("change") == "new") | (F.col("changed_columns") != ""))


def mart_full_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the daily mart over bar_log, load the landed payloads, then update only the
    symbol-days their bars touch; return the updated stored mart."""
    wh = layers.seeded_warehouse(spark, tables_dir)
    wh.build_marts()
    wh.update_marts(wh.land(tables.quote_payloads(spark, tables_dir)))
    return wh.read("mart_full")


# -- reference SQL (DuckDB) ----------------------------------------------------------

_AS_OF_LOG = f"as_of_log AS (SELECT * FROM bar_log WHERE batch_id <= {DEFAULT_AS_OF_BATCH})"

RAW_AS_OF_BATCH_SQL = f"WITH {_AS_OF_LOG}, {layers.raw_data_cte('as_of_log')} SELECT * FROM raw_data"

MART_FULL_AS_OF_BATCH_SQL = (
    f"WITH {_AS_OF_LOG}, {layers.raw_data_cte('as_of_log')}, {layers.DIMENSION_CTE}, {layers.FACTS_CTE}, "
    f"{layers.daily_cte()} {layers.MART_FULL_SELECT}"
)

BATCH_UPSERT_REPLAY_SQL = """WITH u AS (SELECT DISTINCT * FROM bar_log),
kb AS (SELECT currency, "date", batch_id, count(*) AS n,
              first(("open", high, low, "close", volume) ORDER BY "index" DESC) AS v
       FROM u WHERE currency IS NOT NULL AND "date" IS NOT NULL GROUP BY ALL),
c AS (SELECT batch_id, n, CASE WHEN lag(v) OVER w IS NULL THEN 'new'
                               WHEN lag(v) OVER w IS NOT DISTINCT FROM v THEN 'unchanged' ELSE 'changed' END AS cls
      FROM kb WINDOW w AS (PARTITION BY currency, "date" ORDER BY batch_id)),
pb AS (SELECT batch_id, count(*) FILTER (WHERE cls = 'new') AS new_bars,
              count(*) FILTER (WHERE cls = 'changed') AS changed_bars,
              count(*) FILTER (WHERE cls = 'unchanged') AS unchanged_bars, sum(n - 1) AS in_batch_repeats
       FROM c GROUP BY 1),
rb AS (SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE currency IS NULL OR "date" IS NULL) AS null_key_rows
       FROM u GROUP BY 1)
SELECT rb.batch_id, rb.rows, coalesce(new_bars, 0)::BIGINT AS new_bars, coalesce(changed_bars, 0)::BIGINT AS changed_bars,
       coalesce(unchanged_bars, 0)::BIGINT AS unchanged_bars, coalesce(in_batch_repeats, 0)::BIGINT AS in_batch_repeats,
       rb.null_key_rows
FROM rb LEFT JOIN pb USING (batch_id)"""


UPSERT_CLASSIFICATION_SQL = f"""WITH {layers.raw_data_cte()}, {DECODED_CTE}
SELECT b.batch_id, CASE WHEN r.currency IS NULL THEN 'new'
                        WHEN (r."open", r.high, r.low, r."close", r.volume)
                             IS NOT DISTINCT FROM (b."open", b.high, b.low, b."close", b.volume) THEN 'same'
                        ELSE 'changed' END AS class, count(*) AS bars
FROM payload_bars b LEFT JOIN raw_data r ON r.currency = b.currency AND r."date" = b."date"
GROUP BY ALL"""

MART_FULL_INCREMENTAL_SQL = layers.WAREHOUSE_REFRESH_SQL

SYMBOL_ID_CHANGES_SQL = f"""WITH {COMBINED_LOG_CTE},
{layers.raw_data_cte()}, {layers.DIMENSION_CTE},
{layers.raw_data_cte('combined', 'raw_after')},
after_dim AS (
  SELECT (row_number() OVER (ORDER BY batch_id, "index") - 1)::BIGINT AS cur_id, currency AS cur_name
  FROM (SELECT currency, batch_id, "index",
               row_number() OVER (PARTITION BY currency ORDER BY batch_id, "index") AS rn
        FROM raw_after WHERE currency IS NOT NULL) WHERE rn = 1)
SELECT a.cur_name, b.cur_id AS old_id, a.cur_id AS new_id
FROM after_dim a LEFT JOIN dim b USING (cur_name) WHERE b.cur_id IS DISTINCT FROM a.cur_id"""


def _daily_by_symbol_cte(raw: str, name: str) -> str:
    """Daily mart rows keyed by symbol text over a raw_data CTE (no ids)."""
    n = layers.sql_number
    lab = layers.sql_label
    return f"""{name} AS (
  SELECT currency_name, datestamp, total_volume, open_price, close_price,
         CASE WHEN open_price <> 0 THEN close_price / open_price * 100 - 100 END AS difference,
         {lab('tv')} AS max_value_time, {lab('th')} AS max_price_time, {lab('tl')} AS min_price_time
  FROM (SELECT currency AS currency_name, "date"::DATE::TIMESTAMP AS datestamp, sum(v) AS total_volume,
               first(o ORDER BY "date") AS open_price, first(c ORDER BY "date" DESC) AS close_price,
               first("date" ORDER BY v DESC, "date") FILTER (WHERE v IS NOT NULL) AS tv,
               first("date" ORDER BY h DESC, "date") FILTER (WHERE h IS NOT NULL) AS th,
               first("date" ORDER BY l, "date") FILTER (WHERE l IS NOT NULL) AS tl
        FROM (SELECT currency, "date", {n('"open"')} AS o, {n('high')} AS h, {n('low')} AS l,
                     {n('"close"')} AS c, {n('volume')} AS v
              FROM {raw} WHERE currency IS NOT NULL AND "date" IS NOT NULL)
        GROUP BY ALL))"""


def _sql_differs(c: str) -> str:
    if c in _DOUBLES:
        return (f"NOT ((a.{c} IS NULL AND b.{c} IS NULL) OR (a.{c} IS NOT NULL AND b.{c} IS NOT NULL AND "
                f"abs(a.{c} - b.{c}) <= 1e-9 * greatest(abs(a.{c}), abs(b.{c}))))")
    return f"a.{c} IS DISTINCT FROM b.{c}"


MART_CHANGES_AFTER_LOAD_SQL = f"""WITH {COMBINED_LOG_CTE},
{layers.raw_data_cte('bar_log', 'raw_before')}, {layers.raw_data_cte('combined', 'raw_after')},
{_daily_by_symbol_cte('raw_before', 'before_mart')}, {_daily_by_symbol_cte('raw_after', 'after_mart')},
marked AS (
  SELECT a.currency_name, a.datestamp, CASE WHEN b.currency_name IS NULL THEN 'new' ELSE 'changed' END AS change,
         CASE WHEN b.currency_name IS NULL THEN ''
              ELSE concat_ws(',', {', '.join(f"CASE WHEN {_sql_differs(c)} THEN '{c}' END" for c in _COMPARED)}) END
           AS changed_columns
  FROM after_mart a LEFT JOIN before_mart b USING (currency_name, datestamp))
SELECT * FROM marked WHERE change = 'new' OR changed_columns <> ''"""
