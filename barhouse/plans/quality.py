"""Data-quality reports over the raw log and the typed bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barhouse import schemas as S
from barhouse.functions.measures import day_start, interval_label, is_decimal_text, measure_value, micros, strip_space
from barhouse.operators import bars as B
from barhouse.operators import dedup, marts
from barhouse.plans import layers
from barhouse.sources import tables



def null_key_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log rows with a NULL symbol or bar time, every copy included."""
    return dedup.null_key_rows(tables.bar_log(spark, tables_dir))


def unparseable_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest raw bars with a measure whose trimmed text is not a finite decimal number."""
    raw = layers.raw_data(spark, tables_dir)
    long = B.unpivot_measures(raw, ["batch_id", "index", "currency", "date"])
    return long.where(~is_decimal_text("raw_text")).select(
        "batch_id", "index", "currency", "date", "measure", "raw_text"
    )


def price_bound_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts whose prices break a bound rule; a rule involving a NULL value is not broken."""
    facts = layers.facts(spark, tables_dir)
    o, h, lo, c, v = (F.col(m) for m in S.MEASURES)
    ranged = h.isNotNull() & lo.isNotNull()
    rules = {
        "high_below_low": h < lo,
        "open_outside": ranged & ((o < lo) | (o > h)),
        "close_outside": ranged & ((c < lo) | (c > h)),
        "non_positive_price": ranged & o.isNotNull() & c.isNotNull() & (F.least(o, h, lo, c) <= 0),
        "negative_volume": v < 0,
    }
    broken = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]),
        lambda r: r.isNotNull(),
    )
    return facts.select("cur_name", "id", "date", F.explode(broken).alias("rule"))


def bar_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars delivered with more than one distinct set of measure texts across loads."""
    log = tables.bar_log(spark, tables_dir).where(dedup.has_key())
    versions = log.groupBy("currency", "date").agg(
        F.count_distinct(F.struct(*S.MEASURES)).alias("versions"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.max(F.struct("batch_id", "index", "volume")).alias("_last"),
    )
    return versions.where(F.col("versions") > 1).select(
        "currency", "date", "versions", "deliveries", "first_batch", "last_batch",
        F.col("_last.volume").alias("final_volume"),
    )


def repeated_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches appended more than once: rows beyond the first copy of each (batch_id, index)."""
    log = tables.bar_log(spark, tables_dir)
    per_row = log.groupBy("batch_id", "index").agg(F.count(F.lit(1)).alias("_copies"))
    per_batch = per_row.groupBy("batch_id").agg(
        F.sum("_copies").alias("rows"), F.sum(F.col("_copies") - 1).alias("repeated_rows")
    )
    return per_batch.where(F.col("repeated_rows") > 0).select("batch_id", "rows", "repeated_rows")


def symbol_text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol texts that differ only in case or surrounding white space."""
    counts = (
        tables.bar_log(spark, tables_dir).where(F.col("currency").isNotNull())
        .groupBy("currency").agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normal_form", F.upper(strip_space("currency")))
    )
    shared = counts.withColumn("_texts", F.count(F.lit(1)).over(Window.partitionBy("normal_form")))
    return shared.where(F.col("_texts") > 1).select("normal_form", "currency", "rows")


def off_grid_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest bars whose time is not a 15-minute interval end inside the 04:15-20:00 session."""
    raw = layers.raw_data(spark, tables_dir).where(F.col("date").isNotNull())
    seconds_of_day = F.hour("date") * 3600 + F.minute("date") * 60 + F.second("date")
    fraction = (micros("date") % 1_000_000) != 0
    on_quarter = (F.second("date") == 0) & (F.minute("date") % 15 == 0) & ~fraction
    in_session = (seconds_of_day >= 4 * 3600 + 15 * 60) & (seconds_of_day <= 20 * 3600)
    reason = F.when(~on_quarter, F.lit("not_quarter_hour")).when(~in_session, F.lit("outside_session"))
    return (
        raw.select("batch_id", "index", "currency", "date", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["batch_id", "index"])
    )


def observed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's calendar days with at least one latest bar, and how many bars."""
    raw = layers.raw_data(spark, tables_dir).where(dedup.has_key())
    return raw.groupBy("currency", F.to_date("date").alias("day")).agg(F.count(F.lit(1)).alias("n_bars"))


def _extreme_pairs() -> dict:
    """Numeric and text-order versions of the three extreme-bar times, per mart label."""
    return {
        "max_value_time": (marts._earliest_at_max(F.col("volume")), marts._earliest_at_max(F.col("volume_text"))),
        "max_price_time": (marts._earliest_at_max(F.col("high")), marts._earliest_at_max(F.col("high_text"))),
        "min_price_time": (marts._earliest_at_min(F.col("low")), marts._earliest_at_min(F.col("low_text"))),
    }


def extreme_order_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol-days where comparing measure text picks a different peak or trough bar than numbers do.

    Numeric and text extremes come from one aggregate over the same bars, so the
    two marts are never built and joined.
    """
    raw = layers.raw_data(spark, tables_dir).where(dedup.has_key())
    used = ("volume", "high", "low")
    bars = raw.select(
        F.col("currency").alias("currency_name"),
        "date",
        *[measure_value(m).alias(m) for m in used],
        *[F.col(m).alias(f"{m}_text") for m in used],
    )
    pairs = _extreme_pairs()
    daily = bars.groupBy("currency_name", day_start("date").alias("datestamp")).agg(
        *[
            interval_label(agg).alias(f"{label}__{mode}")
            for label, (num, txt) in pairs.items()
            for mode, agg in (("numeric", num), ("text", txt))
        ]
    )
    labelled = F.array(
        *[
            F.struct(
                F.lit(label).alias("label_column"),
                F.col(f"{label}__numeric").alias("numeric_label"),
                F.col(f"{label}__text").alias("text_label"),
            )
            for label in pairs
        ]
    )
    return (
        daily.select("currency_name", "datestamp", F.inline(labelled))
        .where(~F.col("numeric_label").eqNullSafe(F.col("text_label")))
    )


# -- reference SQL (DuckDB) ----------------------------------------------------------

_RAW = layers.raw_data_cte()
_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
_USABLE = "coalesce(regexp_full_match(" + _TRIM + ", '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'), false)"

NULL_KEY_RAW_ROWS_SQL = """SELECT batch_id, "index", currency, "date",
  CASE WHEN currency IS NULL AND "date" IS NULL THEN 'both' WHEN currency IS NULL THEN 'currency' ELSE 'date' END AS missing
FROM bar_log WHERE currency IS NULL OR "date" IS NULL"""

UNPARSEABLE_MEASURES_SQL = f"""WITH {_RAW},
long AS (SELECT batch_id, "index", currency, "date", 'open' AS measure, "open" AS raw_text FROM raw_data
  UNION ALL SELECT batch_id, "index", currency, "date", 'high', high FROM raw_data
  UNION ALL SELECT batch_id, "index", currency, "date", 'low', low FROM raw_data
  UNION ALL SELECT batch_id, "index", currency, "date", 'close', "close" FROM raw_data
  UNION ALL SELECT batch_id, "index", currency, "date", 'volume', volume FROM raw_data)
SELECT * FROM long WHERE NOT {_USABLE.format(c='raw_text')}"""

PRICE_BOUND_VIOLATIONS_SQL = f"""WITH {_RAW}, {layers.DIMENSION_CTE}, {layers.FACTS_CTE},
rules AS (
  SELECT cur_name, id, "date", 'high_below_low' AS rule FROM facts WHERE high < low
  UNION ALL SELECT cur_name, id, "date", 'open_outside' FROM facts 
    WHERE high IS NOT NULL AND low IS NOT NULL AND ("open" < low OR "open" > high)
  UNION ALL SELECT cur_name, id, "date", 'close_outside' FROM facts 
    WHERE high IS NOT NULL AND low IS NOT NULL AND ("close" < low OR "close" > high)
  UNION ALL SELECT cur_name, id, "date", 'non_positive_price' FROM facts
    WHERE least("open", high, low, "close") <= 0 AND "open" + high + low + "close" IS NOT NULL
  UNION ALL SELECT cur_name, id, "date", 'negative_volume' FROM facts WHERE volume < 0)
SELECT * FROM rules"""

BAR_VERSION_CHANGES_SQL = """SELECT currency, "date",
  count(DISTINCT ("open", high, low, "close", volume)) AS versions, count(*) AS deliveries,
  min(batch_id) AS first_batch, max(batch_id) AS last_batch,
  first(volume ORDER BY batch_id DESC, "index" DESC) AS final_volume
FROM bar_log WHERE currency IS NOT NULL AND "date" IS NOT NULL GROUP BY ALL HAVING versions > 1"""

REPEATED_LOG_ROWS_SQL = """SELECT batch_id, sum(n)::BIGINT AS rows, sum(n - 1)::BIGINT AS repeated_rows
FROM (SELECT batch_id, "index", count(*) AS n FROM bar_log GROUP BY ALL)
GROUP BY batch_id HAVING sum(n - 1) > 0"""

SYMBOL_TEXT_VARIANTS_SQL = """WITH c AS (
  SELECT upper(regexp_replace(currency, '^\\s+|\\s+$', '', 'g')) AS normal_form, currency, count(*) AS rows
  FROM bar_log WHERE currency IS NOT NULL GROUP BY ALL)
SELECT * FROM c WHERE normal_form IN (SELECT normal_form FROM c GROUP BY 1 HAVING count(*) > 1)"""

OFF_GRID_BARS_SQL = f"""WITH {_RAW},
r AS (SELECT DISTINCT batch_id, "index", currency, "date",
        CASE WHEN second("date") <> 0 OR microsecond("date") % 1000000 <> 0 OR minute("date") % 15 <> 0
             THEN 'not_quarter_hour'
             WHEN "date"::TIME < TIME '04:15:00' OR "date"::TIME > TIME '20:00:00' THEN 'outside_session' END AS reason
      FROM raw_data WHERE "date" IS NOT NULL)
SELECT * FROM r WHERE reason IS NOT NULL"""

OBSERVED_DAYS_SQL = f"""WITH {_RAW}
SELECT currency, "date"::DATE AS day, count(*) AS n_bars FROM raw_data
WHERE currency IS NOT NULL AND "date" IS NOT NULL GROUP BY ALL"""

EXTREME_ORDER_DISAGREEMENTS_SQL = f"""WITH {_RAW}, {layers.DIMENSION_CTE}, {layers.FACTS_CTE},
d AS (SELECT cur_name AS currency_name, "date"::DATE::TIMESTAMP AS datestamp,
        first("date" ORDER BY volume DESC, "date") FILTER (WHERE volume IS NOT NULL) AS nv,
        first("date" ORDER BY volume_text DESC, "date") FILTER (WHERE volume_text IS NOT NULL) AS tv,
        first("date" ORDER BY high DESC, "date") FILTER (WHERE high IS NOT NULL) AS nh,
        first("date" ORDER BY high_text DESC, "date") FILTER (WHERE high_text IS NOT NULL) AS th,
        first("date" ORDER BY low, "date") FILTER (WHERE low IS NOT NULL) AS nl,
        first("date" ORDER BY low_text, "date") FILTER (WHERE low_text IS NOT NULL) AS tl
      FROM facts WHERE "date" IS NOT NULL GROUP BY ALL),
l AS (SELECT currency_name, datestamp, 'max_value_time' AS label_column,
             {layers.sql_label('nv')} AS numeric_label, {layers.sql_label('tv')} AS text_label FROM d
      UNION ALL SELECT currency_name, datestamp, 'max_price_time', {layers.sql_label('nh')}, {layers.sql_label('th')} FROM d
      UNION ALL SELECT currency_name, datestamp, 'min_price_time', {layers.sql_label('nl')}, {layers.sql_label('tl')} FROM d)
SELECT * FROM l WHERE numeric_label IS DISTINCT FROM text_label"""
