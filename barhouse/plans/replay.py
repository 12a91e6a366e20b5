"""Restating the delta mart as it would have been published at the end of every load day.

Batch ids rise with run start times, so the history as of a day D is the prefix
of the log made of batches started before D + 1.  Recomputing the marts for
every prefix would cost (days x log); instead each quantity is followed as it
changes:

* A symbol-day's summary changes only when one of its bars is delivered.  Its
  volume is a running sum of version-to-version differences, its open and close
  follow the running earliest and latest bar; all are windows over the
  deliveries of one symbol-day, in load order.
* A symbol's first appearance (which orders the mart index) is the smallest
  position among deliveries still current.  Each delivery is current from its
  load day until the day its bar is delivered again; it is the first appearance
  for the part of that span not already covered by an earlier position.  The
  running maximum of earlier spans is taken per (symbol, batch) and then across
  batches, so a busy symbol is spread over many tasks.
* The two latest observed days of a symbol as of each D come from a per-symbol
  sweep over that symbol's day summaries, which is bounded by its number of days,
  not by its bars.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType, TimestampNTZType

from barhouse.functions.measures import date_pair_label, measure_value, percent_change
from barhouse.operators.sizing import materialize
from barhouse.plans import history
from barhouse.plans.layers import sql_number
from barhouse.plans.payload_sql import COMBINED_LOG_CTE
from barhouse.session import default_partitions
from barhouse.sources import tables

FAR_FUTURE = dt.date(9999, 12, 31)
FAR_PAST = dt.date(1900, 1, 1)

_PAIR = StructType(
    [StructField("as_of", DateType()), StructField("currency", StringType()),
     StructField("d1", TimestampNTZType()), StructField("d2", TimestampNTZType())]
    + [StructField(f"{m}{k}", DoubleType()) for m in ("v", "o", "c", "p") for k in (1, 2)]
)


def deliveries(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Candidate rows of known symbols with the day their batch started (rows without a run are left out)."""
    starts = runs.select("batch_id", F.to_date("started_at").alias("load_day"))
    return log.where(F.col("currency").isNotNull()).join(starts, "batch_id")


def day_summaries(rows: DataFrame) -> DataFrame:
    """Per (symbol, bar day, load day): volume, open, close and change as they stood at the end of that load day."""
    keyed = rows.where(F.col("date").isNotNull()).select(
        "currency", "date", "batch_id", "index", "load_day",
        F.to_date("date").alias("day"),
        measure_value("open").alias("o"), measure_value("close").alias("c"), measure_value("volume").alias("v"),
    )
    order = [F.col("batch_id"), F.col("index")]
    per_bar = Window.partitionBy("currency", "day", "date").orderBy(*order)
    prev = F.lag(F.struct("v")).over(per_bar)
    dv = F.coalesce(F.col("v"), F.lit(0.0)).cast("decimal(38,10)") - F.coalesce(prev["v"], F.lit(0.0)).cast(
        "decimal(38,10)")
    dn = F.col("v").isNotNull().cast("int") - F.coalesce(prev["v"].isNotNull().cast("int"), F.lit(0))
    # The windows below sort whole partitions, one upon the other, so these are kept small.
    width = 4 * default_partitions(rows.sparkSession)
    changes = keyed.repartition(width, "currency", "day").select("*", dv.alias("dv"), dn.alias("dn"))
    running = Window.partitionBy("currency", "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    states = changes.select(
        "currency", "day", "date", "batch_id", "index", "load_day", "o", "c",
        F.sum("dv").over(running).alias("vol"),
        F.sum("dn").over(running).alias("nvol"),
        F.min("date").over(running).alias("first_bar"),
        F.max("date").over(running).alias("last_bar"),
    )
    at_first = Window.partitionBy("currency", "day", "first_bar").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0)
    at_last = Window.partitionBy("currency", "day", "last_bar").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0)
    priced = states.select(
        "currency", "day", "batch_id", "index", "load_day", "vol", "nvol",
        F.last(F.when(F.col("date") == F.col("first_bar"), F.struct("o")), ignorenulls=True).over(at_first)["o"]
        .alias("open"),
        F.last(F.when(F.col("date") == F.col("last_bar"), F.struct("c")), ignorenulls=True).over(at_last)["c"]
        .alias("close"),
    )
    end_of_day = priced.groupBy("currency", "day", "load_day").agg(
        F.max_by(F.struct("vol", "nvol", "open", "close"), F.struct("batch_id", "index")).alias("s")
    )
    return end_of_day.select(
        "currency", F.col("day").cast("timestamp_ntz").alias("datestamp"), "load_day",
        F.when(F.col("s.nvol") > 0, F.col("s.vol").cast("double")).alias("total_volume"),
        F.col("s.open").alias("open_price"), F.col("s.close").alias("close_price"),
        percent_change("s.open", "s.close").alias("difference"),
    )


def first_positions(rows: DataFrame, replay_days: DataFrame) -> DataFrame:
    """Per replay day and symbol: the smallest (batch_id, index) among rows current at the end of that day."""
    far = F.lit(FAR_FUTURE)
    per_bar = Window.partitionBy("currency", "date").orderBy("batch_id", "index")
    ends = rows.select(
        "currency", "batch_id", "index", "load_day",
        F.when(F.col("date").isNull(), far).otherwise(F.coalesce(F.lead("load_day").over(per_bar), far)).alias("until"),
    )
    in_batch = Window.partitionBy("currency", "batch_id").orderBy("index").rowsBetween(Window.unboundedPreceding, -1)
    staged = ends.withColumn("_in_batch", F.max("until").over(in_batch))
    batch_ends = staged.groupBy("currency", "batch_id").agg(F.max("until").alias("_batch_until"))
    before = Window.partitionBy("currency").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = batch_ends.select("currency", "batch_id", F.max("_batch_until").over(before).alias("_earlier"))
    covered = F.greatest(F.coalesce("_in_batch", F.lit(FAR_PAST)), F.coalesce("_earlier", F.lit(FAR_PAST)))
    spans = staged.join(earlier, ["currency", "batch_id"]).select(
        "currency", "batch_id", "index", F.greatest("load_day", covered).alias("lo"), F.col("until").alias("hi")
    ).where(F.col("lo") < F.col("hi"))
    bounds = replay_days.agg(F.max("as_of").alias("_last"))
    days = spans.crossJoin(F.broadcast(bounds)).select(
        "currency", "batch_id", "index",
        F.explode(F.sequence("lo", F.least(F.date_sub("hi", 1), F.col("_last")))).alias("as_of"),
    )
    return days.join(F.broadcast(replay_days), "as_of", "left_semi")


def _sweep(replay: list[dt.date]):
    """Per symbol: at each replay day, its two latest observed days and their values then."""

    def run(events: pd.DataFrame) -> pd.DataFrame:
        events = events.sort_values("load_day")
        current: dict = {}
        out = []
        i, n = 0, len(events)
        rows = events.to_dict("records")
        symbol = rows[0]["currency"] if rows else None
        for as_of in replay:
            while i < n and rows[i]["load_day"] <= as_of:
                r = rows[i]
                current[r["datestamp"]] = (r["total_volume"], r["open_price"], r["close_price"], r["difference"])
                i += 1
            if not current:
                continue
            days = sorted(current)[-2:]
            d1 = days[-1]
            d2 = days[0] if len(days) == 2 else None
            v1 = current[d1]
            v2 = current[d2] if d2 is not None else (None, None, None, None)
            out.append((as_of, symbol, d1, d2, v1[0], v2[0], v1[1], v2[1], v1[2], v2[2], v1[3], v2[3]))
        return pd.DataFrame(out, columns=_PAIR.fieldNames())

    return run


def mart_delta_as_of_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delta mart a refresh at the end of every load day would have published."""
    runs = tables.load_runs(spark, tables_dir)
    replay_days = materialize(runs.select(F.to_date("started_at").alias("as_of")).distinct())
    replay = sorted(r["as_of"] for r in replay_days.collect())
    rows = materialize(deliveries(history.combined_log(spark, tables_dir), runs))
    summaries = day_summaries(rows)
    pairs = summaries.groupBy("currency").applyInPandas(_sweep(replay), _PAIR)
    firsts = first_positions(rows, replay_days)
    ranked = pairs.join(firsts, ["as_of", "currency"]).withColumn(
        "index",
        (F.row_number().over(Window.partitionBy("as_of").orderBy(F.col("batch_id").desc(), F.col("index").desc()))
         - 1).cast("bigint"),
    )
    return ranked.select(
        "as_of", "index",
        date_pair_label(F.col("d2"), F.col("d1")).alias("dates_diff"),
        F.col("currency").alias("currency_name"),
        (F.col("v1") - F.col("v2")).alias("total_volume"),
        (F.col("o1") - F.col("o2")).alias("open_price"),
        (F.col("c1") - F.col("c2")).alias("close_price"),
        (F.col("p1") - F.col("p2")).alias("difference"),
    )


# -- reference SQL (DuckDB): each day's prefix of the log, rebuilt in full -----------------

MART_DELTA_AS_OF_DAYS_SQL = f"""WITH {COMBINED_LOG_CTE},
days AS (SELECT DISTINCT started_at::DATE AS as_of FROM load_runs),
rows AS (SELECT d.as_of, c.* FROM combined c JOIN load_runs r USING (batch_id)
         JOIN days d ON r.started_at::DATE <= d.as_of WHERE c.currency IS NOT NULL),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY as_of, currency, "date"
                                                    ORDER BY batch_id DESC, "index" DESC) AS rn
                        FROM rows WHERE "date" IS NOT NULL) WHERE rn = 1
         UNION ALL SELECT *, 1 FROM rows WHERE "date" IS NULL),
dim AS (SELECT as_of, currency, row_number() OVER (PARTITION BY as_of ORDER BY b, i) - 1 AS cur_id FROM (
          SELECT as_of, currency, batch_id AS b, "index" AS i,
                 row_number() OVER (PARTITION BY as_of, currency ORDER BY batch_id, "index") AS k FROM kept)
        WHERE k = 1),
daily AS (SELECT as_of, currency, "date"::DATE::TIMESTAMP AS datestamp,
                 sum({sql_number('volume')}) AS v,
                 first({sql_number('"open"')} ORDER BY "date") AS o,
                 first({sql_number('"close"')} ORDER BY "date" DESC) AS c
          FROM kept WHERE "date" IS NOT NULL GROUP BY ALL),
daily2 AS (SELECT *, CASE WHEN o <> 0 THEN c / o * 100 - 100 END AS p,
                  row_number() OVER (PARTITION BY as_of, currency ORDER BY datestamp DESC) AS rk FROM daily),
pairs AS (SELECT as_of, currency,
                 max(datestamp) FILTER (WHERE rk = 1) AS d1, max(datestamp) FILTER (WHERE rk = 2) AS d2,
                 max(v) FILTER (WHERE rk = 1) - max(v) FILTER (WHERE rk = 2) AS total_volume,
                 max(o) FILTER (WHERE rk = 1) - max(o) FILTER (WHERE rk = 2) AS open_price,
                 max(c) FILTER (WHERE rk = 1) - max(c) FILTER (WHERE rk = 2) AS close_price,
                 max(p) FILTER (WHERE rk = 1) - max(p) FILTER (WHERE rk = 2) AS difference
          FROM daily2 WHERE rk <= 2 GROUP BY ALL)
SELECT p.as_of, (row_number() OVER (PARTITION BY p.as_of ORDER BY d.cur_id DESC) - 1)::BIGINT AS "index",
       CASE WHEN d2 IS NULL THEN strftime(d1, '%Y-%m-%d')
            ELSE strftime(d2, '%Y-%m-%d') || ' - ' || strftime(d1, '%Y-%m-%d') END AS dates_diff,
       p.currency AS currency_name, total_volume, open_price, close_price, difference
FROM pairs p JOIN dim d USING (as_of, currency)"""
