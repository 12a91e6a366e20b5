"""Reports over landed quote payloads, before anything is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse import schemas as S
from barhouse.functions import payloads as P
from barhouse.functions.measures import micros
from barhouse.operators.sizing import materialize
from barhouse.plans import layers, loading
from barhouse.plans.payload_sql import DECODED_CTE
from barhouse.sources import tables


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loading.decoded(tables.quote_payloads(spark, tables_dir))


def _series() -> F.Column:
    return F.col("doc")[S.SERIES_KEY]


def payload_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series entry of every loadable payload as a raw bar row, without deduplication."""
    return loading.payload_bars(_decoded(spark, tables_dir))


def invalid_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads that cannot be loaded, with the first reason that applies."""
    return _decoded(spark, tables_dir).where(F.col("reason").isNotNull()).select(
        "request_seq", "batch_id", "requested_symbol", "reason"
    )


def repeated_payload_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar times listed more than once in one payload, and the volume text the load keeps (the last)."""
    bars = payload_bars(spark, tables_dir)
    return (
        bars.groupBy("request_seq", "currency", "date")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.max_by("volume", "position").alias("kept_volume"))
        .where(F.col("occurrences") > 1)
    )


def payload_symbol_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed payloads whose response symbol is missing or differs from the requested one."""
    d = _decoded(spark, tables_dir)
    parsed = d.where(~F.col("reason").eqNullSafe(P.NOT_JSON) & F.col("doc")[S.META_KEY].isNotNull())
    return parsed.where(~F.col("symbol").eqNullSafe(F.col("requested_symbol"))).select(
        "request_seq", "requested_symbol", F.col("symbol").alias("returned_symbol")
    )


def _bar_times() -> F.Column:
    return F.transform(_series(), lambda e: P.bar_time(e["key"]))


def payload_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How current each loadable, non-empty response was: newest bar against request time."""
    d = _decoded(spark, tables_dir).where(F.col("reason").isNull() & (F.size(_series()) > 0))
    times = d.select(
        "request_seq", "batch_id", "requested_symbol", "symbol", "requested_at",
        F.array_min(_bar_times()).alias("oldest_bar"),
        F.array_max(_bar_times()).alias("newest_bar"),
        F.size(_series()).cast("bigint").alias("entries"),
    )
    return times.withColumn("lag_minutes", (micros("requested_at") - micros("newest_bar")) / F.lit(60_000_000))


def payload_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every landed request: bars, an empty series, or the reason it is rejected."""
    d = _decoded(spark, tables_dir)
    n = F.size(_series())
    outcome = F.coalesce(F.col("reason"), F.when(n == 0, F.lit("empty")).otherwise(F.lit("bars")))
    has_bars = F.col("reason").isNull() & (n > 0)
    return d.select(
        "request_seq", "batch_id", "requested_symbol", outcome.alias("outcome"),
        F.when(has_bars, n).otherwise(F.lit(0)).cast("bigint").alias("n_bars"),
        F.when(has_bars, F.array_max(_bar_times())).alias("last_bar"),
    )


def batch_gate(decoded: DataFrame, runs: DataFrame) -> DataFrame:
    """Whole-batch verdicts: a batch loads only if none of its payloads is invalid."""
    n = F.when(F.col("reason").isNull(), F.size(_series())).otherwise(F.lit(0))
    per_batch = decoded.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.col("reason")).alias("invalid"),
        F.sum(n).cast("bigint").alias("bars"),
        F.min_by("reason", F.when(F.col("reason").isNotNull(), F.col("request_seq"))).alias("first_reason"),
    )
    verdict = F.when(F.col("invalid") == 0, F.lit("load")).otherwise(F.lit("reject"))
    return per_batch.join(runs.select("batch_id", F.col("status").alias("run_status")), "batch_id", "left").select(
        "batch_id", "requests", "invalid", "bars", "first_reason", verdict.alias("verdict"), "run_status"
    )


def payload_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run: how long after its start the requests landed, and its busiest minute.

    Sizes fetch parallelism against the feed's rate limits: ``first_lag_s`` is the
    start-up delay, ``last_lag_s`` the time to the last landed request, and
    ``peak_per_minute`` the most requests sent in one clock minute.  Requests are
    first counted per (batch, minute), so the per-batch aggregate and the join with
    the run table see one row per busy minute, never one per request; a batch
    without a run record keeps NULL run fields.
    """
    requests = tables.quote_payloads(spark, tables_dir).select("batch_id", "requested_at")
    per_minute = requests.groupBy("batch_id", F.date_trunc("minute", "requested_at").alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), F.min("requested_at").alias("first_at"), F.max("requested_at").alias("last_at")
    )
    per_batch = per_minute.groupBy("batch_id").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.min("first_at").alias("first_request"),
        F.max("last_at").alias("last_request"),
        F.max(F.when(F.col("minute").isNotNull(), F.col("n"))).cast("bigint").alias("peak_per_minute"),
    )
    runs = tables.load_runs(spark, tables_dir).select("batch_id", "shard_id", "trigger", "started_at")
    timed = per_batch.join(runs, "batch_id", "left")

    def seconds(later: str, earlier: str) -> F.Column:
        return (micros(later) - micros(earlier)) / F.lit(1_000_000)

    return timed.select(
        "batch_id", "shard_id", "trigger", "started_at", "requests", "first_request", "last_request",
        seconds("first_request", "started_at").alias("first_lag_s"),
        seconds("last_request", "started_at").alias("last_lag_s"),
        seconds("last_request", "first_request").alias("span_s"),
        "peak_per_minute",
    )


# -- reference SQL (DuckDB) ----------------------------------------------------------

PAYLOAD_BARS_SQL = f"WITH {DECODED_CTE} SELECT * FROM payload_bars"

INVALID_PAYLOADS_SQL = f"WITH {DECODED_CTE} SELECT request_seq, batch_id, requested_symbol, reason FROM v WHERE reason IS NOT NULL"

PAYLOAD_QUARANTINE_SQL = f"""WITH {DECODED_CTE}
SELECT request_seq, batch_id, requested_symbol, requested_at, reason, body FROM v WHERE reason IS NOT NULL"""

REPEATED_PAYLOAD_KEYS_SQL = f"""WITH {DECODED_CTE}
SELECT request_seq, currency, "date", count(*) AS occurrences, first(volume ORDER BY position DESC) AS kept_volume
FROM payload_bars GROUP BY ALL HAVING count(*) > 1"""

PAYLOAD_SYMBOL_MISMATCH_SQL = f"""WITH {DECODED_CTE}
SELECT request_seq, requested_symbol, symbol AS returned_symbol FROM d
WHERE is_obj AND has_meta AND symbol IS DISTINCT FROM requested_symbol"""

PAYLOAD_FRESHNESS_SQL = f"""WITH {DECODED_CTE}
SELECT request_seq, batch_id, requested_symbol, symbol, requested_at, oldest AS oldest_bar, newest AS newest_bar,
       entries::BIGINT AS entries, epoch_us(requested_at - newest) / 60000000.0 AS lag_minutes
FROM v WHERE reason IS NULL AND entries > 0"""

PAYLOAD_OUTCOMES_SQL = f"""WITH {DECODED_CTE}
SELECT request_seq, batch_id, requested_symbol,
       coalesce(reason, CASE WHEN entries = 0 THEN 'empty' ELSE 'bars' END) AS outcome,
       (CASE WHEN reason IS NULL THEN entries ELSE 0 END)::BIGINT AS n_bars,
       CASE WHEN reason IS NULL AND entries > 0 THEN newest END AS last_bar
FROM v"""

LANDED_BATCH_GATE_SQL = f"""WITH {DECODED_CTE}
SELECT v.batch_id, count(*) AS requests, count(reason) AS invalid,
       coalesce(sum(CASE WHEN reason IS NULL THEN entries ELSE 0 END), 0)::BIGINT AS bars,
       first(reason ORDER BY request_seq) FILTER (WHERE reason IS NOT NULL) AS first_reason,
       CASE WHEN count(reason) = 0 THEN 'load' ELSE 'reject' END AS verdict,
       any_value(r.status) AS run_status
FROM v LEFT JOIN load_runs r USING (batch_id) GROUP BY v.batch_id"""


PAYLOAD_ARRIVAL_LAG_SQL = """WITH m AS (
  SELECT batch_id, date_trunc('minute', requested_at) AS minute, count(*) AS n,
         min(requested_at) AS first_at, max(requested_at) AS last_at
  FROM quote_payloads GROUP BY ALL),
b AS (
  SELECT batch_id, sum(n)::BIGINT AS requests, min(first_at) AS first_request, max(last_at) AS last_request,
         max(n) FILTER (WHERE minute IS NOT NULL)::BIGINT AS peak_per_minute
  FROM m GROUP BY batch_id)
SELECT b.batch_id, r.shard_id, r."trigger", r.started_at, b.requests, b.first_request, b.last_request,
       epoch_us(b.first_request - r.started_at) / 1000000.0 AS first_lag_s,
       epoch_us(b.last_request - r.started_at) / 1000000.0 AS last_lag_s,
       epoch_us(b.last_request - b.first_request) / 1000000.0 AS span_s,
       b.peak_per_minute
FROM b LEFT JOIN load_runs r USING (batch_id)"""


def landed_batch_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-batch validation: load only batches whose payloads are all valid, keep the rest aside.

    Accepted batches are landed into a new warehouse; every payload of a rejected
    batch is stored with the batch's verdict so it can be reprocessed.  Returns
    the verdict per batch.
    """
    decoded = materialize(_decoded(spark, tables_dir))
    gate = materialize(batch_gate(decoded, tables.load_runs(spark, tables_dir)))
    wh = layers.seeded_warehouse(spark, tables_dir, "gated")
    verdicts = gate.select("batch_id", "verdict", "first_reason")
    accepted = decoded.join(verdicts.where(F.col("verdict") == "load"), "batch_id", "left_semi")
    rejected = decoded.join(verdicts.where(F.col("verdict") == "reject"), "batch_id", "inner")
    rejected.select(*S.QUOTE_PAYLOADS.fieldNames(), "reason", "first_reason").write.partitionBy("batch_id").parquet(
        f"{wh.root}/rejected_batches"
    )
    wh.land(accepted.select(*S.QUOTE_PAYLOADS.fieldNames()))
    return gate
