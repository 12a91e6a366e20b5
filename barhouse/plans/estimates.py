"""Sizing estimates for planning cluster jobs: volume quantiles, distinct bars, heavy symbols.

All three are single aggregations with map-side combining (sketches merge, counts
add up), so a symbol holding a third of the log is reduced on every mapper
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.operators import bars as B
from barhouse.plans import layers
from barhouse.sources import tables

# Rank accuracy of the quantile sketch: rank error at most bars / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# A symbol is reported as heavy from this share of the log on.
HEAVY_SHARE = 0.01


def bar_volume_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: bar count, approximate 50/90/99th volume percentiles, and the greatest volume."""
    bars = B.typed(layers.raw_data(spark, tables_dir)).where(F.col("volume").isNotNull())
    agg = bars.groupBy("cur_name").agg(
        F.count(F.lit(1)).alias("bars"),
        F.percentile_approx("volume", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q"),
        F.max("volume").alias("max_volume"),
    )
    return agg.select(
        "cur_name", "bars", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99"),
        "max_volume",
    )


def distinct_bar_keys_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol text: log rows and an estimate of its distinct bar times, and their ratio."""
    log = tables.bar_log(spark, tables_dir).where(F.col("currency").isNotNull())
    agg = log.groupBy("currency").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("date", DISTINCT_RSD).alias("est_bars"),
    )
    return agg.select("currency", "rows", "est_bars", F.try_divide(F.col("rows"), F.col("est_bars")).alias("est_ratio"))


def heavy_symbols_estimate(spark: SparkSession, tables_dir: str, threshold: float = HEAVY_SHARE) -> DataFrame:
    """Symbols holding at least ``threshold`` of the raw log's rows, with their share.

    Per-symbol counts come from a combining aggregate and are exact, so the
    reported share has no estimation error.
    """
    log = tables.bar_log(spark, tables_dir)
    per_symbol = log.groupBy("currency").agg(F.count(F.lit(1)).alias("rows"))
    total = per_symbol.agg(F.sum("rows").alias("total"))
    shares = per_symbol.crossJoin(F.broadcast(total)).select(
        "currency", (F.col("rows") / F.col("total")).alias("est_share")
    )
    return shares.where(F.col("currency").isNotNull() & (F.col("est_share") >= threshold))


# -- reference SQL (DuckDB) ----------------------------------------------------------
# The heavy-symbol shares are exact counts, so SQL can state them.

HEAVY_SYMBOLS_SQL = f"""SELECT currency, count(*) / (SELECT count(*) FROM bar_log) AS est_share
FROM bar_log GROUP BY currency HAVING currency IS NOT NULL AND count(*) / (SELECT count(*) FROM bar_log) >= {HEAVY_SHARE}"""
