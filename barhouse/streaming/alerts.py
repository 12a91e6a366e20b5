"""Price alerts while quote responses stream in: symbols that moved strongly since their day's first price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.measures import measure_value, percent_change
from barhouse.plans import loading

PERCENT = 5.0
_FIRST = ("requested_at", "request_seq")
_ALERT = ("bar_time", "day_open", "price", "difference")


def alerts_of(payloads: DataFrame, percent: float = PERCENT) -> DataFrame:
    """At most one alert per symbol and day: the first response with a bar that moved by ``percent`` or more.

    Each response is judged alone, by its bars of the day it was requested on.  Invalid ones raise nothing.
    """
    # Rejected payloads have no position; a filter on their reason would parse every body twice.
    bars = loading.parsed(payloads).where(F.col("position").isNotNull() & (F.to_date("date") == F.to_date("requested_at")))
    listed = bars.groupBy(*_FIRST, "currency", "date").agg(F.max_by(F.struct("open", "close"), "position").alias("bar"))
    in_time = Window.partitionBy("request_seq").orderBy("date")
    moved = listed.select(
        *_FIRST, "currency", F.to_date("requested_at").alias("day"), F.col("date").alias("bar_time"),
        F.first(measure_value("bar.open")).over(in_time).alias("day_open"), measure_value("bar.close").alias("price"),
    ).withColumn("difference", percent_change("day_open", "price"))
    return first_alerts(moved.where(F.abs("difference") >= percent))


def first_alerts(alerts: DataFrame) -> DataFrame:
    """The earliest alert of each symbol and day."""
    earliest = F.min(F.struct(*_FIRST, *_ALERT)).alias("a")
    return alerts.groupBy("currency", "day").agg(earliest).select(
        "currency", "day", "a.request_seq", "a.requested_at", *[f"a.{c}" for c in _ALERT])


def run_alerts(payloads: DataFrame, path: str, checkpoint: str, percent: float = PERCENT) -> None:
    """Append the alerts of every micro-batch to the table at ``path`` until caught up.

    A restart may append the last micro-batch's alerts again; ``first_alerts`` over the table gives each once, the
    same whatever the boundaries of micro-batches.
    """

    def append(batch: DataFrame, epoch_id: int) -> None:
        alerts_of(batch, percent).write.mode("append").parquet(path)

    query = payloads.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
