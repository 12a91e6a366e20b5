"""Streaming ingest of landed quote payloads.

Payloads are read with Structured Streaming from a landing location and merged
into the warehouse one micro-batch at a time through ``foreachBatch``.  There is
no watermark and no streaming deduplication: a late or corrected bar is merged
whatever its age, and the latest version wins by (batch_id, index), exactly as
in a batch load.  Progress is checkpointed; a micro-batch that is replayed after
a restart lands the same payloads again, which changes nothing (see
``Warehouse.land``).  Derived tables are published as new versions only when
complete.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse import schemas as S
from barhouse.functions.measures import measure_value
from barhouse.operators.dedup import has_key
from barhouse.plans.warehouse import Warehouse

def table_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of Parquet files arriving at ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def payload_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed quote payloads (``schemas.QUOTE_PAYLOADS``) as a stream."""
    return table_stream(spark, path, S.QUOTE_PAYLOADS, files_per_trigger)


Step = Callable[[Warehouse, DataFrame], None]


def run_ingest(
    wh: Warehouse,
    payloads: DataFrame,
    checkpoint: str,
    after_landing: Step | None = None,
    until_caught_up: bool = True,
):
    """Merge a payload stream into ``wh``; ``after_landing`` refreshes derived tables per micro-batch.

    With ``until_caught_up`` the stream processes everything available and stops
    (``availableNow``), which suits scheduled runs; otherwise it keeps running and
    the caller owns the returned query.
    """

    def merge(batch: DataFrame, epoch_id: int) -> None:
        landed = wh.land(batch)
        if after_landing is not None and not landed.isEmpty():
            after_landing(wh, landed)

    writer = payloads.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


# -- per-micro-batch refresh steps -----------------------------------------------------


def refresh_core(wh: Warehouse, landed: DataFrame) -> None:
    """Rebuild and republish the dimension and facts together."""
    wh.refresh_core()


def update_marts(wh: Warehouse, landed: DataFrame) -> None:
    """Recompute the symbol-days the landed batches hold and republish both marts."""
    wh.update_marts(landed)


def latest_of(rows: DataFrame) -> DataFrame:
    """Each symbol's newest bar in its kept version, from raw rows with measure text.

    The newest bar has the greatest date; among its versions the greatest
    (batch_id, index) is kept, so one ``max`` over (date, batch_id, index) picks
    it, and the maximum of maxima is the maximum: the view merges incrementally.
    """
    keyed = rows.where(has_key()).select(
        "currency",
        F.struct(
            "date", "batch_id", "index", *[measure_value(m).alias(m) for m in S.MEASURES]
        ).alias("_v"),
    )
    return keyed.groupBy("currency").agg(F.max("_v").alias("_v"))


def latest_view(state: DataFrame) -> DataFrame:
    return state.select("currency", "_v.date", *[f"_v.{m}" for m in S.MEASURES], "_v.batch_id")


def update_latest(wh: Warehouse, landed: DataFrame) -> None:
    """Merge the landed batches into the stored last-price state and publish it."""
    path = wh.current_path("latest_state")
    if path is None:
        state = latest_of(wh.raw_log())
    else:
        previous = wh.spark.read.parquet(path)
        fresh = latest_of(landed)
        state = previous.unionByName(fresh).groupBy("currency").agg(F.max("_v").alias("_v"))
    new_path = wh._new_version("latest_state")
    state.write.parquet(new_path)
    wh.publish(latest_state=new_path)
