"""A live board of load runs: each shard's latest run and its open failures.

Run records stream in, possibly late.  The board keeps a small state per shard:
its latest run by (started_at, batch_id), the number of runs seen, the start of
its latest successful load, and the start times of failures after that load.
Each micro-batch is reduced per shard and merged into the stored state; all
parts of the state merge by max, sum or union, so arrival order does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.plans.warehouse import Warehouse

FAILED = ("failed", "stopped")


def reduce_runs(runs: DataFrame) -> DataFrame:
    """Per shard: latest run, run count, latest load start and failure starts."""
    latest = F.struct("started_at", "batch_id", "trigger", "attempt", "finished_at", "status")
    return runs.groupBy("shard_id").agg(
        F.max(latest).alias("latest"),
        F.count(F.lit(1)).alias("runs_seen"),
        F.max(F.when(F.col("status") == "loaded", F.col("started_at"))).alias("loaded_at"),
        F.collect_list(F.when(F.col("status").isin(*FAILED), F.col("started_at"))).alias("failures"),
    )


def close_failures(state: DataFrame) -> DataFrame:
    """Drop failure starts that a later successful load has closed."""
    return state.withColumn(
        "failures",
        F.filter("failures", lambda t: F.col("loaded_at").isNull() | (t > F.col("loaded_at"))),
    )


def merge_state(state: DataFrame, update: DataFrame) -> DataFrame:
    """Combine two per-shard states (at most two rows per shard meet here)."""
    merged = state.unionByName(update).groupBy("shard_id").agg(
        F.max("latest").alias("latest"),
        F.sum("runs_seen").alias("runs_seen"),
        F.max("loaded_at").alias("loaded_at"),
        F.flatten(F.collect_list("failures")).alias("failures"),
    )
    return close_failures(merged)


def board(state: DataFrame) -> DataFrame:
    """The published board: one row per shard."""
    return state.select(
        "shard_id",
        "latest.batch_id",
        "latest.trigger",
        "latest.attempt",
        "latest.started_at",
        "latest.finished_at",
        "latest.status",
        F.col("runs_seen").cast("bigint").alias("runs_seen"),
        F.size("failures").cast("bigint").alias("open_failures"),
    )


def run_board(wh: Warehouse, runs: DataFrame, checkpoint: str):
    """Keep the run board current from a stream of run records until caught up."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        done = wh.current_path("run_board_epoch")
        if done is not None and int(done) >= epoch_id:
            return  # this micro-batch was merged before a restart
        update = reduce_runs(batch)
        path = wh.current_path("run_board_state")
        state = close_failures(update) if path is None else merge_state(wh.spark.read.parquet(path), update)
        new_path = wh._new_version("run_board_state")
        state.write.parquet(new_path)
        wh.publish(run_board_state=new_path, run_board_epoch=str(epoch_id))

    query = (
        runs.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_board(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return board(spark.read.parquet(wh.current_path("run_board_state")))
