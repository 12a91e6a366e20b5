"""Dense row numbers without funnelling a table or a hot group through one task.

``row_number()`` over an unpartitioned window moves every row into a single
task.  The warehouse numbers whole tables (the mart's ``index``) and huge
groups (a busy symbol's facts), so numbering is done in two distributed steps:
rows are numbered inside buckets whose sizes are bounded, and bucket offsets are
running sums over a table with one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.operators.sizing import materialize
from barhouse.session import default_partitions


def global_ordinal(df: DataFrame, name: str, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... over the whole frame in ``order`` (which must be unique).

    The frame is range-partitioned into a fixed number of partitions, sorted
    inside each partition, and given a monotonically increasing id.  The
    per-partition row counts form a table with one row per partition; its running
    sum is broadcast back.  That table's size is bounded by the partition count.

    Range boundaries come from a sample, and the two uses of the partitioned rows
    (counting and numbering) are planned separately, so the partitioned rows are
    stored once with their partition ids; both uses then read the same ids.
    """
    n = partitions or default_partitions(df.sparkSession)
    ranged = materialize(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    sizes = ranged.groupBy("_part").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (
        ranged.join(F.broadcast(shifts), "_part")
        .withColumn(name, F.col("_mid") + F.col("_shift"))
        .drop("_part", "_mid", "_shift")
    )


def ordinal_within(
    df: DataFrame, name: str, group: Sequence[str], bucket: str, order: Sequence[Column]
) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... inside each ``group`` in ``order``.

    ``order`` must sort by ``bucket`` first, so each group is a sequence of whole
    buckets (for example a symbol's rows split by load batch).  Rows are numbered
    inside each (group, bucket) by a window, and each bucket is shifted by the
    number of rows of earlier buckets of its group.  A hot group is spread over
    its buckets rather than landing in one task.
    """
    keys = [*group, bucket]
    local = df.withColumn("_local", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1)
    sizes = local.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    return (
        local.join(shifts, keys)
        .withColumn(name, F.col("_local") + F.col("_shift"))
        .drop("_local", "_shift")
    )
