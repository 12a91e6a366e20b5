"""Every version of every bar, with the load batches between which it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse import schemas as S
from barhouse.operators.dedup import KEY, has_key


def version_history(log: DataFrame) -> DataFrame:
    """The versions (``schemas.BAR_VERSIONS``) of all bars of a bar log that have a symbol and a time.

    A batch delivers its last row of a bar.  Deliveries with the measures of the one before continue that
    version; any other opens a new one, which closes the old one.  All steps work per bar, so the log is
    shuffled once, and a busy symbol spreads over its bar times.
    """
    measures = F.struct(*S.MEASURES)
    delivered = (
        log.where(has_key()).select(*KEY, "batch_id", "index", *S.MEASURES).repartition(*KEY)
        .groupBy(*KEY, "batch_id").agg(F.max(F.struct("index", measures.alias("m"))).alias("_v"))
    )
    loads = Window.partitionBy(*KEY).orderBy("batch_id")
    before = F.lag("_v.m").over(loads)
    opened = delivered.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.col("_v.m")))
    return opened.select(
        *KEY,
        F.row_number().over(loads).cast("long").alias("version"),
        "_v.m.*",
        F.col("batch_id").alias("valid_from"),
        F.lead("batch_id").over(loads).alias("valid_to"),
    )


def bars_at(versions: DataFrame, batch_id: int) -> DataFrame:
    """The bars and measures as they stood right after a load batch."""
    current = (F.col("valid_from") <= batch_id) & (F.col("valid_to").isNull() | (F.col("valid_to") > batch_id))
    return versions.where(current).select(*KEY, *S.MEASURES)
