"""Mixing sources to target weights by capped water-filling.

Every source has a weight, and the mix a total size.  A source's target is its share of the total, but
at most ``max_epochs`` times its own size; what is cut off is shared out again by weight among the other sources
until none is above its cap.  All uncapped targets are the weight times one common level, so a round of
the filling is one aggregate over the table of sources.

A source is then repeated as a whole as often as its target allows, and the rest is a seeded draw without
repeats: documents are taken in the order of a hash until the rest is filled.  The cut through that
order is found from sums per bucket of hashes and from the rows of one bucket, so a source with a third
of all documents is never sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.llm.stored import materialize

BUCKETS = 1024


def source_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """``sources`` (columns ``size`` and ``weight``, one row per source) with its ``target``.

    Targets add up to ``total``, or to the sum of the caps if that is less.  A source of size 0 or with
    a NULL or non-positive weight gets target 0.
    """
    weight, cap = F.when(F.col("weight") > 0, F.col("weight")), F.col("size") * F.lit(float(max_epochs))
    capped, level = -1, 0.0
    while True:
        below = F.coalesce(weight * F.lit(level) >= cap, F.lit(False))
        now = sources.where(weight.isNotNull()).agg(
            F.count_if(below), F.coalesce(F.sum(F.when(below, cap)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~below, weight)), F.lit(0.0))).first()
        if now[0] == capped or not now[2]:
            break
        capped, level = now[0], max(level, (total - now[1]) / now[2])
    filled = cap if not now[2] else F.least(cap, weight * F.lit(level))
    return sources.withColumn("target", F.when(weight.isNotNull(), filled).otherwise(0.0).cast("double"))


def repetitions(
    docs: DataFrame, weights: DataFrame, *, size: Column, source: str = "source", key: str = "doc_id",
    epochs: float = 1.5, max_epochs: float = 2.0, seed: int = 0,
) -> DataFrame:
    """How often the mix repeats each document.

    ``weights`` has one row per source: ``source`` (NULL is a source too) and ``weight``.  The mix holds
    ``epochs`` times the size of all documents.  Returns ``key``, ``source``, ``size``, ``source_size``,
    ``target`` and ``repeats`` per row of ``docs``.  Documents of size 0 are repeated like their
    neighbours in the drawing order; rows that repeat a key are drawn together.
    """
    draw = F.xxhash64(F.lit(seed), F.col(key))
    sized = materialize(docs.select(
        F.col(key), F.col(source).alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"), draw.alias("draw"),
        F.shiftrightunsigned(draw.bitwiseXOR(F.lit(-(1 << 63))), 54).alias("bucket")))
    buckets = materialize(sized.groupBy("source", "bucket").agg(F.sum("size").alias("size")))
    sums = buckets.groupBy("source").agg(F.sum("size").alias("size"))
    named = weights.select(F.col(source).alias("name"), F.col("weight").cast("double").alias("weight"))
    totals = materialize(sums.join(named, F.col("source").eqNullSafe(F.col("name")), "left").drop("name"))
    total = totals.agg(F.sum("size")).first()[0] or 0
    targets = materialize(source_targets(totals, total * epochs, max_epochs).select(
        F.col("source").alias("name"), F.col("size").alias("source_size"), "target",
        F.floor(F.try_divide("target", "size")).alias("whole"))
        .withColumn("whole", F.coalesce("whole", F.lit(0)))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    same = F.col("source").eqNullSafe(F.col("name"))

    # The bucket through which the rest ends, and then the row of that bucket where it does.
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = buckets.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    cuts = ends.join(targets, same).where("before < rest and before + size >= rest").select("name", "bucket", "before", "rest")
    inside = sized.alias("d").join(cuts.withColumnRenamed("bucket", "cut"), same & (F.col("bucket") == F.col("cut")))
    along = Window.partitionBy("name").orderBy("draw").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # A document is taken if more than half of it lies before the cut, so the error is at most half a document.
    last = inside.withColumn("upto", F.col("before") + F.sum("size").over(along)).where(
        F.col("upto") - F.col("size") / 2 <= F.col("rest")).groupBy("name").agg(F.max("draw").alias("last"))
    edges = cuts.join(last.withColumnRenamed("name", "named"), F.col("name").eqNullSafe(F.col("named")), "left").select(
        F.col("name").alias("named"), F.col("bucket").alias("cut"), "last")
    plan = materialize(targets.join(edges, F.col("name").eqNullSafe(F.col("named")), "left").drop("named"))

    drawn = (F.col("bucket") < F.col("cut")) | ((F.col("bucket") == F.col("cut")) & (F.col("draw") <= F.col("last")))
    repeats = F.col("whole") + F.coalesce(drawn, F.lit(False)).cast("long")
    return sized.join(plan, same).select(key, "source", "size", "source_size", "target", repeats.alias("repeats"))


def mixed(docs: DataFrame, weights: DataFrame, *, key: str = "doc_id", **options) -> DataFrame:
    """The mix itself: every row of ``docs`` once for each repetition, numbered from 0 in ``repetition``.

    Rows that repeat a key must be alike in source and size, as copies are.
    """
    plan = repetitions(docs, weights, key=key, **options).where("repeats > 0").groupBy(key).agg(F.max("repeats").alias("_repeats"))
    found = docs.join(plan.withColumnRenamed(key, "_key"), F.col(key).eqNullSafe(F.col("_key")))
    return found.select(*docs.columns, F.explode(F.sequence(F.lit(0), F.col("_repeats").cast("int") - 1)).alias("repetition"))
