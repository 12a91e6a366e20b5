"""Connected components of a stored graph, by large-star and small-star steps.

Each step links neighbours to the smallest vertex around them.  A vertex with a huge number of
neighbours costs one minimum and one row per edge, never a list of its neighbours, and the number of steps
grows with the logarithm of the component size.  Every step is written to shared storage, so a lost
executor costs at most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.llm.stored import materialize


def _star(edges: DataFrame, *, large: bool) -> DataFrame:
    """Link neighbours of each vertex ``a`` to the smallest vertex at or beside it.

    The large star moves the larger neighbours, the small star the smaller ones and the vertex itself.
    """
    around = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    least = around.groupBy("a").agg(F.min("b").alias("least"))
    joined = around.join(least, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``(a, b)`` for each linked vertex ``a`` but the smallest ``b`` of its component.

    ``edges`` has integer columns ``a`` and ``b`` in any order; loops and repeated edges change nothing,
    and rows with a NULL end are no edges.
    """
    ends = edges.where("a is not null and b is not null and a != b")
    edges = materialize(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, _state(edges)
    while now != before:
        edges = materialize(_star(_star(edges, large=True), large=False))
        before, now = now, _state(edges)
    return edges
