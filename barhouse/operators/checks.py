"""Key checks that guard every replacement of the core layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class KeyCheckError(RuntimeError):
    """Raised when the dimension or the facts break a key rule; nothing is published."""


def key_violations(dim: DataFrame, key: str = "cur_id") -> DataFrame:
    """Dimension rows whose key is NULL or shared with another row, with the sharing count."""
    counted = dim.withColumn("count", F.count(F.lit(1)).over(Window.partitionBy(key)))
    return counted.where(F.col(key).isNull() | (F.col("count") > 1)).select(key, "cur_name", "count")


def orphan_facts(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Facts with a non-NULL cur_id that no dimension row has."""
    return (
        facts.where(F.col("cur_id").isNotNull())
        .join(dim.select("cur_id"), "cur_id", "left_anti")
        .select("id", "cur_id", "date")
    )


def assert_keys(dim: DataFrame, facts: DataFrame) -> None:
    """Raise ``KeyCheckError`` unless the dimension key is unique and every fact refers to it.

    Stored facts are partitioned by ``cur_id``, so its distinct values come from folder names.
    """
    bad_keys = key_violations(dim).limit(1).count()
    used = facts.select("cur_id").where(F.col("cur_id").isNotNull()).distinct()
    orphans = used.join(dim, "cur_id", "left_anti").limit(1).count()
    if bad_keys or orphans:
        raise KeyCheckError(
            f"core layer rejected: duplicate or NULL dimension keys={bool(bad_keys)}, orphan facts={bool(orphans)}"
        )
