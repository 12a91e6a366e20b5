"""Reading the tables, storing intermediate ones, and drawing bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.operators.sizing import discard, materialize

__all__ = ["bounded_sample", "discard", "materialize", "read_table"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, chosen by a hash of ``key``, so reruns choose the same ones.

    Meant for narrow rows (ids and labels): the result is small enough to broadcast.
    """
    return rows.orderBy(F.xxhash64(F.lit("sample"), F.col(key)), F.col(key)).limit(size)
