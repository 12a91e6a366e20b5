"""Reading the feed's tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barhouse import schemas as S
from barhouse.session import configure

TABLES = {
    "bar_log": S.BAR_LOG,
    "quote_payloads": S.QUOTE_PAYLOADS,
    "watchlist": S.WATCHLIST,
    "load_runs": S.LOAD_RUNS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the feed's tables, read with its declared schema."""
    configure(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def bar_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bar_log")


def quote_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quote_payloads")


def watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watchlist")


def load_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_runs")
