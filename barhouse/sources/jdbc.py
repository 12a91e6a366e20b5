"""Publishing warehouse layers to a relational database and reading them back over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barhouse.plans.warehouse import LAYER_SCHEMAS, Warehouse


def write_table(df: DataFrame, url: str, table: str, mode: str = "overwrite", properties: dict | None = None,
                batch_size: int = 10_000, writers: int | None = None) -> None:
    """Write ``df`` to ``table``; ``overwrite`` truncates instead of dropping, so grants and indexes survive.

    ``writers`` caps the number of concurrent connections the write opens.
    """
    out = df.coalesce(writers) if writers else df
    (
        out.write.mode(mode)
        .option("truncate", "true")
        .option("batchsize", batch_size)
        .jdbc(url, table, properties=properties or {})
    )


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partition_column: str | None = None, lower: int = 0, upper: int = 0,
               partitions: int = 1) -> DataFrame:
    """Read ``table``; with a numeric ``partition_column`` and bounds the read runs as parallel range queries."""
    props = properties or {}
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def publish_marts(wh: Warehouse, url: str, properties: dict | None = None, prefix: str = "") -> dict[str, DataFrame]:
    """Write both published marts to one table each and return what the database holds afterwards.

    The marts are read back with their ``index`` as the partition column, which
    splits the read into range queries.
    """
    result = {}
    for name in ("mart_full", "mart_delta"):
        mart = wh.read(name)
        table = f"{prefix}{name}"
        write_table(mart, url, table, properties=properties)
        n = mart.count()
        back = read_table(wh.spark, url, table, properties, partition_column="index", lower=0,
                          upper=max(n, 1), partitions=max(1, min(16, n // 100_000 + 1)))
        result[name] = back.select(*LAYER_SCHEMAS[name].fieldNames())
    return result
