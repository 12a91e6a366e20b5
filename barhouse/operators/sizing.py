"""Materializing intermediate results."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

# File commit that renames each task's output once.  Readers never see a
# half-written table anyway: tables are published through the warehouse manifest.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The folder behind each DataFrame that ``materialize`` returned and that is still in use.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder in the shared checkpoint location and read it back.

    This cuts the lineage (a lost executor re-reads the stored rows instead of
    recomputing them) and lets several later uses read one stored copy.  The
    shuffle files behind it are of no more use then, and Spark removes them at once.
    """
    from barhouse.session import fresh_dir

    spark = df.sparkSession
    path = fresh_dir(spark, "stage")
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.options(**WRITE_OPTIONS).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    stored = spark.read.parquet(path)
    _folders[stored] = path
    return stored


def discard(stored: DataFrame) -> None:
    """Delete the rows that ``materialize`` stored, once all that was made of them is stored too.

    Takes only the very DataFrame that ``materialize`` returned; anything else is a KeyError.
    """
    spark = stored.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(stored))
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
