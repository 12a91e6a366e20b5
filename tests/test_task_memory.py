"""No task of a load, a repair or a replay holds more of a table than its own small part."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from barhouse import schemas as S
from barhouse.operators.dedup import keep_latest
from barhouse.operators.symbols import repair_symbols
from barhouse.plans import replay
from barhouse.plans.warehouse import SYMBOLS_TOGETHER, Warehouse
from barhouse.sources import tables
from tests.helpers import TS, write_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# Made-up bars.
def _bar(batch: int, index: int, symbol: str) -> tuple:
    return (batch, index, TS("2025-01-02 10:00:00") + dt.timedelta(minutes=15 * index), symbol, "1", "1", "1", "1", "5")


def test_facts_of_many_symbols_have_few_folders(spark, scratch):
    n = 2 * SYMBOLS_TOGETHER + 50
    seeds = write_tables(spark, f"{scratch}/seed", bar_log=[_bar(1, i, f"S{i % n}") for i in range(2 * n)])
    wh = Warehouse(spark, f"{scratch}/warehouse", [f"{seeds}/bar_log.parquet"], new=True)
    wh.refresh()
    assert len(glob.glob(f"{wh.current_path('core_facts')}/*=*")) == 3
    assert wh.schema_matches("core_facts") and wh.read("core_facts").count() == 2 * n
    wh.register_views([f"S{n - 1}"])
    own = spark.table(f"core_s{n - 1}_curdata")
    assert own.columns == S.CORE_FACTS.fieldNames()
    assert sorted((r.id, r.cur_id, r.cur_name) for r in own.collect()) == [(0, n - 1, f"S{n - 1}"), (1, n - 1, f"S{n - 1}")]


def test_a_log_is_read_in_small_parts(spark, scratch):
    rows = spark.createDataFrame([_bar(1, i, "AAA") for i in range(20)], S.BAR_LOG)
    rows.repartition(20, "index").write.option("maxRecordsPerFile", 1).parquet(f"{scratch}/bar_log.parquet")
    spark.conf.set("spark.sql.files.minPartitionNum", "1")  # as on a cluster that is small for its tables
    try:
        # Spark counts 4 MB for opening each of the 20 files.
        assert tables.bar_log(spark, scratch).rdd.getNumPartitions() >= 3
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_a_repair_leaves_the_bars_of_a_busy_symbol_apart(spark):
    log = spark.createDataFrame([_bar(1, i, "aaa") for i in range(3)], S.BAR_LOG)
    listed = spark.createDataFrame([("AAA",)], "symbol string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables that are large
    try:
        plan = _plan(repair_symbols(log, listed))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan.split("SortMergeJoin")[0]


def test_a_replay_sorts_small_partitions(spark):
    rows = spark.createDataFrame([_bar(1, i, "AAA") for i in range(3)], S.BAR_LOG).withColumn("load_day", F.lit(dt.date(2025, 1, 3)))
    width = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert f", {width})" in _plan(replay.day_summaries(rows))


def test_a_task_that_reads_a_log_does_not_sort_its_part(spark):
    log = spark.createDataFrame([_bar(batch, i, "AAA") for batch in (1, 2) for i in range(3)], S.BAR_LOG)
    latest = keep_latest(log)
    assert sorted((r["batch_id"], r["index"]) for r in latest.collect()) == [(2, 0), (2, 1), (2, 2)]
    assert "Sort" not in _plan(keep_latest(log)).split("Exchange")[-1]
