"""The steps that every refresh repeats over all bars do no needless work per bar."""

import re

from pyspark import TaskContext
from pyspark.sql import functions as F

from barhouse import schemas as S
from barhouse.functions.measures import measure_value
from barhouse.operators import core, marts
from barhouse.sources import feed
from tests.helpers import TS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_measures_are_read_in_one_pass(spark):
    texts = ["1.50", " 7\n", "\t-.5 ", "+3.", "", " ", "1e5", "NaN", "1 2", "1\x0b", "5d", None]  # made-up measures
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", measure_value("t").alias("v"))
    assert [r.v for r in found.orderBy("i").collect()] == [1.5, 7.0, -0.5, 3.0] + [None] * 8
    assert "trim(" not in _plan(found)


def test_symbol_days_are_sorted_by_a_number_first(spark):
    rows = [(1, i, TS(f"2025-01-0{i + 1} 10:00:00"), "AAA", "1", "1", "1", "1", "5") for i in range(3)]  # made-up bars
    days = marts.daily_state(spark.createDataFrame(rows, S.BAR_LOG))
    assert re.search(r"Sort \[\w+#\d+L ASC", _plan(days))  # Spark marks 64-bit numbers with an L
    assert days.where(F.col("total_volume") == 5).count() == 3 and "_hash" not in days.columns


def test_exponents_names_and_suffixes_are_no_measures(spark):
    texts = ["2e3", "0x1p3", "1f", "Infinity", "+-1", "1-", ".", "-", "\u0661", "-0.50"]  # made-up measures
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", measure_value("t").alias("v"))
    assert [r.v for r in found.orderBy("i").collect()] == [None] * 9 + [-0.5]


def test_first_appearances_are_found_without_sorting_the_bars(spark):
    bars = [(2, 0, "AAA"), (1, 7, "AAA"), (1, 3, "AAA"), (1, 5, "BBB"), (3, 0, None)]  # made-up positions
    rows = [(b, i, TS("2025-01-01 10:00:00"), s, "1", "1", "1", "1", "5") for b, i, s in bars]
    found = core.first_appearance(spark.createDataFrame(rows, S.BAR_LOG))
    assert {r.currency: tuple(r.first) for r in found.collect()} == {"AAA": (1, 3), "BBB": (1, 5)}
    assert "Sort" not in _plan(found).split("Exchange")[-1]


def test_shards_are_requested_side_by_side(spark):
    plan = spark.range(40).selectExpr("id request_seq", "1L batch_id", "id shard_id", "1 rn", "concat('S', id) requested_symbol")
    found = feed.fetch_quotes(plan, lambda symbol: (200, str(TaskContext.get().partitionId())))  # made-up responses
    assert found.count() == 40 and found.select("body").distinct().count() > 1
