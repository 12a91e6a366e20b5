"""Key checks catch injected faults; ordinals are dense under skew."""

import pytest
from pyspark.sql import functions as F

from barhouse.operators import checks
from barhouse.operators.ordinal import global_ordinal, ordinal_within


def test_key_violations_and_orphans(spark):
    dim = spark.createDataFrame([(0, "A"), (1, "B"), (1, "C"), (None, "D")], "cur_id bigint, cur_name string")
    bad = sorted((r["cur_name"], r["count"]) for r in checks.key_violations(dim).collect())
    assert bad == [("B", 2), ("C", 2), ("D", 1)]
    good = spark.createDataFrame([(0, "A"), (1, "B")], "cur_id bigint, cur_name string")
    facts = spark.createDataFrame([(0, 0, None), (1, 5, None), (2, None, None)], "id bigint, cur_id bigint, date timestamp_ntz")
    assert [(r.id, r.cur_id) for r in checks.orphan_facts(facts, good).collect()] == [(1, 5)]
    with pytest.raises(checks.KeyCheckError):
        checks.assert_keys(good, facts)
    checks.assert_keys(good, facts.where("cur_id = 0"))


def test_ordinals_dense_under_skew(spark):
    # One group holds most rows, spread over many buckets.
    rows = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 < 7, F.lit(0)).otherwise(F.col("id") % 5).alias("g"),
        (F.col("id") % 37).alias("b"),
        F.col("id").alias("k"),
    )
    within = ordinal_within(rows, "n", ["g"], "b", [F.col("b"), F.col("k")])
    per_group = within.groupBy("g").agg(F.count("*").alias("c"), F.min("n").alias("lo"), F.max("n").alias("hi"),
                                        F.count_distinct("n").alias("d"))
    for r in per_group.collect():
        assert (r.lo, r.hi, r.d) == (0, r.c - 1, r.c)
    expected = [r.k for r in within.where("g = 0").orderBy("b", "k").collect()]
    got = [r.k for r in within.where("g = 0").orderBy("n").collect()]
    assert got == expected
    numbered = global_ordinal(rows, "n", [F.col("k").desc()], partitions=7)
    assert [r.k for r in numbered.orderBy("n").limit(3).collect()] == [19999, 19998, 19997]
    assert numbered.agg(F.count_distinct("n"), F.max("n")).collect()[0] == (20000, 19999)
