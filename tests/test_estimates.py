"""Sketch-based estimates against exact brute-force answers."""

import math

from barhouse.plans import estimates, layers
from barhouse.operators import bars as B


def test_volume_quantiles_within_rank_tolerance(spark, small_dir):
    got = {r.cur_name: r for r in estimates.bar_volume_quantiles(spark, small_dir).collect()}
    bars = B.typed(layers.raw_data(spark, small_dir)).where("volume IS NOT NULL").select("cur_name", "volume")
    exact = bars.toPandas().groupby("cur_name")["volume"].apply(lambda s: sorted(s.tolist()))
    assert set(got) == set(exact.index)
    for name, values in exact.items():
        n = len(values)
        row = got[name]
        assert row.bars == n and row.max_volume == values[-1]
        for p, q in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks, f"{name}: {q} does not occur"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n, (name, p)
        assert row.q50 <= row.q90 <= row.q99 <= row.max_volume


def test_distinct_keys_within_tolerance(spark, small_dir):
    got = estimates.distinct_bar_keys_estimate(spark, small_dir).toPandas().set_index("currency")
    log = spark.read.parquet(f"{small_dir}/bar_log.parquet").where("currency IS NOT NULL").toPandas()
    exact = log.groupby("currency").agg(rows=("date", "size"), keys=("date", "nunique")).reindex(got.index)
    errors = (got["est_bars"] - exact["keys"]).abs() / exact["keys"].clip(lower=1)
    assert (got["rows"] == exact["rows"]).all()
    assert (errors <= 0.10).all() and (errors <= 0.05).mean() >= 0.95


def test_heavy_symbols(spark, small_dir):
    got = {r.currency: r.est_share for r in estimates.heavy_symbols_estimate(spark, small_dir).collect()}
    log = spark.read.parquet(f"{small_dir}/bar_log.parquet").select("currency").toPandas()
    share = log["currency"].value_counts(dropna=True) / len(log)
    for sym, s in share.items():
        if s >= 0.011:
            assert abs(got[sym] - s) <= 0.002
        if s < 0.009:
            assert sym not in got
