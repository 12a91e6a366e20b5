"""A history that changes: landings in parts, undone loads, snapshots by day, and what an update reads."""

import datetime as dt
import os

from pyspark.sql import functions as F

from barhouse import schemas as S
from barhouse.operators import candles, versions
from barhouse.operators.bars import typed
from barhouse.operators.dedup import has_key, keep_latest
from barhouse.operators.symbols import repair_symbols
from barhouse.plans import history, layers
from barhouse.plans.warehouse import Warehouse
from barhouse.sources import feed, tables
from barhouse.streaming import alerts, ingest
from tests.helpers import TS, rows_of, write_tables
from tests.test_properties import _land_parts
from tests.test_warehouse_storage import CountingTransport, bar, payload, payloads

LAYERS = ("raw_data", "mart_full", "mart_delta")

# Made-up bars: batch 2 corrects a bar of batch 1 and brings the only bar of BBB; batch 3 has a bar without a time.
LOG = [
    (1, 0, TS("2025-01-01 10:00:00"), "AAA", "1", "1", "1", "1", "5"),
    (1, 1, TS("2025-01-02 10:00:00"), "AAA", "2", "2", "2", "2", "5"),
    (2, 0, TS("2025-01-01 10:00:00"), "AAA", "9", "9", "9", "9", "9"),
    (2, 1, TS("2025-01-01 10:00:00"), "BBB", "9", "9", "9", "9", "9"),
    (3, 0, None, "CCC", "1", "1", "1", "1", "5"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _same(a: Warehouse, b: Warehouse) -> None:
    for name in LAYERS:
        assert rows_of(a.read(name)) == rows_of(b.read(name)), name


def test_undone_batches_leave_log_snapshot_and_marts(spark, scratch):
    late = payloads(spark, payload(1, 4, bar("AAA", "2025-01-02 10:00:00")), payload(2, 5, bar("DDD", "2025-01-03 10:00:00")))
    seeds = f"{write_tables(spark, f'{scratch}/all', bar_log=LOG)}/bar_log.parquet"
    kept = f"{write_tables(spark, f'{scratch}/kept', bar_log=[r for r in LOG if r[0] not in (2, 3)])}/bar_log.parquet"
    expected = Warehouse(spark, f"{scratch}/expected", [kept], new=True)
    expected.land(late.where("batch_id = 5"))
    expected.build_marts()

    wh = Warehouse(spark, f"{scratch}/wh", [seeds], new=True)
    wh.land(late)
    wh.build_marts()  # leaves a snapshot in which batches 2 and 4 have replaced older versions
    ids = spark.createDataFrame([(2,), (3,), (4,), (4,), (77,), (None,)], "batch_id long")
    wh.update_marts(wh.undo(ids))
    _same(wh, expected)
    assert wh._snapshot().where("batch_id in (2, 3, 4)").count() == 0
    wh.update_marts(wh.undo(ids))
    _same(wh, expected)
    wh.land(late)  # an undone batch stays out, whatever is landed again
    _same(wh, expected)
    wh.compact_raw()
    _same(Warehouse(spark, f"{scratch}/wh", [seeds]), expected)


def test_archived_bars_leave_the_history_but_not_the_marts(spark, scratch):
    seeds = f"{write_tables(spark, f'{scratch}/all', bar_log=LOG)}/bar_log.parquet"
    late = payloads(spark, payload(1, 4, bar("BBB", "2025-01-01 10:00:00")), payload(2, 5, bar("DDD", "2025-01-03 10:00:00")))
    plain = Warehouse(spark, f"{scratch}/plain", [seeds], new=True)
    plain.refresh(late)

    wh = Warehouse(spark, f"{scratch}/wh", [seeds], new=True)
    wh.build_marts()
    wh.archive(TS("2025-01-02 00:00:00"))
    wh.archive(TS("2025-01-01 00:00:00"))
    assert sorted(r.currency for r in wh.archived().collect()) == ["AAA", "BBB"]
    wh.update_marts(wh.land(late))
    assert wh.raw_log().where("date < '2025-01-02'").count() == wh._snapshot().where("date < '2025-01-02'").count() == 0
    assert rows_of(wh.all_bars()) == rows_of(plain.raw_data())
    for name in ("mart_full", "mart_delta"):
        assert rows_of(wh.read(name)) == rows_of(plain.read(name))
    assert {(r.currency, r.batch_id) for r in wh.archived().collect()} == {("AAA", 2), ("BBB", 4)}
    ids = spark.createDataFrame([(2,), (4,)], "batch_id long")
    wh.update_marts(wh.undo(ids))
    plain.update_marts(plain.undo(ids))
    assert [(r.currency, r.batch_id) for r in wh.archived().collect()] == [("AAA", 1)]
    assert rows_of(wh.read("mart_full")) == rows_of(plain.read("mart_full"))


def test_a_reader_keeps_the_rows_it_opened(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh", new=True)
    wh.land(payloads(spark, payload(2, 7, bar("BBB", "2025-01-02 10:00:00"))))
    opened = wh.raw_log()
    wh.land(payloads(spark, payload(1, 7, bar("AAA", "2025-01-02 10:00:00"))))
    assert [(r["index"], r.currency) for r in opened.collect()] == [(0, "BBB")]
    assert sorted((r["index"], r.currency) for r in wh.raw_log().collect()) == [(0, "AAA"), (1, "BBB")]


def test_an_update_reads_only_the_days_it_touches(spark, small_dir):
    wh = layers.seeded_warehouse(spark, small_dir)
    wh.build_marts()
    wh.land(payloads(spark, payload(1, 9_000_000_000_001, bar("AAA", "2025-03-10 10:00:00"))))
    day = dt.date(2025, 3, 10)
    touched = wh.raw_data([day])
    assert "bar_log.parquet" not in _plan(touched)
    scans = [scan.split("PartitionFilters: ")[1].split(", PushedFilters")[0] for scan in _plan(touched).split("FileScan ")[1:]]
    assert sum("day#" in filters for filters in scans) == 2 and len(scans) == 3  # snapshot and log; the third reads batch ids
    before = wh._manifest()[1]["raw_snapshot"]
    wh.compact_raw()
    tables_now = wh._manifest()[1]
    assert tables_now["raw_snapshot"] == before and [t for t in tables_now if t.startswith("raw_day:")] == ["raw_day:2025-03-10"]


def test_streams_in_parts_with_a_restart_equal_a_rebuild(spark, small_dir, scratch):
    whole = layers.seeded_warehouse(spark, small_dir)
    whole.refresh(tables.quote_payloads(spark, small_dir))

    def after(wh, landed):
        ingest.refresh_core(wh, landed)
        ingest.update_marts(wh, landed)

    landing = f"{scratch}/landing"
    parts = layers.seeded_warehouse(spark, small_dir, "stream-test")
    for which in ([1, 2], [3]):
        _land_parts(spark, small_dir, landing, 3, which)
        ingest.run_ingest(parts, ingest.payload_stream(spark, f"{landing}/*/*.parquet", 1), f"{scratch}/progress", after)
    _same(parts, whole)
    assert rows_of(parts.read("core_facts")) == rows_of(whole.read("core_facts"))
    assert rows_of(parts.quarantined()) == rows_of(whole.quarantined())


def test_versions_read_as_the_history_stood(spark, small_dir):
    log = tables.bar_log(spark, small_dir)
    stored = versions.version_history(log).cache()
    loads = [r[0] for r in log.select("batch_id").distinct().orderBy("batch_id").collect()]
    for b in (loads[0] - 1, loads[len(loads) // 2], loads[-1]):
        then = history.raw_as_of(log, b).where(has_key()).select("currency", "date", *S.MEASURES)
        assert rows_of(versions.bars_at(stored, b)) == rows_of(then)


def test_candles_build_on_narrower_candles(spark, small_dir):
    bars = candles.bar_candles(typed(layers.raw_data(spark, small_dir))).cache()
    hourly = candles.widen(bars, 60)
    assert rows_of(candles.widen(candles.widen(bars, 30), 60)) == rows_of(hourly)
    totals = lambda c: rows_of(c.groupBy("cur_name").agg(F.sum("bars"), F.round(F.sum("volume"))))
    assert totals(hourly) == totals(bars) == totals(candles.widen(bars, 24 * 60))


def test_candle_edges(spark):
    rows = [("AAA", TS(f"2025-01-01 {t}"), None if t == "10:15:00" else 1.0, 2.0, 1.0, 3.0, None) for t in ("00:00:00", "10:15:00", "11:00:00", "11:15:00")]
    bars = spark.createDataFrame(rows, "cur_name string, date timestamp_ntz, open double, high double, low double, close double, volume double")
    found = {r.candle_end.hour: (r.open, r.volume, r.bars) for r in candles.widen(candles.bar_candles(bars), 60).collect()}
    assert found == {0: (1.0, None, 1), 11: (None, None, 2), 12: (1.0, None, 1)}


def test_repairing_symbols_twice_changes_nothing(spark, small_dir):
    listed = spark.createDataFrame([(s,) for s in ("AAA", "AAA", "Bbb", "BBB", "ccc")], "symbol string")
    log = spark.createDataFrame([(1, i, TS("2025-01-01 10:00:00"), s, "1", "1", "1", "1", "5") for i, s in enumerate(
        ["AAA", "aaa ", "bbb", "CCC\t", None, "zzz"])], S.BAR_LOG)
    once = keep_latest(repair_symbols(log, listed))
    assert sorted((r.currency or "", r.received_as or "") for r in once.collect()) == [
        ("", ""), ("AAA", "aaa "), ("bbb", "bbb"), ("ccc", "CCC\t"), ("zzz", "zzz")]
    again = keep_latest(repair_symbols(once.drop("received_as"), listed))
    assert rows_of(again.drop("received_as")) == rows_of(once.drop("received_as"))


def test_a_watchlist_run_asks_once_per_entry(spark, scratch):
    os.mkdir(f"{scratch}/asked")
    long_ago, gone = TS("2024-01-01 00:00:00"), TS("2024-06-01 00:00:00")
    entries = [(1, "AAA", 0, 0, long_ago, None, None), (2, "BBB", 1, 0, long_ago, None, None), (3, "AAA", 1, 1, long_ago, None, None),
               (4, "OLD", 1, 2, long_ago, gone, None)]
    wh = Warehouse(spark, f"{scratch}/wh", new=True)
    feed.load_watchlist(wh, spark.createDataFrame(entries, S.WATCHLIST), TS("2025-01-03 00:00:00"), CountingTransport(f"{scratch}/asked"), batch_id=8)
    assert sorted(f.split("-")[0] for f in os.listdir(f"{scratch}/asked")) == ["AAA", "AAA", "BBB"]
    assert {r.currency_name for r in wh.read("mart_full").collect()} == {"AAA", "BBB"}


def test_alerts_do_not_depend_on_micro_batches(spark, small_dir, scratch):
    whole = rows_of(alerts.alerts_of(tables.quote_payloads(spark, small_dir)))
    for which in ([1, 2], [3]):
        _land_parts(spark, small_dir, f"{scratch}/landing", 3, which)
        alerts.run_alerts(ingest.payload_stream(spark, f"{scratch}/landing/*/*.parquet", 1), f"{scratch}/alerts", f"{scratch}/progress")
    assert whole and rows_of(alerts.first_alerts(spark.read.parquet(f"{scratch}/alerts"))) == whole
