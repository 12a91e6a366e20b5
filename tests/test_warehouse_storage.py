"""Storage rules: late batches after a compaction, damaged manifests, decoded numbers, views and fetching."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from barhouse import schemas as S
from barhouse.functions import payloads as P
from barhouse.plans import layers, quality
from barhouse.plans.warehouse import Warehouse
from barhouse.sources import feed
from tests.helpers import TS, rows_of, write_tables

# Made-up quote responses and bars.
ENTRY = '"1. open": "1.0", "2. high": "3.0", "3. low": "1.0", "4. close": %s, "5. volume": "7"'


def body(symbol: str, *entries: tuple[str, str]) -> str:
    series = ", ".join(f'"{time}": {value}' for time, value in entries)
    return f'{{"Meta Data": {{"2. Symbol": "{symbol}"}}, "Time Series (15min)": {{{series}}}}}'


def payload(seq: int, batch: int, text: str) -> tuple:
    return (seq, batch, "AAA", TS("2025-01-02 20:00:00"), 200, text)


def bar(symbol: str, time: str, close: str = '"2.0"') -> str:
    return body(symbol, (time, "{" + ENTRY % close + "}"))


def payloads(spark, *rows):
    return spark.createDataFrame(list(rows), S.QUOTE_PAYLOADS)


def test_bare_numbers_keep_their_text(spark):
    texts = ["12345678.9", "0.0001", "1.50", "-3"]
    rows = payloads(spark, *[payload(i, 1, bar("AAA", "2025-01-02 10:00:00", t)) for i, t in enumerate(texts)])
    assert [r.close for r in P.flatten(P.decode(rows)).orderBy("request_seq").collect()] == texts


def test_rejected_bodies(spark):
    good = bar("AAA", "2025-01-02 10:00:00")
    cases = [good, good + " more", good + ", {}", good[:-1], body("AAA", ("2025-01-02 10:00:00", '"text"')), "[]", "", None]
    rows = payloads(spark, *[payload(i, 1, t) for i, t in enumerate(cases)])
    assert [r.reason for r in P.decode(rows).orderBy("request_seq").collect()] == [
        None, "not_json", "not_json", "not_json", "bad_bar", "not_json", "not_json", "not_json"]


def test_late_batches_count_after_a_compaction(spark, scratch):
    seeds = write_tables(spark, f"{scratch}/seed", bar_log=[
        (50, 0, TS("2025-01-01 10:00:00"), "AAA", "1", "1", "1", "1", "5"),
        (50, 1, None, "AAA", "1", "1", "1", "1", "5")])  # no bar time, so it can never be replaced
    parts = [payload(1, 100, bar("AAA", "2025-01-02 10:00:00")), payload(2, 100, bar("BBB", "2025-01-02 10:15:00")),
             payload(3, 90, bar("CCC", "2025-01-02 10:30:00"))]
    fresh = Warehouse(spark, f"{scratch}/fresh", [f"{seeds}/bar_log.parquet"], new=True)
    fresh.refresh(payloads(spark, *parts))

    late = Warehouse(spark, f"{scratch}/late", [f"{seeds}/bar_log.parquet"], new=True)
    late.land(payloads(spark, parts[0]))
    late.build_marts()
    late.compact_raw()
    for part in parts[1:]:
        late.update_marts(late.land(payloads(spark, part)))
    for name in ("raw_data", "mart_full", "mart_delta"):
        assert rows_of(late.read(name)) == rows_of(fresh.read(name))
    late.compact_raw()
    assert rows_of(late.raw_data()) == rows_of(fresh.raw_data())

    again = Warehouse(spark, f"{scratch}/late", [f"{seeds}/bar_log.parquet"])
    assert rows_of(again.raw_data()) == rows_of(fresh.raw_data())
    with open(glob.glob(f"{scratch}/late/_manifest/*/part-*.json")[0], "w") as entry:
        entry.write('{"seq": broken')  # deliberately damaged
    for checksum in glob.glob(f"{scratch}/late/_manifest/*/.part-*.crc"):
        os.truncate(checksum, 0)
    with pytest.raises(Exception):
        Warehouse(spark, f"{scratch}/late").raw_data()


def test_price_rules_ignore_missing_values(spark, scratch):
    tables = write_tables(spark, scratch, bar_log=[
        (1, 0, TS("2025-01-01 10:00:00"), "AAA", "9", "5", "", "4", "5"),
        (1, 1, TS("2025-01-01 10:15:00"), "AAA", "9", "5", "3", "4", "5")])
    found = [(r.date, r.rule) for r in quality.price_bound_violations(spark, tables).collect()]
    assert found == [(TS("2025-01-01 10:15:00"), "open_outside")]


def test_views_and_stored_schemas(spark, scratch):
    log = [(1, i, TS("2025-01-01 10:00:00"), s, "1", "1", "1", "1", "5") for i, s in enumerate(["AAA", "B-B", "B_B"])]
    wh = layers.seeded_warehouse(spark, write_tables(spark, scratch, bar_log=log))
    wh.refresh()
    wh.register_views(["AAA"])
    assert spark.sql("select count(*) from mart_full join core_currencies on currency_name = cur_name").first()[0] == 3
    view = next(t.name for t in spark.catalog.listTables() if "aaa" in t.name.lower())
    assert spark.table(view).count() == 1
    for symbol in ("ZZZ", "B-B"):
        with pytest.raises(ValueError):
            wh.register_views([symbol])
    assert wh.schema_matches("core_facts") and wh.schema_matches("mart_full")
    wrong = f"{wh.root}/wrong"
    wh.read("mart_delta").withColumn("total_volume", F.col("total_volume").cast("string")).write.parquet(wrong)
    wh.publish(mart_delta=wrong)
    assert not wh.schema_matches("mart_delta")


class CountingTransport:
    """Answers with a bar and leaves one file for every request."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, symbol):
        open(f"{self.folder}/{symbol}-{os.urandom(6).hex()}", "w").close()
        return 200, bar(symbol, "2025-01-02 10:00:00")


def test_fetched_quotes_are_requested_once_and_reach_the_mart(spark, scratch):
    os.mkdir(f"{scratch}/asked")
    plan = spark.createDataFrame([(1, 7, 0, 1, "AAA"), (2, 7, 0, 2, "BBB")], "request_seq long, batch_id long, shard_id long, rn int, requested_symbol string")
    found = feed.fetch_quotes(plan, CountingTransport(f"{scratch}/asked"))
    assert found.count() == 2
    wh = Warehouse(spark, f"{scratch}/wh", new=True)
    wh.refresh(found)
    assert {r.currency_name for r in wh.read("mart_full").collect()} == {"AAA", "BBB"}
    assert len(os.listdir(f"{scratch}/asked")) == 2
