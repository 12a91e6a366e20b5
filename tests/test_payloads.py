"""Decoding landed payloads: reasons, flattening, repeated keys, replay."""

import json

from barhouse.plans import layers, payload_reports
from tests.helpers import TS, write_tables


def _series(*entries):
    return {k: v for k, v in entries}


def _body(symbol, entries, meta=True):
    doc = {}
    if meta:
        doc["Meta Data"] = {"1. Information": "made up for the test", "2. Symbol": symbol}
    doc["Time Series (15min)"] = dict(entries)
    return json.dumps(doc)


BAR = {"1. open": "1.0", "2. high": "2.0", "3. low": "0.5", "4. close": "1.5", "5. volume": "10"}

# Made-up responses covering each way a payload can fail, plus loadable ones.
PAYLOADS = [
    (1, 100, "AAA", TS("2025-01-02 20:00:01"), 200, _body("AAA", [("2025-01-02 10:00:00", BAR)])),
    (2, 100, "BBB", TS("2025-01-02 20:00:02"), 200, '{"Information": "rate limit, made up"}'),
    (3, 100, "CCC", TS("2025-01-02 20:00:03"), 502, "<html>bad gateway</html>"),
    (4, 100, "DDD", TS("2025-01-02 20:00:04"), 200, _body("DDD", [("2025-01-02 10:00:00", BAR)])[:-7]),
    (5, 100, "EEE", TS("2025-01-02 20:00:05"), 200, _body(None, [("2025-01-02 10:00:00", BAR)])),
    (6, 100, "FFF", TS("2025-01-02 20:00:06"), 200,
     _body("FFF", [("2025-01-02 10:00:00", {k: v for k, v in BAR.items() if k != "3. low"})])),
    (7, 100, "GGG", TS("2025-01-02 20:00:07"), 200, _body("GGG", [("yesterday", BAR)])),
    (8, 100, "HHH", TS("2025-01-02 20:00:08"), 200, _body("HHH", [])),
    (9, 101, "iii", TS("2025-01-03 20:00:01"), 200,
     '{"Meta Data": {"2. Symbol": "iii"}, "Time Series (15min)": {'
     '"2025-01-03 10:00:00": {"1. open": "1", "2. high": "1", "3. low": "1", "4. close": 1.50, "5. volume": 7},'
     '"2025-01-03 10:00:00": {"1. open": "2", "2. high": "2", "3. low": "2", "4. close": "2", "5. volume": "8"}}}'),
    (10, 101, "AAA", TS("2025-01-03 20:00:02"), 200,
     _body("AAA", [("2025-01-03 10:15:00", BAR), ("2025-01-03 10:00:00", BAR)])),
]


def _dir(spark, scratch):
    return write_tables(spark, scratch, quote_payloads=PAYLOADS)


def test_reasons(spark, scratch):
    d = _dir(spark, scratch)
    got = {r.request_seq: r.reason for r in payload_reports.invalid_payloads(spark, d).collect()}
    assert got == {2: "no_series", 3: "not_json", 4: "not_json", 5: "no_symbol", 6: "bad_bar", 7: "bad_bar"}


def test_flatten_keeps_document_order_and_repeats(spark, scratch):
    d = _dir(spark, scratch)
    rows = {(r.request_seq, r.position): r for r in payload_reports.payload_bars(spark, d).collect()}
    assert set(rows) == {(1, 0), (9, 0), (9, 1), (10, 0), (10, 1)}
    assert rows[(9, 0)].close == "1.50" and rows[(9, 0)].volume == "7"
    assert rows[(9, 0)].currency == "iii"
    repeats = payload_reports.repeated_payload_keys(spark, d).collect()
    assert [(r.request_seq, r.occurrences, r.kept_volume) for r in repeats] == [(9, 2, "8")]


def test_outcomes(spark, scratch):
    d = _dir(spark, scratch)
    got = {r.request_seq: (r.outcome, r.n_bars) for r in payload_reports.payload_outcomes(spark, d).collect()}
    assert got[8] == ("empty", 0) and got[1] == ("bars", 1) and got[10] == ("bars", 2)


def test_load_numbers_batches_and_replay_changes_nothing(spark, scratch):
    d = _dir(spark, scratch)
    wh = layers.seeded_warehouse(spark, d)
    payloads = spark.read.parquet(f"{d}/quote_payloads.parquet")
    wh.land(payloads)
    first = sorted(tuple(r) for r in wh.raw_data().collect())
    wh.land(payloads)
    again = sorted(tuple(r) for r in wh.raw_data().collect())
    assert first == again
    idx = sorted((r["batch_id"], r["index"], r["currency"]) for r in wh.raw_log().collect())
    assert idx == [(100, 0, "AAA"), (101, 0, "iii"), (101, 1, "iii"), (101, 2, "AAA"), (101, 3, "AAA")]
    kept = [r for r in first if r[3] == "iii"]
    assert len(kept) == 1 and kept[0][1] == 1  # the later repeat wins
    assert wh.quarantined().count() == 6
