"""The raw, core and mart layers on small hand-checked rows."""

from pyspark.sql import functions as F

from barhouse.plans import facts_reports, layers
from tests.helpers import TS, write_tables

# Two overlapping loads: (1,0) and (2,2) are the same bar, the later load wins;
# AAA on 11-24 orders differently as text and as numbers; AAA on 11-27 ties on
# every extreme; BBB has one bar at midnight.
LOG = [
    (1, 0, TS("2023-11-24 10:00:00"), "AAA", "101.0000", "102.0000", "100.0000", "101.0000", "7000"),
    (1, 1, TS("2023-11-24 09:45:00"), "AAA", "80.0000", "99.5000", "79.0000", "99.0000", "900"),
    (1, 2, TS("2023-11-22 09:45:00"), "AAA", "64.0000", "81.0000", "63.0000", "72.0000", "50"),
    (1, 3, TS("2023-11-24 00:00:00"), "BBB", "10.0000", "10.5000", "7.0000", "7.5000", "5"),
    (2, 0, TS("2023-11-27 10:00:00"), "AAA", "140.0000", "200.0000", "120.0000", "192.0000", "300"),
    (2, 1, TS("2023-11-27 09:45:00"), "AAA", "128.0000", "200.0000", "120.0000", "140.0000", "300"),
    (2, 2, TS("2023-11-24 10:00:00"), "AAA", "101.0000", "102.0000", "100.0000", "100.0000", "10000"),
]


def _tables(spark, scratch, rows=LOG):
    return write_tables(spark, scratch, bar_log=rows)


def test_dimension_and_facts(spark, scratch):
    d = _tables(spark, scratch)
    dim = [tuple(r) for r in layers.symbol_dimension(spark, d).orderBy("cur_id").collect()]
    assert dim == [(0, "AAA"), (1, "BBB")]
    facts = layers.core_layer_refresh(spark, d).orderBy("cur_id", "id").collect()
    got = [(r.id, r.cur_id, str(r.date), r.open, r.volume) for r in facts]
    assert got == [
        (0, 0, "2023-11-24 09:45:00", 80.0, 900.0),
        (1, 0, "2023-11-22 09:45:00", 64.0, 50.0),
        (2, 0, "2023-11-27 10:00:00", 140.0, 300.0),
        (3, 0, "2023-11-27 09:45:00", 128.0, 300.0),
        (4, 0, "2023-11-24 10:00:00", 101.0, 10000.0),
        (0, 1, "2023-11-24 00:00:00", 10.0, 5.0),
    ]


def test_mart_full(spark, scratch):
    d = _tables(spark, scratch)
    rows = [tuple(r) for r in layers.mart_full_build(spark, d).orderBy("index").collect()]

    def day(text):
        return TS(text + " 00:00:00")

    assert rows == [
        (0, day("2023-11-24"), "BBB", 5.0, 10.0, 7.5, -25.0,
         "23:45:00 - 00:00:00", "23:45:00 - 00:00:00", "23:45:00 - 00:00:00"),
        (1, day("2023-11-22"), "AAA", 50.0, 64.0, 72.0, 12.5,
         "09:30:00 - 09:45:00", "09:30:00 - 09:45:00", "09:30:00 - 09:45:00"),
        (2, day("2023-11-24"), "AAA", 10900.0, 80.0, 100.0, 25.0,
         "09:45:00 - 10:00:00", "09:45:00 - 10:00:00", "09:30:00 - 09:45:00"),
        (3, day("2023-11-27"), "AAA", 600.0, 128.0, 192.0, 50.0,
         "09:30:00 - 09:45:00", "09:30:00 - 09:45:00", "09:30:00 - 09:45:00"),
    ]


def test_mart_full_text_order_changes_only_the_mixed_day(spark, scratch):
    d = _tables(spark, scratch)
    text = layers.mart_full_text_order(spark, d).where(F.col("index") == 2).collect()[0]
    assert (text.max_value_time, text.max_price_time, text.min_price_time) == (
        "09:30:00 - 09:45:00", "09:30:00 - 09:45:00", "09:45:00 - 10:00:00")


def test_mart_delta(spark, scratch):
    d = _tables(spark, scratch)
    rows = [tuple(r) for r in layers.mart_delta_build(spark, d).orderBy("index").collect()]
    assert rows == [
        (0, "2023-11-24", "BBB", None, None, None, None),
        (1, "2023-11-24 - 2023-11-27", "AAA", -10300.0, 48.0, 92.0, 25.0),
    ]


def test_zero_open_and_dirty_rows(spark, scratch):
    # Made-up dirty rows: a zero open, unusable measure text, a NULL symbol twice
    # at one time (both kept), and a symbol with a dot in it.
    rows = [
        (1, 0, TS("2024-01-02 10:00:00"), "ZRO", "0", "1", "0", "1", " 10 "),
        (1, 1, TS("2024-01-02 10:15:00"), "ZRO", "n/a", "1O2.5", "", "None", "NaN"),
        (1, 2, TS("2024-01-02 10:15:00"), None, "1", "1", "1", "1", "1"),
        (1, 3, TS("2024-01-02 10:15:00"), None, "2", "2", "2", "2", "2"),
        (1, 4, TS("2024-01-02 10:15:00"), "BRK.B", "5", "6", "4", "5.5", "7"),
        (1, 5, None, "BRK.B", "5", "6", "4", "5.5", "7"),
    ]
    d = _tables(spark, scratch, rows)
    raw = layers.raw_latest_bars(spark, d)
    assert raw.where(F.col("currency").isNull()).count() == 2
    mart = {r.currency_name: r for r in layers.mart_full_query(spark, d).collect()}
    assert mart["ZRO"].difference is None and mart["ZRO"].open_price == 0.0
    assert mart["ZRO"].total_volume == 10.0
    names = {r.cur_name: r.view_name for r in facts_reports.symbol_view_names(spark, d).collect()}
    assert names["BRK.B"] == "core_brk_b_curdata"
