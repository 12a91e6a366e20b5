"""Per-run arrival timing of landed requests on small hand-checked rows."""

from barhouse.plans import payload_reports
from tests.helpers import TS, write_tables

# Made-up requests: run 10 sends two requests in its first minute, one in the
# next and one without a time; batch 11 has no run record.
PAYLOADS = [
    (1, 10, "AAA", TS("2025-04-21 18:00:05"), 200, "{}"),
    (2, 10, "BBB", TS("2025-04-21 18:00:35"), 200, "{}"),
    (3, 10, "CCC", TS("2025-04-21 18:01:10"), 200, "{}"),
    (4, 10, "DDD", None, 502, "<html></html>"),
    (5, 11, "AAA", TS("2025-04-21 19:00:00"), 200, "{}"),
]
RUNS = [(10, 3, "scheduled", 1, TS("2025-04-21 18:00:00"), TS("2025-04-21 18:02:00"), "fetched", None)]


def test_arrival_lag(spark, scratch):
    d = write_tables(spark, scratch, quote_payloads=PAYLOADS, load_runs=RUNS)
    rows = {r.batch_id: r for r in payload_reports.payload_arrival_lag(spark, d).collect()}
    assert sorted(rows) == [10, 11]
    run = rows[10]
    assert (run.shard_id, run.trigger, run.requests, run.peak_per_minute) == (3, "scheduled", 4, 2)
    assert (run.first_request, run.last_request) == (TS("2025-04-21 18:00:05"), TS("2025-04-21 18:01:10"))
    assert (run.first_lag_s, run.last_lag_s, run.span_s) == (5.0, 70.0, 65.0)
    orphan = rows[11]
    assert (orphan.shard_id, orphan.started_at, orphan.first_lag_s, orphan.last_lag_s) == (None, None, None, None)
    assert (orphan.requests, orphan.span_s, orphan.peak_per_minute) == (1, 0.0, 1)
