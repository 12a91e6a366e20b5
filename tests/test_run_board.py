"""The run board merges late and out-of-order run records into the same final state."""

from barhouse import schemas as S
from barhouse.streaming import runs_board
from tests.helpers import TS

# Made-up run records of two shards.
RUNS = [
    (10, 1, "scheduled", 1, TS("2025-01-01 20:00:00"), None, "failed", "boom"),
    (11, 1, "retry", 2, TS("2025-01-01 20:30:00"), TS("2025-01-01 20:40:00"), "loaded", None),
    (12, 1, "scheduled", 1, TS("2025-01-02 20:00:00"), None, "stopped", None),
    (20, 2, "scheduled", 1, TS("2025-01-01 20:00:00"), None, "failed", "x"),
    (21, 2, "scheduled", 1, TS("2025-01-02 20:00:00"), None, "failed", "y"),
]


def test_merge_order_does_not_matter(spark):
    df = spark.createDataFrame(RUNS, S.LOAD_RUNS)
    whole = runs_board.board(runs_board.close_failures(runs_board.reduce_runs(df)))
    late_first = runs_board.close_failures(runs_board.reduce_runs(df.where("batch_id IN (12, 21)")))
    merged = runs_board.board(runs_board.merge_state(late_first, runs_board.reduce_runs(df.where("batch_id IN (10, 11, 20)"))))
    expect = {r.shard_id: (r.batch_id, r.status, r.runs_seen, r.open_failures) for r in whole.collect()}
    assert expect == {1: (12, "stopped", 3, 1), 2: (21, "failed", 2, 2)}
    assert {r.shard_id: (r.batch_id, r.status, r.runs_seen, r.open_failures) for r in merged.collect()} == expect
