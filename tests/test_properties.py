"""Laws the warehouse keeps: replays, micro-batch boundaries, restarts and partitioning change nothing."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from barhouse import schemas as S
from barhouse.operators.dedup import keep_latest
from barhouse.plans import history, layers
from barhouse.sources import tables
from barhouse.streaming import ingest
from tests.helpers import rows_of


def _land_parts(spark, small_dir, landing, parts, which):
    """Write some of ``parts`` arrival-ordered slices of the landed payloads into a landing folder."""
    payloads = tables.quote_payloads(spark, small_dir)
    ranked = payloads.withColumn("_part", F.ntile(parts).over(Window.orderBy("requested_at", "request_seq")))
    for p in which:
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{landing}/part-{p:03d}")


def test_stream_equals_batch_with_restart(spark, small_dir, scratch):
    batch = rows_of(layers.raw_layer_load(spark, small_dir))
    landing = f"{scratch}/landing"
    wh = layers.seeded_warehouse(spark, small_dir, "stream-test")
    checkpoint = f"{wh.root}/_checkpoints/p"
    # The first run sees two slices and stops; the second resumes from the checkpoint.
    _land_parts(spark, small_dir, landing, 4, [1, 2])
    ingest.run_ingest(wh, ingest.payload_stream(spark, f"{landing}/*/*.parquet", 1), checkpoint)
    _land_parts(spark, small_dir, landing, 4, [3, 4])
    ingest.run_ingest(wh, ingest.payload_stream(spark, f"{landing}/*/*.parquet", 1), checkpoint)
    assert rows_of(wh.raw_data()) == batch


def test_dedup_ignores_partitioning_and_copies(spark, small_dir):
    log = tables.bar_log(spark, small_dir)
    once = rows_of(keep_latest(log))
    assert rows_of(keep_latest(log.repartition(13, "index"))) == once
    keyed = log.where(F.col("currency").isNotNull() & F.col("date").isNotNull())
    assert rows_of(keep_latest(keyed.unionByName(keyed))) == rows_of(keep_latest(keyed))


def test_daily_volumes_add_up(spark, small_dir):
    mart = layers.mart_full_query(spark, small_dir)
    facts = layers.facts(spark, small_dir).where(F.col("date").isNotNull())
    assert mart.agg(F.sum("total_volume")).collect()[0][0] == facts.agg(F.sum("volume")).collect()[0][0]


def test_delta_has_one_row_per_symbol(spark, small_dir):
    delta = layers.mart_delta_build(spark, small_dir)
    assert delta.count() == delta.select("currency_name").distinct().count()
    assert sorted(r[0] for r in delta.select("index").collect()) == list(range(delta.count()))


def test_refresh_twice_changes_nothing(spark, small_dir):
    counts = {r.table_name: r.row_count for r in layers.layer_readback_counts(spark, small_dir).collect()}
    wh = layers.seeded_warehouse(spark, small_dir)
    wh.refresh(tables.quote_payloads(spark, small_dir))
    assert counts["mart_full"] == wh.read("mart_full").count()
    assert counts["raw_data"] == wh.read("raw_data").count()


def test_incremental_mart_equals_rebuild(spark, small_dir):
    assert rows_of(history.mart_full_incremental(spark, small_dir)) == rows_of(
        layers.warehouse_refresh(spark, small_dir))


def test_snapshot_compaction_is_stable(spark, small_dir):
    wh = layers.seeded_warehouse(spark, small_dir)
    latest = rows_of(layers.raw_latest_bars(spark, small_dir))
    wh.compact_raw()
    assert rows_of(wh.raw_data()) == latest
    wh.compact_raw()
    assert rows_of(wh.raw_data()) == latest
    assert rows_of(wh._snapshot().select(*S.RAW_DATA.fieldNames())) == latest
