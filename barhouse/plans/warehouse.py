"""The stored warehouse: a raw history of batches, a core layer and two marts.

Layout below a root folder on shared storage::

    raw_log/landing=<n>/day=<d>/       rows of the batches that a landing touched, each batch whole
    landed_batches/landing=<n>/        ids of those batches
    quarantine/landing=<n>/            payloads that could not be loaded, with the reason
    raw_snapshot/<version>/day=<d>/    the deduplicated history, laid out by day
    raw_archive/<version>/day=<d>/     the latest versions of old bars that have left the history
    core_currencies/<version>/         symbol dimension
    core_facts/<version>/symbols=<n>/  typed facts, partitioned by symbol: each partition holds a range of ids
    daily_state/<version>/             one row per symbol and day, from which the marts are made
    mart_full/<version>/, mart_delta/<version>/
    _manifest/<seq>/                   which landings exist and which version of each table is current

Nothing is overwritten in place: each write goes to a new folder, and a manifest entry naming the new
folders is written only after every table of the step is complete and checked.  Readers follow the newest
entry, so they never see a half-written table, a batch that is landed again switches at once, and the
dimension and facts always change together.  The history starts from read-only seed logs (rows already
appended elsewhere) and grows by landings.

A load costs what it brings.  The snapshot is kept per day, so a compaction rewrites only the days that
landings since the last one touched, and an update of the marts reads only the days of the new bars.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, MapType, StringType, StructField, StructType

from barhouse import schemas as S
from barhouse.functions.measures import safe_view_name
from barhouse.operators import core, incremental, marts
from barhouse.operators.checks import assert_keys
from barhouse.operators.dedup import has_key, keep_latest
from barhouse.operators.sizing import WRITE_OPTIONS, discard, materialize
from barhouse.operators.versions import version_history
from barhouse.plans import loading
from barhouse.session import configure

LAYER_SCHEMAS = {
    "raw_data": S.RAW_DATA,
    "core_currencies": S.CORE_CURRENCIES,
    "core_facts": S.CORE_FACTS,
    "mart_full": S.MART_FULL,
    "mart_delta": S.MART_DELTA,
}

# Days rewritten on their own since the last whole snapshot, beyond which the next one is whole again.
MOST_REWRITTEN_DAYS = 400

# Symbols whose facts share a partition.  A folder for each would cost more than its rows where symbols are many.
SYMBOLS_TOGETHER = 200

_DAY = StructField("day", DateType())
_LANDING = StructField("landing", StringType())
_SNAPSHOT = StructType([*S.RAW_DATA, _DAY])
_LANDED = StructType([*S.LANDED_BARS, _DAY, _LANDING])
_BATCHES = StructType([StructField("batch_id", LongType()), _LANDING])
_MANIFEST = StructType(
    [StructField("seq", LongType()), StructField("tables", MapType(StringType(), StringType())), _LANDING]
)

Days = Iterable[dt.date | None]


def _in_days(day: Column, days: Days) -> Column:
    days = set(days)
    dated = day.isin(sorted(d for d in days if d is not None))
    return dated | day.isNull() if None in days else dated


def _by_day(rows: DataFrame) -> DataFrame:
    """Rows with their calendar day, each day in few tasks and a large day in several."""
    return rows.withColumn("day", F.to_date("date")).hint("rebalance", "day")


class Warehouse:
    """A warehouse below ``root``; ``seed_logs`` are bar-log paths read as its oldest history."""

    def __init__(self, spark: SparkSession, root: str, seed_logs: Sequence[str] = (), new: bool = False):
        """Open the warehouse at ``root``; ``new`` states that the folder is fresh and empty."""
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.seed_logs = list(seed_logs)
        self._state: tuple[int, dict, list] | None = (0, {}, []) if new else None

    # -- storage helpers ---------------------------------------------------
    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, path: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

    def _read_landings(self, name: str, schema: StructType, landings: Sequence[str]) -> DataFrame:
        """The given landings' part of a table, with ``landing`` as a column."""
        paths = [f"{self._path(name)}/landing={n}" for n in landings]
        return self.spark.read.schema(schema).option("basePath", self._path(name)).parquet(*paths)

    def _new_version(self, name: str) -> str:
        return f"{self._path(name)}/{uuid.uuid4().hex}"

    # -- manifest ------------------------------------------------------------
    def _manifest(self) -> tuple[int, dict, list]:
        # One writer per warehouse: after the first read the manifest is kept in
        # memory and updated by ``publish``.
        if self._state is None:
            self._state = self._read_manifest()
        return self._state[0], dict(self._state[1]), list(self._state[2])

    def _read_manifest(self) -> tuple[int, dict, list]:
        """The newest tables and all landings; only a missing manifest means a new warehouse, a damaged one is an error."""
        try:
            entries = self.spark.read.schema(_MANIFEST).option("mode", "FAILFAST").json(self._path("_manifest") + "/*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}, []
        newest = entries.orderBy(F.col("seq").desc()).limit(1).collect()
        if not newest:
            return 0, {}, []
        landings = entries.where(F.col("landing").isNotNull()).select("seq", "landing").orderBy("seq").collect()
        return newest[0]["seq"], dict(newest[0]["tables"]), [tuple(r) for r in landings]

    def publish(self, landing: str | None = None, drop: Iterable[str] = (), **paths: str) -> None:
        """Make the given table versions (and a landing) current, and forget the tables in ``drop``, all at once."""
        seq, tables, landings = self._manifest()
        for name in drop:
            del tables[name]
        tables.update(paths)
        entry = self.spark.createDataFrame([(seq + 1, tables, landing)], _MANIFEST)
        entry.coalesce(1).write.mode("errorifexists").json(f"{self._path('_manifest')}/{seq + 1:012d}")
        self._state = (seq + 1, tables, landings + [(seq + 1, landing)] if landing else landings)

    def current_path(self, name: str) -> str | None:
        return self._manifest()[1].get(name)

    def _landings(self, after: int = 0) -> list[str]:
        return [name for seq, name in self._manifest()[2] if seq > after]

    def read(self, name: str) -> DataFrame:
        """A published layer, read with its declared schema."""
        if name == "raw_data":
            return self.raw_data()
        path = self.current_path(name)
        if path is None:
            raise LookupError(f"{name} has not been published in {self.root}")
        return self._read(path, S.BAR_VERSIONS if name == "bar_versions" else LAYER_SCHEMAS[name])

    # -- raw layer -----------------------------------------------------------
    def _landed(self, landings: Sequence[str], days: Days | None = None) -> DataFrame:
        """Rows of the given landings, without batches that a later one replaced."""
        rows = self._read_landings("raw_log", _LANDED, landings)
        if days is not None:
            rows = rows.where(_in_days(F.col("day"), days))
        replaced = self.current_path("replaced_batches")
        return rows if replaced is None else rows.join(self._read(replaced, _BATCHES), ["batch_id", "landing"], "left_anti")

    def _seeded(self, days: Days | None = None) -> DataFrame:
        """Rows of the seed logs; ``days`` reach their files as a range of bar times."""
        rows = self.spark.createDataFrame([], S.BAR_LOG) if not self.seed_logs else None
        for seed in self.seed_logs:
            more = self._read(seed, S.BAR_LOG)
            rows = more if rows is None else rows.unionByName(more)
        if days is None:
            return rows
        dates = sorted({d for d in days if d is not None})
        span = F.lit(False)
        if dates:
            span = F.col("date").between(*(F.lit(dt.datetime.combine(d, t)).cast("timestamp_ntz") for d, t in ((dates[0], dt.time.min), (dates[-1], dt.time.max))))
        if None in set(days):
            span = span | F.col("date").isNull()
        return rows.where(span & _in_days(F.to_date("date"), days))

    def _without_undone(self, rows: DataFrame, undone: str | None = None) -> DataFrame:
        undone = undone or self.current_path("undone_batches")
        return rows if undone is None else rows.join(self.spark.read.schema("batch_id long").parquet(undone), "batch_id", "left_anti")

    def _is_archived(self) -> Column:
        """Whether a row belongs to the archive: a complete key and a time before the archive's end."""
        end = self.current_path("archived_before")
        return F.lit(False) if end is None else F.coalesce(has_key() & (F.col("date") < F.lit(end).cast("timestamp_ntz")), F.lit(False))

    def _history(self, days: Days | None = None, undone: str | None = None) -> DataFrame:
        """Every appended row (of ``days``), archived ones included, without batches undone so far (or those listed at ``undone``)."""
        rows, landings = self._seeded(days), self._landings()
        if landings:
            landed = self._landed(landings, days).select(*S.BAR_LOG.fieldNames())
            rows = rows.unionByName(landed) if self.seed_logs else landed
        return self._without_undone(rows, undone)

    def raw_log(self) -> DataFrame:
        """Every appended row that is not archived: the seed logs followed by this warehouse's own batches."""
        return self._history().where(~self._is_archived())

    def _snapshot(self, days: Days | None = None) -> DataFrame:
        """The stored deduplicated history; days rewritten since the last whole snapshot come from folders of their own."""
        tables = self._manifest()[1]
        rewritten: dict[str, set] = {}
        for name, path in tables.items():
            if name.startswith("raw_day:"):
                day = name.removeprefix("raw_day:")
                rewritten.setdefault(path, set()).add(dt.date.fromisoformat(day) if day else None)
        moved = set().union(*rewritten.values())
        rows = self._read(tables["raw_snapshot"], _SNAPSHOT)
        rows = rows.where(~F.coalesce(_in_days(F.col("day"), moved), F.lit(False))) if moved else rows
        rows = rows if days is None else rows.where(_in_days(F.col("day"), days))
        for path, own in rewritten.items():
            own = own if days is None else own & set(days)
            if own:
                rows = rows.unionByName(self._read(path, _SNAPSHOT).where(_in_days(F.col("day"), own)))
        return rows

    def raw_data(self, days: Days | None = None) -> DataFrame:
        """The deduplicated raw table, the latest version of every bar; with ``days`` only bars of those (None: no time).

        With a snapshot, only batches landed after it are read from the log, whatever their ids.
        """
        days = None if days is None else set(days)
        if self.current_path("raw_snapshot") is None:
            return keep_latest(self._history(days).where(~self._is_archived()))
        return self._brought_up_to_date(self._snapshot(days), "raw_snapshot_seq", ~self._is_archived(), days)

    def _brought_up_to_date(self, stored: DataFrame, seq: str, wanted: Column, days: Days | None) -> DataFrame:
        """A stored deduplicated table with the ``wanted`` rows of the landings after its manifest entry."""
        base = stored.select(*S.RAW_DATA.fieldNames())
        later = self._landings(after=int(self.current_path(seq)))
        if not later:
            return base
        # A batch that is landed again is whole there, so none of its older rows count.
        base = base.join(self._read_landings("landed_batches", _BATCHES, later), "batch_id", "left_anti")
        rows = self._landed(later, days).select(*S.RAW_DATA.fieldNames()).where(wanted)
        return keep_latest(base.unionByName(self._without_undone(rows)))

    def archived(self, days: Days | None = None) -> DataFrame:
        """The latest version of every archived bar; versions that arrive late revise it."""
        path = self.current_path("raw_archive")
        if path is None:
            return self.spark.createDataFrame([], S.RAW_DATA)
        stored = self._read(path, _SNAPSHOT)
        stored = stored if days is None else stored.where(_in_days(F.col("day"), days))
        return self._brought_up_to_date(stored, "raw_archive_seq", self._is_archived(), days)

    def all_bars(self, days: Days | None = None) -> DataFrame:
        """The deduplicated history together with the archive, from which core and marts are made."""
        raw = self.raw_data(days)
        return raw if self.current_path("raw_archive") is None else raw.unionByName(self.archived(days))

    def archive(self, before: dt.datetime) -> None:
        """Move every bar from before a time out of the history; the archive keeps its latest version.

        Rows without a symbol or a time stay.  The archive is complete before readers lose the bars, and
        archiving up to an earlier time again changes nothing.
        """
        end = self.current_path("archived_before")
        if end is not None and before <= dt.datetime.fromisoformat(end):
            return
        old = has_key() & (F.col("date") < F.lit(before).cast("timestamp_ntz"))
        old = F.coalesce(old, F.lit(False))
        raw = self.raw_data()
        moved = self._stored_by_day("raw_archive", raw.where(old).unionByName(self.archived()))
        rest = self._stored_by_day("raw_snapshot", raw.where(~old))
        seq, tables, _ = self._manifest()
        self.publish(drop=[t for t in tables if t.startswith("raw_day:")], raw_archive=moved, raw_archive_seq=str(seq),
                     archived_before=before.isoformat(), raw_snapshot=rest, raw_snapshot_seq=str(seq))

    def quarantined(self) -> DataFrame:
        """Payloads rejected so far, once each even if their landing was replayed."""
        if not self._landings():
            return self.spark.createDataFrame([], S.QUARANTINE)
        rows = self._read_landings("quarantine", StructType([*S.QUARANTINE, _LANDING]), self._landings())
        return rows.select(*S.QUARANTINE.fieldNames()).dropDuplicates(["request_seq"])

    def land(self, payloads: DataFrame) -> DataFrame:
        """Load landed payloads; return the raw rows of the batches they belong to.

        Every body is parsed once.  Bad payloads go to the quarantine.  A batch whose payloads arrive in
        several landings is numbered in full again and replaces its earlier rows, so it ends up exactly as if
        it came at once, and landing the same payloads again changes nothing.
        """
        landing = f"{self._manifest()[0] + 1:012d}-{uuid.uuid4().hex[:12]}"
        parsed = materialize(loading.parsed(payloads))
        loading.rejected(parsed).write.options(**WRITE_OPTIONS).parquet(f"{self._path('quarantine')}/landing={landing}")
        bars, changes = loading.accepted(parsed), {}
        bars.select("batch_id").distinct().coalesce(1).write.parquet(f"{self._path('landed_batches')}/landing={landing}")
        if self._landings():
            touched = self._read_landings("landed_batches", _BATCHES, [landing]).select("batch_id")
            met = self._read_landings("landed_batches", _BATCHES, self._landings()).join(touched, "batch_id", "left_semi")
            earlier = [r["landing"] for r in met.select("landing").distinct().collect()]
            if earlier:
                bars = bars.unionByName(self._landed(earlier).join(touched, "batch_id", "left_semi").select(*S.PAYLOAD_BARS.fieldNames()))
                old, changes["replaced_batches"] = self.current_path("replaced_batches"), self._new_version("replaced_batches")
                met = met if old is None else met.unionByName(self._read(old, _BATCHES)).distinct()
                met.coalesce(1).write.parquet(changes["replaced_batches"])
        numbered = _by_day(loading.number_batches(bars))
        numbered.write.options(**WRITE_OPTIONS).partitionBy("day").parquet(f"{self._path('raw_log')}/landing={landing}")
        self.publish(landing=landing, **changes)
        discard(parsed)
        return self._read_landings("raw_log", _LANDED, [landing]).select(*S.BAR_LOG.fieldNames())

    def _stored_by_day(self, name: str, rows: DataFrame) -> str:
        """Store rows in a new version of a table laid out by day; return its folder."""
        path = self._new_version(name)
        _by_day(rows).write.options(**WRITE_OPTIONS).partitionBy("day").parquet(path)
        return path

    def _write_days(self, rows: DataFrame, days: Days) -> dict[str, str]:
        """Store the history of ``days`` in a new folder; return what to publish."""
        path = self._stored_by_day("raw_snapshot", rows)
        return {f"raw_day:{day or ''}": path for day in days}

    def compact_raw(self) -> None:
        """Bring the snapshot up to date: later reads start from it and leave the log before it alone.

        The first snapshot is whole; after that only days that landings since the last one touched are written again.
        """
        seq, tables, _ = self._manifest()
        rewritten = [name for name in tables if name.startswith("raw_day:")]
        if "raw_snapshot" in tables and len(rewritten) <= MOST_REWRITTEN_DAYS:
            later = self._landings(after=int(tables["raw_snapshot_seq"]))
            if later:
                days = self._days_of(self._read_landings("raw_log", _LANDED, later).select("day"))
                self.publish(raw_snapshot_seq=str(seq), **self._write_days(self.raw_data(days), days))
            return
        path = self._stored_by_day("raw_snapshot", self.raw_data())
        self.publish(drop=rewritten, raw_snapshot=path, raw_snapshot_seq=str(seq))

    @staticmethod
    def _days_of(rows: DataFrame) -> set[dt.date | None]:
        """The distinct values of ``day``: as many as the calendar has, however long the table."""
        return {r["day"] for r in rows.select("day").distinct().collect()}

    def undo(self, batches: DataFrame) -> DataFrame:
        """Take every row of ``batches`` (batch_id) out of the history; return the rows that left.

        Where such a row had replaced an earlier version of a bar, that version counts again.  The ids stay
        undone whatever is landed later; a corrected load needs a batch id of its own.
        """
        ids = batches.select(F.col("batch_id").cast("long").alias("batch_id")).where(F.col("batch_id").isNotNull()).distinct()
        gone = materialize(self._history().join(ids, "batch_id", "left_semi"))
        before, path = self.current_path("undone_batches"), self._new_version("undone_batches")
        every = ids if before is None else ids.unionByName(self.spark.read.schema("batch_id long").parquet(before)).distinct()
        every.coalesce(1).write.parquet(path)
        days = self._days_of(gone.select(F.to_date("date").alias("day")))
        changes = {}
        if days and self.current_path("raw_snapshot") is not None:
            left = keep_latest(self._history(days, undone=path))
            changes = self._write_days(left.where(~self._is_archived()), days)
            if not gone.where(self._is_archived()).isEmpty():
                other = self.archived().where(~F.coalesce(_in_days(F.to_date("date"), days), F.lit(False)))
                changes["raw_archive"] = self._stored_by_day("raw_archive", other.unionByName(left.where(self._is_archived())))
                changes["raw_archive_seq"] = str(self._manifest()[0])
        self.publish(undone_batches=path, **changes)
        return gone

    def refresh_versions(self) -> None:
        """Rebuild and publish the table of all versions that bars have had (``bar_versions``)."""
        path = self._new_version("bar_versions")
        version_history(self.raw_log()).write.options(**WRITE_OPTIONS).parquet(path)
        self.publish(bar_versions=path)

    def schema_matches(self, name: str) -> bool:
        """Whether a stored layer's own columns have the declared names and types, in order."""
        path = self.current_path("raw_snapshot" if name == "raw_data" else name)
        foldered = {"core_facts": "symbols", "raw_data": "day"}.get(name)
        stored = [(f.name, f.dataType) for f in self.spark.read.parquet(path).schema if f.name != foldered]
        return stored == [(f.name, f.dataType) for f in LAYER_SCHEMAS[name]]

    # -- SQL -------------------------------------------------------------------
    def register_views(self, symbols: Sequence[str] = ()) -> None:
        """Make the five layers readable in SQL by name, and the facts of each of ``symbols`` by its view name.

        A symbol whose view name another symbol has too is an error, and so is an unknown symbol.
        """
        for name in LAYER_SCHEMAS:
            self.read(name).createOrReplaceTempView(name)
        named = self.read("core_currencies").withColumn("view_name", safe_view_name("cur_name"))
        for symbol in symbols:
            view = named.where(F.col("cur_name") == symbol).select("view_name")
            rows = named.join(view, "view_name", "left_semi").limit(2).collect()
            if len(rows) != 1:
                raise ValueError(f"{symbol!r} is unknown" if not rows else f"the view name {rows[0]['view_name']} is not unique")
            self._facts_of(rows[0]["cur_id"]).createOrReplaceTempView(rows[0]["view_name"])

    # -- core layer ------------------------------------------------------------
    def _facts_of(self, cur_id: int) -> DataFrame:
        """One symbol's facts, from its own partition."""
        facts = self.spark.read.schema(S.CORE_FACTS).parquet(self.current_path("core_facts"))
        own = (F.col("symbols") == cur_id // SYMBOLS_TOGETHER) & (F.col("cur_id") == cur_id)
        return facts.where(own).select(*S.CORE_FACTS.fieldNames())

    def refresh_core(self) -> None:
        """Rebuild the dimension and facts from raw_data; publish both only if the key checks pass."""
        self.compact_raw()
        raw = self.all_bars()
        dim_path = self._new_version("core_currencies")
        core.symbol_dimension(raw).write.options(**WRITE_OPTIONS).parquet(dim_path)
        dim = self._read(dim_path, S.CORE_CURRENCIES)
        facts_path = self._new_version("core_facts")
        facts = core.core_facts(raw, dim)
        # Each writer gets few partitions, so there are few files; a busy symbol still spans several writers.
        # Sorted files let a reader of one symbol skip the others.
        placed = facts.withColumn("symbols", F.floor(F.col("cur_id") / SYMBOLS_TOGETHER)).hint("rebalance", "symbols")
        placed.sortWithinPartitions("symbols", "cur_id", "id").write.options(**WRITE_OPTIONS).partitionBy("symbols").parquet(facts_path)
        assert_keys(dim, self._read(facts_path, S.CORE_FACTS))
        self.publish(core_currencies=dim_path, core_facts=facts_path)

    # -- marts -------------------------------------------------------------------
    def _write_marts(self, state: DataFrame) -> None:
        """Store the daily state, make both marts from it, and publish all three together.

        Symbols are numbered by the first positions that the state carries, one row per symbol and day, so no
        bar is read for it.
        """
        state_path, full_path, delta_path = (self._new_version(n) for n in ("daily_state", "mart_full", "mart_delta"))
        state.write.options(**WRITE_OPTIONS).parquet(state_path)
        stored = self.spark.read.parquet(state_path)
        dim = core.number_symbols(stored.groupBy(F.col("currency_name").alias("currency")).agg(F.min("first").alias("first")))
        dated = stored.where(F.col("datestamp").isNotNull()).drop("first")
        daily = materialize(dated.join(dim.withColumnRenamed("cur_name", "currency_name"), "currency_name"))
        marts.with_mart_index(daily).select(*S.MART_FULL.fieldNames()).write.options(**WRITE_OPTIONS).parquet(full_path)
        marts.mart_delta(daily).write.options(**WRITE_OPTIONS).parquet(delta_path)
        self.publish(daily_state=state_path, mart_full=full_path, mart_delta=delta_path)
        discard(daily)

    def build_marts(self) -> None:
        """Rebuild both marts straight from raw_data, without the core layer."""
        self.compact_raw()
        self._write_marts(marts.daily_state(self.all_bars()))

    def update_marts(self, changed: DataFrame) -> None:
        """Bring both marts up to date after the raw rows ``changed`` were landed or undone.

        Only symbol-days that hold a changed bar are computed again, from the days' own part of the history.
        """
        path = self.current_path("daily_state")
        if path is None:
            self.build_marts()
            return
        pairs = materialize(incremental.affected_days(changed))
        days = self._days_of(pairs.select(F.to_date("datestamp").alias("day")))
        again = marts.daily_state(incremental.scoped(self.all_bars(days), pairs))
        self._write_marts(incremental.merge_daily(self.spark.read.parquet(path), again, pairs))
        discard(pairs)

    def refresh(self, payloads: DataFrame | None = None) -> None:
        """Load landed payloads (if any), then rebuild core and both marts."""
        if payloads is not None:
            self.land(payloads)
        self.refresh_core()
        self.build_marts()
