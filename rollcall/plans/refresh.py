"""Incremental refresh of a register warehouse.

A refresh compares the landing catalog with the ledger and builds only what is missing:

1. **staged**: each landed file of a usable snapshot is parsed leniently and stored as zstd
   Parquet under ``staged/snapshot_date=D``; malformed lines go to ``quarantine/``.
2. **changes**: each consecutive pair without a changes mark for the same two dates gets
   its change set rebuilt, so a snapshot landed late also rebuilds the set after it.
3. **current**: the newest snapshot's eligible rows are published when not yet marked.

Every write replaces only its own folder and is followed by a ledger mark, so a refresh
stopped at any point is resumed by running it again: a write without a mark is simply
redone. Only the list of pending items (a few per new snapshot) reaches the driver. All
pending pairs are compared in one distributed job that reads just the snapshots it needs.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.operators.changes import change_rows, history_pairs, snapshot_keys
from rollcall.operators.current import current_view
from rollcall.plans.ledger import Ledger, done_marks, live_marks, pending_outputs
from rollcall.plans.publish import change_set_path, read_changes, read_current, write_change_sets, write_current
from rollcall.schema import CHANGE_SCHEMA, HISTORY_SCHEMA, SOURCE_COLUMNS, further_columns
from rollcall.session import file_count, path_exists
from rollcall.sources.catalog import valid_snapshots
from rollcall.sources.landed import parse_lines, unknown_columns

BUILT_SCHEMA = "kind string, for_date date, prev_date date, row_count bigint"


class RefreshStopped(RuntimeError):
    """Raised by a ``on_written`` hook to stop a refresh between a write and its mark."""


def _all_columns(marks: list) -> list[str]:
    """The further columns of some outputs, in the order in which they first appeared."""
    return list(dict.fromkeys(c for mark in marks for c in mark["further"] or []))


def new_build(root: str) -> str:
    return f"{root}/build={uuid.uuid4().hex[:12]}"


class RegisterWarehouse:
    """Folders of one warehouse: staged history, quarantine, change table, current, ledger.

    Readers open what the ledger names, so an output is visible from its mark on, as a whole.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.staged = f"{self.root}/staged"
        self.quarantine = f"{self.root}/quarantine"
        self.changes = f"{self.root}/changes"
        self.current_root = f"{self.root}/current"
        self.keys = f"{self.root}/keys"
        self.ledger = Ledger(spark, f"{self.root}/ledger")

    def staged_history(self) -> DataFrame | None:
        """All staged snapshots with every column that any of them brought, or None."""
        marks = self.ledger.outputs("staged")
        if not marks:
            return None
        further = _all_columns(marks)
        schema = T.StructType([*HISTORY_SCHEMA, *(T.StructField(c, T.StringType()) for c in further)])
        reader = self.spark.read.schema(schema).option("basePath", self.staged)
        return reader.parquet(*(m["location"] for m in marks)).select(*schema.names)

    def whole_history(self, base_history: DataFrame) -> DataFrame:
        """``base_history`` and the staged snapshots; a column that some lack is null there."""
        staged = self.staged_history()
        return base_history if staged is None else base_history.unionByName(staged, allowMissingColumns=True)

    def read_changes(self, dates: list[dt.date] | None = None) -> DataFrame:
        """The published change rows, of some ``dates`` only if they are given. No other date's
        folders are opened."""
        marks = [m for m in self.ledger.outputs("changes") if dates is None or m["for_date"] in dates]
        if not marks:
            return self.spark.createDataFrame([], CHANGE_SCHEMA)
        folders = [change_set_path(m["location"], m["for_date"]) for m in marks]
        return read_changes(self.spark, self.changes, _all_columns(marks), folders)

    def read_current(self, for_date: dt.date | None = None) -> DataFrame | None:
        """The current register published for a date, or the newest, with every column; None if
        there is none."""
        marks = [m for m in self.ledger.outputs("current") if for_date in (None, m["for_date"])]
        return read_current(self.spark, marks[-1]["location"], marks[-1]["further"]) if marks else None

    def known_keys(self, history: DataFrame, dates: list[dt.date]) -> DataFrame:
        """The :func:`snapshot_keys` of ``dates``. Each snapshot's are taken from ``history`` once
        and kept, so that comparing the next snapshot with it need not read its rows again."""
        kept = {m["for_date"]: m["location"] for m in self.ledger.outputs("keys")}
        missing = sorted(set(dates) - set(kept))
        if missing:
            build = new_build(self.keys)
            keys = snapshot_keys(history.filter(F.col("snapshot_date").isin(missing)))
            keys.write.option("compression", "zstd").partitionBy("snapshot_date").parquet(build)
            written = self.spark.read.parquet(build).select("snapshot_date").distinct().collect()
            for d in sorted(r[0] for r in written):
                kept[d] = f"{build}/snapshot_date={d}"
                self.ledger.append("keys", d, None, 1, None, kept[d])
        folders = [kept[d] for d in dates if d in kept]
        schema = "snapshot_date date, ncid string, county_id bigint, precinct_abbrv string, copies bigint"
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.keys)
        return reader.parquet(*folders).drop("build")

    def current_location(self, for_date: dt.date | None = None) -> str | None:
        """Folder of the current register published for a date, or of the newest."""
        marks = [m for m in self.ledger.outputs("current") if for_date in (None, m["for_date"])]
        return marks[-1]["location"] if marks else None


def stage_snapshot(lines: DataFrame, snapshot_date, staged_root: str, quarantine_root: str):
    """Parse one landed file leniently and store it as a staged snapshot.

    Returns ``(files, rows, further)`` of the staged folder; ``further`` names its columns beyond
    the known ones. Malformed lines are written, raw, to the quarantine with their line number and
    reason.
    """
    spark = lines.sparkSession
    further = unknown_columns(lines)
    # Parsed once for both writes; the cache can always be recomputed from the lines.
    parsed = parse_lines(lines, further).persist()
    try:
        good = parsed.filter(F.col("reason").isNull()).select(*SOURCE_COLUMNS, *further)
        path = f"{staged_root}/snapshot_date={snapshot_date}"
        good.write.mode("overwrite").option("compression", "zstd").parquet(path)
        bad = parsed.filter(F.col("reason").isNotNull()).select(
            "dir_name", "line_no", "line", "reason"
        )
        bad.write.mode("overwrite").parquet(f"{quarantine_root}/snapshot_date={snapshot_date}")
    finally:
        parsed.unpersist()
    return file_count(spark, path), spark.read.parquet(path).count(), further


class RegisterRefresh:
    """One refresh over input tables and a warehouse folder.

    ``base_history`` is the already staged history (a table of snapshots), ``landed`` the raw
    landed lines, ``catalog`` the landing catalog and ``marks`` the marks found in the
    warehouse before its first run (used to seed the ledger).
    """

    def __init__(
        self,
        warehouse: RegisterWarehouse,
        base_history: DataFrame,
        landed: DataFrame,
        catalog: DataFrame,
        marks: DataFrame | None = None,
        on_written: Callable[[str, dt.date, dt.date | None], None] | None = None,
    ):
        self.wh = warehouse
        self.spark = warehouse.spark
        self.base_history = base_history
        self.landed = landed
        self.catalog = catalog
        self.on_written = on_written
        if marks is not None and not path_exists(self.spark, self.wh.ledger.path):
            self.wh.ledger.seed(marks)

    def history(self) -> DataFrame:
        return self.wh.whole_history(self.base_history)

    def _written(self, kind, for_date, prev_date):
        if self.on_written is not None:
            self.on_written(kind, for_date, prev_date)

    def run_staging(self, snapshots: DataFrame | None = None) -> DataFrame:
        """Stage pending landed snapshots only; one row per snapshot staged."""
        snapshots = snapshots if snapshots is not None else valid_snapshots(self.catalog)
        dir_of = {r["snapshot_date"]: r["dir_name"] for r in snapshots.collect()}
        return self.spark.createDataFrame(self._stage(dir_of), BUILT_SCHEMA)

    def _stage(self, dir_of) -> list[tuple]:
        """Stage each landed snapshot that the history lacks. Marks count only for snapshots
        that were written to this warehouse; any other mark says nothing about the rows."""
        built = []
        staged_dates = {
            r[0] for r in self.base_history.select("snapshot_date").distinct().collect()
        }
        marks = live_marks(self.wh.ledger.read()).filter(F.col("kind") == "staged")
        own = marks.filter(F.col("location").isNotNull()).select("for_date").distinct()
        staged_dates |= {r[0] for r in own.collect()}
        landed_dirs = {r[0] for r in self.landed.select("dir_name").distinct().collect()}
        for d, name in sorted(dir_of.items()):
            if d in staged_dates or name not in landed_dirs:
                continue
            files, rows, further = stage_snapshot(
                self.landed.filter(F.col("dir_name") == name), d, self.wh.staged, self.wh.quarantine
            )
            self._written("staged", d, None)
            self.wh.ledger.append("staged", d, None, files, rows, f"{self.wh.staged}/snapshot_date={d}", further)
            built.append(("staged", d, None, rows))

        return built

    def run(self, snapshots: DataFrame | None = None) -> DataFrame:
        """Build every pending output; returns one row per item built."""
        snapshots = snapshots if snapshots is not None else valid_snapshots(self.catalog)
        pending = pending_outputs(snapshots, self.wh.ledger.read()).collect()
        dir_of = {r["snapshot_date"]: r["dir_name"] for r in snapshots.collect()}
        built = []

        built.extend(self._stage(dir_of))

        history = self.history()
        available = {r[0] for r in history.select("snapshot_date").distinct().collect()}
        pairs = [(p["for_date"], p["prev_date"]) for p in pending if p["kind"] == "changes"]
        pairs = sorted(pair for pair in pairs if available.issuperset(pair))
        for d, prev, *output in _write_pairs(history, pairs, self.wh):
            self._written("changes", d, prev)
            self.wh.ledger.append("changes", d, prev, *output)
            rows = output[1]
            built.append(("changes", d, prev, rows))

        for item in (p for p in pending if p["kind"] == "current"):
            d = item["for_date"]
            if d not in available:
                continue
            location = f"{self.wh.current_root}/{d}"
            rows_of_date = history.filter(F.col("snapshot_date") == F.lit(d))
            files, rows = write_current(current_view(rows_of_date), location)
            self._written("current", d, None)
            self.wh.ledger.append("current", d, None, files, rows, location, further_columns(history))
            built.append(("current", d, None, rows))

        return self.spark.createDataFrame(built, BUILT_SCHEMA)

    def run_until_done(self) -> list[DataFrame]:
        """Run again after an interruption until a run builds nothing."""
        results = []
        while True:
            try:
                out = self.run()
            except RefreshStopped:
                continue
            results.append(out)
            if out.isEmpty():
                return results


def _write_pairs(history: DataFrame, pairs: list[tuple], warehouse: RegisterWarehouse) -> list[tuple]:
    """Compare and write the (newer, older) ``pairs`` as one build; returns ``(newer, older, files,
    rows, location, further columns)`` for the ledger."""
    if not pairs:
        return []
    table = warehouse.spark.createDataFrame(pairs, "snapshot_date date, prev_date date")
    known = warehouse.known_keys(history, [prev for _, prev in pairs])
    build = new_build(warehouse.changes)
    written = write_change_sets(change_rows(history, table, known), build, [d for d, _ in pairs])
    return [(d, prev, *written[d], build, further_columns(history)) for d, prev in pairs]


def publish_pending_changes(history: DataFrame, warehouse: RegisterWarehouse) -> DataFrame:
    """Write the change set of every consecutive pair of ``history`` that lacks a changes
    mark for the same two dates; returns the rows written, read back."""
    spark = warehouse.spark
    done = done_marks(warehouse.ledger.read()).filter(F.col("kind") == "changes")
    pending = (
        history_pairs(history)
        .select(F.col("snapshot_date").alias("for_date"), "prev_date")
        .join(F.broadcast(done.select("for_date", "prev_date")), ["for_date", "prev_date"], "left_anti")
        .orderBy("for_date")
        .collect()
    )
    if not pending:
        return spark.createDataFrame([], CHANGE_SCHEMA)
    for output in _write_pairs(history, [tuple(p) for p in pending], warehouse):
        warehouse.ledger.append("changes", *output)
    return warehouse.read_changes([p["for_date"] for p in pending])


def publish_latest_current(history: DataFrame, warehouse: RegisterWarehouse) -> DataFrame:
    """Publish the current register of the newest snapshot of ``history`` unless the ledger
    names a folder that holds it; returns the published table read back."""
    newest = history.agg(F.max("snapshot_date")).collect()[0][0]
    if warehouse.current_location(newest) is None:
        location = f"{warehouse.current_root}/{newest}"
        rows = history.filter(F.col("snapshot_date") == F.lit(newest))
        files, n = write_current(current_view(rows), location)
        warehouse.ledger.append("current", newest, None, files, n, location, further_columns(history))
    return warehouse.read_current(newest)
