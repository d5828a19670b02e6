"""Ready-to-run jobs over a warehouse directory of register tables.

Each job takes a ``SparkSession`` and the directory holding the tables (``register_rows``,
``landed_lines``, ``snapshot_catalog``, ``build_marks``, ``stats_requests``,
``extract_requests``, one Parquet file or folder each) and returns a DataFrame. Jobs that
publish or export write into a fresh folder under the session's shared checkpoint folder and
return what they wrote.

Where a report is about "a" county or precinct and none is given, the job picks the busiest
one from the data (most current rows, or most change rows for change reports), which is
what an operator looks at first.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import changes as ch
from rollcall.operators import balance as ba
from rollcall.operators import clusters as cl
from rollcall.operators import current as cur
from rollcall.operators import estimates as es
from rollcall.operators import fields as fl
from rollcall.operators import forecast as fc
from rollcall.operators import linkage as lk
from rollcall.operators import pages as pg
from rollcall.operators import propensity as pr
from rollcall.operators import quality as qa
from rollcall.operators import reports as rp
from rollcall.operators import requests as rq
from rollcall.operators import returns as rt
from rollcall.operators import reviews as rv
from rollcall.operators import turfs as tf
from rollcall.operators import versions as vs
from rollcall.plans import archived as ar
from rollcall.plans import downloads as dl
from rollcall.plans import ledger as lg
from rollcall.plans import publish as pb
from rollcall.plans import extracts as ex
from rollcall.plans import refresh as rf
from rollcall.plans import withdraw as wd
from rollcall.sources import archives as az
from rollcall.sources import catalog as cat
from rollcall.sources import landed as ld
from rollcall.schema import CHANGE_COLUMNS, CHANGE_SCHEMA, CURRENT_COLUMNS, NEWER_COLUMNS, SOURCE_COLUMNS, further_columns
from rollcall.session import new_run_dir, saved
from rollcall.sources.tables import latest_snapshot, load_history, load_table, table_path
from rollcall.streaming import arrivals as st

log = logging.getLogger(__name__)


def _history(spark, root):
    return load_history(spark, root)


def _current(spark, root, warehouse=None):
    """The current register: published in ``warehouse`` if one is given, else from the history."""
    published = rf.RegisterWarehouse(spark, warehouse).read_current() if warehouse else None
    return cur.current_view(_history(spark, root)) if published is None else published


def _changes(spark, root, warehouse=None):
    """All change rows: published in ``warehouse`` if one is given, else from the history."""
    if warehouse:
        return rf.RegisterWarehouse(spark, warehouse).read_changes()
    return delta_history(spark, root)


def _top(df: DataFrame, key: str):
    """The most frequent value of ``key`` (ties broken by the smallest value)."""
    row = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .orderBy(F.col("count").desc(), F.col(key).asc())
        .limit(1)
        .collect()
    )
    if not row:
        raise ValueError(f"no {key} to choose from")
    return row[0][key]


def busiest_county(current: DataFrame) -> int:
    """The county with the most rows."""
    return _top(current, "county_id")


def busiest_precinct(rows: DataFrame, county_id: int) -> str:
    """The precinct of ``county_id`` with the most rows."""
    return _top(rows.filter(F.col("county_id") == county_id), "precinct_abbrv")


def _latest_pair(history: DataFrame):
    pair = ch.history_pairs(history).orderBy(F.col("snapshot_date").desc()).limit(1).collect()
    if not pair:
        raise ValueError("the history needs two snapshots")
    return pair[0]["snapshot_date"], pair[0]["prev_date"]


# --- change rows -------------------------------------------------------------------------


def snapshot_delta(spark: SparkSession, root: str, new_date=None, old_date=None) -> DataFrame:
    """Change rows between two snapshots (default: the newest and the one before it)."""
    history = _history(spark, root)
    if new_date is None or old_date is None:
        new_date, old_date = _latest_pair(history)
    return ch.snapshot_delta(history, new_date, old_date)


def delta_history(spark: SparkSession, root: str) -> DataFrame:
    """Change rows of every consecutive pair of snapshots in the staged history."""
    return ch.delta_history(_history(spark, root))


def quick_diff(
    spark: SparkSession, root: str, old_date="2024-01-27", new_date="2024-02-03"
) -> DataFrame:
    """Ad-hoc diff of two snapshots (the defaults are an example pair one week apart)."""
    return ch.quick_diff(_history(spark, root), old_date, new_date)


def diff_counts(
    spark: SparkSession, root: str, old_date="2024-01-27", new_date="2024-02-03"
) -> DataFrame:
    """Row counts of two snapshots and of their ad-hoc diff."""
    return ch.diff_counts(_history(spark, root), old_date, new_date)


def change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Change rows by date, county and change type over the whole history."""
    return ch.change_summary(delta_history(spark, root))


def removed_registrations(spark: SparkSession, root: str) -> DataFrame:
    """People eligible in one snapshot with no eligible row in the next, per pair."""
    return ch.removed_registrations(_history(spark, root))


def county_flows(spark: SparkSession, root: str) -> DataFrame:
    """Moves between counties, origin to destination, counted per snapshot date."""
    return ch.county_flows(_history(spark, root))


def party_switches(spark: SparkSession, root: str) -> DataFrame:
    """Party changes of people present in consecutive snapshots, per date and county."""
    return ch.party_switches(_history(spark, root))


def reactivations(spark: SparkSession, root: str) -> DataFrame:
    """New registrations of people who were listed, but not eligible, in the previous snapshot."""
    return ch.reactivations(_history(spark, root))


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How registration statuses change between consecutive snapshots, equal ones included."""
    return ch.status_transitions(_history(spark, root))


def address_changes_in_place(spark: SparkSession, root: str) -> DataFrame:
    """Address changes that kept county and precinct, which make no change row."""
    return ch.address_changes_in_place(_history(spark, root))


def precinct_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Precincts that appear or vanish between consecutive snapshots."""
    return ch.precinct_turnover(_history(spark, root))


def redrawn_precincts(spark: SparkSession, root: str) -> DataFrame:
    """Precinct changes within a county, with how many people kept their address."""
    return ch.redrawn_precincts(_history(spark, root))


# --- current register --------------------------------------------------------------------


def latest_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the newest staged snapshot, unfiltered."""
    return latest_snapshot(_history(spark, root))


def current_view(spark: SparkSession, root: str) -> DataFrame:
    """The current register: eligible rows of the newest snapshot with their street name."""
    return _current(spark, root)


def segment_view(spark: SparkSession, root: str) -> DataFrame:
    """The five demographic dimensions of every current row."""
    return cur.segment_view(_current(spark, root))


def list_counties(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Counties of the current register with their names, ordered by name."""
    return cur.list_counties(_current(spark, root, warehouse))


def list_precincts(
    spark: SparkSession, root: str, county_id=None, warehouse: str | None = None
) -> DataFrame:
    """Precincts of one county (default: the busiest) with their descriptions."""
    current = _current(spark, root, warehouse)
    county_id = busiest_county(current) if county_id is None else county_id
    return cur.list_precincts(current, county_id)


def party_domain(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Party codes present in the current register."""
    return cur.party_domain(_current(spark, root, warehouse))


def code_labels(spark: SparkSession, root: str) -> DataFrame:
    """Race and ethnicity code pairs of the current register with labels and counts."""
    return cur.code_labels(_current(spark, root))


def domain_violations(spark: SparkSession, root: str) -> DataFrame:
    """Dimension values of the current register outside their code sets."""
    return cur.domain_violations(cur.segment_view(_current(spark, root)))


def address_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Per county: current addresses missing, without a street, or parsed."""
    return cur.address_parse_failures(_current(spark, root))


def precinct_code_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Precinct codes of one county that a careless reader would merge."""
    return cur.precinct_code_collisions(_current(spark, root))


def precinct_walk_list(
    spark: SparkSession, root: str, county_id=None, precinct_id=None
) -> DataFrame:
    """One precinct's current voters in street order, for canvassing."""
    current = _current(spark, root)
    county_id = busiest_county(current) if county_id is None else county_id
    precinct_id = busiest_precinct(current, county_id) if precinct_id is None else precinct_id
    return cur.precinct_walk_list(current, county_id, precinct_id)


# --- reports -----------------------------------------------------------------------------


# Reports that take a ``warehouse`` read its published tables and compare no snapshots.


def county_delta_days(
    spark: SparkSession, root: str, county_id=None, warehouse: str | None = None
) -> DataFrame:
    """Change rows per date for one county (default: the busiest)."""
    changes = _changes(spark, root, warehouse)
    county_id = busiest_county(_current(spark, root, warehouse)) if county_id is None else county_id
    return rp.county_delta_days(changes, county_id)


def precinct_delta_days(
    spark: SparkSession, root: str, county_id=None, precinct_id=None, warehouse: str | None = None
) -> DataFrame:
    """Change rows per date for one precinct (default: the busiest of the busiest county)."""
    changes = _changes(spark, root, warehouse)
    county_id = busiest_county(_current(spark, root, warehouse)) if county_id is None else county_id
    precinct_id = busiest_precinct(changes, county_id) if precinct_id is None else precinct_id
    return rp.precinct_delta_days(changes, county_id, precinct_id)


def precinct_stats(
    spark: SparkSession, root: str, county_id=None, precinct_id=None, aggs=None,
    warehouse: str | None = None, **filters
) -> DataFrame:
    """Cross-tab of one precinct by chosen dimensions, with optional equality filters."""
    current = _current(spark, root, warehouse)
    county_id = busiest_county(current) if county_id is None else county_id
    precinct_id = busiest_precinct(current, county_id) if precinct_id is None else precinct_id
    return rp.precinct_stats(cur.segment_view(current), county_id, precinct_id, aggs, **filters)


def stats_json_records(
    spark: SparkSession, root: str, county_id=None, precinct_id=None, aggs=None,
    warehouse: str | None = None, **filters
) -> DataFrame:
    """The precinct cross-tab as compact JSON records without null fields."""
    stats = precinct_stats(spark, root, county_id, precinct_id, aggs, warehouse, **filters)
    return rp.stats_json(stats, rp.check_dimensions(aggs))


def all_precinct_stats(spark: SparkSession, root: str) -> DataFrame:
    """Cross-tab of every precinct by all five dimensions at once."""
    return rp.all_precinct_stats(cur.segment_view(_current(spark, root)))


def precinct_change_rates(spark: SparkSession, root: str) -> DataFrame:
    """Change rows of each precinct and date against its eligible size that day."""
    history = _history(spark, root)
    return rp.precinct_change_rates(ch.delta_history(history), history)


def cohort_trends(spark: SparkSession, root: str) -> DataFrame:
    """Eligible voters per snapshot, county and generation."""
    return rp.cohort_trends(_history(spark, root))


def new_registration_profile(spark: SparkSession, root: str) -> DataFrame:
    """New registrations per date, county and generation."""
    return rp.new_registration_profile(delta_history(spark, root))


def change_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """County-dates whose change count is unusual against the county's own history."""
    history = _history(spark, root)
    return rp.change_volume_anomalies(ch.delta_history(history), _delta_dates(history))


# --- validation --------------------------------------------------------------------------


def snapshot_profile(spark: SparkSession, root: str) -> DataFrame:
    """Sizes, eligibility and common defects of every staged snapshot."""
    return qa.snapshot_profile(_history(spark, root))


def duplicate_ncids(spark: SparkSession, root: str) -> DataFrame:
    """Person keys listed more than once within one snapshot."""
    return qa.duplicate_ncids(_history(spark, root))


def county_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Counties spelled more than one way within a snapshot."""
    return qa.county_name_conflicts(_history(spark, root))


def canvass_turfs(spark: SparkSession, root: str, max_voters: int = 20) -> DataFrame:
    """Every address of the current register with the walking turf it belongs to."""
    return tf.canvass_turfs(_current(spark, root), max_voters)


def field_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change to any field of a person's registration, with old and new values."""
    return fl.field_changes(_history(spark, root))


def precinct_balance(spark: SparkSession, root: str) -> DataFrame:
    """How each precinct's electorate came about from that of the snapshot before."""
    return ba.precinct_balance(_history(spark, root))


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Register rows delivered more than once, identical in every column."""
    return qa.exact_duplicate_rows(_history(spark, root))


def voter_timelines(spark: SparkSession, root: str) -> DataFrame:
    """Each person's presence, eligibility, counties and gaps across the history."""
    return qa.voter_timelines(_history(spark, root))


# --- landing area ------------------------------------------------------------------------


def snapshot_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Usable landing directories with their stripped version tags."""
    return cat.valid_snapshots(load_table(spark, root, "snapshot_catalog")).select(
        "snapshot_date", "tag"
    )


def changed_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots the download guard admits: the tag differs from the last admitted one."""
    return cat.changed_snapshots(cat.valid_snapshots(load_table(spark, root, "snapshot_catalog")))


def snapshot_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each usable snapshot with the previous usable one."""
    return cat.snapshot_pairs(cat.valid_snapshots(load_table(spark, root, "snapshot_catalog")))


def decode_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line decoded from Windows-1252, flagged when a byte is unassigned."""
    return ld.decode_lines(load_table(spark, root, "landed_lines"))


def scan_tsv_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every well-formed landed line; malformed lines are skipped."""
    return ld.read_lenient(load_table(spark, root, "landed_lines"))


def scan_tsv_strict(spark: SparkSession, root: str, dir_name=None) -> DataFrame:
    """Strict read of one landed file (default: the newest); fails on any malformed line."""
    lines = load_table(spark, root, "landed_lines")
    if dir_name is None:
        dir_name = lines.agg(F.max("dir_name")).collect()[0][0]
    return ld.read_strict(lines, dir_name)


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines that cannot be read, with their file, line number and reason."""
    return ld.quarantine(load_table(spark, root, "landed_lines"))


def header_drift_check(spark: SparkSession, root: str) -> DataFrame:
    """Each landed header against the known column layout: moved, unknown, missing."""
    return ld.header_drift(load_table(spark, root, "landed_lines"))


def scan_zip_member(spark: SparkSession, root: str, member: str | None = ar.MEMBER) -> DataFrame:
    """Raw lines of one member, or of every member (``None``), of all landed zip archives;
    archives that cannot be read have a row that names the problem."""
    archives = load_table(spark, root, "landed_archives")
    named = archives.withColumn("dir_name", F.concat_ws("/", "dir_name", "archive_id"))
    return az.archive_lines(named, member)


# --- publishing and refresh --------------------------------------------------------------


def _warehouse(spark: SparkSession, label: str, warehouse: str | None) -> rf.RegisterWarehouse:
    return rf.RegisterWarehouse(spark, warehouse or new_run_dir(spark, label))


def _refresh(spark, root, wh, on_written=None, seed=True) -> rf.RegisterRefresh:
    """A refresh of the tables in ``root`` into warehouse ``wh``; ``seed`` starts its ledger
    from the marks found in the existing warehouse (``build_marks``)."""
    return rf.RegisterRefresh(
        wh,
        base_history=_history(spark, root),
        landed=load_table(spark, root, "landed_lines"),
        catalog=load_table(spark, root, "snapshot_catalog"),
        marks=load_table(spark, root, "build_marks") if seed else None,
        on_written=on_written,
    )


def pending_outputs(spark: SparkSession, root: str) -> DataFrame:
    """What a restarted refresh must still build, from the catalog and the existing marks."""
    snapshots = cat.valid_snapshots(load_table(spark, root, "snapshot_catalog"))
    return lg.pending_outputs(snapshots, lg.as_marks(load_table(spark, root, "build_marks")))


def refresh_register(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Incremental refresh into ``warehouse`` (default: a fresh folder); one row per item built."""
    return _refresh(spark, root, _warehouse(spark, "refresh", warehouse)).run()


def refresh_after_stop(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """A refresh stopped right after its first write (before the mark), then resumed until it
    builds nothing; returns the change table these runs published."""
    wh = _warehouse(spark, "refresh-resume", warehouse)
    state = {"stopped": False}

    def stop_once(kind, for_date, prev_date):
        if not state["stopped"]:
            state["stopped"] = True
            raise rf.RefreshStopped(f"stopped after writing {kind} {for_date}")

    refresh = _refresh(spark, root, wh, on_written=stop_once)
    refresh.run_until_done()
    return wh.read_changes()


def stage_landed_snapshots(
    spark: SparkSession, root: str, warehouse: str | None = None
) -> DataFrame:
    """Stage every landed file of a usable snapshot not yet in the history; returns the rows
    added to the staged history (malformed lines go to the quarantine)."""
    wh = _warehouse(spark, "stage", warehouse)
    refresh = _refresh(spark, root, wh)
    snapshots = cat.valid_snapshots(load_table(spark, root, "snapshot_catalog"))
    staged_before = refresh.history().select("snapshot_date").distinct()
    refresh.run_staging(snapshots)
    staged = wh.staged_history()
    if staged is None:
        from rollcall.schema import HISTORY_SCHEMA

        return spark.createDataFrame([], HISTORY_SCHEMA)
    return staged.join(F.broadcast(staged_before), "snapshot_date", "left_anti")


def publish_changes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write the change set of every pair of the staged history that lacks a mark."""
    wh = _warehouse(spark, "changes", warehouse)
    if not wh.ledger.read().take(1):
        wh.ledger.seed(load_table(spark, root, "build_marks"))
    return rf.publish_pending_changes(_history(spark, root), wh)


def publish_current(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Publish the current register by county and precinct; returns it read back."""
    wh = _warehouse(spark, "current", warehouse)
    if not wh.ledger.read().take(1):
        wh.ledger.seed(load_table(spark, root, "build_marks"))
    return rf.publish_latest_current(_history(spark, root), wh).select(*CURRENT_COLUMNS)


def reload_published_current(
    spark: SparkSession, root: str, warehouse: str | None = None
) -> DataFrame:
    """Write the current register partitioned by county and precinct and read it back."""
    location = (warehouse or new_run_dir(spark, "current")) + "/current"
    pb.write_current(_current(spark, root), location)
    return pb.read_current(spark, location)


def withdraw_snapshot(
    spark: SparkSession, root: str, withdrawn_date="2024-02-14", warehouse: str | None = None
) -> DataFrame:
    """Take a faulty snapshot back and repair what was published from it; returns the change
    table. Without a ``warehouse``, the history is first staged and published into a new one."""
    wh = _warehouse(spark, "withdraw", warehouse)
    if warehouse is None:
        history = wd.stage_history(_history(spark, root), wh)
        rf.publish_pending_changes(history, wh)
        rf.publish_latest_current(history, wh)
    wd.withdraw_snapshot(wh, withdrawn_date)
    return wh.read_changes()


def report_pages(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Every answer of the report service as JSON, from the published tables of ``warehouse``
    (by default the history is first published into a new one)."""
    wh = _warehouse(spark, "pages", warehouse)
    if warehouse is None:
        history = _history(spark, root)
        rf.publish_pending_changes(history, wh)
        rf.publish_latest_current(history, wh)
    return pg.report_pages(wh.read_current(), wh.read_changes())


def refresh_from_archives(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Refresh from deliveries still in zip archives, keeping every column they bring; returns
    the published change rows of the archived dates."""
    archives = load_table(spark, root, "landed_archives")
    return ar.refresh_from_archives(archives, _history(spark, root), _warehouse(spark, "archives", warehouse))


def _deliveries(spark: SparkSession, root: str) -> list[DataFrame]:
    """Landed files, their catalog, archives and the staged history."""
    tables = [load_table(spark, root, n) for n in ("landed_lines", "snapshot_catalog", "landed_archives")]
    return [*tables, _history(spark, root)]


def _refresh_from_deliveries(spark: SparkSession, root: str, wh: rf.RegisterWarehouse) -> None:
    ar.refresh_from_deliveries(*_deliveries(spark, root), wh)


def refresh_all_deliveries(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Bring the published tables up to date from every delivery, unzipped or zipped; returns the
    change table with the known columns and those of newer deliveries."""
    wh = _warehouse(spark, "deliveries", warehouse)
    _refresh_from_deliveries(spark, root, wh)
    changes = wh.read_changes()
    newer = [F.col(c) if c in changes.columns else F.lit(None).cast("string").alias(c) for c in NEWER_COLUMNS]
    return changes.select(*SOURCE_COLUMNS, *newer, *CHANGE_COLUMNS[len(SOURCE_COLUMNS) :])


def county_downloads(
    spark: SparkSession, root: str, warehouse: str | None = None, out: str | None = None
) -> DataFrame:
    """The CSV files of every county, from the published tables of ``warehouse`` (by default all
    deliveries are first published into a new one); returns the records of all files."""
    wh = _warehouse(spark, "downloads", warehouse)
    if warehouse is None:
        _refresh_from_deliveries(spark, root, wh)
    return dl.write_county_downloads(wh, f"{out or new_run_dir(spark, 'county-files')}/downloads")


def register_versions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All snapshots compacted into a table of versions, from which
    ``operators.versions.restore_snapshot`` gives back any of them."""
    path = f"{out or new_run_dir(spark, 'versions')}/versions"
    vs.register_versions(_history(spark, root)).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


# --- extracts and request batches --------------------------------------------------------


def _materialized_changes(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Change rows of the whole history written once to ``folder`` and read back, so that
    several consumers share one computation and each reads only the dates it needs."""
    path, changes = f"{folder}/changes", delta_history(spark, root)
    changes.write.mode("overwrite").partitionBy("delta_date").parquet(path)
    return spark.read.schema(changes.schema).parquet(path).select(*changes.columns)


def export_changes_csv(
    spark: SparkSession, root: str, delta_date=None, county_id=None, precinct_id=None,
    columns=None, out: str | None = None, warehouse: str | None = None,
) -> DataFrame:
    """CSV extract of one date's change rows of a county or precinct.

    With a ``warehouse``, the extract reads the published change set of that date and no other;
    otherwise the set is computed and stored first. Only the county's part is read. Any delivered
    column may be named. Defaults: the newest change date, the busiest county, the whole county, the
    default columns.
    """
    folder = out or new_run_dir(spark, "extract-changes")
    history = None if warehouse else _history(spark, root)
    if delta_date is None:
        published = rf.RegisterWarehouse(spark, warehouse).ledger.outputs("changes") if warehouse else []
        delta_date = published[-1]["for_date"] if warehouse else _latest_pair(history)[0]
    day = ch._as_date(delta_date)
    if county_id is None:
        county_id = busiest_county(_current(spark, root, warehouse))
    if warehouse:
        table = rf.RegisterWarehouse(spark, warehouse).read_changes([day])
    else:
        ex.check_columns("changes", columns, further_columns(history))
        pair = ch.history_pairs(history).filter(F.col("snapshot_date") == F.lit(day)).collect()
        table = spark.createDataFrame([], CHANGE_SCHEMA)
        if pair:
            further = further_columns(history)
            pb.write_change_set(ch.snapshot_delta(history, day, pair[0]["prev_date"]), f"{folder}/changes", day)
            table = pb.read_changes(spark, f"{folder}/changes", further)
    path = f"{folder}/extract.csv"
    return ex.export_changes(table, path, delta_date, county_id, precinct_id, columns)


def export_current_csv(
    spark: SparkSession, root: str, county_id=None, precinct_id=None, columns=None,
    out: str | None = None, warehouse: str | None = None,
) -> DataFrame:
    """CSV extract of the current rows of a county or precinct.

    With a ``warehouse``, the extract reads the published current register named by its
    ledger (county partitions only); otherwise it reads the newest snapshot directly, with
    the county filter pushed into the scan. Defaults: the busiest county, whole county.
    """
    folder = out or new_run_dir(spark, "extract-current")
    table = _current(spark, root, warehouse)
    if county_id is None:
        county_id = busiest_county(table)
    return ex.export_current(table, f"{folder}/extract.csv", county_id, precinct_id, columns)


def export_columns(spark: SparkSession, root: str) -> DataFrame:
    """Selectable columns of each extract kind, in default order, read from the register's
    own schema: ``kind, position, column_name, in_default``."""
    from rollcall.schema import FLAG_COLUMNS, extract_columns

    source = [c for c in load_table(spark, root, "register_rows").columns if c != "snapshot_date"]
    rows = []
    for kind in ("current", "changes"):
        cols = extract_columns(kind, source)
        names = cols + (FLAG_COLUMNS if kind == "changes" else [])
        rows += [(kind, i + 1, c, c in cols) for i, c in enumerate(names)]
    return spark.createDataFrame(
        rows, "kind string, position int, column_name string, in_default boolean"
    )


def batch_extracts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Answer every extract request: validate it, write its headed CSV under
    ``out/request_id=N/`` and report its row count."""
    folder = out or new_run_dir(spark, "extract-batch")
    requests = load_table(spark, root, "extract_requests")
    changes = _materialized_changes(spark, root, folder)
    current = _current(spark, root)
    ex.write_request_csvs(requests, changes, current, f"{folder}/extracts")
    return rq.extract_counts(requests, changes, current)


def batch_stats_requests(spark: SparkSession, root: str) -> DataFrame:
    """Answer every cross-tab request in one job, rejecting invalid ones."""
    requests = load_table(spark, root, "stats_requests")
    return rq.batch_stats(requests, cur.segment_view(_current(spark, root)))


# --- on arrival --------------------------------------------------------------------------


def refresh_on_arrival(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Refresh on every batch of landing directories read from the catalog as a stream;
    returns the change table published once all listed directories were seen.

    The stream publishes into its own new warehouse, so its change table holds every
    consecutive pair of the catalog."""
    wh = _warehouse(spark, "arrival", warehouse)
    refresh = _refresh(spark, root, wh, seed=False)
    st.refresh_on_arrival(spark, table_path(root, "snapshot_catalog"), refresh)
    return wh.read_changes()


def landed_line_monitor(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Validate landed lines as they arrive; good and malformed line counts per file."""
    state = state or new_run_dir(spark, "line-monitor")
    return st.monitor_landed_lines(spark, table_path(root, "landed_lines"), state)


def running_change_counts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Per-county change counts kept up to date as staged snapshots arrive."""
    state = state or new_run_dir(spark, "running-counts")
    return st.running_change_counts(spark, table_path(root, "register_rows"), state)


def stats_request_stream(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Answer cross-tab requests as they arrive against the current register."""
    state = state or new_run_dir(spark, "stats-stream")
    segments = cur.segment_view(_current(spark, root))
    return st.answer_stats_requests(spark, table_path(root, "stats_requests"), segments, state)


def extract_request_stream(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Answer extract requests as they arrive, one headed CSV each; returns the statuses."""
    state = state or new_run_dir(spark, "extract-stream")
    changes = _materialized_changes(spark, root, state)
    return st.answer_extract_requests(
        spark, table_path(root, "extract_requests"), changes, _current(spark, root), state
    )


# --- estimates, clusters and forecasts ---------------------------------------------------


def approx_distinct_voters_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct people ever held by each county (HyperLogLog++)."""
    return es.approx_distinct_voters_by_county(_history(spark, root))


def approx_birth_year_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated birth-year quartiles of each county's current voters."""
    return es.approx_birth_year_quantiles(_current(spark, root))


def approx_top_streets(spark: SparkSession, root: str) -> DataFrame:
    """The ten streets with the most current voters in each county."""
    return es.top_streets(_current(spark, root), 10)


def shared_contact_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Current registrations linked by shared phones or addresses, as clusters."""
    return cl.shared_contact_clusters(_current(spark, root))


def _delta_dates(history: DataFrame) -> DataFrame:
    return ch.history_pairs(history).select(F.col("snapshot_date").alias("delta_date"))


def churn_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-snapshot forecast of new registrations and moves per county."""
    history = _history(spark, root)
    return fc.churn_forecast(ch.delta_history(history), ch.history_pairs(history))


# --- ad-hoc diff of landed files ---------------------------------------------------------


def _landed_history(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed landed lines as snapshots: the landing folder name is the snapshot date."""
    rows = ld.read_lenient(load_table(spark, root, "landed_lines"))
    return rows.select(
        F.try_to_date("dir_name", "yyyy-M-d").alias("snapshot_date"), *SOURCE_COLUMNS
    ).filter(F.col("snapshot_date").isNotNull())


def adhoc_landed_diff(
    spark: SparkSession, root: str, old_dir="2024-03-02", new_dir="2024-03-09",
    out: str | None = None,
) -> DataFrame:
    """Ad-hoc diff of two landed files read leniently, written as a headed CSV with its
    three row counts beside it; returns the diff rows. Defaults: the two landed files."""
    folder = out or new_run_dir(spark, "adhoc-diff")
    # The lines are parsed once; the diff and its counts read the snapshots several times.
    history = saved(_landed_history(spark, root), "landed-history")
    diff = saved(ch.quick_diff(history, old_dir, new_dir), "landed-diff")
    ex.write_csv(diff, f"{folder}/diff.csv")
    ex.write_csv(ch.diff_counts(history, old_dir, new_dir), f"{folder}/counts.csv")
    return diff


def adhoc_landed_diff_counts(
    spark: SparkSession, root: str, old_dir="2024-03-02", new_dir="2024-03-09"
) -> DataFrame:
    """Row counts of the ad-hoc landed diff: ``old_t_cnt, new_t_cnt, delta_cnt``."""
    return ch.diff_counts(_landed_history(spark, root), old_dir, new_dir)


# --- move propensity ---------------------------------------------------------------------


def move_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each current voter moves county or precinct by the next snapshot,
    from a logistic regression trained on every consecutive pair of the history."""
    history = _history(spark, root)
    return pr.move_propensity(history, ch.delta_history(history))


def move_propensity_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Held-out quality of the move model: area under the ROC curve on the newest pair for a
    model fitted on the earlier pairs, with the number of examples and moves scored."""
    history = _history(spark, root)
    examples = pr.training_examples(history, ch.delta_history(history))
    auc = pr.evaluate(examples)
    newest = examples.agg(F.max("next_date")).scalar()
    held = examples.filter(F.col("next_date") == F.lit(newest))
    return held.agg(
        F.lit(newest).alias("held_out_date"),
        F.count(F.lit(1)).alias("examples"),
        F.sum("label").cast("bigint").alias("moves"),
    ).withColumn("auc", F.lit(float(auc)))


def churn_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well the county forecast would have predicted the newest date from the earlier
    ones, next to repeating the previous date: ``measure, forecast_mae, naive_mae``."""
    history = _history(spark, root)
    return fc.backtest(ch.delta_history(history), ch.history_pairs(history))


def duplicate_person_linkage(spark: SparkSession, root: str) -> DataFrame:
    """Registrations under different keys that belong to one person, by what clerks decided about
    some pairs: over every snapshot of the register and both sides of all reviewed pairs."""
    reviewed = load_table(spark, root, "reviewed_pairs")
    decisions = rv.fit_decisions(reviewed.filter(F.col("same_person").isNotNull()))
    return lk.duplicate_person_linkage(lk.registrations(_history(spark, root), reviewed), decisions)


def returns_under_new_keys(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """New registrations, over all deliveries, of people who were listed before under another key.
    How many of each date's new keys are returns is logged."""
    reviewed = load_table(spark, root, "reviewed_pairs")
    decisions = rv.fit_decisions(reviewed.filter(F.col("same_person").isNotNull()))
    history = ar.stage_deliveries(*_deliveries(spark, root), _warehouse(spark, "returns", warehouse))
    found = saved(rt.returns_under_new_keys(history, decisions), "returns-found")
    for row in rt.returns_by_date(rt.key_listings(history), found).orderBy("delta_date").collect():
        log.info("%s: %d of %d new keys are returns", row["delta_date"], row["returns"], row["new_keys"])
    return found


# --- clerks' reviews ---------------------------------------------------------------------


def score_open_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Undecided pairs of registrations, scored by what clerks decided on other pairs. The
    quality reached on held-out decisions is logged."""
    reviewed = load_table(spark, root, "reviewed_pairs")
    log.info("held-out quality of the review scores: %.4f", rv.held_out_quality(reviewed))
    return rv.score_open_reviews(reviewed)


def open_reviews_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """How well review scores tell hidden decisions apart: ``decided, auc``."""
    reviewed = load_table(spark, root, "reviewed_pairs")
    auc = rv.held_out_quality(reviewed)
    return reviewed.agg(F.count("same_person").alias("decided")).withColumn("auc", F.lit(float(auc)))
