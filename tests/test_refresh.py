"""Incremental refresh: reruns, interruptions and late snapshots converge to a clean build."""

from __future__ import annotations

from conftest import data_root
from rollcall import jobs
from rollcall.operators import changes
from rollcall.plans import refresh as rf
from rollcall.plans.ledger import pending_outputs
from rollcall.sources import catalog
from rollcall.sources.landed import read_lenient
from rollcall.sources.tables import load_history, load_table

ROOT = "sf0.001"


def expected_changes(spark, root, pairs):
    """Change rows of the given pairs over the staged history plus the landed files."""
    from pyspark.sql import functions as F

    history = load_history(spark, root)
    snaps = catalog.valid_snapshots(load_table(spark, root, "snapshot_catalog"))
    landed = read_lenient(load_table(spark, root, "landed_lines")).join(
        snaps.select("dir_name", "snapshot_date"), "dir_name"
    )
    full = history.unionByName(landed.select(*history.columns))
    out = None
    for p in pairs:
        part = changes.snapshot_delta(full, p[0], p[1])
        out = part if out is None else out.unionByName(part)
    return out


def test_second_run_builds_nothing(spark, scratch):
    root = data_root(ROOT)
    first = jobs.refresh_register(spark, root, scratch).collect()
    kinds = sorted({r.kind for r in first})
    assert kinds == ["changes", "current", "staged"]
    again = jobs.refresh_register(spark, root, scratch).collect()
    assert again == []


def test_stop_and_resume_equals_clean_run(spark, scratch):
    root = data_root(ROOT)
    resumed = jobs.refresh_after_stop(spark, root, scratch)
    snaps = catalog.valid_snapshots(load_table(spark, root, "snapshot_catalog"))
    marks = load_table(spark, root, "build_marks")
    from rollcall.plans.ledger import as_marks

    todo = [
        (r.for_date, r.prev_date)
        for r in pending_outputs(snaps, as_marks(marks)).filter("kind = 'changes'").collect()
    ]
    want = expected_changes(spark, root, todo)
    assert resumed.exceptAll(want).count() == 0 and want.exceptAll(resumed).count() == 0


def test_every_stop_point_converges(spark, scratch):
    root = data_root(ROOT)
    clean = jobs.refresh_after_stop(spark, root, f"{scratch}/clean")
    for stop_at in (2, 5):
        calls = {"n": 0}

        def stop(kind, for_date, prev_date):
            calls["n"] += 1
            if calls["n"] == stop_at:
                raise rf.RefreshStopped("stop")

        wh = rf.RegisterWarehouse(spark, f"{scratch}/stop{stop_at}")
        jobs._refresh(spark, root, wh, on_written=stop).run_until_done()
        got = wh.read_changes()
        assert got.exceptAll(clean).count() == 0 and clean.exceptAll(got).count() == 0


def test_late_snapshot_rebuilds_following_pair(spark, scratch):
    from pyspark.sql import functions as F

    root = data_root(ROOT)
    history = load_history(spark, root)
    dates = sorted(r[0] for r in history.select("snapshot_date").distinct().collect())
    late = dates[-2]
    early = history.filter(F.col("snapshot_date") != F.lit(late))
    wh = rf.RegisterWarehouse(spark, scratch)
    rf.publish_pending_changes(early, wh)
    rf.publish_pending_changes(history, wh)
    got = wh.read_changes()
    want = changes.delta_history(history)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
