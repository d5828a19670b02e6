"""The landing catalog: usable directories, the download guard and snapshot pairs."""

from __future__ import annotations

import datetime as dt

from rollcall.sources import catalog

D = dt.date


def _catalog(spark, rows):
    return spark.createDataFrame(rows, "dir_name string, tag_text string, archive_name string")


def test_valid_snapshots(spark):
    rows = [
        ("2024-01-06", '"a"\n', "x.zip"), ("junk", "t", None), ("2024-02-30", "t", "x.zip"),
        ("2024-03-09.bak", "t", "x.zip"), ("2024-2-3", "  b \r\n", "x.zip"),
        ("2024-02-10", None, "x.zip"), ("2024-02-17", " \t\n", None),
        ("2024-02-03", "c", "x.zip"),
    ]
    got = sorted(tuple(r) for r in catalog.valid_snapshots(_catalog(spark, rows)).select("snapshot_date", "tag").collect())
    assert got == [(D(2024, 1, 6), '"a"'), (D(2024, 2, 3), "c")]


def test_guard_compares_with_last_admitted_only(spark):
    rows = [(f"2024-01-0{i}", tag, None) for i, tag in enumerate("AABA", start=1)]
    snaps = catalog.valid_snapshots(_catalog(spark, rows))
    got = sorted(r.snapshot_date.day for r in catalog.changed_snapshots(snaps).collect())
    assert got == [1, 3, 4]


def test_pairs_skip_unusable_directories(spark):
    rows = [("2024-01-01", "a", None), ("2024-01-05", None, None), ("2024-01-09", "b", None)]
    pairs = catalog.snapshot_pairs(catalog.valid_snapshots(_catalog(spark, rows))).collect()
    assert [(p.snapshot_date, p.prev_date) for p in pairs] == [(D(2024, 1, 9), D(2024, 1, 1))]
