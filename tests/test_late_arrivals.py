"""What arrives late, twice or in parts must not spoil what was published before."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from conftest import data_root
from rollcall import jobs
from rollcall.operators.changes import delta_history
from rollcall.operators.components import connected_components
from rollcall.plans import refresh as rf
from rollcall.sources import archives
from rollcall.sources.tables import load_history


def test_an_older_register_is_not_answered_with_a_newer_one(spark, scratch):
    history = load_history(spark, data_root("sf0.001"))
    dates = sorted(r[0] for r in history.select("snapshot_date").distinct().collect())
    older = history.filter(F.col("snapshot_date") <= dates[-2])
    warehouse = rf.RegisterWarehouse(spark, f"{scratch}/wh")
    first = rf.publish_latest_current(older, warehouse).count()
    rf.publish_latest_current(history, warehouse)
    again = rf.publish_latest_current(older, warehouse)
    assert again.count() == first
    assert warehouse.current_location(dates[-2]) != warehouse.current_location()


def test_a_foreign_mark_does_not_keep_a_snapshot_from_being_staged(spark, scratch):
    root = data_root("sf0.001")
    warehouse = rf.RegisterWarehouse(spark, f"{scratch}/wh")
    marks = spark.createDataFrame(
        [(1, "staged", dt.date(2024, 3, 2), None, 4, dt.datetime(2024, 3, 3))],
        "mark_id bigint, kind string, for_date date, prev_date date, file_count bigint, written_at timestamp",
    )
    warehouse.ledger.seed(marks)
    staged = jobs.stage_landed_snapshots(spark, root, f"{scratch}/wh")
    dates = {r[0] for r in staged.select("snapshot_date").distinct().collect()}
    assert dates == {dt.date(2024, 3, 2), dt.date(2024, 3, 9)}


def test_a_history_without_a_source_column_is_refused(spark, scratch):
    load_history(spark, data_root("sf0.001")).drop("party_cd").limit(5).write.parquet(f"{scratch}/register_rows.parquet")
    with pytest.raises(ValueError, match="party_cd"):
        load_history(spark, scratch)


def test_an_archive_without_the_member_is_reported(spark, scratch):
    folder = os.path.join(scratch.removeprefix("file:"), "2024-05-01")
    os.makedirs(folder)
    with zipfile.ZipFile(os.path.join(folder, "register.zip"), "w") as archive:
        archive.writestr("notes.txt", b"one\n")
    with pytest.raises(PythonException, match="has no member register.txt"):
        archives.read_zip_lines(spark, f"{folder}/*.zip", "register.txt").collect()


def test_components_of_chains_stars_and_loops(spark):
    chain = [(n, n + 1) for n in range(1, 40)]
    star = [(100, n) for n in range(101, 160)]
    edges = spark.createDataFrame([*chain, *star, (7, 7), (200, 200), (300, None)], "a bigint, b bigint")
    got = {r.node: r.root for r in connected_components(edges).collect()}
    assert got == {n: 1 for n in range(1, 41)} | {n: 100 for n in range(100, 160)}
    assert connected_components(edges.limit(0)).count() == 0
