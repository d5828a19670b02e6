"""Versions, withdrawals, report pages, redrawn precincts and review scores."""

from __future__ import annotations

import collections
import json

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from rollcall import jobs
from rollcall.operators import reviews
from rollcall.operators.changes import delta_history
from rollcall.operators.current import current_view
from rollcall.operators.versions import restore_snapshot
from rollcall.plans import refresh, withdraw
from rollcall.plans.publish import read_current
from rollcall.schema import SOURCE_COLUMNS
from rollcall.sources.tables import load_history, load_table


def bag(df):
    return collections.Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_every_snapshot_can_be_restored_from_its_versions(spark, table_set):
    root = data_root(table_set)
    history = load_history(spark, root)
    versions = jobs.register_versions(spark, root).cache()
    held = collections.defaultdict(collections.Counter)
    for row in history.collect():
        held[row[0]][tuple(row[1:])] += 1
    for date, rows in held.items():
        assert bag(restore_snapshot(versions, date)) == rows
    # A run begins wherever a record's count differs from that of the snapshot before.
    dates = sorted(held)
    begun = sum(
        held[d][r] != (held[before][r] if before else 0)
        for before, d in zip([None, *dates], dates)
        for r in list(held[d])
    )
    assert versions.count() == begun


@pytest.mark.parametrize("which", [0, 2, -1])
def test_withdrawn_snapshot_leaves_no_trace(spark, scratch, which):
    people = [("A1", 1, "01"), ("A2", 1, "02"), ("A3", 2, "01")]
    rows = []
    for day, date in enumerate(["2024-01-01", "2024-01-08", "2024-01-15", "2024-01-22"]):
        for ncid, county, precinct in people[: 1 + day % 3]:
            rows.append((date, ncid, county, f"{precinct}{day // 2}"))
    staged = spark.createDataFrame(rows, "d string, ncid string, county_id bigint, precinct_abbrv string")
    known = {"ncid", "county_id", "precinct_abbrv"}
    texts = [F.lit(None).cast("string").alias(c) for c in SOURCE_COLUMNS if c not in known | {"birth_year", "status_cd", "race_code"}]
    history = staged.select(
        F.to_date("d").alias("snapshot_date"), *known, *texts,
        F.lit(None).cast("bigint").alias("birth_year"), F.lit("A").alias("status_cd"), F.lit("W").alias("race_code"),
    ).select("snapshot_date", *SOURCE_COLUMNS)
    wh = refresh.RegisterWarehouse(spark, scratch)
    stored = withdraw.stage_history(history, wh)
    refresh.publish_pending_changes(stored, wh)
    refresh.publish_latest_current(stored, wh)
    date = sorted({r[0] for r in history.select("snapshot_date").collect()})[which]

    withdraw.withdraw_snapshot(wh, date)

    left = history.filter(F.col("snapshot_date") != F.lit(date))
    assert bag(wh.staged_history()) == bag(left)
    assert bag(wh.read_changes()) == bag(delta_history(left))
    assert bag(read_current(spark, wh.current_location())) == bag(current_view(left))
    assert refresh.publish_pending_changes(wh.staged_history(), wh).isEmpty()


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_redrawn_precincts_add_up_to_the_precinct_moves(spark, table_set):
    root = data_root(table_set)
    found = jobs.redrawn_precincts(spark, root).collect()
    got = collections.Counter()
    for r in found:
        assert r.from_precinct != r.to_precinct and 0 <= r.same_address <= r.changed
        got[r.delta_date] += r.changed
    moved = jobs.delta_history(spark, root).filter("moved_precints")
    assert got == collections.Counter(r[0] for r in moved.select("delta_date").collect())


def test_report_pages_hold_the_rows_of_each_report(spark):
    root = data_root("sf0.001")
    pages = {tuple(r)[:3]: r.json for r in jobs.report_pages(spark, root).collect()}

    def rows(df):
        return [{k: str(v) if k == "delta_day" else v for k, v in r.asDict().items()} for r in df.collect()]

    county = jobs.busiest_county(jobs.current_view(spark, root))
    precinct = jobs.busiest_precinct(jobs.delta_history(spark, root), county)
    assert json.loads(pages["counties", None, None]) == rows(jobs.list_counties(spark, root))
    assert json.loads(pages["precincts", county, None]) == rows(jobs.list_precincts(spark, root, county))
    assert json.loads(pages["county_delta_days", county, None]) == rows(jobs.county_delta_days(spark, root, county))
    assert json.loads(pages["precinct_delta_days", county, precinct]) == rows(
        jobs.precinct_delta_days(spark, root, county, precinct)
    )
    stats = [r.json for r in jobs.stats_json_records(spark, root, county, precinct).collect()]
    assert pages["stats", county, precinct] == f"[{','.join(stats)}]"


def test_review_scores_separate_hidden_decisions(spark):
    reviewed = load_table(spark, data_root("sf0.01"), "reviewed_pairs")
    assert reviews.held_out_quality(reviewed) >= 0.95


def test_review_scores_ignore_the_order_of_sides(spark):
    reviewed = load_table(spark, data_root("odd"), "reviewed_pairs")
    model = reviews.fit_decisions(reviewed.filter("same_person is not null"))
    sides = {"_a": "_b", "_b": "_a"}
    swapped = reviewed.select(*(F.col(c[:-2] + sides.get(c[-2:], c[-2:])).alias(c) for c in reviewed.columns))
    assert bag(reviews.score_pairs(reviewed, model).select("pair_id", "score")) == bag(
        reviews.score_pairs(swapped, model).select("pair_id", "score")
    )
    assert jobs.score_open_reviews(spark, data_root("odd")).filter("score is null").isEmpty()
