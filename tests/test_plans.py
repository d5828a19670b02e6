"""Physical plans: pruned scans, no Python in the hot path, no cartesian products."""

from __future__ import annotations

import pytest

from conftest import data_root
from rollcall import jobs


def plan_of(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize(
    "name",
    ["delta_history", "quick_diff", "county_flows", "voter_timelines", "batch_stats_requests",
     "scan_tsv_lenient", "all_precinct_stats", "change_volume_anomalies", "snapshot_profile"],
)
def test_no_python_and_no_cartesian(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_root("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_diff_reads_only_needed_columns(spark):
    plan = plan_of(jobs.county_flows(spark, data_root("sf0.001")))
    assert "voter_reg_num" not in plan and "last_name" not in plan


def test_current_view_pushes_status_filter_to_scan(spark):
    plan = plan_of(jobs.current_view(spark, data_root("sf0.001")))
    assert "EqualTo(status_cd,A)" in plan
    assert "EqualTo(snapshot_date,ScalarSubquery" in plan


def test_keyless_rows_skip_the_join(spark):
    plan = plan_of(jobs.delta_history(spark, data_root("sf0.001")))
    assert "isnull(ncid" in plan.replace(" ", "")


@pytest.mark.parametrize("name", ["snapshot_delta", "quick_diff"])
def test_only_changed_people_are_shuffled_with_all_columns(spark, monkeypatch, name):
    """Rows that reach the last join: a few more than the changed ones, far from all."""
    from rollcall.operators import changes

    sifted = []
    real = changes.sift
    monkeypatch.setattr(changes, "sift", lambda rows, *rest: sifted.append((rows, real(rows, *rest))) or sifted[-1][1])
    changed = getattr(jobs, name)(spark, data_root("sf0.001")).count()
    before, after = (df.count() for df in sifted[0])
    assert after <= changed * 1.1 + 5 < before / 2


def test_rows_without_copies_skip_the_shuffle(spark):
    plan = plan_of(jobs.exact_duplicate_rows(spark, data_root("sf0.001")))
    assert "LeftSemi" not in plan and "_marks" in plan


def test_landed_lines_are_parsed_once_for_diff_and_counts(spark):
    plan = plan_of(jobs.adhoc_landed_diff(spark, data_root("sf0.001")))
    assert "landed-diff" in plan and "landed_lines" not in plan


def test_people_who_stay_skip_the_shuffle_of_details(spark):
    from rollcall.operators import returns
    from rollcall.sources.tables import load_history

    history = load_history(spark, data_root("sf0.001"))
    assert "_marks" in plan_of(returns._candidates(history, returns.key_listings(history)))
