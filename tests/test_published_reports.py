"""Reports give the same answers from the published tables as from the history."""

from __future__ import annotations

import pytest
from conftest import data_root

from rollcall import jobs
from rollcall.plans import refresh


@pytest.fixture(scope="module")
def warehouse(spark):
    from rollcall.session import new_run_dir

    wh = refresh.RegisterWarehouse(spark, new_run_dir(spark, "published"))
    history = jobs.load_history(spark, data_root("sf0.001"))
    refresh.publish_pending_changes(history, wh)
    refresh.publish_latest_current(history, wh)
    return wh.root


@pytest.mark.parametrize(
    "report",
    [
        jobs.list_counties, jobs.list_precincts, jobs.party_domain, jobs.county_delta_days,
        jobs.precinct_delta_days, jobs.precinct_stats, jobs.stats_json_records,
    ],
)
def test_published_and_computed_reports_agree(spark, warehouse, report):
    root = data_root("sf0.001")
    published = report(spark, root, warehouse=warehouse)
    assert "Join" not in published._jdf.queryExecution().optimizedPlan().toString()
    rows = published.collect()
    assert rows and rows == report(spark, root).collect()
