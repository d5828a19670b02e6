"""Property tests on random small histories: change rows equal a direct reading of the
rules, and the reports built on them add up."""

from __future__ import annotations

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rollcall.operators import changes, reports
from rollcall.schema import HISTORY_SCHEMA, SOURCE_COLUMNS

DATES = [dt.date(2024, 1, 6), dt.date(2024, 1, 13), dt.date(2024, 1, 27)]

row_strategy = st.tuples(
    st.sampled_from(DATES),
    st.sampled_from(["P1", "P2", "P3", None]),
    st.sampled_from(["A", "A", "I"]),
    st.sampled_from([1, 2, None]),
    st.sampled_from(["01", "1", " ", None]),
    st.sampled_from(["W", " ", None]),
)


def to_history(spark, rows):
    out = []
    for date, key, status, county, precinct, race in rows:
        v = dict.fromkeys(SOURCE_COLUMNS)
        v.update(ncid=key, status_cd=status, county_id=county, precinct_abbrv=precinct, race_code=race)
        out.append((date, *[v[c] for c in SOURCE_COLUMNS]))
    return spark.createDataFrame(out, HISTORY_SCHEMA)


def expected(rows):
    """Change rows as (ncid, delta_date, county, precinct, new, moved county, moved precinct)."""
    eligible = [r for r in rows if r[2] == "A" and r[4] is not None and r[5] is not None]
    dates = sorted({r[0] for r in rows})
    out = collections.Counter()
    for old_date, new_date in zip(dates, dates[1:]):
        olds = [r for r in eligible if r[0] == old_date]
        for n in (r for r in eligible if r[0] == new_date):
            matches = [o for o in olds if n[1] is not None and o[1] == n[1]]
            if not matches:
                out[(n[1], new_date, n[3], n[4], True, False, False)] += 1
            for o in matches:
                county_differs = o[3] is not None and n[3] is not None and o[3] != n[3]
                if county_differs or o[4] != n[4]:
                    same_county = o[3] is not None and n[3] is not None and o[3] == n[3]
                    out[(n[1], new_date, n[3], n[4], False, county_differs, same_county and o[4] != n[4])] += 1
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row_strategy, min_size=1, max_size=14))
def test_change_rows_follow_the_rules(spark, rows):
    got = changes.delta_history(to_history(spark, rows)).select(
        "ncid", "delta_date", "county_id", "precinct_abbrv", "new_registration",
        "moved_counties", "moved_precints",
    )
    assert collections.Counter(tuple(r) for r in got.collect()) == expected(rows)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row_strategy, min_size=1, max_size=14))
def test_precinct_days_add_up_to_county_days(spark, rows):
    delta = changes.delta_history(to_history(spark, rows)).cache()
    county = {r.delta_day: r.freq for r in reports.county_delta_days(delta, 1).collect()}
    total = collections.Counter()
    for p in ["01", "1", " "]:
        for r in reports.precinct_delta_days(delta, 1, p).collect():
            total[r.delta_day] += r.freq
    assert dict(total) == county
    delta.unpersist()
