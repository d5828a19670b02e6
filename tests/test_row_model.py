"""Reports compared with a plain reading of the register's rows, without any diff code."""

from __future__ import annotations

import collections

import pytest

from conftest import data_root
from rollcall import jobs
from rollcall.sources.tables import load_table


def rows_of(spark, root):
    return [r.asDict() for r in load_table(spark, root, "register_rows").collect()]


def eligible(row):
    return row["status_cd"] == "A" and row["precinct_abbrv"] is not None and row["race_code"] is not None


def moves(rows):
    """(date, county, new, moved county, moved precinct) of every change between snapshots."""
    dates = sorted({r["snapshot_date"] for r in rows})
    held = collections.defaultdict(list)
    for r in filter(eligible, rows):
        held[r["snapshot_date"], r["ncid"]].append(r)
    for before, date in zip(dates, dates[1:]):
        for (on, key), people in held.items():
            if on != date:
                continue
            known = held.get((before, key), []) if key is not None else []
            for person in people:
                if not known:
                    yield date, person["county_id"], True, False, False
                for old in known:
                    counties = {old["county_id"], person["county_id"]}
                    moved = len(counties - {None}) == 2
                    precinct = old["precinct_abbrv"] != person["precinct_abbrv"]
                    if moved or precinct:
                        yield date, person["county_id"], False, moved, precinct and len(counties) == 1 and None not in counties


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_change_summary_counts_every_move(spark, table_set):
    root = data_root(table_set)
    got = {tuple(r)[:5]: r.freq for r in jobs.change_summary(spark, root).collect()}
    assert got == dict(collections.Counter(moves(rows_of(spark, root))))


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_cross_tab_counts_every_current_voter(spark, table_set):
    root = data_root(table_set)
    rows = rows_of(spark, root)
    newest = max(r["snapshot_date"] for r in rows)
    want = collections.Counter(
        (r["county_id"], r["precinct_abbrv"], r["party_cd"], r["race_code"], r["ethnic_code"])
        for r in rows
        if r["snapshot_date"] == newest and eligible(r)
    )
    got = collections.Counter()
    for r in jobs.all_precinct_stats(spark, root).collect():
        got[r.county_id, r.precinct_id, r.party, r.race, r.ethnicity] += r.freq
    assert got == want


def test_cohort_trends_add_up_to_the_eligible_register(spark):
    root = data_root("sf0.001")
    got = collections.Counter()
    for r in jobs.cohort_trends(spark, root).collect():
        got[r.snapshot_date, r.county_id] += r.voters
    assert got == collections.Counter((r["snapshot_date"], r["county_id"]) for r in rows_of(spark, root) if eligible(r))


def test_new_registrations_of_all_generations(spark):
    root = data_root("odd")
    got = collections.Counter()
    for r in jobs.new_registration_profile(spark, root).collect():
        got[r.delta_date, r.county_id] += r.freq
    assert got == collections.Counter((date, county) for date, county, new, *_ in moves(rows_of(spark, root)) if new)


def test_codes_outside_their_sets_are_counted(spark):
    root = data_root("odd")
    rows = rows_of(spark, root)
    newest = max(r["snapshot_date"] for r in rows)
    current = [r for r in rows if r["snapshot_date"] == newest and eligible(r)]
    known = {"race": ("race_code", "A B I M O P U W"), "ethnicity": ("ethnic_code", "HL NL UN")}
    want = collections.Counter(
        (name, r[column])
        for name, (column, codes) in known.items()
        for r in current
        if r[column] is not None and r[column] not in codes.split(" ")
    )
    assert {(r.column_name, r.value): r.freq for r in jobs.domain_violations(spark, root).collect()} == want
