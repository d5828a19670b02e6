"""Partitioned publishing: codes survive the round trip, rebuilt dates replace their rows."""

from __future__ import annotations

import datetime as dt

from rollcall.plans import publish
from rollcall.schema import CHANGE_SCHEMA, CURRENT_SCHEMA, SOURCE_COLUMNS

CODES = ["01", "1", " ", "N7/E", "W3 ", "O'KEL 11", '"Q"', "A=B", "50%"]


def current_rows(spark, codes, county=1):
    rows = []
    for i, code in enumerate(codes):
        v = dict.fromkeys(SOURCE_COLUMNS)
        v.update(ncid=f"P{i}", county_id=county, precinct_abbrv=code, status_cd="A", race_code="W")
        rows.append((*[v[c] for c in SOURCE_COLUMNS], f"ST {i}"))
    return spark.createDataFrame(rows, CURRENT_SCHEMA)


def test_precinct_codes_round_trip(spark, scratch):
    df = current_rows(spark, CODES).unionByName(current_rows(spark, ["01"], county=None))
    files, n = publish.write_current(df, f"{scratch}/current")
    back = publish.read_current(spark, f"{scratch}/current")
    assert n == len(CODES) + 1 and files >= len(CODES)
    assert sorted((r.county_id or 0, r.precinct_abbrv) for r in back.collect()) == sorted(
        [(1, c) for c in CODES] + [(0, "01")]
    )
    assert dict(back.dtypes)["county_id"] == "bigint"


def test_scoped_read_prunes_partitions(spark, scratch):
    publish.write_current(current_rows(spark, CODES), f"{scratch}/current")
    q = publish.read_current(spark, f"{scratch}/current").filter("county_id = 1 AND precinct_abbrv = '01'")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(county_id" in plan
    assert q.count() == 1


def change_rows(spark, date, codes):
    rows = []
    for i, code in enumerate(codes):
        v = dict.fromkeys(SOURCE_COLUMNS)
        v.update(ncid=f"P{i}", county_id=1, precinct_abbrv=code)
        rows.append((*[v[c] for c in SOURCE_COLUMNS], date, True, False, False, f"ST {i}"))
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


def test_rebuilt_date_replaces_only_its_rows(spark, scratch):
    d1, d2 = dt.date(2024, 1, 6), dt.date(2024, 1, 13)
    root = f"{scratch}/changes"
    publish.write_change_set(change_rows(spark, d1, ["01", "02"]), root, d1)
    publish.write_change_set(change_rows(spark, d2, ["01", "02"]), root, d2)
    # Rebuild d2 without precinct 02: its old leaf must disappear, d1 must stay.
    publish.write_change_set(change_rows(spark, d2, ["01"]), root, d2)
    got = sorted((r.delta_date, r.precinct_abbrv) for r in publish.read_changes(spark, root).collect())
    assert got == [(d1, "01"), (d1, "02"), (d2, "01")]


def test_empty_change_set_still_leaves_a_file(spark, scratch):
    d = dt.date(2024, 1, 20)
    root = f"{scratch}/changes"
    publish.write_change_set(change_rows(spark, dt.date(2024, 1, 6), ["01"]), root, dt.date(2024, 1, 6))
    files, n = publish.write_change_set(change_rows(spark, d, []), root, d)
    assert n == 0 and files == 1
    assert publish.read_changes(spark, root).count() == 1


def test_walk_list_numbering_across_tasks(spark):
    from rollcall.operators.current import precinct_walk_list

    streets = [f"{i % 37}  ST {i % 11}  " for i in range(400)]
    rows = []
    for i, addr in enumerate(streets):
        v = dict.fromkeys(SOURCE_COLUMNS)
        v.update(ncid=f"P{i:04d}", county_id=5, precinct_abbrv="01", res_street_address=addr)
        street = None if i % 50 == 0 else addr.split("  ")[1]
        rows.append((*[v[c] for c in SOURCE_COLUMNS], street))
    df = spark.createDataFrame(rows, CURRENT_SCHEMA).repartition(7)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        got = precinct_walk_list(df, 5, "01").collect()
    finally:
        spark.conf.set(key, before)
    def sort_key(r):
        return (r.street_name is None, r.street_name or "", r.res_street_address, r.ncid)

    want = sorted((r for r in df.collect()), key=sort_key)
    assert [r.position for r in sorted(got, key=lambda r: r.position)] == list(range(1, 401))
    assert [r.ncid for r in sorted(got, key=lambda r: r.position)] == [r.ncid for r in want]
