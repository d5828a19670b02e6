"""Hand-written cases of the snapshot diff and the ad-hoc diff, one person per case."""

from __future__ import annotations

import datetime as dt

import pytest

from rollcall.operators import changes
from rollcall.schema import HISTORY_SCHEMA, SOURCE_COLUMNS

OLD, NEW = dt.date(2024, 1, 6), dt.date(2024, 1, 13)


def row(date, key, status, county, precinct, race, **extra):
    values = dict.fromkeys(SOURCE_COLUMNS)
    values.update(
        ncid=key, status_cd=status, county_id=county, precinct_abbrv=precinct, race_code=race,
        res_street_address="12  MAIN ST  ",
    )
    values.update(extra)
    return (date, *[values[c] for c in SOURCE_COLUMNS])


# (old row or None, new row or None, change flags or None, ad-hoc diff gives a row)
CASES = [
    (None, ("A", 1, "01", "W"), "new", True),
    (("A", 1, "01", "W"), ("A", 1, "01", "W"), None, False),
    (("A", 1, "01", "W"), ("A", 1, "02", "W"), "precinct", True),
    (("A", 1, "01", "W"), ("A", 1, "1", "W"), "precinct", True),
    (("A", 1, "01", "W"), ("A", 1, " ", "W"), "precinct", True),
    (("A", 1, "01", "W"), ("A", 2, "02", "W"), "county", True),
    (("A", 1, "01", "W"), ("A", 2, "01", "W"), "county", False),
    (("I", 1, "01", "W"), ("A", 1, "01", "W"), "new", False),
    (("A", 1, None, "W"), ("A", 1, "01", "W"), "new", False),
    (("A", 1, "01", None), ("A", 1, "01", "W"), "new", False),
    (("A", 1, "01", "W"), ("I", 1, "02", "W"), None, False),
    (("A", 1, "01", "W"), None, None, False),
    (("A", 1, "01", "W"), ("A", 1, None, "W"), None, False),
    (("A", 1, "01", "W"), ("A", 1, "02", None), None, True),
    (None, ("A", 1, None, "W"), None, True),
    (("A", None, "01", "W"), ("A", 1, "02", "W"), "none", True),
    (("A", None, "01", "W"), ("A", 1, "01", "W"), None, False),
]

FLAGS = {
    "new": (True, False, False),
    "county": (False, True, False),
    "precinct": (False, False, True),
    "none": (False, False, False),
}


def history_of(spark, old, new, key="P1"):
    # An unchanged second person keeps both snapshot dates present.
    rows = [row(OLD, "FILLER", "A", 9, "09", "W"), row(NEW, "FILLER", "A", 9, "09", "W")]
    if old:
        rows.append(row(OLD, key, *old))
    if new:
        rows.append(row(NEW, key, *new))
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


@pytest.mark.parametrize("case", range(len(CASES)))
def test_change_flags(spark, case):
    old, new, expected, _ = CASES[case]
    out = changes.delta_history(history_of(spark, old, new)).collect()
    if expected is None:
        assert out == []
    else:
        assert len(out) == 1
        r = out[0]
        assert (r.new_registration, r.moved_counties, r.moved_precints) == FLAGS[expected]
        assert r.delta_date == NEW


@pytest.mark.parametrize("case", range(len(CASES)))
def test_quick_diff(spark, case):
    old, new, _, expected = CASES[case]
    out = changes.quick_diff(history_of(spark, old, new), OLD, NEW).collect()
    assert len(out) == (1 if expected else 0)


def test_repeated_old_rows_multiply(spark):
    hist = spark.createDataFrame(
        [
            row(OLD, "P1", "A", 1, "02", "W"),
            row(OLD, "P1", "A", 1, "02", "W"),
            row(NEW, "P1", "A", 1, "03", "W"),
        ],
        HISTORY_SCHEMA,
    )
    out = changes.delta_history(hist).collect()
    assert len(out) == 2 and all(r.moved_precints for r in out)


def test_old_rows_of_one_key_count_separately(spark):
    # One old row in the same precinct and one elsewhere: only the differing one gives a row.
    hist = spark.createDataFrame(
        [
            row(OLD, "P1", "A", 1, "03", "W"),
            row(OLD, "P1", "A", 1, "02", "W"),
            row(NEW, "P1", "A", 1, "03", "W"),
        ],
        HISTORY_SCHEMA,
    )
    out = changes.delta_history(hist).collect()
    assert len(out) == 1 and out[0].moved_precints


def test_null_key_is_always_new(spark):
    hist = spark.createDataFrame(
        [row(OLD, None, "A", 1, "01", "W"), row(NEW, None, "A", 1, "01", "W")], HISTORY_SCHEMA
    )
    out = changes.delta_history(hist).collect()
    assert len(out) == 1 and out[0].new_registration


def test_absent_in_middle_snapshot_is_new_on_return(spark):
    mid = dt.date(2024, 1, 10)
    hist = spark.createDataFrame(
        [
            row(OLD, "P1", "A", 1, "01", "W"),
            row(mid, "P2", "A", 1, "01", "W"),
            row(NEW, "P1", "A", 1, "01", "W"),
        ],
        HISTORY_SCHEMA,
    )
    out = {(r.ncid, r.delta_date): r for r in changes.delta_history(hist).collect()}
    assert out[("P1", NEW)].new_registration
    assert out[("P2", mid)].new_registration


def test_snapshot_diffed_with_itself_is_empty(spark):
    rows = [row(OLD, f"P{i}", "A", i % 3, f"{i % 5:02d}", "W") for i in range(50)]
    rows += [(NEW, *r[1:]) for r in rows]
    hist = spark.createDataFrame(rows, HISTORY_SCHEMA)
    assert changes.delta_history(hist).count() == 0


def test_history_equals_union_of_pairs(spark):
    from conftest import data_root
    from rollcall.sources.tables import load_history

    history = load_history(spark, data_root("sf0.001"))
    whole = changes.delta_history(history)
    pairs = changes.history_pairs(history).collect()
    parts = None
    for p in pairs:
        part = changes.snapshot_delta(history, p.snapshot_date, p.prev_date)
        parts = part if parts is None else parts.unionByName(part)
    assert whole.exceptAll(parts).count() == 0 and parts.exceptAll(whole).count() == 0


def test_diff_of_two_snapshot_frames(spark):
    old = spark.createDataFrame([row(OLD, "P1", "A", 1, "01", "W")], HISTORY_SCHEMA).drop("snapshot_date")
    new = spark.createDataFrame(
        [row(NEW, "P1", "A", 2, "01", "W"), row(NEW, "P2", "A", 1, "01", "W")], HISTORY_SCHEMA
    ).drop("snapshot_date")
    got = {r.ncid: (r.delta_date, r.new_registration, r.moved_counties) for r in changes.diff_frames(new, old, NEW).collect()}
    assert got == {"P1": (NEW, False, True), "P2": (NEW, True, False)}
