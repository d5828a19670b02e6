"""Parsing landed Windows-1252 lines: the Spark reader against a line-by-line reading."""

from __future__ import annotations

import collections

import pytest

from conftest import data_root
from landed_model import parse
from rollcall.sources import landed
from rollcall.sources.tables import load_table

HEADER = "\t".join(
    ["ncid", "county_id", "county_desc", "voter_reg_num", "status_cd", "voter_status_desc",
     "last_name", "first_name", "res_street_address", "res_city_desc", "zip_code",
     "full_phone_number", "race_code", "ethnic_code", "party_cd", "gender_code", "birth_year",
     "registr_dt", "precinct_abbrv", "precinct_desc"]
)


def line(**values) -> str:
    cols = HEADER.split("\t")
    return "\t".join(values.get(c, "") for c in cols)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_lenient_and_quarantine_match_line_model(spark, table_set):
    lines = load_table(spark, data_root(table_set), "landed_lines")
    good, bad = parse([tuple(r) for r in lines.collect()])
    got = [tuple(r) for r in landed.read_lenient(lines).collect()]
    assert collections.Counter(got) == collections.Counter(good)
    quarantined = [(r.dir_name, r.line_no) for r in landed.quarantine(lines).collect()]
    assert sorted(quarantined) == sorted(bad)


def test_strict_read_fails_on_any_bad_line(spark):
    lines = load_table(spark, data_root("sf0.001"), "landed_lines")
    for d in [r[0] for r in lines.select("dir_name").distinct().collect()]:
        with pytest.raises(landed.MalformedSnapshotError):
            landed.read_strict(lines, d)


def _lines(spark, texts, dir_name="2024-05-01"):
    rows = [(dir_name, i, t if isinstance(t, bytes) else t.encode("cp1252")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "dir_name string, line_no bigint, line binary")


def test_fields_quotes_and_types(spark):
    # Invented register lines for the test.
    texts = [
        HEADER + "\r",
        line(ncid="X1", county_id='"7"', last_name='"PEÑA’S"', first_name='"a""b"',
             res_street_address='" "', birth_year="1990") + "\r",
        line(ncid='""', county_id="", birth_year="abc"),
        line(ncid="X3", birth_year="12345678901234567890123"),
        "too\tfew",
    ]
    lines = _lines(spark, texts)
    ok = landed.read_lenient(lines).collect()
    assert len(ok) == 1
    r = ok[0]
    assert (r.ncid, r.county_id, r.last_name, r.first_name, r.res_street_address, r.birth_year) == (
        "X1", 7, "PEÑA’S", 'a"b', " ", 1990,
    )
    assert r.precinct_abbrv is None
    reasons = {x.line_no: x.reason for x in landed.quarantine(lines).collect()}
    assert set(reasons) == {2, 3, 4}
    with pytest.raises(landed.MalformedSnapshotError):
        landed.read_strict(lines, "2024-05-01")


def test_reordered_header_binds_by_name(spark):
    cols = HEADER.split("\t")
    moved = [cols[-1]] + cols[:-1]
    values = {c: c.upper()[:3] for c in cols}
    values["county_id"], values["birth_year"] = "5", "1970"
    texts = ["\t".join(moved), "\t".join(values[c] for c in moved)]
    r = landed.read_lenient(_lines(spark, texts)).collect()[0]
    assert r.precinct_desc == "PRE" and r.county_id == 5 and r.ncid == "NCI"


def test_unassigned_byte_and_cp1252_characters(spark):
    texts = [HEADER, line(ncid="OK", last_name="€‘’").encode("cp1252"), b"BAD\x81" + b"\t" * 19]
    dec = {r.line_no: r for r in landed.decode_lines(_lines(spark, texts)).collect()}
    assert dec[1].valid and "€‘’" in dec[1].text
    assert not dec[2].valid and dec[2].text is None


def test_header_drift(spark):
    cols = HEADER.split("\t")
    texts = ["\t".join([cols[1], cols[0], "extra"] + cols[3:])]
    rows = {r.column_name: r for r in landed.header_drift(_lines(spark, texts)).collect()}
    assert rows["county_id"].position == 1 and rows["county_id"].moved
    assert rows["extra"].expected_position is None and rows["extra"].moved
    assert rows["county_desc"].position is None and rows["county_desc"].moved
    assert not rows["voter_reg_num"].moved


def test_line_without_header_is_quarantined(spark):
    lines = _lines(spark, ["ignored header", line(ncid="X")]).filter("line_no > 0")
    reasons = [r.reason for r in landed.quarantine(lines).collect()]
    assert reasons == ["file has no header line"]


def test_adhoc_landed_diff_matches_line_model(spark, scratch):
    import collections


    from rollcall import jobs

    root = data_root("sf0.001")
    lines = load_table(spark, root, "landed_lines")
    good, _ = parse([tuple(r) for r in lines.collect()])
    old = [g for g in good if g[0] == "2024-03-02"]
    new = [g for g in good if g[0] == "2024-03-09"]
    key, status, precinct = 2, 6, 20  # positions in (dir_name, line_no, *source columns)
    by_key = collections.defaultdict(list)
    for o in old:
        if o[key] is not None:
            by_key[o[key]].append(o)
    want = []
    for n in new:
        if n[status] != "A":
            continue
        matches = by_key.get(n[key], []) if n[key] is not None else []
        if not matches:
            want.append(n[2:])
        want += [n[2:] for o in matches if o[precinct] is not None and n[precinct] is not None and o[precinct] != n[precinct]]
    got = jobs.adhoc_landed_diff(spark, root, out=scratch)
    assert collections.Counter(tuple(r) for r in got.collect()) == collections.Counter(want)
    counts = jobs.adhoc_landed_diff_counts(spark, root).collect()[0]
    assert (counts.old_t_cnt, counts.new_t_cnt, counts.delta_cnt) == (len(old), len(new), len(want))


def test_decode_cp1252_column(spark):
    from pyspark.sql import functions as F

    from rollcall.functions.text import decode_cp1252

    df = spark.createDataFrame([(b"\x80\x91\x92 ok",), (b"\x9d",), (b"plain\r",)], "b binary")
    got = [r[0] for r in df.select(decode_cp1252(F.col("b"))).collect()]
    assert got == ["€‘’ ok", None, "plain\r"]
