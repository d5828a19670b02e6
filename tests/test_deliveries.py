"""Refreshing from every kind of delivery, and the downloads made from it."""

from __future__ import annotations

import csv
import datetime as dt
import io

from pyspark.sql import functions as F

from conftest import data_root
from rollcall import jobs
from rollcall.operators.changes import delta_history
from rollcall.plans import archived, downloads
from rollcall.plans.refresh import RegisterWarehouse
from rollcall.schema import NEWER_COLUMNS, SOURCE_COLUMNS
from rollcall.sources.tables import load_history, load_table


def rows(df):
    return sorted(map(str, df.collect()))


def test_every_delivery_is_published_once(spark, scratch):
    root = data_root("sf0.001")
    found = jobs.refresh_all_deliveries(spark, root, scratch)
    wh = RegisterWarehouse(spark, scratch)
    assert wh.read_changes().select("delta_date").distinct().count() == 10
    history = wh.whole_history(load_history(spark, root))
    assert history.select("snapshot_date").distinct().count() == 11
    assert rows(found) == rows(delta_history(history).select(found.columns))

    marks = wh.ledger.read().count()
    again = jobs.refresh_all_deliveries(spark, root, scratch)
    assert rows(again) == rows(found) and wh.ledger.read().count() == marks
    reports = spark.read.parquet(f"{scratch}/archive_problems")
    assert reports.count() == reports.select("dir_name").distinct().count() == 1

    newest = jobs.export_changes_csv(spark, root, columns=["ncid", "license_ind", "new_registration"], warehouse=scratch)
    assert not newest.filter(F.col("license_ind").isNotNull()).isEmpty()
    opened = {name.split("delta_date=")[1][:10] for name in wh.read_changes([dt.date(2024, 3, 23)]).inputFiles()}
    assert opened == {"2024-03-23"}

    records = downloads.write_county_downloads(wh, f"{scratch}/files")
    assert not [name for name in records.inputFiles() if "/delta_date=" in name], "published tables are read once"
    county = jobs.busiest_county(wh.read_current())
    text = "\r\n".join(r.record for r in records.filter((F.col("kind") == "current") & (F.col("county_id") == county)).collect())
    read = list(csv.reader(io.StringIO(text, newline="")))
    header = next(r for r in read if r[0] == "county_id")
    assert header[:3] == ["county_id", "precinct_abbrv", "street_name"] and header[-5:] == NEWER_COLUMNS
    current = wh.read_current().filter(F.col("county_id") == county)
    want = sorted(["" if v is None else str(v) for v in r] for r in current.select(header).collect())
    assert sorted(r for r in read if r != header) == want
    file = spark.read.text(f"{scratch}/files/kind=current/*/county_id={county}", lineSep="\r\n").collect()
    assert file[0].value == ",".join(header)


def test_an_unzipped_delivery_keeps_further_columns(spark, scratch):
    """A made-up delivery with a column of its own in the middle of the known ones."""
    known = load_history(spark, data_root("sf0.001"))
    names = [*SOURCE_COLUMNS[:3], "ward", *SOURCE_COLUMNS[3:]]
    person = dict.fromkeys(names, "") | {"ncid": "X1", "county_id": "1", "status_cd": "A", "race_code": "W", "precinct_abbrv": "01", "ward": "7"}
    lines = ["\t".join(names), "\t".join(person.values())]
    landed = spark.createDataFrame([("2024-05-04", i, bytearray(t.encode())) for i, t in enumerate(lines)], "dir_name string, line_no bigint, line binary")
    catalog = spark.createDataFrame([("2024-05-04", "tag", "x.zip")], "dir_name string, tag_text string, archive_name string")
    archives = load_table(spark, data_root("sf0.001"), "landed_archives").limit(0)
    wh = RegisterWarehouse(spark, scratch)
    archived.refresh_from_deliveries(landed, catalog, archives, known, wh)
    assert [(r.ncid, r.ward) for r in wh.read_current().collect()] == [("X1", "7")]
    assert [r.ward for r in wh.read_changes().filter("ncid = 'X1'").collect()] == ["7"]
