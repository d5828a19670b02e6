"""People who return to the register under a new key."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_root
from pyspark.sql import functions as F

from rollcall.operators.returns import key_listings, returns_by_date, returns_under_new_keys
from rollcall.operators.reviews import fit_decisions
from rollcall.sources.tables import load_history, load_table


@pytest.fixture(scope="module")
def decisions(spark):
    reviewed = load_table(spark, data_root("sf0.1"), "reviewed_pairs")
    return fit_decisions(reviewed.filter("same_person is not null"))


def test_people_given_new_keys_are_found(spark, decisions):
    """A part of the people on the newest date get keys that are made up for the test."""
    history = load_history(spark, data_root("sf0.1"))
    newest = history.agg(F.max("snapshot_date")).first()[0]
    before = history.filter(F.col("snapshot_date") < F.lit(newest)).select("ncid").distinct()
    chosen = before.filter(F.pmod(F.xxhash64("ncid", F.lit(5)), F.lit(100)) == 0).withColumn("renamed", F.lit(True))
    renamed = F.col("renamed") & (F.col("snapshot_date") == F.lit(newest))
    changed = history.join(chosen, "ncid", "left").withColumn(
        "ncid", F.when(renamed, F.concat(F.lit("NEW-"), "ncid")).otherwise(F.col("ncid"))
    )
    planted = {r.ncid for r in changed.filter("ncid like 'NEW-%'").select("ncid").distinct().collect()}
    found = returns_under_new_keys(changed, decisions).filter(F.col("delta_date") == F.lit(newest)).collect()
    right = [r for r in found if r.ncid == f"NEW-{r.former_ncid}"]
    assert len(planted) > 100
    assert len(right) >= 0.9 * len(planted), (len(right), len(planted))
    assert len(right) >= 0.95 * len(found), (len(right), len(found))


def test_who_counts_as_returned(spark, decisions):
    """Ann leaves and returns; Bob stays while his namesake arrives; rows repeat or lack a key."""
    days = [dt.date(2024, 1, day) for day in (1, 8, 15)]
    ann = ("HILL", "ANN", "1 OAK ST", "27000", "9190000001", 1960)
    bob = ("REED", "BOB", "2 ELM ST", "27001", "9190000002", 1970)
    rows = [("A1", days[0], *ann), ("A1", days[0], *ann), ("A2", days[2], *ann), ("A2", days[2], *ann)]
    rows += [("B1", day, *bob) for day in days] + [("B2", days[1], *bob), (None, days[0], *ann)]
    rows += [("C1", days[1], None, None, None, None, None, None)]
    schema = (
        "ncid string, snapshot_date date, last_name string, first_name string, "
        "res_street_address string, zip_code string, full_phone_number string, birth_year bigint"
    )
    history = spark.createDataFrame(rows, schema)
    found = returns_under_new_keys(history, decisions)
    assert [(r.ncid, r.delta_date, r.former_ncid) for r in found.collect()] == [("A2", days[2], "A1")]
    counts = returns_by_date(key_listings(history), found).collect()
    assert {tuple(r) for r in counts} == {(days[1], 2, 0), (days[2], 1, 1)}
    assert returns_under_new_keys(history.limit(0), decisions).count() == 0
