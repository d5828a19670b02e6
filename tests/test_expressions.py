"""Street names, cohorts, labels and the segment dimensions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rollcall.functions import expressions as ex

STREETS = [
    ("123  MAIN ST  ", "MAIN ST"),
    ("123  MAIN ST   ", "MAIN ST "),
    ("123   MAIN ST  ", " MAIN ST"),
    ("123 MAIN ST  APT 4", "MAIN ST"),
    ("123  MAIN ST  APT  4", "MAIN ST  APT"),
    ("123 1/2 MAIN ST  ", "1/2 MAIN ST"),
    ("123 MAIN ST", ""),
    ("123  MAIN ST", ""),
    ("UNKNOWN", ""),
    (None, None),
]


def test_street_names(spark):
    df = spark.createDataFrame([(a,) for a, _ in STREETS], "res_street_address string")
    got = [r[0] for r in df.select(ex.street_name()).collect()]
    assert got == [s for _, s in STREETS]


COHORTS = [
    (1927, "ww2"), (1928, "postwar"), (1945, "postwar"), (1946, "boomer1"),
    (1954, "boomer1"), (1955, "boomer2"), (1964, "boomer2"), (1965, "genx"),
    (1980, "genx"), (1981, "millennial"), (1996, "millennial"), (1997, "zoomer"),
    (2012, "zoomer"), (2013, "gena"), (1800, "ww2"), (None, None),
]


def test_generations(spark):
    df = spark.createDataFrame([(y,) for y, _ in COHORTS], "birth_year bigint")
    assert [r[0] for r in df.select(ex.generation()).collect()] == [g for _, g in COHORTS]


@pytest.mark.parametrize(
    "code,label",
    [("A", "Asian"), ("I", "American Indian or Alaskan Native"), ("W", "White"),
     (" ", None), ("a", None), (None, None)],
)
def test_race_labels(spark, code, label):
    df = spark.createDataFrame([(code,)], "race_code string")
    assert df.select(ex.race_label()).collect()[0][0] == label


def test_blank_phone_counts_as_present(spark):
    df = spark.createDataFrame([(" ",), (None,), ("9195550100",)], "full_phone_number string")
    assert [r[0] for r in df.select(ex.has_phone()).collect()] == [True, False, True]


def test_eligibility_keeps_blank_precinct_and_race(spark):
    df = spark.createDataFrame(
        [("A", " ", " "), ("A", None, "W"), ("A", "01", None), ("I", "01", "W"), (None, "01", "W")],
        "status_cd string, precinct_abbrv string, race_code string",
    )
    assert df.filter(ex.is_eligible()).count() == 1
    assert [r[0] for r in df.select(ex.eligible_flag()).collect()] == [True, False, False, False, False]


def test_segment_columns(spark):
    df = spark.createDataFrame(
        [(1990, "DEM", None, "B", "NL")],
        "birth_year bigint, party_cd string, full_phone_number string, race_code string, "
        "ethnic_code string",
    )
    r = df.select(*ex.segment_columns()).collect()[0]
    assert r.asDict() == {
        "generation": "millennial", "party": "DEM", "has_phone": False, "race": "B",
        "ethnicity": "NL",
    }
    assert df.select(F.lit(1)).count() == 1
