"""Registrations under different keys that belong to one person.

Clerks have decided for many pairs of registrations whether both are one person, and the review
scores (:mod:`rollcall.operators.reviews`) learn from them. Here the same scores decide about all
registrations. Each is known by everything it was ever listed with, since people move and change
their names. Candidates share two details of different kinds, such as a phone and a first name, or
the whole name and the birth year. First names may be cut to an initial. In a group that shares
such details, everyone is compared with everyone. A large group is cut into blocks and each pair of
blocks is compared on its own, so that the group is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.reviews import TEXTS, score_pairs
from rollcall.session import saved

COMPARED = [*TEXTS, "birth_year"]

#: Details that two registrations must share to be compared.
SHARED = [
    ("full_phone_number", "first_name"),
    ("full_phone_number", "birth_year"),
    ("res_street_address", "zip_code", "first_name"),
    ("res_street_address", "zip_code", "birth_year"),
    ("last_name", "first_name", "birth_year"),
    ("last_name", "initial", "birth_year"),
]

#: The combination that counts only when one of the first names is cut to its initial.
CUT = len(SHARED) - 1

#: Pairs that score this much count as one person. Clerks confirm almost half of the pairs that
#: agree in nothing but name and birth year, so a higher bar would miss many people who moved.
LEAST = 0.3

#: Members of a group that are compared with each other at once.
BLOCK = 1000


def _plain(name: str) -> Column:
    """A detail in upper case with single spaces; null when it is blank."""
    text = F.regexp_replace(F.trim(F.upper(F.col(name).cast("string"))), " +", " ")
    return F.nullif(text, F.lit(""))


def _members(people: DataFrame) -> DataFrame:
    """``people`` once for each group (``group``) in which two or more keys share details."""
    plain = {c: _plain(c) for c in COMPARED}
    plain["initial"] = F.left(plain["first_name"], F.lit(1))
    shared_details = [
        F.when(
            reduce(Column.__and__, [plain[c].isNotNull() for c in shared]),
            F.to_json(F.struct(F.lit(number).alias("kind"), *(plain[c].alias(c) for c in shared))),
        )
        for number, shared in enumerate(SHARED)
    ]
    members = people.select("*", F.posexplode(F.array(*shared_details)).alias("kind", "group"))
    cut = (F.col("kind") == CUT) & (F.length(plain["first_name"]) == 1)
    members = saved(members.filter("group IS NOT NULL").withColumn("cut", cut), "linkage-members")
    sizes = members.groupBy("group").agg(
        F.count(F.lit(1)).alias("size"), F.max("cut").alias("any_cut"), F.min("ncid").alias("_a"), F.max("ncid").alias("_b")
    )
    sizes = sizes.filter("_a < _b").drop("_a", "_b")
    members = members.join(saved(sizes, "linkage-groups"), "group")
    return members.filter((F.col("kind") != CUT) | F.col("any_cut")).drop("any_cut")


def candidate_pairs(people: DataFrame) -> DataFrame:
    """``ncid_a, ncid_b`` and the compared details of both sides (``_a``, ``_b``). A pair comes once
    for each combination of details that two of its rows share."""
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    members = saved(_members(people), "linkage-shared")
    members = members.withColumn("block", F.pmod(F.xxhash64("ncid"), blocks).cast("int"))
    # Every block of a group meets every other and itself.
    spread = members.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    spread = spread.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    meeting, own = ["group", "kind", "low", "high"], ["block", "cut"]
    a, b = (
        spread.select(*meeting, *(F.col(c).alias(f"{c}_{side}") for c in [*own, *people.columns]))
        for side in "ab"
    )
    pairs = a.join(b, meeting).filter("ncid_a > ncid_b AND (low = high OR block_a != block_b)")
    pairs = pairs.filter((F.col("kind") != CUT) | F.col("cut_a") | F.col("cut_b"))
    return pairs.drop(*meeting, *(f"{c}_{side}" for c in own for side in "ab"))


def registrations(history: DataFrame, reviewed: DataFrame) -> DataFrame:
    """``ncid`` and the compared details, once for each different description of a key in the
    register's snapshots or on either side of a reviewed pair. Rows without a key are left out."""
    sides = [
        reviewed.select(F.col(f"ncid_{side}").alias("ncid"), *(F.col(f"{c}_{side}").alias(c) for c in COMPARED))
        for side in "ab"
    ]
    rows = reduce(DataFrame.unionByName, sides, history.select("ncid", *COMPARED))
    return rows.filter(F.col("ncid").isNotNull()).distinct()


def duplicate_person_linkage(
    people: DataFrame, decisions: RandomForestClassificationModel, least: float = LEAST
) -> DataFrame:
    """``ncid_a, ncid_b, score``: every two keys that belong to one person, the smaller key first.

    ``people`` may describe a key in several rows (:func:`registrations`); the two that agree best
    give the score. Rows without a key are left out.
    """
    pairs = candidate_pairs(people.filter(F.col("ncid").isNotNull())).distinct()
    scores = score_pairs(pairs, decisions).groupBy("ncid_b", "ncid_a").agg(F.max("score").alias("score"))
    return scores.filter(F.col("score") >= least).toDF("ncid_a", "ncid_b", "score")
