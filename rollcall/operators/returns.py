"""New registrations of people who were listed before under another key.

A person who is taken off the register and registers again gets a new key and looks like a new
voter. Only people who went missing from some snapshot can return, so a new key is compared with
their details alone, not with the whole register. Clerks' decisions about other pairs say how
likely both registrations are one person's.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.reviews import TEXTS, score_pairs
from rollcall.operators.sieve import sift
from rollcall.session import saved

COMPARED = [*TEXTS, "birth_year"]

#: Details of which a returning person shares at least one combination.
SHARED = [
    ("full_phone_number", "first_name"),
    ("full_phone_number", "birth_year"),
    ("res_street_address", "first_name"),
    ("res_street_address", "birth_year"),
    ("last_name", "first_name", "birth_year"),
]


def _shared_details() -> Column:
    """One hash for each combination without blanks; letter case and runs of spaces do not count."""
    texts = {c: F.regexp_replace(F.trim(F.upper(F.col(c).cast("string"))), " +", " ") for c in COMPARED}
    known = {c: F.nullif(text, F.lit("")) for c, text in texts.items()}
    hashes = [
        F.when(
            reduce(Column.__and__, [known[c].isNotNull() for c in shared]),
            F.xxhash64(F.lit(number), *(known[c] for c in shared)),
        )
        for number, shared in enumerate(SHARED)
    ]
    return F.array_compact(F.array(*hashes))


def key_listings(history: DataFrame) -> DataFrame:
    """``ncid, since, missed`` for every key: its first snapshot, and the later ones without it."""
    dates = history.select(F.collect_set("snapshot_date")).first()[0]
    listed = history.filter(F.col("ncid").isNotNull()).groupBy("ncid")
    listed = listed.agg(F.min("snapshot_date").alias("since"), F.collect_set("snapshot_date").alias("on"))
    every = F.array(*map(F.lit, dates)).cast("array<date>")
    later = F.filter(every, lambda date: date > F.col("since"))
    return listed.select("ncid", "since", F.array_except(later, "on").alias("missed"))


def _candidates(history: DataFrame, listings: DataFrame) -> DataFrame:
    """New keys (side a) with people who are missing from the same snapshot (side b)."""
    first = history.select(F.min("snapshot_date")).scalar()
    details = history.select("ncid", "snapshot_date", *COMPARED)
    new = listings.filter(F.col("since") > first).select("ncid", F.col("since").alias("snapshot_date"))
    new = sift(details, new, ["ncid", "snapshot_date"]).join(new, ["ncid", "snapshot_date"]).distinct()
    gone = listings.filter(F.size("missed") > 0).select("ncid", "missed")
    gone = sift(details, gone, ["ncid"]).join(gone, "ncid")
    gone = gone.groupBy("ncid", "missed", *COMPARED).agg(F.min("snapshot_date").alias("seen"))
    a, b = (
        side.select(
            F.explode(_shared_details()).alias("shared"),
            *(F.col(c).alias(f"{c}_{name}") for c in ["ncid", *COMPARED]),
            *further,
        )
        for name, side, further in (
            ("a", new, [F.col("snapshot_date").alias("delta_date")]),
            ("b", gone, ["missed", "seen"]),
        )
    )
    met = a.join(b, "shared").filter("seen < delta_date AND array_contains(missed, delta_date)")
    return met.drop("shared", "missed")


def returns_under_new_keys(
    history: DataFrame, decisions: RandomForestClassificationModel, least: float = 0.5
) -> DataFrame:
    """``ncid, delta_date, former_ncid, score`` for every new key whose holder was probably listed
    before under ``former_ncid``.

    A key is new on its first snapshot, except on the first of all. The former key was listed
    before that date and is not listed on it. Of several people who may have returned, the
    likeliest counts, then the one with the newest details, then the smallest key; a former key
    returns once on a date. Rows without a key are left out, and repeated rows count once.
    """
    listings = saved(key_listings(history), "key-listings")
    scored = score_pairs(_candidates(history, listings), decisions).filter(F.col("score") >= least)
    scored = saved(scored.select("ncid_a", "ncid_b", "delta_date", "seen", "score"), "returns")
    # The smallest struct is the likeliest pair.
    order = [(-F.col("score")).alias("unlikely"), F.datediff("delta_date", "seen").alias("days")]
    former = scored.groupBy("ncid_a", "delta_date").agg(F.min(F.struct(*order, "ncid_b")).alias("best"))
    former = former.select("ncid_a", "delta_date", "best.*")
    once = former.groupBy("ncid_b", "delta_date").agg(F.min(F.struct("unlikely", "days", "ncid_a")).alias("best"))
    return once.select(
        F.col("best.ncid_a").alias("ncid"),
        "delta_date",
        F.col("ncid_b").alias("former_ncid"),
        (-F.col("best.unlikely")).alias("score"),
    )


def returns_by_date(listings: DataFrame, returns: DataFrame) -> DataFrame:
    """``delta_date, new_keys, returns``: how many new keys each snapshot brought, and how many of
    them belong to people who returned."""
    new = listings.groupBy(F.col("since").alias("delta_date")).agg(F.count(F.lit(1)).alias("new_keys"))
    back = returns.groupBy("delta_date").agg(F.count(F.lit(1)).alias("returns"))
    first = listings.select(F.min("since")).scalar()
    counts = new.filter(F.col("delta_date") > first).join(back, "delta_date", "left")
    return counts.select("delta_date", "new_keys", F.coalesce("returns", F.lit(0)).alias("returns"))
