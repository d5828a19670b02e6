"""Where the voters of each precinct came from since the snapshot before, and where they went."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.changes import KEY, PAIRS_AND_ELIGIBLE_SQL, _Pairs, history_pairs, snapshot_keys


def precinct_balance(history: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """``delta_date, county_id, precinct_abbrv, before, registered, moved_in, removed, moved_out,
    after`` for each precinct with anyone in one of two consecutive snapshots.

    People are eligible rows with a key, counted once in each precinct they are listed in. Of those
    who are only in the newer snapshot, ``registered`` were eligible nowhere before and ``moved_in``
    were elsewhere; of those only in the older one, ``removed`` are eligible nowhere now and
    ``moved_out`` are elsewhere. Rows without a county count as elsewhere. Always ``after = before +
    registered + moved_in - removed - moved_out``.
    """
    p = _Pairs(pairs if pairs is not None else history_pairs(history))
    keys = snapshot_keys(p.restrict(history)).drop("copies")
    places = ["county_id", "precinct_abbrv"]
    new = p.newer(keys).select(KEY, F.col("snapshot_date").alias("delta_date"), *places, F.lit(True).alias("is_new"))
    old = p.older(keys).select(KEY, "delta_date", *places, F.lit(False).alias("is_new"))
    person = [KEY, "delta_date"]
    # A person is in few precincts, so their places fit in one row.
    place = F.struct(*places)
    people = new.unionByName(old).groupBy(*person).agg(
        F.collect_set(F.when(F.col("is_new"), place)).alias("now"),
        F.collect_set(F.when(~F.col("is_new"), place)).alias("then"),
    )
    each = people.select(
        "delta_date", "now", "then", F.explode(F.array_union("now", "then")).alias("place")
    ).select(
        "delta_date",
        "place.*",
        F.array_contains("now", F.col("place")).alias("is_now"),
        F.array_contains("then", F.col("place")).alias("was_then"),
        (F.size("now") == 0).alias("nowhere_now"),
        (F.size("then") == 0).alias("nowhere_then"),
    )
    arrived, left = F.expr("is_now AND NOT was_then"), F.expr("was_then AND NOT is_now")
    return each.filter(F.col("county_id").isNotNull()).groupBy("delta_date", *places).agg(
        F.count_if("was_then").alias("before"),
        F.count_if(arrived & F.col("nowhere_then")).alias("registered"),
        F.count_if(arrived & ~F.col("nowhere_then")).alias("moved_in"),
        F.count_if(left & F.col("nowhere_now")).alias("removed"),
        F.count_if(left & ~F.col("nowhere_now")).alias("moved_out"),
        F.count_if("is_now").alias("after"),
    )


# --- Reference SQL ------------------------------------------------------------------------

PRECINCT_BALANCE_SQL = PAIRS_AND_ELIGIBLE_SQL + """,
k AS (SELECT DISTINCT snapshot_date, ncid, county_id, precinct_abbrv FROM elig WHERE ncid IS NOT NULL),
n AS (SELECT p.snapshot_date AS d, k.ncid, county_id, precinct_abbrv FROM k JOIN pairs p USING (snapshot_date)
      WHERE p.prev_date IS NOT NULL),
o AS (SELECT p.snapshot_date AS d, k.ncid, county_id, precinct_abbrv FROM k JOIN pairs p ON k.snapshot_date = p.prev_date),
j AS (
  SELECT coalesce(n.d, o.d) AS delta_date, coalesce(n.county_id, o.county_id) AS county_id,
    coalesce(n.precinct_abbrv, o.precinct_abbrv) AS precinct_abbrv, n.ncid IS NOT NULL AS is_now, o.ncid IS NOT NULL AS was_then,
    coalesce(n.ncid, o.ncid) AS who
  FROM n FULL JOIN o ON n.d = o.d AND n.ncid = o.ncid AND n.county_id = o.county_id AND n.precinct_abbrv = o.precinct_abbrv
  WHERE coalesce(n.county_id, o.county_id) IS NOT NULL)
SELECT delta_date, county_id, precinct_abbrv, count(*) FILTER (was_then) AS before,
  count(*) FILTER (NOT was_then AND (delta_date, who) NOT IN (SELECT d, ncid FROM o)) AS registered,
  count(*) FILTER (NOT was_then AND (delta_date, who) IN (SELECT d, ncid FROM o)) AS moved_in,
  count(*) FILTER (NOT is_now AND (delta_date, who) NOT IN (SELECT d, ncid FROM n)) AS removed,
  count(*) FILTER (NOT is_now AND (delta_date, who) IN (SELECT d, ncid FROM n)) AS moved_out,
  count(*) FILTER (is_now) AS after
FROM j GROUP BY ALL
"""
