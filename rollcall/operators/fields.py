"""A log of every change to any field between consecutive snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.changes import KEY, _Pairs, history_pairs
from rollcall.operators.sieve import sift
from rollcall.schema import SOURCE_COLUMNS, further_columns


def field_changes(history: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """``delta_date, ncid, column_name, old_values, new_values``: one row for each field of a person
    whose set of values differs between two consecutive snapshots.

    People count whatever their status, if both snapshots list them under a key. Null is a value;
    text is compared exactly, numbers as decimals. The values are in the byte order of their text,
    null last; a repeated row changes nothing. Columns that a history has beyond the known ones are
    compared too.

    A person whose rows are the same on both sides has the same digest there. Only people whose
    digests differ have their fields shuffled and compared.
    """
    p = _Pairs(pairs if pairs is not None else history_pairs(history))
    fields = [c for c in SOURCE_COLUMNS + further_columns(history) if c != KEY]
    columns = [KEY, "delta_date", "is_new", *fields]
    rows = p.restrict(history).filter(F.col(KEY).isNotNull())
    new = p.newer(rows).withColumnsRenamed({"snapshot_date": "delta_date"}).withColumn("is_new", F.lit(True))
    old = p.older(rows).withColumn("is_new", F.lit(False))
    texts = [F.col(c).cast("string").alias(c) for c in fields]
    both = new.unionByName(old, allowMissingColumns=True).select(*columns).select(KEY, "delta_date", "is_new", *texts)

    person = [KEY, "delta_date"]
    # Null and text must not share a digest, so each field says whether it is there.
    parts = [x for c in fields for x in (F.col(c).isNull(), F.col(c))]
    digests = both.select(*person, "is_new", F.xxhash64(*parts).alias("row"))
    sides = digests.groupBy(*person).agg(
        *(F.sort_array(F.collect_set(F.when(F.col("is_new") == side, F.col("row")))).alias(name)
          for side, name in ((True, "new_rows"), (False, "old_rows")))
    )
    changed = sides.filter((F.size("new_rows") > 0) & (F.size("old_rows") > 0) & (F.col("new_rows") != F.col("old_rows")))
    listed = sift(both, changed, person).unpivot([*person, "is_new"], fields, "column_name", "value")

    def values(side: bool):
        here = F.col("is_new") == side
        found = F.sort_array(F.collect_set(F.when(here, F.col("value"))))
        has_null = F.max(F.when(here, F.col("value").isNull()))
        # The null takes part as the last element.
        return F.when(has_null, F.concat(found, F.array(F.lit(None).cast("string")))).otherwise(found)

    compared = listed.groupBy(*person, "column_name").agg(values(False).alias("old_values"), values(True).alias("new_values"))
    differing = (F.size("old_values") > 0) & (F.size("new_values") > 0) & ~F.col("old_values").eqNullSafe(F.col("new_values"))
    return compared.filter(differing).select("delta_date", KEY, "column_name", "old_values", "new_values")


# --- Reference SQL ------------------------------------------------------------------------

_FIELDS = [c for c in SOURCE_COLUMNS if c != KEY]
_LISTED = " UNION ALL ".join(
    f"SELECT snapshot_date, ncid, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM register_rows" for c in _FIELDS
)

FIELD_CHANGES_SQL = f"""
WITH dates AS (SELECT DISTINCT snapshot_date FROM register_rows),
pairs AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date FROM dates),
v AS (
  SELECT snapshot_date, ncid, column_name, list(DISTINCT value ORDER BY value) FILTER (value IS NOT NULL) AS known,
    bool_or(value IS NULL) AS has_null
  FROM ({_LISTED}) WHERE ncid IS NOT NULL GROUP BY ALL),
s AS (
  SELECT snapshot_date, ncid, column_name,
    coalesce(known, []) || CASE WHEN has_null THEN [CAST(NULL AS VARCHAR)] ELSE [] END AS vals FROM v)
SELECT p.snapshot_date AS delta_date, n.ncid, n.column_name, o.vals AS old_values, n.vals AS new_values
FROM pairs p JOIN s n ON n.snapshot_date = p.snapshot_date
JOIN s o ON o.snapshot_date = p.prev_date AND o.ncid = n.ncid AND o.column_name = n.column_name
WHERE o.vals IS DISTINCT FROM n.vals
"""
