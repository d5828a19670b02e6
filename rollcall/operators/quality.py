"""Validation of staged snapshots before they are published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.expressions import eligible_flag
from rollcall.operators.sieve import sift
from rollcall.schema import SOURCE_COLUMNS


def _count() -> Column:
    return F.count(F.lit(1))


def snapshot_profile(history: DataFrame) -> DataFrame:
    """Per snapshot: sizes, eligibility and the common defects.

    Two aggregation levels: first per ``(snapshot_date, ncid)``, which gives the repeated-key
    count, then per date. Both combine map-side, so the keyless rows of a snapshot cost one
    partial row per task.
    """
    per_key = history.groupBy("snapshot_date", "ncid").agg(
        _count().alias("_rows"),
        F.count_if(F.col("status_cd") == "A").alias("_active"),
        F.count_if(eligible_flag()).alias("_eligible"),
        F.count_if(F.col("precinct_abbrv").isNull()).alias("_null_precinct"),
        F.count_if(F.col("precinct_abbrv") == " ").alias("_blank_precinct"),
        F.count_if(F.col("race_code") == " ").alias("_blank_race"),
        F.count_if(F.col("birth_year").isNull()).alias("_null_birth_year"),
    )
    keyed = F.col("ncid").isNotNull()
    return per_key.groupBy("snapshot_date").agg(
        F.sum("_rows").alias("rows"),
        F.sum("_active").alias("active"),
        F.sum("_eligible").alias("eligible"),
        F.count_if(keyed).alias("distinct_ncids"),
        F.coalesce(F.sum(F.when(~keyed, F.col("_rows"))), F.lit(0)).alias("null_ncid"),
        F.coalesce(F.sum(F.when(keyed & (F.col("_rows") > 1), F.col("_rows"))), F.lit(0)).alias(
            "repeated_key_rows"
        ),
        F.sum("_null_precinct").alias("null_precinct"),
        F.sum("_blank_precinct").alias("blank_precinct"),
        F.sum("_blank_race").alias("blank_race"),
        F.sum("_null_birth_year").alias("null_birth_year"),
    )


def duplicate_ncids(history: DataFrame) -> DataFrame:
    """Keys listed more than once in one snapshot, with their distinct precincts and whether
    all their rows are identical (nulls equal to nulls).

    Repeated keys are found first from ``(snapshot_date, ncid)`` alone, a narrow shuffle
    with map-side counts; only their rows then travel whole to be compared.
    """
    keyed = history.filter(F.col("ncid").isNotNull())
    repeated = (
        keyed.groupBy("snapshot_date", "ncid")
        .agg(_count().alias("rows"))
        .filter(F.col("rows") > 1)
    )
    rows = keyed.join(repeated.select("snapshot_date", "ncid"), ["snapshot_date", "ncid"], "left_semi")
    row = F.struct(*SOURCE_COLUMNS)
    return (
        rows.groupBy("snapshot_date", "ncid")
        .agg(
            _count().alias("rows"),
            F.count_distinct("precinct_abbrv").alias("distinct_precincts"),
            F.min(row).alias("_lo"),
            F.max(row).alias("_hi"),
        )
        .select(
            "snapshot_date",
            "ncid",
            "rows",
            "distinct_precincts",
            F.col("_lo").eqNullSafe(F.col("_hi")).alias("exact"),
        )
    )


def county_name_conflicts(history: DataFrame) -> DataFrame:
    """Counties spelled more than one way within a snapshot: one row per spelling with its rows."""
    spellings = (
        history.filter(F.col("county_id").isNotNull() & F.col("county_desc").isNotNull())
        .groupBy("snapshot_date", "county_id", "county_desc")
        .agg(_count().alias("rows"))
    )
    w = Window.partitionBy("snapshot_date", "county_id")
    return (
        spellings.withColumn("_n", F.count(F.lit(1)).over(w))
        .filter(F.col("_n") > 1)
        .drop("_n")
    )


def exact_duplicate_rows(history: DataFrame) -> DataFrame:
    """Rows identical in every column that occur more than once, with ``copies``.

    A 64-bit hash of each row is counted first (a narrow shuffle with map-side counts). Rows whose
    hash does not repeat stay where they are; the others are grouped on all their columns, which
    settles hash collisions and null placement exactly.
    """
    cols = history.columns
    hashed = history.withColumn("_h", F.xxhash64(*[F.col(c) for c in cols]))
    repeated = hashed.groupBy("_h").agg(_count().alias("_n")).filter(F.col("_n") > 1)
    candidates = sift(hashed, repeated, ["_h"])
    return (
        candidates.groupBy(*cols)
        .agg(_count().alias("copies"))
        .filter(F.col("copies") > 1)
    )


def voter_timelines(history: DataFrame) -> DataFrame:
    """Per person: first and last snapshot, snapshots present, eligible snapshots, distinct
    counties and gaps (snapshot dates of the table between first and last without a row).

    Gaps come from the rank of the first and last dates among all snapshot dates; the
    dates (one per snapshot) are read once and applied as a literal date-to-rank map.
    """
    keyed = history.filter(F.col("ncid").isNotNull())
    per_date = keyed.groupBy("ncid", "snapshot_date").agg(F.max(eligible_flag()).alias("_elig"))
    person = per_date.groupBy("ncid").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        _count().alias("snapshots"),
        F.count_if("_elig").alias("eligible_snapshots"),
    )
    counties = (
        keyed.filter(F.col("county_id").isNotNull())
        .select("ncid", "county_id")
        .distinct()
        .groupBy("ncid")
        .agg(_count().alias("counties"))
    )
    dates = sorted(r[0] for r in history.select("snapshot_date").distinct().collect() if r[0])
    rank_of = F.create_map(*[x for i, d in enumerate(dates, 1) for x in (F.lit(d), F.lit(i))])
    out = person.join(counties, "ncid", "left")
    return out.select(
        "ncid",
        "first_seen",
        "last_seen",
        "snapshots",
        "eligible_snapshots",
        F.coalesce("counties", F.lit(0)).cast("bigint").alias("counties"),
        (
            F.element_at(rank_of, F.col("last_seen"))
            - F.element_at(rank_of, F.col("first_seen"))
            + 1
            - F.col("snapshots")
        )
        .cast("bigint")
        .alias("gaps"),
    )


# --- Reference SQL ------------------------------------------------------------------------
# The same results in plain SQL over a view ``register_rows``, for the tests.

_ALL = ", ".join(SOURCE_COLUMNS)

SNAPSHOT_PROFILE_SQL = """
WITH k AS (SELECT snapshot_date, ncid, count(*) AS c FROM register_rows GROUP BY ALL)
SELECT r.snapshot_date, count(*) AS rows,
  count(*) FILTER (WHERE status_cd = 'A') AS active,
  count(*) FILTER (WHERE status_cd = 'A' AND precinct_abbrv IS NOT NULL
                   AND race_code IS NOT NULL) AS eligible,
  count(DISTINCT r.ncid) AS distinct_ncids,
  count(*) FILTER (WHERE r.ncid IS NULL) AS null_ncid,
  count(*) FILTER (WHERE k.c > 1) AS repeated_key_rows,
  count(*) FILTER (WHERE precinct_abbrv IS NULL) AS null_precinct,
  count(*) FILTER (WHERE precinct_abbrv = ' ') AS blank_precinct,
  count(*) FILTER (WHERE race_code = ' ') AS blank_race,
  count(*) FILTER (WHERE birth_year IS NULL) AS null_birth_year
FROM register_rows r LEFT JOIN k ON k.snapshot_date = r.snapshot_date AND k.ncid = r.ncid
GROUP BY r.snapshot_date
"""

DUPLICATE_NCIDS_SQL = f"""
SELECT snapshot_date, ncid, count(*) AS rows, count(DISTINCT precinct_abbrv) AS distinct_precincts,
  count(DISTINCT ({_ALL})) = 1 AS exact
FROM register_rows WHERE ncid IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

COUNTY_NAME_CONFLICTS_SQL = """
WITH s AS (SELECT snapshot_date, county_id, county_desc, count(*) AS rows FROM register_rows
           WHERE county_id IS NOT NULL AND county_desc IS NOT NULL GROUP BY ALL)
SELECT * FROM s WHERE (snapshot_date, county_id) IN (
  SELECT (snapshot_date, county_id) FROM s GROUP BY ALL HAVING count(*) > 1)
"""

EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT snapshot_date, {_ALL}, count(*) AS copies FROM register_rows GROUP BY ALL
HAVING count(*) > 1
"""

VOTER_TIMELINES_SQL = """
WITH d AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS r
           FROM (SELECT DISTINCT snapshot_date FROM register_rows)),
p AS (SELECT ncid, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
        count(DISTINCT snapshot_date) AS snapshots,
        count(DISTINCT snapshot_date) FILTER (WHERE status_cd = 'A' AND precinct_abbrv IS NOT NULL
          AND race_code IS NOT NULL) AS eligible_snapshots,
        count(DISTINCT county_id) AS counties
      FROM register_rows WHERE ncid IS NOT NULL GROUP BY ncid)
SELECT p.ncid, first_seen, last_seen, snapshots, eligible_snapshots, counties,
  d1.r - d0.r + 1 - snapshots AS gaps
FROM p JOIN d d0 ON d0.snapshot_date = first_seen JOIN d d1 ON d1.snapshot_date = last_seen
"""
