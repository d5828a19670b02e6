"""The current register (eligible rows of the newest snapshot) and the lists built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.expressions import (
    ETHNICITY_CODES,
    GENERATION_NAMES,
    RACE_CODES,
    ethnicity_label,
    race_label,
    segment_columns,
    street_name,
)
from rollcall.operators.changes import eligible
from rollcall.schema import SOURCE_COLUMNS, further_columns
from rollcall.session import shared_dir
from rollcall.sources.tables import latest_snapshot


def with_street_name(df: DataFrame) -> DataFrame:
    return df.withColumn("street_name", street_name())


def current_view(history: DataFrame) -> DataFrame:
    """Every eligible row of the newest snapshot with its street name; repeats stay."""
    columns = [*SOURCE_COLUMNS, *further_columns(history), "street_name"]
    return with_street_name(eligible(latest_snapshot(history))).select(*columns)


def segment_view(current: DataFrame) -> DataFrame:
    """``county_id, precinct_id`` and the five demographic dimensions of each current row."""
    return current.select(
        "county_id", F.col("precinct_abbrv").alias("precinct_id"), *segment_columns()
    )


def _asc(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def list_counties(current: DataFrame) -> DataFrame:
    """Distinct ``(county_id, county_name)``, ordered by name (nulls last)."""
    return (
        current.select("county_id", F.col("county_desc").alias("county_name"))
        .distinct()
        .orderBy(*_asc("county_name", "county_id"))
    )


def list_precincts(current: DataFrame, county_id: int) -> DataFrame:
    """Distinct ``(precinct_id, precinct_desc)`` of one county with a precinct code, ordered."""
    return (
        current.filter((F.col("county_id") == county_id) & F.col("precinct_abbrv").isNotNull())
        .select(F.col("precinct_abbrv").alias("precinct_id"), "precinct_desc")
        .distinct()
        .orderBy(*_asc("precinct_id", "precinct_desc"))
    )


def party_domain(current: DataFrame) -> DataFrame:
    """Distinct party codes, sorted with null last."""
    return (
        current.select(F.col("party_cd").alias("party")).distinct().orderBy(*_asc("party"))
    )


def code_labels(current: DataFrame) -> DataFrame:
    """Counts of each (race, ethnicity) code pair with the published labels."""
    return (
        current.groupBy("race_code", "ethnic_code")
        .agg(F.count(F.lit(1)).alias("freq"))
        .select(
            "race_code",
            "ethnic_code",
            race_label().alias("race_label"),
            ethnicity_label().alias("ethnic_label"),
            "freq",
        )
    )


def domain_violations(segments: DataFrame) -> DataFrame:
    """Non-null dimension values outside their code sets, counted: ``column_name, value, freq``.

    Party codes are read from the data and never violate; nulls are valid.
    """
    domains = {
        "generation": GENERATION_NAMES,
        "race": RACE_CODES,
        "ethnicity": ETHNICITY_CODES,
    }
    bad = None
    for column, allowed in domains.items():
        part = segments.select(
            F.lit(column).alias("column_name"), F.col(column).alias("value")
        ).filter(F.col("value").isNotNull() & ~F.col("value").isin(allowed))
        bad = part if bad is None else bad.unionByName(part)
    return bad.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("freq"))


def address_parse_failures(current: DataFrame) -> DataFrame:
    """Per county: all rows, missing addresses, addresses with no street, parsed addresses."""
    addr, street = F.col("res_street_address"), F.col("street_name")
    return current.groupBy("county_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(addr.isNull()).alias("missing"),
        F.count_if(addr.isNotNull() & (street == "")).alias("unparsed"),
        F.count_if(street.isNotNull() & (street != "")).alias("parsed"),
    )


def normalized_precinct(code: Column) -> Column:
    """Precinct code as a careless reader sees it: trimmed, and digits compared as integers."""
    t = F.trim(code)
    return F.when(t.rlike(r"^[0-9]+\z"), F.regexp_replace(t, r"^0+(?=.)", "")).otherwise(t)


def precinct_code_collisions(current: DataFrame) -> DataFrame:
    """Distinct precinct codes of one county that become equal after trimming and, when both
    are digits, integer comparison: ``county_id, code_a, code_b, rows_a, rows_b``.

    Rows are first reduced to one per distinct code, so the pairing only ever sees the few
    spellings of one normalised code.
    """
    codes = (
        current.filter(F.col("precinct_abbrv").isNotNull())
        .groupBy("county_id", "precinct_abbrv")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("_norm", normalized_precinct(F.col("precinct_abbrv")))
    )
    a = codes.select(
        "county_id", "_norm", F.col("precinct_abbrv").alias("code_a"), F.col("rows").alias("rows_a")
    )
    b = codes.select(
        "county_id", "_norm", F.col("precinct_abbrv").alias("code_b"), F.col("rows").alias("rows_b")
    )
    return (
        a.join(b, ["county_id", "_norm"])
        .filter(F.col("code_a") < F.col("code_b"))
        .select("county_id", "code_a", "code_b", "rows_a", "rows_b")
    )


def precinct_walk_list(current: DataFrame, county_id: int, precinct_id: str) -> DataFrame:
    """One precinct's current voters in street order, numbered from 1.

    Numbering does not pass the precinct through one task: the rows are range-sorted over
    many tasks and checkpointed, each task's row count is collected (one number per task),
    and a row's position is its task's offset plus its index within the task.
    """
    spark = current.sparkSession
    shared_dir(spark)
    cols = ["ncid", "last_name", "first_name", "res_street_address", "street_name",
            "res_city_desc", "zip_code"]
    rows = current.filter(
        (F.col("county_id") == county_id) & (F.col("precinct_abbrv") == precinct_id)
    ).select(*cols)
    ordered = (
        rows.orderBy(*_asc("street_name", "res_street_address", "ncid"))
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = sorted(
        (r[0], r[1]) for r in ordered.groupBy("_task").count().collect()
    )
    offsets, total = {}, 0
    for task, n in counts:
        offsets[task] = total
        total += n
    offset = (
        F.element_at(
            F.create_map(*[x for t, o in offsets.items() for x in (F.lit(t), F.lit(o))]),
            F.col("_task"),
        )
        if offsets
        else F.lit(0)
    )
    index = F.col("_id") - F.shiftleft(F.col("_task").cast("bigint"), 33)
    return ordered.select(
        (offset + index + 1).cast("int").alias("position"), *cols
    )


# --- Reference SQL ------------------------------------------------------------------------
# The same results in plain SQL over a view ``register_rows``, for the tests.


CURRENT_VIEW_SQL = f"""
SELECT {", ".join(SOURCE_COLUMNS)},
  regexp_extract(res_street_address, '[^ ]+  ?(.+)  ', 1) AS street_name
FROM register_rows
WHERE snapshot_date = (SELECT max(snapshot_date) FROM register_rows)
  AND status_cd = 'A' AND precinct_abbrv IS NOT NULL AND race_code IS NOT NULL
"""

LATEST_SNAPSHOT_SQL = """
SELECT * FROM register_rows WHERE snapshot_date = (SELECT max(snapshot_date) FROM register_rows)
"""


LIST_COUNTIES_SQL = f"""
SELECT DISTINCT county_id, county_desc AS county_name FROM ({CURRENT_VIEW_SQL})
"""

BUSIEST_COUNTY_SQL = f"""(
  SELECT county_id FROM ({CURRENT_VIEW_SQL}) WHERE county_id IS NOT NULL
  GROUP BY county_id ORDER BY count(*) DESC, county_id LIMIT 1)"""

LIST_PRECINCTS_SQL = f"""
SELECT DISTINCT precinct_abbrv AS precinct_id, precinct_desc FROM ({CURRENT_VIEW_SQL})
WHERE county_id = {BUSIEST_COUNTY_SQL} AND precinct_abbrv IS NOT NULL
"""

PARTY_DOMAIN_SQL = f"SELECT DISTINCT party_cd AS party FROM ({CURRENT_VIEW_SQL})"

CODE_LABELS_SQL = f"""
SELECT race_code, ethnic_code,
  CASE race_code WHEN 'A' THEN 'Asian' WHEN 'B' THEN 'Black'
    WHEN 'I' THEN 'American Indian or Alaskan Native' WHEN 'M' THEN 'Two or more'
    WHEN 'O' THEN 'Other' WHEN 'P' THEN 'Hawaiian or Pacific Islander'
    WHEN 'U' THEN 'Undesignated' WHEN 'W' THEN 'White' END AS race_label,
  CASE ethnic_code WHEN 'HL' THEN 'Hispanic/Latino' WHEN 'NL' THEN 'Non-Hispanic/Latino'
    WHEN 'UN' THEN 'Undesignated' END AS ethnic_label,
  count(*) AS freq
FROM ({CURRENT_VIEW_SQL}) GROUP BY ALL
"""


ADDRESS_PARSE_FAILURES_SQL = f"""
SELECT county_id, count(*) AS rows,
  count(*) FILTER (WHERE res_street_address IS NULL) AS missing,
  count(*) FILTER (WHERE res_street_address IS NOT NULL AND street_name = '') AS unparsed,
  count(*) FILTER (WHERE street_name <> '') AS parsed
FROM ({CURRENT_VIEW_SQL}) GROUP BY county_id
"""

PRECINCT_CODE_COLLISIONS_SQL = f"""
WITH c AS (
  SELECT county_id, precinct_abbrv AS code, count(*) AS n,
    CASE WHEN regexp_full_match(trim(precinct_abbrv, ' '), '[0-9]+')
      THEN CAST(CAST(trim(precinct_abbrv, ' ') AS HUGEINT) AS VARCHAR)
      ELSE trim(precinct_abbrv, ' ') END AS norm
  FROM ({CURRENT_VIEW_SQL}) GROUP BY ALL)
SELECT a.county_id, a.code AS code_a, b.code AS code_b, a.n AS rows_a, b.n AS rows_b
FROM c a JOIN c b ON a.county_id = b.county_id AND a.norm = b.norm AND a.code < b.code
"""

BUSIEST_PRECINCT_OF_BUSIEST_COUNTY_SQL = f"""(
  SELECT precinct_abbrv FROM ({CURRENT_VIEW_SQL}) WHERE county_id = {BUSIEST_COUNTY_SQL}
  AND precinct_abbrv IS NOT NULL
  GROUP BY ALL ORDER BY count(*) DESC, precinct_abbrv LIMIT 1)"""

PRECINCT_WALK_LIST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY street_name NULLS LAST, res_street_address NULLS LAST,
    ncid NULLS LAST) AS INTEGER) AS position,
  ncid, last_name, first_name, res_street_address, street_name, res_city_desc, zip_code
FROM ({CURRENT_VIEW_SQL})
WHERE county_id = {BUSIEST_COUNTY_SQL} AND precinct_abbrv = {BUSIEST_PRECINCT_OF_BUSIEST_COUNTY_SQL}
"""
