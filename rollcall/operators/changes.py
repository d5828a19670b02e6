"""Comparing consecutive snapshots of the register.

A change row is an eligible row of the newer snapshot that has no eligible row of the same
person in the older one (a new registration), or whose county or precinct differs from a
matching older row (a move). Removals and changes to other attributes make no change row.

Scale notes
-----------
* Every pairwise analysis here is one equi-join of the history with itself on
  ``(ncid, pair date)``, so all consecutive pairs of a long history run as one plan.
* Rows with a null key never match; they are split off before the join, so a mass of
  keyless rows cannot pile up in one join task.
* The older side is reduced to distinct ``(key, date, compared values)`` with a copy count
  before the join. A key repeated many times therefore joins as a handful of rows, and the
  multiplication that the semantics ask for happens only for rows that are output.
* Most people stay where they are from one snapshot to the next. Who changed is found from
  keys, counties and precincts alone; all other columns are shuffled for those people only (see
  :mod:`rollcall.operators.sieve`).
* The pair table has one row per snapshot date (a catalog-sized table). It is collected and
  applied as an ``IN`` filter, which reaches the Parquet scan, and as literal date maps, so
  no join with it is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.expressions import eligible_flag, is_eligible, street_name
from rollcall.operators.sieve import sift
from rollcall.schema import CHANGE_SCHEMA, FLAG_COLUMNS, SOURCE_COLUMNS, further_columns

KEY = "ncid"


def eligible(df: DataFrame) -> DataFrame:
    """Active rows with a precinct and a race code (a single space counts as present)."""
    return df.filter(is_eligible())


def history_pairs(history: DataFrame) -> DataFrame:
    """``(snapshot_date, prev_date)`` for every consecutive pair of distinct snapshot dates.

    The dates are read once and the pair table is built as a small local table: it has one
    row per snapshot, so every plan that uses it gets it as literals instead of rescanning
    the history.
    """
    spark = history.sparkSession
    dates = sorted(r[0] for r in history.select("snapshot_date").distinct().collect() if r[0])
    rows = list(zip(dates[1:], dates[:-1]))
    return spark.createDataFrame(rows, "snapshot_date date, prev_date date")


def pair_table(spark, new_date, old_date) -> DataFrame:
    """A one-row pair table for comparing two chosen snapshots."""
    return spark.createDataFrame(
        [(_as_date(new_date), _as_date(old_date))], "snapshot_date date, prev_date date"
    )


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


class _Pairs:
    """A pair table as literals: date filters and date-to-date maps.

    A pair table has at most one row per snapshot date, so it is collected and becomes an
    ``IN`` filter (pushed into the scan, pruning snapshot partitions) and literal maps,
    which replace joins with the pair table.
    """

    def __init__(self, pairs: DataFrame):
        rows = pairs.select("snapshot_date", "prev_date").distinct().collect()
        self.new_to_prev = {}
        self.prev_to_new = {}
        for new, prev in rows:
            if new in self.new_to_prev or prev in self.prev_to_new:
                raise ValueError("each snapshot may be the newer and the older side of one pair")
            self.new_to_prev[new] = prev
            self.prev_to_new[prev] = new

    def __bool__(self) -> bool:
        return bool(self.new_to_prev)

    @staticmethod
    def _lookup(mapping: dict, c: Column) -> Column:
        pairs = [x for k, v in sorted(mapping.items()) for x in (F.lit(k), F.lit(v))]
        return F.element_at(F.create_map(*pairs), c)

    def dates(self) -> list:
        return sorted(set(self.new_to_prev) | set(self.prev_to_new))

    def newer(self, rows: DataFrame) -> DataFrame:
        """Rows of each pair's newer snapshot, with ``prev_date``."""
        d = F.col("snapshot_date")
        return rows.filter(d.isin(list(self.new_to_prev))).withColumn(
            "prev_date", self._lookup(self.new_to_prev, d)
        )

    def older(self, rows: DataFrame) -> DataFrame:
        """Rows of each pair's older snapshot as ``prev_date``, with ``delta_date``."""
        d = F.col("snapshot_date")
        return (
            rows.filter(d.isin(list(self.prev_to_new)))
            .withColumn("delta_date", self._lookup(self.prev_to_new, d))
            .withColumnRenamed("snapshot_date", "prev_date")
        )

    def restrict(self, history: DataFrame) -> DataFrame:
        """Only the snapshots that take part in a pair."""
        return history.filter(F.col("snapshot_date").isin(self.dates()))


def _older_counts(old: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct ``(ncid, prev_date, cols)`` of the older side with their number of copies.

    Copies are counted before they are shuffled, so a key repeated many times costs one row
    per task.
    """
    keyed = old.filter(F.col(KEY).isNotNull())
    return keyed.groupBy(KEY, "prev_date", *cols).agg(F.count(F.lit(1)).alias("_copies"))


def _with_changed_rows(new: DataFrame, old: DataFrame, differs: Column, compared: list[str]) -> DataFrame:
    """Each keyed newer row with each group of older rows that differs from it, or with none if the
    key is new. ``old`` comes from :func:`_older_counts`; ``differs`` compares the two sides and
    reads no newer column but the ``compared`` ones."""
    keyed = new.filter(F.col(KEY).isNotNull())

    def changed(rows: DataFrame) -> DataFrame:
        joined = rows.join(old, [KEY, "prev_date"], "left")
        return joined.filter(F.col("_copies").isNull() | F.coalesce(differs, F.lit(False)))

    people = changed(keyed.select(KEY, "prev_date", *compared)).select(KEY, "prev_date")
    return changed(sift(keyed, people, [KEY, "prev_date"]))


def _repeat(df: DataFrame, times: Column) -> DataFrame:
    """Each row ``times`` times (at least once)."""
    return df.withColumn("_rep", F.explode(F.array_repeat(F.lit(True), times.cast("int")))).drop(
        "_rep"
    )


def snapshot_keys(history: DataFrame) -> DataFrame:
    """What later snapshots are compared with: ``snapshot_date, ncid, county_id, precinct_abbrv``
    of eligible rows and their number of ``copies``."""
    keyed = eligible(history).filter(F.col(KEY).isNotNull())
    return keyed.groupBy("snapshot_date", KEY, "county_id", "precinct_abbrv").agg(F.count(F.lit(1)).alias("copies"))


def change_rows(history: DataFrame, pairs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Change rows for the given pairs of snapshots of ``history``.

    ``known`` may hold the :func:`snapshot_keys` of the older snapshots; their rows in ``history``
    are then not read.

    Output: the newer row's columns, ``delta_date`` (the newer date), the three flags
    and ``street_name``.

    * ``new_registration``: no eligible older row with the same non-null key.
    * ``moved_counties``: matched, both counties non-null and different.
    * ``moved_precints``: matched, equal counties and different precincts.

    A matched row appears once per older row whose county or precinct differs, so repeated
    older rows multiply rows. A null county with a changed precinct gives a row with all
    three flags false.
    """
    p = _Pairs(pairs)
    if not p:
        return history.sparkSession.createDataFrame([], CHANGE_SCHEMA)
    new = p.newer(eligible(history))
    old = p.older(snapshot_keys(p.restrict(history)) if known is None else known).select(
        KEY,
        "prev_date",
        F.col("county_id").alias("_old_county"),
        F.col("precinct_abbrv").alias("_old_precinct"),
        F.col("copies").alias("_copies"),
    )

    def finish(df: DataFrame, matched: Column) -> DataFrame:
        same_county = F.coalesce(F.col("_old_county") == F.col("county_id"), F.lit(False))
        return df.select(
            *SOURCE_COLUMNS,
            *further_columns(history),
            F.col("snapshot_date").alias("delta_date"),
            (~matched).alias("new_registration"),
            (matched & F.coalesce(F.col("_old_county") != F.col("county_id"), F.lit(False))).alias(
                "moved_counties"
            ),
            (
                matched
                & same_county
                & (F.col("_old_precinct") != F.col("precinct_abbrv"))
            ).alias("moved_precints"),
            street_name().alias("street_name"),
        )

    keyless = new.filter(F.col(KEY).isNull()).withColumns(
        {"_old_county": F.lit(None).cast("bigint"), "_old_precinct": F.lit(None).cast("string")}
    )
    matched = F.col("_copies").isNotNull()
    differs = (F.col("_old_county") != F.col("county_id")) | (
        F.col("_old_precinct") != F.col("precinct_abbrv")
    )
    kept = _with_changed_rows(new, old, differs, ["county_id", "precinct_abbrv"])
    kept = _repeat(kept, F.coalesce(F.col("_copies"), F.lit(1)))
    return finish(kept, matched).unionByName(finish(keyless, F.lit(False)))


def delta_history(history: DataFrame) -> DataFrame:
    """Change rows of every consecutive pair of distinct snapshot dates; the first gives none."""
    return change_rows(history, history_pairs(history))


def snapshot_delta(history: DataFrame, new_date, old_date) -> DataFrame:
    """Change rows between two chosen snapshots of a history."""
    spark = history.sparkSession
    return change_rows(history, pair_table(spark, new_date, old_date))


def diff_frames(new: DataFrame, old: DataFrame, delta_date) -> DataFrame:
    """Change rows between two snapshot DataFrames holding the source columns."""
    d = _as_date(delta_date)
    prev = d - dt.timedelta(days=1)
    hist = new.select(F.lit(d).alias("snapshot_date"), *SOURCE_COLUMNS).unionByName(
        old.select(F.lit(prev).alias("snapshot_date"), *SOURCE_COLUMNS)
    )
    return snapshot_delta(hist, d, prev)


def quick_diff(history: DataFrame, old_date, new_date) -> DataFrame:
    """Ad-hoc diff of two unfiltered snapshots.

    One row per active new row with no old row of the same non-null key, and one per
    (active new row, old row of that key) whose precincts are both non-null and differ.
    County, race and the old status are ignored. Output: the new row's delivered columns.
    """
    spark = history.sparkSession
    columns = SOURCE_COLUMNS + further_columns(history)
    p = _Pairs(pair_table(spark, new_date, old_date))
    rows = p.restrict(history)
    new = p.newer(rows).filter(F.col("status_cd") == "A")
    old = _older_counts(
        p.older(rows).select(KEY, "prev_date", F.col("precinct_abbrv").alias("_old_p")),
        ["_old_p"],
    )
    keyless = new.filter(F.col(KEY).isNull()).select(*columns)
    kept = _with_changed_rows(new, old, F.col("_old_p") != F.col("precinct_abbrv"), ["precinct_abbrv"])
    kept = _repeat(kept, F.coalesce(F.col("_copies"), F.lit(1))).select(*columns)
    return kept.unionByName(keyless)


def diff_counts(history: DataFrame, old_date, new_date) -> DataFrame:
    """One row: ``old_t_cnt``, ``new_t_cnt`` (all rows of each snapshot) and ``delta_cnt``
    (rows of the ad-hoc diff), computed in a single aggregation without joins of results."""
    o, n = _as_date(old_date), _as_date(new_date)
    tagged = history.filter(F.col("snapshot_date").isin(o, n)).select(
        F.when(F.col("snapshot_date") == o, "old").otherwise("new").alias("_t")
    ).unionByName(quick_diff(history, o, n).select(F.lit("delta").alias("_t")))
    counted = tagged.agg(
        *[
            F.count_if(F.col("_t") == t).alias(name)
            for t, name in [("old", "old_t_cnt"), ("new", "new_t_cnt"), ("delta", "delta_cnt")]
        ]
    )
    return counted


def change_summary(changes: DataFrame) -> DataFrame:
    """Change rows counted by date, county and the three flags."""
    return changes.groupBy("delta_date", "county_id", *FLAG_COLUMNS).agg(
        F.count(F.lit(1)).alias("freq")
    )


def _eligible_pair_sides(history: DataFrame, pairs: DataFrame, cols: list[str]):
    """(newer, older) eligible rows of each pair, keyed by ``(ncid, prev_date)``."""
    p = _Pairs(pairs)
    rows = eligible(p.restrict(history))
    new = p.newer(rows).filter(F.col(KEY).isNotNull())
    old = p.older(rows).filter(F.col(KEY).isNotNull())
    return new, old


def _counted_pair_join(new: DataFrame, old: DataFrame, new_cols, old_cols) -> DataFrame:
    """Join the two sides after reducing each to distinct values with copy counts.

    ``n`` is the number of (new row, old row) pairs behind each output row. Each side is
    aggregated before its shuffle, so a key repeated many times costs one row per distinct
    value instead of a product of rows.
    """
    n = new.groupBy(KEY, "prev_date", "snapshot_date", *new_cols).agg(
        F.count(F.lit(1)).alias("_n_new")
    )
    o = old.groupBy(KEY, "prev_date", *old_cols).agg(F.count(F.lit(1)).alias("_n_old"))
    j = n.join(o, [KEY, "prev_date"])
    return j.withColumn("n", F.col("_n_new") * F.col("_n_old")).withColumnRenamed(
        "snapshot_date", "delta_date"
    )


def county_flows(history: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Moves between counties per date: ``delta_date, from_county_id, to_county_id, freq``."""
    pairs = pairs if pairs is not None else history_pairs(history)
    new, old = _eligible_pair_sides(history, pairs, [])
    j = _counted_pair_join(
        new.select(KEY, "prev_date", "snapshot_date", F.col("county_id").alias("to_county_id")),
        old.select(KEY, "prev_date", F.col("county_id").alias("from_county_id")),
        ["to_county_id"],
        ["from_county_id"],
    )
    return (
        j.filter(F.col("from_county_id") != F.col("to_county_id"))
        .groupBy("delta_date", "from_county_id", "to_county_id")
        .agg(F.sum("n").alias("freq"))
    )


def party_switches(history: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Party changes per date and (new) county: ``delta_date, county_id, from_party, to_party, freq``."""
    pairs = pairs if pairs is not None else history_pairs(history)
    new, old = _eligible_pair_sides(history, pairs, [])
    j = _counted_pair_join(
        new.select(KEY, "prev_date", "snapshot_date", "county_id", F.col("party_cd").alias("to_party")),
        old.select(KEY, "prev_date", F.col("party_cd").alias("from_party")),
        ["county_id", "to_party"],
        ["from_party"],
    )
    return (
        j.filter(F.col("from_party") != F.col("to_party"))
        .groupBy("delta_date", "county_id", "from_party", "to_party")
        .agg(F.sum("n").alias("freq"))
    )


def status_transitions(history: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Status changes of all rows (not only eligible) per date, equal statuses included."""
    pairs = pairs if pairs is not None else history_pairs(history)
    p = _Pairs(pairs)
    rows = p.restrict(history)
    new = p.newer(rows).filter(F.col(KEY).isNotNull())
    old = p.older(rows).filter(F.col(KEY).isNotNull())
    j = _counted_pair_join(
        new.select(KEY, "prev_date", "snapshot_date", F.col("status_cd").alias("to_status")),
        old.select(KEY, "prev_date", F.col("status_cd").alias("from_status")),
        ["to_status"],
        ["from_status"],
    )
    return j.groupBy("delta_date", "from_status", "to_status").agg(F.sum("n").alias("freq"))


def address_changes_in_place(history: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """People whose address changed while county and precinct stayed the same.

    One row per matching (new row, old row) pair: ``delta_date, ncid, county_id,
    precinct_abbrv, old_address, new_address``.
    """
    pairs = pairs if pairs is not None else history_pairs(history)
    new, old = _eligible_pair_sides(history, pairs, [])
    j = _counted_pair_join(
        new.select(
            KEY, "prev_date", "snapshot_date", "county_id", "precinct_abbrv",
            F.col("res_street_address").alias("new_address"),
        ),
        old.select(
            KEY, "prev_date", F.col("county_id").alias("_oc"), F.col("precinct_abbrv").alias("_op"),
            F.col("res_street_address").alias("old_address"),
        ),
        ["county_id", "precinct_abbrv", "new_address"],
        ["_oc", "_op", "old_address"],
    )
    kept = j.filter(
        (F.col("_oc") == F.col("county_id"))
        & (F.col("_op") == F.col("precinct_abbrv"))
        & ~F.col("old_address").eqNullSafe(F.col("new_address"))
    )
    return _repeat(kept, F.col("n")).select(
        "delta_date", KEY, "county_id", "precinct_abbrv", "old_address", "new_address"
    )


def redrawn_precincts(history: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Precinct changes within a county, and how many of these people kept their address.

    Many people with a new precinct and the old address mean that the border moved, not they.
    ``delta_date, county_id, from_precinct, to_precinct, changed, same_address``.
    """
    pairs = pairs if pairs is not None else history_pairs(history)
    new, old = _eligible_pair_sides(history, pairs, [])
    j = _counted_pair_join(
        new.select(
            KEY, "prev_date", "snapshot_date", "county_id", F.col("precinct_abbrv").alias("to_precinct"),
            F.col("res_street_address").alias("_new_address"),
        ),
        old.select(
            KEY, "prev_date", F.col("county_id").alias("_old_county"),
            F.col("precinct_abbrv").alias("from_precinct"),
            F.col("res_street_address").alias("_old_address"),
        ),
        ["county_id", "to_precinct", "_new_address"],
        ["_old_county", "from_precinct", "_old_address"],
    )
    moved = j.filter(
        (F.col("_old_county") == F.col("county_id")) & (F.col("from_precinct") != F.col("to_precinct"))
    )
    kept = F.when(F.col("_old_address") == F.col("_new_address"), F.col("n")).otherwise(0)
    return moved.groupBy("delta_date", "county_id", "from_precinct", "to_precinct").agg(
        F.sum("n").alias("changed"), F.sum(kept).alias("same_address")
    )


def removed_registrations(history: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Eligible people of the older snapshot with no eligible row in the newer one.

    One row per distinct ``(ncid, county_id, precinct_abbrv)`` of their older rows.
    """
    pairs = pairs if pairs is not None else history_pairs(history)
    new, old = _eligible_pair_sides(history, pairs, [])
    gone = old.select("delta_date", KEY, "prev_date", "county_id", "precinct_abbrv").join(
        new.select(KEY, "prev_date"), [KEY, "prev_date"], "left_anti"
    )
    return gone.select("delta_date", KEY, "county_id", "precinct_abbrv").distinct()


def reactivations(history: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """New registrations that are returns: the key had older rows, none of them eligible.

    ``delta_date, county_id`` (of the new row), ``freq``.
    """
    pairs = pairs if pairs is not None else history_pairs(history)
    p = _Pairs(pairs)
    rows = p.restrict(history)
    new = eligible(p.newer(rows)).filter(F.col(KEY).isNotNull())
    old = (
        p.older(rows)
        .filter(F.col(KEY).isNotNull())
        .groupBy(KEY, "prev_date")
        .agg(F.max(eligible_flag()).alias("_any_eligible"))
    )
    j = new.join(old, [KEY, "prev_date"]).filter(~F.col("_any_eligible"))
    return j.groupBy(F.col("snapshot_date").alias("delta_date"), "county_id").agg(
        F.count(F.lit(1)).alias("freq")
    )


def precinct_turnover(history: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Precincts (with a county) present in only one of two consecutive snapshots."""
    pairs = pairs if pairs is not None else history_pairs(history)
    p = _Pairs(pairs)
    sizes = (
        eligible(p.restrict(history))
        .filter(F.col("county_id").isNotNull())
        .groupBy("snapshot_date", "county_id", "precinct_abbrv")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    keys = ["delta_date", "county_id", "precinct_abbrv"]
    new = p.newer(sizes).select(
        F.col("snapshot_date").alias("delta_date"), "county_id", "precinct_abbrv",
        F.col("rows").alias("_new_rows"),
    )
    old = p.older(sizes).select(
        "delta_date", "county_id", "precinct_abbrv", F.col("rows").alias("_old_rows")
    )
    j = new.join(old, keys, "full_outer")
    return j.filter(F.col("_new_rows").isNull() | F.col("_old_rows").isNull()).select(
        *keys,
        F.when(F.col("_old_rows").isNull(), "appeared").otherwise("vanished").alias("change"),
        F.coalesce("_new_rows", "_old_rows").alias("rows"),
    )


# --- Reference SQL ------------------------------------------------------------------------
# Plain SQL statements of the same results over a view ``register_rows``, used by the tests
# as an independent second computation.

_SOURCE_LIST = ", ".join(f"n.{c}" for c in SOURCE_COLUMNS)

PAIRS_AND_ELIGIBLE_SQL = """
WITH dates AS (SELECT DISTINCT snapshot_date FROM register_rows),
pairs AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date FROM dates
),
elig AS (
  SELECT * FROM register_rows
  WHERE status_cd = 'A' AND precinct_abbrv IS NOT NULL AND race_code IS NOT NULL
)"""


MATCHED_PAIRS_SQL = PAIRS_AND_ELIGIBLE_SQL + """,
m AS (
  SELECT p.snapshot_date AS delta_date, n.ncid, n.county_id AS n_county, o.county_id AS o_county,
    n.precinct_abbrv AS n_precinct, o.precinct_abbrv AS o_precinct, n.party_cd AS n_party,
    o.party_cd AS o_party, n.res_street_address AS n_addr, o.res_street_address AS o_addr
  FROM elig n JOIN pairs p ON n.snapshot_date = p.snapshot_date
  JOIN elig o ON o.snapshot_date = p.prev_date AND o.ncid = n.ncid
)"""

COUNTY_FLOWS_SQL = MATCHED_PAIRS_SQL + """
SELECT delta_date, o_county AS from_county_id, n_county AS to_county_id, count(*) AS freq
FROM m WHERE o_county != n_county GROUP BY ALL
"""

PARTY_SWITCHES_SQL = MATCHED_PAIRS_SQL + """
SELECT delta_date, n_county AS county_id, o_party AS from_party, n_party AS to_party,
  count(*) AS freq
FROM m WHERE o_party != n_party GROUP BY ALL
"""

ADDRESS_CHANGES_IN_PLACE_SQL = MATCHED_PAIRS_SQL + """
SELECT delta_date, ncid, n_county AS county_id, n_precinct AS precinct_abbrv,
  o_addr AS old_address, n_addr AS new_address
FROM m WHERE o_county = n_county AND o_precinct = n_precinct AND o_addr IS DISTINCT FROM n_addr
"""

REMOVED_REGISTRATIONS_SQL = PAIRS_AND_ELIGIBLE_SQL + """
SELECT DISTINCT p.snapshot_date AS delta_date, o.ncid, o.county_id, o.precinct_abbrv
FROM elig o JOIN pairs p ON o.snapshot_date = p.prev_date
WHERE o.ncid IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM elig n WHERE n.snapshot_date = p.snapshot_date AND n.ncid = o.ncid)
"""

REACTIVATIONS_SQL = PAIRS_AND_ELIGIBLE_SQL + """
SELECT p.snapshot_date AS delta_date, n.county_id, count(*) AS freq
FROM elig n JOIN pairs p ON n.snapshot_date = p.snapshot_date
WHERE n.ncid IS NOT NULL
  AND EXISTS (SELECT 1 FROM register_rows o WHERE o.snapshot_date = p.prev_date AND o.ncid = n.ncid)
  AND NOT EXISTS (SELECT 1 FROM elig o WHERE o.snapshot_date = p.prev_date AND o.ncid = n.ncid)
GROUP BY ALL
"""

STATUS_TRANSITIONS_SQL = """
WITH dates AS (SELECT DISTINCT snapshot_date FROM register_rows),
pairs AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date FROM dates)
SELECT p.snapshot_date AS delta_date, o.status_cd AS from_status, n.status_cd AS to_status,
  count(*) AS freq
FROM register_rows n JOIN pairs p ON n.snapshot_date = p.snapshot_date
JOIN register_rows o ON o.snapshot_date = p.prev_date AND o.ncid = n.ncid
GROUP BY ALL
"""

PRECINCT_TURNOVER_SQL = PAIRS_AND_ELIGIBLE_SQL + """,
sz AS (SELECT snapshot_date, county_id, precinct_abbrv, count(*) AS rows FROM elig
       WHERE county_id IS NOT NULL GROUP BY ALL),
nw AS (SELECT p.snapshot_date AS delta_date, s.county_id, s.precinct_abbrv, s.rows
       FROM sz s JOIN pairs p ON s.snapshot_date = p.snapshot_date WHERE p.prev_date IS NOT NULL),
od AS (SELECT p.snapshot_date AS delta_date, s.county_id, s.precinct_abbrv, s.rows
       FROM sz s JOIN pairs p ON s.snapshot_date = p.prev_date)
SELECT coalesce(nw.delta_date, od.delta_date) AS delta_date,
  coalesce(nw.county_id, od.county_id) AS county_id,
  coalesce(nw.precinct_abbrv, od.precinct_abbrv) AS precinct_abbrv,
  CASE WHEN od.rows IS NULL THEN 'appeared' ELSE 'vanished' END AS change,
  coalesce(nw.rows, od.rows) AS rows
FROM nw FULL JOIN od ON nw.delta_date = od.delta_date AND nw.county_id = od.county_id
  AND nw.precinct_abbrv = od.precinct_abbrv
WHERE nw.rows IS NULL OR od.rows IS NULL
"""
