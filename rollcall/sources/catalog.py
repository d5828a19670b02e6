"""The landing catalog: one row per landing directory with its version tag.

The catalog is a control table with one row per delivery (at most one a day), so windows over
it without a partition key run in one task by design; it never grows with the register.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Directory names that are dates: four-digit year, one- or two-digit month and day.
DATE_NAME_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+\z"


def strip_tag(tag):
    """Tag text without surrounding spaces, tabs and line ends."""
    return F.regexp_replace(tag, _EDGE_SPACE, "")


def usable_directories(catalog: DataFrame) -> DataFrame:
    """Rows of ``catalog`` whose name is a calendar date and whose stripped tag is not empty,
    with ``snapshot_date`` and ``tag``."""
    name = F.col("dir_name")
    date = F.when(name.rlike(DATE_NAME_PATTERN), F.try_to_date(name, "yyyy-M-d"))
    dated = catalog.withColumns({"snapshot_date": date, "tag": strip_tag(F.col("tag_text"))})
    return dated.filter(F.col("snapshot_date").isNotNull() & (F.col("tag") != ""))


def valid_snapshots(catalog: DataFrame) -> DataFrame:
    """Usable snapshots: ``(snapshot_date, tag)``.

    A directory is usable when its name is a calendar date and its stripped tag is not
    empty. Two names of one date keep the one that sorts first.
    """
    return usable_directories(catalog).groupBy("snapshot_date").agg(
        F.min_by("tag", "dir_name").alias("tag"), F.min("dir_name").alias("dir_name")
    )


def snapshot_pairs(snapshots: DataFrame) -> DataFrame:
    """Each snapshot with the latest earlier one, whatever the gap: ``(snapshot_date, prev_date)``."""
    w = Window.orderBy("snapshot_date")
    return (
        snapshots.select("snapshot_date")
        .withColumn("prev_date", F.lag("snapshot_date").over(w))
        .filter(F.col("prev_date").isNotNull())
    )


def changed_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots admitted by the download guard: a tag equal to the last admitted one is skipped.

    A skipped row always repeats the last admitted tag, so comparing with the previous row's
    tag is the same as comparing with the last admitted one (A, A, B, A keeps 1, 3, 4).
    """
    w = Window.orderBy("snapshot_date")
    prev = F.lag("tag").over(w)
    return (
        snapshots.select("snapshot_date", "tag")
        .withColumn("_prev", prev)
        .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("tag")))
        .drop("_prev")
    )


# --- Reference SQL ------------------------------------------------------------------------
# The same results in plain SQL over a view ``snapshot_catalog``, for the tests.

VALID_SNAPSHOTS_SQL = r"""
WITH v AS (
  SELECT dir_name, CAST(try_strptime(dir_name, '%Y-%m-%d') AS DATE) AS snapshot_date,
    regexp_replace(tag_text, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS tag
  FROM snapshot_catalog WHERE regexp_full_match(dir_name, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
)
SELECT snapshot_date, arg_min(tag, dir_name) AS tag FROM v
WHERE snapshot_date IS NOT NULL AND tag <> '' GROUP BY snapshot_date
"""

SNAPSHOT_PAIRS_SQL = f"""
SELECT * FROM (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
  FROM ({VALID_SNAPSHOTS_SQL})) WHERE prev_date IS NOT NULL
"""

CHANGED_SNAPSHOTS_SQL = f"""
SELECT snapshot_date, tag FROM (
  SELECT *, lag(tag) OVER (ORDER BY snapshot_date) AS prev_tag FROM ({VALID_SNAPSHOTS_SQL}))
WHERE prev_tag IS NULL OR prev_tag <> tag
"""
