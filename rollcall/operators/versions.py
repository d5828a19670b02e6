"""A versioned history: each record once for each time it stayed the same.

Most records do not change from one snapshot to the next, so storing a record with the dates
between which it was valid takes a fraction of the space of all snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.schema import SOURCE_COLUMNS

VERSION_COLUMNS = [*SOURCE_COLUMNS, "copies", "valid_from", "valid_to"]


def register_versions(history: DataFrame) -> DataFrame:
    """The source columns of each record, ``copies``, ``valid_from`` and ``valid_to``.

    A version covers consecutive snapshots that all hold the record exactly ``copies`` times.
    Rows are counted before they are shuffled; after that, a record has one row per snapshot
    at most, so a record repeated any number of times stays a small group.
    """
    dates = sorted(r[0] for r in history.select("snapshot_date").distinct().collect() if r[0])
    numbers = history.sparkSession.createDataFrame(
        [(d, i) for i, d in enumerate(dates)], "snapshot_date date, _number int"
    )
    counted = history.groupBy("snapshot_date", *SOURCE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    # One row per snapshot date, so this side is always small.
    numbered = counted.join(F.broadcast(numbers), "snapshot_date")
    same = Window.partitionBy(*SOURCE_COLUMNS, "copies").orderBy("_number")
    runs = numbered.withColumn("_run", F.col("_number") - F.row_number().over(same))
    return (
        runs.groupBy(*SOURCE_COLUMNS, "copies", "_run")
        .agg(F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to"))
        .select(*VERSION_COLUMNS)
    )


def restore_snapshot(versions: DataFrame, snapshot_date) -> DataFrame:
    """The rows of one snapshot, repeated ones included; none for a date before or after all
    versions. Only dates that were staged can be restored."""
    valid = versions.filter(F.lit(snapshot_date).cast("date").between(F.col("valid_from"), F.col("valid_to")))
    return valid.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*SOURCE_COLUMNS)
