"""The build ledger: what a refresh has already published.

A mark is appended only after its output is completely written, so a half-written output
never counts as done. A mark counts when it names at least one file; repeated marks count
once. The ledger is a catalog-sized table (a few marks per snapshot), so it is broadcast
into the joins that decide what is pending.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.sources.catalog import VALID_SNAPSHOTS_SQL, snapshot_pairs

MARK_SCHEMA = T.StructType(
    [
        T.StructField("mark_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("for_date", T.DateType()),
        T.StructField("prev_date", T.DateType()),
        T.StructField("file_count", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("location", T.StringType()),
        # Columns of the output beyond the known ones.
        T.StructField("further", T.ArrayType(T.StringType())),
    ]
)
MARK_COLUMNS = MARK_SCHEMA.fieldNames()

#: The file count of a mark that takes back all earlier marks of the same output.
REVOKED = -1


def as_marks(df: DataFrame) -> DataFrame:
    """Bring a mark table to the ledger's columns (missing ones become null)."""
    return df.select(
        *[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in MARK_SCHEMA
        ]
    )


def live_marks(marks: DataFrame) -> DataFrame:
    """Marks that name at least one file and were not revoked later."""
    number = F.coalesce("mark_id", F.lit(0))
    output = Window.partitionBy("kind", "for_date", "prev_date")
    revoked = F.max(F.when(F.col("file_count") == REVOKED, number)).over(output)
    return (
        marks.withColumn("_revoked", revoked)
        .filter((F.col("file_count") > 0) & (F.col("_revoked").isNull() | (number > F.col("_revoked"))))
        .drop("_revoked")
    )


def done_marks(marks: DataFrame) -> DataFrame:
    """Marks that count, each ``(kind, for_date, prev_date)`` once."""
    return live_marks(marks).select("kind", "for_date", "prev_date").distinct()


def pending_outputs(snapshots: DataFrame, marks: DataFrame) -> DataFrame:
    """What a refresh still has to build: ``kind, for_date, prev_date``.

    * ``staged``: a usable snapshot with no staged mark.
    * ``changes``: a consecutive pair with no changes mark for the same two dates (a mark
      without ``prev_date`` never matches, so a pair split by a late snapshot is rebuilt).
    * ``current``: the newest snapshot when it has no current mark.
    """
    done = F.broadcast(done_marks(marks))
    staged = snapshots.select(
        F.lit("staged").alias("kind"), F.col("snapshot_date").alias("for_date")
    ).join(done.filter(F.col("kind") == "staged").select("for_date"), "for_date", "left_anti")
    pairs = snapshot_pairs(snapshots).select(
        F.col("snapshot_date").alias("for_date"), "prev_date"
    )
    changes = pairs.join(
        done.filter(F.col("kind") == "changes").select("for_date", "prev_date"),
        ["for_date", "prev_date"],
        "left_anti",
    ).select(F.lit("changes").alias("kind"), "for_date", "prev_date")
    newest = snapshots.select(F.max("snapshot_date").alias("for_date"))
    current = (
        newest.filter(F.col("for_date").isNotNull())
        .join(done.filter(F.col("kind") == "current").select("for_date"), "for_date", "left_anti")
        .select(F.lit("current").alias("kind"), "for_date")
    )
    nothing = F.lit(None).cast("date").alias("prev_date")
    return (
        staged.select("kind", "for_date", nothing)
        .unionByName(changes)
        .unionByName(current.select("kind", "for_date", nothing))
    )


class Ledger:
    """An append-only ledger table in a warehouse folder, seeded from existing marks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(MARK_SCHEMA).parquet(self.path)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], MARK_SCHEMA)
            raise

    def seed(self, marks: DataFrame) -> None:
        """Start the ledger from marks found in an existing warehouse."""
        as_marks(marks).write.mode("append").parquet(self.path)

    def outputs(self, kind: str) -> list:
        """The newest mark of each date whose output was written here, oldest date first."""
        marks = live_marks(self.read()).filter((F.col("kind") == kind) & F.col("location").isNotNull())
        newest = Window.partitionBy("for_date").orderBy(F.desc("mark_id"))
        marks = marks.withColumn("_n", F.row_number().over(newest)).filter("_n = 1")
        return marks.orderBy("for_date").collect()

    def append(self, kind, for_date, prev_date, file_count, row_count, location, further=None) -> None:
        """Record one finished output. Called only after its write has succeeded."""
        last = self.read().agg(F.max("mark_id")).collect()[0][0] or 0
        row = (
            last + 1,
            kind,
            for_date,
            prev_date,
            int(file_count),
            dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
            None if row_count is None else int(row_count),
            location,
            further,
        )
        self.spark.createDataFrame([row], MARK_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.path
        )

    def revoke(self, kind, for_date, prev_date=None) -> None:
        """Make earlier marks of an output count no longer."""
        self.append(kind, for_date, prev_date, REVOKED, None, None)


# Reference SQL of ``pending_outputs`` over views ``snapshot_catalog`` and ``build_marks``.
PENDING_OUTPUTS_SQL = f"""
WITH s AS ({VALID_SNAPSHOTS_SQL}),
p AS (SELECT snapshot_date AS for_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date FROM s),
m AS (SELECT DISTINCT kind, for_date, prev_date FROM build_marks WHERE file_count > 0)
SELECT 'staged' AS kind, snapshot_date AS for_date, CAST(NULL AS DATE) AS prev_date FROM s
WHERE snapshot_date NOT IN (SELECT for_date FROM m WHERE kind = 'staged')
UNION ALL
SELECT 'changes', for_date, prev_date FROM p WHERE prev_date IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM m WHERE kind = 'changes' AND m.for_date = p.for_date AND m.prev_date = p.prev_date)
UNION ALL
SELECT 'current', max(snapshot_date), CAST(NULL AS DATE) FROM s
HAVING max(snapshot_date) NOT IN (SELECT for_date FROM m WHERE kind = 'current')
"""
