"""Publishing the change table and the current register as partitioned Parquet.

Layout
------
* Change table: ``<root>/delta_date=D/county_id=C/precinct_abbrv=P/*.parquet``. Each change
  set (one snapshot pair) owns its ``delta_date=D`` folder and is written by a static
  overwrite of that folder alone, so rebuilding a date replaces exactly its rows, including
  precincts that no longer occur, and leaves every other date untouched. A warehouse gives each
  build a root of its own, ``build=B``, and readers open the folders that the ledger names: they
  see a date as it was or as it is now, never half of it.
* Current register: ``<root>/<as-of date>/county_id=C/precinct_abbrv=P/*.parquet``. Every
  publication goes to its own folder, and readers take the folder named by the newest
  current mark in the ledger, so a reader never sees a half-replaced table and precincts
  that vanished are gone.

Each task sorts its rows by partition columns and street name before writing, so every file
is in street order. How rows reach the writer tasks differs by table:

* The current register is range-partitioned on ``(county_id, precinct_abbrv, street_name)``.
  The range bounds come from a sample of a plain scan, so they are cheap; a very large
  precinct is cut by street into several tasks, and all writer tasks run in parallel.
* Change sets come out of a join, which a range sample would compute twice. Their rows are
  first saved in the shared checkpoint folder (a change set is a small part of a snapshot), so
  that a lost executor does not redo the join during the write, and then range-partitioned
  like the current register. All dates that the table does not hold yet are written by one job.

Reading back pins the schema, so precinct codes such as ``'01'`` and ``'1'`` stay distinct
text.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.schema import (
    CHANGE_PARTITIONS,
    CHANGE_SCHEMA,
    CURRENT_PARTITIONS,
    CURRENT_SCHEMA,
    SOURCE_COLUMNS,
)
from rollcall.session import path_exists, saved

# Partition value Spark writes for null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _write(df: DataFrame, path: str, partitions: list[str], mode: str = "overwrite") -> None:
    rows = range_clustered(df, partitions)
    rows.write.mode(mode).option("compression", "zstd").partitionBy(*partitions).parquet(path)


def range_clustered(df: DataFrame, partitions: list[str], sort_by: str = "street_name") -> DataFrame:
    """Rows range-partitioned on the partition columns and street, sorted within each task."""
    keys = [F.col(c).asc_nulls_last() for c in [*partitions, sort_by]]
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def write_current(current: DataFrame, path: str) -> tuple[int, int]:
    """Write a current register to its own folder; returns ``(files, rows)``."""
    _write(current, path, CURRENT_PARTITIONS)
    written = read_current(current.sparkSession, path)
    return len(written.inputFiles()), written.count()


def _read(
    spark: SparkSession, path: str, schema: T.StructType, further: list[str] | None, folders: list[str] | None = None
) -> DataFrame:
    """A published table with ``schema`` and, after the source columns, the ``further`` ones; only
    its ``folders`` if they are named."""
    more = [T.StructField(c, T.StringType()) for c in further or []]
    n = len(SOURCE_COLUMNS)
    wanted = T.StructType([*schema.fields[:n], *more, *schema.fields[n:]])
    reader = spark.read.schema(wanted).option("basePath", path)
    return reader.parquet(*(folders or [path])).select(*wanted.names)


def read_current(spark: SparkSession, path: str, further: list[str] | None = None) -> DataFrame:
    """A published current register, with the register's types and column order."""
    return _read(spark, path, CURRENT_SCHEMA, further)


def change_set_path(root: str, delta_date) -> str:
    return f"{root.rstrip('/')}/delta_date={delta_date}"


def write_change_sets(rows: DataFrame, root: str, dates: list) -> dict:
    """Replace the change rows of ``dates``; returns ``{date: (files, rows)}``.

    An empty change set still leaves one empty file, so that a finished empty set is told
    apart from one that was never written.
    """
    spark = rows.sparkSession
    kept = saved(rows.filter(F.col("delta_date").isin(dates)), "change-sets")
    counts = {str(d): n for d, n in kept.groupBy("delta_date").count().collect()}
    new = [d for d in dates if str(d) in counts and not path_exists(spark, change_set_path(root, d))]
    if new:
        _write(kept.filter(F.col("delta_date").isin(new)), root, CHANGE_PARTITIONS, "append")
    for d in dates:
        path = change_set_path(root, d)
        if d in new:
            continue
        body = kept.filter(F.col("delta_date") == F.lit(d)).drop("delta_date")
        _write(body, path, CHANGE_PARTITIONS[1:])
        if str(d) not in counts:
            empty = spark.createDataFrame([], CHANGE_SCHEMA).drop(*CHANGE_PARTITIONS)
            empty.coalesce(1).write.mode("overwrite").parquet(
                f"{path}/county_id={NULL_PARTITION}/precinct_abbrv={NULL_PARTITION}"
            )
    names = read_changes(spark, root, folders=[change_set_path(root, d) for d in dates]).inputFiles()
    files = Counter(name.split("/delta_date=")[1].split("/")[0] for name in names)
    return {d: (files[str(d)], counts.get(str(d), 0)) for d in dates}


def write_change_set(rows: DataFrame, root: str, delta_date) -> tuple[int, int]:
    """Replace one date's change rows; returns ``(files, rows)``."""
    return write_change_sets(rows, root, [delta_date])[delta_date]


def read_changes(
    spark: SparkSession, root: str, further: list[str] | None = None, folders: list[str] | None = None
) -> DataFrame:
    """The published change table, with the register's types and column order."""
    return _read(spark, root, CHANGE_SCHEMA, further, folders)
