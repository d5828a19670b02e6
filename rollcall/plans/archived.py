"""Refreshing a warehouse from all deliveries, unzipped or still in their zip archives.

Archives are opened inside tasks and their lines stored once. An archive that is damaged or lacks
the register's file is reported, and its date gives no snapshot, since a part of it would be
missing. Columns beyond the known ones are kept as text in the staged history, the change table
and the current register; older snapshots hold nulls there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.plans.ledger import live_marks
from rollcall.plans.refresh import (
    RegisterRefresh,
    RegisterWarehouse,
    publish_latest_current,
    publish_pending_changes,
)
from rollcall.schema import SOURCE_COLUMNS
from rollcall.session import file_count, saved
from rollcall.sources.archives import archive_lines
from rollcall.sources.catalog import usable_directories
from rollcall.sources.landed import parse_lines, unknown_columns

MEMBER = "register_export.txt"

#: One task unpacks an archive, so its lines lie in one file. Small row groups let many tasks parse it.
LINES_IN_PARTS = {"parquet.block.size": 4 << 20}


def _date_of(part: str = "dir_name"):
    return F.to_date(F.substring_index(part, "/", 1))


def stage_archives(archives: DataFrame, base_history: DataFrame, warehouse: RegisterWarehouse) -> None:
    """Stage every complete archived snapshot whose date neither ``base_history`` nor the
    warehouse holds. Malformed lines go to the quarantine under ``date/archive_id``."""
    staged = live_marks(warehouse.ledger.read()).filter((F.col("kind") == "staged") & F.col("location").isNotNull())
    known = base_history.select("snapshot_date").union(staged.select("for_date")).distinct()
    waiting = usable_directories(archives).join(F.broadcast(known), "snapshot_date", "left_anti")
    named = waiting.withColumn("dir_name", F.concat_ws("/", "snapshot_date", "archive_id"))
    lines = saved(archive_lines(named, MEMBER), "archive-lines", **LINES_IN_PARTS)

    problems = lines.filter(F.col("problem").isNotNull()).select("dir_name", "problem")
    # An archive that is still damaged when it is tried again replaces its earlier report.
    reports = problems.withColumn("archive", F.col("dir_name"))
    by_archive = reports.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("archive")
    by_archive.parquet(f"{warehouse.root}/archive_problems")
    broken = problems.select(_date_of().alias("date")).distinct()
    whole = lines.withColumn("date", _date_of()).join(F.broadcast(broken), "date", "left_anti")
    whole = whole.select("dir_name", "line_no", "line")

    further = unknown_columns(whole)
    parsed = saved(parse_lines(whole, further).withColumn("date", _date_of()), "archive-rows")
    for (date,) in parsed.select("date").distinct().orderBy("date").collect():
        rows = parsed.filter(F.col("date") == F.lit(date))
        path = f"{warehouse.staged}/snapshot_date={date}"
        good = rows.filter(F.col("reason").isNull())
        good.select(*SOURCE_COLUMNS, *further).write.mode("overwrite").option("compression", "zstd").parquet(path)
        bad = rows.filter(F.col("reason").isNotNull()).select("dir_name", "line_no", "line", "reason")
        bad.write.mode("overwrite").parquet(f"{warehouse.quarantine}/snapshot_date={date}")
        warehouse.ledger.append("staged", date, None, file_count(warehouse.spark, path), good.count(), path, further)


def refresh_from_archives(
    archives: DataFrame, base_history: DataFrame, warehouse: RegisterWarehouse
) -> DataFrame:
    """Stage the archived snapshots, publish what is missing, and return the published change
    rows of all archived dates. A second run finds nothing to build and returns the same rows."""
    stage_archives(archives, base_history, warehouse)
    history = warehouse.whole_history(base_history)
    publish_pending_changes(history, warehouse)
    publish_latest_current(history, warehouse)
    dates = usable_directories(archives).select("snapshot_date").subtract(base_history.select("snapshot_date"))
    return warehouse.read_changes([r[0] for r in dates.collect()])


def stage_deliveries(
    landed: DataFrame, catalog: DataFrame, archives: DataFrame, base_history: DataFrame, warehouse: RegisterWarehouse
) -> DataFrame:
    """Stage every delivery that the warehouse lacks; returns the whole history.

    A date that arrives in several ways is taken from ``base_history`` first, then from the ``landed``
    files of the ``catalog``, then from the ``archives``.
    """
    RegisterRefresh(warehouse, base_history, landed, catalog).run_staging()
    stage_archives(archives, base_history, warehouse)
    return warehouse.whole_history(base_history)


def refresh_from_deliveries(
    landed: DataFrame, catalog: DataFrame, archives: DataFrame, base_history: DataFrame, warehouse: RegisterWarehouse
) -> None:
    """Bring the published tables up to date from every delivery there is, as
    :func:`stage_deliveries` takes them. A second run builds nothing."""
    history = stage_deliveries(landed, catalog, archives, base_history, warehouse)
    publish_pending_changes(history, warehouse)
    publish_latest_current(history, warehouse)
