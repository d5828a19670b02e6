"""Every county's downloads, made in advance: its current register, and its changes of each date.

A download service then only hands out files. They come from the published tables, so no snapshots
are compared again. All files of a kind have the same header, with every column that any delivery
brought. One file is written by one task; the counties of all dates are spread over the tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.plans.extracts import LINE_END, csv_fields
from rollcall.plans.refresh import RegisterWarehouse
from rollcall.schema import SOURCE_COLUMNS, extract_columns, further_columns
from rollcall.session import saved

DOWNLOAD_PARTS = ["kind", "delta_date", "county_id"]


def _columns(kind: str, table: DataFrame) -> list[str]:
    return extract_columns(kind, SOURCE_COLUMNS + further_columns(table))


def _records(kind: str, table: DataFrame) -> DataFrame:
    """``kind, delta_date, county_id, record`` of every row that belongs to a county."""
    date = F.col("delta_date") if kind == "changes" else F.lit(None).cast("date")
    record = F.array_join(csv_fields(table, _columns(kind, table)), ",")
    rows = table.filter(F.col("county_id").isNotNull())
    return rows.select(F.lit(kind).alias("kind"), date.alias("delta_date"), "county_id", record.alias("record"))


def write_county_downloads(warehouse: RegisterWarehouse, path: str) -> DataFrame:
    """Write ``path/kind=K/delta_date=D/county_id=C/`` with one comma-separated file each; returns
    their records, headers included: ``kind, delta_date, county_id, record``.

    Rows without a county are in no file. Repeated rows are repeated. The published tables lie in many
    small files, so they are read once: headers, files and the result all come from the saved records.
    """
    tables = {"changes": warehouse.read_changes(), "current": warehouse.read_current()}
    tables = {kind: table for kind, table in tables.items() if table is not None}
    rows = saved(reduce(DataFrame.unionByName, (_records(*item) for item in tables.items())), "county-records")
    names = [part for kind, table in tables.items() for part in (F.lit(kind), F.lit(",".join(_columns(kind, table))))]
    header = F.element_at(F.create_map(*names), F.col("kind"))
    headers = rows.select(*DOWNLOAD_PARTS).distinct().withColumn("record", header)

    lines = headers.withColumn("_order", F.lit(0)).unionByName(rows.withColumn("_order", F.lit(1)))
    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = lines.repartition(n, *DOWNLOAD_PARTS).sortWithinPartitions(*DOWNLOAD_PARTS, "_order").drop("_order")
    files.write.option("lineSep", LINE_END).partitionBy(*DOWNLOAD_PARTS).text(path)
    # A record may hold line breaks, so the records are not read back from the files.
    return headers.unionByName(rows)
