"""Refreshing from zip archives, checked against archives read directly."""

from __future__ import annotations

import collections
import io
import zipfile

import pyarrow.parquet as pq
import pyspark.sql.functions as F
from rollcall.plans import archived
from rollcall.plans.publish import read_current
from rollcall.plans.refresh import RegisterWarehouse
from rollcall.session import saved

FURTHER = ["middle_name", "name_suffix_lbl", "municipality_desc", "cong_dist_abbrv", "license_ind"]


def test_lines_of_one_archive_are_parsed_by_many_tasks(spark):
    texts = spark.range(200_000, numPartitions=1).select(F.sha2(F.col("id").cast("string"), 512).alias("line"))
    (path,) = saved(texts, "lines", **archived.LINES_IN_PARTS).inputFiles()
    assert pq.ParquetFile(path.removeprefix("file://")).num_row_groups > 4
