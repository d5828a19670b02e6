"""Lines that many documents repeat: licences, menus, notices.

The index of seen lines is a set of sorted runs on levels. Documents arrive in batches, those
with the largest ids first. A batch is merged against the runs: lines that are already known
to be common are left out (their fate is settled, the document that keeps them came earlier),
all others are added as a run of their own with the number of documents and the largest id.
When a level holds FANOUT runs they are compacted into one run of the next level, so a line is
rewritten only as often as there are levels, however many batches arrive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.frames import id_or_least, small_if_counted, text_or_empty
from rollcall.session import saved

FANOUT = 2

_SPACE = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A to Z in lower case."""
    bare = F.btrim(line, F.lit(_SPACE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _UPPER.lower()))


class SortedRuns:
    """How many documents hold each line, and the largest id among them, as levelled runs."""

    def __init__(self, min_docs: int):
        self.min_docs = min_docs
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    @staticmethod
    def _compacted(runs: list[DataFrame]) -> DataFrame:
        merged = reduce(DataFrame.unionByName, runs)
        return merged.groupBy("line").agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (``line``, ``id``); its ids must be below those of earlier batches."""
        fresh = lines.groupBy("line").agg(
            F.count_distinct("id").alias("docs"), F.max("id").alias("keeper")
        )
        for run in self.runs():
            settled = run.filter(F.col("docs") >= self.min_docs).select("line")
            fresh = fresh.join(settled.hint("merge"), "line", "left_anti")
        carry, level = saved(fresh.sortWithinPartitions("line"), "line-run"), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(carry)
            if len(self.levels[level]) < FANOUT:
                return
            merged = self._compacted(self.levels[level]).sortWithinPartitions("line")
            self.levels[level] = []
            carry, level = saved(merged, "line-run"), level + 1

    def common(self) -> DataFrame:
        """``line, keeper`` of every line found in at least ``min_docs`` documents."""
        return self._compacted(self.runs()).filter(F.col("docs") >= self.min_docs).select("line", "keeper")


def drop_common_lines(
    docs: DataFrame, min_length: int = 20, min_docs: int = 3, batches: int = 4
) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` for every row of ``docs``, with common lines taken out.

    Lines are compared by :func:`line_key`. Those of at least ``min_length`` characters that at
    least ``min_docs`` documents hold are dropped everywhere but in the document with the
    largest id. A null or empty text is one empty line. The documents are taken in as many batches
    as ``batches`` says, which does not alter the result. Rows that repeat an id count as one
    document; a null id is the smallest. Other columns are ignored.
    """
    text = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        id_or_least("doc_id").alias("id"),
        text_or_empty().alias("text"),
    ).withColumn("version", F.xxhash64("text"))
    places = text.select("id", "version", F.posexplode(F.split("text", "\n")).alias("place", "raw"))
    places = places.select("id", "version", "place", line_key(F.col("raw")).alias("bare"))
    places = saved(
        places.filter(F.char_length("bare") >= min_length).select(
            "id", "version", "place", F.unhex(F.md5("bare")).alias("line")
        ),
        "lines",
    )
    runs = SortedRuns(min_docs)
    shares = [1 - k / batches for k in range(1, batches)] or [0.0]
    bounds = places.agg(F.percentile_approx("id", shares)).first()[0] or []
    upper = None
    for lower in [*bounds, None]:
        batch = places
        if upper is not None:
            batch = batch.filter(F.col("id") < upper)
        if lower is not None:
            batch = batch.filter(F.col("id") >= lower)
        runs.add(batch.select("line", "id"))
        upper = lower
    common = small_if_counted(runs.common(), "common-lines")
    dropped = (
        places.join(common, "line")
        .filter(F.col("id") != F.col("keeper"))
        .groupBy("id", "version")
        .agg(F.collect_set("place").alias("gone"))
    )
    lines = F.split("text", "\n")

    def without_gone(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
        return F.array_join(F.transform(left, lambda place: F.get(lines, place)), "\n")

    return text.join(dropped, ["id", "version"], "left").select(
        "doc_id",
        F.when(F.col("gone").isNull(), F.col("text"))
        # As the argument of a function the lines are split once, not for each line kept.
        .otherwise(F.get(F.transform(F.array(lines), without_gone), 0))
        .alias("text"),
        F.size(lines).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )
