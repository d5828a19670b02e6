"""Exact copies of documents.

A few texts (empty pages, notices, placeholders) can make up a large share of a corpus. They
are found first with the Misra-Gries summary behind ``DataFrame.freqItems``: it keeps at most
``1 / support`` digests and cannot miss one that fills more than ``support`` of the rows. The
surviving row of each frequent digest comes from a map-side aggregation, and this bounded
table is broadcast, so that copies of frequent texts never meet in one task. All other
digests are grouped by an ordinary shuffle, in which no group exceeds ``support`` of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.frames import free_names, id_or_least, text_or_empty
from rollcall.session import saved

#: At most 1 / SUPPORT digests are treated as frequent and broadcast (about 100 bytes each).
SUPPORT = 0.0002

#: A run of white space other than one plain space.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of the text with every run of white space replaced by one space."""
    return F.sha2(F.regexp_replace(text, _UNEVEN_SPACE, " "), 256)


def exact_groups(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Rows are copies when their texts agree after replacing each run of white space by one
    space; a null text counts as empty. The row with the smallest ``doc_id`` stays. Of rows
    that repeat an id one stays; a row without an id stays only if no copy has one, and
    ``keep_id`` is null then. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    rows = saved(
        docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            text_digest(text_or_empty()).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    candidates = rows.freqItems(["text_sha256"], support).select(
        F.explode("text_sha256_freqItems").alias("text_sha256")
    )
    frequent = (
        rows.join(F.broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
    )
    frequent = saved(frequent, "frequent-digests")
    of_frequent = rows.join(F.broadcast(frequent), "text_sha256")
    same_text = Window.partitionBy("text_sha256")
    of_others = (
        rows.join(F.broadcast(frequent), "text_sha256", "left_anti")
        .withColumn("first", first.over(same_text))
        .withColumn("group_size", F.count(F.lit(1)).over(same_text))
    )
    return of_frequent.unionByName(of_others).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, support: float = SUPPORT) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_groups` keeps, with all their columns."""
    key, digest, number = free_names(docs, "key", "digest", "number")
    kept = (
        exact_groups(docs, support)
        .filter("kept")
        .select(id_or_least("doc_id").alias(key), F.col("text_sha256").alias(digest))
    )
    keyed = docs.withColumns(
        {key: id_or_least("doc_id"), digest: text_digest(text_or_empty())}
    )
    repeated_row = Window.partitionBy(key, digest).orderBy(F.lit(0))
    return (
        keyed.join(kept, [key, digest], "left_semi")
        .withColumn(number, F.row_number().over(repeated_row))
        .filter(F.col(number) == 1)
        .select(*(F.col(f"`{c}`") for c in docs.columns))
    )
