"""Spreading documents over shards by jump consistent hashing.

A key starts in shard 0 and jumps to ever higher shards; the next jump depends only on the key
and on where it stands. The last jump below the number of shards is the key's shard, so no
table of shards is stored, and one more shard takes only the keys that jump into it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.frames import id_or_least, text_or_empty

#: Jumps grow with the logarithm of the number of shards; few keys need more than this many.
USUAL_JUMPS = 48

#: Rows that one task numbers when places in a shard are given out.
ROWS_PER_SLICE = 100_000


def shard_of(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards - 1``) of a bigint key."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(state: Column, _: Column) -> Column:
        # A uniform number in (0, 1] drawn for this key at this shard.
        drawn = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11) + 1) / F.lit(2.0**53)
        onward = F.struct(
            state["next"].alias("shard"),
            F.least(F.floor((state["next"] + 1) / drawn), F.lit(shards)).cast("bigint").alias("next"),
        )
        return F.when(state["next"] < shards, onward).otherwise(state)

    start = F.struct(F.lit(0).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("next"))
    few = F.reduce(F.sequence(F.lit(1), F.lit(min(shards, USUAL_JUMPS))), start, jump)
    if shards <= USUAL_JUMPS:
        return few["shard"].cast("int")
    rest = F.reduce(F.sequence(F.lit(1), F.lit(shards)), few, jump)
    return F.when(few["next"] >= shards, few["shard"]).otherwise(rest["shard"]).cast("int")


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot, grown_shard`` for every row of ``docs``.

    ``shard`` follows from ``doc_id`` and the number of shards alone; ``grown_shard`` is the
    shard if there were one more. ``slot`` numbers the rows of a shard from 0 without gaps, in
    slices that are counted first, so a shard is never gathered in one task. ``size`` is the
    text's length in UTF-8 bytes plus one; a null text has none. Rows without an id share one
    shard. Other columns are ignored.
    """
    key = id_or_least("doc_id")
    slices = max(1, math.ceil(docs.count() / ROWS_PER_SLICE))
    placed = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        (F.octet_length(text_or_empty()) + 1).cast("bigint").alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        shard_of(key, shards).alias("shard"),
        shard_of(key, shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64(key, F.lit("slice")), F.lit(slices)).alias("slice"),
    )
    # One row for each shard and slice: a bounded table, and its scan reads the ids only.
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "slice")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("shard", "slice", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    )
    in_slice = Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("place", F.row_number().over(in_slice) - 1)
        .join(starts, ["shard", "slice"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            "shard",
            (F.col("start") + F.col("place")).cast("bigint").alias("slot"),
            "grown_shard",
        )
    )
