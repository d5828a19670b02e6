"""Leaving rows out of a shuffle that its join would drop anyway.

A join that keeps few rows of a wide table still shuffles all of them. A sieve marks the keys that
are wanted in a fixed number of bits, which every task gets; rows whose bit is not set stay where
they are. Wanted rows always pass. Others pass now and then, more often the more keys are wanted,
so the join must still decide. The sieve never grows beyond ``SIEVE_BITS``, whatever the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 16 MiB. With 10 million wanted keys, about 7 % of the unwanted rows pass.
SIEVE_BITS = 1 << 27


def sift(rows: DataFrame, wanted: DataFrame, keys: list[str], bits: int = SIEVE_BITS) -> DataFrame:
    """``rows`` without most of those whose ``keys`` are not among the ``wanted``. No wanted row is
    lost; a null counts as a value like any other. Fewer ``bits`` cost less when few keys are wanted."""
    place = F.pmod(F.xxhash64(*keys), F.lit(bits))
    marks = (
        wanted.select(place.alias("_place"))
        .groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_marks"))
    )
    placed = rows.withColumns({"_bucket": F.bitmap_bucket_number(place), "_bit": F.bitmap_bit_position(place)})
    byte = F.conv(F.hex(F.substring("_marks", (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("shiftright(_byte, cast(_bit % 8 as int)) & 1") == 1
    sifted = placed.join(F.broadcast(marks), "_bucket").withColumn("_byte", byte).filter(is_set)
    return sifted.select(*rows.columns)
