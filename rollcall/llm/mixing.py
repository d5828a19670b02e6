"""Mixing the sources of a corpus to target weights.

Each source gets a repetition rate: how often its documents should occur on average for the
source to fill its share. A document's own count is drawn from the Poisson distribution with
that mean by inverting it at a number hashed from the document's id, so a rerun draws the same
counts and no state is shared between tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.frames import free_names, id_or_least, small_if_counted, text_or_empty

#: Higher means are drawn as sums of draws with at most this mean, which keeps exp(-mean) exact.
LARGEST_DRAW = 16.0

#: Chance that a Poisson variable of mean LARGEST_DRAW exceeds this is below 1e-16.
LARGEST_COUNT = 64


def uniform(seed: int, *keys: Column) -> Column:
    """A number in [0, 1) that follows from the keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / F.lit(2.0**53)


def poisson_thresholds(mean: Column) -> Column:
    """The distribution function at 0, 1, 2, ... as an array, for means up to LARGEST_DRAW."""

    def extend(state: Column, k: Column) -> Column:
        chance = state["chance"] * mean / k
        total = F.element_at(state["totals"], -1) + chance
        return F.struct(chance.alias("chance"), F.concat(state["totals"], F.array(total)).alias("totals"))

    none = F.exp(-mean)
    start = F.struct(none.alias("chance"), F.array(none).alias("totals"))
    return F.reduce(F.sequence(F.lit(1), F.lit(LARGEST_COUNT)), start, extend)["totals"]


def source_rates(
    docs: DataFrame, weights: Mapping[str | None, float] | None = None, temperature: float = 0.5
) -> DataFrame:
    """``source, bytes, weight, rate`` for each source of ``docs``; one row for a null source.

    ``weights`` gives target shares by source (sources it leaves out get none); without it a
    source's weight is its size to the power ``temperature``. Rates keep the size of the whole
    corpus: they average 1 over its bytes.
    """
    sizes = docs.groupBy(F.col("source").cast("string").alias("source")).agg(
        F.sum(F.octet_length(text_or_empty()).cast("double") + 1).alias("bytes")
    )
    if weights is None:
        wanted = F.pow("bytes", F.lit(temperature))
    else:
        wanted = F.lit(0.0)
        for source, share in weights.items():
            if share < 0:
                raise ValueError("weights must not be negative")
            wanted = F.when(F.col("source").eqNullSafe(F.lit(source)), float(share)).otherwise(wanted)
    weighed = sizes.withColumn("weight", wanted)
    total = weighed.agg(F.sum("bytes").alias("all_bytes"), F.sum("weight").alias("all_weights"))
    return weighed.join(F.broadcast(total)).select(
        "source",
        "bytes",
        F.try_divide("weight", "all_weights").alias("weight"),
        F.coalesce(
            F.try_divide(F.col("weight") * F.col("all_bytes"), F.col("all_weights") * F.col("bytes")),
            F.lit(0.0),
        ).alias("rate"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with each row repeated as often as drawn for it, in random order.

    All columns stay as they are. A null source is a source of its own, a null text is empty,
    and rows that share an id and a text share their draw. See :func:`source_rates` for the weights.
    """
    source, draws, limits, count = free_names(docs, "mix_source", "mix_draws", "mix_limits", "mix_count")
    key, spot = free_names(docs, "mix_key", "mix_spot")
    named = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_DRAW)).cast("int")
    rates = source_rates(docs, weights, temperature).select(
        named.alias(source), parts.alias(draws), poisson_thresholds(F.col("rate") / parts).alias(limits)
    )

    def drawn(total: Column, part: Column) -> Column:
        u = uniform(seed, F.col(key), part)
        return total + F.size(F.filter(F.col(limits), lambda limit: limit <= u))

    counts = F.reduce(F.sequence(F.lit(1), F.col(draws)), F.lit(0), drawn)
    return (
        docs.withColumns({source: named, key: F.xxhash64(id_or_least("doc_id"), text_or_empty())})
        .join(small_if_counted(rates, "source-rates"), source)
        .withColumn(count, counts)
        .filter(F.col(count) > 0)
        .withColumn(spot, F.explode(F.sequence(F.lit(1), F.col(count))))
        .withColumn(spot, F.xxhash64(F.lit(seed), F.col(key), F.col(spot)))
        .repartition(F.col(spot))
        .sortWithinPartitions(spot)
        .select(*(F.col(f"`{c}`") for c in docs.columns))
    )
