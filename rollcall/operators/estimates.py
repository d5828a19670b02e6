"""Approximate summaries that stay cheap on very large registers.

Each estimate is a single aggregation with a bounded per-group state (a HyperLogLog++
sketch, a quantile summary), so it combines map-side and never gathers a group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 0.5 %, so a 2 % error is four
# standard deviations away.
DISTINCT_RSD = 0.005
# Quantile summaries keep a rank error of at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_voters_by_county(history: DataFrame) -> DataFrame:
    """Estimated distinct people ever held by each county over the whole history."""
    return (
        history.filter(F.col("county_id").isNotNull())
        .groupBy("county_id")
        .agg(F.approx_count_distinct("ncid", DISTINCT_RSD).cast("bigint").alias("voters"))
    )


def approx_birth_year_quantiles(current: DataFrame) -> DataFrame:
    """Estimated quartiles of the birth years of each county's current voters."""
    q = F.percentile_approx("birth_year", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        current.filter(F.col("birth_year").isNotNull())
        .groupBy("county_id")
        .agg(q.alias("_q"))
        .select(
            "county_id",
            *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["p25", "p50", "p75"])],
        )
    )


def top_streets(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` streets with the most current voters in each county.

    Counts are exact: streets are counted per county first (a partial aggregate), and the
    ranking window then sees one row per distinct street of a county.
    """
    counts = (
        current.filter(
            F.col("county_id").isNotNull()
            & F.col("street_name").isNotNull()
            & (F.col("street_name") != "")
        )
        .groupBy("county_id", "street_name")
        .agg(F.count(F.lit(1)).alias("voters"))
    )
    w = Window.partitionBy("county_id").orderBy(F.col("voters").desc(), F.col("street_name"))
    return (
        counts.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= k)
        .drop("_rank")
    )
