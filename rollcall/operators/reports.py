"""Counts and cross-tabs over the change rows and the current register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.expressions import generation
from rollcall.operators.changes import eligible
from rollcall.schema import DIMENSIONS


def _asc(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def _count() -> Column:
    return F.count(F.lit(1))


def county_delta_days(changes: DataFrame, county_id: int) -> DataFrame:
    """``(delta_day, freq)``: change rows per date for one county; dates without changes absent."""
    return (
        changes.filter(F.col("county_id") == county_id)
        .groupBy(F.col("delta_date").alias("delta_day"))
        .agg(_count().alias("freq"))
        .orderBy("delta_day")
    )


def precinct_delta_days(changes: DataFrame, county_id: int, precinct_id: str) -> DataFrame:
    """``(delta_day, freq)`` for one precinct of one county."""
    return (
        changes.filter(
            (F.col("county_id") == county_id) & (F.col("precinct_abbrv") == precinct_id)
        )
        .groupBy(F.col("delta_date").alias("delta_day"))
        .agg(_count().alias("freq"))
        .orderBy("delta_day")
    )


def check_dimensions(aggs: list[str] | None) -> list[str]:
    """The grouping dimensions of a cross-tab; none given means all five."""
    if not aggs:
        return list(DIMENSIONS)
    unknown = [a for a in aggs if a not in DIMENSIONS]
    if unknown or len(set(aggs)) != len(aggs):
        raise ValueError(f"dimensions must be distinct names among {DIMENSIONS}: {aggs}")
    return list(aggs)


def precinct_stats(
    segments: DataFrame,
    county_id: int,
    precinct_id: str,
    aggs: list[str] | None = None,
    **filters,
) -> DataFrame:
    """Cross-tab of one precinct: ``freq`` and the chosen dimensions, ordered by them.

    ``filters`` are equality filters on any of the five dimensions; ``None`` means no
    filter and ``has_phone=False`` does filter. No matching rows give no rows.
    """
    dims = check_dimensions(aggs)
    rows = segments.filter(
        (F.col("county_id") == county_id) & (F.col("precinct_id") == precinct_id)
    )
    for name, value in filters.items():
        if name not in DIMENSIONS:
            raise ValueError(f"unknown filter {name!r}")
        if value is not None:
            rows = rows.filter(F.col(name) == F.lit(value))
    return (
        rows.groupBy(*dims)
        .agg(_count().alias("freq"))
        .select("freq", *dims)
        .orderBy(*_asc(*dims))
    )


def all_precinct_stats(segments: DataFrame) -> DataFrame:
    """Cross-tab of every precinct by all five dimensions at once."""
    keys = ["county_id", "precinct_id", *DIMENSIONS]
    return segments.groupBy(*keys).agg(_count().alias("freq"))


def stats_json(stats: DataFrame, dims: list[str] | None = None) -> DataFrame:
    """Each cross-tab row as a compact JSON object: ``freq`` then the dimensions; nulls omitted."""
    dims = dims or [c for c in stats.columns if c in DIMENSIONS]
    return stats.select(
        F.to_json(F.struct("freq", *dims), {"ignoreNullFields": "true"}).alias("json")
    )


def precinct_change_rates(changes: DataFrame, history: DataFrame) -> DataFrame:
    """Change rows of each precinct and date against its eligible size that day.

    Both sides are aggregated to one row per ``(date, county, precinct)`` before they are
    joined; the null county is matched null-safely.
    """
    keys = ["delta_date", "county_id", "precinct_abbrv"]
    ch = changes.groupBy(*keys).agg(
        _count().alias("changes"),
        F.count_if("new_registration").alias("new_registrations"),
        F.count_if(F.col("moved_counties") | F.col("moved_precints")).alias("moved_in"),
    )
    sizes = (
        eligible(history)
        .groupBy(
            F.col("snapshot_date").alias("_d"),
            F.col("county_id").alias("_c"),
            F.col("precinct_abbrv").alias("_p"),
        )
        .agg(_count().alias("eligible"))
    )
    j = ch.join(
        sizes,
        (ch["delta_date"] == sizes["_d"])
        & ch["county_id"].eqNullSafe(sizes["_c"])
        & (ch["precinct_abbrv"] == sizes["_p"]),
        "left",
    )
    return j.select(
        *keys,
        "changes",
        "new_registrations",
        "moved_in",
        F.coalesce("eligible", F.lit(0)).alias("eligible"),
        (F.col("changes") / F.col("eligible")).cast("double").alias("rate"),
    )


def cohort_trends(history: DataFrame) -> DataFrame:
    """Eligible rows per snapshot, county and generation: ``voters``."""
    return (
        eligible(history)
        .groupBy("snapshot_date", "county_id", generation().alias("generation"))
        .agg(_count().alias("voters"))
    )


def new_registration_profile(changes: DataFrame) -> DataFrame:
    """New registrations per date, county and generation."""
    return (
        changes.filter("new_registration")
        .groupBy("delta_date", "county_id", generation().alias("generation"))
        .agg(_count().alias("freq"))
    )


def change_volume_anomalies(changes: DataFrame, delta_dates: DataFrame) -> DataFrame:
    """Per county and date: changes (0 when none), the county's mean and population stddev
    over all dates, ``z`` and ``anomalous`` (|z| > 2; z null when stddev is 0).

    ``delta_dates`` holds one row per date of the change table (``delta_date``). The zero
    days are generated by exploding that catalog-sized date list into each county, which
    avoids a cross join; per-county windows hold one row per date.
    """
    counts = (
        changes.filter(F.col("county_id").isNotNull())
        .groupBy("county_id", "delta_date")
        .agg(_count().alias("changes"))
    )
    all_dates = delta_dates.select(F.sort_array(F.collect_set("delta_date"))).scalar()
    grid = (
        counts.select("county_id")
        .distinct()
        .select("county_id", F.explode(all_dates).alias("delta_date"))
    )
    filled = grid.join(counts, ["county_id", "delta_date"], "left").withColumn(
        "changes", F.coalesce("changes", F.lit(0)).cast("bigint")
    )
    # Per-county sums over the dates, as exact integers: n, sum and sum of squares. Then
    # z = (n*c - sum) / sqrt(n*sumsq - sum^2), and |z| > 2 is decided without rounding as
    # (n*c - sum)^2 > 4 * (n*sumsq - sum^2).
    w = Window.partitionBy("county_id")
    c = F.col("changes").cast("decimal(38,0)")
    n = F.count(F.lit(1)).over(w).cast("decimal(38,0)")
    total = F.sum(c).over(w)
    squares = F.sum(c * c).over(w)
    out = filled.select(
        "county_id", "delta_date", "changes",
        n.alias("_n"), total.alias("_s"), squares.alias("_q"),
    )
    dev = F.col("_n") * F.col("changes") - F.col("_s")
    spread = F.col("_n") * F.col("_q") - F.col("_s") * F.col("_s")
    return out.select(
        "county_id",
        "delta_date",
        "changes",
        (F.col("_s").cast("double") / F.col("_n").cast("double")).alias("mean"),
        F.sqrt(spread.cast("double")).alias("_root"),
        (F.sqrt(spread.cast("double")) / F.col("_n").cast("double")).alias("stddev"),
        dev.alias("_dev"),
        spread.alias("_spread"),
    ).select(
        "county_id",
        "delta_date",
        "changes",
        "mean",
        "stddev",
        F.when(F.col("_spread") != 0, F.col("_dev").cast("double") / F.col("_root")).alias("z"),
        F.when(F.col("_spread") != 0, F.col("_dev") * F.col("_dev") > 4 * F.col("_spread")).alias(
            "anomalous"
        ),
    )
