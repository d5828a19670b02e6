"""Forecasting each county's changes for the next snapshot from the change history.

Snapshots do not come at even distances, so changes are counted for each day between two of them.
A county's next daily count is read from its level (the mean of all days so far) or from its trend
(a least-squares line through the daily counts). Which one is used is learnt for each kind of
change: the one that would have forecast the newest snapshot better from those before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.session import saved

# Forecast measure and the change flag it counts.
FLAGS = {
    "new_registrations": "new_registration",
    "moved_counties": "moved_counties",
    "moved_precints": "moved_precints",
}
MEASURES = list(FLAGS)


def county_date_counts(changes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per county (non-null) and snapshot: its number in the series (``step``), the ``days`` since
    the snapshot before, and the counts of each change type, zero where there were none.

    ``pairs`` holds one row per snapshot (``snapshot_date, prev_date``); these are exploded into
    each county instead of a cross join.
    """
    counts = (
        changes.filter(F.col("county_id").isNotNull())
        .groupBy("county_id", "delta_date")
        .agg(*[F.count_if(flag).alias(m) for m, flag in FLAGS.items()])
    )
    counts = saved(counts, "county-counts")
    date = F.struct(F.col("snapshot_date").alias("delta_date"), F.datediff("snapshot_date", "prev_date").alias("days"))
    dates = pairs.select(F.sort_array(F.collect_set(date))).scalar()
    grid = counts.select("county_id").distinct().select("county_id", F.posexplode(dates).alias("_i", "_date"))
    return grid.select("county_id", (F.col("_i") + 1).alias("step"), "_date.*").join(
        counts, ["county_id", "delta_date"], "left"
    ).select(
        "county_id", "delta_date", "step", "days", *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in MEASURES]
    )


def _level(measure: str) -> Column:
    return F.sum(measure) / F.sum("days")


def _trend(measure: str) -> Column:
    """The line at the next step; a single snapshot has no slope and falls back to the level."""
    daily = F.col(measure) / F.col("days")
    line = F.regr_intercept(daily, F.col("step")) + F.regr_slope(daily, F.col("step")) * (F.max("step") + 1)
    return F.greatest(F.lit(0.0), F.coalesce(line, _level(measure)))


METHODS = {"level": _level, "trend": _trend}


def _newest(series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The series without its newest snapshot, and that snapshot."""
    last = series.agg(F.max("step")).scalar()
    return series.filter(F.col("step") < last), series.filter(F.col("step") == last)


def better_methods(series: DataFrame) -> dict[str, str]:
    """For each measure the method with the smaller mean error on the newest snapshot; the level
    when both are equal or there is nothing to learn from."""
    past, newest = _newest(series)
    tried = past.groupBy("county_id").agg(
        *[method(m).alias(f"{m}_{name}") for m in MEASURES for name, method in METHODS.items()]
    )
    errors = newest.join(tried, "county_id").agg(
        *[
            F.avg(F.abs(F.col(f"{m}_{name}") * F.col("days") - F.col(m))).alias(f"{m}_{name}")
            for m in MEASURES
            for name in METHODS
        ]
    ).first()
    return {m: min(METHODS, key=lambda name: errors[f"{m}_{name}"] or 0.0) for m in MEASURES}


def forecast_next(series: DataFrame, days: float) -> DataFrame:
    """``county_id, step`` (the next step) and the changes expected within ``days``."""
    chosen = better_methods(series)
    return series.groupBy("county_id").agg(
        (F.max("step") + 1).cast("int").alias("step"),
        *[(METHODS[chosen[m]](m) * F.lit(float(days))).alias(m) for m in MEASURES],
    )


def churn_forecast(changes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Forecast of new registrations and moves per county for the next snapshot, which is taken
    to come after the usual (median) number of days."""
    series = county_date_counts(changes, pairs)
    usual = pairs.agg(F.median(F.datediff("snapshot_date", "prev_date"))).first()[0]
    return forecast_next(series, usual or 0)


def backtest(changes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Mean absolute error of the forecast of the newest snapshot made from those before it,
    next to that of repeating the previous counts: ``measure, forecast_mae, naive_mae``."""
    past, newest = _newest(county_date_counts(changes, pairs))
    days = newest.agg(F.max("days")).first()[0]
    _, previous = _newest(past)
    j = newest.alias("a").join(forecast_next(past, days or 0).alias("f"), "county_id").join(previous.alias("p"), "county_id")
    errors = j.agg(
        *[F.avg(F.abs(F.col(f"{side}.{m}") - F.col(f"a.{m}"))).alias(f"{side}_{m}") for side in "fp" for m in MEASURES]
    )
    rows = F.array(
        *[
            F.struct(F.lit(m).alias("measure"), F.col(f"f_{m}").alias("forecast_mae"), F.col(f"p_{m}").alias("naive_mae"))
            for m in MEASURES
        ]
    )
    return errors.select(F.inline(rows))
