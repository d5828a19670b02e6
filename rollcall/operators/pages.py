"""Every answer of the report service, precomputed as one JSON document per page.

All pages of a kind come from one aggregation over the published tables. A page's rows are
aggregated first, so a page holds one entry per county, precinct, date or cross-tab cell.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.current import segment_view
from rollcall.operators.reports import all_precinct_stats
from rollcall.schema import DIMENSIONS

PLACE = ["county_id", "precinct_id"]


def _pages(
    name: str, rows: DataFrame, keys: list[str], columns: list[str], order: list[str],
    places: DataFrame | None = None, with_nulls: bool = True,
) -> DataFrame:
    """One page per value of ``keys`` in ``rows`` or ``places``: an array of the ``columns`` of
    its rows, ordered by ``order`` with nulls last."""
    position = [part for c in order for part in (F.col(c).isNull(), F.col(c))]
    entry = F.struct(
        F.struct(*(p.alias(f"_{i}") for i, p in enumerate(position))).alias("position"),
        F.struct(*columns).alias("row"),
    )
    entries = rows.select(*keys, entry.alias("entry"))
    if places is not None:
        # A place without rows adds a null, which collect_list leaves out: an empty page.
        entries = entries.unionByName(places.select(*keys).distinct(), allowMissingColumns=True)
    listed = entries.groupBy(*keys).agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    json = F.to_json("entries.row", {"ignoreNullFields": str(not with_nulls).lower()})

    def key(c: str, kind: str) -> Column:
        return (F.col(c) if c in keys else F.lit(None)).cast(kind).alias(c)

    return listed.select(
        F.lit(name).alias("page"), key("county_id", "bigint"), key("precinct_id", "string"), json.alias("json")
    )


def report_pages(current: DataFrame, changes: DataFrame) -> DataFrame:
    """``page, county_id, precinct_id, json`` for the published current register and change table.

    * ``counties``: one page with the names of all counties.
    * ``precincts`` and ``county_delta_days``: one page for each county in either table.
    * ``precinct_delta_days`` and ``stats``: one page for each precinct of such a county.
    """
    current = current.withColumn("precinct_id", F.col("precinct_abbrv"))
    days = changes.select(
        "county_id", F.col("precinct_abbrv").alias("precinct_id"), F.col("delta_date").alias("delta_day")
    )
    places = current.select(*PLACE).unionByName(days.select(*PLACE)).distinct()
    in_county = F.col("county_id").isNotNull()
    in_precinct = in_county & F.col("precinct_id").isNotNull()
    places = places.filter(in_county)
    precincts = places.filter(in_precinct)
    counties = current.select("county_id", F.col("county_desc").alias("county_name")).distinct()
    named = current.filter(in_precinct).select(*PLACE, "precinct_desc").distinct()
    count = F.count(F.lit(1)).alias("freq")
    by_precinct = days.filter(in_precinct).groupBy(*PLACE, "delta_day").agg(count)
    by_county = days.filter(in_county).groupBy("county_id", "delta_day").agg(count)
    stats = all_precinct_stats(segment_view(current)).filter(in_precinct)
    day = ["delta_day", "freq"]
    described = ["precinct_id", "precinct_desc"]
    pages = [
        _pages("counties", counties, [], ["county_id", "county_name"], ["county_name", "county_id"]),
        _pages("precincts", named, ["county_id"], described, described, places),
        _pages("county_delta_days", by_county, ["county_id"], day, ["delta_day"], places),
        _pages("precinct_delta_days", by_precinct, PLACE, day, ["delta_day"], precincts),
        _pages("stats", stats, PLACE, ["freq", *DIMENSIONS], DIMENSIONS, precincts, with_nulls=False),
    ]
    return reduce(DataFrame.unionByName, pages)
