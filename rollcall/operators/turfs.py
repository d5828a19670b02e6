"""Walking turfs: each precinct divided among canvassers, with streets kept together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_fit(sizes: np.ndarray, most: int) -> np.ndarray:
    """A turf, from 0, for each size: the first one with room for it, or else a new one.

    A turf is opened only by what fits in none before it, so any two hold more than ``most``."""
    held, turfs = np.zeros(len(sizes), dtype=np.int64), np.empty(len(sizes), dtype=np.int64)
    opened = 0
    for item in np.argsort(-sizes, kind="stable"):
        room = held[:opened] + sizes[item] <= most
        turf = int(room.argmax()) if room.any() else opened
        opened = max(opened, turf + 1)
        held[turf] += sizes[item]
        turfs[item] = turf
    return turfs


def canvass_turfs(current: DataFrame, max_voters: int = 50) -> DataFrame:
    """``county_id, precinct_abbrv, street_name, res_street_address, voters, turf`` for every address.

    ``current`` is the current register; repeated rows count as voters, nulls as values of their own.
    A turf, numbered from 1 in its precinct, has at most ``max_voters`` unless it is one address. A
    street is divided only if it has more than that. No two turfs of a precinct could be joined.
    """
    if max_voters < 1:
        raise ValueError("a turf has room for one voter at least")
    address = ["county_id", "precinct_abbrv", "street_name", "res_street_address"]
    voters = current.groupBy(*address).agg(F.count(F.lit(1)).alias("voters"))

    def divide(precinct: pd.DataFrame) -> pd.DataFrame:
        name = precinct["street_name"]
        street = precinct.groupby([name.isna(), name.fillna("")]).ngroup()
        whole = precinct["voters"].groupby(street).transform("sum") <= max_voters
        # What stays together: a street, or each address of one that is too large.
        unit = street.where(whole, len(precinct) + np.arange(len(precinct)))
        numbers, units = pd.factorize(unit)
        sizes = np.bincount(numbers, weights=precinct["voters"], minlength=len(units)).astype(np.int64)
        return precinct.assign(turf=first_fit(sizes, max_voters)[numbers] + 1)

    # As text a null county stays null in pandas.
    texts = voters.withColumn("county_id", F.col("county_id").cast("string"))
    schema = "county_id string, precinct_abbrv string, street_name string, res_street_address string, voters bigint, turf int"
    turfs = texts.groupBy("county_id", "precinct_abbrv").applyInPandas(divide, schema)
    return turfs.withColumn("county_id", F.col("county_id").cast("bigint"))
