"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.session import saved

#: Takes the place of a missing id wherever ids are compared; sorts before every real id.
NO_ID = -(2**63)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """Column names like ``names`` that ``df`` does not use yet."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def id_or_least(name: str) -> Column:
    return F.coalesce(F.col(name).cast("bigint"), F.lit(NO_ID))


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


#: A table of up to this many short rows may be sent to every executor.
BROADCAST_ROWS = 100_000


def small_if_counted(df: DataFrame, label: str) -> DataFrame:
    """``df`` saved and, if it proves to have few rows, marked for broadcast."""
    table = saved(df, label)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table
