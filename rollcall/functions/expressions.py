"""Column expressions over register rows.

Everything here is a plain Spark ``Column`` built from built-in functions, so it stays inside
whole-stage code generation and can be pushed into scans where Catalyst allows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Street part of an address: after the house number and one or two spaces, up to the last
# double space. UNIX_LINES mode makes '.' stop only at '\n'.
STREET_PATTERN = r"(?d)[^ ]+  ?(.+)  "

# Birth-year cohorts with inclusive bounds: (name, first year, last year).
GENERATIONS = [
    ("ww2", None, 1927),
    ("postwar", 1928, 1945),
    ("boomer1", 1946, 1954),
    ("boomer2", 1955, 1964),
    ("genx", 1965, 1980),
    ("millennial", 1981, 1996),
    ("zoomer", 1997, 2012),
    ("gena", 2013, None),
]
GENERATION_NAMES = [g for g, _, _ in GENERATIONS]

# Published descriptions of the race and ethnicity codes.
RACE_LABELS = {
    "A": "Asian",
    "B": "Black",
    "I": "American Indian or Alaskan Native",
    "M": "Two or more",
    "O": "Other",
    "P": "Hawaiian or Pacific Islander",
    "U": "Undesignated",
    "W": "White",
}
ETHNICITY_LABELS = {
    "HL": "Hispanic/Latino",
    "NL": "Non-Hispanic/Latino",
    "UN": "Undesignated",
}
RACE_CODES = list(RACE_LABELS)
ETHNICITY_CODES = list(ETHNICITY_LABELS)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def street_name(address: str | Column = "res_street_address") -> Column:
    """Street part of a space-padded address; '' when it does not parse, null for null."""
    return F.regexp_extract(_col(address), STREET_PATTERN, 1)


def generation(birth_year: str | Column = "birth_year") -> Column:
    """Cohort name of a birth year; null stays null."""
    y = _col(birth_year)
    expr = None
    for name, lo, hi in GENERATIONS:
        if lo is None:
            cond = y <= hi
        elif hi is None:
            cond = y >= lo
        else:
            cond = y.between(lo, hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def has_phone(phone: str | Column = "full_phone_number") -> Column:
    """True when a phone value is present, even a blank one."""
    return _col(phone).isNotNull()


def is_eligible() -> Column:
    """Active rows with a precinct and a race code; a single space counts as present."""
    return (
        (F.col("status_cd") == "A")
        & F.col("precinct_abbrv").isNotNull()
        & F.col("race_code").isNotNull()
    )


def eligible_flag() -> Column:
    """``is_eligible`` as a never-null boolean, for counting."""
    return F.coalesce(is_eligible(), F.lit(False))


def _label(code: Column, labels: dict[str, str]) -> Column:
    expr = None
    for k, v in labels.items():
        expr = F.when(code == k, v) if expr is None else expr.when(code == k, v)
    return expr


def race_label(code: str | Column = "race_code") -> Column:
    return _label(_col(code), RACE_LABELS)


def ethnicity_label(code: str | Column = "ethnic_code") -> Column:
    return _label(_col(code), ETHNICITY_LABELS)


def segment_columns() -> list[Column]:
    """The five demographic dimensions of a register row."""
    return [
        generation().alias("generation"),
        F.col("party_cd").alias("party"),
        has_phone().alias("has_phone"),
        F.col("race_code").alias("race"),
        F.col("ethnic_code").alias("ethnicity"),
    ]
