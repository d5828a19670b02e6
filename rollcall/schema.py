"""Column layout of the voter register and of the tables derived from it."""

from __future__ import annotations

from pyspark.sql import types as T

# The twenty source columns of a register snapshot, in delivery order.
SOURCE_FIELDS: list[tuple[str, T.DataType]] = [
    ("ncid", T.StringType()),
    ("county_id", T.LongType()),
    ("county_desc", T.StringType()),
    ("voter_reg_num", T.StringType()),
    ("status_cd", T.StringType()),
    ("voter_status_desc", T.StringType()),
    ("last_name", T.StringType()),
    ("first_name", T.StringType()),
    ("res_street_address", T.StringType()),
    ("res_city_desc", T.StringType()),
    ("zip_code", T.StringType()),
    ("full_phone_number", T.StringType()),
    ("race_code", T.StringType()),
    ("ethnic_code", T.StringType()),
    ("party_cd", T.StringType()),
    ("gender_code", T.StringType()),
    ("birth_year", T.LongType()),
    ("registr_dt", T.StringType()),
    ("precinct_abbrv", T.StringType()),
    ("precinct_desc", T.StringType()),
]
SOURCE_COLUMNS: list[str] = [name for name, _ in SOURCE_FIELDS]
INTEGER_COLUMNS: list[str] = [name for name, t in SOURCE_FIELDS if isinstance(t, T.LongType)]

FLAG_COLUMNS = ["new_registration", "moved_counties", "moved_precints"]

# A staged history is many snapshots in one table.
HISTORY_SCHEMA = T.StructType(
    [T.StructField("snapshot_date", T.DateType())]
    + [T.StructField(n, t) for n, t in SOURCE_FIELDS]
)

CURRENT_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in SOURCE_FIELDS]
    + [T.StructField("street_name", T.StringType())]
)

CHANGE_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in SOURCE_FIELDS]
    + [T.StructField("delta_date", T.DateType())]
    + [T.StructField(f, T.BooleanType(), False) for f in FLAG_COLUMNS]
    + [T.StructField("street_name", T.StringType())]
)
CHANGE_COLUMNS = CHANGE_SCHEMA.fieldNames()
CURRENT_COLUMNS = CURRENT_SCHEMA.fieldNames()

# Columns that newer deliveries bring besides the twenty.
NEWER_COLUMNS = ["middle_name", "name_suffix_lbl", "municipality_desc", "cong_dist_abbrv", "license_ind"]

# Partition layout of the published tables.
CURRENT_PARTITIONS = ["county_id", "precinct_abbrv"]
CHANGE_PARTITIONS = ["delta_date", "county_id", "precinct_abbrv"]

# The five demographic dimensions of a cross-tab, in their default order.
DIMENSIONS = ["generation", "party", "has_phone", "race", "ethnicity"]

# Build ledger: one row per finished output.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("mark_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("for_date", T.DateType()),
        T.StructField("prev_date", T.DateType()),
        T.StructField("file_count", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)


def further_columns(df) -> list[str]:
    """Columns that a delivery brought beyond the known ones."""
    known = {"snapshot_date", "delta_date", "street_name", *SOURCE_COLUMNS, *FLAG_COLUMNS}
    return [c for c in df.columns if c not in known]


def extract_columns(kind: str, source_columns: list[str] | None = None) -> list[str]:
    """Default column order of a CSV extract.

    ``current``: county, precinct and street name first, then the other source columns.
    ``changes``: the same list preceded by ``delta_date``.
    """
    source_columns = source_columns or SOURCE_COLUMNS
    lead = ["county_id", "precinct_abbrv", "street_name"]
    if kind == "changes":
        lead = ["delta_date"] + lead
    elif kind != "current":
        raise ValueError(f"unknown extract kind {kind!r}")
    return lead + [c for c in source_columns if c not in lead]


def selectable_columns(kind: str, source_columns: list[str] | None = None) -> list[str]:
    """Columns a user may name in an extract: the defaults, plus the flags for changes."""
    cols = extract_columns(kind, source_columns)
    return cols + FLAG_COLUMNS if kind == "changes" else cols
