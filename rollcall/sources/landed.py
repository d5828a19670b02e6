"""Reading landed snapshot files: raw Windows-1252, tab-separated lines with a header.

The landing area holds one row per text line (``dir_name, line_no, line``). Parsing stays in
Spark SQL expressions: the header of each file binds columns by name, fields are split on tabs,
a field wholly in double quotes is unquoted, and empty fields are null. A data line is
malformed when it holds a byte Windows-1252 does not assign, has another field count than its
header, or has an integer field that is not a bigint. Header rows are one per file, so they are
broadcast to the data lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import (
    clean_field,
    cp1252_chars,
    drop_trailing_cr,
    strict_bigint,
    unassigned_free,
    unquote,
)
from rollcall.schema import SOURCE_COLUMNS, SOURCE_FIELDS, INTEGER_COLUMNS


class MalformedSnapshotError(ValueError):
    """A strict read met a line it cannot parse."""


def _decoded(lines: DataFrame, *keep: str) -> DataFrame:
    """``dir_name, line_no, *keep, text``: one decode per line (text null if unassigned)."""
    chars = lines.select("dir_name", "line_no", *keep, cp1252_chars(F.col("line")).alias("_chars"))
    return chars.select(
        "dir_name",
        "line_no",
        *keep,
        F.when(unassigned_free(F.col("_chars")), drop_trailing_cr(F.col("_chars"))).alias("text"),
    )


def decode_lines(lines: DataFrame) -> DataFrame:
    """``dir_name, line_no, text, valid``: each line decoded, one trailing CR removed.

    ``text`` is null and ``valid`` false when the line holds an unassigned byte.
    """
    return _decoded(lines).withColumn("valid", F.col("text").isNotNull())


def _split_fields(text):
    return F.split(text, "\t", -1)


def headers(decoded: DataFrame) -> DataFrame:
    """``dir_name, header``: the unquoted column names of each file's line 0."""
    return decoded.filter(F.col("line_no") == 0).select(
        "dir_name",
        F.transform(_split_fields(F.col("text")), unquote).alias("header"),
    )


def unknown_columns(lines: DataFrame) -> list[str]:
    """Names in the headers of landed files that are no source columns, in the order in which the
    files, by name, bring them. Only different headers reach the driver."""
    found = headers(decode_lines(lines.filter(F.col("line_no") == 0)))
    layouts = found.groupBy("header").agg(F.min("dir_name").alias("since")).orderBy("since").collect()
    return list(dict.fromkeys(c for r in layouts for c in r["header"] or [] if c not in SOURCE_COLUMNS))


def _header_positions(hdr: DataFrame, columns: list[str]) -> DataFrame:
    """Per file: the field count and the 1-based position of each known column (0 if absent)."""
    return hdr.select(
        "dir_name",
        F.size("header").alias("_n_fields"),
        *[
            F.array_position("header", name).cast("int").alias(f"_pos_{name}")
            for name in columns
        ],
    )


def parse_lines(lines: DataFrame, further: list[str] | None = None) -> DataFrame:
    """Every data line (``line_no > 0``) with its typed columns and ``reason``.

    Columns: ``dir_name, line_no, line`` (raw bytes), the twenty source columns,
    the ``further`` columns named (text, null in files without them) and ``reason`` (null for a
    well-formed line).

    Each line is decoded once and split once; every field is cleaned once by a ``transform``
    over the split array; then each column is picked by its header position. Keeping these
    steps in separate projections stops the optimiser from inlining the split into every
    column, which would repeat it per field.
    """
    further = further or []
    decoded = _decoded(lines, "line")
    positions = _header_positions(headers(decoded.drop("line")), SOURCE_COLUMNS + further)
    data = decoded.filter(F.col("line_no") > 0).join(
        F.broadcast(positions), "dir_name", "left"
    )
    cells = data.withColumn(
        "_cells", F.transform(_split_fields(F.col("text")), clean_field)
    )
    picked = cells.select(
        "dir_name",
        "line_no",
        "line",
        "text",
        "_n_fields",
        F.size("_cells").alias("_size"),
        *[
            F.when(F.col(f"_pos_{name}") > 0, F.try_element_at("_cells", F.col(f"_pos_{name}")))
            .alias(name)
            for name in SOURCE_COLUMNS + further
        ],
    )
    values = {}
    valid_ints = []
    for name, _ in SOURCE_FIELDS:
        value = F.col(name)
        if name in INTEGER_COLUMNS:
            value, ok = strict_bigint(value)
            valid_ints.append((name, ok))
        values[name] = value
    reason = (
        F.when(F.col("text").isNull(), "byte not assigned in Windows-1252")
        .when(F.col("_n_fields").isNull(), "file has no header line")
        .when(F.col("_size") != F.col("_n_fields"), "field count differs from header")
    )
    for name, ok in valid_ints:
        reason = reason.when(~ok, f"{name} is not a bigint")
    return picked.select(
        "dir_name",
        "line_no",
        "line",
        *[values[n].alias(n) for n in SOURCE_COLUMNS],
        *further,
        reason.alias("reason"),
    )


def read_lenient(lines: DataFrame) -> DataFrame:
    """Well-formed data lines of every file: ``dir_name, line_no`` and the source columns."""
    return (
        parse_lines(lines)
        .filter(F.col("reason").isNull())
        .select("dir_name", "line_no", *SOURCE_COLUMNS)
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Malformed data lines with where they came from and why: ``dir_name, line_no, line, reason``."""
    return (
        parse_lines(lines)
        .filter(F.col("reason").isNotNull())
        .select("dir_name", "line_no", "line", "reason")
    )


def read_strict(lines: DataFrame, dir_name: str) -> DataFrame:
    """The typed rows of one landed file; raises if any of its data lines is malformed.

    The check is one scan that returns at most one line to the driver.
    """
    parsed = parse_lines(lines.filter(F.col("dir_name") == dir_name))
    bad = parsed.filter(F.col("reason").isNotNull()).select("line_no", "reason").limit(1).collect()
    if bad:
        raise MalformedSnapshotError(
            f"{dir_name}: line {bad[0]['line_no']}: {bad[0]['reason']}"
        )
    return parsed.select(*SOURCE_COLUMNS)


def header_drift(lines: DataFrame, expected: list[str] | None = None) -> DataFrame:
    """Compare each file's header with the known layout.

    One row per header name (``position`` 1-based, ``expected_position`` or null when unknown,
    ``moved``), plus one row per expected column missing from the header (``position`` null).
    """
    expected = expected or SOURCE_COLUMNS
    exp = F.array(*[F.lit(c) for c in expected])
    hdr = headers(decode_lines(lines.filter(F.col("line_no") == 0)))
    present = hdr.select("dir_name", F.posexplode("header").alias("_i", "column_name")).select(
        "dir_name",
        "column_name",
        (F.col("_i") + 1).cast("int").alias("position"),
        F.nullif(F.array_position(exp, F.col("column_name")), F.lit(0))
        .cast("int")
        .alias("expected_position"),
    )
    present = present.withColumn(
        "moved",
        F.col("expected_position").isNull()
        | (F.col("expected_position") != F.col("position")),
    )
    missing = hdr.select(
        "dir_name", F.explode(F.array_except(exp, F.col("header"))).alias("column_name")
    ).select(
        "dir_name",
        "column_name",
        F.lit(None).cast("int").alias("position"),
        F.array_position(exp, F.col("column_name")).cast("int").alias("expected_position"),
        F.lit(True).alias("moved"),
    )
    return present.unionByName(missing)
