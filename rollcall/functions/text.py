"""Text decoding and delimited-field helpers, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes 0x80-0x9F that Windows-1252 leaves unassigned.
CP1252_UNASSIGNED = [0x81, 0x8D, 0x8F, 0x90, 0x9D]


def _cp1252_translation() -> tuple[str, str]:
    """ISO-8859-1 characters U+0080..U+009F and the Windows-1252 characters of the same bytes."""
    src, dst = [], []
    for b in range(0x80, 0xA0):
        if b in CP1252_UNASSIGNED:
            continue
        src.append(chr(b))
        dst.append(bytes([b]).decode("cp1252"))
    return "".join(src), "".join(dst)


_CP1252_SRC, _CP1252_DST = _cp1252_translation()
_CONTROL_CLASS = r"[\x{80}-\x{9F}]"
_UNASSIGNED_CLASS = "[" + "".join(f"\\x{{{b:02X}}}" for b in CP1252_UNASSIGNED) + "]"


def latin1(binary: Column) -> Column:
    """Bytes read one character per byte (ISO-8859-1); never fails."""
    return F.decode(binary, "ISO-8859-1")


def cp1252_chars(binary: Column) -> Column:
    """Windows-1252 bytes as text, unassigned bytes kept as U+0081 and so on.

    Spark's decoder has no Windows-1252 codec without a legacy setting, so the bytes are read
    as ISO-8859-1 and the 27 assigned characters of 0x80-0x9F are translated. Few lines hold any,
    and looking for them costs much less than translating every character.
    """
    text = latin1(binary)
    return F.when(text.rlike(_CONTROL_CLASS), F.translate(text, _CP1252_SRC, _CP1252_DST)).otherwise(text)


def unassigned_free(text: Column) -> Column:
    """True when text from ``cp1252_chars`` holds no unassigned byte."""
    return ~text.rlike(_UNASSIGNED_CLASS)


def decode_cp1252(binary: Column) -> Column:
    """Decode Windows-1252 bytes; null when a byte is unassigned."""
    text = cp1252_chars(binary)
    return F.when(unassigned_free(text), text)


def drop_trailing_cr(text: Column) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def unquote(field: Column) -> Column:
    """A field wholly in double quotes loses them and doubled quotes become one."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    body = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, body).otherwise(field)


def null_if_empty(field: Column) -> Column:
    return F.when(field != "", field)


def clean_field(field: Column) -> Column:
    """A delimited field as a value: unquoted when wholly in quotes, null when empty.

    Meant for ``transform`` over the split fields of a line, where ``field`` is a lambda
    variable and reading it repeatedly costs nothing.
    """
    return null_if_empty(unquote(field))


def strict_bigint(field: Column) -> tuple[Column, Column]:
    """(value, valid) for an optional integer field: null is valid, anything else must be a
    plain optionally signed decimal that fits a bigint."""
    digits = field.rlike(r"^[+-]?[0-9]+\z")
    value = F.when(digits, field.try_cast("bigint"))
    valid = field.isNull() | value.isNotNull()
    return value, valid
