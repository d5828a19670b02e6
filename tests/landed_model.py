"""A plain-Python reading of landed lines, line by line, to check the Spark parser against."""

from __future__ import annotations

from rollcall.schema import INTEGER_COLUMNS, SOURCE_COLUMNS

UNASSIGNED = {0x81, 0x8D, 0x8F, 0x90, 0x9D}


def decode(raw: bytes):
    if any(b in UNASSIGNED for b in raw):
        return None
    text = raw.decode("cp1252")
    return text[:-1] if text.endswith("\r") else text


def unquote(field: str) -> str:
    if len(field) >= 2 and field[0] == '"' and field[-1] == '"':
        return field[1:-1].replace('""', '"')
    return field


def parse(rows):
    """``rows``: (dir_name, line_no, line bytes). Returns (good rows, malformed keys)."""
    headers = {}
    for d, n, line in rows:
        if n == 0:
            text = decode(bytes(line))
            headers[d] = None if text is None else [unquote(x) for x in text.split("\t")]
    good, bad = [], []
    for d, n, line in rows:
        if n == 0:
            continue
        text, header = decode(bytes(line)), headers.get(d)
        if text is None or header is None:
            bad.append((d, n))
            continue
        fields = text.split("\t")
        if len(fields) != len(header):
            bad.append((d, n))
            continue
        record, ok = {}, True
        for c in SOURCE_COLUMNS:
            v = unquote(fields[header.index(c)]) if c in header else None
            v = None if v == "" else v
            if c in INTEGER_COLUMNS and v is not None:
                digits = v[1:] if v[:1] in "+-" else v
                if digits.isascii() and digits.isdigit() and -(2**63) <= int(v) < 2**63:
                    v = int(v)
                else:
                    ok = False
            record[c] = v
        if ok:
            good.append((d, n, *[record[c] for c in SOURCE_COLUMNS]))
        else:
            bad.append((d, n))
    return good, bad
