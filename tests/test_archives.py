"""Zip archives of landed files read as lines, then parsed like landed lines."""

from __future__ import annotations

import io
import os
import zipfile

from rollcall.sources import archives, landed


def test_named_member_and_all_members(spark, scratch):
    folder = os.path.join(scratch.removeprefix("file:"), "2024-05-01")
    os.makedirs(folder)
    # Invented register lines for the test, with CRLF ends and Windows-1252 bytes.
    header = "\t".join(["ncid", "county_id", "birth_year"]).encode()
    body = header + b"\r\n" + "X1\t7\t1990\r\n".encode() + "PE\xd1A\t8\t\r\n".encode("latin-1")
    with zipfile.ZipFile(os.path.join(folder, "register.zip"), "w") as zf:
        zf.writestr("register.txt", body)
        zf.writestr("notes.txt", b"one\ntwo\n")
    glob = os.path.join(scratch.removeprefix("file:"), "*", "*.zip")
    named = archives.read_zip_lines(spark, glob, "register.txt").orderBy("line_no").collect()
    assert [r.line for r in named] == [header + b"\r", b"X1\t7\t1990\r", b"PE\xd1A\t8\t\r"]
    assert {r.dir_name for r in named} == {"2024-05-01"}
    every = archives.read_zip_lines(spark, glob).collect()
    assert sorted({r.member for r in every}) == ["notes.txt", "register.txt"] and len(every) == 5
    text = landed.decode_lines(archives.as_landed_lines(spark.createDataFrame(named, archives.LINE_SCHEMA))).collect()
    assert text[2].text == "PEÑA\t8\t"
    assert {r.problem for r in every} == {None}


def test_unreadable_archives_are_named(spark):
    small = io.BytesIO()
    with zipfile.ZipFile(small, "w") as zf:
        zf.writestr("notes.txt", b"one")
    landed_archives = [("2024-05-01", small.getvalue()), ("2024-05-02", b"deliberately no archive")]
    df = spark.createDataFrame(landed_archives, "dir_name string, archive binary")
    rows = archives.archive_lines(df, "other.txt").orderBy("dir_name").collect()
    assert [r.line for r in rows] == [None, None]
    assert rows[0].problem == "has no member other.txt" and rows[1].problem.startswith("is damaged")


def test_members_are_read_without_the_rest_of_their_archive(spark, scratch):
    """A made-up archive with a large stored member: the small one's task must not read past it."""
    folder = os.path.join(scratch.removeprefix("file:"), "2024-05-01")
    os.makedirs(folder)
    path = os.path.join(folder, "register.zip")
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr("large.bin", bytes(50_000_000))
        archive.writestr("small.txt", b"one\ntwo\n")

    def counting(uri):
        file = archives.open_seekable(uri)

        class Counted(io.RawIOBase):
            taken = 0

            def read(self, size=-1):
                data = file.read(size if size >= 0 else None)
                self.taken += len(data)
                if self.taken > 1_000_000:
                    raise MemoryError("read more than its member")
                return data

            def seek(self, *place):
                return file.seek(*place)

            def tell(self):
                return file.tell()

            def seekable(self):
                return True

        return Counted()

    lines = archives.read_zip_lines(spark, f"{folder}/*.zip", "small.txt", counting).collect()
    assert [(r.line_no, bytes(r.line)) for r in lines] == [(0, b"one"), (1, b"two")]
    every = archives.read_zip_lines(spark, f"{folder}/*.zip").select("member").distinct().collect()
    assert {r.member for r in every} == {"large.bin", "small.txt"}


def test_archives_reach_python_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(archives, "PIECE_BYTES", 100)
    # Invented lines for the test.
    lines = [b"line %d" % i for i in range(500)]
    table = []
    for day in ("2024-05-01", "2024-05-02"):
        file = io.BytesIO()
        with zipfile.ZipFile(file, "w") as archive:
            archive.writestr("register.txt", b"\n".join(lines))
        table.append((day, file.getvalue()))
    df = spark.createDataFrame([*table, ("2024-05-03", None)], "dir_name string, archive binary").coalesce(1)
    pieces = archives.archive_pieces(df).collect()
    assert max(len(r.piece) for r in pieces) == 100
    assert b"".join(bytes(r.piece) for r in pieces) == b"".join(content for _, content in table)
    found = archives.archive_lines(df, "register.txt").collect()
    for day, _ in table:
        assert [bytes(r.line) for r in found if r.dir_name == day] == lines
    assert [r.problem[:10] for r in found if r.dir_name == "2024-05-03"] == ["is damaged"]
