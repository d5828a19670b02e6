"""Reading lines out of zip archives of landed snapshots.

Archives are opened inside tasks and lines leave a task in bounded batches; a member is read as a
stream, never decompressed whole.

* :func:`read_zip_lines` reads files where they lie. A task seeks to its member and reads no more of
  the archive than that, so archives may be of any size and their members are read in parallel.
* :func:`archive_lines` reads archives that a table holds as values of at most 2 GiB. They reach
  Python in pieces and are put together in a temporary file, so Python's memory does not grow with them.
"""

from __future__ import annotations

import tempfile
import zipfile
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "dir_name string, member string, line_no bigint, line binary, problem string"
BATCH_LINES = 10_000

#: Bytes of an archive that are handed to Python as one value.
PIECE_BYTES = 4 << 20
#: Smaller archives are put together in memory.
SPOOL_BYTES = 32 << 20


def _frame(dir_name: str, member: str | None, first: int, lines: list, problem: str | None = None) -> pd.DataFrame:
    numbers = range(first, first + len(lines))
    return pd.DataFrame(
        {"dir_name": dir_name, "member": member, "line_no": numbers, "line": lines, "problem": problem}
    )


def _lines_of(file: BinaryIO, dir_name: str, member: str | None, strict: bool) -> Iterator[pd.DataFrame]:
    """The lines of one member, or of every member, of a seekable archive."""
    name = member
    try:
        with zipfile.ZipFile(file) as archive:
            files = [i.filename for i in archive.infolist() if not i.is_dir()]
            for name in [member] if member else files:
                first, lines = 0, []
                with archive.open(name) as content:
                    for raw in content:
                        lines.append(raw.removesuffix(b"\n"))
                        if len(lines) == BATCH_LINES:
                            yield _frame(dir_name, name, first, lines)
                            first, lines = first + len(lines), []
                yield _frame(dir_name, name, first, lines)
    except (KeyError, zipfile.BadZipFile, zlib.error, EOFError) as err:
        lacking = isinstance(err, KeyError)
        problem = f"has no member {name}" if lacking else f"is damaged: {err}"
        if strict:
            raise ValueError(f"archive in {dir_name} {problem}") from err
        yield _frame(dir_name, name, 0, [None], problem)


def archive_pieces(archives: DataFrame) -> DataFrame:
    """``dir_name, piece, last``: each archive cut into pieces, which follow each other in order. An
    empty or null archive is one empty piece."""
    content = F.coalesce("archive", F.lit(b""))
    start = F.explode(F.sequence(F.lit(0), F.greatest(F.length("archive") - 1, F.lit(0)), F.lit(PIECE_BYTES)))
    cut = archives.select("dir_name", content.alias("archive")).select("dir_name", "archive", start.alias("start"))
    last = F.length("archive") - F.col("start") <= PIECE_BYTES
    piece = F.substring("archive", F.col("start") + 1, F.lit(PIECE_BYTES))
    return cut.select("dir_name", piece.alias("piece"), last.alias("last"))


def archive_lines(archives: DataFrame, member: str | None = None, strict: bool = False) -> DataFrame:
    """``dir_name, member, line_no, line, problem`` of the named member, or of every member, of
    each archive (``dir_name, archive``). Lines are raw bytes without their line feed, numbered
    from 0.

    An archive that lacks the member or cannot be read to its end has a row with the ``problem``
    and no line, or is an error if ``strict``, so that no delivery is left out unnoticed.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = (row for batch in batches for row in zip(batch["dir_name"], batch["piece"], batch["last"]))
        for dir_name, piece, last in pieces:
            with tempfile.SpooledTemporaryFile(SPOOL_BYTES) as file:
                file.write(piece)
                while not last:
                    _, piece, last = next(pieces)
                    file.write(piece)
                yield from _lines_of(file, dir_name, member, strict)

    return archive_pieces(archives).mapInPandas(read, LINE_SCHEMA)


def open_seekable(uri: str) -> BinaryIO:
    """A file in any store that Arrow knows (local, HDFS, S3, GCS), read piece by piece."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri.removeprefix("file:")
    store, path = FileSystem.from_uri(uri)
    return store.open_input_file(path)


def read_zip_lines(
    spark: SparkSession, archives: str, member: str | None = None, open_file: Callable[[str], BinaryIO] = open_seekable
) -> DataFrame:
    """The lines of the zip archives at a path or glob, like :func:`archive_lines`, strict;
    ``dir_name`` is the folder that an archive lies in.

    Only the paths are listed on the way in. Without a ``member`` the tables of contents are read
    first, and the members of all archives are spread over the tasks. ``open_file`` opens a path on
    the executors, for stores that need more than an address.
    """
    folder = F.element_at(F.split("path", "/"), -2)
    files = spark.read.format("binaryFile").load(archives).select("path", folder.alias("dir_name"))

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, dir_name in zip(batch["path"], batch["dir_name"]):
                try:
                    with open_file(path) as file, zipfile.ZipFile(file) as archive:
                        names = [i.filename for i in archive.infolist() if not i.is_dir()]
                except zipfile.BadZipFile as err:
                    raise ValueError(f"archive in {dir_name} is damaged: {err}") from err
                yield pd.DataFrame({"path": path, "dir_name": dir_name, "member": names})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, dir_name, name in zip(batch["path"], batch["dir_name"], batch["member"]):
                with open_file(path) as file:
                    yield from _lines_of(file, dir_name, name, strict=True)

    if member:
        wanted = files.withColumn("member", F.lit(member))
    else:
        wanted = files.mapInPandas(members, "path string, dir_name string, member string")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return wanted.repartition(n, "path", "member").mapInPandas(read, LINE_SCHEMA)


def as_landed_lines(lines: DataFrame) -> DataFrame:
    """Archive lines in the layout of the landed-lines table: ``dir_name, line_no, line``."""
    return lines.filter(F.col("problem").isNull()).select("dir_name", "line_no", "line")
