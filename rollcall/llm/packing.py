"""Packing documents into training sequences of a fixed length.

Documents become token ids with an end mark. One that is longer than a sequence is cut, its
first piece taking the odd length; every other piece is full. All pieces are then packed by
best-fit decreasing: longest first, each into the open sequence that it fills best, which a
segment tree over the remaining room finds in logarithmic time. Spark deals the pieces over
tasks and sorts them; every task packs its own share and keeps only open sequences in memory.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.frames import text_or_empty
from rollcall.llm.tokens import encoder

SEQUENCE_LENGTH = 1024
END_ID = 2


class OpenSequences:
    """Sequences with room left, found by the least room that suffices."""

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._filled = [0] * (2 * self._leaves)  # how many kinds of room below a node have sequences
        self._by_room: list[list[int]] = [[] for _ in range(length + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self._leaves
        while node:
            self._filled[node] += change
            node >>= 1

    def add(self, room: int, sequence: int) -> None:
        if not self._by_room[room]:
            self._count(room, 1)
        self._by_room[room].append(sequence)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the (room, sequence) with the least room of at least ``need``."""
        node, filled = need + self._leaves, self._filled
        if not filled[node]:
            while node > 1 and (node & 1 or not filled[node + 1]):
                node >>= 1
            if node == 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if filled[2 * node] else 2 * node + 1
        room = node - self._leaves
        sequence = self._by_room[room].pop()
        if not self._by_room[room]:
            self._count(room, -1)
        return room, sequence


def place(lengths: Iterator[int], size: int) -> Iterator[tuple[int, int]]:
    """(sequence, offset) for each length; lengths must come in descending order."""
    open_sequences, opened = OpenSequences(size), 0
    for length in lengths:
        found = open_sequences.take(length)
        if found is None:
            found, opened = (size, opened), opened + 1
        room, sequence = found
        if room > length:
            open_sequences.add(room - length, sequence)
        yield sequence, size - room


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: the pieces of every document."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = memoryview(encode(text) + end)
                total = len(ids) // 4
                start, stop, piece = 0, total % size or size, 0
                while start < total:
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop, piece = stop, stop + size, piece + 1
            table = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield table.astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text"))
    return texts.mapInPandas(cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_documents(
    docs: DataFrame, tokenizer: str, size: int = SEQUENCE_LENGTH, end_id: int = END_ID
) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` for every piece.

    ``tokenizer`` is the path of a byte-level BPE vocabulary (``tokenizers`` JSON) that all
    workers can read. A null or empty text is a document of its end mark alone. Rows that
    repeat an id are packed each for itself; a null id is kept. Other columns are ignored.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read: list[pd.DataFrame] = []

        def lengths() -> Iterator[int]:
            for batch in batches:
                read.append(batch)
                yield from batch["length"].tolist()

        first, found = TaskContext.get().partitionId() << 36, []
        for sequence, offset in place(lengths(), size):
            found.append((first + sequence, offset))
            if len(found) == len(read[0]):
                batch = read.pop(0)
                batch["sequence_id"], batch["offset"] = zip(*found, strict=True)
                found = []
                yield batch.astype({"doc_id": "Int64"})

    dealt = token_pieces(docs, tokenizer, size, end_id).repartition("doc_id", "piece", "ids_crc32")
    in_order = dealt.sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids_crc32")
    return in_order.mapInPandas(
        pack,
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
        "sequence_id bigint, offset bigint",
    )
