"""Token ids of a byte-level BPE vocabulary, fast enough for whole corpora.

White space always ends a token of such vocabularies, so a text can be cut there and each
piece looked up among those met before. Only new pieces are encoded.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Iterator

#: The characters of Unicode's White_Space property.
_SPACE = "\t-\r\x20\x85\xa0  -     　"

#: A word with the space before it, or white space up to the space that belongs to a word.
PIECE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

#: How byte-level vocabularies split a piece further.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pieces remembered by a worker; beyond that it starts afresh. Bounds memory, not results.
REMEMBERED = 400_000
_LONGEST_REMEMBERED = 48


@functools.cache
def byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others as
    the letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


@functools.cache
def vocabulary(path: str) -> dict[bytes, int]:
    """The ids of a ``tokenizers`` JSON file's byte-level BPE model by the bytes they stand for."""
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    special = {token["content"] for token in described["added_tokens"]}
    letters = byte_of_letter()
    return {
        bytes(letters[c] for c in token): number
        for token, number in described["model"]["vocab"].items()
        if token not in special
    }


class Encoder(dict):
    """Maps pieces of text to their ids, as little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        import tiktoken

        super().__init__()
        self._encoding = tiktoken.Encoding(
            "corpus", pat_str=_SPLIT, mergeable_ranks=vocabulary(path), special_tokens={}
        )

    def __missing__(self, piece: str) -> bytes:
        ids = array("I", self._encoding.encode_ordinary(piece)).tobytes()
        if len(piece) <= _LONGEST_REMEMBERED:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text; names of special tokens in it are ordinary text."""
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, pieces(text)))


def pieces(text: str) -> Iterator[str]:
    return PIECE.findall(text)


@functools.cache
def encoder(path: str) -> Encoder:
    """One encoder for each vocabulary and worker process."""
    return Encoder(path)
