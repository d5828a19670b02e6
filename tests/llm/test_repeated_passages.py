"""Repeated passages against a search that remembers where every stretch of bytes starts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from rollcall.llm import repeated_passages as rp

LENGTH = 200


def plain(texts: list[bytes]) -> list[tuple]:
    seen = Counter(t[i : i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    out = []
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - LENGTH + 1):
            if seen[text[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = [True] * LENGTH
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(text, gone) if not g), runs, sum(gone)))
    return out


def made_up(rng: random.Random, words: int, letters: str = "abcdefgh é") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Random texts that share pieces of many lengths, some at their very ends."""
    rng = random.Random(5)
    shared = [made_up(rng, n) for n in (30, 38, 40, 45, 60, 300)]
    rows = []
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 5)):
            piece = rng.choice(shared)
            start = rng.randint(0, len(piece) // 2)
            parts += [made_up(rng, rng.randint(0, 30)), piece[start : rng.randint(start, len(piece))]]
        rows.append("".join(parts))
    rows += ["=" * 700, "x" + "=" * 250, "ab" * 300, "short", "", None, rows[0], rows[0], "é" * 99, "é" * 100]
    return rows


@pytest.mark.parametrize("most_contexts", [rp.MOST_CONTEXTS, 1])
def test_as_plain_search(make, texts, monkeypatch, most_contexts):
    monkeypatch.setattr(rp, "MOST_CONTEXTS", most_contexts)
    got = {r.doc_id: r for r in rp.drop_repeated_passages(make(*enumerate(texts))).collect()}
    expected = plain([(t or "").encode() for t in texts])
    assert len(got) == len(texts)
    for i, (kept, runs, removed) in enumerate(expected):
        row = got[i]
        assert (bytes(row.kept), len(row.removed)) == (kept, runs), i
        assert sum(r.stop - r.start for r in row.removed) == removed


def test_odd_rows(odd):
    rows = rp.drop_repeated_passages(odd).collect()
    assert len(rows) == odd.count()
    left = {r.doc_id: len(r.kept) for r in rows if r.doc_id in (4, 5, 6, 8)}
    assert left[5] == 0 and left[6] == len(" end") and left[4] == 0


def test_no_documents(make):
    assert rp.drop_repeated_passages(make()).collect() == []
