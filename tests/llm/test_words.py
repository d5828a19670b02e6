"""Word statistics against plain counting with Python's own integers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from rollcall.llm import phrases, source_divergence as sd

SCHEMA = "doc_id bigint, text string, lang string, source string, n bigint, term int, share int"
A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    """Random texts over few words, so that many phrases are frequent, and odd rows."""
    rng = random.Random(3)
    words = ["The", "new", "york", "é", "times", "a", "of", "x1y", "Zug", "im\x1f", "und"]
    out = []
    for _ in range(260):
        parts = [rng.choice(words) + rng.choice([*"      \t", "  ", ", ", ".\n"]) for _ in range(rng.randint(0, 99))]
        out.append(("".join(parts), rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", None])))
    out += [(None, "en", "a"), ("", "fr", "only"), (None, "fr", None), ("new york " * 300, "en", "b")]
    return out + [out[0]] * 3


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, *row, 1, 2, 3) for i, row in enumerate(rows)], SCHEMA)


def plain_divergence(rows) -> set:
    rows = [tuple(value or "" for value in row) for row in rows]
    counts, in_docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(A_TO_Z))
        counts[lang, source].update(terms)
        in_docs[lang].update(set(terms))
        groups[lang].add(source)
    out = set()
    for lang, sources in groups.items():
        kept = [term for term, n in in_docs[lang].items() if n >= 30]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        q = shares(whole)
        for source in sources:
            p = shares(counts[lang, source])
            pairs = [(o, sum(abs(p[t] - x) for t, x in shares(counts[lang, o]).items())) for o in sources - {source}]
            terms = [(t, p[t] - q[t]) for t in kept if counts[lang, source][t] and p[t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, source, part, item, value, k) for k, (item, value) in enumerate(found, 1)}
    return {row for row in out if row[2] == "pair" or row[5] <= 50}


def test_source_divergence(docs, rows):
    got = sd.source_divergence(docs).collect()
    assert {tuple(row) for row in got} == plain_divergence(rows)
    assert len(got) == len(plain_divergence(rows))


def plain_phrases(rows) -> set:
    found, n = defaultdict(Counter), Counter()
    for text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(A_TO_Z)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 5):
                found[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if a >= 30 and len(p) > 1}
        ranked = []
        for p, a in frequent.items():
            longer = [b for q, b in frequent.items() if len(q) > len(p) and p in [q[i : i + len(p)] for i in range(len(q))]]
            if any(100 * b >= 80 * a for b in longer):
                continue
            cuts = [(2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:2000], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return out


@pytest.mark.parametrize("bucket", [phrases.BUCKET, 700, 40])
def test_phrases(docs, rows, monkeypatch, bucket):
    monkeypatch.setattr(phrases, "BUCKET", bucket)
    got = [tuple(row) for row in phrases.phrase_collocations(docs).collect()]
    assert len(got) == len(set(got)) > 50
    assert set(got) == plain_phrases(rows)


def test_no_documents(docs):
    assert sd.source_divergence(docs.limit(0)).collect() == []
    assert phrases.phrase_collocations(docs.limit(0)).collect() == []
