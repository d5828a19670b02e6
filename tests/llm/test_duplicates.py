"""Exact copies, common lines and near copies against direct readings of their rules."""

from __future__ import annotations

import itertools
import random

from rollcall.llm import exact_dedup, line_dedup, near_duplicates


def test_exact_groups_of_odd_rows(odd):
    rows = exact_dedup.exact_groups(odd).collect()
    assert len(rows) == 12
    abc = [r for r in rows if r.group_size == 4]
    assert {r.keep_id for r in abc} == {1} and [r.doc_id for r in abc if r.kept] == [1]
    empty = [r for r in rows if r.group_size == 3]
    assert sorted(str(r.doc_id) for r in empty) == ["3", "4", "None"] and {r.keep_id for r in empty} == {3}
    kept = exact_dedup.drop_exact_copies(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 5, 6, 7, 8, 8]


def test_a_repeated_row_stays_once(make):
    kept = exact_dedup.drop_exact_copies(make((2, "x"), (2, "x"), (3, "x"), (4, "y")))
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4]


def test_empty_tables(make):
    none = make((1, "x")).limit(0)
    assert exact_dedup.exact_groups(none).count() == exact_dedup.drop_exact_copies(none).count() == 0
    assert line_dedup.drop_common_lines(none).count() == near_duplicates.near_duplicates(none).count() == 0


def test_common_lines_stay_in_the_largest_id(make):
    licence = "All rights reserved by nobody"
    docs = make(
        (1, f"one\n{licence}\nend"), (2, f"  {licence.upper()}\t"), (3, f"{licence}\n{licence}"),
        (4, "short\nshort"), (5, "short"), (6, "short"), (None, licence), (7, None),
    )
    for batches in (1, 4):
        got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_common_lines(docs, batches=batches).collect()}
        assert got[1] == ("one\nend", 3, 1) and got[2] == ("", 1, 1) and got[None] == ("", 1, 1)
        assert got[3] == (f"{licence}\n{licence}", 2, 0)
        assert got[4] == ("short\nshort", 2, 0) and got[7] == ("", 1, 0)


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_near_duplicates_match_all_pairs(make):
    draw = random.Random(3)
    base = [[f"w{draw.randrange(900)}" for _ in range(draw.choice([3, 12, 60, 200]))] for _ in range(12)]
    texts = []
    for words in base:
        for edits in (0, 0, 1, 2, 4, 8):
            changed = list(words)
            for _ in range(edits):
                changed[draw.randrange(len(changed))] = f"x{draw.randrange(900)}"
            texts.append(" ".join(changed))
    sets = [shingles(t) for t in texts]
    links, label = [0] * len(texts), list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    got = {r.doc_id: (r.class_id, r.links) for r in near_duplicates.near_duplicates(make(*enumerate(texts))).collect()}
    assert got == {i: (label[i], links[i]) for i in range(len(texts))}


def test_pools_larger_than_a_block(make, monkeypatch):
    words = [f"w{n}" for n in range(150)]
    texts = [" ".join([*words[:n], f"x{n}", *words[n + 1 :]]) for n in range(40)]
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    rows = near_duplicates.near_duplicates(make(*enumerate(texts))).collect()
    assert {(r.class_id, r.links) for r in rows} == {(0, 39)}


def test_crowds_are_divided_by_longer_prefixes(make, monkeypatch):
    """Pages that share half of a template meet in crowds, yet only near copies are compared."""
    template = [f"t{n}" for n in range(130)]
    pages = [" ".join([*template, *(f"p{page}w{n}" for n in range(65))]) for page in range(120)]
    copies = [page + " end" for page in pages[:30]]
    monkeypatch.setattr(near_duplicates, "CROWD", 12)
    docs = make(*enumerate(pages + copies))
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.class_id, r.links) for r in rows} == {
        n: (n % 120, int(n < 30 or n >= 120)) for n in range(150)
    }
    texts = docs.selectExpr("doc_id as id", "text", "unhex(md5(text)) as key")
    sketches = near_duplicates._sketches(texts, *near_duplicates.forest()[0])
    pools = near_duplicates._pools(texts, sketches, 0.8).groupBy("pool").count().collect()
    assert len(pools) >= 25 and max(r["count"] for r in pools) <= 6


def test_every_part_of_the_forest_reaches_the_recall():
    for threshold in (0.5, 0.8, 0.9):
        for length, trees in near_duplicates.forest(threshold):
            assert 1 - (1 - threshold**length) ** trees >= near_duplicates.RECALL


def test_near_duplicates_of_odd_rows(odd):
    rows = near_duplicates.near_duplicates(odd).collect()
    assert len(rows) == 12
    assert {r.class_id for r in rows if r.doc_id in (5, 6)} == {5}
    kept = near_duplicates.drop_near_duplicates(odd)
    assert kept.columns == odd.columns and kept.filter("doc_id in (5, 6)").count() == 1
    assert sorted(r.text for r in kept.filter("doc_id = 8").collect()) == ["other", "é" * 30 + "\n" + "é" * 30]


def test_near_copies_with_one_id_stay_once(make):
    words = [f"w{n}" for n in range(100)]
    docs = make((3, " ".join(words)), (3, " ".join([*words, "end"])), (4, " ".join(words[1:])), (3, "apart"))
    kept = near_duplicates.drop_near_duplicates(docs).collect()
    assert [r.doc_id for r in kept] == [3, 3] and "apart" in {r.text for r in kept}
