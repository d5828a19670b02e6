"""Token counts, packing, secrets and quality rules against plain versions."""

from __future__ import annotations

import array
import re
import zlib

from tokenizers import Tokenizer, models, pre_tokenizers

from rollcall.llm import packing, quality, secrets, token_counts, tokens

TEXTS = ["Hello  world's\n\n best", "", "naïve café — 12,5 %!!", "tabs\t\tand spaces ", "AAAA" * 40, "\n", "<|endoftext|> x"]


def test_encoder_equals_the_tokenizer(tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    plain.encode_special_tokens = True
    for text in TEXTS:
        ids = array.array("I", tokens.encoder(tokenizer).encode(text)).tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids


def test_counts_equal_a_unigram_model(tokenizer, make):
    letter = {byte: char for char, byte in tokens.byte_of_letter().items()}
    scores = token_counts.zipf_scores(tokenizer)
    pieces = [("<unknown>", -99.0)] + [("".join(letter[ord(c)] for c in p), s) for p, s in scores.items()]
    model = Tokenizer(models.Unigram(pieces, unk_id=0))
    model.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(make(*enumerate(TEXTS)), tokenizer).collect()}
    for number, text in enumerate(TEXTS):
        assert got[number] == sum(len(model.encode(word).ids) for word in tokens.pieces(text))


def test_packing_gives_back_every_document(tokenizer, odd):
    rows = packing.pack_documents(odd, tokenizer, size=64).collect()
    plain = Tokenizer.from_file(tokenizer)
    places = {}
    for r in rows:
        assert 0 < r.length <= 64 and r.offset + r.length <= 64
        assert r.offset not in places.setdefault(r.sequence_id, {})
        places[r.sequence_id][r.offset] = r.length
    for sequence in places.values():
        end = 0
        for offset, length in sorted(sequence.items()):
            assert offset == end
            end += length
    long = odd.filter("doc_id = 6").first().text
    ids = [*plain.encode(long, add_special_tokens=False).ids, packing.END_ID]
    own = sorted((r for r in rows if r.doc_id == 6), key=lambda r: r.piece)
    assert sum(r.length for r in own) == len(ids)
    assert all(zlib.crc32(array.array("I", ids[r.start : r.start + r.length]).tobytes()) == r.ids_crc32 for r in own)


def test_best_fit_takes_the_tightest_sequence():
    assert list(packing.place(iter([7, 6, 4, 3, 3, 1]), 10)) == [(0, 0), (1, 0), (1, 6), (0, 7), (2, 0), (2, 3)]


def test_secrets_equal_the_patterns(make):
    # All credentials here are made up for the test.
    texts = [
        "password = 'hunter2hunter2' and token: ab", "secret: token: abcdefgh", "API_KEY=" + "Z" * 9, None,
        "AKIA" + "Q" * 16 + " AKIA" + "Q" * 15, "x" * 5000 + " passwd:" + "y" * 3000, "0123456789abcdef" * 2 + "g",
        "é token=éabcdefgh token=abcdefé", "ſecret=abcdefgh",
    ]
    got = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.spans] for r in secrets.find_secrets(make(*enumerate(texts))).collect()}
    for number, text in enumerate(texts):
        want = []
        for order, rule in enumerate(secrets.RULES):
            for m in re.finditer(rule.pattern, text or ""):
                if len(m[rule.group]) >= rule.least:
                    want.append((m.start(), order, rule.kind, m.end()))
        assert got[number] == [(kind, start, stop) for start, _, kind, stop in sorted(want)]
    assert got[0] and got[4] == [("access", 0, 20)] and not got[1] and not got[8]


def test_quality_rules_tell_shouting_from_prose(make, spark, odd):
    good = [(n, f"The {n} old house stood near a quiet river. Nobody came by for years.") for n in range(60)]
    bad = [(n + 100, f"BUY!!! NOW!!! {n} CHEAP!!! BUY!!! NOW!!!") for n in range(60)]
    docs = make(*good, *bad)
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in good + bad if i % 3], "doc_id long, quality int")
    rules = quality.fit_rules(docs, labels)
    assert {r.doc_id for r in quality.keep_good(docs, rules).collect()} == {i for i, _ in good}
    scores = [r.score for r in quality.score_quality(odd, rules).collect()]
    assert len(scores) == 12 and all(0 <= s <= 1 for s in scores)
    assert quality.fit_rules(docs, labels.limit(0)).weighted == ()


def test_private_keys_are_found_whole(spark):
    # Made-up keys for the test; none of them opens anything.
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    keys = [
        f"{begin}\nMIIMadeUp+/x\nQUJD==\n{end}",
        f"{begin}\r\nProc-Type: 4,ENCRYPTED\r\n\r\nMIIMadeUp+/x\r\nQUJD==",  # cut off
        begin,
    ]
    docs = [(n, f"My key:\n{key}\nis not for you.\n") for n, key in enumerate(keys)]
    docs.append((3, f"{keys[1]}\n\n{keys[0]}"))
    found = secrets.find_secrets(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    got = {r.doc_id: [docs[r.doc_id][1][s.start : s.stop] for s in r.spans if s.kind == "private_key"] for r in found}
    assert got == {0: [keys[0]], 1: [keys[1]], 2: [keys[2]], 3: [keys[1], keys[0]]}
