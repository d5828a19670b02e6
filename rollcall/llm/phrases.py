"""Phrases whose words keep company: collocations of two to four words.

Every word starts a suffix of up to four words that ends with its piece of text. A phrase occurs as
often as suffixes start with it, so sorting the suffixes counts all phrases at once.

* Suffixes are routed by their leading word, so one task sees all that can share a phrase. Where
  a word, pair or triple leads so many suffixes that one task would get too much, the next word is
  added to the route, and the occurrences of that leading phrase are counted on the way.
* A task sorts its suffixes by a three-way quicksort on one word at a time. The part that equals
  the pivot is a phrase and its size the count; parts below the least count are left unsorted.

Words travel as numbers into a short word list that goes along with each parcel of suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.frames import text_or_empty
from rollcall.session import saved

LONGEST = 4
NO_LANGUAGE = "und"
#: Lowers A to Z; what ends a piece becomes a line feed, and a tab a space.
PIECES = bytes(b + 32 if 65 <= b <= 90 else 10 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256))
#: Bytes of text cut into suffixes at once.
BLOCK_BYTES = 6 << 20
#: Suffixes that a task should sort at once; there are as many buckets as that takes.
BUCKET = 250_000
#: A leading phrase is heavy if it fills half a bucket and this share of all suffixes. Bounds how
#: many are known to every task: at most one for each such share and length.
FINEST_SHARE = 1 / 20_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


class Suffixes:
    """The suffixes of a text: ``words`` holds each word once, ``codes`` four numbers per suffix
    (-1 behind its end), ``names`` a 64-bit name for each beginning of it."""

    def __init__(self, text: bytes):
        pieces = [piece.split() for piece in text.translate(PIECES).split(b"\n")]
        found = pa.array(list(chain.from_iterable(pieces)), pa.binary()).dictionary_encode()
        self.words = found.dictionary.to_pylist()
        codes = found.indices.to_numpy()
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes))
        padded = np.concatenate([codes, np.full(LONGEST, -1, codes.dtype)])
        self.codes = np.stack([padded[k : k + len(codes)] for k in range(LONGEST)], axis=1)
        self.length = np.minimum(left, LONGEST)
        self.codes[np.arange(LONGEST) >= self.length[:, None]] = -1
        of_word = np.array([*map(xxhash.xxh3_64_intdigest, self.words), 0], dtype=np.uint64)
        self.names = np.empty(self.codes.shape, dtype=np.uint64)
        name = np.zeros(len(codes), dtype=np.uint64)
        for k in range(LONGEST):
            name = (name ^ of_word[self.codes[:, k]]) * _ODD
            name ^= name >> np.uint64(32)
            self.names[:, k] = name

    def phrase(self, suffix: int, length: int) -> bytes:
        return b" ".join(self.words[code] for code in self.codes[suffix, :length])


def _texts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language each, many documents together."""
    waiting: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
            waiting.setdefault(lang, []).append(text.encode())
            size += len(text)
            if size > BLOCK_BYTES:
                most = max(waiting, key=lambda name: sum(map(len, waiting[name])))
                yield most, b"\n".join(waiting.pop(most))
                size = sum(len(t) for texts in waiting.values() for t in texts)
    for lang, texts in waiting.items():
        yield lang, b"\n".join(texts)


def _heavy(texts: DataFrame) -> tuple[DataFrame, int, dict[str, list[np.ndarray]]]:
    """``lang, n`` (all words of each language), the number of buckets for them, and the names of the
    heavy phrases of one, two and three words."""
    share = FINEST_SHARE

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _texts_by_language(batches):
            suffixes = Suffixes(text)
            lengths, names, counts = [0], [0], [len(suffixes.codes)]
            rows = np.arange(len(suffixes.codes))
            for k in range(LONGEST - 1):
                found, at, n = np.unique(suffixes.names[rows, k], return_inverse=True, return_counts=True)
                heavy = n >= max(2, share * len(suffixes.codes))
                names += found[heavy].view(np.int64).tolist()
                counts += n[heavy].tolist()
                lengths += [k + 1] * int(heavy.sum())
                rows = rows[heavy[at]]
                rows = rows[suffixes.length[rows] > k + 1]
            yield pa.RecordBatch.from_pydict(
                {"lang": [lang] * len(names), "length": pa.array(lengths, pa.int32()), "name": names, "n": counts}
            )

    found = texts.mapInArrow(count, "lang string, length int, name bigint, n bigint")
    found = saved(found.groupBy("lang", "length", "name").agg(F.sum("n").alias("n")), "heavy-phrases")
    words = found.filter("length = 0").select("lang", "n")
    total = words.agg(F.sum("n")).first()[0] or 0
    least = max(BUCKET / 2, share * total)
    heavy: dict[str, list] = {}
    for lang, length, name in (
        found.filter((F.col("length") > 0) & (F.col("n") >= least)).select("lang", "length", "name").collect()
    ):
        heavy.setdefault(lang, [[] for _ in range(LONGEST - 1)])[length - 1].append(name)
    return words, 1 + total // BUCKET, {lang: [np.array(names, np.int64).view(np.uint64) for names in each] for lang, each in heavy.items()}


PARCEL = "lang string, depth int, bucket int, phrase binary, n bigint, words binary, codes binary, weights binary"


def _parcels(texts: DataFrame, heavy: dict[str, list[np.ndarray]], buckets: int) -> DataFrame:
    """Suffixes packed by where they go, and the counts of heavy phrases (``phrase, n``)."""
    names = [field.split()[0] for field in PARCEL.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _texts_by_language(batches):
            suffixes = Suffixes(text)
            out: list[tuple] = []
            rows = np.arange(len(suffixes.codes))
            for depth, names_here in enumerate([*heavy.get(lang, [()] * (LONGEST - 1)), ()], 1):
                route = suffixes.names[rows, depth - 1]
                split = np.isin(route, names_here) if len(names_here) else np.zeros(len(rows), dtype=bool)
                _, first, n = np.unique(route[split], return_index=True, return_counts=True)
                for suffix, count in zip(rows[split][first], n):
                    phrase = suffixes.phrase(suffix, depth)
                    out.append((lang, depth, hash_of(phrase) % buckets, phrase, int(count), None, None, None))
                out.extend(_packed(suffixes, lang, depth, rows[~split], route[~split], buckets))
                rows = rows[split]
                rows = rows[suffixes.length[rows] > depth]
            types = [pa.string(), pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            for at in range(0, len(out), 1_000):
                columns = zip(*out[at : at + 1_000])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return texts.mapInArrow(pack, PARCEL)


def hash_of(phrase: bytes) -> int:
    return xxhash.xxh3_64_intdigest(phrase)


def _packed(suffixes: Suffixes, lang: str, depth: int, rows: np.ndarray, route: np.ndarray, buckets: int) -> Iterator[tuple]:
    weights = np.ones(len(rows), dtype=np.uint32)
    if depth == LONGEST and len(rows):  # whole suffixes are heavy here, so equal ones are many
        route, first, weights = np.unique(route, return_index=True, return_counts=True)
        rows, weights = rows[first], weights.astype(np.uint32)
    bucket = (route % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
    for start, stop in zip(edges[:-1], edges[1:]):
        part = order[start:stop]
        used, codes = np.unique(suffixes.codes[rows[part]], return_inverse=True)
        if used[0] != -1:
            codes += 1
        words = b"\n".join(suffixes.words[code] for code in used if code >= 0)
        codes = codes.astype("<u2" if len(used) < 65_000 else "<u4")
        yield lang, depth, int(bucket[part[0]]), None, None, words, codes.tobytes(), weights[part].astype("<u4").tobytes()


def frequent_beginnings(codes: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """All beginnings of the rows of ``codes`` (0 behind a row's end) that weigh at least ``least``,
    with their weight, by multikey three-way quicksort."""
    words = np.ascontiguousarray(codes.T)
    plain = bool((weights == 1).all())
    parts = [(np.arange(len(codes)), ())] if int(weights.sum()) >= least else []
    while parts:
        rows, beginning = parts.pop()
        key = words[len(beginning)][rows]
        pivot = key[len(key) // 2]
        for part, phrase in (
            (rows[key < pivot], beginning),
            (rows[key > pivot], beginning),
            (rows[key == pivot] if pivot else rows[:0], (*beginning, int(pivot))),
        ):
            weight = len(part) if plain else int(weights[part].sum())
            if weight < least:
                continue
            if len(phrase) > len(beginning):
                yield phrase, weight
            if len(phrase) < len(words):
                parts.append((part, phrase))


def _phrase_counts(parcels: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, n`` for every phrase of at least ``least`` occurrences."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(place, numbers, codes, weights):
            words = [b"", *numbers]
            found = frequent_beginnings(np.concatenate(codes), np.concatenate(weights), least)
            rows = [(b" ".join(words[c] for c in phrase), n) for phrase, n in found if len(phrase) >= place[1]]
            return batch_of(place[0], rows)

        def batch_of(lang, rows):
            phrases, counts = zip(*rows) if rows else ((), ())
            return pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * len(rows), pa.string()), "phrase": pa.array(phrases, pa.binary()), "n": pa.array(counts, pa.int64())}
            )

        place, numbers, codes, weights = None, {}, [], []
        for batch in batches:
            for row in batch.to_pylist():
                if row["phrase"] is not None:
                    yield batch_of(row["lang"], [(row["phrase"], row["n"])])
                    continue
                now = row["lang"], row["depth"], row["bucket"]
                if now != place:
                    if codes:
                        yield counted(place, numbers, codes, weights)
                    place, numbers, codes, weights = now, {}, [], []
                local = row["words"].split(b"\n")
                known = np.array([0, *(numbers.setdefault(word, len(numbers) + 1) for word in local)], dtype=np.int32)
                packed = np.frombuffer(row["codes"], "<u2" if len(local) < 64_999 else "<u4")
                codes.append(known[packed].reshape(-1, LONGEST))
                weights.append(np.frombuffer(row["weights"], "<u4").astype(np.int64))
        if codes:
            yield counted(place, numbers, codes, weights)

    n = int(parcels.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = ["lang", "depth", "bucket"]
    dealt = parcels.repartition(n, *place).sortWithinPartitions(*place)
    found = dealt.mapInArrow(sort, "lang string, phrase binary, n bigint")
    counts = found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    return counts.withColumn("phrase", F.col("phrase").cast("string"))


def phrase_collocations(docs: DataFrame, least: int = 30, top: int = 2_000, contained: int = 80) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    Letters A to Z are lowered, ``.,;:!?`` and line ends separate pieces, spaces and tabs words. A
    phrase has two to four words of one piece and occurs ``a`` times, at least ``least``. Cut in two,
    its parts occur ``l`` and ``r`` times and it scores ``floor(2000000 a / (l + r))``; its worst cut
    counts, the earliest of equal ones. A phrase is left out if a longer one that contains it is
    ``contained`` per cent as frequent. ``n`` counts all words of the language. Ties go to the more
    frequent phrase, then by bytes. A null text is empty, a null language ``und``; every row counts,
    repeated ones too. Other columns are ignored.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), text_or_empty().alias("text"))
    words, buckets, heavy = _heavy(texts)
    counts = saved(_phrase_counts(_parcels(texts, heavy, buckets), least), "phrase-counts")

    split = counts.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
    phrases = split.filter("size > 1")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.withColumns(
        {
            "first": F.array_join(F.expr("slice(words, 1, k)"), " "),
            "rest": F.array_join(F.expr("slice(words, k + 1, size(words) - k)"), " "),
        }
    )
    for part, n in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(n)), ["lang", part])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (l + r)")
    worst = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr(
        "flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), i -> array_join(slice(words, i, m), ' '))))"
    )
    longer = phrases.filter("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("n").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    part_of_longer = F.expr(f"cast(longer as decimal(20, 0)) * 100 >= cast(a as decimal(20, 0)) * {int(contained)}")
    kept = worst.join(longer, ["lang", "phrase"], "left").filter(~F.coalesce(part_of_longer, F.lit(False)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return ranked.join(words, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
