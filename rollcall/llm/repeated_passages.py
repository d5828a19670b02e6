"""Passages that occur twice anywhere in a corpus, byte for byte.

A rolling hash over the text picks triggers: a phrase starts at each byte where the hash is
divisible by ``SPACING``. That depends on the next eight bytes alone, so equal passages are cut
into equal phrases wherever they stand.

1. *Parse.* Each phrase is known by its first ``SEED`` bytes. A passage can only repeat if all
   phrases in it do, which leaves little more than the repeated text and its edges.
2. *Dictionary.* What is left is filed under the smallest hash near the start of each passage,
   with as much text as its passages need. Each different entry is kept once, however many
   documents share it.
3. *Order.* The passages of the dictionary are sorted like the suffixes of a text. Equal passages
   become neighbours, so a look at both neighbours tells whether one repeats. Entries under a hash
   that very many different texts surround are compared by digests, spread over all tasks.

No step holds more than a block of the dictionary, and documents meet their spans in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.frames import small_if_counted, text_or_empty
from rollcall.session import saved

#: Bytes of the shortest passage by default.
PASSAGE = 200
#: Bytes that name a phrase.
SEED = 40
#: Bytes from one phrase to the next, on average.
SPACING = 40
#: Bytes of text handled at once by a task; a longer document is handled alone.
BLOCK_BYTES = 2 << 20
#: Different surroundings of one phrase that one task may compare.
MOST_CONTEXTS = 5_000
#: Passages that a task sorts at once.
SORTED_AT_ONCE = 200_000

_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_HIGH, _LOW, _HALF = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF), np.uint64(32)


class Block:
    """The texts of some documents end to end, with their phrases and passages."""

    def __init__(self, texts: list[bytes], passage: int):
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        total = int(self.ends[-1])
        self.bytes = np.frombuffer(b"".join(texts) + bytes(passage + 8), dtype=np.uint8)
        self._words = np.ndarray((len(self.bytes) - 7,), dtype="<u8", buffer=self.bytes, strides=(1,))
        #: Where a passage starts that ends within its document.
        self.whole = np.zeros(total, dtype=bool)
        for start, end in zip(self.starts, self.ends):
            self.whole[start : max(start, end - passage + 1)] = True
        hashes = self._words * _MIX[0]
        hashes ^= hashes >> _HALF
        hashes *= _MIX[1]
        starts = np.flatnonzero((hashes[:total] >> _HALF) % np.uint64(SPACING) == 0)
        #: Where phrases start.
        self.phrases = starts[starts + SEED <= self.ends[self.owner(starts)]]
        #: For each passage the place of the smallest hash among those at its start.
        self.anchor = self._least(hashes, passage - SEED + 1)[:total]

    @staticmethod
    def _least(hashes: np.ndarray, reach: int) -> np.ndarray:
        """For each byte the place of the smallest hash among it and the ``reach - 1`` after it."""
        least = (hashes & _HIGH) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < reach:
            step = min(width, reach - width)
            shifted = np.concatenate([least[step:], np.full(step, ~np.uint64(0))])
            least = np.minimum(least, shifted)
            width += step
        return (least & _LOW).astype(np.int64)

    def seeds(self, places: np.ndarray) -> np.ndarray:
        """A 64-bit name for the ``SEED`` bytes at each place."""
        name = np.zeros(len(places), dtype=np.uint64)
        for offset in range(0, SEED, 8):
            name = (name ^ self._words[places + offset]) * _MIX[0]
            name ^= name >> _HALF
            name *= _MIX[1]
            name ^= name >> np.uint64(29)
        return name.view(np.int64)

    def owner(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, places, side="right")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of the batches with little text each, and their texts."""
    for batch in batches:
        texts = [t.encode() for t in batch.column("text").to_pylist()]
        first, size = 0, 0
        for at, text in enumerate(texts):
            if size and size + len(text) > BLOCK_BYTES:
                yield batch.slice(first, at - first), texts[first:at]
                first, size = at, 0
            size += len(text)
        if first < len(texts):
            yield batch.slice(first), texts[first:]


def _without_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows, without those that repeat the text of the row before them."""
    before = None
    for batch in batches:
        keys = list(zip(batch.column("text_hash").to_pylist(), batch.column("n_bytes").to_pylist()))
        fresh = [key != last for key, last in zip(keys, [before, *keys])]
        before = keys[-1] if keys else before
        yield batch.filter(pa.array(fresh, pa.bool_()))


def _phrases(texts: DataFrame, passage: int) -> DataFrame:
    """``seed, text_hash, n_bytes, place, twice``: the phrases of each text, named by their seeds;
    ``twice`` if the text itself has the phrase again."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, contents in _blocks(batches):
            block = Block(contents, passage)
            places = block.phrases
            if not len(places):
                continue
            seeds, owner = block.seeds(places), block.owner(places)
            order = np.lexsort((seeds, owner))
            same = (seeds[order][1:] == seeds[order][:-1]) & (owner[order][1:] == owner[order][:-1])
            twice = np.zeros(len(places), dtype=bool)
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            yield pa.RecordBatch.from_pydict(
                {
                    "seed": seeds,
                    "text_hash": rows.column("text_hash").take(pa.array(owner)),
                    "n_bytes": rows.column("n_bytes").take(pa.array(owner)),
                    "place": (places - block.starts[owner]).astype(np.int32),
                    "twice": twice,
                }
            )

    schema = "seed bigint, text_hash bigint, n_bytes int, place int, twice boolean"
    return texts.mapInArrow(read, schema)


def _contexts(texts: DataFrame, passage: int) -> DataFrame:
    """``seed, context, text_hash, n_bytes, place``: the passages without a phrase that occurs once.

    ``texts`` come with the places of their ``repeated`` phrases. Passages in a row that share the
    seed at their smallest hash make one ``context``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, contents in _blocks(_without_copies(batches)):
            block = Block(contents, passage)
            repeated = rows.column("repeated")
            lengths = repeated.value_lengths().fill_null(0).to_numpy().astype(np.int64)
            known = repeated.flatten().to_numpy() + np.repeat(block.starts, lengths)
            single = np.setdiff1d(block.phrases, known, assume_unique=True)
            # No passage that holds a single phrase's seed can repeat.
            ruled_out = np.zeros(len(block.whole) + 1, dtype=np.int32)
            np.add.at(ruled_out, np.maximum(single + SEED - passage, 0), 1)
            np.add.at(ruled_out, single + 1, -1)
            open_ = np.flatnonzero(block.whole & (np.cumsum(ruled_out)[:-1] == 0))
            if not len(open_):
                continue
            # A gap in the open passages starts a new context, even under the same hash.
            cut = np.flatnonzero((np.diff(block.anchor[open_]) != 0) | (np.diff(open_) != 1)) + 1
            first, last = open_[np.r_[0, cut]], open_[np.r_[cut, len(open_)] - 1]
            owner = block.owner(first)
            view = memoryview(block.bytes)
            yield pa.RecordBatch.from_pydict(
                {
                    "seed": block.seeds(block.anchor[first]),
                    "context": pa.array([bytes(view[a : b + passage]) for a, b in zip(first, last)], pa.binary()),
                    "text_hash": rows.column("text_hash").take(pa.array(owner)),
                    "n_bytes": rows.column("n_bytes").take(pa.array(owner)),
                    "place": (first - block.starts[owner]).astype(np.int32),
                }
            )

    schema = "seed bigint, context binary, text_hash bigint, n_bytes int, place int"
    return texts.mapInArrow(read, schema)


def repeated_passages(contexts: list[bytes], passage: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last start of a passage that the given texts hold twice, for each text (-1 if
    none): all passages are sorted and compared with their neighbours."""
    sizes = np.array([len(c) - passage + 1 for c in contexts], dtype=np.int64)
    begins = np.cumsum([0, *(len(c) for c in contexts[:-1])])
    owner = np.repeat(np.arange(len(contexts)), sizes)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    joined = np.frombuffer(b"".join(contexts), dtype=np.uint8)
    rows = np.lib.stride_tricks.sliding_window_view(joined, passage)[begins[owner] + within]
    order = np.argsort(rows.view(f"S{passage}").ravel(), kind="stable")
    same = np.zeros(len(order) + 1, dtype=bool)
    for at in range(0, len(order) - 1, 50_000):
        part = rows[order[at : at + 50_001]]
        same[at + 1 : at + len(part)] = (part[1:] == part[:-1]).all(axis=1)
    found = order[same[1:] | same[:-1]]
    first, last = np.full(len(contexts), 1 << 60), np.full(len(contexts), -1)
    np.minimum.at(first, owner[found], within[found])
    np.maximum.at(last, owner[found], within[found])
    return np.where(last < 0, -1, first), last


def _neighbours(dictionary: DataFrame, passage: int) -> DataFrame:
    """``digest, first, last`` of the repeated passages in a dictionary sorted by seed."""

    def result(digests, contexts):
        first, last = repeated_passages(contexts, passage)
        hit = last >= 0
        found = {"digest": pa.array(digests, pa.binary()).filter(pa.array(hit)), "first": first[hit], "last": last[hit]}
        return pa.RecordBatch.from_pydict({k: pa.array(v).cast(pa.int32()) if k != "digest" else v for k, v in found.items()})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed, first, digests, contexts, passages = None, 0, [], [], 0
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("seed", "digest", "context"))
            for now, digest, context in zip(*columns):
                if now != seed:
                    if len(contexts) == first + 1:  # nothing to compare it with
                        digests.pop()
                        passages -= len(contexts.pop()) - passage + 1
                    if passages > SORTED_AT_ONCE:
                        yield result(digests, contexts)
                        digests, contexts, passages = [], [], 0
                    seed, first = now, len(contexts)
                digests.append(digest)
                contexts.append(context)
                passages += len(context) - passage + 1
        if contexts:
            yield result(digests, contexts)

    return dictionary.select("seed", "digest", "context").mapInArrow(read, "digest binary, first int, last int")


def _by_digest(dictionary: DataFrame, passage: int) -> DataFrame:
    """The same for phrases with very many contexts: passages meet by their digests."""
    starts = F.sequence(F.lit(0), F.octet_length("context") - passage)
    each = dictionary.select("digest", "context", F.explode(starts).alias("start")).select(
        "digest", "start", F.md5(F.substring("context", F.col("start") + 1, F.lit(passage))).alias("content")
    )
    twice = each.groupBy("content").count().filter("count > 1").select("content")
    return each.join(twice, "content").groupBy("digest").agg(
        F.min("start").cast("int").alias("first"), F.max("start").cast("int").alias("last")
    )


def _spans(texts: DataFrame, passage: int) -> DataFrame:
    """``text_hash, n_bytes, spans``: the repeated stretches of each text that has any."""
    key = ["text_hash", "n_bytes"]
    phrases = _phrases(texts, passage)
    elsewhere = F.min("text_hash") != F.max("text_hash")
    repeated = phrases.groupBy("seed").agg((elsewhere | F.max("twice")).alias("again")).filter("again").select("seed")
    repeated = saved(repeated, "common-phrases")  # as a table of its own, hot phrases can be split in the join
    places = phrases.join(repeated, "seed").groupBy(*key).agg(F.collect_set("place").alias("repeated"))
    places = saved(places, "repeated-phrases")
    contexts = _contexts(texts.join(places, key, "left"), passage).withColumn("digest", F.unhex(F.md5("context")))
    contexts = saved(contexts, "phrase-contexts")

    dictionary = contexts.groupBy("seed", "digest").agg(
        F.first("context").alias("context"),
        (F.min(F.struct(*key, "place")) != F.max(F.struct(*key, "place"))).alias("shared"),
    )
    dictionary = saved(dictionary, "phrase-dictionary")
    per_phrase = dictionary.groupBy("seed").count()
    # A phrase that only one context has needs no comparison.
    crowded = small_if_counted(per_phrase.filter(F.col("count") > MOST_CONTEXTS).select("seed"), "crowded-phrases")
    usual = dictionary.join(crowded, "seed", "left_anti")
    n = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = _neighbours(usual.repartition(n, "seed").sortWithinPartitions("seed"), passage)
    found = found.unionByName(_by_digest(dictionary.join(crowded, "seed", "left_semi"), passage))
    shared = dictionary.filter("shared").select(
        "digest", F.lit(0).alias("first"), (F.octet_length("context") - passage).alias("last")
    )
    found = saved(shared.unionByName(found), "repeated-contexts")
    span = F.struct(
        (F.col("place") + F.col("first")).alias("start"), (F.col("place") + F.col("last") + passage).alias("stop")
    )
    return contexts.select("digest", *key, "place").join(found, "digest").groupBy(*key).agg(
        F.collect_set(span).alias("spans")
    )


def drop_repeated_passages(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """``doc_id, kept, n_bytes, removed`` for every row of ``docs``.

    Every byte covered by a stretch of ``passage`` bytes (UTF-8) that starts anywhere else too, in
    another row or the same, goes. ``kept`` holds the bytes left (binary, since a cut may split a
    character), ``removed`` the maximal runs taken out as ``start, stop``. Rows that repeat a text
    lose all of it if it is long enough. A null text is empty. Other columns are ignored.
    """
    if passage < SEED + 8:
        raise ValueError(f"a passage has at least {SEED + 8} bytes")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text"))
    rows = rows.withColumns({"text_hash": F.xxhash64("text"), "n_bytes": F.octet_length("text")})
    key = ["text_hash", "n_bytes"]
    long = rows.filter(F.col("n_bytes") >= passage)
    copied = long.groupBy(*key).count().filter("count > 1").select(
        *key, F.array(F.struct(F.lit(0).alias("start"), F.col("n_bytes").alias("stop"))).alias("spans")
    )
    spans = _spans(long.select(*key, "text"), passage).unionByName(copied)
    spans = saved(spans.groupBy(*key).agg(F.flatten(F.collect_list("spans")).alias("spans")), "repeated-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                text, runs = text.encode(), []
                for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
                    if runs and start <= runs[-1]["stop"]:
                        runs[-1]["stop"] = max(stop, runs[-1]["stop"])
                    else:
                        runs.append({"start": start, "stop": stop})
                edges = [0, *(edge for run in runs for edge in (run["start"], run["stop"])), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(runs)
            run_type = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()), batch.column("n_bytes"), pa.array(removed, run_type)],
                ["doc_id", "kept", "n_bytes", "removed"],
            )

    schema = "doc_id bigint, kept binary, n_bytes int, removed array<struct<start int, stop int>>"
    return rows.join(spans, key, "left").select("doc_id", "text", "n_bytes", "spans").mapInArrow(cut, schema)
