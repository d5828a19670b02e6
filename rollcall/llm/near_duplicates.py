"""Documents that share most of their five-word passages.

Candidates come from a forest of min-hash signatures. In each tree texts are sorted by their
signature, and those that begin alike meet. How much must agree depends on the place: prefixes are
as short as the wanted recall needs, but where a crowd meets under one prefix, its texts go on to
longer prefixes in as many more trees as keep the recall. Texts that meet are compared by their whole signatures;
those that may reach the threshold, directly or through others, form a pool. Inside a pool every
pair is compared exactly, in blocks, so that a pool of any size is spread over many tasks. A
task returns counts and a spanning forest of the links it found, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.frames import free_names, id_or_least, text_or_empty
from rollcall.operators.components import connected_components
from rollcall.operators.sieve import sift
from rollcall.session import saved

SHINGLE_WORDS = 5
THRESHOLD = 0.8

#: Trees of the shortest prefixes.
TREES = 24

#: Chance that a pair exactly at the threshold becomes a candidate.
RECALL = 0.999

#: More texts than this under one prefix are a crowd, which longer prefixes divide.
CROWD = 256

#: Texts, and words of texts, that one task compares with each other.
BLOCK = 1000
BLOCK_WORDS = 1 << 20

#: Size of the sieve that keeps texts without partners out of a shuffle.
SIEVE_BITS = 1 << 24


def forest(threshold: float = THRESHOLD, recall: float = RECALL) -> list[tuple[int, int]]:
    """(length of the prefix, number of trees), first for all texts, then for those in crowds.

    A prefix of n min-hashes agrees with a chance of ``threshold`` to the power of n.
    """
    length = 8
    while length > 1 and 1 - (1 - threshold**length) ** TREES < recall:
        length -= 1
    longer = length + max(1, 2 * length // 3)
    if threshold >= 1:
        return [(length, TREES), (longer, TREES)]
    return [(length, TREES), (longer, math.ceil(math.log(1 - recall) / math.log(1 - threshold**longer)))]


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _word_hashes(text: Column) -> Column:
    """A hash for each word; texts of one to four words are filled up to one shingle."""
    words = F.filter(F.split(text, r"\s+"), lambda word: word != "")
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    missing = F.array_repeat(F.lit(0).cast("bigint"), SHINGLE_WORDS - F.size(hashes))
    return F.when(F.size(hashes) == 0, hashes).otherwise(F.concat(hashes, missing))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _shingles(words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of all texts, and how many each text has."""
    bounds = words.offsets.to_numpy()
    hashes = words.values.to_numpy()[bounds[0] : bounds[-1]].astype(np.uint64)
    counts = np.maximum(np.diff(bounds) - SHINGLE_WORDS + 1, 0)
    if not counts.sum():
        return np.zeros(0, np.uint64), counts
    starts = np.ones(len(hashes), bool)
    for back in range(1, SHINGLE_WORDS):
        starts[(bounds[1:] - bounds[0])[counts > 0] - back] = False
    starts = np.flatnonzero(starts)
    total = np.zeros(len(starts), np.uint64)
    for ahead in range(SHINGLE_WORDS):
        total = _mixed(total + hashes[starts + ahead])
    return total, counts


def _signatures(shingles: np.ndarray, counts: np.ndarray, length: int, trees: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text with shingles: a hash of its prefix in each tree, and a byte of each min-hash."""
    draws = np.random.default_rng(length).integers(0, 2**63, (trees, length, 2), np.uint64)
    first = np.cumsum(counts) - counts
    first = first[counts > 0]
    nodes = np.zeros((len(first), trees), np.uint64)
    marks = np.zeros((len(first), trees, length), np.uint8)
    for tree in range(trees):
        for depth, (flip, factor) in enumerate(draws[tree]):
            least = np.minimum.reduceat((shingles ^ flip) * (factor | np.uint64(1)), first)
            nodes[:, tree] = _mixed(nodes[:, tree] + least + np.uint64(tree))
            marks[:, tree, depth] = least & np.uint64(255)
    return nodes, marks.reshape(len(first), trees * length)


def _pieces(words: pa.ListArray, most: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """Ranges of texts with at most about ``most`` words, to bound the memory of a step."""
    bounds, start = words.offsets.to_numpy(), 0
    while start < len(words):
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + most, side="right")) - 1)
        yield start, stop
        start = stop


def _sketches(texts: DataFrame, length: int, trees: int) -> DataFrame:
    """``id, key, words, nodes, marks`` for every row: the number of words, the prefixes and the
    signature; the last two are empty for a text without words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in _pieces(batch.column("words")):
                part = batch.slice(start, stop - start)
                shingles, counts = _shingles(part.column("words"))
                nodes, marks = np.zeros((0, trees), np.uint64), np.zeros((0, trees * length), np.uint8)
                if len(shingles):
                    nodes, marks = _signatures(shingles, counts, length, trees)
                # A missing list starts where the next one does.
                bounds = np.concatenate([[0], np.cumsum(np.where(counts > 0, trees, 0))])
                lists = pa.ListArray.from_arrays(
                    pa.array(bounds, pa.int32()), pa.array(nodes.ravel().view(np.int64))
                )
                rows = iter(marks)
                signatures = pa.array([next(rows).tobytes() if n else b"" for n in counts], pa.binary())
                columns = [part.column("id"), part.column("key"), pa.array(counts, pa.int64()), lists, signatures]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "key", "words", "nodes", "marks"])

    return texts.select("id", "key", _word_hashes(F.col("text")).alias("words")).mapInArrow(
        sketch, "id bigint, key binary, words bigint, nodes array<bigint>, marks binary"
    )


def _by_node(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and signatures of one node at a time, from rows that are sorted by node."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        marks = np.frombuffer(b"".join(batch["marks"]), np.uint8).reshape(len(batch), -1)
        rows = [batch["node"].to_numpy(), batch["key"].to_numpy(), marks]
        if held is not None:
            rows = [np.concatenate(both) for both in zip(held, rows, strict=True)]
        nodes, keys, marks = rows
        bounds = [0, *(np.flatnonzero(nodes[1:] != nodes[:-1]) + 1)]
        for start, stop in zip(bounds, bounds[1:], strict=False):
            yield keys[start:stop], marks[start:stop]
        held = [x[bounds[-1] :] for x in rows]
    if held is not None:
        yield held[1], held[2]


def _alike(marks: np.ndarray, enough: float) -> np.ndarray:
    """A label for each signature; those that agree in ``enough`` places, directly or through
    others, share one."""
    label = np.arange(len(marks))
    for me in range(len(marks) - 1):
        others = me + 1 + np.flatnonzero(label[me + 1 :] != label[me])
        if len(others):
            partners = others[(marks[others] == marks[me]).sum(1) >= enough]
            if len(partners):
                met = np.unique(label[np.append(partners, me)])
                label[np.isin(label, met)] = met[0]
    return label


def _met(spots: DataFrame, sketches: DataFrame, places: int, threshold: float) -> DataFrame:
    """``a, b``: ties between texts that share a node and may reach the threshold."""
    # Four standard deviations below the number of places that agree at the threshold.
    enough = places * threshold - 4 * math.sqrt(places * threshold * (1 - threshold))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b = [], []
        for keys, marks in _by_node(batches):
            label = _alike(marks, enough)
            tied = np.flatnonzero(label != np.arange(len(label)))
            a.extend(keys[tied])
            b.extend(keys[label[tied]])
            if len(a) >= 10_000:
                yield pd.DataFrame({"a": a, "b": b})
                a, b = [], []
        yield pd.DataFrame({"a": a, "b": b})

    signatures = sketches.select("key", "marks").dropDuplicates(["key"])
    signed = spots.join(signatures, "key")
    return signed.repartition("node").sortWithinPartitions("node").mapInPandas(compare, "a binary, b binary")


def _pools(texts: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """``key, pool`` for every text that may be similar to another one."""
    ties, rounds = [], forest(threshold)
    for length, trees in rounds:
        distinct = sketches.groupBy("key").agg(F.first("nodes").alias("nodes"))
        spots = saved(distinct.select("key", F.explode("nodes").alias("node")), "nodes")
        nodes = spots.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.min("key").alias("hub"))
        shared = saved(spots.join(nodes.filter("size > 1"), "node"), "shared-nodes")
        ties.append(saved(_met(shared.filter(F.col("size") <= CROWD), sketches, length * trees, threshold), "ties"))
        crowded = shared.filter(F.col("size") > CROWD)
        if (length, trees) == rounds[-1]:
            ties.append(crowded.select(F.col("key").alias("a"), F.col("hub").alias("b")))
            break
        # Enough trees without a crowd find all partners of a text.
        missed = F.pow(F.lit(1 - threshold**length), F.lit(trees) - F.count(F.lit(1)))
        short = crowded.groupBy("key").agg(missed.alias("missed")).filter(F.col("missed") > 1 - RECALL)
        short = sketches.select("id", "key").join(short, "key")
        short = saved(short.groupBy("key").agg(F.min("id").alias("id")), "crowded")
        if short.isEmpty():
            break
        sketches = saved(_sketches(sift(texts, short, ["key"], SIEVE_BITS).join(short, ["id", "key"]), *rounds[-1]), "sketches")
    return connected_components(reduce(DataFrame.unionByName, ties)).toDF("key", "pool")


def _linked(mine: list[np.ndarray], others: list[np.ndarray], threshold: float) -> Iterator[np.ndarray]:
    """For each text of ``mine``, which of ``others`` reach the threshold."""
    sizes = np.array([len(x) for x in others])
    values, places = np.unique(np.concatenate(others), return_inverse=True)
    first = np.cumsum(sizes) - sizes
    present = np.zeros(len(values) + 1, bool)
    for shingles in mine:
        at = np.searchsorted(values, shingles)
        at = at[values[np.minimum(at, len(values) - 1)] == shingles]
        present[at] = True
        common = np.add.reduceat(present[places], first, dtype=np.int64)
        present[at] = False
        yield common >= threshold * (sizes + len(shingles) - common) - 1e-9


def _compare(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links inside a group: for each text their number (copies counted) and a tie to a linked
    text, so that the ties connect exactly what the links connect."""
    group = group.drop_duplicates("key").reset_index(drop=True)
    links, label = np.zeros(len(group), np.int64), np.arange(len(group))
    copies = group["copies"].to_numpy()
    for _, rows in group.groupby("pool"):
        first, second = rows[rows["block"] == rows["low"]], rows[rows["block"] == rows["high"]]
        same = bool((rows["low"] == rows["high"]).all())
        if not len(first) or not len(second) or (same and len(first) < 2):
            continue
        sets = [[np.frombuffer(x, np.uint64) for x in side["shingles"]] for side in (first, second)]
        others = second.index.to_numpy()
        for me, linked in zip(first.index, _linked(*sets, threshold), strict=True):
            partners = others[linked]
            partners = partners[partners != me]
            if not len(partners):
                continue
            links[me] += copies[partners].sum()
            if not same:
                links[partners] += copies[me]
            met = np.unique(label[np.append(partners, me)])
            if len(met) > 1:
                label[np.isin(label, met)] = met[0]
    keys = group["key"]
    return pd.DataFrame({"key": keys, "links": links, "tie": keys.to_numpy()[label]})


def _links(texts: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """``key, links, tie`` for texts of pools; a text may have several rows."""
    copies = sketches.groupBy("key").agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("id"), F.first("words").alias("words")
    )
    pools = saved(_pools(texts, sketches, threshold).join(copies, "key"), "pools")
    load = F.greatest(F.count(F.lit(1)) / BLOCK, F.coalesce(F.sum("words"), F.lit(0)) / BLOCK_WORDS)
    sizes = pools.groupBy("pool").agg(F.ceil(load).cast("int").alias("blocks"))
    bins = max(1, math.ceil(pools.agg(load).first()[0]))
    members = pools.drop("words").join(sizes, "pool")
    members = members.withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))

    def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in _pieces(batch.column("words")):
                part = batch.slice(start, stop - start)
                shingles, counts = _shingles(part.column("words"))
                sets = [np.unique(x).tobytes() for x in np.split(shingles, np.cumsum(counts)[:-1])]
                columns = [c for name, c in zip(part.schema.names, part.columns, strict=True) if name != "words"]
                names = [name for name in part.schema.names if name != "words"]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(sets, pa.binary())], names=[*names, "shingles"])

    kept = ["key", "pool", "copies", "block", "blocks"]
    words = sift(texts, members, ["key"], SIEVE_BITS).join(members, ["id", "key"]).select(*kept, _word_hashes(F.col("text")).alias("words"))
    schema = "key binary, pool binary, copies bigint, block int, blocks int, shingles binary"
    sets = words.mapInArrow(shingle_sets, schema)
    # Every block of a pool meets every other; pools of one block share tasks.
    spread = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    spread = spread.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    alone = F.pmod(F.xxhash64("pool"), F.lit(bins))
    spread = spread.withColumn("task", F.when(F.col("blocks") == 1, alone).otherwise(F.xxhash64("pool", "low", "high")))
    return spread.groupBy("task").applyInPandas(
        lambda group: _compare(group, threshold), "key binary, links bigint, tie binary"
    )


def _classes(docs: DataFrame, threshold: float) -> DataFrame:
    """``id, key, root, least, links`` for every row: ``root`` names its class, ``least`` is the
    smallest id there."""
    texts = docs.select(id_or_least("doc_id").alias("id"), text_or_empty().alias("text"))
    texts = texts.withColumn("key", _text_key(F.col("text")))
    sketches = saved(_sketches(texts, *forest(threshold)[0]), "sketches")
    links = saved(_links(texts, sketches, threshold), "links")
    classes = connected_components(links.select(F.col("key").alias("a"), F.col("tie").alias("b")))
    counted = links.groupBy("key").agg(F.sum("links").alias("links"))
    alike = sketches.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first"))
    known = alike.join(classes.toDF("key", "root"), "key", "left").join(counted, "key", "left")
    known = known.withColumn("root", F.coalesce("root", "key"))
    least = known.groupBy("root").agg(F.min("first").alias("least"))
    known = known.join(least, "root").select(
        "key", "root", "least", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    return sketches.select("id", "key").join(known, "key")


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, class_id, links`` for every row of ``docs``.

    Two documents are linked when the Jaccard similarity of their sets of five-word shingles
    is at least ``threshold``; words are separated by white space, and a text of fewer than
    five words is one shingle. ``links`` counts a document's linked documents, exact copies
    included. ``class_id`` is the smallest id among all documents that links connect. Texts
    without words (null, empty, white space) are linked only to equal ones. A null id counts
    as the smallest and makes the class id null. Other columns are ignored.
    """
    none = F.lit(-(2**63))
    return _classes(docs, threshold).select(
        F.nullif("id", none).alias("doc_id"), F.nullif("least", none).alias("class_id"), "links"
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row of ``docs`` for each class of :func:`near_duplicates`: one with the smallest id,
    with all its columns. Rows that share an id but not their passages all stay."""
    number, key = free_names(docs, "number", "key")
    kept = _classes(docs, threshold).filter("id = least").groupBy("root")
    kept = kept.agg(F.first("id").alias(number), F.min("key").alias(key)).select(number, key)
    return (
        docs.withColumns({number: id_or_least("doc_id"), key: _text_key(text_or_empty())})
        .join(kept, [number, key], "left_semi")
        .dropDuplicates([number, key])
        .select(*(F.col(f"`{c}`") for c in docs.columns))
    )
