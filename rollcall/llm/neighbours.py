"""Nearest neighbours of embeddings by one-bit codes.

Every vector is rotated at random and reduced to the signs of its components, one bit each,
and two numbers: its length and how well the signs represent it. From these the inner product
with a query is estimated together with a bound on the error. The bits stay packed: a query
brings a table of what each possible byte adds to its estimate. Only vectors that may, within
the bound, be among the nearest are measured exactly. The index is a table of blocks, so it is
scanned, not shuffled. Each scan answers a group of queries of bounded size, and a task keeps
only the nearest vectors it has seen.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.session import new_run_dir, saved

#: Width of the error bound in standard deviations of the estimate.
CERTAINTY = 3.0

#: Components of the queries that one scan of the index answers (32 MiB).
QUERY_COMPONENTS = 1 << 22

#: Queries whose estimates are summed at once.
STRIP = 64


@functools.cache
def rotation(size: int) -> np.ndarray:
    """The same random rotation on every machine."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector, dims`` of the vectors that can be compared: those that have an id and a
    direction, and no null or non-finite component."""

    def finite(x):
        return x.isNotNull() & (F.abs(x) < float("inf"))

    vector = F.col("vector")
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.filter(F.col("vec_id").isNotNull() & vector.isNotNull())
    rows = rows.filter(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0))
    return rows.withColumn("dims", F.size(vector))


def build_index(vectors: DataFrame) -> DataFrame:
    """``dims, ids, vectors, codes, lengths, fits``: blocks of vectors with their codes."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for dims, part in batch.groupby("dims"):
                x = np.stack(part["vector"].to_numpy())
                lengths = np.linalg.norm(x, axis=1)
                turned = (x / lengths[:, None]) @ rotation(int(dims))
                signs = turned > 0
                fits = np.abs(turned).sum(1) / math.sqrt(dims)
                arrays = (part["vec_id"].to_numpy(np.int64), x, np.packbits(signs, axis=1), lengths, fits)
                rows.append((dims, *(a.tobytes() for a in arrays)))
            yield pd.DataFrame(rows, columns=["dims", "ids", "vectors", "codes", "lengths", "fits"])

    schema = "dims int, ids binary, vectors binary, codes binary, lengths binary, fits binary"
    return saved(usable(vectors).mapInPandas(encode, schema), "vector-index")


def byte_tables(turned: np.ndarray) -> np.ndarray:
    """``[place, byte, query]``: what a byte of a packed code adds to the inner product of the
    code's signs with each row of ``turned``."""
    padded = np.pad(turned, ((0, 0), (0, -turned.shape[1] % 8)))
    signs = 2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1
    return np.einsum("bi,qpi->pbq", signs, padded.reshape(len(turned), -1, 8)).astype(np.float32)


@dataclass
class _Asked:
    """Queries of one number of dimensions and the nearest vectors found for them so far."""

    numbers: np.ndarray
    vectors: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def search(self, block: pd.Series) -> None:
        """Take in the vectors of one block of the index."""
        dims, k = self.vectors.shape[1], self.ids.shape[1]
        ids, lengths, fits = (np.frombuffer(block[c], t) for c, t in (("ids", np.int64), ("lengths", float), ("fits", float)))
        vectors = np.frombuffer(block["vectors"], float).reshape(-1, dims)
        codes = np.frombuffer(block["codes"], np.uint8).reshape(len(ids), -1).T.copy()
        slack = CERTAINTY * np.sqrt(np.maximum(1 - fits**2, 0)) / fits / math.sqrt(max(dims - 1, 1))
        # So many rows hold k different ids.
        enough = k * int(np.unique(ids, return_counts=True)[1].max())
        for start in range(0, len(self.numbers), STRIP):
            strip = self.vectors[start : start + STRIP]
            products = np.zeros((len(ids), len(strip)), np.float32)
            for table, code in zip(byte_tables(strip @ rotation(dims)), codes, strict=True):
                products += table[code]
            products /= np.float32(math.sqrt(dims))
            for me, q in enumerate(strip, start):
                length, others = np.linalg.norm(q), ids != self.numbers[me]
                squares = lengths**2 + length**2
                estimate = np.where(others, squares - 2 * lengths * products[:, me - start] / fits, np.inf)
                far = self.scores[me, -1] ** 2
                if others.sum() > enough:
                    likely = np.argpartition(estimate, enough)[:enough]
                    far = min(far, ((vectors[likely] - q) ** 2).sum(1).max())
                margin = 2 * lengths * length * slack + 1e-5 * squares
                self._keep(me, ids, vectors, np.flatnonzero((estimate - margin <= far) & others))

    def _keep(self, me: int, ids: np.ndarray, vectors: np.ndarray, maybe: np.ndarray) -> None:
        """Measure some vectors exactly and keep the nearest, each id once."""
        known = np.isfinite(self.scores[me])
        ids = np.append(self.ids[me][known], ids[maybe])
        scores = np.append(self.scores[me][known], np.sqrt(((vectors[maybe] - self.vectors[me]) ** 2).sum(1)))
        order = np.lexsort((ids, scores))
        best = order[np.sort(np.unique(ids[order], return_index=True)[1])][: self.ids.shape[1]]
        self.ids[me, : len(best)], self.scores[me, : len(best)] = ids[best], scores[best]


def _scan(index: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score``: for each query the ``k`` nearest vectors that each task found."""
    groups = {
        int(dims): (part["vec_id"].to_numpy(np.int64), np.stack(part["vector"].to_numpy()))
        for dims, part in queries.groupby("dims")
    }
    sent = index.sparkSession.sparkContext.broadcast(groups)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = {
            dims: _Asked(numbers, vectors, np.zeros((len(numbers), k), np.int64), np.full((len(numbers), k), np.inf))
            for dims, (numbers, vectors) in sent.value.items()
        }
        for batch in batches:
            for _, block in batch.iterrows():
                if block["dims"] in asked:
                    asked[block["dims"]].search(block)
        for part in asked.values():
            query, place = np.nonzero(np.isfinite(part.scores))
            found = {"query_id": part.numbers[query], "vec_id": part.ids[query, place], "score": part.scores[query, place]}
            yield pd.DataFrame(found)

    return index.mapInPandas(search, "query_id bigint, vec_id bigint, score double")


def nearest(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors of ``index`` for each query.

    ``score`` is the Euclidean distance in double precision; the smaller id comes first among
    equal distances, and a query is not its own neighbour. Only vectors of the same number of
    dimensions are compared. Queries that :func:`usable` leaves out get no rows; of those that
    repeat an id, the smallest vector is asked. An id that repeats in ``index`` is found once,
    by its nearest vector.
    """
    asked = usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked = saved(asked.withColumn("dims", F.size("vector")), "queries")
    components = asked.agg(F.coalesce(F.sum("dims"), F.lit(0))).first()[0]
    scans = max(1, -(-components // QUERY_COMPONENTS))
    folder = new_run_dir(index.sparkSession, "found-vectors")
    for scan in range(scans):
        group = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(scans)) == scan).toPandas()
        _scan(index, group, k).write.parquet(f"{folder}/scan={scan}")
    found = index.sparkSession.read.parquet(folder)
    found = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
