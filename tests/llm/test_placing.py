"""Shards, source shares and nearest neighbours."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.llm import mixing, neighbours, sharding


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20_000)
    for shards in (1, 8, 60):
        rows = keys.select(sharding.shard_of(F.col("id"), shards).alias("a"), sharding.shard_of(F.col("id"), shards + 1).alias("b"))
        counts = rows.groupBy("a").count().collect()
        assert len(counts) == shards and all(abs(r["count"] * shards / 20_000 - 1) < 0.3 for r in counts)
        assert rows.filter(f"a != b and b != {shards}").count() == 0


def test_places_in_shards_have_no_gaps(odd):
    rows = sharding.shard_documents(odd, 3).collect()
    for shard in range(3):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    assert {r.size for r in rows if r.doc_id in (3, 4)} == {1}


def test_counts_follow_the_poisson_distribution(spark):
    for mean in (0.3, 2.5, 16.0):
        limits = spark.range(1).select(mixing.poisson_thresholds(F.lit(mean))).first()[0]
        want = np.cumsum([math.exp(-mean + k * math.log(mean) - math.lgamma(k + 1)) for k in range(len(limits))])
        assert np.allclose(limits, want)


def test_mixing_reaches_the_target_weights(spark):
    docs = spark.range(12_000).select(
        F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.when(F.col("id") % 6 > 0, "big").alias("source")
    )
    mixed = mixing.mix_sources(docs, {"big": 0.5, None: 0.5})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] / 6000 - 1) < 0.05 and abs(counts[None] / 6000 - 1) < 0.06
    assert mixing.mix_sources(docs, {"big": 1.0}).filter("source is null").count() == 0
    with pytest.raises(ValueError):
        mixing.mix_sources(docs, {"big": -1.0})


def test_mixing_odd_and_empty_tables(odd):
    assert mixing.mix_sources(odd).columns == odd.columns
    assert mixing.mix_sources(odd).exceptAll(odd).dropDuplicates().join(odd, "doc_id", "left_anti").filter("doc_id is not null").count() == 0
    assert mixing.mix_sources(odd.limit(0)).count() == 0


def test_nearest_equals_brute_force(spark):
    draw = np.random.default_rng(5)
    points = np.round(draw.standard_normal((400, 24)), 3)
    points[50:80] = points[50]
    rows = [(n, p.tolist()) for n, p in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 24), (902, [math.nan] * 24), (903, [None] * 24), (904, [1.0, 2.0]), (None, [1.0] * 24)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    asked = vectors.filter("vec_id % 10 = 0 or vec_id > 899")
    got = neighbours.nearest(neighbours.build_index(vectors), asked, 5).collect()
    found = 0
    for query in range(0, 400, 10):
        far = np.sqrt(((points - points[query]) ** 2).sum(1))
        want = [int(n) for n in np.lexsort((np.arange(400), far)) if n != query][:5]
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        found += len({r.vec_id for r in mine} & set(want))
        assert all(math.isclose(r.score, far[r.vec_id], abs_tol=1e-12) for r in mine)
    assert found >= 0.97 * 200 and {r.query_id for r in got} <= set(range(400))


def test_a_query_that_repeats_finds_as_many_neighbours(spark):
    # Invented vectors on a line.
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(20)], "vec_id bigint, embedding array<double>")
    asked = spark.createDataFrame([(0, [9.0, 1.0]), (0, [0.0, 1.0]), (0, [0.0, 1.0])], vectors.schema)
    got = neighbours.nearest(neighbours.build_index(vectors), asked, 4).orderBy("rank").collect()
    assert [(r.rank, r.vec_id, r.score) for r in got] == [(n, n, float(n)) for n in range(1, 5)]


def test_an_id_that_repeats_in_the_index_is_found_once(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_COMPONENTS", 8)  # several scans
    # Invented vectors on a line; number 3 is there thirty times, at two places.
    rows = [(i, [float(i), 1.0]) for i in range(20)] + [(3, [3.0, 1.0])] * 20 + [(3, [1.5, 1.0])] * 9
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").coalesce(1)
    got = neighbours.nearest(neighbours.build_index(vectors), vectors.filter("vec_id % 2 = 0"), 3)
    found = {}
    for row in got.orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert set(found) == set(range(0, 20, 2))
    assert found[0] == [(1, 1.0), (3, 1.5), (2, 2.0)]
    assert found[10] == [(9, 1.0), (11, 1.0), (8, 2.0)]


def test_byte_tables_add_up_to_the_product_with_the_signs():
    draw = np.random.default_rng(1)
    turned, signs = draw.standard_normal((3, 21)), draw.integers(0, 2, (5, 21))
    codes = np.packbits(signs.astype(bool), axis=1)
    tables = neighbours.byte_tables(turned)
    sums = sum(tables[place][codes[:, place]] for place in range(codes.shape[1]))
    assert np.allclose(sums, (2 * signs - 1) @ turned.T, atol=1e-4)


def test_no_vectors(spark):
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<double>")
    assert neighbours.nearest(neighbours.build_index(vectors), vectors).count() == 0
