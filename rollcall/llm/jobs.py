"""Ready-to-run corpus jobs: each takes a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import exact_dedup as exact
from rollcall.llm import line_dedup, mixing, neighbours, packing, quality, secrets, sharding
from rollcall.llm import near_duplicates as near
from rollcall.llm import phrases, repeated_passages, source_divergence
from rollcall.llm import token_counts as counting

SHARDS = 8


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: which copy stays, and how many copies there are."""
    return exact.exact_groups(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, repeated so that sources reach tempered shares, in random order."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: how many lines it loses as common, and a digest of the rest."""
    return line_dedup.drop_common_lines(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: its shard, its place there, and its shard if one were added."""
    return sharding.shard_documents(_table(spark, tables_dir, "documents"), SHARDS).withColumn(
        "law", F.lit("key")
    )


def _vocabulary(tokenizer: str | None) -> str:
    return tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """For every piece of every document: the training sequence that holds it, and where."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), _vocabulary(tokenizer))


def token_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """For every document: its number of words and of unigram tokens."""
    return counting.count_tokens(_table(spark, tables_dir, "documents"), _vocabulary(tokenizer))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: the secrets in it, counted by kind and listed as kind:start:end."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = [rule.kind for rule in secrets.BASE_RULES]
    return found.select(
        "doc_id",
        *(F.size(of_kinds(kind)).cast("bigint").alias(f"n_{kind}") for kind in base),
        F.sha2(listed(of_kinds(*base)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: how likely it is good, learnt without the held-out third of ids."""
    docs, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    rules = quality.fit_rules(docs, labels.filter(~held_out))
    return quality.score_quality(docs, rules).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: its class of near copies and its number of links."""
    return near.near_duplicates(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(neighbours.build_index(vectors), vectors.filter(F.col("vec_id") % 100 == 0))


def unrepeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: how many bytes lie in passages that occur elsewhere too, and a digest
    of the rest."""
    found = repeated_passages.drop_repeated_passages(_table(spark, tables_dir, "documents"))
    size = F.octet_length("kept")
    return found.select(
        "doc_id",
        F.col("n_bytes").cast("bigint").alias("n_bytes"),
        (F.col("n_bytes") - size).cast("bigint").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def divergent_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every source: how far its words are from those of others, and which words stand out."""
    return source_divergence.source_divergence(_table(spark, tables_dir, "documents"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together more than apart."""
    return phrases.phrase_collocations(_table(spark, tables_dir, "documents"))
