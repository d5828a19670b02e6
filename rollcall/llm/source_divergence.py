"""How the words of each source differ from those of other sources in the same language.

A translation table turns a text into lower-case words with blanks between them in one pass, so
that splitting and counting are left to built-in functions. Each document gives one counter: its
entries say how often a term occurs, its keys in how many documents. Everything after that works on
counts for each source and term.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.session import saved

#: Lowers A to Z, keeps a to z and all bytes of other scripts, blanks the rest.
WORDS_ONLY = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Shares are counted in parts of a billion.
WHOLE = 1_000_000_000
#: Terms for which a task compares all sources at once.
TERMS_AT_ONCE = 8_000
#: Entries of the counters that a task keeps before it passes them on.
MOST_ENTRIES = 500_000


def _term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences and documents of each term."""

    def rows(counts: dict, docs: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            terms = list(found)
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": pa.array([lang] * len(terms)),
                    "source": pa.array([source] * len(terms)),
                    "term": pa.array(terms, pa.binary()),
                    "n": pa.array(found.values(), pa.int64()),
                    "docs": pa.array(map(docs[lang, source].__getitem__, terms), pa.int64()),
                }
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, docs, entries = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                of_text = Counter(text.encode().translate(WORDS_ONLY).split())
                if of_text:
                    counts[lang, source].update(of_text)
                    docs[lang, source].update(of_text.keys())
                entries += len(of_text)
                if entries > MOST_ENTRIES:
                    entries = sum(map(len, counts.values()))
                    if entries > MOST_ENTRIES // 2:
                        yield from rows(counts, docs)
                        counts, docs, entries = defaultdict(Counter), defaultdict(Counter), 0
        yield from rows(counts, docs)

    found = docs.mapInArrow(count, "lang string, source string, term binary, n bigint, docs bigint")
    totals = found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return totals.withColumn("term", F.col("term").cast("string"))


def _share(n: str, total: str, smoothing: int) -> Column:
    """A smoothed share in parts of a billion, exact for counts of any size."""
    return F.expr(f"1 + (cast({n} + {smoothing} as decimal(20, 0)) * {WHOLE}) div ({total} + {smoothing} * terms)")


def _distances(shares: DataFrame, groups: DataFrame, parts: int) -> DataFrame:
    """``lang, source, item, value``: summed differences between the shares of two sources.

    The terms are dealt over ``parts``, and each part compares all sources at once as a matrix; a
    source without a term has its share for no occurrences there. Parts add up afterwards.
    """
    part = F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int").alias("part")
    every = groups.select("lang", "source", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "none")
    nothing = F.lit(None)
    rows = shares.select("lang", "source", part, "term", "share", nothing.cast("bigint").alias("none")).unionByName(
        every.select("lang", "source", "part", nothing.cast("string").alias("term"), nothing.cast("bigint").alias("share"), "none")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        base, found = rows[rows["term"].isna()].sort_values("source"), rows[rows["term"].notna()]
        sources = base["source"].to_numpy()
        if found.empty:
            value = np.zeros((len(sources), len(sources)), dtype=np.int64)
        else:
            term, names = pd.factorize(found["term"])
            table = np.repeat(base["none"].to_numpy(np.int64)[:, None], len(names), axis=1)
            table[np.searchsorted(sources, found["source"].to_numpy()), term] = found["share"].to_numpy(np.int64)
            value = np.stack([np.abs(table - row).sum(axis=1) for row in table])
        return pd.DataFrame(
            {
                "lang": rows["lang"].iat[0],
                "source": np.repeat(sources, len(sources)),
                "item": np.tile(sources, len(sources)),
                "value": value.ravel(),
            }
        )

    partial = rows.groupBy("lang", "part").applyInPandas(compare, "lang string, source string, item string, value bigint")
    return partial.filter("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 30, smoothing: int = 5, top: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source (``lang`` and ``source``) of ``docs``.

    Terms are runs of letters, in any script; those in at least ``min_docs`` documents of a language
    count there. A term's share is ``1 + floor(10^9 (n + smoothing) / (all + smoothing * terms))``.

    * ``pair``: every other source of the language, by the summed difference of their shares.
    * ``term``: the ``top`` terms whose share in the source is furthest above the language's.

    Ranks start at 1, the largest value first, ties in the byte order of ``item``. Nulls count as
    empty text. A source without any counted term is still compared. Other columns are ignored.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = saved(_term_counts(docs), "term-counts")
    usual = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n_lang"))
    usual = saved(usual.filter(F.col("docs") >= min_docs).drop("docs"), "usual-terms")
    kept = counts.join(usual, ["lang", "term"]).select("lang", "source", "term", "n", "n_lang")

    languages = usual.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n_lang").alias("total_lang"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(languages, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = saved(groups.fillna(0, ["terms", "total_lang", "total"]), "sources")
    with_terms = groups.filter("terms > 0")

    shares = kept.join(with_terms, ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        _share("n", "total", smoothing).alias("share"),
        _share("n_lang", "total_lang", smoothing).alias("usual_share"),
    )
    none = F.when(F.col("terms") > 0, _share("0", "total", smoothing)).otherwise(0).alias("none")
    parts = 1 + (languages.agg(F.max("terms")).first()[0] or 0) // TERMS_AT_ONCE
    pairs = _distances(shares, groups.select("lang", "source", none), parts)
    above = shares.filter("share > usual_share").select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual_share")).alias("value")
    )

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [
        rows.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit(part))
        for part, rows in (("pair", pairs), ("term", above))
    ]
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return ranked[0].select(columns).unionByName(ranked[1].filter(F.col("rank") <= top).select(columns))
