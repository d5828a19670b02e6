"""A quality classifier that is a short list of rules on text statistics.

Shallow trees are grown on a sample of labelled documents. Every path from a root becomes a
rule, a conjunction of bounds on statistics. A logistic regression with a lasso penalty gives
most rules no weight; the others are compiled into one Spark expression, so scoring needs no
model file and no Python.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.frames import free_names, id_or_least, text_or_empty
from rollcall.session import saved

#: Labelled documents that the model learns from, at most: those with the smallest id hashes.
TRAINING_ROWS = 20_000
TREES = 30
DEPTH = 3
PENALTY = 0.001

STATISTICS = (
    "words",
    "distinct_words",
    "word_length",
    "capitals",
    "digits",
    "marks",
    "lone_marks",
    "repeated_words",
    "words_per_stop",
)


def statistics(text: Column) -> Column:
    """A struct of the STATISTICS of a text; shares are of its characters or words."""

    def of_words(words: Column) -> Column:
        n, size = F.size(words).cast("double"), F.char_length(text).cast("double")
        chars = F.greatest(size, F.lit(1.0))

        def found(pattern: str) -> Column:
            return F.regexp_count(text, F.lit(pattern)).cast("double")

        values = (
            n,
            F.size(F.array_distinct(words)) / n,
            size / n,
            found(r"\p{Lu}") / chars,
            found(r"\p{N}") / chars,
            found(r"[^\p{L}\p{N}\s]") / chars,
            found(r"(?<!\S)[^\p{L}\p{N}\s]+(?!\S)") / n,
            found(r"(?<!\S)(\S+)\s\1(?!\S)") / n,
            n / (found(r"[.?!](?=\s|$)") + 1),
        )
        return F.struct(*(v.alias(name) for name, v in zip(STATISTICS, values, strict=True)))

    # A lambda's argument is computed once, however often its body uses it.
    return F.get(F.transform(F.array(F.split(text, r"\s+")), of_words), F.lit(0))


Bound = tuple[int, bool, float]  # number of the statistic, is it at most the value?, value


class Rules(NamedTuple):
    """Weighted conjunctions of bounds; their sum and ``base`` are the log-odds of quality."""

    base: float
    weighted: tuple[tuple[float, tuple[Bound, ...]], ...]

    def score(self, text: Column) -> Column:
        """The chance, from 0 to 1, that a text is good."""

        def of_statistics(values: Column) -> Column:
            total = F.lit(self.base)
            for weight, bounds in self.weighted:
                total = total + F.when(_holds(values, bounds), weight).otherwise(0.0)
            return 1 / (1 + F.exp(-total))

        return F.get(F.transform(F.array(statistics(text)), of_statistics), F.lit(0))


def _holds(values: Column, bounds: tuple[Bound, ...]) -> Column:
    out = F.lit(True)
    for number, at_most, value in bounds:
        statistic = values[STATISTICS[number]]
        out = out & (statistic <= value if at_most else statistic > value)
    return out


def _met(values: np.ndarray, bounds: tuple[Bound, ...]) -> np.ndarray:
    """Which rows of statistics keep to all bounds."""
    kept = [values[:, n] <= value if at_most else values[:, n] > value for n, at_most, value in bounds]
    return np.logical_and.reduce(kept)


def lasso(x: np.ndarray, good: np.ndarray, penalty: float = PENALTY, steps: int = 2000) -> tuple[float, list[float]]:
    """Intercept and weights of a logistic regression with an L1 penalty on the weights, by
    accelerated proximal gradient steps."""
    columns = np.column_stack([np.ones(len(x)), x])
    rate = 4 * len(x) / np.linalg.norm(columns, 2) ** 2
    weights = ahead = np.zeros(columns.shape[1])
    for step in range(steps):
        error = 1 / (1 + np.exp(-columns @ ahead)) - good
        new = ahead - rate * (columns.T @ error) / len(x)
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - rate * penalty, 0)
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return float(weights[0]), weights[1:].tolist()


def _paths(described: str) -> set[tuple[Bound, ...]]:
    """All paths from the roots of the trees that Spark describes, one node to a line."""
    paths, way = set(), []
    for line in described.splitlines():
        if node := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            way = [step for step in way if step[0] < len(node[1])]
            way.append((len(node[1]), (int(node[2]), node[3] == "<=", float(node[4]))))
            paths.add(tuple(sorted({bound for _, bound in way})))
    return paths


def fit_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", training_rows: int = TRAINING_ROWS) -> Rules:
    """Learn from documents whose ``label`` is 0 or 1; other labels and null ids are left out.
    Without examples of both kinds every text gets the share of good ones (0.5 if none)."""
    good = F.col(label).cast("double")
    known = labels.filter(good.isin(0.0, 1.0) & F.col("doc_id").isNotNull())
    known = known.select(id_or_least("doc_id").alias("id"), good.alias("good"))
    known = known.orderBy(F.xxhash64("id"), "id").limit(training_rows)
    texts = docs.select(id_or_least("doc_id").alias("id"), text_or_empty().alias("text"))
    examples = texts.join(F.broadcast(known), "id").select("id", "good", statistics(F.col("text")).alias("values"))
    examples = saved(examples.repartition(1).sortWithinPartitions("id"), "examples")
    kinds = {row["good"]: row["count"] for row in examples.groupBy("good").count().collect()}
    if len(kinds) < 2:
        return Rules({0.0: -10.0, 1.0: 10.0}.get(next(iter(kinds), None), 0.0), ())
    vector = array_to_vector(F.array(*(F.col("values")[name] for name in STATISTICS)))
    forest = RandomForestClassifier(
        labelCol="good", featuresCol="x", numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=1
    ).fit(examples.select("good", vector.alias("x")))
    rules = sorted(_paths(forest.toDebugString))
    if not rules:
        return Rules(0.0, ())
    sample = examples.select("good", "values.*").toPandas()
    values = sample[list(STATISTICS)].to_numpy()
    met = np.column_stack([_met(values, bounds) for bounds in rules]).astype(float)
    base, weights = lasso(met, sample["good"].to_numpy())
    return Rules(base, tuple((w, bounds) for w, bounds in zip(weights, rules, strict=True) if w))


def score_quality(docs: DataFrame, rules: Rules) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``; a null text counts as empty. Columns other
    than ``doc_id`` and ``text`` are ignored."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), rules.score(text_or_empty()).alias("score"))


def keep_good(docs: DataFrame, rules: Rules, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` with a score of at least ``least``, with all their columns."""
    (score,) = free_names(docs, "score")
    return docs.withColumn(score, rules.score(text_or_empty())).filter(F.col(score) >= least).drop(score)
