"""Scoring pairs of registrations that clerks have not decided yet.

Clerks compare registrations under different keys and note whether both belong to one person.
A random forest learns from how far the two sides agree. All measures of agreement are the same
when the sides are swapped, and neither the keys nor the pair's number is used.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAMES = ["last_name", "first_name"]
TEXTS = [*NAMES, "res_street_address", "zip_code", "full_phone_number"]
SEED = 7

#: Stands for "cannot be compared, a side is missing"; trees split it off from real values.
UNKNOWN = -1.0


def _sides(name: str) -> tuple[Column, Column]:
    a, b = (F.nullif(F.upper(F.trim(F.col(f"{name}_{side}"))), F.lit("")) for side in "ab")
    return a, b


def _similarity(a: Column, b: Column) -> Column:
    """1 for equal texts, 0 for texts without a common letter in place."""
    return 1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b))


def agreement(pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``features``: how alike each compared field is on both sides."""
    measures = {f"_{name}_alike": _similarity(*_sides(name)) for name in TEXTS}
    for name in NAMES:
        a, b = _sides(name)
        measures[f"_{name}_cut"] = (F.startswith(a, b) | F.startswith(b, a)).cast("double")
    measures["_years_apart"] = F.abs(F.col("birth_year_a") - F.col("birth_year_b")).cast("double")
    known = pairs.withColumns({name: F.coalesce(c, F.lit(UNKNOWN)) for name, c in measures.items()})
    assembler = VectorAssembler(inputCols=list(measures), outputCol="features")
    return assembler.transform(known).drop(*measures)


def fit_decisions(decided: DataFrame) -> RandomForestClassificationModel:
    """A model of the clerks' decisions (``same_person`` is not null)."""
    examples = agreement(decided).select("features", F.col("same_person").cast("double").alias("label"))
    return RandomForestClassifier(numTrees=60, maxDepth=7, seed=SEED).fit(examples)


def score_pairs(pairs: DataFrame, model: RandomForestClassificationModel) -> DataFrame:
    """``pairs`` with ``score``: how likely both registrations belong to one person."""
    likely = F.get(vector_to_array("probability"), F.lit(1))
    scored = model.transform(agreement(pairs))
    return scored.select(*pairs.columns, F.coalesce(likely, F.lit(0.0)).alias("score"))


def score_open_reviews(reviewed: DataFrame) -> DataFrame:
    """``pair_id, score`` of every undecided pair. Without any decision, all scores are 0.5."""
    decided = reviewed.filter(F.col("same_person").isNotNull())
    undecided = reviewed.filter(F.col("same_person").isNull())
    if decided.isEmpty():
        return undecided.select("pair_id", F.lit(0.5).alias("score"))
    return score_pairs(undecided, fit_decisions(decided)).select("pair_id", "score")


def held_out_quality(reviewed: DataFrame) -> float:
    """How often a hidden same-person pair scores above a hidden different-person pair, when the
    decisions of a random fifth are hidden from the model; ties count half."""
    decided = reviewed.filter(F.col("same_person").isNotNull())
    learnt, hidden = decided.randomSplit([0.8, 0.2], seed=SEED)
    scored = score_pairs(hidden, fit_decisions(learnt))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    return evaluator.evaluate(scored.withColumn("label", F.col("same_person").cast("double")))
