"""Which current voters are likely to move county or precinct by the next snapshot.

Training examples come from the history itself: for every consecutive pair of snapshots,
each eligible person of the older snapshot is an example, labelled 1 when the change rows
of the newer snapshot record a county or precinct move for them. Features are plain Spark
expressions of the register row and of the person's earlier moves; the model is Spark ML's
logistic regression, so training and scoring are distributed jobs. The newest pair is held
out to measure the model (area under the ROC curve) before it is refitted on every pair and
used to score the current register.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.changes import eligible, history_pairs
from rollcall.session import shared_dir

CATEGORIES = ["party_cd", "gender_code", "race_code"]
NUMBERS = ["age", "has_phone", "has_unit", "years_registered", "past_moves", "past_snapshots"]


def _moves(changes: DataFrame) -> DataFrame:
    """``ncid, delta_date``: people recorded as moving on a date."""
    return (
        changes.filter(
            (F.col("moved_counties") | F.col("moved_precints")) & F.col("ncid").isNotNull()
        )
        .select("ncid", "delta_date")
        .distinct()
    )


def person_features(history: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per eligible person and snapshot (``ncid, snapshot_date``) with features.

    Earlier moves and earlier appearances are running counts over the person's own
    snapshots, so each count only looks back in time.
    """
    rows = (
        eligible(history)
        .filter(F.col("ncid").isNotNull())
        .groupBy("ncid", "snapshot_date")
        .agg(
            F.first("county_id", ignorenulls=True).alias("county_id"),
            F.first("precinct_abbrv", ignorenulls=True).alias("precinct_abbrv"),
            F.first("birth_year", ignorenulls=True).alias("birth_year"),
            F.max(F.col("full_phone_number").isNotNull().cast("int")).alias("has_phone"),
            F.max(F.col("res_street_address").rlike(r"\b(APT|UNIT|STE|LOT)\b").cast("int")).alias(
                "has_unit"
            ),
            F.first("party_cd", ignorenulls=True).alias("party_cd"),
            F.first("gender_code", ignorenulls=True).alias("gender_code"),
            F.first("race_code", ignorenulls=True).alias("race_code"),
            F.min(F.try_to_date("registr_dt", "MM/dd/yyyy")).alias("_registered"),
        )
    )
    # Running counts per person over its own snapshots (a window holds one row per
    # snapshot of one person): moves recorded up to this date, snapshots before it.
    moves = _moves(changes).select(
        "ncid", F.col("delta_date").alias("snapshot_date"), F.lit(1).alias("_moved")
    )
    w = Window.partitionBy("ncid").orderBy("snapshot_date")
    rows = (
        rows.join(moves, ["ncid", "snapshot_date"], "left")
        .withColumn("past_moves", F.sum(F.coalesce("_moved", F.lit(0))).over(w))
        .withColumn("past_snapshots", F.row_number().over(w) - 1)
    )
    year = F.year("snapshot_date")
    return (
        rows.select(
            "ncid",
            "snapshot_date",
            "county_id",
            "precinct_abbrv",
            F.coalesce(year - F.col("birth_year"), F.lit(-1)).cast("double").alias("age"),
            F.col("has_phone").cast("double"),
            F.coalesce("has_unit", F.lit(0)).cast("double").alias("has_unit"),
            F.coalesce(
                F.datediff("snapshot_date", "_registered") / F.lit(365.25), F.lit(-1.0)
            ).alias("years_registered"),
            F.coalesce("past_moves", F.lit(0)).cast("double").alias("past_moves"),
            F.coalesce("past_snapshots", F.lit(0)).cast("double").alias("past_snapshots"),
            *[F.coalesce(c, F.lit("?")).alias(c) for c in CATEGORIES],
        )
    )


def training_examples(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Features at each older snapshot with ``label`` (1.0 if the person moved by the next).

    The examples are checkpointed into the shared checkpoint folder: the model stages read
    them several times, and the checkpoint keeps the change-row join from being redone.
    """
    shared_dir(history.sparkSession)
    pairs = history_pairs(history)
    feats = person_features(history, changes).join(
        F.broadcast(
            pairs.select(
                F.col("prev_date").alias("snapshot_date"), F.col("snapshot_date").alias("next_date")
            )
        ),
        "snapshot_date",
    )
    moved = _moves(changes).select(
        "ncid", F.col("delta_date").alias("next_date"), F.lit(1.0).alias("label")
    )
    return (
        feats.join(moved, ["ncid", "next_date"], "left")
        .withColumn("label", F.coalesce("label", F.lit(0.0)))
        .checkpoint()
    )


def _pipeline() -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORIES
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORIES], outputCols=[f"{c}_vec" for c in CATEGORIES]
    )
    assembler = VectorAssembler(
        inputCols=NUMBERS + [f"{c}_vec" for c in CATEGORIES], outputCol="features"
    )
    model = LogisticRegression(maxIter=50, regParam=0.01, labelCol="label")
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def evaluate(examples: DataFrame) -> float:
    """Area under the ROC curve on the newest pair, for a model fitted on the earlier ones."""
    newest = examples.agg(F.max("next_date")).scalar()
    train = examples.filter(F.col("next_date") < F.lit(newest))
    test = examples.filter(F.col("next_date") == F.lit(newest))
    scored = _pipeline().fit(train).transform(test)
    return BinaryClassificationEvaluator(labelCol="label").evaluate(scored)


def move_propensity(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Move probability of every eligible person of the newest snapshot:
    ``ncid, county_id, precinct_abbrv, move_probability``."""
    examples = training_examples(history, changes)
    model = _pipeline().fit(examples)
    newest = history.agg(F.max("snapshot_date")).scalar()
    current = person_features(history, changes).filter(F.col("snapshot_date") == F.lit(newest))
    scored = model.transform(current)
    return scored.select(
        "ncid",
        "county_id",
        "precinct_abbrv",
        vector_to_array("probability")[1].alias("move_probability"),
    )
