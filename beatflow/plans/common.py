"""Shared inputs of the batch jobs: valid beats, their splits and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatflow.functions.scoring import argmax, numpy_scores
from beatflow.operators import beats as B
from beatflow.operators.stored_models import load_model, load_models, score
from beatflow.sources.tables import beat_models, beat_signals

DEFAULT_MODEL_ID = 101


def valid_beat_rows(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Valid beats projected to ``cols``; copies still present (narrow)."""
    return B.valid_rows(beat_signals(spark, root)).select(*cols)


def valid_beats_once(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    """Valid beats projected to ``cols`` (which must include ``beat_id``), one
    row per beat."""
    return B.one_per_beat(valid_beat_rows(spark, root, *cols))


def scored_beats(spark: SparkSession, root: str, model_id: int, rows: str = "all", extra: tuple[str, ...] = ()) -> DataFrame:
    """``(beat_id, label, prediction, *extra)`` for valid beats, one row per beat.

    ``rows`` is ``all``, ``test``, ``train`` or ``validation``. The split filter
    runs before scoring and the copies are removed after it, so only narrow
    rows are shuffled.
    """
    model = load_model(beat_models(spark, root), model_id)
    df = valid_beat_rows(spark, root, "beat_id", "label", "signal", *extra)
    df = _restrict(df, rows)
    scored = score(df, model).select("beat_id", F.col("label").cast("double").alias("label"), "prediction", *extra)
    return B.one_per_beat(scored)


def scored_by_all_models(spark: SparkSession, root: str, rows: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """``(model_id, beat_id, label, prediction, *extra)`` for every stored model.

    One projection computes all models' predictions for a row, the copies are
    removed on that narrow row, and only then is it exploded per model.
    """
    models = load_models(beat_models(spark, root))
    df = _restrict(valid_beat_rows(spark, root, "beat_id", "label", "signal", *extra), rows)
    ids = list(models)
    all_scores = numpy_scores([models[mid][2] for mid in ids])(F.col("signal"))
    with_scores = df.select("beat_id", F.col("label").cast("double").alias("label"), *extra, all_scores.alias("_s"))
    preds = F.array(
        *[
            F.struct(F.lit(mid).cast("long").alias("model_id"), argmax(F.col("_s")[i]).alias("prediction"))
            for i, mid in enumerate(ids)
        ]
    )
    once = B.one_per_beat(with_scores.select("beat_id", "label", *extra, preds.alias("preds")))
    return once.select("beat_id", "label", *extra, F.explode("preds").alias("p")).select(
        F.col("p.model_id").alias("model_id"), "beat_id", "label", F.col("p.prediction").alias("prediction"), *extra
    )


def model_info(spark: SparkSession, root: str) -> DataFrame:
    """``(model_id, family, strategy)``, one row per model."""
    return beat_models(spark, root).select("model_id", "family", "strategy").dropDuplicates(["model_id"])


def _restrict(df: DataFrame, rows: str) -> DataFrame:
    key = F.col("beat_id")
    if rows == "all":
        return df
    if rows == "test":
        return df.filter(B.is_test(key))
    if rows == "train":
        return df.filter(~B.is_test(key))
    if rows == "validation":
        return df.filter(~B.is_test(key) & B.is_validation(key))
    if rows == "fit":
        return df.filter(~B.is_test(key) & ~B.is_validation(key))
    raise ValueError(f"unknown row set {rows!r}")
