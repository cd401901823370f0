"""A store of served models with versions.

A store is a table in the form of the stored models plus ``version``. A new version is
appended as one file, which appears whole or not at all, and readers take the latest, so a
model is switched at once and earlier ones stay to go back to.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatflow.functions.scoring import LayeredModel
from beatflow.operators.stored_models import load_model, unit_rows
from beatflow.sources.tables import BEAT_MODELS_SCHEMA


def _versions(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(T.StructType([*BEAT_MODELS_SCHEMA, T.StructField("version", T.LongType())])).parquet(store)


def latest_version(spark: SparkSession, store: str) -> int | None:
    """The version in use; None for a store without any."""
    try:
        return _versions(spark, store).agg(F.max("version")).first()[0]
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def promote(spark: SparkSession, store: str, model: LayeredModel, model_id: int, strategy: str, params: str) -> int:
    """Make ``model`` the one in use; returns its version. One job may promote at a time."""
    version = (latest_version(spark, store) or 0) + 1
    rows = spark.createDataFrame(unit_rows(model, model_id, strategy, params), BEAT_MODELS_SCHEMA)
    rows.withColumn("version", F.lit(version).cast("long")).coalesce(1).write.mode("append").parquet(store)
    return version


def load_served(spark: SparkSession, store: str, model_id: int) -> LayeredModel:
    """The model in use, to score with."""
    return load_model(_versions(spark, store).where(F.col("version") == latest_version(spark, store)), model_id)
