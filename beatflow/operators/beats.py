"""Validation, de-duplication and splitting of the typed beat table.

Copies of a beat (same ``beat_id``) are exact, so validity, split side and any
model's prediction are the same for every copy. Jobs therefore validate and
score row by row (narrow, no shuffle) and de-duplicate as late as possible,
on the narrowest projection that still carries ``beat_id``: shuffling
``(beat_id, label, prediction)`` instead of 187-sample signals cuts the
shuffle volume by two orders of magnitude.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatflow.functions.buckets import FOLD_SALT, SPLIT_SALT, VALID_SALT, hash_bucket
from beatflow.functions.fields import signal_reject_reason

# Samples per beat and the class labels of the heartbeat tables.
BEAT_WIDTH = 187
CLASS_LABELS = [0, 1, 2, 3, 4]

TEST_BUCKET_FROM = 90  # buckets 90..99 of 100 are the 10% hold-out
VALIDATION_BUCKET_FROM = 80  # buckets 80..99 of the training rows validate
N_FOLDS = 5


def with_reject_reason(beats: DataFrame, width: int = BEAT_WIDTH, labels: list[int] | None = None) -> DataFrame:
    """Add ``reject_reason`` (null for a valid beat) to every row."""
    labels = CLASS_LABELS if labels is None else labels
    return beats.withColumn(
        "reject_reason", signal_reject_reason(F.col("signal"), F.col("label"), width, labels)
    )


def valid_rows(beats: DataFrame, width: int = BEAT_WIDTH, labels: list[int] | None = None) -> DataFrame:
    """Valid rows, copies not yet removed (a narrow filter)."""
    labels = CLASS_LABELS if labels is None else labels
    return beats.filter(signal_reject_reason(F.col("signal"), F.col("label"), width, labels).isNull())


def one_per_beat(df: DataFrame, key: str = "beat_id") -> DataFrame:
    """Keep one row per key. Only valid when rows with equal keys are copies."""
    return df.dropDuplicates([key])


def split_bucket(key: Column) -> Column:
    return hash_bucket(key, SPLIT_SALT, 100)


def validation_bucket(key: Column) -> Column:
    return hash_bucket(key, VALID_SALT, 100)


def fold_of(key: Column, k: int = N_FOLDS) -> Column:
    return hash_bucket(key, FOLD_SALT, k)


def is_test(key: Column) -> Column:
    return split_bucket(key) >= TEST_BUCKET_FROM


def is_validation(key: Column) -> Column:
    return validation_bucket(key) >= VALIDATION_BUCKET_FROM


def split_name(key: Column) -> Column:
    return F.when(is_test(key), F.lit("test")).otherwise(F.lit("train"))


def test_rows(beats: DataFrame, key: str = "beat_id") -> DataFrame:
    return beats.filter(is_test(F.col(key)))


def train_rows(beats: DataFrame, key: str = "beat_id") -> DataFrame:
    return beats.filter(~is_test(F.col(key)))
