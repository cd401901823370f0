"""Per-position statistics of fixed-width signals.

Samples are exploded with their position and aggregated by position. The
aggregation is partial on every task, so exploded rows never leave the task
that made them: only one partial row per position (and group) is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _positions(df: DataFrame, *keep: str) -> DataFrame:
    return df.select(*keep, F.posexplode("signal").alias("position", "x"))


def position_stats(beats: DataFrame) -> DataFrame:
    """``(position, n, mean, stddev, min, max)`` over all beats' samples."""
    return (
        _positions(beats)
        .groupBy("position")
        .agg(
            F.count("x").alias("n"),
            F.avg(F.col("x").cast("double")).alias("mean"),
            F.stddev_samp(F.col("x").cast("double")).alias("stddev"),
            F.min("x").alias("min"),
            F.max("x").alias("max"),
        )
        .select(F.col("position").cast("int"), "n", "mean", "stddev", "min", "max")
    )


def mean_by_position(beats: DataFrame, group: str) -> DataFrame:
    """``(group, position, n, mean)``: mean sample per group and position."""
    return (
        _positions(beats, group)
        .groupBy(group, "position")
        .agg(F.count("x").alias("n"), F.avg(F.col("x").cast("double")).alias("mean"))
        .select(group, F.col("position").cast("int"), "n", "mean")
    )
