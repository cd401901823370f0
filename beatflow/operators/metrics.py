"""Distributed evaluation: confusion cells and the metrics derived from them.

All metrics come from one aggregation of scored rows into ``(label,
prediction, n)`` cells (partial aggregation on every task, then a shuffle of at
most classes^2 rows per group), so accuracy, weighted F1, per-class F1, class
order and the square matrix never move scored rows to the driver. ``by`` lists
extra grouping columns (a model id, a fold), so one pass can evaluate many
models or folds at once.

For class c: ``tp`` are its rows predicted c, ``support`` its true rows,
``predicted`` the rows predicted c. ``accuracy = sum(tp) / n`` and
``weighted_f1 = sum_c (support/n) * 2*tp / (support + predicted)`` over true
classes; a class that is only predicted adds no term.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def confusion_cells(scored: DataFrame, by: Sequence[str] = (), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(*by, label, prediction, n)``: one row per pair that occurs."""
    return (
        scored.groupBy(*by, F.col(label).cast("double").alias("label"), F.col(prediction).cast("double").alias("prediction"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def class_stats(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, label, tp, support, predicted)`` for every class seen as a true
    label or a prediction."""
    as_true = cells.select(
        *by,
        F.col("label"),
        F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0).alias("tp"),
        F.col("n").alias("support"),
        F.lit(0).cast("long").alias("predicted"),
    )
    as_pred = cells.select(
        *by,
        F.col("prediction").alias("label"),
        F.lit(0).cast("long").alias("tp"),
        F.lit(0).cast("long").alias("support"),
        F.col("n").alias("predicted"),
    )
    return (
        as_true.unionByName(as_pred)
        .groupBy(*by, "label")
        .agg(
            F.sum("tp").cast("long").alias("tp"),
            F.sum("support").cast("long").alias("support"),
            F.sum("predicted").cast("long").alias("predicted"),
        )
    )


def per_class(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per-class tp, support, predicted, precision, recall and F1."""
    s = class_stats(cells, by)
    return s.select(
        *by,
        "label",
        "tp",
        "support",
        "predicted",
        F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).alias("precision"),
        F.when(F.col("support") > 0, F.col("tp") / F.col("support")).alias("recall"),
        (F.lit(2.0) * F.col("tp") / (F.col("support") + F.col("predicted"))).alias("f1"),
    )


def scores(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, n, accuracy, weighted_f1)`` from confusion cells.

    The per-class F1 terms are summed in class order, so equal cells always
    give bit-identical scores whatever the partitioning (tie rules compare
    scores for exact equality).
    """
    s = class_stats(cells, by)
    term = F.when(
        F.col("support") > 0,
        F.col("support") * (F.lit(2.0) * F.col("tp") / (F.col("support") + F.col("predicted"))),
    ).otherwise(F.lit(0.0))
    per_group = s.groupBy(*by).agg(
        F.sum("support").cast("long").alias("n"),
        F.sum("tp").cast("long").alias("tp"),
        F.sort_array(F.collect_list(F.struct(F.col("label"), term.alias("term")))).alias("terms"),
    )
    wsum = F.aggregate("terms", F.lit(0.0), lambda acc, t: acc + t["term"])
    return per_group.select(
        *by, "n", (F.col("tp") / F.col("n")).alias("accuracy"), (wsum / F.col("n")).alias("weighted_f1")
    )


def class_counts(rows: DataFrame, by: Sequence[str] = (), label: str = "label") -> DataFrame:
    """``(*by, label, n)``: true-label counts."""
    return rows.groupBy(*by, F.col(label).cast("double").alias("label")).agg(F.count(F.lit(1)).alias("n"))


def class_order(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Axis of the square matrix: ``(*by, rank, label, n)``.

    True labels by falling count, equal counts by smaller label, then labels
    that are only predicted, ascending (their ``n`` is 0).
    """
    s = class_stats(cells, by)
    w = Window.partitionBy(*by).orderBy(
        (F.col("support") == 0).asc(), F.col("support").desc(), F.col("label").asc()
    )
    return s.select(*by, F.row_number().over(w).alias("rank"), "label", F.col("support").alias("n"))


def square_matrix(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Dense matrix: ``(*by, rank, label, counts)`` with ``counts[j]`` the rows
    of this true class predicted as the class at axis rank ``j + 1``.

    The axis holds at most one entry per class, so giving every axis row the
    whole axis (a window over the group) and its own row of cells (an
    equi-join on the label) stays classes x classes per group.
    """
    axis = class_order(cells, by)
    whole_group = Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    axis = axis.withColumn(
        "axis",
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "label")).over(whole_group)), lambda e: e["label"]),
    )
    row_cells = cells.groupBy(*by, "label").agg(
        F.map_from_entries(F.collect_list(F.struct("prediction", "n"))).alias("cells")
    )
    return axis.join(row_cells, [*by, "label"], "left").select(
        *by,
        F.col("rank").cast("int").alias("rank"),
        "label",
        F.transform(
            "axis", lambda c: F.coalesce(F.try_element_at(F.col("cells"), c), F.lit(0).cast("long"))
        ).alias("counts"),
    )
