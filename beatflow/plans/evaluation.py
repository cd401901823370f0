"""Splits, scoring with stored models, held-out metrics and model selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatflow.functions.scoring import argmax, class_scores, hidden_values, output_scores, softmax
from beatflow.operators import beats as B
from beatflow.operators import csv_lines as C
from beatflow.operators import metrics as M
from beatflow.operators.selection import pick_family, pick_strategy
from beatflow.operators.stored_models import load_model, score
from beatflow.plans.common import (
    DEFAULT_MODEL_ID,
    model_info,
    scored_beats,
    scored_by_all_models,
    valid_beat_rows,
    valid_beats_once,
)
from beatflow.plans.sql_fragments import (
    SQL_IS_TEST,
    SQL_IS_VALIDATION,
    SQL_VALID_BEATS,
    sql_bucket,
    sql_parsed_lines,
    sql_scored,
    sql_scores,
)
from beatflow.sources.tables import beat_csv_lines, beat_models

# ---------------------------------------------------------------- splits


def split_train_test(spark: SparkSession, root: str) -> DataFrame:
    """Every valid beat with its hash bucket and side of the 90/10 split."""
    once = valid_beats_once(spark, root, "beat_id")
    return once.select("beat_id", B.split_bucket(F.col("beat_id")).alias("bucket"), B.split_name(F.col("beat_id")).alias("split"))


def split_validation(spark: SparkSession, root: str) -> DataFrame:
    """Training beats with their bucket and role in the 80/20 fit/validation split."""
    once = B.train_rows(valid_beats_once(spark, root, "beat_id"))
    bucket = B.validation_bucket(F.col("beat_id"))
    return once.select(
        "beat_id",
        bucket.alias("bucket"),
        F.when(bucket >= B.VALIDATION_BUCKET_FROM, F.lit("validation")).otherwise(F.lit("fit")).alias("role"),
    )


def assign_folds(spark: SparkSession, root: str) -> DataFrame:
    """Training beats with their fold 0..4."""
    once = B.train_rows(valid_beats_once(spark, root, "beat_id"))
    return once.select("beat_id", B.fold_of(F.col("beat_id")).alias("fold"))


def _with_share(counts: DataFrame, group: str) -> DataFrame:
    total = F.sum("n").over(Window.partitionBy(group))
    return counts.withColumn("share", F.col("n") / total)


def split_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Class balance of the train and test sides."""
    once = valid_beats_once(spark, root, "beat_id", "label")
    counts = once.groupBy(B.split_name(F.col("beat_id")).alias("split"), "label").agg(F.count(F.lit(1)).alias("n"))
    return _with_share(counts, "split").select("split", "label", "n", "share")


def fold_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Class balance of each training fold."""
    once = B.train_rows(valid_beats_once(spark, root, "beat_id", "label"))
    counts = once.groupBy(B.fold_of(F.col("beat_id")).alias("fold"), "label").agg(F.count(F.lit(1)).alias("n"))
    return _with_share(counts, "fold").select("fold", "label", "n", "share")


# ---------------------------------------------------------------- scoring


def score_batch(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Predicted class of every valid beat under a stored model."""
    return scored_beats(spark, root, model_id).select(
        F.lit(model_id).cast("long").alias("model_id"), "beat_id", "label", "prediction"
    )


def _stored(spark: SparkSession, root: str, model_id: int, family: str):
    model = load_model(beat_models(spark, root), model_id)
    if model.family != family:
        raise ValueError(f"model {model_id} is a {model.family} model, not {family}")
    return model


def score_logistic_probabilities(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Softmax class probabilities and prediction under a stored logistic model."""
    model = _stored(spark, root, model_id, "logistic")
    df = valid_beat_rows(spark, root, "beat_id", "signal")
    s = df.select("beat_id", class_scores(F.col("signal"), model).alias("s"))
    return B.one_per_beat(s.select("beat_id", softmax(F.col("s")).alias("probability"), argmax(F.col("s")).alias("prediction")))


def score_svm_margins(spark: SparkSession, root: str, model_id: int = 201) -> DataFrame:
    """One-vs-rest margins and prediction under a stored linear SVM."""
    model = _stored(spark, root, model_id, "svm")
    df = valid_beat_rows(spark, root, "beat_id", "signal")
    s = df.select("beat_id", class_scores(F.col("signal"), model).alias("margin"))
    return B.one_per_beat(s.select("beat_id", "margin", argmax(F.col("margin")).alias("prediction")))


def score_mlp(spark: SparkSession, root: str, model_id: int = 301) -> DataFrame:
    """Hidden activations, output probabilities and prediction under a stored perceptron."""
    model = _stored(spark, root, model_id, "mlp")
    df = valid_beat_rows(spark, root, "beat_id", "signal")
    with_hidden = df.select("beat_id", hidden_values(F.col("signal"), model).alias("hidden"))
    scored = with_hidden.select("beat_id", "hidden", output_scores(F.col("hidden"), model).alias("s"))
    return B.one_per_beat(
        scored.select("beat_id", "hidden", softmax(F.col("s")).alias("probability"), argmax(F.col("s")).alias("prediction"))
    )


def score_csv_lines(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Predicted class of every valid CSV line, straight from text."""
    model = load_model(beat_models(spark, root), model_id)
    lines = C.valid_lines(beat_csv_lines(spark, root))
    return score(lines, model).select("line_id", F.col("label").cast("double").alias("label"), "prediction")


# ---------------------------------------------------------------- held-out metrics


def _test_cells(spark: SparkSession, root: str, model_id: int) -> DataFrame:
    return M.confusion_cells(scored_beats(spark, root, model_id, rows="test"))


def confusion_matrix(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Sparse confusion cells ``(label, prediction, n)`` on test rows."""
    return _test_cells(spark, root, model_id)


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Test rows per true class."""
    return M.class_counts(B.test_rows(valid_beats_once(spark, root, "beat_id", "label")))


def class_order(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Axis order of the square confusion matrix."""
    return M.class_order(_test_cells(spark, root, model_id)).select(F.col("rank").cast("int"), "label", "n")


def confusion_matrix_square(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Dense confusion matrix, both axes in class order."""
    return M.square_matrix(_test_cells(spark, root, model_id))


def accuracy(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    s = M.scores(_test_cells(spark, root, model_id))
    return s.select(F.lit(model_id).cast("long").alias("model_id"), "n", "accuracy")


def weighted_f1(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    s = M.scores(_test_cells(spark, root, model_id))
    return s.select(F.lit(model_id).cast("long").alias("model_id"), "n", "weighted_f1")


def per_class_f1(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    return M.per_class(_test_cells(spark, root, model_id))


def evaluate_models(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and weighted F1 of every stored model on test rows, in one pass."""
    cells = M.confusion_cells(scored_by_all_models(spark, root, "test"), by=["model_id"])
    s = M.scores(cells, by=["model_id"])
    return s.join(F.broadcast(model_info(spark, root)), "model_id").select(
        "model_id", "family", "strategy", "n", "accuracy", "weighted_f1"
    )


def holdout_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Weighted F1 of every stored model on the validation rows."""
    cells = M.confusion_cells(scored_by_all_models(spark, root, "validation"), by=["model_id"])
    return M.scores(cells, by=["model_id"]).select("model_id", "n", "weighted_f1")


def kfold_model_scores(spark: SparkSession, root: str, k: int = B.N_FOLDS) -> DataFrame:
    """Per-fold weighted F1 of every stored model over the training folds, and their mean."""
    rows = scored_by_all_models(spark, root, "train").withColumn("fold", B.fold_of(F.col("beat_id"), k))
    per_fold = M.scores(M.confusion_cells(rows, by=["model_id", "fold"]), by=["model_id", "fold"])
    agg = per_fold.groupBy("model_id").agg(F.map_from_entries(F.collect_list(F.struct("fold", "weighted_f1"))).alias("m"))
    folds = F.array(*[F.try_element_at(F.col("m"), F.lit(f)) for f in range(k)])
    with_folds = agg.select("model_id", folds.alias("fold_f1"))
    present = F.filter("fold_f1", lambda x: x.isNotNull())
    return with_folds.select(
        "model_id",
        "fold_f1",
        (F.aggregate(present, F.lit(0.0), lambda a, x: a + x) / F.size(present)).alias("mean_f1"),
    )


def accuracy_by_record(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Test accuracy per monitoring record (partial aggregation absorbs the hot record)."""
    rows = scored_beats(spark, root, model_id, rows="test", extra=("record_id",))
    correct = F.sum(F.when(F.col("label") == F.col("prediction"), 1).otherwise(0)).cast("long")
    return rows.groupBy("record_id").agg(F.count(F.lit(1)).alias("n"), correct.alias("correct")).select(
        "record_id", "n", "correct", (F.col("correct") / F.col("n")).alias("accuracy")
    )


def misclassified_beats(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Test beats whose prediction differs from the label."""
    rows = scored_beats(spark, root, model_id, rows="test", extra=("record_id",))
    return rows.filter(F.col("label") != F.col("prediction")).select("beat_id", "record_id", "label", "prediction")


def csv_confusion_with_model(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Confusion cells of a stored model over every valid CSV line."""
    return M.confusion_cells(score_csv_lines(spark, root, model_id))


# ---------------------------------------------------------------- selection


def select_strategy(spark: SparkSession, root: str) -> DataFrame:
    """Per family, the kept hold-out or k-fold model by test weighted F1."""
    board = evaluate_models(spark, root).filter(F.col("strategy").isin("holdout", "kfold"))
    return pick_strategy(board.select("family", "strategy", "model_id", "weighted_f1"))


def select_family(spark: SparkSession, root: str) -> DataFrame:
    """The single winning family among the kept results."""
    return pick_family(select_strategy(spark, root))


# ---------------------------------------------------------------- the same results in DuckDB SQL

_TRAIN = f"NOT ({SQL_IS_TEST})"
_CELLS = "cells AS (SELECT label, prediction, count(*) AS n FROM scored GROUP BY label, prediction)"
_TEST_CELLS = f"WITH {SQL_VALID_BEATS}, {sql_scored(DEFAULT_MODEL_ID, SQL_IS_TEST)}, {_CELLS}"

SPLIT_TRAIN_TEST_SQL = f"""
WITH {SQL_VALID_BEATS}
SELECT beat_id, {sql_bucket('split', 'beat_id', 100)} AS bucket,
       CASE WHEN {SQL_IS_TEST} THEN 'test' ELSE 'train' END AS split
FROM valid"""

SPLIT_VALIDATION_SQL = f"""
WITH {SQL_VALID_BEATS}
SELECT beat_id, {sql_bucket('valid', 'beat_id', 100)} AS bucket,
       CASE WHEN {SQL_IS_VALIDATION} THEN 'validation' ELSE 'fit' END AS role
FROM valid WHERE {_TRAIN}"""

ASSIGN_FOLDS_SQL = f"""
WITH {SQL_VALID_BEATS}
SELECT beat_id, {sql_bucket('fold', 'beat_id', 5)} AS fold FROM valid WHERE {_TRAIN}"""

SPLIT_CLASS_COUNTS_SQL = f"""
WITH {SQL_VALID_BEATS},
c AS (SELECT CASE WHEN {SQL_IS_TEST} THEN 'test' ELSE 'train' END AS split, label, count(*) AS n
      FROM valid GROUP BY ALL)
SELECT split, label, n, n / sum(n) OVER (PARTITION BY split) AS share FROM c"""

FOLD_CLASS_COUNTS_SQL = f"""
WITH {SQL_VALID_BEATS},
c AS (SELECT {sql_bucket('fold', 'beat_id', 5)} AS fold, label, count(*) AS n
      FROM valid WHERE {_TRAIN} GROUP BY ALL)
SELECT fold, label, n, n / sum(n) OVER (PARTITION BY fold) AS share FROM c"""

SCORE_BATCH_SQL = f"""
WITH {SQL_VALID_BEATS}, {sql_scored(DEFAULT_MODEL_ID, 'TRUE')}
SELECT model_id, beat_id, label, prediction FROM scored"""

CONFUSION_MATRIX_SQL = f"""{_TEST_CELLS}
SELECT label, prediction, n FROM cells"""

CLASS_COUNTS_SQL = f"""
WITH {SQL_VALID_BEATS}
SELECT CAST(label AS DOUBLE) AS label, count(*) AS n FROM valid WHERE {SQL_IS_TEST} GROUP BY label"""

_AXIS = """
_sup AS (SELECT label AS c, sum(n) AS support FROM cells GROUP BY label),
_all AS (SELECT label AS c FROM cells UNION SELECT prediction FROM cells),
axis AS (
  SELECT CAST(row_number() OVER (ORDER BY coalesce(s.support, 0) = 0, s.support DESC, a.c) AS INTEGER) AS rank,
         a.c AS label, CAST(coalesce(s.support, 0) AS BIGINT) AS n
  FROM _all a LEFT JOIN _sup s USING (c))"""

CLASS_ORDER_SQL = f"""{_TEST_CELLS}, {_AXIS}
SELECT rank, label, n FROM axis"""

CONFUSION_MATRIX_SQUARE_SQL = f"""{_TEST_CELLS}, {_AXIS},
grid AS (
  SELECT r.rank, r.label, c.rank AS col_rank, coalesce(x.n, 0) AS n
  FROM axis r CROSS JOIN axis c
  LEFT JOIN cells x ON x.label = r.label AND x.prediction = c.label)
SELECT rank, label, list(n ORDER BY col_rank) AS counts FROM grid GROUP BY rank, label"""

ACCURACY_SQL = f"""{_TEST_CELLS}, {sql_scores('cells')}
SELECT CAST({DEFAULT_MODEL_ID} AS BIGINT) AS model_id, n, accuracy FROM metric"""

WEIGHTED_F1_SQL = f"""{_TEST_CELLS}, {sql_scores('cells')}
SELECT CAST({DEFAULT_MODEL_ID} AS BIGINT) AS model_id, n, weighted_f1 FROM metric"""

PER_CLASS_F1_SQL = f"""{_TEST_CELLS},
_cls AS (
  SELECT label AS c, sum(CASE WHEN label = prediction THEN n ELSE 0 END) AS tp, sum(n) AS support, 0 AS predicted
  FROM cells GROUP BY label
  UNION ALL SELECT prediction, 0, 0, sum(n) FROM cells GROUP BY prediction),
s AS (SELECT c, CAST(sum(tp) AS BIGINT) AS tp, CAST(sum(support) AS BIGINT) AS support,
             CAST(sum(predicted) AS BIGINT) AS predicted FROM _cls GROUP BY c)
SELECT c AS label, tp, support, predicted,
       CASE WHEN predicted > 0 THEN tp / predicted END AS precision,
       CASE WHEN support > 0 THEN tp / support END AS recall,
       2.0 * tp / (support + predicted) AS f1
FROM s"""

_ALL_MODEL_CELLS = "cells AS (SELECT model_id, label, prediction, count(*) AS n FROM scored GROUP BY ALL)"

EVALUATE_MODELS_SQL = f"""
WITH {SQL_VALID_BEATS}, {sql_scored(None, SQL_IS_TEST)}, {_ALL_MODEL_CELLS}, {sql_scores('cells', 'model_id')},
info AS (SELECT DISTINCT model_id, family, strategy FROM beat_models)
SELECT m.model_id, i.family, i.strategy, m.n, m.accuracy, m.weighted_f1
FROM metric m JOIN info i USING (model_id)"""

HOLDOUT_MODEL_SCORES_SQL = f"""
WITH {SQL_VALID_BEATS}, {sql_scored(None, f'{_TRAIN} AND {SQL_IS_VALIDATION}')}, {_ALL_MODEL_CELLS}, {sql_scores('cells', 'model_id')}
SELECT model_id, n, weighted_f1 FROM metric"""

KFOLD_MODEL_SCORES_SQL = f"""
WITH {SQL_VALID_BEATS}, {sql_scored(None, _TRAIN)},
fcells AS (
  SELECT s.model_id, {sql_bucket('fold', 's.beat_id', 5)} AS fold, s.label, s.prediction, count(*) AS n
  FROM scored s GROUP BY ALL),
{sql_scores('fcells', 'model_id, fold')},
folds AS (SELECT DISTINCT model_id, f AS fold FROM fcells, range(5) t(f))
SELECT model_id, list(m.weighted_f1 ORDER BY folds.fold) AS fold_f1, avg(m.weighted_f1) AS mean_f1
FROM folds LEFT JOIN metric m USING (model_id, fold)
GROUP BY model_id"""

ACCURACY_BY_RECORD_SQL = f"""
WITH {SQL_VALID_BEATS}, {sql_scored(DEFAULT_MODEL_ID, SQL_IS_TEST)}
SELECT v.record_id, count(*) AS n, CAST(sum(CASE WHEN s.label = s.prediction THEN 1 ELSE 0 END) AS BIGINT) AS correct,
       sum(CASE WHEN s.label = s.prediction THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM scored s JOIN valid v USING (beat_id) GROUP BY v.record_id"""

MISCLASSIFIED_BEATS_SQL = f"""
WITH {SQL_VALID_BEATS}, {sql_scored(DEFAULT_MODEL_ID, SQL_IS_TEST)}
SELECT s.beat_id, v.record_id, s.label, s.prediction
FROM scored s JOIN valid v USING (beat_id) WHERE s.label <> s.prediction"""

_VALID_LINES = f"""{sql_parsed_lines('beat_csv_lines', 187, True)},
vlines AS (SELECT line_id, CAST(lab AS INTEGER) AS label, vals AS signal FROM parsed WHERE reject_reason IS NULL)"""

SCORE_CSV_LINES_SQL = f"""
WITH {_VALID_LINES}, {sql_scored(DEFAULT_MODEL_ID, 'TRUE', 'vlines', 'line_id')}
SELECT line_id, label, prediction FROM scored"""

CSV_CONFUSION_WITH_MODEL_SQL = f"""
WITH {_VALID_LINES}, {sql_scored(DEFAULT_MODEL_ID, 'TRUE', 'vlines', 'line_id')}
SELECT label, prediction, count(*) AS n FROM scored GROUP BY label, prediction"""

_KEPT = f"""
WITH {SQL_VALID_BEATS}, {sql_scored(None, SQL_IS_TEST)}, {_ALL_MODEL_CELLS}, {sql_scores('cells', 'model_id')},
info AS (SELECT DISTINCT model_id, family, strategy FROM beat_models WHERE strategy IN ('holdout', 'kfold')),
board AS (SELECT i.family, i.strategy, m.model_id, m.weighted_f1 FROM metric m JOIN info i USING (model_id)),
kept AS (
  SELECT * FROM board
  QUALIFY row_number() OVER (
    PARTITION BY family
    ORDER BY weighted_f1 DESC,
             CASE WHEN strategy = CASE family WHEN 'logistic' THEN 'holdout' ELSE 'kfold' END THEN 0 ELSE 1 END) = 1)"""

SELECT_STRATEGY_SQL = f"""{_KEPT}
SELECT family, strategy, model_id, weighted_f1 FROM kept"""

SELECT_FAMILY_SQL = f"""{_KEPT}
SELECT family, strategy, model_id, weighted_f1 FROM kept
ORDER BY weighted_f1 DESC, CASE family WHEN 'mlp' THEN 0 WHEN 'svm' THEN 1 ELSE 2 END
LIMIT 1"""

_PER_BEAT_SCORES = """
per_beat AS (
  SELECT o.beat_id, list(o.s ORDER BY o.unit) AS s, any_value(p.prediction) AS prediction
  FROM _out o JOIN _pred p USING (beat_id, model_id) GROUP BY o.beat_id)"""

_SOFTMAX = "list_transform(s, lambda x: exp(x - list_max(s)) / list_sum(list_transform(s, lambda y: exp(y - list_max(s)))))"

SCORE_LOGISTIC_PROBABILITIES_SQL = f"""
WITH {SQL_VALID_BEATS}, {sql_scored(DEFAULT_MODEL_ID, 'TRUE')}, {_PER_BEAT_SCORES}
SELECT beat_id, {_SOFTMAX} AS probability, prediction FROM per_beat"""

SCORE_SVM_MARGINS_SQL = f"""
WITH {SQL_VALID_BEATS}, {sql_scored(201, 'TRUE')}, {_PER_BEAT_SCORES}
SELECT beat_id, s AS margin, prediction FROM per_beat"""

SCORE_MLP_SQL = f"""
WITH {SQL_VALID_BEATS}, {sql_scored(301, 'TRUE')}, {_PER_BEAT_SCORES}
SELECT p.beat_id, h.h AS hidden, {_SOFTMAX} AS probability, p.prediction
FROM per_beat p JOIN _hidden h USING (beat_id)"""
