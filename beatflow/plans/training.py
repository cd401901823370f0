"""Model fitting, tuning and selection jobs over the beat tables and the CSV export."""

from __future__ import annotations

import math

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from beatflow.functions.buckets import hash_bucket
from beatflow.functions.scoring import predicted_classes
from beatflow.operators import beats as B
from beatflow.operators import csv_lines as C
from beatflow.operators import metrics as M
from beatflow.operators.joint_training import Task, fit_together
from beatflow.operators.models import (
    FAMILIES,
    LayeredClassifier,
    linear_svm,
    logistic,
    mlp,
    params_text,
    to_features,
)
from beatflow.operators.selection import family_tie_rank, mark_strategy
from beatflow.operators.model_store import promote
from beatflow.operators.stored_models import load_model, unit_rows
from beatflow.operators.tuning import TuneResult, run_tuners
from beatflow.plans.common import DEFAULT_MODEL_ID, valid_beats_once
from beatflow.plans.quality import write_ingest
from beatflow.session import materialize, run_dir
from beatflow.sources.tables import BEAT_MODELS_SCHEMA, beat_csv_lines, beat_models

# Most bytes of one partition of a prepared training table. Iterative fits scan it
# hundreds of times, and each scan pays for every task it starts. So every core gets
# one partition, and two or more each only if a table outgrows this size.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
BYTES_PER_ROW_PER_SAMPLE = 8


# ---------------------------------------------------------------- prepared inputs


def _prepare(rows: DataFrame, key: str, keep: str | None = None, width: int = B.BEAT_WIDTH, extra: tuple[str, ...] = ()) -> DataFrame:
    """Features, role, fold and split columns, materialised and right-sized.

    ``key`` feeds the hash buckets; ``keep`` is the id column carried along
    (defaults to ``key``), along with ``extra`` columns.
    """
    k = F.col(key)
    keep = keep or key
    df = to_features(rows).select(
        keep,
        *extra,
        "label",
        "features",
        F.when(hash_bucket(k, "split", 100) >= B.TEST_BUCKET_FROM, "test").otherwise("train").alias("split"),
        F.when(hash_bucket(k, "valid", 100) >= B.VALIDATION_BUCKET_FROM, "validation").otherwise("fit").alias("role"),
        hash_bucket(k, "fold", B.N_FOLDS).alias("fold"),
    )
    df = materialize(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    parts = cores * max(1, math.ceil(df.count() * width * BYTES_PER_ROW_PER_SAMPLE / TARGET_PARTITION_BYTES / cores))
    # Rows always meet in the same order, so that sums over them, and thus the
    # models, are the same in every run.
    return df.repartition(parts, keep).sortWithinPartitions(keep).persist(StorageLevel.MEMORY_AND_DISK)


def prepared_beats(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    """Valid beats, each once, ready for training, with their split columns."""
    return _prepare(valid_beats_once(spark, root, "beat_id", "label", "signal", *extra), "beat_id", extra=extra)


def prepared_lines(spark: SparkSession, root: str, ingest_dir: str | None = None) -> DataFrame:
    """Valid CSV lines (repeats kept), keyed by the digest of their text so
    equal lines always fall on the same side of every split.

    With ``ingest_dir`` (a table written by :func:`write_ingest`) the valid
    partition is read back instead of parsing the lines again.
    """
    if ingest_dir is not None:
        lines = spark.read.parquet(ingest_dir).filter(F.col("outcome") == "valid")
    else:
        lines = C.valid_lines(beat_csv_lines(spark, root)).withColumn("line_digest", F.md5(F.col("line")))
    return _prepare(lines.select("line_id", "line_digest", "label", "signal"), "line_digest", keep="line_id")


def context(df: DataFrame) -> dict:
    """Width and class count taken from the data (classes = largest label + 1)."""
    top = df.agg(F.max("label")).collect()[0][0]
    return {"width": B.BEAT_WIDTH, "n_classes": int(top) + 1}


def _train(df):
    return df.filter(F.col("split") == "train")


def _test(df):
    return df.filter(F.col("split") == "test")


def _predictions(model, rows: DataFrame, key: str = "beat_id") -> DataFrame:
    return model.transform(rows).select(key, "label", "prediction")


# ---------------------------------------------------------------- single fits


def fit_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Default multinomial logistic regression (no penalty, 100 iterations)."""
    data = prepared_beats(spark, root)
    model = logistic(0.0, 0.0, 100).fit(_train(data))
    return _predictions(model, _test(data))


def heldout_confusion_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Which classes does a default logistic model confuse on held-out beats?"""
    return M.confusion_cells(fit_logistic(spark, root))


def fit_logistic_ridge(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the L2 point (regParam 1, elasticNetParam 0) at its optimum.

    One row per class and feature (-1 for the intercept); intercepts are
    shifted to sum to zero.
    """
    data = prepared_beats(spark, root)
    model = logistic(1.0, 0.0, max_iter=2000, tol=1e-12).fit(_train(data))
    w = model.coefficientMatrix.toArray()
    b = model.interceptVector.toArray()
    b = b - b.mean()
    rows = []
    for k in range(w.shape[0]):
        rows.append((k, -1, float(b[k])))
        rows.extend((k, j, float(w[k, j])) for j in range(w.shape[1]))
    schema = T.StructType(
        [T.StructField("label", T.IntegerType()), T.StructField("feature", T.IntegerType()), T.StructField("value", T.DoubleType())]
    )
    return spark.createDataFrame(rows, schema)


def fit_logistic_full_l1(spark: SparkSession, root: str) -> DataFrame:
    """The pure-L1 point (regParam 1, elasticNetParam 1): every weight is zero,
    so each test beat gets the majority training class and its share."""
    data = prepared_beats(spark, root)
    model = logistic(1.0, 1.0, max_iter=1000, tol=1e-12).fit(_train(data))
    out = model.transform(_test(data))
    p = vector_to_array("probability")
    return out.select("beat_id", "prediction", F.element_at(p, F.col("prediction").cast("int") + 1).alias("probability"))


def fit_linear_svm(spark: SparkSession, root: str, target: int = 2) -> DataFrame:
    """One binary linear SVM, ``target`` against the rest."""
    data = prepared_beats(spark, root).withColumn("truth", (F.col("label") == float(target)).cast("double"))
    model = linear_svm(0.0, 100).setLabelCol("truth").fit(_train(data))
    out = model.transform(_test(data))
    return out.select("beat_id", "truth", vector_to_array("rawPrediction")[1].alias("margin"), "prediction")


def _one_vs_rest(rows: DataFrame, n_classes: int) -> LayeredClassifier:
    task = Task("svm")
    return LayeredClassifier(fit_together(rows.withColumn("held", F.lit(0)), [task], [100], n_classes)[task, 100])


def fit_one_vs_rest(spark: SparkSession, root: str) -> DataFrame:
    """One-vs-rest linear SVM predicting by the largest margin."""
    data = prepared_beats(spark, root)
    return _predictions(_one_vs_rest(_train(data), context(data)["n_classes"]), _test(data))


def fit_mlp(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """187-8-5 perceptron (sizes from the data), 100 iterations, fixed seed."""
    data = prepared_beats(spark, root)
    ctx = context(data)
    model = mlp(ctx["width"], ctx["n_classes"], max_iter=100, seed=seed).fit(_train(data))
    return _predictions(model, _test(data))


def compare_families(spark: SparkSession, root: str) -> DataFrame:
    """The three families with default settings on the same rows."""
    data = prepared_beats(spark, root)
    ctx = context(data)
    train, test = _train(data), _test(data)
    fitted = {
        "logistic": logistic(0.0, 0.0, 100).fit(train),
        "svm": _one_vs_rest(train, ctx["n_classes"]),
        "mlp": mlp(ctx["width"], ctx["n_classes"], max_iter=100).fit(train),
    }
    scored = None
    for name, model in fitted.items():
        part = model.transform(test).select(F.lit(name).alias("family"), "label", "prediction")
        scored = part if scored is None else scored.unionByName(part)
    return M.scores(M.confusion_cells(scored, by=["family"]), by=["family"]).select("family", "n", "accuracy", "weighted_f1")


def crossvalidate_by_record(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy on unseen patients: predict every beat with a logistic model trained
    without any beat of its monitoring record.

    Records fall into five folds by hash. The five models are trained together."""
    data = prepared_beats(spark, root, "record_id").withColumn("fold", hash_bucket(F.col("record_id"), "record", B.N_FOLDS))
    tasks = [Task("logistic", fold) for fold in range(B.N_FOLDS)]
    masked = data.withColumn("held", F.pow(F.lit(2), "fold").cast("long"))
    models = fit_together(masked, tasks, [100], context(data)["n_classes"])
    classes = predicted_classes([models[task, 100] for task in tasks])(vector_to_array("features"))
    return data.select("beat_id", "record_id", "fold", "label", F.get(classes, F.col("fold")).cast("double").alias("prediction"))


def retrain_and_promote(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID, store: str | None = None) -> DataFrame:
    """Retrain a stored model on the labelled beats with its own settings, and go on with
    whichever of the two has the higher weighted F1 on the test beats; the stored one stays
    if they are equal.

    The winner becomes the served version in ``store`` (see ``model_store``). Returns its units."""
    stored_rows = beat_models(spark, root).where(F.col("model_id") == model_id)
    stored, (strategy, params) = load_model(stored_rows, model_id), stored_rows.select("strategy", "params").first()
    settings = {"maxIter": "100", **dict(pair.split("=") for pair in params.split(",") if pair)}
    task, limit = FAMILIES[stored.family].task(settings, 0), int(settings["maxIter"])
    data = prepared_beats(spark, root)
    rows = _train(data).withColumn("held", F.lit(0))
    retrained = fit_together(rows, [task], [limit], context(data)["n_classes"], hidden=len(stored.layers[0]))[task, limit]

    classes = predicted_classes([stored, retrained])(vector_to_array("features"))
    scored = _test(data).select("label", F.posexplode(classes).alias("model", "prediction"))
    f1 = {r.model: r.weighted_f1 for r in M.scores(M.confusion_cells(scored, ["model"]), ["model"]).collect()}
    stored_f1, new_f1 = f1.get(0), f1.get(1)
    source, winner = ("retrained", retrained) if f1 and new_f1 > stored_f1 else ("stored", stored)
    promote(spark, store or run_dir(spark, "served-models"), winner, model_id, strategy, params)
    units = [(source, layer, unit, bias, weights, stored_f1, new_f1) for *_, layer, unit, bias, weights in unit_rows(winner, model_id, strategy, params)]
    return spark.createDataFrame(units, "source string, layer int, unit int, bias double, weights array<double>, stored_f1 double, new_f1 double")


# ---------------------------------------------------------------- tuning


def _grid_columns(family: str) -> list[tuple[str, str, T.DataType]]:
    if family == "logistic":
        return [("reg_param", "regParam", T.DoubleType()), ("elastic_net_param", "elasticNetParam", T.DoubleType()), ("max_iter", "maxIter", T.IntegerType())]
    if family == "svm":
        return [("reg_param", "regParam", T.DoubleType()), ("max_iter", "maxIter", T.IntegerType())]
    return [("step_size", "stepSize", T.DoubleType()), ("max_iter", "maxIter", T.IntegerType())]


def _tuner_rows(spark: SparkSession, result: TuneResult) -> DataFrame:
    grid = _grid_columns(result.family)
    score_name = "validation_f1" if result.strategy == "holdout" else "mean_f1"
    fields = [T.StructField("point", T.IntegerType())]
    fields += [T.StructField(c, t) for c, _, t in grid]
    fields += [T.StructField(score_name, T.DoubleType()), T.StructField("is_best", T.BooleanType()), T.StructField("test_f1", T.DoubleType())]
    rows = []
    for t in result.trials:
        values = [float(t.params[p]) if isinstance(ty, T.DoubleType) else int(t.params[p]) for _, p, ty in grid]
        best = t.point == result.best
        rows.append((t.point, *values, t.score, best, result.test_f1 if best else None))
    return spark.createDataFrame(rows, T.StructType(fields))


def _tune_query(spark: SparkSession, root: str, family: str, strategy: str) -> DataFrame:
    return _tuner_rows(spark, _tune(prepared_beats(spark, root), [(family, strategy)])[family, strategy])


def tune_logistic_holdout(spark: SparkSession, root: str) -> DataFrame:
    return _tune_query(spark, root, "logistic", "holdout")


def tune_logistic_kfold(spark: SparkSession, root: str) -> DataFrame:
    return _tune_query(spark, root, "logistic", "kfold")


def tune_svm_holdout(spark: SparkSession, root: str) -> DataFrame:
    return _tune_query(spark, root, "svm", "holdout")


def tune_svm_kfold(spark: SparkSession, root: str) -> DataFrame:
    return _tune_query(spark, root, "svm", "kfold")


def tune_mlp_holdout(spark: SparkSession, root: str) -> DataFrame:
    return _tune_query(spark, root, "mlp", "holdout")


def tune_mlp_kfold(spark: SparkSession, root: str) -> DataFrame:
    return _tune_query(spark, root, "mlp", "kfold")


TUNERS = [(f, s) for f in ("logistic", "svm", "mlp") for s in ("holdout", "kfold")]


def _tune(data: DataFrame, tuners: list[tuple[str, str]]) -> dict[tuple[str, str], TuneResult]:
    return run_tuners(data, [(FAMILIES[f], s) for f, s in tuners], context(data)["n_classes"], B.N_FOLDS)


def tuning_report(spark: SparkSession, root: str) -> DataFrame:
    """Every trial of the six tuners with each tuner's choice and test score."""
    rows = []
    for (family, strategy), result in _tune(prepared_beats(spark, root), TUNERS).items():
        for t in result.trials:
            best = t.point == result.best
            rows.append((family, strategy, t.point, params_text(t.params), t.score, best, result.test_f1 if best else None))
    schema = "family string, strategy string, point int, params string, score double, is_best boolean, test_f1 double"
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- whole jobs


def _board(spark: SparkSession, results: dict[tuple[str, str], TuneResult]) -> DataFrame:
    """Test accuracy and F1 of each tuner's refit model, with chosen/winner flags."""
    rows = [(*tuner, result.test_accuracy, result.test_f1) for tuner, result in results.items()]
    board = spark.createDataFrame(rows, "family string, strategy string, accuracy double, weighted_f1 double")
    board = board.withColumn("chosen", mark_strategy(board))
    overall = Window.partitionBy(F.lit(0)).orderBy(F.col("chosen").desc(), F.col("weighted_f1").desc(), family_tie_rank(F.col("family")))
    return board.withColumn("winner", F.row_number().over(overall) == 1)


def save_final_model(spark: SparkSession, result: TuneResult, out_dir: str, model_id: int = 1) -> str:
    """Keep the final model for serving: its units as rows in the stored-model
    table layout, which every scoring job reads."""
    rows = unit_rows(result.model.layered, model_id, result.strategy, result.params_text())
    spark.createDataFrame(rows, BEAT_MODELS_SCHEMA).write.parquet(f"{out_dir}/beat_models.parquet")
    return out_dir


def train_and_select(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The whole batch job from the CSV export: tune six ways, pick, refit, keep."""
    board, _ = train_and_select_job(spark, root, out_dir)
    return board


def _select(spark: SparkSession, root: str, out_dir: str):
    """Tune six ways on the CSV export: the leaderboard, its winner, the rows."""
    write_ingest(beat_csv_lines(spark, root), f"{out_dir}/ingest")
    data = prepared_lines(spark, root, f"{out_dir}/ingest")
    board = _board(spark, _tune(data, TUNERS))
    board.write.parquet(f"{out_dir}/board")
    board = spark.read.parquet(f"{out_dir}/board").select("family", "strategy", "accuracy", "weighted_f1", "chosen", "winner")
    return board, tuple(board.where("winner").select("family", "strategy").first()), data


def _refit(data: DataFrame, winner: tuple[str, str]) -> TuneResult:
    """Run the winning tuner again, its search included, on all rows."""
    return _tune(data.withColumn("split", F.lit("train")), [winner])[winner]


def train_and_select_job(spark: SparkSession, root: str, out_dir: str | None = None):
    out_dir = out_dir or run_dir(spark, "train-and-select")
    board, winner, data = _select(spark, root, out_dir)
    save_final_model(spark, _refit(data, winner), f"{out_dir}/final")
    return board, f"{out_dir}/final"


def refit_full(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Re-run the winning tuner, search included, on all valid beats."""
    out_dir = out_dir or run_dir(spark, "refit-full")
    _, winner, _ = _select(spark, root, f"{out_dir}/select")
    data = prepared_beats(spark, root)
    result = _refit(data, winner)
    save_final_model(spark, result, f"{out_dir}/final")
    return _predictions(result.model, data).select(
        "*",
        F.lit(result.family).alias("family"),
        F.lit(result.strategy).alias("strategy"),
        F.lit(result.params_text()).alias("params"),
    )
