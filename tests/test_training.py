"""Learning checks: pass marks, the pure-L1 point, the ridge optimum, tuner laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatflow.operators import metrics as M
from beatflow.operators.stored_models import load_model
from beatflow.plans import training as T
from beatflow.plans.common import valid_beats_once
from beatflow.plans.end_to_end import train_and_stream
from beatflow.operators import beats as B
from conftest import data_root


def _scores(df):
    return M.scores(M.confusion_cells(df)).first()


def test_logistic_pass_mark(spark):
    root = data_root("sf0.1")
    s = _scores(T.fit_logistic(spark, root))
    assert s.n >= 500 and s.accuracy >= 0.85 and s.weighted_f1 >= 0.83


def test_mlp_pass_mark_and_repeatable(spark):
    root = data_root("sf0.1")
    first = T.fit_mlp(spark, root)
    s = _scores(first)
    assert s.n >= 500 and s.accuracy >= 0.82 and s.weighted_f1 >= 0.80
    again = T.fit_mlp(spark, root)
    assert first.exceptAll(again).count() == 0


def test_one_vs_rest_pass_mark(spark):
    s = _scores(T.fit_one_vs_rest(spark, data_root("sf0.1")))
    assert s.n >= 500 and s.accuracy >= 0.85 and s.weighted_f1 >= 0.83


def test_families_compared_on_the_same_rows(spark):
    rows = T.compare_families(spark, data_root("sf0.01")).collect()
    assert {r.family for r in rows} == {"logistic", "svm", "mlp"} and len({r.n for r in rows}) == 1
    assert all(r.accuracy > 0.7 for r in rows)


def test_every_core_gets_as_many_partitions_as_the_others(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(200).select("id", F.lit(1).alias("label"), F.array(*map(F.lit, (0.5, 0.25))).alias("signal"))
    table_bytes = 200 * 2 * T.BYTES_PER_ROW_PER_SAMPLE
    for most, each in ((table_bytes, 1), (table_bytes / (1.5 * cores), 2)):
        monkeypatch.setattr(T, "TARGET_PARTITION_BYTES", most)
        prepared = T._prepare(rows, "id", width=2)
        assert prepared.rdd.getNumPartitions() == each * cores and prepared.count() == 200


def test_full_l1_is_intercept_only(spark):
    root = data_root("sf0.01")
    out = T.fit_logistic_full_l1(spark, root).collect()
    train = B.train_rows(valid_beats_once(spark, root, "beat_id", "label"))
    counts = sorted(((r["count"], r.label) for r in train.groupBy("label").count().collect()), key=lambda x: (-x[0], x[1]))
    n = sum(c for c, _ in counts)
    top, label = counts[0]
    assert {r.prediction for r in out} == {float(label)}
    assert all(abs(r.probability - top / n) < 1e-6 for r in out)


def test_ridge_is_stationary(spark):
    """The gradient of the stated objective vanishes at the returned point."""
    root = data_root("sf0.01")
    coef = T.fit_logistic_ridge(spark, root).collect()
    train = B.train_rows(valid_beats_once(spark, root, "beat_id", "label", "signal")).collect()
    x = np.array([r.signal for r in train], dtype=np.float64)
    y = np.array([r.label for r in train])
    k = 5
    w = np.zeros((k, x.shape[1]))
    b = np.zeros(k)
    for r in coef:
        if r.feature < 0:
            b[r.label] = r.value
        else:
            w[r.label, r.feature] = r.value
    assert abs(b.sum()) < 1e-9
    s = x.std(axis=0, ddof=1)
    z = x @ w.T + b
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    p[np.arange(len(y)), y] -= 1
    grad = p.T @ x / len(y) + w * s**2
    live = s > 0
    assert np.all(w[:, ~live] == 0)
    assert np.abs(grad[:, live] * np.maximum(s[live], 1e-12) ** -1 * s[live]).max() < 1e-5
    assert np.abs(p.sum(axis=0) / len(y)).max() < 1e-6


def test_mlp_holdout_laws(spark):
    rows = {r.point: r for r in T.tune_mlp_holdout(spark, data_root("sf0.01")).collect()}
    assert sum(r.is_best for r in rows.values()) == 1
    assert rows[0].validation_f1 == rows[2].validation_f1 and rows[1].validation_f1 == rows[3].validation_f1
    best = [r for r in rows.values() if r.is_best][0]
    assert best.test_f1 is not None and all(r.test_f1 is None for r in rows.values() if not r.is_best)
    assert best.validation_f1 == max(r.validation_f1 for r in rows.values())


def test_logistic_holdout_laws(spark):
    rows = {r.point: r for r in T.tune_logistic_holdout(spark, data_root("sf0.01")).collect()}
    assert len(rows) == 8 and sum(r.is_best for r in rows.values()) == 1
    assert rows[0].validation_f1 == rows[1].validation_f1
    assert rows[4].validation_f1 == rows[6].validation_f1 and rows[5].validation_f1 == rows[7].validation_f1


def test_linear_svm_pass_mark(spark):
    out = T.fit_linear_svm(spark, data_root("sf0.1")).collect()
    assert len(out) >= 500
    accuracy = sum(r.truth == r.prediction for r in out) / len(out)
    positives = [r for r in out if r.truth == 1.0]
    recall = sum(r.prediction == 1.0 for r in positives) / len(positives)
    assert accuracy >= 0.96 and recall >= 0.80
    assert all((r.margin > 0) == (r.prediction == 1.0) for r in out)


def test_report_holds_every_tuner_and_its_laws(spark):
    root = data_root("sf0.01")
    rows = T.tuning_report(spark, root).collect()
    assert len(rows) == 32
    for (family, strategy), points in {("logistic", "kfold"): 8, ("svm", "holdout"): 4, ("svm", "kfold"): 4, ("mlp", "kfold"): 4}.items():
        trials = [r for r in rows if (r.family, r.strategy) == (family, strategy)]
        best = [r for r in trials if r.is_best]
        assert [r.point for r in trials] == list(range(points)) and len(best) == 1
        assert best[0].point == [r.score for r in trials].index(max(r.score for r in trials)) and best[0].test_f1 > 0.8
        assert all(r.test_f1 is None for r in trials if not r.is_best)
    # A tuner that runs alone finds the same.
    alone = T.tune_svm_kfold(spark, root).collect()
    together = [r for r in rows if (r.family, r.strategy) == ("svm", "kfold")]
    assert [(r.mean_f1, r.is_best, r.test_f1) for r in alone] == [(r.score, r.is_best, r.test_f1) for r in together]


def test_winner_follows_the_board_and_is_refit_on_all_beats(spark, scratch):
    root = data_root("sf0.01")
    final = T.refit_full(spark, root, scratch).collect()
    board = spark.read.parquet(f"{scratch}/select/board").collect()
    chosen = [r for r in board if r.chosen]
    assert len(board) == 6 and len({r.family for r in chosen}) == len(chosen) == 3
    assert all(c.weighted_f1 == max(r.weighted_f1 for r in board if r.family == c.family) for c in chosen)
    (winner,) = [r for r in board if r.winner]
    assert winner.chosen and winner.weighted_f1 == max(r.weighted_f1 for r in board) >= 0.83
    assert {(r.family, r.strategy) for r in final} == {(winner.family, winner.strategy)}
    assert len(final) == valid_beats_once(spark, root, "beat_id").count()
    assert sum(r.label == r.prediction for r in final) >= 0.85 * len(final)


def test_select_then_stream_with_the_final_model(spark, scratch):
    root = data_root("sf0.001")
    out = train_and_stream(spark, root, scratch).collect()
    messages = spark.read.parquet(f"{root}/beat_stream.parquet").select("msg_id").distinct().count()
    assert len(out) == messages and all((r.prediction is None) != (r.reject_reason is None) for r in out)
    model = load_model(spark.read.parquet(f"{scratch}/train/final/beat_models.parquet"), 1)
    assert model.width == 187


def test_small_training_tables_use_every_core(spark):
    data = T.prepared_beats(spark, data_root("sf0.001"))
    assert data.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism > 1
