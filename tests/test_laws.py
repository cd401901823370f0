"""Laws the evaluation jobs promise over the stored models."""

import pytest

from beatflow.plans import evaluation as E
from conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_leaderboard_laws(spark, scale):
    root = data_root(scale)
    board = {r.model_id: r for r in E.evaluate_models(spark, root).collect()}
    assert board[101].weighted_f1 == board[102].weighted_f1 and board[101].accuracy == board[102].accuracy
    assert board[301].weighted_f1 == board[302].weighted_f1
    counts = {r.label: r.n for r in E.class_counts(spark, root).collect()}
    assert board[901].accuracy == pytest.approx(counts.get(0.0, 0) / sum(counts.values()))
    kept = {r.family: r.model_id for r in E.select_strategy(spark, root).collect()}
    assert kept["logistic"] == 101 and kept["mlp"] == 302
    winner = E.select_family(spark, root).collect()
    assert len(winner) == 1 and winner[0].model_id in kept.values()


def test_per_class_and_record_laws(spark):
    root = data_root("sf0.01")
    f1 = E.weighted_f1(spark, root).first()
    per = E.per_class_f1(spark, root).collect()
    n = sum(r.support for r in per)
    assert n == f1.n
    assert sum(r.support * r.f1 for r in per if r.support > 0) / n == pytest.approx(f1.weighted_f1)
    acc = E.accuracy(spark, root).first()
    rec = E.accuracy_by_record(spark, root).collect()
    assert sum(r.correct for r in rec) / sum(r.n for r in rec) == pytest.approx(acc.accuracy)
    cells = E.confusion_matrix(spark, root).collect()
    wrong = E.misclassified_beats(spark, root).count()
    assert wrong == f1.n - sum(c.n for c in cells if c.label == c.prediction)


def test_kfold_mean_is_mean_of_folds(spark):
    for r in E.kfold_model_scores(spark, data_root("sf0.01")).collect():
        present = [x for x in r.fold_f1 if x is not None]
        assert len(r.fold_f1) == 5 and r.mean_f1 == pytest.approx(sum(present) / len(present))
