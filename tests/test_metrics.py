"""Metrics, class order and the square matrix on a hand-made case."""

import pytest

from beatflow.operators import metrics as M

# (label, prediction) pairs made up for the test.
ROWS = [(0, 0), (0, 0), (0, 0), (0, 1), (1, 1), (1, 0), (2, 2), (2, 3)]


@pytest.fixture
def cells(spark):
    df = spark.createDataFrame([(float(a), float(b)) for a, b in ROWS], "label double, prediction double")
    return M.confusion_cells(df)


def test_scores(cells):
    r = M.scores(cells).first()
    assert r.n == 8
    assert r.accuracy == pytest.approx(0.625)
    assert r.weighted_f1 == pytest.approx((4 * 0.75 + 2 * 0.5 + 2 * (2 / 3)) / 8)


def test_per_class(cells):
    got = {r.label: r for r in M.per_class(cells).collect()}
    assert got[0.0].f1 == pytest.approx(0.75)
    assert got[1.0].f1 == pytest.approx(0.5)
    assert got[2.0].f1 == pytest.approx(2 / 3)
    assert got[3.0].support == 0 and got[3.0].recall is None and got[3.0].f1 == 0.0


def test_class_order_and_square(cells):
    order = [(r.rank, r.label, r.n) for r in M.class_order(cells).orderBy("rank").collect()]
    assert order == [(1, 0.0, 4), (2, 1.0, 2), (3, 2.0, 2), (4, 3.0, 0)]
    square = {r.label: r.counts for r in M.square_matrix(cells).collect()}
    assert square[0.0] == [3, 1, 0, 0]
    assert square[2.0] == [0, 0, 1, 1]
    assert square[3.0] == [0, 0, 0, 0]
    assert sum(sum(c) for c in square.values()) == 8


def test_equal_cells_give_identical_scores(spark):
    rows = [(m, float(a), float(b)) for m in (1, 2) for a, b in ROWS * 7]
    df = spark.createDataFrame(rows, "model_id int, label double, prediction double").repartition(5)
    s = {r.model_id: r.weighted_f1 for r in M.scores(M.confusion_cells(df, by=["model_id"]), by=["model_id"]).collect()}
    assert s[1] == s[2]
