"""Column-expression scoring against brute-force NumPy scoring and against
MLlib's own transform for fitted models of all three families."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from beatflow.functions.scoring import argmax, class_scores, hidden_values, softmax
from beatflow.operators.models import as_layers, logistic, mlp, to_features
from beatflow.operators.stored_models import load_models
from beatflow.sources.tables import beat_models
from conftest import data_root


def _numpy_predict(model, x):
    h = x
    for i, layer in enumerate(model.layers):
        w = np.array([u.weights for u in layer])
        b = np.array([u.bias for u in layer])
        z = w @ h + b
        h = 1 / (1 + np.exp(-z)) if i < len(model.layers) - 1 else z
    return int(np.argmax(h)), h


def test_stored_models_match_numpy(spark):
    root = data_root("sf0.01")
    models = load_models(beat_models(spark, root))
    # Random signals made up for the test.
    rng = np.random.default_rng(7)
    signals = [list(map(float, np.float32(rng.random(187) * 1.2))) for _ in range(25)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(signals)], "id int, signal array<float>")
    for mid, (_, _, model) in models.items():
        got = df.select("id", class_scores(F.col("signal"), model).alias("s")).select("id", "s", argmax(F.col("s")).alias("p")).collect()
        for r in got:
            pred, scores = _numpy_predict(model, np.array(signals[r.id], dtype=np.float64))
            assert r.p == pred, mid
            assert np.allclose(r.s, scores, rtol=1e-12, atol=1e-12)


def test_softmax_and_hidden(spark):
    root = data_root("sf0.01")
    model = load_models(beat_models(spark, root))[301][2]
    sig = [0.5] * 187
    scored = spark.createDataFrame([(sig,)], "signal array<float>").select(
        hidden_values(F.col("signal"), model).alias("h"), class_scores(F.col("signal"), model).alias("s")
    )
    r = scored.select("h", softmax(F.col("s")).alias("p")).first()
    assert len(r.h) == 8 and all(0 < v < 1 for v in r.h)
    assert sum(r.p) == pytest.approx(1.0)


@pytest.mark.parametrize("family", ["logistic", "mlp"])
def test_fitted_models_as_expressions(spark, family):
    from beatflow.plans.common import valid_beats_once
    from beatflow.plans.training import _train, prepared_beats

    data = prepared_beats(spark, data_root("sf0.01"))
    est = {"logistic": logistic(0.0, 0.0, 30), "mlp": mlp(187, 5, max_iter=30)}[family]
    model = est.fit(_train(data))
    layered = as_layers(model, family)
    beats = valid_beats_once(spark, data_root("sf0.01"), "beat_id", "label", "signal")
    ours = beats.select("beat_id", argmax(class_scores(F.col("signal"), layered)).alias("ours"))
    theirs = model.transform(to_features(beats)).select("beat_id", F.col("prediction").alias("theirs"))
    joined = ours.join(theirs, "beat_id")
    assert joined.count() > 0
    assert joined.filter(F.col("ours") != F.col("theirs")).count() == 0
