"""Episodes that cross the cuts between tasks, and promotion of retrained models."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from beatflow.operators import metrics as M
from beatflow.operators.model_store import latest_version, load_served
from beatflow.operators.stored_models import load_model, score
from beatflow.plans import monitoring
from beatflow.plans import training as T
from beatflow.plans.common import valid_beats_once
from beatflow.operators import beats as B
from beatflow.sources.tables import beat_models
from conftest import data_root


def test_episodes_across_tasks(spark, monkeypatch):
    draw = random.Random(3)
    # Made-up monitors: a busy one, one that is always ectopic, one that never is.
    kinds = {"busy": [draw.random() < 0.6 for _ in range(3000)], "always": [True] * 900, "never": [False] * 50, "once": [True]}
    rows = [(ch, i // 2, i, 2.0 if e else 0.0) for ch, flags in kinds.items() for i, e in enumerate(flags)]
    draw.shuffle(rows)
    beats = spark.createDataFrame(rows, "channel string, sent_at long, msg_id long, prediction double")
    monkeypatch.setattr(monitoring, "classified_messages", lambda *_: beats)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        found = {r.channel: tuple(r)[1:] for r in monitoring.ectopy_report(spark, "").collect()}
        parts = monitoring.stretches(beats.withColumn("ectopic", F.lit(True)), ["sent_at", "msg_id"]).where("channel = 'busy'").count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts > 3
    for channel, flags in kinds.items():
        lengths = [len(list(run)) for ectopic, run in groupby(flags) if ectopic]
        want = (len(flags), sum(flags), lengths.count(1), lengths.count(2), sum(n > 2 for n in lengths), max(lengths, default=0))
        assert found[channel] == want


def test_unseen_patients(spark):
    rows = T.crossvalidate_by_record(spark, data_root("sf0.1"))
    scores = M.scores(M.confusion_cells(rows)).first()
    assert scores.n == valid_beats_once(spark, data_root("sf0.1"), "beat_id").count()
    assert scores.accuracy >= 0.85 and scores.weighted_f1 >= 0.83
    assert rows.groupBy("record_id").agg(F.count_distinct("fold").alias("n")).where("n > 1").count() == 0


@pytest.mark.parametrize("model_id", [101, 202, 301, 901])
def test_better_model_is_served(spark, scratch, model_id):
    root = data_root("sf0.01")
    units = T.retrain_and_promote(spark, root, model_id, f"{scratch}/store").collect()
    assert len({(r.source, r.stored_f1, r.new_f1) for r in units}) == 1
    best = max(units[0].stored_f1, units[0].new_f1)
    assert units[0].source == ("retrained" if units[0].new_f1 > units[0].stored_f1 else "stored")
    served = load_served(spark, f"{scratch}/store", model_id)
    assert [(u.bias, list(u.weights)) for layer in served.layers for u in layer] == [(r.bias, r.weights) for r in units]
    if units[0].source == "stored":
        assert served == load_model(beat_models(spark, root), model_id)
    test = B.test_rows(valid_beats_once(spark, root, "beat_id", "label", "signal"))
    assert M.scores(M.confusion_cells(score(test, served))).first().weighted_f1 == pytest.approx(best)
    T.promote(spark, f"{scratch}/store", served, model_id, "fixed", "")
    assert latest_version(spark, f"{scratch}/store") == 2
