"""Hash splits: equal to hashlib, disjoint, complete and independent of partitioning."""

import hashlib

from pyspark.sql import functions as F

from beatflow.operators import beats as B
from beatflow.plans.evaluation import assign_folds, split_train_test, split_validation
from conftest import data_root


def _bucket(salt, key, mod):
    return int(hashlib.md5(f"{salt}:{key}".encode()).hexdigest()[:8], 16) % mod


def test_buckets_equal_hashlib(spark):
    keys = [0, 1, 42, 123456789012, -5]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = df.select("k", B.split_bucket(F.col("k")).alias("s"), B.fold_of(F.col("k")).alias("f")).collect()
    for r in got:
        assert r.s == _bucket("split", r.k, 100)
        assert r.f == _bucket("fold", r.k, 5)


def test_splits_disjoint_complete_stable(spark):
    root = data_root("sf0.01")
    s = split_train_test(spark, root)
    n = s.count()
    assert s.select("beat_id").distinct().count() == n
    assert s.filter("split = 'train'").count() + s.filter("split = 'test'").count() == n
    again = split_train_test(spark, root).repartition(7)
    assert s.exceptAll(again).count() == 0
    v = split_validation(spark, root)
    f = assign_folds(spark, root)
    train = s.filter("split = 'train'").select("beat_id")
    assert v.select("beat_id").exceptAll(train).count() == 0 and v.count() == train.count()
    assert f.count() == train.count() and set(r.fold for r in f.select("fold").distinct().collect()) <= {0, 1, 2, 3, 4}
