import numpy as np
from beatflow.llm import ordinal_quality as quality
from pyspark.sql import functions as F
from rows import documents


def test_thresholds_are_ordered_and_grades_recovered():
    rng = np.random.default_rng(2)
    grades = rng.integers(0, 4, 1500)
    docs = [np.unique(np.append(rng.integers(10, 400, 8), g)) for g in grades]
    model = quality.fit(docs, grades)
    score = np.array([model.weights[d].sum() for d in docs])
    assert (np.diff(model.thresholds) > 0).all()
    assert (np.searchsorted(model.thresholds, score) == grades).mean() > 0.95


def test_grades_unseen_documents_and_odd_rows(spark):
    rng = np.random.default_rng(4)
    prose = lambda: " ".join(f"word{n}" for n in rng.integers(0, 300, 15))
    # The marker words are made up for the test.
    marks = ["vile ", "BUY!! ", ""]
    texts = [marks[i % 3] + prose() for i in range(600)]
    df = documents(spark, [*texts, None, "", "word1 " * 50_000]).selectExpr("*", "1 as grade", "2 as g")
    ratings = spark.createDataFrame([(i, i % 3) for i in range(400)] + [(None, 1), (5, None), (9999, 2)], "doc_id long, grade int")
    model = quality.train(df, ratings)
    rows = df.select("doc_id", quality.grade(F.col("text"), model).alias("out")).collect()
    fresh = [(r.doc_id % 3, r.out) for r in rows if 400 <= r.doc_id < 600]
    assert np.mean([round(out.expected) == grade for grade, out in fresh]) > 0.95
    assert all(0 <= r.out.tail <= 1 for r in rows) and len(rows) == 603
    assert quality.train(df, ratings.where("false")) is None
    assert df.select(quality.grade(F.col("text"), None)["expected"]).first()[0] is None
