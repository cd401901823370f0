import re
from collections import Counter

import numpy as np
import pandas as pd
from beatflow.llm import quality_rules as rules
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from rows import documents


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "é", "a|", "#\n", "\n", " ", "\t", "😀", "\x85"]), max_size=60).map(" ".join))
def test_counts_equal_brute_force(text):
    assert rules._measure(text.encode())[:5] == brute_force(text)


def test_rules_find_planted_junk(spark):
    rng = np.random.default_rng(1)
    n = 900
    counts = pd.DataFrame({c: rng.integers(50, 100, n) for c in rules.COUNTS})
    counts["n_symbols"], junk = 0, np.zeros(n, bool)
    counts.loc[:99, "n_symbols"], junk[:100] = 60, True
    counts.loc[100:199, "n_marks"], junk[100:200] = 400, True
    learned = rules.learn(counts, junk)
    df = spark.createDataFrame(counts.assign(junk=junk)).select("junk", F.struct(*rules.COUNTS).alias("c"))
    assert df.where(rules.verdict(learned, F.col("c")) == F.col("junk")).count() == 0
    assert rules.learn(counts, np.zeros(n, bool)) == [] == rules.learn(counts[:0], junk[:0])


def test_odd_texts_and_labels(spark):
    df = documents(spark, [None, "", "a b c a b c", "x " * 100_000], [1, 1, None, 2])
    got = df.select(rules.statistics(F.col("text"))["n_repeat_words"].alias("n")).collect()
    assert [r.n for r in got] == [0, 0, 6, 100_000]
    labels = spark.createDataFrame([(1, 0), (2, 1), (None, 1), (3, None)], "doc_id long, quality int")
    counts, junk = rules.labelled_counts(df, labels)
    assert len(counts) == 3 and junk.sum() == 2
