"""Spelling groups of made-up words against a comparison of all pairs."""

import random
from collections import Counter

from pyspark.sql import functions as F

from beatflow.llm.spelling_variants import LONG, group_variants, vocabulary, words
from rows import documents


def _near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _brute(known):
    found = {}
    for word, n in known.items():
        near = sorted((-known[w], w) for w in known if _near(word, w))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        found[word] = form, n, len(near), form and known[form]
    roots = {}
    for word in known:
        root = word
        while found[root][0]:
            root = found[root][0]
        roots[word] = root
    return {(word, form, roots[word], *rest) for word, (form, *rest) in found.items()}


def test_groups_match_a_comparison_of_all_pairs(spark):
    draw = random.Random(11)
    known = {"".join(draw.choices("aabé÷", k=draw.randint(1, 6))): draw.randint(1, 300) for _ in range(500)}
    base = "".join(draw.choices("abc", k=LONG))
    for n, edited in enumerate([base[1:], base, base + "a", "b" + base, base[:90] + "x" + base[90:], base + "ab", base[:150] + "y" + base[151:] + "a"]):
        known[edited] = 3**n
    table = spark.createDataFrame(list(known.items()), "word string, n long")
    assert {tuple(r) for r in group_variants(table).collect()} == _brute(known)
    assert group_variants(table.limit(0)).count() == 0


def test_words_of_odd_texts(spark):
    texts = [None, "", "Éclair éclair ECLAIR eclair! eclair's", "x" * 100_000 + " eclair", "eclair"]
    found = words(documents(spark, texts, [1, 2, 3, None, 3]).withColumn("word", F.lit("clash")))
    assert {r.word: r.n for r in vocabulary(found, 5, 1).collect()} == Counter({"Éclair": 1, "éclair": 1, "eclair": 5, "x" * 100_000: 1})
