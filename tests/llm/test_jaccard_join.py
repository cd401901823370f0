import random
import re

import pytest
from beatflow.llm.graph import components
from beatflow.llm.jaccard_join import link_similar
from rows import documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(texts, n, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [(i, len(s), find(i)) for i, s in enumerate(sets)]


def near_copies(rng, vocabulary):
    """Chains and stars of edited texts that share passages and openings."""
    prose = lambda k: [rng.choice(vocabulary) for _ in range(k)]
    passage, texts = prose(25), [None, "", " \n", "one", "ONE", "one two", "One\tTwo", "É x", "é x"]
    for _ in range(12):
        base = prose(rng.randrange(20, 200))
        for _ in range(rng.randrange(1, 14)):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 8])):
                at = rng.randrange(len(copy))
                copy[at : at + 1] = rng.choice([[], [rng.choice(vocabulary)], prose(2)])
            texts.append(" ".join(copy))
            if rng.random() < 0.3:
                base = copy
        texts.append(" ".join(passage + prose(5)))
        texts.append(" ".join(passage + prose(60)))
    return texts


@pytest.mark.parametrize(("n", "percent", "seed"), [(3, 90, 1), (5, 80, 2)])
def test_equals_brute_force(spark, n, percent, seed):
    rng = random.Random(seed)
    texts = near_copies(rng, [f"w{i}" for i in range(400)])
    df = documents(spark, texts).selectExpr("*", "1 as size", "2 as token", "3 as id")
    rows = link_similar(df, n, percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == brute_force(texts, n, percent)


def test_repeated_and_missing_ids_and_empty_table(spark):
    text = "a b c d e f g h i j k"
    rows = link_similar(documents(spark, [text, text, text, "x y z", None], [7, 7, None, None, None])).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in rows) == [("7", "7"), ("7", "7"), ("None", "7"), ("None", "None"), ("None", "None")]
    assert link_similar(documents(spark, [])).count() == 0


def test_long_chain_is_one_component(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 400), (400, 500), (9, 9)]
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in rows} == {i: 0 for i in range(201)} | {400: 400, 500: 400}
