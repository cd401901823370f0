import random
import re

from beatflow.llm.decontamination import find_items
from rows import documents


def brute_force(docs, items, n=5, percent=80):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}

    found = {}
    for d, text in docs:
        for i, item in items:
            wanted = shingles(item)
            if wanted and 100 * len(wanted & shingles(text)) >= percent * len(wanted):
                found[d, i] = max(found.get((d, i), 0), len(wanted & shingles(text)) / len(wanted))
    return found


def test_equals_brute_force(spark):
    rng = random.Random(5)
    prose = lambda k: [rng.choice("alpha beta gamma delta eps zeta eta theta".split()) + str(rng.randrange(40)) for _ in range(k)]
    items = [(i, " ".join(prose(k))) for i, k in enumerate([5, 6, 12, 30, 31, 32, 60, 200])]
    items += [(20, "too short"), (21, None), (22, ""), (23, items[3][1].upper()), (24, "a a a a a a a a")]
    docs = []
    for _, text in items[:8]:
        for cut in (0, 1, 2, 5, 9):
            words = text.split()
            words[len(words) // 2 : len(words) // 2 + cut // 2] = prose(cut)
            docs.append(" \n".join(prose(rng.choice([0, 3, 900])) + words + prose(20)))
    docs += [None, "", "a a a a a", " ".join(t or "" for _, t in items)]
    rows = [*enumerate(docs), (3, docs[9]), (None, docs[0])]
    df = documents(spark, [t for _, t in rows], [i for i, _ in rows]).selectExpr("*", "1 as hash", "2 as id", "3 as item_id")
    got = find_items(df, spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 as doc_id")).collect()
    assert {(r.doc_id, r.item_id): r.containment for r in got} == brute_force(rows, items)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert find_items(documents(spark, ["a b c d e f"]), none).count() == 0 == find_items(documents(spark, []), one).count()
