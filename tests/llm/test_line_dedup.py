import random
from collections import defaultdict

from beatflow.llm.line_dedup import drop_common_lines
from rows import documents

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, least=20, docs=3):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= least and i is not None:
                holders[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < docs or i == max(holders[key(x)])]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_equals_brute_force(spark):
    rng = random.Random(3)
    pool = [f"Shared LINE number {n} of the site" for n in range(6)] + ["short", "", "É" * 20, "é" * 20, "ä" * 19, "x" * 5000]
    mixed = lambda line: rng.choice([line, line.upper() if line.isascii() else line, f"\t {line}\r"])
    texts = ["\n".join(mixed(rng.choice(pool)) if rng.random() < 0.5 else f"own line {rng.random()} here" for _ in range(rng.randrange(9))) for _ in range(60)]
    rows = list(enumerate([*texts, None, "", pool[0]])) + [(5, texts[5]), (5, pool[1]), (None, pool[0]), (None, texts[6])]
    df = documents(spark, [t for _, t in rows], [i for i, _ in rows]).selectExpr("*", "'mine' as key", "1 as keys", "2 as id", "3 as document")
    cleaned = drop_common_lines(df)
    assert cleaned.columns == [*df.columns, "line_counts"]
    got = cleaned.collect()
    assert sorted([(r.doc_id, r.text, r.line_counts.n_lines, r.line_counts.n_dropped) for r in got], key=str) == brute_force(rows)
    assert {(r["key"], r["keys"], r["id"], r["document"]) for r in got} == {("mine", 1, 2, 3)}


def test_empty_table(spark):
    assert drop_common_lines(documents(spark, [])).count() == 0
