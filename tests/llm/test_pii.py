import hashlib
import re

from beatflow.llm import pii
from pyspark.sql import functions as F
from rows import documents

# All addresses and numbers are made up for the test.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None,
    "",
    "no data at all",
    "😀 mail a.b@c.de, x@y.zz_k@m.org; a@b.c.@d.e @x.y a@b",
    "ip 1.2.3.4.5.6.7.8 and 256.1.1.1, 0255.000.1.1 v1.2.3",
    "card 4539 5787 6362 1486, 4539578763621486 4539578763621487 4539-5787-6362-1486-12 0000000000000000",
    "call +1 (017) 555-7713 or +49 30 1234567. +1 2 +123456789012345678 +1+12345678",
    "x@" + "a." * 3000 + "b " + "9" * 40_000 + " " + "q" * 40_000 + " 1" + ".1" * 9000,
]


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else int("0246813579"[int(d)]) for i, d in enumerate(reversed(digits))) % 10 == 0


def brute_force(kind, text):
    for m in re.finditer(PLAIN[kind], text or ""):
        digits = re.sub("[^0-9]", "", m[0])
        right = {
            "email": lambda: True,
            "ip": lambda: all(int(part) <= 255 for part in m[0].split(".")),
            "card": lambda: 16 <= len(digits) <= 19 and luhn(digits),
            "phone": lambda: 8 <= len(digits) <= 15,
        }
        if right[kind]():
            yield m.start(), m.end()


def test_patterns_equal_plain_matching(spark):
    df = documents(spark, TEXTS)
    rows = df.select("doc_id", *[c.alias(k) for k, c in pii.pattern_spans(F.col("text")).items()]).collect()
    for row in rows:
        for kind in pii.KINDS:
            assert [(s.start, s.end) for s in row[kind] or []] == list(brute_force(kind, TEXTS[row.doc_id])), (row.doc_id, kind)


def test_agreeing_labelers_are_found_reliable():
    counts = {(1, 1, 1): 400, (0, 0, 0): 400, (1, 1, 0): 60, (0, 0, 1): 60, (1, 0, 1): 9, (0, 1, 0): 9}
    model = pii.estimate(counts)
    assert model.says[0][1][1] > model.says[2][1][1] > 0.5
    assert model.belief((1, 1, 0)) > 0.5 > model.belief((0, 0, 1))


def test_classifier_adds_loose_spellings(spark):
    known = ["write to ann.lee7@mail.example.com today", "call +1 (017) 555-7713 now", "from 10.20.30.40 again"] * 8
    noise = ["order 1234 5678 90 was sent", "version 7/33_4455/6677 is out"] * 8
    df = documents(spark, [*known, *noise, "mail: ann (at) example.org please", "phone (017) 555-7713", None]).selectExpr("*", "1 as email", "2 as added")
    model = pii.train(df)
    rows = {r.doc_id: r for r in pii.spans(df, model).collect()}
    added = {i: [(a.kind, a.span) for a in r.added or []] for i, r in rows.items()}
    assert added[40] == [("email", "ann (at) example.org")] and added[41] == [("phone", "(017) 555-7713")]
    assert not any(added[i] for i in [*range(40), 42])
    assert pii.train(documents(spark, ["nothing", None])) is None
    assert all(not r.added for r in pii.spans(df, None).collect())


def test_secrets_are_told_from_checksums(spark):
    run = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    texts = [f'the api token = "{run(i)}" is set' for i in range(30)] + [f"see commit {run(i)} for more" for i in range(30, 60)]
    df = documents(spark, texts)
    rows = {r.doc_id: r.added for r in pii.spans(df, pii.train(df)).collect()}
    assert all([(s.kind, s.span) for s in rows[i]] == [("secret", run(i))] for i in range(30))
    assert not any(rows[i] for i in range(30, 60))


def test_many_matches_in_one_text(spark):
    text = " ".join(f"user{i}@example.org" for i in range(20_000))
    df = documents(spark, [text, "write to ann (at) example.org"])
    row = pii.spans(df, pii.train(df)).where("doc_id = 0").first()
    assert [(s.start, s.end) for s in row.email] == list(brute_force("email", text)) and not row.added
