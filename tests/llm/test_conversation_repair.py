"""Repairs of made-up conversations against a search through all edits."""

from functools import cache
from itertools import product

from beatflow.llm.conversation_repair import CODES, SYMBOLS, cheapest_edits, repair_conversations

PATTERN = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def _search(symbols):
    @cache
    def best(at, last, inserted):
        ways = [(0, "")] if at == len(symbols) and last in ("", "a") else []
        due = "a" if last == "u" else "u"
        if inserted < 3:
            cost, rest = best(at, due, inserted + 1)
            ways.append((cost + 2, "I" + rest))
        if at < len(symbols):
            cost, rest = best(at + 1, last, 0)
            ways.append((cost + 3, "D" + rest))
            if symbols[at]:
                initial, short = symbols[at]
                if (last, initial) in PATTERN:
                    cost, rest = best(at + 1, initial, 0)
                    ways.append((cost + short, "K" + rest))
                cost, rest = best(at + 1, due, 0)
                ways.append((cost + 2 + short, "R" + rest))
        return min(ways, default=(10**9, ""))

    return best(0, "", 0)


def test_edits_are_the_least_of_the_cheapest():
    for n in range(5):
        for symbols in product(SYMBOLS, repeat=n):
            assert cheapest_edits([CODES[s] for s in symbols])[:2] == _search(symbols)
    for seed in range(200):
        symbols = tuple(SYMBOLS[(seed * 7919 + i * i * 31 + i * seed) % 9] for i in range(5 + seed % 30))
        assert cheapest_edits([CODES[s] for s in symbols])[:2] == _search(symbols)


def test_conversations_with_every_fault(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 3, "user", "Because"), (2, 4, "assistant", " \t"),
        (3, None, None, None), (3, None, "user", "Alone."),
        (None, 5, "robot", "x." * 300_000),
    ]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, cost string")
    found = {r.conv_id: r for r in repair_conversations(table).collect()}
    faults = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert faults(found[1]) == (0, 0, 0, 0, 0, 0, "KKK")
    assert faults(found[2]) == (2, 1, 1, 1, 2, 9, "KDRD")
    assert [tuple(t) for t in found[2].repaired] == [("user", "Why?"), ("assistant", "Because")]
    assert faults(found[3]) == (0, 1, 0, 0, 1, 5, "DKI") and found[3].repaired[1].text == ""
    assert faults(found[None]) == (0, 0, 0, 0, 0, 3, "D") and found[None].repaired == []
    assert repair_conversations(table.limit(0)).count() == 0
