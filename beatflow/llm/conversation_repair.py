"""Cheapest repair of conversations whose turns are missing, repeated or mislabelled.

A sound conversation is empty, or alternates between user and assistant, starting with
the user and ending with the assistant, after at most one system turn. Each turn is kept,
given another role or deleted, and empty turns may be inserted; the edits of least cost are
found by dynamic programming over the four states of that pattern.

It runs by the method of the Four Russians. A turn is one of nine symbols, and of the
vectors of remaining costs only few differ by more than a constant. So tables hold, for
every such vector and every block of ``BLOCK`` symbols, the vector before the block
and the cost added. A conversation is read from its end, one lookup a block. To write down
the edits, each block is expanded backward from the vector at its end, and the walk forward
takes the first edit in alphabetical order that is on a cheapest way.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 4
DELETE, INSERT, RELABEL, CUT_SHORT = 3, 2, 2, 1

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
ENDS = (0, 3)
NEXT = (2, 2, 3, 2)  # by the user or assistant turn that is due
KEEPS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "": {}}
LABELS = {2: "user", 3: "assistant"}
# A turn to keep or not (by initial, and whether it is cut short); None must go.
SYMBOLS = [None, *[(initial, short) for initial in KEEPS for short in (False, True)]]
CODES = {symbol: code for code, symbol in enumerate(SYMBOLS)}

FAULTS = "blank long, duplicate long, truncated long, illegal long"


def _inserting(costs: list[int]) -> list[int]:
    """Remaining costs if turns may also be inserted first."""
    for _ in range(2):
        costs = [min(cost, INSERT + costs[NEXT[q]]) for q, cost in enumerate(costs)]
    return costs


def _before(symbol, after: tuple) -> list[int]:
    """Remaining costs by state before a turn, from those after it."""
    costs = [DELETE + cost for cost in after]
    if symbol:
        initial, short = symbol
        for q in range(4):
            to = KEEPS[initial].get(q)
            kept = after[to] if to is not None else np.inf
            costs[q] = min(costs[q], CUT_SHORT * short + min(kept, RELABEL + after[NEXT[q]]))
    return _inserting(costs)


class Tables:
    """Normalised cost vectors; for each vector and symbol, and for each vector and
    block of symbols, the vector before it and the cost added."""

    def __init__(self):
        end = tuple(_inserting([0 if q in ENDS else 10**6 for q in range(4)]))
        self.vectors, rows = [end], []
        for vector in self.vectors:  # grows until no new vector appears
            row = []
            for symbol in SYMBOLS:
                costs = _before(symbol, vector)
                least = min(costs)
                found = tuple(cost - least for cost in costs)
                if found not in self.vectors:
                    self.vectors.append(found)
                row.append((self.vectors.index(found), least))
            rows.append(row)
        self.one = rows
        single = np.array(rows)
        vector, cost = np.arange(len(rows))[:, None], np.zeros((len(rows), 1), int)
        for _ in range(BLOCK):  # put one more symbol in front of every block
            step = single[vector]
            cost = (cost[:, :, None] + step[..., 1]).transpose(0, 2, 1).reshape(len(rows), -1)
            vector = step[..., 0].transpose(0, 2, 1).reshape(len(rows), -1)
        self.block_vector, self.block_cost = vector.tolist(), cost.tolist()


tables = cache(Tables)


def cheapest_edits(codes: list[int]) -> tuple[int, str, list[int]]:
    """Cost and initials of the edits of a conversation, given by symbol codes, and the
    state after each edit."""
    t, base = tables(), len(SYMBOLS)
    at, vector, cost, ends = len(codes), 0, 0, []
    while at:
        size = BLOCK if at >= BLOCK else 1
        ends.append((at - size, at, vector, cost))
        if size == BLOCK:
            block = 0
            for code in codes[at - BLOCK : at]:
                block = block * base + code
            vector, cost = t.block_vector[vector][block], cost + t.block_cost[vector][block]
        else:
            vector, added = t.one[vector][codes[at - 1]]
            cost += added
        at -= size
    total, state, edits, states = cost + t.vectors[vector][0], 0, [], []

    def put(edit: str, to: int) -> None:
        edits.append(edit)
        states.append(to)

    for start, end, vector, cost in reversed(ends):
        left = [[cost + c for c in t.vectors[vector]]]
        for code in reversed(codes[start:end]):
            vector, added = t.one[vector][code]
            cost += added
            left.append([cost + c for c in t.vectors[vector]])
        for code in codes[start:end]:
            here, after = left.pop(), left[-1]
            while here[state] != DELETE + after[state] and here[state] == INSERT + here[NEXT[state]]:
                put("I", state := NEXT[state])
            initial, short = SYMBOLS[code] or (None, False)
            to = KEEPS.get(initial, {}).get(state)
            if here[state] == DELETE + after[state]:
                put("D", state)
            elif to is not None and here[state] == after[to] + CUT_SHORT * short:
                put("K", state := to)
            else:
                put("R", state := NEXT[state])
    while state not in ENDS:
        put("I", state := NEXT[state])
    return total, "".join(edits), states


def _repair(roles: list[str], texts: list[str]) -> tuple:
    counts, codes, seen = [0, 0, 0], [], set()
    for role, text in zip(roles, texts):
        trimmed = text.rstrip(" \t\n\v\f\r")
        fault = 0 if not trimmed else 1 if (role, text) in seen else 2 if trimmed[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            counts[fault] += 1
        initial = role[:1] if role[:1] in KEEPS else ""
        codes.append(CODES[None if fault in (0, 1) else (initial, fault == 2)])
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    cost, edits, states = cheapest_edits(codes)
    turns, repaired = iter(zip(roles, texts)), []
    for edit, state in zip(edits, states):
        role, text = (None, "") if edit == "I" else next(turns)
        if edit != "D":
            repaired.append({"role": role if edit == "K" else LABELS[state], "text": text})
    return (*counts, illegal, cost, edits, repaired)


def _repair_all(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
    columns = ["blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"]
    return pd.DataFrame([_repair(list(r), list(t)) for r, t in zip(roles, texts)], columns=columns)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its faults, the edits and the ``repaired`` turns.

    ``turns`` has ``conv_id, turn, role, text``, in the order of ``turn`` (nulls first, equal
    ones by role and text). ``gaps`` counts missing turn numbers. A turn's first fault counts:
    ``blank``, ``duplicate`` of an earlier one, or ``truncated`` (no ``.``, ``!`` or ``?``
    at its end). ``illegal`` counts neighbours whose roles do not follow each other.
    ``audit`` has a letter for each edit: Keep, Relabel, Delete, Insert. Null roles and texts
    count as a space, rows without ``conv_id`` as one conversation; other columns are ignored.

    A conversation is one training text, so its turns are brought together in one row."""
    space = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    rows = F.sort_array(F.collect_list(F.struct("turn", space("role"), space("text"))))
    whole = turns.groupBy("conv_id").agg(rows.alias("turns"), F.max("turn").alias("last"), F.min("turn").alias("first"))
    distinct = F.size(F.array_distinct(F.filter("turns.turn", lambda t: t.isNotNull())))
    repair = F.pandas_udf(_repair_all, f"{FAULTS}, cost long, audit string, repaired array<struct<role: string, text: string>>")
    found = whole.select("conv_id", F.coalesce(F.col("last") - F.col("first") + 1 - distinct, F.lit(0)).alias("gaps"), repair("turns.role", "turns.text").alias("found"))
    return found.select("conv_id", "gaps", "found.*")
