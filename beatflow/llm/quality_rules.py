"""Learned decision lists that tell clean documents from junk.

``statistics`` measures each whole text. ``learn`` runs sequential covering on
labelled statistics: it grows one conjunction of thresholds at a time on part of
the rows, prunes it on the rest, keeps it if it is precise there, and goes on with
the rows that no rule covers yet. ``verdict`` turns the rules into one ordered
Spark conditional expression, so a list can be read, reviewed and edited.

Null and empty texts have zero in every statistic.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatflow.llm.text import SPACE, slices, words

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_marks"]
_CONTINUATION = bytes(range(0x80, 0xC0))
_UPPER = bytes(range(65, 91))


def _repeated(found: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more in the text."""
    if len(found) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in found), np.int64, len(found))
    pairs = ids[:-1] * len(number) + ids[1:]
    if len(number) >= 1 << 20:  # renumbered, so that windows fit 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    twice = times[window] > 1
    inside = np.zeros(len(found), bool)
    for shift in range(3):
        inside[shift : shift + len(twice)] |= twice
    return int(inside.sum())


def _measure(text: bytes) -> tuple[int, ...]:
    found = words(text)
    count = lambda characters: len(text) - len(text.translate(None, characters))
    lines = [line for line in text.split(b"\n") if line.strip(SPACE)]
    return (
        len(found),
        len(text) - count(_CONTINUATION) - count(SPACE),
        count(b"#*$%&|<>"),
        len(lines) - len(set(lines)),
        _repeated(found),
        len(lines),
        count(_UPPER),
        count(b"0123456789"),
        count(b"!?"),
    )


def statistics(text: Column) -> Column:
    """Counts over a whole text: words and their characters, symbols
    (``#*$%&|<>``), lines equal to an earlier one, words inside repeated
    three-word windows, lines with a word, capitals, digits, and ``!?``."""

    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS))
    def counts(texts: pa.Array) -> pa.Array:
        rows = np.array([_measure(text or b"") for part in slices(texts) for text in part], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], COUNTS)

    return counts(text.cast("binary"))


#: What rules may test. Each is a share, so long and short texts compare.
FEATURES = {
    "symbols": ("n_symbols", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "word_length": ("word_chars", "n_words"),
    "capitals": ("n_upper", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "marks": ("n_marks", "n_words"),
}


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float


def features(counts: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({name: counts[a] / np.maximum(counts[b], 1) for name, (a, b) in FEATURES.items()})


def _covers(rule: list[Condition], x: pd.DataFrame) -> np.ndarray:
    hit = np.ones(len(x), bool)
    for feature, above, threshold in rule:
        hit &= (x[feature] > threshold if above else x[feature] <= threshold).to_numpy()
    return hit


def _cuts(values: np.ndarray, most: int = 32) -> np.ndarray:
    """Thresholds half-way between neighbouring values, at quantiles."""
    distinct = np.unique(values)
    at = np.unique(np.searchsorted(distinct, np.quantile(values, np.linspace(0, 1, most + 1)[:-1], method="lower")))
    at = at[at < len(distinct) - 1]
    return (distinct[at] + distinct[at + 1]) / 2


def _grow(x: pd.DataFrame, junk: np.ndarray, longest: int) -> list[Condition]:
    """Adds the condition of greatest information gain until only junk is
    covered."""
    rule: list[Condition] = []
    covered = np.ones(len(x), bool)
    while len(rule) < longest and (covered & ~junk).any():
        good, bad = (covered & junk).sum(), (covered & ~junk).sum()
        before, best = np.log2(good / (good + bad)), (0.0, None)
        for feature in x.columns:
            values = x[feature].to_numpy()
            for threshold in _cuts(values[covered]):
                for above in (True, False):
                    hit = covered & ((values > threshold) == above)
                    p = (hit & junk).sum()
                    if p and (gain := p * (np.log2(p / hit.sum()) - before)) > best[0] + 1e-9:
                        best = gain, Condition(feature, above, float(threshold))
        if best[1] is None:
            break
        rule.append(best[1])
        covered &= _covers(rule[-1:], x)
    return rule


def learn(
    counts: pd.DataFrame, junk: np.ndarray, precision: float = 0.97, least: int = 5, longest: int = 4, most_rules: int = 12
) -> list[list[Condition]]:
    """Ordered rules for junk. A rule stays if at least ``least`` of the rows
    that pruned it are covered and ``precision`` of these are junk. Fewer rules,
    or none, come from few or one-sided labels."""
    x, junk = features(counts), np.asarray(junk, bool)
    prune = np.arange(len(x)) % 3 == 2
    left, rules = np.ones(len(x), bool), []
    while len(rules) < most_rules and (left & junk & ~prune).any():
        grown = _grow(x[left & ~prune], junk[left & ~prune], longest)
        rest, rest_junk = x[left & prune], junk[left & prune]

        def worth(size: int) -> float:
            hit = _covers(grown[:size], rest)
            p, n = (hit & rest_junk).sum(), (hit & ~rest_junk).sum()
            return (p - n) / max(p + n, 1)

        if not grown:
            break
        rule = grown[: max(range(1, len(grown) + 1), key=lambda size: (worth(size), -size))]
        hit = _covers(rule, rest)
        if hit.sum() < least or rest_junk[hit].mean() < precision:
            break
        tightest = {(c.feature, c.above): c for c in sorted(rule, key=lambda c: c.threshold if c.above else -c.threshold)}
        rules.append(list(tightest.values()))
        left &= ~_covers(rule, x)
    return rules


def verdict(rules: list[list[Condition]], counts: Column) -> Column:
    """True to keep. The first rule that holds decides, else the row stays."""
    share = {name: counts[a] / F.greatest(counts[b], F.lit(1)) for name, (a, b) in FEATURES.items()}
    kept = F.lit(True)
    for rule in reversed(rules):
        holds = F.lit(True)
        for feature, above, threshold in rule:
            holds &= share[feature] > threshold if above else share[feature] <= threshold
        kept = F.when(holds, F.lit(False)).otherwise(kept)
    return kept


def labelled_counts(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> tuple[pd.DataFrame, np.ndarray]:
    """Statistics and junk marks of at most ``most`` labelled documents, those
    of least hashed id. Rules are fitted on this sample alone."""
    sample = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(most)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), F.col("doc_id") == F.col("id"))
        .select("id", "quality", statistics(F.col("text")).alias("counts"))
        .select("id", "quality", "counts.*")
        .toPandas()
        .sort_values(["id", *COUNTS], ignore_index=True)
    )
    return rows[COUNTS], (rows["quality"] == 0).to_numpy()
