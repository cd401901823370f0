"""Graded document quality by ordinal cumulative-link regression.

A document has one score, the sum of the weights of its hashed text features. Ordered
thresholds cut the score into grades: P(grade > k) = sigmoid(score - threshold k). All
grades share the weights, so few ratings of one grade still learn from the others. The
model gives an expected grade to rank by and a tail probability to select by.

Features are the presence of each word without its marks, the shape of each word
(capitals, small letters, digits, marks), and the share of words that repeat the one
before, in steps. Fitting takes a bounded sample of rated documents; scoring reads
whole texts.

Null and empty texts have no features: the thresholds alone grade them. Without
ratings the expected grade is null.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatflow.llm.text import slices

BITS = 20
CACHED_WORDS = 400_000
_MARKS = re.compile(rb"[^0-9A-Za-z\x80-\xff]+")
_SHAPES = ((re.compile(rb"[a-z\x80-\xff]+"), b"a"), (re.compile(rb"[A-Z]{2,}"), b"AA"), (re.compile(rb"[0-9]+"), b"9"))


class Model(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


class _Features(dict):
    """The features of each word: itself and its shape."""

    def __missing__(self, word: bytes) -> tuple[int, int]:
        shape = word
        for pattern, sign in _SHAPES:
            shape = pattern.sub(sign, shape)
        slot = lambda kind, value: xxhash.xxh3_64_intdigest(kind + value) & ((1 << BITS) - 1)
        self[word] = found = slot(b"word ", _MARKS.sub(b"", word.lower())), slot(b"shape ", shape)
        return found


def features(text: bytes, known: dict[bytes, tuple[int, int]]) -> np.ndarray:
    """Sorted feature numbers of a text."""
    words = text.split()
    if not words:
        return np.zeros(0, np.int64)
    repeats = sum(map(bytes.__eq__, words[1:], words)) * 10 // len(words)
    slots = {slot for word in set(words) for slot in known[word]}
    slots.update(xxhash.xxh3_64_intdigest(b"repeats %d" % step) & ((1 << BITS) - 1) for step in range(1, repeats + 1))
    return np.array(sorted(slots), np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit(documents: list[np.ndarray], grades: np.ndarray, steps: int = 200, ridge: float = 1e-3, least: int = 8) -> Model:
    """Maximum likelihood with a small ridge, by full-batch Adam. Grades are 0, 1,
    2 and so on. Features of fewer than ``least`` documents keep weight 0: they would
    only recall those documents."""
    sizes = np.fromiter(map(len, documents), np.int64, len(documents))
    slots, rows = np.concatenate([*documents, np.zeros(0, np.int64)]), np.repeat(np.arange(len(documents)), sizes)
    used, column, held = np.unique(slots, return_inverse=True, return_counts=True)
    many = held >= least
    keep = many[column]
    column, rows, used = (np.cumsum(many) - 1)[column[keep]], rows[keep], used[many]
    top = int(grades.max())
    above = np.array([(grades > k).mean() for k in range(top)]).clip(1e-3, 1 - 1e-3)
    # Cuts are the first threshold and the logarithms of the gaps above it.
    start = np.log((1 - above) / above)
    values = np.concatenate([np.zeros(len(used)), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    mean, square, w = np.zeros_like(values), np.zeros_like(values), len(used)
    cuts = lambda v: np.cumsum(np.append(v[w], np.exp(v[w + 1 :])))
    at = np.arange(len(grades))
    for step in range(1, steps + 1):
        score = np.bincount(rows, values[column], len(grades))
        inside = np.hstack([np.zeros((len(at), 1)), _sigmoid(cuts(values) - score[:, None]), np.ones((len(at), 1))])
        low, high = inside[at, grades], inside[at, grades + 1]
        slope = np.zeros((len(at), top + 2))
        chance = np.maximum(high - low, 1e-9)
        slope[at, grades + 1] += high * (1 - high) / chance
        slope[at, grades] -= low * (1 - low) / chance
        by_cut = slope[:, 1 : top + 1].sum(0)
        by_cut = np.cumsum(by_cut[::-1])[::-1] * np.append(1, np.exp(values[w + 1 :]))
        gradient = np.concatenate([np.bincount(column, (high + low - 1)[rows], w), by_cut]) / len(grades)
        gradient[:w] -= ridge * values[:w]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values = values + 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(1 << BITS, np.float32)
    weights[used] = values[:w]
    return Model(weights, cuts(values))


def train(docs: DataFrame, ratings: DataFrame, most: int = 10_000) -> Model | None:
    """A model of ``ratings`` (``doc_id``, ``grade``), fitted on at most ``most``
    rated documents, those of least hashed id."""
    sample = (
        ratings.where("doc_id is not null and grade is not null")
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.min("grade").cast("int").alias("grade"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(most)
    )

    @F.arrow_udf("array<long>")
    def read(texts: pa.Array) -> pa.Array:
        known = _Features()
        return pa.array([features(text or b"", known) for part in slices(texts) for text in part], pa.list_(pa.int64()))

    texts = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("id"))
    rated = texts.select("id", "grade", read(F.col("text").cast("binary")).alias("features"))
    rows = rated.toArrow().to_pandas().sort_values(["id", "grade"], kind="stable")
    if rows.empty or rows["grade"].max() < 1:
        return None
    return fit(list(rows["features"]), rows["grade"].to_numpy())


def grade(text: Column, model: Model | None) -> Column:
    """``expected``, the mean grade, and ``tail``, the chance of the top grade."""
    if model is None:
        return F.struct(F.lit(None).cast("double").alias("expected"), F.lit(None).cast("double").alias("tail"))

    @F.arrow_udf("expected double, tail double")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _Features()
        for batch in batches:
            scores = []
            for part in slices(batch):
                if len(known) > CACHED_WORDS:
                    known.clear()
                scores += [float(model.weights[features(text or b"", known)].sum()) for text in part]
            above = _sigmoid(np.array(scores).reshape(-1, 1) - model.thresholds)
            yield pa.StructArray.from_arrays([pa.array(above.sum(1)), pa.array(above[:, -1])], ["expected", "tail"])

    return judge(text.cast("binary"))
