"""Scoring of linear and perceptron models held as layers of units.

A model is given as layers of units, each unit a bias and a weight list:

- Linear (logistic, one-vs-rest SVM): ``score_k = sum_i w_k[i] * x[i] + b_k``.
- Perceptron: ``h_j = sigmoid(sum_i w_j[i] * x[i] + b_j)`` for the hidden
  layer, then ``score_k = sum_j w_k[j] * h_j + b_k``.

Two engines compute the scores, both usable on batch and streaming
DataFrames (where MLlib's one-vs-rest model cannot run):

- ``numpy`` (default): an Arrow-batched pandas UDF that multiplies each
  batch of signals by the weight matrices. One call scores any number of
  models, and the closure carries only NumPy arrays.
- ``sql``: Spark's higher-order array functions (``transform`` over the
  units, ``zip_with`` and ``aggregate`` for each dot product) over one
  array-of-arrays literal per layer. This runs entirely in the JVM, but
  interpreted, so it is slower.

The prediction is the class with the highest score; on an exact tie the
smaller class wins.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Unit:
    bias: float
    weights: tuple[float, ...]


@dataclass(frozen=True)
class LayeredModel:
    """A classifier as dense layers: one layer for linear models, two for a
    perceptron with one sigmoid hidden layer."""

    family: str
    layers: tuple[tuple[Unit, ...], ...]

    @property
    def n_classes(self) -> int:
        return len(self.layers[-1])

    @property
    def width(self) -> int:
        return len(self.layers[0][0].weights)


def _double_sql(value: float) -> str:
    """Exact SQL literal of a double (shortest round-trip text)."""
    v = float(value)
    if math.isnan(v) or math.isinf(v):
        return f"CAST('{v}' AS DOUBLE)"
    return f"{v!r}D"


def _array_sql(values: Sequence[float]) -> str:
    return "array(" + ", ".join(_double_sql(v) for v in values) + ")"


def _layer_literal(units: Sequence[Unit]) -> tuple[Column, Column]:
    """A layer's weights as one array-of-arrays literal and its biases as one
    array literal, each built from a single SQL expression."""
    weights = F.expr("array(" + ", ".join(_array_sql(u.weights) for u in units) + ")")
    biases = F.expr(_array_sql([u.bias for u in units]))
    return weights, biases


def dot(inputs: Column, weights: Column) -> Column:
    """``sum_i weights[i] * inputs[i]`` evaluated left to right, in double."""
    products = F.zip_with(inputs, weights, lambda x, w: x.cast("double") * w)
    return F.aggregate(products, F.lit(0.0), lambda acc, p: acc + p)


def layer(inputs: Column, units: Sequence[Unit], activation=None) -> Column:
    """Array of ``dot(inputs, w_k) + b_k`` over a layer's units, optionally activated."""
    weights, biases = _layer_literal(units)
    pre = F.transform(F.arrays_zip(weights.alias("w"), biases.alias("b")), lambda u: dot(inputs, u["w"]) + u["b"])
    return pre if activation is None else F.transform(pre, activation)


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def hidden_values(signal: Column, model: LayeredModel) -> Column:
    """Sigmoid activations of a perceptron's hidden layer, as an array."""
    return layer(signal, model.layers[0], sigmoid)


def class_scores(signal: Column, model: LayeredModel, engine: str | None = None) -> Column:
    """Array of per-class scores (margins for linear models, output-layer
    pre-activations for a perceptron).

    ``engine`` is ``"numpy"`` (default: Arrow batches multiplied as dense
    matrices in the Python worker) or ``"sql"`` (Spark higher-order array
    functions, entirely in the JVM).
    """
    if (engine or DEFAULT_ENGINE) == "numpy":
        return numpy_scores([model])(signal)[0]
    inputs = signal
    for hidden in model.layers[:-1]:
        inputs = layer(inputs, hidden, sigmoid)
    return layer(inputs, model.layers[-1])


def output_scores(hidden: Column, model: LayeredModel) -> Column:
    """A perceptron's output-layer scores from its hidden activations."""
    return layer(hidden, model.layers[-1])


DEFAULT_ENGINE = "numpy"


def _matrices(model: LayeredModel):
    import numpy as np

    return [
        (np.array([u.weights for u in layer], dtype=np.float64), np.array([u.bias for u in layer], dtype=np.float64))
        for layer in model.layers
    ]


def _batch_scorer(all_layers):
    """A pandas UDF body scoring a batch of signals under several models.

    Built as a closure over plain NumPy arrays, so Python workers receive it by
    value and need no installed package. Each model's layers run as one dense
    matrix product per Arrow batch; hidden layers use the sigmoid.
    """

    def score_batch(signal):
        import numpy
        import pandas

        out = pandas.Series([None] * len(signal), dtype=object, index=signal.index)
        present = signal.notna().to_numpy()
        if not present.any():
            return out
        x = numpy.stack(signal[present].to_numpy()).astype(numpy.float64)
        per_model = []
        for layers in all_layers:
            h = x
            for j, (w, b) in enumerate(layers):
                z = h @ w.T + b
                with numpy.errstate(over="ignore"):
                    h = 1.0 / (1.0 + numpy.exp(-z)) if j < len(layers) - 1 else z
            per_model.append(h)
        rows = [[m[i] for m in per_model] for i in range(len(x))]
        out[present] = pandas.Series(rows, index=signal.index[present], dtype=object)
        return out

    return score_batch


def numpy_scores(models: Sequence[LayeredModel]):
    """A column function ``signal -> array<array<double>>``: for every row, the
    class scores under each of ``models``, in order."""
    body = _batch_scorer([_matrices(m) for m in models])
    return F.pandas_udf(body, "array<array<double>>")


def predicted_classes(models: Sequence[LayeredModel]):
    """A column function ``signal -> array<int>``: for every row without a null
    signal, the class that each of ``models`` predicts. Equal layers of any number of
    models cost one matrix product a batch."""
    all_layers = [_matrices(m) for m in models]

    def classes(signal):
        import numpy
        import pandas

        if signal.empty:
            return pandas.Series([], dtype=object)
        x = numpy.stack(signal.to_numpy()).astype(numpy.float64)
        first = x @ numpy.concatenate([layers[0][0] for layers in all_layers]).T
        found, at = [], 0
        for (weights, bias), *rest in all_layers:
            h = first[:, at : at + len(bias)] + bias
            at += len(bias)
            for w, b in rest:
                h = (1 + numpy.tanh(h / 2)) / 2 @ w.T + b
            found.append(h.argmax(1))
        return pandas.Series(list(numpy.stack(found, 1)))

    return F.pandas_udf(classes, "array<int>")


def argmax(scores: Column) -> Column:
    """Index of the largest score as a double; the first index on ties."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("double")


def softmax(scores: Column) -> Column:
    """Softmax of a score array, shifted by its maximum for stability."""
    top = F.array_max(scores)
    exps = F.transform(scores, lambda s: F.exp(s - top))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, e: acc + e)
    return F.transform(exps, lambda e: e / total)
