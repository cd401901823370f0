"""The three classifier families, their default grids, and fitted models in
layered form.

Single models come from MLlib estimators over a vector column; tuning runs, which
need many models of the same rows, train them together (``joint_training``). Either
way a fitted model becomes a
:class:`~beatflow.functions.scoring.LayeredModel`, so that batch and streaming
scoring use the same scorer as stored models do.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    OneVsRestModel,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatflow.functions.scoring import LayeredModel, Unit
from beatflow.operators.joint_training import Task

DEFAULT_SEED = 42
DEFAULT_HIDDEN = (8,)


@dataclass(frozen=True)
class GridAxis:
    """One tuned setting: its display name, MLlib parameter name and values."""

    name: str
    values: tuple


@dataclass(frozen=True)
class Family:
    """A model family and its tuning grid."""

    name: str
    axes: tuple[GridAxis, ...]

    def task(self, point: dict, held_round: int) -> Task:
        """The training behind a grid point, without its ``maxIter``.

        Points that provably end in the same model share a task: without a penalty
        its mix has no effect, and the perceptron's solver chooses its own steps."""
        reg_param = float(point.get("regParam", 0.0))
        return Task(self.name, held_round, reg_param, float(point.get("elasticNetParam", 0.0)) if reg_param else 0.0)

    def points(self) -> list[dict]:
        """Grid points in order, the last axis varying fastest."""
        pts: list[dict] = [{}]
        for axis in self.axes:
            pts = [{**p, axis.name: v} for p in pts for v in axis.values]
        return pts


def to_features(df: DataFrame, signal: str = "signal", label: str = "label") -> DataFrame:
    """Add MLlib's ``features`` vector and a double ``label``."""
    return df.withColumn("features", array_to_vector(F.col(signal))).withColumn("label", F.col(label).cast("double"))


# ---------------------------------------------------------------- estimators


def logistic(reg_param: float = 0.0, elastic_net_param: float = 0.0, max_iter: int = 100, tol: float = 1e-6) -> LogisticRegression:
    """Multinomial logistic regression with an intercept and standardised features."""
    return LogisticRegression(
        regParam=float(reg_param),
        elasticNetParam=float(elastic_net_param),
        maxIter=int(max_iter),
        tol=tol,
        family="multinomial",
        fitIntercept=True,
        standardization=True,
    )


def linear_svm(reg_param: float = 0.0, max_iter: int = 100) -> LinearSVC:
    """Binary hinge-loss classifier with an intercept and standardised features."""
    return LinearSVC(regParam=float(reg_param), maxIter=int(max_iter), fitIntercept=True, standardization=True)


class LayeredClassifier:
    """A fitted classifier held in layered form.

    ``transform`` appends ``prediction`` from the ``features`` vector with the
    shared scorer, so it behaves like an MLlib model in the tuners and also
    scores streams.
    """

    def __init__(self, layered: LayeredModel):
        self.layered = layered

    def transform(self, df: DataFrame) -> DataFrame:
        from pyspark.ml.functions import vector_to_array

        from beatflow.functions.scoring import argmax, class_scores

        with_scores = df.withColumn("_scores", class_scores(vector_to_array("features"), self.layered))
        return with_scores.withColumn("prediction", argmax(F.col("_scores"))).drop("_scores")


def mlp(width: int, n_classes: int, hidden: Sequence[int] = DEFAULT_HIDDEN, step_size: float = 0.03, max_iter: int = 100, seed: int = DEFAULT_SEED, solver: str = "l-bfgs") -> MultilayerPerceptronClassifier:
    """Feed-forward network: sigmoid hidden layers, softmax output, log loss."""
    return MultilayerPerceptronClassifier(
        layers=[int(width), *[int(h) for h in hidden], int(n_classes)],
        stepSize=float(step_size),
        maxIter=int(max_iter),
        seed=int(seed),
        solver=solver,
    )


# ---------------------------------------------------------------- families and grids


LOGISTIC = Family(
    "logistic",
    (GridAxis("regParam", (1.0, 0.0)), GridAxis("elasticNetParam", (1.0, 0.0)), GridAxis("maxIter", (100, 1000))),
)
SVM = Family("svm", (GridAxis("regParam", (1.0, 0.0)), GridAxis("maxIter", (100, 1000))))
MLP = Family("mlp", (GridAxis("stepSize", (1.0, 0.01)), GridAxis("maxIter", (100, 1000))))

FAMILIES = {family.name: family for family in (LOGISTIC, SVM, MLP)}


def params_text(point: dict) -> str:
    """``name=value`` pairs in grid order joined by commas."""
    return ",".join(f"{k}={float(v) if isinstance(v, float) else v}" for k, v in point.items())


# ---------------------------------------------------------------- fitted models as layers


def as_layers(model, family: str | None = None) -> LayeredModel:
    """Convert a fitted classifier to its layered form."""
    if isinstance(model, LayeredClassifier):
        return model.layered
    if isinstance(model, LogisticRegressionModel):
        w = model.coefficientMatrix.toArray()
        b = model.interceptVector.toArray()
        units = tuple(Unit(float(b[k]), tuple(float(x) for x in w[k])) for k in range(w.shape[0]))
        return LayeredModel(family or "logistic", (units,))
    if isinstance(model, OneVsRestModel):
        units = []
        for m in model.models:
            units.append(Unit(float(m.intercept), tuple(float(x) for x in m.coefficients.toArray())))
        return LayeredModel(family or "svm", (tuple(units),))
    if isinstance(model, LinearSVCModel):
        # Binary: class 1's margin is w.x + b, class 0's is its negation.
        w = tuple(float(x) for x in model.coefficients.toArray())
        b = float(model.intercept)
        return LayeredModel(family or "svm", ((Unit(-b, tuple(-x for x in w)), Unit(b, w)),))
    if isinstance(model, MultilayerPerceptronClassificationModel):
        sizes = list(model.getLayers())
        flat = model.weights.toArray()
        layers = []
        offset = 0
        for n_in, n_out in zip(sizes[:-1], sizes[1:]):
            # MLlib stores each affine layer as a column-major n_out x n_in
            # matrix followed by its n_out biases.
            wmat = flat[offset : offset + n_in * n_out].reshape((n_in, n_out))
            offset += n_in * n_out
            bias = flat[offset : offset + n_out]
            offset += n_out
            layers.append(tuple(Unit(float(bias[j]), tuple(float(x) for x in wmat[:, j])) for j in range(n_out)))
        return LayeredModel(family or "mlp", tuple(layers))
    raise TypeError(f"cannot convert {type(model).__name__}")
