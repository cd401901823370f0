"""Stored classifier weights and scoring with them.

``beat_models`` holds one row per unit: linear models have one layer with one
unit per class; a perceptron has a hidden layer (layer 1) and an output layer
(layer 2). A model is a handful of rows whatever the data size, so it is read
to the driver (with its size checked) and turned into a layered scorer that
every executor evaluates locally; no join with the data is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatflow.functions.scoring import LayeredModel, Unit, argmax, class_scores

# Upper bound on the rows one stored model may have; a model is read to the
# driver, so anything larger means the table is not what this job expects.
MAX_UNITS_PER_MODEL = 4096
MAX_MODELS = 1024


def load_model(models: DataFrame, model_id: int) -> LayeredModel:
    """Read one model's units (size-checked) and build its layered form."""
    rows = (
        models.filter(F.col("model_id") == F.lit(model_id))
        .select("family", "layer", "unit", "bias", "weights")
        .limit(MAX_UNITS_PER_MODEL + 1)
        .collect()
    )
    if not rows:
        raise ValueError(f"model {model_id} not found")
    if len(rows) > MAX_UNITS_PER_MODEL:
        raise ValueError(f"model {model_id} has more than {MAX_UNITS_PER_MODEL} units")
    return _layered(rows)


def load_models(models: DataFrame) -> dict[int, tuple[str, str, LayeredModel]]:
    """All models as ``{model_id: (family, strategy, model)}``, size-checked."""
    limit = MAX_UNITS_PER_MODEL * MAX_MODELS
    rows = (
        models.select("model_id", "family", "strategy", "layer", "unit", "bias", "weights")
        .limit(limit + 1)
        .collect()
    )
    if len(rows) > limit:
        raise ValueError("model table is larger than expected")
    by_id: dict[int, list] = {}
    for r in rows:
        by_id.setdefault(r["model_id"], []).append(r)
    return {
        mid: (rs[0]["family"], rs[0]["strategy"], _layered(rs)) for mid, rs in sorted(by_id.items())
    }


def _layered(rows) -> LayeredModel:
    family = rows[0]["family"]
    layers: dict[int, dict[int, Unit]] = {}
    seen = set()
    for r in rows:
        key = (r["layer"], r["unit"])
        if key in seen:  # copies of a unit row are identical
            continue
        seen.add(key)
        layers.setdefault(r["layer"], {})[r["unit"]] = Unit(float(r["bias"]), tuple(float(w) for w in r["weights"]))
    ordered = []
    for layer in sorted(layers):
        units = layers[layer]
        if sorted(units) != list(range(len(units))):
            raise ValueError(f"layer {layer} units are not 0..{len(units) - 1}")
        ordered.append(tuple(units[u] for u in range(len(units))))
    return LayeredModel(family, tuple(ordered))


def unit_rows(model: LayeredModel, model_id: int, strategy: str, params: str) -> list[tuple]:
    """A model as rows of the stored-model table."""
    return [
        (model_id, model.family, strategy, params, number, unit, u.bias, list(u.weights))
        for number, units in enumerate(model.layers, start=1)
        for unit, u in enumerate(units)
    ]


def score(df: DataFrame, model: LayeredModel, signal: str = "signal", keep_scores: bool = False) -> DataFrame:
    """Append ``prediction`` (double) and optionally ``scores`` to each row."""
    scores = class_scores(F.col(signal), model)
    out = df.withColumn("scores", scores).withColumn("prediction", argmax(F.col("scores")))
    return out if keep_scores else out.drop("scores")
