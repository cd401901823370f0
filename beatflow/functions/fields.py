"""Parsing of comma-separated numeric text into float32 samples.

The same rules serve the labelled CSV export (samples, then a label) and the
unlabelled monitor stream (samples only), so batch and streaming jobs classify
a line identically. Everything here is a Column expression built from Spark's
higher-order array functions, so parsing stays in the JVM and pipelines with
the scan and the scoring that follows.

Rules:

- fields are the texts between commas, with spaces, tabs, CR and LF removed
  around each one;
- a field is numeric if it is a decimal number with optional sign, fraction
  and exponent, or NaN / Inf / Infinity in any case with an optional sign;
- numeric fields are rounded to the nearest float32; NaN, infinities and
  magnitudes beyond float32 range are "not finite";
- the reject reason is the first that applies: ``wrong_width``,
  ``not_numeric``, ``not_finite`` and, for labelled lines, ``bad_label``
  (the last field is not a number equal to one of the class labels).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped around every field.
FIELD_WHITESPACE = " \t\r\n"

# A decimal number with optional sign, fraction and exponent, or a special
# floating-point literal (NaN, Inf, Infinity in any case, optional sign).
NUMERIC_FIELD_PATTERN = (
    r"^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"
)

# Reject reasons, in the order in which they are checked.
WRONG_WIDTH = "wrong_width"
NOT_NUMERIC = "not_numeric"
NOT_FINITE = "not_finite"
BAD_LABEL = "bad_label"

POS_INF = float("inf")
NEG_INF = float("-inf")


def split_fields(line: Column) -> Column:
    """The raw texts between commas, unchanged; a blank line gives one empty field."""
    return F.split(line, ",", -1)


def trim_field(field: Column) -> Column:
    return F.trim(field, F.lit(FIELD_WHITESPACE))


def is_numeric(text: Column) -> Column:
    """True when an already trimmed field is a number under the rules above."""
    return text.rlike(NUMERIC_FIELD_PATTERN)


def _float32(text: Column) -> Column:
    """Nearest float32 of a number's text. Spark's cast knows no signed ``nan`` in
    lower case and gives null; among numbers, that is the only such text."""
    return F.coalesce(text.try_cast("float"), F.lit(float("nan")).cast("float"))


def to_float32(text: Column) -> Column:
    """Nearest float32 of a trimmed numeric field; null for any other text.

    ``try_cast`` to float parses directly to float32 (correctly rounded) and
    turns out-of-range magnitudes into infinities.
    """
    return F.when(is_numeric(text), _float32(text))


def is_finite(value: Column) -> Column:
    return ~(F.isnan(value) | (value == F.lit(POS_INF)) | (value == F.lit(NEG_INF)))


def cast_fields(line: Column) -> Column:
    """Every field of a line as float32, in field order (null for non-numbers)."""
    return F.transform(split_fields(line), lambda f: to_float32(trim_field(f)))


def parsed_columns(df, line: str, width: int, labels: list[int] | None = None, keep: list[str] | None = None):
    """``df`` with ``signal``, ``label`` and ``reject_reason`` parsed from
    column ``line``, each line's fields parsed exactly once.

    Each stage (trimmed fields, float values, reason) is computed by a
    one-row generator, which Spark evaluates once per input row, so later
    expressions read its result instead of re-running the parse.
    """
    keep = list(df.columns) if keep is None else keep
    n_fields = width + (1 if labels is not None else 0)
    # Stage 1: trimmed fields, once.
    step = df.select(*keep, F.inline(F.array(F.struct(F.transform(split_fields(F.col(line)), trim_field).alias("_fields")))))
    fields = F.col("_fields")
    samples = F.slice(fields, 1, width)
    # Stage 2: float32 values, once.
    step = step.select(*keep, "_fields", F.inline(F.array(F.struct(F.transform(samples, _float32).alias("_values")))))
    values = F.col("_values")
    reason = (
        F.when(F.size(fields) != n_fields, F.lit(WRONG_WIDTH))
        .when(F.exists(samples, lambda f: ~is_numeric(f)), F.lit(NOT_NUMERIC))
        .when(F.exists(values, lambda v: ~is_finite(v)), F.lit(NOT_FINITE))
    )
    if labels is not None:
        label_text = F.try_element_at(fields, F.lit(n_fields))
        label_value = F.when(is_numeric(label_text), label_text.try_cast("double"))
        good_label = label_value.isin([float(v) for v in labels])
        reason = reason.when(~F.coalesce(good_label, F.lit(False)), F.lit(BAD_LABEL))
    else:
        label_value = F.lit(None).cast("double")
    reason = reason.otherwise(F.lit(None).cast("string"))
    # Stage 3: the reason, once; the outputs then only read it.
    step = step.select(
        *keep, "_values", F.inline(F.array(F.struct(label_value.alias("_label"), reason.alias("reject_reason"))))
    )
    valid = F.col("reject_reason").isNull()
    return step.select(
        *keep,
        F.when(valid, F.col("_label").cast("int")).alias("label"),
        F.when(valid, F.col("_values")).alias("signal"),
        "reject_reason",
    )


def signal_reject_reason(signal: Column, label: Column, width: int, labels: list[int]) -> Column:
    """Reject reason of an already typed beat (array of float32 plus int label).

    ``wrong_width`` (null or not exactly ``width`` elements), ``not_numeric``
    (a null element), ``not_finite`` (NaN or infinite element), ``bad_label``
    (null or not one of ``labels``); null for a valid beat.
    """
    return (
        F.when(signal.isNull() | (F.size(signal) != width), F.lit(WRONG_WIDTH))
        .when(F.exists(signal, lambda v: v.isNull()), F.lit(NOT_NUMERIC))
        .when(F.exists(signal, lambda v: ~is_finite(v)), F.lit(NOT_FINITE))
        .when(label.isNull() | ~label.isin(labels), F.lit(BAD_LABEL))
        .otherwise(F.lit(None).cast("string"))
    )
