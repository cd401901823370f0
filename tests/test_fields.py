"""Line parsing and reject reasons on hand-made lines, at width 3."""

import math

import pytest
from pyspark.sql import functions as F

from beatflow.functions.fields import cast_fields, parsed_columns, signal_reject_reason

# Lines made up for the test; most are deliberately malformed.
LABELLED = [
    ("1.0e-01,2.5e-01,0,1", None),
    ("0.1, 0.25 ,0\t,2\r", None),
    ("0.1,0.25,0", "wrong_width"),
    ("0.1,0.25,0,1,1", "wrong_width"),
    ("", "wrong_width"),
    ("0.1,abc,0,1", "not_numeric"),
    ("0.1,,0,1", "not_numeric"),
    ("0.1,1.5f,0,1", "not_numeric"),
    ("c0,c1,c2,c3", "not_numeric"),
    ("0.1,NaN,0,1", "not_finite"),
    ("0.1,-Infinity,0,1", "not_finite"),
    ("-nan,0.25,0,1", "not_finite"),
    ("0.1,+nan,0,1", "not_finite"),
    ("0.1,-NAN,0,1", "not_finite"),
    ("0.1,1e50,0,1", "not_finite"),
    ("0.1,0.25,0,1.5", "bad_label"),
    ("0.1,0.25,0,-1", "bad_label"),
    ("0.1,0.25,0,5", "bad_label"),
    ("0.1,0.25,0,N", "bad_label"),
    ("0.1,0.25,0,", "bad_label"),
    ("0.1,0.25,0,NaN", "bad_label"),
    ("0.1,abc,0,N", "not_numeric"),
    ("3.0,+.5e1,-0,4.000000000000000000e+00", None),
]


@pytest.mark.parametrize("line,reason", LABELLED)
def test_labelled_reasons(spark, line, reason):
    row = spark.createDataFrame([(line,)], "line string").transform(parsed_columns, "line", 3, [0, 1, 2, 3, 4]).first()
    assert row.reject_reason == reason
    if reason is None:
        assert row.label is not None and len(row.signal) == 3
    else:
        assert row.label is None and row.signal is None


def test_unlabelled_width(spark):
    df = spark.createDataFrame([("1,2,3",), ("1,2,3,0",), ("1,2",), (" 1 ,2,3\n",)], "line string")
    got = [r.reject_reason for r in parsed_columns(df, "line", 3).collect()]
    assert got == [None, "wrong_width", "wrong_width", None]


def test_float32_rounding_and_specials(spark):
    df = spark.createDataFrame([("9.775171065493646617e-01,nan,-inf,3e39,abc,,0.5,-nan",)], "line string")
    vals = df.select(cast_fields(F.col("line")).alias("v")).first().v
    import numpy as np

    assert vals[0] == float(np.float32(0.9775171065493646617))
    assert math.isnan(vals[1])
    assert vals[2] == float("-inf") and vals[3] == float("inf")
    assert vals[4] is None and vals[5] is None and vals[6] == 0.5
    assert math.isnan(vals[7])


def test_typed_signal_reasons(spark):
    rows = [
        ([0.1, 0.2, 0.3], 1, None),
        (None, 1, "wrong_width"),
        ([0.1, 0.2], 1, "wrong_width"),
        ([0.1, None, 0.3], 1, "not_numeric"),
        ([0.1, float("nan"), 0.3], 1, "not_finite"),
        ([0.1, float("inf"), 0.3], 1, "not_finite"),
        ([0.1, 9.0, 0.3], None, "bad_label"),
        ([0.1, 9.0, 0.3], 7, "bad_label"),
        ([0.1, 9.0, 0.3], 4, None),
    ]
    df = spark.createDataFrame([(s, lab) for s, lab, _ in rows], "signal array<float>, label int")
    got = [r[0] for r in df.select(signal_reject_reason(F.col("signal"), F.col("label"), 3, [0, 1, 2, 3, 4])).collect()]
    assert got == [r for _, _, r in rows]
