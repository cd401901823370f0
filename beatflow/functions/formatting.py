"""Writing beats back out as the headerless CSV export.

Each number is written from its double value in scientific notation with one
digit before the point and 18 after, correctly rounded, then ``e``, a sign
and two exponent digits (``9.775171065493646617e-01``). Java's formatter pads
with zeros beyond 17 significant digits instead of rounding the exact binary
value, so this one step is an Arrow-batched pandas UDF using Python's
correctly rounded ``%`` formatting.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# printf-style format of one exported number (one digit, point, 18 digits, exponent).
EXPORT_NUMBER_FORMAT = "%.18e"


def _line_formatter(number_format: str):
    """The per-batch formatter, built as a closure so that it is shipped to
    Python workers by value and needs no installed package there."""

    def beat_lines(signal: pd.Series, label: pd.Series) -> pd.Series:
        import numpy
        import pandas

        fmt = number_format
        out = []
        for arr, lab in zip(signal, label):
            values = numpy.asarray(arr, dtype=numpy.float64).tolist()
            out.append(",".join([*(fmt % v for v in values), fmt % float(lab)]))
        return pandas.Series(out, dtype=object)

    return beat_lines


def beat_line(signal: Column, label: Column) -> Column:
    """The CSV line of one valid beat: its samples, then its label."""
    return F.pandas_udf(_line_formatter(EXPORT_NUMBER_FORMAT), "string")(signal, label.cast("double"))
