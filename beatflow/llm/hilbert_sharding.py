"""Shards cut along a Hilbert curve over document metadata.

Each metadata column is quantised at its own quantiles, the cells are ordered by
their index on a Hilbert curve, and the ordered rows are cut into runs of equal
count. Neighbours on the curve are near each other in every column, so a shard
covers a small box of the metadata and file statistics can skip it whichever
column a reader filters on.

The sort is a range partitioning over the curve index with the text hash and the
id behind it, so a cell that holds a third of all rows spreads over many tasks.
The sorted keys, without texts, are written to the checkpoint folder; the driver
only sees one row count per partition. Equal texts in a cell lie side by side.

Null metadata sorts first. Null texts have size 16 and hash 0. An empty table has
no shards.
"""

from __future__ import annotations

import itertools
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatflow.session import shared_dir

BITS = 5
_ROW_BITS = 33  # of monotonically_increasing_id: the row's place in its partition


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Index on the curve of each row of cell coordinates (Skilling 2004:
    undo the excess work of each bit, Gray-encode, interleave)."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            high = (x[i] >> bit & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    index = np.zeros_like(flip)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | (axis >> bit & 1)
    return index


def _ordered_number(column: Column, skip: int) -> Column:
    """The six bytes after the first ``skip`` characters as a number, which
    keeps the order of strings."""
    digits = F.substring(F.rpad(F.hex(F.substring(column, skip + 1, 6)), 12, "0"), 1, 12)
    return F.conv(digits, 16, 10).cast("double")


def _numbers(docs: DataFrame, columns: list[str]) -> list[Column]:
    """Every column as a number of the same order. What all values of a string
    column begin with is passed over."""
    strings = [c for c, kind in docs.select(columns).dtypes if kind == "string"]
    ends = docs.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in strings for f in (F.min, F.max)]).first() if strings else None
    shared = {c: len(os.path.commonprefix([ends[f"min_{c}"] or "", ends[f"max_{c}"] or ""])) for c in strings}
    return [F.coalesce(_ordered_number(F.col(c), shared[c]) if c in shared else F.col(c).cast("double"), F.lit(-1.0)) for c in columns]


def shard_by_curve(docs: DataFrame, columns: list[str], shards: int) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes plus 16), ``text_crc32``, ``shard`` and
    ``slot``, the place in the shard from 0. Shards differ by one row at most."""
    shared_dir(docs.sparkSession)
    numbers = F.array(*_numbers(docs, columns))
    steps = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    cuts = [list(c or []) for c in docs.agg(*[F.percentile_approx(numbers[i], steps, 1000) for i in range(len(columns))]).first()]

    @F.arrow_udf("long")
    def curve(values: pa.Array) -> pa.Array:
        rows = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), len(cuts))
        cells = [np.searchsorted(cut, rows[:, i], side="left") for i, cut in enumerate(cuts)]
        return pa.array(hilbert_index(np.stack(cells, 1), BITS))

    order = ["curve", "text_crc32", "doc_id", "size"]
    keyed = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("text_crc32"),
        curve(numbers).alias("curve"),
    )
    ordered = keyed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("at", _ROW_BITS)
    counts = {r[0]: r[1] for r in ordered.groupBy(part.alias("part")).count().collect()}
    total = sum(counts.values())
    starts = dict(zip(sorted(counts), itertools.accumulate([0, *[counts[p] for p in sorted(counts)]])))
    first = docs.sparkSession.createDataFrame(list(starts.items()), "part long, first long")
    rank = F.col("first") + F.col("at").bitwiseAND((1 << _ROW_BITS) - 1)
    ranked = ordered.withColumn("part", part).join(F.broadcast(first), "part").withColumn("rank", rank)
    placed = ranked.withColumn("shard", F.expr(f"rank * {shards} div {max(total, 1)}"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.col("shard").cast("int"),
        F.expr(f"rank - (shard * {total} + {shards - 1}) div {shards}").alias("slot"),
    )
