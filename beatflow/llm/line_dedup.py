"""Removal of lines that many documents share.

Every line gets a key: the line without surrounding ASCII white space, with A-Z
in lower case. Lines are exploded as 128-bit hashes of their keys, distinct
documents are counted per hash, and a key found in enough documents stays only
in the document with the largest id. The other lines stay in order.

A document sends each of its hashes once, never its text, and counting combines
before the shuffle, so a line that a third of all documents share costs one
partial row per task and document group. The shared keys are written to the
checkpoint folder; Spark then knows their size and splits the join where one key has
very many rows. The hashes to drop travel to their documents, whose texts move once.

Null and empty texts are one empty line and come back empty. Rows that share an
id count as one document. Rows without an id count as no document and lose every
shared line.
"""

from __future__ import annotations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatflow.llm.text import SPACE, slices
from beatflow.session import shared_dir


def _keys(lines: list[bytes], min_length: int) -> list[bytes | None]:
    """The hash of each line's key; None for keys under ``min_length`` code
    points, which are never dropped."""
    found = []
    for line in lines:
        key = line.strip(SPACE).lower()
        long = len(key) >= min_length and (len(key) >= 4 * min_length or len(key.decode()) >= min_length)
        found.append(xxhash.xxh3_128_digest(key) if long else None)
    return found


def drop_common_lines(docs: DataFrame, min_length: int = 20, min_documents: int = 3) -> DataFrame:
    """``docs`` with the shared lines gone from ``text``, and a column
    ``line_counts`` with ``n_lines`` (before) and ``n_dropped``."""

    @F.arrow_udf("array<binary>")
    def line_keys(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(set(_keys(text.split(b"\n"), min_length)) - {None}) if text else [] for part in slices(texts) for text in part],
            pa.list_(pa.binary()),
        )

    result = pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        out, at = [], 0
        for part in slices(texts):
            for text in part:
                gone = set(dropped[at].as_py() or ())
                at += 1
                lines = (text or b"").split(b"\n")
                kept = [x for x, key in zip(lines, _keys(lines, min_length)) if key not in gone] if gone else lines
                out.append({"text": b"\n".join(kept).decode(), "n_lines": len(lines), "n_dropped": len(lines) - len(kept)})
        return pa.array(out, result)

    shared_dir(docs.sparkSession)
    keys = docs.select(F.col("doc_id").alias("id"), F.explode(line_keys(F.col("text").cast("binary"))).alias("key"))
    common = (
        keys.groupBy("key")
        .agg(F.count_distinct("id").alias("documents"), F.max("id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select("key", "keeper")
        .checkpoint()
    )
    dropped = (
        keys.join(common, "key")
        .where(~F.col("id").eqNullSafe(F.col("keeper")))
        .groupBy("id")
        .agg(F.collect_set("key").alias("keys"))
    )
    row = F.col("document")
    cleaned = (
        docs.select(F.struct("*").alias("document"))
        .join(dropped, row["doc_id"].eqNullSafe(F.col("id")), "left")
        .select("document", without(row["text"].cast("binary"), F.col("keys")).alias("cleaned"))
    )
    own = [c for c in docs.columns if c != "line_counts"]
    return cleaned.select(
        *[F.col("cleaned.text").alias(c) if c == "text" else row[c].alias(c) for c in own],
        F.struct("cleaned.n_lines", "cleaned.n_dropped").alias("line_counts"),
    )
