"""Web archive records and audits of their replicas.

``records`` lays pages out as WARC records in files of bounded size. ``audit``
compares two replicas of such files by Merkle trees: every record is hashed, the
hashes of an offset range are hashed in order, and so on up to one root per file.
Roots are compared first. Only under differing nodes are the children compared, down to
the records, so equal files cost one comparison and a replica in another place only
needs to send its trees.

Each node covers a fixed range of offsets and so has a bounded number of children. The
levels are written to the checkpoint folder.

A null payload is an empty record. A file that only one replica has is reported record
by record. Empty replicas agree.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beatflow.session import shared_dir

LEAF_BYTES = 1 << 20
FAN_OUT = 16


def records(pages: DataFrame, file_bytes: int = 64 << 20) -> DataFrame:
    """``file``, ``offset`` and ``record`` of each page (``page_id``, ``url``,
    ``html``) as a WARC resource record. Pages are dealt to files by hashed id, about
    ``file_bytes`` to each."""
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
    ).cast("binary")
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    files = 1 + total // file_bytes
    placed = pages.select(
        F.pmod(F.xxhash64("page_id", "url"), F.lit(files)).alias("file"),
        "page_id",
        F.concat(head, body, F.lit("\r\n\r\n").cast("binary")).alias("record"),
    )
    before = Window.partitionBy("file").orderBy("page_id", F.xxhash64("record")).rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("record").cast("long")).over(before), F.lit(0))
    return placed.select("file", offset.alias("offset"), "record")


def _leaves(replica: DataFrame) -> DataFrame:
    return replica.select(
        "file", "offset", F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("digest")
    ).checkpoint()


def _parents(children: DataFrame, width: int) -> DataFrame:
    """The nodes over ranges of ``width`` offsets, each the hash of its children's
    places and hashes in order."""
    held = F.sort_array(F.collect_list(F.struct("offset", "digest")))
    text = F.array_join(F.transform(held, lambda x: F.concat_ws(":", x["offset"].cast("string"), x["digest"])), ",")
    return (
        children.groupBy("file", (F.floor(F.col("offset") / width) * width).alias("start"))
        .agg(F.sha2(text, 256).alias("digest"))
        .withColumnRenamed("start", "offset")
        .checkpoint()
    )


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    x, y = left.withColumnRenamed("digest", "left"), right.withColumnRenamed("digest", "right")
    return x.join(y, ["file", "offset"], "full").where(~F.col("left").eqNullSafe(F.col("right")))


def audit(left: DataFrame, right: DataFrame) -> DataFrame:
    """``file``, ``offset`` and ``fault`` of each record that differs between two
    replicas with the columns of ``records``: ``changed``, or ``missing`` or ``extra``
    in ``right``."""
    shared_dir(left.sparkSession)
    levels = [(_leaves(left), _leaves(right))]
    end = max((x.agg(F.max("offset")).first()[0] or 0) for x in levels[0])
    widths = [LEAF_BYTES * FAN_OUT**k for k in range(1 + max(0, math.ceil(math.log((end + 1) / LEAF_BYTES, FAN_OUT))))]
    for width in widths:
        levels.append(tuple(_parents(x, width) for x in levels[-1]))
    found = _differing(*levels[-1])
    for width, pair in zip(reversed(widths), reversed(levels[:-1])):
        branch = found.select("file", F.col("offset").alias("start")).checkpoint()
        under = lambda x: x.withColumn("start", F.floor(F.col("offset") / width) * width).join(branch, ["file", "start"], "left_semi").drop("start")
        found = _differing(under(pair[0]), under(pair[1]))
    fault = F.when(F.col("right").isNull(), "missing").when(F.col("left").isNull(), "extra").otherwise("changed")
    return found.select("file", "offset", fault.alias("fault"))
