"""Search for short benchmark items inside long documents.

A document holds an item when it contains a large enough share of the item's word
shingles, however long the document is. Items are partitioned by size, and each
partition keeps one MinHash sketch length: the number of shingles that its largest
item may miss, plus one. A document that holds an item therefore shares at least one
value with the item's sketch, and one lookup of the document's shingle hashes finds
every candidate. Candidates are then verified on the exact shingles.

Everything is DataFrame functions. Only sketches meet the whole corpus, and texts are
read again for candidates alone. Words are runs of anything but ASCII white space, in
lower case.

Items with fewer words than a shingle are too short to tell and are never found. Null
and empty texts hold nothing. Rows that share an id are judged together: the best
containment counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatflow.session import shared_dir

#: Rows of a table that is sent to every task at most; a longer one is joined by
#: a shuffle.
BROADCAST_ROWS = 500_000


def _words(text: Column) -> Column:
    return F.split(F.btrim(F.lower(text), F.lit(" \t\n\x0b\x0c\r")), r"[\x20\x09-\x0D]+")


def _windows(words: Column, n: int, shingle) -> Column:
    """``shingle`` of every n neighbouring words, given each one's index."""
    return F.when(F.size(words) >= n, F.transform(F.sequence(F.lit(0), F.size(words) - n), shingle))


def _hashes(words: Column, n: int) -> Column:
    return _windows(words, n, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(n)]))


def _sendable(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def find_items(docs: DataFrame, items: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` (the found share of the item's
    shingles) for every item that a document holds to ``percent`` or more."""
    shared_dir(docs.sparkSession)
    words = F.col("words")
    hashed = items.select("item_id", _words(F.col("text")).alias("words")).select(
        "item_id", F.array_sort(F.array_distinct(_hashes(words, n))).alias("hashes")
    )
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("hashes"))) + 1) - 1
    may_miss = F.floor(largest * (100 - percent) / 100).cast("int")
    sketches = hashed.where(F.size("hashes") > 0).select("item_id", F.explode(F.slice("hashes", 1, may_miss + 1)).alias("hash")).checkpoint()

    shingles = docs.select("doc_id", _words(F.col("text")).alias("words")).select("doc_id", F.explode(_hashes(words, n)).alias("hash"))
    candidates = shingles.join(_sendable(sketches), "hash").select(F.col("doc_id").alias("id"), "item_id").distinct().checkpoint()

    exact = lambda table: _windows(words, n, lambda i: F.array_join(F.slice(words, i + 1, n), " "))
    texts = items.select("item_id", _words(F.col("text")).alias("words")).select("item_id", F.array_distinct(exact(items)).alias("item"))
    wanted = candidates.join(texts, "item_id")
    suspects = _sendable(candidates.select("id").distinct())
    held = docs.select("doc_id", "text").join(suspects, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    document = held.select("doc_id", _words(F.col("text")).alias("words")).select("doc_id", exact(docs).alias("document"))
    return (
        document.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")))
        .select("doc_id", "item_id", (F.size(F.array_intersect("item", "document")) / F.size("item")).alias("containment"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
        .where(F.col("containment") * 100 >= percent)
    )
