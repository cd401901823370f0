"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node
    of the links ``a`` - ``b``.

    Alternates large-star and small-star steps (Kiveris et al. 2014): links move
    to ever smaller neighbours until each node points at its root. Every round
    is written to the checkpoint folder, so lineage stays short, and the driver
    sees one checksum of it.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b")).distinct()
        seen = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("near")).select("a", F.least("a", "near").alias("near"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("near").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("near"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("near").alias("b"))
        edges = smaller.union(least).where("a <> b").distinct().checkpoint()
