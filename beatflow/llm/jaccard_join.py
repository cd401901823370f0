"""Exact Jaccard self-join of documents on word n-grams, by grouped prefixes.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
threshold. The join returns each document's class of linked documents; it never
writes out all pairs of a group.

1. Texts with equal sets form one class, which goes on alone.
2. In any fixed order, similar sets share tokens early on. Each class sends a short
   run of its tokens of least hash. A class whose run meets too few tokens of other
   classes has no partner and is done; most are.
3. The texts of the rest are written once. A first reading counts how many classes hold
   each token, in a table of fixed size that every task receives. Tokens whose hashes
   end alike share a counter, so counts may be too high. A count of one still proves
   that no other class has the token, and any fixed order of tokens gives right links.
   A second reading orders each class's tokens from rare to common and lists the class
   under the first few, its prefix. Only prefixes are shuffled.
4. Under each prefix token, classes are first compared with one pivot, the class
   with the fewest tokens of its own. Classes that these links connect need no further
   comparison with each other.
5. Classes with equal prefix token, set size and bound form groups. Pairs of groups
   that could still link unconnected classes are expanded to members. Places in the
   order and bitmaps of the tokens bound what two members share, and every pair that
   stays possible is verified on the whole sets, read from the texts of its members.
6. Links are closed into components.

A passage that many documents share is common, so it comes late in the order of
step 3 and brings no pairs; near copies of one text meet through their pivot. Tokens
are 64-bit hashes, classes 128-bit ones.

A text with fewer than n words is one token; one without words has no tokens and no
links. Rows that share an id are judged row by row. Rows without an id take the id of
their class, if it has one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatflow.llm.graph import components
from beatflow.llm.text import slices, words
from beatflow.session import run_dir

CACHED_WORDS = 100_000
#: Rows of a narrow table that are sent to every task at most; a longer table is
#: joined by a shuffle.
BROADCAST_ROWS = 500_000
#: First tokens of a prefix that tell whether a pair was already met.
HEAD = 32
#: 64-bit words of the bitmap that stands for a class's tokens.
BITMAP_WORDS = 8
#: Token counters, and how many of them travel in one row. A corpus with far more
#: tokens than counters keeps its very common ones apart from the rest, no finer.
COUNTERS = 1 << 24
BLOCK = 1 << 16


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def token_set(text: bytes, n: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct hashes of the text's n-grams, A-Z in lower case."""
    found = words(text.lower())
    if not found:
        return np.zeros(0, np.int64)
    ids = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    size = min(n, len(ids))
    total = np.full(len(ids) - size + 1, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + ids[i : i + len(total)]
    return np.unique((total ^ total >> np.uint64(29)).view(np.int64))


def _lists(sets: list[np.ndarray]) -> pa.Array:
    ends = pa.array(np.cumsum([0, *map(len, sets)]), pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*sets, np.zeros(0, np.int64)])))


def _div(value, by: int):
    """Whole quotient of a number or a column."""
    return F.floor(value / by) if isinstance(value, Column) else value // by


def _needed(size, percent: int):
    """Tokens that a set shares with any partner at least."""
    return _div(size * percent + 99, 100)


def _spare(size, percent: int):
    return _div(size - _needed(size, percent), 2) + 1


def _sketch(text: Column, n: int, percent: int) -> Column:
    """Class, set size and the tokens of least hash of each text. Similar sets
    share at least ``_spare`` of these."""

    @F.arrow_udf("class binary, size int, early array<long>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = _WordHashes()
        for batch in batches:
            kinds, sizes, early = [], [], []
            for part in slices(batch):
                if len(hashes) > CACHED_WORDS:
                    hashes.clear()
                for text in part:
                    tokens = token_set(text or b"", n, hashes)
                    size = len(tokens)
                    kinds.append(xxhash.xxh3_128_digest(tokens.tobytes()))
                    sizes.append(size)
                    early.append(tokens[: size - _needed(size, percent) + _spare(size, percent)] if size else tokens)
            yield pa.StructArray.from_arrays([pa.array(kinds, pa.binary()), pa.array(sizes, pa.int32()), _lists(early)], ["class", "size", "early"])

    return sketch(text.cast("binary"))


def _tokens(text: Column, n: int) -> Column:
    """Class and whole token set of each text."""

    # Marked so that Spark reads the texts that a join has chosen, not all of them.
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = _WordHashes()
        for batch in batches:
            sets = []
            for part in slices(batch):
                if len(hashes) > CACHED_WORDS:
                    hashes.clear()
                sets += [token_set(text or b"", n, hashes) for text in part]
            kinds = [xxhash.xxh3_128_digest(tokens.tobytes()) for tokens in sets]
            yield pa.StructArray.from_arrays([pa.array(kinds, pa.binary()), _lists(sets)], ["class", "tokens"])

    return F.arrow_udf(tokens, "class binary, tokens array<long>").asNondeterministic()(text.cast("binary"))


def _sendable(table: DataFrame) -> DataFrame:
    """A written table, marked for broadcast if it has few enough rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _meetings(early: DataFrame) -> DataFrame:
    """``node`` and ``met``, how many of its tokens other nodes have too.

    Sorted by token, a shared token has an equal neighbour. Range partitions
    split a token that very many nodes hold. What stands first or last in a batch
    counts as shared, so ``met`` may be a little too high but never too low.
    """

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token = batch.column("token").to_numpy()
            same = token[1:] == token[:-1]
            yield pa.record_batch([batch.column("node").filter(pa.array(np.append(True, same) | np.append(same, True)))], ["node"])

    ordered = early.repartitionByRange("token", "node").sortWithinPartitions("token")
    return ordered.mapInArrow(shared, "node long").groupBy("node").agg(F.count("*").alias("met"))


def _counts(texts: DataFrame, n: int) -> np.ndarray:
    """For each counter, eight times the binary logarithm of the number of classes
    that hold one of its tokens: 0 for one class, 8 for two, 255 at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held = _WordHashes(), np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for part in slices(batch.column("text")):
                if len(hashes) > CACHED_WORDS:
                    hashes.clear()
                for text in part:
                    held[token_set(text, n, hashes) & (COUNTERS - 1)] += 1
        for block, part in enumerate(held.reshape(-1, BLOCK)):
            at = np.flatnonzero(part)
            if len(at):
                # A token in over 255 texts of one task is very common in any case.
                few = np.minimum(part[at], 255).astype(np.uint8)
                yield pa.record_batch([[block], [at.astype(np.uint16).tobytes()], [few.tobytes()]], ["block", "at", "held"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                held = sums.setdefault(row["block"], np.zeros(BLOCK))
                held[np.frombuffer(row["at"], np.uint16)] += np.frombuffer(row["held"], np.uint8)
        for block, held in sums.items():
            level = np.minimum(8 * np.log2(np.maximum(held, 1)), 255).astype(np.uint8)
            yield pa.record_batch([[block], [level.tobytes()]], ["block", "level"])

    parts = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "block long, at binary, held binary")
    levels = np.zeros((COUNTERS // BLOCK, BLOCK), np.uint8)
    for row in parts.repartition("block").mapInArrow(total, "block long, level binary").collect():
        levels[row["block"]] = np.frombuffer(row["level"], np.uint8)
    return levels.ravel()


def _bitmap(tokens: np.ndarray) -> np.ndarray:
    bits = np.zeros(64 * BITMAP_WORDS, np.uint8)
    bits[tokens >> 24 & len(bits) - 1] = 1
    return np.packbits(bits).view(np.int64)


def _prefixes(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """``node``, ``size``, ``common`` (tokens that other classes may hold too), their
    ``bitmap`` and ``prefix``, for the classes that can still have a partner."""
    counts = _counts(texts, n)

    def prefix(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = _WordHashes()
        for batch in batches:
            kinds, common, bitmaps, prefixes = [], [], [], []
            for part in slices(batch):
                if len(hashes) > CACHED_WORDS:
                    hashes.clear()
                for text in part:
                    tokens = token_set(text, n, hashes)
                    level = counts[tokens & (COUNTERS - 1)]
                    held = tokens[level > 0]
                    length = max(0, len(held) - _needed(len(tokens), percent) + 1)
                    kinds.append(xxhash.xxh3_128_digest(tokens.tobytes()))
                    common.append(len(held))
                    bitmaps.append(_bitmap(held))
                    prefixes.append(held[np.argsort(level[level > 0], kind="stable")[:length]])
            columns = [pa.array(kinds, pa.binary()), pa.array(common, pa.int32()), _lists(bitmaps), _lists(prefixes)]
            yield pa.StructArray.from_arrays(columns, ["class", "common", "bitmap", "prefix"])

    kind = "class binary, common int, bitmap array<long>, prefix array<long>"
    own = F.arrow_udf(prefix, kind).asNondeterministic()(F.col("text").cast("binary")).alias("own")
    read = texts.select("node", "size", "class", own).where((F.col("class") == F.col("own.class")) & (F.size("own.prefix") > 0))
    return read.select("node", "size", "own.common", "own.bitmap", "own.prefix").dropDuplicates(["node"])


def _alone(one: str, two: str) -> Column:
    """Tokens at least that the first bitmap's set has and the second's lacks: each bit
    that one bitmap alone has set is such a token."""
    return sum(F.bit_count(F.get(one, F.lit(k)).bitwiseAND(F.bitwise_not(F.get(two, F.lit(k))))) for k in range(BITMAP_WORDS))


def _linked(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs ``a`` - ``b`` whose whole sets are similar enough."""
    pairs = pairs.checkpoint()
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().checkpoint()
    read = texts.join(_sendable(nodes), "node", "left_semi").select("node", "class", _tokens(F.col("text"), n).alias("own"))
    sets = read.where(F.col("class") == F.col("own.class")).select("node", "own.tokens").dropDuplicates(["node"]).checkpoint()
    side = lambda name: sets.select(F.col("node").alias(name), F.col("tokens").alias(f"{name}_tokens"))
    both = F.size(F.array_intersect("a_tokens", "b_tokens"))
    union = F.size("a_tokens") + F.size("b_tokens") - both
    return pairs.join(side("a"), "a").join(side("b"), "b").where(100 * both >= percent * union).select("a", "b")


def _links(texts: DataFrame, n: int, percent: int) -> DataFrame:
    prefixes = _prefixes(texts, n, percent).checkpoint()
    every = prefixes.select("node", "size", "common", F.posexplode("prefix").alias("at", "token"))
    rank = F.struct((F.col("size") - F.col("common")).alias("own"), "node", "size", "common", "at")
    # Written before the join, so that Spark can split a token that very many classes list.
    pivots = every.groupBy("token").agg(F.min(rank).alias("pivot"), F.count("*").alias("n")).where("n > 1").drop("n").checkpoint()
    listed = every.join(_sendable(pivots), "token").checkpoint()
    most = F.least("at", "pivot.at") + F.least(F.col("common") - F.col("at"), F.col("pivot.common") - F.col("pivot.at"))
    first = listed.where((F.col("node") != F.col("pivot.node")) & ((100 + percent) * most >= percent * (F.col("size") + F.col("pivot.size"))))
    pairs = first.select(F.col("node").alias("a"), F.col("pivot.node").alias("b")).distinct()
    side = lambda name: prefixes.select(F.struct("size", "common", "bitmap").alias(f"{name}_set"), F.col("node").alias(name))
    most = F.least(
        F.col("a_set.common") - _alone("a_set.bitmap", "b_set.bitmap"), F.col("b_set.common") - _alone("b_set.bitmap", "a_set.bitmap")
    )
    near = pairs.join(side("a"), "a").join(side("b"), "b").where((100 + percent) * most >= percent * (F.col("a_set.size") + F.col("b_set.size")))
    to_pivot = _linked(near.select("a", "b"), texts, n, percent)

    stars = components(to_pivot).checkpoint()
    placed = listed.drop("pivot").join(stars, "node", "left").withColumn("hub", F.coalesce("root", "node")).drop("root").checkpoint()
    groups = placed.groupBy("token", "size", "common").agg(F.min("hub").alias("low"), F.max("hub").alias("high"))
    x, y = groups.alias("x"), groups.alias("y")
    apart = (F.col("x.low") != F.col("y.high")) | (F.col("x.high") != F.col("y.low"))
    sides = (F.col("x.size") < F.col("y.size")) | ((F.col("x.size") == F.col("y.size")) & (F.col("x.common") <= F.col("y.common")))
    fit = (100 + percent) * F.least("x.common", "y.common") >= percent * (F.col("x.size") + F.col("y.size"))
    open_pairs = (
        x.join(y, (F.col("x.token") == F.col("y.token")) & sides & apart & fit)
        .select("x.token", "x.size", "x.common", F.col("y.size").alias("size2"), F.col("y.common").alias("common2"))
        .checkpoint()
    )

    # Members of open groups carry the head of their prefix; a whole prefix on each of
    # its rows would grow with the square of a text's length.
    group = ["token", "size", "common"]
    open_groups = open_pairs.select(*group).union(open_pairs.select("token", "size2", "common2")).distinct()
    heads = prefixes.select("node", "bitmap", F.slice("prefix", 1, HEAD).alias("head"))
    members = placed.join(open_groups, group, "left_semi").join(heads, "node").checkpoint()
    other = members.withColumnsRenamed({"node": "b", "size": "size2", "common": "common2", "hub": "hub2", "head": "head2", "at": "at2", "bitmap": "bitmap2"})
    # A pair that shares a token of both heads is taken at the first such token alone.
    # What it may share before the present token and outside the heads, and what both
    # sets still have from here on, bounds all that it shares.
    shared = F.get(F.array_intersect("head", "head2"), F.lit(0))
    beyond = lambda at: F.greatest(F.col(at) - HEAD, F.lit(0))
    before = F.least("at", "at2", beyond("at") + beyond("at2"))
    ahead = before + F.least(F.col("common") - F.col("at"), F.col("common2") - F.col("at2"))
    most = F.least(ahead, F.col("common") - _alone("bitmap", "bitmap2"), F.col("common2") - _alone("bitmap2", "bitmap"))
    enough = (100 + percent) * most >= percent * (F.col("size") + F.col("size2"))
    rest = (
        members.withColumnRenamed("node", "a")
        .join(open_pairs, group)
        .join(other, ["token", "size2", "common2"])
        .where((F.col("hub") != F.col("hub2")) & enough & F.coalesce(shared == F.col("token"), F.lit(True)))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    return stars.toDF("a", "b").union(_linked(rest, texts, n, percent))


def link_similar(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` (set size) and ``component_id``, the least id
    that a document reaches by links of at least ``percent`` similarity."""
    folder = run_dir(docs.sparkSession, "similar")
    sketches = docs.select("doc_id", _sketch(F.col("text"), n, percent).alias("s")).select("doc_id", "s.*").checkpoint()
    classes = (
        sketches.where("size > 0")
        .groupBy("class", "size")
        .agg(F.min("doc_id").alias("id"))
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )
    one_each = _sendable(classes.select("class", "id", "node")).withColumnRenamed("id", "doc_id")
    met = _meetings(sketches.join(one_each, ["class", "doc_id"]).select("node", F.explode("early").alias("token")))
    # The smallest possible partner asks for the fewest shared tokens.
    fewest = _spare(_needed(F.col("size"), percent), percent)
    found = classes.join(met, "node").where(F.col("met") >= fewest).select("node", "size", "class", "id").checkpoint()
    # Rows that share an id may hold other texts than the class's; each reading checks.
    texts = docs.select("doc_id", "text").join(_sendable(found), F.col("doc_id") == F.col("id")).select("node", "size", "class", "text")
    texts.write.option("compression", "zstd").parquet(folder)
    roots = components(_links(docs.sparkSession.read.parquet(folder), n, percent)).withColumnRenamed("node", "linked")
    labelled = classes.join(roots, F.col("node") == F.col("linked"), "left").select("class", "id", F.coalesce("root", "node").alias("root"))
    least = labelled.groupBy("root").agg(F.min("id").alias("component_id"))
    named = labelled.join(least, "root").select("class", "component_id").checkpoint()
    return (
        sketches.drop("early")
        .join(named, "class", "left")
        .select("doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
    )
