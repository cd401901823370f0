"""Byte-level BPE encoding and decoding with a public rank file.

``encode`` and ``decode`` are column functions. Token ids travel as packed
little-endian unsigned 32-bit integers, the layout of token shards on disk, so
``length(ids) / 4`` is the token count.

A text is split by the tokenizer's pattern and each piece is merged on its own.
A segment tree over a piece's byte positions holds the rank of the pair that
starts at each position; its root is the leftmost pair of least rank. A merge
changes the leaves of the merged pair and of its live neighbours, which costs a
logarithmic number of node updates. Pieces of ordinary length are merged
together, one NumPy tree row per piece; longer ones take the same steps one by
one, so a text without any spaces costs O(n log n).

Null and empty texts have no tokens. Null ids decode to null.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from beatflow.llm.text import slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The characters that ``\s`` matches there.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words with their leading space and trailing marks. A piece of SPLIT_PATTERN
#: never crosses the end of such a chunk, and chunks repeat, so each worker
#: splits and merges a chunk once and then looks it up.
CHUNKS = f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
RANK_FILE = "byte_bpe_50k.tiktoken"
CACHED_LETTERS = 1 << 21
LONG_PIECE = 64
NONE = np.int64(1) << 62


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes to rank (which is also the id), from a file of base64
    tokens. ``path`` defaults to the 50k file in the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merger:
    """Merges pieces by the ranks of ``ranks``."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        # Any two tokens whose joined bytes are a token may merge into it.
        pairs = {
            ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of each piece."""
        out: list[bytes] = [b""] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if piece in self.ranks:
                out[i] = self.ranks[piece].to_bytes(4, "little")
            elif len(piece) > LONG_PIECE:
                out[i] = self._merge_long(piece)
            else:
                by_width.setdefault(max(4, 1 << (len(piece) - 1).bit_length()), []).append(i)
        for width, rows in by_width.items():
            step = (1 << 17) // width
            for at in range(0, len(rows), step):
                part = rows[at : at + step]
                for i, ids in zip(part, self._merge_together([pieces[i] for i in part], width)):
                    out[i] = ids
        return out

    def _pair_leaves(self, left: np.ndarray, right: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Rank and position of each pair in one number, so that the least one
        is the leftmost of least rank; NONE where the pair cannot merge."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == key) & (left >= 0) & (right >= 0), self.pair_ranks[at] << 32 | position, NONE)

    def _merge_together(self, pieces: list[bytes], width: int) -> list[bytes]:
        n = len(pieces)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        sizes = np.fromiter(map(len, pieces), np.int64, n)
        # The last column stands for "no token": before the first, after the last.
        ids = np.full((n, width + 1), -1, np.int64)
        ids[:, :width] = np.where(np.arange(width) < sizes[:, None], self.byte_ids[raw], -1)
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.append(width, np.arange(width)), (n, 1))
        tree = np.full((n, 2 * width), NONE, np.int64)
        tree[:, width:] = self._pair_leaves(ids[:, :width], ids[:, 1:], np.arange(width))
        for node in range(width - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        rows = np.flatnonzero(tree[:, 1] < NONE)
        while len(rows):
            best = tree[rows, 1]
            at = best & 0xFFFFFFFF
            gone = after[rows, at]
            following, previous = after[rows, gone], before[rows, at]
            ids[rows, at] = best >> 32
            ids[rows, gone] = -1
            after[rows, at] = following
            before[rows, following] = at
            for leaf, value in (
                (gone, NONE),
                (at, self._pair_leaves(ids[rows, at], ids[rows, following], at)),
                (previous, self._pair_leaves(ids[rows, previous], ids[rows, at], previous)),
            ):
                real = leaf < width
                node = np.where(real, leaf, gone) + width
                tree[rows, node] = np.where(real, value, NONE)
                while node[0] > 1:
                    node = node >> 1
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            rows = rows[tree[rows, 1] < NONE]
        live = ids >= 0
        packed, ends = ids[live].astype("<u4").tobytes(), np.cumsum(live.sum(1)) * 4
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _merge_long(self, piece: bytes) -> bytes:
        n, pairs, none = len(piece), self.pairs, int(NONE)
        width = 1 << (n - 1).bit_length()
        ids = [*self.byte_ids[np.frombuffer(piece, np.uint8)].tolist(), -1]
        after, before = list(range(1, n + 2)), [n, *range(n)]
        leaf = lambda i, j: none if i == n or j >= n else (r << 32 | i if (r := pairs.get(ids[i] << 32 | ids[j])) is not None else none)
        tree = [none] * width + [leaf(i, i + 1) for i in range(n)] + [none] * (width - n)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < none:
            at = tree[1] & 0xFFFFFFFF
            gone = after[at]
            following, previous = after[gone], before[at]
            ids[at], ids[gone] = tree[1] >> 32, -1
            after[at], before[following] = following, at
            for i, value in ((gone, none), (at, leaf(at, following)), (previous, leaf(previous, at))):
                if i < n:
                    node = i + width
                    tree[node] = value
                    while node > 1:
                        node >>= 1
                        tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()


class Encoder:
    """Encodes whole texts, with a bounded cache of chunks and pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merger = Merger(ranks)
        self.chunks_of = re.compile(CHUNKS).findall
        self.pieces_of = regex.compile(SPLIT_PATTERN).findall
        self.chunks: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.held = 0

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if self.held > CACHED_LETTERS:
            self.chunks.clear()
            self.pieces.clear()
            self.held = 0
        split = [self.chunks_of(text) if text else [] for text in texts]
        new = {chunk: self.pieces_of(chunk) for chunk in set().union(*split).difference(self.chunks)}
        self.held += sum(map(len, new))
        pieces = list({piece for found in new.values() for piece in found if piece not in self.pieces})
        self.pieces.update(zip(pieces, self.merger.encode([piece.encode() for piece in pieces])))
        for chunk, found in new.items():
            self.chunks[chunk] = b"".join(map(self.pieces.__getitem__, found))
        return [b"".join(map(self.chunks.__getitem__, found)) for found in split]


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """Packed token ids of a string column."""

    @F.arrow_udf("binary")
    def packed_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(ranks)
        for batch in batches:
            yield pa.array([ids for part in slices(batch) for ids in encoder.encode(part)], pa.binary())

    return packed_ids(text)


class Decoder:
    """Turns packed ids back into bytes. Unknown ids raise."""

    def __init__(self, ranks: dict[bytes, int]):
        self.pieces = [piece for piece, _ in sorted(ranks.items(), key=lambda item: item[1])]
        if len(self.pieces) != max(ranks.values()) + 1:
            raise ValueError("ranks must count from 0 without gaps")

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that packed token ids stand for. Unknown ids raise."""

    decoder = Decoder(ranks)

    @F.arrow_udf("binary")
    def text_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([None if v is None else decoder.decode(v) for part in slices(batch) for v in part], pa.binary())

    return text_bytes(ids)


def encode_and_decode(text: Column, ranks: dict[bytes, int]) -> Column:
    """A struct of packed ``ids`` and the ``bytes`` that they stand for, from one step
    that holds the vocabulary once."""

    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = Encoder(ranks), Decoder(ranks)
        for batch in batches:
            ids = [found for part in slices(batch) for found in encoder.encode(part)]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(decoder.decode, ids), pa.binary())], ["ids", "bytes"])

    return F.arrow_udf(both, "ids binary, bytes binary").asNondeterministic()(text)
