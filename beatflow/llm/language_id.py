"""Language identification by unigram pieces, summed over all segmentations.

A language is a probability for every piece of a fixed public vocabulary. A
word's probability is the sum over all ways to cut it into pieces, which a forward
pass over its bytes computes; a text's is the product over its words. Training
raises the likelihood of labelled words by expectation-maximisation, one language
per task, on a bounded sample of documents.

Only words that a task has not seen lately are scored, many at a time. Words are
lower-cased and keep a leading space. Those over 32 bytes, whose probabilities may be
too small for a number, are summed one by one in logarithms.

Texts that are null or have no letter are ``und`` with score 0. Without any
labelled document every text is.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatflow.llm.text import slices

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
LONG_WORD = 32
CACHED_BYTES = 1 << 22
UNKNOWN = "und"


def read_pieces(path: str | None = None) -> list[bytes]:
    """The pieces of a vocabulary, every single byte among them. ``path`` defaults to the multilingual file in the folder TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]) for line in lines}
    return sorted(pieces | {bytes([b]) for b in range(256)})


class Segmenter:
    """Finds the pieces in padded words and sums over their segmentations."""

    def __init__(self, pieces: list[bytes]):
        self.size = len(pieces)
        self.steps: dict[int, int] = {}  # of a trie: node * 256 + byte to the next node
        ends = {}
        for number, piece in enumerate(pieces):
            node = 0
            for byte in piece:
                node = self.steps.setdefault(node << 8 | byte, len(self.steps) + 1)
            ends[node] = number
        self.keys = np.array(sorted(self.steps), np.int64)
        self.nodes = np.array([self.steps[key] for key in self.keys.tolist()], np.int64)
        self.piece_at = np.array([ends.get(node, self.size) for node in range(len(self.steps) + 1)], np.int64)
        self.ends = ends

    def groups(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
        """Row numbers and lengths of words of similar length, up to ``LONG_WORD``, and
        for each place the pieces that end there: where they start, and which each word has
        (``size`` for none)."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for least, width in ((0, 6), (6, 10), (10, 16), (16, LONG_WORD)):
            rows = np.flatnonzero((lengths > least) & (lengths <= width))
            for at in range(0, len(rows), 4096):
                part = rows[at : at + 4096]
                raw = np.frombuffer(b"".join(words[i].ljust(width, b"\0") for i in part), np.uint8).reshape(-1, width)
                ways: list = [[] for _ in range(width + 1)]
                for start in range(width):
                    live, node = np.arange(len(part)), np.zeros(len(part), np.int64)
                    for end in range(start + 1, width + 1):
                        key = node << 8 | raw[live, end - 1]
                        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                        goes_on = self.keys[place] == key
                        live, node = live[goes_on], self.nodes[place[goes_on]]
                        if not len(live):
                            break
                        pieces = self.piece_at[node]
                        if (whole := pieces < self.size).any():
                            ways[end].append((start, live[whole], pieces[whole]))
                yield part, lengths[part], ways

    def forward(self, n: int, ways: list, chance: np.ndarray) -> np.ndarray:
        """Summed probability of each word's first bytes, per language. ``chance`` has a
        row per piece."""
        total = np.zeros((len(ways), n, chance.shape[1]))
        total[0] = 1
        for end, found in enumerate(ways):
            for start, rows, pieces in found:
                total[end, rows] += total[start, rows] * chance[pieces]
        return total

    def pieces_from(self, word: bytes, start: int) -> Iterator[tuple[int, int]]:
        """End and number of every piece that starts at ``start``."""
        node = 0
        for end in range(start, len(word)):
            node = self.steps.get(node << 8 | word[end])
            if node is None:
                return
            if node in self.ends:
                yield end + 1, self.ends[node]

    def log_likelihood(self, words: list[bytes], chance: np.ndarray) -> np.ndarray:
        out = np.zeros((len(words), chance.shape[1]))
        with np.errstate(divide="ignore"):
            for rows, lengths, ways in self.groups(words):
                out[rows] = np.log(self.forward(len(rows), ways, chance)[lengths, np.arange(len(rows))])
            log_chance = np.log(chance)
        for row, word in enumerate(words):
            if len(word) > LONG_WORD:
                ahead = {0: np.zeros(chance.shape[1])}
                for start in range(len(word)):
                    if (so_far := ahead.pop(start, None)) is not None:
                        for end, piece in self.pieces_from(word, start):
                            more = so_far + log_chance[piece]
                            ahead[end] = np.logaddexp(ahead[end], more) if end in ahead else more
                out[row] = ahead.get(len(word), -np.inf)
        return out

    def expect(self, word: bytes, count: float, log_chance: np.ndarray, expected: np.ndarray) -> None:
        """Add how often a long word is expected to hold each piece."""
        ahead, behind = np.full(len(word) + 1, -np.inf), np.full(len(word) + 1, -np.inf)
        ahead[0] = behind[-1] = 0
        for start in range(len(word)):
            for end, piece in self.pieces_from(word, start):
                ahead[end] = np.logaddexp(ahead[end], ahead[start] + log_chance[piece])
        for start in range(len(word) - 1, -1, -1):
            for end, piece in self.pieces_from(word, start):
                rest = log_chance[piece] + behind[end]
                behind[start] = np.logaddexp(behind[start], rest)
                expected[piece] += count * np.exp(ahead[start] + rest - ahead[-1])


def _words(text: str) -> list[bytes]:
    return [b" " + word for word in text.lower().encode().split()]


def fit_pieces(segmenter: Segmenter, words: list[bytes], counts: np.ndarray, rounds: int = 4) -> np.ndarray:
    """Piece probabilities of one language by expectation-maximisation. Unseen
    pieces keep a small share, so no word is impossible."""
    chance = np.full((segmenter.size, 1), 1 / segmenter.size)
    groups = list(segmenter.groups(words))
    for _ in range(rounds):
        expected = np.full(segmenter.size, 0.01)
        for rows, lengths, ways in groups:
            n = len(rows)
            ahead = segmenter.forward(n, ways, chance)[:, :, 0]
            behind = np.zeros((len(ways), n))
            behind[lengths, np.arange(n)] = counts[rows] / ahead[lengths, np.arange(n)]
            for end in range(len(ways) - 1, 0, -1):
                for start, own, pieces in ways[end]:
                    rest = chance[pieces, 0] * behind[end, own]
                    behind[start, own] += rest
                    expected += np.bincount(pieces, ahead[start, own] * rest, minlength=len(expected))
        for word, count in zip(words, counts):
            if len(word) > LONG_WORD:
                segmenter.expect(word, count, np.log(chance[:, 0]), expected)
        chance = (expected / expected.sum())[:, None]
    return chance[:, 0]


def train(docs: DataFrame, pieces: list[bytes], documents_per_language: int = 1000) -> dict[str, np.ndarray]:
    """Piece probabilities by language, from ``text`` and ``lang``. About
    ``documents_per_language`` whole documents of each language are read, chosen
    by hashed id; the model's size depends on vocabulary and languages alone."""
    labelled = docs.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    spread = 1 << 20
    limit = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, max(1, documents_per_language * spread // n))])
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(spread)) < limit[F.col("lang")]).select("lang", "text")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        counts: dict[bytes, int] = {}
        for text in rows["text"]:
            for word in _words(text):
                counts[word] = counts.get(word, 0) + 1
        ordered = sorted(counts)
        chance = fit_pieces(Segmenter(pieces), ordered, np.array([counts[w] for w in ordered], float))
        return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "chance": [chance]})

    fitted = sample.groupBy("lang").applyInPandas(fit, "lang string, chance array<double>").collect()
    return {r["lang"]: np.array(r["chance"]) for r in sorted(fitted, key=lambda r: r["lang"])}


def identify(text: Column, model: dict[str, np.ndarray], pieces: list[bytes]) -> Column:
    """A struct of ``lang`` and ``score``, the share of the best language in the
    summed likelihood of all."""
    names = list(model)
    chance = np.stack(list(model.values()), 1) if names else None

    # Marked so that Spark calls it once a text, also where its result is filtered.
    def best(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter, known, scores, held = Segmenter(pieces), {}, None, 0
        for batch in batches:
            out = []
            for texts in slices(batch):
                if scores is None or held > CACHED_BYTES:
                    known, scores, held = {}, np.zeros((0, len(names))), 0
                split = [_words(t) if names and t and any(map(str.isalpha, t)) else [] for t in texts]
                new = list(set().union(*split).difference(known))
                if new:
                    held += sum(map(len, new))
                    known.update(zip(new, range(len(known), len(known) + len(new))))
                    scores = np.concatenate([scores, segmenter.log_likelihood(new, chance)])
                for found in split:
                    if not found:
                        out.append({"lang": UNKNOWN, "score": 0.0})
                        continue
                    total = scores[np.fromiter(map(known.__getitem__, found), np.int64, len(found))].sum(0)
                    top = int(total.argmax())
                    out.append({"lang": names[top], "score": float(1 / np.exp(np.maximum(total - total[top], -700)).sum())})
            yield pa.array(out, pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return F.arrow_udf(best, "lang string, score double").asNondeterministic()(text)
