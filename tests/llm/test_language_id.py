import os

import numpy as np
import pytest
from beatflow.llm import language_id as lid
from pyspark.sql import functions as F
from rows import documents


def every_segmentation(word, chance):
    if not word:
        return 1.0
    return sum(chance[word[:n]] * every_segmentation(word[n:], chance) for n in range(1, len(word) + 1) if word[:n] in chance)


def test_forward_sums_all_segmentations():
    pieces = [b"a", b"b", b"ab", b"ba", b"aba", b"c" * 8, b"c" * 11]
    chance = np.array([[0.2, 0.1], [0.1, 0.3], [0.3, 0.2], [0.2, 0.1], [0.1, 0.2], [0.1, 0.1], [0.05, 0.1]])
    words = [b"a", b"abab", b"abaabababa", b"c" * 8 + b"ab", b"ba" * 6, b"c" * 11 + b"ab", b"abba" * 3 + b"c" * 8 + b"b" * 13]
    got = lid.Segmenter(pieces).log_likelihood(words, chance)
    want = [[np.log(every_segmentation(w, dict(zip(pieces, chance[:, k])))) for k in range(2)] for w in words]
    assert np.allclose(got, want)


def test_long_words_are_summed_whole():
    """A word of 100 bytes, by a sum over all cuts, in scoring and in training."""
    pieces, word = [b"a", b"b", b"ab", b"ba" * 20], b"ab" * 50
    chance = np.array([[0.3], [0.3], [0.3], [0.1]])
    total = [1.0]
    for end in range(1, 101):
        total.append(sum(total[end - len(p)] * c for p, (c,) in zip(pieces, chance) if len(p) <= end and word[:end].endswith(p)))
    segmenter = lid.Segmenter(pieces)
    assert np.isclose(segmenter.log_likelihood([word], chance)[0, 0], np.log(total[-1]))
    expected = np.zeros(4)
    segmenter.expect(word, 2.0, np.log(chance[:, 0]), expected)
    assert np.isclose(expected @ [len(p) for p in pieces], 200)
    in_parts, whole = np.zeros(4), lid.fit_pieces(segmenter, [b"ab" * 16], np.array([1.0]), 3)
    segmenter.expect(b"ab" * 16, 1.0, np.log(whole), in_parts)
    assert np.allclose((in_parts + 0.01) / (in_parts + 0.01).sum(), lid.fit_pieces(segmenter, [b"ab" * 16], np.array([1.0]), 4))


def test_training_raises_likelihood():
    segmenter = lid.Segmenter(sorted({bytes([b]) for b in range(256)} | {b"th", b"he", b"the", b" the"}))
    words, counts = [b" the", b" then", b" a"], np.array([9.0, 3.0, 1.0])
    fit = lambda rounds: counts @ segmenter.log_likelihood(words, lid.fit_pieces(segmenter, words, counts, rounds)[:, None])[:, 0]
    assert fit(0) < fit(1) < fit(3)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_predicts_and_handles_odd_rows(spark):
    english, german = "the house and the garden with this water ", "das haus und der garten mit diesem wasser "
    df = documents(spark, [english * 5, german * 5, None, "", "12 34 !?", "den garten und das", "with the", "garden" * 50_000]).selectExpr("*", "1 as score")
    labelled = df.withColumn("lang", F.when(F.col("doc_id") == 0, "en").when(F.col("doc_id") == 1, "de"))
    pieces = lid.read_pieces()
    model = lid.train(labelled, pieces)
    rows = df.select("doc_id", lid.identify(F.col("text"), model, pieces).alias("r")).orderBy("doc_id").collect()
    assert [r.r.lang for r in rows] == ["en", "de", "und", "und", "und", "de", "en", "en"]
    assert all(0 <= r.r.score <= 1 for r in rows)
    nothing = lid.train(labelled.where("false"), pieces)
    assert nothing == {} and {r.r.lang for r in df.select(lid.identify(F.col("text"), nothing, pieces).alias("r")).collect()} == {"und"}
