import functools
import os

import numpy as np
import pytest
import tiktoken
from beatflow.llm import bpe
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from rows import documents

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

ODD = [None, "", " ", "\n\n\t x", "don't  stop now \x1c\x1d \x85y", "é😀😀 12345", "ab" * 5000, " " * 3000, "a" * 3001 + "\r\n"]


@functools.cache
def encoder():
    return bpe.Encoder(bpe.read_ranks())


@functools.cache
def reference():
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(), special_tokens={})


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(max_size=200), max_size=5))
def test_ids_equal_tiktoken(texts):
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder().encode(texts)]
    assert got == [reference().encode_ordinary(text) for text in texts]


def test_columns_round_trip(spark):
    ranks, tokens = bpe.read_ranks(), reference()
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD * 2)], "id int, text string, ids string")
    rows = (
        df.withColumn("packed", bpe.encode(F.col("text"), ranks))
        .withColumn("back", bpe.decode(F.col("packed"), ranks))
        .collect()
    )
    assert len(rows) == 2 * len(ODD)
    for row in rows:
        assert np.frombuffer(row.packed, "<u4").tolist() == tokens.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode() and row.ids == "kept"


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_both_ways_in_one_step(spark):
    ranks, texts = bpe.read_ranks(), ["Hello there, it's 42!", "", None, "ü" * 5000]
    docs = documents(spark, texts).select("doc_id", "text", bpe.encode_and_decode(F.col("text"), ranks).alias("t"), bpe.encode(F.col("text"), ranks).alias("ids"))
    for row in docs.collect():
        assert row.t.ids == row.ids and row.t.bytes.decode() == (row.text or "")
