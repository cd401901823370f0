import itertools
import zlib

import numpy as np
from beatflow.llm.hilbert_sharding import hilbert_index, shard_by_curve
from rows import documents


def test_curve_visits_neighbours():
    for dims, bits in ((2, 3), (3, 2), (3, 3)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
        index = hilbert_index(cells, bits)
        assert sorted(index) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_runs_are_even_and_gapless(spark):
    texts = [None, "", "é", *["same text"] * 40, *["word " * (n % 50) for n in range(200)]]
    df = documents(spark, texts, [None, *range(len(texts) - 1)]).selectExpr("*", "'x' as shard", "1 as part", "2 as curve")
    rows = shard_by_curve(df, ["lang", "source", "n_chars"], 7).collect()
    assert sorted((r.size, r.text_crc32) for r in rows) == sorted((len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for t in texts)
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(x == list(range(len(x))) for x in slots.values())
    assert {len(x) for x in slots.values()} <= {len(texts) // 7, len(texts) // 7 + 1}


def test_fewer_rows_than_shards_and_none(spark):
    assert sorted(r.slot for r in shard_by_curve(documents(spark, ["a", "b"]), ["lang"], 5).collect()) == [0, 0]
    assert shard_by_curve(documents(spark, []), ["lang", "n_chars"], 5).count() == 0
