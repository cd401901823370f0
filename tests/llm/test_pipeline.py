import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F
from rows import documents

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_each_stage_decides(spark, scratch):
    item = "which of these seven rivers flows north through the old grey town"
    line = "this site uses cookies to serve you better"
    prose = lambda k: " ".join(f"the river{k}x{i} and the" for i in range(30))
    texts = {1: prose(1), 2: prose(1) + " end", 3: prose(3) + "\n" + line, 4: prose(4) + "\n" + line, 5: prose(5) + "\n" + line}
    texts |= {6: prose(6) + " " + item, 7: "12 34", 8: None, 9: prose(9), 10: prose(9)}
    documents(spark, list(texts.values()), list(texts)).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert sorted(rows) == [2, 3, 4, 5, 10]
    assert [line in rows[i].text for i in (3, 4, 5)] == [False, False, True]
    assert all(r.n_tokens * 4 == len(r.ids) and r.n_chars == len(r.text) for r in rows.values())


def kept(spark, scratch, texts, ids=None):
    """Documents after line and near-copy removal, as ``(doc_id, text)``."""
    docs = documents(spark, texts, ids)
    for number, stage in enumerate((corpus_pipeline.drop_common_lines, corpus_pipeline.keep_one_of_similar)):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def page(name, lines=6):
    return "\n".join(f"the {name} line {i} tells of river {name}{i} and its old stone bridge" for i in range(lines))


def test_many_copies_leave_one_whole_document(spark, scratch):
    whole = page("grey") + "\nshort end"
    shared = "\n".join(page(name, 1) for name in "abc")
    others = [shared + "\n" + page(f"other{i}") for i in range(3)]
    assert kept(spark, scratch, [whole] * 4 + [shared] + others) == [(3, whole), (5, page("other0")), (6, page("other1")), (7, others[2])]


def test_shared_lines_outlive_near_copies(spark, scratch):
    line = "this notice stands below every story of the river"
    body = " ".join(f"word{i}" for i in range(200))
    texts = [f"{name}\n{line}" for name in ("a story of its own kind", body, body + " end")]
    assert kept(spark, scratch, texts) == [(0, "a story of its own kind"), (2, texts[2])]


def test_rows_with_repeated_or_missing_ids(spark, scratch):
    one, two, three = page("one"), page("two"), page("three")
    near = two.replace("\n", " ")
    assert kept(spark, scratch, [one, one, two, near, three, page("four")], [1, 1, 1, None, None, None]) == sorted(
        [(1, one), (1, two), (None, three), (None, page("four"))], key=str
    )
    item = "which of these seven rivers flows north through the old grey town"
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark, [one, two + " " + item, three, item], [None, None, 1, 1])
    assert {r.text for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch).collect()} == {one, three}


def test_without_known_languages_texts_stay(spark, scratch):
    docs = documents(spark, ["the old bridge", "мост", "12 34 !?", "", None]).withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r.doc_id for r in corpus_pipeline.keep_languages(spark, docs, scratch).collect()) == [0, 1]


def test_other_columns_pass_and_empty_tables_stay_empty(spark, scratch):
    item = "which of these seven rivers flows north through the old grey town"
    extra = {c: F.lit("mine") for c in ("found", "key", "doc", "tokens", "row", "size", "component_id")}
    documents(spark, [page("one"), page("two") + item, None]).withColumns(extra).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    (row,) = corpus_pipeline.run(spark, scratch).collect()
    assert row.doc_id == 0 and all(row[c] == "mine" for c in extra)
    documents(spark, ["x"]).limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{scratch}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
