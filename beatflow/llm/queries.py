"""Corpus jobs: each applies one operator with its production parameters to a
whole table and returns a compact, comparable result per document.

Every job is a function ``(spark, root) -> DataFrame``, where ``root`` is the
folder that holds ``documents.parquet`` and its companion tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatflow.llm import bpe, decontamination, hilbert_sharding, html_extraction, jaccard_join, language_id, line_dedup, ordinal_quality, pii, quality_rules


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every text, decode the ids again, and return the token count and
    the digests of ids and decoded bytes, to compare tokenised corpora."""
    encoded = documents(spark, root).select("doc_id", bpe.encode_and_decode(F.col("text"), bpe.read_ranks()).alias("tokens"))
    return encoded.select(
        "doc_id",
        (F.length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.bytes", 256).alias("decoded_sha256"),
    )


def common_line_digests(spark: SparkSession, root: str) -> DataFrame:
    """Drop lines of 20 characters or more that three documents share, and
    return how many went and a digest of what stays."""
    cleaned = line_dedup.drop_common_lines(documents(spark, root), min_length=20, min_documents=3)
    return cleaned.select("doc_id", "line_counts.n_lines", "line_counts.n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def metadata_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents out to 40 shards along a Hilbert curve over language,
    source and length, with equal row counts."""
    placed = hilbert_sharding.shard_by_curve(documents(spark, root), ["lang", "source", "n_chars"], 40)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by the checksum of their id; rows without an
    id belong to it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")), F.lit(0)) % 5 == 0


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of every document. Held-out documents take no part
    in training, so their labels measure the accuracy."""
    docs, pieces = documents(spark, root), language_id.read_pieces()
    model = language_id.train(docs.where(~held_out(F.col("doc_id"))), pieces)
    found = docs.select("doc_id", language_id.identify(F.col("text"), model, pieces).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measure every document, fail very short and very repetitive ones, and
    judge the rest by rules learned from the quality labels."""
    docs = documents(spark, root)
    rules = quality_rules.learn(*quality_rules.labelled_counts(docs, spark.read.parquet(f"{root}/labels.parquet")))
    counts = F.col("counts")
    failed = (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])
    return docs.select("doc_id", quality_rules.statistics(F.col("text")).alias("counts")).select(
        "doc_id",
        *[f"counts.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"),
        (~failed & quality_rules.verdict(rules, counts)).alias("kept"),
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Join all documents whose sets of three-word shingles are at least 90 %
    alike and return each one's component."""
    return jaccard_join.link_similar(documents(spark, root), n=3, percent=90)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Find every benchmark item that a document repeats to four fifths or more
    of its five-word shingles."""
    return decontamination.find_items(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def graded_quality(spark: SparkSession, root: str) -> DataFrame:
    """Grade every document from its ratings: 0 toxic, 1 of low quality, 2 good.
    Documents that are more likely good than not are selected."""
    docs, labels = documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    rating = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    model = ordinal_quality.train(docs, labels.select("doc_id", rating.alias("grade")))
    graded = docs.select("doc_id", ordinal_quality.grade(F.col("text"), model).alias("g"))
    return graded.select(
        "doc_id", F.col("g.expected").alias("expected_grade"), F.col("g.tail").alias("p_good"), (F.col("g.tail") >= 0.5).alias("selected")
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Find personal data in every document. ``base_sha256`` covers the spans of
    the patterns, ``spans`` also those that the trained classifier adds."""
    docs = documents(spark, root)
    found = pii.spans(docs, pii.train(docs))
    name = lambda order, kind, s: F.struct(
        order.alias("order"), s["start"].alias("start"), F.concat_ws(":", kind, s["start"].cast("string"), s["end"].cast("string")).alias("name")
    )
    named = lambda i, kind: F.transform(kind, lambda s: name(F.lit(i), F.lit(kind), s))
    base = [named(i, kind) for i, kind in enumerate(pii.KINDS)]
    order = lambda kind: F.array_position(F.array(*map(F.lit, pii.ADDED_KINDS)), kind).cast("int") - 1
    added = F.transform("added", lambda s: name(order(s["kind"]), s["kind"], s))
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in pii.KINDS],
        F.sha2(F.array_join(F.concat(*base)["name"], ","), 256).alias("base_sha256"),
        F.array_join(F.array_sort(F.concat(*base, added))["name"], ",").alias("spans"),
        F.size("added").cast("long").alias("n_added"),
        F.size(F.filter("added", lambda s: s["kind"] == "secret")).cast("long").alias("n_secret"),
        F.size(F.concat(*pii.KINDS, F.transform("added", lambda s: s.dropFields("kind")))).cast("long").alias("n_spans"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Extract the article of every web page, without what surrounds it."""
    pages = html_extraction.extract_text(spark.read.parquet(f"{root}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
