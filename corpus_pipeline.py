"""The corpus pipeline: from raw documents to token ids.

``run`` applies the stages in order. Each takes the documents that the one before
kept and returns them with the same columns; the last returns token ids as well. Every
stage is written to the shared checkpoint folder before the next one starts, so a
failure repeats one stage at most.

The order saves work: texts without a language go first, shared boilerplate lines next,
so that they do not make different documents look alike, then near copies, then
documents that hold benchmark items.
"""

from __future__ import annotations

from beatflow.llm import bpe, decontamination, jaccard_join, language_id, line_dedup
from beatflow.session import run_dir
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language is found, and fill in missing
    ``lang``. Where no document has one to learn from, only texts without a letter go."""
    pieces = language_id.read_pieces()
    model = language_id.train(docs, pieces)
    if not model:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("doc"), language_id.identify(F.col("text"), model, pieces)["lang"].alias("found"))
    known = found.where(F.col("found") != language_id.UNKNOWN)
    return known.select(*[F.coalesce("doc.lang", "found").alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns])


def row_key() -> Column:
    """Tells rows apart that share a ``doc_id`` or have none. Unlike a bare null, equal
    keys always match."""
    return F.struct("doc_id", F.xxhash64("text").alias("text"))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose key is a ``doc_id`` of ``dropped``."""
    keyed = docs.select(F.struct("*").alias("doc"), row_key().alias("key"))
    return keyed.join(dropped.toDF("key"), "key", "left_anti").select("doc.*")


def keep_one_of_equal(docs: DataFrame) -> DataFrame:
    """Keep the row with the largest ``doc_id`` of those with the same text."""
    rank = F.struct("doc_id", *[c for c in docs.columns if c not in ("doc_id", "text")])
    rows = docs.groupBy(F.sha2(F.col("text").cast("binary"), 256)).agg(F.max_by(F.struct("*"), rank).alias("row"))
    return rows.select("row.*")


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that three documents or more share from all but one of them.

    Equal texts are reduced to one first. Otherwise their lines would count as shared,
    and each copy but one would stay as a remnant that no longer resembles the whole."""
    cleaned = line_dedup.drop_common_lines(keep_one_of_equal(docs))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are 80 % alike, and
    none that has lost all its words with the shared lines.

    The largest ``doc_id`` stays, since that document also kept the shared lines."""
    linked = jaccard_join.link_similar(docs.select(row_key().alias("doc_id"), "text"), n=5, percent=80)
    largest = linked.where("n_shingles > 0").groupBy("component_id").agg(F.max("doc_id").alias("doc_id"))
    copies = linked.select("doc_id").join(largest, "doc_id", "left_anti").distinct()
    return without(docs, copies)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    keyed = docs.select(row_key().alias("doc_id"), "text")
    leaks = decontamination.find_items(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return without(docs, leaks)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add packed token ids and their count. ``text`` is decoded from the ids, so
    what is stored is what a model will see."""
    read = docs.select(F.struct("*").alias("doc"), bpe.encode_and_decode(F.col("text"), bpe.read_ranks()).alias("tokens"))
    whole = read.select("doc.*", F.col("tokens.ids").alias("_ids"), F.col("tokens.bytes").cast("string").alias("_text"))
    return whole.withColumns({"text": F.col("_text"), "ids": F.col("_ids"), "n_tokens": (F.length("_ids") / 4).cast("long")}).drop("_ids", "_text")


STAGES = [
    ("language ID", keep_languages),
    ("line dedup", drop_common_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
