"""Folders of text files, read in blocks by many tasks, with line numbers.

Spark splits a large file into blocks, and no task knows how many lines the blocks
before its own hold. So every line first takes its place within its block. Once the
lines are written, one small row per block says how many it has, and adding up the
blocks before gives each line's number in its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = ["file_name", "block_start"]


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, block_start, place, line)`` for every line of every file.

    A line ends at a line feed only, so a carriage return stays part of it. ``place``
    rises with the lines of a block, which are read by one task. In a folder that is
    partitioned by ``file_name``, that value names the file."""
    text = spark.read.option("lineSep", "\n").text(folder)
    name = F.col("file_name").cast("string") if "file_name" in text.columns else F.col("_metadata.file_name")
    return text.select(
        name.alias("file_name"),
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Replace ``block_start`` and ``place`` by ``line_no``, counted from 1 in each file.

    ``lines`` must be stored rows: reading the files again may cut other blocks."""
    blocks = lines.groupBy(*BLOCK).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(*BLOCK, (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    numbered = lines.join(starts, BLOCK)
    return numbered.withColumn("line_no", F.col("place") + F.col("shift")).drop("block_start", "place", "shift")
