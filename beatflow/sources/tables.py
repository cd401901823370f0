"""Declared schemas and readers for the beat tables.

Every reader passes an explicit schema, so no job ever infers types from the
data and column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BEAT_SIGNALS_SCHEMA = T.StructType(
    [
        T.StructField("beat_id", T.LongType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("lead", T.StringType()),
        T.StructField("beat_at", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("signal", T.ArrayType(T.FloatType())),
    ]
)

BEAT_CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

BEAT_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

BEAT_MODELS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("family", T.StringType()),
        T.StructField("strategy", T.StringType()),
        T.StructField("params", T.StringType()),
        T.StructField("layer", T.IntegerType()),
        T.StructField("unit", T.IntegerType()),
        T.StructField("bias", T.DoubleType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
    ]
)

SCHEMAS = {
    "beat_signals": BEAT_SIGNALS_SCHEMA,
    "beat_csv_lines": BEAT_CSV_LINES_SCHEMA,
    "beat_stream": BEAT_STREAM_SCHEMA,
    "beat_models": BEAT_MODELS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (a file or a folder of parts)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the beat tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def beat_signals(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "beat_signals")


def beat_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "beat_csv_lines")


def beat_stream(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "beat_stream")


def beat_models(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "beat_models")
