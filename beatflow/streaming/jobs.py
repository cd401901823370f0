"""Structured Streaming jobs over the monitor message log.

Input is ``(msg_id, channel, sent_at, arrived_at, line)``. Lines are parsed and
scored with exactly the column expressions the batch jobs use, so a message
gets the same signal, reject reason and prediction either way.

Delivery guarantees:

- Row sinks are Spark's Parquet file sink with a checkpoint: each micro-batch
  is committed once, so a stopped and restarted query neither loses nor
  repeats rows.
- Redelivered copies are exact copies of an earlier message. By default they
  are dropped by exact de-duplication on ``msg_id``: the state store keeps
  one small key per message (use the RocksDB state store provider for large
  streams), and the result does not depend on arrival order or batching.
- Running counts are written in update mode through ``foreachBatch`` as an
  upsert log (each changed row tagged with its batch id, appended). The
  current table is the latest version of every key, so a replayed batch only
  writes rows equal to ones already there.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beatflow.functions.fields import parsed_columns
from beatflow.functions.scoring import LayeredModel, argmax, class_scores
from beatflow.operators.beats import BEAT_WIDTH
from beatflow.sources.tables import BEAT_STREAM_SCHEMA, table_path

# ---------------------------------------------------------------- sources


def stream_glob(path: str) -> str:
    """A file-stream source needs a folder or a glob; turn a table path into a
    glob that matches exactly that path (a single file or a folder of parts)."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_messages(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message log as a stream of Parquet files, with its declared schema."""
    reader = spark.readStream.schema(BEAT_STREAM_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def read_table_stream(spark: SparkSession, root: str, name: str = "beat_stream", **options) -> DataFrame:
    return read_messages(spark, stream_glob(table_path(root, name)), **options)


def read_text_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bare text lines as ``(line)`` from files that arrive in ``folder``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.text(folder).select(F.col("value").alias("line"))


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket as ``(line)``; for demos only, as the socket
    source cannot replay after a failure."""
    raw = spark.readStream.format("socket").option("host", host).option("port", int(port)).load()
    return raw.select(F.col("value").alias("line"))


# ---------------------------------------------------------------- transformations


def parse_messages(messages: DataFrame, width: int = BEAT_WIDTH) -> DataFrame:
    """Add ``signal`` (null when rejected) and ``reject_reason`` (null when valid)."""
    return parsed_columns(messages, "line", width).drop("label")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Drop redelivered copies of a message (see the module notes)."""
    return messages.dropDuplicates(["msg_id"])


def with_prediction(parsed: DataFrame, model: LayeredModel) -> DataFrame:
    """``prediction`` for valid lines, null for rejected ones."""
    pred = argmax(class_scores(F.col("signal"), model))
    return parsed.withColumn("prediction", F.when(F.col("reject_reason").isNull(), pred))


# ---------------------------------------------------------------- sinks


def append_to_table(df: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Append rows to a Parquet table with exactly-once commits."""
    trigger = trigger or {"availableNow": True}
    return (
        df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def upsert_log(df: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write an aggregation's changed rows per batch, tagged with the batch id."""
    trigger = trigger or {"availableNow": True}

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(out_dir)

    return (
        df.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(**trigger)
        .start()
    )


def latest_versions(spark: SparkSession, out_dir: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current table of an upsert log: the newest version of every key."""
    log = spark.read.parquet(out_dir)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def run_session(query: StreamingQuery, seconds: float, quiet_seconds: float | None = None) -> bool:
    """Let ``query`` run for ``seconds``, then stop it once the batch in hand is done.

    Starting the same query again goes on from its checkpoint. A batch that begins in the
    moment of stopping is not committed, and the next session repeats it. With
    ``quiet_seconds``, a session also ends when no input has come for that long; returns
    whether it ended so."""
    limit = time.monotonic() + seconds
    busy, seen, due = time.monotonic(), None, None
    while query.isActive:
        now, active, progress = time.monotonic(), query.status["isTriggerActive"], query.lastProgress
        batch = progress and (progress.batchId, progress.timestamp)
        if progress and progress.numInputRows and batch != seen:
            busy, seen = now, batch
        if now >= limit:
            due = due or (batch,)
            if progress and (not active or batch != due[0]):
                query.stop()
                return False
        elif active or not progress:
            busy = now
        elif quiet_seconds is not None and now - busy >= quiet_seconds:
            query.stop()
            return True
        time.sleep(0.02)
    run(query)
    return True


def run(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input, surfacing failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
