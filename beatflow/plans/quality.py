"""Ingest and data-quality jobs: raw CSV views, validation, de-duplication,
reject summaries, CSV export and per-position statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatflow.functions.fields import parsed_columns
from beatflow.functions.formatting import beat_line
from beatflow.operators import beats as B
from beatflow.operators import csv_lines as C
from beatflow.operators.stats import mean_by_position, position_stats
from beatflow.plans.sql_fragments import (
    SQL_BEAT_REASON,
    SQL_FIELD_WHITESPACE,
    SQL_NUMERIC_PATTERN,
    SQL_VALID_BEATS,
    sql_parsed_lines,
)
from beatflow.session import run_dir
from beatflow.sources.csv_files import read_lines, with_line_numbers
from beatflow.sources.tables import beat_csv_lines, beat_signals, beat_stream


def scan_csv(spark: SparkSession, root: str) -> DataFrame:
    """Each CSV line as the list of its raw text fields."""
    return C.raw_fields(beat_csv_lines(spark, root))


def cast_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Each CSV line with every field cast to float32, the label included."""
    return C.cast_values(beat_csv_lines(spark, root))


def assemble_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Lines of 188 numeric fields as ``(features, label)`` with no other check."""
    return C.assemble(beat_csv_lines(spark, root))


def write_ingest(lines: DataFrame, out_dir: str) -> str:
    """Validate ``lines`` and write them once, split by outcome.

    One pass writes ``outcome=valid`` (the typed beat table: line key, label,
    signal) and ``outcome=rejected`` (the quarantine: line key, original text,
    reason) as partitions of one Parquet table, so the lines are parsed once
    and nothing is cached. Every row keeps ``line_digest``, the MD5 of its
    text, so equal lines can be kept together without storing the text
    twice. Returns the table's location.
    """
    _by_outcome(lines).write.partitionBy("outcome").parquet(out_dir)
    return out_dir


def _by_outcome(lines: DataFrame) -> DataFrame:
    """Validated ``lines``; the text stays with the rejected ones only."""
    valid = F.col("reject_reason").isNull()
    return C.parsed(lines).select(
        *[c for c in lines.columns if c != "line"],
        F.md5(F.col("line")).alias("line_digest"),
        F.when(~valid, F.col("line")).alias("line"),
        "label",
        "signal",
        "reject_reason",
        F.when(valid, F.lit("valid")).otherwise(F.lit("rejected")).alias("outcome"),
    )


def ingest_labelled_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole ingest job: validate every CSV line, write the valid beats as a
    typed table and the rejects to quarantine, and return one row per line."""
    out_dir = out_dir or run_dir(spark, "ingest")
    write_ingest(beat_csv_lines(spark, root), out_dir)
    return spark.read.parquet(out_dir).select(
        "line_id", "file_name", "line_no", "label", "signal", "reject_reason"
    )


def ingest_folder(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The ingest job on real files: read a folder of headerless CSV files, validate
    every line, write the valid beats as a typed table and quarantine the rest with
    file, line number, text and reason.

    The text is read and parsed once. The typed rows, a sixth of its size, are staged so
    that their line numbers can be added up over the blocks of each file."""
    out_dir = out_dir or run_dir(spark, "ingest-folder")
    _by_outcome(read_lines(spark, folder)).write.parquet(f"{out_dir}/staged")
    numbered = with_line_numbers(spark.read.parquet(f"{out_dir}/staged"))
    numbered.write.partitionBy("outcome").parquet(f"{out_dir}/beats")
    return spark.read.parquet(f"{out_dir}/beats").select("file_name", "line_no", "label", "signal", "reject_reason")


def validate_beat_signals(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One row per beat with its reject reason; valid beats and the quarantine
    are written as the two outcome partitions of one table."""
    out_dir = out_dir or run_dir(spark, "validated-beats")
    once = B.one_per_beat(beat_signals(spark, root).select("beat_id", "record_id", "label", "signal"))
    checked = B.with_reject_reason(once)
    checked.withColumn(
        "outcome", F.when(F.col("reject_reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))
    ).write.partitionBy("outcome").parquet(out_dir)
    return spark.read.parquet(out_dir).select("beat_id", "record_id", "label", "signal", "reject_reason")


def dedupe_beats(spark: SparkSession, root: str) -> DataFrame:
    """One row per beat_id with all columns; nothing else is dropped."""
    return B.one_per_beat(beat_signals(spark, root))


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and rejected rows per source and reason.

    ``csv`` counts every line, ``table`` every distinct beat and ``stream``
    every distinct message. Reasons are computed row by row, then only the
    ``(key, reason)`` pair is shuffled to remove copies.
    """
    csv = C.parsed(beat_csv_lines(spark, root)).select(
        F.lit("csv").alias("source"), F.coalesce("reject_reason", F.lit("valid")).alias("reason")
    )
    table = (
        B.with_reject_reason(beat_signals(spark, root).select("beat_id", "label", "signal"))
        .select("beat_id", F.coalesce("reject_reason", F.lit("valid")).alias("reason"))
        .dropDuplicates(["beat_id"])
        .select(F.lit("table").alias("source"), "reason")
    )
    stream = (
        parsed_columns(beat_stream(spark, root).select("msg_id", "line"), "line", B.BEAT_WIDTH, keep=["msg_id"])
        .select("msg_id", F.coalesce("reject_reason", F.lit("valid")).alias("reason"))
        .dropDuplicates(["msg_id"])
        .select(F.lit("stream").alias("source"), "reason")
    )
    return csv.unionByName(table).unionByName(stream).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n"))


def export_beats_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write valid beats as headerless CSV text (samples then label) and return
    ``(beat_id, line)``.

    Lines are formatted once into a keyed Parquet table; the text files are
    written from that table, so formatting never runs twice.
    """
    out_dir = out_dir or run_dir(spark, "export-csv")
    keyed = f"{out_dir}/keyed"
    once = B.one_per_beat(B.valid_rows(beat_signals(spark, root)).select("beat_id", "label", "signal"))
    once.select("beat_id", beat_line(F.col("signal"), F.col("label")).alias("line")).write.parquet(keyed)
    lines = spark.read.parquet(keyed)
    lines.select("line").write.text(f"{out_dir}/csv")
    return lines


def feature_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each sample position."""
    return position_stats(B.one_per_beat(B.valid_rows(beat_signals(spark, root)).select("beat_id", "signal")))


def class_mean_signal(spark: SparkSession, root: str) -> DataFrame:
    """Mean sample at each position per class."""
    once = B.one_per_beat(B.valid_rows(beat_signals(spark, root)).select("beat_id", "label", "signal"))
    return mean_by_position(once, "label")


def record_class_mix(spark: SparkSession, root: str) -> DataFrame:
    """Classes per monitoring record over valid beats, each beat once.

    ``(record_id, label, n, share)`` with share the label's part of the
    record's beats. The aggregation is partial on every task, so the record
    that holds a tenth of all beats costs no more than any other.
    """
    once = B.one_per_beat(B.valid_rows(beat_signals(spark, root)).select("beat_id", "record_id", "label"))
    counts = once.groupBy("record_id", "label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("record_id"))
    return counts.select("record_id", "label", "n", (F.col("n") / total).alias("share"))


def lead_quality(spark: SparkSession, root: str) -> DataFrame:
    """Valid and rejected beats per lead name, each beat once.

    Lead names are folded to upper case with surrounding white space removed
    (``'mlii '`` counts as ``MLII``); a missing lead is reported as null.
    ``(lead, reason, n)`` with reason ``valid`` or the reject reason.
    """
    rows = B.with_reject_reason(beat_signals(spark, root).select("beat_id", "lead", "label", "signal"))
    narrow = rows.select(
        "beat_id",
        F.upper(F.trim(F.col("lead"), F.lit(" \t\r\n"))).alias("lead"),
        F.coalesce("reject_reason", F.lit("valid")).alias("reason"),
    ).dropDuplicates(["beat_id"])
    return narrow.groupBy("lead", "reason").agg(F.count(F.lit(1)).alias("n"))


def channel_reject_rate(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes of each sending monitor's distinct messages.

    ``(channel, reason, n, share)``: reason is ``valid`` or the stream reject
    reason, share the part of that channel's messages. Channel names are
    compared exactly.
    """
    parsed = parsed_columns(beat_stream(spark, root).select("msg_id", "channel", "line"), "line", B.BEAT_WIDTH, keep=["msg_id", "channel"])
    once = parsed.select("msg_id", "channel", F.coalesce("reject_reason", F.lit("valid")).alias("reason")).dropDuplicates(["msg_id"])
    counts = once.groupBy("channel", "reason").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("channel"))
    return counts.select("channel", "reason", "n", (F.col("n") / total).alias("share"))


# Upper bounds (seconds, exclusive) and names of the arrival-delay bands.
DELAY_BANDS = [(0, "negative"), (60, "under_1m"), (600, "1m_to_10m"), (3600, "10m_to_1h"), (21600, "1h_to_6h")]
DELAY_BAND_LAST = "6h_or_more"


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Distinct messages by delay from ``sent_at`` to ``arrived_at``, in bands,
    for sizing event-time watermarks from the data.

    ``(band, n, max_delay_seconds)``; messages without ``sent_at`` are left out.
    """
    once = beat_stream(spark, root).select("msg_id", "sent_at", "arrived_at").dropDuplicates(["msg_id"])
    seconds = F.expr("timestampdiff(MICROSECOND, sent_at, arrived_at)") / F.lit(1_000_000.0)
    band = F.lit(DELAY_BAND_LAST)
    for bound, name in reversed(DELAY_BANDS):
        band = F.when(seconds < bound, F.lit(name)).otherwise(band)
    return (
        once.filter(F.col("sent_at").isNotNull())
        .select(band.alias("band"), seconds.alias("s"))
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("n"), F.max("s").alias("max_delay_seconds"))
    )


# ---------------------------------------------------------------- the same results in DuckDB SQL

SCAN_CSV_SQL = """
SELECT line_id, CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields, string_split(line, ',') AS fields
FROM beat_csv_lines"""

CAST_NUMERIC_SQL = f"""
SELECT line_id,
       list_transform(string_split(line, ','), lambda x: CASE
         WHEN regexp_full_match(trim(x, {SQL_FIELD_WHITESPACE}), {SQL_NUMERIC_PATTERN})
         THEN TRY_CAST(trim(x, {SQL_FIELD_WHITESPACE}) AS FLOAT) END) AS "values"
FROM beat_csv_lines"""

ASSEMBLE_VECTORS_SQL = f"""
WITH c AS ({CAST_NUMERIC_SQL})
SELECT line_id, list_transform("values"[1:187], lambda x: x::DOUBLE) AS features, "values"[188]::DOUBLE AS label
FROM c
WHERE len("values") = 188 AND len(list_filter("values", lambda x: x IS NULL)) = 0"""

INGEST_LABELLED_CSV_SQL = f"""
WITH {sql_parsed_lines('beat_csv_lines', 187, True)}
SELECT line_id, file_name, line_no,
       CASE WHEN reject_reason IS NULL THEN CAST(lab AS INTEGER) END AS label,
       CASE WHEN reject_reason IS NULL THEN vals END AS signal,
       reject_reason
FROM parsed"""

VALIDATE_BEAT_SIGNALS_SQL = f"""
SELECT beat_id, record_id, label, signal, {SQL_BEAT_REASON} AS reject_reason
FROM (SELECT DISTINCT ON (beat_id) beat_id, record_id, label, signal FROM beat_signals)"""

DEDUPE_BEATS_SQL = """
SELECT DISTINCT ON (beat_id) beat_id, record_id, lead, beat_at, ingested_at, label, signal FROM beat_signals"""

REJECT_REASON_COUNTS_SQL = f"""
WITH {sql_parsed_lines('beat_csv_lines', 187, True)},
csv AS (SELECT 'csv' AS source, coalesce(reject_reason, 'valid') AS reason FROM parsed),
tbl AS (
  SELECT 'table' AS source, coalesce(reason, 'valid') AS reason
  FROM (SELECT DISTINCT ON (beat_id) beat_id, {SQL_BEAT_REASON} AS reason FROM beat_signals)),
_sf AS (
  SELECT *, list_transform(string_split(line, ','), lambda x: trim(x, {SQL_FIELD_WHITESPACE})) AS t
  FROM (SELECT DISTINCT ON (msg_id) msg_id, line FROM beat_stream)),
_sp AS (
  SELECT *, len(t) AS nf, list_transform(t, lambda x: TRY_CAST(x AS FLOAT)) AS vals,
         len(list_filter(t, lambda x: NOT regexp_full_match(x, {SQL_NUMERIC_PATTERN}))) > 0 AS not_num
  FROM _sf),
strm AS (
  SELECT 'stream' AS source,
         CASE WHEN nf <> 187 THEN 'wrong_width' WHEN not_num THEN 'not_numeric'
              WHEN len(list_filter(vals, lambda x: isnan(x) OR isinf(x))) > 0 THEN 'not_finite' ELSE 'valid' END AS reason
  FROM _sp)
SELECT source, reason, count(*) AS n
FROM (SELECT * FROM csv UNION ALL SELECT * FROM tbl UNION ALL SELECT * FROM strm)
GROUP BY source, reason"""

EXPORT_BEATS_CSV_SQL = f"""
WITH {SQL_VALID_BEATS}
SELECT beat_id,
       array_to_string(list_transform(signal, lambda x: printf('%.18e', x::DOUBLE)) || [printf('%.18e', label::DOUBLE)], ',') AS line
FROM valid"""

FEATURE_STATS_SQL = f"""
WITH {SQL_VALID_BEATS},
s AS (SELECT generate_subscripts(signal, 1) - 1 AS position, unnest(signal) AS x FROM valid)
SELECT CAST(position AS INTEGER) AS position, count(x) AS n, avg(x::DOUBLE) AS mean,
       stddev_samp(x::DOUBLE) AS stddev, min(x) AS min, max(x) AS max
FROM s GROUP BY position"""

CLASS_MEAN_SIGNAL_SQL = f"""
WITH {SQL_VALID_BEATS},
s AS (SELECT label, generate_subscripts(signal, 1) - 1 AS position, unnest(signal) AS x FROM valid)
SELECT label, CAST(position AS INTEGER) AS position, count(x) AS n, avg(x::DOUBLE) AS mean
FROM s GROUP BY label, position"""

RECORD_CLASS_MIX_SQL = f"""
WITH {SQL_VALID_BEATS},
c AS (SELECT record_id, label, count(*) AS n FROM valid GROUP BY ALL)
SELECT record_id, label, n, n / sum(n) OVER (PARTITION BY record_id) AS share FROM c"""

LEAD_QUALITY_SQL = f"""
WITH once AS (
  SELECT DISTINCT ON (beat_id) upper(trim(lead, {SQL_FIELD_WHITESPACE})) AS lead,
         coalesce({SQL_BEAT_REASON}, 'valid') AS reason
  FROM beat_signals)
SELECT lead, reason, count(*) AS n FROM once GROUP BY ALL"""

_DISTINCT_STREAM_PARSED = sql_parsed_lines("(SELECT DISTINCT ON (msg_id) * FROM beat_stream)", 187, False)

CHANNEL_REJECT_RATE_SQL = f"""
WITH {_DISTINCT_STREAM_PARSED},
c AS (SELECT channel, coalesce(reject_reason, 'valid') AS reason, count(*) AS n FROM parsed GROUP BY ALL)
SELECT channel, reason, n, n / sum(n) OVER (PARTITION BY channel) AS share FROM c"""

_BAND_CASE = "CASE " + " ".join(f"WHEN s < {b} THEN '{n}'" for b, n in DELAY_BANDS) + f" ELSE '{DELAY_BAND_LAST}' END"

LATE_ARRIVALS_SQL = f"""
WITH once AS (SELECT DISTINCT ON (msg_id) msg_id, sent_at, arrived_at FROM beat_stream),
d AS (SELECT (epoch_us(arrived_at) - epoch_us(sent_at)) / 1000000.0 AS s FROM once WHERE sent_at IS NOT NULL)
SELECT {_BAND_CASE} AS band, count(*) AS n, max(s) AS max_delay_seconds FROM d GROUP BY ALL"""
