"""Streaming jobs over the monitor log, each returning its final result.

Every job reads the log as a stream, runs until the available input is
drained (or with any trigger given), and returns the batch view of what its
sink holds. ``work_dir`` holds sinks and checkpoints: re-running a job with
the same ``work_dir`` restarts it from its checkpoint, so stops and restarts
give the same final table as one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatflow.operators.beats import BEAT_WIDTH
from beatflow.operators.stored_models import load_model
from beatflow.plans.sql_fragments import sql_parsed_lines, sql_scored
from beatflow.session import run_dir
from beatflow.sources.tables import beat_models
from beatflow.streaming import jobs as J

DEFAULT_MODEL_ID = 101


def minute_of(ntz: str):
    """A TIMESTAMP_NTZ truncated to its whole minute, built from its wall-clock
    fields so no time zone is involved."""
    c = F.col(ntz)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.lit(0))


def _source(spark: SparkSession, root: str, source: str | None, max_files_per_trigger: int | None) -> DataFrame:
    if source is not None:
        return J.read_messages(spark, source, max_files_per_trigger)
    return J.read_table_stream(spark, root, max_files_per_trigger=max_files_per_trigger)


def _dirs(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return work_dir or run_dir(spark, name)


def stream_source(spark, root, work_dir=None, source=None, trigger=None, max_files_per_trigger=None) -> DataFrame:
    """Every delivered message, unchanged, landed through a stream."""
    wd = _dirs(spark, "stream-source", work_dir)
    J.run(J.append_to_table(_source(spark, root, source, max_files_per_trigger), f"{wd}/rows", f"{wd}/checkpoint", trigger))
    return spark.read.parquet(f"{wd}/rows").select("msg_id", "channel", "sent_at", "arrived_at", "line")


def stream_parse(spark, root, work_dir=None, source=None, trigger=None, max_files_per_trigger=None) -> DataFrame:
    """Every delivered message with its parsed signal or reject reason."""
    wd = _dirs(spark, "stream-parse", work_dir)
    parsed = J.parse_messages(_source(spark, root, source, max_files_per_trigger)).select("msg_id", "signal", "reject_reason")
    J.run(J.append_to_table(parsed, f"{wd}/rows", f"{wd}/checkpoint", trigger))
    return spark.read.parquet(f"{wd}/rows").select("msg_id", "signal", "reject_reason")


def stream_rejects(spark, root, work_dir=None, source=None, trigger=None, max_files_per_trigger=None) -> DataFrame:
    """Quarantine: each distinct rejected message with its original line and reason."""
    wd = _dirs(spark, "stream-rejects", work_dir)
    msgs = J.distinct_messages(_source(spark, root, source, max_files_per_trigger))
    rejects = J.parse_messages(msgs).filter(F.col("reject_reason").isNotNull())
    out = rejects.select("msg_id", "channel", "arrived_at", "line", "reject_reason")
    J.run(J.append_to_table(out, f"{wd}/quarantine", f"{wd}/checkpoint", trigger))
    return spark.read.parquet(f"{wd}/quarantine").select("msg_id", "channel", "arrived_at", "line", "reject_reason")


def stream_score(spark, root, model_id: int = DEFAULT_MODEL_ID, work_dir=None, source=None, trigger=None, max_files_per_trigger=None) -> DataFrame:
    """Prediction of every delivered valid message, redeliveries included."""
    wd = _dirs(spark, "stream-score", work_dir)
    model = load_model(beat_models(spark, root), model_id)
    parsed = J.parse_messages(_source(spark, root, source, max_files_per_trigger))
    scored = J.with_prediction(parsed.filter(F.col("reject_reason").isNull()), model)
    out = scored.select("msg_id", "channel", "arrived_at", "prediction")
    J.run(J.append_to_table(out, f"{wd}/rows", f"{wd}/checkpoint", trigger))
    return spark.read.parquet(f"{wd}/rows").select("msg_id", "channel", "arrived_at", "prediction")


def land_stream_lines(spark, root, work_dir=None, source=None, trigger=None, max_files_per_trigger=None) -> DataFrame:
    """Land each distinct message once, valid or not, restart-safe."""
    wd = _dirs(spark, "land-stream", work_dir)
    msgs = J.distinct_messages(_source(spark, root, source, max_files_per_trigger))
    J.run(J.append_to_table(msgs, f"{wd}/landed", f"{wd}/checkpoint", trigger))
    return spark.read.parquet(f"{wd}/landed").select("msg_id", "channel", "sent_at", "arrived_at", "line")


def classify_stream(spark: SparkSession, messages: DataFrame, model, work_dir: str, trigger=None) -> DataFrame:
    """Classify distinct messages with ``model`` into ``{work_dir}/messages``.

    Its partition ``outcome=rejected`` is the quarantine, which also keeps the original
    lines. One query writes both, so each message is parsed once, one state store knows
    the messages seen, and a batch is committed to both or to neither.
    """
    parsed = J.with_prediction(J.parse_messages(J.distinct_messages(messages)), model)
    rejected = F.col("reject_reason").isNotNull()
    rows = parsed.select(
        "msg_id",
        "channel",
        "arrived_at",
        "prediction",
        "reject_reason",
        F.when(rejected, F.col("line")).alias("line"),
        F.when(rejected, "rejected").otherwise("valid").alias("outcome"),
    )
    J.run(J.append_to_table(rows, f"{work_dir}/messages", f"{work_dir}/checkpoint", trigger, ("outcome",)))
    return spark.read.parquet(f"{work_dir}/messages").select("msg_id", "channel", "arrived_at", "prediction", "reject_reason")


def serve_lines(spark: SparkSession, lines: DataFrame, model, work_dir: str, seconds: float = 50.0, quiet_seconds: float | None = None) -> bool:
    """One serving session: classify bare text ``lines`` every second until the time
    limit, into ``{work_dir}/lines``.

    Call it again with the same ``work_dir`` to go on where it stopped. Bad lines are kept
    with their reason. Repeated lines stay, as nothing tells a redelivery from an equal
    beat. Returns whether the source went quiet for ``quiet_seconds``."""
    scored = J.with_prediction(J.parse_messages(lines), model).select("line", "prediction", "reject_reason")
    query = J.append_to_table(scored, f"{work_dir}/lines", f"{work_dir}/checkpoint", {"processingTime": "1 second"})
    return J.run_session(query, seconds, quiet_seconds)


def stream_classify(spark, root, model_id: int = DEFAULT_MODEL_ID, work_dir=None, source=None, trigger=None, max_files_per_trigger=None) -> DataFrame:
    """Whole streaming job: classify each distinct message, quarantine bad lines."""
    wd = _dirs(spark, "stream-classify", work_dir)
    model = load_model(beat_models(spark, root), model_id)
    return classify_stream(spark, _source(spark, root, source, max_files_per_trigger), model, wd, trigger)


def _counts(spark, root, name, keys, prepare, work_dir, source, trigger, max_files_per_trigger) -> DataFrame:
    wd = _dirs(spark, name, work_dir)
    msgs = J.distinct_messages(_source(spark, root, source, max_files_per_trigger))
    counts = prepare(J.parse_messages(msgs)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    J.run(J.upsert_log(counts, f"{wd}/upserts", f"{wd}/checkpoint", trigger))
    return J.latest_versions(spark, f"{wd}/upserts", list(keys), ["n"])


def stream_prediction_counts(spark, root, model_id: int = DEFAULT_MODEL_ID, work_dir=None, source=None, trigger=None, max_files_per_trigger=None) -> DataFrame:
    """Running count of distinct valid messages per predicted class."""
    model = load_model(beat_models(spark, root), model_id)

    def prepare(parsed):
        return J.with_prediction(parsed.filter(F.col("reject_reason").isNull()), model)

    return _counts(spark, root, "stream-prediction-counts", ["prediction"], prepare, work_dir, source, trigger, max_files_per_trigger)


def stream_reject_counts(spark, root, work_dir=None, source=None, trigger=None, max_files_per_trigger=None) -> DataFrame:
    """Running count of distinct messages per outcome (valid or reject reason)."""

    def prepare(parsed):
        return parsed.withColumn("reason", F.coalesce("reject_reason", F.lit("valid")))

    return _counts(spark, root, "stream-reject-counts", ["reason"], prepare, work_dir, source, trigger, max_files_per_trigger)


def stream_class_mix_per_minute(spark, root, model_id: int = DEFAULT_MODEL_ID, work_dir=None, source=None, trigger=None, max_files_per_trigger=None) -> DataFrame:
    """Distinct valid messages per minute of ``sent_at`` and predicted class.

    Minutes are keys of an update-mode aggregation with no watermark on
    ``sent_at``, so a message buffered for hours still lands in its own minute;
    the state holds one row per minute and class, growing with the time the
    stream spans, not with its volume.
    """
    model = load_model(beat_models(spark, root), model_id)

    def prepare(parsed):
        valid = parsed.filter(F.col("reject_reason").isNull() & F.col("sent_at").isNotNull())
        return J.with_prediction(valid, model).withColumn("window_start", minute_of("sent_at"))

    return _counts(spark, root, "stream-class-mix", ["window_start", "prediction"], prepare, work_dir, source, trigger, max_files_per_trigger)


def stream_counts_by_channel(spark, root, model_id: int = DEFAULT_MODEL_ID, work_dir=None, source=None, trigger=None, max_files_per_trigger=None) -> DataFrame:
    """Running count of distinct valid messages per channel and predicted class."""
    model = load_model(beat_models(spark, root), model_id)

    def prepare(parsed):
        return J.with_prediction(parsed.filter(F.col("reject_reason").isNull()), model)

    return _counts(spark, root, "stream-channel-counts", ["channel", "prediction"], prepare, work_dir, source, trigger, max_files_per_trigger)


# ---------------------------------------------------------------- the same results in DuckDB SQL (batch)

_PARSED_STREAM = sql_parsed_lines("beat_stream", BEAT_WIDTH, False)
_DISTINCT_PARSED = sql_parsed_lines("(SELECT DISTINCT ON (msg_id) * FROM beat_stream)", BEAT_WIDTH, False)
_VALID_MSGS = f"""{_DISTINCT_PARSED},
vmsgs AS (SELECT msg_id, channel, sent_at, arrived_at, CAST(NULL AS INTEGER) AS label, vals AS signal
          FROM parsed WHERE reject_reason IS NULL)"""

STREAM_SOURCE_SQL = "SELECT msg_id, channel, sent_at, arrived_at, line FROM beat_stream"

STREAM_PARSE_SQL = f"""
WITH {_PARSED_STREAM}
SELECT msg_id, CASE WHEN reject_reason IS NULL THEN vals END AS signal, reject_reason FROM parsed"""

STREAM_REJECTS_SQL = f"""
WITH {_DISTINCT_PARSED}
SELECT msg_id, channel, arrived_at, line, reject_reason FROM parsed WHERE reject_reason IS NOT NULL"""

STREAM_SCORE_SQL = f"""
WITH {_PARSED_STREAM},
vrows AS (SELECT row_number() OVER () AS rid, msg_id, channel, arrived_at, CAST(NULL AS INTEGER) AS label, vals AS signal
          FROM parsed WHERE reject_reason IS NULL),
{sql_scored(DEFAULT_MODEL_ID, 'TRUE', 'vrows', 'rid')}
SELECT v.msg_id, v.channel, v.arrived_at, s.prediction FROM scored s JOIN vrows v USING (rid)"""

LAND_STREAM_LINES_SQL = "SELECT DISTINCT ON (msg_id) msg_id, channel, sent_at, arrived_at, line FROM beat_stream"

STREAM_CLASSIFY_SQL = f"""
WITH {_VALID_MSGS}, {sql_scored(DEFAULT_MODEL_ID, 'TRUE', 'vmsgs', 'msg_id')}
SELECT p.msg_id, p.channel, p.arrived_at, s.prediction, p.reject_reason
FROM parsed p LEFT JOIN scored s USING (msg_id)"""

STREAM_PREDICTION_COUNTS_SQL = f"""
WITH {_VALID_MSGS}, {sql_scored(DEFAULT_MODEL_ID, 'TRUE', 'vmsgs', 'msg_id')}
SELECT prediction, count(*) AS n FROM scored GROUP BY prediction"""

STREAM_REJECT_COUNTS_SQL = f"""
WITH {_DISTINCT_PARSED}
SELECT coalesce(reject_reason, 'valid') AS reason, count(*) AS n FROM parsed GROUP BY ALL"""

STREAM_CLASS_MIX_PER_MINUTE_SQL = f"""
WITH {_VALID_MSGS}, {sql_scored(DEFAULT_MODEL_ID, 'sent_at IS NOT NULL', 'vmsgs', 'msg_id')}
SELECT date_trunc('minute', v.sent_at) AS window_start, s.prediction, count(*) AS n
FROM scored s JOIN vmsgs v USING (msg_id) GROUP BY ALL"""

STREAM_COUNTS_BY_CHANNEL_SQL = f"""
WITH {_VALID_MSGS}, {sql_scored(DEFAULT_MODEL_ID, 'TRUE', 'vmsgs', 'msg_id')}
SELECT v.channel, s.prediction, count(*) AS n FROM scored s JOIN vmsgs v USING (msg_id) GROUP BY ALL"""
