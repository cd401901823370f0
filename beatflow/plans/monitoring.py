"""Reports on what a served model says: rhythm per monitor, and drift by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatflow.functions.fields import parsed_columns
from beatflow.functions.scoring import argmax, class_scores
from beatflow.operators import beats as B
from beatflow.operators.stored_models import load_model
from beatflow.plans.common import DEFAULT_MODEL_ID, valid_beat_rows
from beatflow.plans.sql_fragments import SQL_IS_TEST, SQL_VALID_BEATS, sql_parsed_lines, sql_scored
from beatflow.sources.tables import beat_models, beat_stream

VENTRICULAR = 2


def classified_messages(spark: SparkSession, root: str, model_id: int, *cols: str) -> DataFrame:
    """``(msg_id, prediction, *cols)`` of each distinct valid message. Redeliveries are
    exact copies, so they go last, when the rows are narrow."""
    keep = ["msg_id", *cols]
    parsed = parsed_columns(beat_stream(spark, root).select(*keep, "line"), "line", B.BEAT_WIDTH, keep=keep)
    model = load_model(beat_models(spark, root), model_id)
    scored = parsed.where("reject_reason IS NULL").withColumn("prediction", argmax(class_scores(F.col("signal"), model)))
    return scored.select(*keep, "prediction").dropDuplicates(["msg_id"])


# ---------------------------------------------------------------- rhythm


def stretches(beats: DataFrame, order: list[str]) -> DataFrame:
    """Cut each channel's beats, in ``order``, into stretches that one task can hold, and
    sum up the episodes of each.

    ``beats`` has ``channel`` and ``ectopic``. An episode may go on in the next stretch, so
    the one that touches its start (``head``) and the one that touches its end (``tail``)
    are kept apart from those ``within``; ``unbroken`` stretches are all one episode."""
    cut = beats.repartitionByRange("channel", *order).withColumn("part", F.spark_partition_id())
    # Every other beat opens a group, which the episode after it joins.
    breaks = F.sum((~F.col("ectopic")).cast("long")).over(Window.partitionBy("part", "channel").orderBy(*order))
    groups = cut.withColumn("group", breaks).groupBy("part", "channel", "group")
    episodes = groups.agg(F.count("*").alias("beats"), F.sum(F.col("ectopic").cast("long")).alias("length"))
    last = F.max("group").over(Window.partitionBy("part", "channel"))
    episodes = episodes.withColumn("last", last)
    length, within = F.col("length"), (F.col("group") > 0) & (F.col("group") < F.col("last"))
    return episodes.groupBy("part", "channel").agg(
        F.sum("beats").alias("beats"),
        F.sum("length").alias("ventricular"),
        F.coalesce(F.max(F.when(F.col("group") == 0, length)), F.lit(0)).alias("head"),
        F.max(F.when(F.col("group") == F.col("last"), length)).alias("tail"),
        (F.max("last") == 0).alias("unbroken"),
        F.struct(
            F.count_if(within & (length == 1)).alias("singles"),
            F.count_if(within & (length == 2)).alias("couplets"),
            F.count_if(within & (length >= 3)).alias("runs"),
            F.coalesce(F.max(F.when(within, length)), F.lit(0)).alias("longest"),
        ).alias("within"),
    )


def _with_episode(found: Column, length: Column) -> Column:
    """The counts in ``found`` after one more episode; none if ``length`` is 0."""
    return F.struct(
        (found["singles"] + (length == 1).cast("long")).alias("singles"),
        (found["couplets"] + (length == 2).cast("long")).alias("couplets"),
        (found["runs"] + (length >= 3).cast("long")).alias("runs"),
        F.greatest(found["longest"], length).alias("longest"),
    )


def _join_stretch(state: Column, stretch: Column) -> Column:
    """Append a stretch to those before it, of which an episode may still be ``open``."""
    reached = state["open"] + stretch["head"]
    closed, inner = _with_episode(state["found"], reached), stretch["within"]
    both = F.struct(*[(closed[c] + inner[c]).alias(c) for c in ("singles", "couplets", "runs")], F.greatest(closed["longest"], inner["longest"]).alias("longest"))
    return F.struct(
        F.when(stretch["unbroken"], reached).otherwise(stretch["tail"]).alias("open"),
        F.when(stretch["unbroken"], state["found"]).otherwise(both).alias("found"),
    )


def ectopy_report(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Ventricular ectopic beats of each monitor, and how often they come singly, in
    pairs or in longer runs, in the order in which the monitor sent them.

    A busy monitor's beats spread over many tasks; joining their summaries gives the
    episodes of the whole."""
    beats = classified_messages(spark, root, model_id, "channel", "sent_at").where("sent_at IS NOT NULL")
    summaries = stretches(beats.withColumn("ectopic", F.col("prediction") == VENTRICULAR), ["sent_at", "msg_id"])
    zero = F.lit(0).cast("long")
    start = F.struct(zero.alias("open"), F.struct(*[zero.alias(c) for c in ("singles", "couplets", "runs", "longest")]).alias("found"))
    in_order = F.sort_array(F.collect_list(F.struct("part", "head", "tail", "unbroken", "within")))
    channels = summaries.groupBy("channel").agg(F.sum("beats").alias("beats"), F.sum("ventricular").alias("ventricular"), in_order.alias("parts"))
    episodes = F.aggregate("parts", start, _join_stretch, lambda state: _with_episode(state["found"], state["open"]))
    return channels.select("channel", "beats", "ventricular", F.inline(F.array(episodes)))


# ---------------------------------------------------------------- drift


def model_drift_by_day(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Share of each predicted class among a day's arrivals against its share among the
    training beats, for every class and day."""
    labels = B.train_rows(valid_beat_rows(spark, root, "beat_id", "label")).dropDuplicates(["beat_id"])
    per_class = lambda value: F.array(*[F.count_if(value == k) for k in B.CLASS_LABELS])
    trained = labels.agg(per_class(F.col("label")).alias("n"), F.count("*").alias("all"))
    trained = trained.select("all", F.posexplode("n").alias("class", "n")).select("class", F.try_divide("n", "all").alias("train_share"))
    messages = classified_messages(spark, root, model_id, "arrived_at")
    days = messages.groupBy(F.to_date("arrived_at").alias("day")).agg(per_class(F.col("prediction")).alias("n"), F.count("*").alias("all"))
    found = days.select("day", "all", F.posexplode("n").alias("class", "n")).join(trained, "class")
    share = F.col("n") / F.col("all")
    return found.select(
        "day", F.col("class").cast("double").alias("prediction"), "n", share.alias("share"), "train_share", (share - F.col("train_share")).alias("difference")
    )


# ---------------------------------------------------------------- the same results in DuckDB SQL

_MESSAGES = f"""{sql_parsed_lines("(SELECT DISTINCT ON (msg_id) * FROM beat_stream)", B.BEAT_WIDTH, False)},
valid_messages AS (SELECT msg_id, channel, sent_at, arrived_at, CAST(NULL AS INTEGER) AS label, vals AS signal
                   FROM parsed WHERE reject_reason IS NULL),
{sql_scored(DEFAULT_MODEL_ID, 'TRUE', 'valid_messages', 'msg_id')}"""

ECTOPY_REPORT_SQL = f"""
WITH {_MESSAGES},
beats AS (
  SELECT channel, prediction = 2 AS ectopic,
         count(*) FILTER (prediction <> 2) OVER (PARTITION BY channel ORDER BY sent_at, msg_id ROWS UNBOUNDED PRECEDING) AS breaks
  FROM scored JOIN valid_messages USING (msg_id) WHERE sent_at IS NOT NULL),
episodes AS (SELECT channel, count(*) AS beats, count(*) FILTER (ectopic) AS length FROM beats GROUP BY channel, breaks)
SELECT channel, CAST(sum(beats) AS BIGINT) AS beats, CAST(sum(length) AS BIGINT) AS ventricular,
       count(*) FILTER (length = 1) AS singles, count(*) FILTER (length = 2) AS couplets,
       count(*) FILTER (length > 2) AS runs, max(length) AS longest
FROM episodes GROUP BY channel"""

MODEL_DRIFT_BY_DAY_SQL = f"""
WITH {_MESSAGES}, {SQL_VALID_BEATS},
trained AS (SELECT label FROM valid WHERE NOT {SQL_IS_TEST}),
days AS (SELECT CAST(arrived_at AS DATE) AS day, prediction FROM scored JOIN valid_messages USING (msg_id)),
cells AS (
  SELECT day, k.c AS c, count(*) FILTER (prediction = k.c) AS n, count(*) AS total
  FROM days, (SELECT unnest(range(5)) AS c) k GROUP BY day, k.c),
shares AS (
  SELECT day, CAST(c AS DOUBLE) AS prediction, n, n / total AS share,
         (SELECT count(*) FILTER (label = c) / nullif(count(*), 0) FROM trained) AS train_share FROM cells)
SELECT *, share - train_share AS difference FROM shares"""
