"""The end-to-end job: train and select a model from the CSV export, then
classify every message of the monitor stream with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatflow.operators.stored_models import load_model
from beatflow.plans.training import train_and_select_job
from beatflow.session import run_dir
from beatflow.streaming import jobs as J
from beatflow.streaming.monitor import classify_stream


def train_and_stream(spark: SparkSession, root: str, work_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Tune, select and refit on the CSV export, keep the final model as a
    stored-model table, then serve it on the stream.

    Returns the stream's prediction table: one row per distinct message with
    its prediction or reject reason.
    """
    wd = work_dir or run_dir(spark, "train-and-stream")
    _, final_dir = train_and_select_job(spark, root, f"{wd}/train")
    model = load_model(spark.read.parquet(f"{final_dir}/beat_models.parquet"), 1)
    return classify_stream(spark, J.read_table_stream(spark, root), model, f"{wd}/serve", trigger)
