"""Streams equal batch, and stops/restarts neither lose nor repeat rows."""

import os
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from beatflow.operators.stored_models import load_model
from beatflow.sources.tables import beat_models
from beatflow.streaming import jobs as J
from beatflow.streaming import monitor
from compare import same_rows
from conftest import data_root


def _write_parts(src: str, folder: str, parts: list[int], n_parts: int) -> None:
    table = pq.read_table(src)
    size = -(-table.num_rows // n_parts)
    os.makedirs(folder, exist_ok=True)
    for p in parts:
        pq.write_table(table.slice(p * size, size), os.path.join(folder, f"part-{p:03d}.parquet"))
        time.sleep(0.05)


def _batch_distinct(spark, root):
    return spark.read.parquet(f"{root}/beat_stream.parquet").dropDuplicates(["msg_id"])


def test_land_restart_exactly_once(spark, scratch):
    root = data_root("odd")
    src = f"{scratch}/source"
    work = f"{scratch}/work"
    _write_parts(f"{root}/beat_stream.parquet", src, [0, 1], 4)
    first = monitor.land_stream_lines(spark, root, work_dir=work, source=src, max_files_per_trigger=1).count()
    _write_parts(f"{root}/beat_stream.parquet", src, [2, 3], 4)
    landed = monitor.land_stream_lines(spark, root, work_dir=work, source=src, max_files_per_trigger=1)
    assert 0 < first < landed.count()
    ok, msg = same_rows(landed.collect(), _batch_distinct(spark, root).select(*landed.columns).collect())
    assert ok, msg


def test_classify_restart_equals_single_run(spark, scratch):
    root = data_root("odd")
    src = f"{scratch}/source"
    _write_parts(f"{root}/beat_stream.parquet", src, [0, 1, 2], 3)
    single = monitor.stream_classify(spark, root, work_dir=f"{scratch}/one", source=src)
    split_src = f"{scratch}/source2"
    _write_parts(f"{root}/beat_stream.parquet", split_src, [0], 3)
    monitor.stream_classify(spark, root, work_dir=f"{scratch}/two", source=split_src, max_files_per_trigger=1)
    _write_parts(f"{root}/beat_stream.parquet", split_src, [1, 2], 3)
    restarted = monitor.stream_classify(spark, root, work_dir=f"{scratch}/two", source=split_src, max_files_per_trigger=1)
    ok, msg = same_rows(single.collect(), restarted.collect())
    assert ok, msg
    assert restarted.select("msg_id").distinct().count() == restarted.count()
    quarantine = spark.read.parquet(f"{scratch}/two/messages").where("outcome = 'rejected'")
    assert quarantine.where("line is not null").count() == restarted.filter(F.col("reject_reason").isNotNull()).count() > 0


def test_running_counts_restart(spark, scratch):
    root = data_root("odd")
    src = f"{scratch}/source"
    _write_parts(f"{root}/beat_stream.parquet", src, [0], 2)
    monitor.stream_reject_counts(spark, root, work_dir=f"{scratch}/w", source=src)
    _write_parts(f"{root}/beat_stream.parquet", src, [1], 2)
    counts = monitor.stream_reject_counts(spark, root, work_dir=f"{scratch}/w", source=src)
    assert sum(r.n for r in counts.collect()) == _batch_distinct(spark, root).count()


def test_sessions_of_any_length_give_the_same_lines(spark, scratch):
    root = data_root("odd")
    model = load_model(beat_models(spark, root), 101)
    bare = spark.read.parquet(f"{root}/beat_stream.parquet").select(F.translate("line", "\r\n", "  "))
    bare.repartition(6).write.text(f"{scratch}/live")
    sessions = {}
    for name, seconds in (("long", 60.0), ("short", 0.1)):
        sessions[name] = 1
        while not monitor.serve_lines(spark, J.read_text_lines(spark, f"{scratch}/live", 1), model, f"{scratch}/{name}", seconds, 3.0 if seconds > 1 else 0.0):
            sessions[name] += 1
            if sessions[name] > 8:
                break
    long, short = (spark.read.parquet(f"{scratch}/{name}/lines") for name in sessions)
    assert sessions["long"] == 1 and sessions["short"] > 5
    ok, msg = same_rows(long.collect(), short.collect())
    assert ok, msg
    assert long.count() == bare.count()
    scored = monitor.stream_score(spark, root).groupBy("prediction").count()
    served = long.where("reject_reason is null").groupBy("prediction").count()
    assert scored.exceptAll(served).count() == served.exceptAll(scored).count() == 0
    assert long.where("reject_reason is null and prediction is null").count() == 0
