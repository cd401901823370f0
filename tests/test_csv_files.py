"""Ingest of CSV files cut into blocks."""

import os

from pyspark.sql import functions as F

from beatflow.plans.quality import ingest_folder

BEAT = ",".join(["1.5e-01"] * 187)


def test_lines_keep_their_numbers_in_any_blocks(spark, scratch):
    # Made-up files: blank lines, a header, a lone carriage return, no final line feed.
    files = {
        "long.csv": [f"{BEAT},{n % 7}.0" if n % 5 else ["", "c0,c1", f"{BEAT},2\r", "a\rb"][n // 5 % 4] for n in range(700)],
        "short.csv": [f"{BEAT},4"],
        "empty.csv": [],
    }
    os.makedirs(f"{scratch}/in")
    for name, lines in files.items():
        with open(f"{scratch}/in/{name}", "w", newline="") as out:
            out.write("\n".join(lines) + ("\n" if name == "short.csv" else ""))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 50_000)
    spark.conf.set("spark.sql.files.openCostInBytes", 0)
    try:
        got = ingest_folder(spark, f"{scratch}/in", f"{scratch}/out")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    blocks = spark.read.parquet(f"{scratch}/out/staged").where("file_name = 'long.csv'").select("block_start").distinct().count()
    assert blocks > 5

    def reason(line):
        fields = line.split(",")
        if len(fields) != 188:
            return "wrong_width"
        return None if float(fields[-1]) < 5 else "bad_label"

    want = {(name, n): reason(line) for name, lines in files.items() for n, line in enumerate(lines, 1)}
    rows = got.collect()
    assert {(r.file_name, r.line_no): r.reject_reason for r in rows} == want and len(rows) == len(want)
    assert all((r.label is None) == (r.signal is None) == (r.reject_reason is not None) for r in rows)
    rejected = spark.read.parquet(f"{scratch}/out/beats").where(F.col("outcome") == "rejected")
    assert all(files[r.file_name][r.line_no - 1] == r.line for r in rejected.collect())
