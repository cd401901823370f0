from beatflow.llm import warc
from pyspark.sql import functions as F


def pages(spark, n):
    rows = [(i, f"http://example.com/{i}", "x" * (i * 37 % 5000)) for i in range(n)] + [(None, None, None), (1, "twice", ""), (1, "twice", "")]
    return spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("offset", F.lit(1))


def test_records_fill_files_without_gaps(spark):
    rows = warc.records(pages(spark, 300), file_bytes=200_000).collect()
    assert len(rows) == 303 and len({r.file for r in rows}) > 1
    for file in {r.file for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.file == file), key=lambda r: r.offset):
            assert r.offset == end and bytes(r.record).startswith(b"WARC/1.0\r\n")
            end += len(r.record)


def test_audit_finds_exactly_the_damage(spark):
    archive = warc.records(pages(spark, 900), file_bytes=1_000_000).checkpoint()
    places = sorted((r.file, r.offset) for r in archive.select("file", "offset").collect())
    changed, gone = places[10], places[-7]
    at = lambda place: (F.col("file") == place[0]) & (F.col("offset") == place[1])
    replica = archive.where(~at(gone)).withColumn("record", F.when(at(changed), F.lit(b"broken")).otherwise(F.col("record")))
    found = lambda a, b: sorted(tuple(r) for r in warc.audit(a, b).collect())
    assert found(archive, replica) == sorted([(*changed, "changed"), (*gone, "missing")])
    assert found(replica, archive) == sorted([(*changed, "changed"), (*gone, "extra")])
    assert found(archive, archive) == [] == found(archive.limit(0), archive.limit(0))
    assert len(found(archive.limit(0), replica)) == len(places) - 1
