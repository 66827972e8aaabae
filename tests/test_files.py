"""File sources and sinks: text archives, landed snapshots, header CSV files, text output."""

import glob
import os
from datetime import datetime, timezone

from pyspark.sql import functions as F
from roadspeed.sources.header_csv import label_records, read_header_csv

from tests.helpers import HEADER, line


# Snapshot, archive and CSV files written here are made up for the test.


def write(path, text):
    with open(path, "w", newline="") as f:
        f.write(text)


def test_header_csv_files_on_disk(spark, scratch):
    write(f"{scratch}/x.csv", "x,y\n1,2\n")
    write(f"{scratch}/y.csv", "y,x\r\n3,4")
    records, _ = label_records(read_header_csv(spark, f"{scratch}/*.csv"))
    assert sorted(r["record"] for r in records.collect()) == ["x:1, y:2, ", "y:3, x:4, "]


def test_health_counts_the_least_payload_of_copies_that_arrive_together(spark, scratch):
    from roadspeed.plans import reports

    # Made-up deliveries: id 1 has two first copies at once and a later one, id 2 an empty payload twice.
    good, bad = HEADER + "\n" + line() + "\n", HEADER + "\n\n" + "too short\n" + "also short\n"
    rows = [("1", 5, good), ("1", 5, bad), ("1", 9, ""), ("2", 3, ""), ("2", 3, "")]
    m = spark.createDataFrame(rows, "message_id string, at int, payload string")
    m = m.select("message_id", F.timestamp_seconds("at").alias("publish_ts"), "payload", F.timestamp_seconds("at").alias("arrival_ts"))
    m.write.parquet(f"{scratch}/feed_messages.parquet")
    got = {r["message_id"]: r for r in reports.message_health(spark, scratch, as_of="2018-04-15 00:00:00").collect()}
    least = min(good, bad)
    assert (got["1"]["copies"], got["1"]["lines"], got["1"]["parsed"]) == (3, 2 if least == good else 3, int(least == good))
    assert (got["2"]["copies"], got["2"]["lines"], got["2"]["data_lines"]) == (2, 0, 0)


def test_landed_downloads_hold_their_content(spark, scratch):
    from roadspeed.sinks.dated_files import land_downloads

    # Made-up downloads: CRLF, cut off, empty, missing.
    texts = {"/in/a b.csv": "x\r\ny\r\n", "/in/b.csv": 'x\n"cut off é', "/in/c.csv": "", "/in/d.csv": None}
    rows = [(p, datetime(2026, 3, 2, 0, i, 0, 7, tzinfo=timezone.utc), t) for i, (p, t) in enumerate(texts.items())]
    land_downloads(spark.createDataFrame(rows, "path string, fetched_ts timestamp, content string"), f"{scratch}/landed")
    found = spark.read.text(f"{scratch}/landed", wholetext=True).collect()
    assert {r["path"]: r["value"] for r in found} == {p: t or "\n" for p, t in texts.items()}
