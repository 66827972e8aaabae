"""Merges into the destination: reruns change nothing."""

import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from roadspeed.operators import segments as S
from roadspeed.operators import windows as W
from roadspeed.plans import destination, feed
from roadspeed.sources.tables import read_table

from tests.compare import normalized


def candidates(spark, tables):
    d = feed.distinct_readings(feed.valid(feed._messages(spark, tables)))
    order = [F.col("last_update").desc(), F.col("publish_ts").desc(), "message_id", "line_no"]
    return S.segment_values(W.distinct_by(d, ["segment_id"], order))


def test_status_upsert_is_idempotent(spark, small):
    state = destination.latest_table_rows(read_table(spark, small, "written_segments")).withColumn("source", F.lit("table"))
    cand = candidates(spark, small)
    once = destination.merge_latest(state, cand)
    twice = destination.merge_latest(once, cand)
    assert normalized(once.collect()) == normalized(twice.collect())
    assert once.groupBy("segmentId").count().where("count > 1").count() == 0


def test_insert_new_rows_twice_inserts_nothing(spark, small):
    table = destination.merge_new_readings(spark, small)
    d = feed.distinct_readings(feed.valid(feed._messages(spark, small)))
    shaped = d.select(*S.segment_columns())
    assert destination.new_rows(shaped, table).count() == 0


def made_up_table(spark):
    row = {f.name: None for f in feed.SEGMENT_SCHEMA}
    text = {c: "x" for c in ("direction", "fromStreet", "streetHeading", "toStreet", "street", "traffic")}
    row |= text | {c: 1.0 for c in ("startLatitude", "endLatitude", "endLongitude", "startLongitude")} | {"segmentId": 1, "speed": 5}
    day = lambda d: datetime(2026, 3, d)
    changes = [(None, 3), (None, 2), ("", 4), ("", 4), ("a", 5)]
    return spark.createDataFrame([row | {"comments": c, "lastUpdate": day(1), "processingTime": day(d)} for c, d in changes], feed.SEGMENT_SCHEMA)
