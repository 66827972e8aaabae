"""Classes, staleness, sentinels and window dedup on small built readings."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from roadspeed.operators import segments as S
from roadspeed.operators import windows as W
from roadspeed.plans import feed

from tests.compare import normalized
from tests.helpers import line, messages


@pytest.mark.parametrize(
    "speed, expected",
    [(-3, "free"), (-2, None), (-1, "free"), (0, "heavy"), (9, "heavy"), (10, "medium"), (20, "medium"), (21, "free")],
)
def test_traffic_level(spark, speed, expected):
    df = spark.createDataFrame([(speed,)], "speed int")
    assert df.select(S.traffic_level("speed").alias("t")).first()["t"] == expected


AS_OF = "2018-04-15 00:00:00"


def _status(spark, payloads):
    return {r["line_no"]: r["status"] for r in feed.line_status(messages(spark, payloads), AS_OF).collect()}


def test_staleness_and_sentinels(spark):
    rows = [
        line(speed='"-1"', last_update='"2018-04-11 23:59:59.9"'),
        line(speed='"-1"', last_update='"2018-04-12 00:00:00.0"'),
        line(speed='"25"', last_update='"2010-01-01 00:00:00.0"'),
        line(segment_id='"0"'),
        line(segment_id='"0"', speed='"-1"', last_update='"2010-01-01 00:00:00.0"'),
        line(speed='"-2"'),
        line(segment_id='"0"', speed='"-2"'),
    ]
    got = _status(spark, ["\n".join(rows)])
    assert got == {0: "stale", 1: "ok", 2: "ok", 3: "unset_segment_id", 4: "stale", 5: "unset_speed",
                   6: "unset_segment_id"}


def test_sentinels_can_fail_the_job(spark, scratch):
    msgs = messages(spark, [line(segment_id='"0"')])
    with pytest.raises(Exception):
        feed.run_segment_job(msgs, f"{scratch}/t", f"{scratch}/r", AS_OF, on_invalid="error")


def _dedup_count(spark, publish_times, lines_):
    rows = [(str(i), t, ln, t) for i, (t, ln) in enumerate(zip(publish_times, lines_))]
    df = spark.createDataFrame(rows, "message_id string, publish_ts timestamp, payload string, arrival_ts timestamp")
    return feed.deduplicated(df, AS_OF)


def ts(s):
    return datetime.fromisoformat(s).replace(tzinfo=timezone.utc)


@pytest.mark.parametrize(
    "times, lines_, expected",
    [
        (["2018-04-14 20:00:00", "2018-04-14 20:00:59.999"], [line(), line()], 1),
        (["2018-04-14 20:00:59.999", "2018-04-14 20:01:00"], [line(), line()], 2),
        (["2018-04-14 20:00:00", "2018-04-14 20:00:10"],
         [line(last_update='"2018-04-14 19:50:19.0"'), line(last_update='"2018-04-14 19:50:19.7"')], 2),
        (["2018-04-14 20:00:00", "2018-04-14 20:00:10"], [line(), line(segment_id='"2"')], 2),
    ],
)
def test_window_dedup(spark, times, lines_, expected):
    assert _dedup_count(spark, [ts(t) for t in times], lines_).count() == expected


def test_dedup_keeps_the_earlier_copy(spark):
    out = _dedup_count(
        spark, [ts("2018-04-14 20:00:20"), ts("2018-04-14 20:00:10")], [line(speed='"30"'), line(speed='"5"')]
    ).collect()
    assert [r["speed"] for r in out] == [5]


def test_dedup_is_idempotent_and_partitioning_free(spark, small):
    m = feed._messages(spark, small)
    once = feed.deduplicated(m)
    cols = feed.WINDOW_OUTPUT
    again = W.dedup_segments(once)
    spread = feed.deduplicated(m.repartition(3, "message_id"))
    a = normalized(once.select(*cols).collect())
    assert a == normalized(again.select(*cols).collect())
    assert a == normalized(spread.select(*cols).collect())


def test_lines_split_into_readings_and_rejects(spark, small):
    m = feed._messages(spark, small)
    status = feed.line_status(m)
    per_message = status.groupBy("message_id", "publish_ts").agg(
        F.count(F.lit(1)).alias("data"), F.count_if(F.col("reason").isNull()).alias("ok"),
        F.count_if(F.col("reason").isNotNull()).alias("bad"),
    )
    assert per_message.where(F.col("data") != F.col("ok") + F.col("bad")).count() == 0
