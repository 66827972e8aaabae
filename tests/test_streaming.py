"""The live job on a topic folder: lateness, first-arrival dedup, restart from the checkpoint."""

import os
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from roadspeed.plans.duckdb_sql import PANE_ROWS_SQL
from roadspeed.sinks.dated_files import land_downloads
from roadspeed.streaming import duckdb_sql, live, recorded

from tests.compare import diff
from tests.helpers import HEADER, line

AS_OF = "2018-04-15 00:00:00"
T0 = datetime(2018, 4, 14, 0, 0, 0, tzinfo=timezone.utc)

# Each letter is one (segment, update time) reading.
LETTERS = {c: i + 1 for i, c in enumerate("ABCDUVWXYZ")}

# Made-up arrivals, one micro-batch each: (letter, publish time as seconds after T0).
BATCHES = [
    [("A", 10), ("A", 20)],
    [("Z", 180)],
    [("A", 30), ("B", 40)],
    [("Y", 350)],
    [("X", 351)],
    [("C", 5)],
    [("W", 390)],
    [("V", 391)],
    [("D", 50)],
    [("U", 1800)],
]

SCHEMA = pa.schema([("message_id", pa.string()), ("publish_ts", pa.timestamp("us", tz="UTC")),
                    ("payload", pa.string()), ("arrival_ts", pa.timestamp("us", tz="UTC"))])


def land(topic, batches, start=0):
    os.makedirs(topic, exist_ok=True)
    for i, batch in enumerate(batches, start=start):
        rows = {"message_id": [], "publish_ts": [], "payload": [], "arrival_ts": []}
        for j, (letter, sec) in enumerate(batch):
            rows["message_id"].append(f"m{i}-{j}")
            rows["publish_ts"].append(T0 + timedelta(seconds=sec))
            rows["payload"].append(HEADER + "\n" + line(segment_id=f'"{LETTERS[letter]}"') + "\n")
            rows["arrival_ts"].append(T0 + timedelta(hours=1, seconds=i))
        path = f"{topic}/b{i:03d}.parquet"
        pq.write_table(pa.table(rows, schema=SCHEMA), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return start + len(batches)


def heartbeat(topic, index):
    """An empty message published long after the rest: it closes every open window."""
    rows = {"message_id": ["end"], "publish_ts": [T0 + timedelta(days=1)], "payload": [""],
            "arrival_ts": [T0 + timedelta(days=1)]}
    path = f"{topic}/b{index:03d}.parquet"
    pq.write_table(pa.table(rows, schema=SCHEMA), path)
    os.utime(path, (1_700_000_000 + index, 1_700_000_000 + index))


def run(spark, topic, out):
    q = live.start_segment_stream(spark, topic, f"{out}/table", f"{out}/ckpt", as_of=AS_OF, max_files_per_trigger=1)
    q.awaitTermination()


def written_letters(spark, out):
    by_id = {v: k for k, v in LETTERS.items()}
    return sorted(by_id[r["segmentId"]] for r in spark.read.parquet(f"{out}/table").collect())


EXPECTED = sorted("AZBYXCWVU")


def test_late_rows_dropped_and_copies_written_once(spark, scratch):
    before = spark.conf.get(live.LATE_FILTER_CONF, None)
    n = land(f"{scratch}/topic", BATCHES)
    heartbeat(f"{scratch}/topic", n)
    run(spark, f"{scratch}/topic", scratch)
    assert written_letters(spark, scratch) == EXPECTED
    assert spark.conf.get(live.LATE_FILTER_CONF, None) == before


def test_restart_from_checkpoint_matches_one_run(spark, scratch):
    n = land(f"{scratch}/topic", BATCHES[:5])
    run(spark, f"{scratch}/topic", scratch)
    n = land(f"{scratch}/topic", BATCHES[5:], start=n)
    heartbeat(f"{scratch}/topic", n)
    run(spark, f"{scratch}/topic", scratch)
    assert written_letters(spark, scratch) == EXPECTED


def test_late_message_log_names_the_watermark(spark, scratch):
    land(f"{scratch}/topic", BATCHES)
    q = live.start_late_message_log(spark, f"{scratch}/topic", f"{scratch}/late", f"{scratch}/ckpt",
                                    max_files_per_trigger=1)
    q.awaitTermination()
    rows = spark.read.parquet(f"{scratch}/late").collect()
    assert [(r["message_id"], r["watermark"]) for r in rows] == [("m8-0", T0.replace(tzinfo=None) + timedelta(seconds=91))]


def test_rejects_are_reported_even_when_late(spark, scratch):
    topic = f"{scratch}/topic"
    n = land(topic, BATCHES)
    # A made-up message with a bad line, published too late for any window.
    rows = {"message_id": ["bad"], "publish_ts": [T0], "payload": [HEADER + "\n" + line(speed='"n/a"') + "\n"],
            "arrival_ts": [T0 + timedelta(days=2)]}
    pq.write_table(pa.table(rows, schema=SCHEMA), f"{topic}/b{n:03d}.parquet")
    q = live.start_reject_stream(spark, topic, f"{scratch}/rejects", f"{scratch}/ckpt", as_of=AS_OF,
                                 max_files_per_trigger=1)
    q.awaitTermination()
    got = spark.read.parquet(f"{scratch}/rejects").select("message_id", "reason").collect()
    assert [(r["message_id"], r["reason"]) for r in got] == [("bad", "bad_number")]


def status_of(spark, out):
    return {r["segment_id"]: (r["speed"], r["arrival_ts"]) for r in live.current_status(spark, out).collect()}


def test_status_follows_each_arrival_and_skips_dropped_messages(spark, scratch):
    topic = f"{scratch}/topic"
    start = lambda: live.start_segment_status(spark, topic, f"{scratch}/status", f"{scratch}/ckpt", as_of=AS_OF, max_files_per_trigger=1)
    land(topic, BATCHES[:3])
    start().awaitTermination()
    first = status_of(spark, f"{scratch}/status")
    assert set(first) == {LETTERS[c] for c in "AZB"}
    land(topic, BATCHES[3:], start=3)
    start().awaitTermination()
    after = status_of(spark, f"{scratch}/status")
    assert set(after) == {LETTERS[c] for c in EXPECTED}
    assert {k: after[k] for k in first} == first
    assert len(os.listdir(f"{scratch}/status")) == 2


def test_counts_per_closed_window(spark, scratch):
    n = land(f"{scratch}/topic", BATCHES)
    heartbeat(f"{scratch}/topic", n)
    live.start_congestion_counts(spark, f"{scratch}/topic", f"{scratch}/counts", f"{scratch}/ckpt", as_of=AS_OF,
                                 max_files_per_trigger=1).awaitTermination()
    rows = spark.read.parquet(f"{scratch}/counts").collect()
    minutes = {int((r["window_start"] - T0.replace(tzinfo=None)).total_seconds() // 60): r["readings"] for r in rows}
    assert minutes == {0: 3, 3: 1, 5: 2, 6: 2, 30: 1}


def test_first_published_copy_wins_without_arrival_times(spark, scratch):
    # Made-up copies of one reading; the first to land has the greater message id.
    for i, (name, speed) in enumerate([("z", 30), ("a", 5)]):
        payload = HEADER + "\n" + line(speed=f'"{speed}"') + "\n"
        rows = {"message_id": [name], "publish_ts": [T0], "payload": [payload]}
        os.makedirs(f"{scratch}/topic", exist_ok=True)
        pq.write_table(pa.table(rows, schema=pa.schema(list(SCHEMA)[:3])), f"{scratch}/topic/{name}.parquet")
        os.utime(f"{scratch}/topic/{name}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    heartbeat(f"{scratch}/topic", 1)
    live.start_segment_stream(spark, f"{scratch}/topic", f"{scratch}/table", f"{scratch}/ckpt", as_of=AS_OF).awaitTermination()
    assert [r["speed"] for r in spark.read.parquet(f"{scratch}/table").collect()] == [30]


def test_feeder_publishes_text_downloads_once(spark, scratch):
    # Made-up downloads.
    os.makedirs(f"{scratch}/landed")
    feed = lambda: live.start_snapshot_feeder(spark, f"{scratch}/landed", f"{scratch}/topic", f"{scratch}/ckpt", text=True).awaitTermination()
    for name, text in (("1.csv", "a\r\nb"), ("2.csv", "c\n")):
        with open(f"{scratch}/landed/{name}", "w", newline="") as file:
            file.write(text)
        feed()
    assert sorted(r["payload"] for r in spark.read.parquet(f"{scratch}/topic").collect()) == ["a\nb\n", "c\n"]


@pytest.mark.parametrize("query, sql", [
    (recorded.segment_stream_to_table, duckdb_sql.STREAM_TABLE_SQL),
    (recorded.stream_segment_status, duckdb_sql.STREAM_STATUS_SQL),
    (recorded.stream_late_messages, duckdb_sql.LATE_MESSAGES_SQL),
    (recorded.stream_congestion_alerts, duckdb_sql.STREAM_ALERTS_SQL),
    (recorded.live_late_panes, PANE_ROWS_SQL),
])
def test_recordings_match_duckdb(spark, tiny, query, sql):
    assert diff(query(spark, tiny), tiny, sql, ignore=("processingTime",))[:2] == (0, 0)


def test_live_chain_stopped_and_restarted_changes_no_row(spark, scratch):
    # Made-up downloads a few minutes apart; repeats within a minute, and one reading again later.
    readings = [(0, "b", 5), (0, "a", 6), (20, "c", 7), (400, "d", 5), (900, "e", 8)]
    files = [(f"/in/{name}", T0 + timedelta(seconds=sec), HEADER + "\r\n" + line(speed=f'"{speed}"') + "\r\nbad") for sec, name, speed in readings]
    files += [("/in/empty", T0 + timedelta(seconds=950), "")]
    df = spark.createDataFrame(files, "path string, fetched_ts timestamp, content string")
    closed = df.unionByName(recorded.closing_download(df))
    results = []
    for name, cuts in (("once", []), ("twice", [30, 800])):
        out = f"{scratch}/{name}"
        edges = [-1, *cuts, 10**6]
        for low, high in zip(edges, edges[1:]):
            after = F.unix_seconds("fetched_ts") - int(T0.timestamp())
            land_downloads(closed.where((after > low) & (after <= high)), f"{out}/landed")
            recorded.run_live_chain(spark, f"{out}/landed", out, files_at_once=2)
        table, rejects = spark.read.parquet(f"{out}/segment_readings"), spark.read.parquet(f"{out}/rejects")
        results.append((sorted(r["speed"] for r in table.collect()), rejects.count(), spark.read.parquet(f"{out}/topic").count()))
    # Of the first minute's copies the first by fetch time and path is written.
    assert results == [([5, 6, 8], 5, 7)] * 2


def test_alerts_alternate_and_a_restart_repeats_none(spark, scratch):
    # Made-up readings of one segment, one arrival each: minute of its update, speed, publish time in minutes.
    readings = [(10, 5, 0), (9, 50, 1), (10, 5, 2), (15, 6, 3), (16, -1, 10), (17, 3, -60), (18, 0, 11), (19, 9, 12)]
    rows = []
    for i, (minute, speed, published) in enumerate(readings):
        text = HEADER + "\n" + line(speed=f'"{speed}"', last_update=f'"2018-04-14 00:{minute:02d}:00.0"')
        rows.append((str(i), T0 + timedelta(minutes=published), text, T0 + timedelta(hours=1, seconds=i)))
    df = spark.createDataFrame(rows, "message_id string, publish_ts timestamp, payload string, arrival_ts timestamp")
    for part in (df.where("message_id < 3"), df.where("message_id >= 3")):
        topic = recorded.replay(part, f"{scratch}/topic")
        live.start_congestion_alerts(spark, topic, f"{scratch}/alerts", f"{scratch}/ckpt", AS_OF, max_files_per_trigger=1).awaitTermination()
    events = sorted((r["last_update"].minute, r["event"], r["speed"]) for r in spark.read.parquet(f"{scratch}/alerts").collect())
    # The delayed, repeated and too late readings change nothing.
    assert events == [(10, "raised", 5), (16, "cleared", -1), (18, "raised", 0)]


@pytest.mark.parametrize("cuts", [[8], [1, 3, 4, 6, 8]])
def test_panes_do_not_depend_on_batches(spark, scratch, cuts):
    # Made-up copies of one reading, published in the first minute: seconds of arrival. Two arrive together.
    arrivals = [5, 50, 60, 90, 90, 359, 360, 400]
    text = lambda i: HEADER + "\n" + line(speed=f'"{i}"')
    rows = [(str(i), T0 + timedelta(seconds=1), text(i), T0 + timedelta(seconds=a)) for i, a in enumerate(arrivals)]
    df = spark.createDataFrame(rows, "message_id string, publish_ts timestamp, payload string, arrival_ts timestamp")
    for low, high in zip([0, *cuts], cuts):
        topic = recorded.replay(df.where((F.col("message_id") >= low) & (F.col("message_id") < high)), f"{scratch}/topic")
        live.start_pane_stream(spark, topic, f"{scratch}/panes", f"{scratch}/ckpt", AS_OF, max_files_per_trigger=2).awaitTermination()
    found = live.pane_table(spark, f"{scratch}/panes").select("speed", F.unix_seconds("pane_arrival") - int(T0.timestamp())).collect()
    assert sorted(tuple(r) for r in found) == [(0, None), (2, 60), (3, 90), (5, 359)]


def test_panes_of_a_busy_hour_are_written_in_one_go(spark, scratch):
    # Made-up messages, 25 arrivals within an hour and one in the next.
    text = HEADER + "\n" + line()
    rows = [(str(i), T0 + timedelta(minutes=2 * i), text, T0 + timedelta(minutes=2 * i, seconds=5)) for i in [*range(25), 31]]
    df = spark.createDataFrame(rows, "message_id string, publish_ts timestamp, payload string, arrival_ts timestamp")
    df.write.parquet(f"{scratch}/feed_messages.parquet")
    found = recorded.live_late_panes(spark, scratch)
    assert found.count() == 26
    assert len({os.path.dirname(file) for file in found.inputFiles()}) == 1


def land_all(scratch):
    """The made-up arrivals and a closing message, for streams that take them in one micro-batch."""
    heartbeat(f"{scratch}/topic", land(f"{scratch}/topic", BATCHES))
    return f"{scratch}/topic", f"{scratch}/out", f"{scratch}/ckpt", AS_OF


def test_table_of_a_backlog_taken_at_once(spark, scratch):
    topic, _, checkpoint, as_of = land_all(scratch)
    live.start_segment_stream(spark, topic, f"{scratch}/table", checkpoint, as_of).awaitTermination()
    assert written_letters(spark, scratch) == EXPECTED


@pytest.mark.parametrize("stop", [2, 7])
def test_restart_amid_large_batches_matches_one_run(spark, scratch, stop):
    start = lambda: live.start_segment_stream(spark, f"{scratch}/topic", f"{scratch}/table", f"{scratch}/ckpt", AS_OF, max_files_per_trigger=4)
    n = land(f"{scratch}/topic", BATCHES[:stop])
    start().awaitTermination()
    heartbeat(f"{scratch}/topic", land(f"{scratch}/topic", BATCHES[stop:], start=n))
    start().awaitTermination()
    assert written_letters(spark, scratch) == EXPECTED


def test_alerts_of_a_backlog_taken_at_once(spark, scratch):
    # Made-up readings, all heavy; the last is published too late.
    text = lambda i: HEADER + "\n" + line(segment_id=f'"{i}"', speed='"5"')
    rows = [(str(i), T0 + timedelta(minutes=m), text(i), T0 + timedelta(hours=1, seconds=i)) for i, m in enumerate([0, 10, 1], start=1)]
    df = spark.createDataFrame(rows, "message_id string, publish_ts timestamp, payload string, arrival_ts timestamp")
    topic = recorded.replay(df, f"{scratch}/topic", recorded.HOUR)
    live.start_congestion_alerts(spark, topic, f"{scratch}/out", f"{scratch}/ckpt", AS_OF).awaitTermination()
    assert sorted(r["segment_id"] for r in spark.read.parquet(f"{scratch}/out").collect()) == [1, 2]


def test_counts_of_a_backlog_taken_at_once(spark, scratch):
    live.start_congestion_counts(spark, *land_all(scratch)).awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").agg(F.sum("readings")).first()[0] == len(EXPECTED)


def test_late_log_of_a_backlog_taken_at_once(spark, scratch):
    live.start_late_message_log(spark, *land_all(scratch)[:3]).awaitTermination()
    assert [r["message_id"] for r in spark.read.parquet(f"{scratch}/out").collect()] == ["m8-0"]


def test_status_of_a_backlog_taken_at_once(spark, scratch):
    live.start_segment_status(spark, *land_all(scratch)).awaitTermination()
    assert set(status_of(spark, f"{scratch}/out")) == {LETTERS[c] for c in EXPECTED}
