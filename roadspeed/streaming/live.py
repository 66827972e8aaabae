"""The live segment job and its side outputs, as Structured Streaming queries.

The topic is a folder of message files (``message_id, publish_ts, payload,
arrival_ts``); on a cluster the same transformations run on a Kafka source.
Event time is the publish time. With a 5-minute watermark, a message whose
1-minute window ended at or before the watermark (the latest publish time among
messages that arrived earlier, minus 5 minutes) is too late and dropped. Each
message is judged by its own arrival time, so a backlog can be taken in a few
large micro-batches with the same result as one message at a time.

The dedup is a windowed aggregate keyed by (window, segment, update time) that
keeps the first copy to arrive (``min_by`` on arrival time, message id, line),
so the kept row never depends on how a micro-batch was partitioned. A window's
rows are written once the watermark passes its end, and its state is dropped at
the same moment, so state never outgrows the open windows.

Every query writes through its own checkpoint, so a stopped job resumes where
it left off. Each micro-batch writes to a folder of its own, which a repeated
batch overwrites, so the tables hold each row exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadspeed.functions import HEAVY
from roadspeed.operators import lines as L
from roadspeed.operators import parse as P
from roadspeed.operators import segments as S
from roadspeed.operators import windows as W
from roadspeed.plans import feed
from roadspeed.sources.messages import read_messages, snapshot_texts, snapshots_to_messages

REPORT_AS_OF = feed.REPORT_AS_OF
READING_FIELDS = ["message_id", "publish_ts", "arrival_ts", "line_no", *P.FIELDS]


def _arrival(messages: DataFrame) -> DataFrame:
    """Messages without an arrival column get the time the job received them."""
    if "arrival_ts" in messages.columns:
        return messages
    return messages.withColumn("arrival_ts", F.current_timestamp())


def line_fates(messages: DataFrame, as_of=REPORT_AS_OF, processing_time=None) -> DataFrame:
    """Every data line of the stream with its status (ok, stale or a reject reason)."""
    return feed.status_of_lines(L.data_lines(_arrival(messages)), as_of, processing_time)


def accepted_readings(
    messages: DataFrame, as_of=REPORT_AS_OF, size: str = W.WINDOW, lateness: str = W.LATENESS, processing_time=None
) -> DataFrame:
    """Valid current readings with their publish window, under the lateness watermark."""
    watermarked = W.allow_lateness(_arrival(messages), lateness)
    ok = line_fates(watermarked, as_of, processing_time).where(F.col("status") == feed.OK)
    return ok.withColumn("window", F.window("publish_ts", size))


def first_arrivals(readings: DataFrame) -> DataFrame:
    """One reading per (window, segment, update time): the first to arrive."""
    value = F.struct(*[F.col(c) for c in READING_FIELDS])
    order = F.struct("arrival_ts", "message_id", "line_no")
    kept = readings.groupBy("window", "segment_id", "last_update").agg(F.min_by(value, order).alias("r"))
    return kept.select("window", *[F.col("r")[c].alias(c) for c in READING_FIELDS if c not in ("segment_id", "last_update")],
                       "segment_id", "last_update")


def segment_stream(
    messages: DataFrame, as_of=REPORT_AS_OF, processing_time=None, size: str = W.WINDOW, lateness: str = W.LATENESS
) -> DataFrame:
    """The live job's output rows: deduplicated, classified segment rows.

    Usable on any streaming DataFrame; Spark then judges lateness by micro-batch.
    """
    kept = first_arrivals(accepted_readings(messages, as_of, size, lateness, processing_time))
    return kept.select(*S.segment_columns(processing_time))


LATE_FILTER_CONF = "spark.sql.streaming.statefulOperator.allowMultiple"


@contextmanager
def current_watermark_for_late_rows(spark: SparkSession):
    """Start queries whose late-row filter uses the current micro-batch's watermark.

    For :func:`segment_stream` with a sink of the caller's own. To support chains of
    stateful operators, Spark by default judges late rows against the watermark of
    the batch before, one batch behind the one that evicts state. A streaming query
    keeps a copy of the session settings taken at start, so the caller's setting is
    restored right after.
    """
    before = spark.conf.get(LATE_FILTER_CONF, None)
    spark.conf.set(LATE_FILTER_CONF, "false")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(LATE_FILTER_CONF)
        else:
            spark.conf.set(LATE_FILTER_CONF, before)


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict, fmt: str = "parquet"):
    return (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )


def _batch_dir(path: str, batch_id: int) -> str:
    return f"{path}/batch={batch_id}"


def _version_dir(path: str, batch_id: int) -> str:
    """One of two folders, written in turn: a batch reads what its predecessor wrote and overwrites the older."""
    return f"{path}/version={batch_id % 2}"


LATENESS_SECONDS = 300


def arrival_marks(messages: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Per delivery time, the latest publish time of its messages and of all that arrived ``earlier``.

    ``before`` holds the marks of the micro-batch before; what it had seen stays
    as a row without a time, which comes first. A batch has one short row per
    delivery time, so putting them in order is little work.
    """
    marks = messages.groupBy("delivered_ts").agg(F.max("publish_ts").alias("latest"))
    if before is not None:
        marks = marks.unionByName(before.agg(F.max("latest").alias("latest")), allowMissingColumns=True)
    earlier = Window.orderBy("delivered_ts").rowsBetween(Window.unboundedPreceding, -1)
    return marks.withColumn("earlier", F.max("latest").over(earlier))


def _with_watermark(messages: DataFrame, previous_max: Column, lateness_seconds: int, size_seconds: int) -> DataFrame:
    """Add the end of each message's window, the watermark it met and whether that makes it ``late``."""
    watermark = F.timestamp_micros(F.unix_micros(previous_max) - lateness_seconds * 1_000_000)
    start = F.unix_micros("publish_ts") - F.pmod(F.unix_micros("publish_ts"), F.lit(size_seconds * 1_000_000))
    end = F.timestamp_micros(start + size_seconds * 1_000_000)
    judged = messages.withColumn("window_end", end).withColumn("watermark", watermark)
    return judged.withColumn("late", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False)))


def late_messages(batch: DataFrame, previous_max: Column, lateness_seconds: int = LATENESS_SECONDS, size_seconds: int = 60) -> DataFrame:
    """Messages whose window ended at or before the watermark."""
    judged = _with_watermark(batch, previous_max, lateness_seconds, size_seconds)
    return judged.where("late").select("message_id", "publish_ts", "arrival_ts", "window_end", "watermark")


def punctual_messages(batch: DataFrame, previous_max: Column, lateness_seconds: int = LATENESS_SECONDS, size_seconds: int = 60) -> DataFrame:
    """Messages whose window was still open when they arrived."""
    return _with_watermark(batch, previous_max, lateness_seconds, size_seconds).where("not late").select("message_id", "publish_ts", "payload", "arrival_ts")


def _start_on_arrivals(
    messages: DataFrame, checkpoint: str, trigger: dict | None, write: Callable[[DataFrame, int, DataFrame], None]
) -> StreamingQuery:
    """Give each micro-batch to ``write`` with ``earlier``, the latest publish time among all earlier arrivals.

    Messages that carry no arrival time of their own reach the job together, before
    the others of their batch. ``write`` also gets the batch's id and its
    :func:`arrival_marks`, which are kept beside the checkpoint for the next batch.
    """
    messages = messages.withColumn("delivered_ts", F.coalesce("delivered_ts", F.timestamp_micros(F.lit(0))))
    marks = f"{checkpoint}/arrival_marks"

    def judge(batch: DataFrame, batch_id: int) -> None:
        read = batch.sparkSession.read
        before = read.parquet(_version_dir(marks, batch_id - 1)) if batch_id > 0 else None
        arrival_marks(batch, before).write.mode("overwrite").parquet(_version_dir(marks, batch_id))
        known = read.parquet(_version_dir(marks, batch_id))
        write(batch.join(known.select("delivered_ts", "earlier"), "delivered_ts"), batch_id, known)

    stream = messages.writeStream.outputMode("append").foreachBatch(judge).option("checkpointLocation", checkpoint)
    return stream.trigger(**(trigger or {"availableNow": True})).start()


def _start_on_closed_windows(
    messages: DataFrame, checkpoint: str, trigger: dict | None, as_of, processing_time, write: Callable[[DataFrame, int], None]
) -> StreamingQuery:
    """Give ``write`` the deduplicated readings of each window in the micro-batch that closes it.

    The readings of open windows are kept beside the checkpoint for the next batch.
    """
    kept = f"{checkpoint}/kept_readings"

    def close(batch: DataFrame, batch_id: int, marks: DataFrame) -> None:
        read = batch.sparkSession.read
        readings = accepted_readings(punctual_messages(batch, F.col("earlier")), as_of, processing_time=processing_time)
        readings = readings.select("window", *READING_FIELDS)
        if batch_id > 0:
            readings = readings.unionByName(read.parquet(_version_dir(kept, batch_id - 1)).where("not closed").drop("closed"))
        latest = marks.agg(F.unix_micros(F.max("latest"))).first()[0]
        closed = F.unix_micros("window.end") <= F.lit(latest).cast("long") - LATENESS_SECONDS * 1_000_000
        rows = first_arrivals(readings).withColumn("closed", F.coalesce(closed, F.lit(False)))
        rows.write.mode("overwrite").parquet(_version_dir(kept, batch_id))
        write(read.parquet(_version_dir(kept, batch_id)).where("closed"), batch_id)

    return _start_on_arrivals(messages, checkpoint, trigger, close)


def start_segment_stream(
    spark: SparkSession,
    topic: str,
    table: str,
    checkpoint: str,
    as_of=REPORT_AS_OF,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    processing_time=None,
    kafka_servers: str | None = None,
) -> StreamingQuery:
    """Start the live job: topic to the segment table, through a checkpoint.

    ``topic`` is a topic folder, or a Kafka topic when ``kafka_servers`` is given.
    The table has one folder ``batch=<id>`` per micro-batch.
    """
    messages = read_messages(spark, topic, max_files_per_trigger, kafka_servers)

    def write(closed: DataFrame, batch_id: int) -> None:
        closed.select(*S.segment_columns(processing_time)).write.mode("overwrite").parquet(_batch_dir(table, batch_id))

    return _start_on_closed_windows(messages, checkpoint, trigger, as_of, processing_time, write)


def reject_stream(messages: DataFrame, as_of=REPORT_AS_OF) -> DataFrame:
    """Every rejected line of the stream: parse failures and sentinel readings.

    Lateness does not apply: a message too late for the table still reports.
    """
    fates = line_fates(messages, as_of)
    rejected = fates.where(~F.col("status").isin(feed.OK, feed.STALE))
    return rejected.select("message_id", "publish_ts", "line_no", "line", F.col("status").alias("reason"))


def start_reject_stream(
    spark: SparkSession,
    topic: str,
    rejects: str,
    checkpoint: str,
    as_of=REPORT_AS_OF,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    kafka_servers: str | None = None,
) -> StreamingQuery:
    """Start the reject side output: its own checkpoint, an append-only reject table."""
    messages = read_messages(spark, topic, max_files_per_trigger, kafka_servers)
    return _file_sink(reject_stream(messages, as_of), rejects, checkpoint, trigger or {"availableNow": True}).start()


def start_congestion_counts(
    spark: SparkSession,
    topic: str,
    counts: str,
    checkpoint: str,
    as_of=REPORT_AS_OF,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    kafka_servers: str | None = None,
) -> StreamingQuery:
    """Count written readings per publish window and class, a window at a time.

    All rows of a window come in the micro-batch where the window closes, so
    counting each batch gives final counts.
    """
    messages = read_messages(spark, topic, max_files_per_trigger, kafka_servers)

    def write(closed: DataFrame, batch_id: int) -> None:
        classed = closed.select(F.col("window.start").alias("window_start"), S.traffic_level("speed").alias("traffic"))
        out = classed.groupBy("window_start", "traffic").agg(F.count(F.lit(1)).alias("readings"))
        out.write.mode("overwrite").parquet(_batch_dir(counts, batch_id))

    return _start_on_closed_windows(messages, checkpoint, trigger, as_of, None, write)


STATUS_COLUMNS = ["segment_id", "last_update", "speed", "traffic", "street", "arrival_ts"]


def best_status(rows: DataFrame) -> DataFrame:
    """Per segment, the reading with the latest update; on a tie the first to arrive."""
    order = [F.col("last_update").desc(), F.col("arrival_ts").asc(), F.col("message_id").asc(), F.col("line_no").asc()]
    return W.distinct_by(rows, ["segment_id"], order)


def start_segment_status(
    spark: SparkSession,
    topic: str,
    status: str,
    checkpoint: str,
    as_of=REPORT_AS_OF,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    kafka_servers: str | None = None,
) -> StreamingQuery:
    """Keep one current row per segment, updated as accepted readings arrive.

    Each micro-batch merges its readings with the status the batch before it
    wrote, and overwrites the older of two versions. A replayed batch reads the
    same earlier version again, so it changes nothing.
    """
    messages = read_messages(spark, topic, max_files_per_trigger, kafka_servers)

    def upsert(batch: DataFrame, batch_id: int, marks: DataFrame) -> None:
        accepted = accepted_readings(punctual_messages(batch, F.col("earlier")), as_of)
        rows = accepted.select(
            "segment_id", "last_update", "speed", S.traffic_level("speed").alias("traffic"), "street",
            "arrival_ts", "message_id", "line_no",
        )
        if batch_id > 0:
            before = batch.sparkSession.read.parquet(_version_dir(status, batch_id - 1))
            rows = rows.unionByName(before.drop("batch"))
        best_status(rows).withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(_version_dir(status, batch_id))

    return _start_on_arrivals(messages, checkpoint, trigger, upsert)


def current_status(spark: SparkSession, status: str) -> DataFrame:
    """The status table: the newer of the two versions that :func:`start_segment_status` keeps."""
    versions = spark.read.parquet(status)
    newest = versions.agg(F.max("batch")).first()[0]
    return versions.where(F.col("batch") == F.lit(newest)).select(*STATUS_COLUMNS)


def start_late_message_log(
    spark: SparkSession,
    topic: str,
    log: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    kafka_servers: str | None = None,
) -> StreamingQuery:
    """Log every message the live job drops as too late, with the watermark that dropped it."""
    messages = read_messages(spark, topic, max_files_per_trigger, kafka_servers).drop("payload")

    def write(batch: DataFrame, batch_id: int, marks: DataFrame) -> None:
        late_messages(batch, F.col("earlier")).write.mode("overwrite").parquet(_batch_dir(log, batch_id))

    return _start_on_arrivals(messages, checkpoint, trigger, write)


def start_snapshot_feeder(
    spark: SparkSession,
    landed: str,
    topic: str,
    checkpoint: str,
    trigger: dict | None = None,
    text: bool = False,
    kafka_servers: str | None = None,
) -> StreamingQuery:
    """Publish every landed snapshot download to the topic as one message.

    ``landed`` is a folder of landed-file records (``path, fetched_ts, status,
    content``) or, with ``text``, of the downloaded text files themselves. The
    checkpoint and the file sink's log make each download published once, also
    across restarts. ``topic`` is a topic folder, or a Kafka topic when
    ``kafka_servers`` is given; a restart can then repeat the last messages.
    """
    if text:
        files = snapshot_texts(spark.readStream.text(landed, wholetext=True))
    else:
        files = spark.readStream.schema("path string, fetched_ts timestamp, status int, content string").parquet(landed)
    messages, trigger = snapshots_to_messages(files), trigger or {"availableNow": True}
    if not kafka_servers:
        return _file_sink(messages, topic, checkpoint, trigger).start()
    records = messages.select(F.col("payload").alias("value")).writeStream.format("kafka")
    records = records.option("kafka.bootstrap.servers", kafka_servers).option("topic", topic)
    return records.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_download_feeder(
    spark: SparkSession, landed: str, topic: str, checkpoint: str, max_files_per_trigger: int | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Publish every text download under ``landed`` once, in the order of their fetch times.

    The downloads lie as :func:`roadspeed.sinks.dated_files.land_downloads`
    leaves them. A message carries its download's path as id and its fetch time as
    publish and arrival time.
    """
    reader = spark.readStream.schema("value string, fetched long, path string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    content = F.when(F.col("value") != "\n", F.col("value")).otherwise("").alias("content")
    files = reader.text(landed, wholetext=True).select("path", F.timestamp_micros("fetched").alias("fetched_ts"), content)
    messages = snapshots_to_messages(files).select(F.col("path").alias("message_id"), "publish_ts", "payload", F.col("publish_ts").alias("arrival_ts"))
    return _file_sink(messages, topic, checkpoint, trigger or {"availableNow": True}).start()


def congestion_events(readings: DataFrame) -> DataFrame:
    """Mark where a segment turns heavy (``raised``) and where it clears (``cleared``).

    Readings count in order of arrival, and only if their update is later than that
    of all before; delayed and repeated ones change nothing. ``heavy`` is what a
    counted reading says, ``latest`` marks each segment's last. A row without an
    arrival time is what was known before and comes first.
    """
    taken = Window.partitionBy("segment_id").orderBy("arrival_ts", "message_id", "last_update", "line_no")
    before = F.max("last_update").over(taken.rowsBetween(Window.unboundedPreceding, -1))
    counted = readings.withColumn("_before", before).where("_before is null or last_update > _before").drop("_before")
    was_heavy = F.lag("heavy", 1, False).over(taken)
    event = F.when(F.col("arrival_ts").isNotNull() & (F.col("heavy") != was_heavy), F.when(F.col("heavy"), "raised").otherwise("cleared"))
    return counted.select("*", event.alias("event"), F.lead("heavy").over(taken).isNull().alias("latest"))


ALERT_COLUMNS = ["segment_id", "last_update", "event", "speed", "street", "arrival_ts"]


def start_congestion_alerts(
    spark: SparkSession,
    topic: str,
    alerts: str,
    checkpoint: str,
    as_of=REPORT_AS_OF,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    kafka_servers: str | None = None,
) -> StreamingQuery:
    """Report when a segment turns heavy and when it clears, as accepted readings arrive.

    What is carried from one micro-batch to the next is one row per segment, kept
    beside the checkpoint in two versions: a batch reads the one its predecessor
    wrote and overwrites the older. Its events go to a folder of its own, so a batch
    that is run again after a failure repeats none. A segment's readings of one
    batch pass through one task; ``max_files_per_trigger`` bounds a backlog.
    """
    messages = read_messages(spark, topic, max_files_per_trigger, kafka_servers)
    heavy = (S.traffic_level("speed") == HEAVY).alias("heavy")
    state = f"{checkpoint}/latest_readings"

    def write(batch: DataFrame, batch_id: int, marks: DataFrame) -> None:
        spark_ = batch.sparkSession
        accepted = accepted_readings(punctual_messages(batch, F.col("earlier")), as_of)
        rows = accepted.select("segment_id", "last_update", heavy, "speed", "street", "arrival_ts", "message_id", "line_no")
        if batch_id > 0:
            known = spark_.read.parquet(_version_dir(state, batch_id - 1)).where("latest").select("segment_id", "last_update", "heavy")
            rows = rows.unionByName(known, allowMissingColumns=True)
        marked = congestion_events(rows).where("event is not null or latest")
        marked.write.mode("overwrite").parquet(_version_dir(state, batch_id))
        events = spark_.read.parquet(_version_dir(state, batch_id)).where("event is not null")
        events.select(*ALERT_COLUMNS).write.mode("overwrite").parquet(_batch_dir(alerts, batch_id))

    return _start_on_arrivals(messages, checkpoint, trigger, write)


PANE_KEY = ["window_start", "pane", *W.READING_KEY]


def start_pane_stream(
    spark: SparkSession,
    topic: str,
    table: str,
    checkpoint: str,
    as_of=REPORT_AS_OF,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    kafka_servers: str | None = None,
    lateness_seconds: int = 300,
) -> StreamingQuery:
    """Write each reading once per window and pane, so late copies are written again.

    A message's own arrival time decides its pane (see
    :func:`roadspeed.operators.windows.with_panes`), not what else has arrived, so it
    doesn't matter how the stream is cut into micro-batches. The keys written so far
    are carried from batch to batch in two versions, as long as their window still
    takes messages. Each batch writes to a folder of its own and can be run again.
    """
    messages = read_messages(spark, topic, max_files_per_trigger, kafka_servers)
    ok = line_fates(messages, as_of).where(F.col("status") == feed.OK)
    paned = W.with_panes(W.assign_windows(ok, "publish_ts"), lateness_seconds)
    rows = paned.withColumn("pane", F.coalesce(F.unix_micros("pane_arrival"), F.lit(-1)))
    state = f"{checkpoint}/written_keys"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark_, out = batch.sparkSession, _batch_dir(table, batch_id)
        first = W.distinct_by(batch, PANE_KEY, ["arrival_ts", "message_id", "line_no"])
        known = spark_.read.parquet(_version_dir(state, batch_id - 1)) if batch_id > 0 else None
        if known is not None:
            first = first.join(known, PANE_KEY, "left_anti")
        first.select("pane_arrival", *PANE_KEY, "window_end", "arrival_ts", F.struct(*S.segment_columns()[:-1]).alias("row")).write.mode("overwrite").parquet(out)
        written = spark_.read.parquet(out)
        keys = written.select(*PANE_KEY, "window_end")
        keys = keys if known is None else keys.unionByName(known)
        latest = written.agg(F.max("arrival_ts")).first()[0]
        if latest is not None:
            keys = keys.where(F.unix_micros("window_end") + lateness_seconds * 1_000_000 > F.unix_micros(F.lit(latest)))
        keys.write.mode("overwrite").parquet(_version_dir(state, batch_id))

    return (
        rows.writeStream.outputMode("append")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def pane_table(spark: SparkSession, table: str) -> DataFrame:
    """The rows that :func:`start_pane_stream` has written, with their window and pane."""
    return spark.read.parquet(table).select("window_start", "pane_arrival", "row.*")
