"""The live jobs over a stored recording of the feed.

A recording holds every delivered message with its arrival time. It is replayed
onto a topic folder with one file for each hour of arrivals, dated with that hour,
so a stream takes them in the order in which the messages came in. The live jobs
judge a message by the arrival time it carries, so a micro-batch may hold many files.
Spark writes the files; only their names pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.session import run_dir
from roadspeed.sinks.dated_files import date_files, land_downloads
from roadspeed.sources.tables import FEED_MESSAGES, SNAPSHOT_FILES, read_table
from roadspeed.streaming import live

END_OF_RECORDING = "end-of-recording"
MESSAGE_COLUMNS = ["message_id", "publish_ts", "payload", "arrival_ts"]

HOUR = 3_600_000_000  # microseconds
# Files a live job takes in one micro-batch. It bounds the work of a batch and changes no result.
FILES_AT_ONCE = 100


def replay(messages: DataFrame, topic: str, span: int = 1) -> str:
    """Land messages under ``topic`` in arrival order; returns the path to read the topic by.

    A file holds the arrivals of ``span`` microseconds, by default those of one
    arrival time. Calling it again with later messages continues the topic.
    """
    arrival = F.unix_micros("arrival_ts")
    arrivals = messages.select(*MESSAGE_COLUMNS, (arrival - F.pmod(arrival, F.lit(span))).alias("arrival"))
    arrivals.repartition("arrival").write.mode("append").partitionBy("arrival").parquet(topic)
    date_files(messages.sparkSession, f"{topic}/arrival=*/*.parquet", "arrival")
    return f"{topic}/arrival=*"


def closing_message(messages: DataFrame) -> DataFrame:
    """An empty message long after the others, which closes the windows still open at the end."""
    last = messages.agg(F.max("publish_ts").alias("publish_ts"), F.max("arrival_ts").alias("arrival_ts"))
    return last.where("publish_ts is not null").select(
        F.lit(END_OF_RECORDING).alias("message_id"),
        (F.col("publish_ts") + F.expr("interval 1 day")).alias("publish_ts"),
        F.lit("").alias("payload"),
        (F.col("arrival_ts") + F.expr("interval 1 second")).alias("arrival_ts"),
    )


def _recording(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED_MESSAGES).select(*MESSAGE_COLUMNS)


def _closed(messages: DataFrame) -> DataFrame:
    return messages.unionByName(closing_message(messages))


def run_live_job(spark: SparkSession, topic: str, out: str, files_at_once: int | None = FILES_AT_ONCE) -> None:
    """The table stream and, beside it, the quarantine of rejected lines."""
    rejects = live.start_reject_stream(spark, topic, f"{out}/rejects", f"{out}/rejects_checkpoint")
    table = live.start_segment_stream(spark, topic, f"{out}/segment_readings", f"{out}/checkpoint", max_files_per_trigger=files_at_once)
    table.awaitTermination()
    rejects.awaitTermination()


def segment_stream_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live job over the whole recording: the rows of the segment table."""
    out = run_dir(spark, "stream")
    run_live_job(spark, replay(_closed(_recording(spark, tables_dir)), f"{out}/topic", HOUR), out)
    return spark.read.parquet(f"{out}/segment_readings").drop("batch")


def resume_segment_stream(spark: SparkSession, tables_dir: str, stop_at: str = "2026-03-05 12:00:00+00:00") -> DataFrame:
    """The live job stopped at ``stop_at`` and restarted from its checkpoint with the rest of the recording."""
    out, messages = run_dir(spark, "stream_resume"), _closed(_recording(spark, tables_dir))
    before = F.col("arrival_ts") < F.lit(stop_at).cast("timestamp")
    for part in (messages.where(before), messages.where(~before)):
        if not part.isEmpty():
            run_live_job(spark, replay(part, f"{out}/topic", HOUR), out)
    return spark.read.parquet(f"{out}/segment_readings").drop("batch")


def stream_parse_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the recording that the live job quarantines, with the reason."""
    out = run_dir(spark, "stream_rejects")
    topic = replay(_recording(spark, tables_dir), f"{out}/topic", HOUR)
    live.start_reject_stream(spark, topic, f"{out}/rejects", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/rejects")


def stream_congestion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per minute and traffic class, as each minute closes."""
    out = run_dir(spark, "stream_counts")
    topic = replay(_closed(_recording(spark, tables_dir)), f"{out}/topic", HOUR)
    live.start_congestion_counts(spark, topic, f"{out}/counts", f"{out}/checkpoint", max_files_per_trigger=FILES_AT_ONCE).awaitTermination()
    return spark.read.parquet(f"{out}/counts").drop("batch")


def stream_segment_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each segment's current reading once the recording has played."""
    out = run_dir(spark, "stream_status")
    topic = replay(_recording(spark, tables_dir), f"{out}/topic", HOUR)
    live.start_segment_status(spark, topic, f"{out}/status", f"{out}/checkpoint", max_files_per_trigger=FILES_AT_ONCE).awaitTermination()
    return live.current_status(spark, f"{out}/status")


def stream_late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that came too late for the segment table, with the watermark that dropped them."""
    out = run_dir(spark, "stream_late")
    topic = replay(_recording(spark, tables_dir), f"{out}/topic", HOUR)
    live.start_late_message_log(spark, topic, f"{out}/late", f"{out}/checkpoint", max_files_per_trigger=FILES_AT_ONCE).awaitTermination()
    return spark.read.parquet(f"{out}/late").drop("batch")


def run_live_chain(spark: SparkSession, landed: str, out: str, files_at_once: int = 1000) -> None:
    """Publish the downloads landed so far and bring the segment table up to date with them.

    Downloads are published in the order of their fetch times and the live job
    takes whole batches of them, so none comes late, wherever either job stopped before.
    """
    live.start_download_feeder(spark, landed, f"{out}/topic", f"{out}/feeder_checkpoint", files_at_once).awaitTermination()
    run_live_job(spark, f"{out}/topic", out, files_at_once=None)


def closing_download(files: DataFrame) -> DataFrame:
    """An empty download long after the others, which closes the windows still open at the end."""
    last = files.agg(F.max("fetched_ts").alias("last")).where("last is not null")
    return last.select(F.lit(END_OF_RECORDING).alias("path"), (F.col("last") + F.expr("interval 1 day")).alias("fetched_ts"), F.lit("").alias("content"))


def landed_files_to_live_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole live chain, from landed text downloads over the topic to the rows of the segment table."""
    out = run_dir(spark, "live_chain")
    files = read_table(spark, tables_dir, SNAPSHOT_FILES).select("path", "fetched_ts", "content")
    land_downloads(files.unionByName(closing_download(files)), f"{out}/landed")
    run_live_chain(spark, f"{out}/landed", out)
    return spark.read.parquet(f"{out}/segment_readings").drop("batch")


def stream_congestion_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alert raised and cleared while the recording plays."""
    out = run_dir(spark, "stream_alerts")
    topic = replay(_recording(spark, tables_dir), f"{out}/topic", HOUR)
    live.start_congestion_alerts(spark, topic, f"{out}/alerts", f"{out}/checkpoint", max_files_per_trigger=FILES_AT_ONCE).awaitTermination()
    return spark.read.parquet(f"{out}/alerts").drop("batch")


def live_late_panes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recording written pane by pane as it plays: late copies of a reading appear again."""
    out = run_dir(spark, "stream_panes")
    topic = replay(_recording(spark, tables_dir), f"{out}/topic", HOUR)
    live.start_pane_stream(spark, topic, f"{out}/panes", f"{out}/checkpoint", max_files_per_trigger=FILES_AT_ONCE).awaitTermination()
    return live.pane_table(spark, f"{out}/panes")
