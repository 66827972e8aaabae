"""Backfill from archived snapshot files: the segment job over text lines.

Archived files hold one snapshot each. A line's file stands for its message
and the file's modification time for the publish time, so the windows, dedup
and table are those of the live job. A file listed twice adds nothing: its
copies share the window and collapse in the dedup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.operators import lines as L
from roadspeed.operators import segments as S
from roadspeed.plans import feed
from roadspeed.session import run_dir
from roadspeed.sinks.dated_files import write_daily_archives
from roadspeed.sinks.tables import read_back, write_text
from roadspeed.sources.messages import read_lines
from roadspeed.sources.tables import ARCHIVE_LINES, read_table

REPORT_AS_OF = feed.REPORT_AS_OF


def archive_data_lines(archive_lines: DataFrame) -> DataFrame:
    """Archive lines as data lines: file as message id, file time as publish time.

    Empty lines and header lines are dropped.
    """
    lines = archive_lines.select(
        F.col("source_file").alias("message_id"),
        F.col("file_ts").alias("publish_ts"),
        "line_no",
        "line",
    )
    return L.skip_header(lines.where(F.col("line") != ""))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_data_lines(read_table(spark, tables_dir, ARCHIVE_LINES, spread_out=True))


def kept_readings(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Archive readings the backfill keeps, before projection onto the table."""
    return feed.kept_readings(feed.status_of_lines(_lines(spark, tables_dir), as_of))


def backfill_archive_to_table(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Run the job over the archive into a fresh segment table and return its rows."""
    out = run_dir(spark, "backfill")
    feed.run_job_on_lines(_lines(spark, tables_dir), f"{out}/segment_readings", f"{out}/rejects", as_of)
    return read_back(spark, f"{out}/segment_readings")


def archive_comment_text(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Kept archive readings written as ``<segment id>: <comments>`` text files, read back."""
    out = run_dir(spark, "archive_text")
    write_text(S.format_text(kept_readings(spark, tables_dir, as_of)), f"{out}/comments")
    return spark.read.text(f"{out}/comments")


def bulk_archive_to_table(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Write the archive as one text file per day and load the files into a fresh segment table.

    A day's file stands for one message: of the copies of a reading in it the
    first line counts. Files are read in splits, so they may be of any size.
    """
    out = run_dir(spark, "bulk_archive")
    write_daily_archives(read_table(spark, tables_dir, ARCHIVE_LINES), f"{out}/days")
    lines = archive_data_lines(read_lines(spark, f"{out}/days/*/*.txt"))
    feed.run_job_on_lines(lines, f"{out}/segment_readings", f"{out}/rejects", as_of)
    return read_back(spark, f"{out}/segment_readings")
