"""Text files as a downloader or an archiver leaves them: exact content, dated with its time."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.functions import utc_date


def date_files(spark: SparkSession, pattern: str, column: str) -> None:
    """Date every file matched by ``pattern`` with the microseconds in its folder ``column=<n>``.

    Streams take files in the order of their dates. Some object stores ignore
    the request, which would shuffle them silently, so that is an error.
    """
    files = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = files.getFileSystem(spark._jsc.hadoopConfiguration())
    millis = lambda file: int(re.search(rf"/{column}=(\d+)/", file.getPath().toString())[1]) // 1000
    for file in fs.globStatus(files) or []:
        fs.setTimes(file.getPath(), millis(file), -1)
    undated = [file for file in fs.globStatus(files) or [] if file.getModificationTime() != millis(file)]
    if undated:
        raise RuntimeError(f"this file system doesn't let files be dated: {undated[0].getPath()}")


def land_downloads(files: DataFrame, folder: str) -> None:
    """Land each row of ``path, fetched_ts, content`` as one text file that holds exactly its content.

    A file lies under ``fetched=<microseconds>/path=<path>`` and is dated with
    its fetch time. Spark's readers pass over empty files, so an empty or NULL
    content lands as a single line break.
    """
    content = F.when(F.col("content") != "", F.col("content")).otherwise("\n").alias("content")
    texts = files.select(F.unix_micros("fetched_ts").alias("fetched"), "path", content)
    end, rest = F.right("content", F.lit(1)), F.expr("left(content, char_length(content) - 1)")
    # Spark ends every text with a separator that can't be empty: the last character is written as that.
    for row in texts.select(end.alias("end")).distinct().collect():
        same = texts.where(end == F.lit(row["end"])).select("fetched", "path", rest.alias("value"))
        same.write.mode("append").option("lineSep", row["end"]).partitionBy("fetched", "path").text(folder)
    date_files(files.sparkSession, f"{folder}/fetched=*/path=*/*.txt", "fetched")


def write_daily_archives(archive_lines: DataFrame, folder: str) -> None:
    """Write archived lines as one text file per UTC day of ``file_ts``, dated with the day's last.

    The lines of a day keep the order of ``file_ts, source_file, line_no``. A
    file is sorted and written by one task, which spills what it can't hold.
    """
    lines = archive_lines.select("file_ts", "source_file", "line_no", "line", utc_date("file_ts").alias("day"))
    days = lines.groupBy("day").agg(F.unix_micros(F.max("file_ts")).alias("written"))
    order = ["written", "file_ts", "source_file", "line_no"]
    ordered = lines.join(days, "day").repartition("written").sortWithinPartitions(*order)
    ordered.select("written", "line").write.mode("append").partitionBy("written").text(folder)
    date_files(archive_lines.sparkSession, f"{folder}/written=*/*.txt", "written")
