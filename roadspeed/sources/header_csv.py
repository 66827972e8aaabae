"""Header CSV files: each file's rows labelled by that file's own first line.

Files from different tools carry different headers, so a shared-header CSV
reader would mislabel all but one of them. Each file is read whole (one row
per file) and split into lines inside the task, which keeps every line with its
own header and position without any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.functions import clean_field, strip_blanks

SHORT_RECORD = "short_record"


def java_split(text: Column) -> Column:
    """Split at every comma, keeping quotes and spaces, dropping trailing empty pieces.

    A text without commas is one value, even when empty.
    """
    stripped = F.regexp_replace(text, r",+\z", "")
    return F.when((stripped == "") & text.contains(","), F.array().cast("array<string>")).otherwise(
        F.split(stripped, ",")
    )


def read_header_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV files on disk as ``path, content`` rows, one per file."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")
    )


def header_lines(files: DataFrame) -> DataFrame:
    """Every line after the first of each file, with the file's header.

    Lines end at LF only; the empty piece after a final LF is not a line. Each
    line is stripped of blanks at both ends, so a CR before the LF goes too.
    """
    pieces = F.split(F.regexp_replace(F.col("content"), "\n\\z", ""), "\n")
    with_header = files.where(F.col("content") != "").select(
        "path", java_split(strip_blanks(F.get(pieces, 0))).alias("header"), pieces.alias("_pieces")
    )
    lines = with_header.select("path", "header", F.posexplode("_pieces").alias("line_no", "_raw"))
    return lines.where(F.col("line_no") > 0).select(
        "path", F.col("line_no").cast("int").alias("line_no"), "header", strip_blanks(F.col("_raw")).alias("line")
    )


def label_records(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records rendered as ``name:value, `` pairs per header position, and the short ones.

    Returns ``(records, rejects)``: records carry ``path, line_no, header,
    values, record``; a record with fewer values than header names is rejected
    with its path and line number. Extra values are ignored.
    """
    lines = header_lines(files).withColumn("_values", java_split(F.col("line")))
    n = F.size("header")
    short = F.size("_values") < n
    values = F.slice(F.col("_values"), 1, n)
    pairs = F.transform(
        F.arrays_zip(F.col("header").alias("h"), values.alias("v")),
        lambda p: F.concat(p["h"], F.lit(":"), p["v"], F.lit(", ")),
    )
    records = lines.where(~short).select(
        "path", "line_no", "header", values.alias("values"), F.array_join(pairs, "").alias("record")
    )
    rejects = lines.where(short).select("path", "line_no", "line", F.lit(SHORT_RECORD).alias("reason"))
    return records, rejects


def value_of(name: str) -> Column:
    """The cleaned value under header ``name`` (first occurrence), NULL if absent."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, clean_field(F.get(F.col("values"), (pos - 1).cast("int"))))
