"""From snapshot messages to the data lines the parser reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Line breaks a snapshot may use; CRLF is tried first so it counts as one break.
LINE_BREAK = "\r\n|\r|\n"

# Every line that starts with this text is a header, wherever it sits.
HEADER_PREFIX = '"_comments"'


def split_lines(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """One row per non-empty line of each message, with its zero-based position.

    The position counts every piece of the split payload, empty ones included,
    so line numbers match the line's place in the snapshot. Blank-looking lines
    of spaces are kept; the parser rejects them. The other message columns are
    carried along. This is a narrow step: no shuffle, each message stays in the
    task that read it.
    """
    keep = [c for c in messages.columns if c != payload]
    return (
        messages.select(*keep, F.posexplode(F.split(F.col(payload), LINE_BREAK)).alias("line_no", "line"))
        .where(F.col("line") != "")
        .withColumn("line_no", F.col("line_no").cast("int"))
    )


def skip_header(lines: DataFrame, prefix: str = HEADER_PREFIX) -> DataFrame:
    """Drop every line that starts with the header's first field, quotes included."""
    return lines.where(~F.col("line").startswith(prefix))


def data_lines(messages: DataFrame) -> DataFrame:
    """Split messages into lines and drop the headers."""
    return skip_header(split_lines(messages))
