"""Readings to segment rows: staleness, sentinels, classes and the table projection."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadspeed.functions import (
    UNSET_SEGMENT_ID,
    UNSET_SPEED,
    as_timestamp_ntz,
    is_unused,
    traffic_level,
    truncate_to_second,
    utc_wall_time,
)

# How old a no-data reading may be before its segment counts as unused.
MAX_AGE = "3 days"

UNSET_SEGMENT_ID_REASON = "unset_segment_id"
UNSET_SPEED_REASON = "unset_speed"

# Columns of the segment table, in declaration order, with their Spark types.
SEGMENT_TABLE_COLUMNS = [
    ("segmentId", "bigint"),
    ("direction", "string"),
    ("fromStreet", "string"),
    ("lastUpdate", "timestamp_ntz"),
    ("startLatitude", "double"),
    ("endLatitude", "double"),
    ("endLongitude", "double"),
    ("streetHeading", "string"),
    ("toStreet", "string"),
    ("speed", "bigint"),
    ("traffic", "string"),
    ("comments", "string"),
    ("startLongitude", "double"),
    ("street", "string"),
    ("processingTime", "timestamp_ntz"),
]


def now_to_second() -> str:
    """The current UTC wall time to the second, as text."""
    return datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def now_column() -> Column:
    """The current UTC wall time to the second: one value per batch job or micro-batch."""
    return truncate_to_second(utc_wall_time(F.current_timestamp()))


def as_of_column(as_of: str | Column | None) -> Column:
    """The staleness clock: a given zone-less time, or the current time of each run."""
    if as_of is None:
        return now_column()
    return as_timestamp_ntz(as_of)


def stale_flags(readings: DataFrame, as_of: str | Column | None = None, max_age: str = MAX_AGE) -> DataFrame:
    """Add ``is_unused``: speed -1 with an update strictly older than ``as_of - max_age``."""
    return readings.withColumn("is_unused", is_unused("speed", "last_update", as_of_column(as_of), max_age))


def drop_stale(readings: DataFrame, as_of: str | Column | None = None, max_age: str = MAX_AGE) -> DataFrame:
    """Keep current readings: drop those of segments without data for too long."""
    return readings.where(~is_unused("speed", "last_update", as_of_column(as_of), max_age))


def sentinel_reason(segment_id: Column | str = "segment_id", speed: Column | str = "speed") -> Column:
    """``unset_segment_id`` for id 0, else ``unset_speed`` for speed -2, else NULL."""
    sid = F.col(segment_id) if isinstance(segment_id, str) else segment_id
    spd = F.col(speed) if isinstance(speed, str) else speed
    return F.when(sid == UNSET_SEGMENT_ID, F.lit(UNSET_SEGMENT_ID_REASON)).when(
        spd == UNSET_SPEED, F.lit(UNSET_SPEED_REASON)
    )


def check_sentinels(current: DataFrame, on_invalid: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Split current readings into valid ones and sentinel rejects.

    With ``on_invalid="error"`` a sentinel reading fails the job instead: the
    valid side then raises when such a row is evaluated, and no rejects exist.
    """
    reason = sentinel_reason()
    if on_invalid == "error":
        guard = F.when(
            reason.isNotNull(),
            F.raise_error(F.concat(F.lit("sentinel reading: "), reason, F.lit(" in message "), F.col("message_id"))),
        )
        valid = current.where(guard.isNull())
        return valid, current.limit(0).select(*_reject_columns(current), F.lit(None).cast("string").alias("reason"))
    if on_invalid != "quarantine":
        raise ValueError("on_invalid must be 'quarantine' or 'error'")
    flagged = current.withColumn("_sentinel", reason)
    valid = flagged.where(F.col("_sentinel").isNull()).drop("_sentinel")
    rejected = flagged.where(F.col("_sentinel").isNotNull()).select(
        *_reject_columns(current), F.col("_sentinel").alias("reason")
    )
    return valid, rejected


def _reject_columns(df: DataFrame) -> list[str]:
    return [c for c in ("message_id", "publish_ts", "line_no", "line") if c in df.columns]


def classify(readings: DataFrame) -> DataFrame:
    """Add the congestion class ``traffic`` from ``speed``."""
    return readings.withColumn("traffic", traffic_level("speed"))


def segment_exprs(processing_time: str | Column | None = None) -> list[tuple[str, Column]]:
    """The fifteen segment-table columns as (name, expression over a reading).

    Ids and speeds widen to bigint, the update time is cut to the second, and
    the write time is a single value for the whole job.
    """
    written = now_column() if processing_time is None else as_timestamp_ntz(processing_time)
    return [
        ("segmentId", F.col("segment_id").cast("bigint")),
        ("direction", F.col("direction")),
        ("fromStreet", F.col("from_street")),
        ("lastUpdate", truncate_to_second("last_update")),
        ("startLatitude", F.col("start_latitude").cast("double")),
        ("endLatitude", F.col("end_latitude").cast("double")),
        ("endLongitude", F.col("end_longitude").cast("double")),
        ("streetHeading", F.col("street_heading")),
        ("toStreet", F.col("to_street")),
        ("speed", F.col("speed").cast("bigint")),
        ("traffic", traffic_level("speed")),
        ("comments", F.col("comments")),
        ("startLongitude", F.col("start_longitude").cast("double")),
        ("street", F.col("street")),
        ("processingTime", written),
    ]


def segment_columns(processing_time: str | Column | None = None) -> list[Column]:
    """The segment-table columns, aliased, ready for ``select``."""
    return [expr.alias(name) for name, expr in segment_exprs(processing_time)]


def null_segment_columns(schema, processing_time: str | Column | None = None) -> Column:
    """Names of the REQUIRED segment-table columns a reading would leave NULL.

    Evaluated on the reading itself, before any shuffle, from the same
    expressions that build the row.
    """
    exprs = dict(segment_exprs(processing_time))
    flags = [F.when(exprs[f.name].isNull(), F.lit(f.name)) for f in schema.fields if not f.nullable]
    return F.array_compact(F.array(*flags))


def with_processing_time(df: DataFrame, now: str | Column | None = None) -> DataFrame:
    """Add ``processingTime``: the write time to the second, one value for the whole job."""
    return df.withColumn("processingTime", now_column() if now is None else as_timestamp_ntz(now))


def to_segment_table(readings: DataFrame, processing_time: str | Column | None = None) -> DataFrame:
    """Project readings onto the segment table's fifteen columns."""
    return readings.select(*segment_columns(processing_time))


def segment_values(readings: DataFrame) -> DataFrame:
    """The segment-table columns without the write time: the reading as stored."""
    return readings.select(*segment_columns("1970-01-01 00:00:00")[:-1])


def format_text(readings: DataFrame) -> DataFrame:
    """Render each reading as ``<segment id>: <comments>`` in a ``value`` column."""
    return readings.select(F.concat(F.col("segment_id").cast("string"), F.lit(": "), F.col("comments")).alias("value"))
