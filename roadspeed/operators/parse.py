"""Parsing data lines into typed 14-field speed readings.

The line format is split at every comma whatever the quoting, then each field
is trimmed and freed of double quotes. A line is rejected with the first cause
that applies, in this order: too few fields, a bad update time, a bad number.
All checks are native expressions; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadspeed.functions import clean_field, parse_int, parse_real, parse_update_time

# Field positions of a data line, in order.
FIELDS = [
    "comments",
    "direction",
    "from_street",
    "last_update",
    "length",
    "start_latitude",
    "end_latitude",
    "end_longitude",
    "street_heading",
    "to_street",
    "speed",
    "segment_id",
    "start_longitude",
    "street",
]
N_FIELDS = len(FIELDS)
POS = {name: i for i, name in enumerate(FIELDS)}

TEXT_FIELDS = ["comments", "direction", "from_street", "street_heading", "to_street", "street"]
INT_FIELDS = ["speed", "segment_id"]
FLOAT_FIELDS = ["length"]
DOUBLE_FIELDS = ["start_latitude", "end_latitude", "end_longitude", "start_longitude"]
NUMBER_FIELDS = INT_FIELDS + FLOAT_FIELDS + DOUBLE_FIELDS

# Reject reasons, in the order they are tested.
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIMESTAMP = "bad_timestamp"
BAD_NUMBER = "bad_number"

# Column order of a parsed reading, after the message columns.
READING_COLUMNS = FIELDS



def _pieces(line: Column) -> tuple[Column, Column]:
    """The comma pieces of a line with trailing empty ones dropped, and their count."""
    stripped = F.regexp_replace(line, r",+\z", "")
    pieces = F.split(stripped, ",")
    count = (
        F.when(stripped == "", F.when(line.contains(","), F.lit(0)).otherwise(F.lit(1)))
        .otherwise(F.size(pieces))
        .cast("int")
    )
    return pieces, count


def with_pieces(lines: DataFrame) -> DataFrame:
    """Add ``_pieces`` and ``field_count`` to split lines."""
    pieces, count = _pieces(F.col("line"))
    return lines.withColumn("_pieces", pieces).withColumn("field_count", count)


def clean_fields(lines: DataFrame) -> DataFrame:
    """Each line's first fourteen fields, cleaned, with the number of fields found."""
    df = with_pieces(lines)
    n = F.least(F.col("field_count"), F.lit(N_FIELDS))
    fields = F.transform(F.slice(F.col("_pieces"), 1, n), clean_field)
    return df.withColumn("fields", fields).drop("_pieces")


def computed_once(df: DataFrame, keep: list[str], exprs: list[Column]) -> DataFrame:
    """Add ``exprs`` to the ``keep`` columns, evaluated exactly once per row.

    The values come out of a one-element ``inline``. A filter on them cannot be
    pushed below a generator, so Catalyst never inlines the parser's long
    expressions into a later filter, where every reference would recompute the
    whole split, trim and regex chain, and where constraint inference over the
    inlined expression tree would take longer than running the job.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*exprs))))


def cleaned_fields(lines: DataFrame) -> DataFrame:
    """Add ``field_count`` and the fourteen cleaned fields as ``_f0`` .. ``_f13``."""
    pieces, count = _pieces(F.col("line"))
    df = lines.withColumn("_pieces", pieces)
    cleaned = [clean_field(F.get(F.col("_pieces"), i)).alias(f"_f{i}") for i in range(N_FIELDS)]
    return computed_once(df, list(lines.columns), [count.alias("field_count"), *cleaned])


def _f(name: str) -> Column:
    return F.col(f"_f{POS[name]}")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Type every field of every line and name the first cause of failure.

    Returns the input columns plus the fourteen typed fields and ``reason``,
    which is NULL for a good reading. Filtering on ``reason`` gives the
    readings or the rejects from the same expressions.
    """
    return typed_fields(cleaned_fields(lines), lines.columns)


def typed_fields(df: DataFrame, keep: list[str]) -> DataFrame:
    """The second half of :func:`parse_lines`, for lines already cut into ``field_count`` and ``_f0`` .. ``_f13``."""
    typed = {}
    for name in TEXT_FIELDS:
        typed[name] = _f(name)
    typed["last_update"] = parse_update_time(_f("last_update"))
    for name in INT_FIELDS:
        typed[name] = parse_int(_f(name))
    for name in FLOAT_FIELDS:
        typed[name] = parse_real(_f(name), "float")
    for name in DOUBLE_FIELDS:
        typed[name] = parse_real(_f(name), "double")
    df = computed_once(df, [*keep, "field_count"], [typed[n].alias(n) for n in FIELDS])
    bad_number = F.lit(False)
    for name in NUMBER_FIELDS:
        bad_number = bad_number | F.col(name).isNull()
    reason = (
        F.when(F.col("field_count") < N_FIELDS, F.lit(TOO_FEW_FIELDS))
        .when(F.col("last_update").isNull(), F.lit(BAD_TIMESTAMP))
        .when(bad_number, F.lit(BAD_NUMBER))
    )
    return computed_once(df, df.columns, [reason.alias("reason")])


def readings(parsed: DataFrame) -> DataFrame:
    """The lines of :func:`parse_lines` that parsed, without the bookkeeping columns."""
    return parsed.where(F.col("reason").isNull()).drop("reason", "field_count")


def rejects(parsed: DataFrame) -> DataFrame:
    """The lines of :func:`parse_lines` that failed, with the raw line and the reason."""
    keep = [c for c in parsed.columns if c not in FIELDS and c != "field_count"]
    return parsed.where(F.col("reason").isNotNull()).select(*keep)


def parse_numbers(lines: DataFrame) -> DataFrame:
    """Typed numeric fields of each line with enough fields; NULL where one fails."""
    df = cleaned_fields(lines).where(F.col("field_count") >= N_FIELDS)
    cols = [parse_int(_f(n)).alias(n) for n in INT_FIELDS]
    cols += [parse_real(_f(n), "float").alias(n) for n in FLOAT_FIELDS]
    cols += [parse_real(_f(n), "double").alias(n) for n in DOUBLE_FIELDS]
    return df.select(*lines.columns, *cols)


def parse_update_times(lines: DataFrame) -> DataFrame:
    """Cleaned update-time text of each line with enough fields, and its value or NULL."""
    df = cleaned_fields(lines).where(F.col("field_count") >= N_FIELDS)
    text = _f("last_update")
    return df.select(*lines.columns, text.alias("last_update_text"), parse_update_time(text).alias("last_update"))
