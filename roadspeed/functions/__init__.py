"""Column expressions used by every job: field cleaning, strict parsing, classes.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions,
so it runs inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the feed treats as blank around a field: every code point from
# U+0000 to U+0020, the set that a classic ``trim`` strips.
BLANKS = "".join(chr(c) for c in range(0x21))

# Format of the feed's update time, exactly one fraction digit.
UPDATE_TIME_PATTERN = r"^(?!0000)(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d\.\d)\z"

# A signed 32-bit integer: optional sign and ASCII digits, nothing else.
INT_PATTERN = r"^[+-]?[0-9]+\z"

# A decimal real number with optional sign, fraction, exponent and type suffix,
# or NaN / Infinity with an optional sign, with blanks allowed around it.
REAL_PATTERN = (
    r"^[\x00-\x20]*([+-]?)(NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
    r"[fFdD]?[\x00-\x20]*\z"
)

# Congestion classes and their inclusive speed bounds.
HEAVY, MEDIUM, FREE = "heavy", "medium", "free"
HEAVY_MAX = 9
MEDIUM_MAX = 20

# Speeds with a special meaning in the feed.
NO_DATA_SPEED = -1
UNSET_SPEED = -2
UNSET_SEGMENT_ID = 0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove characters U+0000..U+0020 from both ends."""
    return F.btrim(_col(c), F.lit(BLANKS))


def clean_field(c: Column | str) -> Column:
    """Trim blanks at both ends, then delete every double quote.

    The order matters: blanks inside the quotes survive the trim, and a doubled
    quote inside a field vanishes with the outer ones.
    """
    return F.replace(strip_blanks(c), F.lit('"'), F.lit(""))


def parse_int(c: Column | str) -> Column:
    """Strict 32-bit integer: optional sign and digits, no blanks; NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_real(c: Column | str, dtype: str = "double") -> Column:
    """Decimal, NaN or Infinity with optional sign and suffix; NULL otherwise.

    The pattern admits exactly the accepted forms (so the words ``inf`` and
    ``nan``, hex floats and inner blanks that a lenient cast would take are
    refused); the cast of the trimmed text then gives the value.
    """
    c = _col(c)
    return F.when(c.rlike(REAL_PATTERN), strip_blanks(c).try_cast(dtype))


def parse_update_time(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss.S`` into a zone-less timestamp.

    Exactly one fraction digit, and only real calendar times: Feb 30, 24:00,
    second 60 or year 0 give NULL. The wall time is kept as written whatever the session zone.
    """
    c = _col(c)

    def part(pos: int, length: int, dtype: str = "int") -> Column:
        # The pattern fixes every part's position, so plain substrings suffice.
        return F.substring(c, pos, length).cast(dtype)

    ts = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 4, "decimal(8,6)")
    )
    return F.when(c.rlike(UPDATE_TIME_PATTERN), ts)


def truncate_to_second(c: Column | str) -> Column:
    """Cut a zone-less timestamp to the whole second (never rounding)."""
    c = _col(c)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c).cast("decimal(8,6)")
    )


def format_time(c: Column | str) -> Column:
    """Render a zone-less timestamp as ``yyyy-MM-dd HH:mm:ss`` text, tenths cut.

    The text comes from the zone-less cast, never from a formatter that would
    pass through the session zone and move wall times inside a DST gap.
    """
    return F.substring(_col(c).cast("string"), 1, 19)


def is_unused(speed: Column | str, last_update: Column | str, as_of: Column, max_age: str = "3 days") -> Column:
    """A segment without data: speed -1 and an update strictly older than ``as_of - max_age``."""
    return (_col(speed) == NO_DATA_SPEED) & (_col(last_update) < as_of - F.expr(f"INTERVAL {max_age}"))


def traffic_level(speed: Column | str) -> Column:
    """Congestion class: heavy for 0-9, medium for 10-20, free otherwise; NULL for the unset -2."""
    s = _col(speed)
    return (
        F.when(s == UNSET_SPEED, F.lit(None).cast("string"))
        .when(s.between(0, HEAVY_MAX), F.lit(HEAVY))
        .when(s.between(HEAVY_MAX + 1, MEDIUM_MAX), F.lit(MEDIUM))
        .otherwise(F.lit(FREE))
    )


MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000


def _floor_micros(micros: Column, step: int) -> Column:
    """Exact integer floor of epoch microseconds to a multiple of ``step``."""
    return micros - F.pmod(micros, F.lit(step))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date((_floor_micros(micros, MICROS_PER_DAY) / MICROS_PER_DAY).cast("int"))


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """An instant rounded down to a whole multiple of ``seconds`` since the epoch."""
    return F.timestamp_micros(_floor_micros(F.unix_micros(_col(ts)), seconds * 1_000_000))


def utc_wall_time(ts: Column | str) -> Column:
    """The UTC wall time of an instant as a zone-less timestamp, whatever the session zone."""
    micros = F.unix_micros(_col(ts))
    day = utc_date(ts)
    in_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.make_timestamp_ntz(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        (_floor_micros(in_day, MICROS_PER_HOUR) / MICROS_PER_HOUR).cast("int"),
        (_floor_micros(F.pmod(in_day, F.lit(MICROS_PER_HOUR)), MICROS_PER_MINUTE) / MICROS_PER_MINUTE).cast("int"),
        (F.pmod(in_day, F.lit(MICROS_PER_MINUTE)).cast("decimal(20,0)") / 1_000_000).cast("decimal(8,6)"),
    )


def as_timestamp_ntz(value: str | Column) -> Column:
    """A zone-less timestamp literal from ISO text."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return F.lit(value).cast("timestamp_ntz")
