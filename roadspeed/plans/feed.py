"""The segment job: snapshot messages to deduplicated, classified segment rows.

    messages -> lines -> data lines -> parsed readings (+ rejects)
      -> current readings (stale no-data segments dropped)
      -> valid readings (sentinel ids and speeds set aside)
      -> 1-minute publish windows -> one reading per (window, segment, update)
      -> segment table rows -> append

Every step up to the windows is narrow: a message is split, parsed and
filtered in the task that read it. The only shuffle is the dedup, hashed on
(window, segment, update time), and its partial group limit drops repeats of a
hot segment before they cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadspeed.functions import format_time, is_unused
from roadspeed.operators import lines as L
from roadspeed.operators import parse as P
from roadspeed.operators import segments as S
from roadspeed.operators import windows as W
from roadspeed.operators.specs import FieldSpec, table_schema
from roadspeed.session import run_dir
from roadspeed.sinks.tables import append_table, read_back
from roadspeed.sources.tables import FEED_MESSAGES, read_table

# Staleness clock of the stored reports: the close of the recorded feed week.
# Live runs pass their own time or None for now.
REPORT_AS_OF = "2026-03-09 00:00:00"

# The segment table as declared: name, type and mode of each column.
SEGMENT_READINGS = [
    FieldSpec("segmentId", "INTEGER"),
    FieldSpec("direction", "STRING"),
    FieldSpec("fromStreet", "STRING"),
    FieldSpec("lastUpdate", "TIMESTAMP"),
    FieldSpec("startLatitude", "FLOAT"),
    FieldSpec("endLatitude", "FLOAT"),
    FieldSpec("endLongitude", "FLOAT"),
    FieldSpec("streetHeading", "STRING"),
    FieldSpec("toStreet", "STRING"),
    FieldSpec("speed", "INTEGER"),
    FieldSpec("traffic", "STRING"),
    FieldSpec("comments", "STRING", "NULLABLE"),
    FieldSpec("startLongitude", "FLOAT"),
    FieldSpec("street", "STRING"),
    FieldSpec("processingTime", "TIMESTAMP"),
]
SEGMENT_SCHEMA = table_schema(SEGMENT_READINGS)

MESSAGE_COLUMNS = ["message_id", "publish_ts", "line_no"]
READING_OUTPUT = MESSAGE_COLUMNS + P.READING_COLUMNS
REJECT_OUTPUT = MESSAGE_COLUMNS + ["line", "reason"]
WINDOW_OUTPUT = READING_OUTPUT + ["window_start", "window_end"]


# --- DataFrame steps -------------------------------------------------------


def parsed(messages: DataFrame) -> DataFrame:
    """Every data line of the messages, typed, with its reject reason or NULL."""
    return P.parse_lines(L.data_lines(messages))


def current(messages: DataFrame, as_of=REPORT_AS_OF) -> DataFrame:
    """Parsed readings minus stale segments without data."""
    return S.drop_stale(P.readings(parsed(messages)), as_of)


def valid(messages: DataFrame, as_of=REPORT_AS_OF, on_invalid: str = "quarantine") -> DataFrame:
    """Current readings without sentinel ids or speeds."""
    return S.check_sentinels(current(messages, as_of), on_invalid)[0]


def windowed(messages: DataFrame, as_of=REPORT_AS_OF, size: str = W.WINDOW) -> DataFrame:
    """Valid current readings with their publish window."""
    return W.assign_windows(valid(messages, as_of), "publish_ts", size)


def deduplicated(messages: DataFrame, as_of=REPORT_AS_OF, size: str = W.WINDOW) -> DataFrame:
    """One reading per window, segment and update time: the first published."""
    return W.dedup_segments(windowed(messages, as_of, size))


def distinct_readings(valid_readings: DataFrame) -> DataFrame:
    """One row per (segment, update time with tenths) over all windows, classified.

    The first copy by publish time, message id and line wins, so a conflicting
    later copy is ignored.
    """
    return S.classify(W.distinct_by(valid_readings, W.READING_KEY, W.FIRST_PUBLISHED))


def segment_rows(messages: DataFrame, as_of=REPORT_AS_OF, processing_time=None, size: str = W.WINDOW) -> DataFrame:
    """The rows the job appends, before the REQUIRED check."""
    return S.to_segment_table(deduplicated(messages, as_of, size), processing_time)


# Status of a line that became a reading the job keeps, or one it drops as stale.
OK = "ok"
STALE = "stale"
# What becomes of a line with any other status.
REFUSED = "refused"


def line_status(
    messages: DataFrame, as_of=REPORT_AS_OF, processing_time=None, schema=SEGMENT_SCHEMA
) -> DataFrame:
    """Every data line of the messages with its fate; see :func:`status_of_lines`."""
    return status_of_lines(L.data_lines(messages), as_of, processing_time, schema)


def status_of_lines(
    data_lines: DataFrame, as_of=REPORT_AS_OF, processing_time=None, schema=SEGMENT_SCHEMA
) -> DataFrame:
    """Every data line with its fate in ``status``, decided in one pass.

    ``ok`` lines become readings; ``stale`` readings are dropped; anything else
    is a reject reason: a parse failure, a sentinel id or speed, or
    ``null_required:<columns>`` when the row would leave a REQUIRED column
    NULL. Staleness is tested before sentinels, as in the live job.
    """
    lines = P.parse_lines(data_lines)
    stale = is_unused("speed", "last_update", S.as_of_column(as_of))
    missing = S.null_segment_columns(schema, processing_time or S.now_to_second())
    status = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(stale, F.lit(STALE))
        .when(S.sentinel_reason().isNotNull(), S.sentinel_reason())
        .when(F.size(missing) > 0, F.concat(F.lit("null_required:"), F.array_join(missing, ",")))
        .otherwise(F.lit(OK))
    )
    return P.computed_once(lines, lines.columns, [status.alias("status")])


def run_segment_job(
    messages: DataFrame,
    table: str,
    rejects: str,
    as_of=REPORT_AS_OF,
    processing_time=None,
    size: str = W.WINDOW,
    on_invalid: str = "quarantine",
    schema=SEGMENT_SCHEMA,
) -> dict[str, int]:
    """Run the batch job over snapshot messages; see :func:`run_job_on_lines`."""
    return run_job_on_lines(L.data_lines(messages), table, rejects, as_of, processing_time, size, on_invalid, schema)


def kept_readings(status: DataFrame, size: str = W.WINDOW) -> DataFrame:
    """The readings the job writes, before projection: one per window, segment and update."""
    ok = status.where(F.col("status") == OK).drop("status", "reason", "field_count")
    return W.dedup_segments(W.assign_windows(ok, "publish_ts", size))


def stage_lines(status: DataFrame, folder: str) -> tuple[DataFrame, dict[str, int]]:
    """Write the lines of :func:`status_of_lines` to ``folder``, split by ``outcome``.

    The outcome is ``ok`` or ``refused``; stale readings are only counted.
    Returns the stored lines, which later steps read without parsing anything
    again, and the number of lines of each outcome, counted as they are written.
    Kept readings are stored without their text.
    """
    outcome = F.when(F.col("status").isin(OK, STALE), F.col("status")).otherwise(REFUSED)
    counts = Observation()
    numbers = [F.count_if(F.col("outcome") == o).alias(o) for o in (OK, STALE, REFUSED)]
    counted = status.withColumn("outcome", outcome).observe(counts, *numbers)
    text = F.when(F.col("outcome") == REFUSED, F.col("line"))
    staged = counted.where(F.col("outcome") != STALE).withColumn("line", text)
    staged.write.partitionBy("outcome").parquet(folder)
    return status.sparkSession.read.schema(staged.schema).parquet(folder), counts.get


def run_job_on_lines(
    data_lines: DataFrame,
    table: str,
    rejects: str,
    as_of=REPORT_AS_OF,
    processing_time=None,
    size: str = W.WINDOW,
    on_invalid: str = "quarantine",
    schema=SEGMENT_SCHEMA,
) -> dict[str, int]:
    """Run the batch job: quarantine rejects, then create-if-missing and append.

    ``data_lines`` carries ``message_id, publish_ts, line_no, line`` with the
    headers already dropped. The input is parsed once, in a narrow pass that
    stages typed readings and refused lines apart; the reject table and the
    segment rows are written from there. Returns the number of ``ok``, ``stale``
    and ``refused`` lines.

    REQUIRED columns are checked per reading before the dedup shuffle, so a
    refused reading goes to the reject table with the parse failures, and the
    write itself only guards. With ``on_invalid="error"`` a sentinel reading
    fails the job instead.
    """
    processing_time = processing_time or S.now_to_second()
    status = status_of_lines(data_lines, as_of, processing_time, schema)
    if on_invalid == "error":
        sentinel = F.col("status").isin(S.UNSET_SEGMENT_ID_REASON, S.UNSET_SPEED_REASON)
        status = status.where(F.when(sentinel, F.raise_error(F.lit("sentinel reading in the feed"))).isNull())
    elif on_invalid != "quarantine":
        raise ValueError("on_invalid must be 'quarantine' or 'error'")
    spark = status.sparkSession
    folder = run_dir(spark, "staged_lines")
    try:
        staged, counts = stage_lines(status, folder)
        refused = staged.where(F.col("outcome") == REFUSED)
        refused.select(*MESSAGE_COLUMNS, "line", F.col("status").alias("reason")).write.mode("append").parquet(rejects)
        rows = S.to_segment_table(kept_readings(staged.where(F.col("outcome") == OK), size), processing_time)
        append_table(rows, table, schema, on_invalid="error")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return counts


# --- runners over stored tables ---------------------------------------------


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED_MESSAGES, spread_out=True)


def split_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message split into its non-empty lines, with position and message id."""
    return L.split_lines(_messages(spark, tables_dir)).select(*MESSAGE_COLUMNS, "line")


def data_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message lines without the header lines."""
    return L.data_lines(_messages(spark, tables_dir)).select(*MESSAGE_COLUMNS, "line")


def clean_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each data line cut into cleaned fields, before any type check."""
    return P.clean_fields(L.data_lines(_messages(spark, tables_dir))).select(*MESSAGE_COLUMNS, "field_count", "fields")


def parse_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines parsed into typed readings; failed lines dropped."""
    return P.readings(parsed(_messages(spark, tables_dir))).select(*READING_OUTPUT)


def parse_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines the parser drops, with the first cause."""
    return P.rejects(parsed(_messages(spark, tables_dir))).select(*REJECT_OUTPUT)


def parse_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed numeric fields of each data line, NULL where one fails."""
    return P.parse_numbers(L.data_lines(_messages(spark, tables_dir))).select(
        *MESSAGE_COLUMNS, *P.INT_FIELDS, *P.FLOAT_FIELDS, *P.DOUBLE_FIELDS
    )


def parse_update_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update-time text of each data line and its zone-less value, NULL where it fails."""
    return P.parse_update_times(L.data_lines(_messages(spark, tables_dir))).select(
        *MESSAGE_COLUMNS, "last_update_text", "last_update"
    )


def stale_flags(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Parsed readings flagged when their segment has had no data for over three days."""
    r = P.readings(parsed(_messages(spark, tables_dir)))
    return S.stale_flags(r, as_of).select(*MESSAGE_COLUMNS, "segment_id", "speed", "last_update", "is_unused")


def drop_stale(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Current readings: stale no-data segments dropped."""
    return current(_messages(spark, tables_dir), as_of).select(*READING_OUTPUT)


def check_sentinels(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Current readings refused for an unset segment id or speed, with the reason."""
    return S.check_sentinels(current(_messages(spark, tables_dir), as_of))[1].select(*REJECT_OUTPUT)


def classify_speeds(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Congestion class of every current reading; the unset speed has none."""
    cur = current(_messages(spark, tables_dir), as_of)
    return S.classify(cur).select(*MESSAGE_COLUMNS, "segment_id", "speed", "traffic")


def format_update_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed update times as table text, to the second, no zone shift."""
    r = P.readings(parsed(_messages(spark, tables_dir)))
    return r.select(*MESSAGE_COLUMNS, format_time("last_update").alias("last_update_text"))


def assign_windows(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Valid current readings with their 1-minute publish window."""
    return windowed(_messages(spark, tables_dir), as_of).select(*WINDOW_OUTPUT)


def group_segments(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Readings collected per window and segment."""
    return W.group_segments(windowed(_messages(spark, tables_dir), as_of))


def dedup_segments(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """One reading per window, segment and update time."""
    return deduplicated(_messages(spark, tables_dir), as_of).select(*WINDOW_OUTPUT)


def feed_distinct_readings(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """One row per distinct segment reading over the whole feed."""
    return distinct_readings(valid(_messages(spark, tables_dir), as_of)).select(*READING_OUTPUT, "traffic")


def latest_by_key(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The latest distinct reading of each segment."""
    d = distinct_readings(valid(_messages(spark, tables_dir), as_of))
    order = [F.col("last_update").desc(), F.col("publish_ts").desc(), "message_id", "line_no"]
    return W.distinct_by(d, ["segment_id"], order).select(*READING_OUTPUT, "traffic")


def segment_batch_to_table(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Run the batch job into a fresh segment table and return the table's rows."""
    out = run_dir(spark, "segment_batch")
    run_segment_job(_messages(spark, tables_dir), f"{out}/segment_readings", f"{out}/rejects", as_of)
    return read_back(spark, f"{out}/segment_readings")
