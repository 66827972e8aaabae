"""The destination table: declared schemas, appends, merges and partitioned copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadspeed.functions import utc_wall_time
from roadspeed.operators import segments as S
from roadspeed.operators import windows as W
from roadspeed.operators.specs import FieldSpec, project_fields, schema_rows, specs_of_target, table_schema
from roadspeed.plans import feed
from roadspeed.session import run_dir
from roadspeed.sinks.tables import append_table, conform, default_table_name, read_back, replace_table, write_by_day
from roadspeed.sources.tables import SINK_FIELDS, WRITTEN_SEGMENTS, read_table

REPORT_AS_OF = feed.REPORT_AS_OF
SEGMENT_TARGET = "segment_readings"
NOTES_TARGET = "segment_notes"
TABLE_COLUMNS = [name for name, _ in S.SEGMENT_TABLE_COLUMNS]
VALUE_COLUMNS = TABLE_COLUMNS[:-1]


def table_schema_from_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted target's columns as Spark types, from the declared field specs."""
    fields, _ = schema_rows(read_table(spark, tables_dir, SINK_FIELDS))
    return fields


def refused_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets whose specs cannot make a table, with the reason."""
    _, refused = schema_rows(read_table(spark, tables_dir, SINK_FIELDS))
    return refused


def seed_destination(spark: SparkSession, tables_dir: str, table: str, schema) -> None:
    """Create the destination from its schema and load the rows it already holds."""
    append_table(read_table(spark, tables_dir, WRITTEN_SEGMENTS), table, schema, on_invalid="error")


def append_with_field_specs(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Append the batch job's rows to the destination under the schema its specs declare.

    The destination already holds the stored table rows; new rows are appended
    after the REQUIRED check, never replacing or deduplicating.
    """
    specs = specs_of_target(read_table(spark, tables_dir, SINK_FIELDS), SEGMENT_TARGET)
    schema = table_schema(specs)
    out = run_dir(spark, "append_with_specs")
    table = f"{out}/{default_table_name('segment-readings')}"
    seed_destination(spark, tables_dir, table, schema)
    feed.run_segment_job(feed._messages(spark, tables_dir), table, f"{out}/rejects", as_of, schema=schema)
    return read_back(spark, table)


def write_table_by_day(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The batch job's rows written to a folder with one sub-folder per update day, read back."""
    out = run_dir(spark, "by_day")
    rows = feed.segment_rows(feed._messages(spark, tables_dir), as_of)
    write_by_day(rows.withColumn("day", F.to_date("lastUpdate")), f"{out}/segment_readings")
    return spark.read.parquet(f"{out}/segment_readings")


def note_specs() -> list[FieldSpec]:
    """Value expressions of the notes target; its names, types and modes come from the specs."""
    comments = F.col("comments")
    return [
        FieldSpec("segmentId", "INTEGER", None, F.col("segment_id")),
        FieldSpec("note", "STRING", "NULLABLE", F.when(comments != "", comments)),
        FieldSpec("tags", "STRING", "REPEATED", F.filter(F.split(comments, " "), lambda t: t != "")),
        FieldSpec("windowStart", "TIMESTAMP", None, utc_wall_time(F.col("window_start"))),
    ]


def project_note_fields(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Deduplicated readings shaped for the notes target by its declared specs."""
    declared = specs_of_target(read_table(spark, tables_dir, SINK_FIELDS), NOTES_TARGET)
    values = {s.name: s.value for s in note_specs()}
    specs = [FieldSpec(d.name, d.field_type, d.mode, values[d.name]) for d in declared]
    rows = project_fields(feed.deduplicated(feed._messages(spark, tables_dir), as_of), specs)
    return conform(rows, table_schema(specs))


# --- merges ------------------------------------------------------------------------


def latest_table_rows(table: DataFrame) -> DataFrame:
    """Per segment, the stored row with the latest update, then latest write, least speed and street."""
    order = [F.col("lastUpdate").desc(), F.col("processingTime").desc(), F.col("speed").asc(), F.col("street").asc()]
    return W.distinct_by(table, ["segmentId"], order)


def merge_latest(state: DataFrame, candidates: DataFrame) -> DataFrame:
    """Upsert candidates into a one-row-per-segment status.

    A candidate replaces the state row when its update is strictly later or
    the segment has no state yet; its ``source`` is then ``feed``. Other rows
    stay as they are, so merging the same candidates again changes nothing.
    Both sides hold one row per segment, so the full outer join is one-to-one.
    """
    s = state.select(*[F.col(c).alias("s_" + c) for c in [*VALUE_COLUMNS, "source"]])
    c = candidates.select(*[F.col(x).alias("c_" + x) for x in VALUE_COLUMNS])
    j = s.join(c, F.col("s_segmentId") == F.col("c_segmentId"), "full_outer")
    take = F.col("s_segmentId").isNull() | (
        F.col("c_segmentId").isNotNull() & (F.col("c_lastUpdate") > F.col("s_lastUpdate"))
    )
    return j.select(
        *[F.when(take, F.col("c_" + x)).otherwise(F.col("s_" + x)).alias(x) for x in VALUE_COLUMNS],
        F.when(take, F.lit("feed")).otherwise(F.col("s_source")).alias("source"),
    )


def segment_latest_status(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Current status per segment: the stored table's latest rows, upserted with the feed's latest readings."""
    out = run_dir(spark, "latest_status")
    stored = latest_table_rows(read_table(spark, tables_dir, WRITTEN_SEGMENTS))
    stored.select(*VALUE_COLUMNS, F.lit("table").alias("source")).write.parquet(f"{out}/before")
    d = feed.distinct_readings(feed.valid(feed._messages(spark, tables_dir), as_of))
    order = [F.col("last_update").desc(), F.col("publish_ts").desc(), "message_id", "line_no"]
    latest = W.distinct_by(d, ["segment_id"], order)
    merged = merge_latest(spark.read.parquet(f"{out}/before"), S.segment_values(latest))
    merged.write.parquet(f"{out}/segment_status")
    return spark.read.parquet(f"{out}/segment_status")


def new_rows(candidates: DataFrame, table: DataFrame) -> DataFrame:
    """Candidate rows whose (segmentId, lastUpdate) the table does not hold yet."""
    keys = table.select("segmentId", "lastUpdate")
    return candidates.join(keys, ["segmentId", "lastUpdate"], "left_anti")


def merge_new_readings(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Insert only the feed readings the destination does not hold, keyed by segment and update second."""
    out = run_dir(spark, "merge_new")
    table = f"{out}/segment_readings"
    seed_destination(spark, tables_dir, table, feed.SEGMENT_SCHEMA)
    d = feed.distinct_readings(feed.valid(feed._messages(spark, tables_dir), as_of))
    shaped = d.select("*", *[c.alias("_" + n) for n, c in S.segment_exprs()])
    first = W.distinct_by(
        shaped, ["_segmentId", "_lastUpdate"], ["last_update", "publish_ts", "message_id", "line_no"]
    ).select(*[F.col("_" + n).alias(n) for n in TABLE_COLUMNS])
    inserts = new_rows(first, read_back(spark, table))
    append_table(inserts, table, feed.SEGMENT_SCHEMA, on_invalid="error")
    return read_back(spark, table)


def each_reading_once(table: DataFrame) -> DataFrame:
    """One row per reading: rows that differ only in when they were written become the first written.

    NULLs equal each other, text counts exactly and numbers by value.
    """
    return table.groupBy(*VALUE_COLUMNS).agg(F.min("processingTime").alias("processingTime")).select(*TABLE_COLUMNS)


def compact_segment_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The destination table after its content is replaced by each reading once."""
    table = f"{run_dir(spark, 'compact')}/segment_readings"
    seed_destination(spark, tables_dir, table, feed.SEGMENT_SCHEMA)
    replace_table(each_reading_once(read_back(spark, table)), table)
    return read_back(spark, table)


# --- late panes ----------------------------------------------------------------------


def pane_rows(messages: DataFrame, as_of=REPORT_AS_OF, lateness_seconds: int = 300) -> DataFrame:
    """Dedup per window and pane: a late copy of an on-time reading is written again.

    The arrival time stands in for the watermark. All on-time readings of a
    window share one pane; each arrival time among late readings is a pane of
    its own; readings arriving after the lateness are dropped.
    """
    w = W.assign_windows(feed.valid(messages, as_of), "publish_ts")
    paned = W.with_panes(w, lateness_seconds)
    kept = W.distinct_by(
        paned,
        ["window_start", "pane_arrival", *W.READING_KEY],
        [F.col("arrival_ts"), F.col("message_id"), F.col("line_no")],
    )
    return kept.select("window_start", "pane_arrival", *[c for c in S.segment_columns()][:-1])


def pane_dedup(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The segment rows as a pane-by-pane writer would emit them, late copies included."""
    return pane_rows(feed._messages(spark, tables_dir), as_of)
