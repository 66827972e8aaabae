"""Header CSV exports from other feed tools: labelled records and typed readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.functions import parse_int, parse_real, parse_update_time
from roadspeed.operators import segments as S
from roadspeed.operators import windows as W
from roadspeed.operators.specs import specs_of_target
from roadspeed.plans import feed
from roadspeed.session import run_dir
from roadspeed.sinks.tables import append_table, read_back
from roadspeed.sources.header_csv import label_records, value_of
from roadspeed.sources.tables import CSV_EXPORTS, SINK_FIELDS, read_table

REPORT_AS_OF = feed.REPORT_AS_OF

# Segment table column for each typed export column that the table holds.
TABLE_NAMES = {
    "segment_id": "segmentId",
    "street": "street",
    "direction": "direction",
    "from_street": "fromStreet",
    "to_street": "toStreet",
    "speed": "speed",
    "last_update": "lastUpdate",
    "comments": "comments",
}

SEGMENT_TARGET = "segment_readings"


def typed_readings(records: DataFrame) -> DataFrame:
    """Labelled records typed by header name; an absent or bad value is NULL."""
    return records.select(
        "path",
        "line_no",
        parse_int(value_of("segment_id")).alias("segment_id"),
        value_of("street").alias("street"),
        value_of("direction").alias("direction"),
        value_of("from_street").alias("from_street"),
        value_of("to_street").alias("to_street"),
        parse_real(value_of("length"), "float").alias("length"),
        parse_int(value_of("speed")).alias("speed"),
        parse_update_time(value_of("last_update")).alias("last_update"),
        value_of("comments").alias("comments"),
    )


def label_csv_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export file's records labelled by its own header."""
    records, _ = label_records(read_table(spark, tables_dir, CSV_EXPORTS))
    return records


def csv_short_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export records with fewer values than their header: the quarantine side."""
    _, rejects = label_records(read_table(spark, tables_dir, CSV_EXPORTS))
    return rejects


def typed_csv_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export records typed by header name."""
    records, _ = label_records(read_table(spark, tables_dir, CSV_EXPORTS))
    return typed_readings(records)


def missing_required(typed: DataFrame, required: list[str]) -> DataFrame:
    """One row per (record, REQUIRED table column) left NULL."""
    renamed = typed.select("path", "line_no", *[F.col(src).alias(dst) for src, dst in TABLE_NAMES.items()])
    flags = [F.when(F.col(c).isNull(), F.lit(c)) for c in required]
    if not flags:
        return renamed.select("path", "line_no", F.lit(None).cast("string").alias("column_name")).limit(0)
    missing = F.array_compact(F.array(*flags))
    return renamed.select("path", "line_no", F.explode(missing).alias("column_name"))


def check_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed export readings that leave a REQUIRED segment-table column NULL."""
    specs = specs_of_target(read_table(spark, tables_dir, SINK_FIELDS), SEGMENT_TARGET)
    table_columns = set(TABLE_NAMES.values())
    required = [s.name for s in specs if s.name in table_columns and s.required]
    return missing_required(typed_csv_readings(spark, tables_dir), required)


# --- import into the segment table ---------------------------------------------------

UNKNOWN_SEGMENT = "unknown_segment"
#: Attributes an export may lack, and those that only the feed has.
SHARED_ATTRIBUTES = ["direction", "from_street", "to_street", "street"]
FEED_ATTRIBUTES = ["street_heading", "start_latitude", "end_latitude", "end_longitude", "start_longitude"]


def completed_readings(typed: DataFrame, latest: DataFrame) -> DataFrame:
    """Export readings with the attributes they lack from the segment's ``latest`` reading.

    An empty text is a value and stays. ``reason`` says why a reading is refused:
    a missing id, speed or time, a sentinel, or a segment that the feed doesn't know.
    """
    known = latest.select("segment_id", F.lit(True).alias("_known"), *[F.col(c).alias(f"_{c}") for c in [*SHARED_ATTRIBUTES, *FEED_ATTRIBUTES]])
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(TABLE_NAMES[c])) for c in ("segment_id", "speed", "last_update")]))
    reason = (
        F.when(F.size(missing) > 0, F.concat(F.lit("null_required:"), F.array_join(missing, ",")))
        .when(S.sentinel_reason().isNotNull(), S.sentinel_reason())
        .when(F.col("_known").isNull(), F.lit(UNKNOWN_SEGMENT))
    )
    own = [c for c in typed.columns if c not in SHARED_ATTRIBUTES]
    return typed.join(known, "segment_id", "left").select(
        *own, *[F.coalesce(c, f"_{c}").alias(c) for c in SHARED_ATTRIBUTES], *[F.col(f"_{c}").alias(c) for c in FEED_ATTRIBUTES], reason.alias("reason")
    )


def run_import(files: DataFrame, latest: DataFrame, table: str, rejects: str, as_of=REPORT_AS_OF) -> None:
    """Append the readings of header CSV exports to the segment table, each once.

    Short and refused records go to ``rejects`` with path, line number and reason.
    Of several copies of a reading the one in the file modified first counts.
    """
    records, short = label_records(files)
    # Exports are small beside the feed; keeping the result saves reading them for each output.
    done = completed_readings(typed_readings(records), latest).checkpoint()
    refused = done.where("reason is not null").select("path", "line_no", "reason")
    refused.unionByName(short.select("path", "line_no", "reason")).write.mode("append").parquet(rejects)
    current = S.drop_stale(done.where("reason is null"), as_of).join(files.select("path", "modified_ts"), "path")
    rows = W.distinct_by(current, W.READING_KEY, ["modified_ts", "path", "line_no"])
    append_table(S.to_segment_table(rows), table, feed.SEGMENT_SCHEMA, on_invalid="error")


def import_csv_exports(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """The readings that the header CSV exports add to the segment table."""
    out = run_dir(spark, "import")
    run_import(read_table(spark, tables_dir, CSV_EXPORTS), feed.latest_by_key(spark, tables_dir, as_of), f"{out}/segment_readings", f"{out}/rejects", as_of)
    return read_back(spark, f"{out}/segment_readings")
