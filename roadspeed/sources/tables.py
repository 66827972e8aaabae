"""Loading the feed's stored tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The feed's own tables, one Parquet file or folder each.
FEED_MESSAGES = "feed_messages"
ARCHIVE_LINES = "archive_lines"
SNAPSHOT_FILES = "snapshot_files"
CSV_EXPORTS = "csv_exports"
WRITTEN_SEGMENTS = "written_segments"
SINK_FIELDS = "sink_fields"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, spread_out: bool = False) -> DataFrame:
    """Read one stored table; Parquet keeps filters and column pruning at the scan."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return spread(df) if spread_out else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over at least ``min_partitions`` tasks (default: the cores).

    A table stored as one unsplittable file reads as one task, which would
    parse every message on one core. A table with fewer partitions than there
    are cores is shuffled once, which costs less than leaving cores idle; one
    with more is read as it is. The rows are the same either way.
    """
    n = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n) if df.rdd.getNumPartitions() < n else df
