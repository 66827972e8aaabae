"""Per-key sequence steps (previous row, running max, row number) that survive a hot key.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one
task; when one segment carries a third of the feed, that task holds a third of
the data. These helpers work in two levels instead:

1. rows are partitioned by (key, time bucket), so a hot key is spread over
   as many tasks as it has buckets, and the step runs inside each bucket;
2. each bucket is summarised to one row (its last row, its max, its count),
   and the step runs over those summaries per key to carry values across
   bucket edges. A key has one summary per bucket, far fewer than its rows.

The bucket is the whole hour of a zone-less timestamp, computed from the wall
time alone so that it never depends on the session's time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPOCH_DATE = "1970-01-01"


def hour_bucket(ts: Column | str) -> Column:
    """Hours since 1970-01-01 00:00 of a zone-less wall time."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.datediff(F.to_date(c), F.lit(EPOCH_DATE)).cast("long") * 24 + F.hour(c)).cast("long")


def _with_bucket(df: DataFrame, order: str) -> DataFrame:
    return df.withColumn("_bucket", hour_bucket(order))


def previous_row(
    df: DataFrame, key: Sequence[str], order: str, cols: Sequence[str], prefix: str = "prev_", reverse: bool = False
) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: that column's value on the key's previous row.

    Rows of a key are ordered by ``order``, which must be unique within a key.
    With ``reverse=True`` the next row is taken instead. The first row of a key
    gets NULLs.
    """
    key = list(key)
    cols = list(cols)
    names = [order, *[c for c in cols if c != order]]
    b = _with_bucket(df, order)
    ordered = F.col(order).desc() if reverse else F.col(order).asc()
    inner = Window.partitionBy(*key, "_bucket").orderBy(ordered)
    within = b.select(
        "*", *[F.lag(F.col(c)).over(inner).alias(f"_in_{c}") for c in names], F.row_number().over(inner).alias("_pos")
    )
    # The edge row of each bucket: last in time order, or first for ``reverse``.
    pick = F.max_by if not reverse else F.min_by
    edges = b.groupBy(*key, "_bucket").agg(pick(F.struct(*[F.col(c) for c in names]), F.col(order)).alias("_edge"))
    across = Window.partitionBy(*key).orderBy(F.col("_bucket").desc() if reverse else F.col("_bucket").asc())
    carried = edges.select(*key, "_bucket", F.lag("_edge").over(across).alias("_carry"))
    joined = within.join(carried, [*key, "_bucket"], "left")
    return joined.select(
        *df.columns,
        *[F.when(F.col("_pos") == 1, F.col("_carry")[c]).otherwise(F.col(f"_in_{c}")).alias(prefix + c) for c in cols],
    )


def running_max(df: DataFrame, key: Sequence[str], order: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the max of ``value`` over the key's rows up to and including this one."""
    key = list(key)
    b = _with_bucket(df, order)
    inner = Window.partitionBy(*key, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    within = b.withColumn("_in_max", F.max(value).over(inner))
    sums = b.groupBy(*key, "_bucket").agg(F.max(value).alias("_bucket_max"))
    before = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(*key, "_bucket", F.max("_bucket_max").over(before).alias("_carry"))
    joined = within.join(carried, [*key, "_bucket"], "left")
    return joined.select(*df.columns, F.greatest(F.col("_in_max"), F.col("_carry")).alias(name))


def row_number(df: DataFrame, key: Sequence[str], order: str, name: str = "seq", with_count: str | None = None) -> DataFrame:
    """Add ``name``, the 1-based position of each row in its key's ``order``.

    With ``with_count`` also add the key's total row count under that name.
    """
    key = list(key)
    b = _with_bucket(df, order)
    inner = Window.partitionBy(*key, "_bucket").orderBy(order)
    within = b.withColumn("_in_pos", F.row_number().over(inner))
    counts = b.groupBy(*key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*key)
    extra = [F.sum("_n").over(everything).alias("_total")] if with_count else []
    carried = counts.select(*key, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"), *extra)
    joined = within.join(carried, [*key, "_bucket"], "left")
    out_cols = [*df.columns, (F.col("_in_pos") + F.col("_offset")).cast("long").alias(name)]
    if with_count:
        out_cols.append(F.col("_total").cast("long").alias(with_count))
    return joined.select(*out_cols)
