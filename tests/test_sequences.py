"""Bucketed per-key sequence helpers against a plain per-key window."""

from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from roadspeed.operators import sequences as Q


def readings(spark):
    base = datetime(2026, 3, 1, 0, 0, 0)
    rows = []
    # Key 1 is hot and spans many hour buckets; key 2 has gaps of days; key 3 has one row.
    for i in range(400):
        rows.append((1, base + timedelta(minutes=7 * i + (i % 3)), i % 11))
    for i in range(12):
        rows.append((2, base + timedelta(days=i, minutes=i), (i * 5) % 7))
    rows.append((3, base, 4))
    return spark.createDataFrame(rows, "k int, t timestamp_ntz, v int")


def test_previous_and_next_row(spark):
    df = readings(spark)
    w = Window.partitionBy("k").orderBy("t")
    expected = {(r["k"], r["t"]): (r["pv"], r["pt"], r["nv"]) for r in df.select(
        "k", "t", F.lag("v").over(w).alias("pv"), F.lag("t").over(w).alias("pt"), F.lead("v").over(w).alias("nv")
    ).collect()}
    prev = Q.previous_row(df, ["k"], "t", ["v", "t"])
    nxt = Q.previous_row(df, ["k"], "t", ["v"], prefix="next_", reverse=True)
    got_prev = {(r["k"], r["t"]): (r["prev_v"], r["prev_t"]) for r in prev.collect()}
    got_next = {(r["k"], r["t"]): r["next_v"] for r in nxt.collect()}
    assert got_prev == {k: (v[0], v[1]) for k, v in expected.items()}
    assert got_next == {k: v[2] for k, v in expected.items()}


def test_running_max_and_row_number(spark):
    df = readings(spark).withColumn("m", F.when(F.col("v") % 4 == 0, F.col("t")))
    w = Window.partitionBy("k").orderBy("t")
    expected = {(r["k"], r["t"]): (r["rm"], r["rn"], r["n"]) for r in df.select(
        "k", "t", F.max("m").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("rm"),
        F.row_number().over(w).alias("rn"), F.count(F.lit(1)).over(Window.partitionBy("k")).alias("n"),
    ).collect()}
    rm = {(r["k"], r["t"]): r["run"] for r in Q.running_max(df, ["k"], "t", "m", "run").collect()}
    rn = {(r["k"], r["t"]): (r["seq"], r["total"]) for r in Q.row_number(df, ["k"], "t", "seq", "total").collect()}
    assert rm == {k: v[0] for k, v in expected.items()}
    assert rn == {k: (v[1], v[2]) for k, v in expected.items()}
