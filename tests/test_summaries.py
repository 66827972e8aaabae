"""Approximate summaries against exact counts, grouping and the feeder against brute force."""

import math
from collections import Counter

from pyspark.sql import functions as F

from roadspeed.functions import utc_floor
from roadspeed.operators import parse as P
from roadspeed.plans import feed, reports
from roadspeed.plans.reports import _distinct

from tests.compare import normalized


def test_distinct_segments_within_five_percent(spark, small):
    r = P.readings(feed.parsed(feed._messages(spark, small)))
    exact = {row["hour"]: row["n"] for row in r.groupBy(utc_floor("publish_ts", 3600).alias("hour")).agg(
        F.count_distinct("segment_id").alias("n")).collect()}
    approx = {row["hour"]: row["segments"] for row in reports.distinct_segments_approx(spark, small).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_speed_quantiles_rank_error(spark, small):
    d = _distinct(spark, small).where(F.col("speed") >= 0).select(reports.hour_of("last_update").alias("hour"), "speed")
    speeds = {}
    for row in d.collect():
        speeds.setdefault(row["hour"], []).append(row["speed"])
    for row in reports.speed_quantiles_approx(spark, small).collect():
        values = speeds[row["hour"]]
        n = len(values)
        assert row["n"] == n
        for q, answer in ((0.5, row["p50_speed"]), (0.9, row["p90_speed"])):
            at_or_below = sum(v <= answer for v in values)
            below = sum(v < answer for v in values)
            assert at_or_below >= (q - 0.01) * n and below <= (q + 0.01) * n


def test_frequent_segments(spark, small):
    r = P.readings(feed.parsed(feed._messages(spark, small)))
    counts = Counter(row["segment_id"] for row in r.select("segment_id").collect())
    total = sum(counts.values())
    got = {row["segment_id"]: row["est_lines"] for row in reports.frequent_segments_approx(spark, small).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[s] >= 0.009 * total and abs(got[s] - counts[s]) <= 0.001 * total for s in got)


def test_group_segments_is_the_multiset_of_windowed_readings(spark, small):
    groups = feed.group_segments(spark, small).collect()
    windowed = feed.assign_windows(spark, small).select(
        "window_start", "segment_id", "last_update", "speed", "message_id", "line_no").collect()
    expected = {}
    for w in windowed:
        expected.setdefault((w["window_start"], w["segment_id"]), Counter())[
            (w["last_update"], w["speed"], w["message_id"], w["line_no"])] += 1
    got = {(g["window_start"], g["segment_id"]): Counter(tuple(x) for x in g["readings"]) for g in groups}
    assert got == expected
    assert all(g["n_readings"] == len(g["readings"]) for g in groups)


def test_nearest_rank_is_exact_with_ties_and_tiny_groups(spark):
    import random

    from roadspeed.operators.quantiles import nearest_rank

    rng = random.Random(5)
    rows = [("a", float(rng.randint(0, 50))) for _ in range(5000)]
    rows += [("b", rng.random()) for _ in range(3000)] + [("c", 7.0)] + [("d", 1.0), ("d", 2.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: (r["n"], r["q0"], r["q1"]) for r in nearest_rank(df, ["k"], "v", [0.5, 0.95]).collect()}
    for k in "abcd":
        vals = sorted(v for kk, v in rows if kk == k)
        n = len(vals)
        exact = [vals[math.ceil(q * n) - 1] for q in (0.5, 0.95)]
        assert got[k] == (n, exact[0], exact[1])


def test_history_merge_equals_one_pass(spark, small):
    from tests.compare import normalized

    d = _distinct(spark, small)
    times = sorted(r["last_update"] for r in d.select("last_update").collect())
    cut = times[len(times) // 2]
    first = reports.attribute_versions(d.where(F.col("last_update") < cut))
    merged = reports.merge_history(first, d.where(F.col("last_update") >= cut)).checkpoint()
    again = reports.merge_history(merged, d)
    assert normalized(again.collect()) == normalized(merged.collect())
    merged = merged.select(*reports.HISTORY_COLUMNS)
    whole = reports.attribute_versions(d).select(*reports.HISTORY_COLUMNS)
    assert normalized(merged.collect()) == normalized(whole.collect())


def test_late_readings_split_a_version(spark):
    from datetime import datetime

    # Made-up readings: segment 1 gets one between two others, on another street; 2 only a later one.
    at = lambda minute: datetime(2026, 3, 2, 10, minute)
    same = {a: "x" if a in ("direction", "from_street", "to_street", "street_heading") else 1.0 for a in reports.ATTRIBUTES}
    schema = ", ".join(["segment_id int", "last_update timestamp_ntz", *[f"{a} {'string' if 'str' in a or a == 'direction' else 'double'}" for a in reports.ATTRIBUTES]])
    readings = lambda rows: spark.createDataFrame([{"segment_id": i, "last_update": at(m), **same, "street": s} for i, m, s in rows], schema)
    earlier, new = readings([(1, 0, "A"), (1, 20, "A"), (2, 0, "A")]), readings([(1, 10, "B"), (1, 20, "A"), (2, 30, "A")])
    merged = reports.merge_readings(reports.attribute_versions(earlier), earlier, new)
    found = sorted((r["segment_id"], r["valid_from"], r["valid_to"], r["street"], r["readings"]) for r in merged.collect())
    assert found == [(1, at(0), at(10), "A", 1), (1, at(10), at(20), "B", 1), (1, at(20), None, "A", 1), (2, at(0), None, "A", 2)]
