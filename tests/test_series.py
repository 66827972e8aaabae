"""Regular speed series and travel times, with results worked out by hand."""

from datetime import datetime

from roadspeed.plans import reports


def at(text):
    return datetime.fromisoformat(f"2026-03-02 {text}")


def test_speed_series(spark):
    # Made-up readings: segment 1 has one exactly on a mark and ends before midnight; 2 loses its data.
    rows = [(1, "10:00:00", 30), (1, "10:07:30.500", 40), (1, "23:58:00", 5), (2, "10:01:00", 9), (2, "10:06:00", -1), (3, "10:04:59.900", 7), (3, "10:05:00", 8)]
    df = spark.createDataFrame([(i, at(t), s) for i, t, s in rows], "segment_id int, last_update timestamp_ntz, speed int")
    found = sorted(tuple(r) for r in reports.speed_series(df, max_age_minutes=10).collect())
    assert found == [
        (1, at("10:00:00"), 30, 0.0), (1, at("10:05:00"), 30, 300.0),
        (1, at("10:10:00"), 40, 149.5), (1, at("10:15:00"), 40, 449.5),
        (1, datetime(2026, 3, 3, 0, 0), 5, 120.0), (1, datetime(2026, 3, 3, 0, 5), 5, 420.0),
        (2, at("10:05:00"), 9, 240.0),
        (3, at("10:05:00"), 8, 0.0), (3, at("10:10:00"), 8, 300.0), (3, at("10:15:00"), 8, 600.0),
    ]
