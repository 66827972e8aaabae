"""Header CSV files: each file labelled by its own header."""

from roadspeed.plans.exports import missing_required, typed_readings
from roadspeed.sources.header_csv import label_records


# File contents in these tests are made up for the test.


def files(spark, contents):
    return spark.createDataFrame([(f"/f{i}.csv", c) for i, c in enumerate(contents)], "path string, content string")


def test_records_follow_their_own_header(spark):
    records, rejects = label_records(files(spark, ["x,y\n1,2\n", "y,x\n3,4\n"]))
    got = sorted(r["record"] for r in records.collect())
    assert got == ["x:1, y:2, ", "y:3, x:4, "]
    assert rejects.count() == 0


def test_crlf_extra_fields_and_empty_values(spark):
    records, _ = label_records(files(spark, ["x,y\r\n1,2", "x,y\n1,2,3\n", "x,y\n,2\n"]))
    assert sorted(r["record"] for r in records.collect()) == ["x:, y:2, ", "x:1, y:2, ", "x:1, y:2, "]


def test_short_records_are_quarantined(spark):
    records, rejects = label_records(files(spark, ["x,y\n1,\n", "x,y\n\n"]))
    assert records.count() == 0
    assert sorted((r["path"], r["line_no"]) for r in rejects.collect()) == [("/f0.csv", 1), ("/f1.csv", 1)]


def test_empty_and_header_only_files_give_nothing(spark):
    records, rejects = label_records(files(spark, ["x,y\n", ""]))
    assert records.count() == 0 and rejects.count() == 0


def test_quotes_and_spaces_are_kept_in_records(spark):
    records, _ = label_records(files(spark, ['a,b\n "1" , x \n']))
    r = records.first()
    assert r["values"] == ['"1" ', " x"]
    assert r["line_no"] == 1


def test_typed_values_by_header_name(spark):
    content = 'speed,segment_id,speed,last_update\n" 25",7,3,2026-03-01 10:00:00.5\nx,,1,bad\n'
    records, _ = label_records(files(spark, [content]))
    rows = sorted(typed_readings(records).collect(), key=lambda r: r["line_no"])
    assert rows[0]["speed"] is None and rows[0]["segment_id"] == 7
    assert str(rows[0]["last_update"]) == "2026-03-01 10:00:00.500000"
    assert rows[0]["street"] is None
    assert rows[1]["segment_id"] is None and rows[1]["last_update"] is None
    missing = missing_required(typed_readings(records), ["segmentId", "street"])
    got = sorted((r["line_no"], r["column_name"]) for r in missing.collect())
    assert got == [(1, "street"), (2, "segmentId"), (2, "street")]
