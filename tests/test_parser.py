"""Line splitting and the strict parser, one changed field at a time."""

import math

import pytest

from roadspeed.operators import lines as L
from roadspeed.operators import parse as P

from tests.helpers import HEADER, lines_df, line, messages, reason_of


def parsed_one(spark, text):
    rows = P.readings(P.parse_lines(lines_df(spark, [text]))).collect()
    assert len(rows) == 1, f"not parsed: {text!r}"
    return rows[0]


def test_base_line_parses_with_empty_comment(spark):
    r = parsed_one(spark, line())
    assert r["comments"] == ""
    assert r["speed"] == 25 and r["segment_id"] == 1
    assert str(r["last_update"]) == "2018-04-14 19:50:19"
    assert r["last_update"].microsecond == 0


def test_tenths_are_kept(spark):
    r = parsed_one(spark, line(last_update='"2018-04-14 19:50:19.7"'))
    assert r["last_update"].microsecond == 700000


def test_unquoted_fields_parse(spark):
    parsed_one(spark, line().replace('"', ""))


@pytest.mark.parametrize(
    "change, speed",
    [({"speed": ' "25" '}, 25), ({"speed": '"+25"'}, 25), ({"speed": "25"}, 25)],
)
def test_speed_forms_that_parse(spark, change, speed):
    assert parsed_one(spark, line(**change))["speed"] == speed


@pytest.mark.parametrize(
    "change",
    [
        {"speed": '" 25 "'},
        {"speed": '"25.0"'},
        {"speed": '"n/a"'},
        {"segment_id": '"2147483648"'},
        {"length": '""'},
        {"start_latitude": '"inf"'},
        {"end_longitude": '"nan"'},
    ],
)
def test_bad_numbers(spark, change):
    assert reason_of(spark, line(**change)) == P.BAD_NUMBER


@pytest.mark.parametrize("value", ['" 41.79 "', '"NaN"', '"-Infinity"', '"1e3"', '"1.5f"', '"2D"', '".5"'])
def test_reals_that_parse(spark, value):
    r = parsed_one(spark, line(start_latitude=value))
    assert r["start_latitude"] is not None


def test_nan_stays_nan(spark):
    assert math.isnan(parsed_one(spark, line(start_latitude='"NaN"'))["start_latitude"])


@pytest.mark.parametrize(
    "value",
    ['"2018-04-14 19:50:19"', '"2018-04-14 19:50:19.00"', '"2018-02-30 10:00:00.0"', '"2018-04-14 24:00:00.0"',
     '" 2018-04-14 19:50:19.0"'],
)
def test_bad_timestamps(spark, value):
    assert reason_of(spark, line(last_update=value)) == P.BAD_TIMESTAMP


def test_comma_in_comment_shifts_fields(spark):
    assert reason_of(spark, line(comments='"a, b"')) == P.BAD_TIMESTAMP


def test_doubled_quotes_vanish(spark):
    assert parsed_one(spark, line(comments='"say ""hi"""'))["comments"] == "say hi"


def test_comma_in_last_field_truncates(spark):
    assert parsed_one(spark, line(street='"Main, North"'))["street"] == "Main"


def test_quoted_empty_street_is_kept(spark):
    assert parsed_one(spark, line(street='""'))["street"] == ""


def test_bare_empty_last_field_is_too_few(spark):
    text = ",".join(line().split(",")[:13]) + ","
    assert reason_of(spark, text) == P.TOO_FEW_FIELDS


@pytest.mark.parametrize("text", ["   ", '"a","b"', ",,,,"])
def test_too_few_fields(spark, text):
    assert reason_of(spark, text) == P.TOO_FEW_FIELDS


def test_extra_field_is_ignored(spark):
    parsed_one(spark, line() + ',"extra"')


def test_failure_order_is_count_then_time_then_number(spark):
    assert reason_of(spark, line(last_update='"x"', speed='"x"')) == P.BAD_TIMESTAMP


def test_field_count_of_comma_only_line(spark):
    df = P.clean_fields(lines_df(spark, [",,,", "abc", '"a", " b " ,,']))
    got = {r["line_no"]: (r["field_count"], r["fields"]) for r in df.collect()}
    assert got[0] == (0, [])
    assert got[1] == (1, ["abc"])
    assert got[2] == (2, ["a", " b "])


def test_line_breaks_and_blank_lines(spark):
    payload = HEADER + "\r\n" + line() + "\r" + line(segment_id='"2"') + "\n\n" + "   " + "\n"
    out = L.split_lines(messages(spark, [payload])).orderBy("line_no").collect()
    assert [r["line_no"] for r in out] == [0, 1, 2, 4]
    assert all("\r" not in r["line"] and "\n" not in r["line"] for r in out)


def test_empty_payload_gives_no_lines(spark):
    assert L.split_lines(messages(spark, [""])).count() == 0


def test_headers_dropped_anywhere_but_only_quoted(spark):
    payload = "\n".join([HEADER, line(), HEADER, HEADER.replace('"', ""), " " + HEADER])
    data = L.data_lines(messages(spark, [payload])).orderBy("line_no").collect()
    assert [r["line_no"] for r in data] == [1, 3, 4]
    reasons = P.parse_lines(L.data_lines(messages(spark, [payload]))).orderBy("line_no").collect()
    assert [r["reason"] for r in reasons] == [None, P.BAD_TIMESTAMP, P.BAD_TIMESTAMP]


def test_update_time_text_keeps_wall_time_in_any_zone(spark):
    from roadspeed.functions import format_time, parse_update_time
    from pyspark.sql import functions as F

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        df = spark.createDataFrame([("2018-03-11 02:30:00.5",)], "t string")
        from roadspeed.functions import truncate_to_second

        t = parse_update_time(F.col("t"))
        r = df.select(format_time(t).alias("x"), truncate_to_second(t).cast("string").alias("y")).first()
        assert r["x"] == "2018-03-11 02:30:00"
        assert r["y"] == "2018-03-11 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_second_60_and_year_0_are_no_times(spark):
    from roadspeed import functions

    texts = ["2026-03-02 10:00:60.0", "0000-03-02 10:00:00.0", "0001-03-02 10:00:59.9"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(functions.parse_update_time("t").alias("t")).collect()
    assert [r["t"] is None for r in got] == [True, True, False]
