from datetime import datetime, timezone

from pyspark.sql import functions as F

HEADER = (
    '"_comments","_direction","_fromst","_last_updt","_length","_lif_lat","_lit_lat","_lit_lon",'
    '"_strheading","_tost","_traffic","segmentid","start_lon","street"'
)

# A made-up data line in the feed's format; tests change one field at a time.
BASE = ['""', '"EB"', '"Oak"', '"2018-04-14 19:50:19.0"', '"0.5"', '"41.79"', '"41.80"', '"-87.71"', '"W"',
        '"Elm"', '"25"', '"1"', '"-87.72"', '"Main"']


def line(**changes) -> str:
    from roadspeed.operators.parse import POS

    fields = list(BASE)
    for name, value in changes.items():
        fields[POS[name]] = value
    return ",".join(fields)


def messages(spark, payloads, publish=None, arrival=None):
    t0 = publish or datetime(2018, 4, 14, 20, 0, 0, tzinfo=timezone.utc)
    rows = []
    for i, p in enumerate(payloads):
        rows.append((str(i), t0, p, arrival or t0))
    return spark.createDataFrame(rows, "message_id string, publish_ts timestamp, payload string, arrival_ts timestamp")


def lines_df(spark, texts, publish=None):
    t0 = publish or datetime(2018, 4, 14, 20, 0, 0, tzinfo=timezone.utc)
    rows = [("m", t0, i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "message_id string, publish_ts timestamp, line_no int, line string")


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def reason_of(spark, text):
    from roadspeed.operators import parse as P

    r = P.parse_lines(lines_df(spark, [text])).select("reason").collect()
    return r[0]["reason"]


def col_values(df, c):
    return [r[c] for r in df.select(F.col(c)).collect()]
