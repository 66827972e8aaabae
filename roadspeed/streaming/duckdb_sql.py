"""DuckDB statements of what the streaming queries write, from feed_messages alone.

The watermark of a message is the greatest publish time among messages that
arrived strictly earlier, minus 5 minutes; a message whose window end is at or
before it is dropped. These compute that directly with window functions.
"""

from roadspeed.plans import duckdb_sql as D

_WATERMARKS = """
arrivals AS (
  SELECT arrival_ts, max(publish_ts) AS m FROM feed_messages GROUP BY arrival_ts
),
marks AS (
  SELECT arrival_ts, max(m) OVER (ORDER BY arrival_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM arrivals
),
judged AS (
  SELECT f.*, k.prev_max - INTERVAL 5 MINUTE AS watermark,
         to_timestamp((epoch_us(f.publish_ts) // 60000000) * 60 + 60) AS window_end
  FROM feed_messages f JOIN marks k USING (arrival_ts)
),
accepted_messages AS (
  SELECT message_id, publish_ts, payload, arrival_ts FROM judged
  WHERE watermark IS NULL OR window_end > watermark
)"""


def _accepted_prefix() -> str:
    body = D._PREFIX[len("WITH"):]
    body = body.replace("FROM feed_messages)", "FROM accepted_messages)")
    return "WITH" + _WATERMARKS + "," + body


_FIRST_ARRIVAL = """,
kept AS (
  SELECT * FROM windowed
  QUALIFY row_number() OVER (PARTITION BY window_start, segment_id, last_update
                             ORDER BY arrival_ts, message_id, line_no) = 1
)
"""

STREAM_TABLE_SQL = _accepted_prefix().rstrip() + _FIRST_ARRIVAL + "SELECT " + D._TABLE_COLS + " FROM kept"
STREAM_COUNTS_SQL = (
    _accepted_prefix().rstrip() + _FIRST_ARRIVAL + "SELECT window_start, traffic, count(*) AS readings FROM kept GROUP BY ALL"
)
STREAM_STATUS_SQL = (
    _accepted_prefix().rstrip()
    + _FIRST_ARRIVAL
    + "SELECT segment_id, last_update, speed, traffic, street, arrival_ts FROM kept "
    "QUALIFY row_number() OVER (PARTITION BY segment_id ORDER BY last_update DESC, arrival_ts, message_id, line_no) = 1"
)
STREAM_REJECTS_SQL = D._PREFIX + (
    "SELECT message_id, publish_ts, line_no, line, reason FROM parsed WHERE reason IS NOT NULL UNION ALL "
    "SELECT message_id, publish_ts, line_no, line, "
    "CASE WHEN segment_id = 0 THEN 'unset_segment_id' ELSE 'unset_speed' END FROM current_readings "
    "WHERE segment_id = 0 OR speed = -2"
)
LATE_MESSAGES_SQL = (
    "WITH" + _WATERMARKS + " SELECT message_id, publish_ts, arrival_ts, window_end, watermark FROM judged "
    "WHERE watermark IS NOT NULL AND window_end <= watermark"
)
STREAM_ALERTS_SQL = (
    _accepted_prefix().rstrip()
    + _FIRST_ARRIVAL
    + ", taken AS (SELECT *, max(last_update) OVER (PARTITION BY segment_id ORDER BY arrival_ts, message_id, last_update "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM kept), "
    "moving AS (SELECT *, lag(traffic, 1, 'free') OVER (PARTITION BY segment_id ORDER BY last_update) AS traffic_before "
    "FROM taken WHERE latest IS NULL OR last_update > latest) "
    "SELECT segment_id, last_update, CASE traffic WHEN 'heavy' THEN 'raised' ELSE 'cleared' END AS event, speed, street, arrival_ts "
    "FROM moving WHERE (traffic = 'heavy') <> (traffic_before = 'heavy')"
)
