"""The feed's rules restated as DuckDB SQL over the stored tables.

Each constant computes the same rows as the Spark query of the same name,
from views named after the tables (``feed_messages``, ``archive_lines``,
``written_segments``, ``snapshot_files``, ``sink_fields``). They use DuckDB's
own regular expressions, casts and time functions, so comparing the two checks
the Spark expressions instead of restating them. Times of instants are
compared as UTC epochs, zone-less times as written.
"""

from __future__ import annotations

# Close of the recorded feed week, the staleness clock of the reports.
AS_OF = "TIMESTAMP '2026-03-09 00:00:00'"

# Messages split into lines: line_no counts every piece, empty ones included.
_LINES = r"""
lines AS (
  SELECT message_id, publish_ts, arrival_ts, line_no, line FROM (
    SELECT message_id, publish_ts, arrival_ts,
           unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS line_no
    FROM (SELECT *, regexp_split_to_array(payload, '\r\n|\r|\n') AS parts FROM feed_messages)
  ) WHERE line <> ''
),
data_lines AS (
  SELECT * FROM lines WHERE NOT starts_with(line, '"_comments"')
)"""

# Fields: every comma splits, trailing empty pieces go, each piece is trimmed of
# U+0000..U+0020 and freed of double quotes.
_FIELDS = r"""
split AS (
  SELECT *, regexp_replace(line, ',+$', '') AS stripped FROM data_lines
),
counted AS (
  SELECT *,
    CASE WHEN stripped = '' THEN (CASE WHEN contains(line, ',') THEN 0 ELSE 1 END)
         ELSE len(string_split(stripped, ',')) END AS field_count,
    list_transform(string_split(stripped, ','),
      lambda x: replace(regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '"', '')) AS f
  FROM split
),
typed AS (
  SELECT message_id, publish_ts, arrival_ts, line_no, line, field_count,
    f[1] AS comments, f[2] AS direction, f[3] AS from_street, f[4] AS ts_text,
    f[5] AS length_text, f[6] AS slat, f[7] AS elat, f[8] AS elon, f[9] AS street_heading,
    f[10] AS to_street, f[11] AS speed_text, f[12] AS id_text, f[13] AS slon, f[14] AS street
  FROM counted
),
valued AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d')
          AND TRY_CAST(substr(ts_text, 1, 10) AS DATE) IS NOT NULL
          AND CAST(substr(ts_text, 12, 2) AS INTEGER) < 24
          AND CAST(substr(ts_text, 15, 2) AS INTEGER) < 60
          AND CAST(substr(ts_text, 18, 2) AS INTEGER) < 60
         THEN CAST(substr(ts_text, 1, 10) AS DATE)
              + to_microseconds(CAST(substr(ts_text, 12, 2) AS BIGINT) * 3600000000
                                + CAST(substr(ts_text, 15, 2) AS BIGINT) * 60000000
                                + CAST(substr(ts_text, 18, 2) AS BIGINT) * 1000000
                                + CAST(substr(ts_text, 21, 1) AS BIGINT) * 100000)
    END AS last_update,
    CASE WHEN regexp_full_match(speed_text, '[+-]?[0-9]+') THEN TRY_CAST(speed_text AS INTEGER) END AS speed,
    CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+') THEN TRY_CAST(id_text AS INTEGER) END AS segment_id,
    {length} AS length,
    {slat} AS start_latitude,
    {elat} AS end_latitude,
    {elon} AS end_longitude,
    {slon} AS start_longitude
  FROM typed
),
parsed AS (
  SELECT *,
    CASE WHEN field_count < 14 THEN 'too_few_fields'
         WHEN last_update IS NULL THEN 'bad_timestamp'
         WHEN speed IS NULL OR segment_id IS NULL OR length IS NULL OR start_latitude IS NULL
              OR end_latitude IS NULL OR end_longitude IS NULL OR start_longitude IS NULL THEN 'bad_number'
    END AS reason
  FROM valued
)"""

_REAL_RE = r"^[\x00-\x20]*([+-]?)(NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$"


def _real(col: str, dtype: str) -> str:
    sign = f"regexp_extract({col}, '{_REAL_RE}', 1)"
    body = f"regexp_extract({col}, '{_REAL_RE}', 2)"
    return (
        f"CASE WHEN regexp_matches({col}, '{_REAL_RE}') THEN "
        f"CASE WHEN {body} = 'NaN' THEN CAST('NaN' AS {dtype}) "
        f"WHEN {body} = 'Infinity' THEN (CASE WHEN {sign} = '-' THEN CAST('-Infinity' AS {dtype}) ELSE CAST('Infinity' AS {dtype}) END) "
        f"ELSE TRY_CAST({sign} || {body} AS {dtype}) END END"
    )


for _name, _expr in {
    "{length}": _real("length_text", "FLOAT"),
    "{slat}": _real("slat", "DOUBLE"),
    "{elat}": _real("elat", "DOUBLE"),
    "{elon}": _real("elon", "DOUBLE"),
    "{slon}": _real("slon", "DOUBLE"),
}.items():
    _FIELDS = _FIELDS.replace(_name, _expr)

# Readings, staleness, sentinels, windows and the distinct readings.
_READINGS = rf"""
readings AS (SELECT * FROM parsed WHERE reason IS NULL),
flagged AS (
  SELECT *, (speed = -1 AND last_update < {AS_OF} - INTERVAL 3 DAY) AS is_unused FROM readings
),
current_readings AS (SELECT * FROM flagged WHERE NOT is_unused),
valid AS (SELECT * FROM current_readings WHERE segment_id <> 0 AND speed <> -2),
classed AS (
  SELECT *, CASE WHEN speed = -2 THEN NULL WHEN speed BETWEEN 0 AND 9 THEN 'heavy'
                 WHEN speed BETWEEN 10 AND 20 THEN 'medium' ELSE 'free' END AS traffic
  FROM valid
),
windowed AS (
  SELECT *, to_timestamp((epoch_us(publish_ts) // 60000000) * 60) AS window_start,
            to_timestamp((epoch_us(publish_ts) // 60000000) * 60 + 60) AS window_end
  FROM classed
),
deduped AS (
  SELECT * FROM windowed
  QUALIFY row_number() OVER (PARTITION BY window_start, segment_id, last_update
                             ORDER BY publish_ts, message_id, line_no) = 1
),
distinct_readings AS (
  SELECT * FROM classed
  QUALIFY row_number() OVER (PARTITION BY segment_id, last_update ORDER BY publish_ts, message_id, line_no) = 1
)"""

_PREFIX = "WITH" + _LINES + "," + _FIELDS + "," + _READINGS + "\n"

# Archive lines as data lines: the file stands for the message, its time for the publish time.
_ARCHIVE_LINES = """
data_lines AS (
  SELECT source_file AS message_id, file_ts AS publish_ts, file_ts AS arrival_ts, line_no, line
  FROM archive_lines WHERE line <> '' AND NOT starts_with(line, '"_comments"')
)"""

# Landed snapshots as messages: CR and CRLF become LF and every line ends in LF.
_SNAPSHOT_MESSAGES = r"""
snapshot_messages AS (
  SELECT path AS message_id, fetched_ts AS publish_ts, fetched_ts AS arrival_ts,
    CASE WHEN lf = '' OR ends_with(lf, chr(10)) THEN lf ELSE lf || chr(10) END AS payload
  FROM (SELECT *, regexp_replace(content, '\r\n|\r', chr(10), 'g') AS lf FROM snapshot_files)
)"""

ARCHIVE_PREFIX = "WITH" + _ARCHIVE_LINES + "," + _FIELDS + "," + _READINGS + "\n"
SNAPSHOT_PREFIX = (
    "WITH" + _SNAPSHOT_MESSAGES + "," + _LINES.replace("FROM feed_messages)", "FROM snapshot_messages)")
    + "," + _FIELDS + "," + _READINGS + "\n"
)

_READING_COLS = (
    "message_id, publish_ts, line_no, comments, direction, from_street, last_update, length, "
    "start_latitude, end_latitude, end_longitude, street_heading, to_street, speed, segment_id, "
    "start_longitude, street"
)

_TABLE_COLS = (
    "CAST(segment_id AS BIGINT) AS segmentId, direction, from_street AS fromStreet, "
    "date_trunc('second', last_update) AS lastUpdate, start_latitude AS startLatitude, "
    "end_latitude AS endLatitude, end_longitude AS endLongitude, street_heading AS streetHeading, "
    "to_street AS toStreet, CAST(speed AS BIGINT) AS speed, traffic, comments, "
    "start_longitude AS startLongitude, street"
)

SPLIT_LINES_SQL = _PREFIX + "SELECT message_id, publish_ts, line_no, line FROM lines"
DATA_LINES_SQL = _PREFIX + "SELECT message_id, publish_ts, line_no, line FROM data_lines"
PARSED_READINGS_SQL = _PREFIX + f"SELECT {_READING_COLS} FROM readings"
PARSE_REJECTS_SQL = _PREFIX + "SELECT message_id, publish_ts, line_no, line, reason FROM parsed WHERE reason IS NOT NULL"
PARSED_NUMBERS_SQL = _PREFIX + (
    "SELECT message_id, publish_ts, line_no, speed, segment_id, length, start_latitude, end_latitude, "
    "end_longitude, start_longitude FROM parsed WHERE field_count >= 14"
)
PARSED_UPDATE_TIMES_SQL = _PREFIX + (
    "SELECT message_id, publish_ts, line_no, ts_text AS last_update_text, last_update FROM parsed WHERE field_count >= 14"
)
STALE_FLAGS_SQL = _PREFIX + "SELECT message_id, publish_ts, line_no, segment_id, speed, last_update, is_unused FROM flagged"
CURRENT_READINGS_SQL = _PREFIX + f"SELECT {_READING_COLS} FROM current_readings"
SENTINEL_REJECTS_SQL = _PREFIX + (
    "SELECT message_id, publish_ts, line_no, line, "
    "CASE WHEN segment_id = 0 THEN 'unset_segment_id' ELSE 'unset_speed' END AS reason "
    "FROM current_readings WHERE segment_id = 0 OR speed = -2"
)
SPEED_CLASSES_SQL = _PREFIX + (
    "SELECT message_id, publish_ts, line_no, segment_id, speed, "
    "CASE WHEN speed = -2 THEN NULL WHEN speed BETWEEN 0 AND 9 THEN 'heavy' "
    "WHEN speed BETWEEN 10 AND 20 THEN 'medium' ELSE 'free' END AS traffic FROM current_readings"
)
UPDATE_TIME_TEXT_SQL = _PREFIX + (
    "SELECT message_id, publish_ts, line_no, strftime(last_update, '%Y-%m-%d %H:%M:%S') AS last_update_text FROM readings"
)
WINDOWED_READINGS_SQL = _PREFIX + f"SELECT {_READING_COLS}, window_start, window_end FROM windowed"
WINDOW_DEDUP_SQL = _PREFIX + f"SELECT {_READING_COLS}, window_start, window_end FROM deduped"
DISTINCT_READINGS_SQL = _PREFIX + f"SELECT {_READING_COLS}, traffic FROM distinct_readings"
LATEST_READING_SQL = _PREFIX + (
    f"SELECT {_READING_COLS}, traffic FROM distinct_readings QUALIFY row_number() OVER "
    "(PARTITION BY segment_id ORDER BY last_update DESC, publish_ts DESC, message_id, line_no) = 1"
)
SEGMENT_ROWS_SQL = _PREFIX + f"SELECT {_TABLE_COLS} FROM deduped"

CONGESTION_COUNTS_BY_HOUR_SQL = _PREFIX + (
    "SELECT date_trunc('hour', last_update) AS hour, street, traffic, count(*) AS readings "
    "FROM distinct_readings GROUP BY ALL"
)
HOURLY_SPEED_PROFILE_SQL = _PREFIX + (
    "SELECT segment_id, hour(last_update) AS hour_of_day, count(*) AS n, avg(speed) AS avg_speed, "
    "min(speed) AS min_speed, max(speed) AS max_speed FROM distinct_readings WHERE speed >= 0 GROUP BY ALL"
)
TOP_CONGESTED_SEGMENTS_SQL = _PREFIX + (
    "SELECT day, rank, segment_id, heavy_readings FROM ("
    "SELECT day, segment_id, heavy_readings, "
    "CAST(row_number() OVER (PARTITION BY day ORDER BY heavy_readings DESC, segment_id) AS INTEGER) AS rank FROM ("
    "SELECT CAST(last_update AS DATE) AS day, segment_id, count(*) AS heavy_readings "
    "FROM distinct_readings WHERE traffic = 'heavy' GROUP BY ALL)) WHERE rank <= 10"
)
HEAVY_GRID_HOURLY_SQL = _PREFIX + (
    "SELECT date_trunc('hour', last_update) AS hour, CAST(floor(start_latitude * 100) AS INTEGER) AS cell_lat, "
    "CAST(floor(start_longitude * 100) AS INTEGER) AS cell_lon, count(*) AS readings, "
    "count(*) FILTER (WHERE traffic = 'heavy') AS heavy FROM distinct_readings "
    "WHERE isfinite(start_latitude) AND isfinite(start_longitude) GROUP BY ALL"
)
DAILY_CLASS_ROLLUP_SQL = _PREFIX + (
    "SELECT CAST(last_update AS DATE) AS day, street, direction, "
    "CAST(bit_count(grouping(CAST(last_update AS DATE), street, direction)) AS INTEGER) AS grouping_level, "
    "count(*) AS readings, count(*) FILTER (WHERE traffic = 'heavy') AS heavy, "
    "count(*) FILTER (WHERE traffic = 'medium') AS medium, count(*) FILTER (WHERE traffic = 'free') AS free "
    "FROM distinct_readings GROUP BY ROLLUP (CAST(last_update AS DATE), street, direction)"
)
RUSH_HOUR_SLOWDOWN_SQL = _PREFIX + (
    "SELECT segment_id, rush_n, offpeak_n, rush_avg, offpeak_avg, offpeak_avg - rush_avg AS slowdown FROM ("
    "SELECT segment_id, count(*) FILTER (WHERE hour(last_update) IN (7, 8, 16, 17, 18)) AS rush_n, "
    "count(*) FILTER (WHERE hour(last_update) NOT IN (7, 8, 16, 17, 18)) AS offpeak_n, "
    "avg(speed) FILTER (WHERE hour(last_update) IN (7, 8, 16, 17, 18)) AS rush_avg, "
    "avg(speed) FILTER (WHERE hour(last_update) NOT IN (7, 8, 16, 17, 18)) AS offpeak_avg "
    "FROM distinct_readings WHERE speed >= 0 GROUP BY segment_id) WHERE rush_n > 0 AND offpeak_n > 0"
)
SPEED_ANOMALIES_SQL = _PREFIX + (
    "SELECT segment_id, last_update, speed, mean_speed, std_speed FROM ("
    "SELECT *, count(*) OVER g AS n, avg(speed) OVER g AS mean_speed, stddev_pop(speed) OVER g AS std_speed "
    "FROM distinct_readings WHERE speed >= 0 "
    "WINDOW g AS (PARTITION BY segment_id, hour(last_update))) "
    "WHERE n >= 10 AND std_speed > 0 AND abs(speed - mean_speed) > 3 * std_speed"
)
CLASS_TRANSITIONS_SQL = _PREFIX + (
    "SELECT segment_id, last_update, prev AS from_traffic, traffic AS to_traffic, speed FROM ("
    "SELECT *, lag(traffic) OVER (PARTITION BY segment_id ORDER BY last_update) AS prev FROM distinct_readings) "
    "WHERE prev IS NOT NULL AND prev <> traffic"
)
SEGMENT_UPDATE_GAPS_SQL = _PREFIX + (
    "SELECT segment_id, prev AS gap_start, last_update AS gap_end, "
    "(epoch_us(last_update) - epoch_us(prev)) / 60000000.0 AS gap_minutes FROM ("
    "SELECT *, lag(last_update) OVER (PARTITION BY segment_id ORDER BY last_update) AS prev FROM distinct_readings) "
    "WHERE prev IS NOT NULL AND (epoch_us(last_update) - epoch_us(prev)) > 30 * 60000000"
)
CONGESTION_EPISODES_SQL = _PREFIX + (
    "SELECT segment_id, min(last_update) AS start_update, max(last_update) AS end_update, count(*) AS readings, "
    "min(speed) AS min_speed FROM ("
    "SELECT *, sum(CASE WHEN traffic <> 'heavy' THEN 1 ELSE 0 END) OVER "
    "(PARTITION BY segment_id ORDER BY last_update ROWS UNBOUNDED PRECEDING) AS grp FROM distinct_readings) "
    "WHERE traffic = 'heavy' GROUP BY segment_id, grp"
)
DEAD_SENSORS_SQL = _PREFIX + (
    "SELECT segment_id, last_update, street, seen FROM ("
    "SELECT *, count(*) OVER (PARTITION BY segment_id) AS seen, row_number() OVER "
    "(PARTITION BY segment_id ORDER BY last_update DESC, publish_ts, message_id, line_no) AS rn FROM readings) "
    f"WHERE rn = 1 AND speed = -1 AND last_update < {AS_OF} - INTERVAL 3 DAY"
)
REJECTS_BY_DAY_SQL = _PREFIX + (
    "SELECT CAST(to_timestamp(epoch_us(publish_ts) // 1000000) AT TIME ZONE 'UTC' AS DATE) AS day, reason, "
    "count(*) AS rejects FROM ("
    "SELECT publish_ts, reason FROM parsed WHERE reason IS NOT NULL UNION ALL "
    "SELECT publish_ts, CASE WHEN segment_id = 0 THEN 'unset_segment_id' ELSE 'unset_speed' END "
    "FROM current_readings WHERE segment_id = 0 OR speed = -2) GROUP BY ALL"
)
MESSAGE_LATENESS_SQL = (
    "SELECT message_id, publish_ts, arrival_ts, to_timestamp((epoch_us(publish_ts) // 60000000) * 60) AS window_start, "
    "CASE WHEN epoch_us(arrival_ts) < (epoch_us(publish_ts) // 60000000 + 1) * 60000000 THEN 'on_time' "
    "WHEN epoch_us(arrival_ts) < (epoch_us(publish_ts) // 60000000 + 6) * 60000000 THEN 'late' ELSE 'dropped' END AS class, "
    "(epoch_us(arrival_ts) - epoch_us(publish_ts)) / 1000000.0 AS delay_seconds FROM feed_messages"
)
DUPLICATE_DELIVERIES_SQL = (
    "SELECT message_id, count(*) AS copies, count(DISTINCT payload) AS distinct_payloads, "
    "min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival, "
    "count(*) - count(DISTINCT (message_id, publish_ts, arrival_ts, payload)) AS exact_repeats "
    "FROM feed_messages GROUP BY message_id HAVING count(*) >= 2"
)
WRITTEN_DUPLICATES_SQL = (
    "SELECT segmentId, direction, fromStreet, lastUpdate, startLatitude, endLatitude, endLongitude, streetHeading, "
    "toStreet, speed, traffic, comments, startLongitude, street, count(*) AS copies, "
    "min(processingTime) AS first_written, max(processingTime) AS last_written "
    "FROM written_segments GROUP BY ALL HAVING count(*) >= 2"
)
SNAPSHOT_FETCH_HEALTH_SQL = (
    "SELECT CAST(to_timestamp(epoch_us(fetched_ts) // 1000000) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS files, "
    "count(*) FILTER (WHERE status = 200 AND content <> '') AS ok, "
    "count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failed, "
    "count(*) FILTER (WHERE content = '') AS empty, "
    "count(*) FILTER (WHERE content <> '' AND NOT ends_with(content, chr(10))) AS cut "
    "FROM snapshot_files GROUP BY ALL"
)


SNAPSHOT_ROWS_SQL = SNAPSHOT_PREFIX + f"SELECT {_TABLE_COLS} FROM deduped"
ARCHIVE_ROWS_SQL = ARCHIVE_PREFIX + f"SELECT {_TABLE_COLS} FROM deduped"
ARCHIVE_COMMENT_LINES_SQL = ARCHIVE_PREFIX + "SELECT CAST(segment_id AS VARCHAR) || ': ' || comments AS value FROM deduped"
SNAPSHOT_MESSAGES_SQL = (
    "WITH" + _SNAPSHOT_MESSAGES + " SELECT message_id AS path, publish_ts, payload FROM snapshot_messages"
)
DAY_PARTITIONED_ROWS_SQL = _PREFIX + f"SELECT {_TABLE_COLS}, CAST(last_update AS DATE) AS day FROM deduped"
NOTE_ROWS_SQL = _PREFIX + (
    "SELECT CAST(segment_id AS BIGINT) AS segmentId, NULLIF(comments, '') AS note, "
    "list_filter(string_split(comments, ' '), lambda t: t <> '') AS tags, "
    "CAST(window_start AT TIME ZONE 'UTC' AS TIMESTAMP) AS windowStart FROM deduped"
)
CLEANED_FIELDS_SQL = (
    "WITH" + _LINES + "," + _FIELDS
    + " SELECT message_id, publish_ts, line_no, CAST(field_count AS INTEGER) AS field_count, "
    "f[1:least(field_count, 14)] AS fields FROM counted"
)
PANE_ROWS_SQL = _PREFIX + (
    "SELECT window_start, pane_arrival, " + _TABLE_COLS + " FROM ("
    "SELECT *, CASE WHEN arrival_ts < window_end THEN NULL ELSE arrival_ts END AS pane_arrival FROM windowed "
    "WHERE arrival_ts < window_end + INTERVAL 5 MINUTE) "
    "QUALIFY row_number() OVER (PARTITION BY window_start, pane_arrival, segment_id, last_update "
    "ORDER BY arrival_ts, message_id, line_no) = 1"
)
MESSAGE_HEALTH_SQL = _PREFIX.replace(
    "FROM feed_messages)", "FROM counted_copies)"
).replace("WITH", """WITH counted_copies AS (
  SELECT * FROM feed_messages
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY arrival_ts, encode(payload)) = 1
),""", 1) + """
, all_lines AS (
  SELECT message_id, count(*) AS n FROM (
    SELECT message_id, unnest(regexp_split_to_array(payload, '\r\n|\r|\n')) AS line FROM counted_copies
  ) WHERE line <> '' GROUP BY message_id
),
stats AS (
  SELECT message_id, count(*) AS data_lines,
    count(*) FILTER (WHERE reason IS NULL) AS parsed,
    count(*) FILTER (WHERE reason = 'too_few_fields') AS too_few_fields,
    count(*) FILTER (WHERE reason = 'bad_timestamp') AS bad_timestamp,
    count(*) FILTER (WHERE reason = 'bad_number') AS bad_number,
    count(*) FILTER (WHERE reason IS NULL AND speed = -1 AND last_update < """ + AS_OF + """ - INTERVAL 3 DAY) AS stale,
    count(*) FILTER (WHERE reason IS NULL AND NOT (speed = -1 AND last_update < """ + AS_OF + """ - INTERVAL 3 DAY)
                     AND (segment_id = 0 OR speed = -2)) AS unset
  FROM parsed GROUP BY message_id
),
copies AS (SELECT message_id, count(*) AS copies FROM feed_messages GROUP BY message_id)
SELECT c.message_id, c.publish_ts, k.copies, coalesce(a.n, 0) AS lines, coalesce(s.data_lines, 0) AS data_lines,
  coalesce(s.parsed, 0) AS parsed, coalesce(s.too_few_fields, 0) AS too_few_fields,
  coalesce(s.bad_timestamp, 0) AS bad_timestamp, coalesce(s.bad_number, 0) AS bad_number,
  coalesce(s.stale, 0) AS stale, coalesce(s.unset, 0) AS unset
FROM counted_copies c JOIN copies k USING (message_id)
LEFT JOIN all_lines a USING (message_id) LEFT JOIN stats s USING (message_id)
"""
DELIVERY_DELAY_DAILY_SQL = (
    "SELECT CAST(to_timestamp(epoch_us(publish_ts) // 1000000) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS messages, "
    "quantile_disc(delay_seconds, 0.5) AS p50_delay, quantile_disc(delay_seconds, 0.95) AS p95_delay, "
    "max(delay_seconds) AS max_delay, count(*) FILTER (WHERE class = 'late') AS late, "
    "count(*) FILTER (WHERE class = 'dropped') AS dropped FROM (" + MESSAGE_LATENESS_SQL + ") GROUP BY ALL"
)
DAILY_AVAILABILITY_SQL = _PREFIX + (
    ", polls AS (SELECT CAST(to_timestamp(epoch_us(publish_ts) // 1000000) AT TIME ZONE 'UTC' AS DATE) AS day, "
    "count(DISTINCT message_id) AS polls FROM feed_messages GROUP BY ALL), "
    "reported AS (SELECT segment_id, CAST(to_timestamp(epoch_us(publish_ts) // 1000000) AT TIME ZONE 'UTC' AS DATE) AS day, "
    "count(DISTINCT message_id) AS reported FROM valid GROUP BY ALL) "
    "SELECT segment_id, day, polls, reported, reported / polls AS availability FROM reported JOIN polls USING (day)"
)
ATTRIBUTE_HISTORY_SQL = _PREFIX + (
    ", marked AS (SELECT *, CASE WHEN lag(last_update) OVER w IS NULL OR NOT ("
    "direction IS NOT DISTINCT FROM lag(direction) OVER w AND from_street IS NOT DISTINCT FROM lag(from_street) OVER w "
    "AND to_street IS NOT DISTINCT FROM lag(to_street) OVER w AND street IS NOT DISTINCT FROM lag(street) OVER w "
    "AND street_heading IS NOT DISTINCT FROM lag(street_heading) OVER w "
    "AND start_latitude IS NOT DISTINCT FROM lag(start_latitude) OVER w "
    "AND end_latitude IS NOT DISTINCT FROM lag(end_latitude) OVER w "
    "AND end_longitude IS NOT DISTINCT FROM lag(end_longitude) OVER w "
    "AND start_longitude IS NOT DISTINCT FROM lag(start_longitude) OVER w) THEN 1 ELSE 0 END AS starts "
    "FROM distinct_readings WINDOW w AS (PARTITION BY segment_id ORDER BY last_update)), "
    "grouped AS (SELECT *, sum(starts) OVER (PARTITION BY segment_id ORDER BY last_update ROWS UNBOUNDED PRECEDING) AS v "
    "FROM marked), "
    "versions AS (SELECT segment_id, v, min(last_update) AS valid_from, count(*) AS readings, "
    "arg_min(direction, last_update) AS direction, arg_min(from_street, last_update) AS from_street, "
    "arg_min(to_street, last_update) AS to_street, arg_min(street, last_update) AS street, "
    "arg_min(street_heading, last_update) AS street_heading, arg_min(start_latitude, last_update) AS start_latitude, "
    "arg_min(end_latitude, last_update) AS end_latitude, arg_min(end_longitude, last_update) AS end_longitude, "
    "arg_min(start_longitude, last_update) AS start_longitude FROM grouped GROUP BY segment_id, v) "
    "SELECT segment_id, valid_from, lead(valid_from) OVER (PARTITION BY segment_id ORDER BY valid_from) AS valid_to, "
    "direction, from_street, to_street, street, street_heading, start_latitude, end_latitude, end_longitude, "
    "start_longitude, readings FROM versions"
)
LATEST_STATUS_SQL = _PREFIX + (
    ", state AS (SELECT * FROM written_segments QUALIFY row_number() OVER (PARTITION BY segmentId "
    "ORDER BY lastUpdate DESC, processingTime DESC, speed, street) = 1), "
    "cand AS (SELECT " + _TABLE_COLS + " FROM distinct_readings QUALIFY row_number() OVER "
    "(PARTITION BY segment_id ORDER BY last_update DESC, publish_ts DESC, message_id, line_no) = 1) "
    "SELECT CASE WHEN take THEN c_segmentId ELSE segmentId END AS segmentId, "
    + ", ".join(
        f"CASE WHEN take THEN c_{c} ELSE {c} END AS {c}"
        for c in ["direction", "fromStreet", "lastUpdate", "startLatitude", "endLatitude", "endLongitude",
                  "streetHeading", "toStreet", "speed", "traffic", "comments", "startLongitude", "street"]
    )
    + ", CASE WHEN take THEN 'feed' ELSE 'table' END AS source FROM ("
    "SELECT s.*, c.segmentId AS c_segmentId, "
    + ", ".join(
        f"c.{c} AS c_{c}"
        for c in ["direction", "fromStreet", "lastUpdate", "startLatitude", "endLatitude", "endLongitude",
                  "streetHeading", "toStreet", "speed", "traffic", "comments", "startLongitude", "street"]
    )
    + ", (s.segmentId IS NULL OR (c.segmentId IS NOT NULL AND c.lastUpdate > s.lastUpdate)) AS take "
    "FROM state s FULL OUTER JOIN cand c ON s.segmentId = c.segmentId)"
)
MERGED_TABLE_SQL = _PREFIX + (
    ", cand AS (SELECT " + _TABLE_COLS + " FROM distinct_readings QUALIFY row_number() OVER "
    "(PARTITION BY segment_id, date_trunc('second', last_update) ORDER BY last_update, publish_ts, message_id, line_no) = 1) "
    "SELECT segmentId, direction, fromStreet, lastUpdate, startLatitude, endLatitude, endLongitude, streetHeading, "
    "toStreet, speed, traffic, comments, startLongitude, street FROM written_segments UNION ALL "
    "SELECT * FROM cand c WHERE NOT EXISTS (SELECT 1 FROM written_segments w "
    "WHERE w.segmentId = c.segmentId AND w.lastUpdate = c.lastUpdate)"
)
APPENDED_TABLE_SQL = _PREFIX + (
    "SELECT segmentId, direction, fromStreet, lastUpdate, startLatitude, endLatitude, endLongitude, streetHeading, "
    "toStreet, speed, traffic, comments, startLongitude, street FROM written_segments UNION ALL "
    f"SELECT {_TABLE_COLS} FROM deduped"
)
FEED_ARCHIVE_RECONCILE_SQL = (
    "SELECT CAST(last_update AS DATE) AS day, "
    "count(*) FILTER (WHERE f AND a) AS in_both, count(*) FILTER (WHERE f AND NOT a) AS feed_only, "
    "count(*) FILTER (WHERE a AND NOT f) AS archive_only FROM ("
    "SELECT coalesce(x.segment_id, y.segment_id) AS segment_id, coalesce(x.last_update, y.last_update) AS last_update, "
    "x.segment_id IS NOT NULL AS f, y.segment_id IS NOT NULL AS a FROM ("
    + _PREFIX + "SELECT DISTINCT segment_id, last_update FROM distinct_readings) x FULL OUTER JOIN ("
    + ARCHIVE_PREFIX + "SELECT DISTINCT segment_id, last_update FROM deduped) y "
    "ON x.segment_id = y.segment_id AND x.last_update = y.last_update) GROUP BY ALL"
)

STUCK_SENSORS_SQL = _PREFIX + (
    "SELECT segment_id, min(last_update) AS run_start, max(last_update) AS run_end, any_value(speed) AS speed, "
    "count(*) AS readings, (epoch_us(max(last_update)) - epoch_us(min(last_update))) / 60000000.0 AS minutes FROM ("
    "SELECT *, sum(CASE WHEN prev IS NULL OR prev <> speed THEN 1 ELSE 0 END) OVER "
    "(PARTITION BY segment_id ORDER BY last_update ROWS UNBOUNDED PRECEDING) AS grp FROM ("
    "SELECT *, lag(speed) OVER (PARTITION BY segment_id ORDER BY last_update) AS prev FROM distinct_readings)) "
    "WHERE speed >= 0 GROUP BY segment_id, grp "
    "HAVING count(*) >= 6 AND (epoch_us(max(last_update)) - epoch_us(min(last_update))) >= 300000000"
)

# A day's archive as one file: its lines in order, all published at the day's last file time.
_DAY_LINES = """
data_lines AS (
  SELECT CAST(file_ts AS DATE) AS message_id, max(file_ts) OVER (PARTITION BY CAST(file_ts AS DATE)) AS publish_ts,
         publish_ts AS arrival_ts, line,
         row_number() OVER (PARTITION BY CAST(file_ts AS DATE) ORDER BY file_ts, source_file, line_no) AS line_no
  FROM archive_lines
  QUALIFY line <> '' AND NOT starts_with(line, '"_comments"')
)"""
DAILY_ARCHIVE_ROWS_SQL = "WITH" + _DAY_LINES + "," + _FIELDS + "," + _READINGS + f" SELECT {_TABLE_COLS} FROM deduped"

SPEED_SERIES_SQL = _PREFIX + (
    ", followed AS (SELECT segment_id, last_update, speed, "
    "lead(last_update) OVER (PARTITION BY segment_id ORDER BY last_update) AS next_update FROM distinct_readings), "
    "marked AS (SELECT *, unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, last_update + INTERVAL 299999999 MICROSECOND), "
    "last_update + INTERVAL 30 MINUTE, INTERVAL 5 MINUTE)) AS mark FROM followed WHERE speed >= 0) "
    "SELECT segment_id, mark, speed, (epoch_us(mark) - epoch_us(last_update)) / 1e6 AS age_seconds "
    "FROM marked WHERE next_update IS NULL OR mark < next_update"
)
TRAVEL_TIME_SQL = _PREFIX + (
    ", hours AS (SELECT segment_id, date_trunc('hour', last_update) AS hour, count(*) AS readings, "
    "avg(CAST(length AS DOUBLE)) AS avg_length, avg(speed) AS avg_speed FROM distinct_readings "
    "WHERE speed >= 0 AND length > 0 AND isfinite(length) GROUP BY ALL) "
    "SELECT *, CASE WHEN avg_speed > 0 THEN 60 * avg_length / avg_speed END AS travel_minutes FROM hours"
)
COMPACTED_TABLE_SQL = (
    "SELECT segmentId, direction, fromStreet, lastUpdate, startLatitude, endLatitude, endLongitude, streetHeading, toStreet, "
    "speed, traffic, comments, startLongitude, street, min(processingTime) AS processingTime FROM written_segments GROUP BY ALL"
)
