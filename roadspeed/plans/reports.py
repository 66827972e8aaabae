"""Reports over the feed: congestion, speed profiles, outages, deliveries, audits.

Most reports start from the distinct readings: one row per (segment, update
time) over the whole feed, since every poll repeats unchanged readings. All
aggregates are partial (combined map-side before the shuffle), and per-segment
sequences use the bucketed helpers of ``roadspeed.operators.sequences`` so a
hot segment never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadspeed.functions import FREE, HEAVY, MEDIUM, utc_date, utc_floor
from roadspeed.operators import lines as L
from roadspeed.operators import parse as P
from roadspeed.operators import segments as S
from roadspeed.operators import sequences as Q
from roadspeed.operators import windows as W
from roadspeed.operators.quantiles import nearest_rank
from roadspeed.plans import archive, feed
from roadspeed.session import run_dir
from roadspeed.sources.tables import WRITTEN_SEGMENTS, read_table

REPORT_AS_OF = feed.REPORT_AS_OF

# Update-time hours counted as rush hours.
RUSH_HOURS = [7, 8, 16, 17, 18]

# A gap between consecutive readings longer than this is an outage.
OUTAGE_MINUTES = 30

# Readings further than this many standard deviations from their segment's
# mean at that hour are anomalies; groups need this many readings.
ANOMALY_SIGMAS = 3.0
ANOMALY_MIN_READINGS = 10

# Share of all parsed lines from which a segment counts as a heavy hitter.
FREQUENT_SHARE = 0.01

# Reasons a line is rejected: parse failures, then sentinel readings.
REJECT_REASONS = [P.TOO_FEW_FIELDS, P.BAD_TIMESTAMP, P.BAD_NUMBER, S.UNSET_SEGMENT_ID_REASON, S.UNSET_SPEED_REASON]

# Grid cells of this many degrees for the congestion map.
GRID_CELLS_PER_DEGREE = 100


def _distinct(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF, reused: bool = False) -> DataFrame:
    """The distinct readings of the feed.

    With ``reused`` the rows are checkpointed to the shared folder once, for
    plans that read them in several branches (self-joins of the sequence
    helpers, model training and scoring), so the feed is parsed only once.
    """
    d = feed.distinct_readings(feed.valid(feed._messages(spark, tables_dir), as_of))
    return d.checkpoint() if reused else d


def hour_of(ts: Column | str) -> Column:
    """A zone-less timestamp cut to its whole hour, as a zone-less timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def _class_counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("traffic") == HEAVY).alias("heavy"),
        F.count_if(F.col("traffic") == MEDIUM).alias("medium"),
        F.count_if(F.col("traffic") == FREE).alias("free"),
    ]


# --- congestion -------------------------------------------------------------


def congestion_counts_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct readings per hour of update, street (exact text) and class."""
    d = _distinct(spark, tables_dir)
    return d.groupBy(hour_of("last_update").alias("hour"), "street", "traffic").agg(
        F.count(F.lit(1)).alias("readings")
    )


def hourly_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment and hour of day: count, mean, min and max of real speeds."""
    d = _distinct(spark, tables_dir).where(F.col("speed") >= 0)
    return d.groupBy("segment_id", F.hour("last_update").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("speed").alias("avg_speed"),
        F.min("speed").alias("min_speed"),
        F.max("speed").alias("max_speed"),
    )


def top_congested_segments(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Per day, the ``top`` segments with the most heavy readings.

    The per-day ranking is a ``row_number() <= top`` filter, which Spark runs as
    a partial group limit before the shuffle, so each task sends at most
    ``top`` rows per day.
    """
    d = _distinct(spark, tables_dir).where(F.col("traffic") == HEAVY)
    counts = d.groupBy(F.to_date("last_update").alias("day"), "segment_id").agg(
        F.count(F.lit(1)).alias("heavy_readings")
    )
    w = Window.partitionBy("day").orderBy(F.col("heavy_readings").desc(), F.col("segment_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("day", "rank", "segment_id", "heavy_readings")


def heavy_grid_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and heavy readings per hour on a 0.01-degree grid of start points."""
    d = _distinct(spark, tables_dir)
    finite = ~F.isnan("start_latitude") & ~F.isnan("start_longitude")
    finite = finite & (F.abs("start_latitude") != float("inf")) & (F.abs("start_longitude") != float("inf"))
    cells = d.where(finite).select(
        hour_of("last_update").alias("hour"),
        F.floor(F.col("start_latitude") * GRID_CELLS_PER_DEGREE).try_cast("int").alias("cell_lat"),
        F.floor(F.col("start_longitude") * GRID_CELLS_PER_DEGREE).try_cast("int").alias("cell_lon"),
        "traffic",
    )
    return cells.groupBy("hour", "cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("traffic") == HEAVY).alias("heavy")
    )


def daily_class_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily class counts by street and direction, with subtotals and a grand total."""
    d = _distinct(spark, tables_dir).withColumn("day", F.to_date("last_update"))
    out = d.rollup("day", "street", "direction").agg(
        F.bit_count(F.grouping_id()).cast("int").alias("grouping_level"), *_class_counts()
    )
    return out.select("day", "street", "direction", "grouping_level", "readings", "heavy", "medium", "free")


def rush_hour_slowdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment, mean speed in rush hours against other hours."""
    d = _distinct(spark, tables_dir).where(F.col("speed") >= 0)
    rush = F.hour("last_update").isin(*RUSH_HOURS)
    agg = d.groupBy("segment_id").agg(
        F.count_if(rush).alias("rush_n"),
        F.count_if(~rush).alias("offpeak_n"),
        F.avg(F.when(rush, F.col("speed"))).alias("rush_avg"),
        F.avg(F.when(~rush, F.col("speed"))).alias("offpeak_avg"),
    )
    return agg.where((F.col("rush_n") > 0) & (F.col("offpeak_n") > 0)).withColumn(
        "slowdown", F.col("offpeak_avg") - F.col("rush_avg")
    )


def speed_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings more than three standard deviations from their segment-hour mean.

    Group statistics are a partial aggregate joined back on (segment, hour);
    the join is a plain equi-join that adaptive execution may broadcast once it
    has measured the statistics side, or split if one group is skewed.
    """
    d = _distinct(spark, tables_dir).where(F.col("speed") >= 0).withColumn("_hour", F.hour("last_update"))
    stats = d.groupBy("segment_id", "_hour").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("speed").alias("mean_speed"), F.stddev_pop("speed").alias("std_speed")
    )
    stats = stats.where((F.col("_n") >= ANOMALY_MIN_READINGS) & (F.col("std_speed") > 0))
    j = d.join(stats, ["segment_id", "_hour"])
    far = F.abs(F.col("speed") - F.col("mean_speed")) > ANOMALY_SIGMAS * F.col("std_speed")
    return j.where(far).select("segment_id", "last_update", "speed", "mean_speed", "std_speed")


# --- per-segment sequences ---------------------------------------------------

SEGMENT = ["segment_id"]


def class_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose class differs from the segment's previous reading."""
    d = _distinct(spark, tables_dir).select("segment_id", "last_update", "speed", "traffic").checkpoint()
    p = Q.previous_row(d, SEGMENT, "last_update", ["traffic"])
    changed = F.col("prev_traffic").isNotNull() & (F.col("prev_traffic") != F.col("traffic"))
    return p.where(changed).select(
        "segment_id", "last_update", F.col("prev_traffic").alias("from_traffic"), F.col("traffic").alias("to_traffic"), "speed"
    )


def segment_update_gaps(spark: SparkSession, tables_dir: str, minutes: int = OUTAGE_MINUTES) -> DataFrame:
    """Gaps of more than ``minutes`` between a segment's consecutive readings."""
    d = _distinct(spark, tables_dir).select("segment_id", "last_update").checkpoint()
    p = Q.previous_row(d, SEGMENT, "last_update", ["last_update"])
    gap = F.expr("timestampdiff(MICROSECOND, prev_last_update, last_update)") / 60_000_000.0
    out = p.where(F.col("prev_last_update").isNotNull()).select(
        "segment_id",
        F.col("prev_last_update").alias("gap_start"),
        F.col("last_update").alias("gap_end"),
        gap.alias("gap_minutes"),
    )
    return out.where(F.col("gap_minutes") > minutes)


def congestion_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of consecutive heavy readings per segment."""
    d = _distinct(spark, tables_dir).select("segment_id", "last_update", "speed", "traffic").checkpoint()
    p = Q.previous_row(d, SEGMENT, "last_update", ["traffic"])
    heavy = F.col("traffic") == HEAVY
    starts = heavy & (F.col("prev_traffic").isNull() | (F.col("prev_traffic") != HEAVY))
    marked = p.withColumn("_start", F.when(starts, F.col("last_update")))
    runs = Q.running_max(marked, SEGMENT, "last_update", "_start", "_episode")
    episodes = runs.where(heavy).groupBy("segment_id", F.col("_episode").alias("start_update")).agg(
        F.max("last_update").alias("end_update"),
        F.count(F.lit(1)).alias("readings"),
        F.min("speed").alias("min_speed"),
    )
    return episodes.select("segment_id", "start_update", "end_update", "readings", "min_speed")


# A run of identical real speeds this long, over at least this many minutes, is a stuck sensor.
STUCK_MIN_READINGS = 6
STUCK_MIN_MINUTES = 5


def stuck_sensor_report(
    spark: SparkSession, tables_dir: str, min_readings: int = STUCK_MIN_READINGS, min_minutes: int = STUCK_MIN_MINUTES
) -> DataFrame:
    """Runs of consecutive distinct readings repeating the same real speed: likely stuck sensors.

    A run is maximal per segment in update order; it is reported when it has
    at least ``min_readings`` readings and spans at least ``min_minutes``.
    No-data and other negative speeds are not runs.
    """
    d = _distinct(spark, tables_dir).select("segment_id", "last_update", "speed").checkpoint()
    p = Q.previous_row(d, SEGMENT, "last_update", ["speed"])
    starts = F.col("prev_speed").isNull() | (F.col("prev_speed") != F.col("speed"))
    runs = Q.running_max(p.withColumn("_start", F.when(starts, F.col("last_update"))), SEGMENT, "last_update",
                         "_start", "run_start")
    agg = runs.where(F.col("speed") >= 0).groupBy("segment_id", "run_start", "speed").agg(
        F.max("last_update").alias("run_end"), F.count(F.lit(1)).alias("readings")
    )
    minutes = F.expr("timestampdiff(MICROSECOND, run_start, run_end)") / 60_000_000.0
    out = agg.withColumn("minutes", minutes)
    return out.where((F.col("readings") >= min_readings) & (F.col("minutes") >= min_minutes)).select(
        "segment_id", "run_start", "run_end", "speed", "readings", "minutes"
    )


ATTRIBUTES = [
    "direction",
    "from_street",
    "to_street",
    "street",
    "street_heading",
    "start_latitude",
    "end_latitude",
    "end_longitude",
    "start_longitude",
]


def attribute_versions(distinct_readings: DataFrame) -> DataFrame:
    """One version per run of unchanged descriptive attributes of a segment.

    Text compares exactly and numbers by value, NaN equal to NaN, as Spark's
    equality does. ``valid_to`` is the next version's start, NULL for the open one;
    ``last_reading`` is the version's latest reading, which later merges continue from.
    """
    d = distinct_readings.select("segment_id", "last_update", *ATTRIBUTES)
    p = Q.previous_row(d, SEGMENT, "last_update", ["last_update", *ATTRIBUTES])
    same = F.lit(True)
    for a in ATTRIBUTES:
        same = same & F.col(a).eqNullSafe(F.col("prev_" + a))
    starts = F.col("prev_last_update").isNull() | ~same
    marked = p.withColumn("_start", F.when(starts, F.col("last_update")))
    runs = Q.running_max(marked, SEGMENT, "last_update", "_start", "valid_from")
    sizes = runs.groupBy("segment_id", "valid_from").agg(F.count(F.lit(1)).alias("readings"), F.max("last_update").alias("last_reading"))
    heads = runs.where(F.col("_start").isNotNull()).select("segment_id", "valid_from", *ATTRIBUTES)
    nxt = Q.previous_row(heads, SEGMENT, "valid_from", ["valid_from"], prefix="next_", reverse=True)
    versions = nxt.join(sizes, ["segment_id", "valid_from"])
    return versions.select("segment_id", "valid_from", F.col("next_valid_from").alias("valid_to"), *ATTRIBUTES, "readings", "last_reading")


HISTORY_COLUMNS = ["segment_id", "valid_from", "valid_to", *ATTRIBUTES, "readings"]
STORED_HISTORY_COLUMNS = [*HISTORY_COLUMNS, "last_reading"]


def merge_history(history: DataFrame, distinct_readings: DataFrame) -> DataFrame:
    """Merge later readings into a history table, closing its open versions.

    Readings up to the last one that a segment's history holds are left out, so
    merging the same readings again changes nothing. :func:`merge_readings` also takes late ones.

    When a segment's first new version carries the same attributes as its open
    version, the open version simply grows; otherwise the open version is
    closed at the new version's start. Closed versions are never touched.
    Both sides are keyed by segment, so each join is one-to-one.
    """
    merged = history.where(F.col("valid_to").isNull()).select("segment_id", "last_reading")
    later = distinct_readings.join(merged, "segment_id", "left").where("last_reading is null or last_update > last_reading")
    # The versions feed three branches below; compute them once.
    # Without the hint they would stay dealt by segment, a busy one's all in one task.
    versions = attribute_versions(later.drop("last_reading").hint("rebalance")).checkpoint()
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull())
    first = W.distinct_by(versions, ["segment_id"], ["valid_from"])
    o = open_.select(*[F.col(c).alias("o_" + c) for c in STORED_HISTORY_COLUMNS])
    f = first.select(*[F.col(c).alias("f_" + c) for c in STORED_HISTORY_COLUMNS])
    j = o.join(f, F.col("o_segment_id") == F.col("f_segment_id"), "left")
    same = F.col("f_segment_id").isNotNull()
    for a in ATTRIBUTES:
        same = same & F.col("o_" + a).eqNullSafe(F.col("f_" + a))
    updated = j.select(
        F.col("o_segment_id").alias("segment_id"),
        F.col("o_valid_from").alias("valid_from"),
        F.when(same, F.col("f_valid_to")).otherwise(F.col("f_valid_from")).alias("valid_to"),
        *[F.col("o_" + a).alias(a) for a in ATTRIBUTES],
        (F.col("o_readings") + F.when(same, F.col("f_readings")).otherwise(F.lit(0))).alias("readings"),
        F.when(same, F.col("f_last_reading")).otherwise(F.col("o_last_reading")).alias("last_reading"),
        same.alias("_absorbed"),
    )
    absorbed = updated.where(F.col("_absorbed")).select("segment_id", F.col("valid_from").alias("_from"))
    rest = versions.join(
        first.join(absorbed, "segment_id").select("segment_id", "valid_from"), ["segment_id", "valid_from"], "left_anti"
    )
    return closed.select(*STORED_HISTORY_COLUMNS).unionByName(updated.drop("_absorbed")).unionByName(rest.select(*STORED_HISTORY_COLUMNS))


def merge_readings(history: DataFrame, earlier: DataFrame, distinct_readings: DataFrame) -> DataFrame:
    """Merge readings into a history table, late ones too.

    ``earlier`` holds the readings that the history was made from. A segment with a
    new reading before its last one gets its versions made anew from all its
    readings; the others only grow at the end. Readings held already change nothing.
    """
    new = distinct_readings.join(earlier.select(*W.READING_KEY), W.READING_KEY, "left_anti")
    last = history.where("valid_to is null").select("segment_id", "last_reading")
    late = new.join(last, "segment_id").where("last_update < last_reading").select("segment_id").distinct().checkpoint()
    again = earlier.unionByName(new).join(late, "segment_id", "left_semi").hint("rebalance")
    on_time = [df.join(late, "segment_id", "left_anti") for df in (history, new)]
    return merge_history(*on_time).unionByName(attribute_versions(again))


def segment_attribute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slowly changing history of each segment's descriptive attributes.

    The latest day's readings are merged into the stored history of the days before.
    """
    d = _distinct(spark, tables_dir).select("segment_id", "last_update", *ATTRIBUTES).checkpoint()
    latest_day = F.lit(d.agg(F.to_date(F.max("last_update"))).first()[0]).cast("date")
    out = run_dir(spark, "attribute_history")
    earlier = d.where(F.to_date("last_update") < latest_day)
    attribute_versions(earlier).write.parquet(f"{out}/before")
    history = merge_readings(spark.read.parquet(f"{out}/before"), earlier, d.where(F.to_date("last_update") >= latest_day))
    history.write.parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history").select(*HISTORY_COLUMNS)


# --- staleness and availability -------------------------------------------------


def dead_sensor_report(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Segments whose latest reading says no data and is more than three days old.

    One partial aggregate per segment: the count and the latest reading, taken
    as the minimum of an ordering struct (latest update first, then earliest
    publish, message and line).
    """
    r = P.readings(feed.parsed(feed._messages(spark, tables_dir)))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    order = F.struct(
        (epoch - F.col("last_update")).alias("neg_update"),
        F.col("publish_ts"),
        F.col("message_id"),
        F.col("line_no"),
        F.col("last_update"),
        F.col("speed"),
        F.col("street"),
    )
    latest = r.groupBy("segment_id").agg(F.count(F.lit(1)).alias("seen"), F.min(order).alias("_l"))
    unused = S.is_unused(F.col("_l.speed"), F.col("_l.last_update"), S.as_of_column(as_of))
    return latest.where(unused).select(
        "segment_id", F.col("_l.last_update").alias("last_update"), F.col("_l.street").alias("street"), "seen"
    )


def segment_daily_availability(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Per segment and day, the share of that day's polls that carried a usable reading."""
    messages = feed._messages(spark, tables_dir)
    polls = messages.groupBy(utc_date("publish_ts").alias("day")).agg(F.count_distinct("message_id").alias("polls"))
    v = feed.valid(messages, as_of)
    reported = v.groupBy("segment_id", utc_date("publish_ts").alias("day")).agg(
        F.count_distinct("message_id").alias("reported")
    )
    out = reported.join(polls, "day")
    return out.select(
        "segment_id", "day", "polls", "reported", (F.col("reported") / F.col("polls")).alias("availability")
    )


# --- approximate summaries ----------------------------------------------------------


def speed_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Hourly approximate median and 90th percentile of speed, with exact counts.

    ``percentile_approx`` keeps a mergeable sketch per hour, so the group never
    has to be gathered; with ``accuracy`` 10,000 its rank error is 0.01%.
    """
    d = _distinct(spark, tables_dir).where(F.col("speed") >= 0)
    q = F.percentile_approx("speed", [0.5, 0.9], accuracy)
    agg = d.groupBy(hour_of("last_update").alias("hour")).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("hour", "n", F.col("_q")[0].cast("int").alias("p50_speed"), F.col("_q")[1].cast("int").alias("p90_speed"))


def distinct_segments_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct segments per UTC publish hour (HyperLogLog++ sketch)."""
    r = P.readings(feed.parsed(feed._messages(spark, tables_dir)))
    return r.groupBy(utc_floor("publish_ts", 3600).alias("hour")).agg(
        F.approx_count_distinct("segment_id", rsd).alias("segments")
    )


def frequent_segments_approx(spark: SparkSession, tables_dir: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """Segments making up at least ``share`` of all parsed lines, with their line counts.

    The per-segment counts are a partial aggregate, so they are exact at the
    cost of one small shuffle; the total is a single number read back first.
    """
    r = P.readings(feed.parsed(feed._messages(spark, tables_dir)))
    counts = r.groupBy("segment_id").agg(F.count(F.lit(1)).alias("est_lines"))
    total = counts.agg(F.sum("est_lines")).first()[0] or 0
    return counts.where(F.col("est_lines") >= F.lit(share) * F.lit(total))


# --- messages and deliveries ---------------------------------------------------------


def message_lateness_rows(messages: DataFrame, window_seconds: int = 60, lateness_seconds: int = 300) -> DataFrame:
    """Each delivered message classed on time, late or dropped against its window."""
    start = utc_floor("publish_ts", window_seconds)
    delay = (F.unix_micros("arrival_ts") - F.unix_micros("publish_ts")) / 1_000_000.0
    end_micros = F.unix_micros(start) + window_seconds * 1_000_000
    arrival = F.unix_micros("arrival_ts")
    cls = (
        F.when(arrival < end_micros, F.lit("on_time"))
        .when(arrival < end_micros + lateness_seconds * 1_000_000, F.lit("late"))
        .otherwise(F.lit("dropped"))
    )
    return messages.select(
        "message_id", "publish_ts", "arrival_ts", start.alias("window_start"), cls.alias("class"), delay.alias("delay_seconds")
    )


def message_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered message classed on time, late or dropped."""
    return message_lateness_rows(read_table(spark, tables_dir, "feed_messages").drop("payload"))


def delivery_delay_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC publish day: messages, nearest-rank p50/p95 and max delay, late and dropped counts.

    The percentiles are exact, found by ``nearest_rank`` without gathering a
    day's delays in one task.
    """
    m = message_lateness_rows(read_table(spark, tables_dir, "feed_messages").drop("payload"))
    m = m.withColumn("day", utc_date("publish_ts"))
    ranks = nearest_rank(m, ["day"], "delay_seconds", [0.5, 0.95])
    rest = m.groupBy("day").agg(
        F.max("delay_seconds").alias("max_delay"),
        F.count_if(F.col("class") == "late").alias("late"),
        F.count_if(F.col("class") == "dropped").alias("dropped"),
    )
    return ranks.join(rest, "day").select(
        "day", F.col("n").alias("messages"), F.col("q0").alias("p50_delay"), F.col("q1").alias("p95_delay"),
        "max_delay", "late", "dropped",
    )


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message ids delivered more than once, and how their copies differ.

    Payloads are compared by SHA-256 digest, so the shuffle moves 32-byte
    digests instead of whole snapshots.
    """
    m = read_table(spark, tables_dir, "feed_messages")
    digest = F.sha2(F.col("payload"), 256)
    whole = F.sha2(
        F.concat_ws("\u0001", F.col("message_id"), F.unix_micros("publish_ts").cast("string"),
                    F.unix_micros("arrival_ts").cast("string"), digest),
        256,
    )
    agg = m.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(digest).alias("distinct_payloads"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
        F.count_distinct(whole).alias("_distinct_rows"),
    )
    return agg.where(F.col("copies") >= 2).select(
        "message_id", "copies", "distinct_payloads", "first_arrival", "last_arrival",
        (F.col("copies") - F.col("_distinct_rows")).alias("exact_repeats"),
    )


LINE_COUNTS = ["lines", "data_lines", "parsed", P.TOO_FEW_FIELDS, P.BAD_TIMESTAMP, P.BAD_NUMBER, "stale", "unset"]


def delivered_copies(messages: DataFrame, as_of=REPORT_AS_OF) -> DataFrame:
    """Line counts of every distinct copy of a message, counted in the task that reads it.

    A copy is known by its digest from there on: no payload is shuffled.
    """
    copy = ["message_id", "arrival_ts", "digest"]
    lines = F.size(F.filter(F.split("payload", L.LINE_BREAK), lambda line: line != ""))
    rows = messages.select(*copy, "publish_ts", F.lit(1).alias("copies"), F.coalesce(lines, F.lit(0)).alias("lines"))
    status = feed.line_status(messages.select(*copy, "payload"), as_of)
    is_ = lambda *names: F.col("status").isin(*names)
    flags = {
        "data_lines": F.lit(True),
        "parsed": F.col("reason").isNull(),
        **{r: F.col("reason") == r for r in (P.TOO_FEW_FIELDS, P.BAD_TIMESTAMP, P.BAD_NUMBER)},
        "stale": is_(feed.STALE),
        "unset": is_(S.UNSET_SEGMENT_ID_REASON, S.UNSET_SPEED_REASON),
    }
    counted = status.select(*copy, *[F.coalesce(flag, F.lit(False)).cast("int").alias(n) for n, flag in flags.items()])
    both = rows.unionByName(counted, allowMissingColumns=True).groupBy(*copy)
    sums = both.agg(F.min("publish_ts").alias("publish_ts"), F.sum("copies").alias("copies"), *[F.sum(c).alias(c) for c in LINE_COUNTS])
    # Equal copies that arrived together were added up.
    return sums.select(*copy, "publish_ts", "copies", *[F.coalesce(F.expr(f"{c} div copies"), F.lit(0)).alias(c) for c in LINE_COUNTS])


def message_health(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Per message id: copies delivered, and line counts of its first delivered copy.

    Only where different copies arrived first together are payloads compared.
    """
    m = read_table(spark, tables_dir, "feed_messages", spread_out=True).withColumn("digest", F.sha2("payload", 256))
    out = run_dir(spark, "message_health")
    delivered_copies(m, as_of).write.parquet(f"{out}/copies")
    copies = spark.read.parquet(f"{out}/copies")
    together = copies.groupBy("message_id", "arrival_ts").agg(F.count(F.lit(1)).alias("n"))
    first = together.groupBy("message_id").agg(F.min(F.struct("arrival_ts", "n")).alias("first"))
    # Written, so that Spark knows its size when it plans the join with the payloads.
    first.where("first.n > 1").select("message_id", "first.arrival_ts").write.parquet(f"{out}/ties")
    tied = m.join(spark.read.parquet(f"{out}/ties"), ["message_id", "arrival_ts"])
    least = tied.groupBy("message_id").agg(F.min(F.struct(F.col("payload").cast("binary"), "digest"))["digest"].alias("least"))
    order = F.struct("arrival_ts", F.coalesce(F.col("digest") != F.col("least"), F.lit(False)), "digest")
    counted = copies.join(least, "message_id", "left").groupBy("message_id").agg(
        F.sum("copies").alias("copies"), F.min_by(F.struct("publish_ts", *LINE_COUNTS), order).alias("first")
    )
    return counted.select("message_id", "first.publish_ts", "copies", *[F.col(f"first.{c}").alias(c) for c in LINE_COUNTS])


def reject_reason_daily(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Rejected lines (parse failures and sentinel readings) per UTC publish day and reason."""
    status = feed.line_status(feed._messages(spark, tables_dir), as_of)
    rejected = status.where(F.col("status").isin(*REJECT_REASONS))
    return rejected.groupBy(utc_date("publish_ts").alias("day"), F.col("status").alias("reason")).agg(
        F.count(F.lit(1)).alias("rejects")
    )


def snapshot_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC fetch day: files, successes, failures, empty and cut-off bodies."""
    f = read_table(spark, tables_dir, "snapshot_files")
    ok_status = F.col("status").isNotNull() & (F.col("status") == 200)
    return f.groupBy(utc_date("fetched_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(ok_status & (F.col("content") != "")).alias("ok"),
        F.count_if(~ok_status).alias("failed"),
        F.count_if(F.col("content") == "").alias("empty"),
        F.count_if((F.col("content") != "") & ~F.col("content").endswith("\n")).alias("cut"),
    )


# --- the destination table -------------------------------------------------------------

TABLE_VALUE_COLUMNS = [
    "segmentId", "direction", "fromStreet", "lastUpdate", "startLatitude", "endLatitude", "endLongitude",
    "streetHeading", "toStreet", "speed", "traffic", "comments", "startLongitude", "street",
]


def written_table_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of destination rows equal in all but the write time, with their count and times."""
    t = read_table(spark, tables_dir, WRITTEN_SEGMENTS)
    agg = t.groupBy(*TABLE_VALUE_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("processingTime").alias("first_written"),
        F.max("processingTime").alias("last_written"),
    )
    return agg.where(F.col("copies") >= 2)


def feed_archive_reconcile(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Per update day: distinct readings in both the feed and the archive, or only one.

    Both key sets are unioned with a side flag and grouped once, instead of a
    full outer join.
    """
    f = _distinct(spark, tables_dir, as_of).select("segment_id", "last_update", F.lit(1).alias("_f"), F.lit(0).alias("_a"))
    a = archive.kept_readings(spark, tables_dir, as_of).select(
        "segment_id", "last_update", F.lit(0).alias("_f"), F.lit(1).alias("_a")
    )
    keys = f.unionByName(a).groupBy("segment_id", "last_update").agg(F.max("_f").alias("f"), F.max("_a").alias("a"))
    return keys.groupBy(F.to_date("last_update").alias("day")).agg(
        F.count_if((F.col("f") == 1) & (F.col("a") == 1)).alias("in_both"),
        F.count_if((F.col("f") == 1) & (F.col("a") == 0)).alias("feed_only"),
        F.count_if((F.col("f") == 0) & (F.col("a") == 1)).alias("archive_only"),
    )


def speed_series(distinct_readings: DataFrame, minutes: int = 5, max_age_minutes: int = 30) -> DataFrame:
    """Each segment's last known speed at every whole multiple of ``minutes`` past the hour.

    A reading fills the marks from its update up to the next one, at most
    ``max_age_minutes`` long, so a reading yields a few rows and no segment's readings
    meet in one task. One with a negative speed means no data: its marks stay empty.
    ``minutes`` must divide an hour.
    """
    if 60 % minutes:
        raise ValueError("minutes must divide an hour")
    rows = Q.previous_row(distinct_readings, SEGMENT, "last_update", ["last_update"], prefix="next_", reverse=True)
    step, past_hour = minutes * 60, F.minute("last_update") * 60 + F.expr("extract(SECOND FROM last_update)")
    first, last = F.ceil(past_hour / step).cast("int"), F.floor((past_hour + max_age_minutes * 60) / step).cast("int")
    marked = rows.where("speed >= 0").select("*", past_hour.alias("_past"), F.explode(F.when(first <= last, F.sequence(first, last))).alias("_number"))
    after = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (F.col("_number") * step).cast("decimal(18,6)"))
    series = marked.withColumn("mark", hour_of("last_update") + after).where("next_last_update is null or mark < next_last_update")
    return series.select("segment_id", "mark", "speed", (F.col("_number") * step - F.col("_past")).cast("double").alias("age_seconds"))


def regular_speed_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A regular 5-minute speed series per segment, as charts and forecasts need it."""
    return speed_series(_distinct(spark, tables_dir).select("segment_id", "last_update", "speed").checkpoint())


def segment_travel_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes to travel each segment in each hour, from its mean length in miles and speed in miles per hour.

    Standing traffic (speed 0) lengthens the time; readings without data or a
    usable length are left out. There is no time where the mean speed is 0.
    """
    d = _distinct(spark, tables_dir).where((F.col("speed") >= 0) & (F.col("length") > 0) & (F.col("length") < float("inf")))
    hours = d.groupBy("segment_id", hour_of("last_update").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("length").alias("avg_length"), F.avg("speed").alias("avg_speed")
    )
    return hours.withColumn("travel_minutes", F.when(F.col("avg_speed") > 0, 60 * F.col("avg_length") / F.col("avg_speed")))
