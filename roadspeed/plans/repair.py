"""Recovery of readings from rejected lines: quotes honoured, common slips mended.

The feed's own rules split a line at every comma, so a comma inside quotes
shifts all later fields and the line is rejected. Such lines are read again
here, by expressions that stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadspeed.functions import UPDATE_TIME_PATTERN, strip_blanks, truncate_to_second
from roadspeed.operators import parse as P
from roadspeed.operators import segments as S
from roadspeed.operators import windows as W
from roadspeed.plans import feed
from roadspeed.session import run_dir
from roadspeed.sinks.tables import append_table, read_back

REPORT_AS_OF = feed.REPORT_AS_OF

# A comma and the field after it. A quoted field ends at the next quote that isn't
# doubled, with blanks allowed around it; any other ends at the next comma. Nothing is
# ever tried twice, so long comments and unclosed quotes cost no more than their length.
_BLANKS = r"[\x00-\x20]*+"
_QUOTED = rf'{_BLANKS}"[^"]*+(?:""[^"]*+)*+"{_BLANKS}'
QUOTED_FIELD = rf'\G,({_QUOTED}|(?!{_BLANKS}")[^,]*+)(?=,|\z)'


def _unquoted(field: Column) -> Column:
    """A field without its outer quotes, then without outer blanks, then without any quote."""
    text = strip_blanks(field)
    inner = F.when(text.startswith('"'), F.substring(text, F.lit(2), F.char_length(text) - 2)).otherwise(text)
    return F.replace(strip_blanks(inner), F.lit('"'), F.lit(""))


def reread(lines: DataFrame) -> DataFrame:
    """Parse lines with quotes honoured; the result is that of :func:`roadspeed.operators.parse.parse_lines`.

    Ids and speeds may end in ``.0`` or more zeros. Update times may have any
    fraction or none, and are cut to the second. A line with an unclosed quote, or
    with text between a closing quote and the comma, has too few fields.
    """
    found = lines.withColumn("_pieces", F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(QUOTED_FIELD), F.lit(1)))
    read = F.aggregate("_pieces", F.lit(0), lambda n, f: n + F.char_length(f) + 1)
    count = F.when(read == F.char_length("line") + 1, F.size("_pieces")).otherwise(0).cast("int")
    texts = {name: _unquoted(F.get(F.col("_pieces"), i)) for i, name in enumerate(P.FIELDS)}
    for name in P.INT_FIELDS:
        texts[name] = F.regexp_replace(texts[name], r"\.0+\z", "")
    second = F.concat(F.substring(texts["last_update"], 1, 19), F.lit(".0"))
    texts["last_update"] = F.when(texts["last_update"].rlike(r"^.{19}(\.[0-9]+)?\z") & second.rlike(UPDATE_TIME_PATTERN), second).otherwise("")
    columns = [c.alias(f"_f{i}") for i, c in enumerate(texts.values())]
    return P.typed_fields(P.computed_once(found, lines.columns, [count.alias("field_count"), *columns]), lines.columns)


def lost_readings(recovered: DataFrame, known: DataFrame) -> DataFrame:
    """The first recovered reading of each segment and update second that ``known`` readings lack."""
    second = truncate_to_second("last_update").alias("last_update")
    keys = known.select("segment_id", second).distinct()
    return W.distinct_by(recovered, W.READING_KEY, W.FIRST_PUBLISHED).join(keys, W.READING_KEY, "left_anti")


def run_repair(messages: DataFrame, table: str, rejects: str, as_of=REPORT_AS_OF) -> None:
    """Append the readings that the messages' rejected lines hold and the feed otherwise lost.

    Lines that still fail go to ``rejects`` with the reason they were first rejected for.
    """
    rejected = P.rejects(feed.parsed(messages)).withColumnRenamed("reason", "first_reason")
    # Few lines are rejected; they are kept so that the feed is not parsed again for each output.
    again = reread(rejected.select(*feed.MESSAGE_COLUMNS, "line", "first_reason")).checkpoint()
    failed = again.where("reason is not null")
    failed.select(*feed.MESSAGE_COLUMNS, "line", F.col("first_reason").alias("reason")).write.mode("append").parquet(rejects)
    recovered = S.check_sentinels(S.drop_stale(P.readings(again), as_of))[0]
    append_table(S.to_segment_table(lost_readings(recovered, feed.valid(messages, as_of))), table, feed.SEGMENT_SCHEMA)


def repair_rejected_lines(spark: SparkSession, tables_dir: str, as_of=REPORT_AS_OF) -> DataFrame:
    """Readings recovered from the feed's rejected lines, as appended to the segment table."""
    out = run_dir(spark, "repair")
    run_repair(feed._messages(spark, tables_dir), f"{out}/segment_readings", f"{out}/rejects", as_of)
    return read_back(spark, f"{out}/segment_readings")
