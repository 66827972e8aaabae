"""The batch job on made-up lines: what it writes, counts and reads."""

import pytest
from pyspark.sql import functions as F

from roadspeed.plans import feed
from roadspeed.session import shared_dir
from tests.helpers import line, lines_df

AS_OF = "2018-04-15 00:00:00"
#: Made-up lines: two copies of a reading, one of another segment, two broken lines and a stale reading.
LINES = [
    line(), line(), line(segment_id='"2"', speed='"10"'), line(speed='"x"'), "short,line",
    line(segment_id='"3"', speed='"-1"', last_update='"2018-01-01 00:00:00.0"'),
]


def test_lines_are_counted_and_written_apart(spark, scratch):
    counts = feed.run_job_on_lines(lines_df(spark, LINES), f"{scratch}/table", f"{scratch}/rejects", AS_OF)
    assert counts == {"ok": 3, "stale": 1, "refused": 2}
    rows = spark.read.parquet(f"{scratch}/table").select("segmentId", "speed", "traffic")
    assert sorted((r["segmentId"], r["speed"]) for r in rows.collect()) == [(1, 25), (2, 10)]
    refused = spark.read.parquet(f"{scratch}/rejects")
    assert sorted(r["line"] for r in refused.collect()) == sorted(LINES[3:5])


def staged(spark):
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/roadspeed/staged_lines/*")
    return {str(f.getPath()) for f in path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or ()}


def test_the_input_is_read_once_and_nothing_stays_staged(spark, scratch):
    read, before = spark.sparkContext.accumulator(0), staged(spark)

    def counted(rows):
        for batch in rows:
            read.add(batch.num_rows)
            yield batch

    lines = lines_df(spark, LINES)
    feed.run_job_on_lines(lines.mapInArrow(counted, lines.schema), f"{scratch}/table", f"{scratch}/rejects", AS_OF)
    assert read.value == len(LINES)
    assert staged(spark) <= before


@pytest.mark.parametrize("kept", [False, True])
def test_input_without_refused_or_without_any_lines(spark, scratch, kept):
    lines = lines_df(spark, LINES[:3]).where(F.lit(kept))
    counts = feed.run_job_on_lines(lines, f"{scratch}/table", f"{scratch}/rejects", AS_OF)
    assert sum(counts.values()) == 3 * kept
    assert spark.read.parquet(f"{scratch}/table").count() == 2 * kept
    assert spark.read.schema("line string").parquet(f"{scratch}/rejects").count() == 0
