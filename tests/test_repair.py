"""Recovery of rejected lines, on lines made up here."""

from datetime import datetime

import pytest

from roadspeed.operators import parse as P
from roadspeed.plans import repair

from tests.helpers import HEADER, line, lines_df, messages, one

AS_OF = "2018-04-15 00:00:00"


@pytest.mark.parametrize(
    "changes, want",
    [
        ({"street": '"5th, North"'}, {"street": "5th, North"}),
        ({"street": ' " a ""b"", c " '}, {"street": "a b, c"}),
        ({"street": ""}, {"street": ""}),
        ({"comments": ""}, {"comments": ""}),
        ({"street": 'un"quoted'}, {"street": "unquoted"}),
        ({"speed": "25.00", "segment_id": '"7.0"'}, {"speed": 25, "segment_id": 7}),
        ({"last_update": '"2018-04-14 19:50:19"'}, {"last_update": datetime(2018, 4, 14, 19, 50, 19)}),
        ({"last_update": "2018-04-14 19:50:19.987654321"}, {"last_update": datetime(2018, 4, 14, 19, 50, 19)}),
        ({"comments": '"' + "long, " * 20_000 + '"'}, {"street": "Main"}),
    ],
)
def test_mended_lines(spark, changes, want):
    row = one(repair.reread(lines_df(spark, [line(**changes)])))
    assert row["reason"] is None and {c: row[c] for c in want} == want


@pytest.mark.parametrize(
    "changes, reason",
    [
        ({"street": '"open'}, P.TOO_FEW_FIELDS),
        ({"comments": '"open, ""'}, P.TOO_FEW_FIELDS),
        ({"street": '"closed" text'}, P.TOO_FEW_FIELDS),
        ({"speed": "25.5"}, P.BAD_NUMBER),
        ({"last_update": "2018-02-30 19:50:19"}, P.BAD_TIMESTAMP),
        ({"last_update": "2018-04-14 19:50:19."}, P.BAD_TIMESTAMP),
    ],
)
def test_lines_that_stay_rejected(spark, changes, reason):
    assert one(repair.reread(lines_df(spark, [line(**changes)])))["reason"] == reason


def test_only_lost_readings_are_appended(spark, scratch):
    comma = {"comments": '"a, b"'}
    texts = [
        line(), line(**comma),  # the feed has this reading
        line(**comma, segment_id='"2"', speed="11"), line(**comma, segment_id='"2"', speed="12"),
        line(**comma, segment_id='"0"'), line(**comma, segment_id='"3"', speed="-2"), "hopeless",
    ]
    repair.run_repair(messages(spark, ["\n".join([HEADER, *texts])]), f"{scratch}/table", f"{scratch}/rejects", AS_OF)
    row = one(spark.read.parquet(f"{scratch}/table"))
    assert (row["segmentId"], row["speed"], row["traffic"], row["comments"]) == (2, 11, "medium", "a, b")
    assert one(spark.read.parquet(f"{scratch}/rejects"))["line"] == "hopeless"
