"""The command line runs the batch job and a report into the paths it is given."""

import pytest

from roadspeed.__main__ import main


def test_batch_and_report(spark, tiny, scratch):
    main(["batch", "--messages", f"{tiny}/feed_messages.parquet", "--table", f"{scratch}/table",
          "--rejects", f"{scratch}/rejects", "--as-of", "2026-03-09 00:00:00"])
    assert spark.read.parquet(f"{scratch}/table").count() > 0
    main(["report", "dead_sensor_report", "--tables", tiny, "--out", f"{scratch}/dead"])
    assert spark.read.parquet(f"{scratch}/dead").columns == ["segment_id", "last_update", "street", "seen"]


def test_report_refuses_an_existing_output(spark, tiny, scratch):
    main(["report", "message_lateness", "--tables", tiny, "--out", f"{scratch}/late"])
    with pytest.raises(Exception):
        main(["report", "message_lateness", "--tables", tiny, "--out", f"{scratch}/late"])
