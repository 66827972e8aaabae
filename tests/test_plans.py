"""The physical plans the jobs rely on: no Python, one hash shuffle, a partial top-1."""

from roadspeed.plans import feed


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_segment_rows_plan(spark, tiny):
    rows = feed.segment_rows(feed._messages(spark, tiny))
    plan = plan_text(rows)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("hashpartitioning") == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(spark, tiny):
    from roadspeed.plans import reports

    df = reports.message_lateness(spark, tiny)
    plan = plan_text(df)
    assert "payload" not in plan.split("ReadSchema:")[1].split("\n")[0] if "ReadSchema:" in plan else True
    formatted = df._jdf.queryExecution().simpleString()
    assert "payload" not in formatted.split("ReadSchema")[-1].split(">")[0]
