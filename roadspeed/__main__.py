"""Command line: run the segment job, the backfill, the live stream, the feeder or a report.

    python -m roadspeed batch    --messages PATH --table PATH --rejects PATH [--as-of TIME]
    python -m roadspeed backfill --lines GLOB    --table PATH --rejects PATH [--as-of TIME]
    python -m roadspeed live     --topic PATH|NAME --table PATH --rejects PATH --checkpoint PATH
                                 [--kafka SERVERS] [--every "30 seconds"] [--as-of TIME]
    python -m roadspeed feeder   --landed PATH --topic PATH --checkpoint PATH
    python -m roadspeed report   NAME --tables DIR --out PATH

``--as-of`` is the staleness clock (default: now). ``live`` runs until stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from roadspeed.plans import archive, feed, models, reports
from roadspeed.sources.messages import read_lines
from roadspeed.streaming import live

REPORTS = {
    **{name: getattr(reports, name) for name in [
        "congestion_counts_by_hour", "hourly_speed_profile", "top_congested_segments", "heavy_grid_hourly",
        "daily_class_rollup", "rush_hour_slowdown", "speed_anomalies", "class_transitions", "segment_update_gaps",
        "congestion_episodes", "segment_attribute_history", "dead_sensor_report", "segment_daily_availability",
        "message_health", "reject_reason_daily", "duplicate_delivery_report", "message_lateness",
        "delivery_delay_daily", "snapshot_fetch_health", "written_table_duplicates", "feed_archive_reconcile",
        "speed_quantiles_approx", "distinct_segments_approx", "frequent_segments_approx", "stuck_sensor_report",
    ]},
    **{name: getattr(models, name) for name in [
        "street_network_components", "segment_speed_clusters", "speed_class_forecast", "reading_anomaly_model",
    ]},
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadspeed")
    sub = parser.add_subparsers(dest="command", required=True)

    batch = sub.add_parser("batch", help="snapshot messages (Parquet) to the segment table")
    batch.add_argument("--messages", required=True)
    backfill = sub.add_parser("backfill", help="archived snapshot text files to the segment table")
    backfill.add_argument("--lines", required=True)
    for p in (batch, backfill):
        p.add_argument("--table", required=True)
        p.add_argument("--rejects", required=True)
        p.add_argument("--as-of", default=None)

    stream = sub.add_parser("live", help="the live job: topic to the segment table and reject table")
    stream.add_argument("--topic", required=True)
    stream.add_argument("--table", required=True)
    stream.add_argument("--rejects", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--kafka", default=None)
    stream.add_argument("--every", default="30 seconds")
    stream.add_argument("--as-of", default=None)

    feeder = sub.add_parser("feeder", help="publish landed snapshot records to the topic folder")
    feeder.add_argument("--landed", required=True)
    feeder.add_argument("--topic", required=True)
    feeder.add_argument("--checkpoint", required=True)
    feeder.add_argument("--text", action="store_true", help="the landed files are the downloaded text itself")

    report = sub.add_parser("report", help="run one report over a folder of the feed's tables")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--tables", required=True)
    report.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"roadspeed-{args.command}").getOrCreate()

    if args.command == "batch":
        feed.run_segment_job(spark.read.parquet(args.messages), args.table, args.rejects, args.as_of)
    elif args.command == "backfill":
        lines = archive.archive_data_lines(read_lines(spark, args.lines))
        feed.run_job_on_lines(lines, args.table, args.rejects, args.as_of)
    elif args.command == "live":
        trigger = {"processingTime": args.every}
        live.start_segment_stream(
            spark, args.topic, args.table, f"{args.checkpoint}/table", args.as_of, trigger, kafka_servers=args.kafka
        )
        live.start_reject_stream(
            spark, args.topic, args.rejects, f"{args.checkpoint}/rejects", args.as_of, trigger, kafka_servers=args.kafka
        )
        # Either stream's end or failure ends the command, so neither is lost unnoticed.
        spark.streams.awaitAnyTermination()
    elif args.command == "feeder":
        live.start_snapshot_feeder(spark, args.landed, args.topic, args.checkpoint, text=args.text).awaitTermination()
    elif args.command == "report":
        REPORTS[args.name](spark, args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()
