"""roadspeed: road-segment speed feed processing on Apache Spark.

Turns raw CSV snapshots of road-segment speed readings into a clean,
append-only segment table, in batch or with Structured Streaming, and runs
reports over the result. Every step is a ``DataFrame -> DataFrame`` function
built from Spark's own expressions, so Catalyst plans the whole job.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
