"""Exact nearest-rank quantiles per group without gathering any group whole.

The nearest-rank ``q``-quantile of ``n`` values is the least value with at
least ``ceil(q * n)`` values at or below it. A mergeable sketch
(``percentile_approx``, rank error at most ``n / accuracy``) brackets the
answer between two data values; an exact partial aggregate counts the values
below the bracket; only the values inside the bracket (a few per ten thousand)
are grouped by value and ranked to find the exact answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank(df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float], accuracy: int = 10_000):
    """One row per group: ``keys``, ``n`` and ``q<i>`` for each quantile in ``qs``, exact."""
    keys = list(keys)
    margin = 2.0 / accuracy
    probes = []
    for q in qs:
        probes += [max(0.0, q - margin), min(1.0, q + margin)]
    sketch = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, probes, accuracy).alias("_b")
    )
    per_q = sketch.select(
        *keys,
        "n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("qi"),
                        F.col("_b")[2 * i].alias("lo"),
                        F.col("_b")[2 * i + 1].alias("hi"),
                        F.ceil(F.lit(q) * F.col("n")).cast("long").alias("rank"),
                    )
                    for i, q in enumerate(qs)
                ]
            )
        ).alias("_q"),
    ).select(*keys, "n", "_q.*")
    joined = df.select(*keys, value).join(per_q, keys)
    below = joined.groupBy(*keys, "qi").agg(F.count_if(F.col(value) < F.col("lo")).alias("below"))
    inside = (
        joined.where((F.col(value) >= F.col("lo")) & (F.col(value) <= F.col("hi")))
        .groupBy(*keys, "qi", value)
        .agg(F.count(F.lit(1)).alias("c"))
    )
    w = Window.partitionBy(*keys, "qi").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        inside.join(below, [*keys, "qi"])
        .join(per_q.select(*keys, "qi", "rank"), [*keys, "qi"])
        .withColumn("_cum", F.col("below") + F.sum("c").over(w))
    )
    answers = ranked.where(F.col("_cum") >= F.col("rank")).groupBy(*keys, "qi").agg(F.min(value).alias("answer"))
    wide = answers.groupBy(*keys).pivot("qi", list(range(len(qs)))).agg(F.first("answer"))
    counts = sketch.select(*keys, "n")
    return counts.join(wide, keys, "left").select(
        *keys, "n", *[F.col(str(i)).alias(f"q{i}") for i in range(len(qs))]
    )
