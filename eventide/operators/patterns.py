"""Fixed-length event sequences: N consecutive events of a key that all satisfy a step
predicate, the last within a time bound of the first.

``next`` contiguity means adjacent among all of the key's events, so non-matching events
break a sequence. Matches overlap: four matching events in a row give two matches of three.

Scale: a key's events are cut into time buckets of width ``bucket`` (at least the time
bound). Events in the first ``within`` of a bucket are also copied into the previous bucket,
so every match starting in a bucket, and every event between its steps, is present in that
bucket's partition. Matches are then found with ``lead`` inside (key, bucket) partitions,
and only events native to the bucket may start one. A key with a large share of all events
is spread over its buckets instead of one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.windows import duration_micros


def consecutive_matches(events: DataFrame, key: str, time_col: str, tiebreak: str,
                        step: Column, n: int = 3, within: str = "10 seconds",
                        carry: Sequence[str] = (), bucket: str = "2 minutes") -> DataFrame:
    """One row per match: key, then for step i (1-based) ``{c}_{i}`` for each carried
    column plus ``time_i`` and ``id_i`` (the tiebreak column). ``step`` is a Boolean column
    every event of the match must satisfy (null counts as false); the bound is strict:
    ``time_n - time_1 < within``."""
    within_us = duration_micros(within)
    width_us = max(duration_micros(bucket), within_us)
    t_us = F.unix_micros(F.col(time_col))
    base = events.select(key, F.col(time_col).alias("_time"), F.col(tiebreak).alias("_id"),
                         F.coalesce(step, F.lit(False)).alias("_ok"), *carry,
                         F.floor(t_us / F.lit(width_us)).cast("bigint").alias("_b"),
                         t_us.alias("_us"))
    native = base.withColumn("_native", F.lit(True))
    copies = (base.where(F.col("_us") - F.col("_b") * F.lit(width_us) < F.lit(within_us))
              .withColumn("_b", F.col("_b") - 1).withColumn("_native", F.lit(False)))
    w = Window.partitionBy(key, "_b").orderBy("_us", "_id")

    def nxt(c: str, i: int) -> Column:
        return F.lead(c, i).over(w)

    cols = [key, "_native", "_ok", "_us"]
    steps = []
    for i in range(1, n):
        steps += [nxt("_ok", i).alias(f"_ok_{i + 1}"), nxt("_us", i).alias(f"_us_{i + 1}"),
                  nxt("_time", i).alias(f"time_{i + 1}"), nxt("_id", i).alias(f"id_{i + 1}")]
        steps += [nxt(c, i).alias(f"{c}_{i + 1}") for c in carry]
    laid = native.unionByName(copies).select(
        *cols, F.col("_time").alias("time_1"), F.col("_id").alias("id_1"),
        *[F.col(c).alias(f"{c}_1") for c in carry], *steps)
    cond = F.col("_native") & F.col("_ok")
    for i in range(2, n + 1):
        cond = cond & F.coalesce(F.col(f"_ok_{i}"), F.lit(False))
    cond = cond & (F.col(f"_us_{n}") - F.col("_us") < F.lit(within_us))
    out = [key] + [f"time_{i}" for i in range(1, n + 1)] + [f"id_{i}" for i in range(1, n + 1)]
    out += [f"{c}_{i}" for c in carry for i in range(1, n + 1)]
    return laid.where(cond).select(*out)
