"""Early-firing windows: running counts at every tick inside a window, then a final count.

For each key and tumbling window, ticks fall on every multiple of ``tick`` from the first
one strictly after the window's earliest row up to the window end; each tick reports the
rows with time < tick, and the end reports all rows as final. Ticks are emitted even when
no row arrived since the previous tick.

Rows are first counted per key, window and tick slot (a partial/final aggregate that shrinks
the data), then the slots of one window (at most size / tick of them) are folded into the
tick rows, so the fan-out grows with windows, not with rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.windows import duration_micros


def early_firing_counts(rows: DataFrame, key: str, time_col: str, size: str = "10 seconds",
                        tick: str = "1 second") -> DataFrame:
    """Columns: key, window_end, tick, reading_count, is_final."""
    size_us, tick_us = duration_micros(size), duration_micros(tick)
    if size_us % tick_us:
        raise ValueError("the window size must be a whole multiple of the tick")
    n_slots = size_us // tick_us
    t_us = F.unix_micros(F.col(time_col))
    start_us = F.floor(t_us / F.lit(size_us)).cast("bigint") * F.lit(size_us)
    slots = (rows.select(key, start_us.alias("_start"),
                         F.floor((t_us - start_us) / F.lit(tick_us)).cast("int").alias("_slot"))
             .groupBy(key, "_start", "_slot").agg(F.count(F.lit(1)).alias("_n")))
    windows = slots.groupBy(key, "_start").agg(
        F.min("_slot").alias("_first"),
        F.collect_list(F.struct("_slot", "_n")).alias("_slots"))
    ticks = windows.select(key, "_start", "_slots",
                           F.explode(F.sequence(F.col("_first") + 1, F.lit(n_slots))).alias("_k"))
    counted = F.aggregate(F.filter("_slots", lambda s: s["_slot"] < F.col("_k")),
                          F.lit(0).cast("bigint"), lambda acc, s: acc + s["_n"])
    return ticks.select(
        key,
        F.timestamp_micros(F.col("_start") + F.lit(size_us)).alias("window_end"),
        F.timestamp_micros(F.col("_start") + F.col("_k").cast("bigint") * F.lit(tick_us))
        .alias("tick"),
        counted.alias("reading_count"),
        (F.col("_k") == n_slots).alias("is_final"),
    )
