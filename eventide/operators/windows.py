"""Event-time window aggregates: tumbling and sliding, epoch-aligned, half-open [start, end).

Sliding windows are computed from panes: rows are first aggregated per key and slide-sized
pane (one partial/final hash aggregate that shrinks the data), and only the pane results are
fanned out to the ``size / slide`` windows that contain them. The fan-out therefore grows
with the number of (key, pane) groups, not with the number of rows, which is what keeps a
1 h / 5 min window (12 windows per row) cheap at scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS = {"ms": 1_000, "s": 1_000_000, "min": 60_000_000, "h": 3_600_000_000}


def duration_micros(duration: str | int | float) -> int:
    """Parse ``"5 s"``, ``"1 h"``, ``"300 ms"`` or a number of seconds into microseconds."""
    if isinstance(duration, (int, float)):
        return int(round(duration * 1_000_000))
    text = duration.strip().lower()
    units = {
        "milliseconds": "ms", "millisecond": "ms", "ms": "ms",
        "seconds": "s", "second": "s", "sec": "s", "s": "s",
        "minutes": "min", "minute": "min", "min": "min",
        "hours": "h", "hour": "h", "h": "h",
        "days": "d", "day": "d", "d": "d",
    }
    number, _, unit = text.partition(" ")
    unit = units[unit.strip() or "s"]
    if unit == "d":
        return int(float(number) * 86_400_000_000)
    return int(float(number) * MICROS[unit])


def _merge(kind: str, col: Column) -> Column:
    if kind in ("count", "sum"):
        return F.sum(col)
    if kind == "min":
        return F.min(col)
    if kind == "max":
        return F.max(col)
    raise ValueError(f"not a decomposable aggregate: {kind}")


def _partial(kind: str, col: str | None) -> Column:
    if kind == "count":
        return F.count(F.lit(1)) if col is None else F.count(col)
    if kind == "sum":
        return F.sum(col)
    if kind == "min":
        return F.min(col)
    if kind == "max":
        return F.max(col)
    raise ValueError(f"not a decomposable aggregate: {kind}")


def window_aggregate(df: DataFrame, keys: Sequence[str], time_col: str,
                     size: str | int, slide: str | int | None,
                     aggs: Sequence[tuple[str, str, str | None]]) -> DataFrame:
    """Aggregate rows per key and window.

    ``aggs`` lists ``(output, kind, column)`` with kind ``count`` (column None counts rows),
    ``sum``, ``min`` or ``max``. The result has the keys, ``window_start``, ``window_end``
    and one column per aggregate; windows without rows produce nothing.

    A tumbling window (``slide`` None or equal to ``size``) is a single grouping. A sliding
    window aggregates per pane first and merges panes into windows; ``size`` must be a
    whole multiple of ``slide``.
    """
    size_us = duration_micros(size)
    slide_us = duration_micros(slide) if slide is not None else size_us
    if size_us % slide_us:
        raise ValueError("window size must be a whole multiple of the slide")
    fan_out = size_us // slide_us
    pane = F.floor(F.unix_micros(F.col(time_col)) / F.lit(slide_us)).cast("bigint")
    keyed = df.select(*keys, pane.alias("_pane"), *{c for _, _, c in aggs if c})
    panes = keyed.groupBy(*keys, "_pane").agg(
        *[_partial(kind, col).alias(name) for name, kind, col in aggs])
    if fan_out == 1:
        windows = panes.withColumn("_end", (F.col("_pane") + 1) * F.lit(slide_us))
    else:
        offsets = F.sequence(F.lit(1), F.lit(fan_out)).cast("array<bigint>")
        windows = (
            panes.select("*", F.explode(offsets).alias("_i"))
            .withColumn("_end", (F.col("_pane") + F.col("_i")) * F.lit(slide_us))
            .groupBy(*keys, "_end")
            .agg(*[_merge(kind, F.col(name)).alias(name) for name, kind, _ in aggs])
        )
    return windows.select(
        *keys,
        F.timestamp_micros(F.col("_end") - F.lit(size_us)).alias("window_start"),
        F.timestamp_micros(F.col("_end")).alias("window_end"),
        *[F.col(name) for name, _, _ in aggs],
    )


def window_end_of(time_col: str, size: str | int) -> Column:
    """End of the tumbling window holding ``time_col`` (epoch-aligned)."""
    size_us = duration_micros(size)
    pane = F.floor(F.unix_micros(F.col(time_col)) / F.lit(size_us)).cast("bigint")
    return F.timestamp_micros((pane + 1) * F.lit(size_us))


def window_apply(df: DataFrame, keys: Sequence[str], time_col: str, size: str | int,
                 fn, schema: str) -> DataFrame:
    """Run ``fn(pandas.DataFrame) -> pandas.DataFrame`` on all rows of each key and tumbling
    window, for whole-window logic no built-in aggregate expresses.

    ``fn`` receives the window's rows with ``window_end`` added. Prefer
    :func:`window_aggregate` when the result is an aggregate: this path moves every row of a
    window to one Python worker.
    """
    with_end = df.withColumn("window_end", window_end_of(time_col, size))
    return with_end.groupBy(*keys, "window_end").applyInPandas(fn, schema)
