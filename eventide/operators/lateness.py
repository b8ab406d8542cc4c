"""Watermarks, late rows and window firings over a table replayed in arrival order.

The stream jobs keep one event-time clock for all keys: the highest event time among rows
that arrived earlier, minus a delay. On a table this clock is ``prior_max`` from
:mod:`eventide.operators.ordering`, advanced after every row, so results are deterministic
and do not depend on how a stream would have cut the input into batches.

With delay ``d`` the watermark a row meets is ``W = prior_max - d``. A window ending at
``E`` (exclusive) has closed when ``W >= E - 1 ms``, that is ``prior_max >= E + d - 1 ms``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.ordering import global_prior_max
from eventide.operators.windows import duration_micros, window_end_of

PRIOR = "prior_max"


def with_clock(records: DataFrame, arrival: Sequence[str], time_col: str = "ts",
               raw: DataFrame | None = None, keep_bucket: bool = False) -> DataFrame:
    """Add ``prior_max``: the highest ``time_col`` among rows that arrived before each row.

    ``arrival`` is the arrival order, e.g. ``("received_at", "line_no")``. ``raw``, the
    unparsed input with the same arrival column, lets the bucket boundaries be read from
    that single column instead of from the parsed records. ``keep_bucket`` keeps the clock's
    time buckets, as in :func:`global_prior_max`.
    """
    with_us = records.withColumn("_t_us", F.unix_micros(F.col(time_col)))
    clocked = global_prior_max(with_us, arrival[0], list(arrival), "_t_us", out="_prior_us",
                               boundary_source=raw, keep_bucket=keep_bucket)
    return clocked.withColumn(PRIOR, F.timestamp_micros("_prior_us")).drop("_t_us", "_prior_us")


def watermark_column(delay: str | int) -> F.Column:
    """The watermark a row met: ``prior_max - delay`` (null before the first row)."""
    return F.timestamp_micros(F.unix_micros(F.col(PRIOR)) - F.lit(duration_micros(delay)))


def late_flag(time_col: str = "ts") -> F.Column:
    """A row is late when its time is below the highest earlier time (ascending watermark)."""
    return F.coalesce(F.col(time_col) < F.col(PRIOR), F.lit(False))


def window_closed_flag(size: str | int, delay: str | int, lateness: str | int = 0,
                       time_col: str = "ts") -> F.Column:
    """True when the row's tumbling window had closed (plus ``lateness``) on arrival.

    Closed means ``prior_max - delay >= end - 1 ms + lateness``.
    """
    end_us = F.unix_micros(window_end_of(time_col, size))
    bound = end_us + F.lit(duration_micros(delay) + duration_micros(lateness) - 1_000)
    return F.coalesce(F.unix_micros(F.col(PRIOR)) >= bound, F.lit(False))


def windowed_counts(rows: DataFrame, keys: Sequence[str], size: str | int,
                    time_col: str = "ts", out: str = "row_count") -> DataFrame:
    """Rows per key and tumbling window: keys, window_end, ``out``."""
    return (rows.withColumn("window_end", window_end_of(time_col, size))
            .groupBy(*keys, "window_end").agg(F.count(F.lit(1)).alias(out)))


def lateness_firings(clocked: DataFrame, key: str, size: str | int, delay: str | int,
                     lateness: str | int, arrival: Sequence[str],
                     time_col: str = "ts") -> DataFrame:
    """Firings of tumbling windows that accept late rows for ``lateness`` after closing.

    A row is on time while its window is open, late (accepted, fires again at once) while
    the window is closed but within the lateness, and dropped after that. The first firing
    of a window carries all its on-time rows; every late row adds one firing with the
    running count. A window that only ever gets late rows fires first with its first late
    row. Columns: key, window_end, firing, row_count, is_update.
    """
    staged = (clocked
              .withColumn("window_end", window_end_of(time_col, size))
              .withColumn("_closed", window_closed_flag(size, delay, 0, time_col))
              .withColumn("_dropped", window_closed_flag(size, delay, lateness, time_col))
              .where(~F.col("_dropped")))
    on_time = (staged.where(~F.col("_closed"))
               .groupBy(key, "window_end").agg(F.count(F.lit(1)).alias("_on_time")))
    late = staged.where(F.col("_closed")).select(key, "window_end", *arrival)
    base = on_time.select(key, "window_end", F.col("_on_time"))

    late_ranked = (late.join(base, [key, "window_end"], "left")
                   .withColumn("_on_time", F.coalesce("_on_time", F.lit(0)))
                   .withColumn("_late_rank", F.row_number().over(
                       Window.partitionBy(key, "window_end").orderBy(*arrival)))
                   .select(key, "window_end",
                           (F.when(F.col("_on_time") > 0, 1).otherwise(0)
                            + F.col("_late_rank")).cast("int").alias("firing"),
                           (F.col("_on_time") + F.col("_late_rank")).cast("bigint")
                           .alias("row_count")))
    first = base.select(key, "window_end", F.lit(1).cast("int").alias("firing"),
                        F.col("_on_time").cast("bigint").alias("row_count"))
    return (first.unionByName(late_ranked)
            .withColumn("is_update", F.col("firing") > 1))
