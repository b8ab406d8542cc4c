"""Running values along arrival order that stay parallel at any scale.

Many event jobs need, for every row, something about the rows that arrived before it: the
highest event time seen (a watermark), a sensor's previous reading, the last gate command.
Written as one window ordered over the whole table (or over one hot key), Spark runs that
in a single task. Here the order is cut into buckets of roughly equal row counts:

1. bucket boundaries are approximate quantiles of the arrival time (one cheap aggregate over
   a single column, a bounded list of numbers brought to the driver);
2. the running value is computed inside each (key, bucket) partition with a window;
3. one summary row per (key, bucket) gets its own running value across buckets;
4. that summary joins back and combines with the in-bucket value.

A key that holds a third of all rows is therefore spread over many buckets and tasks. Rows
with equal arrival times always share a bucket, so bucket order agrees with row order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"

# Target rows per bucket; a bucket is one in-memory window partition per key.
ROWS_PER_BUCKET = 2_000_000
# The same for a value that runs over all keys, where one task takes whole buckets.
ROWS_PER_SHARED_BUCKET = 150_000
# Quantile grids: a coarse one read in the same pass as the row count, and a fine one read
# in a second pass only when the data needs more buckets than the coarse grid offers. The
# fine grid bounds the number of buckets, and so the per-bucket summary that is broadcast.
COARSE_GRID = 1_024
FINE_GRID = 65_536


def _quantiles(df: DataFrame, grid: int, accuracy: int, with_count: bool):
    probs = [i / grid for i in range(1, grid)]
    aggs = [F.percentile_approx("_t", probs, accuracy).alias("q")]
    if with_count:
        aggs.append(F.count("_t").alias("n"))
    return df.agg(*aggs).first()


def add_time_buckets(df: DataFrame, time_col: str, rows_per_bucket: int = ROWS_PER_BUCKET,
                     min_buckets: int | None = None,
                     boundary_source: DataFrame | None = None,
                     deal_out: bool = False) -> DataFrame:
    """Add ``_bucket`` (int, ascending with ``time_col``) from quantiles of ``time_col``.

    One aggregate reads the time column once for the row count and a coarse quantile grid.
    The bucket count follows from the row count (at least ``min_buckets``, default the
    shuffle partition count); when it exceeds the coarse grid, a second pass reads a finer
    grid. Every k-th grid point becomes a cut point.

    ``boundary_source`` (any frame with the same time column, such as the raw table before
    parsing) may supply the cut points instead of ``df``: buckets only need to be roughly
    balanced, and reading one raw column is cheaper than recomputing ``df``.

    With ``deal_out``, the buckets are dealt in turn to one task for each ``rows_per_bucket``
    rows. Hashing them would put several into one task, and so would adaptive execution, which
    merges partitions by their compressed size.
    """
    spark = df.sparkSession
    micros = F.unix_micros(F.col(time_col))
    if min_buckets is None:
        min_buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    times = (boundary_source if boundary_source is not None else df).select(micros.alias("_t"))
    row = _quantiles(times, COARSE_GRID, 10_000, with_count=True)
    n_rows, grid, points = row["n"], COARSE_GRID, row["q"]
    n_buckets = max(1, min(max(min_buckets, math.ceil(n_rows / rows_per_bucket)), n_rows or 1))
    if n_buckets > COARSE_GRID:
        n_buckets = min(n_buckets, FINE_GRID)
        grid, points = FINE_GRID, _quantiles(times, FINE_GRID, 4 * FINE_GRID, False)["q"]
    n_buckets = min(n_buckets, grid)
    if n_buckets == 1 or not points:
        return df.withColumn(BUCKET, F.lit(0))
    step = grid / n_buckets
    cuts = sorted({float(points[round(i * step) - 1]) for i in range(1, n_buckets)})
    bucketed = _bucketize(df.withColumn("_bucket_us", micros.cast("double")), "_bucket_us",
                          cuts).drop("_bucket_us")
    tasks = min(math.ceil(n_rows / rows_per_bucket), n_buckets)
    return bucketed.repartitionById(tasks, F.col(BUCKET)) if deal_out and tasks > 1 else bucketed


def _bucketize(df: DataFrame, col: str, cuts: list[float]) -> DataFrame:
    """Bucket index = number of ``cuts`` <= value, by binary search in the JVM."""
    from pyspark.ml.feature import Bucketizer

    splits = [-math.inf, *cuts, math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol=col, outputCol="_bucket_d",
                            handleInvalid="keep")
    return bucketizer.transform(df).withColumn(BUCKET, F.col("_bucket_d").cast("int")).drop(
        "_bucket_d")


def _within(kind: str, value: Column, w: Window) -> Column:
    if kind == "max":
        return F.max(value).over(w)
    if kind == "min":
        return F.min(value).over(w)
    if kind == "sum":
        return F.sum(value).over(w)
    if kind == "last":
        return F.last(value, ignorenulls=True).over(w)
    raise ValueError(kind)


def _summary(kind: str, value: Column, order_cols: Sequence[str]) -> Column:
    if kind == "max":
        return F.max(value)
    if kind == "min":
        return F.min(value)
    if kind == "sum":
        return F.sum(value)
    if kind == "last":
        return F.max_by(value, F.when(value.isNotNull(), F.struct(*order_cols)))
    raise ValueError(kind)


def _combine(kind: str, inside: Column, before: Column) -> Column:
    if kind == "max":
        return F.greatest(inside, before)
    if kind == "min":
        return F.least(inside, before)
    if kind == "sum":
        return F.coalesce(inside, F.lit(0)) + F.coalesce(before, F.lit(0))
    if kind == "last":
        return F.coalesce(inside, before)
    raise ValueError(kind)


def running(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value: str,
            kind: str, out: str, inclusive: bool = False) -> DataFrame:
    """Add ``out``: the ``kind`` (max, min, sum, last non-null) of ``value`` over the rows of
    the same key that come before this row in ``order_cols`` (and the row itself when
    ``inclusive``). ``df`` must carry ``_bucket`` from :func:`add_time_buckets` computed on
    the first order column. Null when no earlier row has a value (``sum`` gives 0).
    """
    keys = list(keys)
    part = keys + [BUCKET]
    upper = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, upper)
    inside = _within(kind, F.col(value), w)

    # The summary reads the windowed frame, so both branches share one shuffle of the rows.
    windowed = df.withColumn("_inside", inside)
    summary = windowed.groupBy(*part).agg(_summary(kind, F.col(value), order_cols).alias("_b"))
    before_w = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select(*part, _within(kind, F.col("_b"), before_w).alias("_before"))
    if not keys:
        # One row per bucket, at most FINE_GRID rows: safe to broadcast.
        prefix = F.broadcast(prefix)
    joined = windowed.join(prefix, on=part, how="left")
    return joined.withColumn(out, _combine(kind, F.col("_inside"), F.col("_before"))).drop(
        "_inside", "_before")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Each running value reads its input twice (in-bucket window and per-bucket summary), so
    chaining several re-computes everything upstream; a checkpoint between them bounds the
    work to one computation of the input. The copy is reliable: a lost executor re-reads
    it instead of recomputing the lineage.
    """
    from eventide.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def global_prior_max(df: DataFrame, time_col: str, order_cols: Sequence[str], value: str,
                     out: str = "prior_max", inclusive: bool = False,
                     rows_per_bucket: int = ROWS_PER_SHARED_BUCKET,
                     boundary_source: DataFrame | None = None,
                     keep_bucket: bool = False) -> DataFrame:
    """Highest ``value`` among all rows (any key) that arrived before each row.

    This is the watermark clock of the event-time jobs: one clock for all keys, advanced
    after every row in arrival order. With ``keep_bucket`` the rows keep ``_bucket``: each
    bucket is in one task, so grouping by it and other columns needs no further shuffle.
    """
    bucketed = add_time_buckets(df, time_col, rows_per_bucket,
                                boundary_source=boundary_source, deal_out=True)
    clocked = running(bucketed, [], order_cols, value, "max", out, inclusive)
    return clocked if keep_bucket else clocked.drop(BUCKET)
