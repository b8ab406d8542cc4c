"""Continuous key/time jobs: window counts with late lines diverted, and window firings
with allowed lateness.

Both carry the event-time clock (highest valid time so far) and the open windows between
micro-batches in an :class:`~eventide.streaming.state.EpochStore`. Inside a batch, lines
are taken in arrival order with the table operators. A bounded input ends with
:func:`finish_late_windows` / :func:`finish_lateness_firings`, the counterpart of the final
watermark a bounded source sends: every window still open fires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.ingest import key_time_records
from eventide.operators.lateness import window_closed_flag, window_end_of, with_clock
from eventide.operators.windows import duration_micros
from eventide.streaming.state import EpochStore, read_epoch_outputs, write_epoch_output

ARRIVAL = ("received_at", "line_no")

OPEN_COUNTS = T.StructType([T.StructField("key", T.StringType()),
                            T.StructField("window_end", T.TimestampType()),
                            T.StructField("row_count", T.LongType())])
LATE_LINES = T.StructType([T.StructField("line_no", T.LongType()),
                           T.StructField("key", T.StringType()),
                           T.StructField("ts", T.TimestampType()),
                           T.StructField("window_end", T.TimestampType())])


def _clocked(batch: DataFrame, carried_us: int | None) -> tuple[DataFrame, DataFrame]:
    valid = key_time_records(batch)
    valid.persist()
    clocked = with_clock(valid, ARRIVAL)
    if carried_us is not None:
        clocked = clocked.withColumn("prior_max", F.greatest(
            F.col("prior_max"), F.timestamp_micros(F.lit(carried_us))))
    return valid, clocked


def _new_clock(valid: DataFrame, carried_us: int | None) -> int | None:
    batch_max = valid.agg(F.max(F.unix_micros("ts"))).first()[0]
    values = [v for v in (carried_us, batch_max) if v is not None]
    return max(values) if values else None


def late_window_stream(lines: DataFrame, main_out: str, late_out: str, checkpoint: str,
                       state_root: str, size: str = "10 seconds", delay: str = "1 ms"):
    """Window counts per key behind a watermark ``delay`` after the highest time of any key;
    a line whose window had closed when it arrived goes to the late sink. Windows are
    appended once the watermark closes them, when no later line can join them."""
    store = EpochStore(state_root)
    margin_us = duration_micros(delay) - 1000

    def process(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        carried = store.read_value(spark, "clock", epoch)
        open_counts = store.read_table(spark, "open", epoch, OPEN_COUNTS)
        valid, clocked = _clocked(batch, carried)
        try:
            routed = clocked.withColumn("window_end", window_end_of("ts", size)).withColumn(
                "_late", window_closed_flag(size, delay))
            routed.persist()
            write_epoch_output(routed.where("_late").select(*LATE_LINES.names), late_out, epoch)
            counts = (routed.where(~F.col("_late")).groupBy("key", "window_end")
                      .agg(F.count(F.lit(1)).alias("row_count"))
                      .unionByName(open_counts).groupBy("key", "window_end")
                      .agg(F.sum("row_count").alias("row_count")))
            counts.persist()
            clock = _new_clock(valid, carried)
            closed = F.lit(False) if clock is None else \
                F.unix_micros("window_end") + F.lit(margin_us) <= F.lit(clock)
            write_epoch_output(counts.where(closed), main_out, epoch)
            store.write_table(spark, "open", epoch, counts.where(~closed))
            store.write_value(spark, "clock", epoch, clock)
            counts.unpersist()
            routed.unpersist()
        finally:
            valid.unpersist()

    return lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).start()


def finish_late_windows(spark: SparkSession, main_out: str, state_root: str) -> None:
    """End of input: append every window still open."""
    store = EpochStore(state_root)
    last = store.last_epoch(spark, "open")
    if last is None:
        return
    remaining = store.read_table(spark, "open", last + 1, OPEN_COUNTS)
    write_epoch_output(remaining, main_out, last + 1)


FIRING_STATE = T.StructType([T.StructField("key", T.StringType()),
                             T.StructField("window_end", T.TimestampType()),
                             T.StructField("on_time", T.LongType()),
                             T.StructField("late", T.LongType()),
                             T.StructField("fired", T.BooleanType())])
FIRINGS = T.StructType([T.StructField("key", T.StringType()),
                        T.StructField("window_end", T.TimestampType()),
                        T.StructField("firing", T.IntegerType()),
                        T.StructField("row_count", T.LongType()),
                        T.StructField("is_update", T.BooleanType())])


def lateness_firings_stream(lines: DataFrame, out: str, checkpoint: str, state_root: str,
                            size: str = "10 seconds", delay: str = "10 seconds",
                            lateness: str = "10 seconds"):
    """Window counts that fire when the watermark passes the window end and again for each
    late line within the allowed lateness.

    Per window the state holds the on-time count, the late lines accepted so far and
    whether it has fired; it is dropped once the lateness has passed.
    """
    store = EpochStore(state_root)
    delay_us, lateness_us = duration_micros(delay), duration_micros(lateness)

    def process(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        carried = store.read_value(spark, "clock", epoch)
        state = store.read_table(spark, "windows", epoch, FIRING_STATE)
        valid, clocked = _clocked(batch, carried)
        try:
            end_us = F.unix_micros("window_end")
            prior_us = F.unix_micros("prior_max")
            staged = (clocked.withColumn("window_end", window_end_of("ts", size))
                      .withColumn("_closed", F.coalesce(
                          prior_us >= end_us + F.lit(delay_us - 1000), F.lit(False)))
                      .withColumn("_dropped", F.coalesce(
                          prior_us >= end_us + F.lit(delay_us + lateness_us - 1000), F.lit(False)))
                      .where(~F.col("_dropped")))
            staged.persist()
            fresh = staged.groupBy("key", "window_end").agg(
                F.count_if(~F.col("_closed")).alias("on_time"),
                F.count_if("_closed").alias("late"))
            merged = (state.unionByName(fresh.withColumn("fired", F.lit(False)))
                      .groupBy("key", "window_end")
                      .agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late"),
                           F.max("fired").alias("fired")))
            before = state.select("key", "window_end", F.col("on_time").alias("_on0"),
                                  F.col("late").alias("_late0"))
            # One firing per late line: its rank continues the window's earlier late lines.
            late_rows = (staged.where("_closed")
                         .join(merged.select("key", "window_end", "on_time"),
                               ["key", "window_end"])
                         .join(before, ["key", "window_end"], "left")
                         .withColumn("_k", F.coalesce("_late0", F.lit(0)) + F.row_number().over(
                             Window.partitionBy("key", "window_end").orderBy(*ARRIVAL))))
            late_firings = late_rows.select(
                "key", "window_end",
                ((F.col("on_time") > 0).cast("int") + F.col("_k")).cast("int").alias("firing"),
                (F.col("on_time") + F.col("_k")).cast("bigint").alias("row_count"))
            clock = _new_clock(valid, carried)
            passed = F.lit(False) if clock is None else \
                (end_us + F.lit(delay_us - 1000) <= F.lit(clock))
            first = merged.where(~F.col("fired") & (F.col("on_time") > 0) & passed).select(
                "key", "window_end", F.lit(1).alias("firing"),
                F.col("on_time").cast("bigint").alias("row_count"))
            firings = first.unionByName(late_firings).withColumn("is_update", F.col("firing") > 1)
            write_epoch_output(firings, out, epoch)
            expired = F.lit(False) if clock is None else \
                (end_us + F.lit(delay_us + lateness_us - 1000) <= F.lit(clock))
            kept = merged.withColumn("fired", F.col("fired") | ((F.col("on_time") > 0) & passed))
            store.write_table(spark, "windows", epoch, kept.where(~expired))
            store.write_value(spark, "clock", epoch, clock)
            staged.unpersist()
        finally:
            valid.unpersist()

    return lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).start()


def finish_lateness_firings(spark: SparkSession, out: str, state_root: str) -> None:
    """End of input: windows with on-time lines that never fired fire once."""
    store = EpochStore(state_root)
    last = store.last_epoch(spark, "windows")
    if last is None:
        return
    state = store.read_table(spark, "windows", last + 1, FIRING_STATE)
    final = state.where(~F.col("fired") & (F.col("on_time") > 0)).select(
        "key", "window_end", F.lit(1).alias("firing"),
        F.col("on_time").cast("bigint").alias("row_count"), F.lit(False).alias("is_update"))
    write_epoch_output(final, out, last + 1)


def read_firings(spark: SparkSession, out: str) -> DataFrame:
    return read_epoch_outputs(spark, out, FIRINGS)
