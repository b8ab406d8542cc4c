"""Continuous early-firing window counts (idle ticks included), with state carried between
micro-batches.

Readings arrive in ``received_at`` order across micro-batches; inside a batch they are
ordered by (received_at, seq). State lives in an
:class:`~eventide.streaming.state.EpochStore`, one version per epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.windows import duration_micros
from eventide.streaming.state import EpochStore, read_epoch_outputs, write_epoch_output

SLOTS = T.StructType([T.StructField("id", T.StringType()), T.StructField("_start", T.LongType()),
                      T.StructField("_slot", T.IntegerType()), T.StructField("_n", T.LongType())])
EMITTED = T.StructType([T.StructField("id", T.StringType()),
                        T.StructField("_start", T.LongType()),
                        T.StructField("_done", T.IntegerType())])
TICKS = T.StructType([T.StructField("id", T.StringType()),
                      T.StructField("window_end", T.TimestampType()),
                      T.StructField("tick", T.TimestampType()),
                      T.StructField("reading_count", T.LongType()),
                      T.StructField("is_final", T.BooleanType())])


def _tick_rows(slots: DataFrame, emitted: DataFrame, upto: F.Column, n_slots: int,
               size_us: int, tick_us: int) -> tuple[DataFrame, DataFrame]:
    """Tick rows after each window's last emitted tick up to ``upto`` (a slot index per
    window), and the new emitted marks."""
    windows = (slots.groupBy("id", "_start")
               .agg(F.min("_slot").alias("_first"),
                    F.collect_list(F.struct("_slot", "_n")).alias("_slots"))
               .join(emitted, ["id", "_start"], "left")
               .withColumn("_from", F.greatest(F.col("_first") + 1,
                                               F.coalesce(F.col("_done"), F.lit(0)) + 1))
               .withColumn("_to", F.least(F.lit(n_slots), upto.cast("int"))))
    ticks = windows.where(F.col("_to") >= F.col("_from")).select(
        "id", "_start", "_slots", F.explode(F.sequence("_from", "_to")).alias("_k"))
    counted = F.aggregate(F.filter("_slots", lambda s: s["_slot"] < F.col("_k")),
                          F.lit(0).cast("bigint"), lambda acc, s: acc + s["_n"])
    rows = ticks.select(
        "id", F.timestamp_micros(F.col("_start") + F.lit(size_us)).alias("window_end"),
        F.timestamp_micros(F.col("_start") + F.col("_k").cast("bigint") * F.lit(tick_us))
        .alias("tick"),
        counted.alias("reading_count"), (F.col("_k") == n_slots).alias("is_final"))
    marks = windows.select("id", "_start", F.greatest(
        F.coalesce(F.col("_done"), F.lit(0)), F.col("_to")).cast("int").alias("_done"))
    return rows, marks


def early_firing_stream(readings: DataFrame, out: str, checkpoint: str, state_root: str,
                        size: str = "10 seconds", tick: str = "1 second"):
    """Running counts per sensor at every tick of each window, then a final count.

    A tick is emitted once a reading at or after it has arrived (any sensor): by then every
    reading it counts is in. Ticks fall even for sensors with no new reading. The state
    holds per-slot counts of open windows and the last tick emitted for each.
    """
    size_us, tick_us = duration_micros(size), duration_micros(tick)
    n_slots = size_us // tick_us
    store = EpochStore(state_root)

    def process(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        carried = store.read_value(spark, "clock", epoch)
        slots = store.read_table(spark, "slots", epoch, SLOTS)
        emitted = store.read_table(spark, "emitted", epoch, EMITTED)
        t_us = F.unix_micros("received_at")
        start = F.floor(t_us / F.lit(size_us)).cast("bigint") * F.lit(size_us)
        fresh = (batch.select("id", start.alias("_start"),
                              F.floor((t_us - start) / F.lit(tick_us)).cast("int").alias("_slot"))
                 .groupBy("id", "_start", "_slot").agg(F.count(F.lit(1)).alias("_n")))
        merged = slots.unionByName(fresh).groupBy("id", "_start", "_slot").agg(
            F.sum("_n").alias("_n"))
        merged.persist()
        batch_max = batch.agg(F.max(t_us)).first()[0]
        clock = max(v for v in (carried, batch_max) if v is not None) \
            if (carried is not None or batch_max is not None) else None
        upto = F.lit(-1) if clock is None else F.floor(
            (F.lit(clock) - F.col("_start")) / F.lit(tick_us))
        rows, marks = _tick_rows(merged, emitted, upto, n_slots, size_us, tick_us)
        marks.persist()
        write_epoch_output(rows, out, epoch)
        open_marks = marks.where(F.col("_done") < n_slots)
        store.write_table(spark, "slots", epoch, merged.join(
            open_marks.select("id", "_start"), ["id", "_start"], "left_semi"))
        store.write_table(spark, "emitted", epoch, open_marks)
        store.write_value(spark, "clock", epoch, clock)
        marks.unpersist()
        merged.unpersist()

    return readings.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).start()


def finish_early_firing(spark: SparkSession, out: str, state_root: str,
                        size: str = "10 seconds", tick: str = "1 second") -> None:
    """End of input: the remaining ticks of every open window fall, ending with the final."""
    size_us, tick_us = duration_micros(size), duration_micros(tick)
    store = EpochStore(state_root)
    last = store.last_epoch(spark, "slots")
    if last is None:
        return
    slots = store.read_table(spark, "slots", last + 1, SLOTS)
    emitted = store.read_table(spark, "emitted", last + 1, EMITTED)
    rows, _ = _tick_rows(slots, emitted, F.lit(size_us // tick_us), size_us // tick_us,
                         size_us, tick_us)
    write_epoch_output(rows, out, last + 1)


def read_ticks(spark: SparkSession, out: str) -> DataFrame:
    return read_epoch_outputs(spark, out, TICKS)
