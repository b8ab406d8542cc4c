"""Continuous detection of three consecutive failed logins.

Late events (older than the highest earlier time, any user) are dropped, so the events a
user keeps arrive in time order; only events at the clock's current second can still be
joined by an equal-time event with a smaller id. Each micro-batch therefore carries the
clock and, per user, the last two final events plus the events at the clock's second.
A match is appended in the batch where its third event becomes final, so it is emitted
once and only after no earlier event can still arrive for it. A bounded input ends with
:func:`finish_fail_sequences`, which makes every carried event final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.ingest import LOGIN_COLUMNS, keep_where, parse_login
from eventide.operators.lateness import with_clock
from eventide.operators.patterns import consecutive_matches
from eventide.streaming.state import EpochStore, read_epoch_outputs, write_epoch_output

ARRIVAL = ("received_at", "event_id")
TAIL = T.StructType([T.StructField("event_id", T.LongType()),
                     T.StructField("user_id", T.StringType()),
                     T.StructField("ip", T.StringType()),
                     T.StructField("event_type", T.StringType()),
                     T.StructField("ts", T.TimestampType()),
                     T.StructField("_was_final", T.BooleanType())])
MATCHES = T.StructType([T.StructField("user_id", T.StringType()),
                        T.StructField("first_event_id", T.LongType()),
                        T.StructField("ip_1", T.StringType()),
                        T.StructField("ip_2", T.StringType()),
                        T.StructField("ip_3", T.StringType()),
                        T.StructField("first_time", T.TimestampType()),
                        T.StructField("last_time", T.TimestampType())])
RAW = ["event_id", "user_id", "ip", "event_type", "event_time", "received_at"]


def _new_matches(events: DataFrame, within: str) -> DataFrame:
    """Matches whose third event is final now but was not final before."""
    m = consecutive_matches(events, "user_id", "ts", "event_id",
                            F.col("event_type") == F.lit("fail"), 3, within,
                            carry=["ip", "_final", "_was_final"])
    return m.where(F.col("_final_3") & ~F.col("_was_final_3")).select(
        "user_id", F.col("id_1").alias("first_event_id"), "ip_1", "ip_2", "ip_3",
        F.col("time_1").alias("first_time"), F.col("time_3").alias("last_time"))


def fail_sequence_stream(events: DataFrame, out: str, quarantine_out: str, checkpoint: str,
                         state_root: str, within: str = "10 seconds"):
    store = EpochStore(state_root)

    def process(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        carried = store.read_value(spark, "clock", epoch)
        tail = store.read_table(spark, "tail", epoch, TAIL)
        parsed = parse_login(batch.dropDuplicates(["event_id"]))
        parsed.persist()
        try:
            write_epoch_output(keep_where(parsed, ~F.col("valid"), RAW), quarantine_out, epoch)
            valid = keep_where(parsed, F.col("valid"), LOGIN_COLUMNS + ["received_at"])
            # A copy of an event still waiting at the clock's second is the same event.
            valid = valid.join(tail.where(~F.col("_was_final")).select("event_id"),
                               "event_id", "left_anti")
            clocked = with_clock(valid, ARRIVAL, "ts")
            if carried is not None:
                clocked = clocked.withColumn("prior_max", F.greatest(
                    F.col("prior_max"), F.timestamp_micros(F.lit(carried))))
            kept = clocked.where(F.col("prior_max").isNull() | (F.col("ts") >= F.col("prior_max")))
            batch_max = valid.agg(F.max(F.unix_micros("ts"))).first()[0]
            values = [v for v in (carried, batch_max) if v is not None]
            clock = max(values) if values else None
            events = (tail.unionByName(kept.select(*TAIL.names[:-1])
                                       .withColumn("_was_final", F.lit(False)))
                      .withColumn("_final", F.lit(False) if clock is None
                                  else F.unix_micros("ts") < F.lit(clock)))
            events.persist()
            write_epoch_output(_new_matches(events, within), out, epoch)
            recent = Window.partitionBy("user_id").orderBy(F.col("ts").desc(),
                                                            F.col("event_id").desc())
            finals = (events.where("_final").withColumn("_r", F.row_number().over(recent))
                      .where(F.col("_r") <= 2))
            new_tail = (finals.select(*TAIL.names[:-1], F.lit(True).alias("_was_final"))
                        .unionByName(events.where(~F.col("_final"))
                                     .select(*TAIL.names[:-1], F.lit(False).alias("_was_final"))))
            store.write_table(spark, "tail", epoch, new_tail)
            store.write_value(spark, "clock", epoch, clock)
            events.unpersist()
        finally:
            parsed.unpersist()

    return events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).start()


def finish_fail_sequences(spark: SparkSession, out: str, state_root: str,
                          within: str = "10 seconds") -> None:
    """End of input: no event can arrive any more, so every carried event is final."""
    store = EpochStore(state_root)
    last = store.last_epoch(spark, "tail")
    if last is None:
        return
    tail = store.read_table(spark, "tail", last + 1, TAIL).withColumn("_final", F.lit(True))
    write_epoch_output(_new_matches(tail, within), out, last + 1)


def read_matches(spark: SparkSession, out: str) -> DataFrame:
    return read_epoch_outputs(spark, out, MATCHES)
