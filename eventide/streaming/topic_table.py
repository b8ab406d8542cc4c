"""Load a topic of several partitions into a table that holds each message once.

A message is known by its partition and offset; offsets alone repeat across partitions. The
table is cut into stretches of offsets, so that a delivery is compared only with the stretches
that it touches. Messages that come again, even from the start of the topic, change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import read_if_present

MESSAGES = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                         T.StructField("value", T.StringType()), T.StructField("received_at", T.TimestampType())])
KEY = ["partition", "offset"]
#: Offsets of one stretch of the table.
STRETCH = 10_000_000
_STORED = T.StructType([*MESSAGES, T.StructField("part", T.IntegerType()), T.StructField("stretch", T.LongType())])


def read_messages(spark: SparkSession, brokers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic as a stream of (partition, offset, value, received_at)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers).option("subscribe", topic)
           .option("startingOffsets", starting_offsets).load())
    return raw.select("partition", "offset", F.col("value").cast("string").alias("value"), F.col("timestamp").alias("received_at"))


def topic_to_table(messages: DataFrame, table: str, checkpoint: str):
    """Append a stream of messages to the table, leaving out those that it holds.

    Processes what is there, then stops; positions are kept in ``checkpoint``. One loader at a
    time may write to a table.
    """
    def load(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        stretch = F.floor(F.col("offset") / STRETCH)
        fresh = batch.select(*MESSAGES.names).dropDuplicates(KEY).withColumns({"part": F.col("partition"), "stretch": stretch}).persist()
        try:
            touched = [tuple(r) for r in fresh.select("part", "stretch").distinct().collect()]
            if touched:
                # Few stretches are touched at once, so they prune the table's folders.
                inside = F.lit(False)
                for part, number in touched:
                    inside |= (F.col("part") == part) & (F.col("stretch") == number)
                held = read_if_present(spark, table, _STORED).where(inside).select(*KEY)
                fresh.join(held, KEY, "left_anti").select(*_STORED.names).write.mode("append").partitionBy("part", "stretch").parquet(table)
        finally:
            fresh.unpersist()

    return messages.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_loaded(spark: SparkSession, table: str) -> DataFrame:
    """The messages that the table holds."""
    return read_if_present(spark, table, _STORED).select(*MESSAGES.names)
