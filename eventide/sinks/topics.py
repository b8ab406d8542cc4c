"""Message topics (Kafka): publish file lines, relay one topic to another.

Both use Spark's Kafka connector, which must be on the classpath
(``spark-sql-kafka-0-10``). Messages carry a string value and no key. Publishing is one
distributed job: every executor sends its share of the lines, so message order across the
file is not kept and consumers must tolerate disorder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A topic has fewer partitions than this many bits count.
PARTITION_BITS = 16


def value_only(df: DataFrame, col: str = "value") -> DataFrame:
    """The message payload: the text unchanged, as the only column."""
    return df.select(F.col(col).cast("string").alias("value"))


def publish_lines(spark: SparkSession, path: str, brokers: str, topic: str) -> None:
    """Send every line of a text file (or folder) as one message of ``topic``."""
    lines = spark.read.text(path)
    (value_only(lines).write.format("kafka")
     .option("kafka.bootstrap.servers", brokers).option("topic", topic).save())


def read_topic(spark: SparkSession, brokers: str, topic: str,
               starting_offsets: str = "latest", with_arrival: bool = False) -> DataFrame:
    """A topic as a stream of text values; starts at ``latest`` when no position is stored.

    With ``with_arrival`` the message timestamp comes along as ``received_at``, and as
    ``msg_offset`` a number made of offset and partition: offsets alone repeat across
    partitions. Both together are the arrival order the event-time jobs replay.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    cols = [F.col("value").cast("string").alias("value")]
    if with_arrival:
        cols += [F.col("timestamp").alias("received_at"), message_number().alias("msg_offset")]
    return raw.select(*cols)


def message_number() -> Column:
    """One number per message of a topic, growing with the offset in each partition."""
    return F.shiftleft(F.col("offset"), PARTITION_BITS) + F.col("partition")


def relay(source: DataFrame, source_topic: str, target_topic: str, brokers: str,
          checkpoint: str):
    """Forward every value of a source stream to ``target_topic`` unchanged, without keys.

    Refuses a target equal to the source before anything is read, since that would loop
    for ever. Offsets are stored in ``checkpoint``, so a restart resumes where it stopped.
    """
    check_relay_topics(source_topic, target_topic)
    return (value_only(source).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", brokers).option("topic", target_topic)
            .option("checkpointLocation", checkpoint).start())


def check_relay_topics(source_topic: str, target_topic: str) -> None:
    if source_topic.strip() == target_topic.strip():
        raise ValueError("the relay target topic must differ from its source topic")
