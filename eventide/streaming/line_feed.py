"""Number the lines of a live text feed and stamp them with their arrival.

The feed is a folder of text files, each the continuation of the one before by name. Jobs that
replay arrival order need a number and a time for every line, which raw text lacks. A line's
number is its place in the feed: the lines of earlier deliveries, of earlier parts of files in
this one, and its place in its part. So no task needs more than its own part of a file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import read_if_present, scratch_path
from eventide.streaming.state import write_epoch_output

LINES = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("value", T.StringType()), T.StructField("received_at", T.TimestampType())])
#: One row for each finished delivery: how many lines the feed has had by then, and its time.
_DONE = T.StructType([T.StructField("epoch", T.LongType()), T.StructField("lines", T.LongType()), T.StructField("received_at", T.TimestampType())])


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The feed as a stream of lines. Only a line feed ends a line."""
    text = spark.readStream.format("text").option("lineSep", "\n").load(path)
    return text.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))


def number_lines(feed: DataFrame, table: str, checkpoint: str):
    """Append the feed's lines as (line_no, value, received_at) to ``table``; see ``read_lines``.

    One carriage return before a line feed is dropped. Numbers start at 1 and have no gaps;
    times never fall. A delivery that comes again after a stop keeps its numbers and times.
    Processes what is there, then stops.
    """
    def deliver(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        done = read_if_present(spark, f"{table}/done", _DONE)
        if not done.where(F.col("epoch") >= epoch).isEmpty():
            return
        before = done.agg(F.max("lines").alias("lines"), F.max("received_at").alias("at")).first()
        now = dt.datetime.now(dt.timezone.utc)
        stamp = F.greatest(F.lit(now), F.lit(before.at).cast("timestamp"))
        # Ids grow along each part of a file, so they give a line's place there once they are written down.
        staged_path = scratch_path(spark, "line_feed")
        batch.select("*", F.monotonically_increasing_id().alias("id")).write.parquet(staged_path)
        staged = spark.read.schema("value string, file string, start long, id long").parquet(staged_path)
        parts = staged.groupBy("file", "start").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("lines"))
        earlier = F.sum("lines").over(Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1))
        parts = parts.select("file", "start", "first", F.coalesce(earlier, F.lit(0)).alias("earlier"))
        number = F.col("earlier") + F.col("id") - F.col("first") + 1 + (before.lines or 0)
        text = F.when(F.endswith("value", F.lit("\r")), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
        write_epoch_output(staged.join(parts, ["file", "start"]).select(number.alias("line_no"), text.alias("value"), stamp.alias("received_at")),
                           f"{table}/lines", epoch)
        total = staged.count() + (before.lines or 0)
        spark.range(1).select(F.lit(epoch).cast("long").alias("epoch"), F.lit(total).cast("long").alias("lines"), stamp.alias("received_at")).coalesce(1) \
            .write.mode("append").parquet(f"{table}/done")

    return feed.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_lines(spark: SparkSession, table: str) -> DataFrame:
    """The numbered lines of all finished deliveries, in the form that the key and time jobs read."""
    last = read_if_present(spark, f"{table}/done", _DONE).agg(F.max("epoch")).first()[0]
    lines = read_if_present(spark, f"{table}/lines", T.StructType([*LINES, T.StructField("epoch", T.LongType())]))
    return lines.where(F.col("epoch") <= F.lit(-1 if last is None else last)).select(*LINES.names)
