"""SQL text over a live stream that is registered as a named table with a row time.

The table ``live_readings`` holds each micro-batch with its row time ``ts`` and ``prior_ms``,
the highest row time of all readings that arrived before. ``open_windows`` holds the counts
that earlier batches left open. Both statements below are plain SQL over these names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.lateness import with_clock
from eventide.streaming.state import EpochStore, write_epoch_output

OPEN_WINDOWS = T.StructType([T.StructField("id", T.StringType()),
                             T.StructField("window_end", T.TimestampType()),
                             T.StructField("row_count", T.LongType())])
CHANGELOG = T.StructType([*OPEN_WINDOWS.fields, T.StructField("is_add", T.BooleanType())])

# Readings per sensor and 10 s window behind a watermark of 1 s: a window takes readings
# until one of at least its end + 999 ms has arrived.
LIVE_COUNT_TEXT = """
SELECT id, window_end, sum(row_count) AS row_count
FROM (SELECT id, window.end AS window_end, count(id) AS row_count
      FROM live_readings
      WHERE prior_ms IS NULL OR prior_ms < (floor(ts_ms / 10000) + 1) * 10000 + 999
      GROUP BY id, window(ts, '10 seconds')
      UNION ALL
      SELECT id, window_end, row_count FROM open_windows)
GROUP BY id, window_end
"""


def sql_tumbling_count_stream(readings: DataFrame, out: str, checkpoint: str, state_root: str):
    """Count readings per sensor and window by SQL, as rows flagged as additions.

    A window is appended once the watermark closes it, so no row is ever retracted. Windows
    that the input's last watermark leaves open are not reported.
    """
    store = EpochStore(state_root)

    def process(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        carried = store.read_value(spark, "clock", epoch)
        rows = batch.select("seq", "id", "ts_ms", "received_at",
                            F.timestamp_millis("ts_ms").alias("ts"))
        rows.persist()
        try:
            prior = F.greatest(F.unix_millis("prior_max"), F.lit(carried).cast("bigint"))
            (with_clock(rows, ("received_at", "seq"), "ts").withColumn("prior_ms", prior)
             .createOrReplaceTempView("live_readings"))
            store.read_table(spark, "open", epoch, OPEN_WINDOWS).createOrReplaceTempView("open_windows")
            counts = spark.sql(LIVE_COUNT_TEXT).persist()
            highest = rows.agg(F.greatest(F.max("ts_ms"), F.lit(carried).cast("bigint"))).first()[0]
            closed = F.coalesce(F.unix_millis("window_end") + 999 <= F.lit(highest), F.lit(False))
            write_epoch_output(counts.where(closed).withColumn("is_add", F.lit(True)), out, epoch)
            store.write_table(spark, "open", epoch, counts.where(~closed))
            store.write_value(spark, "clock", epoch, highest)
            counts.unpersist()
        finally:
            rows.unpersist()

    return (readings.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint).start())
