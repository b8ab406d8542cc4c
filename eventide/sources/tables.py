"""Raw input tables of the event jobs, with their schemas fixed in code.

Every job reads its inputs through :func:`read_table` (batch) or :func:`stream_table`
(Structured Streaming). Schemas are explicit so no job infers them from data, and only the
columns a job selects are read from Parquet (column pruning) together with any pushed
filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    # Temperature readings; ts_ms is the device time, received_at the arrival time.
    "sensor_readings": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    # Behaviour log lines "user_id,item_id,category_id,behavior,seconds".
    "behavior_lines": T.StructType([
        T.StructField("msg_offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    # Socket lines "key seconds".
    "keytime_lines": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "login_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "gate_commands": T.StructType([
        T.StructField("cmd_id", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("issued_ms", T.LongType()),
    ]),
    "tagged_text": T.StructType([
        T.StructField("text_id", T.LongType()),
        T.StructField("s", T.StringType()),
    ]),
    "keyed_values": T.StructType([
        T.StructField("key", T.IntegerType()),
        T.StructField("a", T.IntegerType()),
    ]),
    "temperatures": T.StructType([
        T.StructField("sensor", T.StringType()),
        T.StructField("temp", T.DoubleType()),
    ]),
}

# Arrival order of each table: the arrival time, then the table's unique id.
ARRIVAL_ORDER: dict[str, tuple[str, str]] = {
    "sensor_readings": ("received_at", "seq"),
    "behavior_lines": ("received_at", "msg_offset"),
    "keytime_lines": ("received_at", "line_no"),
    "login_events": ("received_at", "event_id"),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table (a Parquet file or folder) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of one table as a stream.

    Each new file is one delivery; ``max_files_per_trigger`` bounds how many files a
    micro-batch takes, so a folder written in arrival order replays in arrival order.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
