"""Line sources: a text file (or folder) as one record per line, on tables and streams.

``read_lines`` is the bounded form. ``stream_lines`` watches a folder where new files of
lines land (the scalable stand-in for a socket feed); ``socket_lines`` is Spark's socket
source for interactive use only, as it is not fault tolerant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``value``."""
    return spark.read.text(path)


def stream_lines(spark: SparkSession, folder: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of files arriving in ``folder``, as a stream with column ``value``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a socket, column ``value`` (no replay on failure)."""
    return (spark.readStream.format("socket").option("host", host)
            .option("port", str(port)).load())
