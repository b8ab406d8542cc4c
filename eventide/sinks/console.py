"""Printing results, for development runs."""

from __future__ import annotations

from pyspark.sql import DataFrame


ALL_ROWS = 1_000_000_000


def show(df: DataFrame, rows: int | None = None) -> None:
    """Print a table result, or only its first ``rows``."""
    df.show(rows if rows is not None else max(1, df.count()), truncate=False)


def print_texts(df: DataFrame) -> None:
    """Print every value of a one-column result, fetching one partition at a time."""
    for row in df.toLocalIterator():
        print(row[0])


def to_console(stream: DataFrame, output_mode: str = "append", checkpoint: str | None = None):
    """Print each micro-batch of a streaming result; returns the started query."""
    writer = stream.writeStream.format("console").options(
        truncate="false", numRows=ALL_ROWS).outputMode(output_mode)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
