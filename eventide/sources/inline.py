"""Small literal tables, such as a handful of control commands or a lookup list."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType | str) -> DataFrame:
    """A DataFrame from literal rows with an explicit schema."""
    return spark.createDataFrame(list(rows), schema)
