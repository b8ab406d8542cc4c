"""Bring a table that a stream appended up to the full count.

The continuous item counts leave out views that arrive after their window has closed. This job
compares them with the full count, puts the right rows in their place, and reports them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.plans.hot_items import item_view_counts_query
from eventide.plans.visits import store_table
from eventide.session import read_if_present, scratch_path
from eventide.streaming.jobs import ITEM_COUNTS_SCHEMA, item_view_counts_stream_query

KEY = ["item_id", "window_end"]
STORED = T.StructType([*ITEM_COUNTS_SCHEMA, T.StructField("day", T.DateType())])


def store_by_day(counts: DataFrame, path: str) -> None:
    """Write item counts into a table cut by day, replacing only the days that they touch."""
    (counts.select(*ITEM_COUNTS_SCHEMA.names, F.to_date("window_end").alias("day"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def correct_item_views(spark: SparkSession, table: str, full: DataFrame) -> DataFrame:
    """Repair the table by the full count and return (item_id, window_end, appended_count, view_count).

    A row is corrected if its count differs or the table lacks it. Days without a correction are
    not written, and a second run finds nothing. The repaired days are complete elsewhere before
    they replace the old ones, so a run that broke off is made good by the next.
    """
    held = read_if_present(spark, table, STORED)
    before = held.select(*KEY, F.col("view_count").alias("appended_count"))
    found = full.join(before, KEY, "left").withColumn("appended_count", F.coalesce("appended_count", F.lit(0)))
    found = found.where("appended_count <> view_count").select(*KEY, "appended_count", "view_count")
    corrections = store_table(found, scratch_path(spark, "corrections"))
    days = corrections.select(F.to_date("window_end").alias("day")).distinct()
    kept = held.join(days, "day", "left_semi").join(corrections, KEY, "left_anti")
    repaired = store_table(kept.select(*KEY, "view_count").union(corrections.select(*KEY, "view_count")), scratch_path(spark, "repaired"))
    store_by_day(repaired, table)
    return corrections


def item_view_corrections_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What late views changed in the item counts that the continuous job appended."""
    table = scratch_path(spark, "item_view_counts")
    store_by_day(item_view_counts_stream_query(spark, tables_dir), table)
    return correct_item_views(spark, table, item_view_counts_query(spark, tables_dir))
