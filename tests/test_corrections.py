"""Repair of the appended item counts."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows

from eventide.plans.hot_items import item_view_counts_query
from eventide.streaming import corrections
from eventide.streaming.jobs import item_view_counts_stream_query


@pytest.mark.parametrize("start", ["appended", "missing"])
def test_the_repaired_table_is_the_full_count(spark, small_dir, tmp_path, start):
    table = str(tmp_path / "counts")
    if start == "appended":
        corrections.store_by_day(item_view_counts_stream_query(spark, small_dir), table)
    full = item_view_counts_query(spark, small_dir)
    found = corrections.correct_item_views(spark, table, full)
    assert found.count() > 0 and found.where("appended_count >= view_count").isEmpty()
    repaired = spark.read.schema(corrections.STORED).parquet(table).drop("day")
    assert_same_rows(repaired.toPandas(), full.toPandas())
    assert corrections.correct_item_views(spark, table, full).isEmpty()
