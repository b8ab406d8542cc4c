"""Laws the jobs' results must satisfy, checked on the small tables."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from eventide.plans import hot_items, keytime, logins, sensors


def test_report_reads_back_as_the_ranking(spark, small_dir):
    top = hot_items.hot_items_top3_query(spark, small_dir).toPandas()
    reports = hot_items.hot_items_report_query(spark, small_dir).toPandas()
    assert len(reports) == top["window_end"].nunique()
    for _, row in reports.iterrows():
        lines = row["report"].split("\n")
        numbers = [tuple(int(x) for x in re.findall(r"\d+", line)) for line in lines[1:]]
        want = top[top["window_end"] == row["window_end"]].sort_values("rank")
        assert numbers == [tuple(r) for r in want[["rank", "item_id", "view_count"]].values]
        assert row["n_items"] == len(want)


def test_view_counts_sum_to_twelve_per_view(spark, small_dir):
    views = hot_items.page_views(hot_items._lines(spark, small_dir)).count()
    counts = hot_items.item_view_counts_query(spark, small_dir)
    assert counts.agg(F.sum("view_count")).first()[0] == 12 * views
    assert counts.where("view_count = 0").count() == 0


def test_every_line_is_parsed_or_quarantined_once(spark, small_dir):
    total = spark.read.parquet(f"{small_dir}/behavior_lines.parquet").count()
    valid = hot_items.ingest_behavior_lines_query(spark, small_dir)
    rejected = hot_items.behavior_quarantine_query(spark, small_dir)
    assert valid.count() + rejected.count() == total
    assert valid.join(rejected, "msg_offset").count() == 0
    lines = spark.read.parquet(f"{small_dir}/keytime_lines.parquet").count()
    assert (keytime.ingest_key_time_lines_query(spark, small_dir).count()
            + keytime.key_time_quarantine_query(spark, small_dir).count()) == lines


def test_login_events_appear_once_parsed_or_quarantined(spark, small_dir):
    ids = spark.read.parquet(f"{small_dir}/login_events.parquet").select("event_id").distinct()
    valid = logins.ingest_login_events_query(spark, small_dir).select("event_id")
    rejected = logins.login_quarantine_query(spark, small_dir).select("event_id")
    assert valid.count() + rejected.count() == ids.count()
    assert valid.unionByName(rejected).distinct().count() == ids.count()


def test_copies_sum_to_the_input(spark, small_dir):
    readings = spark.read.parquet(f"{small_dir}/sensor_readings.parquet").count()
    dedup = sensors.sensor_reading_dedup_query(spark, small_dir)
    assert dedup.agg(F.sum("copies")).first()[0] == readings
    valid = hot_items.ingest_behavior_lines_query(spark, small_dir).count()
    records = hot_items.behavior_dedup_ingest_query(spark, small_dir)
    assert records.agg(F.sum("copies")).first()[0] == valid


def test_watermark_never_falls_along_arrival(spark, small_dir):
    trace = keytime.watermark_trace_query(spark, small_dir).toPandas()
    arrival = spark.read.parquet(f"{small_dir}/keytime_lines.parquet").select(
        "line_no", "received_at").toPandas()
    ordered = trace.merge(arrival, on="line_no").sort_values(["received_at", "line_no"])
    marks = ordered["watermark"].dropna()
    assert marks.is_monotonic_increasing
    assert ordered["watermark"].isna().sum() == 1


def test_alert_summary_counts_equal_the_jobs(spark, small_dir):
    summary = sensors.sensor_alert_summary_query(spark, small_dir).toPandas().set_index("id")
    for column, job in [("jump_count", sensors.jump_alerts_query),
                        ("freezing_count", sensors.freezing_alerts_query),
                        ("rising_count", sensors.rising_alarms_query)]:
        counts = job(spark, small_dir).groupBy("id").count().toPandas().set_index("id")["count"]
        assert (summary[column] == counts.reindex(summary.index).fillna(0)).all(), column


def test_late_rows_and_counted_lines_cover_all_valid_lines(spark, small_dir):
    late = keytime.late_window_rows_query(spark, small_dir).count()
    counted = keytime.late_window_counts_query(spark, small_dir).agg(
        F.sum("row_count")).first()[0]
    assert late + counted == keytime.ingest_key_time_lines_query(spark, small_dir).count()


def test_loading_lines_again_adds_no_rows(spark, small_dir):
    import tempfile

    root = tempfile.mkdtemp(prefix="eventide-load-")
    lines = spark.read.parquet(f"{small_dir}/behavior_lines.parquet")
    table, quarantine = f"{root}/records", f"{root}/quarantine"
    hot_items.load_distinct_behavior(spark, lines, table, quarantine)
    first = spark.read.parquet(table).count()
    hot_items.load_distinct_behavior(spark, lines, table, quarantine)
    assert spark.read.parquet(table).count() == first
    assert first == hot_items.behavior_dedup_ingest_query(spark, small_dir).count()


def test_later_loads_keep_what_earlier_ones_stored(spark, tmp_path):
    # Made-up log lines: two loads on one date, each with a rejected line.
    loads = [[(1, "1,10,5,pv,1714953600"), (2, "bad")], [(3, "2,10,5,pv,1714953601"), (4, "worse"), (5, "1,10,5,pv,1714953600")]]
    table, quarantine = str(tmp_path / "records"), str(tmp_path / "quarantine")
    for rows in [*loads, loads[1], loads[0]]:
        lines = spark.createDataFrame(rows, "msg_offset long, value string")
        hot_items.load_distinct_behavior(spark, lines, table, quarantine)
    stored = spark.read.parquet(table).select("user_id", "first_offset", "copies").collect()
    assert sorted(map(tuple, stored)) == [(1, 1, 2), (2, 3, 1)]
    # However often a record is repeated, no row grows with its copies.
    assert not [kind for _, kind in spark.read.parquet(table).dtypes if kind.startswith("array")]
    assert sorted(r.msg_offset for r in spark.read.parquet(f"{table}_lines").collect()) == [1, 3, 5]
    assert sorted(map(tuple, spark.read.parquet(quarantine).collect())) == [(2, "bad"), (4, "worse")]


def test_console_report_has_every_window(spark, capsys):
    # Made-up views over two hours: each 5-minute window end gets a report.
    rows = [(i, f"1,10,5,pv,{1714953600 + 300 * i}") for i in range(24)]
    lines = spark.createDataFrame(rows, "msg_offset long, value string")
    ranked = hot_items.report_hot_items(lines)
    windows = ranked.select("window_end").distinct().count()
    assert windows == 35
    assert capsys.readouterr().out.count("10") >= windows


def test_mean_keeps_all_decimals(spark, tmp_path):
    from datetime import datetime, timezone

    from eventide.plans import sensors

    at = datetime(2024, 5, 6, 8, tzinfo=timezone.utc)
    spark.createDataFrame([(1, "s", 0, 1.005, at), (2, "s", 1, 1.006, at)],
                          "seq long, id string, ts_ms long, temperature double, received_at timestamp"
                          ).write.parquet(str(tmp_path / "sensor_readings.parquet"))
    assert sensors.tumbling_avg_query(spark, str(tmp_path)).first().avg_temp == 1.0055


def test_parsed_rows_and_quarantine_are_stored_from_one_parse(spark, small_dir):
    import tempfile

    from eventide.operators.ingest import BEHAVIOR_COLUMNS, parse_behavior, store_parsed

    root = tempfile.mkdtemp(prefix="eventide-store-")
    lines = spark.read.parquet(f"{small_dir}/behavior_lines.parquet")
    store_parsed(parse_behavior(lines), BEHAVIOR_COLUMNS, ["msg_offset", "value"],
                 f"{root}/records", f"{root}/quarantine")
    assert (spark.read.parquet(f"{root}/records").count()
            + spark.read.parquet(f"{root}/quarantine").count()) == lines.count()


def test_key_time_ingest_stream_routes_every_line_once(spark, small_dir):
    import os
    import tempfile

    from eventide.streaming import jobs

    root = tempfile.mkdtemp(prefix="eventide-ingest-")
    source = jobs.stream_source(spark, small_dir, "keytime_lines")
    jobs.drain(jobs.key_time_ingest_stream(source, f"{root}/valid", f"{root}/quarantine",
                                           os.path.join(root, "ckpt")))
    valid = spark.read.parquet(f"{root}/valid").drop("epoch")
    assert valid.count() == keytime.ingest_key_time_lines_query(spark, small_dir).count()
    assert (valid.count() + spark.read.parquet(f"{root}/quarantine").count()
            == spark.read.parquet(f"{small_dir}/keytime_lines.parquet").count())


def test_short_days_are_stored_in_one_file(spark, tmp_path):
    # Made-up log lines: 40 visitors on each of three days.
    lines = spark.createDataFrame([(i, f"{i},7,1,pv,{i % 3 * 86400}", None) for i in range(120)],
                                  "msg_offset long, value string, received_at timestamp")
    table = tmp_path / "records"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        hot_items.load_distinct_behavior(spark, lines, str(table), str(tmp_path / "quarantine"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert spark.read.parquet(str(table)).count() == 120
    assert [len(list(day.glob("*.parquet"))) for day in table.glob("event_date=*")] == [1, 1, 1]
