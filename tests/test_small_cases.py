"""Small hand-built inputs with known results, one per rule of the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from eventide.operators.early_firing import early_firing_counts
from eventide.operators.gating import gate
from eventide.operators.ingest import parse_behavior, parse_key_time
from eventide.operators.lateness import lateness_firings, with_clock
from eventide.operators.ordering import global_prior_max
from eventide.operators.windows import window_aggregate
from eventide.plans import keytime, logins
from eventide.plans.hot_items import hot_items, item_view_counts
from eventide.plans.tables_sql import keyed_min_max
from eventide.streaming.jobs import pane_counts

BASE = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def key_lines(spark, seconds, key="a"):
    """Valid key/time rows arriving one second apart in the given order."""
    rows = [(i, key, at(s), at(1000 + i)) for i, s in enumerate(seconds)]
    return spark.createDataFrame(rows, "line_no long, key string, ts timestamp, received_at timestamp")


def epoch_s(ts: dt.datetime) -> float:
    """Seconds after BASE; collected timestamps come back naive, in UTC."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (ts - BASE).total_seconds()


def test_watermarked_counts_drop_lines_of_closed_windows(spark):
    clocked = with_clock(key_lines(spark, [1, 2, 14, 3, 15, 4]), keytime.ARRIVAL)
    got = keytime.watermarked_counts(clocked, "5 seconds", "10 seconds").collect()
    assert sorted((epoch_s(r.window_end), r.row_count) for r in got) == [(5, 3), (15, 1), (20, 1)]


def test_allowed_lateness_firings(spark):
    clocked = with_clock(key_lines(spark, [1, 2, 20, 3, 30, 4, 15]), keytime.ARRIVAL)
    got = lateness_firings(clocked, "key", "10 seconds", "10 seconds", "10 seconds",
                           keytime.ARRIVAL).collect()
    rows = sorted((epoch_s(r.window_end), r.firing, r.row_count, r.is_update) for r in got)
    assert rows == [(10, 1, 2, False), (10, 2, 3, True), (20, 1, 1, False),
                    (30, 1, 1, False), (40, 1, 1, False)]


def test_late_window_side_output(spark):
    clocked = with_clock(key_lines(spark, [1, 5, 3, 12, 4, 11]), keytime.ARRIVAL)
    split = keytime.late_window_split(clocked)
    counts = split.where(~F.col("_late")).groupBy("window_end").count().collect()
    assert sorted((epoch_s(r.window_end), r["count"]) for r in counts) == [(10, 3), (20, 2)]
    assert [epoch_s(r.ts) for r in split.where("_late").collect()] == [4]


def test_late_rows_against_ascending_watermark(spark):
    routed = keytime.late_rows(with_clock(key_lines(spark, [1, 5, 3, 12, 4, 11]), keytime.ARRIVAL))
    assert sorted(epoch_s(r.ts) for r in routed.where("is_late").collect()) == [3, 4, 11]
    equal = keytime.late_rows(with_clock(key_lines(spark, [5, 5]), keytime.ARRIVAL))
    assert equal.where("is_late").count() == 0


def test_tasks_of_the_clock_do_not_grow_with_the_table(spark):
    lines = spark.range(20_000).select("id", F.timestamp_seconds("id").alias("ts"), F.timestamp_seconds("id").alias("received_at"))
    clocked = global_prior_max(lines.withColumn("_us", F.unix_micros("ts")), "received_at", ["received_at", "id"], "_us", rows_per_bucket=200)
    assert clocked.where("coalesce(prior_max, -1000000) != (id - 1) * 1000000").count() == 0
    # Four shuffle partitions would get 5,000 rows each.
    assert max(n for _, n in clocked.groupBy(F.spark_partition_id()).count().collect()) <= 2_000


def test_clock_deals_its_rows_evenly_to_tasks(spark):
    lines = spark.range(20_000).select("id", F.timestamp_seconds("id").alias("received_at"), (F.col("id") * 7 % 1000).alias("_us"))
    clocked = global_prior_max(lines, "received_at", ["received_at", "id"], "_us", rows_per_bucket=1_000)
    tasks = [n for _, n in clocked.groupBy(F.spark_partition_id()).count().collect()]
    # Dealt by their hash, several buckets would share a task.
    assert sum(tasks) == 20_000 and max(tasks) <= 1_100


def test_views_are_counted_in_the_tasks_of_the_clock(spark):
    views = spark.range(20_000).select("id", F.col("id").alias("item_id"), F.timestamp_seconds("id").alias("ts"),
                                       F.timestamp_seconds("id").alias("received_at"), (F.col("id") * 1_000_000).alias("_us"))
    clocked = global_prior_max(views, "received_at", ["received_at", "id"], "_us", rows_per_bucket=1_000, keep_bucket=True)
    counts = pane_counts(clocked.withColumn("prior_max", F.timestamp_micros("prior_max")), 300_000_000, 12)
    tasks = counts.groupBy(F.spark_partition_id()).agg(F.count("_n"), F.sum("_n")).collect()
    # Shuffled by item and pane, all 20,000 counts would meet in one or a few tasks.
    assert sum(viewed for _, _, viewed in tasks) == 20_000 and max(n for _, n, _ in tasks) <= 1_100


def test_watermark_trace_first_line_has_none(spark):
    trace = keytime.watermark_trace(with_clock(key_lines(spark, [20, 25, 22]), keytime.ARRIVAL))
    marks = [r.watermark for r in trace.orderBy("line_no").collect()]
    assert marks[0] is None and epoch_s(marks[1]) == 10 and epoch_s(marks[2]) == 15


def logins_df(spark, events):
    rows = [(i, user, f"10.0.0.{i}", kind, at(s), at(1000 + i))
            for i, (user, kind, s) in enumerate(events)]
    return spark.createDataFrame(
        rows, "event_id long, user_id string, ip string, event_type string, ts timestamp, "
              "received_at timestamp")


def test_login_sequence_overlapping_matches(spark):
    got = logins.fail_sequences(logins.kept_logins(logins_df(
        spark, [("1", "fail", 0), ("1", "fail", 1), ("1", "fail", 2), ("1", "fail", 3)])))
    assert sorted(r.first_event_id for r in got.collect()) == [0, 1]


def test_login_sequence_needs_consecutive_failures_within_bound(spark):
    broken = logins_df(spark, [("1", "fail", 0), ("1", "fail", 1), ("1", "success", 2),
                               ("1", "fail", 3)])
    assert logins.fail_sequences(logins.kept_logins(broken)).count() == 0
    slow = logins_df(spark, [("1", "fail", 0), ("1", "fail", 5), ("1", "fail", 10)])
    assert logins.fail_sequences(logins.kept_logins(slow)).count() == 0
    other_case = logins_df(spark, [("1", "fail", 0), ("1", "FAIL", 1), ("1", "fail", 2)])
    assert logins.fail_sequences(logins.kept_logins(other_case)).count() == 0


def test_login_sequence_reports_ips_in_order(spark):
    got = logins.fail_sequences(logins.kept_logins(logins_df(
        spark, [("1", "fail", 0), ("2", "fail", 1), ("1", "fail", 2), ("1", "fail", 4),
                ("2", "success", 5)]))).collect()
    assert [(r.user_id, r.ip_1, r.ip_2, r.ip_3) for r in got] == [
        ("1", "10.0.0.0", "10.0.0.2", "10.0.0.3")]


def readings_df(spark, values, key="s1", step_ms=1000, times_ms=None):
    times_ms = times_ms or [i * step_ms for i in range(len(values))]
    rows = [(i, key, t, v, BASE + dt.timedelta(milliseconds=t))
            for i, (t, v) in enumerate(zip(times_ms, values))]
    return spark.createDataFrame(
        rows, "seq long, id string, ts_ms long, temperature double, received_at timestamp")


def commands_df(spark, rows):
    return spark.createDataFrame(
        [(i, k, d, t) for i, (k, d, t) in enumerate(rows)],
        "cmd_id long, sensor_id string, duration_ms long, issued_ms long")


def test_gate_closes_at_earliest_pending_expiry(spark):
    readings = readings_df(spark, [1.0, 2.0, 3.0, 4.0], times_ms=[1, 4, 5, 6]).select(
        "seq", "id", "ts_ms", "temperature")
    cmds = commands_df(spark, [("s1", 5, 0), ("s1", 10, 3), ("s1", 0, 4), ("s1", None, 4)])
    assert sorted(r.ts_ms for r in gate(readings, cmds).collect()) == [1, 4]


def test_gate_keys_match_exactly(spark):
    readings = readings_df(spark, [1.0], key="sensor_2", times_ms=[1]).select(
        "seq", "id", "ts_ms", "temperature")
    cmds = commands_df(spark, [("Sensor2", 5000, 0)])
    assert gate(readings, cmds).count() == 0


def test_sliding_min_two_windows_per_row(spark):
    df = spark.createDataFrame([("s", at(1), 7.0), ("s", at(6), 9.0)],
                               "id string, ts timestamp, temperature double")
    got = window_aggregate(df, ["id"], "ts", "10 seconds", "5 seconds",
                           [("m", "min", "temperature")]).collect()
    assert sorted((epoch_s(r.window_end), r.m) for r in got) == [(5, 7.0), (10, 7.0), (15, 9.0)]


def test_early_firing_ticks_and_final(spark):
    df = spark.createDataFrame([("s", at(7.2)), ("s", at(8.0))], "id string, t timestamp")
    got = early_firing_counts(df, "id", "t", "10 seconds", "1 second").collect()
    assert sorted((epoch_s(r.tick), r.reading_count, r.is_final) for r in got) == [
        (8, 1, False), (9, 2, False), (10, 2, True)]


def test_hot_items_ties_by_item_id(spark):
    views = spark.createDataFrame([(7, at(0)), (7, at(0)), (3, at(0)), (5, at(0)), (9, at(0))],
                                  "item_id long, ts timestamp")
    ranked = hot_items(item_view_counts(views)).collect()
    ends = sorted({epoch_s(r.window_end) for r in ranked})
    assert ends == [300 * i for i in range(1, 13)]
    for end in ends:
        assert [r.item_id for r in sorted(ranked, key=lambda r: r.rank)
                if epoch_s(r.window_end) == end] == [7, 3, 5]


def test_keyed_min_max(spark):
    df = spark.createDataFrame([(1, -2), (1, 2), (2, None)], "key int, a int")
    got = {r.key: (r.min_a, r.max_a) for r in keyed_min_max(df).collect()}
    assert got == {1: (-2, 2), 2: (None, None)}


def test_behavior_parse_rejects_short_and_non_numeric_lines(spark):
    lines = spark.createDataFrame(
        [(0, "1,2,3,pv"), (1, "1,x,3,pv,5"), (2, "1,2,3,pv,5,extra"), (3, "1,2,3,pv,5\r"),
         (4, "1,2,3,pv,5,,"), (5, "+1,-2,3,PV,0"), (6, "1, 2,3,pv,5")],
        "msg_offset long, value string")
    valid = {r.msg_offset: r for r in parse_behavior(lines).where("valid").collect()}
    assert sorted(valid) == [2, 4, 5]
    assert valid[5].behavior == "PV" and valid[5].user_id == 1 and valid[5].item_id == -2


def test_key_time_parse(spark):
    lines = spark.createDataFrame(
        [(0, "a 1"), (1, "a  1"), (2, " a 1"), (3, "a\t1"), (4, "a 1x"), (5, "a 1 tail"),
         (6, "a"), (7, ""), (8, " 1")], "line_no long, value string")
    valid = {r.line_no: r.key for r in parse_key_time(lines).where("valid").collect()}
    assert valid == {0: "a", 5: "a", 8: ""}
