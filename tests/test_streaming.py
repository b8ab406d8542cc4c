"""Streaming jobs fed in several deliveries must end with the same rows as the table jobs,
and a restarted query must resume from its checkpoint without losing or repeating rows."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from functools import partial

import duckdb
import pytest
from conftest import assert_same_rows

from eventide.plans import hot_items, keytime, logins, sensors
from eventide.streaming import jobs, keyed_sensors
from eventide.streaming.state import read_epoch_outputs

ORDER = {"keytime_lines": "received_at, line_no", "sensor_readings": "received_at, seq",
         "behavior_lines": "received_at, msg_offset", "login_events": "received_at, event_id"}


def deliveries(src_dir: str, table: str, parts: int, out_root: str) -> str:
    """Write ``table`` as ``parts`` files in arrival order, oldest file first."""
    folder = os.path.join(out_root, f"{table}.parquet")
    os.makedirs(folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW t AS SELECT *, ntile({parts}) OVER (ORDER BY {ORDER[table]}) AS part "
                f"FROM '{src_dir}/{table}.parquet'")
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part-{p:03d}.parquet")
        con.execute(f"COPY (SELECT * EXCLUDE (part) FROM t WHERE part = {p}) TO '{path}' "
                    "(FORMAT parquet)")
        os.utime(path, (1_700_000_000 + p, 1_700_000_000 + p))
    return out_root


def command_deliveries(src_dir: str, parts: int, out_root: str) -> None:
    """Deliver each command with the readings part whose arrival span covers its issue
    time, so a command arrives no later than the readings it gates."""
    folder = os.path.join(out_root, "gate_commands.parquet")
    os.makedirs(folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW r AS SELECT epoch_ms(received_at) AS ms, ntile({parts}) OVER "
                f"(ORDER BY received_at, seq) AS part FROM '{src_dir}/sensor_readings.parquet'")
    con.execute("CREATE VIEW b AS SELECT part, max(ms) AS upto FROM r GROUP BY part")
    con.execute(f"CREATE VIEW c AS SELECT g.*, coalesce((SELECT min(part) FROM b "
                f"WHERE b.upto >= g.issued_ms), {parts}) AS part "
                f"FROM '{src_dir}/gate_commands.parquet' g")
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part-{p:03d}.parquet")
        con.execute(f"COPY (SELECT * EXCLUDE (part) FROM c WHERE part = {p}) TO '{path}' "
                    "(FORMAT parquet)")
        os.utime(path, (1_700_000_000 + p, 1_700_000_000 + p))


@pytest.fixture(scope="module")
def split_dir(small_dir):
    root = tempfile.mkdtemp(prefix="eventide-deliveries-")
    for table in ORDER:
        deliveries(small_dir, table, 4, root)
    command_deliveries(small_dir, 4, root)
    return root


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    """Spread every table over several micro-batches."""
    monkeypatch.setattr(jobs, "stream_source", partial(jobs.stream_source, max_files_per_trigger=1))


@pytest.fixture(scope="module")
def shuffled_dir(small_dir):
    """Files whose arrival times overlap, the newest rows first and the commands last."""
    root = tempfile.mkdtemp(prefix="eventide-shuffled-")
    con = duckdb.connect()
    for table, key, first in (("sensor_readings", "(hash(seq) % 2) + (received_at < TIMESTAMPTZ '2024-05-06 09:00:00Z')::INT", 1),
                              ("gate_commands", "cmd_id % 2", 9)):
        os.makedirs(os.path.join(root, f"{table}.parquet"))
        for p in range(3):
            path = os.path.join(root, f"{table}.parquet", f"part-{p}.parquet")
            con.execute(f"COPY (SELECT * FROM '{small_dir}/{table}.parquet' WHERE {key} = {p}) TO '{path}' (FORMAT parquet)")
            os.utime(path, (1_700_000_000 + first + p, 1_700_000_000 + first + p))
    return root


@pytest.mark.parametrize("start, result, table_job", [
    (keyed_sensors.jump_alerts_stream, keyed_sensors.JUMPS, sensors.jump_alerts_query),
    (keyed_sensors.rising_alarms_stream, keyed_sensors.RISES, sensors.rising_alarms_query)])
def test_alerts_do_not_depend_on_file_order_or_restarts(spark, small_dir, shuffled_dir, tmp_path, start, result, table_job):
    live, out, ckpt = (str(tmp_path / x) for x in ("sensor_readings.parquet", "out", "ckpt"))
    os.mkdir(live)
    last = spark.read.parquet(f"{small_dir}/sensor_readings.parquet").agg({"received_at": "max"}).first()[0]
    job = lambda clock: start(jobs.stream_source(spark, str(tmp_path), "sensor_readings"), clock, out, ckpt, disorder="3 hours")
    files = sorted(os.listdir(f"{shuffled_dir}/sensor_readings.parquet"), reverse=True)
    for file in files:  # the stream stops after each file and starts again
        shutil.copy(f"{shuffled_dir}/sensor_readings.parquet/{file}", live)
        keyed_sensors.run_finite(spark, str(tmp_path), job, last if file == files[-1] else None)
    found = keyed_sensors.on_time(spark, out, result).toPandas()
    assert_same_rows(found[table_job(spark, small_dir).columns], table_job(spark, small_dir).toPandas())


def test_readings_behind_the_clock_are_written_as_late(spark, small_dir, shuffled_dir, tmp_path):
    out = str(tmp_path / "out")
    last = spark.read.parquet(f"{small_dir}/sensor_readings.parquet").agg({"received_at": "max"}).first()[0]
    keyed_sensors.run_finite(spark, str(tmp_path), lambda clock: keyed_sensors.jump_alerts_stream(
        jobs.stream_source(spark, shuffled_dir, "sensor_readings"), clock, out, str(tmp_path / "ckpt"), threshold=-1.0, disorder="60 seconds"), last)
    rows = spark.read.schema(keyed_sensors.JUMPS).parquet(out)
    assert rows.filter("late").count() > 0
    # With a threshold below 0 every reading comes out once, judged or late, unless it has no temperature.
    judged = spark.read.parquet(f"{small_dir}/sensor_readings.parquet").filter("temperature IS NOT NULL").select("seq")
    assert_same_rows(rows.filter("temperature IS NOT NULL").select("seq").toPandas(), judged.toPandas())


def test_gate_waits_for_commands_that_come_later(spark, small_dir, shuffled_dir):
    streamed = keyed_sensors.control_gate_stream_query(spark, shuffled_dir).toPandas()
    assert_same_rows(streamed, sensors.control_gate_query(spark, small_dir).toPandas())


@pytest.mark.parametrize("disorder, passed, late", [(keyed_sensors.ANY_DISORDER, [1], []), ("1 hour", [], [("a", 0, 3600_000)])])
def test_gate_command_in_a_later_file(spark, tmp_path, disorder, passed, late):
    # Made-up input: the second file opens the gate for a reading of the first, whose own
    # command is two hours newer.
    readings, commands = "seq long, id string, ts_ms long, temperature double", "sensor_id string, duration_ms long, issued_ms long"
    spark.createDataFrame([(1, "a", 1800_000, 20.0)], readings).write.parquet(str(tmp_path / "readings"))
    read = lambda name, schema: spark.readStream.schema(schema).parquet(str(tmp_path / name))
    job = lambda clock: keyed_sensors.control_gate_stream(read("readings", readings), read("commands", commands), clock, str(tmp_path / "out"),
                                                          str(tmp_path / "ckpt"), disorder=disorder)
    for command, last in ((("b", 3600_000, 7200_000), None), (("a", 3600_000, 0), dt.datetime(1970, 1, 1, 3, tzinfo=dt.timezone.utc))):
        spark.createDataFrame([command], commands).write.mode("append").parquet(str(tmp_path / "commands"))
        keyed_sensors.run_finite(spark, str(tmp_path), job, last)
    assert [r.seq for r in keyed_sensors.on_time(spark, str(tmp_path / "out"), keyed_sensors.PASSED).collect()] == passed
    rows = spark.read.schema(keyed_sensors.PASSED).parquet(str(tmp_path / "out")).filter("late").select("id", "ts_ms", "duration_ms")
    assert list(map(tuple, rows.collect())) == late


def test_late_rows_stream_equals_table_job(spark, small_dir, split_dir):
    streamed = jobs.late_rows_stream_query(spark, split_dir).toPandas()
    assert_same_rows(streamed, keytime.late_rows_query(spark, small_dir).toPandas())


def test_jump_alerts_stream_equals_table_job(spark, small_dir, split_dir):
    streamed = keyed_sensors.jump_alerts_stream_query(spark, split_dir).toPandas()
    assert_same_rows(streamed, sensors.jump_alerts_query(spark, small_dir).toPandas())


def test_window_stats_stream_equals_table_job(spark, small_dir, split_dir):
    streamed = jobs.sensor_window_stats_stream_query(spark, split_dir).toPandas()
    assert_same_rows(streamed, sensors.sensor_window_stats_batch(spark, small_dir).toPandas())


def test_hot_items_stream_equals_table_job(spark, small_dir, split_dir):
    streamed = jobs.hot_items_stream_query(spark, split_dir).toPandas()
    assert_same_rows(streamed, hot_items.hot_items_stream_batch(spark, small_dir).toPandas())
    counts = jobs.item_view_counts_stream_query(spark, split_dir).toPandas()
    assert_same_rows(counts, hot_items.item_view_counts_stream_batch(spark, small_dir).toPandas())


def test_topic_to_index_stream_equals_table_job(spark, small_dir, split_dir):
    streamed = jobs.hot_item_topic_to_index_query(spark, split_dir).toPandas()
    assert_same_rows(streamed, hot_items.hot_item_to_index(spark, small_dir).toPandas())


@pytest.mark.parametrize("stream, table_job", [
    (jobs.hot_item_documents_query, lambda *tables: hot_items.hot_item_documents(hot_items.hot_item_to_index(*tables))),
    (jobs.hot_item_topic_to_index_query, hot_items.hot_item_to_index),
    (jobs.hot_items_stream_query, hot_items.hot_items_stream_batch),
    (jobs.item_view_counts_stream_query, hot_items.item_view_counts_stream_batch),
])
def test_item_counts_are_dealt_over_tasks_by_their_number(spark, small_dir, split_dir, monkeypatch, stream, table_job):
    monkeypatch.setattr(jobs, "COUNTS_PER_TASK", 200)
    assert_same_rows(stream(spark, split_dir).toPandas(), table_job(spark, small_dir).toPandas())


def test_freezing_and_feed_streams_deliver_every_row_once(spark, small_dir, split_dir):
    alerts = jobs.freezing_alerts_stream_query(spark, split_dir).toPandas()
    assert_same_rows(alerts, sensors.freezing_alerts_query(spark, small_dir).toPandas())
    feed = jobs.sensor_feed_ingest_query(spark, split_dir).toPandas()
    assert_same_rows(feed, sensors.sensor_feed_ingest_query(spark, small_dir).toPandas())


def test_late_window_stream_equals_table_job(spark, small_dir, split_dir):
    streamed = jobs.late_window_stream_query(spark, split_dir).toPandas()
    assert_same_rows(streamed, keytime.late_window_counts_query(spark, small_dir).toPandas())


def test_watermarked_counts_stream_equals_table_job(spark, small_dir, split_dir):
    streamed = jobs.watermarked_counts_stream_query(spark, split_dir).toPandas()
    assert_same_rows(streamed, keytime.watermarked_counts_query(spark, small_dir).toPandas())


def test_sql_over_the_live_stream_equals_table_job(spark, small_dir, split_dir):
    streamed = jobs.sql_tumbling_count_stream_query(spark, split_dir).toPandas()
    assert_same_rows(streamed, sensors.sql_tumbling_count_query(spark, small_dir).toPandas())


def test_allowed_lateness_stream_equals_table_job(spark, small_dir, split_dir):
    streamed = jobs.allowed_lateness_stream_query(spark, split_dir).toPandas()
    assert_same_rows(streamed,
                     keytime.allowed_lateness_firings_query(spark, small_dir).toPandas())


def test_early_firing_stream_equals_table_job(spark, small_dir, split_dir):
    streamed = jobs.early_firing_stream_query(spark, split_dir).toPandas()
    assert_same_rows(streamed, sensors.early_firing_counts_query(spark, small_dir).toPandas())


def test_rising_alarms_stream_equals_table_job(spark, small_dir, split_dir):
    streamed = keyed_sensors.rising_alarms_stream_query(spark, split_dir).toPandas()
    assert_same_rows(streamed, sensors.rising_alarms_query(spark, small_dir).toPandas())


def test_login_sequence_stream_equals_table_job(spark, small_dir, split_dir):
    streamed = jobs.login_fail_sequence_stream_query(spark, split_dir).toPandas()
    assert_same_rows(streamed, logins.login_fail_sequence_query(spark, small_dir).toPandas())


def test_control_gate_stream_equals_table_job(spark, small_dir, split_dir):
    streamed = keyed_sensors.control_gate_stream_query(spark, split_dir).toPandas()
    assert_same_rows(streamed, sensors.control_gate_query(spark, small_dir).toPandas())


def test_restart_resumes_from_checkpoint(spark, small_dir):
    root = tempfile.mkdtemp(prefix="eventide-restart-")
    full = deliveries(small_dir, "keytime_lines", 4, os.path.join(root, "all"))
    live = os.path.join(root, "live", "keytime_lines.parquet")
    os.makedirs(live)
    files = sorted(os.listdir(os.path.join(full, "keytime_lines.parquet")))
    out, ckpt, state = (os.path.join(root, d) for d in ("out", "ckpt", "state"))

    def run():
        source = jobs.stream_source(spark, os.path.join(root, "live"), "keytime_lines")
        jobs.drain(jobs.late_rows_stream(source, f"{out}/main", f"{out}/late", ckpt, state))

    for name in files[:2]:
        os.link(os.path.join(full, "keytime_lines.parquet", name), os.path.join(live, name))
    run()
    for name in files[2:]:
        os.link(os.path.join(full, "keytime_lines.parquet", name), os.path.join(live, name))
    run()
    main = read_epoch_outputs(spark, f"{out}/main", jobs.LATE_ROWS_SCHEMA)
    late = read_epoch_outputs(spark, f"{out}/late", jobs.LATE_ROWS_SCHEMA)
    assert_same_rows(main.unionByName(late).toPandas(),
                     keytime.late_rows_query(spark, small_dir).toPandas())


def test_relay_refuses_its_own_topic():
    from eventide.sinks.topics import check_relay_topics

    with pytest.raises(ValueError):
        check_relay_topics("behavior", "behavior")


def test_replayed_batch_delivers_rows_once(spark, small_dir, split_dir):
    """Forget the last committed batch, as after a crash between writing and committing:
    the restarted query replays it and must end with the same rows, none twice."""
    from eventide.streaming import keytime_jobs as kj

    root = tempfile.mkdtemp(prefix="eventide-replay-")
    out, ckpt, state = (os.path.join(root, d) for d in ("out", "ckpt", "state"))

    def run():
        source = jobs.stream_source(spark, split_dir, "keytime_lines")
        jobs.drain(kj.lateness_firings_stream(source, out, ckpt, state))

    run()
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    run()
    kj.finish_lateness_firings(spark, out, state)
    assert_same_rows(kj.read_firings(spark, out).toPandas(),
                     keytime.allowed_lateness_firings_query(spark, small_dir).toPandas())
