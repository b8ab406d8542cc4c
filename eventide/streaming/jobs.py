"""Continuous versions of the jobs, on Structured Streaming.

Sources are folders of Parquet files read with ``readStream`` (a topic or socket feed in
production); each new file is one delivery, and later deliveries hold later arrivals.
Stateless jobs are plain streaming queries. Jobs whose decisions depend on earlier rows
and one clock for all keys (late rows, open windows) run in ``foreachBatch``:
each micro-batch is processed with the same batch operators as the table jobs, in arrival
order, starting from state carried from the previous epoch (see
:mod:`eventide.streaming.state`). Decisions therefore never depend on where the input was
cut into batches, and a restarted query resumes from its checkpoint without losing or
repeating rows.

Each ``*_query(spark, tables_dir)`` runs its job over a table until the input is drained
and returns what the job's sink holds.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.ingest import behavior_records, key_time_records
from eventide.operators.lateness import with_clock
from eventide.operators.ordering import BUCKET
from eventide.plans.hot_items import SLIDE, VIEW, WINDOW, hot_items
from eventide.plans.sensors import exact_part, mean_of, other_part, typed_readings
from eventide.session import ensure_utc, is_file, scratch_path
from eventide.sinks.search import read_index, store_requests
from eventide.sinks.topics import check_relay_topics, value_only
from eventide.sources.tables import SCHEMAS, table_path
from eventide.streaming.state import EpochStore, read_epoch_outputs, write_epoch_output


def stream_source(spark: SparkSession, tables_dir: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """One table as a stream. A folder table streams its files; a single-file table streams
    that file from its folder. A micro-batch takes all files that are there, or at most
    ``max_files_per_trigger``."""
    ensure_utc(spark)
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, _, file = path.rpartition("/")
        return reader.option("pathGlobFilter", file).parquet(folder)
    return reader.option("pathGlobFilter", "*.parquet").parquet(path)


def drain(query, timeout_s: float | None = None) -> None:
    """Process everything available, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _job_paths(spark: SparkSession, job: str) -> tuple[str, str, str]:
    base = scratch_path(spark, "streams", job)
    return f"{base}/out", f"{base}/checkpoint", f"{base}/state"


# ----------------------------------------------------------------------------- stateless


def sensor_feed_ingest(readings: DataFrame, out: str, checkpoint: str):
    """Append every reading as a typed record; the checkpoint makes restarts exact."""
    return (typed_readings(readings).writeStream.format("parquet")
            .option("path", out).option("checkpointLocation", checkpoint)
            .outputMode("append").start())


def sensor_feed_ingest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt, _ = _job_paths(spark, "sensor_feed_ingest")
    drain(sensor_feed_ingest(stream_source(spark, tables_dir, "sensor_readings"), out, ckpt))
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
                           T.StructField("ts", T.TimestampType()),
                           T.StructField("temperature", T.DoubleType())])
    return spark.read.schema(schema).parquet(out)


def freezing_alerts_stream(readings: DataFrame, main_out: str, alerts_out: str,
                           checkpoint: str, limit: float = 35.0):
    """Feed the main sink (every reading) and the alert sink (below ``limit``) from one
    read of each micro-batch."""
    def route(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            write_epoch_output(batch, main_out, epoch)
            write_epoch_output(batch.where(F.col("temperature") < F.lit(limit))
                               .select("seq", "id", "temperature"), alerts_out, epoch)
        finally:
            batch.unpersist()

    return (readings.writeStream.foreachBatch(route)
            .option("checkpointLocation", checkpoint).start())


def freezing_alerts_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt, _ = _job_paths(spark, "freezing_alerts_stream")
    drain(freezing_alerts_stream(stream_source(spark, tables_dir, "sensor_readings"),
                                 f"{out}/main", f"{out}/alerts", ckpt))
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
                           T.StructField("temperature", T.DoubleType())])
    return read_epoch_outputs(spark, f"{out}/alerts", schema)


def topic_relay_to_path(source: DataFrame, source_name: str, target_name: str, out: str,
                        checkpoint: str):
    """The relay with a file sink standing for the target topic (same payload and
    checkpointed offsets as :func:`eventide.sinks.topics.relay`)."""
    check_relay_topics(source_name, target_name)
    return (value_only(source).writeStream.format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).start())


def topic_relay_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt, _ = _job_paths(spark, "topic_relay")
    drain(topic_relay_to_path(stream_source(spark, tables_dir, "behavior_lines"),
                              "behavior_lines", "behavior_lines_relayed", out, ckpt))
    return spark.read.schema("value string").parquet(out)


def key_time_ingest_stream(lines: DataFrame, out: str, quarantine_out: str, checkpoint: str):
    """Parse socket lines as they arrive: typed rows to ``out``, rejected lines unchanged
    (with their line numbers) to ``quarantine_out``, both from one parse of each batch."""
    from eventide.operators.ingest import KEY_TIME_COLUMNS, parse_key_time, split_valid

    def route(batch: DataFrame, epoch: int) -> None:
        parsed = parse_key_time(batch)
        parsed.persist()
        try:
            valid, rejected = split_valid(parsed, KEY_TIME_COLUMNS,
                                          ["line_no", "value", "received_at"])
            write_epoch_output(valid, out, epoch)
            write_epoch_output(rejected, quarantine_out, epoch)
        finally:
            parsed.unpersist()

    return lines.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint).start()


def keyed_min_max_updates(values: DataFrame, out: str, checkpoint: str):
    """Keyed minimum and maximum as an update changelog: each micro-batch emits the keys
    whose result it changed, tagged with the batch."""
    agg = values.groupBy("key").agg(F.min("a").alias("min_a"), F.max("a").alias("max_a"))

    def emit(batch: DataFrame, epoch: int) -> None:
        write_epoch_output(batch.withColumn("batch_id", F.lit(epoch).cast("bigint")), out, epoch)

    return (agg.writeStream.outputMode("update").foreachBatch(emit)
            .option("checkpointLocation", checkpoint).start())


def keyed_min_max_updates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt, _ = _job_paths(spark, "keyed_min_max_updates")
    drain(keyed_min_max_updates(stream_source(spark, tables_dir, "keyed_values"), out, ckpt))
    schema = T.StructType([T.StructField("key", T.IntegerType()),
                           T.StructField("min_a", T.IntegerType()),
                           T.StructField("max_a", T.IntegerType()),
                           T.StructField("batch_id", T.LongType())])
    return read_epoch_outputs(spark, out, schema)


def processing_time_counts(readings: DataFrame, out: str, checkpoint: str,
                           size: str = "5 seconds"):
    """Tumbling counts per sensor over the wall-clock time each row is processed, emitted
    as updates. Results depend on when rows are processed, by design."""
    stamped = readings.withColumn("processed_at", F.current_timestamp())
    counts = (stamped.groupBy("id", F.window("processed_at", size))
              .agg(F.count(F.lit(1)).alias("reading_count"))
              .select("id", F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), "reading_count"))

    def emit(batch: DataFrame, epoch: int) -> None:
        write_epoch_output(batch, out, epoch)

    return (counts.writeStream.outputMode("update").foreachBatch(emit)
            .option("checkpointLocation", checkpoint).start())


def processing_time_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt, _ = _job_paths(spark, "processing_time_counts")
    drain(processing_time_counts(stream_source(spark, tables_dir, "sensor_readings"), out, ckpt))
    schema = T.StructType([T.StructField("id", T.StringType()),
                           T.StructField("window_start", T.TimestampType()),
                           T.StructField("window_end", T.TimestampType()),
                           T.StructField("reading_count", T.LongType())])
    updates = read_epoch_outputs(spark, out, schema)
    # Counts only grow, so the last update of a window is its largest.
    return updates.groupBy("id", "window_start", "window_end").agg(
        F.max("reading_count").alias("reading_count"))


# ------------------------------------------------------------ stateful, via foreachBatch


def _carried_prior(clocked: DataFrame, carried_us: int | None) -> DataFrame:
    """Combine the in-batch clock with the clock carried from earlier batches."""
    if carried_us is None:
        return clocked
    carried = F.timestamp_micros(F.lit(carried_us))
    return clocked.withColumn("prior_max", F.greatest(F.col("prior_max"), carried))


def _max_us(df: DataFrame, col: str) -> int | None:
    return df.agg(F.max(F.unix_micros(col))).first()[0]


def late_rows_stream(lines: DataFrame, main_out: str, late_out: str, checkpoint: str,
                     state_root: str):
    """Route each valid line to the main or the late sink against an ascending watermark
    carried across batches (one clock for all keys)."""
    store = EpochStore(state_root)

    def route(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        carried = store.read_value(spark, "clock", epoch)
        valid = key_time_records(batch)
        valid.persist()
        try:
            clocked = _carried_prior(with_clock(valid, ("received_at", "line_no")), carried)
            routed = clocked.select("line_no", "key", "ts", F.coalesce(
                F.col("ts") < F.col("prior_max"), F.lit(False)).alias("is_late"))
            routed.persist()
            write_epoch_output(routed.where(~F.col("is_late")), main_out, epoch)
            write_epoch_output(routed.where("is_late"), late_out, epoch)
            routed.unpersist()
            batch_max = _max_us(valid, "ts")
            new_clock = max(v for v in (carried, batch_max) if v is not None) \
                if (carried is not None or batch_max is not None) else None
            store.write_value(spark, "clock", epoch, new_clock)
        finally:
            valid.unpersist()

    return (lines.writeStream.foreachBatch(route)
            .option("checkpointLocation", checkpoint).start())


LATE_ROWS_SCHEMA = T.StructType([T.StructField("line_no", T.LongType()),
                                 T.StructField("key", T.StringType()),
                                 T.StructField("ts", T.TimestampType()),
                                 T.StructField("is_late", T.BooleanType())])


def late_rows_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt, state = _job_paths(spark, "late_rows_stream")
    drain(late_rows_stream(stream_source(spark, tables_dir, "keytime_lines"),
                           f"{out}/main", f"{out}/late", ckpt, state))
    return read_epoch_outputs(spark, f"{out}/main", LATE_ROWS_SCHEMA).unionByName(
        read_epoch_outputs(spark, f"{out}/late", LATE_ROWS_SCHEMA))


WINDOW_STATE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("_end", T.LongType()),
    T.StructField("reading_count", T.LongType()), T.StructField("_sum", T.DecimalType(38, 15)),
    T.StructField("_other", T.DoubleType()),
    T.StructField("_n", T.LongType()), T.StructField("min_temp", T.DoubleType()),
    T.StructField("max_temp", T.DoubleType())])
WINDOW_STATS_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("reading_count", T.LongType()), T.StructField("avg_temp", T.DoubleType()),
    T.StructField("min_temp", T.DoubleType()), T.StructField("max_temp", T.DoubleType())])


def sensor_window_stats_stream(readings: DataFrame, out: str, checkpoint: str,
                               state_root: str, size_ms: int = 5000, delay_ms: int = 10_000):
    """Per-sensor event-time window statistics, appended once each window closes.

    State carried between batches: the clock (highest ts_ms so far) and the partial
    aggregates of windows still open. A reading whose window the clock had closed on
    arrival is dropped.
    """
    store = EpochStore(state_root)

    def process(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        carried_ms = store.read_value(spark, "clock", epoch)
        open_windows = store.read_table(spark, "open", epoch, WINDOW_STATE_SCHEMA)
        rows = batch.select("seq", "id", "ts_ms", "temperature", "received_at",
                            F.timestamp_millis("ts_ms").alias("ts"))
        rows.persist()
        try:
            clocked = with_clock(rows, ("received_at", "seq"), "ts").withColumn(
                "prior_ms", F.unix_millis("prior_max"))
            if carried_ms is not None:
                clocked = clocked.withColumn(
                    "prior_ms", F.greatest(F.col("prior_ms"), F.lit(carried_ms)))
            end = (F.floor(F.col("ts_ms") / size_ms) + 1).cast("bigint") * size_ms
            kept = clocked.withColumn("_end", end).where(
                F.col("prior_ms").isNull() | (F.col("prior_ms") < F.col("_end") + (delay_ms - 1)))
            fresh = kept.groupBy("id", "_end").agg(
                F.count(F.lit(1)).alias("reading_count"),
                F.sum(exact_part("temperature")).cast("decimal(38,15)").alias("_sum"),
                F.sum(other_part("temperature")).alias("_other"),
                F.count("temperature").alias("_n"), F.min("temperature").alias("min_temp"),
                F.max("temperature").alias("max_temp"))
            merged = fresh.unionByName(open_windows).groupBy("id", "_end").agg(
                F.sum("reading_count").alias("reading_count"),
                F.sum("_sum").cast("decimal(38,15)").alias("_sum"), F.sum("_other").alias("_other"),
                F.sum("_n").alias("_n"), F.min("min_temp").alias("min_temp"),
                F.max("max_temp").alias("max_temp"))
            merged.persist()
            batch_max = rows.agg(F.max("ts_ms")).first()[0]
            clock = max(v for v in (carried_ms, batch_max) if v is not None) \
                if (carried_ms is not None or batch_max is not None) else None
            closed = F.lit(False) if clock is None else \
                (F.col("_end") + (delay_ms - 1) <= F.lit(clock))
            write_epoch_output(merged.where(closed).select(
                "id", F.timestamp_millis("_end").alias("window_end"), "reading_count",
                mean_of("_sum", "_other", "_n").alias("avg_temp"),
                "min_temp", "max_temp"), out, epoch)
            store.write_table(spark, "open", epoch,
                              merged.where(~closed).select(*WINDOW_STATE_SCHEMA.names))
            store.write_value(spark, "clock", epoch, clock)
            merged.unpersist()
        finally:
            rows.unpersist()

    return (readings.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint).start())


def run_sensor_window_stats_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt, state = _job_paths(spark, "sensor_window_stats_stream")
    drain(sensor_window_stats_stream(stream_source(spark, tables_dir, "sensor_readings"),
                                     out, ckpt, state))
    return read_epoch_outputs(spark, out, WINDOW_STATS_SCHEMA)


sensor_window_stats_stream_query = run_sensor_window_stats_stream


#: Counts of an item and a pane that one task spreads over their windows.
COUNTS_PER_TASK = 250_000
COUNT_STATE_SCHEMA = T.StructType([T.StructField("item_id", T.LongType()),
                                   T.StructField("_end_us", T.LongType()),
                                   T.StructField("view_count", T.LongType())])
ITEM_COUNTS_SCHEMA = T.StructType([T.StructField("item_id", T.LongType()),
                                   T.StructField("window_end", T.TimestampType()),
                                   T.StructField("view_count", T.LongType())])
RANKED_SCHEMA = T.StructType([T.StructField("window_end", T.TimestampType()),
                              T.StructField("rank", T.IntegerType()),
                              T.StructField("item_id", T.LongType()),
                              T.StructField("view_count", T.LongType())])


def pane_counts(clocked: DataFrame, slide_us: int, fan_out: int) -> DataFrame:
    """Views (``_n``) per item, pane of one slide (``_pane``) and first of the pane's ``fan_out``
    windows that was still open (``_i0``).

    They are counted within the clock's buckets, where the rows already are, so an item and pane
    may come once per bucket. A shuffle by item and pane would be merged into few tasks, whose
    counts grow with the batch.
    """
    pane = F.floor(F.unix_micros("ts") / F.lit(slide_us)).cast("bigint")
    prior_pane = F.floor(F.unix_micros("prior_max") / F.lit(slide_us)).cast("bigint")
    first_i = F.greatest(F.lit(1), F.coalesce(prior_pane - pane + 1, F.lit(1)))
    return (clocked.select(BUCKET, "item_id", pane.alias("_pane"), first_i.cast("int").alias("_i0"))
            .where(F.col("_i0") <= fan_out)
            .groupBy(BUCKET, "item_id", "_pane", "_i0").agg(F.count(F.lit(1)).alias("_n"))
            .drop(BUCKET))


def item_view_counts_stream(lines: DataFrame, out: str, checkpoint: str, state_root: str,
                            ranked_top: int | None = None, emit_at_clock: bool = True,
                            window: str = WINDOW, slide: str = SLIDE,
                            clock_on_all_lines: bool = False, emit=None):
    """Sliding-hour view counts per item, appended as each window closes.

    Only exact ``pv`` views move the clock, or every valid line with
    ``clock_on_all_lines``. A view counts in a window unless an earlier line of the clock
    had a time at or after the window's end. Windows close when the clock reaches their end
    (``emit_at_clock``) or passes it; with ``ranked_top`` the closed windows are ranked and
    only the top items are appended. ``emit(closed_rows, epoch)`` replaces the default
    output (``out/epoch=N``) when given.
    """
    from eventide.operators.windows import duration_micros

    size_us, slide_us = duration_micros(window), duration_micros(slide)
    fan_out = size_us // slide_us
    store = EpochStore(state_root)

    def process(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        carried = store.read_value(spark, "clock", epoch)
        open_counts = store.read_table(spark, "open", epoch, COUNT_STATE_SCHEMA)
        records = behavior_records(batch).withColumn(
            "_is_view", F.col("behavior") == F.lit(VIEW))
        views = (records if clock_on_all_lines else records.where("_is_view")).select(
            "msg_offset", "received_at", "item_id", "ts", "_is_view")
        views.persist()
        try:
            clocked = _carried_prior(with_clock(views, ("received_at", "msg_offset"), keep_bucket=True),
                                     carried)
            fresh = pane_counts(clocked.where("_is_view"), slide_us, fan_out)
            # An open window's count goes into that window alone, as its pane's last one.
            carried_counts = open_counts.select(
                "item_id", F.expr(f"_end_us div {slide_us} - {fan_out}").alias("_pane"),
                F.lit(fan_out).cast("int").alias("_i0"), F.col("view_count").alias("_n"))
            batch_rows, batch_max = views.agg(F.count(F.lit(1)), F.max(F.unix_micros("ts"))).first()
            # Each count becomes up to ``fan_out`` windows after the shuffle, so the number of
            # tasks follows the number of counts and not their size.
            tasks = 1 + (batch_rows + open_counts.count()) // COUNTS_PER_TASK
            merged = (fresh.unionByName(carried_counts).repartition(tasks, "item_id")
                      .select("item_id", "_pane", "_n",
                              F.explode(F.sequence(F.col("_i0"), F.lit(fan_out))).alias("_i"))
                      .groupBy("item_id", ((F.col("_pane") + F.col("_i")) * F.lit(slide_us))
                               .alias("_end_us"))
                      .agg(F.sum("_n").alias("view_count")))
            merged.persist()
            clock = max(v for v in (carried, batch_max) if v is not None) \
                if (carried is not None or batch_max is not None) else None
            if clock is None:
                closed = F.lit(False)
            elif emit_at_clock:
                closed = F.col("_end_us") <= F.lit(clock)
            else:
                closed = F.col("_end_us") < F.lit(clock)
            done = merged.where(closed).select(
                "item_id", F.timestamp_micros("_end_us").alias("window_end"), "view_count")
            shaped = done if ranked_top is None else hot_items(done, ranked_top)
            if emit is None:
                write_epoch_output(shaped, out, epoch)
            else:
                emit(shaped, epoch)
            store.write_table(spark, "open", epoch, merged.where(~closed))
            store.write_value(spark, "clock", epoch, clock)
            merged.unpersist()
        finally:
            views.unpersist()

    return (lines.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint).start())


def item_view_counts_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt, state = _job_paths(spark, "item_view_counts_stream")
    drain(item_view_counts_stream(stream_source(spark, tables_dir, "behavior_lines"),
                                  out, ckpt, state))
    return read_epoch_outputs(spark, out, ITEM_COUNTS_SCHEMA)


def hot_items_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt, state = _job_paths(spark, "hot_items_stream")
    drain(item_view_counts_stream(stream_source(spark, tables_dir, "behavior_lines"),
                                  out, ckpt, state, ranked_top=3, emit_at_clock=False))
    return read_epoch_outputs(spark, out, RANKED_SCHEMA)


TOP_ITEM_SCHEMA = T.StructType([T.StructField("window_end", T.TimestampType()),
                                T.StructField("item_id", T.LongType()),
                                T.StructField("view_count", T.LongType())])


def hot_item_topic_to_index(lines: DataFrame, rows_out: str, checkpoint: str, state_root: str,
                            write_index, index: str = "userbehavior"):
    """Whole job: behaviour lines from a topic to the top item of each sliding hour,
    indexed as one search document per window.

    Every valid line moves the clock; malformed lines are skipped; a view behind the clock
    is left out of the windows it closed. Each closed window's top item (ties to the
    smallest id) becomes a document whose id is the window end, so a replayed batch
    overwrites instead of duplicating. ``write_index(documents, epoch)`` sends the
    documents, for example ``lambda d, _: write_documents(d, lambda: http_bulk_sender(hosts))``.
    """
    from eventide.operators.ranking import top_1
    from eventide.plans.hot_items import hot_item_documents

    def emit(closed: DataFrame, epoch: int) -> None:
        top = top_1(closed, ["window_end"], "view_count", "item_id").select(
            "window_end", "item_id", "view_count")
        top.persist()
        try:
            write_epoch_output(top, rows_out, epoch)
            write_index(hot_item_documents(top, index), epoch)
        finally:
            top.unpersist()

    return item_view_counts_stream(lines, rows_out, checkpoint, state_root,
                                   emit_at_clock=False, clock_on_all_lines=True, emit=emit)


def _index_hot_items(spark: SparkSession, tables_dir: str) -> str:
    """Run the job over the behaviour table; bulk requests go to a folder instead of a host."""
    out, ckpt, state = _job_paths(spark, "hot_item_topic_to_index")
    drain(hot_item_topic_to_index(stream_source(spark, tables_dir, "behavior_lines"), f"{out}/rows", ckpt, state,
                                  lambda documents, epoch: store_requests(documents, f"{out}/index")))
    return out


def hot_item_topic_to_index_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top item of each sliding hour, as the job indexes it."""
    return read_epoch_outputs(spark, f"{_index_hot_items(spark, tables_dir)}/rows", TOP_ITEM_SCHEMA)


def hot_item_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that the index holds after the job, one per window."""
    return read_index(spark, f"{_index_hot_items(spark, tables_dir)}/index")


def late_window_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main output of the continuous late-window job: counts per key and window."""
    from eventide.streaming import keytime_jobs as kj

    out, ckpt, state = _job_paths(spark, "late_window_stream")
    drain(kj.late_window_stream(stream_source(spark, tables_dir, "keytime_lines"),
                                f"{out}/main", f"{out}/late", ckpt, state))
    kj.finish_late_windows(spark, f"{out}/main", state)
    return read_epoch_outputs(spark, f"{out}/main", kj.OPEN_COUNTS).select(
        "key", "window_end", "row_count")


def watermarked_counts_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per key and five-second window behind a ten-second watermark, from a stream."""
    from eventide.streaming import keytime_jobs as kj

    out, ckpt, state = _job_paths(spark, "watermarked_counts")
    drain(kj.late_window_stream(stream_source(spark, tables_dir, "keytime_lines"), f"{out}/main",
                                f"{out}/late", ckpt, state, "5 seconds", "10 seconds"))
    kj.finish_late_windows(spark, f"{out}/main", state)
    return read_epoch_outputs(spark, f"{out}/main", kj.OPEN_COUNTS)


def sql_tumbling_count_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per sensor and ten-second window, counted by SQL over the live stream."""
    from eventide.streaming import sql_jobs

    out, ckpt, state = _job_paths(spark, "sql_tumbling_count")
    drain(sql_jobs.sql_tumbling_count_stream(stream_source(spark, tables_dir, "sensor_readings"),
                                             out, ckpt, state))
    return read_epoch_outputs(spark, out, sql_jobs.CHANGELOG)


def allowed_lateness_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from eventide.streaming import keytime_jobs as kj

    out, ckpt, state = _job_paths(spark, "allowed_lateness_stream")
    drain(kj.lateness_firings_stream(stream_source(spark, tables_dir, "keytime_lines"),
                                     out, ckpt, state))
    kj.finish_lateness_firings(spark, out, state)
    return kj.read_firings(spark, out)


def early_firing_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from eventide.streaming import sensor_jobs as sj

    out, ckpt, state = _job_paths(spark, "early_firing_stream")
    drain(sj.early_firing_stream(stream_source(spark, tables_dir, "sensor_readings"),
                                 out, ckpt, state))
    sj.finish_early_firing(spark, out, state)
    return sj.read_ticks(spark, out)


def login_fail_sequence_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    from eventide.streaming import login_jobs as lj

    out, ckpt, state = _job_paths(spark, "login_fail_sequence_stream")
    drain(lj.fail_sequence_stream(stream_source(spark, tables_dir, "login_events"),
                                  f"{out}/matches", f"{out}/quarantine", ckpt, state))
    lj.finish_fail_sequences(spark, f"{out}/matches", state)
    return lj.read_matches(spark, f"{out}/matches")
