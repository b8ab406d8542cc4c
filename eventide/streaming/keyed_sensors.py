"""Jump alerts, sustained-rise alarms and gated readings, on Spark's keyed state.

Files and batches may bring a sensor's rows in any order. The rows wait in the sensor's state
until the clock, which all sensors share, has passed them, and are then judged in order. The
clock is a watermark: it stays ``disorder`` behind the newest row. What comes behind it is
written to the same table, marked as late.

Waiting rows are kept in spans of ten minutes, in one part for each batch that brought some, so
storing rows never rewrites those that wait already. They are judged span by span: a worker holds
only one span of one sensor, or a block of short ones, however long a busy sensor's history is.
The few rows of a short batch stay in one part, under their first span, as each part costs a call.

Spark hands rows to a stateful processor one by one, which takes longer than judging them. So a
sensor's rows are packed before, some hundred into one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from eventide.session import ensure_keyed_state, scratch_path
from eventide.streaming import jobs
from eventide.streaming.silence import ANY_DISORDER, end_of_input

SPAN_US = 600_000_000
#: Short spans are judged together until they hold this many rows.
BLOCK_ROWS = 100_000
#: A batch of so many rows is one part, whatever spans it covers.
SHORT_BATCH = 5_000
#: Spark keeps up to 10,000 packs in one Arrow batch, so a pack must stay small.
PACK_ROWS = 200
#: Rows of all sensors that are packed together.
PACKED_AT_ONCE = 500_000
ROW = np.dtype([("at", np.int64), ("seq", np.int64), ("temperature", np.float64)])
GATE_EVENT = np.dtype([("at", np.int64), ("opens", np.bool_)])
CLOCK = "at timestamp"

JUMPS = "seq long, id string, temperature double, delta double, late boolean"
#: ``seq`` is that of a late reading, null in alarms.
RISES = "id string, alarm_at timestamp, seq long, late boolean"
#: ``duration_ms`` is that of a late command, null in readings.
PASSED = "seq long, id string, ts_ms long, temperature double, duration_ms long, late boolean"


def pack(batches: Iterator[pa.RecordBatch], kind: np.dtype) -> Iterator[pa.RecordBatch]:
    """Packs (id, rows) of at most ``PACK_ROWS`` rows of one sensor, in the order they come."""
    def packs(some: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(some).combine_chunks()
        ids = table["id"].combine_chunks().dictionary_encode(null_encoding="encode")
        sensors = ids.indices.to_numpy()
        order = np.argsort(sensors, kind="stable")
        rows = np.empty(len(order), kind)
        for name in kind.names:
            rows[name] = table[name].to_numpy()[order]
        firsts = np.flatnonzero(np.diff(sensors[order], prepend=-1))
        ends = np.append(firsts[1:], len(order))
        starts = np.concatenate([np.arange(first, end, PACK_ROWS) for first, end in zip(firsts, ends)])
        cuts = np.append(starts, len(order)) * kind.itemsize
        packed = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(rows)])
        return pa.record_batch([ids.dictionary.take(pa.array(sensors[order][starts])), packed], ["id", "rows"])

    some, n = [], 0
    for batch in batches:
        some.append(batch)
        n += len(batch)
        if n >= PACKED_AT_ONCE:
            yield packs(some)
            some, n = [], 0
    if n:
        yield packs(some)


class Unpacking(StatefulProcessor):
    """Hands packed rows to a processor, in blocks."""

    def __init__(self, processor: StatefulProcessor, kind: np.dtype):
        self.processor, self.kind = processor, kind

    def init(self, handle) -> None:
        self.processor.init(handle)

    def blocks(self, packs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in packs:
            rows = some["rows"].tolist()
            for i in range(0, len(rows), BLOCK_ROWS // PACK_ROWS):
                yield pd.DataFrame(np.frombuffer(b"".join(rows[i:i + BLOCK_ROWS // PACK_ROWS]), self.kind))

    def handleInputRows(self, key, rows, timerValues):
        yield from self.processor.handleInputRows(key, self.blocks(rows), timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        yield from self.processor.handleExpiredTimer(key, timerValues, expiredTimerInfo)

    def close(self) -> None:
        self.processor.close()


class InOrder(StatefulProcessor):
    """Hands each sensor's rows to ``judge`` in order, once the clock has passed them."""

    def init(self, handle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "span long, part long", "rows binary")
        #: Number of parts that were stored, as long as rows wait.
        self.parts = handle.getValueState("parts", "stored long")

    def judge(self, sensor: str, rows: np.ndarray) -> pd.DataFrame:
        """Results of the next rows of a sensor."""
        raise NotImplementedError

    def late(self, sensor: str, rows: pd.DataFrame) -> pd.DataFrame:
        """Late rows as results."""
        raise NotImplementedError

    @staticmethod
    def clock(timer_values) -> int:
        """The clock in microseconds; before its first move everything is ahead of it."""
        return timer_values.getCurrentWatermarkInMs() * 1000 or np.iinfo(np.int64).min

    def wait(self, batch: pd.DataFrame) -> None:
        if not len(batch):
            return
        rows = np.empty(len(batch), ROW)
        for name in ROW.names:
            rows[name] = batch[name]
        rows = rows[np.argsort(rows["at"], kind="stable")]
        self.store(rows)
        self.wake(int(rows["at"][-1]))

    def store(self, rows: np.ndarray) -> None:
        """Keep rows, ordered by time, as a new part of each span."""
        spans, starts = np.unique(rows["at"] // SPAN_US, return_index=True)
        if len(rows) <= SHORT_BATCH:
            spans, starts = spans[:1], starts[:1]
        part, = self.parts.get() or (0,)
        self.parts.update((part + 1,))
        for number, some in zip(spans.tolist(), np.split(rows, starts[1:])):
            self.waiting.updateValue((number, part), (some.tobytes(),))

    def wake(self, at: int) -> None:
        """Have the sensor looked at when the clock reaches ``at``."""
        self.handle.registerTimer(-(-at // 1000))

    def release(self, sensor: str, clock: int) -> Iterator[pd.DataFrame]:
        # Each stored part has its timer. The first to expire releases all, and searching the
        # state again for the others would pass over everything that was removed.
        if not self.parts.exists():
            return
        parts: dict[int, list[int]] = {}
        left = False
        for number, part in self.waiting.keys():
            if number * SPAN_US <= clock:
                parts.setdefault(number, []).append(part)
            else:
                left = True
        block: list[np.ndarray] = []
        later = np.empty(0, ROW)
        numbers = sorted(parts)
        for number, following in zip(numbers, [*numbers[1:], None]):
            rows = np.concatenate([later, *(np.frombuffer(bytes(self.waiting.getValue((number, part))[0]), ROW) for part in parts[number])])
            for part in parts[number]:
                self.waiting.removeKey((number, part))
            ready = rows["at"] <= clock if following is None else rows["at"] < following * SPAN_US
            later, rows = rows[~ready], rows[ready]
            block.append(rows[np.lexsort((rows["temperature"], rows["seq"], rows["at"]))])
            if sum(map(len, block)) >= BLOCK_ROWS:
                yield self.judge(sensor, np.concatenate(block))
                block = []
        if len(later):
            self.store(later[np.argsort(later["at"], kind="stable")])
        elif not left:
            self.parts.clear()
        if block:
            yield self.judge(sensor, np.concatenate(block))

    def handleInputRows(self, key, rows, timerValues):
        clock = self.clock(timerValues)
        for batch in rows:
            late = batch["at"] <= clock
            if late.any():
                yield self.late(key[0], batch[late])
            self.wait(batch[~late])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        yield from self.release(key[0], self.clock(timerValues))

    def close(self) -> None:
        pass


class Jumps(InOrder):
    def __init__(self, threshold: float):
        self.threshold = threshold

    def init(self, handle) -> None:
        super().init(handle)
        self.previous = handle.getValueState("previous", "temperature double")

    def judge(self, sensor, rows):
        rows = rows[~np.isnan(rows["temperature"])]
        before, = self.previous.get() or (0.0,)
        delta = np.abs(np.diff(rows["temperature"], prepend=before))
        if len(rows):
            self.previous.update((float(rows["temperature"][-1]),))
        jump = delta > self.threshold
        return pd.DataFrame({"seq": rows["seq"][jump], "id": sensor, "temperature": rows["temperature"][jump], "delta": delta[jump], "late": False})

    def late(self, sensor, rows):
        return pd.DataFrame({"seq": rows["seq"], "id": sensor, "temperature": rows["temperature"], "delta": np.nan, "late": True})


class Rises(InOrder):
    """An alarm is due ``hold`` after a rise, unless the temperature falls before."""

    def __init__(self, hold: int):
        self.hold = hold

    def init(self, handle) -> None:
        super().init(handle)
        self.carried = handle.getValueState("carried", "temperature double, due long")

    def alarms(self, sensor: str, due: list[int]) -> pd.DataFrame:
        none = pd.arrays.IntegerArray(np.zeros(len(due), np.int64), np.ones(len(due), np.bool_))
        return pd.DataFrame({"id": sensor, "alarm_at": pd.DatetimeIndex(np.array(due, "datetime64[us]"), tz="UTC"), "seq": none, "late": False})

    def judge(self, sensor, rows):
        before, due = self.carried.get() or (0.0, None)
        fired = []
        rows = rows[~np.isnan(rows["temperature"])]
        for at, value in zip(rows["at"].tolist(), rows["temperature"].tolist()):
            if due is not None and due <= at:
                fired.append(due)
                due = None
            if before == 0.0 or value < before:
                due = None
            elif value > before and due is None:
                due = at + self.hold
            before = value
        self.carried.update((before, due))
        return self.alarms(sensor, fired)

    def late(self, sensor, rows):
        return pd.DataFrame({"id": sensor, "alarm_at": pd.Series(pd.NaT, rows.index, dtype="datetime64[us, UTC]"), "seq": rows["seq"], "late": True})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        clock = self.clock(timerValues)
        yield from self.release(key[0], clock)
        before, due = self.carried.get() or (0.0, None)
        if due is not None and due <= clock:
            self.carried.update((before, None))
            yield self.alarms(key[0], [due])
        elif due is not None:
            self.wake(due)


class Gate(InOrder):
    """Lets a reading through if the sensor's last gate event up to its time is an opening.

    Readings may be of any age, so all gate events are kept and no reading is late. A late
    command counts only for readings that the clock has not passed.
    """

    def init(self, handle) -> None:
        super().init(handle)
        self.events = handle.getListState("events", "events binary")
        self.ordered = None

    def release(self, sensor, clock):
        self.ordered = None
        yield from super().release(sensor, clock)

    def judge(self, sensor, rows):
        if self.ordered is None:  # once for all blocks that are released together
            stored = [np.frombuffer(bytes(e), GATE_EVENT) for e, in self.events.get()] if self.events.exists() else []
            events = np.concatenate([np.empty(0, GATE_EVENT), *stored])
            # At equal times closings come first, so the opening is the last event.
            self.ordered = events[np.lexsort((events["opens"], events["at"]))]
        last = np.searchsorted(self.ordered["at"], rows["at"], "right")
        rows = rows[np.append(False, self.ordered["opens"])[last]]
        return pd.DataFrame({"seq": rows["seq"], "id": sensor, "ts_ms": rows["at"] // 1000, "temperature": rows["temperature"],
                             "duration_ms": pd.Series([None] * len(rows), dtype="Int64"), "late": False})

    def late(self, sensor, rows):
        return pd.DataFrame({"seq": pd.Series(None, rows.index, dtype="Int64"), "id": sensor, "ts_ms": rows["at"] // 1000, "temperature": np.nan,
                             "duration_ms": rows["duration_ms"], "late": True})

    def handleInputRows(self, key, rows, timerValues):
        clock = self.clock(timerValues)
        yield from self.release(key[0], clock)
        for batch in rows:
            command = batch["duration_ms"] > 0
            commands = batch[command]
            if len(commands):
                events = np.empty(2 * len(commands), GATE_EVENT)
                events["at"] = np.append(commands["at"], commands["at"] + commands["duration_ms"] * 1000)
                events["opens"] = np.arange(len(events)) < len(commands)
                self.events.appendValue((events.tobytes(),))
                late = commands["at"] <= clock
                if late.any():
                    yield self.late(key[0], commands[late])
            self.wait(batch[~command])


def judged(rows: DataFrame, moves: DataFrame, processor: StatefulProcessor, result: str, out: str, checkpoint: str, disorder: str) -> StreamingQuery:
    """Append the processor's results to the table ``out``, process what is there, then stop.

    ``rows`` has id, at in microseconds, and the processor's columns; ``moves`` is a stream of
    instants that move the clock. A restart goes on from ``checkpoint``.
    """
    ensure_keyed_state(rows.sparkSession)
    kind = np.dtype([(name, np.float64 if of == "double" else np.int64) for name, of in rows.dtypes if name != "id"])
    packed = rows.repartition("id").mapInArrow(lambda batches: pack(batches, kind), "id string, rows binary")
    # Spark silently drops what is behind the watermark, but never a row without a time. So rows
    # go without one, and the instants beside them end once the watermark has seen them.
    events = (packed.withColumn("clock", F.lit(None).cast("timestamp")).unionByName(moves.select(F.col("at").alias("clock")), allowMissingColumns=True)
              .withWatermark("clock", disorder).filter("clock IS NULL"))
    results = events.groupBy("id").transformWithStateInPandas(statefulProcessor=Unpacking(processor, kind), outputStructType=result, outputMode="Append", timeMode="EventTime")
    return (results.writeStream.format("parquet").partitionBy("late").option("path", out).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


def _arrivals(readings: DataFrame) -> DataFrame:
    return readings.select("id", F.unix_micros("received_at").alias("at"), "seq", "temperature")


def jump_alerts_stream(readings: DataFrame, clock: DataFrame, out: str, checkpoint: str, threshold: float = 1.7, disorder: str = "10 seconds") -> StreamingQuery:
    """Readings that differ from their sensor's previous one by more than ``threshold``.

    The previous value starts at 0. Missing temperatures (null, NaN) are skipped. ``clock`` is a
    stream of instants (at) that move the clock on while no sensor sends anything.
    """
    moves = readings.select(F.col("received_at").alias("at")).union(clock)
    return judged(_arrivals(readings), moves, Jumps(threshold), JUMPS, out, checkpoint, disorder)


def rising_alarms_stream(readings: DataFrame, clock: DataFrame, out: str, checkpoint: str, hold_us: int = 1_000_000, disorder: str = "10 seconds") -> StreamingQuery:
    """An alarm whenever a sensor's temperature rises and does not fall within ``hold_us``."""
    moves = readings.select(F.col("received_at").alias("at")).union(clock)
    return judged(_arrivals(readings), moves, Rises(hold_us), RISES, out, checkpoint, disorder)


def control_gate_stream(readings: DataFrame, commands: DataFrame, clock: DataFrame, out: str, checkpoint: str, disorder: str = "1 hour") -> StreamingQuery:
    """Readings that come while a command holds their sensor's gate open.

    Only commands and ``clock`` move the clock: a reading is decided when the newest command is
    ``disorder`` past its time. Commands without a positive duration are ignored.
    """
    valid = commands.filter("duration_ms > 0")
    rows = readings.select("id", (F.col("ts_ms") * 1000).alias("at"), "seq", "temperature", F.lit(0).cast("long").alias("duration_ms")).union(
        valid.select("sensor_id", F.col("issued_ms") * 1000, F.lit(-1).cast("long"), F.lit(None).cast("double"), "duration_ms"))
    return judged(rows, valid.select(F.timestamp_millis("issued_ms").alias("at")).union(clock), Gate(), PASSED, out, checkpoint, disorder)


def on_time(spark: SparkSession, out: str, result: str) -> DataFrame:
    return spark.read.schema(result).parquet(out).filter("NOT late").drop("late")


def run_finite(spark: SparkSession, base: str, start: Callable[[DataFrame], StreamingQuery], last: dt.datetime | None) -> None:
    """Run a job over a finite input, then tell it that nothing up to ``last`` is to come."""
    path = f"{base}/clock"
    spark.createDataFrame([], CLOCK).write.mode("append").parquet(path)
    start(spark.readStream.schema(CLOCK).parquet(path)).awaitTermination()
    if last is not None:
        # The clock goes in whole milliseconds.
        end_of_input(spark, path, last + dt.timedelta(milliseconds=1), ANY_DISORDER, "at")
        start(spark.readStream.schema(CLOCK).parquet(path)).awaitTermination()


def _last(spark: SparkSession, tables_dir: str, time: str) -> dt.datetime | None:
    return spark.read.parquet(f"{tables_dir}/sensor_readings.parquet").agg(F.max(F.expr(time))).first()[0]


def jump_alerts_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jump alerts of all readings, read as a stream."""
    base = scratch_path(spark, "streams", "jump_alerts")
    run_finite(spark, base, lambda clock: jump_alerts_stream(jobs.stream_source(spark, tables_dir, "sensor_readings"), clock, f"{base}/out",
                                                             f"{base}/checkpoint", disorder=ANY_DISORDER), _last(spark, tables_dir, "received_at"))
    return on_time(spark, f"{base}/out", JUMPS)


def rising_alarms_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sustained-rise alarms up to the last reading, read as a stream."""
    base, last = scratch_path(spark, "streams", "rising_alarms"), _last(spark, tables_dir, "received_at")
    run_finite(spark, base, lambda clock: rising_alarms_stream(jobs.stream_source(spark, tables_dir, "sensor_readings"), clock, f"{base}/out",
                                                               f"{base}/checkpoint", disorder=ANY_DISORDER), last)
    return on_time(spark, f"{base}/out", RISES).filter(F.col("alarm_at") <= F.lit(last)).drop("seq")


def control_gate_stream_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings let through by the gate commands, both read as streams."""
    base = scratch_path(spark, "streams", "control_gate")
    run_finite(spark, base, lambda clock: control_gate_stream(jobs.stream_source(spark, tables_dir, "sensor_readings"), jobs.stream_source(spark, tables_dir, "gate_commands"),
                                                              clock, f"{base}/out", f"{base}/checkpoint", disorder=ANY_DISORDER), _last(spark, tables_dir, "timestamp_millis(ts_ms)"))
    return on_time(spark, f"{base}/out", PASSED).drop("duration_ms")
