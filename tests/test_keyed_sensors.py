"""Work and memory of the keyed sensor processors on a busy sensor (all rows are made up)."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from eventide.streaming import keyed_sensors


class State:
    """Keeps one state in memory and counts what is read and written."""

    def __init__(self):
        self.entries, self.value, self.items, self.written, self.reads, self.searches = {}, None, [], 0, 0, 0

    def exists(self):
        return self.value is not None or bool(self.items)

    def get(self):
        self.reads += 1
        return iter(self.items) if self.items else self.value

    def update(self, value):
        self.value = value

    def clear(self):
        self.value = None

    def appendValue(self, value):
        self.items.append(value)

    def keys(self):
        self.searches += 1
        return iter(list(self.entries))

    def containsKey(self, key):
        return key in self.entries

    def getValue(self, key):
        return self.entries[key]

    def updateValue(self, key, value):
        self.entries[key] = value
        self.written += len(value[0])

    def removeKey(self, key):
        del self.entries[key]


class Handle:
    def __init__(self):
        self.states = {}

    def _state(self, name, *_schemas):
        return self.states.setdefault(name, State())

    getMapState = getValueState = getListState = _state

    def registerTimer(self, at):
        pass


def batch(first: int, rows: int, step_us: int, **more) -> pd.DataFrame:
    seq = np.arange(first, first + rows)
    return pd.DataFrame({"seq": seq, "at": seq * step_us, "temperature": seq % 2 * 10.0 + 1, **more})


def started(processor):
    handle = Handle()
    processor.init(handle)
    return processor, handle.states


def test_gate_events_are_read_once_for_many_short_spans():
    gate, states = started(keyed_sensors.Gate())
    commands = pd.DataFrame({"seq": -1, "at": [0], "temperature": np.nan, "duration_ms": [6_000_000]})

    class Clock:
        def getCurrentWatermarkInMs(self):
            return 0

    readings = batch(0, 20, keyed_sensors.SPAN_US, duration_ms=0)
    assert list(gate.handleInputRows(("a",), iter([pd.concat([commands, readings])]), Clock())) == []
    passed = pd.concat(gate.release("a", 20 * keyed_sensors.SPAN_US))
    assert passed["seq"].tolist() == list(range(10))
    assert states["events"].reads == 1


def test_waiting_rows_are_stored_once():
    jumps, states = started(keyed_sensors.Jumps(1.7))
    for i in range(10):
        jumps.wait(batch(i * 100, 100, 1000))
    assert states["waiting"].written == 1000 * keyed_sensors.ROW.itemsize
    assert sum(map(len, jumps.release("a", 10**9))) == 999 and not states["waiting"].entries


def test_state_is_searched_once_when_many_timers_expire_together():
    jumps, states = started(keyed_sensors.Jumps(1.7))
    for i in range(10):
        jumps.wait(batch(i * 100, 100, 1000))
    assert sum(map(len, jumps.release("a", 500_000))) == 500
    assert [sum(map(len, jumps.release("a", 10**9))) for _ in range(9)] == [499] + [0] * 8
    assert states["waiting"].searches == 2
    jumps.wait(batch(10**6, 100, 1000))
    assert sum(map(len, jumps.release("a", 10**10))) == 100


def test_short_spans_are_judged_together():
    rises, _ = started(keyed_sensors.Rises(1_000_000))
    rises.wait(batch(0, 50, keyed_sensors.SPAN_US))
    results = list(rises.release("a", 50 * keyed_sensors.SPAN_US))
    # Every second reading is higher, and the next one comes after the hold time.
    assert len(results) == 1 and len(results[0]) == 24


def test_alarms_search_the_state_once_for_all_expired_timers():
    rises, states = started(keyed_sensors.Rises(1_000_000))

    class Clock:
        def getCurrentWatermarkInMs(self):
            return 10**9

    for i in range(10):
        rises.wait(batch(i * 5, 5, keyed_sensors.SPAN_US))
    alarms = [len(found) for _ in range(10) for found in rises.handleExpiredTimer(("a",), Clock(), None)]
    assert sum(alarms) == 25 and states["waiting"].searches == 1


def test_rows_are_packed_by_sensor_and_unpacked_in_order():
    kind = np.dtype([("at", np.int64), ("seq", np.int64), ("temperature", np.float64)])
    rows = pd.DataFrame({"id": (["a", "b", None, "a"] * 250), "at": range(1000), "seq": range(1000, 2000), "temperature": [None, 1.5, 2.5, 3.5] * 250})
    batches = pa.Table.from_pandas(rows, preserve_index=False).to_batches(max_chunksize=300)
    packs = pa.Table.from_batches(keyed_sensors.pack(iter(batches), kind)).to_pandas()
    assert len(packs) == 7  # for 500, 250 and 250 rows
    unpacking = keyed_sensors.Unpacking(keyed_sensors.Jumps(1.7), kind)
    for sensor in ("a", "b", None):
        found = pd.concat(unpacking.blocks([packs[packs["id"].isna() if sensor is None else packs["id"] == sensor]]), ignore_index=True)
        expected = rows[rows["id"].isna() if sensor is None else rows["id"] == sensor].drop(columns="id").reset_index(drop=True)
        pd.testing.assert_frame_equal(found, expected)


def test_short_batches_are_one_part_and_judged_in_order():
    jumps, states = started(keyed_sensors.Jumps(1.7))
    judged = []
    jumps.judge = lambda _sensor, rows: judged.extend(rows["seq"].tolist()) or pd.DataFrame()
    span = keyed_sensors.SPAN_US
    for first in (3, 0, 1, 2):  # every fourth reading, so the batches overlap
        jumps.wait(batch(first, 40, span // 3).iloc[::4])
    assert len(states["waiting"].entries) == 4
    list(jumps.release("a", 5 * span))
    assert judged == list(range(16))
    list(jumps.release("a", 100 * span))
    assert judged == list(range(40)) and not states["waiting"].entries
