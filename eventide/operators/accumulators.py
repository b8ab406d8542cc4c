"""Windows aggregated by a function that the caller defines.

The caller gives an empty state, how a value is added to a state, how two states merge, and
what a state results in. Every task adds its own rows to one state per key and pane first; only
those states are shuffled, spread over the windows that hold their pane, and merged.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.windows import duration_micros

#: States that a task holds at once.
HELD_STATES = 50_000


class Accumulator(NamedTuple):
    """An aggregate whose result depends neither on the order of values nor on how they are split."""

    empty: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], Any]


def _add_median(state: Counter, value: float | None) -> Counter:
    if value is not None:
        state[(value != value, 0.0 if value != value else value)] += 1
    return state


def _median(state: Counter) -> float | None:
    """The middle value, the lower one of two; NaN is the largest."""
    left = (state.total() + 1) // 2
    for (is_nan, value), times in sorted(state.items()):
        left -= times
        if left <= 0:
            return float("nan") if is_nan else value
    return None


MEDIAN = Accumulator(Counter, _add_median, lambda a, b: a + b, _median)


def accumulate_windows(rows: DataFrame, keys: Sequence[str], time_col: str, value_col: str, size: str, slide: str,
                       accumulator: Accumulator, output: str) -> DataFrame:
    """Aggregate ``value_col`` per key and sliding window by the caller's accumulator.

    ``output`` declares the result column, such as ``"median double"``. Returns the keys,
    ``window_end`` and the result for every window that holds a row. ``size`` is a multiple of
    ``slide``; null keys are groups of their own.
    """
    width, step = duration_micros(size), duration_micros(slide)
    if width % step:
        raise ValueError("window size must be a whole multiple of the slide")
    name, kind = output.split(None, 1)
    types = dict(rows.select(*keys).dtypes)
    groups = [*keys, "_pane"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[tuple, Any] = {}

        def held():
            columns = list(zip(*states)) or [()] * len(groups)
            out = [pa.array(c, t) for c, t in zip(columns, kinds)] + [pa.array([pickle.dumps(s) for s in states.values()], pa.binary())]
            states.clear()
            return pa.record_batch(out, names=[*groups, "_state"])

        for batch in batches:
            kinds = [batch[c].type for c in groups]
            for *group, value in zip(*(batch[c].to_pylist() for c in [*groups, value_col])):
                group = tuple(group)
                states[group] = accumulator.add(states[group] if group in states else accumulator.empty(), value)
            if len(states) > HELD_STATES:
                yield held()
        if states:
            yield held()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows arrive in order, so that one state is held at a time.
        arriving = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in [*keys, "_end", "_state"])))
        done = []
        for group, states in groupby(arriving, key=lambda row: row[:-1]):
            total = accumulator.empty()
            for row in states:
                total = accumulator.merge(total, pickle.loads(row[-1]))
            done.append({**dict(zip([*keys, "_end"], group)), name: accumulator.result(total)})
            if len(done) == HELD_STATES:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        yield pa.RecordBatch.from_pylist(done, schema)

    declared = ", ".join(f"`{k}` {types[k]}" for k in keys)
    result_type = f"{declared}, _end long, `{name}` {kind}"
    schema = rows.limit(0).select(*keys, F.lit(0).cast("long").alias("_end"), F.lit(None).cast(kind).alias(name)).toArrow().schema
    panes = rows.select(*keys, F.floor(F.unix_micros(time_col) / step).alias("_pane"), value_col).mapInArrow(add, f"{declared}, _pane long, _state binary")
    ends = F.sequence(F.col("_pane") + 1, F.col("_pane") + width // step)
    windows = panes.select(*keys, F.explode(ends).alias("_end"), "_state").repartition(*keys, "_end").sortWithinPartitions(*keys, "_end")
    return windows.mapInArrow(merge, result_type).select(*keys, F.timestamp_micros(F.col("_end") * step).alias("window_end"), name)
