"""Caller-defined window aggregates and means of any double."""

from __future__ import annotations

import datetime as dt
import math

from eventide.operators.accumulators import MEDIAN, Accumulator, accumulate_windows
from eventide.plans import sensors

AT = lambda s: dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)


def test_windows_of_a_callers_aggregate(spark):
    rows = [("a", AT(1), 7.0), ("a", AT(6), 9.0), ("a", AT(7), 1.0), (None, AT(1), None), (None, AT(2), float("nan")), (None, AT(3), 4.0)]
    table = spark.createDataFrame(rows, "id string, at timestamp, t double").repartition(5)

    def run(accumulator, output):
        got = accumulate_windows(table, ["id"], "at", "t", "10 seconds", "5 seconds", accumulator, output)
        return {(r[0], (r[1].astimezone(dt.timezone.utc) - AT(0)).total_seconds()): r[2] for r in got.collect()}

    assert run(MEDIAN, "median double") == {("a", 5): 7, ("a", 10): 7, ("a", 15): 1, (None, 5): 4, (None, 10): 4}
    # The longest text of a value: a string result with a state of its own kind.
    longest = Accumulator(lambda: "", lambda s, v: max(s, str(v), key=lambda x: (len(x), x)), lambda a, b: max(a, b, key=lambda x: (len(x), x)), str.upper)
    assert run(longest, "text string")[(None, 5)] == "NONE"
    empty = accumulate_windows(table.limit(0), ["id"], "at", "t", "10 seconds", "5 seconds", MEDIAN, "median double")
    assert empty.columns == ["id", "window_end", "median"] and empty.count() == 0


def test_means_of_any_double(spark, tmp_path):
    values = {"a": [1e19, 1e19], "b": [1.0, float("nan")], "c": [float("inf"), 2.0], "d": [None], "e": [0.1, 0.2, None]}
    rows = [(i, k, 0, v, AT(1)) for i, (k, v) in enumerate((k, v) for k, vs in values.items() for v in vs)]
    spark.createDataFrame(rows, "seq long, id string, ts_ms long, temperature double, received_at timestamp").write.parquet(str(tmp_path / "sensor_readings.parquet"))
    got = {r.id: r.avg_temp for r in sensors.tumbling_avg_query(spark, str(tmp_path)).collect()}
    assert math.isnan(got.pop("b")) and got == {"a": 1e19, "c": math.inf, "d": None, "e": 0.15}
