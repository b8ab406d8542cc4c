"""Ordered jobs against short sequential models on generated inputs.

Inputs are small and crowded on purpose: many equal times and equal values, so ties and
boundaries are exercised. Each model replays the rule one row at a time.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from eventide.operators.early_firing import early_firing_counts
from eventide.operators.gating import gate
from eventide.operators.lateness import lateness_firings, with_clock
from eventide.plans import keytime, logins

BASE = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def ms(ts: dt.datetime) -> int:
    """Milliseconds after BASE; collected timestamps come back naive, in UTC."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return round((ts - BASE).total_seconds() * 1000)


def at_ms(value: int) -> dt.datetime:
    return BASE + dt.timedelta(milliseconds=value)


readings_st = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 4000),
                                 st.sampled_from([0.0, 1.0, 2.0, 3.0])), min_size=1, max_size=25)


def rising_model(rows):
    """rows: (key, t_ms, value) in arrival order."""
    state, out = {}, []
    last = max(t for _, t, _ in rows)
    for key, t, v in rows:
        p, pending = state.get(key, (0.0, None))
        if pending is not None and pending <= t:
            out.append((key, pending))
            pending = None
        if p == 0.0 or v < p:
            pending = None
        elif v > p and pending is None:
            pending = t + 1000
        state[key] = (v, pending)
    out += [(k, pend) for k, (_, pend) in state.items() if pend is not None and pend <= last]
    return sorted(out)


commands_st = st.lists(st.tuples(st.sampled_from(["a", "b"]),
                                 st.one_of(st.none(), st.integers(-2, 6)), st.integers(0, 12)),
                       max_size=6)
gate_readings_st = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 14)),
                            min_size=1, max_size=12)


def gate_model(commands, readings):
    passed = []
    for i, (key, t) in enumerate(readings):
        events = []
        for k, d, issued in commands:
            if k == key and d is not None and d > 0:
                events += [(issued, 1, True), (issued + d, 0, False)]
        before = [e for e in sorted(events) if e[0] <= t]
        if before and before[-1][2]:
            passed.append(i)
    return passed


@SETTINGS
@given(commands_st, gate_readings_st)
def test_gate_matches_model(spark, commands, readings):
    cmds = spark.createDataFrame([(i, k, d, t) for i, (k, d, t) in enumerate(commands)],
                                 "cmd_id long, sensor_id string, duration_ms long, issued_ms long")
    rdf = spark.createDataFrame([(i, k, t, 1.0) for i, (k, t) in enumerate(readings)],
                                "seq long, id string, ts_ms long, temperature double")
    got = sorted(r.seq for r in gate(rdf, cmds).collect())
    assert got == gate_model(commands, readings)


logins_st = st.lists(st.tuples(st.sampled_from(["1", "2"]),
                               st.sampled_from(["fail", "fail", "success", "FAIL"]),
                               st.integers(0, 30)), min_size=1, max_size=20)


def login_model(events):
    """events: (user, type, ts_s) in arrival order; event_id is the position."""
    kept, high = [], None
    for i, (user, kind, ts) in enumerate(events):
        if high is None or ts >= high:
            kept.append((user, ts, i, kind))
        high = ts if high is None else max(high, ts)
    out = []
    for user in {u for u, *_ in kept}:
        seq = sorted((ts, i, kind) for u, ts, i, kind in kept if u == user)
        for j in range(len(seq) - 2):
            a, b, c = seq[j], seq[j + 1], seq[j + 2]
            if a[2] == b[2] == c[2] == "fail" and c[0] - a[0] < 10:
                out.append(a[1])
    return sorted(out)


@SETTINGS
@given(logins_st)
def test_login_sequence_matches_model(spark, events):
    df = spark.createDataFrame(
        [(i, u, f"10.0.0.{i}", k, BASE + dt.timedelta(seconds=ts), at_ms(i))
         for i, (u, k, ts) in enumerate(events)],
        "event_id long, user_id string, ip string, event_type string, ts timestamp, "
        "received_at timestamp")
    got = sorted(r.first_event_id for r in logins.fail_sequences(logins.kept_logins(df)).collect())
    assert got == login_model(events)


lines_st = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 60)),
                    min_size=1, max_size=25)


def lateness_model(lines, size=10_000, delay=10_000, lateness=10_000):
    """lines: (key, ts_s) in arrival order -> {(key, end_ms, firing): (count, is_update)}."""
    high, windows, out = None, {}, {}
    for key, ts in lines:
        t = ts * 1000
        end = (t // size + 1) * size
        w = None if high is None else high - delay
        state = windows.setdefault((key, end), {"count": 0, "fired": 0})
        if w is None or w < end - 1:
            state["count"] += 1
        elif w < end - 1 + lateness:
            state["count"] += 1
            state["fired"] += 1
            out[(key, end, state["fired"])] = (state["count"], state["fired"] > 1)
        high = t if high is None else max(high, t)
        for (k, e), s in windows.items():
            if s["count"] and not s["fired"] and high - delay >= e - 1:
                s["fired"] = 1
                out[(k, e, 1)] = (s["count"], False)
    for (k, e), s in windows.items():
        if s["count"] and not s["fired"]:
            out[(k, e, 1)] = (s["count"], False)
    return out


@SETTINGS
@given(lines_st)
def test_allowed_lateness_matches_model(spark, lines):
    df = spark.createDataFrame(
        [(i, k, BASE + dt.timedelta(seconds=ts), at_ms(100_000 + i))
         for i, (k, ts) in enumerate(lines)],
        "line_no long, key string, ts timestamp, received_at timestamp")
    got = lateness_firings(with_clock(df, keytime.ARRIVAL), "key", "10 seconds", "10 seconds",
                           "10 seconds", keytime.ARRIVAL).collect()
    assert {(r.key, ms(r.window_end), r.firing): (r.row_count, r.is_update)
            for r in got} == lateness_model(lines)


ticks_st = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 25_000)),
                    min_size=1, max_size=15)


def early_firing_model(rows, size=10_000, tick=1_000):
    out = set()
    windows = {}
    for key, t in rows:
        windows.setdefault((key, t // size * size), []).append(t)
    for (key, start), times in windows.items():
        first_tick = (min(times) // tick + 1) * tick
        for k in range(first_tick, start + size + 1, tick):
            out.add((key, start + size, k, sum(1 for t in times if t < k), k == start + size))
    return out


@SETTINGS
@given(ticks_st)
def test_early_firing_matches_model(spark, rows):
    df = spark.createDataFrame([(k, at_ms(t)) for k, t in rows], "id string, t timestamp")
    got = {(r.id, ms(r.window_end), ms(r.tick), r.reading_count, r.is_final)
           for r in early_firing_counts(df, "id", "t").collect()}
    assert got == early_firing_model(rows)
