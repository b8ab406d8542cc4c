"""Gating a stream by a control stream: commands open a key's gate for a while.

Each command with a positive duration opens the gate of its key at ``issued`` and closes it
at ``issued + duration``; closes are never cancelled, so overlapping commands close at the
earliest pending expiry. A reading passes when the last gate event of its key at or before
its time is an open (closes sort before opens at equal times). Closed by default.

Commands and readings are unioned into one event table and each reading takes the last
gate event before it with a bucketed running value, which is an as-of join that neither
broadcasts the commands nor gathers one key's history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordering import BUCKET, add_time_buckets, running

CLOSE, OPEN, READING = 0, 1, 2


def valid_commands(commands: DataFrame, duration: str = "duration_ms") -> DataFrame:
    """Commands that can open a gate: duration present and positive."""
    return commands.where(F.col(duration).isNotNull() & (F.col(duration) > 0))


def gate_events(commands: DataFrame, command_key: str = "sensor_id",
                issued: str = "issued_ms", duration: str = "duration_ms") -> DataFrame:
    """Open and close events of the valid commands: ``_key``, ``_t`` (ms), ``_prio``."""
    cmds = valid_commands(commands, duration)
    opens = cmds.select(F.col(command_key).alias("_key"), F.col(issued).alias("_t"),
                        F.lit(OPEN).alias("_prio"))
    closes = cmds.select(F.col(command_key).alias("_key"),
                         (F.col(issued) + F.col(duration)).alias("_t"),
                         F.lit(CLOSE).alias("_prio"))
    return opens.unionByName(closes)


def apply_gate(readings: DataFrame, events: DataFrame, reading_key: str = "id",
               reading_time: str = "ts_ms") -> DataFrame:
    """Readings whose key's last gate event at or before their time is an open."""
    reading_cols = readings.columns
    padded = events.select("_key", "_t", "_prio",
                           *[F.lit(None).cast(readings.schema[c].dataType).alias(c)
                             for c in reading_cols])
    rows = readings.select(F.col(reading_key).alias("_key"), F.col(reading_time).alias("_t"),
                           F.lit(READING).alias("_prio"), *reading_cols)
    timeline = (padded.unionByName(rows)
                .withColumn("_state", F.when(F.col("_prio") == OPEN, F.lit(True))
                            .when(F.col("_prio") == CLOSE, F.lit(False)))
                .withColumn("_ts", F.timestamp_millis("_t")))
    bucketed = add_time_buckets(timeline, "_ts")
    order = ["_ts", "_prio"]
    stated = running(bucketed, ["_key"], order, "_state", "last", "_open").drop(BUCKET)
    return (stated.where((F.col("_prio") == READING) & F.coalesce(F.col("_open"), F.lit(False)))
            .select(*reading_cols))


def gate(readings: DataFrame, commands: DataFrame, reading_key: str = "id",
         reading_time: str = "ts_ms", command_key: str = "sensor_id",
         issued: str = "issued_ms", duration: str = "duration_ms") -> DataFrame:
    """Readings whose gate is open at their time; keeps the reading columns.

    Times are epoch milliseconds (bigint). Keys must match exactly.
    """
    return apply_gate(readings, gate_events(commands, command_key, issued, duration),
                      reading_key, reading_time)
