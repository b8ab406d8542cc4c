"""Sensor monitoring jobs over temperature readings.

Readings carry the device time ``ts_ms`` and the arrival time ``received_at``. Jobs that
stood on processing time in a streaming deployment use ``received_at`` here, so their
results are reproducible. Keys are sensor ids compared exactly (case and spaces matter).

Every public ``*_query`` function takes ``(spark, tables_dir)`` and returns a DataFrame; the
``*_SQL`` constants state the same result in DuckDB SQL and are used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.strings import register_sql_functions, scaled_string_hash
from eventide.operators.accumulators import MEDIAN, accumulate_windows
from eventide.operators.alerts import (
    jump_alerts,
    jumps_from,
    rising_alarms,
    rising_runs,
    threshold_split,
    with_previous,
)
from eventide.operators.early_firing import early_firing_counts
from eventide.operators.gating import gate
from eventide.operators.ordering import materialize
from eventide.operators.lateness import PRIOR, with_clock
from eventide.operators.windows import window_aggregate
from eventide.session import ensure_utc
from eventide.sources.tables import read_table

ARRIVAL = ("received_at", "seq")
FREEZING_LIMIT = 35.0
JUMP_THRESHOLD = 1.7
HASH_FACTOR = 10


def readings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "sensor_readings")


def typed_readings(readings: DataFrame) -> DataFrame:
    """Readings as typed records: seq, id, ts (ms precision, UTC), temperature."""
    return readings.select("seq", "id", F.timestamp_millis("ts_ms").alias("ts"), "temperature")


def sensor_feed_ingest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_readings(readings_table(spark, tables_dir))


def sensor_projection_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings_table(spark, tables_dir).select("seq", "id", "temperature")


# A parameterized SQL statement over the registered readings table.
SELECT_SENSOR_SQL = "SELECT seq, id, ts, temperature FROM sensor_rows WHERE id = :sensor"


def sensor_select_filter(spark: SparkSession, readings: DataFrame,
                         sensor: str = "sensor_1") -> DataFrame:
    """Register the readings as the table ``sensor_rows`` with row time ``ts`` and select
    one sensor by a text predicate. The predicate reaches the Parquet scan as a pushed
    filter on ``id``."""
    typed_readings(readings).createOrReplaceTempView("sensor_rows")
    return spark.sql(SELECT_SENSOR_SQL, args={"sensor": sensor})


def sensor_select_filter_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sensor_select_filter(spark, readings_table(spark, tables_dir))


def freezing_alerts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, alerts = threshold_split(readings_table(spark, tables_dir), "temperature", FREEZING_LIMIT)
    return alerts.select("seq", "id", "temperature")


def exact_part(col: str) -> F.Column:
    """A value as a decimal, whose sums do not depend on the order of rows.

    15 places keep all that a double holds of a temperature. Null for what no decimal holds:
    NaN, infinity and numbers beyond 18 digits, see :func:`other_part`.
    """
    return F.col(col).try_cast("decimal(33,15)")


def other_part(col: str) -> F.Column:
    return F.when(exact_part(col).isNull(), F.col(col))


def tumbling_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = readings_table(spark, tables_dir)
    return window_aggregate(r, ["id"], "received_at", "5 seconds", None,
                            [("reading_count", "count", None)])


def tumbling_avg_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = readings_table(spark, tables_dir).select("id", "received_at", "temperature", exact_part("temperature").alias("t"),
                                                 other_part("temperature").alias("other"))
    w = window_aggregate(r, ["id"], "received_at", "5 seconds", None,
                         [("_sum", "sum", "t"), ("_other", "sum", "other"), ("_n", "count", "temperature")])
    return w.select("id", "window_end", mean_of("_sum", "_other", "_n").alias("avg_temp"))


def mean_of(exact: str, other: str, n: str) -> F.Column:
    """The mean from the sums of both parts; null without values."""
    total = F.coalesce(F.col(exact).cast("double"), F.lit(0.0)) + F.coalesce(F.col(other), F.lit(0.0))
    return F.when(F.col(n) > 0, total / F.col(n))


def custom_window_aggregate_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median temperature per sensor in ten-second windows that start every five seconds."""
    return accumulate_windows(readings_table(spark, tables_dir), ["id"], "received_at", "temperature", "10 seconds", "5 seconds",
                              MEDIAN, "median_temp double")


def tumbling_min_max_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = readings_table(spark, tables_dir)
    w = window_aggregate(r, ["id"], "received_at", "5 seconds", None,
                         [("min_temp", "min", "temperature"), ("max_temp", "max", "temperature")])
    return w.select("id", "min_temp", "max_temp", "window_end")


def sliding_min_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = readings_table(spark, tables_dir)
    w = window_aggregate(r, ["id"], "received_at", "10 seconds", "5 seconds",
                         [("min_temp", "min", "temperature")])
    return w.select("id", "window_end", "min_temp")


# Counted readings per sensor and 10 s row-time window, as an add-only changelog. A reading
# is dropped when the watermark (1 s behind the highest earlier ts_ms) had closed its
# window; a window is reported once the input's final watermark closes it.
SQL_TUMBLING_COUNT_TEXT = """
SELECT id, window.end AS window_end, count(id) AS row_count, true AS is_add
FROM clocked_readings
WHERE prior_ms IS NULL OR prior_ms < (floor(ts_ms / 10000) + 1) * 10000 + 999
GROUP BY id, window(ts, '10 seconds')
HAVING unix_millis(window.end) + 999 <= (SELECT max(ts_ms) FROM clocked_readings)
"""


def sql_tumbling_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = readings_table(spark, tables_dir).select(
        "seq", "id", "ts_ms", "received_at", F.timestamp_millis("ts_ms").alias("ts"))
    clocked = with_clock(r, ARRIVAL, "ts").withColumn("prior_ms", F.unix_millis(PRIOR))
    clocked.createOrReplaceTempView("clocked_readings")
    return spark.sql(SQL_TUMBLING_COUNT_TEXT)


def sensor_window_stats(readings: DataFrame, size_ms: int = 5000,
                        delay_ms: int = 10_000) -> DataFrame:
    """Closed event-time windows per sensor with count, avg, min and max temperature.

    Readings whose window the watermark (``delay_ms`` behind the highest earlier ts_ms)
    had closed are dropped; windows still open at the end of input are not emitted.
    """
    r = readings.select("seq", "id", "ts_ms", "received_at", "temperature",
                        F.timestamp_millis("ts_ms").alias("ts"))
    clocked = with_clock(r, ARRIVAL, "ts").withColumn("prior_ms", F.unix_millis(PRIOR))
    end_ms = (F.floor(F.col("ts_ms") / size_ms) + 1).cast("bigint") * size_ms
    kept = clocked.withColumn("_end", end_ms).where(
        F.col("prior_ms").isNull() | (F.col("prior_ms") < F.col("_end") + (delay_ms - 1)))
    final_ms = readings.agg(F.max("ts_ms")).first()[0]
    stats = (kept.groupBy("id", "_end")
             .agg(F.count(F.lit(1)).alias("reading_count"),
                  F.sum(exact_part("temperature")).alias("_sum"), F.sum(other_part("temperature")).alias("_other"),
                  F.count("temperature").alias("_n"),
                  F.min("temperature").alias("min_temp"),
                  F.max("temperature").alias("max_temp"))
             .where(F.col("_end") + (delay_ms - 1) <= F.lit(final_ms)))
    return stats.select("id", F.timestamp_millis("_end").alias("window_end"), "reading_count",
                        mean_of("_sum", "_other", "_n").alias("avg_temp"),
                        "min_temp", "max_temp")


def sensor_window_stats_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the continuous window statistics end with, computed on the table."""
    return sensor_window_stats(readings_table(spark, tables_dir))


def early_firing_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return early_firing_counts(readings_table(spark, tables_dir), "id", "received_at",
                               "10 seconds", "1 second")


def jump_alerts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    alerts = jump_alerts(readings_table(spark, tables_dir), "id", ARRIVAL, "temperature",
                         JUMP_THRESHOLD)
    return alerts.select("seq", "id", "temperature", "delta")


def rising_alarms_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rising_alarms(readings_table(spark, tables_dir), "id", ARRIVAL, "temperature")


def commands_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "gate_commands")


def control_gate_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = readings_table(spark, tables_dir).select("seq", "id", "ts_ms", "temperature")
    return gate(readings, commands_table(spark, tables_dir))


def gated_window_stats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    passed = control_gate_query(spark, tables_dir).withColumn(
        "ts", F.timestamp_millis("ts_ms"))
    w = window_aggregate(passed, ["id"], "ts", "5 seconds", None,
                         [("passed_count", "count", None), ("min_temp", "min", "temperature"),
                          ("max_temp", "max", "temperature")])
    return w.select("id", "window_end", "passed_count", "min_temp", "max_temp")


def validate_gate_commands_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status per command: bad_duration, unknown_sensor or ok.

    Known sensor ids are aggregated to one row per id before the join, so the join side
    grows with the number of sensors, not readings.
    """
    known = readings_table(spark, tables_dir).select(F.col("id").alias("sensor_id")).distinct()
    known = known.withColumn("_known", F.lit(True))
    cmds = commands_table(spark, tables_dir)
    checked = cmds.join(known, "sensor_id", "left")
    status = (F.when(F.col("duration_ms").isNull() | (F.col("duration_ms") <= 0),
                     F.lit("bad_duration"))
              .when(F.col("_known").isNull(), F.lit("unknown_sensor"))
              .otherwise(F.lit("ok")))
    return checked.select("cmd_id", "sensor_id", status.alias("status"))


def sensor_reading_dedup_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per group of re-sent copies (same id, ts_ms and temperature; two nulls are
    equal), from the copy that arrived first. One aggregate with map-side combining, so a
    group of copies holding a large share of the rows is reduced before the shuffle."""
    r = readings_table(spark, tables_dir)
    first = F.min_by(F.struct("seq", "received_at"), F.struct("received_at", "seq"))
    return (r.groupBy("id", "ts_ms", "temperature")
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
            .select(F.col("_first.seq").alias("seq"), "id", "ts_ms", "temperature", "copies"))


def scaled_string_hash_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's sensor id hashed by the registered SQL function ``scaled_hash``.

    The same function is available to the table API as
    :func:`eventide.functions.strings.scaled_string_hash`.
    """
    register_sql_functions(spark)
    readings_table(spark, tables_dir).select("seq", "id").createOrReplaceTempView("sensor_ids")
    return spark.sql("SELECT seq, id, scaled_hash(id, :factor) AS hash_code FROM sensor_ids",
                     args={"factor": HASH_FACTOR})


def scaled_string_hash_table_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = readings_table(spark, tables_dir)
    return r.select("seq", "id", scaled_string_hash(F.col("id"), HASH_FACTOR).alias("hash_code"))


def sensor_alert_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: readings and the alerts of the jump, freezing and rising jobs.

    The jump and rising jobs share one computation of each sensor's previous reading. The
    four inputs are tagged and unioned, then counted in one aggregate, instead of being
    joined pairwise.
    """
    readings = readings_table(spark, tables_dir)
    prev = materialize(with_previous(readings, "id", ARRIVAL, "temperature"))
    jumps = jumps_from(prev, "temperature", JUMP_THRESHOLD)
    rising = rising_runs(readings, "id", ARRIVAL, "temperature", with_prev=prev).select(
        "id", F.explode("_alarms").alias("_a"))

    def tagged(df: DataFrame, slot: int) -> DataFrame:
        return df.select("id", *[F.lit(1 if i == slot else 0).alias(f"_c{i}") for i in range(4)])

    parts = (tagged(readings, 0)
             .unionByName(tagged(jumps, 1))
             .unionByName(tagged(freezing_alerts_query(spark, tables_dir), 2))
             .unionByName(tagged(rising, 3)))
    return parts.groupBy("id").agg(
        F.sum("_c0").cast("bigint").alias("reading_count"),
        F.sum("_c1").cast("bigint").alias("jump_count"),
        F.sum("_c2").cast("bigint").alias("freezing_count"),
        F.sum("_c3").cast("bigint").alias("rising_count"))


SENSOR_FEED_INGEST_SQL = """
SELECT seq, id, make_timestamp(ts_ms * 1000) AS ts, temperature FROM sensor_readings
"""

SENSOR_PROJECTION_SQL = "SELECT seq, id, temperature FROM sensor_readings"

SENSOR_SELECT_FILTER_SQL = """
SELECT seq, id, make_timestamp(ts_ms * 1000) AS ts, temperature FROM sensor_readings
WHERE id = 'sensor_1'
"""

FREEZING_ALERTS_SQL = """
SELECT seq, id, temperature FROM sensor_readings WHERE temperature < 35.0
"""

TUMBLING_COUNT_SQL = """
SELECT id, make_timestamp(w * 5000000) AS window_start,
       make_timestamp((w + 1) * 5000000) AS window_end, count(*) AS reading_count
FROM (SELECT id, floor(epoch_us(received_at) / 5000000)::BIGINT AS w FROM sensor_readings)
GROUP BY id, w
"""

TUMBLING_AVG_SQL = """
SELECT id, make_timestamp((w + 1) * 5000000) AS window_end,
       sum(temperature::DECIMAL(18, 2))::DOUBLE / count(temperature) AS avg_temp
FROM (SELECT id, temperature, floor(epoch_us(received_at) / 5000000)::BIGINT AS w
      FROM sensor_readings)
GROUP BY id, w
"""

TUMBLING_MIN_MAX_SQL = """
SELECT id, min(temperature) AS min_temp, max(temperature) AS max_temp,
       make_timestamp((w + 1) * 5000000) AS window_end
FROM (SELECT id, temperature, floor(epoch_us(received_at) / 5000000)::BIGINT AS w
      FROM sensor_readings)
GROUP BY id, w
"""

SLIDING_MIN_SQL = """
SELECT id, make_timestamp(e * 5000000) AS window_end, min(temperature) AS min_temp
FROM (SELECT id, temperature, floor(epoch_us(received_at) / 5000000)::BIGINT + i AS e
      FROM sensor_readings, range(1, 3) AS r(i))
GROUP BY id, e
"""

SQL_TUMBLING_COUNT_SQL = """
WITH clocked AS (
  SELECT id, ts_ms, max(ts_ms) OVER (ORDER BY received_at, seq
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM sensor_readings
), w AS (
  SELECT id, (floor(ts_ms / 10000)::BIGINT + 1) * 10000 AS end_ms, prior FROM clocked
)
SELECT id, make_timestamp(end_ms * 1000) AS window_end, count(*) AS row_count, true AS is_add
FROM w WHERE NOT coalesce(prior >= end_ms + 999, false)
GROUP BY id, end_ms
HAVING end_ms + 999 <= (SELECT max(ts_ms) FROM sensor_readings)
"""

SENSOR_WINDOW_STATS_SQL = """
WITH clocked AS (
  SELECT id, ts_ms, temperature,
         max(ts_ms) OVER (ORDER BY received_at, seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM sensor_readings
), w AS (
  SELECT *, (floor(ts_ms / 5000)::BIGINT + 1) * 5000 AS end_ms FROM clocked
)
SELECT id, make_timestamp(end_ms * 1000) AS window_end, count(*) AS reading_count,
       sum(temperature::DECIMAL(18, 2))::DOUBLE / count(temperature) AS avg_temp,
       min(temperature) AS min_temp, max(temperature) AS max_temp
FROM w WHERE NOT coalesce(prior >= end_ms + 9999, false)
GROUP BY id, end_ms
HAVING end_ms + 9999 <= (SELECT max(ts_ms) FROM sensor_readings)
"""

EARLY_FIRING_COUNTS_SQL = """
WITH s AS (
  SELECT id, floor(epoch_us(received_at) / 10000000)::BIGINT * 10000000 AS st,
         epoch_us(received_at) AS us FROM sensor_readings
), s2 AS (
  SELECT id, st, floor((us - st) / 1000000)::INTEGER AS slot FROM s
), w AS (
  SELECT id, st, min(slot) AS first_slot FROM s2 GROUP BY id, st
), ticks AS (
  SELECT id, st, k FROM w, range(first_slot + 1, 11) AS r(k)
)
SELECT t.id, make_timestamp(t.st + 10000000) AS window_end,
       make_timestamp(t.st + t.k * 1000000) AS tick,
       count(s2.slot) FILTER (WHERE s2.slot < t.k) AS reading_count, t.k = 10 AS is_final
FROM ticks t JOIN s2 ON t.id = s2.id AND t.st = s2.st
GROUP BY t.id, t.st, t.k
"""

JUMP_ALERTS_SQL = """
SELECT seq, id, temperature, delta FROM (
  SELECT seq, id, temperature,
         abs(temperature - coalesce(lag(temperature) OVER (PARTITION BY id
                                    ORDER BY received_at, seq), 0.0)) AS delta
  FROM sensor_readings WHERE temperature IS NOT NULL
) WHERE delta > 1.7
"""

CONTROL_GATE_SQL = """
WITH cmds AS (
  SELECT sensor_id AS k, issued_ms AS t, 1 AS prio FROM gate_commands WHERE duration_ms > 0
  UNION ALL
  SELECT sensor_id, issued_ms + duration_ms, 0 FROM gate_commands WHERE duration_ms > 0
), ev AS (
  SELECT k, t, prio, prio = 1 AS st, NULL::BIGINT AS seq, NULL::DOUBLE AS temperature FROM cmds
  UNION ALL
  SELECT id, ts_ms, 2, NULL, seq, temperature FROM sensor_readings
), s AS (
  SELECT *, last_value(st IGNORE NULLS) OVER (PARTITION BY k ORDER BY t, prio
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gate_open
  FROM ev
)
SELECT seq, k AS id, t AS ts_ms, temperature FROM s WHERE prio = 2 AND coalesce(gate_open, false)
"""

GATED_WINDOW_STATS_SQL = """
SELECT id, make_timestamp((floor(ts_ms / 5000)::BIGINT + 1) * 5000 * 1000) AS window_end,
       count(*) AS passed_count, min(temperature) AS min_temp, max(temperature) AS max_temp
FROM ({gate}) GROUP BY id, floor(ts_ms / 5000)::BIGINT
""".format(gate=CONTROL_GATE_SQL)

VALIDATE_GATE_COMMANDS_SQL = """
SELECT cmd_id, sensor_id,
       CASE WHEN duration_ms IS NULL OR duration_ms <= 0 THEN 'bad_duration'
            WHEN sensor_id NOT IN (SELECT id FROM sensor_readings) THEN 'unknown_sensor'
            ELSE 'ok' END AS status
FROM gate_commands
"""

SENSOR_READING_DEDUP_SQL = """
SELECT seq, id, ts_ms, temperature, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY id, ts_ms, temperature ORDER BY received_at, seq) AS rn,
         count(*) OVER (PARTITION BY id, ts_ms, temperature) AS copies
  FROM sensor_readings
) WHERE rn = 1
"""

SENSOR_ALERT_SUMMARY_PARTS_SQL = {
    "jump": JUMP_ALERTS_SQL,
    "freezing": FREEZING_ALERTS_SQL,
}

CUSTOM_WINDOW_AGGREGATE_SQL = """
SELECT id, make_timestamp((epoch_us(received_at) // 5000000 + i) * 5000000) AS window_end, quantile_disc(temperature, 0.5) AS median_temp
FROM sensor_readings, range(1, 3) AS r(i) GROUP BY ALL
"""
