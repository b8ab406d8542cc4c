"""Out-of-order data: socket lines of ``key seconds`` and what their lateness does.

Lines are parsed strictly (bad lines quarantined), then replayed in arrival order
(``received_at``, then ``line_no``) against one event-time clock for all keys. The jobs
show the watermark each line met, route late lines to a second output, count windows while
dropping lines of closed windows, and re-fire windows for lines within an allowed lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ingest import KEY_TIME_COLUMNS, keep_where, parse_key_time, split_valid
from eventide.operators.lateness import (
    late_flag,
    lateness_firings,
    watermark_column,
    window_closed_flag,
    window_end_of,
    windowed_counts,
    with_clock,
)
from eventide.session import ensure_utc
from eventide.sources.tables import read_table

ARRIVAL = ("received_at", "line_no")


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return parse_key_time(read_table(spark, tables_dir, "keytime_lines"))


def key_time_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines with their arrival time: line_no, key, ts, received_at."""
    return keep_where(_parsed(spark, tables_dir), F.col("valid"), KEY_TIME_COLUMNS + ["received_at"])


def clocked_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines with ``prior_max``, the highest ts of valid lines that arrived before."""
    raw = read_table(spark, tables_dir, "keytime_lines")
    return with_clock(key_time_records(spark, tables_dir), ARRIVAL, raw=raw)


def ingest_key_time_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid, _ = split_valid(_parsed(spark, tables_dir), KEY_TIME_COLUMNS,
                           ["line_no", "value", "received_at"])
    return valid


def key_time_quarantine_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Socket lines that do not parse, unchanged, with their line numbers."""
    _, rejected = split_valid(_parsed(spark, tables_dir), KEY_TIME_COLUMNS,
                              ["line_no", "value", "received_at"])
    return rejected


def watermark_trace(clocked: DataFrame, delay: str = "10 seconds") -> DataFrame:
    return clocked.select("line_no", "key", "ts", watermark_column(delay).alias("watermark"))


def watermark_trace_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watermark_trace(clocked_lines(spark, tables_dir))


def late_rows(clocked: DataFrame) -> DataFrame:
    """Every valid line with ``is_late``: its time is below the highest earlier time."""
    return clocked.select("line_no", "key", "ts", late_flag().alias("is_late"))


def late_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_rows(clocked_lines(spark, tables_dir))


def late_share_per_key_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    routed = late_rows(clocked_lines(spark, tables_dir))
    return (routed.groupBy("key")
            .agg(F.count(F.lit(1)).alias("valid_lines"),
                 F.count_if("is_late").alias("late_lines"))
            .withColumn("late_share", F.col("late_lines") / F.col("valid_lines")))


def watermarked_counts(clocked: DataFrame, size: str = "5 seconds",
                       delay: str = "10 seconds") -> DataFrame:
    """Lines per key and tumbling window, leaving out lines whose window had closed."""
    kept = clocked.where(~window_closed_flag(size, delay))
    return windowed_counts(kept, ["key"], size)


def watermarked_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watermarked_counts(clocked_lines(spark, tables_dir))


def late_window_split(clocked: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Mark lines whose window had closed under an ascending watermark (delay 1 ms)."""
    return (clocked.withColumn("window_end", window_end_of("ts", size))
            .withColumn("_late", window_closed_flag(size, "1 ms")))


def late_window_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = late_window_split(clocked_lines(spark, tables_dir))
    return (split.where(~F.col("_late")).groupBy("key", "window_end")
            .agg(F.count(F.lit(1)).alias("row_count")))


def late_window_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = late_window_split(clocked_lines(spark, tables_dir))
    return split.where("_late").select("line_no", "key", "ts", "window_end")


def allowed_lateness_firings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lateness_firings(clocked_lines(spark, tables_dir), "key", "10 seconds",
                            "10 seconds", "10 seconds", ARRIVAL)



# DuckDB statement of the parse and the arrival-order clock (whole seconds).
KEY_TIME_CLOCK_SQL = """
WITH pieces AS (
  SELECT line_no, received_at, string_split(value, ' ') AS p FROM keytime_lines
), typed AS (
  SELECT line_no, received_at, p[1] AS key,
    CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS secs
  FROM pieces
), records AS (
  SELECT line_no, received_at, key, secs, make_timestamp(secs * 1000000) AS ts
  FROM typed WHERE key IS NOT NULL AND secs BETWEEN 0 AND 253402300799
), clocked AS (
  SELECT *, max(secs) OVER (ORDER BY received_at, line_no
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_s
  FROM records
)
"""

INGEST_KEY_TIME_LINES_SQL = KEY_TIME_CLOCK_SQL + "SELECT line_no, key, ts FROM records"

WATERMARK_TRACE_SQL = KEY_TIME_CLOCK_SQL + """
SELECT line_no, key, ts, make_timestamp((prior_s - 10) * 1000000) AS watermark FROM clocked
"""

LATE_ROWS_SQL = KEY_TIME_CLOCK_SQL + """
SELECT line_no, key, ts, coalesce(secs < prior_s, false) AS is_late FROM clocked
"""

LATE_SHARE_PER_KEY_SQL = KEY_TIME_CLOCK_SQL + """
SELECT key, count(*) AS valid_lines, count(*) FILTER (WHERE secs < prior_s) AS late_lines,
       (count(*) FILTER (WHERE secs < prior_s))::DOUBLE / count(*) AS late_share
FROM clocked GROUP BY key
"""

# A 5 s window closes when the watermark (10 s behind) reaches its end - 1 ms.
WATERMARKED_COUNTS_SQL = KEY_TIME_CLOCK_SQL + """
SELECT key, make_timestamp(end_s * 1000000) AS window_end, count(*) AS row_count
FROM (SELECT *, (floor(secs / 5)::BIGINT + 1) * 5 AS end_s FROM clocked)
WHERE NOT coalesce(prior_s * 1000 >= end_s * 1000 + 9999, false)
GROUP BY key, end_s
"""

LATE_WINDOW_COUNTS_SQL = KEY_TIME_CLOCK_SQL + """
SELECT key, make_timestamp(end_s * 1000000) AS window_end, count(*) AS row_count
FROM (SELECT *, (floor(secs / 10)::BIGINT + 1) * 10 AS end_s FROM clocked)
WHERE NOT coalesce(prior_s >= end_s, false)
GROUP BY key, end_s
"""

LATE_WINDOW_ROWS_SQL = KEY_TIME_CLOCK_SQL + """
SELECT line_no, key, ts, make_timestamp(end_s * 1000000) AS window_end
FROM (SELECT *, (floor(secs / 10)::BIGINT + 1) * 10 AS end_s FROM clocked)
WHERE prior_s >= end_s
"""

ALLOWED_LATENESS_FIRINGS_SQL = KEY_TIME_CLOCK_SQL + """
, staged AS (
  SELECT *, (floor(secs / 10)::BIGINT + 1) * 10 AS end_s FROM clocked
), routed AS (
  SELECT *, coalesce(prior_s * 1000 >= end_s * 1000 + 9999, false) AS closed,
            coalesce(prior_s * 1000 >= end_s * 1000 + 19999, false) AS dropped
  FROM staged
), on_time AS (
  SELECT key, end_s, count(*) AS n FROM routed WHERE NOT closed GROUP BY key, end_s
), late AS (
  SELECT r.key, r.end_s, coalesce(o.n, 0) AS n,
         row_number() OVER (PARTITION BY r.key, r.end_s ORDER BY r.received_at, r.line_no) AS k
  FROM routed r LEFT JOIN on_time o ON r.key = o.key AND r.end_s = o.end_s
  WHERE r.closed AND NOT r.dropped
)
SELECT key, make_timestamp(end_s * 1000000) AS window_end, 1 AS firing, n AS row_count,
       false AS is_update FROM on_time
UNION ALL
SELECT key, make_timestamp(end_s * 1000000) AS window_end,
       CAST((CASE WHEN n > 0 THEN 1 ELSE 0 END) + k AS INTEGER) AS firing,
       n + k AS row_count, (CASE WHEN n > 0 THEN 1 ELSE 0 END) + k > 1 AS is_update
FROM late
"""

KEY_TIME_QUARANTINE_SQL = KEY_TIME_CLOCK_SQL + """
SELECT line_no, value, timezone('UTC', received_at) AS received_at FROM keytime_lines
WHERE line_no NOT IN (SELECT line_no FROM records)
"""
