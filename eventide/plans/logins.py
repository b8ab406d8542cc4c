"""Login monitoring: who failed to log in three times in a row within ten seconds?

Login events are validated (a redelivered event counts once; an unparsable time sends the
event to the quarantine), replayed in arrival order against one clock for all users (an
event older than the highest earlier time is late and dropped), and then searched per user
for three consecutive failures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ingest import LOGIN_COLUMNS, distinct_events, keep_where, parse_login
from eventide.operators.lateness import late_flag, with_clock
from eventide.operators.patterns import consecutive_matches
from eventide.session import ensure_utc
from eventide.sources.tables import read_table

ARRIVAL = ("received_at", "event_id")
FAIL = "fail"
STEPS = 3
WITHIN = "10 seconds"


def parsed_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return parse_login(distinct_events(read_table(spark, tables_dir, "login_events")))


def ingest_login_events_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keep_where(parsed_logins(spark, tables_dir), F.col("valid"), LOGIN_COLUMNS)


def login_quarantine_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events whose time does not parse, unchanged."""
    raw = ["event_id", "user_id", "ip", "event_type", "event_time", "received_at"]
    return keep_where(parsed_logins(spark, tables_dir), ~F.col("valid"), raw)


def kept_logins(valid: DataFrame, raw: DataFrame | None = None) -> DataFrame:
    """Valid events that are not late under the shared ascending clock."""
    clocked = with_clock(valid, ARRIVAL, "ts", raw=raw)
    return clocked.where(~late_flag("ts")).drop("prior_max")


def fail_sequences(kept: DataFrame, steps: int = STEPS, within: str = WITHIN) -> DataFrame:
    """Matches of ``steps`` consecutive exact ``fail`` events of a user within ``within``."""
    m = consecutive_matches(kept, "user_id", "ts", "event_id",
                            F.col("event_type") == F.lit(FAIL), steps, within, carry=["ip"])
    return m.select("user_id", F.col("id_1").alias("first_event_id"),
                    *[F.col(f"ip_{i}") for i in range(1, steps + 1)],
                    F.col("time_1").alias("first_time"),
                    F.col(f"time_{steps}").alias("last_time"))


def login_fail_sequence_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = keep_where(parsed_logins(spark, tables_dir), F.col("valid"),
                       LOGIN_COLUMNS + ["received_at"])
    return fail_sequences(kept_logins(valid, read_table(spark, tables_dir, "login_events")))


def login_fail_user_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    matches = login_fail_sequence_query(spark, tables_dir)
    per_user = matches.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.min("first_time").alias("first_match"),
        F.max("last_time").alias("last_match"))
    ips = (matches.select("user_id", F.explode(F.array("ip_1", "ip_2", "ip_3")).alias("ip"))
           .where(F.col("ip").isNotNull())
           .groupBy("user_id").agg(F.count_distinct("ip").alias("distinct_ips")))
    return (per_user.join(ips, "user_id", "left")
            .select("user_id", "matches",
                    F.coalesce("distinct_ips", F.lit(0)).cast("bigint").alias("distinct_ips"),
                    "first_match", "last_match"))


LOGIN_PARSE_SQL = """
WITH distinct_events AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS copy FROM login_events)
  WHERE copy = 1
), typed AS (
  SELECT *, CASE WHEN regexp_full_match(event_time, '[+-]?[0-9]+')
                 THEN TRY_CAST(event_time AS BIGINT) END AS secs
  FROM distinct_events
), valid AS (
  SELECT * FROM typed WHERE secs BETWEEN 0 AND 253402300799
)
"""

INGEST_LOGIN_EVENTS_SQL = LOGIN_PARSE_SQL + """
SELECT event_id, user_id, ip, event_type, make_timestamp(secs * 1000000) AS ts FROM valid
"""

LOGIN_FAIL_SEQUENCE_SQL = LOGIN_PARSE_SQL + """
, clocked AS (
  SELECT *, max(secs) OVER (ORDER BY received_at, event_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM valid
), kept AS (
  SELECT * FROM clocked WHERE prior IS NULL OR secs >= prior
), laid AS (
  SELECT user_id, event_id, ip, event_type, secs,
         lead(event_type, 1) OVER w AS type_2, lead(event_type, 2) OVER w AS type_3,
         lead(ip, 1) OVER w AS ip_2, lead(ip, 2) OVER w AS ip_3, lead(secs, 2) OVER w AS secs_3
  FROM kept WINDOW w AS (PARTITION BY user_id ORDER BY secs, event_id)
)
SELECT user_id, event_id AS first_event_id, ip AS ip_1, ip_2, ip_3,
       make_timestamp(secs * 1000000) AS first_time, make_timestamp(secs_3 * 1000000) AS last_time
FROM laid
WHERE event_type = 'fail' AND type_2 = 'fail' AND type_3 = 'fail' AND secs_3 - secs < 10
"""

LOGIN_FAIL_USER_SUMMARY_SQL = """
WITH m AS ({matches})
SELECT user_id, count(*) AS matches,
       (SELECT count(DISTINCT ip) FROM (SELECT ip_1 AS ip FROM m m2 WHERE m2.user_id = m.user_id
        UNION ALL SELECT ip_2 FROM m m2 WHERE m2.user_id = m.user_id
        UNION ALL SELECT ip_3 FROM m m2 WHERE m2.user_id = m.user_id)) AS distinct_ips,
       min(first_time) AS first_match, max(last_time) AS last_match
FROM m GROUP BY user_id
""".format(matches=LOGIN_FAIL_SEQUENCE_SQL)

LOGIN_QUARANTINE_SQL = LOGIN_PARSE_SQL + """
SELECT event_id, user_id, ip, event_type, event_time, timezone('UTC', received_at) AS received_at
FROM distinct_events WHERE event_id NOT IN (SELECT event_id FROM valid)
"""
