"""Hot items: which items had the most page views in the last hour, every five minutes.

The flow is: behaviour log lines -> strict parse (bad lines quarantined) -> page views
(``behavior == 'pv'`` exactly) -> view counts per item in 1 h windows sliding every 5 min ->
top three per window end -> optional text report per window.

Every public ``*_query`` function takes ``(spark, tables_dir)`` and returns a DataFrame; the
``*_SQL`` constants state the same result in DuckDB SQL over the raw tables and are used by
the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.ingest import (
    BEHAVIOR_COLUMNS,
    behavior_records,
    keep_where,
    parse_behavior,
    split_valid,
)
from eventide.operators.ranking import ranking_report, top_1, top_n
from eventide.operators.windows import window_aggregate
from eventide.session import ensure_utc, read_if_present, scratch_path
from eventide.sinks.console import print_texts
from eventide.sinks.search import data_documents
from eventide.sources.tables import read_table

WINDOW = "1 hour"
SLIDE = "5 minutes"
TOP_N = 3
VIEW = "pv"


def page_views(lines: DataFrame) -> DataFrame:
    """Valid behaviour records whose behaviour is exactly ``pv``."""
    return behavior_records(lines).where(F.col("behavior") == F.lit(VIEW))


def item_view_counts(views: DataFrame, window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Views per item and sliding window: item_id, window_end, view_count."""
    counts = window_aggregate(views, ["item_id"], "ts", window, slide,
                              [("view_count", "count", None)])
    return counts.select("item_id", "window_end", "view_count")


def hot_items(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` items per window end by views, ties to the smaller item id."""
    ranked = top_n(counts, ["window_end"],
                   [F.col("view_count").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end", F.col("rank").cast("int"), "item_id", "view_count")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "behavior_lines")


def ingest_behavior_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid, _ = split_valid(parse_behavior(_lines(spark, tables_dir)), BEHAVIOR_COLUMNS,
                           ["msg_offset", "value", "received_at"])
    return valid


def behavior_quarantine_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that do not parse, unchanged, with their offsets."""
    _, rejected = split_valid(parse_behavior(_lines(spark, tables_dir)), BEHAVIOR_COLUMNS,
                              ["msg_offset", "value", "received_at"])
    return rejected


def item_view_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_view_counts(page_views(_lines(spark, tables_dir)))


def hot_items_top3_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_items(item_view_counts(page_views(_lines(spark, tables_dir))))


def hot_item_top1_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = item_view_counts(page_views(_lines(spark, tables_dir)))
    return top_1(counts, ["window_end"], "view_count", "item_id").select(
        "window_end", "item_id", "view_count")


def hot_items_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    top = hot_items_top3_query(spark, tables_dir)
    return ranking_report(top, "window_end", "rank", "item_id", "view_count")


def hot_items_top3_approx_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate top three per sliding hour, with count error at most 0.001 of the
    window's views; see :mod:`eventide.operators.heavy_hitters`."""
    from eventide.operators.heavy_hitters import approx_top_n

    return approx_top_n(page_views(_lines(spark, tables_dir)), WINDOW, SLIDE, TOP_N, 0.001)


def hot_category_top3_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three items of each category per sliding window.

    An item is counted under the category of each of its lines, so the window key is
    (category_id, item_id).
    """
    views = page_views(_lines(spark, tables_dir))
    counts = window_aggregate(views, ["category_id", "item_id"], "ts", WINDOW, SLIDE,
                              [("view_count", "count", None)])
    ranked = top_n(counts, ["category_id", "window_end"],
                   [F.col("view_count").desc(), F.col("item_id").asc()], TOP_N)
    return ranked.select("category_id", "window_end", F.col("rank").cast("int"),
                         "item_id", "view_count")


# DuckDB statement of the strict line parse; the views below build on it.
BEHAVIOR_PARSE_SQL = """
WITH pieces AS (
  SELECT msg_offset, received_at, string_split(value, ',') AS p FROM behavior_lines
), typed AS (
  SELECT msg_offset, received_at,
    CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS item_id,
    CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+') THEN TRY_CAST(p[3] AS INTEGER) END AS category_id,
    p[4] AS behavior,
    CASE WHEN regexp_full_match(p[5], '[+-]?[0-9]+') THEN TRY_CAST(p[5] AS BIGINT) END AS secs
  FROM pieces WHERE len(p) >= 5
), records AS (
  SELECT msg_offset, received_at, user_id, item_id, category_id, behavior, secs,
         make_timestamp(secs * 1000000) AS ts
  FROM typed
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    AND behavior IS NOT NULL AND secs BETWEEN 0 AND 253402300799
)
"""

INGEST_BEHAVIOR_LINES_SQL = BEHAVIOR_PARSE_SQL + """
SELECT msg_offset, user_id, item_id, category_id, behavior, ts FROM records
"""

# Each view lies in the 12 windows whose ends are the next 12 multiples of 300 s.
ITEM_VIEW_COUNTS_SQL = BEHAVIOR_PARSE_SQL + """
, ends AS (
  SELECT item_id, (floor(secs / 300)::BIGINT + i) * 300 AS end_s
  FROM records, range(1, 13) AS r(i) WHERE behavior = 'pv'
)
SELECT item_id, make_timestamp(end_s * 1000000) AS window_end, count(*) AS view_count
FROM ends GROUP BY item_id, end_s
"""

HOT_ITEMS_TOP3_SQL = """
SELECT window_end, CAST(rank AS INTEGER) AS rank, item_id, view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id) AS rank
  FROM ({counts})
) WHERE rank <= 3
""".format(counts=ITEM_VIEW_COUNTS_SQL)

HOT_ITEM_TOP1_SQL = """
SELECT window_end, item_id, view_count FROM ({top3}) WHERE rank = 1
""".format(top3=HOT_ITEMS_TOP3_SQL)

HOT_CATEGORY_TOP3_SQL = BEHAVIOR_PARSE_SQL + """
, ends AS (
  SELECT category_id, item_id, (floor(secs / 300)::BIGINT + i) * 300 AS end_s
  FROM records, range(1, 13) AS r(i) WHERE behavior = 'pv'
), counts AS (
  SELECT category_id, item_id, end_s, count(*) AS view_count FROM ends
  GROUP BY category_id, item_id, end_s
)
SELECT category_id, make_timestamp(end_s * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank,
       item_id, view_count
FROM (SELECT *, row_number() OVER (PARTITION BY category_id, end_s
                                   ORDER BY view_count DESC, item_id) AS rank FROM counts)
WHERE rank <= 3
"""


# ---------------------------------------------------------------------------------------
# Hot items as a stream computes them: views replayed in arrival order against the
# event-time clock, so a view whose window the clock had already passed is left out of it.
# ---------------------------------------------------------------------------------------

ARRIVAL = ("received_at", "msg_offset")


def counted_window_counts(records: DataFrame, clock_rows: DataFrame | None = None,
                          window: str = WINDOW, slide: str = SLIDE,
                          raw: DataFrame | None = None) -> DataFrame:
    """Per item and sliding window, views not behind the clock on arrival.

    A view counts in each of its windows unless an earlier-arrived row had a time at or
    after that window's end. Those windows are a suffix of the view's windows, so views are
    pre-counted per (item, pane, first counted window) and only those groups fan out.
    ``clock_rows`` are the rows that move the clock (default: the views themselves); they
    must carry ``is_view``.
    """
    from eventide.operators.lateness import with_clock
    from eventide.operators.windows import duration_micros

    size_us, slide_us = duration_micros(window), duration_micros(slide)
    fan_out = size_us // slide_us
    rows = records if clock_rows is None else clock_rows
    clocked = with_clock(rows, ARRIVAL, "ts", raw=raw)
    if clock_rows is not None:
        clocked = clocked.where("is_view")
    pane = F.floor(F.unix_micros("ts") / F.lit(slide_us)).cast("bigint")
    prior_pane = F.floor(F.unix_micros("prior_max") / F.lit(slide_us)).cast("bigint")
    # Window i (1-based) of the view ends at (pane + i) * slide; it counts when that end is
    # later than the clock, i.e. pane + i > prior / slide.
    first_i = F.greatest(F.lit(1), F.coalesce(prior_pane - pane + 1, F.lit(1)))
    grouped = (clocked.select("item_id", pane.alias("_pane"), first_i.cast("int").alias("_i0"))
               .where(F.col("_i0") <= fan_out)
               .groupBy("item_id", "_pane", "_i0").agg(F.count(F.lit(1)).alias("_n")))
    ends = grouped.select("item_id", "_pane", "_n",
                          F.explode(F.sequence(F.col("_i0"), F.lit(fan_out))).alias("_i"))
    return (ends.groupBy("item_id", ((F.col("_pane") + F.col("_i")) * F.lit(slide_us))
                         .alias("_end_us"))
            .agg(F.sum("_n").alias("view_count"))
            .select("item_id", F.timestamp_micros("_end_us").alias("window_end"), "view_count"))


def _views_with_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_views(_lines(spark, tables_dir))


def hot_items_stream_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final rows of the continuous top three: windows ending before the last view."""
    views = _views_with_arrival(spark, tables_dir)
    last_view = views.agg(F.max("ts")).first()[0]
    counts = counted_window_counts(views, raw=_lines(spark, tables_dir)).where(
        F.col("window_end") < F.lit(last_view))
    return hot_items(counts)


def item_view_counts_stream_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final rows of the continuous per-item counts: windows the last view closed."""
    views = _views_with_arrival(spark, tables_dir)
    last_view = views.agg(F.max("ts")).first()[0]
    return counted_window_counts(views, raw=_lines(spark, tables_dir)).where(
        F.col("window_end") <= F.lit(last_view))


def hot_item_to_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top item of each sliding window as the topic-to-index job computes it.

    Every valid line (any behaviour) moves the clock; only views are counted.
    """
    records = behavior_records(_lines(spark, tables_dir)).withColumn(
        "is_view", F.col("behavior") == F.lit(VIEW))
    last_valid = records.agg(F.max("ts")).first()[0]
    counts = counted_window_counts(records, clock_rows=records,
                                   raw=_lines(spark, tables_dir)).where(
        F.col("window_end") < F.lit(last_valid))
    return top_1(counts, ["window_end"], "view_count", "item_id").select(
        "window_end", "item_id", "view_count")


def hot_item_documents(top: DataFrame, index: str = "userbehavior") -> DataFrame:
    """One search document per window, which says in Chinese when the window ended and which
    item had the most views in it. Its id is the window's end in epoch milliseconds, so that a
    replay overwrites it."""
    end = F.date_format("window_end", "yyyy-MM-dd HH:mm:ss.0")
    text = F.concat(F.lit("窗口结束时间为："), end, F.lit("的窗口中浏览量最大的商品是："), F.col("item_id").cast("string"))
    return data_documents(top, F.unix_millis("window_end"), text, index)


def behavior_dedup(lines: DataFrame) -> DataFrame:
    """Distinct behaviour records with the first offset and number of copies.

    Copies are valid lines that agree in every field; offsets never repeat. One aggregate with map-side combining.
    """
    records = behavior_records(lines)
    return (records.groupBy("user_id", "item_id", "category_id", "behavior", "ts")
            .agg(F.min("msg_offset").alias("first_offset"),
                 F.count(F.lit(1)).alias("copies")))


def behavior_dedup_ingest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the behaviour log into a new table of distinct records and read it back."""
    path = scratch_path(spark, "distinct_behavior")
    lines = _lines(spark, tables_dir)
    load_distinct_behavior(spark, lines, f"{path}/records", f"{path}/quarantine")
    schema = behavior_dedup(lines).schema
    return read_if_present(spark, f"{path}/records", schema).select(*schema.names)


def load_distinct_behavior(spark: SparkSession, lines: DataFrame, table_path: str,
                           quarantine_path: str) -> None:
    """Add distinct records to a table partitioned by event date, and rejected lines aside.

    Loaded lines are kept one row each beside the table, in a folder named like it with
    ``_lines`` behind. Lines that are loaded again change nothing, later loads add to what
    earlier ones stored, and a load that broke off is made good by repeating it. Only the
    dates that the lines touch are counted and rewritten.
    """
    key = ["user_id", "item_id", "category_id", "behavior", "ts"]
    fresh = behavior_records(lines).select("msg_offset", *key, F.to_date("ts").alias("event_date")).distinct()
    # Broadcast, since a join by date would send all lines of a day to one task.
    dates = F.broadcast(behavior_records(lines).select(F.to_date("ts").alias("event_date")).distinct())
    lines_path = f"{table_path.rstrip('/')}_lines"

    def loaded() -> DataFrame:
        return read_if_present(spark, lines_path, fresh.schema).join(dates, "event_date", "left_semi")

    # Rebalancing gives a short day one file and deals a long one over many tasks.
    (fresh.join(loaded().select("event_date", "msg_offset"), ["event_date", "msg_offset"], "left_anti")
     .hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(lines_path))
    (loaded().groupBy(*key, "event_date")
     .agg(F.min("msg_offset").alias("first_offset"), F.count(F.lit(1)).alias("copies"))
     .select(*key, "first_offset", "copies", "event_date").hint("rebalance", "event_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(table_path))
    rejected = keep_where(parse_behavior(lines), ~F.col("valid"), ["msg_offset", "value"])
    known = read_if_present(spark, quarantine_path, rejected.schema).select("msg_offset")
    rejected.join(known, "msg_offset", "left_anti").write.mode("append").parquet(quarantine_path)


def report_hot_items(lines: DataFrame, report_path: str | None = None, window: str = WINDOW,
                     slide: str = SLIDE, n: int = TOP_N) -> DataFrame:
    """Rank the hot items of raw log lines and deliver one report per window end.

    Malformed lines are skipped. Reports go to ``report_path`` as text, or to the console
    when it is None. Returns the ranked rows (window_end, rank, item_id, view_count).
    """
    ranked = hot_items(item_view_counts(page_views(lines), window, slide), n)
    reports = (ranking_report(ranked, "window_end", "rank", "item_id", "view_count")
               .orderBy("window_end").select("report"))
    if report_path is None:
        print_texts(reports)
    else:
        reports.write.mode("overwrite").text(report_path)
    return ranked


def hot_items_file_job(spark: SparkSession, input_path: str, report_path: str | None = None,
                       window: str = WINDOW, slide: str = SLIDE, n: int = TOP_N) -> DataFrame:
    """Whole job: a behaviour log text file to ranked hot items and one report per window."""
    ensure_utc(spark)
    return report_hot_items(spark.read.text(input_path), report_path, window, slide, n)


def hot_items_file_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the reports of the behaviour table's lines and return their ranked rows."""
    return report_hot_items(_lines(spark, tables_dir), scratch_path(spark, "hot_items_reports"))


def behavior_file_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages a file-to-topic publish sends: every line unchanged, value only."""
    return _lines(spark, tables_dir).select("value")


STREAM_COUNTS_SQL = BEHAVIOR_PARSE_SQL + """
, views AS (SELECT * FROM records WHERE behavior = 'pv')
, clocked AS (
  SELECT *, max(secs) OVER (ORDER BY received_at, msg_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM views
), ends AS (
  SELECT item_id, (floor(secs / 300)::BIGINT + i) * 300 AS end_s, prior
  FROM clocked, range(1, 13) AS r(i)
), counted AS (
  SELECT item_id, end_s, count(*) AS view_count FROM ends
  WHERE prior IS NULL OR prior < end_s GROUP BY item_id, end_s
)
"""

HOT_ITEMS_STREAM_SQL = STREAM_COUNTS_SQL + """
SELECT make_timestamp(end_s * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, item_id,
       view_count
FROM (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY view_count DESC, item_id) AS rank
      FROM counted WHERE end_s < (SELECT max(secs) FROM views))
WHERE rank <= 3
"""

ITEM_VIEW_COUNTS_STREAM_SQL = STREAM_COUNTS_SQL + """
SELECT item_id, make_timestamp(end_s * 1000000) AS window_end, view_count FROM counted
WHERE end_s <= (SELECT max(secs) FROM views)
"""

HOT_ITEM_TOPIC_TO_INDEX_SQL = BEHAVIOR_PARSE_SQL + """
, clocked AS (
  SELECT *, max(secs) OVER (ORDER BY received_at, msg_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM records
), ends AS (
  SELECT item_id, (floor(secs / 300)::BIGINT + i) * 300 AS end_s, prior
  FROM clocked, range(1, 13) AS r(i) WHERE behavior = 'pv'
), counted AS (
  SELECT item_id, end_s, count(*) AS view_count FROM ends
  WHERE prior IS NULL OR prior < end_s GROUP BY item_id, end_s
)
SELECT make_timestamp(end_s * 1000000) AS window_end, item_id, view_count
FROM (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY view_count DESC, item_id) AS rank
      FROM counted WHERE end_s < (SELECT max(secs) FROM records))
WHERE rank = 1
"""

HOT_ITEM_DOCUMENTS_SQL = f"""
SELECT CAST(epoch_ms(window_end) AS VARCHAR) AS doc_id, 'userbehavior' AS index,
       '{{"data":"窗口结束时间为：' || strftime(window_end, '%Y-%m-%d %H:%M:%S.0') || '的窗口中浏览量最大的商品是：' || item_id || '"}}' AS document
FROM ({HOT_ITEM_TOPIC_TO_INDEX_SQL})
"""

BEHAVIOR_DEDUP_INGEST_SQL = BEHAVIOR_PARSE_SQL + """
SELECT user_id, item_id, category_id, behavior, ts, min(msg_offset) AS first_offset,
       count(*) AS copies
FROM records GROUP BY user_id, item_id, category_id, behavior, ts
"""

BEHAVIOR_FILE_TO_TOPIC_SQL = "SELECT value FROM behavior_lines"

# Lines the strict parse rejects, unchanged (arrival times as naive UTC).
BEHAVIOR_QUARANTINE_SQL = BEHAVIOR_PARSE_SQL + """
SELECT msg_offset, value, timezone('UTC', received_at) AS received_at FROM behavior_lines
WHERE msg_offset NOT IN (SELECT msg_offset FROM records)
"""
