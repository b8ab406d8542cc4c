"""How visitors move through the site: sessions, next items, conversions and visitor counts.

All jobs read the behaviour log and leave out malformed lines. A crawler may own a large share
of all rows, so no job puts a user's records into one group: they are cut into short spans of
time, and only a summary of each span is put in order per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.ingest import behavior_records
from eventide.operators.ranking import top_n
from eventide.operators.windows import duration_micros
from eventide.plans.hot_items import BEHAVIOR_PARSE_SQL, SLIDE, VIEW, WINDOW, behavior_dedup, page_views
from eventide.session import ensure_utc, scratch_path
from eventide.sources.tables import read_table

GAP = "30 minutes"
#: A user's views are put in order within spans of this length.
SPAN = "10 minutes"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "behavior_lines")


def store_table(table: DataFrame, path: str) -> DataFrame:
    """Write a result as a Parquet table, replacing an earlier one, and read it back."""
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _span(length: str):
    return F.floor(F.unix_micros("ts") / duration_micros(length)).alias("span")


def user_sessions(records: DataFrame, gap: str = GAP) -> DataFrame:
    """Visits of each user: records (user_id, item_id, behavior, ts) no more than ``gap`` apart.

    Within a span as long as the gap all records belong together. So sessions are joined from
    one row per user and span, however many records a user has.
    """
    limit = duration_micros(gap)
    spans = records.groupBy("user_id", _span(gap), "item_id").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("behavior") == VIEW).alias("views"))
    whole = spans.groupBy("user_id", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    ordered = Window.partitionBy("user_id").orderBy("span")
    apart = F.unix_micros("first") - F.unix_micros(F.lag("last").over(ordered))
    starts = whole.withColumn("start", F.when(F.coalesce(apart > limit, F.lit(True)), F.col("first")))
    starts = starts.select("user_id", "span", F.last("start", ignorenulls=True).over(ordered).alias("session_start"))
    items = (spans.join(starts, ["user_id", "span"]).groupBy("user_id", "session_start", "item_id")
             .agg(F.max("last").alias("last"), F.sum("events").alias("events"), F.sum("views").alias("views")))
    return items.groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("events").alias("events"), F.sum("views").alias("views"), F.count(F.lit(1)).alias("items"))


def next_viewed_items(views: DataFrame, gap: str = GAP, n: int = 3) -> DataFrame:
    """The ``n`` items viewed most often directly after each item, within ``gap``.

    ``views`` has user_id, item_id, ts and first_offset, which orders views of one second.
    """
    view = F.struct("ts", "first_offset", "item_id")
    views = views.select("user_id", _span(SPAN), view.alias("view"))
    within = Window.partitionBy("user_id", "span").orderBy("view")
    pairs = views.select(F.col("view").alias("a"), F.lead("view").over(within).alias("b"))
    # The last view of a span is followed by the first one of the user's next span.
    spans = views.groupBy("user_id", "span").agg(F.min("view").alias("first"), F.max("view").alias("last"))
    across = spans.select(F.col("last").alias("a"), F.lead("first").over(Window.partitionBy("user_id").orderBy("span")).alias("b"))
    close = F.unix_micros("b.ts") - F.unix_micros("a.ts") <= duration_micros(gap)
    moves = (pairs.union(across).where((F.col("a.item_id") != F.col("b.item_id")) & close)
             .groupBy(F.col("a.item_id").alias("item_id"), F.col("b.item_id").alias("next_item_id")).agg(F.count(F.lit(1)).alias("moves")))
    ranked = top_n(moves, ["item_id"], [F.desc("moves"), F.asc("next_item_id")], n)
    return ranked.select("item_id", F.col("rank").cast("int"), "next_item_id", "moves")


def category_conversion(records: DataFrame) -> DataFrame:
    """Per category, its viewers and how many of them later favoured, carted or bought in it.

    A follow-up counts if a user's last one is not before their first view, so one aggregate
    per user and category decides.
    """
    time_of = lambda pick, behavior: pick(F.when(F.col("behavior") == behavior, F.col("ts")))
    later = ["fav", "cart", "buy"]
    users = (records.groupBy("category_id", "user_id").agg(time_of(F.min, VIEW).alias("viewed"), *(time_of(F.max, b).alias(b) for b in later))
             .where("viewed IS NOT NULL"))
    return (users.groupBy("category_id").agg(F.count(F.lit(1)).alias("viewers"), *(F.count_if(F.col(b) >= F.col("viewed")).alias(f"{b}_users") for b in later))
            .withColumn("buy_share", F.col("buy_users") / F.col("viewers")))


def hourly_visitors(views: DataFrame, window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Views and distinct visitors of the whole site in sliding windows.

    A visitor enters the windows of a pane once: those that already hold the visitor's pane
    before are skipped, so that visitors need no distinct count per window.
    """
    panes_in = duration_micros(window) // duration_micros(slide)
    panes = views.groupBy("user_id", _span(slide)).agg(F.count(F.lit(1)).alias("views"))
    before = F.lag("span").over(Window.partitionBy("user_id").orderBy("span"))
    new_from = F.greatest(F.col("span") + 1, F.coalesce(before + panes_in + 1, F.col("span") + 1))
    panes = panes.select("span", "views", new_from.alias("new_from")).groupBy("span", "new_from").agg(
        F.sum("views").alias("views"), F.count(F.lit(1)).alias("visitors"))
    ends = panes.select("*", F.explode(F.sequence(F.col("span") + 1, F.col("span") + panes_in)).alias("end"))
    return (ends.groupBy("end").agg(F.sum("views").alias("views"), F.sum(F.when(F.col("end") >= F.col("new_from"), F.col("visitors")).otherwise(0)).alias("visitors"))
            .select(F.timestamp_micros(F.col("end") * duration_micros(slide)).alias("window_end"), "views", "visitors"))


def user_sessions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits separated by half an hour without activity; redelivered records count once."""
    return store_table(user_sessions(behavior_dedup(_lines(spark, tables_dir))), scratch_path(spark, "user_sessions"))


def next_viewed_items_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three items that visitors most often view directly after each item."""
    views = behavior_dedup(_lines(spark, tables_dir)).where(F.col("behavior") == VIEW)
    return store_table(next_viewed_items(views), scratch_path(spark, "next_viewed_items"))


def category_conversion_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many viewers of each category went on to favour, cart or buy in it."""
    return store_table(category_conversion(behavior_records(_lines(spark, tables_dir))), scratch_path(spark, "category_conversion"))


def hourly_visitors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and distinct visitors in one-hour windows that start every five minutes."""
    return hourly_visitors(page_views(_lines(spark, tables_dir)))


_DISTINCT_SQL = BEHAVIOR_PARSE_SQL + """
, distinct_records AS (
  SELECT user_id, item_id, category_id, behavior, ts, min(msg_offset) AS first_offset FROM records GROUP BY ALL
)
"""

USER_SESSIONS_SQL = _DISTINCT_SQL + """
, marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, first_offset) > INTERVAL 30 MINUTE, true) AS starts FROM distinct_records
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts, first_offset ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events, count(*) FILTER (behavior = 'pv') AS views,
       count(DISTINCT item_id) AS items
FROM numbered GROUP BY user_id, session
"""

NEXT_VIEWED_ITEMS_SQL = _DISTINCT_SQL + """
, pairs AS (
  SELECT item_id, lead(item_id) OVER w AS next_item_id, lead(ts) OVER w - ts AS apart
  FROM distinct_records WHERE behavior = 'pv' WINDOW w AS (PARTITION BY user_id ORDER BY ts, first_offset)
), moves AS (
  SELECT item_id, next_item_id, count(*) AS moves FROM pairs
  WHERE item_id <> next_item_id AND apart <= INTERVAL 30 MINUTE GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY moves DESC, next_item_id) AS INTEGER) AS rank, next_item_id, moves
FROM moves QUALIFY rank <= 3
"""

CATEGORY_CONVERSION_SQL = BEHAVIOR_PARSE_SQL + """
, viewers AS (SELECT category_id, user_id, min(ts) AS viewed FROM records WHERE behavior = 'pv' GROUP BY ALL)
SELECT v.category_id, count(DISTINCT v.user_id) AS viewers,
       count(DISTINCT v.user_id) FILTER (behavior = 'fav') AS fav_users, count(DISTINCT v.user_id) FILTER (behavior = 'cart') AS cart_users,
       count(DISTINCT v.user_id) FILTER (behavior = 'buy') AS buy_users, buy_users / viewers AS buy_share
FROM viewers v LEFT JOIN records r ON r.category_id = v.category_id AND r.user_id = v.user_id AND r.ts >= viewed GROUP BY v.category_id
"""

HOURLY_VISITORS_SQL = BEHAVIOR_PARSE_SQL + """
SELECT make_timestamp((secs // 300 + i) * 300000000) AS window_end, count(*) AS views, count(DISTINCT user_id) AS visitors
FROM records, range(1, 13) AS r(i) WHERE behavior = 'pv' GROUP BY ALL
"""
