"""Parse raw lines and events into typed records, routing what does not parse to a quarantine.

Each parser adds typed columns plus a boolean ``valid`` to the input in a single projection,
so valid rows and rejected rows come from one scan. :func:`split_valid` turns that into the
two outputs; a job that writes both should write once, partitioned by ``valid``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.parsing import in_epoch_range, split_all, strict_int, strict_long

BEHAVIOR_COLUMNS = ["msg_offset", "user_id", "item_id", "category_id", "behavior", "ts"]
KEY_TIME_COLUMNS = ["line_no", "key", "ts"]
LOGIN_COLUMNS = ["event_id", "user_id", "ip", "event_type", "ts"]


def _all_not_null(*cols: Column) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull()
    return cond


def parse_behavior(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parse ``user_id,item_id,category_id,behavior,seconds`` lines.

    A line needs five comma-separated fields (later fields are ignored, trailing empty ones
    do not count). Ids and seconds must be signed ASCII digits; the category must fit an int
    and the seconds lie in the supported epoch range. The behaviour text is kept exactly.

    The line is split once into a column, and each typed field is computed once in a
    second projection; the optimizer keeps the stages apart because the split is not cheap
    enough to repeat per field.
    """
    split = lines.select("*", split_all(F.col(value), ",").alias("_f"))
    fields = F.col("_f")
    typed = split.select(
        *lines.columns,
        strict_long(F.get(fields, 0)).alias("user_id"),
        strict_long(F.get(fields, 1)).alias("item_id"),
        strict_int(F.get(fields, 2)).alias("category_id"),
        F.get(fields, 3).alias("behavior"),
        strict_long(F.get(fields, 4)).alias("_raw_seconds"),
    )
    checked = typed.select(*lines.columns, "user_id", "item_id", "category_id", "behavior",
                           in_epoch_range(F.col("_raw_seconds")).alias("_seconds"))
    return checked.select(
        *lines.columns, "user_id", "item_id", "category_id", "behavior",
        F.timestamp_seconds("_seconds").alias("ts"),
        F.coalesce(_all_not_null(F.col("user_id"), F.col("item_id"), F.col("category_id"),
                                 F.col("behavior"), F.col("_seconds")),
                   F.lit(False)).alias("valid"),
    )


def parse_key_time(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parse ``key seconds`` lines split at every single space.

    The key is the first piece, possibly empty, kept exactly; the second piece must be
    signed ASCII digits in the epoch range. Tabs, doubled or leading spaces and letters in
    the number make a line invalid; pieces after the second are ignored.
    """
    split = lines.select("*", split_all(F.col(value), " ").alias("_f"))
    typed = split.select(*lines.columns, F.get(F.col("_f"), 0).alias("key"),
                         strict_long(F.get(F.col("_f"), 1)).alias("_raw_seconds"))
    checked = typed.select(*lines.columns, "key",
                           in_epoch_range(F.col("_raw_seconds")).alias("_seconds"))
    return checked.select(
        *lines.columns, "key", F.timestamp_seconds("_seconds").alias("ts"),
        F.coalesce(_all_not_null(F.col("key"), F.col("_seconds")), F.lit(False)).alias("valid"),
    )


def parse_login(events: DataFrame) -> DataFrame:
    """Type a login event: its text ``event_time`` must be epoch seconds."""
    raw = events.select("*", strict_long(F.col("event_time")).alias("_raw_seconds"))
    checked = raw.select(*events.columns, in_epoch_range(F.col("_raw_seconds")).alias("_s"))
    return checked.select(
        *events.columns,
        F.timestamp_seconds("_s").alias("ts"),
        F.coalesce(F.col("_s").isNotNull(), F.lit(False)).alias("valid"),
    )


def keep_where(parsed: DataFrame, flag: Column, columns: list[str]) -> DataFrame:
    """Rows where ``flag`` holds, projected to ``columns``.

    A plain ``where`` would be pushed below the parse projection, and the optimizer would
    then evaluate the whole parse once in the filter and again in the projection. A
    generator that emits zero or one row consumes the parsed row instead, so each line is
    parsed exactly once.
    """
    row = F.struct(*[F.col(c) for c in columns])
    # inline of a null array emits no rows.
    return parsed.select(F.inline(F.when(F.coalesce(flag, F.lit(False)), F.array(row))))


def split_valid(parsed: DataFrame, columns: list[str],
                raw_columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Return (typed valid rows, rejected rows unchanged) from a parsed frame."""
    return (keep_where(parsed, F.col("valid"), columns),
            keep_where(parsed, ~F.col("valid"), raw_columns))


def store_parsed(parsed: DataFrame, columns: list[str], raw_columns: list[str],
                 table_path: str, quarantine_path: str) -> None:
    """Write typed valid rows to ``table_path`` and rejected rows, unchanged, to
    ``quarantine_path``. The parsed frame is persisted so both writes share one scan and
    one parse (spilling to disk when it does not fit in memory)."""
    from pyspark import StorageLevel

    parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid, rejected = split_valid(parsed, columns, raw_columns)
        valid.write.mode("overwrite").parquet(table_path)
        rejected.write.mode("overwrite").parquet(quarantine_path)
    finally:
        parsed.unpersist()


def behavior_records(lines: DataFrame) -> DataFrame:
    """Valid behaviour records; the offset and arrival time are kept when the input has
    them (plain text lines have neither)."""
    cols = [c for c in BEHAVIOR_COLUMNS + ["received_at"]
            if c in lines.columns or c not in ("msg_offset", "received_at")]
    return keep_where(parse_behavior(lines), F.col("valid"), cols)


def key_time_records(lines: DataFrame) -> DataFrame:
    keep = [c for c in ("received_at",) if c in lines.columns]
    return keep_where(parse_key_time(lines), F.col("valid"), KEY_TIME_COLUMNS + keep)


def distinct_events(events: DataFrame, id_col: str = "event_id") -> DataFrame:
    """Count a redelivered event once.

    Copies share the id and every other column, so any copy can stand for the event;
    ``dropDuplicates`` on the id alone aggregates partially before its shuffle.
    """
    return events.dropDuplicates([id_col])
