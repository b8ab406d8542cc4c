"""The topic loader with equal offsets in two partitions, repeated deliveries and a restart."""

from __future__ import annotations

import datetime as dt

from eventide.streaming.topic_table import MESSAGES, read_loaded, topic_to_table


def test_each_message_is_held_once(spark, tmp_path):
    now = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)
    topic, table = str(tmp_path / "topic"), str(tmp_path / "table")

    def deliver(rows, checkpoint):
        if rows:
            spark.createDataFrame([(*r, now) for r in rows], MESSAGES).coalesce(1).write.mode("append").parquet(topic)
        topic_to_table(spark.readStream.schema(MESSAGES).parquet(topic), table, str(tmp_path / checkpoint)).awaitTermination()
        return sorted(tuple(r)[:3] for r in read_loaded(spark, table).collect())

    first = [(0, 5, "a"), (1, 5, "a"), (1, 20_000_000, None), (0, 5, "a")]
    held = [(0, 5, "a"), (1, 5, "a"), (1, 20_000_000, None)]
    assert deliver(first, "c1") == held
    assert deliver([(0, 6, ""), (1, 5, "a")], "c1") == sorted([*held, (0, 6, "")])
    assert deliver([], "c2") == sorted([*held, (0, 6, "")])  # a lost position: all comes again
