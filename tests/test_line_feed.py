"""Numbered lines of a text feed over several deliveries and a replay."""

from __future__ import annotations

from eventide.streaming.line_feed import number_lines, read_feed, read_lines


def test_numbers_and_times_last(spark, tmp_path):
    feed, table = tmp_path / "feed", str(tmp_path / "table")
    feed.mkdir()

    def run(checkpoint="checkpoint"):
        number_lines(read_feed(spark, str(feed)), table, str(tmp_path / checkpoint)).awaitTermination()
        return sorted(map(tuple, read_lines(spark, table).collect()))

    (feed / "a-1.txt").write_bytes(b"a\n\nb\r\n\tc\rd \r\r\n")
    (feed / "a-2.txt").write_bytes(b"a\n" * 5)
    first = run()
    assert [r[:2] for r in first] == [(1, "a"), (2, ""), (3, "b"), (4, "\tc\rd \r"), *((i, "a") for i in range(5, 10))]
    (feed / "a-3.txt").write_bytes(b"last")
    second = run()
    assert second[:9] == first and second[9][:2] == (10, "last") and second[9][2] >= first[8][2]
    assert run() == second


def test_parts_of_large_files(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    for name in "ab":
        (tmp_path / "feed" / name).write_text("".join(f"{name} {i}\n" for i in range(3000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        number_lines(read_feed(spark, str(tmp_path / "feed")), str(tmp_path / "table"), str(tmp_path / "c")).awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    got = sorted(tuple(r)[:2] for r in read_lines(spark, str(tmp_path / "table")).collect())
    assert got == [(i + 1, f"{'ab'[i // 3000]} {i % 3000}") for i in range(6000)]
