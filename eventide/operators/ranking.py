"""Top-N rankings per group and their text rendering.

``top_n`` uses ``row_number`` with a ``<= n`` filter, which Spark plans as a
``WindowGroupLimit`` on both sides of the shuffle: each map task forwards at most N rows per
group, so a group holding millions of candidates (every item of a busy window) never travels
whole. ``top_1`` is a plain hash aggregate on a struct, which combines map-side as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
          n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order_cols``, numbered 1..n without gaps.

    ``order_cols`` must break every tie so the ranking is deterministic.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def top_1(df: DataFrame, group_cols: Sequence[str], score: str, item: str) -> DataFrame:
    """The item with the highest score per group, ties to the smallest item.

    ``min(struct(-score, item))`` picks it in one aggregate with map-side combining.
    """
    best = F.min(F.struct((-F.col(score)).alias("neg"), F.col(item).alias("item")))
    return (df.groupBy(*group_cols).agg(best.alias("_best"))
            .select(*group_cols, F.col("_best.item").alias(item),
                    (-F.col("_best.neg")).alias(score)))


def ranking_report(ranked: DataFrame, group_col: str, rank_col: str, item_col: str,
                   score_col: str, title: str = "Window end") -> DataFrame:
    """One text block per group: a header with the UTC time, then one line per rank.

    The ranked rows of a group are bounded by N, so collecting them per group is safe.
    """
    lines = F.array_sort(F.collect_list(F.struct(
        F.col(rank_col).alias("r"), F.col(item_col).alias("i"), F.col(score_col).alias("c"))))
    header = F.concat(F.lit(f"{title}: "),
                      F.date_format(F.col(group_col), "yyyy-MM-dd HH:mm:ss"), F.lit(" UTC"))
    body = F.transform(F.col("_lines"), lambda x: F.format_string(
        "No.%d: item %d, views %d", x["r"], x["i"], x["c"]))
    return (ranked.groupBy(group_col).agg(lines.alias("_lines"))
            .select(group_col,
                    F.size("_lines").cast("int").alias("n_items"),
                    F.array_join(F.concat(F.array(header), body), "\n").alias("report")))
