"""Approximate top-N per sliding window for very large catalogues.

Counting every (window, item) pair exactly shuffles one row per pair, which grows with the
catalogue. Here each map task counts its views per (window, item) in blocks of bounded size and
forwards only the items whose count in a block exceeds ``epsilon`` times the block's views of
that window, plus the block's top N. The forwarded counts are summed per (window, item) after
one shuffle.

Guarantees, with V a window's views, c an item's exact count and e = epsilon * V: every
estimate lies in [c - e, c] (an item loses at most epsilon of each block's share); ranking
by estimate lists every item with c > C3 + 2e and no item with c < C3 - 2e (C3 the N-th
exact count); and since every block forwards its top N, each window keeps at least
min(N, its item count) items.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ranking import top_n
from eventide.operators.windows import duration_micros

LOCAL_SCHEMA = "window_end_us long, item_id long, local_count long"
#: Pairs of a pane and an item that a task counts before it forwards the heavy ones.
BLOCK_PAIRS = 100_000


def _local_heavy_hitters(size_us: int, slide_us: int, n: int, epsilon: float):
    fan_out = size_us // slide_us

    def total(counts: list[pd.DataFrame]) -> pd.DataFrame:
        return pd.concat(counts).groupby(["pane", "item_id"], sort=False)["c"].sum().reset_index()

    def heavy(panes: pd.DataFrame) -> pd.DataFrame:
        ends = np.repeat(panes["pane"].to_numpy(), fan_out) + np.tile(
            np.arange(1, fan_out + 1), len(panes))
        windows = pd.DataFrame({"window_end_us": ends * slide_us,
                                "item_id": np.repeat(panes["item_id"].to_numpy(), fan_out),
                                "c": np.repeat(panes["c"].to_numpy(), fan_out)})
        local = windows.groupby(["window_end_us", "item_id"], sort=False)["c"].sum().reset_index()
        local["views"] = local.groupby("window_end_us")["c"].transform("sum")
        local = local.sort_values(["window_end_us", "c", "item_id"],
                                  ascending=[True, False, True])
        local["rank"] = local.groupby("window_end_us").cumcount()
        kept = local[(local["c"] > epsilon * local["views"]) | (local["rank"] < n)]
        return kept.rename(columns={"c": "local_count"})[
            ["window_end_us", "item_id", "local_count"]]

    def combine(batches):
        counts, pairs = [], 0
        for pdf in batches:
            if pdf.empty:
                continue
            pane = np.floor_divide(pdf["ts_us"].to_numpy(), slide_us)
            counts.append(pd.DataFrame({"pane": pane, "item_id": pdf["item_id"].to_numpy()})
                          .value_counts().rename("c").reset_index())
            pairs += len(counts[-1])
            if pairs > BLOCK_PAIRS:
                counts = [total(counts)]
                pairs = len(counts[0])
                if pairs > BLOCK_PAIRS // 2:
                    yield heavy(counts[0])
                    counts, pairs = [], 0
        if counts:
            yield heavy(total(counts))

    return combine


def approx_top_n(views: DataFrame, window: str = "1 hour", slide: str = "5 minutes",
                 n: int = 3, epsilon: float = 0.001, item: str = "item_id",
                 time_col: str = "ts") -> DataFrame:
    """window_end, rank, item_id, view_count (an estimate within epsilon * V below the
    exact count), ranked by estimate descending, ties to the smaller item id."""
    size_us, slide_us = duration_micros(window), duration_micros(slide)
    local = views.select(F.col(item).alias("item_id"),
                         F.unix_micros(time_col).alias("ts_us")).mapInPandas(
        _local_heavy_hitters(size_us, slide_us, n, epsilon), LOCAL_SCHEMA)
    estimates = (local.groupBy("window_end_us", "item_id")
                 .agg(F.sum("local_count").alias("view_count")))
    ranked = top_n(estimates, ["window_end_us"],
                   [F.col("view_count").desc(), F.col("item_id").asc()], n)
    return ranked.select(F.timestamp_micros("window_end_us").alias("window_end"),
                         F.col("rank").cast("int"), "item_id", "view_count")
