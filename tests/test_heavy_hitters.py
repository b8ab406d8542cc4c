"""The approximate top-N keeps its stated error and ranking guarantees."""

from __future__ import annotations

import pandas as pd
import pytest

from eventide.operators import heavy_hitters
from eventide.operators.heavy_hitters import approx_top_n
from eventide.plans import hot_items


@pytest.mark.parametrize("epsilon", [0.001, 0.05])
def test_approx_top3_guarantees(spark, small_dir, epsilon):
    views = hot_items.page_views(hot_items._lines(spark, small_dir)).repartition(4)
    exact = hot_items.item_view_counts(views).toPandas()
    approx = approx_top_n(views, epsilon=epsilon).toPandas()
    by_window = exact.groupby("window_end")
    assert set(approx["window_end"]) == set(exact["window_end"])
    for end, got in approx.groupby("window_end"):
        counts = by_window.get_group(end).set_index("item_id")["view_count"]
        e = epsilon * counts.sum()
        c3 = counts.sort_values(ascending=False).iloc[:3].min() if len(counts) >= 3 else 0
        assert len(got) == min(3, len(counts))
        assert sorted(got["rank"]) == list(range(1, len(got) + 1))
        for _, row in got.iterrows():
            exact_count = counts[row["item_id"]]
            assert abs(row["view_count"] - exact_count) <= e
            assert exact_count >= c3 - 2 * e
        listed = set(got["item_id"])
        assert all(item in listed for item, c in counts.items() if c > c3 + 2 * e)


def test_a_long_task_forwards_its_counts_in_blocks(monkeypatch):
    monkeypatch.setattr(heavy_hitters, "BLOCK_PAIRS", 100)
    # Made-up views: item 0 has half of them, the others one each.
    batches = [pd.DataFrame({"ts_us": 0, "item_id": [0, i]}) for i in range(1, 1001)]
    blocks = list(heavy_hitters._local_heavy_hitters(10, 10, 1, 0.05)(batches))
    assert len(blocks) > 5
    counts = pd.concat(blocks).groupby("item_id")["local_count"].sum()
    assert counts.to_dict() == {0: 1000}
