"""The similarity join against all pairs compared one by one."""

from __future__ import annotations

import random

import numpy as np
import pytest

from eventide.llm.jaccard_join import least_overlap, linked_groups, similar_groups, subset_boundary


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {doc: shingle_set(text) for doc, text in rows}
    group = {doc: doc for doc in sets}

    def top(doc):
        while group[doc] != doc:
            doc = group[doc]
        return doc

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {doc: (len(sets[doc]), top(doc)) for doc in sets}


def made_up_texts(seed: int) -> list[tuple[int, str | None]]:
    """Invented word sequences: copies with a few changed words, of all lengths."""
    draw = random.Random(seed)
    rows: list[tuple[int, str | None]] = [(900, None), (901, ""), (902, " \t\n"), (903, "one"), (904, "ONE")]
    doc = 0
    for _ in range(40):
        text = [f"w{draw.randrange(60)}" for _ in range(draw.choice([2, 5, 6, 7, 9, 12, 14, 20, 60, 300]))]
        for _ in range(draw.choice([1, 2, 3, 30])):
            copy = list(text)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = f"w{draw.randrange(60)}"
            rows.append((doc, " ".join(copy)))
            doc += 1
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_same_groups_as_all_pairs(spark, seed):
    rows = made_up_texts(seed)
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows)


def test_repeated_rows_nulls_and_clashing_columns(spark):
    text = "a b c d e f g"
    rows = [(2, text, 1, 1), (2, text, 1, 1), (1, text.upper(), 1, 1), (None, text, 1, 1), (3, None, 1, 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, key long, component_id long")
    got = sorted(map(tuple, similar_groups(table).collect()), key=str)
    assert got == [(1, 3, 1), (2, 3, 1), (2, 3, 1), (3, 0, 3), (None, 3, 1)]
    assert similar_groups(table.limit(0)).count() == 0


def test_linked_groups_counts_rare_and_frequent_shingles():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 2**60, 50).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[draw.random(50) > 0.07], draw.integers(0, 2**60, draw.integers(0, 4)).astype(np.uint64)])) for _ in range(90)]
    sets += [np.array([i], np.uint64) for i in range(5)]
    got = linked_groups(sets, 80)
    plain = [set(s.tolist()) for s in sets]
    label = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(plain):
            for j, b in enumerate(plain):
                if label[j] < label[i] and 100 * len(a & b) >= 80 * len(a | b):
                    label[i], changed = label[j], True
    assert got.tolist() == label


def test_boundary_and_overlap():
    assert subset_boundary(80) >= 5
    for m in range(1, 60):
        for n in range(1, 60):
            assert all((100 * c >= 80 * (m + n - c)) == (c >= least_overlap(m, n, 80)) for c in range(min(m, n) + 1))


def test_very_common_keys_keep_all_links(spark):
    # Made-up near copies: one large group, in which each text differs in its last word.
    common = " ".join(f"w{i}" for i in range(60))
    table = spark.createDataFrame([(i, f"{common} end{i}") for i in range(300)] + [(i, f"{i} a b c d e f g {i}") for i in range(300, 320)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in similar_groups(table).collect()}
    assert got == {i: 0 if i < 300 else i for i in range(320)}
