"""Collocations against SQL and against counting by hand."""

from __future__ import annotations

import os
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from eventide.llm import collocations
from conftest import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_same_rows_as_sql(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{tables_dir}/documents.parquet'")
    assert_same_rows(collocations.collocations_query(spark, tables_dir).toPandas(), con.execute(collocations.COLLOCATIONS_SQL).df())


def phrases_by_hand(rows, least: int) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts.update((lang or "und", " ".join(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    return Counter({phrase: n for phrase, n in counts.items() if n >= least})


@pytest.mark.parametrize("trie_phrases", [2_000_000, 60])
def test_phrases_counted_by_hand(spark, trie_phrases):
    # Made-up texts: few words, odd spaces, ends of pieces, one long text, and letters beyond ASCII.
    draw = np.random.default_rng(3)
    marks = [" ", " ", " ", "\t", "  ", ". ", "\r\n", ","]
    rows = [("en" if i % 3 else None, "".join(draw.choice(["a", "B", "c", "é", "É", " ", "x\x00"]) + draw.choice(marks) for _ in range(n)))
            for i, n in enumerate([*range(40), 3000])] + [("en", None), ("en", ""), (None, " ,\n")]
    table = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    got = collocations.frequent_phrases(table, 3, trie_phrases=trie_phrases).filter("phrase IS NOT NULL").collect()
    assert len(got) == len({(r.lang, r.phrase) for r in got})
    assert {(r.lang, r.phrase): r.a for r in got} == phrases_by_hand(rows, 3)


def test_tables_without_phrases_and_with_clashing_columns(spark):
    table = spark.createDataFrame([(1, "a b " * 5, None, "x", 2.0)], "doc_id long, text string, lang string, phrase string, a double")
    assert collocations.collocations(table).count() == 0
    assert collocations.collocations(table.limit(0)).count() == 0
    assert [tuple(r)[:5] for r in collocations.collocations(table, 5, 2).collect()] == [("und", 1, "a b", 5, 5)]
