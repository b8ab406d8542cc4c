"""Text operators on small rows with nulls, empty tables, repeats and clashing columns."""

from __future__ import annotations

import itertools
import os
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import decontamination, language_id, licenses, mixing, quality, url_filter, vector_search, warc, words
from conftest import assert_same_rows

TABLES = ["documents", "pages", "embeddings"]


@pytest.mark.parametrize("query, statement", [
    (url_filter.judge_urls_query, url_filter.URL_RULES_SQL), (warc.archive_pages_query, warc.PAGE_RECORDS_SQL),
    (licenses.scan_licenses_query, licenses.NOTICE_PLACES_SQL), (vector_search.nearest_vectors_query, vector_search.NEAREST_VECTORS_SQL)])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_same_rows_as_sql(spark, data_root, query, statement, folder):
    tables_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    want = con.execute(statement).df()
    assert_same_rows(query(spark, tables_dir).select(*want.columns).toPandas(), want)


def test_globs():
    globs = ["*.a.com/x**", "*/**.zip", "**b?", "*" + "c" * 70 + "/**"]
    hits = url_filter.Automaton(globs).matches([".a.com/xyz", ".n.a.com/x/y.zip", ".n/b?", "." + "c" * 70 + "/é", "", ".a.com/"])
    assert hits.astype(int).tolist() == [[1, 0, 0, 0], [1, 1, 0, 0], [0, 0, 1, 0], [0, 0, 0, 1], [0] * 4, [0] * 4]


def test_archives_give_back_every_page(spark, tmp_path):
    tricky = "WARC/1.1\r\n" * 3 + "x" * 100 + "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\n"
    pages = [(3, "u", tricky), (1, "http://a b", tricky), (2, None, None), (4, "u", "é\r\n"), (5, "u", "é\r\n"), (6, "u", "")]
    table = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, size int")
    warc.write_archives(table, str(tmp_path / "a"))
    got = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "a"))).collect()
    assert {r.page_id: r.payload for r in got} == {p: html or "" for p, _, html in pages}
    assert {r.page_id: r.refers_to for r in got if r.record_type == "revisit"} == {3: 1}


def test_licence_expressions():
    value = lambda text: licenses.evaluate(licenses.postfix(text))
    assert licenses.postfix("MIT OR GPL-2.0 WITH X-exception AND ISC") == ["MIT", "GPL-2.0", "X-exception", "WITH", "ISC", "AND", "OR"]
    assert value("(MIT OR GPL-3.0) AND Apache-2.0 */ text") == ({"mit", "gpl-3.0", "apache-2"}, 1.0)
    assert value("GPL-3.0 AND MIT") == ({"mit", "gpl-3.0"}, 0.4)
    assert value("OR MIT") == (set(), 1.0)
    assert licenses.postfix("(MIT OR") == []


def test_words_that_are_no_licence_give_no_label(spark):
    rows = [(1, "SPDX-License-Identifier: see the file LICENSE"), (2, "SPDX-License-Identifier: MIT. See there"),
            (3, "SPDX-License-Identifier: GPL-2.0 WITH care"), (4, "cc by nc " * 1000 + "under the MIT license")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.labels for r in got] == ["", "mit", "gpl-2.0", "cc-by-nc,mit"]
    assert (got[3].n_base, got[3].first_word, got[3].last_word) == (1001, 0, 3000)


def test_every_identifier_of_a_line_counts(spark):
    # Made-up pages, the first without line breaks.
    rows = [(1, "/* SPDX-License-Identifier: MIT */ a() /* SPDX-License-Identifier: GPL-3.0 OR ISC */ b() // spdx-license-identifier: AGPL-3.0"),
            (2, "SPDX-License-Identifier: MIT OR\nGPL-3.0")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.labels, r.score) for r in got} == {1: ("agpl-3.0,gpl-3.0,isc,mit", 0.3), 2: ("mit", 1.0)}


def brute_tiles(text: list[int], other: list[int], least: int) -> int:
    """Greedy tiling by trying every pair of starts."""
    free, free_other = [True] * len(text), [x != 0 for x in other]
    while True:
        best = (0, 0, 0)
        for i, j in itertools.product(range(len(text)), range(len(other))):
            k = 0
            while i + k < len(text) and j + k < len(other) and free[i + k] and free_other[j + k] and text[i + k] == other[j + k]:
                k += 1
            if k > best[0]:
                best = (k, i, j)
        k, i, j = best
        if k < least:
            return free.count(False)
        free[i:i + k], free_other[j:j + k] = [False] * k, [False] * k


def test_tiles_like_trying_all_starts():
    draw = np.random.default_rng(5)
    for _ in range(60):
        text, other = draw.integers(1, 4, 25), draw.integers(0, 4, 40)
        assert decontamination.tiled_words(text.astype(np.uint64), other.astype(np.uint64), 3) == brute_tiles(text.tolist(), other.tolist(), 3)


def test_leaks_found_in_another_order(spark):
    item = [f"w{i}" for i in range(30)]
    moved = item[20:] + ["and", "so"] + item[:20]
    documents = [(1, "intro " + " ".join(item).upper() + ", end"), (2, " ".join(moved)), (3, " ".join(item[:12])), (4, None), (5, ""), (2, " ".join(moved)), (6, "x y")]
    benchmark = [(7, " ".join(item)), (8, None), (9, ""), (10, "X  Y!")]
    docs = spark.createDataFrame(documents, "doc_id long, text string")
    tests = spark.createDataFrame(benchmark, "item_id long, text string")
    got = decontamination.benchmark_leaks(docs, tests).collect()
    assert sorted(map(tuple, got)) == [(1, 7, 1.0), (2, 7, 1.0), (6, 10, 1.0)]
    assert decontamination.benchmark_leaks(docs, tests.limit(0)).count() == 0
    assert decontamination.benchmark_leaks(docs.limit(0), tests).count() == 0


def test_languages_of_held_out_documents(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    found = language_id.identify_languages_query(spark, tables_dir).filter("held_out")
    rows = found.join(spark.read.parquet(f"{tables_dir}/documents.parquet"), "doc_id").filter("lang IS NOT NULL").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows) > 100


def test_texts_without_letters_or_labels(spark):
    rows = [(1, None, "en"), (2, "", "en"), (3, "12 !", "en"), (4, "the cat", "en"), (None, "the cat", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(table).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "en", None: "en"}
    assert language_id.identify_languages(table.limit(0)).count() == 0


def test_a_single_letter_has_a_language_whatever_stands_beside_it(spark):
    rows = [(1, "a", "en"), (2, "1 a", "en"), (3, "the cat", "en"), (4, "é", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.lang_pred for r in language_id.identify_languages(table).collect()} == {"en"}
    alone, beside = (list(language_id.profiles(pa.array(texts)))[0][1][-1] for texts in (["- cat"], ["the", "- cat"]))
    assert alone.any() and (alone == beside).all()


def test_quality_of_labelled_documents(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").distinct()
    # The classifier is fitted on one half of the labels and measured on the other.
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rows = quality.score_quality(documents, labels.filter("doc_id % 2 = 0")).join(labels.filter("doc_id % 2 = 1"), "doc_id").collect()
    clean, bad = ([r.keep for r in rows if (r[-2:] == (1, 0)) == good] for good in (True, False))
    assert len(clean) > 500 and np.mean(clean) > 0.98 and np.mean(bad) < 0.4


def test_quality_with_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None), (1, "a b", "s", "en"), (None, "", "s", None)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(1, 1, None), (1, 0, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for table in (labels, labels.limit(0)):
        assert quality.score_quality(docs, table).count() == 3
        assert quality.keep_good(docs, table).columns == docs.columns
    assert quality.score_quality(docs.limit(0), labels).count() == 0


def test_targets_stop_at_three_times_the_size():
    assert mixing.targets([100, 1000, 0], [5, 2, 1]) == [300.0, 800.0, 0.0]
    assert mixing.targets([], []) == []


def test_flow_avoids_repeating_shared_texts():
    # Source 0 has 100 words of its own, and 100 that source 1 has as well.
    capacity = {("0", 0): 100.0, ("0 1", 0): 100.0, ("0 1", 1): 100.0}
    flow = mixing.route(capacity, {"0": 100.0, "0 1": 100.0}, [100.0, 100.0])
    assert flow == {("0", 0): 100.0, ("0 1", 0): 0.0, ("0 1", 1): 100.0}


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 7)) + f" {i // 2}", "abc"[i % 3]) for i in range(600)] + [(None, None, None), (900, "", "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(table).collect()
    assert len(got) == len(rows)
    assert sorted(got, key=str) == sorted(mixing.mix_sources(table.repartition(7)).collect(), key=str)
    for name in "abc":
        own = [r for r in got if r.source == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 60
        assert all(r.taken <= 3 * r.size for r in own)
    assert mixing.mix_sources(table.limit(0)).count() == 0


def test_fitted_repeats_come_nearest():
    draw = random.Random(5)
    for _ in range(200):
        sizes, goal = [draw.randrange(1, 30) for _ in range(draw.randrange(6))], draw.randrange(-5, 150)
        distance = lambda counts: abs(goal - sum(n * size for n, size in zip(counts, sizes)))
        got = mixing.fit_repeats(sizes, goal)
        assert set(got) <= {0, 1, 2, 3}
        assert distance(got) == min(map(distance, itertools.product(range(4), repeat=len(sizes))))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_small_sources_meet_their_targets(spark, data_root, folder):
    mix = mixing.mix_sources_query(spark, f"{data_root}/{folder}")
    for row in mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(row.taken - row.target) <= 0.02 * row.target


def test_every_shared_text_is_known_as_shared(spark):
    # 2,600 texts, each in another three of 26 sources: all are needed three times on average.
    rows = [(f"text {i} of three", source) for i, group in enumerate(itertools.combinations("abcdefghijklmnopqrstuvwxyz", 3)) for source in group]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, source string")
    uses = dict.fromkeys((text for text, _ in rows), 0)
    for row in mixing.mix_sources(table).collect():
        uses[rows[row.doc_id][0]] += row.repeats
    assert sum(n == 3 for n in uses.values()) > 0.97 * len(uses)


def test_words_of_long_texts_are_those_of_short_ones(monkeypatch):
    texts = ["ab cd  Ef", "", "x" * 50 + " y", "one two three four five six seven"]
    column = pa.array([" ".join(texts * 3)] + texts)
    whole = [words.words(chunk) for chunk in words.chunks(column)]
    monkeypatch.setattr(words, "CHUNK_BYTES", 16)
    cut = [words.words(chunk) for chunk in words.chunks(column, 1 << 20)]
    assert all((a == b).all() for x, y in zip(whole, cut) for a, b in zip(x, y))


def test_clashing_columns_pass_the_filters(spark):
    rows = [(i, "the cat sat on the mat " * 3, "en", "s", f"f{i}", "h", 0.5, 7, "q") for i in range(4)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, found string, host string, prior double, evidence int, row string")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    kept = quality.keep_good(language_id.keep_known_languages(table), labels)
    assert kept.columns == table.columns
    assert sorted(map(tuple, kept.collect())) == rows
