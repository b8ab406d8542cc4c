"""The pipeline's stages on documents whose ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_rows_are_judged_by_their_text_and_not_their_id(spark, tmp_path):
    # Made-up texts: two that share id 5, copies under another id and none, and benchmark texts.
    first, second, third, leak = (" ".join(f"{word}{chr(97 + i)}" for i in range(20)) for word in ("river", "stone", "cloud", "exam"))
    rows = [(5, first), (5, second), (3, first), (None, first), (None, third), (None, third), (None, leak)]
    docs = spark.createDataFrame([(*row, "s", "en") for row in rows], "doc_id long, text string, source string, lang string")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    stages = dict(corpus_pipeline.STAGES)
    for name in ("language", "near_duplicates", "decontamination"):
        docs = stages[name](spark, docs, str(tmp_path)).localCheckpoint()
        if name == "near_duplicates":
            assert docs.filter(F.col("text") == leak).count() == 1
    assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=str) == sorted([(3, first), (5, second), (None, third)], key=str)
    assert stages["mixing"](spark, docs, str(tmp_path)).columns == ["doc_id", "source", "size", "source_size", "target", "taken", "repeats"]
