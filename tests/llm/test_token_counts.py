"""Token counts agree with the public tokenizers' own unigram model."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from eventide.llm.token_counts import SPACE, Counter, Vocabulary, count_tokens, read_vocabulary

LETTERS = {SPACE: -2.0, "a": -3.0, "b": -3.0, "ab": -6.0, "ba": -5.5, SPACE + "a": -4.0, "aba": -9.0, "bb": -6.0, SPACE * 2: -3.5}


def library(vocabulary: Vocabulary) -> Tokenizer:
    pieces = [("<unk>", 0.0), *vocabulary.scores.items()]
    if vocabulary.bytes_known:
        pieces += [(f"<0x{b:02X}>", 0.0) for b in range(256)]
    # The first entry's score must not lower the penalty of unknown characters.
    return Tokenizer(models.Unigram(pieces, 0, vocabulary.bytes_known))


@pytest.mark.parametrize("bytes_known", [False, True])
@settings(max_examples=300, deadline=None)
@given(text=st.text("ab cé", max_size=30))
def test_small_vocabulary_with_ties(bytes_known, text):
    vocabulary = Vocabulary(LETTERS, bytes_known)
    want = len(library(vocabulary).encode(SPACE + text.replace(" ", SPACE)).tokens) if text else 0
    assert Counter(vocabulary).count(text)[0] == want


def test_counts_of_documents(spark, small_dir):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    tokenizer = library(vocabulary)
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = documents.join(count_tokens(documents, vocabulary), "doc_id").collect()
    assert len(rows) == documents.count()
    for row in rows:
        assert row.n_tokens == len(tokenizer.encode(SPACE + row.text.replace(" ", SPACE)).tokens)


def test_null_empty_and_extra_columns(spark):
    rows = [(1, None, 7), (1, "", 8), (2, "a a", 9), (None, "a", 1)]
    got = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, score int"), Vocabulary(LETTERS, False))
    assert sorted(map(tuple, got.select("doc_id", "n_tokens").collect()), key=str) == [(1, 0), (1, 0), (2, 2), (None, 1)]
