"""Token counts against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from stockroom.llm.counting import TokenCounter, count_tokens, document_token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Made up: what the splitting rule treats in different ways, with a special token's own text.
PARTS = ["a", "s", "'s", "'re", "'ll", "'", "''", " ", "  ", "\n", "\t", " ", "　", "1", "23", "!", "..", "é", "ß",
         "中文", "😀", "́", "²", "½", "\0", "\x1f", "<|endoftext|>", "hello", " the", "ab" * 40]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def texts() -> list[str | None]:
    rng = random.Random(1)
    return (["".join(rng.choice(PARTS) for _ in range(rng.randrange(40))) for _ in range(3000)]
            + ["a" * 5000, "ab" * 3000, " " * 3000, "\n" * 777 + "x", "é" * 3000, None, "", "word " * 9000,
               "".join(rng.choice("abcdefghij") for _ in range(50_000))])


@pytest.mark.parametrize("part", [1, 7, 64])
def test_counts_of_whole_and_divided_pieces(library, part):
    some = texts() if part > 1 else texts()[:500]
    assert list(TokenCounter(PATH, part).count(some)) == [library(t) for t in some]


def test_texts_longer_than_a_batch_and_many_states(library, monkeypatch):
    monkeypatch.setattr("stockroom.llm.counting._BATCH_CHARS", 50)
    monkeypatch.setattr("stockroom.llm.counting._MOST_STATES", 30)
    some = texts()[:200] + ["it's  two\n spaces " * 40]
    assert list(TokenCounter(PATH).count(some)) == [library(t) for t in some]


def test_odd_rows_and_columns(spark, library):
    rows = [(1, "one two", 5), (1, "one two", 5), (None, None, None), (3, "", 1), (4, "x y " * 300, 1)]
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        ((i, len(t or ""), library(t), library(t) > 512) for i, t, _ in rows), key=str)
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_document(spark, odd, library):
    docs = {(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    found = document_token_counts(spark, odd)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert {tuple(r) for r in found.collect()} == {
        (i, len((t or "").encode()), library(t), library(t) > 512) for i, t in docs}
