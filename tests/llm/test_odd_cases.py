"""Very long numbers and texts, repeated passages and repeated rows."""

from __future__ import annotations

import random
import re
import time

import pytest

from stockroom.llm import decontaminate, licenses, mixing, pii

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


def test_emails_are_those_of_the_pattern():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice(["a", "B", "@", ".", "-", "_", " ", "é", "c.d", "@x.y"]) for _ in range(rng.randrange(12)))
        assert [(a, b) for kind, a, b in pii.pattern_spans(text) if kind == "email"] == [m.span() for m in EMAIL.finditer(text)]


def test_addresses_with_very_long_numbers():
    assert pii.pattern_spans("0" * 5000 + ".1.1.1") == [("ip", 0, 5006)]
    assert pii.pattern_spans("9" * 5000 + ".1.1.1") == [] == pii.pattern_spans("256.1.1.1")


# Made-up texts without any meaning, each long in another way.
@pytest.mark.parametrize("text", ["a" * 3_000_000 + " @", "@" * 1_000_000, "+49 30 1234567890, " * 50_000, "123456789" + "(" * 300_000],
                         ids=["letters", "ats", "phones", "brackets"])
def test_time_grows_with_the_text(text):
    weights = pii.train([(["1"] * 9, set(), "", "")], rounds=1)
    began = time.process_time()
    for _, stretch, before, after in pii.open_stretches(text, pii.pattern_spans(text)):
        pii.decode(weights, stretch, before, after)
    assert time.process_time() - began < 30


def test_passages_that_item_and_document_repeat(spark):
    passage, other = "one two three four five six", "seven eight nine"
    items = spark.createDataFrame([(1, f"{passage} {other} {passage}")], "item_id long, text string")
    texts = spark.createDataFrame([("twice", f"{passage} so far {passage} and on"), ("once", f"{passage} so far and on"),
                                   ("often", f"{passage} so " * 50)], "text_key string, text string")
    found = {r.text_key: (r.covered, r.item_words) for r in decontaminate.leaks(texts, items).collect()}
    assert found == {"twice": (12, 15), "often": (12, 15)}


def test_files_keep_their_own_columns(spark):
    rows = [("a/LICENSE", "Licensed under the MIT License", None, "x"), ("a/b", "text", 7, None), ("a/b", "more text", -5, "y"), (None, None, 1, "z")]
    found = licenses.file_licenses(spark.createDataFrame(rows, "path string, text string, doc_id long, license_note string"))
    assert found.columns == ["path", "doc_id", "license_note", "license", "score", "found_in"]
    assert sorted(((r.path, r.doc_id, r.license_note) for r in found.collect()), key=str) == sorted(((p, i, n) for p, _, i, n in rows), key=str)


def test_repeated_rows_share_their_copies(spark):
    """One source gives 300 identical rows; three quarters of its words are wanted on top of one each."""
    rows = [(1, "w " * 10, "a", k) for k in range(300)] + [(k, "w " * 10, "b", 0) for k in range(2, 1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row int")
    copies = {r.source: r for r in mixing.mixed_copies(docs).where("repeats > 1").collect()}
    target = copies["a"].target
    mixed = mixing.mix_sources(docs)
    taken = mixed.where("source = 'a'").groupBy("row").count().collect()
    assert abs(10 * sum(r["count"] for r in taken) - target) <= 10
    assert max(r["count"] for r in taken) - (min(r["count"] for r in taken) if len(taken) == 300 else 0) <= 1
    assert mixed.columns == docs.columns
