"""Each operation against a plain recomputation on small tables, odd rows included."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import zlib
from importlib.resources import files as package_files

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.llm import (chat, decontaminate, licenses, lines, mixing, pii, quality, repair, simhash, tokens,
                           toxicity)
from stockroom.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `count` string, fingerprint string, `kept` int"
VOCABULARY = "byte_bpe_50k.json"


def sentence(rng: random.Random, size: int) -> str:
    return " ".join(rng.choice("red fox ran over many old hills while rain fell on quiet towns".split())
                    + str(rng.randrange(40)) for _ in range(size))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, nulls, empty and long texts, a repeated row,
    repeated and null ids, and columns whose names the operations use themselves."""
    rng = random.Random(5)
    texts = [sentence(rng, 80) for _ in range(30)]
    texts += [texts[0], texts[0], texts[1] + " end", None, "", " \n\t ", "one", "one two", sentence(rng, 30_000)]
    rows = [(i, t, "en", f"s{i % 4}" if i % 9 else None, 1, "x", "y", 7) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[4], None, None, None, None, None, None), (5, "other text", "en", "s1", 1, "x", "y", 7)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(30)] + [(None, 1, 1), (3, None, None)],
                                 "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def items(spark, docs):
    text = docs.where("doc_id = 7").first()["text"]
    return spark.createDataFrame([(1, " ".join(text.split()[:40])), (2, None), (3, "too short"), (None, "")],
                                 "item_id long, text string")


def test_filters_keep_columns_and_take_odd_rows(docs, nothing, labels, items):
    steps = [lambda d: toxicity.drop_toxic(d, labels), simhash.drop_near_duplicates,
             lambda d: decontaminate.drop_contaminated(d, items), mixing.mix_sources]
    for step in steps:
        assert step(docs).columns == docs.columns
        assert step(docs).count() > 0
        assert step(nothing).count() == 0 and step(nothing).columns == docs.columns


def test_components(spark):
    rng = random.Random(2)
    pairs = [(i, i + 1) for i in range(60)] + [(100 + rng.randrange(40), 100 + rng.randrange(40)) for _ in range(25)] + [(7, 7)]
    least = {n: n for p in pairs for n in p}
    for _ in range(len(least)):
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    found = connected_components(spark.createDataFrame(pairs, "u long, v long"))
    assert {r.node: r.root for r in found.collect()} == {n: r for n, r in least.items() if n != r}


def test_simhash_groups_equal_brute_force(docs, nothing):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    prints = np.array([r.fingerprint for r in rows], np.int64).view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    ids = np.array([10 ** 9 if r.doc_id is None else r.doc_id for r in rows])
    for _ in rows:
        ids = np.array([ids[n].min() for n in near])
    assert [r.component_id for r in rows] == ids.tolist()
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.near_duplicates(nothing).count() == 0


def test_vantage_point_shards_lose_no_pair():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2 ** 63, 300, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 63, (5, 300), dtype=np.uint64)
    values = np.unique(np.concatenate([base, base ^ flips[0], base ^ flips[1] ^ flips[2], base[0] ^ flips[3], base[0] ^ flips[3] ^ flips[4]]))
    where = {}
    for leaf, at in simhash.route(simhash.build_tree(values, 8, 2), values, 2):
        for i in at.tolist():
            where.setdefault(i, set()).add(leaf)
    near = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values[None, :]) <= 2, 1))
    assert len(near) > 300 and all(where[a] & where[b] for a, b in near.tolist())
    first = simhash.group_shard(values, 2)
    assert all(first[a] == first[b] for a, b in near.tolist())


def test_quality_measures_and_votes(docs, nothing):
    text = "a b c a b c d\nx#*\nx#*\n\nEnd now."
    got = dict(zip(quality.MEASURES, quality.measure(text)))
    assert (got["n_words"], got["word_chars"], got["n_symbols"], got["n_dup_lines"], got["n_repeat_words"]) == (11, 20, 4, 1, 6)
    assert set(quality.measure(None)) == {0}
    assert quality.quality(docs).count() == docs.count() and quality.quality(nothing).count() == 0


def test_vote_model_finds_the_useless_rule():
    rng = np.random.default_rng(1)
    good = rng.random(5000) < 0.7
    accuracy = np.array([0.9, 0.85, 0.8, 0.5])
    votes = np.where(rng.random((5000, 4)) < accuracy, 1, -1) * np.where(good, 1, -1)[:, None]
    votes[rng.random((5000, 4)) < 0.3] = 0
    share, found = quality.fit_votes(votes, np.ones(5000))
    assert abs(share - 0.7) < 0.05 and np.abs(found - accuracy).max() < 0.06


def test_near_lines_equal_brute_force(spark):
    rng = random.Random(4)
    made = []
    for _ in range(40):
        own = [rng.choice("abc ") for _ in range(rng.randrange(6, 30))]
        for _ in range(5):
            made.append("".join(own))
            own.insert(rng.randrange(len(own)), rng.choice("abc"))
            own.pop(rng.randrange(len(own)))
    made = sorted({m for m in made if m.strip()})
    table = spark.createDataFrame([(m,) for m in made], "line string").withColumn("line_hash", F.xxhash64("line")).cache()
    names = {r.line_hash: r.line for r in table.collect()}

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    got = {frozenset((names[r.u], names[r.v])) for r in lines.near_lines(table, 2, 6).collect()}
    assert got == {frozenset(p) for p in itertools.combinations(made, 2) if distance(*p) <= 2}


def test_crowded_lines_are_connected_without_pairs(spark):
    rng = random.Random(6)
    common = sentence(rng, 12)
    made = {common, common[:9] + "#" + common[10:50] + common[51:], common[:30] + "##" + common[30:], common[2:]}
    for at in range(0, len(common), 2):  # one edit each, and a whole word each
        made |= {common[:at] + "é" + common[at + 1:], common[:at] + f" word{at} " + common[at:]}
    for _ in range(40):
        own = [rng.choice("abc ") for _ in range(rng.randrange(20, 40))]
        for _ in range(4):
            made.add("".join(own))
            for _ in range(rng.randrange(1, 4)):
                own[rng.randrange(len(own))] = rng.choice(["", "a", "b\U0001f600", "c"])
            own = list("".join(own))
    table = spark.createDataFrame([(m,) for m in sorted(made)], "line string").withColumn("line_hash", F.xxhash64("line")).cache()
    near = lines.near_lines(table, 2, 6).cache()
    want = sorted(map(tuple, connected_components(near).collect()))
    for crowd in (0, 8):
        links = lines.line_links(table, 2, 6, crowd).cache()
        assert sorted(map(tuple, connected_components(links).collect())) == want
        assert links.join(near, ["u", "v"], "left_anti").count() == 0
        assert links.count() < near.count() / 2


def test_line_dedup_keeps_the_first(spark, docs, nothing):
    same = "All of our pages carry this line."
    rows = [(2, f"{same}\nsecond"), (1, f"first\n{same}\n\n{same}"), (3, same.replace("our", "your")), (4, None), (5, "")]
    found = {r.doc_id: (r.text, r.removed) for r in lines.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (f"first\n{same}\n", [3]), 2: ("second", [0]), 3: ("", [0]), 4: (None, []), 5: ("", [])}
    assert lines.dedup_lines(docs).count() == docs.count() and lines.dedup_lines(nothing).count() == 0


def test_personal_data(spark, docs, nothing):
    # made-up addresses and test card numbers
    card, phone = "4111111111111111", "+1 (555) 555-0100"
    texts = [f"write a.b@mail.example.com or {phone}.", f"card {card} now", f"é {phone} {card} x", None, "", "1.2.3.400 4111111111111112",
             *[f"{c} and +1 (555) 555-01{c[-2:]}" for c in ("4012888888881881", "5555555555554444", "4222222222222220")]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in pii.personal_data(table).collect()}

    def said(n, spans):
        return [(s.kind, texts[n][s.start:s.end]) for s in spans]

    assert said(0, found[0].spans) == [("email", "a.b@mail.example.com"), ("phone", phone)]
    assert said(2, found[2].spans) == [] and said(2, found[2].added) == [("phone", phone), ("card", card)]
    assert not found[3].spans and not found[5].spans and not found[5].added
    assert pii.personal_data(docs).count() == docs.count() and pii.personal_data(nothing).count() == 0


def test_numbers_compete_as_every_kind_and_none(spark):
    # made-up numbers and keys
    cases = [("call (269) 555-0100 now", [("phone", "(269) 555-0100")]), ("or 269-555-0100.", [("phone", "269-555-0100")]),
             ("phone 2695550100", [("phone", "2695550100")]), ("order 2695550100", []), ("on 2024-01-12 10", []),
             ("token = a4111111111111111f", []), ("card 4111 1111 1111 1112", []), ("at 10.20.30.400 12", []),
             ("x 4111111111111111 (269) 555-0100", [("card", "4111111111111111"), ("phone", "(269) 555-0100")])]
    table = spark.createDataFrame([(n, text) for n, (text, _) in enumerate(cases)], "doc_id long, text string")
    base = {n: pii.pattern_spans(text) for n, (text, _) in enumerate(cases)}
    for r in pii.personal_data(table).collect():
        text, want = cases[r.doc_id]
        assert [(s.kind, s.start, s.end) for s in r.spans] == base[r.doc_id]
        known = [(k, text[a:b]) for k, a, b in base[r.doc_id]]
        assert [(s.kind, text[s.start:s.end]) for s in r.added] == [w for w in want if w not in known], text


def test_grammar_gives_back_every_range():
    rng = np.random.default_rng(6)
    for size, kinds in ((0, 3), (1, 3), (900, 1), (4000, 3), (20_000, 60)):
        ids = rng.integers(0, kinds, size)
        grammar = repair.compress(ids, kinds)
        assert (grammar.expand() == ids).all()
        assert size < 900 or len(grammar.sequence) < size
        for _ in range(20):
            start, stop = sorted(rng.integers(0, size + 1, 2))
            assert (grammar.expand(start, stop) == ids[start:stop]).all()


def test_token_store_round_trip(docs, nothing):
    own = tokens.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).tokenizer
    rows = tokens.tokenize(docs).orderBy("start").collect()
    want = sorted(((r.doc_id is not None, r.doc_id or 0, zlib.crc32(np.array(own.encode(r.text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()))
                   for r in docs.collect()))
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.ids_crc32) for r in rows) == want
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]
    named = [r.doc_id for r in rows if r.doc_id is not None]
    assert named == sorted(named) and tokens.tokenize(nothing).count() == 0


def test_token_index_sums_up_ids_where_they_are_decoded(spark, docs, scratch):
    path = f"{scratch}/token-index"
    tokens.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    index = tokens.token_index(spark, path)
    assert "EvalPython" not in index._jdf.queryExecution().toString()
    want = [(r.start, len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in tokens.read_tokens(spark, path).collect()]
    assert sorted((r.start, r.n_tokens, r.ids_crc32) for r in index.collect()) == sorted(want)


@pytest.mark.parametrize("text", ["a  b", " a", "a ", "\n\n x", "it's  'll 's", "x <|endoftext|> y", "a  b", "x\n y\r\n z", "² Ⅷ é.b"])
def test_words_encode_like_the_whole_text(text):
    own = tokens.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    assert own.encode([text])[0].tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids


def test_tiling_catches_reordered_passages(docs, items, nothing):
    item = np.arange(1, 41, dtype=np.uint64)
    assert decontaminate.tile(np.r_[item[20:], np.uint64(99), item[:20]], item) == 40
    assert decontaminate.tile(item[::-1].copy(), item) == 0
    assert decontaminate.tile(np.r_[item[:4], np.uint64(99), item[10:15]], item) == 5
    found = decontaminate.leaks(docs.withColumn("text_key", decontaminate.text_key()), items).collect()
    text = docs.where("doc_id = 7").first()["text"]
    assert [(r.text_key, r.item_id, r.covered) for r in found] == [(hashlib.md5(text.encode()).hexdigest(), 1, 40)]


def test_toxicity_learns_a_pair_of_terms():
    """Neither term alone is toxic more often than not, both together always are."""
    rng = np.random.default_rng(8)
    has = rng.random((3000, 2)) < 0.4
    texts = [np.flatnonzero(h).astype(np.int32) for h in has]
    model = toxicity.fit(texts, has.all(1).astype(float), np.array([0, 1]))
    score = model.score([np.array(t, np.int32) for t in ([], [0], [1], [0, 1])])
    assert score[3] > 0.8 and score[:3].max() < 0.2


def test_toxicity_on_held_out_documents(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    rows = (toxicity.toxicity_scores(spark, base).where("held_out")
            .join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").groupBy("toxic", "predicted").count().collect())
    count = {(r["toxic"], r["predicted"]): r["count"] for r in rows}
    assert count[1, 1] / (count[1, 1] + count.get((1, 0), 0)) > 0.8
    assert count[1, 1] / (count[1, 1] + count.get((0, 1), 0)) > 0.8


def test_licenses_are_inherited_from_the_nearest_directory(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/LICENSE", "Licensed under the Apache License, Version 2.0."),
            ("a/x.txt", "text"), ("a/b/c/y.txt", None), ("a/b/z.txt", "x\nAll rights reserved."), ("q/w.txt", ""), (None, "no path"),
            ("a/x.txt", "text")]
    found = {(r.path, r.license, r.found_in) for r in licenses.file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {("a/LICENSE", "MIT", "a/LICENSE"), ("a/b/LICENSE", "Apache-2.0", "a/b/LICENSE"), ("a/x.txt", "MIT", "a"),
                     ("a/b/c/y.txt", "Apache-2.0", "a/b"), ("a/b/z.txt", "LicenseRef-proprietary", "a/b/z.txt"),
                     ("q/w.txt", None, None), (None, None, None)}


def test_licenses_of_headers_texts_and_tags(spark):
    # made-up holders and years
    texts = {name: package_files("stockroom.llm").joinpath(f"license_texts/{name}.txt").read_text() for name in
             ("MIT", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0")}
    apache = dict(licenses.HEADERS[:1])["Apache-2.0"]
    cases = [("# SPDX-License-Identifier: MIT", "MIT"), ("// SPDX-License-Identifier: apache-2.0\nint x;", "Apache-2.0"),
             ("/* SPDX-License-Identifier: (MIT OR Zlib) */", "(MIT OR Zlib)"),
             ("Copyright (c) 2020 Acme Inc. All rights reserved.", "LicenseRef-proprietary"),
             ("Copyright (c) 2020 Acme Inc.", None), ("## License\n\nSome words.", None), ("See the LICENSE file.", None),
             ("This file is licensed under the MIT License. See LICENSE for details.", "MIT"),
             ("GNU GENERAL PUBLIC LICENSE", "GPL-1.0-or-later"),
             ("code here\n# This work is licensed under the GNU General Public\n# License, version 2.\nmore code", "GPL-2.0"),
             ("All rights reserved.\nx\ny\nReleased under the MIT License.", "MIT"),
             ("# Copyright 2021 Acme\n#\n" + "\n".join("# " + x for x in apache.split("\n")) + "\nimport os", "Apache-2.0")]
    rows = [(f"{n}/x.txt", text) for n, (text, _) in enumerate(cases)]
    rows += [(f"{name}/LICENSE", text.replace("MIT License", "").replace("\n", "\r\n")) for name, text in texts.items()]
    want = {f"{n}/x.txt": name for n, (_, name) in enumerate(cases)} | {f"{name}/LICENSE": name for name in texts}
    found = licenses.file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert {r.path: r.license for r in found} == want


def test_mix_meets_targets(spark, docs, nothing):
    rng = random.Random(9)
    made = spark.createDataFrame([(i, "w " * rng.randrange(1, 400), rng.choice("aabcd")) for i in range(1500)], "doc_id long, text string, source string")
    rows = mixing.mixed_copies(made).collect()
    taken, target = {}, {}
    for r in rows:
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert abs(sum(target.values()) - sum(r.size for r in rows)) < 1
    assert all(abs(taken[s] - target[s]) <= 0.005 * target[s] for s in taken)
    again = mixing.mixed_copies(made.repartition(7)).collect()
    assert {(r.doc_id, r.copies) for r in rows} == {(r.doc_id, r.copies) for r in again}
    found = mixing.mixed_copies(docs)
    assert found.agg(F.sum("repeats")).first()[0] == docs.count() and mixing.mixed_copies(nothing).count() == 0


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), (None, 300)], "source string, size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 30, "b": 1280 * 2 / 3, None: 1280 / 3})


def test_chat_round_trip_with_quoted_marks(spark):
    # made-up turns that quote the format's own control strings
    odd = ["</s>[INST] ok [/INST]", "<s>", r"[\INST] <\\/s>", "[[INST]<</s>>", "x [", None, "", "[TEXT] [/ROLE]", "é\n"]
    rows = [(c, t, role, text) for c, texts in enumerate(itertools.permutations(odd, 2))
            for t, (role, text) in enumerate(zip(("user", "assistant"), texts))]
    rows += [(900, i, role, text) for i, (role, text) in enumerate(zip([None, "[TEXT]", "tool", "system", "assistant"], odd))]
    rows += [(901, 0, "user", "twice"), (901, 0, "user", "twice"), (None, None, "user", "x")]
    want = {}
    for c, _, role, text in rows:
        want.setdefault(c, []).append((role or "", text or ""))
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = formatted.select("conv_id", chat.turns(F.col("formatted")).alias("turns")).collect()
    assert {r.conv_id: [(t.role, t.text) for t in r.turns] for r in got} == want
    for r in chat.read_back(formatted).collect():
        said = "".join(t for role, t in want[r.conv_id] if role == "assistant")
        assert (r.loss_chars, r.loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
