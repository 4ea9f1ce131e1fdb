"""Whole results of the corpus jobs against plain recomputations from their definitions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from stockroom.llm import mixing, pii, quality, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SIZES = pytest.mark.parametrize("size", ["sf0.001", "odd"])


def documents(spark, base):
    return spark.read.parquet(f"{base}/documents.parquet").collect()


@SIZES
def test_quality_columns(spark, data_dir, size):
    base = f"{data_dir}/{size}"
    want = Counter()
    for r in documents(spark, base):
        text = r.text or ""
        found = WORD.findall(text)
        windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        inside = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want[r.doc_id, len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
             len(inside), len(found) < 50 or 100 * len(inside) > 50 * len(found)] += 1
    got = quality.document_quality(spark, base).collect()
    assert Counter(tuple(r)[:7] for r in got) == want
    assert not any(r.kept and r.base_failed for r in got) and any(r.kept for r in got)


@SIZES
def test_fingerprints_and_components(spark, data_dir, size):
    base = f"{data_dir}/{size}"
    prints = []
    for r in documents(spark, base):
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in r.text or "")
        found = WORD.findall(lowered)
        shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints.append((r.doc_id, sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))))
    kinds = {p for _, p in prints}
    ids = defaultdict(list)
    for doc, p in prints:
        ids[p] += [] if doc is None else [doc]
    component = {}
    for start in kinds:
        if start not in component:
            group, todo = {start}, [start]
            while todo:
                at = todo.pop()
                new = {p for p in kinds - group if (p ^ at).bit_count() <= 2}
                group |= new
                todo += new
            component |= dict.fromkeys(group, min((i for p in group for i in ids[p]), default=None))
    got = Counter((r.doc_id, r.fingerprint, r.component_id) for r in simhash.simhash_near_duplicates(spark, base).collect())
    assert got == Counter((doc, f"{p:016x}", component[p]) for doc, p in prints)


def base_spans(text: str) -> list[tuple[str, int, int]]:
    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    kinds = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda found, digits: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda found, digits: all(int(p) <= 255 for p in found.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda found, digits: 13 <= len(digits) <= 19 and luhn(digits)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda found, digits: 9 <= len(digits) <= 15))
    return [(kind, m.start(), m.end()) for kind, pattern, holds in kinds for m in re.finditer(pattern, text)
            if holds(m[0], re.sub("[^0-9]", "", m[0]))]


@SIZES
def test_personal_data_columns(spark, data_dir, size):
    base = f"{data_dir}/{size}"
    want = defaultdict(list)
    for r in documents(spark, base):
        spans = [f"{kind}:{start}:{end}" for kind, start, end in base_spans(r.text or "")]
        want[r.doc_id, hashlib.sha256(",".join(spans).encode()).hexdigest()].append(spans)
    got = pii.document_personal_data(spark, base).collect()
    assert Counter((r.doc_id, r.base_sha256) for r in got) == Counter({k: len(v) for k, v in want.items()})
    order = {kind: i for i, kind in enumerate(("email", "ip", "card", "phone"))}
    for r in got:
        spans = [s.split(":") for s in r.spans.split(",") if s]
        base_ones = want[r.doc_id, r.base_sha256][0]
        assert set(base_ones) <= set(r.spans.split(",")) or not base_ones
        assert spans == sorted(spans, key=lambda s: (order[s[0]], int(s[1])))
        counts = Counter(s.split(":")[0] for s in base_ones)
        assert all(r[f"n_{kind}"] == counts[kind] for kind in order)


@SIZES
def test_source_mix_columns(spark, data_dir, size):
    base = f"{data_dir}/{size}"
    docs = [(r.doc_id, r.source, len(WORD.findall(r.text or ""))) for r in documents(spark, base)]
    sizes = Counter()
    for _, source, n in docs:
        sizes[source] += n
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        level = (total - sum(3 * sizes[s] for s in full)) / (sum(weight[s] for s in names if s not in full) or 1)
        more = {s for s in names if s not in full and level * weight[s] > 3 * sizes[s]}
        if not more:
            break
        full |= more
    target = {s: 3 * sizes[s] if s in full else level * weight[s] for s in names}
    got = mixing.source_mix(spark, base).collect()
    assert Counter((r.doc_id, r["size"], r.source_size, round(r.target, 3)) for r in got) == \
        Counter((doc, n, sizes[s], round(target[s], 3)) for doc, s, n in docs)
    taken = Counter()
    for r in got:
        assert 0 <= r.taken <= 3 * r["size"] and (r["size"] == 0 or r.taken % r["size"] == 0)
        taken[r.source_size, round(r.target, 3)] += r.taken
    for (_, wanted), words in taken.items():
        assert abs(words - wanted) <= max(n for _, _, n in docs)
    again = mixing.source_mix(spark, base).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))
