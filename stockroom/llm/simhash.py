"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Each text gets a 64-bit fingerprint; texts whose fingerprints differ in few
bits are linked, and linked texts form groups. Fingerprints are partitioned by
Hamming distance to vantage points. Two fingerprints within ``radius`` of each
other have distances to any third one that differ by at most ``radius``, so a
pair can only be separated by a boundary when its inner member lies within
``radius`` of it: those members are sent to both sides, and every pair meets in
at least one shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.components import connected_components
from stockroom.llm.text import read_corpus, words
from stockroom.session import materialize

#: Fingerprints in the bounded sample that the upper tree is fitted on.
TREE_SAMPLE = 16_384
#: Distinct fingerprints aimed at in one shard.
SHARD_SIZE = 16_384
#: Upper bound of the number of shards, so that the sample still describes each.
MAX_SHARDS = 1_024
#: Fingerprints compared with each other directly at the bottom of a tree.
BLOCK = 256
_HASHES_AT_ONCE = 65_536


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the word shingles of ``text``, as a signed 64-bit integer.

    A-Z are lower-cased, shingles are words joined by one space, and repeats
    count. A bit is set when more than half of the shingles' XXH64 values
    (seed 42) have it set. A text with fewer words is one shingle; a text
    without words (or null) has fingerprint 0.
    """
    found = [w.lower() for w in words(text)]
    if not found:
        return 0
    if len(found) > shingle:
        parts = map(b" ".join, zip(*(found[i:] for i in range(shingle))))
    else:
        parts = iter([b" ".join(found)])
    total = max(1, len(found) - shingle + 1)
    digest, ones = partial(xxhash.xxh64_digest, seed=42), np.zeros(64, np.int64)
    for start in range(0, total, _HASHES_AT_ONCE):
        size = min(_HASHES_AT_ONCE, total - start)
        raw = b"".join(digest(next(parts)) for _ in range(size))
        ones += np.unpackbits(np.frombuffer(raw, np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with a long column ``fingerprint``."""

    @F.pandas_udf("long")
    def compute(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return docs.withColumn("fingerprint", compute(F.col(text)))


def _distance(values: np.ndarray, pivot: np.uint64) -> np.ndarray:
    return np.bitwise_count(values ^ pivot).astype(np.int16)


def _split(values: np.ndarray, radius: int):
    """The vantage point and boundary that send the fewest fingerprints to both sides.

    Returns ``(pivot, boundary, distances)``, or None when no boundary leaves
    both sides clearly smaller than the whole.
    """
    best = None
    for pivot in values[:: max(1, len(values) // 5)][:5]:
        distance = _distance(values, pivot)
        upto = np.cumsum(np.bincount(distance, minlength=65 + radius))
        for boundary in range(int(distance.max())):
            inner = upto[boundary]
            outer = len(values) - (upto[boundary - radius] if boundary >= radius else 0)
            worst = max(inner, outer)
            cost = inner * np.log2(inner + 1.0) + outer * np.log2(outer + 1.0)
            if worst <= 0.85 * len(values) and (best is None or cost < best[0]):
                best = cost, pivot, boundary, distance
    return best and best[1:]


def build_tree(sample: np.ndarray, shards: int, radius: int) -> list[tuple]:
    """A vantage-point tree with about ``shards`` leaves.

    Nodes are ``(pivot, boundary, inner, outer)``; a negative child ``-k - 1``
    is leaf ``k``. Node 0 is the root; no nodes means a single leaf.
    """
    nodes: list[tuple] = []
    leaves = 0

    def grow(values: np.ndarray, want: int) -> int:
        nonlocal leaves
        found = _split(values, radius) if want > 1 and len(values) >= 16 else None
        if found is None:
            leaves += 1
            return -leaves
        pivot, boundary, distance = found
        at = len(nodes)
        nodes.append(())
        inner = grow(values[distance <= boundary], want // 2)
        outer = grow(values[distance > boundary - radius], want - want // 2)
        nodes[at] = int(pivot), int(boundary), inner, outer
        return at

    grow(np.unique(sample), shards)
    return nodes


def route(tree: list[tuple], values: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(leaf, positions)``: where each of ``values`` has to be present."""
    waiting = [(0 if tree else -1, np.arange(len(values)))]
    while waiting:
        node, at = waiting.pop()
        if not len(at):
            continue
        if node < 0:
            yield -node - 1, at
            continue
        pivot, boundary, inner, outer = tree[node]
        distance = _distance(values[at], np.uint64(pivot))
        waiting.append((inner, at[distance <= boundary]))
        waiting.append((outer, at[distance > boundary - radius]))


def _merge(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Labels after linking ``i`` with ``j``; each label is a member's position."""
    while True:
        a, b = label[i], label[j]
        open_ = a != b
        if not open_.any():
            return label
        i, j, a, b = i[open_], j[open_], a[open_], b[open_]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]


def group_shard(values: np.ndarray, radius: int) -> np.ndarray:
    """For each of the distinct ``values``, the position of its group's first member.

    Groups are the connected components of "at most ``radius`` bits apart".
    The shard is split further at vantage points until blocks are small. A
    block too dense to split is compared in strips, so memory stays bounded.
    """
    label = np.arange(len(values))
    waiting = [np.arange(len(values))]
    while waiting:
        at = waiting.pop()
        found = _split(values[at], radius) if len(at) > BLOCK else None
        if found is not None:
            _, boundary, distance = found
            waiting += [at[distance <= boundary], at[distance > boundary - radius]]
            continue
        own = values[at]
        for start in range(0, len(at), BLOCK):
            strip = own[start: start + BLOCK]
            near = np.bitwise_count(strip[:, None] ^ own[None, start:]) <= radius
            i, j = np.nonzero(np.triu(near, 1))
            label = _merge(label, at[start + i], at[start + j])
    return label


def near_groups(prints: DataFrame, radius: int = 2) -> DataFrame:
    """``(fingerprint, root)`` for all distinct ``fingerprint`` values.

    Fingerprints at most ``radius`` bits apart are linked; ``root`` names the
    connected component. Shards send back one link per member, never all
    pairs, and components that span shards are joined as a distributed edge
    table. An empty table gives an empty result.
    """
    distinct = materialize(prints.select("fingerprint").distinct())
    shards = min(MAX_SHARDS, distinct.count() // SHARD_SIZE + 1)
    sample = distinct.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(TREE_SAMPLE).toPandas()
    tree = build_tree(sample["fingerprint"].to_numpy(np.int64).view(np.uint64), shards, radius)

    def to_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy(np.int64)
            for leaf, at in route(tree, own.view(np.uint64), radius):
                yield pd.DataFrame({"shard": leaf, "fingerprint": own[at]})

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        own = np.sort(shard["fingerprint"].to_numpy(np.int64))
        first = group_shard(own.view(np.uint64), radius)
        linked = first != np.arange(len(own))
        return pd.DataFrame({"u": own[linked], "v": own[first[linked]]})

    edges = (distinct.mapInPandas(to_shards, "shard int, fingerprint long")
             .groupBy("shard").applyInPandas(link, "u long, v long"))
    roots = connected_components(edges)
    return (distinct.join(roots, distinct.fingerprint == roots.node, "left")
            .select("fingerprint", F.coalesce("root", "fingerprint").alias("root")))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    row's own included; it is null only where no member has an id. Repeated
    rows come back once each. Texts are read once; all later steps work on
    ids and fingerprints.
    """
    prints = materialize(with_fingerprint(docs.select("doc_id", "text"), shingle=shingle)
                         .select("doc_id", "fingerprint"))
    roots = materialize(near_groups(prints, radius))
    first = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
             .join(roots, "fingerprint"))
    component = first.groupBy("root").agg(F.min("least").alias("component_id"))
    named = roots.join(component, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row of ``docs`` per group of near-duplicates, all columns kept.

    The row with the smallest ``doc_id`` stays (null ids last; among equal ids
    the one with the smallest row hash, and one of several identical rows).
    """
    row = F.xxhash64(*[F.col(f"`{c}`").cast("string") for c in docs.columns])
    prints = materialize(with_fingerprint(docs.select("doc_id", "text", row.alias("_row")), shingle=shingle)
                         .select("doc_id", "_row", "fingerprint"))
    roots = near_groups(prints, radius)
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    stay = (prints.groupBy("fingerprint").agg(F.min(rank).alias("stay")).join(roots, "fingerprint")
            .groupBy("root").agg(F.min("stay").alias("stay"))
            .select(F.col("stay.doc_id").alias("_id"), F.col("stay._row").alias("_row")))
    packed = docs.select(F.struct(*docs.columns).alias("kept"), row.alias("_own"))
    return (packed.join(stay, F.col("kept.doc_id").eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_row")))
            .dropDuplicates(["_id", "_row"]).select("kept.*"))


def simhash_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, 2 bits at most.

    ``fingerprint`` is 16 hexadecimal digits.
    """
    found = near_duplicates(read_corpus(spark, base), shingle=3, radius=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
