"""Benchmark passages in training documents, found by greedy string tiling.

A test item leaks when most of its words stand in a document, also when the
passages come in another order. Both sides are cut into windows of a few words
with a running Karp-Rabin hash. Documents and items that share a window are
compared: the longest common passage is marked, then the longest among the
unmarked words, until none of the shortest length is left. The marked share of
the item decides.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.text import read_corpus
from stockroom.session import materialize

#: Words of the shortest passage that counts as shared.
WINDOW = 5
#: Share of an item's words that have to be covered.
COVERAGE = 0.5
#: log2 of the bits of the broadcast filter over item windows: 2 MB, whatever the benchmark's size.
FILTER_BITS = 24
_BASE = np.uint64(0x9E3779B97F4A7C15)
_CACHED_WORDS = 250_000
_NOT_WORD = re.compile(r"\W+")


def word_codes(text: str | None, cache: dict[str, int]) -> np.ndarray:
    """A 64-bit code per word, without regard to case and punctuation.

    Null gives no codes, and neither do words of punctuation only.
    """
    found = (text or "").lower().split()
    codes = np.empty(len(found), np.uint64)
    for at, word in enumerate(found):
        code = cache.get(word)
        if code is None:
            bare = _NOT_WORD.sub("", word).encode("utf-8", "replace")
            code = int.from_bytes(hashlib.blake2b(bare, digest_size=8).digest(), "big") | 1 if bare else 0
            if len(cache) < _CACHED_WORDS:
                cache[word] = code
        codes[at] = code
    return codes[codes != 0]


def window_hashes(codes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Karp-Rabin hashes (modulo 2^64) of all windows of ``codes``."""
    count = len(codes) - window + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for k in range(window):
        out = out * _BASE + codes[k: k + count]
    return out ^ (out >> np.uint64(29))


def tile(text: np.ndarray, item: np.ndarray, window: int = WINDOW) -> int:
    """How many words of ``item`` greedy string tiling covers with passages of ``text``.

    Every word of either side is used once. Ties go to the earlier passage of
    the item, then of the text.
    """
    own, theirs = window_hashes(text, window), window_hashes(item, window)
    order = np.argsort(theirs, kind="stable")
    low = np.searchsorted(theirs[order], own, "left")
    hits = np.searchsorted(theirs[order], own, "right") - low
    i = np.repeat(np.arange(len(own)), hits)
    j = order[np.repeat(low - (np.cumsum(hits) - hits), hits) + np.arange(len(i))]
    if not len(i):
        return 0
    run = np.lexsort((i, j - i))
    i, j = i[run], j[run]
    first = np.r_[True, (np.diff(i) != 1) | (np.diff(j - i) != 0)]
    starts = np.flatnonzero(first)
    lengths = np.diff(np.r_[starts, len(i)]) + window - 1
    waiting = [(-int(n), int(j[s]), int(i[s])) for s, n in zip(starts, lengths)]
    heapq.heapify(waiting)
    text_used, item_used = np.zeros(len(text), bool), np.zeros(len(item), bool)
    while waiting:
        size, at_item, at_text = heapq.heappop(waiting)
        free = ~(text_used[at_text: at_text - size] | item_used[at_item: at_item - size])
        if free.all():
            text_used[at_text: at_text - size] = item_used[at_item: at_item - size] = True
            continue
        edges = np.flatnonzero(np.diff(np.r_[False, free, False]))
        for begin, end in zip(edges[::2], edges[1::2]):
            if end - begin >= window:
                heapq.heappush(waiting, (-int(end - begin), at_item + int(begin), at_text + int(begin)))
    return int(item_used.sum())


def shared_passages(codes: np.ndarray, known: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The parts of a text whose windows may be in the benchmark, and their hashes.

    ``known`` is the bit filter. Parts are joined by a 0, which no word has. A
    part stands as often as the text has it, up to ``most`` times, more than
    which no item can take.
    """
    hashes = window_hashes(codes)
    bit = hashes >> np.uint64(64 - FILTER_BITS)
    at = np.flatnonzero((known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    cut = np.flatnonzero(np.diff(at) > 1) + 1
    parts = Counter(codes[p[0]: p[-1] + WINDOW].tobytes() for p in np.split(at, cut))
    gap = np.zeros(1, np.uint64).tobytes()
    return np.frombuffer(gap.join(p for p, times in parts.items() for _ in range(min(times, most))), np.uint64), np.unique(hashes[at])


def _window_filter(windows: DataFrame) -> np.ndarray:
    """A bit per hash prefix, set when a benchmark window has it; of fixed size."""
    prefix = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    rows = (windows.select(F.shiftright(prefix, 15).cast("int").alias("part"),
                           (prefix % 32_768).alias("bit"))
            .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    out = np.zeros((1 << (FILTER_BITS - 15), 4_096), np.uint8)
    for r in rows:
        out[r["part"]] = np.frombuffer(r["bits"], np.uint8)
    return out.reshape(-1)


def leaks(texts: DataFrame, items: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``(text_key, item_id, covered, item_words)`` for every leaked item.

    ``texts`` has ``text_key`` and ``text``; equal keys mean equal texts.
    ``items`` has ``item_id`` and ``text``. Items shorter than a window can't
    be found. Each text is read once; only passages that may be in the
    benchmark go on, once for each different text, so popular passages and
    copies don't pile up.
    """

    def item_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache: dict[str, int] = {}
        for batch in batches:
            codes = [word_codes(t, cache) for t in batch["text"]]
            yield pd.DataFrame({"item_id": batch["item_id"], "item": [c.view(np.int64) for c in codes],
                                "seeds": [np.unique(window_hashes(c)).view(np.int64) for c in codes]})

    item_type = items.schema["item_id"].dataType.simpleString()
    known_items = materialize(items.select("item_id", "text").distinct().mapInPandas(
        item_windows, f"item_id {item_type}, item array<long>, seeds array<long>"))
    windows = known_items.select("item_id", F.explode("seeds").alias("seed"))
    known = texts.sparkSession.sparkContext.broadcast(_window_filter(windows))

    # every passage that an item takes covers a window of its words at least
    most = (known_items.agg(F.max(F.size("item"))).first()[0] or 0) // WINDOW

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache: dict[str, int] = {}
        for batch in batches:
            found = [(k, *shared_passages(word_codes(t, cache), known.value, most))
                     for k, t in zip(batch["text_key"], batch["text"])]
            found = [(k, p.view(np.int64), s.view(np.int64)) for k, p, s in found if len(s)]
            yield pd.DataFrame(found, columns=["text_key", "passages", "seeds"])

    @F.pandas_udf("long")
    def covered(passage: pd.Series, item: pd.Series) -> pd.Series:
        return pd.Series([tile(np.asarray(p, np.int64).view(np.uint64), np.asarray(i, np.int64).view(np.uint64))
                          for p, i in zip(passage, item)], dtype="int64")

    parts = materialize(texts.select("text_key", "text").mapInPandas(
        passages, "text_key string, passages array<long>, seeds array<long>").dropDuplicates(["text_key"]))
    pairs = (parts.select("text_key", F.explode("seeds").alias("seed")).join(windows, "seed")
             .select("text_key", "item_id").distinct())
    return (pairs.join(parts.select("text_key", "passages"), "text_key")
            .join(known_items.select("item_id", "item"), "item_id")
            .select("text_key", "item_id", covered("passages", "item").alias("covered"),
                    F.size("item").cast("long").alias("item_words"))
            .where(F.col("covered") >= coverage * F.col("item_words")))


def text_key(text: str = "text"):
    """Names a text by its content; null texts share the key of the empty text."""
    return F.md5(F.coalesce(F.col(text), F.lit("")))


def contaminated_documents(spark: SparkSession, base: str, coverage: float = COVERAGE) -> DataFrame:
    """For every document, the benchmark items that it gives away.

    ``items`` lists them in ascending order, ``coverage`` is the largest share
    of an item's words found, and ``contaminated`` says whether there are any.
    Null and short texts are clean.
    """
    docs = read_corpus(spark, base).select("doc_id", "text").withColumn("text_key", text_key())
    found = (leaks(docs, read_corpus(spark, base, "benchmark"), coverage)
             .groupBy("text_key").agg(
                 F.array_sort(F.collect_set("item_id")).alias("items"),
                 F.max(F.col("covered") / F.col("item_words")).alias("coverage")))
    return (docs.select("doc_id", "text_key").join(found, "text_key", "left")
            .select("doc_id", F.col("items").isNotNull().alias("contaminated"),
                    F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
                    F.coalesce("items", F.array().cast(found.schema["items"].dataType)).alias("items")))


def drop_contaminated(docs: DataFrame, items: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` without the rows whose text leaks an item; all columns kept."""
    packed = docs.select(F.struct(*docs.columns).alias("kept"), F.col("text"), text_key().alias("text_key"))
    found = leaks(packed, items, coverage).select("text_key").distinct()
    return packed.join(found, "text_key", "left_anti").select("kept.*")
