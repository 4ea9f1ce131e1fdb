"""Links between lines at most two edits apart, without comparing lines in pairs.

Two lines are at most two edits apart if and only if both come from one frame: a
text with two gaps, each of which takes one character or none. So lines that
share a frame are linked to one of them, however many they are.

A line has about as many frames as pairs of characters, so they are narrowed
down first. A frame is halved until its gaps are parted or the rest is short. A
part that holds both gaps counts only if another line has the same text around
it. Where the gaps are parted, a gap counts only if lines fill it differently.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Edits that the two gaps of a frame allow.
GAPS = 2
#: Characters up to which a part is not halved any more.
_SHORT = 8
#: Rows that a worker hands over at once.
_ROWS = 100_000
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_LEFT, _RIGHT, _BOTH = range(3)


def _mix(*values: np.ndarray | int) -> np.ndarray:
    """One 64-bit hash of several columns of integers."""
    out = np.zeros(1, np.uint64)
    for value in values:
        out = (out ^ np.asarray(value).astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
        out ^= out >> np.uint64(29)
        out = out * np.uint64(0x94D049BB133111EB)
        out ^= out >> np.uint64(32)
    return out


@lru_cache(1024)
def _parts(size: int) -> np.ndarray:
    """Start and size of a frame's parts that can hold both gaps: itself, its halves, their halves and so on."""
    found, at = [(0, size)], 0
    while at < len(found):
        start, length = found[at]
        if length > _SHORT:
            half = length // 2
            found += [(start, half), (start + half, length - half)]
        at += 1
    return np.array(found)


class _Line:
    """A line whose substrings are hashed in constant time."""

    def __init__(self, text: str):
        self.points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        n = len(self.points)
        self.back = np.cumprod(np.r_[np.uint64(1), np.full(n, _INVERSE, np.uint64)])
        powers = np.cumprod(np.r_[np.uint64(1), np.full(n, _FACTOR, np.uint64)])[:n]
        self.sums = np.r_[np.uint64(0), np.cumsum(_mix(self.points + 1) * powers)]

    def hash(self, start: np.ndarray | int, stop: np.ndarray | int) -> np.ndarray:
        return (self.sums[stop] - self.sums[start]) * self.back[start]

    def filled(self, at: np.ndarray, fill: int) -> np.ndarray:
        """What stands in a gap: a character, or 0 for none."""
        return self.points[at] + 1 if fill else np.zeros(len(at), np.int64)

    def parts(self) -> tuple[np.ndarray, np.ndarray]:
        """``(fills, start, size)`` of the parts of all frames, and hashes of the text around them."""
        n = len(self.points)
        rows = np.concatenate([np.c_[np.full(len(p), fills), p]
                               for fills in range(min(GAPS, n) + 1) for p in [_parts(n - fills)]])
        fills, start, size = rows.T
        return rows, _mix(n - fills, start, size, self.hash(0, start), self.hash(start + size + fills, n))

    def frames(self, fills: int, start: int, size: int, around: np.ndarray) -> Iterator[tuple]:
        """``(place, side, gap, filled)`` for the gaps in a part. Frames with parted gaps
        are the pairs of a left and a right ``gap`` of one ``place``."""
        if size <= _SHORT:
            first, second = np.triu_indices(size + 1)
            for one in range(max(0, fills - 1), min(1, fills) + 1):
                a, b = start + first, start + second + one
                end = start + size + fills
                gap = _mix(around, first, second, self.hash(start, a), self.hash(a + one, b), self.hash(b + fills - one, end))
                yield around, _BOTH, gap, np.zeros(len(gap), np.int64)
            return
        half = size // 2
        for one in range(max(0, fills - 1), min(1, fills) + 1):
            place = _mix(around, one)
            for side, begin, length, fill in ((_LEFT, start, half, one), (_RIGHT, start + half + one, size - half, fills - one)):
                at = np.arange(length + 1)
                gap = _mix(around, side, at, self.hash(begin, begin + at), self.hash(begin + at + fill, begin + length + fill))
                yield place, side, gap, self.filled(begin + at, fill)


def _tables(rows: Iterator[tuple], names: list[str]) -> Iterator[pd.DataFrame]:
    """Tables of about ``_ROWS`` rows from tuples of columns, the longest of which says how many rows there are."""
    held, size = [], 0
    for columns in rows:
        held.append(np.stack(np.broadcast_arrays(*(np.asarray(c).view(np.int64) for c in columns))))
        size += held[-1].shape[1]
        if size >= _ROWS:
            yield pd.DataFrame(dict(zip(names, np.concatenate(held, 1))))
            held, size = [], 0
    if held:
        yield pd.DataFrame(dict(zip(names, np.concatenate(held, 1))))


def _surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            for name, text in zip(batch["line_hash"], batch["line"]):
                around = _Line(text).parts()[1]
                yield np.int64(name), np.arange(len(around)), around

    return _tables(rows(), ["line_hash", "part", "around"])


def _gaps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            for name, text, chosen in zip(batch["line_hash"], batch["line"], batch["parts"]):
                line = _Line(text)
                parts, around = line.parts()
                for part in chosen:
                    for place, side, gap, filled in line.frames(*parts[part].tolist(), around[part: part + 1]):
                        yield np.int64(name), place, np.int64(side), gap, np.int64(name) if side == _BOTH else filled

    return _tables(rows(), ["line_hash", "place", "side", "gap", "filled"])


def frame_links(texts: DataFrame) -> DataFrame:
    """``(u, v)``: links that connect all lines at most two edits apart, few for each line.

    ``texts`` has different lines as ``line`` and their ``line_hash``. A line is
    linked to the one with most frames among those that share a frame with it, so
    that variants of a common line are linked to that line rather than to each other.
    """
    around, gap = Window.partitionBy("around"), Window.partitionBy("gap")
    # A few short lines have many frames, so a number is given, which keeps adaptive execution from joining the partitions.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chosen = (texts.repartition(tasks, "line_hash").mapInPandas(_surroundings, "line_hash long, part long, around long")
              .withColumn("n", F.count("*").over(around)).where("n > 1")
              .groupBy("line_hash").agg(F.collect_list("part").alias("parts")))
    gaps = (texts.select("line_hash", "line").join(chosen, "line_hash").repartition(tasks, "line_hash")
            .mapInPandas(_gaps, "line_hash long, place long, side long, gap long, filled long")
            .withColumn("differ", F.min("filled").over(gap) != F.max("filled").over(gap)).where("differ"))
    sides = gaps.groupBy("line_hash", "place").agg(
        F.collect_list(F.when(F.col("side") != _RIGHT, F.col("gap"))).alias("left"),
        F.when(F.max("side") == _BOTH, F.array(F.lit(0).cast("long")))
        .otherwise(F.collect_list(F.when(F.col("side") == _RIGHT, F.col("gap")))).alias("right"))
    frames = (sides.withColumn("known", F.size("left").cast("long") * F.size("right"))
              .select("line_hash", "known", "right", F.explode("left").alias("left"))
              .select("line_hash", "known", "left", F.explode("right").alias("right"))
              .select("line_hash", "known", F.xxhash64("left", "right").alias("frame")))
    centre = F.first("line_hash").over(Window.partitionBy("frame").orderBy(F.desc("known"), "line_hash"))
    return frames.select(F.col("line_hash").alias("u"), centre.alias("v")).where("u <> v").distinct()
