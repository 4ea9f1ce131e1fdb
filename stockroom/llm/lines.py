"""Lines that repeat across a corpus, exactly or within a few edits.

If two lines differ by at most ``k`` edits and one of them is cut into ``k + 1``
segments, some segment stands unchanged in the other, near its old place. So
segments are indexed by line length and number, a line looks up only the
substrings that can be such a segment, and only lines that meet there are
compared. Where many lines have one segment, they are not compared in pairs but
linked through the frames they share (:mod:`stockroom.llm.gaps`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.components import connected_components
from stockroom.llm.gaps import GAPS, frame_links
from stockroom.llm.text import read_corpus
from stockroom.session import materialize

#: Edits (insertions, deletions, substitutions of a character) between near-equal lines.
EDITS = 2
#: Characters from which lines can be near-equal; shorter ones have to be equal.
LEAST_CHARS = 20
#: Lines under one index entry from which they are linked through frames.
CROWD = 8


def _segment(length: Column, number: int, edits: int) -> tuple[Column, Column]:
    """Start (from 1) and length of segment ``number`` (from 0) of a line of ``length``."""
    size = F.floor(length / (edits + 1)).cast("int")
    longer = edits + 1 - length % (edits + 1)  # segments from this number on have one more
    return (size * number + F.greatest(F.lit(0), F.lit(number) - longer) + 1,
            size + (F.lit(number) >= longer).cast("int"))


def _entry(length: Column, number: int, part: Column) -> Column:
    return F.xxhash64(length, F.lit(number), part)


def segment_index(line: Column, edits: int = EDITS) -> Column:
    """Index entries of a line: one for each of its ``edits + 1`` segments."""
    length = F.length(line)
    return F.array(*[_entry(length, i, F.substring(line, *_segment(length, i, edits))) for i in range(edits + 1)])


def segment_probes(line: Column, edits: int = EDITS) -> Column:
    """Index entries under which equally long and shorter lines within ``edits`` stand.

    Segment ``i`` has moved by at most ``i`` places counted from the left, and
    by at most ``edits - i`` counted from the right, if it is the first that the
    edits spare on one side.
    """
    out = []
    for shorter in range(edits + 1):
        length = F.length(line) - shorter
        for i in range(edits + 1):
            start, size = _segment(length, i, edits)
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                out.append(_entry(length, i, F.substring(line, start + shift, size)))
    return F.array(*out)


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with a character other than white space, by document and place."""
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
            .where(F.col("line").rlike(r"\S")).withColumn("line_hash", F.xxhash64("line")))


def _texts(lines: DataFrame, least_chars: int) -> DataFrame:
    return lines.where(F.length("line") >= least_chars).select("line_hash", "line").dropDuplicates(["line_hash"])


def _probes(texts: DataFrame, edits: int) -> DataFrame:
    return texts.select(F.col("line_hash").alias("u"), F.explode(segment_probes(F.col("line"), edits)).alias("entry"))


def _index(texts: DataFrame, edits: int) -> DataFrame:
    return texts.select(F.col("line_hash").alias("v"), F.explode(segment_index(F.col("line"), edits)).alias("entry"))


def _within(pairs: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """The ``pairs`` of lines that are at most ``edits`` apart."""
    return (pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
            .join(texts.select(F.col("line_hash").alias("u"), F.col("line").alias("a")), "u")
            .join(texts.select(F.col("line_hash").alias("v"), F.col("line").alias("b")), "v")
            .where(F.levenshtein("a", "b", edits) >= 0).select("u", "v"))


def near_lines(lines: DataFrame, edits: int = EDITS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``(u, v)``: hashes of all pairs of different lines that are at most ``edits`` apart.

    ``lines`` has ``line`` and ``line_hash``. Equal lines are looked up once. All
    steps share one exchange of the different lines.
    """
    texts = _texts(lines, least_chars)
    return _within(_probes(texts, edits).join(_index(texts, edits), "entry").where("u <> v"), texts, edits)


def line_links(lines: DataFrame, edits: int = EDITS, least_chars: int = LEAST_CHARS, crowd: int = CROWD) -> DataFrame:
    """Those of :func:`near_lines` that are enough to connect the same lines.

    An index entry with more than ``crowd`` lines gives no pairs. The lines that
    look it up are linked through their frames, so the number of links grows
    with the lines and not with their pairs. Frames have two gaps; for another
    number of ``edits`` all pairs are made.
    """
    if edits != GAPS:
        return near_lines(lines, edits, least_chars)
    texts, entry = _texts(lines, least_chars), Window.partitionBy("entry")
    index = (_index(texts, edits).withColumn("rank", F.row_number().over(entry.orderBy("v"))).where(F.col("rank") <= crowd + 1)
             .withColumn("n", F.count("*").over(entry)).where((F.col("n") <= crowd) | (F.col("rank") == 1))
             .select("entry", F.when(F.col("n") <= crowd, F.col("v")).alias("v")))
    met = materialize(_probes(texts, edits).join(index, "entry").where("v is null or u <> v").select("u", "v").distinct())
    crowded = materialize(texts.join(met.where("v is null").select(F.col("u").alias("line_hash")), "line_hash", "left_semi"))
    return _within(met.where("v is not null").unionByName(frame_links(crowded)), texts, edits)


def repeated_lines(docs: DataFrame, edits: int = EDITS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``(doc_id, text_hash, removed)``: places of the lines that stand earlier in the corpus.

    Lines linked by steps of at most ``edits`` are one class. Its first line, by
    ``doc_id`` (null last), text hash and place, stays. Only documents that lose
    lines are listed. Rows equal in ``doc_id`` and text count as one document.
    """
    lines = _lines(docs)
    roots = connected_components(line_links(lines, edits, least_chars))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "at").alias("place")
    seen = lines.select("line_hash", place).join(roots, F.col("line_hash") == F.col("node"), "left")
    seen = seen.select(F.coalesce("root", "line_hash").alias("class"), "place")
    first = (seen.groupBy("class").agg(F.min("place").alias("first"), F.max("place").alias("last"))
             .where(F.col("first") != F.col("last")))
    return (seen.join(first, "class").where(F.col("place") != F.col("first"))
            .groupBy("place.doc_id", "place.text_hash").agg(F.array_sort(F.collect_set("place.at")).alias("removed")))


def dedup_lines(docs: DataFrame, edits: int = EDITS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; a column ``removed`` says which.

    Lines are numbered from 0. Blank lines stay, as do null and empty texts.
    An existing column ``removed`` is replaced.
    """
    found = repeated_lines(docs, edits, least_chars).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "removed")
    packed = docs.select(F.struct(*docs.columns).alias("kept"), F.xxhash64("text").alias("own_hash"))
    joined = packed.join(found, (F.col("own_hash") == F.col("_hash")) & F.col("kept.doc_id").eqNullSafe(F.col("_id")), "left")
    numbered = F.split("kept.text", "\n")
    rest = F.when(F.col("removed").isNull(), F.col("kept.text")).otherwise(F.array_join(
        F.filter(numbered, lambda line, at: ~F.array_contains("removed", at)), "\n"))
    return joined.select(*[rest.alias(c) if c == "text" else F.col("kept")[c].alias(c) for c in docs.columns if c != "removed"],
                         F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))


def corpus_line_dedup(spark: SparkSession, base: str) -> DataFrame:
    """All documents without the lines that the corpus has earlier."""
    return dedup_lines(read_corpus(spark, base)).select("doc_id", F.size("removed").alias("n_removed"), "removed", "text")
