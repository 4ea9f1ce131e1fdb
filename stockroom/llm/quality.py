"""Document quality from rules that vote, weighed by weak supervision.

Each rule says good, bad or nothing about a text. How far a rule can be
trusted is estimated from how the rules agree over the whole corpus, by
expectation-maximisation and without labels. The result is the probability that
a text is good, so one strict rule alone doesn't throw a sound text away.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.text import read_corpus, words
from stockroom.session import materialize

SYMBOLS = "#*$%&|<>"
_RUN = re.compile(r"([#*$%&|<>])\1+")
_LOOSE = re.compile(r"(?<!\S)[#*$%&|<>]+(?!\S)")
_MARKED = re.compile(r"\w[#*$%&|<>]")
_SPACES = " \t\n\v\f\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_word_kinds",
            "n_ended_lines", "n_symbol_runs", "n_marked_words",
            "n_loose_symbols", "n_exclaimed", "n_capital_words")

#: (name, votes bad when, votes good when). Most rules only know a fault when they see one.
RULES = (
    ("prose", "n_ended_lines < 0.1 * n_lines", "n_ended_lines >= 0.5 * n_lines AND n_symbols <= 0.02 * n_words"),
    ("word_length", "word_chars < 2.5 * n_words OR word_chars > 12 * n_words", None),
    ("symbols", "n_symbols > 0.1 * n_words", None),
    ("symbol_runs", "n_symbol_runs > 0.05 * n_words", None),
    ("marked_words", "n_marked_words > 0.1 * n_words", None),
    ("loose_symbols", "n_loose_symbols > 0.1 * n_words", None),
    ("shouting", "n_exclaimed > 0.1 * n_words", None),
    ("capitals", "n_capital_words > 0.5 * n_words", None),
    ("repeated_lines", "n_dup_lines > 0.5 * n_lines", None),
    ("repeated_phrases", "n_repeat_words > 0.4 * n_words", None),
    ("few_words", "n_word_kinds < 2 * sqrt(n_words)", None),
)


def measure(text: str | None) -> tuple[int, ...]:
    """The values of :data:`MEASURES` for a whole text; zeros for null.

    ``word_chars`` are code points in words. ``n_dup_lines`` are lines with a
    word that equal an earlier line. ``n_repeat_words`` are words inside a
    window of three words that occurs twice or more, the first time included.
    ``n_lines`` counts lines with a word, ``n_ended_lines`` those of them that
    end like a sentence. ``n_symbol_runs`` are repeats of one symbol, and
    ``n_marked_words`` symbols right behind a letter or digit,
    ``n_loose_symbols`` words of nothing else, and ``n_exclaimed`` double
    exclamation marks.
    """
    if not text:
        return (0,) * len(MEASURES)
    found = words(text)
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    windows = list(zip(found, found[1:], found[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, end = Counter(windows), 0
        for at, window in enumerate(windows):
            if counts[window] > 1:
                repeated += at + 3 - max(at, end)
                end = at + 3
    symbols = sum(map(text.count, SYMBOLS))
    return (len(found), len(text) - sum(map(text.count, _SPACES)), symbols,
            len(lines) - len(set(lines)), repeated, len(lines), len(set(found)),
            sum(line.rstrip(_SPACES)[-1] in ".!?:\"'”»…。" for line in lines),
            len(_RUN.findall(text)) if symbols else 0, len(_MARKED.findall(text)) if symbols else 0,
            len(_LOOSE.findall(text)) if symbols else 0, text.count("!!"), sum(map(str.isupper, text.split())))


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``measures``."""

    @F.pandas_udf(", ".join(f"{m} long" for m in MEASURES))
    def compute(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([measure(t) for t in batch], columns=MEASURES, dtype="int64")

    return docs.withColumn("measures", compute(F.col(text)))


def votes() -> Column:
    """The rules' votes on the columns :data:`MEASURES`: 1 good, -1 bad, 0 no opinion."""

    def vote(bad: str, good: str | None) -> Column:
        found = F.when(F.expr(bad), -1)
        return (found.when(F.expr(good), 1) if good else found).otherwise(0)

    return F.when(F.col("n_words") > 0, F.array(*[vote(bad, good) for _, bad, good in RULES])).otherwise(
        F.array(*[F.lit(0)] * len(RULES)))


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 500) -> tuple[float, np.ndarray]:
    """Share of good texts and each rule's accuracy, from vote patterns and their counts.

    Expectation-maximisation: texts are good with the probability that the
    votes give them, and a rule is as accurate as its votes agree with that.
    Starts from accuracies of 0.8. Ten votes of that accuracy are added to each
    rule's own, and no rule counts as worse than chance or better than 0.9, so
    that good and bad can't change places and no vote decides alone.
    """
    share, accuracy = 0.5, np.full(patterns.shape[1], 0.8)
    cast = np.maximum(1, np.abs(patterns).T @ counts)
    for _ in range(rounds):
        odds = np.log(share / (1 - share)) + patterns @ np.log(accuracy / (1 - accuracy))
        good = 1 / (1 + np.exp(-odds))
        right = (patterns == 1).T @ (good * counts) + (patterns == -1).T @ ((1 - good) * counts)
        before, accuracy = accuracy, np.clip((right + 8) / (cast + 10), 0.5, 0.9)
        share = float((good @ counts + 5) / (counts.sum() + 10))
        if np.abs(accuracy - before).max() < 1e-7:
            break
    return share, accuracy


def quality(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id``, :data:`MEASURES`, ``votes``, ``quality`` and ``good`` for every row.

    Texts are read once. The model sees one row per vote pattern, of which
    there are at most three to the power of the number of rules. Texts without
    words get no votes, so their quality is the share of good texts.
    """
    measured = materialize(with_measures(docs.select("doc_id", "text")).select("doc_id", "measures.*")
                           .withColumn("votes", votes()))
    seen = measured.groupBy("votes").count().collect()
    share, accuracy = fit_votes(np.array([r["votes"] for r in seen]).reshape(-1, len(RULES)),
                                np.array([r["count"] for r in seen], float))
    odds = F.lit(float(np.log(share / (1 - share))))
    for rule, weight in enumerate(np.log(accuracy / (1 - accuracy)).tolist()):
        odds = odds + F.col("votes")[rule] * weight
    return measured.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn("good", F.col("quality") >= least)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of all documents.

    Texts of under 50 words, or with over half of their words in repeated
    phrases, fail outright; the votes decide about the others.
    """
    found = quality(read_corpus(spark, base)).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        (~F.col("base_failed") & F.col("good")).alias("kept"), "quality", "votes")
