"""Toxicity scores from a factorization machine over hashed terms.

A linear term per word cannot tell an insult from the same word beside a
harmless one. The machine adds a factor vector per term, and the product of
two vectors is the weight of the pair, so an insult that names a group can
score higher than the two words apart.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.text import read_corpus
from stockroom.session import materialize

#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 20_000
#: Buckets that terms are hashed to.
BUCKETS = 1 << 20
#: Buckets with a weight, at most: those whose presence differs most by label.
ACTIVE = 8_192
FACTORS = 4
#: Letters of a word that count as a term of their own, for inflected forms.
STEM = 5
_CACHED_WORDS = 250_000
_EDGE = re.compile(r"^\W+|\W+$")


def word_terms(word: str) -> tuple[int, ...]:
    """Buckets of a lower-case word: the word without punctuation, and its stem."""
    bare = _EDGE.sub("", word)
    if not bare:
        return ()
    found = [zlib.crc32(bare.encode("utf-8", "replace")) % BUCKETS]
    if len(bare) > STEM:
        found.append(zlib.crc32(b"^" + bare[:STEM].encode("utf-8", "replace")) % BUCKETS)
    return tuple(found)


def text_terms(text: str | None, cache: dict[str, tuple[int, ...]]) -> np.ndarray:
    """The distinct buckets of a whole text, sorted; none for null or empty text."""
    found: set[int] = set()
    for word in set((text or "").lower().split()):
        terms = cache.get(word)
        if terms is None:
            terms = word_terms(word)
            if len(cache) < _CACHED_WORDS:
                cache[word] = terms
        found.update(terms)
    return np.fromiter(found, np.int32, len(found))


@dataclass
class FactorizationMachine:
    """``bias + sum w_i + sum_{i<j} <v_i, v_j>`` over the terms of a text."""

    bias: float
    slot: np.ndarray  # of each bucket, the row in weights; 0 is a row of zeros
    weights: np.ndarray  # linear weight, then the factors

    def raw(self, rows: np.ndarray, count: int, slots: np.ndarray) -> np.ndarray:
        """Scores before the logistic function; ``rows`` says whose term each slot is."""
        own = self.weights[slots]
        sums = np.stack([np.bincount(rows, own[:, k], count) for k in range(own.shape[1])], 1)
        squares = np.bincount(rows, (own[:, 1:] ** 2).sum(1), count)
        return self.bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - squares)

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        slots = self.slot[np.concatenate(texts)] if len(rows) else np.zeros(0, int)
        used = slots > 0
        raw = self.raw(rows[used], len(texts), slots[used])
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit(texts: list[np.ndarray], labels: np.ndarray, active: np.ndarray, steps: int = 300,
        rate: float = 0.05, penalty: float = 1e-3, seed: int = 7) -> FactorizationMachine:
    """Fit on each text's ``active`` buckets and 0/1 labels by Adam on the penalised log loss.

    With no rows, or rows of one label, every text scores the smoothed share of 1.
    """
    count, positive = len(labels), float(labels.sum())
    share = (positive + 0.5) / (count + 1.0)
    model = FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(BUCKETS, np.int32),
                                 np.zeros((1, 1 + FACTORS)))
    if not 0 < positive < count or not len(active):
        return model
    model.slot[active] = np.arange(1, len(active) + 1)
    rows = np.repeat(np.arange(count), [len(t) for t in texts])
    slots = model.slot[np.concatenate(texts).astype(np.int64)]
    weights = np.random.default_rng(seed).normal(0, 0.01, (len(active) + 1, 1 + FACTORS))
    weights[0] = 0
    model.weights = weights
    first, second, bias_state = np.zeros_like(weights), np.zeros_like(weights), np.zeros(2)
    for step in range(1, steps + 1):
        own = weights[slots]
        sums = np.stack([np.bincount(rows, own[:, k], count) for k in range(1 + FACTORS)], 1)
        raw = model.bias + sums[:, 0] + 0.5 * (
            (sums[:, 1:] ** 2).sum(1) - np.bincount(rows, (own[:, 1:] ** 2).sum(1), count))
        miss = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels) / count
        each = miss[rows]
        gradient = np.stack(
            [np.bincount(slots, each, len(weights))]
            + [np.bincount(slots, each * (sums[rows, k] - own[:, k]), len(weights))
               for k in range(1, 1 + FACTORS)], 1) + penalty * weights / len(active)
        gradient[0] = 0
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        bias_state = np.array([0.9, 0.999]) * bias_state + np.array([0.1 * miss.sum(), 0.001 * miss.sum() ** 2])
        model.bias -= rate * (bias_state[0] / (1 - 0.9 ** step)) / (
            np.sqrt(bias_state[1] / (1 - 0.999 ** step)) + 1e-8)
    return model


def telling_terms(rows: DataFrame, most: int = ACTIVE) -> np.ndarray:
    """The buckets of ``rows(toxic, terms)`` whose presence differs by label.

    The difference has to be three standard errors, which keeps rare words of
    harmless texts without a weight.
    """
    total = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    count, positive = float(total["n"]), float(total["toxic"])
    if not 0 < positive < count:
        return np.zeros(0, np.int64)
    share = F.col("seen") / count
    error = F.sqrt(F.greatest(share * (1 - share), F.lit(1 / count)) * (1 / positive + 1 / (count - positive)))
    differs = F.abs(F.col("with") / positive - (F.col("seen") - F.col("with")) / (count - positive)) / error
    found = (rows.select("toxic", F.explode("terms").alias("term")).groupBy("term")
             .agg(F.count("*").alias("seen"), F.sum("toxic").alias("with")).where("seen >= 3")
             .select("term", differs.alias("differs")).where("differs > 3")
             .orderBy(F.desc("differs"), "term").limit(most).collect())
    return np.array([r["term"] for r in found], np.int64)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a quarter, by checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> FactorizationMachine:
    """A model from at most ``limit`` labelled documents, chosen by id hash.

    Labels of held-out documents and null labels are not used; several labels
    of one document count as their maximum.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))

    @F.pandas_udf("array<int>")
    def terms(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache: dict[str, tuple[int, ...]] = {}
        for batch in texts:
            yield pd.Series([np.sort(text_terms(t, cache)) for t in batch])

    # at most ``limit`` ids go to the texts, so that no text is exchanged
    rows = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                       .select("doc_id", "toxic", terms("text").alias("terms")))
    active = telling_terms(rows)

    @F.pandas_udf("array<int>")
    def only_active(found: pd.Series) -> pd.Series:
        return found.map(lambda t: np.asarray(t)[np.isin(t, active)])

    kept = rows.select("doc_id", "toxic", only_active("terms").alias("terms")).toPandas()
    kept = kept.iloc[np.lexsort((kept["terms"].map(len), kept["doc_id"]))]
    return fit([np.asarray(t, np.int32) for t in kept["terms"]], kept["toxic"].to_numpy(float), active)


def score_texts(docs: DataFrame, model: FactorizationMachine, text: str = "text") -> Column:
    """A column with the probability that each whole text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache: dict[str, tuple[int, ...]] = {}
        for batch in texts:
            yield pd.Series(shared.value.score([text_terms(t, cache) for t in batch]), dtype="float64")

    return score(F.col(text))


def toxicity_scores(spark: SparkSession, base: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of all documents, learned from their labels.

    ``held_out`` marks documents whose labels had no part in training, so that
    accuracy can be measured on them. Null and empty texts get the score of a
    text without known terms.
    """
    docs = read_corpus(spark, base)
    model = train(docs, read_corpus(spark, base, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        score_texts(docs, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; all columns kept."""
    model = train(docs, labels)
    packed = docs.select(F.struct(*docs.columns).alias("kept"), score_texts(docs, model).alias("score"))
    return packed.where(F.col("score") < threshold).select("kept.*")
