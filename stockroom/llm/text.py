"""Shared text rules: what a word is, and reading the corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but space, tab, line feed, vertical tab, form
#: feed and carriage return (Java regular expression, possessive).
WORD = r"[^\x20\x09-\x0D]++"


def words(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8; ``bytes.split`` breaks at the same six characters."""
    return text.encode("utf-8", "replace").split() if text else []


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def read_corpus(spark: SparkSession, base: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
