"""Outbox events whose topic record is missing or damaged, published again."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import decode
from stockroom.plans.events import POSITION, publish, route_outbox
from stockroom.sources.tables import read_table

_SLOT = ["topic", "key_text", "event_type"]


def _same(columns: list[str]) -> Column:
    """Equality with the columns of the same names behind ``_``; null equals null."""
    return reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])


def undelivered(outbox: DataFrame, feed: DataFrame) -> DataFrame:
    """Records to publish for the ``outbox`` rows that no record of ``feed`` delivers.

    A record delivers all rows of its topic, key and event type whose payload it
    holds, bare or wrapped. Texts are compared by SHA-256, so payloads are not
    exchanged to find what is missing. ``cause`` is ``damaged`` if a record of
    the same topic, key and event type delivers no row at all, else ``missing``.
    """
    sent = F.sha2(F.col("payload"), 256)
    due = outbox.select(
        F.struct(*outbox.columns).alias("_row"), F.concat("aggregate_type", F.lit(".events")).alias("topic"),
        F.col("aggregate_id").alias("key_text"), "event_type", sent.alias("content"))
    whole = F.sha2(F.col("value_text"), 256)
    # an unreadable record has no payload; only its whole text counts then
    held = (decode.decode_event_records(feed)
            .select(*POSITION, "key_text", "event_type", F.explode(F.array_distinct(F.array(whole, F.coalesce(sent, whole)))).alias("content")))
    wanted = due.select(*[F.col(c).alias(f"_{c}") for c in [*_SLOT, "content"]]).distinct().withColumn("_hit", F.lit(True))
    useless = (held.join(wanted, _same([*_SLOT, "content"]), "left")
               .groupBy(*POSITION, "key_text", "event_type").agg(F.max("_hit").alias("hit")).where("hit IS NULL")
               .select(*[F.col(c).alias(f"_{c}") for c in _SLOT]).distinct().withColumn("_damaged", F.lit(True)))
    there = held.select(*[F.col(c).alias(f"_{c}") for c in [*_SLOT, "content"]]).distinct()
    lost = due.join(there, _same([*_SLOT, "content"]), "left_anti").join(useless, _same(_SLOT), "left")
    cause = F.when(F.col("_damaged"), "damaged").otherwise("missing")
    return route_outbox(lost.select("_row.*", cause.alias("cause")), "cause")


def damaged_delivery_repair(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Outbox events that never arrived whole, as the records that deliver them.

    With ``out``, the records are appended there, in one folder per topic. Once
    they are in the feed, the next run finds nothing.
    """
    records = undelivered(read_table(spark, base, "outbox"), read_table(spark, base, "event_feed"))
    if out is not None:
        publish(records, out, "append")
    return records.select("event_id", "cause", "topic", "key", "value", "headers")
