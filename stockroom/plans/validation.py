"""Stock validation: decode both feeds, fold them per stock key, assemble verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.jsonx import compact
from stockroom.functions.times import iso_utc_text
from stockroom.operators import decode, fold, verdicts
from stockroom.sources.tables import read_table


def feeds(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(event_feed, inventory_feed) read with the topic-record schema."""
    return read_table(spark, base, "event_feed"), read_table(spark, base, "inventory_feed")


def decode_event_records(spark: SparkSession, base: str) -> DataFrame:
    ev, _ = feeds(spark, base)
    return decode.decode_event_records(ev).select(
        "topic", "partition", "offset", "event_ts", "event_type", "aggregate_type",
        "value_text", "payload", "decode_ok")


def explode_order_items(spark: SparkSession, base: str) -> DataFrame:
    ev, _ = feeds(spark, base)
    return decode.item_events(ev).select(*decode.ITEM_COLUMNS)


def decode_inventory_changes(spark: SparkSession, base: str) -> DataFrame:
    _, inv = feeds(spark, base)
    return decode.stock_changes(inv)


def event_quarantine(spark: SparkSession, base: str) -> DataFrame:
    ev, inv = feeds(spark, base)
    return decode.event_quarantine(ev, inv)


def fold_rows(spark: SparkSession, base: str) -> DataFrame:
    """Fold rows with the record columns verdicts need (aggregate_type, total_items)."""
    ev, inv = feeds(spark, base)
    return fold.stock_fold(decode.stock_changes(inv), decode.item_events(ev), keep_extra=True)


def stock_fold(spark: SparkSession, base: str) -> DataFrame:
    return fold_rows(spark, base).select(*fold.FOLD_COLUMNS)


def order_verdicts(spark: SparkSession, base: str) -> DataFrame:
    return verdicts.order_verdicts(fold_rows(spark, base))


def order_item_map(spark: SparkSession, base: str) -> DataFrame:
    return verdicts.order_item_map(fold_rows(spark, base))


def stock_validation_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Verdicts routed to the accepted or rejected topic.

    With ``out``, the job also writes the validated fold rows, the quarantine
    and both verdict topics below that folder; the fold is computed once and
    feeds both topics.
    """
    ev, inv = feeds(spark, base)
    rows = fold.stock_fold(decode.stock_changes(inv), decode.item_events(ev), keep_extra=True)
    routed = verdicts.routed_verdicts(rows).select(*verdicts.VERDICT_COLUMNS)
    if out is not None:
        rows.select(*fold.FOLD_COLUMNS).write.mode("overwrite").parquet(f"{out}/validated_events")
        decode.event_quarantine(ev, inv).write.mode("overwrite").parquet(f"{out}/quarantine")
        routed.write.mode("overwrite").partitionBy("topic").parquet(f"{out}/verdicts")
    return routed


def verdict_messages(routed: DataFrame) -> DataFrame:
    """Wire messages for routed verdicts: each declared field once, in order.

    The item map is a JSON object with keys ascending; the time is ISO-8601
    UTC text with microseconds; null fields are written as null.
    """
    order_items = F.from_json("order_items", "map<string,int>")
    value = compact(F.struct(
        F.lit("orders").alias("source"), F.lit("create-order").alias("eventType"),
        F.lit("orders").alias("aggregateType"), "order_id", "total_items",
        order_items.alias("order_items"), "status",
        iso_utc_text(F.col("event_ts")).alias("timestamp")))
    return routed.select("src_topic", "src_partition", "src_offset", "topic", value.alias("value"))


def encode_verdicts(spark: SparkSession, base: str) -> DataFrame:
    return verdict_messages(stock_validation_job(spark, base))


def rejection_messages(routed: DataFrame) -> DataFrame:
    """Rejection messages for rejected verdicts, keeping the verdict's own time."""
    rej = routed.where(F.col("status") == "REJECTED")
    return rej.select("src_topic", "src_partition", "src_offset", "order_id",
                      F.lit("orders").alias("source"), F.lit("ORDER_REJECTED").alias("status"),
                      verdicts.item_list_json(F.col("entries")).alias("items"),
                      F.col("event_ts").alias("timestamp"))


def rejection_stage(spark: SparkSession, base: str) -> DataFrame:
    ev, inv = feeds(spark, base)
    rows = fold.stock_fold(decode.stock_changes(inv), decode.item_events(ev), keep_extra=True)
    return rejection_messages(verdicts.routed_verdicts(rows))


def heavy_hitter_stock_keys(spark: SparkSession, base: str, threshold: float = 0.01) -> DataFrame:
    """Stock keys named by more than ``threshold`` of all create-order item rows.

    Counts are exact: the aggregation combines counts inside each task
    before the shuffle and spills when a task's keys do not fit in memory,
    so memory stays bounded and the estimate never errs. The total is a
    scalar subquery, evaluated once.
    """
    ev, _ = feeds(spark, base)
    rows = decode.item_events(ev).where(F.col("event_type") == "create-order")
    per_key = rows.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("est_items"))
    total = rows.select(F.count(F.lit(1))).scalar()
    return per_key.where(F.col("est_items") > total * F.lit(threshold)).select(
        "inventory_id", "est_items", (F.col("est_items") / total).alias("share"))
