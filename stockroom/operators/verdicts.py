"""Order verdicts assembled from fold outcomes.

Items are grouped by the record that carried them (topic, partition,
offset), so a redelivered order gets a verdict of its own. A group gets a
verdict once it holds ``total_items`` rows. Under the compatible policy an
order is rejected when any item other than the last (highest ``item_pos``)
was rejected: the last item's outcome and ``INVALID`` outcomes never reject,
so a one-item order is always accepted. This reproduces the shop's
validation service and can accept an order the stock cannot fill; the
strict policy counts every item.

The verdict's item map lists every stock key of the order with its quantity,
whatever the item's status; a key repeated in one order keeps the quantity
of its highest position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions import vocab
from stockroom.functions.jsonx import compact

RECORD = ["topic", "partition", "offset"]


def last_per_key(entries: Column) -> Column:
    """Entries in order of (inventory_id, item_pos), each key's last only.

    The outer transform holds the sorted array, so that it is sorted once.
    """
    return F.transform(F.array(F.array_sort(entries)), lambda ordered: F.filter(ordered, lambda x, i: (
        (i == F.size(ordered) - 1) | (F.get(ordered, i + 1)["inventory_id"] != x["inventory_id"]))))[0]


def item_map_json(entries: Column) -> Column:
    """JSON object text of inventory_id to quantity, keys in code-point order."""
    kept = last_per_key(entries)
    return compact(F.map_from_entries(
        F.transform(kept, lambda x: F.struct(x["inventory_id"], x["quantity"]))))


def item_list_json(entries: Column) -> Column:
    """JSON array text of {inventory_id, quantity}, sorted by inventory_id."""
    kept = last_per_key(entries)
    return compact(F.transform(kept, lambda x: F.struct(
        x["inventory_id"].alias("inventory_id"), x["quantity"].alias("quantity"))))


def order_groups(fold: DataFrame, require_orders_header: bool = True) -> DataFrame:
    """One row per complete order record with its verdict and item map.

    Columns: topic, partition, offset, order_id, total_items, rows,
    rejected_items, status, event_ts, entries (array of inventory_id,
    item_pos, quantity), items (map JSON), distinct_keys.
    """
    items = fold.where(F.col("kind") == 1)
    if require_orders_header:
        items = items.where(F.col("aggregate_type") == "orders")
    rejected = F.col("status") == vocab.REJECTED
    agg = items.groupBy(*RECORD).agg(
        F.first("order_id").alias("order_id"),
        F.first("total_items").alias("total_items"),
        F.first("event_ts").alias("event_ts"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(rejected.cast("int")).cast("int").alias("rejected_items"),
        F.bool_or(rejected & (F.col("item_pos") < F.col("total_items") - 1)).alias("_rej"),
        F.collect_list(F.struct("inventory_id", "item_pos", "quantity")).alias("entries"),
    )
    complete = agg.where(F.col("rows") == F.col("total_items"))
    kept = last_per_key(F.col("entries"))
    return complete.select(
        *RECORD, "order_id", "total_items", "rows", "rejected_items",
        F.when(F.col("_rej"), vocab.REJECTED).otherwise(vocab.ACCEPTED).alias("status"),
        "event_ts", "entries",
        item_map_json(F.col("entries")).alias("items"),
        F.size(kept).alias("distinct_keys"),
    )


def order_verdicts(fold: DataFrame) -> DataFrame:
    return order_groups(fold).select(*RECORD, "order_id", "total_items", "rejected_items",
                                     "status")


def order_item_map(fold: DataFrame) -> DataFrame:
    g = order_groups(fold)
    return g.select(*RECORD, "order_id", "items", "distinct_keys",
                    (F.col("distinct_keys") < F.col("total_items")).alias("repeated_keys"))


def routed_verdicts(fold: DataFrame) -> DataFrame:
    """Verdicts with the topic each is published to.

    Rejected verdicts go to ``rejected.orders`` and accepted ones to
    ``request.payments``; both come from one computation.
    """
    g = order_groups(fold)
    topic = (F.when(F.col("status") == vocab.REJECTED, vocab.REJECTED_TOPIC)
             .otherwise(vocab.PAYMENT_REQUEST_TOPIC))
    return g.select(topic.alias("topic"), F.col("topic").alias("src_topic"),
                    F.col("partition").alias("src_partition"),
                    F.col("offset").alias("src_offset"), "order_id", "total_items",
                    "status", F.col("items").alias("order_items"), "event_ts", "entries")


VERDICT_COLUMNS = ["topic", "src_topic", "src_partition", "src_offset", "order_id",
                   "total_items", "status", "order_items", "event_ts"]
