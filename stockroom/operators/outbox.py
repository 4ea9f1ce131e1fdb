"""Reading the outbox: payload fields, lines and the status each event writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions import jsonx, vocab


def with_payload(outbox: DataFrame) -> DataFrame:
    """Adds ``order_id`` (null when the payload is not JSON or lacks it) and ``_p``."""
    df = outbox.withColumn("_p", jsonx.parse(F.col("payload")))
    oid = F.when(jsonx.is_object_text(F.col("payload")),
                 F.try_variant_get(F.col("_p"), "$.order_id", "string"))
    return df.withColumn("order_id", oid)


def payload_items(p: Column) -> Column:
    return F.try_variant_get(p, "$.order_items", "array<variant>")


def readable_lines(p: Column, text_ok: bool = True) -> Column:
    """True when the payload is an object with an item array whose every line
    has an inventory_id and an integer quantity."""
    items = payload_items(p)
    return (items.isNotNull() & F.forall(items, lambda x: (
        F.try_variant_get(x, "$.inventory_id", "string").isNotNull()
        & jsonx.is_int_value(F.try_variant_get(x, "$.quantity", "variant"), text_ok))))


def line_entries(p: Column) -> Column:
    """Array of (inventory_id, item_pos, quantity) structs from the payload lines."""
    items = payload_items(p)
    return F.transform(items, lambda x, i: F.struct(
        F.try_variant_get(x, "$.inventory_id", "string").alias("inventory_id"),
        i.alias("item_pos"),
        jsonx.int_value(F.try_variant_get(x, "$.quantity", "variant")).alias("quantity")))


def event_status(event_type: Column) -> Column:
    return vocab.lookup(vocab.EVENT_STATUS, event_type)


def stage_rank(event_type: Column) -> Column:
    return vocab.lookup(vocab.STAGE_RANK, event_type)


def latest_status(outbox: DataFrame) -> DataFrame:
    """Current status per payload order_id from its latest event.

    Latest is the highest created_at; ties are broken by stage (create,
    payment, shipment, reject, complete; later wins), then by the greater
    event_id. Events of unknown type write no status and are ignored.
    """
    ev = with_payload(outbox).where(F.col("order_id").isNotNull())
    ev = ev.withColumn("_status", event_status(F.col("event_type"))) \
        .where(F.col("_status").isNotNull())
    win = F.max_by(F.struct(F.col("_status").alias("status"),
                            F.col("created_at").alias("last_event_at")),
                   F.struct("created_at", stage_rank(F.col("event_type")), "event_id"))
    return ev.groupBy("order_id").agg(win.alias("_w")).select(
        "order_id", F.col("_w.status").alias("status"),
        F.col("_w.last_event_at").alias("last_event_at"))
