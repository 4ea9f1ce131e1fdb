"""Decoding of the topic feeds into typed rows, with a quarantine.

Order, payment and shipment records carry their event and aggregate types in
headers and the outbox payload in the value, either wrapped in a
``{"payload": "<json text>"}`` envelope or bare. Inventory records carry a
change envelope with ``before``, ``after``, ``source`` and ``op``. Nothing
here fails on bad input: a record that cannot be decoded keeps its position
(topic, partition, offset) and gets a reason instead.

Reasons, first that applies: ``null_value``, ``bad_json`` (unparseable, or
the payload is not a JSON object), ``deleted`` (inventory ``after`` is null),
``missing_field``, ``bad_quantity``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions import jsonx
from stockroom.functions.times import ntz_from_micros

POSITION = ["topic", "partition", "offset"]


def utf8_text(b: Column) -> Column:
    """Bytes as UTF-8 text, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(b.cast("string"))


def last_header(name: str) -> Column:
    """Value of the last header with exactly this key, as UTF-8 text."""
    hit = F.try_element_at(F.filter("headers", lambda h: h["key"] == F.lit(name)), F.lit(-1))
    return utf8_text(hit["value"])


def decode_event_records(feed: DataFrame) -> DataFrame:
    """Event type, aggregate type and payload text of each topic record.

    ``payload`` is the string in the value's top-level ``payload`` field when
    the value is a JSON object holding a string there; otherwise the value
    text itself when it is valid JSON; otherwise null (``decode_ok`` false).
    The record key is kept as ``key_text`` for correlation.
    """
    base = feed.select(
        *POSITION,
        F.col("timestamp").alias("event_ts"),
        last_header("event_type").alias("event_type"),
        last_header("aggregate_type").alias("aggregate_type"),
        utf8_text(F.col("value")).alias("value_text"),
        utf8_text(F.col("key")).alias("key_text"),
    )
    v = jsonx.parse(F.col("value_text"))
    inner = F.try_variant_get(v, "$.payload", "variant")
    payload = (F.when(v.isNull(), F.lit(None).cast("string"))
               .when(jsonx.vtype(inner) == "STRING", F.try_variant_get(v, "$.payload", "string"))
               .otherwise(F.col("value_text")))
    return (base.withColumn("payload", payload)
            .withColumn("decode_ok", F.col("payload").isNotNull()))


def _item_inventory_id(x: Column) -> Column:
    return F.try_variant_get(x, "$.inventory_id", "string")


def _item_quantity(x: Column) -> Column:
    return jsonx.int_value(F.try_variant_get(x, "$.quantity", "variant"))


def parse_event_payloads(decoded: DataFrame) -> DataFrame:
    """Adds ``order_id``, ``lines`` (typed order lines) and ``reason``.

    Each line is read once into (inventory_id, quantity); ``reason`` is null
    for a record whose every line can be applied. The checks run over the
    whole array, so a record is refused whole without a shuffle.
    """
    p = jsonx.parse(F.col("payload"))
    df = decoded.withColumn("_p", p)
    items = F.try_variant_get(F.col("_p"), "$.order_items", "array<variant>")
    lines = F.transform(items, lambda x: F.struct(
        _item_inventory_id(x).alias("inventory_id"), _item_quantity(x).alias("quantity")))
    df = (df.withColumn("order_id", F.try_variant_get(F.col("_p"), "$.order_id", "string"))
            .withColumn("lines", lines))
    bad_json = (F.col("payload").isNull() | F.col("_p").isNull()
                | ~jsonx.is_object_text(F.col("payload")))
    missing = (F.col("order_id").isNull() | F.col("lines").isNull()
               | F.exists("lines", lambda x: x["inventory_id"].isNull()))
    bad_qty = F.exists("lines", lambda x: x["quantity"].isNull())
    reason = (F.when(F.col("value_text").isNull(), "null_value")
              .when(bad_json, "bad_json")
              .when(missing, "missing_field")
              .when(bad_qty, "bad_quantity"))
    return df.withColumn("reason", reason).drop("_p")


ITEM_COLUMNS = ["topic", "partition", "offset", "item_pos", "event_ts", "event_type",
                "aggregate_type", "source", "order_id", "inventory_id", "quantity",
                "total_items"]


def explode_order_items(parsed: DataFrame) -> DataFrame:
    """One item event per order line of each decodable record.

    ``item_pos`` is the 0-based array index, ``total_items`` the array size,
    ``source`` a copy of the aggregate type. Empty arrays give no rows;
    redelivered records give their own rows.
    """
    # Refused records explode a null array and so give no rows. Exploding
    # conditionally, rather than filtering first, keeps the optimizer from
    # copying the line checks into a pushed-down filter and running them twice.
    exploded = parsed.select(
        "topic", "partition", "offset", "event_ts", "event_type", "aggregate_type",
        "order_id", F.size("lines").alias("total_items"),
        F.posexplode(F.when(F.col("reason").isNull(), F.col("lines"))).alias("item_pos", "_line"))
    return exploded.select(
        "topic", "partition", "offset", "item_pos", "event_ts", "event_type",
        "aggregate_type", F.col("aggregate_type").alias("source"), "order_id",
        F.col("_line.inventory_id").alias("inventory_id"),
        F.col("_line.quantity").alias("quantity"),
        "total_items")


def parsed_events(feed: DataFrame) -> DataFrame:
    """An event feed with its typed fields and ``reason``; one that has them stays as it is."""
    return feed if "reason" in feed.columns else parse_event_payloads(decode_event_records(feed))


def item_events(feed: DataFrame) -> DataFrame:
    """Item events straight from an event feed, raw or parsed."""
    return explode_order_items(parsed_events(feed))


def event_quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Refused event records with their reason and raw text.

    Selected with a conditional one-row generator rather than a filter, for
    the same reason as in :func:`explode_order_items`.
    """
    row = F.struct(*[F.col(c) for c in POSITION], F.lit("events").alias("feed"), "reason",
                   F.col("value_text").alias("raw"), "event_ts", "event_type", "order_id")
    return parsed.select(F.explode(F.when(F.col("reason").isNotNull(), F.array(row)))
                         .alias("_q")).select("_q.*")


# ---------------------------------------------------------------- inventory

INVENTORY_COLUMNS = ["topic", "partition", "offset", "inventory_id", "quantity", "updated_at",
                     "snapshot", "op", "source", "event_ts"]


def parse_inventory_changes(feed: DataFrame) -> DataFrame:
    """Adds the decoded change fields and ``reason`` to each inventory record."""
    base = feed.select(*POSITION, F.col("timestamp").alias("event_ts"),
                       utf8_text(F.col("value")).alias("value_text"))
    df = base.withColumn("_v", jsonx.parse(F.col("value_text")))
    v = F.col("_v")
    after = F.try_variant_get(v, "$.after", "variant")
    df = df.select(
        "*",
        after.alias("_after"),
        F.try_variant_get(v, "$.after.inventory_id", "string").alias("inventory_id"),
        jsonx.int_value(F.try_variant_get(v, "$.after.quantity", "variant")).alias("quantity"),
        ntz_from_micros(F.try_variant_get(v, "$.after.updated_at", "bigint")).alias("updated_at"),
        F.try_variant_get(v, "$.source.snapshot", "string").alias("snapshot"),
        F.try_variant_get(v, "$.op", "string").alias("op"),
        F.try_variant_get(v, "$.ts_ms", "bigint").alias("ts_ms"),
        F.try_variant_get(v, "$.before.inventory_id", "string").alias("before_inventory_id"),
        F.try_variant_get(v, "$.after.product_id", "string").alias("product_id"),
        F.try_variant_get(v, "$.after.warehouse_id", "string").alias("warehouse_id"),
    )
    deleted = F.col("_after").isNull() | F.is_variant_null(F.col("_after"))
    reason = (F.when(F.col("value_text").isNull(), "null_value")
              .when(v.isNull() | ~jsonx.is_object_text(F.col("value_text")), "bad_json")
              .when(deleted, "deleted")
              .when(F.col("inventory_id").isNull(), "missing_field")
              .when(F.col("quantity").isNull(), "bad_quantity"))
    return df.withColumn("reason", reason).drop("_v", "_after")


def decode_inventory_changes(parsed: DataFrame) -> DataFrame:
    """Stock rows: id, absolute quantity, update time and snapshot marker."""
    return (parsed.where(F.col("reason").isNull())
            .withColumn("source", F.lit("Inventory"))
            .select(*INVENTORY_COLUMNS))


def parsed_changes(feed: DataFrame) -> DataFrame:
    """An inventory feed with its typed fields and ``reason``; one that has them stays as it is."""
    return feed if "reason" in feed.columns else parse_inventory_changes(feed)


def stock_changes(feed: DataFrame) -> DataFrame:
    """Stock rows straight from an inventory feed, raw or parsed."""
    return decode_inventory_changes(parsed_changes(feed))


def inventory_quarantine_rows(parsed: DataFrame) -> DataFrame:
    return (parsed.where(F.col("reason").isNotNull())
            .select(*POSITION, F.lit("inventory").alias("feed"), "reason",
                    F.col("value_text").alias("raw"), "event_ts",
                    F.lit(None).cast("string").alias("event_type"),
                    F.lit(None).cast("string").alias("order_id")))


QUARANTINE_COLUMNS = ["topic", "partition", "offset", "feed", "reason", "raw"]


def event_quarantine(event_feed: DataFrame, inventory_feed: DataFrame) -> DataFrame:
    """Every undecodable record of either feed, raw or parsed, with its reason."""
    ev = event_quarantine_rows(parsed_events(event_feed))
    inv = inventory_quarantine_rows(parsed_changes(inventory_feed))
    return ev.unionByName(inv).select(*QUARANTINE_COLUMNS)


def kept_fields(parsed: DataFrame) -> DataFrame:
    """What item events, stock rows and the quarantine need of parsed records.

    For callers that hold the records for several uses; refused ones alone keep
    their raw text.
    """
    unused = ["key_text", "payload", "decode_ok", "ts_ms", "before_inventory_id", "product_id", "warehouse_id"]
    refused_text = F.when(F.col("reason").isNotNull(), F.col("value_text"))
    return parsed.drop(*unused).withColumn("value_text", refused_text)
