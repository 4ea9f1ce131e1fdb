"""Orders rebuilt from the event topics, and what is owed on those that stock could not fill.

Both take the first create-order record of an order; a redelivery changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions import jsonx, vocab
from stockroom.functions.prices import json_cents
from stockroom.operators import decode, verdicts
from stockroom.operators.verdicts import RECORD
from stockroom.plans.validation import fold_rows
from stockroom.sources.tables import read_table

#: Statuses in the order that an order reaches them; the last one reached holds.
PROGRESS = ("CREATED", "PAYMENT_FAILED", "PAYMENT_SUCCESSFULL", "SHIPMENT_FAILED", "SHIPMENT_SUCCESSFULL",
            "REJECTED", "COMPLETED")
LINE_COLUMNS = ["order_id", "item_pos", "cust_id", "inventory_id", "product_id", "warehouse_id", "quantity", "price",
                "status", "ordered_at"]


def _payload_lines(payload: Column, digits: int = 10) -> Column:
    """All fields of a payload's order lines; fields that a line lacks are null."""
    return F.transform(F.try_variant_get(jsonx.parse(payload), "$.order_items", "array<variant>"), lambda line: F.struct(
        *[F.try_variant_get(line, f"$.{name}", "string").alias(name) for name in ("inventory_id", "product_id", "warehouse_id")],
        jsonx.int_value(F.try_variant_get(line, "$.quantity", "variant")).alias("quantity"),
        json_cents(F.try_variant_get(line, "$.price", "variant"), digits).alias("price")))


def current_orders(feed: DataFrame) -> DataFrame:
    """``(order_id, payload, ordered_at, status)`` of every order that a readable record creates.

    ``payload`` is that of the first such record. Records of other types count
    for the status whenever they arrive, also before the order's own record.
    """
    records = decode.parse_event_payloads(decode.decode_event_records(feed)).where("reason IS NULL")
    reached = F.array_position(F.array(*map(F.lit, PROGRESS)), vocab.lookup(vocab.EVENT_STATUS, F.col("event_type")))
    created = F.when(F.col("event_type") == "create-order", F.struct("event_ts", *RECORD))
    # min_by skips rows whose order is null, so other records never give the payload
    return (records.groupBy("order_id").agg(
        F.min_by("payload", created).alias("payload"), F.min(created)["event_ts"].alias("ordered_at"),
        F.max(reached).cast("int").alias("_reached")).where("ordered_at IS NOT NULL")
        .select("order_id", "payload", "ordered_at", F.get(F.array(*map(F.lit, PROGRESS)), F.col("_reached") - 1).alias("status")))


def order_read_model(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """All order lines with their order's status, from the event topics alone.

    With ``out``, writes ``orders``, ``order_lines`` and the ``quarantine`` of
    records that could not be read there, replacing an earlier model.
    """
    feed = read_table(spark, base, "event_feed")
    orders = current_orders(feed).withColumn("cust_id", F.try_variant_get(jsonx.parse(F.col("payload")), "$.cust_id", "string"))
    lines = orders.select("order_id", "cust_id", "status", "ordered_at",
                          F.posexplode(_payload_lines(F.col("payload"))).alias("item_pos", "line"))
    lines = lines.select("*", "line.*").select(*LINE_COLUMNS)
    if out is not None:
        orders.select("order_id", "cust_id", "status", "ordered_at").write.mode("overwrite").parquet(f"{out}/orders")
        lines.select(*LINE_COLUMNS[:2], *LINE_COLUMNS[3:8]).write.mode("overwrite").parquet(f"{out}/order_lines")
        (decode.event_quarantine_rows(decode.parse_event_payloads(decode.decode_event_records(feed)))
         .select(*decode.QUARANTINE_COLUMNS).write.mode("overwrite").parquet(f"{out}/quarantine"))
    return lines


def refunds(folded: DataFrame, feed: DataFrame) -> DataFrame:
    """``(order_id, short_lines, short_units, refund)`` of paid orders with lines that got no stock.

    Only orders whose verdict accepts them. A line without a readable price adds nothing.
    """
    created = folded.where(F.col("event_type") == "create-order")
    first = (verdicts.order_groups(created).groupBy("order_id")
             .agg(F.min(F.struct("event_ts", *RECORD, "status")).alias("_first"))
             .select("_first.*").where(F.col("status") == vocab.ACCEPTED).select(*RECORD))
    short = (created.where(F.col("status").isin(vocab.REJECTED, vocab.INVALID)).join(first, RECORD, "left_semi")
             .select(*RECORD, "item_pos", "order_id", "quantity"))
    parsed = decode.parse_event_payloads(decode.decode_event_records(feed))
    paid = parsed.where("reason IS NULL AND event_type = 'success-payment'").select("order_id").distinct()
    owed = short.join(paid, "order_id", "left_semi")
    prices = (decode.decode_event_records(feed).where("event_type = 'create-order'")
              .select(*RECORD, F.posexplode(_payload_lines(F.col("payload"), 20)).alias("item_pos", "_line"))
              .select(*RECORD, "item_pos", "_line.price"))
    amount = F.coalesce(F.col("price"), F.lit(0).cast("decimal(20,2)")) * F.col("quantity").cast("decimal(10,0)")
    return owed.join(prices, [*RECORD, "item_pos"], "left").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("short_lines"), F.sum(F.col("quantity").cast("long")).alias("short_units"),
        F.sum(amount).try_cast("decimal(20,2)").alias("refund"))


def oversold_order_refunds(spark: SparkSession, base: str) -> DataFrame:
    """What to pay back on orders that were accepted and paid though stock could not fill every line."""
    return refunds(fold_rows(spark, base), read_table(spark, base, "event_feed"))
