"""Order verdicts under the strict policy.

Differences from the compatible policy, which reproduces the shop's
validation service:

* redelivered event records are dropped first (the first delivery of each
  distinct message is kept);
* items of one record naming the same stock key merge into one, at the
  lowest position, with quantities summed;
* every item counts: an order is rejected when any item, the last included,
  is rejected or names a key with no known stock;
* when an order is rejected, the items it did reserve are returned to their
  keys right after it, before any later row;
* a failed payment or shipment returns only what that order reserved on that
  key and has not had returned yet, at most the item's quantity.

Records apply one after another, so an order takes either all its items or
nothing. Returns couple stock keys through orders, so one per-key fold cannot
decide them; :mod:`stockroom.operators.contested` does, by blocks of time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions import vocab
from stockroom.operators import contested, decode, fold
from stockroom.plans.events import first_deliveries
from stockroom.plans.fulfilment import slice_start
from stockroom.plans.validation import feeds
from stockroom.session import materialize, store

RECORD = ["topic", "partition", "offset"]


def merged_items(event_feed: DataFrame) -> DataFrame:
    """Item events of first deliveries, repeated keys in a record merged."""
    firsts = first_deliveries(event_feed).select(*RECORD)
    kept = event_feed.join(firsts, RECORD, "left_semi")
    return merge_repeated_keys(decode.item_events(kept))


def merge_repeated_keys(items: DataFrame) -> DataFrame:
    """One item per (record, stock key): the lowest position, quantities summed."""
    return items.groupBy(*RECORD, "inventory_id").agg(
        F.min("item_pos").alias("item_pos"), F.sum("quantity").alias("quantity"),
        F.first("event_ts").alias("event_ts"), F.first("event_type").alias("event_type"),
        F.first("aggregate_type").alias("aggregate_type"), F.first("order_id").alias("order_id"),
        F.first("total_items").alias("total_items"))


def _fold_rows(stock: DataFrame, items: DataFrame) -> DataFrame:
    """Fold input in which every item can reject its record."""
    return (fold.fold_input(stock, items).withColumn("quantity", F.col("quantity").cast("long"))
            .withColumn("record", F.struct(*RECORD)).withColumn("decides", F.col("kind") == 1))


def _returns(rows: DataFrame, outcome, length_us: int) -> DataFrame:
    """What orders give back when their payment fails, should they be accepted.

    First in the slice after the order's, ordered by order then stock key.
    """
    due = F.timestamp_add("MICROSECOND", F.lit(length_us), slice_start(F.col("event_ts"), length_us))
    return rows.where((F.col("op") == fold.OP_RESERVE) & ~outcome(F.col("order_id"))).withColumns({
        "kind": F.lit(contested.RETURN_KIND), "topic": F.col("order_id"), "partition": F.lit(0),
        "offset": F.lit(0).cast("long"), "event_ts": due, "event_type": F.lit("failed-payment"),
        "op": F.lit(fold.OP_RELEASE), "decides": F.lit(False)})


def strict_fold(stock: DataFrame, items: DataFrame, outcome,
                slice_length: dt.timedelta = dt.timedelta(days=1)
                ) -> tuple[DataFrame, DataFrame, int]:
    """(fold rows, record verdicts, rounds) under the strict policy, with payments.

    An accepted order whose payment fails by ``outcome``, a rule on order_id,
    returns what it reserved at the start of the next slice of
    ``slice_length``. The fold has the rows of accepted orders only, as
    rejected ones leave no trace.
    """
    rows = _fold_rows(stock, items)
    rows = materialize(rows.unionByName(_returns(rows, outcome, int(slice_length.total_seconds() * 1_000_000))))
    verdicts, rounds = contested.settle(rows, whole=True)
    lasting = rows.join(verdicts.where("NOT accepted"), "record", "left_anti").drop("record", "decides")
    return fold.stock_fold_rows(lasting), verdicts, rounds


def strict_order_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """One row per order record that is not a redelivery, with its strict verdict."""
    ev, inv = feeds(spark, base)
    rows = store(_fold_rows(decode.stock_changes(inv), merged_items(ev)), "strict-rows")
    verdicts, _ = contested.settle(rows, whole=True)
    orders = rows.where((F.col("kind") == 1) & (F.col("aggregate_type") == "orders")).groupBy(*RECORD).agg(
        F.first("order_id").alias("order_id"), F.first("total_items").alias("total_items"))
    return orders.withColumn("record", F.struct(*RECORD)).join(verdicts, "record").select(
        *RECORD, "order_id", F.col("total_items").cast("int").alias("total_items"),
        F.when(F.col("accepted"), vocab.ACCEPTED).otherwise(vocab.REJECTED).alias("status"))


def requested_order_items(spark: SparkSession, base: str) -> DataFrame:
    """Requested orders as create-order item events, one record per order.

    Exact repeated lines count once. A line is valid with quantity > 0, a
    discount of 5 to 19 and a stock key whose product exists; an order with
    any invalid line is left out. All lines of an order share the order's
    earliest request time, so orders apply one after another.
    """
    from stockroom.functions.times import instant_of_utc_wall
    from stockroom.sources.tables import read_table

    lines = read_table(spark, base, "order_requests").dropDuplicates()
    inv = read_table(spark, base, "inventory", ["inventory_id", "product_id"])
    products = read_table(spark, base, "products", ["product_id"])
    known = inv.join(products, "product_id", "left_semi").select("inventory_id").distinct() \
        .withColumn("_known", F.lit(True))
    j = lines.join(known, "inventory_id", "left")
    valid = (F.coalesce(F.col("quantity") > 0, F.lit(False))
             & F.coalesce(F.col("discount_pct").between(5, 19), F.lit(False))
             & F.col("_known").isNotNull())
    orders = j.groupBy("order_id").agg(
        F.bool_and(valid).alias("_ok"), F.min("event_ts").alias("_at"),
        F.count(F.lit(1)).cast("int").alias("total_items"))
    ok = j.join(orders.where("_ok"), "order_id")
    items = ok.select(
        F.col("order_id").alias("topic"), F.lit(0).alias("partition"),
        F.lit(0).cast("long").alias("offset"), "item_pos",
        instant_of_utc_wall(F.col("_at")).alias("event_ts"),
        F.lit("create-order").alias("event_type"), F.lit("orders").alias("aggregate_type"),
        F.lit("orders").alias("source"), "order_id", "inventory_id", "quantity", "total_items")
    return merge_repeated_keys(items)


def strict_lifecycle(spark: SparkSession, base: str,
                     slice_length: dt.timedelta = dt.timedelta(days=1),
                     out: str | None = None) -> DataFrame:
    """Requested orders through the whole lifecycle under the strict policy.

    Stock comes from the inventory change feed. Each accepted requested order
    is paid when its id ends in a digit (then shipped and completed) and
    otherwise fails payment, returning what it reserved at the start of the
    next slice; a rejected order returns what it reserved at once. One row
    per accepted requested order with its strict verdict and final status.
    With ``out``, final balances are written there.
    """
    from stockroom.functions.ids import ends_in_digit
    from stockroom.plans.stock_reports import final_balances

    _, inv = feeds(spark, base)
    items = requested_order_items(spark, base)
    folded, verdicts, _ = strict_fold(decode.stock_changes(inv), items, ends_in_digit,
                                      slice_length)
    length_us = int(slice_length.total_seconds() * 1_000_000)
    orders = items.groupBy("order_id").agg(F.first("total_items").alias("lines"),
                                           F.first("event_ts").alias("event_ts"))
    j = orders.join(verdicts.select(F.col("record.topic").alias("order_id"), "accepted"), "order_id")
    verdict = F.when(F.col("accepted"), "ACCEPTED").otherwise("REJECTED")
    final = (F.when(verdict == "REJECTED", "REJECTED")
             .when(ends_in_digit(F.col("order_id")), "COMPLETED").otherwise("PAYMENT_FAILED"))
    if out is not None:
        final_balances(folded).write.mode("overwrite").parquet(f"{out}/balances")
    return j.select("order_id", "lines", verdict.alias("verdict"), final.alias("final_status"),
                    slice_start(F.col("event_ts"), length_us).alias("slice_start"))
