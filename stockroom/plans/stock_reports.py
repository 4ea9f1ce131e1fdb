"""Reports over the validated fold rows: balances, outcomes and anomalies.

All of these aggregate by stock key or by order with partial (map-side)
aggregation, so a hot stock key is combined inside each task before the
shuffle and never lands in one task whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions import vocab
from stockroom.functions.times import micros_of_instant, seconds_between
from stockroom.operators import contested, decode, fold, verdicts
from stockroom.operators.fold import ORDER, stock_fold
from stockroom.operators.ordered import running
from stockroom.operators.outbox import latest_status
from stockroom.plans.validation import feeds, fold_rows
from stockroom.sources.tables import read_table


def _order_key() -> F.Column:
    """Sort key of a row within its stock key, in fold order."""
    return F.struct(*ORDER[1:])


def _qty_where(status: str) -> F.Column:
    return F.sum(F.when(F.col("status") == status, F.col("quantity").cast("long"))
                 .otherwise(F.lit(0).cast("long")))


def balances(fold: DataFrame) -> DataFrame:
    """Each key's last fold row and its per-status quantities."""
    return fold.groupBy("inventory_id").agg(
        F.max_by("balance_after", _order_key()).alias("balance"),
        F.count(F.lit(1)).alias("events"),
        F.max_by("event_ts", _order_key()).alias("last_event_ts"),
        _qty_where(vocab.ACCEPTED).alias("accepted_qty"),
        _qty_where(vocab.REJECTED).alias("rejected_qty"),
        _qty_where(vocab.RELEASED).alias("released_qty"),
    )


def final_balances(fold: DataFrame) -> DataFrame:
    """Keys with a known balance after their last fold row."""
    return balances(fold).where(F.col("balance").isNotNull())


def final_stock_balances(spark: SparkSession, base: str) -> DataFrame:
    return final_balances(fold_rows(spark, base))


DEFAULT_AS_OF = dt.datetime(2026, 4, 15, tzinfo=dt.timezone.utc)


def stock_balance_as_of(spark: SparkSession, base: str,
                        as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each key's balance as it stood at ``as_of``, from the records up to then.

    Later records cannot change earlier balances, so they are not even read.
    """
    at = F.lit(as_of).cast("timestamp")
    events, inventory = (feed.where(F.col("timestamp") <= at) for feed in feeds(spark, base))
    rows = stock_fold(decode.stock_changes(inventory), decode.item_events(events))
    return rows.groupBy("inventory_id").agg(
        at.alias("as_of"), F.max_by("balance_after", _order_key()).alias("balance"))


def held_stock_by_rejected_orders(spark: SparkSession, base: str) -> DataFrame:
    """Stock that rejected orders keep: their items the fold accepted."""
    fold = fold_rows(spark, base)
    rejected = (verdicts.order_verdicts(fold).where(F.col("status") == vocab.REJECTED)
                .select(*verdicts.RECORD))
    held = fold.where((F.col("kind") == 1) & (F.col("status") == vocab.ACCEPTED)) \
        .join(rejected, verdicts.RECORD, "left_semi")
    return held.groupBy("inventory_id").agg(
        F.sum(F.col("quantity").cast("long")).alias("held_qty"),
        F.count_distinct(*verdicts.RECORD).alias("orders"))


def unreserved_releases(spark: SparkSession, base: str) -> DataFrame:
    """Releases with no earlier accepted reservation of the same order, key and quantity.

    In fold order within each (order_id, inventory_id, quantity), a release
    pairs with the earliest free accepted row. With +1 per acceptance and -1
    per release, a release is unpaired exactly when the running sum falls
    below every earlier running sum and below zero.
    """
    fold = fold_rows(spark, base)
    rows = fold.where(F.col("status").isin(vocab.ACCEPTED, vocab.RELEASED))
    g = Window.partitionBy("order_id", "inventory_id", "quantity").orderBy(*ORDER[1:])
    step = F.when(F.col("status") == vocab.ACCEPTED, 1).otherwise(-1)
    running = rows.withColumn("_s", F.sum(step).over(g.rowsBetween(Window.unboundedPreceding, 0)))
    running = running.withColumn(
        "_low", F.min("_s").over(g.rowsBetween(Window.unboundedPreceding, -1)))
    unpaired = running.where((F.col("status") == vocab.RELEASED)
                             & (F.col("_s") < F.least(F.lit(0), F.coalesce("_low", F.lit(0)))))
    return unpaired.select("topic", "partition", "offset", "item_pos", "order_id",
                           "inventory_id", "event_type", "quantity")


def stock_outcome_summary(spark: SparkSession, base: str) -> DataFrame:
    return fold_rows(spark, base).groupBy("inventory_id", "status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("quantity").cast("long")).alias("qty"),
        F.count_distinct("order_id").alias("orders"))


def unknown_stock_keys(spark: SparkSession, base: str) -> DataFrame:
    """Keys that orders name but no stock change ever set."""
    agg = fold_rows(spark, base).groupBy("inventory_id").agg(
        F.bool_or(F.col("kind") == 0).alias("_set"),
        F.count(F.lit(1)).alias("items"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        F.count_distinct("order_id").alias("orders"),
        F.min("event_ts").alias("first_seen"))
    return agg.where(~F.col("_set")).drop("_set")


def orders_before_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Items that reached a key before its first stock change, in fold order.

    They are all INVALID. Keys without any stock change give no rows.
    """
    fold = fold_rows(spark, base)
    first_set = (fold.where(F.col("kind") == 0).groupBy("inventory_id")
                 .agg(F.min(_order_key()).alias("first_set"))
             .select("inventory_id", "first_set", F.col("first_set.event_ts").alias("first_set_ts")))
    items = fold.where(F.col("kind") == 1).join(first_set, "inventory_id")
    return items.where(_order_key() < F.col("first_set")).select(
        "topic", "partition", "offset", "item_pos", "inventory_id", "order_id", "first_set_ts",
        seconds_between(micros_of_instant(F.col("event_ts")),
                        micros_of_instant(F.col("first_set_ts"))).alias("wait_s"))


def rejection_hotspots(spark: SparkSession, base: str, top: int = 20) -> DataFrame:
    """The stock keys with the most rejected quantity, with product and warehouse names."""
    fold = fold_rows(spark, base)
    per_key = (fold.where(F.col("status") == vocab.REJECTED).groupBy("inventory_id")
               .agg(F.sum(F.col("quantity").cast("long")).alias("rejected_qty"),
                    F.count(F.lit(1)).alias("rejected_items")))
    # A distributed top-k first; the rank window then sees at most ``top`` rows.
    top_keys = (per_key.orderBy(F.desc("rejected_qty"), "inventory_id").limit(top)
                .withColumn("rank", F.row_number().over(
                    Window.orderBy(F.desc("rejected_qty"), "inventory_id"))))
    inv = stock_places(spark, base)
    products = (read_table(spark, base, "products", ["product_id", "product_name"],
                           with_position=True)
                .groupBy("product_id").agg(F.min_by("product_name", "file_pos").alias("product_name")))
    warehouses = (read_table(spark, base, "warehouses", ["warehouse_id", "warehouse_name"],
                             with_position=True)
                  .groupBy("warehouse_id")
                  .agg(F.min_by("warehouse_name", "file_pos").alias("warehouse_name")))
    out = (top_keys.join(inv, "inventory_id", "left")
           .select("rank", "inventory_id", "rejected_qty", "rejected_items",
                   "product_id", "warehouse_id")
           .join(products, "product_id", "left")
           .join(warehouses, "warehouse_id", "left"))
    return out.select(F.col("rank").cast("int"), "inventory_id", "rejected_qty",
                      "rejected_items", "product_name", "warehouse_name")


def stock_places(spark: SparkSession, base: str) -> DataFrame:
    """Product and warehouse of each stock key, from its first inventory row."""
    rows = read_table(spark, base, "inventory", ["inventory_id", "product_id", "warehouse_id"], with_position=True)
    return (rows.groupBy("inventory_id").agg(F.min_by(F.struct("product_id", "warehouse_id"), "file_pos").alias("_first"))
            .select("inventory_id", "_first.*"))


def shortfalls(folded: DataFrame) -> DataFrame:
    """``(inventory_id, extra_units)``: what each key's stock changes lacked to cover every item.

    If nothing is refused, the balance is a running sum from each stock change
    to the next. A part of these rows is summed up by its net change and its
    deepest point; such summaries are merged in order, so that a long stretch is
    shared by the tasks that hold it.
    """
    rows = contested.with_segments(folded).where("segment > 0")
    q = F.col("quantity").cast("long")
    taken = F.when(F.col("op") == fold.OP_RESERVE, q).when(F.col("op") == fold.OP_RELEASE, -q).otherwise(F.lit(0))
    part = [*contested.SEGMENT, "task"]
    so_far = Window.partitionBy(*part).orderBy(*ORDER[1:]).rowsBetween(Window.unboundedPreceding, 0)
    parts = (rows.withColumn("_taken", taken).withColumn("_sum", F.sum("_taken").over(so_far)).groupBy(*part).agg(
        F.sum("_taken").alias("net"), F.max(F.when(F.col("op") == fold.OP_RESERVE, F.col("_sum"))).alias("deepest"),
        F.max(F.when(F.col("op") <= fold.OP_SET_LAST, q)).alias("stock")))
    earlier = Window.partitionBy(*contested.SEGMENT).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    return (parts.withColumn("deepest", F.col("deepest") + F.coalesce(F.sum("net").over(earlier), F.lit(0)))
            .groupBy(*contested.SEGMENT).agg((F.max("deepest") - F.max("stock")).alias("lacking"))
            .groupBy("inventory_id").agg(F.max("lacking").alias("extra_units")))


def replenishment_plan(spark: SparkSession, base: str) -> DataFrame:
    """Stock keys that refused items, with the units that each stock change would have needed on top."""
    folded = fold_rows(spark, base)
    refused = folded.where(F.col("status") == vocab.REJECTED).groupBy("inventory_id").agg(
        F.count(F.lit(1)).alias("rejected_items"), F.min("event_ts").alias("first_short_at"))
    return (refused.join(shortfalls(folded), "inventory_id").join(stock_places(spark, base), "inventory_id", "left")
            .select("inventory_id", "product_id", "warehouse_id", "extra_units", "rejected_items", "first_short_at"))


#: Statuses of orders that did not go through, though the fold may have taken their stock.
FAILED_STATUSES = ("REJECTED", "PAYMENT_FAILED", "SHIPMENT_FAILED")


def position_parts(folded: DataFrame, statuses: DataFrame) -> DataFrame:
    """What made up each known balance since the key's last stock change.

    ``statuses`` holds ``(order_id, status)``. A key's rows are summed up per
    stretch between stock changes before the last stretch is picked, so a key
    with very many rows is never gathered.
    """
    rows = contested.with_segments(folded).where("segment > 0")
    units = F.col("quantity").cast("long")
    taken = (rows.where(F.col("status") == vocab.ACCEPTED).groupBy(*contested.SEGMENT, "order_id").agg(F.sum(units).alias("units"))
             .join(statuses.select("order_id", F.col("status").alias("reached")), "order_id", "left")
             .select(*contested.SEGMENT, F.when(F.col("reached") == "COMPLETED", "completed_qty")
                     .when(F.col("reached").isin(*FAILED_STATUSES), "failed_qty").otherwise("open_qty").alias("part"),
                     "units", F.lit(None).cast("timestamp").alias("at")))
    other = rows.where((F.col("kind") == 0) | (F.col("status") == vocab.RELEASED)).select(
        *contested.SEGMENT, F.when(F.col("kind") == 0, "set_qty").otherwise("released_qty").alias("part"),
        units.alias("units"), F.when(F.col("kind") == 0, F.col("event_ts")).alias("at"))
    parts = ["set_qty", "completed_qty", "failed_qty", "open_qty", "released_qty"]
    sums = taken.unionByName(other).groupBy(*contested.SEGMENT).agg(F.max("at").alias("set_at"), *[
        F.coalesce(F.sum(F.when(F.col("part") == part, F.col("units"))), F.lit(0)).alias(part) for part in parts])
    return (sums.groupBy("inventory_id").agg(F.max_by(F.struct("set_at", *parts), "segment").alias("_last"))
            .select("inventory_id", "_last.*"))


def stock_position(spark: SparkSession, base: str) -> DataFrame:
    """Each known balance explained: the last set quantity, what orders took since, and what came back."""
    parts = position_parts(fold_rows(spark, base), latest_status(read_table(spark, base, "outbox")))
    return parts.withColumn("balance", F.expr("set_qty - completed_qty - failed_qty - open_qty + released_qty"))


def rejected_item_alternatives(spark: SparkSession, base: str) -> DataFrame:
    """For each item refused for lack of stock, the warehouse that had most of the product just then.

    Only balances that cover the item count; the alternative is null if there
    is none. Nothing is reserved, so several items may name the same stock.
    """
    folded = fold_rows(spark, base)
    row = [*verdicts.RECORD, "item_pos"]
    refused = folded.where(F.col("status") == vocab.REJECTED).select(*ORDER, "order_id", "quantity")
    places = stock_places(spark, base)
    other = places.select("product_id", F.col("inventory_id").alias("alt_inventory_id"), F.col("warehouse_id").alias("alt_warehouse_id"))
    pairs = (places.join(other, "product_id").where(F.col("warehouse_id") != F.col("alt_warehouse_id"))
             .select("inventory_id", "alt_inventory_id", "alt_warehouse_id"))
    # a question stands among the other key's rows at the place of the refused item
    asked = refused.join(pairs, "inventory_id").select(
        F.col("alt_inventory_id").alias("inventory_id"), *ORDER[1:], F.lit(0).alias("answer"), "quantity", "alt_warehouse_id",
        F.lit(None).cast("long").alias("balance_after"))
    told = folded.select("inventory_id", *ORDER[1:], F.lit(1).alias("answer"), F.lit(None).cast("int").alias("quantity"),
                         F.lit(None).cast("string").alias("alt_warehouse_id"), "balance_after")
    found = running(asked.unionByName(told), "inventory_id", [*ORDER[1:], "answer"], latest={"balance": F.col("balance_after")})
    best = found.where("answer = 0 AND balance >= quantity").groupBy(*row).agg(
        F.min(F.struct(-F.col("balance"), "inventory_id", "alt_warehouse_id", "balance")).alias("_best"))
    return refused.join(best, row, "left").select(
        *row, "order_id", "inventory_id", "quantity", F.col("_best.inventory_id").alias("alt_inventory_id"),
        F.col("_best.alt_warehouse_id").alias("alt_warehouse_id"), F.col("_best.balance").alias("alt_balance"))
