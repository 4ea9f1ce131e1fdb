"""The fulfilment loop: verdicts run through payment, shipment, completion or
rejection, and failed payments return their stock for later orders.

Time is cut into slices (default one UTC day of event time). Within a slice
stock changes and create-order items are folded per stock key as the stock
fold does; each order record gets a verdict; a rejected order keeps what it
reserved; an accepted order whose payment fails returns every entry of its
item map at the start of the next slice, before any other row of that slice.

What an order would give back, and when, is known beforehand; whether it does
depends on its verdict, and so on the balances that earlier returns left.
:mod:`stockroom.operators.contested` decides this by blocks of time, and then one
ordinary fold with the returns that take place gives every outcome. Balances
are carried from slice to slice by the fold itself, and releases left after
the last slice are applied at its end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.ids import ends_in_digit
from stockroom.functions.times import instant_from_micros, micros_of_instant, utc_wall
from stockroom.operators import contested, decode, fold, verdicts
from stockroom.plans import lifecycle
from stockroom.plans.stock_reports import final_balances
from stockroom.plans.validation import feeds
from stockroom.session import materialize

LOOP_COLUMNS = ["src_topic", "src_partition", "src_offset", "order_id", "verdict",
                "final_status", "slice_start"]


def slice_start(ts: F.Column, length_us: int) -> F.Column:
    """Start of the slice holding ``ts``, slices aligned to the epoch in UTC."""
    us = micros_of_instant(ts)
    return instant_from_micros(us - F.pmod(us, F.lit(length_us)))


def _release_rows(creates: DataFrame, length_us: int, outcome) -> DataFrame:
    """What each complete order gives back if it is accepted and its payment fails.

    Every entry of its item map, first in the next slice, by order then key.
    """
    orders = creates.where(F.col("aggregate_type") == "orders").groupBy(*verdicts.RECORD).agg(
        F.first("order_id").alias("order_id"), F.first("event_ts").alias("event_ts"),
        F.first("total_items").alias("lines"), F.count(F.lit(1)).alias("rows"),
        F.collect_list(F.struct("inventory_id", "item_pos", "quantity")).alias("entries"))
    failed = orders.where((F.col("rows") == F.col("lines")) & ~F.coalesce(outcome(F.col("order_id")), F.lit(False)))
    due = instant_from_micros(micros_of_instant(slice_start(F.col("event_ts"), length_us)) + F.lit(length_us))
    return failed.select(F.struct(*verdicts.RECORD).alias("record"), "order_id", due.alias("event_ts"),
                         F.explode(verdicts.last_per_key(F.col("entries"))).alias("_e")).select(
        "_e.inventory_id", F.lit(contested.RETURN_KIND).alias("kind"), F.col("order_id").alias("topic"),
        F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), F.lit(0).alias("item_pos"),
        "event_ts", F.lit("failed-payment").alias("event_type"), "order_id", "_e.quantity",
        F.lit(fold.OP_RELEASE).alias("op"), F.lit(None).cast("string").alias("aggregate_type"),
        F.lit(None).cast("int").alias("total_items"), "record", F.lit(False).alias("decides"))


def run_fulfilment_loop(stock: DataFrame, items: DataFrame,
                        slice_length: dt.timedelta = dt.timedelta(days=1),
                        outcome=ends_in_digit) -> tuple[DataFrame, DataFrame, int]:
    """(decided orders, final fold rows, rounds) for stock rows and item events.

    Only create-order items take part: recorded follow-up events are ignored,
    because the loop generates its own.
    """
    length_us = int(slice_length.total_seconds() * 1_000_000)
    creates = materialize(items.where(F.col("event_type") == "create-order"))
    # the last item of an order never rejects it
    rejects = F.coalesce((F.col("aggregate_type") == "orders") & (F.col("item_pos") < F.col("total_items") - 1), F.lit(False))
    rows = materialize(fold.fold_input(stock, creates).withColumn("record", F.struct(*verdicts.RECORD))
                       .withColumn("decides", (F.col("kind") == 1) & rejects)
                       .unionByName(_release_rows(creates, length_us, outcome)))
    accepted, rounds = contested.settle(rows, whole=False)
    kept = rows.join(accepted.where("NOT accepted").withColumn("kind", F.lit(contested.RETURN_KIND)),
                     ["record", "kind"], "left_anti")
    folded = fold.stock_fold_rows(kept.drop("record", "decides"))
    decided = (verdicts.order_groups(folded)
               .withColumn("slice_start", slice_start(F.col("event_ts"), length_us))
               .withColumn("final_status", F.when(F.col("status") == "REJECTED", "REJECTED")
                           .when(outcome(F.col("order_id")), "COMPLETED").otherwise("PAYMENT_FAILED")))
    return decided, folded, rounds


def generated_events(decided: DataFrame) -> DataFrame:
    """The outbox events the loop generates for its decided orders."""
    at = utc_wall(F.col("event_ts"))
    items = verdicts.item_list_json(F.col("entries"))
    base = decided.select("order_id", items.alias("items"), at.alias("at"), "final_status")

    def msg(source: str, status, offset_s: int, cond) -> DataFrame:
        return base.where(cond).select(
            "order_id", F.lit(source).alias("source"), F.lit(status).alias("status")
            if isinstance(status, str) else status.alias("status"), "items",
            F.timestamp_add("SECOND", F.lit(offset_s), F.col("at")).alias("timestamp"))
    fs = F.col("final_status")
    msgs = (msg("orders", "ORDER_REJECTED", 0, fs == "REJECTED")
            .unionByName(msg("payments", F.when(fs == "PAYMENT_FAILED", "PAYMENT_FAILED")
                             .otherwise("PAYMENT_SUCCESSFULL"), 1, fs != "REJECTED"))
            .unionByName(msg("shipments", "SHIPMENT_SUCCESSFULL", 2, fs == "COMPLETED"))
            .unionByName(msg("orders", "ORDER_COMPLETED", 3, fs == "COMPLETED")))
    return lifecycle.stage_events(msgs)


def fulfilment_loop(spark: SparkSession, base: str,
                    slice_length: dt.timedelta = dt.timedelta(days=1),
                    out: str | None = None) -> DataFrame:
    """One row per create-order record with its verdict, final status and slice.

    With ``out``, appends the generated events to ``out/outbox`` (skipping
    events already there) and writes the final balances to ``out/balances``.
    """
    ev, inv = feeds(spark, base)
    decided, folded, _ = run_fulfilment_loop(decode.stock_changes(inv), decode.item_events(ev),
                                             slice_length)
    if out is not None:
        lifecycle.append_events(generated_events(decided), f"{out}/outbox")
        final_balances(folded).write.mode("overwrite").parquet(f"{out}/balances")
    return decided.select(F.col("topic").alias("src_topic"),
                          F.col("partition").alias("src_partition"),
                          F.col("offset").alias("src_offset"), "order_id",
                          F.col("status").alias("verdict"), "final_status", "slice_start")
