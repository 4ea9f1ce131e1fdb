"""Order intake: price requested lines, build orders, items and create-order events.

Requested lines replace the random draws of an order generator: each line
names a stock key, a quantity and a discount. Valid lines of valid orders are
priced exactly (list price times one minus the discount), stored rounded to
cents, and nested into one create-order payload per order with the
unrounded four-decimal price as text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.functions.ids import uuid_of
from stockroom.functions.jsonx import compact
from stockroom.functions.prices import discounted_exact, four_decimal_text, round_cents
from stockroom.functions.times import instant_of_utc_wall
from stockroom.operators import fold
from stockroom.plans.lifecycle import append_events
from stockroom.sources.tables import read_table
from stockroom.streaming.io import append_new

LINE_KEY = ["order_id", "item_pos"]


def _requests(spark: SparkSession, base: str) -> DataFrame:
    """Requested lines, exact repeats counted once."""
    return read_table(spark, base, "order_requests").dropDuplicates()


def _stock_prices(spark: SparkSession, base: str) -> DataFrame:
    inv = read_table(spark, base, "inventory", ["inventory_id", "product_id", "warehouse_id"])
    prices = read_table(spark, base, "products", ["product_id", "price"])
    return inv.join(prices, "product_id").select(
        "inventory_id", "product_id", "warehouse_id", F.col("price").alias("list_price"))


def discounted_price(spark: SparkSession, base: str) -> DataFrame:
    """Exact and rounded unit price of each requested line with a known product and discount."""
    lines = _requests(spark, base).where(F.col("discount_pct").isNotNull())
    j = lines.join(_stock_prices(spark, base), "inventory_id")
    exact = discounted_exact(F.col("list_price"), F.col("discount_pct"))
    return j.select("order_id", "item_pos", "list_price", "discount_pct", exact.alias("exact"),
                    round_cents(exact).alias("rounded"), four_decimal_text(exact).alias("exact_text"))


INTAKE_COLUMNS = ["order_id", "item_pos", "cust_id", "inventory_id", "product_id", "warehouse_id",
                  "quantity", "discount_pct", "list_price", "unit_price_exact", "price", "created_at"]


def checked_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every requested line with its price and ``reason`` (null for lines of accepted orders).

    A line is valid with quantity > 0, a discount of 5 to 19 and a stock key
    whose product exists. An order is accepted when its customer exists and
    all its lines are valid; otherwise every line of it is refused.
    """
    lines = _requests(spark, base)
    stock = _stock_prices(spark, base)
    shoppers = read_table(spark, base, "shoppers", ["cust_id"]).dropDuplicates() \
        .withColumn("_known_cust", F.lit(True))
    j = lines.join(stock, "inventory_id", "left").join(shoppers, "cust_id", "left")
    line_reason = (F.when(~F.coalesce(F.col("quantity") > 0, F.lit(False)), "bad_quantity")
                   .when(~F.coalesce(F.col("discount_pct").between(5, 19), F.lit(False)),
                         "bad_discount")
                   .when(F.col("list_price").isNull(), "unknown_stock")
                   .when(F.col("_known_cust").isNull(), "unknown_customer"))
    per_order = Window.partitionBy("order_id")
    j = j.withColumn("_line_reason", line_reason).withColumn(
        "_order_ok", F.bool_and(F.col("_line_reason").isNull()).over(per_order)).withColumn(
        "created_at", F.min("event_ts").over(per_order))
    reason = F.coalesce(F.col("_line_reason"),
                        F.when(~F.col("_order_ok"), F.lit("order_refused")))
    exact = discounted_exact(F.col("list_price"), F.col("discount_pct"))
    return j.select(*[c for c in lines.columns], "product_id", "warehouse_id", "list_price",
                    exact.alias("unit_price_exact"), round_cents(exact).alias("price"),
                    "created_at", reason.alias("reason"))


def accepted_lines(spark: SparkSession, base: str) -> DataFrame:
    return checked_lines(spark, base).where(F.col("reason").isNull()).select(*INTAKE_COLUMNS)


def nested_payloads(lines: DataFrame) -> DataFrame:
    """One create-order payload per order: lines by item_pos, quantity and exact price as text."""
    entry = F.struct("item_pos", "inventory_id", "product_id", "warehouse_id",
                     F.col("quantity").cast("string").alias("quantity"),
                     F.col("unit_price_exact").cast("string").alias("price"))
    g = lines.groupBy("order_id").agg(F.first("cust_id").alias("cust_id"),
                                      F.min("created_at").alias("created_at"),
                                      F.array_sort(F.collect_list(entry)).alias("_lines"))
    items = F.transform("_lines", lambda x: F.struct(
        x["inventory_id"].alias("inventory_id"), x["product_id"].alias("product_id"),
        x["warehouse_id"].alias("warehouse_id"), x["quantity"].alias("quantity"),
        x["price"].alias("price")))
    payload = compact(F.struct("cust_id", "order_id", items.alias("order_items")))
    return g.select("order_id", "cust_id", F.size("_lines").cast("int").alias("item_count"),
                    payload.alias("payload"), "created_at")


def nest_order_payload(spark: SparkSession, base: str) -> DataFrame:
    return nested_payloads(accepted_lines(spark, base)).drop("created_at")


CREATE_METADATA = '{"source":"order-api","service":"create-order","event_version":"1.0"}'


def order_intake_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Priced lines of accepted orders.

    With ``out``, also appends CREATED orders, order items with two-decimal
    prices, one create-order outbox event per order and the refused lines
    with their reason. Ids are UUIDs of natural keys and only rows with new
    ids are appended, so a rerun adds nothing and other orders stay.
    """
    checked = checked_lines(spark, base)
    lines = checked.where(F.col("reason").isNull()).select(*INTAKE_COLUMNS)
    if out is not None:
        payloads = nested_payloads(lines)
        append_new(payloads.select("order_id", "cust_id", F.lit("CREATED").alias("order_status"), "created_at"),
                   f"{out}/purchase_orders", ["order_id"])
        append_new(lines.select(uuid_of(F.col("order_id"), F.col("item_pos")).alias("order_item_id"),
                                "order_id", "product_id", "warehouse_id", "quantity", "price"),
                   f"{out}/order_items", ["order_item_id"])
        append_events(payloads.select(
            uuid_of(F.col("order_id"), F.lit("create-order")).alias("event_id"),
            F.lit("orders").alias("aggregate_type"), F.col("order_id").alias("aggregate_id"),
            F.lit("create-order").alias("event_type"), "payload",
            F.lit(CREATE_METADATA).alias("metadata"), "created_at"), f"{out}/outbox")
        append_new(checked.where(F.col("reason").isNotNull()).select(*LINE_KEY, "reason"),
                   f"{out}/refused_lines", [*LINE_KEY, "reason"])
    return lines


def request_availability_check(spark: SparkSession, base: str) -> DataFrame:
    """Would current stock accept the newly requested orders?

    Final balances from the stock fold become the starting stock; the
    accepted requested lines are applied as reservations per stock key in
    order of (event_ts, order_id, item_pos), with the same fold.
    """
    from stockroom.plans.stock_reports import final_balances
    from stockroom.plans.validation import fold_rows

    start = final_balances(fold_rows(spark, base)).select(
        "inventory_id", F.lit(0).alias("kind"), F.lit("").alias("topic"),
        F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
        F.lit(0).alias("item_pos"),
        F.lit(dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).cast("timestamp").alias("event_ts"),
        F.lit(None).cast("string").alias("event_type"), F.lit(None).cast("string").alias("order_id"),
        F.col("balance").alias("quantity"), F.lit(fold.OP_SET).alias("op"),
        F.lit(None).cast("string").alias("aggregate_type"), F.lit(None).cast("int").alias("total_items"))
    lines = checked_lines(spark, base).where(F.col("reason").isNull()).select(
        "inventory_id", F.lit(1).alias("kind"), F.col("order_id").alias("topic"),
        F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"), "item_pos",
        instant_of_utc_wall(F.col("event_ts")).alias("event_ts"),
        F.lit("create-order").alias("event_type"), "order_id", "quantity",
        F.lit(fold.OP_RESERVE).alias("op"), F.lit("orders").alias("aggregate_type"),
        F.lit(None).cast("int").alias("total_items"))
    folded = fold.stock_fold_rows(start.unionByName(lines))
    items = folded.where(F.col("kind") == 1)
    g = items.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("int").alias("lines"),
        F.sum((F.col("status") == "REJECTED").cast("int")).cast("int").alias("short_lines"),
        F.max("item_pos").alias("_last"),
        F.collect_list(F.struct("item_pos", "status")).alias("_s"))
    compat_rej = F.exists("_s", lambda x: (x["status"] == "REJECTED") & (x["item_pos"] < F.col("_last")))
    strict_rej = F.exists("_s", lambda x: x["status"].isin("REJECTED", "INVALID"))
    return g.select("order_id", "lines", "short_lines",
                    F.when(compat_rej, "REJECTED").otherwise("ACCEPTED").alias("compat_status"),
                    F.when(strict_rej, "REJECTED").otherwise("ACCEPTED").alias("strict_status"))



# ---------------------------------------------------------------- result SQL
# DuckDB statements over the shop tables (registered as views by name) that
# state what the jobs above return; tests compare each job with its SQL.

DISCOUNTED_PRICE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_requests),
p AS (SELECT l.order_id, l.item_pos, pr.price AS list_price, l.discount_pct,
             CAST(pr.price * (100 - l.discount_pct) * 0.01 AS DECIMAL(12, 4)) AS exact
      FROM l JOIN inventory i USING (inventory_id) JOIN products pr USING (product_id)
      WHERE l.discount_pct IS NOT NULL)
SELECT order_id, item_pos, list_price, discount_pct, exact,
       CAST(round(exact, 2) AS DECIMAL(10, 2)) AS rounded, CAST(exact AS VARCHAR) AS exact_text
FROM p
"""

ORDER_INTAKE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_requests),
s AS (SELECT i.inventory_id, i.product_id, i.warehouse_id, p.price AS list_price
      FROM inventory i JOIN products p USING (product_id)),
j AS (SELECT l.*, s.product_id, s.warehouse_id, s.list_price,
             coalesce(l.quantity > 0 AND l.discount_pct BETWEEN 5 AND 19
                      AND s.list_price IS NOT NULL
                      AND l.cust_id IN (SELECT cust_id FROM shoppers WHERE cust_id IS NOT NULL),
                      false) AS ok
      FROM l LEFT JOIN s USING (inventory_id)),
o AS (SELECT order_id, bool_and(ok) AS order_ok, min(event_ts) AS created_at
      FROM j GROUP BY order_id)
SELECT j.order_id, j.item_pos, j.cust_id, j.inventory_id, j.product_id, j.warehouse_id,
       j.quantity, j.discount_pct, j.list_price,
       CAST(j.list_price * (100 - j.discount_pct) * 0.01 AS DECIMAL(12, 4)) AS unit_price_exact,
       CAST(round(CAST(j.list_price * (100 - j.discount_pct) * 0.01 AS DECIMAL(12, 4)), 2)
            AS DECIMAL(10, 2)) AS price,
       o.created_at
FROM j JOIN o USING (order_id) WHERE o.order_ok
"""
