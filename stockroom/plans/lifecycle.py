"""Order lifecycle over the outbox: statuses, funnels, stage messages and their events.

The outbox is the source of truth: an order's status is derived from its
latest event rather than updated in place, so a rerun or a late event gives
the same answer. Payment and shipment events carry a fresh aggregate id, so
events are always correlated on the payload's order_id.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions import jsonx, vocab
from stockroom.functions.ids import ends_in_digit, uuid_of
from stockroom.functions.jsonx import compact
from stockroom.functions.times import micros_of_ntz, seconds_between, space_text
from stockroom.operators import outbox as ob
from stockroom.operators.verdicts import item_list_json
from stockroom.sources.tables import read_table
from stockroom.streaming.io import append_new

Outcome = Callable[[Column], Column]


def order_status_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every order with its status derived from the outbox (stored status if no event)."""
    orders = read_table(spark, base, "purchase_orders")
    latest = ob.latest_status(read_table(spark, base, "outbox"))
    result = orders.join(latest, "order_id", "left").select(
        "order_id", "cust_id", F.coalesce("status", "order_status").alias("status"),
        "last_event_at")
    if out is not None:
        result.write.mode("overwrite").parquet(out)
    return result


def _create_events(outbox: DataFrame) -> DataFrame:
    return ob.with_payload(outbox).where(
        (F.col("event_type") == "create-order") & F.col("order_id").isNotNull())


def order_funnel_daily(spark: SparkSession, base: str) -> DataFrame:
    """Orders per creation day and current status."""
    outbox = read_table(spark, base, "outbox")
    created = _create_events(outbox).groupBy("order_id").agg(
        F.to_date(F.min("created_at")).alias("day"))
    latest = ob.latest_status(outbox)
    return created.join(latest, "order_id").groupBy("day", "status").agg(
        F.count_distinct("order_id").alias("orders"))


def payment_success_rate_daily(spark: SparkSession, base: str) -> DataFrame:
    """Share of payment attempts that succeeded, per day.

    One attempt per (payload order_id, event type); a payload without a
    readable order_id is an attempt of its own.
    """
    ev = ob.with_payload(read_table(spark, base, "outbox")).where(
        F.col("event_type").isin("success-payment", "failed-payment"))
    own = F.when(F.col("order_id").isNull(), F.col("event_id"))
    attempts = ev.groupBy("order_id", own.alias("_own"), "event_type").agg(
        F.to_date(F.min("created_at")).alias("day"))
    ok = F.col("event_type") == "success-payment"
    agg = attempts.groupBy("day").agg(F.sum(ok.cast("long")).alias("succeeded"),
                                      F.sum((~ok).cast("long")).alias("failed"))
    return agg.withColumn("rate", F.col("succeeded") / (F.col("succeeded") + F.col("failed")))


def order_cycle_times(spark: SparkSession, base: str) -> DataFrame:
    """Seconds from creation to first payment, shipment and close, per order."""
    ev = ob.with_payload(read_table(spark, base, "outbox")).where(F.col("order_id").isNotNull())
    t = F.col("created_at")
    et = F.col("event_type")

    def first(cond: Column) -> Column:
        return F.min(F.when(cond, t))
    agg = ev.groupBy("order_id").agg(
        first(et == "create-order").alias("created_at"),
        first(et.isin("success-payment", "failed-payment")).alias("_paid"),
        first(et.isin("success-shipment", "failed-shipment")).alias("_shipped"),
        first(et.isin("completed-order", "reject-order")).alias("_closed"))
    c = micros_of_ntz(F.col("created_at"))
    return agg.where(F.col("created_at").isNotNull()).select(
        "order_id", "created_at",
        seconds_between(c, micros_of_ntz(F.col("_paid"))).alias("paid_s"),
        seconds_between(c, micros_of_ntz(F.col("_shipped"))).alias("shipped_s"),
        seconds_between(c, micros_of_ntz(F.col("_closed"))).alias("closed_s"))


def stuck_orders(spark: SparkSession, base: str,
                 as_of: dt.datetime = dt.datetime(2026, 6, 1),
                 min_age: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Orders created at least ``min_age`` before ``as_of`` that no other event names by then.

    A second create-order event counts as another event.
    """
    at = F.lit(as_of).cast("timestamp_ntz")
    cutoff = F.lit(as_of - min_age).cast("timestamp_ntz")
    ev = ob.with_payload(read_table(spark, base, "outbox")).where(F.col("order_id").isNotNull())
    is_create = F.col("event_type") == "create-order"
    agg = ev.groupBy("order_id").agg(
        F.min(F.when(is_create, F.col("created_at"))).alias("created_at"),
        F.bool_or(is_create & (F.col("created_at") <= cutoff)).alias("_old"),
        (F.count_if(F.col("created_at") <= at) > 1).alias("_moved"))
    stuck = agg.where(F.col("_old") & ~F.coalesce(F.col("_moved"), F.lit(False)))
    return stuck.select("order_id", "created_at", (
        (micros_of_ntz(at) - micros_of_ntz(F.col("created_at"))).cast("double")
        / F.lit(3_600_000_000.0)).alias("age_h"))


def event_domain_check(spark: SparkSession, base: str) -> DataFrame:
    """Each outbox event's domain from its type, and whether its aggregate type agrees."""
    o = read_table(spark, base, "outbox", ["event_id", "event_type", "aggregate_type"])
    domain = vocab.lookup(vocab.EVENT_DOMAIN, F.col("event_type"))
    return o.select("event_id", "event_type", "aggregate_type", domain.alias("domain"),
                    F.coalesce(domain == F.col("aggregate_type"), F.lit(False)).alias("ok"))


def _payload_lines(outbox: DataFrame) -> DataFrame:
    """Lines of each readable create-order payload: the earliest event per order."""
    ev = _create_events(outbox)
    items = ob.payload_items(F.col("_p"))

    def line(x: Column) -> Column:
        return F.struct(
            F.try_variant_get(x, "$.product_id", "string").alias("product_id"),
            F.try_variant_get(x, "$.warehouse_id", "string").alias("warehouse_id"),
            jsonx.int_value(F.try_variant_get(x, "$.quantity", "variant")).alias("quantity"),
            F.round(F.try_variant_get(x, "$.price", "decimal(20,6)"), 2).cast("decimal(10,2)")
            .alias("price"))
    ev = ev.withColumn("_lines", F.transform(items, line))
    readable = (items.isNotNull()
                & F.forall("_lines", lambda l: l["quantity"].isNotNull() & l["price"].isNotNull()))
    first = ev.where(readable).groupBy("order_id").agg(
        F.min_by("_lines", F.struct("created_at", "event_id")).alias("lines"))
    return first


def payload_item_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Create-order payload lines against the order items table, as multisets."""
    payload = _payload_lines(read_table(spark, base, "outbox")).select(
        "order_id", F.size("lines").alias("payload_lines"),
        F.array_sort("lines").alias("_pl"))
    items = read_table(spark, base, "order_items",
                       ["order_id", "product_id", "warehouse_id", "quantity", "price"])
    table = items.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("int").alias("table_lines"),
        F.array_sort(F.collect_list(F.struct("product_id", "warehouse_id", "quantity",
                                             "price"))).alias("_tl"))
    j = payload.join(table, "order_id", "full")
    matched = (F.col("_pl").isNotNull() & F.col("_tl").isNotNull()
               & F.coalesce(F.col("_pl") == F.col("_tl"), F.lit(False)))
    return j.select("order_id", "payload_lines",
                    F.coalesce("table_lines", F.lit(0)).alias("table_lines"),
                    matched.alias("matched"))


ORDER_VALUE_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def order_value_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of order value over readable create-order payloads."""
    ev = _create_events(read_table(spark, base, "outbox"))
    items = ob.payload_items(F.col("_p"))
    value = F.aggregate(
        F.transform(items, lambda x: (
            jsonx.int_value(F.try_variant_get(x, "$.quantity", "variant")).cast("decimal(10,0)")
            * F.try_variant_get(x, "$.price", "decimal(20,6)"))),
        F.lit(0).cast("decimal(38,6)"), lambda acc, v: acc + v)
    vals = ev.select(value.alias("v")).where(F.col("v").isNotNull())
    agg = vals.agg(F.percentile_approx(F.col("v").cast("double"), list(ORDER_VALUE_QUANTILES),
                                       accuracy).alias("_qs"),
                   F.count(F.lit(1)).alias("orders"))
    qs = F.array(*[F.struct(F.lit(q).alias("q"), F.element_at("_qs", i + 1).alias("value"))
                   for i, q in enumerate(ORDER_VALUE_QUANTILES)])
    return agg.select(F.inline(qs), "orders")


# ------------------------------------------------------------ stage messages

STAGE_COLUMNS = ["order_id", "source", "status", "items", "timestamp"]


def stand_in_verdicts(outbox: DataFrame) -> DataFrame:
    """Accepted-verdict stand-ins built from readable create-order events.

    ``items`` lists each distinct stock key with its quantity (last position
    wins), sorted by key; the verdict time is the event's created_at.
    """
    ev = _create_events(outbox).where(ob.readable_lines(F.col("_p")))
    return ev.select("order_id", item_list_json(ob.line_entries(F.col("_p"))).alias("items"),
                     F.col("created_at").alias("verdict_at"))


def _plus_one_second(ts: Column) -> Column:
    return F.timestamp_add("SECOND", F.lit(1), ts)


def payment_messages(verdicts: DataFrame, outcome: Outcome = ends_in_digit) -> DataFrame:
    status = F.when(outcome(F.col("order_id")), "PAYMENT_SUCCESSFULL").otherwise("PAYMENT_FAILED")
    return verdicts.select("order_id", F.lit("payments").alias("source"), status.alias("status"),
                           "items", _plus_one_second(F.col("verdict_at")).alias("timestamp"))


def shipment_messages(payments: DataFrame, outcome: Outcome = ends_in_digit) -> DataFrame:
    paid = payments.where(F.col("status") == "PAYMENT_SUCCESSFULL")
    status = F.when(outcome(F.col("order_id")), "SHIPMENT_SUCCESSFULL") \
        .otherwise("SHIPMENT_FAILED")
    return paid.select("order_id", F.lit("shipments").alias("source"), status.alias("status"),
                       "items", _plus_one_second(F.col("timestamp")).alias("timestamp"))


def completion_messages(shipments: DataFrame) -> DataFrame:
    shipped = shipments.where(F.col("status") == "SHIPMENT_SUCCESSFULL")
    return shipped.select("order_id", F.lit("orders").alias("source"),
                          F.lit("ORDER_COMPLETED").alias("status"), "items",
                          _plus_one_second(F.col("timestamp")).alias("timestamp"))


def payment_stage(spark: SparkSession, base: str) -> DataFrame:
    return payment_messages(stand_in_verdicts(read_table(spark, base, "outbox")))


def shipment_stage(spark: SparkSession, base: str) -> DataFrame:
    return shipment_messages(payment_stage(spark, base))


def completion_stage(spark: SparkSession, base: str) -> DataFrame:
    return completion_messages(shipment_stage(spark, base))


ITEM_ARRAY = "array<struct<inventory_id:string,quantity:int>>"


def stage_events(messages: DataFrame, cause: Sequence[str] = ()) -> DataFrame:
    """One outbox event per stage message, typed by its status.

    event_id is a UUID of (order_id, event_type), so a rerun gives the same
    rows; payment and shipment events get their own aggregate id, derived the
    same way, while order events use the order id. With ``cause``, columns that
    tell apart several messages of one order, ids depend on these too, and the
    events carry them.
    """
    same = [F.col(c).cast("string") for c in cause] + [F.col("order_id")]
    st = F.col("status")
    src = F.col("source")
    event_type = (F.when(src == "payments", F.when(st == "PAYMENT_SUCCESSFULL", "success-payment")
                         .otherwise("failed-payment"))
                  .when(src == "shipments", F.when(st == "SHIPMENT_SUCCESSFULL", "success-shipment")
                        .otherwise("failed-shipment"))
                  .when(st == "ORDER_COMPLETED", "completed-order")
                  .when(st == "ORDER_REJECTED", "reject-order"))
    df = messages.withColumn("event_type", event_type)
    agg_id = F.when(src == "orders", F.col("order_id")) \
        .otherwise(uuid_of(F.lit("aggregate"), *same, F.col("event_type")))
    payload = compact(F.struct("order_id", F.from_json("items", ITEM_ARRAY).alias("order_items")))
    return df.select(*cause, "order_id", "event_type", src.alias("aggregate_type"),
                     agg_id.alias("aggregate_id"), payload.alias("payload"),
                     compact(F.struct(src.alias("source"))).alias("metadata"),
                     F.col("timestamp").alias("created_at"),
                     uuid_of(*same, F.col("event_type")).alias("event_id"))


def append_events(events: DataFrame, outbox_path: str) -> int:
    """Append events whose event_id the outbox table at ``outbox_path`` lacks.

    Of several events with one id, one is appended. Returns the number of rows
    appended; a rerun appends nothing.
    """
    return append_new(events.dropDuplicates(["event_id"]), outbox_path, ["event_id"])


def outbox_append(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Outbox events of the payment, shipment and completion stages.

    With ``out``, appends those that the outbox table at ``out/outbox`` lacks.
    """
    pay = payment_stage(spark, base)
    ship = shipment_messages(pay)
    done = completion_messages(ship)
    events = stage_events(pay.unionByName(ship).unionByName(done))
    if out is not None:
        append_events(events, f"{out}/outbox")
    return events


def stage_forward_records(msgs: DataFrame, cause: Sequence[str] = ()) -> DataFrame:
    """Successful payments to ``request.shipments``, successful shipments to ``completed.orders``."""
    topic = (F.when(F.col("status") == "PAYMENT_SUCCESSFULL", vocab.SHIPMENT_REQUEST_TOPIC)
             .when(F.col("status") == "SHIPMENT_SUCCESSFULL", vocab.COMPLETED_TOPIC))
    value = compact(F.struct(
        "order_id",
        F.struct("order_id", F.from_json("items", ITEM_ARRAY).alias("order_items")).alias("payload"),
        "source", space_text(F.col("timestamp")).alias("timestamp"), "status"))
    return msgs.select(*cause, "order_id", topic.alias("topic"), value.alias("value")) \
        .where(F.col("topic").isNotNull())


def stage_forward_sink(spark: SparkSession, base: str) -> DataFrame:
    pay = payment_stage(spark, base)
    return stage_forward_records(pay.unionByName(shipment_messages(pay)))


def stage_message_check(spark: SparkSession, base: str) -> DataFrame:
    """Stage messages from follow-up outbox events, checked field by field."""
    o = read_table(spark, base, "outbox").where(
        F.col("event_type").isNull() | (F.col("event_type") != "create-order"))
    df = o.withColumn("_p", jsonx.parse(F.col("payload")))
    p = F.col("_p")
    oid = F.try_variant_get(p, "$.order_id", "variant")
    items = ob.payload_items(p)
    ts_text = F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    is_obj = p.isNotNull() & jsonx.is_object_text(F.col("payload"))
    good_id = (jsonx.vtype(oid) == "STRING") & (F.length(F.try_variant_get(p, "$.order_id", "string")) > 0)
    good_items = items.isNotNull() & F.forall(items, lambda x: (
        (jsonx.vtype(F.try_variant_get(x, "$.inventory_id", "variant")) == "STRING")
        & jsonx.vtype(F.try_variant_get(x, "$.quantity", "variant")).isin(*jsonx.INTEGRAL_TYPES)))
    good_ts = F.try_to_timestamp(ts_text).isNotNull()
    reason = (F.when(~is_obj, "payload is not a JSON object")
              .when(~F.coalesce(good_id, F.lit(False)), "order_id is not a non-empty string")
              .when(~F.coalesce(good_items, F.lit(False)),
                    "order_items is not a list of {inventory_id: string, quantity: integer}")
              .when(~F.coalesce(good_ts, F.lit(False)), "timestamp does not parse"))
    return df.select(
        "event_id", F.try_variant_get(p, "$.order_id", "string").alias("order_id"),
        F.col("aggregate_type").alias("source"), ob.event_status(F.col("event_type")).alias("status"),
        reason.isNull().alias("valid"), reason.alias("reason"))


# ---------------------------------------------------------------- result SQL
# DuckDB statements over the shop tables (registered as views by name) that
# state what the jobs above return; tests compare each job with its SQL.

_OUTBOX_EVENTS_SQL = """
    SELECT event_id, event_type, aggregate_type, created_at,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                THEN json_extract_string(payload, '$.order_id') END AS order_id,
           CASE event_type WHEN 'create-order' THEN 'CREATED' WHEN 'reject-order' THEN 'REJECTED'
                WHEN 'completed-order' THEN 'COMPLETED'
                WHEN 'success-payment' THEN 'PAYMENT_SUCCESSFULL'
                WHEN 'failed-payment' THEN 'PAYMENT_FAILED'
                WHEN 'success-shipment' THEN 'SHIPMENT_SUCCESSFULL'
                WHEN 'failed-shipment' THEN 'SHIPMENT_FAILED' END AS status,
           CASE event_type WHEN 'create-order' THEN 0 WHEN 'success-payment' THEN 1
                WHEN 'failed-payment' THEN 1 WHEN 'success-shipment' THEN 2
                WHEN 'failed-shipment' THEN 2 WHEN 'reject-order' THEN 3
                WHEN 'completed-order' THEN 4 END AS stage
    FROM outbox
"""

_LATEST_STATUS_SQL = f"""
    SELECT order_id, status, created_at AS last_event_at FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id
                                     ORDER BY created_at DESC, stage DESC, event_id DESC) AS rn
        FROM ({_OUTBOX_EVENTS_SQL}) WHERE order_id IS NOT NULL AND status IS NOT NULL)
    WHERE rn = 1
"""

ORDER_STATUS_SQL = f"""
SELECT o.order_id, o.cust_id, coalesce(l.status, o.order_status) AS status, l.last_event_at
FROM purchase_orders o LEFT JOIN ({_LATEST_STATUS_SQL}) l USING (order_id)
"""

ORDER_FUNNEL_DAILY_SQL = f"""
WITH created AS (
    SELECT order_id, CAST(min(created_at) AS DATE) AS day
    FROM ({_OUTBOX_EVENTS_SQL}) WHERE event_type = 'create-order' AND order_id IS NOT NULL
    GROUP BY order_id)
SELECT c.day, l.status, count(DISTINCT c.order_id) AS orders
FROM created c JOIN ({_LATEST_STATUS_SQL}) l USING (order_id)
GROUP BY c.day, l.status
"""

PAYMENT_SUCCESS_RATE_DAILY_SQL = f"""
WITH attempts AS (
    SELECT order_id, CASE WHEN order_id IS NULL THEN event_id END AS own, event_type,
           CAST(min(created_at) AS DATE) AS day
    FROM ({_OUTBOX_EVENTS_SQL})
    WHERE event_type IN ('success-payment', 'failed-payment')
    GROUP BY 1, 2, 3)
SELECT day, count(*) FILTER (WHERE event_type = 'success-payment') AS succeeded,
       count(*) FILTER (WHERE event_type = 'failed-payment') AS failed,
       count(*) FILTER (WHERE event_type = 'success-payment') / count(*) AS rate
FROM attempts GROUP BY day
"""

ORDER_CYCLE_TIMES_SQL = f"""
WITH g AS (
    SELECT order_id,
           min(created_at) FILTER (WHERE event_type = 'create-order') AS created_at,
           min(created_at) FILTER (WHERE event_type IN ('success-payment', 'failed-payment')) AS p,
           min(created_at) FILTER (WHERE event_type IN ('success-shipment', 'failed-shipment')) AS s,
           min(created_at) FILTER (WHERE event_type IN ('completed-order', 'reject-order')) AS c
    FROM ({_OUTBOX_EVENTS_SQL}) WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT order_id, created_at,
       (epoch_us(p) - epoch_us(created_at)) / 1e6 AS paid_s,
       (epoch_us(s) - epoch_us(created_at)) / 1e6 AS shipped_s,
       (epoch_us(c) - epoch_us(created_at)) / 1e6 AS closed_s
FROM g WHERE created_at IS NOT NULL
"""

STUCK_ORDERS_SQL = f"""
WITH ev AS (SELECT * FROM ({_OUTBOX_EVENTS_SQL}) WHERE order_id IS NOT NULL),
old AS (SELECT order_id FROM ev WHERE event_type = 'create-order'
        AND created_at <= TIMESTAMP '2026-06-01 00:00:00' - INTERVAL 24 HOUR),
moved AS (SELECT order_id FROM ev WHERE created_at <= TIMESTAMP '2026-06-01 00:00:00'
          GROUP BY order_id HAVING count(*) > 1),
first AS (SELECT order_id, min(created_at) AS created_at FROM ev
          WHERE event_type = 'create-order' GROUP BY order_id)
SELECT f.order_id, f.created_at,
       (epoch_us(TIMESTAMP '2026-06-01 00:00:00') - epoch_us(f.created_at)) / 3.6e9 AS age_h
FROM first f
WHERE f.order_id IN (SELECT order_id FROM old) AND f.order_id NOT IN (SELECT order_id FROM moved)
"""

EVENT_DOMAIN_CHECK_SQL = """
SELECT event_id, event_type, aggregate_type, domain, coalesce(domain = aggregate_type, false) AS ok
FROM (SELECT *, CASE WHEN event_type IN ('create-order', 'reject-order', 'completed-order')
                     THEN 'orders'
                     WHEN event_type IN ('success-payment', 'failed-payment') THEN 'payments'
                     WHEN event_type IN ('success-shipment', 'failed-shipment') THEN 'shipments'
                END AS domain FROM outbox)
"""
