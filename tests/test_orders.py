"""Orders from the topics, refunds, stock positions and repaired deliveries, recomputed in plain Python."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from stockroom.operators import decode
from stockroom.operators.outbox import latest_status
from stockroom.plans import orders, repair, stock_reports, validation
from stockroom.sources.tables import read_table

SIZES = pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
EVENTS = {"create-order": 0, "failed-payment": 1, "success-payment": 2, "failed-shipment": 3, "success-shipment": 4,
          "reject-order": 5, "completed-order": 6}


def price(line: dict) -> Decimal | None:
    """Half up to cents; JSON numbers are read as Decimal or int."""
    value = line.get("price")
    if isinstance(value, bool) or not re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", str(value), re.ASCII):
        return None
    return Decimal(str(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def readable(spark, base):
    """Records that give item rows, in feed order, with their payload as Python values."""
    parsed = decode.parse_event_payloads(decode.decode_event_records(read_table(spark, base, "event_feed")))
    found = parsed.where("reason IS NULL").select("event_ts", *decode.POSITION, "event_type", "order_id", "payload").collect()
    return [(r, json.loads(r.payload, parse_float=Decimal)) for r in sorted(found, key=lambda r: tuple(r[:4]))]


@SIZES
def test_order_lines_and_statuses(spark, data_dir, size, scratch):
    base = f"{data_dir}/{size}"
    first, reached = {}, defaultdict(lambda: -1)
    for r, payload in readable(spark, base):
        reached[r.order_id] = max(reached[r.order_id], EVENTS.get(r.event_type, -1))
        if r.event_type == "create-order":
            first.setdefault(r.order_id, (r.event_ts, payload))
    want = {(order, i): (payload.get("cust_id"), line["inventory_id"], line.get("product_id"), line.get("warehouse_id"),
                         int(line["quantity"]), price(line), orders.PROGRESS[reached[order]], at)
            for order, (at, payload) in first.items() for i, line in enumerate(payload["order_items"])}
    rows = orders.order_read_model(spark, base, out=scratch).collect()
    assert len(rows) == len(want) > 0
    assert {(r.order_id, r.item_pos): tuple(r)[2:] for r in rows} == want
    assert {r.order_id for r in spark.read.parquet(f"{scratch}/orders").collect()} == set(first)
    assert spark.read.parquet(f"{scratch}/order_lines").count() == len(want)


def test_prices_of_any_form(spark):
    forms = ["12.345", '"12.345"', "1e2", '"7"', "true", "null", '"12 "', "99999999999", "-0.005", "{}"]
    got = spark.createDataFrame([(f'{{"order_items": [{{"price": {p}}}]}}',) for p in forms], "payload string").select(
        orders._payload_lines(F.col("payload"))[0]["price"]).collect()
    assert [r[0] and str(r[0]) for r in got] == ["12.35", "12.35", "100.00", "7.00", None, None, None, None, "-0.01", None]


@SIZES
def test_refunds(spark, data_dir, size):
    base = f"{data_dir}/{size}"
    records = readable(spark, base)
    payloads = {tuple(r[1:4]): p for r, p in records}
    paid = {r.order_id for r, _ in records if r.event_type == "success-payment"}
    items = defaultdict(list)
    for r in validation.fold_rows(spark, base).where("event_type = 'create-order' AND aggregate_type = 'orders'").collect():
        items[r.event_ts, r.topic, r.partition, r.offset].append(r)
    want, seen = {}, set()
    for key, rows in sorted(items.items()):
        order = rows[0].order_id
        if len(rows) != rows[0].total_items or order in seen:
            continue
        seen.add(order)
        short = [r for r in rows if r.status in ("REJECTED", "INVALID")]
        refused = any(r.status == "REJECTED" and r.item_pos < len(rows) - 1 for r in rows)
        if short and not refused and order in paid:
            lines = payloads[key[1:]]["order_items"]
            want[order] = (len(short), sum(r.quantity for r in short),
                           sum((r.quantity * (price(lines[r.item_pos]) or 0) for r in short), Decimal(0)))
    got = orders.oversold_order_refunds(spark, base).collect()
    assert len(got) == len(want) and (want or size != "sf0.01")
    assert {r.order_id: tuple(r)[1:] for r in got} == want


@SIZES
def test_stock_positions(spark, data_dir, size):
    base = f"{data_dir}/{size}"
    status = {r.order_id: r.status for r in latest_status(read_table(spark, base, "outbox")).collect()}
    rows = validation.fold_rows(spark, base).collect()
    want = {}
    for r in sorted(rows, key=lambda r: (r.inventory_id, r.event_ts, r.kind, r.topic, r.partition, r.offset, r.item_pos)):
        if r.kind == 0:
            want[r.inventory_id] = [r.event_ts, r.quantity, 0, 0, 0, 0]
        elif r.inventory_id in want and r.status in ("ACCEPTED", "RELEASED"):
            reached = status.get(r.order_id)
            at = 5 if r.status == "RELEASED" else 2 if reached == "COMPLETED" else \
                3 if reached in ("REJECTED", "PAYMENT_FAILED", "SHIPMENT_FAILED") else 4
            want[r.inventory_id][at] += r.quantity
    got = {r.inventory_id: r for r in stock_reports.stock_position(spark, base).collect()}
    assert {k: list(r)[1:7] for k, r in got.items()} == want
    assert {k: r.balance for k, r in got.items()} == {
        r.inventory_id: r.balance for r in stock_reports.final_stock_balances(spark, base).collect()}


@SIZES
def test_repaired_deliveries(spark, data_dir, size):
    base = f"{data_dir}/{size}"
    outbox, feed = (read_table(spark, base, name) for name in ("outbox", "event_feed"))
    sent = defaultdict(list)
    for r in outbox.collect():
        sent[r.aggregate_type and r.aggregate_type + ".events", r.aggregate_id, r.event_type].append(r)
    there, useless = set(), set()
    for r in decode.decode_event_records(feed).collect():
        slot = (r.topic, r.key_text, r.event_type)
        hits = {x.payload for x in sent[slot]} & ({r.value_text} | ({r.payload} - {None}))
        there |= {(slot, payload) for payload in hits}
        useless |= set() if hits else {slot}
    want = sorted((r.event_id or "", "damaged" if slot in useless else "missing") for slot, rows in sent.items() for r in rows
                  if (slot, r.payload) not in there)
    lost = repair.undelivered(outbox, feed)
    assert sorted((r.event_id or "", r.cause) for r in lost.collect()) == want and want
    again = lost.select("topic", F.lit(99).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                        F.current_timestamp().alias("timestamp"), "key", "value", "headers")
    assert repair.undelivered(outbox, feed.unionByName(again, allowMissingColumns=True)).count() == 0


def test_repairs_are_published(spark, sf0001, scratch):
    records = repair.damaged_delivery_repair(spark, sf0001, out=scratch)
    assert records.columns == ["event_id", "cause", "topic", "key", "value", "headers"]
    assert spark.read.parquet(scratch).count() == records.count() > 0
