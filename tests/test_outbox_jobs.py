"""Outbox, intake and log jobs recomputed in plain Python from the raw tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from stockroom.plans import intake, lifecycle
from stockroom.sources.tables import table_path


def rows(base, name):
    return pq.read_table(table_path(base, name)).to_pylist()


def loads(s):
    try:
        return json.loads(s)
    except (TypeError, ValueError):
        return None


def test_nest_order_payload(spark, sf0001):
    lines = {(r.order_id, r.item_pos): r for r in intake.order_intake_job(spark, sf0001).collect()}
    by_order = defaultdict(list)
    for (oid, pos), r in lines.items():
        by_order[oid].append(r)
    got = {r.order_id: r for r in intake.nest_order_payload(spark, sf0001).collect()}
    assert set(got) == set(by_order)
    for oid, ls in by_order.items():
        ls.sort(key=lambda r: r.item_pos)
        want = {"cust_id": ls[0].cust_id, "order_id": oid, "order_items": [
            {"inventory_id": r.inventory_id, "product_id": r.product_id,
             "warehouse_id": r.warehouse_id, "quantity": str(r.quantity),
             "price": f"{r.unit_price_exact:.4f}"} for r in ls]}
        assert got[oid].payload == json.dumps(want, separators=(",", ":"))
        assert got[oid].item_count == len(ls)


def test_payload_item_reconcile(spark, sf001):
    payloads = {}
    for r in sorted(rows(sf001, "outbox"), key=lambda r: (r["created_at"], r["event_id"])):
        p = loads(r["payload"])
        if r["event_type"] != "create-order" or not isinstance(p, dict) or \
                p.get("order_id") is None:
            continue
        items = p.get("order_items")
        if not isinstance(items, list):
            continue
        lines = []
        for x in items:
            q = x.get("quantity") if isinstance(x, dict) else None
            try:
                q = int(q) if isinstance(q, int) or (isinstance(q, str) and q.strip() == q
                                                     and q.lstrip("+-").isdigit()) else None
                price = Decimal(str(x.get("price"))).quantize(Decimal("0.01"), ROUND_HALF_UP)
            except Exception:
                q = None
            if q is None or isinstance(x.get("quantity"), bool):
                lines = None
                break
            lines.append((x.get("product_id"), x.get("warehouse_id"), q, price))
        if lines is not None:
            payloads.setdefault(str(p["order_id"]), sorted(lines, key=repr))
    table = defaultdict(list)
    for r in rows(sf001, "order_items"):
        table[r["order_id"]].append((r["product_id"], r["warehouse_id"], r["quantity"], r["price"]))
    got = {r.order_id: (r.payload_lines, r.table_lines, r.matched)
           for r in lifecycle.payload_item_reconcile(spark, sf001).collect()}
    want = {}
    for oid in set(payloads) | set(table):
        p, t = payloads.get(oid), table.get(oid)
        want[oid] = (None if p is None else len(p), len(t or []),
                     p is not None and t is not None and p == sorted(t, key=repr))
    assert got == want


def test_stage_message_check(spark, sf001):
    def valid(payload):
        p = loads(payload)
        if not isinstance(p, dict) or not str(payload).lstrip().startswith("{"):
            return False
        oid = p.get("order_id")
        if not isinstance(oid, str) or not oid:
            return False
        items = p.get("order_items")
        return isinstance(items, list) and all(
            isinstance(x, dict) and isinstance(x.get("inventory_id"), str)
            and isinstance(x.get("quantity"), int) and not isinstance(x.get("quantity"), bool)
            for x in items)
    want = {r["event_id"]: valid(r["payload"]) for r in rows(sf001, "outbox")
            if r["event_type"] != "create-order"}
    got = {r.event_id: r.valid for r in lifecycle.stage_message_check(spark, sf001).collect()}
    assert got == want


def _int_quantity(q):
    """A JSON integer, or text of an optional sign and digits, within INT range."""
    if isinstance(q, bool):
        return None
    if isinstance(q, str) and re.fullmatch(r"[+-]?[0-9]+", q):
        q = int(q)
    if isinstance(q, int) and -(2 ** 31) <= q < 2 ** 31:
        return q
    return None


def test_payment_and_following_stages(spark, sf001):
    want = {}
    for r in rows(sf001, "outbox"):
        p = loads(r["payload"])
        if r["event_type"] != "create-order" or not isinstance(p, dict) or \
                p.get("order_id") is None or not isinstance(p.get("order_items"), list):
            continue
        items = p["order_items"]
        if not all(isinstance(x, dict) and x.get("inventory_id") is not None
                   and _int_quantity(x.get("quantity")) is not None for x in items):
            continue
        last = {}
        for x in items:
            last[str(x["inventory_id"])] = _int_quantity(x["quantity"])
        text = json.dumps([{"inventory_id": k, "quantity": last[k]} for k in sorted(last)],
                          separators=(",", ":"))
        oid = str(p["order_id"])
        ok = oid[-1:].isdigit()
        want[oid] = ("PAYMENT_SUCCESSFULL" if ok else "PAYMENT_FAILED", text,
                     r["created_at"] + dt.timedelta(seconds=1))
    got = {r.order_id: (r.status, r.items, r.timestamp)
           for r in lifecycle.payment_stage(spark, sf001).collect()}
    assert got == want
    shipped = {r.order_id: r.timestamp for r in lifecycle.shipment_stage(spark, sf001).collect()}
    assert shipped == {k: v[2] + dt.timedelta(seconds=1) for k, v in want.items()
                       if v[0] == "PAYMENT_SUCCESSFULL"}
    done = {r.order_id: r.status for r in lifecycle.completion_stage(spark, sf001).collect()}
    assert set(done) == set(shipped) and set(done.values()) <= {"ORDER_COMPLETED"}


def test_order_value_quantiles(spark, sf001):
    values = []
    for r in rows(sf001, "outbox"):
        p = loads(r["payload"])
        if r["event_type"] != "create-order" or not isinstance(p, dict) or \
                p.get("order_id") is None or not isinstance(p.get("order_items"), list):
            continue
        total = Decimal(0)
        for x in p["order_items"]:
            q = _int_quantity(x.get("quantity")) if isinstance(x, dict) else None
            try:
                price = Decimal(str(x.get("price")))
            except Exception:
                price = None
            if q is None or price is None or not price.is_finite():
                total = None
                break
            total += q * price
        if total is not None:
            values.append(float(total))
    values.sort()
    n = len(values)
    got = {r.q: (r.value, r.orders) for r in lifecycle.order_value_quantiles(spark, sf001).collect()}
    for q, (value, count) in got.items():
        assert count == n
        rank = sum(1 for x in values if x <= value + 1e-9)
        assert abs(rank - q * n) <= 0.005 * n + 1


def test_outbox_append_is_idempotent_and_typed(spark, sf0001, scratch):
    ev = lifecycle.outbox_append(spark, sf0001)
    rows_ = ev.collect()
    assert len({(r.order_id, r.event_type) for r in rows_}) == len({r.event_id for r in rows_})
    for r in rows_:
        assert json.loads(r.metadata) == {"source": r.aggregate_type}
        payload = json.loads(r.payload)
        assert list(payload) == ["order_id", "order_items"] and payload["order_id"] == r.order_id
        if r.aggregate_type == "orders":
            assert r.aggregate_id == r.order_id
        else:
            assert r.aggregate_id != r.order_id
    target = f"{scratch}/outbox"
    assert lifecycle.append_events(ev, target) == len(rows_)
    assert lifecycle.append_events(ev, target) == 0


def test_stage_forward_sink(spark, sf0001):
    recs = lifecycle.stage_forward_sink(spark, sf0001).collect()
    assert recs
    for r in recs:
        v = json.loads(r.value)
        assert list(v) == ["order_id", "payload", "source", "timestamp", "status"]
        assert r.topic == {"PAYMENT_SUCCESSFULL": "request.shipments",
                           "SHIPMENT_SUCCESSFULL": "completed.orders"}[v["status"]]
        dt.datetime.strptime(v["timestamp"], "%Y-%m-%d %H:%M:%S.%f")


def refusal(value: bytes | None) -> tuple[str | None, str | None]:
    """Order id and reason of a record's refusal; no reason if all its lines can be applied."""
    if value is None:
        return None, "null_value"
    text = value.decode("utf-8", "replace")
    whole = loads(text)
    inner = whole.get("payload") if isinstance(whole, dict) else None
    payload = loads(inner) if isinstance(inner, str) else whole
    if not isinstance(payload, dict):
        return None, "bad_json"
    order, items = payload.get("order_id"), payload.get("order_items")
    if order is None or not isinstance(items, list) or any(not isinstance(i, dict) or i.get("inventory_id") is None for i in items):
        return order, "missing_field"

    def whole_number(q) -> bool:
        return type(q) in (int, str) and re.fullmatch(r"[+-]?[0-9]+", str(q)) is not None and -2**31 <= int(q) < 2**31
    return order, None if all(whole_number(i.get("quantity")) for i in items) else "bad_quantity"
