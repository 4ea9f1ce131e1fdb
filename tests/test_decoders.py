"""Feed decoders against a plain-Python decoder written from the rules."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

from stockroom.plans import validation
from stockroom.sources.tables import table_path

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
INT_TEXT = re.compile(r"[+-]?[0-9]+")


def text(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def header(headers, name):
    hits = [h for h in (headers or []) if h["key"] == name]
    return text(hits[-1]["value"]) if hits else None


def loads(s):
    try:
        return True, json.loads(s)
    except (ValueError, TypeError):
        return False, None


def as_string(v):
    if v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def as_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if INT_MIN <= v <= INT_MAX else None
    if isinstance(v, str) and INT_TEXT.fullmatch(v):
        n = int(v)
        return n if INT_MIN <= n <= INT_MAX else None
    return None


def decode_event(rec):
    value = text(rec["value"])
    ok, v = loads(value) if value is not None else (False, None)
    if not ok:
        payload = None
    elif isinstance(v, dict) and isinstance(v.get("payload"), str):
        payload = v["payload"]
    else:
        payload = value
    return value, payload


def explode(rec):
    value, payload = decode_event(rec)
    if value is None:
        return "null_value", []
    ok, p = loads(payload) if payload is not None else (False, None)
    if not ok or not isinstance(p, dict):
        return "bad_json", []
    order_id = as_string(p.get("order_id"))
    items = p.get("order_items")
    if order_id is None or not isinstance(items, list) or any(
            not isinstance(x, dict) or as_string(x.get("inventory_id")) is None for x in items):
        return "missing_field", []
    if any(as_int(x.get("quantity")) is None for x in items):
        return "bad_quantity", []
    return None, [(i, order_id, as_string(x["inventory_id"]), as_int(x["quantity"]), len(items))
                  for i, x in enumerate(items)]


def decode_inventory(rec):
    value = text(rec["value"])
    if value is None:
        return "null_value", None
    ok, v = loads(value)
    if not ok or not isinstance(v, dict):
        return "bad_json", None
    after = v.get("after")
    if after is None:
        return "deleted", None
    inv = as_string(after.get("inventory_id")) if isinstance(after, dict) else None
    if inv is None:
        return "missing_field", None
    qty = as_int(after.get("quantity"))
    if qty is None:
        return "bad_quantity", None
    us = after.get("updated_at")
    upd = None
    if isinstance(us, int) and not isinstance(us, bool):
        upd = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)
    src = v.get("source")
    snap = as_string(src.get("snapshot")) if isinstance(src, dict) else None
    return None, (inv, qty, upd, snap, as_string(v.get("op")))


def records(base, name):
    return pq.read_table(table_path(base, name)).to_pylist()


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_decode_event_records(spark, request, where):
    base = request.getfixturevalue(where)
    want = {}
    for r in records(base, "event_feed"):
        value, payload = decode_event(r)
        want[(r["topic"], r["partition"], r["offset"])] = (
            header(r["headers"], "event_type"), header(r["headers"], "aggregate_type"),
            value, payload, payload is not None)
    got = {(r.topic, r.partition, r.offset): (r.event_type, r.aggregate_type, r.value_text,
                                              r.payload, r.decode_ok)
           for r in validation.decode_event_records(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_explode_and_quarantine(spark, request, where):
    base = request.getfixturevalue(where)
    want_items, want_bad = set(), {}
    for r in records(base, "event_feed"):
        reason, items = explode(r)
        pos = (r["topic"], r["partition"], r["offset"])
        if reason:
            want_bad[pos] = reason
        for i, oid, inv, q, n in items:
            want_items.add((*pos, i, oid, inv, q, n, header(r["headers"], "event_type")))
    got_items = {(r.topic, r.partition, r.offset, r.item_pos, r.order_id, r.inventory_id,
                  r.quantity, r.total_items, r.event_type)
                 for r in validation.explode_order_items(spark, base).collect()}
    assert got_items == want_items
    got_bad = {(r.topic, r.partition, r.offset): r.reason
               for r in validation.event_quarantine(spark, base).where("feed = 'events'")
               .collect()}
    assert got_bad == want_bad


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_decode_inventory_changes(spark, request, where):
    base = request.getfixturevalue(where)
    want, want_bad = {}, {}
    for r in records(base, "inventory_feed"):
        reason, row = decode_inventory(r)
        pos = (r["topic"], r["partition"], r["offset"])
        if reason:
            want_bad[pos] = reason
        else:
            want[pos] = row
    got = {(r.topic, r.partition, r.offset): (r.inventory_id, r.quantity, r.updated_at,
                                              r.snapshot, r.op)
           for r in validation.decode_inventory_changes(spark, base).collect()}
    assert got == want
    got_bad = {(r.topic, r.partition, r.offset): r.reason
               for r in validation.event_quarantine(spark, base).where("feed = 'inventory'")
               .collect()}
    assert got_bad == want_bad
