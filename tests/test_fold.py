"""The stock fold against golden cases and a brute-force replay."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from stockroom.operators import decode, fold
from stockroom.operators.fold import (OP_OTHER, OP_RELEASE, OP_RESERVE, OP_SET, OP_SET_LAST,
                                      step)
from stockroom.plans import validation
from stockroom.session import materialize

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = ("inventory_id string, kind int, topic string, partition int, offset long, "
          "item_pos int, event_ts timestamp, event_type string, order_id string, "
          "quantity int, op int, aggregate_type string, total_items int")
OPS = {"set": (0, None, OP_SET), "set-last": (0, None, OP_SET_LAST),
       "create-order": (1, "create-order", OP_RESERVE),
       "failed-payment": (1, "failed-payment", OP_RELEASE),
       "failed-shipment": (1, "failed-shipment", OP_RELEASE),
       "success-payment": (1, "success-payment", OP_OTHER),
       "success-shipment": (1, "success-shipment", OP_OTHER),
       "null": (1, None, OP_OTHER)}


def rows_for(key, events):
    out = []
    for i, (name, q) in enumerate(events):
        kind, et, op = OPS[name]
        out.append((key, kind, "t", 0, i, 0, T0 + dt.timedelta(seconds=i), et, f"o{i}", q, op,
                    "orders", 1))
    return out


CASES = {
    "exact fit": ([("set", 10), ("create-order", 10)], ["STATE_UPDATED", "ACCEPTED"], 0),
    "not a running sum": ([("set", 10), ("create-order", 7), ("create-order", 5),
                           ("create-order", 3)],
                          ["STATE_UPDATED", "ACCEPTED", "REJECTED", "ACCEPTED"], 0),
    "no stock": ([("set", 0), ("create-order", 1)], ["STATE_UPDATED", "REJECTED"], 0),
    "unknown key": ([("create-order", 1), ("failed-payment", 1)], ["INVALID", "INVALID"], None),
    "release": ([("set", 10), ("create-order", 4), ("failed-payment", 4)],
                ["STATE_UPDATED", "ACCEPTED", "RELEASED"], 10),
    "unreserved release": ([("set", 10), ("failed-shipment", 4)],
                           ["STATE_UPDATED", "RELEASED"], 14),
    "overwrite": ([("set", 10), ("create-order", 4), ("set", 10)],
                  ["STATE_UPDATED", "ACCEPTED", "STATE_UPDATED"], 10),
    "success events": ([("set", 10), ("success-payment", 4), ("success-shipment", 4)],
                       ["STATE_UPDATED", "INVALID", "INVALID"], 10),
    "order before snapshot": ([("create-order", 4), ("set-last", 10)],
                              ["INVALID", "SNAPSHOT_COMPLETED"], 10),
    "no event type": ([("set", 10), ("null", 4)], ["STATE_UPDATED", "INVALID"], 10),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_golden_cases(spark, name):
    events, statuses, final = CASES[name]
    df = spark.createDataFrame(rows_for("A", events), SCHEMA)
    got = fold.stock_fold_rows(df).orderBy("offset").collect()
    assert [r.status for r in got] == statuses
    assert got[-1].balance_after == final


def test_golden_cases_together_on_many_partitions(spark):
    rows = []
    expected = {}
    for n, name in enumerate(sorted(CASES)):
        events, statuses, _ = CASES[name]
        key = f"K{n:02d}"
        rows += rows_for(key, events)
        expected.update({(key, i): s for i, s in enumerate(statuses)})
    df = spark.createDataFrame(rows, SCHEMA)
    got = fold.stock_fold_rows(df, num_partitions=7).collect()
    assert {(r.inventory_id, r.offset): r.status for r in got} == expected


def brute_force(rows):
    """Replay each key's rows in fold order with a plain dictionary."""
    by_key = defaultdict(list)
    for r in rows:
        by_key[r["inventory_id"]].append(r)
    out = {}
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r["event_ts"], r["kind"], r["topic"], r["partition"],
                               r["offset"], r["item_pos"]))
        known, bal = False, 0
        for r in rs:
            status, known, bal = step(r["op"], r["quantity"], known, bal)
            out[(key, r["topic"], r["partition"], r["offset"], r["item_pos"], r["kind"])] = (
                status, bal if known else None)
    return out


@pytest.mark.parametrize("parts", [1, 8, 97])
def test_fold_matches_brute_force(spark, sf0001, parts):
    ev, inv = validation.feeds(spark, sf0001)
    rows = fold.fold_input(decode.stock_changes(inv), decode.item_events(ev))
    src = [r.asDict() for r in rows.collect()]
    want = brute_force(src)
    got = fold.stock_fold_rows(rows, num_partitions=parts).collect()
    assert len(got) == len(src)
    have = {(r.inventory_id, r.topic, r.partition, r.offset, r.item_pos, r.kind):
            (r.status, r.balance_after) for r in got}
    assert have == want


def test_hot_key_spans_partitions(spark):
    """One key with most rows and few stock changes, folded over many tasks."""
    events = [("set", 1000)]
    for i in range(1, 3000):
        if i % 977 == 0:
            events.append(("set", 500))
        elif i % 7 == 0:
            events.append(("failed-payment", 3))
        else:
            events.append(("create-order", 1 + i % 5))
    rows = rows_for("HOT", events) + rows_for("cold", [("set", 5), ("create-order", 5)])
    df = spark.createDataFrame(rows, SCHEMA)
    want = brute_force([dict(zip([c.split()[0] for c in SCHEMA.split(", ")], r)) for r in rows])
    got = fold.stock_fold_rows(df, num_partitions=23).collect()
    assert len(got) == len(rows)
    have = {(r.inventory_id, r.topic, r.partition, r.offset, r.item_pos, r.kind):
            (r.status, r.balance_after) for r in got}
    assert have == want


@pytest.mark.parametrize("opening, replays", [(100_000, False), (2_000, True)])
def test_hot_key_with_one_stock_change(spark, monkeypatch, opening, replays):
    """Covered runs are settled where they are; only from the first shortage on are rows replayed."""
    kept = []
    monkeypatch.setattr(fold, "materialize", lambda df: kept.append(materialize(df)) or kept[-1])
    events = [("set", opening)] + [
        ("failed-payment", 2) if i % 9 == 0 else ("null", 1) if i % 50 == 0 else ("create-order", 1 + i % 6)
        for i in range(1, 3000)]
    rows = rows_for("HOT", events) + rows_for("before", [("create-order", 2)] * 40 + [("set", 5)])
    df = spark.createDataFrame(rows, SCHEMA)
    want = brute_force([dict(zip([c.split()[0] for c in SCHEMA.split(", ")], r)) for r in rows])
    got = fold.stock_fold_rows(df, num_partitions=23).collect()
    assert len(got) == len(rows)
    assert {(r.inventory_id, r.topic, r.partition, r.offset, r.item_pos, r.kind):
            (r.status, r.balance_after) for r in got} == want
    replayed = kept[1].count()
    assert 0 < replayed < 2900 if replays else replayed == 0
