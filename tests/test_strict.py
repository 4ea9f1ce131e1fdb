"""Strict verdicts against records applied one after another in plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from stockroom.operators import contested, decode, fold
from stockroom.operators.fold import step
from stockroom.plans import strict, validation


def simulate(stock_rows, item_rows):
    rows = [((r["event_ts"], 0, r["topic"], r["partition"], r["offset"], 0), r) for r in stock_rows]
    rows += [((r["event_ts"], 1, r["topic"], r["partition"], r["offset"], r["item_pos"]), r)
             for r in item_rows if r["event_type"] not in ("reject-order", "completed-order")]
    rows.sort(key=lambda x: x[0])
    known, bal = defaultdict(bool), defaultdict(int)
    outstanding = defaultdict(int)
    verdicts = {}
    i = 0
    while i < len(rows):
        pos, r = rows[i]
        key = r["inventory_id"]
        if pos[1] == 0:
            op = fold.OP_SET_LAST if r["snapshot"] == "last" else fold.OP_SET
            _, known[key], bal[key] = step(op, r["quantity"], known[key], bal[key])
            i += 1
            continue
        rec = pos[2:5]
        j = i
        while j < len(rows) and rows[j][0][1] == 1 and rows[j][0][2:5] == rec \
                and rows[j][0][0] == pos[0]:
            j += 1
        group = [x[1] for x in rows[i:j]]
        et = r["event_type"]
        outcomes = []
        for it in group:
            k = it["inventory_id"]
            if et == "create-order":
                st, known[k], bal[k] = step(fold.OP_RESERVE, it["quantity"], known[k], bal[k])
            elif et in ("failed-payment", "failed-shipment"):
                amount = min(it["quantity"], outstanding[(it["order_id"], k)])
                st, known[k], bal[k] = step(fold.OP_RELEASE, amount, known[k], bal[k])
                outstanding[(it["order_id"], k)] -= amount
            else:
                st = "INVALID"
            outcomes.append((it, st))
        rejected = any(st in ("REJECTED", "INVALID") for _, st in outcomes)
        if et == "create-order":
            for it, st in outcomes:
                if st == "ACCEPTED":
                    if rejected:
                        bal[it["inventory_id"]] += it["quantity"]
                    else:
                        outstanding[(it["order_id"], it["inventory_id"])] += it["quantity"]
        if r["aggregate_type"] == "orders":
            verdicts[rec] = "REJECTED" if rejected else "ACCEPTED"
        i = j
    return verdicts


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_strict_matches_sequential_records(spark, data_dir, size):
    base = f"{data_dir}/{size}"
    ev, inv = validation.feeds(spark, base)
    stock = decode.stock_changes(inv)
    items = strict.merged_items(ev)
    want = simulate([r.asDict() for r in stock.collect()], [r.asDict() for r in items.collect()])
    got = {(r.topic, r.partition, r.offset): r.status
           for r in strict.strict_order_verdicts(spark, base).collect()}
    assert got == want


def test_strict_merges_repeated_keys_and_drops_redeliveries(spark, sf0001):
    ev, _ = validation.feeds(spark, sf0001)
    items = strict.merged_items(ev)
    per_key = items.groupBy("topic", "partition", "offset", "inventory_id").count()
    assert per_key.where("count > 1").count() == 0
    assert items.select("topic", "partition", "offset").distinct().count() <= \
        decode.item_events(ev).select("topic", "partition", "offset").distinct().count()


def simulate_lifecycle(stock_rows, item_rows, day=None):
    """Orders one after another; failed payments return stock at the next UTC day."""
    import datetime as dt
    day = day or dt.timedelta(days=1)
    rows = [((r["event_ts"], 0, r["topic"], r["partition"], r["offset"], 0), r) for r in stock_rows]
    rows += [((r["event_ts"], 1, r["topic"], r["partition"], r["offset"], r["item_pos"]), r)
             for r in item_rows]
    rows.sort(key=lambda x: x[0])
    known, bal = defaultdict(bool), defaultdict(int)
    pending = []
    out = {}

    def next_slice(ts):
        u = ts if ts.tzinfo is None else ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return dt.datetime(u.year, u.month, u.day) + day

    def apply_due(until):
        due = sorted(p for p in pending if until is None or p[0] <= until)
        for p in due:
            pending.remove(p)
            _, _, k, q = p
            _, known[k], bal[k] = step(fold.OP_RELEASE, q, known[k], bal[k])
    i = 0
    while i < len(rows):
        pos, r = rows[i]
        apply_due(pos[0])
        key = r["inventory_id"]
        if pos[1] == 0:
            op = fold.OP_SET_LAST if r["snapshot"] == "last" else fold.OP_SET
            _, known[key], bal[key] = step(op, r["quantity"], known[key], bal[key])
            i += 1
            continue
        j = i
        while j < len(rows) and rows[j][0][1] == 1 and rows[j][0][2] == pos[2] \
                and rows[j][0][0] == pos[0]:
            j += 1
        group = [x[1] for x in rows[i:j]]
        outcomes = []
        for it in group:
            k = it["inventory_id"]
            st, known[k], bal[k] = step(fold.OP_RESERVE, it["quantity"], known[k], bal[k])
            outcomes.append((it, st))
        rejected = any(st in ("REJECTED", "INVALID") for _, st in outcomes)
        oid = r["order_id"]
        if rejected:
            for it, st in outcomes:
                if st == "ACCEPTED":
                    bal[it["inventory_id"]] += it["quantity"]
            final = "REJECTED"
        elif oid[-1:].isdigit():
            final = "COMPLETED"
        else:
            final = "PAYMENT_FAILED"
            for it, _ in outcomes:
                pending.append((next_slice(pos[0]), oid, it["inventory_id"], it["quantity"]))
        out[oid] = ("REJECTED" if rejected else "ACCEPTED", final)
        i = j
    apply_due(None)
    return out, {k: bal[k] for k in bal if known[k]}


def test_orders_that_wait_for_each_other_take_few_rounds(spark):
    """Each order needs the last unit of two keys, the first of which the order before may have taken."""
    import datetime as dt
    at, n = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), 60
    stock = spark.createDataFrame([("inventory.events", 0, i, f"k{i:02}", 1, at, "false") for i in range(n + 1)],
                                  "topic string, partition int, offset long, inventory_id string, quantity int, event_ts timestamp, snapshot string")
    items = spark.createDataFrame([("orders.events", 0, i, pos, at + dt.timedelta(minutes=i + 1), "create-order", "orders", f"o{i}", f"k{i + pos:02}", 1, 2)
                                   for i in range(n) for pos in (0, 1)],
                                  "topic string, partition int, offset long, item_pos int, event_ts timestamp, event_type string, "
                                  "aggregate_type string, order_id string, inventory_id string, quantity int, total_items int")
    rows = strict._fold_rows(stock, items)
    want = {i: i % 2 == 0 for i in range(n)}
    verdicts, rounds = contested.settle(rows, whole=True)
    assert {r.record.offset: r.accepted for r in verdicts.collect()} == want
    assert rounds == 1
    verdicts, rounds = contested.settle(rows, whole=True, block_rows=60)
    assert {r.record.offset: r.accepted for r in verdicts.collect()} == want
    assert 1 < rounds <= 5


def test_stock_that_many_blocks_draw_on_takes_few_rounds(spark):
    """Orders take one unit each of a key that never gets new stock, over twelve blocks of time."""
    import datetime

    at, n, units = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc), 120, 95
    place = "topic string, partition int, offset long, "
    stock = spark.createDataFrame([("inventory.events", 0, 0, "k", units, at, "false")],
                                  place + "inventory_id string, quantity int, event_ts timestamp, snapshot string")
    items = spark.createDataFrame([("orders.events", 0, i, 0, at + datetime.timedelta(minutes=i + 1), "create-order", "orders", f"o{i}", "k", 1, 1)
                                   for i in range(n)],
                                  place + "item_pos int, event_ts timestamp, event_type string, aggregate_type string, "
                                  "order_id string, inventory_id string, quantity int, total_items int")
    verdicts, rounds = contested.settle(strict._fold_rows(stock, items), whole=True, block_rows=10)
    assert {r.record.offset: r.accepted for r in verdicts.collect()} == {i: i < units for i in range(n)}
    assert rounds <= 4


@pytest.mark.parametrize("whole", [True, False])
def test_verdicts_do_not_depend_on_the_blocks(spark, sf0001, whole):
    ev, inv = validation.feeds(spark, sf0001)
    rows = strict._fold_rows(decode.stock_changes(inv), strict.merged_items(ev))
    rows = rows.unionByName(strict._returns(rows, lambda order: order.endswith("1"), 3_600_000_000)).localCheckpoint()
    one, many = (contested.settle(rows, whole, size) for size in (10**6, 200))
    assert one[1] == 1 < many[1]
    assert {tuple(r.record): r.accepted for r in one[0].collect()} == {tuple(r.record): r.accepted for r in many[0].collect()}
