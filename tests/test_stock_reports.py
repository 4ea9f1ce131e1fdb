"""Reports over the fold, recomputed in plain Python from the fold rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from stockroom.operators import fold
from stockroom.plans import stock_reports, validation


@pytest.fixture(scope="module")
def fold_rows(spark, sf001):
    rows = [r.asDict() for r in validation.fold_rows(spark, sf001).collect()]
    rows.sort(key=lambda r: (r["inventory_id"], r["event_ts"], r["kind"], r["topic"],
                             r["partition"], r["offset"], r["item_pos"]))
    return rows


def by_key(rows):
    out = defaultdict(list)
    for r in rows:
        out[r["inventory_id"]].append(r)
    return out


def test_final_stock_balances(spark, sf001, fold_rows):
    want = {}
    for k, rs in by_key(fold_rows).items():
        last = rs[-1]
        if last["balance_after"] is None:
            continue
        def qty(s, rs=rs):
            return sum(r["quantity"] for r in rs if r["status"] == s)
        want[k] = (last["balance_after"], len(rs), last["event_ts"], qty("ACCEPTED"),
                   qty("REJECTED"), qty("RELEASED"))
    got = {r.inventory_id: (r.balance, r.events, r.last_event_ts, r.accepted_qty, r.rejected_qty,
                            r.released_qty)
           for r in stock_reports.final_stock_balances(spark, sf001).collect()}
    assert got == want


def test_balance_law(fold_rows):
    """Balance = last stock row's quantity - accepted + released after it."""
    for k, rs in by_key(fold_rows).items():
        sets = [i for i, r in enumerate(rs) if r["kind"] == 0]
        if not sets:
            continue
        tail = rs[sets[-1]:]
        b = tail[0]["quantity"] - sum(r["quantity"] for r in tail if r["status"] == "ACCEPTED") \
            + sum(r["quantity"] for r in tail if r["status"] == "RELEASED")
        assert rs[-1]["balance_after"] == b


def test_balance_as_of(spark, sf001, fold_rows):
    at = dt.datetime(2026, 4, 15)
    want = {}
    for k, rs in by_key(fold_rows).items():
        before = [r for r in rs if r["event_ts"] <= at]
        if before:
            want[k] = before[-1]["balance_after"]
    got = {r.inventory_id: r.balance
           for r in stock_reports.stock_balance_as_of(spark, sf001).collect()}
    assert got == want


def test_outcome_summary_and_unknown_keys(spark, sf001, fold_rows):
    want = defaultdict(lambda: [0, 0, set()])
    for r in fold_rows:
        w = want[(r["inventory_id"], r["status"])]
        w[0] += 1
        w[1] += r["quantity"]
        if r["order_id"] is not None:
            w[2].add(r["order_id"])
    got = {(r.inventory_id, r.status): (r.rows, r.qty, r.orders)
           for r in stock_reports.stock_outcome_summary(spark, sf001).collect()}
    assert got == {k: (a, b, len(c)) for k, (a, b, c) in want.items()}
    unknown = {k: rs for k, rs in by_key(fold_rows).items() if all(r["kind"] == 1 for r in rs)}
    got = {r.inventory_id: (r.items, r.units, r.orders, r.first_seen)
           for r in stock_reports.unknown_stock_keys(spark, sf001).collect()}
    assert got == {k: (len(rs), sum(r["quantity"] for r in rs),
                       len({r["order_id"] for r in rs if r["order_id"]}),
                       min(r["event_ts"] for r in rs)) for k, rs in unknown.items()}


def test_unreserved_releases(spark, sf001, fold_rows):
    free = defaultdict(int)
    want = set()
    for r in sorted(fold_rows, key=lambda r: (r["event_ts"], r["kind"], r["topic"],
                                               r["partition"], r["offset"], r["item_pos"])):
        g = (r["order_id"], r["inventory_id"], r["quantity"])
        if r["status"] == "ACCEPTED":
            free[g] += 1
        elif r["status"] == "RELEASED":
            if free[g] > 0:
                free[g] -= 1
            else:
                want.add((r["topic"], r["partition"], r["offset"], r["item_pos"]))
    got = {(r.topic, r.partition, r.offset, r.item_pos)
           for r in stock_reports.unreserved_releases(spark, sf001).collect()}
    assert got == want


def test_held_stock_and_hotspots(spark, sf001, fold_rows):
    recs = defaultdict(list)
    for r in fold_rows:
        if r["kind"] == 1 and r["aggregate_type"] == "orders":
            recs[(r["topic"], r["partition"], r["offset"])].append(r)
    held = defaultdict(lambda: [0, set()])
    for rec, its in recs.items():
        total = its[0]["total_items"]
        if len(its) != total:
            continue
        if any(i["status"] == "REJECTED" and i["item_pos"] < total - 1 for i in its):
            for i in its:
                if i["status"] == "ACCEPTED":
                    held[i["inventory_id"]][0] += i["quantity"]
                    held[i["inventory_id"]][1].add(rec)
    got = {r.inventory_id: (r.held_qty, r.orders)
           for r in stock_reports.held_stock_by_rejected_orders(spark, sf001).collect()}
    assert got == {k: (q, len(s)) for k, (q, s) in held.items()}

    rej = defaultdict(lambda: [0, 0])
    for r in fold_rows:
        if r["status"] == "REJECTED":
            rej[r["inventory_id"]][0] += r["quantity"]
            rej[r["inventory_id"]][1] += 1
    top = sorted(rej.items(), key=lambda kv: (-kv[1][0], kv[0]))[:20]
    got = [(r.rank, r.inventory_id, r.rejected_qty, r.rejected_items)
           for r in stock_reports.rejection_hotspots(spark, sf001).orderBy("rank").collect()]
    assert got == [(i + 1, k, q, n) for i, (k, (q, n)) in enumerate(top)]


def test_orders_before_snapshot(spark, sf001, fold_rows):
    want = {}
    for k, rs in by_key(fold_rows).items():
        sets = [r for r in rs if r["kind"] == 0]
        if not sets:
            continue
        first = sets[0]
        for r in rs:
            if r is first:
                break
            if r["kind"] == 1 and r["status"] == "INVALID":
                want[(r["topic"], r["partition"], r["offset"], r["item_pos"])] = (
                    first["event_ts"], (first["event_ts"] - r["event_ts"]).total_seconds())
    got = {(r.topic, r.partition, r.offset, r.item_pos): (r.first_set_ts, r.wait_s)
           for r in stock_reports.orders_before_snapshot(spark, sf001).collect()}
    assert got == want


def test_replenishment_is_enough_and_no_unit_too_many(spark, sf001):
    """Fold every key again with its extra units, and with one less."""
    rows = validation.fold_rows(spark, sf001).collect()
    plan = {r.inventory_id: r for r in stock_reports.replenishment_plan(spark, sf001).collect()}
    by_key: dict = {}
    for r in sorted(rows, key=lambda r: tuple(r[c] for c in fold.ORDER)):
        by_key.setdefault(r.inventory_id, []).append(r)

    def refused(key: str, extra: int) -> int:
        known, balance, count = False, 0, 0
        for r in by_key[key]:
            status, known, balance = fold.step(r.op, r.quantity + (extra if r.kind == 0 else 0), known, balance)
            count += status == "REJECTED"
        return count

    assert set(plan) == {r.inventory_id for r in rows if r.status == "REJECTED"}
    for key, r in plan.items():
        assert r.extra_units >= 1 and refused(key, r.extra_units) == 0 < refused(key, r.extra_units - 1)
        assert r.rejected_items == refused(key, 0)
        assert r.first_short_at == min(x.event_ts for x in by_key[key] if x.status == "REJECTED")


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_alternatives_against_a_walk_through_all_rows(spark, data_dir, size):
    base = f"{data_dir}/{size}"
    places: dict = {}
    for r in spark.read.parquet(f"{base}/inventory.parquet").collect():
        places.setdefault(r.inventory_id, (r.product_id, r.warehouse_id))
    balances: dict = {}
    want = {}
    for r in sorted(validation.fold_rows(spark, base).collect(), key=lambda r: tuple(r[c] for c in fold.ORDER[1:])):
        if r.status == "REJECTED":
            product, warehouse = places.get(r.inventory_id, (None, None))
            others = [(-balances[k], k) for k, (p, w) in places.items()
                      if p == product and p is not None and w != warehouse and balances.get(k, -1) >= r.quantity]
            best = min(others, default=None)
            want[r.topic, r.partition, r.offset, r.item_pos] = (best and best[1], best and places[best[1]][1], best and -best[0])
        if r.balance_after is not None:
            balances[r.inventory_id] = r.balance_after
    got = stock_reports.rejected_item_alternatives(spark, base).collect()
    assert len(got) == len(want) > 0
    assert {(r.topic, r.partition, r.offset, r.item_pos): (r.alt_inventory_id, r.alt_warehouse_id, r.alt_balance) for r in got} == want
