"""The fulfilment loop against a slice-by-slice simulation in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from stockroom.operators import decode, fold
from stockroom.operators.fold import step
from stockroom.plans import fulfilment, validation


def simulate(stock_rows, item_rows):
    """Run slices one after another with a dictionary of balances."""
    day = dt.timedelta(days=1)

    def slice_of(ts):
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return dt.datetime(ts.year, ts.month, ts.day)
    rows = []
    for r in stock_rows:
        rows.append((r["event_ts"], 0, r["topic"], r["partition"], r["offset"], 0, r))
    for r in item_rows:
        rows.append((r["event_ts"], 1, r["topic"], r["partition"], r["offset"], r["item_pos"], r))
    by_slice = defaultdict(list)
    for row in rows:
        by_slice[slice_of(row[0])].append(row)
    known, bal = {}, {}
    carried = []
    out = {}
    slices = sorted(by_slice)
    for s in slices + [slices[-1] + day]:
        for order_id, key, qty in sorted(carried, key=lambda x: (x[0], x[1])):
            status, k, b = step(fold.OP_RELEASE, qty, known.get(key, False), bal.get(key, 0))
            known[key], bal[key] = k, b
        carried = []
        records = defaultdict(list)
        for ts, kind, topic, part, off, pos, r in sorted(by_slice.get(s, []), key=lambda x: x[:6]):
            key = r["inventory_id"]
            if kind == 0:
                op = fold.OP_SET_LAST if r["snapshot"] == "last" else fold.OP_SET
            else:
                op = fold.OP_RESERVE
            status, k, b = step(op, r["quantity"], known.get(key, False), bal.get(key, 0))
            known[key], bal[key] = k, b
            if kind == 1 and r["aggregate_type"] == "orders":
                records[(topic, part, off)].append((pos, status, r))
        for rec, its in records.items():
            total = its[0][2]["total_items"]
            if len(its) != total:
                continue
            rejected = any(st == "REJECTED" and pos < total - 1 for pos, st, _ in its)
            order_id = its[0][2]["order_id"]
            if rejected:
                final = "REJECTED"
            elif order_id[-1:].isdigit():
                final = "COMPLETED"
            else:
                final = "PAYMENT_FAILED"
                last = {}
                for pos, _, r in sorted(its, key=lambda x: x[0]):
                    last[r["inventory_id"]] = r["quantity"]
                carried += [(order_id, k, q) for k, q in last.items()]
            out[rec] = ("REJECTED" if rejected else "ACCEPTED", final, s)
    return out, {k: bal[k] for k in bal if known[k]}


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_loop_matches_simulation(spark, data_dir, size):
    ev, inv = validation.feeds(spark, f"{data_dir}/{size}")
    stock = decode.stock_changes(inv)
    items = decode.item_events(ev).where("event_type = 'create-order'")
    want, want_bal = simulate([r.asDict() for r in stock.collect()],
                              [r.asDict() for r in items.collect()])
    decided, folded, rounds = fulfilment.run_fulfilment_loop(stock, items)
    got = {(r.topic, r.partition, r.offset): (r.status, r.final_status,
                                              r.slice_start.astimezone(dt.timezone.utc)
                                              .replace(tzinfo=None))
           for r in decided.collect()}
    assert got == want
    from stockroom.plans.stock_reports import final_balances
    got_bal = {r.inventory_id: r.balance for r in final_balances(folded).collect()}
    assert got_bal == want_bal
    assert rounds < 20
