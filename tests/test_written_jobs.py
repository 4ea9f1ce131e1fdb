"""What jobs write, and jobs without a result SQL against plain Python."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from stockroom.plans import intake, lifecycle, tables, validation
from stockroom.plans.stock_reports import final_stock_balances
from stockroom.sources.tables import read_table


@pytest.fixture(scope="module")
def order_records(spark, sf0001):
    """Item rows of each complete order record, from the folded rows."""
    found = defaultdict(list)
    for r in validation.fold_rows(spark, sf0001).where("kind = 1 AND aggregate_type = 'orders'").collect():
        found[r.topic, r.partition, r.offset].append(r)
    return {k: sorted(v, key=lambda r: r.item_pos) for k, v in found.items() if len(v) == v[0].total_items}


def contents(spark, path):
    return Counter(map(str, spark.read.parquet(path).collect()))


def test_order_intake_appends_each_order_once(spark, sf0001, scratch):
    names = ["purchase_orders", "order_items", "outbox", "refused_lines"]
    lines = intake.order_intake_job(spark, sf0001, out=f"{scratch}/first").collect()
    whole = {n: contents(spark, f"{scratch}/first/{n}") for n in names}
    assert sum(whole["order_items"].values()) == len(lines) > 0
    orders = spark.read.parquet(f"{scratch}/first/purchase_orders")
    assert {r.order_id for r in orders.collect()} == {r.order_id for r in lines}

    # a live shop has another order, and one that a broken run already wrote
    live = f"{scratch}/live"
    one = orders.orderBy("order_id").limit(1)
    one.unionByName(one.selectExpr("'elsewhere' AS order_id", "cust_id", "order_status", "created_at")) \
        .write.parquet(f"{live}/purchase_orders")
    for _ in range(2):
        intake.order_intake_job(spark, sf0001, out=live)
        got = {n: contents(spark, f"{live}/{n}") for n in names}
        other = got["purchase_orders"] - whole["purchase_orders"]
        assert sum(other.values()) == 1 and "elsewhere" in next(iter(other))
        got["purchase_orders"] -= other
        assert got == whole


def test_stage_events_are_appended_once(spark, sf0001, scratch):
    events = {r.event_id for r in lifecycle.outbox_append(spark, sf0001, out=scratch).collect()}
    lifecycle.outbox_append(spark, sf0001, out=scratch)
    written = [r.event_id for r in spark.read.parquet(f"{scratch}/outbox").collect()]
    assert len(written) == len(events) > 0 and set(written) == events


def test_validation_writes_what_it_returns(spark, sf0001, scratch):
    routed = validation.stock_validation_job(spark, sf0001, out=scratch)
    assert contents(spark, f"{scratch}/validated_events") == Counter(map(str, validation.stock_fold(spark, sf0001).collect()))
    written = spark.read.parquet(f"{scratch}/verdicts").select(*routed.columns)
    assert Counter(map(str, written.collect())) == Counter(map(str, routed.collect()))
    assert contents(spark, f"{scratch}/quarantine") == Counter(map(str, validation.event_quarantine(spark, sf0001).collect()))


def test_order_item_map(spark, sf0001, order_records):
    got = {(r.topic, r.partition, r.offset): r for r in validation.order_item_map(spark, sf0001).collect()}
    assert got.keys() == order_records.keys()
    for key, rows in order_records.items():
        want = {r.inventory_id: r.quantity for r in rows}
        assert list(json.loads(got[key]["items"]).items()) == sorted(want.items())
        assert got[key].distinct_keys == len(want)
        assert got[key].repeated_keys == (len(want) < len(rows))


def test_rejection_stage(spark, sf0001, order_records):
    want = {}
    for key, rows in order_records.items():
        if any(r.status == "REJECTED" for r in rows[:-1]):  # the last item is never looked at
            last = {r.inventory_id: r.quantity for r in rows}
            want[key] = rows[0].order_id, [{"inventory_id": k, "quantity": q} for k, q in sorted(last.items())]
    got = {(r.src_topic, r.src_partition, r.src_offset): (r.order_id, json.loads(r["items"]))
           for r in validation.rejection_stage(spark, sf0001).collect()}
    assert got == want and want


def test_heavy_hitters(spark, sf0001):
    items = [r.inventory_id for r in validation.explode_order_items(spark, sf0001).collect() if r.event_type == "create-order"]
    want = {k: n for k, n in Counter(items).items() if n > 0.01 * len(items)}
    got = {r.inventory_id: r.est_items for r in validation.heavy_hitter_stock_keys(spark, sf0001).collect()}
    assert got == want and want


def test_distinct_buyers(spark, sf0001):
    days = defaultdict(list)
    for r in read_table(spark, sf0001, "purchase_orders").where("created_at IS NOT NULL").collect():
        days[r.created_at.date()].append(r.cust_id)
    got = {r.day: r for r in tables.distinct_buyers_daily(spark, sf0001).collect()}
    assert got.keys() == days.keys()
    for day, buyers in days.items():
        exact = len(set(buyers) - {None})
        assert got[day].orders == len(buyers) and abs(got[day].buyers - exact) <= max(1, 0.02 * exact)


def test_request_availability(spark, sf0001):
    left = {r.inventory_id: r.balance for r in final_stock_balances(spark, sf0001).collect()}
    lines = intake.checked_lines(spark, sf0001).where("reason IS NULL").collect()
    outcome = defaultdict(dict)
    for r in sorted(lines, key=lambda r: (r.event_ts, r.order_id, r.item_pos)):
        fits = left[r.inventory_id] >= r.quantity if r.inventory_id in left else None
        outcome[r.order_id][r.item_pos] = fits
        if fits:
            left[r.inventory_id] -= r.quantity
    want = {}
    for order, lines in outcome.items():
        short = [pos for pos, fits in lines.items() if fits is False]
        want[order] = (len(lines), len(short), "REJECTED" if any(p < max(lines) for p in short) else "ACCEPTED",
                       "ACCEPTED" if all(lines.values()) else "REJECTED")
    got = {r.order_id: (r.lines, r.short_lines, r.compat_status, r.strict_status)
           for r in intake.request_availability_check(spark, sf0001).collect()}
    assert got == want and want
