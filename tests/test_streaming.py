"""Streaming jobs equal their batch forms, across several micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from stockroom.operators import decode
from stockroom.plans import lifecycle, stock_reports, validation
from stockroom.schemas import TOPIC_RECORD
from stockroom.sources.tables import read_table, table_path
from stockroom.streaming import jobs

from tests.streams_util import drop_last_commit, move_in, split_by_time, time_bounds


def rows(df, cols=None):
    df = df.select(*(cols or df.columns))
    return sorted(tuple(r) for r in df.collect())


def staged_feeds(base, scratch, parts=6):
    bounds = time_bounds([(table_path(base, "event_feed"), "timestamp"),
                          (table_path(base, "inventory_feed"), "timestamp")], parts)
    ev = split_by_time(table_path(base, "event_feed"), "timestamp", bounds, f"{scratch}/stage/ev")
    inv = split_by_time(table_path(base, "inventory_feed"), "timestamp", bounds,
                        f"{scratch}/stage/inv")
    return ev, inv


def test_validation_stream_equals_batch_across_restart_and_replay(spark, sf0001, scratch):
    ev, inv = staged_feeds(sf0001, scratch)
    half = len(ev) // 2
    src_ev, src_inv = f"{scratch}/src/ev", f"{scratch}/src/inv"
    move_in(ev[:half], src_ev)
    move_in(inv[:half], src_inv)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    jobs.run_stock_validation_stream(spark, src_ev, src_inv, out, ck, max_files_per_trigger=1)
    move_in(ev[half:], src_ev)
    move_in(inv[half:], src_inv)
    jobs.run_stock_validation_stream(spark, src_ev, src_inv, out, ck, max_files_per_trigger=1)
    drop_last_commit(f"{ck}/validation")
    jobs.run_stock_validation_stream(spark, src_ev, src_inv, out, ck, max_files_per_trigger=1)

    got = spark.read.parquet(f"{out}/verdicts").select(*jobs.VERDICT_COLUMNS)
    want = validation.stock_validation_job(spark, sf0001)
    assert rows(got) == rows(want)
    fold_got = spark.read.parquet(f"{out}/validated_events")
    assert rows(fold_got, ["topic", "partition", "offset", "item_pos", "kind", "status",
                           "balance_after"]) == rows(
        validation.stock_fold(spark, sf0001),
        ["topic", "partition", "offset", "item_pos", "kind", "status", "balance_after"])
    balances = jobs.balance_store(out).read(spark).where(F.col("balance").isNotNull())
    assert rows(balances) == rows(stock_reports.final_stock_balances(spark, sf0001),
                                  ["inventory_id", "balance", "last_event_ts"])
    topics = spark.read.parquet(f"{out}/topics").select("topic", "value")
    assert rows(topics) == rows(validation.encode_verdicts(spark, sf0001), ["topic", "value"])


def made_up_feeds(spark, scratch):
    """Paths of small feeds made up for tests: missing, broken and repeated records among good ones."""
    at = dt.datetime(2026, 3, 1)

    def write(name, topic, values, headers):
        records = [(None, v and v.encode(), topic, 0, i, at + dt.timedelta(seconds=i), 0, headers) for i, v in enumerate(values)]
        spark.createDataFrame(records, TOPIC_RECORD).coalesce(1).write.parquet(f"{scratch}/{name}")
        return f"{scratch}/{name}"

    stock = '{"before":null,"after":{"inventory_id":"%s","quantity":%s},"source":{"snapshot":"false"},"op":"c"}'
    order = '{"order_id":"o%s","order_items":[{"inventory_id":"k1","quantity":%s},{"inventory_id":"k2","quantity":1}]}'
    kinds = [("event_type", b"create-order"), ("aggregate_type", b"orders")]
    return (write("ev", "orders.events", [None, "{", order % (1, 3), order % (1, 3), order % (2, '"x"'), order % (3, 9), '{"order_id":"o4"}',
                                          '{"order_id":"o5","order_items":[]}'], kinds),
            write("inv", "inventory.inventory", [stock % ("k1", 8), stock % ("k2", 9), None, "[", stock % ("k3", "null"), '{"after":null}'], []))


def test_every_record_is_decoded_once(spark, scratch, monkeypatch):
    parsed, held = [], []

    def watch(name, note):
        real = getattr(decode, name)
        monkeypatch.setattr(decode, name, lambda *feeds: note(name, feeds) or real(*feeds))

    watch("parse_event_payloads", lambda name, _: parsed.append(name))
    watch("parse_inventory_changes", lambda name, _: parsed.append(name))
    watch("event_quarantine", lambda _, feeds: held.extend(feed.is_cached for feed in feeds))
    out = f"{scratch}/out"
    jobs.run_stock_validation_stream(spark, *made_up_feeds(spark, scratch), out, f"{scratch}/ck")
    assert sorted(parsed) == ["parse_event_payloads", "parse_inventory_changes"] and held == [True, True]
    refused = spark.read.parquet(f"{out}/quarantine").select("feed", "offset", "reason", "raw")
    assert sorted(map(tuple, refused.collect())) == [
        ("events", 0, "null_value", None), ("events", 1, "bad_json", "{"),
        ("events", 4, "bad_quantity", '{"order_id":"o2","order_items":[{"inventory_id":"k1","quantity":"x"},{"inventory_id":"k2","quantity":1}]}'),
        ("events", 6, "missing_field", '{"order_id":"o4"}'),
        ("inventory", 2, "null_value", None), ("inventory", 3, "bad_json", "["),
        ("inventory", 4, "bad_quantity", '{"before":null,"after":{"inventory_id":"k3","quantity":null},"source":{"snapshot":"false"},"op":"c"}'),
        ("inventory", 5, "deleted", '{"after":null}')]
    balances = jobs.balance_store(out).read(spark).select("inventory_id", "balance")
    assert rows(balances) == [("k1", 2), ("k2", 6)]


def test_verdicts_and_their_messages_share_one_computation(spark, scratch, monkeypatch):
    held, messages = [], jobs.verdict_messages
    monkeypatch.setattr(jobs, "verdict_messages", lambda routed: held.append(routed.is_cached) or messages(routed))
    out = f"{scratch}/out"
    jobs.run_stock_validation_stream(spark, *made_up_feeds(spark, scratch), out, f"{scratch}/ck")
    assert held == [True]
    want = [("rejected.orders", 5, "o3"), ("request.payments", 2, "o1"), ("request.payments", 3, "o1")]
    assert rows(spark.read.parquet(f"{out}/verdicts"), ["topic", "src_offset", "order_id"]) == want
    sent = spark.read.parquet(f"{out}/topics").select("topic", "value").collect()
    assert sorted((r.topic, json.loads(r.value)["order_id"]) for r in sent) == [(topic, order) for topic, _, order in want]


def test_assembly_stream_equals_batch_verdicts(spark, sf0001, scratch):
    from stockroom.streaming import stateful
    fold = validation.fold_rows(spark, sf0001).select(*stateful.FOLD_OUT.fieldNames())
    fold.repartition(5).write.parquet(f"{scratch}/fold")
    got = jobs.run_assemble_orders(spark, f"{scratch}/fold", f"{scratch}/out", f"{scratch}/ck",
                                   max_files_per_trigger=2)
    assert rows(got) == rows(validation.order_verdicts(spark, sf0001))


def test_assembly_keeps_only_incomplete_records(spark, scratch):
    from stockroom.streaming import stateful
    schema = stateful.FOLD_OUT

    def item(offset, pos, total, status):
        return ("k%d" % pos, 1, "orders.events", 0, offset, pos, None, "create-order", f"o{offset}", 2, "orders", total, status, 0)

    def run(*items):
        spark.createDataFrame(items, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/fold")
        got = jobs.run_assemble_orders(spark, f"{scratch}/fold", f"{scratch}/out", f"{scratch}/ck")
        left = stateful.waiting_records(f"{scratch}/out").read(spark).where("seen IS NOT NULL")
        return {r.offset: (r.status, r.rejected_items) for r in got.collect()}, {r.offset: r.seen for r in left.collect()}

    assert run(item(1, 0, 2, "REJECTED"), item(2, 0, 1, "REJECTED"), item(3, 2, 3, "ACCEPTED")) == ({2: ("ACCEPTED", 1)}, {1: 1, 3: 1})
    assert run(item(1, 1, 2, "ACCEPTED"), item(3, 0, 3, "ACCEPTED")) == ({1: ("REJECTED", 1), 2: ("ACCEPTED", 1)}, {3: 2})
    assert run(item(3, 1, 3, "ACCEPTED"))[0][3] == ("ACCEPTED", 0)
    maps = {r.offset: r.order_items for r in spark.read.parquet(f"{scratch}/out/verdicts").collect()}
    assert maps[3] == '{"k0":2,"k1":2,"k2":2}'


def test_decoding_streams_equal_batch(spark, sf0001, scratch):
    ev, inv = staged_feeds(sf0001, scratch, parts=3)
    move_in(inv, f"{scratch}/src/inv")
    move_in(ev, f"{scratch}/src/ev")
    got = jobs.run_inventory_change_source(spark, f"{scratch}/src/inv", f"{scratch}/o1",
                                           f"{scratch}/c1", max_files_per_trigger=1)
    assert rows(got) == rows(validation.decode_inventory_changes(spark, sf0001))
    got = jobs.run_order_event_source(spark, f"{scratch}/src/ev", f"{scratch}/o2",
                                      f"{scratch}/c2", max_files_per_trigger=1)
    assert rows(got) == rows(validation.explode_order_items(spark, sf0001))


def test_order_status_merge_equals_batch_whatever_the_arrival_order(spark, sf0001, scratch):
    outbox = read_table(spark, sf0001, "outbox")
    # Newest events first, so older events arrive late and must not win.
    late_first = outbox.withColumn("_b", F.when(F.col("created_at") > F.lit("2026-04-15"), 0)
                                   .otherwise(1))
    for b in (0, 1):
        late_first.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{scratch}/st{b}")
        move_in([os.path.join(f"{scratch}/st{b}", n) for n in sorted(os.listdir(f"{scratch}/st{b}"))
                 if n.endswith(".parquet")], f"{scratch}/src")
    got = jobs.run_order_status_merge(spark, read_table(spark, sf0001, "purchase_orders"),
                                      f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck",
                                      max_files_per_trigger=1)
    assert rows(got) == rows(lifecycle.order_status_job(spark, sf0001))


def test_cdc_replica_equals_changes_applied_in_order(spark, sf0001, scratch):
    _, inv = staged_feeds(sf0001, scratch, parts=4)
    # Apply the windows newest first: out-of-order delivery must not change the result.
    move_in(list(reversed(inv)), f"{scratch}/src")
    got = jobs.run_inventory_cdc_replica(spark, f"{scratch}/src", f"{scratch}/out",
                                         f"{scratch}/ck", max_files_per_trigger=1)
    assert sorted(map(tuple, got.collect()), key=str) == replica_of(read_table(spark, sf0001, "inventory_feed").collect())


def replica_of(records) -> list[tuple]:
    """Changes applied one after another to a dictionary."""
    changes = []
    for r in records:
        try:
            change = json.loads(r.value)
            ts, op, after, before = change["ts_ms"], change["op"], change["after"], change["before"]
            image = after and (after["inventory_id"], after["product_id"], after["warehouse_id"], int(after["quantity"]),
                               None if after["updated_at"] is None
                               else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=after["updated_at"]))
        except (TypeError, ValueError, KeyError):
            continue
        if op == "d" and before:
            changes.append((ts, r.topic, r.partition, r.offset, before["inventory_id"], None))
        elif op in "rcu" and image:
            changes.append((ts, r.topic, r.partition, r.offset, image[0], image))
    table = {}
    for *_, offset, key, image in sorted(changes, key=lambda c: c[:4]):
        table[key] = image and (*image, offset)
    return sorted((row for row in table.values() if row), key=str)


def test_a_hot_key_is_folded_by_many_tasks(spark, scratch):
    """A third of a micro-batch's rows are for one key, going on from its stored balance."""
    rows = [("hot" if i % 3 == 0 else f"k{i}", 1, "orders.events", 0, i, 0, dt.datetime(2026, 3, 1) + dt.timedelta(seconds=i),
             "create-order", f"o{i}", 2, 2, "orders", 1) for i in range(3000)]
    schema = ("inventory_id string, kind int, topic string, partition int, offset long, item_pos int, event_ts timestamp, "
              "event_type string, order_id string, quantity int, op int, aggregate_type string, total_items int")
    balances = spark.createDataFrame([("hot", 1501, None), ("k1", 1, None)], jobs.BALANCES)
    folded = jobs.fold_batch(spark.createDataFrame(rows, schema), balances)
    assert {(r.inventory_id, r.status): r["count"] for r in folded.where("inventory_id IN ('hot', 'k1', 'k2')").groupBy(
        "inventory_id", "status").count().collect()} == {
        ("hot", "ACCEPTED"): 750, ("hot", "REJECTED"): 250, ("k1", "REJECTED"): 1, ("k2", "INVALID"): 1}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_log_stream_tail_counts_each_entry_once(spark, data_dir, size, scratch):
    logs = read_table(spark, f"{data_dir}/{size}", "service_logs")
    for i in range(2):
        part = logs.where(F.abs(F.hash("id", "line")) % 2 == i)
        part.coalesce(1).write.parquet(f"{scratch}/st{i}")
        move_in([os.path.join(f"{scratch}/st{i}", n) for n in sorted(os.listdir(f"{scratch}/st{i}"))
                 if n.endswith(".parquet")], f"{scratch}/src")
    got = jobs.run_log_stream_tail(spark, f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck",
                                   max_files_per_trigger=1)
    entries = {r.id: r for r in logs.collect()}
    want: dict = {}
    for r in entries.values():
        count = want.setdefault((r.labels.get("service_name"), r.ts.replace(second=0, microsecond=0)), [0, 0])
        count[0] += 1
        count[1] += r.labels.get("level") == "ERROR"
    assert {(r[0], r[1]): [r[2], r[3]] for r in got.collect()} == want
    assert got.count() == len(want)
