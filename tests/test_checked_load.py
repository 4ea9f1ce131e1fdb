"""The checked load and the unique-key check against a row-by-row load in Python."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from stockroom.functions import vocab
from stockroom.operators import constraints as C
from stockroom.plans import tables
from stockroom.sources.tables import table_path

STATUSES = set(vocab.ORDER_STATUSES)


def first_rule(table, row):
    for c in C.REQUIRED[table]:
        if row[c] is None:
            return f"{c}:null"
    for c in C.BOUNDED_TEXT.get(table, []):
        if row[c] is not None and len(row[c]) > C.MAX_LENGTH:
            return f"{c}:length"
    if table == "purchase_orders" and row["order_status"] not in STATUSES:
        return "order_status:allowed"
    if table == "order_items":
        if row["quantity"] <= 0:
            return "quantity:range"
        if row["price"] < 0:
            return "price:range"
    return None


def load(base):
    """Load one row at a time, as the shop's seed loader does."""
    accepted = {t: [] for t in C.LOAD_ORDER}
    refused = {}
    for t in C.LOAD_ORDER:
        taken = {tuple(k): set() for k in C.UNIQUE[t]}
        for row in pq.read_table(table_path(base, t)).to_pylist():
            reason = first_rule(t, row)
            if reason is None:
                for child, col, parent, pcol in C.LOAD_FK_ORDER:
                    if child == t and row[col] is not None and row[col] not in {
                            p[pcol] for p in accepted[parent]}:
                        reason = f"{col}:fk"
                        break
            if reason is None:
                for key in C.UNIQUE[t]:
                    v = tuple(row[k] for k in key)
                    if None not in v and v in taken[tuple(key)]:
                        reason = f"{'+'.join(key)}:unique"
                        break
            if reason is None:
                accepted[t].append(row)
                for key in C.UNIQUE[t]:
                    taken[tuple(key)].add(tuple(row[k] for k in key))
            else:
                refused[(t, row[C.PRIMARY_KEY[t]])] = reason
    return refused


@pytest.mark.parametrize("where", ["sf0001", "odd"])
def test_checked_load_matches_row_by_row(spark, request, where):
    base = request.getfixturevalue(where)
    want = load(base)
    got = {(r.table_name, r.row_key): r.reason
           for r in tables.checked_master_load(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_unique_key_check(spark, request, where):
    base = request.getfixturevalue(where)
    want = set()
    for t, key, first_col in [("shoppers", ["cust_email"], "cust_id"),
                              ("inventory", ["product_id", "warehouse_id"], "inventory_id")]:
        seen = {}
        for row in pq.read_table(table_path(base, t)).to_pylist():
            v = tuple(row[k] for k in key)
            if None in v:
                continue
            if v in seen:
                want.add((t, row[first_col], seen[v], "|".join(v)))
            else:
                seen[v] = row[first_col]
    got = {(r.table_name, r.row_key, r.first_key, r.value)
           for r in tables.unique_key_check(spark, base).collect()}
    assert got == want
