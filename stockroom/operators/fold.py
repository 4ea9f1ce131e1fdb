"""The per-stock-key balance fold.

Every stock change and order-item event is applied, in event order, to a
running balance per stock key (``inventory_id``):

* a stock change overwrites the balance with its absolute quantity
  (``STATE_UPDATED``, or ``SNAPSHOT_COMPLETED`` for the last snapshot record);
* ``create-order`` subtracts the quantity when the balance covers it
  (``ACCEPTED``), and otherwise leaves it unchanged (``REJECTED``); there are
  no partial fills, so a running sum gives wrong answers;
* ``failed-payment`` and ``failed-shipment`` add the quantity back (``RELEASED``);
* anything else, and any item that reaches a key before its first stock
  change, is ``INVALID`` and changes nothing.

The order per key is (event_ts, kind, topic, partition, offset, item_pos),
with stock rows (kind 0) before items (kind 1) at equal times.

How it runs at scale
--------------------
The fold is sequential per key, and one key may hold a large share of all
rows. Because a stock change overwrites the balance, the rows between two
changes form an independent segment. The rows are therefore range-partitioned
on the full order, not hashed on the key, so a hot key is spread over many
tasks in order. Each task folds its sorted rows with an Arrow scan. Only the
leading rows of a task's first key, up to that key's first stock change in
the task, depend on earlier tasks; they are marked pending, and the task
notes how each changes the balance if every reservation is accepted. So a
run needs one number, the least opening balance that covers it, and leaves
another, its net change. One ordered pass over these summaries (a row or two
per task) gives each run its opening balance. Where that covers the run, the
outcome is settled where the rows are. Only from the first run that falls
short, up to the key's next stock change, are rows replayed in order.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.functions import vocab
from stockroom.session import materialize

# Operation codes, computed in the JVM before rows reach Python.
OP_SET = 0
OP_SET_LAST = 1
OP_RESERVE = 2
OP_RELEASE = 3
OP_OTHER = 4

# Fold outcomes (same spelling as the vocabulary module; kept local so the
# worker-side code below needs nothing but pyarrow).
ACCEPTED = "ACCEPTED"
REJECTED = "REJECTED"
INVALID = "INVALID"
RELEASED = "RELEASED"
STATE_UPDATED = "STATE_UPDATED"
SNAPSHOT_COMPLETED = "SNAPSHOT_COMPLETED"

ORDER = ["inventory_id", "event_ts", "kind", "topic", "partition", "offset", "item_pos"]

FOLD_INPUT_COLUMNS = ["inventory_id", "kind", "topic", "partition", "offset", "item_pos",
                      "event_ts", "event_type", "order_id", "quantity", "op",
                      "aggregate_type", "total_items"]

FOLD_COLUMNS = ["inventory_id", "kind", "topic", "partition", "offset", "item_pos", "event_ts",
                "event_type", "order_id", "quantity", "status", "balance_after"]


def step(op: int, qty: int, known: bool, bal: int) -> tuple[str, bool, int]:
    """Apply one row to a balance; returns (status, known, balance)."""
    if op == OP_SET:
        return STATE_UPDATED, True, qty
    if op == OP_SET_LAST:
        return SNAPSHOT_COMPLETED, True, qty
    if not known:
        return INVALID, False, bal
    if op == OP_RESERVE:
        if bal >= qty:
            return ACCEPTED, True, bal - qty
        return REJECTED, True, bal
    if op == OP_RELEASE:
        return RELEASED, True, bal + qty
    return INVALID, True, bal


def op_code(kind: F.Column, event_type: F.Column, snapshot: F.Column) -> F.Column:
    return (F.when(kind == 0, F.when(snapshot == "last", OP_SET_LAST).otherwise(OP_SET))
            .when(event_type == "create-order", OP_RESERVE)
            .when(event_type.isin(*vocab.RELEASE_EVENTS), OP_RELEASE)
            .otherwise(OP_OTHER))


def fold_input(stock: DataFrame, items: DataFrame) -> DataFrame:
    """Stock rows (kind 0) and item rows (kind 1) in one frame with op codes.

    Terminal order events (``reject-order``, ``completed-order``) never reach
    the fold; an item with no event type does, and is ``INVALID``.
    """
    s = stock.select(
        "inventory_id", F.lit(0).alias("kind"), "topic", "partition", "offset",
        F.lit(0).alias("item_pos"), "event_ts", F.lit(None).cast("string").alias("event_type"),
        F.lit(None).cast("string").alias("order_id"), "quantity",
        op_code(F.lit(0), F.lit(None).cast("string"), F.col("snapshot")).alias("op"),
        F.lit(None).cast("string").alias("aggregate_type"),
        F.lit(None).cast("int").alias("total_items"))
    i = (items.where(F.col("event_type").isNull()
                     | ~F.col("event_type").isin(*vocab.TERMINAL_EVENTS))
         .select("inventory_id", F.lit(1).alias("kind"), "topic", "partition", "offset",
                 "item_pos", "event_ts", "event_type", "order_id", "quantity",
                 op_code(F.lit(1), F.col("event_type"), F.lit(None)).alias("op"),
                 "aggregate_type", "total_items"))
    return s.unionByName(i)


def _out_schema(schema: T.StructType, extra: list[T.StructField]) -> T.StructType:
    return T.StructType(list(schema.fields) + extra)


_PASS1_EXTRA = [T.StructField("status", T.StringType()),
                T.StructField("balance_after", T.LongType()),
                T.StructField("pending", T.BooleanType()),
                T.StructField("pid", T.IntegerType()),
                T.StructField("is_tail", T.BooleanType())]


def _pass1(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold one sorted range partition; leave the first key's head pending.

    ``balance_after`` of a pending row is relative to the unknown opening
    balance, with every reservation so far accepted.
    """
    ctx = TaskContext.get()
    pid = ctx.partitionId() if ctx is not None else 0
    first = True
    cur = None
    known = False
    head = False
    bal = 0
    held = None
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        keys = batch.column("inventory_id").to_pylist()
        ops = batch.column("op").to_pylist()
        qty = batch.column("quantity").to_pylist()
        status: list[str | None] = [None] * n
        after: list[int | None] = [None] * n
        pending = [False] * n
        for i in range(n):
            k = keys[i]
            if first or k != cur:
                head = first
                first = False
                cur = k
                known = False
                bal = 0
            op = ops[i]
            if head and op > OP_SET_LAST:
                pending[i] = True
                if op == OP_RESERVE:
                    bal -= qty[i]
                elif op == OP_RELEASE:
                    bal += qty[i]
                after[i] = bal
                continue
            if op <= OP_SET_LAST:
                head = False
            status[i], known, bal = step(op, qty[i], known, bal)
            after[i] = bal if known else None
        out = (batch.append_column("status", pa.array(status, pa.string()))
               .append_column("balance_after", pa.array(after, pa.int64()))
               .append_column("pending", pa.array(pending, pa.bool_()))
               .append_column("pid", pa.array([pid] * n, pa.int32())))
        if held is not None:
            yield held.append_column("is_tail", pa.array([False] * held.num_rows, pa.bool_()))
        held = out
    if held is not None:
        tail = [False] * held.num_rows
        tail[-1] = True
        yield held.append_column("is_tail", pa.array(tail, pa.bool_()))


def _pass2(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay runs in order from the opening balance of the first that falls short."""
    cur = None
    known = False
    bal = 0
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        keys = batch.column("inventory_id").to_pylist()
        anchors = batch.column("anchor_pid").to_pylist()
        starts = batch.column("start_bal").to_pylist()
        ops = batch.column("op").to_pylist()
        qty = batch.column("quantity").to_pylist()
        status: list[str | None] = [None] * n
        after: list[int | None] = [None] * n
        for i in range(n):
            g = (keys[i], anchors[i])
            if g != cur:
                cur = g
                known = True
                bal = starts[i]
            status[i], known, bal = step(ops[i], qty[i], known, bal)
            after[i] = bal if known else None
        yield (batch.append_column("status", pa.array(status, pa.string()))
               .append_column("balance_after", pa.array(after, pa.int64())))


def ship_by_value(module: str = __name__) -> None:
    """Send a module's worker functions to Python workers by value.

    Workers then need only pyspark and pyarrow, not this package on their
    path; the functions are small and self-contained.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module])


def _openings(pass1: DataFrame) -> DataFrame:
    """``(pid, anchor_pid, opening, replay, start_bal)`` for each task's pending run.

    ``anchor_pid`` is the task that last left the key with a known balance,
    null if none did. ``opening`` holds as long as every earlier run since
    then was covered; from the first one that is not, ``replay`` is true and
    ``start_bal`` is that first run's opening balance.
    """
    quantity = F.col("quantity").cast("long")
    change = F.when(F.col("op") == OP_RESERVE, -quantity).when(F.col("op") == OP_RELEASE, quantity)
    runs = (pass1.where("pending").groupBy("inventory_id", "pid")
            .agg(F.max(F.when(F.col("op") == OP_RESERVE, -F.col("balance_after"))).alias("need"),
                 F.coalesce(F.sum(change), F.lit(0)).alias("net"))
            .withColumn("left", F.lit(None).cast("long")))
    tails = (pass1.where("is_tail AND NOT pending AND balance_after IS NOT NULL")
             .select("inventory_id", "pid", F.lit(None).cast("long").alias("need"),
                     F.lit(0).cast("long").alias("net"), F.col("balance_after").alias("left")))
    # a task's tail comes after its pending run
    place = [F.col("pid"), F.col("left").isNotNull()]
    so_far = Window.partitionBy("inventory_id").orderBy(*place).rowsBetween(Window.unboundedPreceding, 0)
    chain = Window.partitionBy("inventory_id", "anchor_pid").orderBy(*place)
    upto = chain.rowsBetween(Window.unboundedPreceding, 0)
    before = F.coalesce(F.sum("net").over(chain.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (runs.unionByName(tails)
            .withColumn("anchor_pid", F.last(F.when(F.col("left").isNotNull(), F.col("pid")), True).over(so_far))
            .withColumn("anchor_bal", F.last("left", True).over(so_far))
            .withColumn("opening", F.col("anchor_bal") + before)
            .withColumn("replay", F.bool_or(F.coalesce(F.col("need") > F.col("opening"), F.lit(False))).over(upto))
            .withColumn("start_bal", F.first(F.when(F.col("replay"), F.col("opening")), True).over(upto))
            .where(F.col("left").isNull())
            .select("pid", "anchor_pid", "opening", "replay", "start_bal"))


def stock_fold_rows(rows: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Fold ``fold_input`` rows; adds ``status`` and ``balance_after``.

    All input columns are carried through. See the module notes for the
    plan that keeps hot keys spread across tasks.
    """
    ship_by_value()
    spark = rows.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_schema = rows.schema
    base_cols = in_schema.fieldNames()
    ranged = rows.repartitionByRange(n, *ORDER).sortWithinPartitions(*ORDER)
    pass1 = materialize(ranged.mapInArrow(_pass1, _out_schema(in_schema, _PASS1_EXTRA)))

    # One row per task, so the broadcast is bounded by the partition count.
    pending = pass1.where("pending").join(F.broadcast(_openings(pass1)), "pid")
    covered = (F.when(F.col("anchor_pid").isNull(), INVALID)
               .when(F.col("op") == OP_RESERVE, ACCEPTED)
               .when(F.col("op") == OP_RELEASE, RELEASED).otherwise(INVALID))
    direct = pending.where("NOT replay").select(
        *base_cols, covered.alias("status"),
        (F.col("opening") + F.col("balance_after")).alias("balance_after"))
    short = (pending.where("replay").select(*base_cols, "anchor_pid", "start_bal")
             .repartition("inventory_id", "anchor_pid")
             .sortWithinPartitions("inventory_id", "anchor_pid", *ORDER[1:]))
    replayed = materialize(short.mapInArrow(_pass2, _out_schema(short.schema, _PASS1_EXTRA[:2]))
                           .select(*base_cols, "status", "balance_after"))
    settled = pass1.where("NOT pending").select(*base_cols, "status", "balance_after")
    return settled.unionByName(direct).unionByName(replayed)


def stock_fold(stock: DataFrame, items: DataFrame, num_partitions: int | None = None,
               keep_extra: bool = False) -> DataFrame:
    """Validated fold rows for decoded stock changes and item events."""
    folded = stock_fold_rows(fold_input(stock, items), num_partitions)
    if keep_extra:
        return folded
    return folded.select(*FOLD_COLUMNS)
