"""Order verdicts that depend on each other across stock keys.

Where a refused or failed order gives stock back, one key's balance depends on
what happens to the same orders on other keys, so no key can be folded by
itself. Applied in order of time, though, each record needs only the balances
that the records before it left.

So time is cut into *blocks* of about equally many rows. A task applies the
records of one block one after another, on all stock keys. It starts from the
balances that the blocks before leave. At first, these are guessed: a key has
what it was last set to. A block also says between which opening balances all its
decisions stay the same. Within them it only passes a difference on, so one sum
over the blocks corrects all balances, and just the blocks that would decide
otherwise are worked through again, until none is. The first block is right at
once, and each further round makes at least one more block final.

Besides balances, a block hands on what an order still holds of a key, where a
later block has a release of it, and verdicts that decide about later returns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.operators import fold
from stockroom.operators.fold import OP_RELEASE, OP_RESERVE, OP_SET_LAST, ORDER
from stockroom.operators.ordered import running
from stockroom.session import materialize, store

#: Rows that return what an order took, once it has failed, have this kind.
RETURN_KIND = -1
SEGMENT = ["inventory_id", "segment"]
#: Rows that one task applies in order, about.
BLOCK_ROWS = 1_000_000
#: What a block says: a record's verdict, or with a ``target``, a value for that later block. A balance
#: comes with the opening balance that it builds on. With itself as the target, a block says from ``low``
#: to ``high`` (null: any) which opening balances lead to the same decisions.
_SAID = ("block int, target int, inventory_id string, order_id string, topic string, partition int, offset long, "
         "value long, changed boolean, opening long, low long, high long")
_RECORD = ["topic", "partition", "offset"]


def with_segments(rows: DataFrame) -> DataFrame:
    """Fold rows with ``segment``: how many stock changes the key has had, the row's own included."""
    return running(rows, "inventory_id", ORDER[1:], counts={"segment": F.col("op") <= OP_SET_LAST})


class _Stock:
    """Balances of known keys, what orders hold of them, and verdicts, as records are applied."""

    def __init__(self, whole: bool):
        self.whole = whole
        self.balances: dict = {}
        self.held: dict = {}
        self.accepted: dict = {}
        self.openings: dict = {}  # key: opening balance, and how much less or more of it changes no decision
        self.unset: dict = {}  # those of keys without a stock change so far

    def open(self, key, balance: int | None) -> None:
        self.balances[key] = balance
        if balance is not None:
            self.openings[key] = self.unset[key] = [balance, None, None]

    def set(self, key, quantity: int) -> None:
        self.balances[key] = quantity
        self.unset.pop(key, None)

    def covers(self, key, quantity: int) -> bool:
        spare = self.balances[key] - quantity
        opening = self.unset.get(key)
        if opening is not None:
            side, room = (1, spare) if spare >= 0 else (2, -spare - 1)
            if opening[side] is None or room < opening[side]:
                opening[side] = room
        return spare >= 0

    def add(self, key, quantity: int) -> None:
        if self.balances.get(key) is not None:
            self.balances[key] += quantity

    def take(self, owner, key, quantity: int) -> None:
        self.balances[key] -= quantity
        self.held[owner, key] = self.held.get((owner, key), 0) + quantity

    def apply(self, record: tuple, items: list[tuple]) -> bool:
        """Apply a record's items ``(op, key, quantity, order, decides)``; returns whether it is accepted."""
        accepted, wanted = True, []
        for op, key, quantity, order, decides in items:
            owner, balance = record if order is None else order, self.balances.get(key)
            covered = balance is not None or not self.whole
            if op == OP_RELEASE:
                left = self.held.get((owner, key), 0)
                back = min(quantity, left)
                self.held[owner, key] = left - back
                self.add(key, back)
            elif op != OP_RESERVE:
                covered = False
            elif balance is not None:
                covered = self.covers(key, quantity)
                if covered and self.whole:
                    wanted.append((owner, key, quantity))
                elif covered:
                    self.take(owner, key, quantity)
            accepted = accepted and (covered or not decides)
        if accepted:
            for one in wanted:
                self.take(*one)
        self.accepted[record] = accepted
        return accepted


def _apply_block(whole: bool):
    """Apply one block's sorted rows: values from earlier blocks, its own rows, then values to hand on."""

    def said(rows: list[tuple]) -> pa.RecordBatch:
        types = (pa.int32(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.bool_(),
                 pa.int64(), pa.int64(), pa.int64())
        names = ("block", "target", "inventory_id", "order_id", "topic", "partition", "offset", "value", "changed",
                 "opening", "low", "high")
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stock, record, items, out, at = _Stock(whole), None, [], [], None
        for batch in batches:
            for (block, phase, target, kind, op, key, quantity, order, decides, *place) in zip(
                    *(column.to_pylist() for column in batch.columns)):
                place = tuple(place)
                if items and (phase or kind != 1 or place != record):
                    out.append((block, None, None, None, *record, int(stock.apply(record, items)), False, None, None, None))
                    items = []
                at = block
                if phase == 0 and kind == 1:
                    record = place
                    items.append((op, key, quantity, order, decides))
                elif phase == 0 and kind == RETURN_KIND:
                    if stock.accepted.get(place):
                        stock.add(key, quantity)
                elif phase == 0:
                    stock.set(key, quantity)
                elif place[2] is None and order is None:
                    if phase < 0:
                        stock.open(key, quantity)
                    else:
                        out.append((block, target, key, None, *place, stock.balances.get(key), False,
                                    stock.unset.get(key, (None,))[0], None, None))
                else:
                    values, name = (stock.accepted, place) if place[2] is not None else (stock.held, (order, key))
                    if phase < 0:
                        values[name] = quantity
                    else:
                        value = int(values.get(name, 0))
                        out.append((block, target, key, order, *place, value, value != quantity, None, None, None))
            if out:
                yield said(out)
                out = []
        out = [(at, at, key, None, None, None, None, None, False, opening, None if less is None else opening - less,
                None if more is None else opening + more) for key, (opening, less, more) in stock.openings.items()]
        if items:
            out.append((at, None, None, None, *record, int(stock.apply(record, items)), False, None, None, None))
        if out:
            yield said(out)

    return apply


def _handed_on(rows: DataFrame) -> DataFrame:
    """The values that blocks need from earlier ones, with a first guess of each."""
    op, none = F.col("op"), F.lit(None)
    place = F.struct(*ORDER[1:])
    is_set = op <= OP_SET_LAST
    by_block = Window.partitionBy("inventory_id").orderBy("block")
    balances = (rows.groupBy("inventory_id", "block")
                .agg(F.min_by(is_set, place).alias("_fresh"), F.max_by(F.when(is_set, F.col("quantity")), F.when(is_set, place)).alias("_set"))
                .select("inventory_id", F.col("block").alias("target"), "_fresh", F.lag("block").over(by_block).alias("block"),
                        F.last("_set", True).over(by_block.rowsBetween(Window.unboundedPreceding, -1)).alias("value"))
                .where("NOT _fresh AND block IS NOT NULL")
                .select("block", "target", "inventory_id", none.alias("order_id"), *(none.alias(c) for c in _RECORD), "value"))

    blocks = F.array_sort(F.collect_set("block"))
    last = F.max(F.when(op == OP_RELEASE, F.col("block")))
    steps = F.transform("_blocks", lambda b, i: F.struct(b.alias("block"), F.get("_blocks", i + 1).alias("target")))
    held = (rows.where(op.isin(OP_RESERVE, OP_RELEASE) & (F.col("kind") == 1) & F.col("order_id").isNotNull())
            .groupBy("order_id", "inventory_id").agg(blocks.alias("_blocks"), last.alias("_last"))
            .where(F.col("_last") > F.col("_blocks")[0])
            .select("order_id", "inventory_id", "_last", F.explode(steps).alias("_step")).where("_step.target <= _last")
            .select("_step.*", "inventory_id", "order_id", *(none.alias(c) for c in _RECORD), F.lit(0).alias("value")))

    back = F.col("kind") == RETURN_KIND
    verdicts = (rows.where("kind <> 0").groupBy("record")
                .agg(F.max(F.when(~back, F.col("block"))).alias("block"), F.collect_set(F.when(back, F.col("block"))).alias("_targets"))
                .select("block", F.explode("_targets").alias("target"), "record").where("target > block")
                .select("block", "target", none.alias("inventory_id"), none.alias("order_id"), "record.*", F.lit(0).alias("value")))
    every = balances.unionByName(held).unionByName(verdicts).withColumns(
        {"changed": F.lit(True)} | {c: none for c in ("opening", "low", "high")})
    return every.to(rows.sparkSession.createDataFrame([], _SAID).schema)


def _corrected(balances: DataFrame) -> DataFrame:
    """Balances handed on, with ``value`` as it is once every block starts from what the one before leaves."""
    by_block = Window.partitionBy("inventory_id").orderBy("block")
    chain = Window.partitionBy("inventory_id", "_chain").orderBy("block")
    off = F.when(F.col("opening").isNotNull(), F.col("_before") - F.col("opening")).otherwise(0)
    return (balances.withColumn("_before", F.lag("value").over(by_block))
            .withColumn("_chain", F.count_if(F.col("opening").isNull()).over(by_block))
            .withColumn("value", F.col("value") + F.sum(off).over(chain)).drop("_before", "_chain"))


def settle(rows: DataFrame, whole: bool, block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, int]:
    """``(record, accepted)`` for each order record, and the number of rounds.

    ``rows`` is fold input with two more columns: ``record``, the order record
    that a row belongs to, and ``decides``, whether an item that stock doesn't
    cover rejects its record. With ``whole``, an order takes either all its
    items or nothing, and an item on an unknown key rejects it. Without, each
    covered item is taken whatever the verdict. Releases give back at most what
    their order still has. Rows of :data:`RETURN_KIND` give their whole quantity
    back if the record that they name is accepted. ``rows`` is read twice.
    """
    fold.ship_by_value(__name__)
    n = max(1, -(-rows.count() // block_rows))
    rows = store(rows.select(*ORDER, "op", F.col("quantity").cast("long").alias("quantity"), "order_id", "record", "decides")
                 .repartitionByRange(n, *ORDER[1:-1]).withColumn("block", F.spark_partition_id()), "blocks", "block")
    own = rows.select("block", F.lit(0).alias("phase"), F.lit(None).cast("int").alias("target"), "kind", "op", "inventory_id",
                      "quantity", "order_id", "decides", *(F.col("record")[c].alias(f"_{c}") for c in _RECORD), *ORDER[1:2], *ORDER[3:])
    todo = list(range(n))
    latest, rounds = [(materialize(_handed_on(rows)), set(todo))], 0
    is_balance = "target > block AND order_id IS NULL AND topic IS NULL"

    def now(condition: str) -> DataFrame:
        return reduce(DataFrame.unionByName, [one.where(condition).where(F.col("block").isin(list(of))) for one, of in latest])

    balances = now(is_balance)

    def values(phase: int) -> DataFrame:
        """Values that blocks open with (-1) or hand on (1)."""
        block = F.col("target" if phase < 0 else "block")
        return balances.unionByName(now(f"target > block AND NOT ({is_balance})")).where(block.isin(todo)).select(
            block.alias("block"), F.lit(phase).alias("phase"), "target", "inventory_id", F.col("value").alias("quantity"), "order_id",
            *(F.col(c).alias(f"_{c}") for c in _RECORD))

    while todo:
        rounds += 1
        task = F.array_position(F.array(*map(F.lit, todo)), F.col("block")).cast("int") - 1
        given = own.where(F.col("block").isin(todo))
        for phase in (-1, 1):
            given = given.unionByName(values(phase), allowMissingColumns=True)
        given = given.repartitionById(len(todo), task).sortWithinPartitions("phase", *ORDER[1:]).drop(ORDER[1], *ORDER[3:])
        said = materialize(given.mapInArrow(_apply_block(whole), _SAID))
        latest = [(one, of - set(todo)) for one, of in latest if of - set(todo)] + [(said, set(todo))]
        balances = materialize(_corrected(now(is_balance)))
        same = now("target = block").select("target", "inventory_id", "low", "high")
        moved = balances.select("target", "inventory_id", "value").join(same, ["target", "inventory_id"]).where("value < low OR value > high")
        todo = sorted(r.target for r in said.where("changed").select("target").union(moved.select("target")).distinct().collect())
    decided = now("target IS NULL").groupBy(F.struct(*_RECORD).alias("record")).agg(F.min("value").alias("value"))
    return decided.select("record", (F.col("value") == 1).alias("accepted")), rounds
