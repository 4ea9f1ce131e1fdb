"""Order assembly from items that may arrive in different micro-batches.

What has arrived of an incomplete record (topic, partition, offset) waits in a
table until its last item is there. A micro-batch sums up its own items first
and then looks up only the records that it touches, so its cost follows its own
size. Incomplete records wait without limit unless an expiry is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockroom.functions import vocab
from stockroom.operators.verdicts import RECORD, item_map_json
from stockroom.streaming.io import ChangeTable

FOLD_OUT = T.StructType([
    T.StructField("inventory_id", T.StringType()),
    T.StructField("kind", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("item_pos", T.IntegerType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("aggregate_type", T.StringType()),
    T.StructField("total_items", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("balance_after", T.LongType()),
])

#: Items of a record so far; ``seen`` is null once its verdict is out.
_PROGRESS = ("order_id string, total_items int, event_ts timestamp, seen long, rejected_items long, rejects boolean, "
             "entries array<struct<inventory_id:string,item_pos:int,quantity:int>>, touched timestamp")
_WAITS = "seen IS NOT NULL"


def waiting_records(out: str) -> ChangeTable:
    """Incomplete records below ``out``; those with a verdict leave the table when it is next written whole."""
    return ChangeTable(f"{out}/waiting", RECORD, f"topic string, partition int, offset long, {_PROGRESS}", keep=_WAITS)


def add_items(items: DataFrame, waiting: DataFrame, expiry_ms: int | None = None) -> DataFrame:
    """Progress of the records that ``items`` (fold rows) belong to, going on from the ``waiting`` ones.

    ``complete`` says whether all items are there, ``waited`` whether some had
    come before. With ``expiry_ms``, what came before is forgotten if no item
    followed for that long.
    """
    rejected = F.col("status") == vocab.REJECTED
    new = items.groupBy(*RECORD).agg(
        F.first("order_id").alias("order_id"), F.first("total_items").alias("total_items"), F.first("event_ts").alias("event_ts"),
        F.count(F.lit(1)).alias("seen"), F.count_if(rejected).alias("rejected_items"),
        F.coalesce(F.bool_or(rejected & (F.col("item_pos") < F.col("total_items") - 1)), F.lit(False)).alias("rejects"),
        F.collect_list(F.struct("inventory_id", "item_pos", "quantity")).alias("entries"))
    waiting = waiting.where(_WAITS)
    if expiry_ms:
        waiting = waiting.where(F.col("touched") > F.timestamp_add("MILLISECOND", F.lit(-expiry_ms), F.current_timestamp()))
    before = waiting.select(*RECORD, F.struct("order_id", "total_items", "event_ts", "seen", "rejected_items", "rejects", "entries").alias("_b"))
    both = new.join(before, RECORD, "left")
    had = F.col("_b").isNotNull()
    return both.select(
        *RECORD, *(F.when(had, F.col("_b")[c]).otherwise(F.col(c)).alias(c) for c in ("order_id", "total_items", "event_ts")),
        *((F.col(c) + F.coalesce(F.col("_b")[c], F.lit(0))).alias(c) for c in ("seen", "rejected_items")),
        (F.col("rejects") | F.coalesce("_b.rejects", F.lit(False))).alias("rejects"),
        F.when(had, F.concat("_b.entries", "entries")).otherwise(F.col("entries")).alias("entries"),
        F.current_timestamp().alias("touched"), had.alias("waited")).withColumn("complete", F.col("seen") >= F.col("total_items"))


def assembled_verdicts(progress: DataFrame) -> DataFrame:
    """One verdict for each record that :func:`add_items` found complete."""
    return progress.where("complete").select(
        *RECORD, "order_id", "total_items", "event_ts", F.col("rejected_items").cast("int").alias("rejected_items"),
        F.when(F.col("rejects"), vocab.REJECTED).otherwise(vocab.ACCEPTED).alias("verdict"),
        item_map_json(F.col("entries")).alias("order_items"))


def still_waiting(progress: DataFrame) -> DataFrame:
    """Changes to the table of waiting records: incomplete ones, and those that need not wait any more."""
    return progress.where("NOT complete OR waited").select(*RECORD, *(
        F.when(~F.col("complete"), F.col(c)).alias(c)
        for c in ("order_id", "total_items", "event_ts", "seen", "rejected_items", "rejects", "entries", "touched")))
