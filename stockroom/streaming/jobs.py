"""Streaming jobs. Each runs to the end of the available input and can be rerun.

Every job keeps its progress in a checkpoint folder, so a stop and restart
resumes after the last handled micro-batch; every sink publishes a
micro-batch once, keyed by its batch id. The ``(spark, base)`` forms read the
shop tables as file streams, run once with ``availableNow`` under a fresh
folder below ``spark.checkpoint.dir``, and return the published result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockroom.functions import vocab
from stockroom.operators import decode, fold
from stockroom.operators import verdicts as verdict_ops
from stockroom.operators.verdicts import VERDICT_COLUMNS
from stockroom.operators import outbox as ob
from stockroom.plans import events as event_jobs
from stockroom.plans.logs import label
from stockroom.plans.validation import verdict_messages
from stockroom.session import job_dir
from stockroom.sources.tables import table_path
from stockroom.streaming import stateful
from stockroom.streaming.io import (ChangeTable, finish, hold_batch, publish_once, run_available,
                                    send, start, table_stream, topic_stream)


# ------------------------------------------------------------ decoding streams

def inventory_changes_stream(stream: DataFrame) -> DataFrame:
    """Stock rows from a stream of inventory records (value, position and time only)."""
    return decode.stock_changes(stream)


def run_inventory_change_source(spark: SparkSession, source: str, out: str, checkpoint: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    stream = topic_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    parsed = decode.parse_inventory_changes(stream)

    def sink(df: DataFrame, batch_id: int) -> None:
        df = hold_batch(df)
        publish_once(decode.decode_inventory_changes(df), f"{out}/stock_rows", batch_id)
        publish_once(decode.inventory_quarantine_rows(df).select(*decode.QUARANTINE_COLUMNS),
                     f"{out}/quarantine", batch_id)
        df.unpersist()
    run_available(parsed.writeStream.foreachBatch(sink), checkpoint)
    return spark.read.parquet(f"{out}/stock_rows").select(*decode.INVENTORY_COLUMNS)


def inventory_change_source(spark: SparkSession, base: str) -> DataFrame:
    d = job_dir(spark, "inventory_change_source")
    return run_inventory_change_source(spark, table_path(base, "inventory_feed"), f"{d}/out",
                                       f"{d}/checkpoint")


def run_order_event_source(spark: SparkSession, source: str, out: str, checkpoint: str,
                           max_files_per_trigger: int | None = None,
                           kafka: dict[str, str] | None = None) -> DataFrame:
    """Item events from the orders, payments and shipments topics, with a quarantine."""
    stream = topic_stream(spark, source, kafka=kafka, topics=list(vocab.ORDER_TOPICS),
                          max_files_per_trigger=max_files_per_trigger)
    if kafka is None:
        stream = stream.where(F.col("topic").isin(*vocab.ORDER_TOPICS))
    parsed = decode.parse_event_payloads(decode.decode_event_records(stream))

    def sink(df: DataFrame, batch_id: int) -> None:
        df = hold_batch(df)
        publish_once(decode.explode_order_items(df), f"{out}/items", batch_id)
        publish_once(decode.event_quarantine_rows(df).select(*decode.QUARANTINE_COLUMNS),
                     f"{out}/quarantine", batch_id)
        df.unpersist()
    run_available(parsed.writeStream.foreachBatch(sink), checkpoint)
    return spark.read.parquet(f"{out}/items").select(*decode.ITEM_COLUMNS)


def order_event_source(spark: SparkSession, base: str) -> DataFrame:
    d = job_dir(spark, "order_event_source")
    return run_order_event_source(spark, table_path(base, "event_feed"), f"{d}/out",
                                  f"{d}/checkpoint")


# -------------------------------------------------------- stateful validation

BALANCES = "inventory_id string, balance long, last_event_ts timestamp"
#: Stored balances enter the fold before all of a micro-batch's rows.
_OPENING_TS = "0001-01-01 00:00:00"


def balance_store(out: str) -> ChangeTable:
    """The balance of each stock key after the last published micro-batch."""
    return ChangeTable(f"{out}/balances", ["inventory_id"], BALANCES)


def fold_batch(rows: DataFrame, balances: DataFrame) -> DataFrame:
    """Fold a micro-batch's rows, going on from the stored balances of its keys."""
    rows = rows.withColumn("quantity", F.col("quantity").cast("long"))
    opening = balances.where("balance IS NOT NULL").select(
        "inventory_id", F.lit(-1).alias("kind"), F.to_timestamp(F.lit(_OPENING_TS)).alias("event_ts"),
        F.col("balance").alias("quantity"), F.lit(fold.OP_SET).alias("op"))
    folded = fold.stock_fold_rows(rows.unionByName(opening, allowMissingColumns=True))
    return folded.where("kind >= 0").withColumn("quantity", F.col("quantity").cast("int"))


#: Where a verdict's order came from; messages carry it in their headers.
CAUSE = ["src_topic", "src_partition", "src_offset"]


def queue_records(messages: DataFrame) -> DataFrame:
    """Topic records without a key for messages with ``topic`` and ``value``."""
    headers = F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value")) for c in CAUSE])
    return messages.select("topic", F.lit(None).cast("binary").alias("key"), "value", headers.alias("headers"))


def start_stock_validation(spark: SparkSession, event_source: str, inventory_source: str,
                           out: str, checkpoint: str, interval: str | None = None,
                           max_files_per_trigger: int | None = None,
                           kafka: dict[str, str] | None = None) -> StreamingQuery:
    """Fold both feeds and decide verdicts, one micro-batch after another.

    Each micro-batch is folded like a table, so that a stock key with very many
    rows is spread over tasks; only the balances of its keys are read and
    written. All items of a record arrive together, so verdicts need no state
    of their own. Below ``out`` are ``validated_events`` (fold rows),
    ``verdicts`` (routed verdicts), ``topics`` (wire messages by topic, key
    null), ``quarantine``, and ``balances``, whose commit ends a micro-batch.
    With ``kafka`` options, both feeds are read from their topics and messages
    go to theirs; the sources aren't used. See :func:`stockroom.streaming.io.start` for ``interval``.
    """
    def feed(name: str, path: str, topics: list[str]) -> DataFrame:
        return topic_stream(spark, path, kafka, topics, max_files_per_trigger).withColumn("feed", F.lit(name))

    stream = feed("events", event_source, list(vocab.ORDER_TOPICS)).unionByName(
        feed("inventory", inventory_source, [vocab.INVENTORY_TOPIC]))
    store = balance_store(out)

    def sink(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        if store.committed(spark, batch_id):
            return
        df = hold_batch(df)
        events, changes = (df.where(F.col("feed") == name).drop("feed") for name in ("events", "inventory"))
        # Decoded once for both the fold and the quarantine.
        events = hold_batch(decode.kept_fields(decode.parsed_events(events)))
        changes = hold_batch(decode.kept_fields(decode.parsed_changes(changes)))
        df.unpersist()
        incoming = fold.fold_input(decode.stock_changes(changes), decode.item_events(events))
        rows = hold_batch(fold_batch(incoming, store.read(spark, batch_id, incoming)))
        publish_once(rows.select(*fold.FOLD_COLUMNS), f"{out}/validated_events", batch_id)
        publish_once(decode.event_quarantine(events, changes), f"{out}/quarantine", batch_id)
        for held in (events, changes):
            held.unpersist()
        routed = hold_batch(verdict_ops.routed_verdicts(rows).select(*VERDICT_COLUMNS))
        publish_once(routed, f"{out}/verdicts", batch_id)
        send(queue_records(verdict_messages(routed)), f"{out}/topics", batch_id, kafka)
        routed.unpersist()
        last = F.max_by(F.struct("balance_after", "event_ts"), F.struct(*fold.ORDER[1:])).alias("_b")
        store.commit(rows.groupBy("inventory_id").agg(last).select(
            "inventory_id", F.col("_b.balance_after").alias("balance"), F.col("_b.event_ts").alias("last_event_ts")), batch_id)
        rows.unpersist()
    return start(stream.writeStream.foreachBatch(sink), f"{checkpoint}/validation", interval)


def run_stock_validation_stream(spark: SparkSession, event_source: str, inventory_source: str,
                                out: str, checkpoint: str,
                                max_files_per_trigger: int | None = None) -> None:
    """Validate all records that are there; see :func:`start_stock_validation`."""
    finish(start_stock_validation(spark, event_source, inventory_source, out, checkpoint,
                                  max_files_per_trigger=max_files_per_trigger))


def _validation_run(spark: SparkSession, base: str, name: str) -> str:
    d = job_dir(spark, name)
    run_stock_validation_stream(spark, table_path(base, "event_feed"),
                                table_path(base, "inventory_feed"), f"{d}/out", f"{d}/checkpoint")
    return f"{d}/out"


def stock_validation_stream(spark: SparkSession, base: str) -> DataFrame:
    out = _validation_run(spark, base, "stock_validation_stream")
    return spark.read.parquet(f"{out}/verdicts").select(*VERDICT_COLUMNS)


def verdict_sinks(spark: SparkSession, base: str) -> DataFrame:
    """Wire messages as written to request.payments and rejected.orders, read back."""
    out = _validation_run(spark, base, "verdict_sinks")
    return spark.read.parquet(f"{out}/topics").select("topic", "value")


def balance_table_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Balances merged by stock key after every increment of the streaming fold."""
    out = _validation_run(spark, base, "balance_table_upsert")
    return balance_store(out).read(spark).where(F.col("balance").isNotNull())


def run_assemble_orders(spark: SparkSession, fold_source: str, out: str, checkpoint: str,
                        expiry_ms: int | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Verdicts from a stream of validated fold rows (with record columns).

    Below ``out`` are ``verdicts`` and ``waiting``, the incomplete records, whose
    commit ends a micro-batch.
    """
    reader = spark.readStream.schema(_FOLD_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = (reader.parquet(fold_source).select(*stateful.FOLD_OUT.fieldNames())
            .where((F.col("kind") == 1) & (F.col("aggregate_type") == "orders")))
    waiting = stateful.waiting_records(out)

    def sink(df: DataFrame, batch_id: int) -> None:
        if waiting.committed(df.sparkSession, batch_id):
            return
        before = waiting.read(df.sparkSession, batch_id, df)
        progress = hold_batch(stateful.add_items(df, before, expiry_ms))
        publish_once(stateful.assembled_verdicts(progress), f"{out}/verdicts", batch_id)
        waiting.commit(stateful.still_waiting(progress), batch_id)
        progress.unpersist()
    run_available(rows.writeStream.foreachBatch(sink), checkpoint)
    return spark.read.parquet(f"{out}/verdicts").select(
        "topic", "partition", "offset", "order_id", "total_items", "rejected_items",
        F.col("verdict").alias("status"))


_FOLD_RECORD_SCHEMA = stateful.FOLD_OUT


def assemble_orders_stream(spark: SparkSession, base: str) -> DataFrame:
    """Order verdicts assembled incrementally from the validated events table.

    The batch fold writes the validated events (with each item's record
    columns); the assembler reads them back as a stream and keeps per-record
    state until each order is complete.
    """
    from stockroom.plans.validation import fold_rows

    d = job_dir(spark, "assemble_orders_stream")
    fold_rows(spark, base).select(*stateful.FOLD_OUT.fieldNames()) \
        .write.mode("overwrite").parquet(f"{d}/validated_events")
    return run_assemble_orders(spark, f"{d}/validated_events", f"{d}/out", f"{d}/checkpoint")


# -------------------------------------------------------------- outbox streams

def run_outbox_route(spark: SparkSession, source: str, out: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    stream = table_stream(spark, source, "outbox", max_files_per_trigger)
    records = event_jobs.route_outbox(stream).select(*event_jobs.PUBLISH_COLUMNS)
    run_available(records.writeStream.foreachBatch(
        lambda df, i: publish_once(df, f"{out}/records", i, partition_by=["topic"])), checkpoint)
    return spark.read.parquet(f"{out}/records").select(*event_jobs.PUBLISH_COLUMNS)


def outbox_route_stream(spark: SparkSession, base: str) -> DataFrame:
    d = job_dir(spark, "outbox_route_stream")
    return run_outbox_route(spark, table_path(base, "outbox"), f"{d}/out", f"{d}/checkpoint")


def _winner_key() -> F.Column:
    return F.struct("created_at", ob.stage_rank(F.col("event_type")).alias("rank"), "event_id")


def run_order_status_merge(spark: SparkSession, orders: DataFrame, source: str, out: str,
                           checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge each increment of outbox events into the orders table.

    An order changes only when the increment's winning event beats the one
    already applied (by created_at, stage, then event_id), so an older event
    arriving late never overwrites a newer one.
    """
    table = ChangeTable(f"{out}/orders", ["order_id"], f"order_id string, status string, last_event_at timestamp_ntz, win {_WINNER_TYPE}")
    stream = table_stream(spark, source, "outbox", max_files_per_trigger)

    def merge(df: DataFrame, batch_id: int) -> None:
        best = (ob.with_payload(df).where(F.col("order_id").isNotNull())
                .withColumn("status", ob.event_status(F.col("event_type"))).where(F.col("status").isNotNull())
                .groupBy("order_id").agg(F.max_by(F.struct("status", F.col("created_at").alias("last_event_at")),
                                                  _winner_key()).alias("_n"), F.max(_winner_key()).alias("win")))
        best = hold_batch(best.select("order_id", "_n.*", "win"))
        applied = table.read(df.sparkSession, batch_id, best).select("order_id", F.col("win").alias("_applied"))
        newer = F.col("_applied").isNull() | (F.col("win") > F.col("_applied"))
        table.commit(best.join(applied, "order_id", "left").where(newer).drop("_applied"), batch_id)
        best.unpersist()
    run_available(stream.writeStream.foreachBatch(merge), checkpoint)
    changed = table.read(spark).select("order_id", F.col("status").alias("_status"), "last_event_at")
    return orders.join(changed, "order_id", "left").select(
        "order_id", "cust_id", F.coalesce("_status", "order_status").alias("status"), "last_event_at")


_WINNER_TYPE = "struct<created_at:timestamp_ntz,rank:int,event_id:string>"


def order_status_merge(spark: SparkSession, base: str) -> DataFrame:
    from stockroom.sources.tables import read_table
    d = job_dir(spark, "order_status_merge")
    orders = read_table(spark, base, "purchase_orders")
    return run_order_status_merge(spark, orders, table_path(base, "outbox"), f"{d}/out",
                                  f"{d}/checkpoint")


# ---------------------------------------------------------------- CDC replica

REPLICA_COLUMNS = ["inventory_id", "product_id", "warehouse_id", "quantity", "updated_at",
                   "last_offset"]


def cdc_actions(parsed: DataFrame) -> DataFrame:
    """Applicable change records: upserts (r, c, u with an after image) and deletes (d with a before)."""
    upsert = (F.col("reason").isNull() & F.col("op").isin("r", "c", "u"))
    delete = (F.col("op") == "d") & F.col("before_inventory_id").isNotNull()
    act = parsed.where(upsert | delete)
    return act.select(
        F.when(upsert, F.col("inventory_id")).otherwise(F.col("before_inventory_id"))
        .alias("inventory_id"),
        F.when(upsert, F.struct("product_id", "warehouse_id", "quantity", "updated_at"))
        .alias("image"),
        F.struct(F.col("ts_ms"), "topic", "partition", "offset").alias("pos"))


def replica_merge(current: DataFrame, actions: DataFrame) -> DataFrame:
    """Per key, keep the latest applied change by position; a delete leaves a tombstone."""
    both = current.select("inventory_id", "image", "pos").unionByName(actions)
    return both.groupBy("inventory_id").agg(F.max_by(F.struct("image", "pos"), "pos").alias("_l")) \
        .select("inventory_id", F.col("_l.image").alias("image"), F.col("_l.pos").alias("pos"))


def replica_rows(table: DataFrame) -> DataFrame:
    live = table.where(F.col("image").isNotNull())
    return live.select("inventory_id", "image.product_id", "image.warehouse_id", "image.quantity",
                       "image.updated_at", F.col("pos.offset").alias("last_offset"))


def run_inventory_cdc_replica(spark: SparkSession, source: str, out: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    table = ChangeTable(f"{out}/replica", ["inventory_id"], _REPLICA_STATE)
    stream = decode.parse_inventory_changes(
        topic_stream(spark, source, max_files_per_trigger=max_files_per_trigger))

    def merge(df: DataFrame, batch_id: int) -> None:
        acts = hold_batch(cdc_actions(df))
        current = table.read(df.sparkSession, batch_id, acts)
        newest = replica_merge(current, acts)
        table.commit(newest.join(current.select("inventory_id", "pos"), ["inventory_id", "pos"], "left_anti"), batch_id)
        acts.unpersist()
    run_available(stream.writeStream.foreachBatch(merge), checkpoint)
    return replica_rows(table.read(spark))


_REPLICA_STATE = ("inventory_id string, "
                  "image struct<product_id:string,warehouse_id:string,quantity:int,updated_at:timestamp_ntz>, "
                  "pos struct<ts_ms:bigint,topic:string,partition:int,offset:bigint>")


def inventory_cdc_replica(spark: SparkSession, base: str) -> DataFrame:
    d = job_dir(spark, "inventory_cdc_replica")
    return run_inventory_cdc_replica(spark, table_path(base, "inventory_feed"), f"{d}/out",
                                     f"{d}/checkpoint")


# ---------------------------------------------------------------- log tail

def run_log_stream_tail(spark: SparkSession, source: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-minute entry and error counts per service, kept current as logs arrive.

    Exported duplicates are dropped by id across micro-batches (the ids seen
    are kept as state); late entries still update their minute. Each
    micro-batch's changed counts are added to a table of changes.
    """
    stream = table_stream(spark, source, "service_logs", max_files_per_trigger)
    counts = (stream.dropDuplicates(["id"])
              .groupBy(label("service_name").alias("service_name"),
                       F.date_trunc("minute", "ts").alias("minute"))
              .agg(F.count(F.lit(1)).alias("entries"),
                   F.count_if(label("level") == "ERROR").alias("errors")))
    table = ChangeTable(f"{out}/minutes", ["service_name", "minute"],
                        "service_name string, minute timestamp_ntz, entries long, errors long")

    def merge(df: DataFrame, batch_id: int) -> None:
        df = hold_batch(df)
        table.commit(df, batch_id)
        df.unpersist()
    run_available(counts.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    return table.read(spark)


def log_stream_tail(spark: SparkSession, base: str) -> DataFrame:
    d = job_dir(spark, "log_stream_tail")
    return run_log_stream_tail(spark, table_path(base, "service_logs"), f"{d}/out",
                               f"{d}/checkpoint")
