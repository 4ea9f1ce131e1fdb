"""Integer texts, outbox appends and keyed state outside of a prepared session."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockroom.functions import jsonx
from stockroom.plans import lifecycle
from stockroom.streaming import jobs

PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def test_integer_text_has_nothing_behind_its_digits(spark):
    df = spark.createDataFrame([('"12"',), ('"12\\n"',), ('"-3"',), ('" 3"',)], "v string")
    got = [r[0] for r in df.select(jsonx.int_value(jsonx.parse(F.col("v")))).collect()]
    assert got == [12, None, -3, None]


def test_append_writes_each_event_once(spark, scratch):
    events = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "event_id string, n int")
    path = f"{scratch}/outbox"
    assert lifecycle.append_events(events, path) == 2
    more = events.union(spark.createDataFrame([("c", 3)], events.schema))
    assert lifecycle.append_events(more, path) == 1
    assert sorted(r.event_id for r in spark.read.parquet(path).collect()) == ["a", "b", "c"]


def test_keyed_state_in_a_session_with_the_default_store(spark, sf0001):
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    try:
        assert jobs.assemble_orders_stream(spark, sf0001).count() > 0
    finally:
        spark.conf.set(PROVIDER, before)
