"""Running values along each key's rows in order, however many rows one key has.

A window over a key puts all its rows into one task. Here rows are dealt out by
ranges of key and order, so that such a key covers many tasks. Each task works
out the running values of its own rows; what a key brings along from the tasks
before is then added from a table with one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import materialize


def running(rows: DataFrame, key: str, order: Sequence[str], counts: Mapping[str, Column] | None = None,
            latest: Mapping[str, Column] | None = None) -> DataFrame:
    """``rows`` with running values per ``key`` in ``order``, and the ``task`` that holds each row.

    For each of ``counts``, the number of rows up to this one that meet the
    condition; for each of ``latest``, the last value that is not null among the
    rows before this one. Rows of equal order count as following each other in
    any order. The null key is a key like any other.
    """
    counts, latest = counts or {}, latest or {}
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    here = Window.partitionBy("task", key).orderBy(*order)
    upto, before = (here.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    local = materialize(
        rows.repartitionByRange(n, key, *order).withColumn("task", F.spark_partition_id())
        .withColumns({f"_value_{name}": value for name, value in latest.items()})
        .withColumns({name: F.count_if(condition).over(upto) for name, condition in counts.items()}
                     | {name: F.last(f"_value_{name}", True).over(before) for name in latest}))

    # Ranges are in order of the key, so only a task's last key can go on in the next one.
    ends = {name: F.col(name) for name in counts} | {name: F.coalesce(f"_value_{name}", name) for name in latest}
    last_row = F.max_by(F.struct(key, *(value.alias(f"_{name}") for name, value in ends.items())), F.struct(key, *order))
    tasks = local.groupBy("task").agg(last_row.alias("_end")).select("task", "_end.*")
    along = Window.partitionBy(key).orderBy("task").rowsBetween(Window.unboundedPreceding, 0)
    carried = tasks.select(
        F.lead("task").over(Window.orderBy("task")).alias("_into"), F.col(key).alias("_key"),
        *(F.sum(f"_{name}").over(along).alias(f"_{name}") for name in counts),
        *(F.last(f"_{name}", True).over(along).alias(f"_{name}") for name in latest))
    joined = local.join(F.broadcast(carried), (F.col("task") == F.col("_into")) & F.col(key).eqNullSafe(F.col("_key")), "left")
    return joined.select(*rows.columns, "task", *((F.col(name) + F.coalesce(f"_{name}", F.lit(0))).alias(name) for name in counts),
                         *(F.coalesce(name, f"_{name}").alias(name) for name in latest))
