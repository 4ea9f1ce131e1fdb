"""Stock versions against changes applied one after another, and running values over many tasks."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stockroom.operators import decode
from stockroom.operators.ordered import running
from stockroom.sources.tables import read_table

EPOCH = dt.datetime(1970, 1, 1)


def versions_of(actions) -> list[tuple]:
    last = {}
    for a in sorted((a for a in actions if a.pos.ts_ms is not None), key=lambda a: tuple(a.pos)):
        last[a.inventory_id, a.pos.ts_ms] = a.image and tuple(a.image)[:3]
    out: dict = {}
    for (key, ts), image in sorted(last.items(), key=lambda x: x[0]):
        mine = out.setdefault(key, [])
        open_ = mine[-1] if mine and mine[-1][-1] is None else None
        if open_ and image != tuple(open_[2:5]):
            open_[-1] = EPOCH + dt.timedelta(milliseconds=ts)
            open_ = None
        if image and not open_:
            mine.append([key, len(mine) + 1, *image, EPOCH + dt.timedelta(milliseconds=ts), None])
    return sorted((tuple(v) for mine in out.values() for v in mine), key=str)


def rows(df) -> list[tuple]:
    ntz = [F.col(c).cast("timestamp_ntz") for c in ("valid_from", "valid_to")]
    return sorted((tuple(r) for r in df.select(*df.columns[:5], *ntz).collect()), key=str)


def test_running_values_of_a_key_that_covers_many_tasks(spark):
    rng = random.Random(4)
    data = [(rng.choice(["hot"] * 6 + ["a", "z", None]), i, rng.choice([None, None, i])) for i in range(2000)]
    frame = spark.createDataFrame(data, "k string, at int, v int").repartition(5)
    got = running(frame, "k", ["at"], {"seen": F.col("v").isNotNull()}, {"before": F.col("v")}).collect()
    assert len({r.task for r in got if r.k == "hot"}) > 2
    state: dict = {}
    want = {}
    for k, at, v in data:
        count, last = state.get(k, (0, None))
        want[at] = (count + (v is not None), last)
        state[k] = want[at][0], last if v is None else v
    assert {r["at"]: (r.seen, r.before) for r in got} == want
