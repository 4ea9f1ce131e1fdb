"""Physical plan checks: no row-at-a-time Python, pruned and filtered scans."""

from __future__ import annotations

import pytest

from stockroom.plans import lifecycle, tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf0001):
    p = plan(lifecycle.order_status_job(spark, sf0001))
    scans = [line for line in p.splitlines() if "FileScan" in line and "outbox" in line]
    assert scans
    assert all("metadata" not in s and "aggregate_id" not in s for s in scans)
    p = plan(tables.warehouse_demand_daily(spark, sf0001))
    assert "PushedFilters: [IsNotNull(quantity), IsNotNull(price), GreaterThan(quantity,0)" in p
