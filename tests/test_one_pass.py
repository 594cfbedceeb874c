"""The one-pass store/upfront aggregation equals the joins of separate series it replaces."""

from __future__ import annotations

from datetime import date

import pytest
from conftest import odd_tables, tables

from rescind import jobs
from rescind.operators import daily
from rescind.plans import reports

AS_OF = date(2027, 1, 10)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def _folders():
    return [tables("sf0.01")] + ([odd_tables()] if odd_tables() else [])


def _scans(df, table):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum(1 for line in plan.splitlines() if "FileScan" in line and f"/{table}.parquet" in line)


@pytest.mark.parametrize("folder", _folders())
def test_inner_and_left_series_equal_the_joins(spark, folder):
    r = jobs.report_inputs(spark, folder, AS_OF)
    store = reports.store_share_daily(r).select("cancelled_date", "store_cancellation_ordershare")
    upfront = reports.upfront_share_daily(r).select("cancelled_date", "upfront_cancellation_ordershare")
    dates = r.lines.select("cancelled_date").distinct()
    assert _sorted(jobs.join_daily_metrics_inner(spark, folder, AS_OF)) == _sorted(
        daily.join_daily_metrics_inner(store, upfront)
    )
    assert _sorted(jobs.join_daily_metrics_left(spark, folder, AS_OF)) == _sorted(
        daily.join_daily_metrics_left(dates, store, upfront)
    )


@pytest.mark.parametrize("folder", _folders())
def test_combined_equals_inner_join_of_share_reports(spark, folder):
    r = jobs.report_inputs(spark, folder, AS_OF)
    store = reports.store_share_daily(r)
    upfront = reports.upfront_share_daily(r)
    joined = daily.join_daily_metrics_inner(store, upfront)
    got = reports.combined_amount_share(r).select(
        "cancelled_date",
        "store_cancellation_amount",
        "store_cancellation_ordershare",
        "upfront_cancellation_amount",
        "upfront_cancellation_ordershare",
    )
    assert _sorted(got) == _sorted(joined.select(*got.columns))


@pytest.mark.parametrize("folder", _folders())
def test_order_volumes_equal_the_two_denominators(spark, folder):
    r = jobs.report_inputs(spark, folder, AS_OF)
    packed, created = daily.split_order_volumes(daily.daily_order_volumes(r.orders, r.cfg))
    assert _sorted(packed) == _sorted(r.packed)
    assert _sorted(created) == _sorted(r.created)


def test_combined_reads_each_input_once(spark):
    df = jobs.combined_amount_share(spark, tables("sf0.001"), AS_OF)
    assert _scans(df, "store_order_items") == 1
    assert _scans(df, "store_orders") == 1
