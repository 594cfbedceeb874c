"""The sketch-based dashboards stay within their error bounds of the exact reports."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from conftest import odd_tables, tables

from rescind import jobs
from rescind.operators import approx

AS_OF = date(2027, 1, 10)


def _folders():
    out = [tables("sf0.01")]
    if odd_tables():
        out.append(odd_tables())
    return out


@pytest.mark.parametrize("folder", _folders())
def test_approx_daily_cancelled_orders_within_five_percent(spark, folder):
    exact = {r.cancelled_date: r.cancelled_orders for r in jobs.agg_count_distinct(spark, folder, AS_OF).collect()}
    approx = {
        r.cancelled_date: r.approx_cancelled_orders
        for r in jobs.approx_daily_cancelled_orders(spark, folder, AS_OF).collect()
    }
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n, (day, approx[day], n)


@pytest.mark.parametrize("folder", _folders())
def test_approx_store_share_within_eleven_percent(spark, folder):
    exact = {
        r.cancelled_date: r.store_cancellation_ordershare
        for r in jobs.store_cancellation_share(spark, folder, AS_OF).collect()
    }
    approx = {
        r.cancelled_date: r.approx_store_cancellation_ordershare
        for r in jobs.approx_store_cancellation_share(spark, folder, AS_OF).collect()
    }
    assert set(approx) == set(exact)
    for day, share in exact.items():
        if share is None:
            assert approx[day] is None, day
        else:
            assert approx[day] is not None and abs(approx[day] - share) <= 0.11 * share, (day, approx[day], share)


@pytest.mark.parametrize("orders", [1, 8, 12, 15, 19, 40, 300])
def test_error_bound_holds_on_days_of_any_size(spark, orders):
    """2,000 made-up days of the same number of orders each."""
    lines = spark.range(2000 * orders).selectExpr(
        f"date_add(date'2021-01-01', cast(id div {orders} as int)) as cancelled_date", "concat('W', id * 7919) as external_order_id"
    )
    worst = approx.approx_daily_cancelled_orders(lines).selectExpr(f"max(abs(approx_cancelled_orders - {orders})) as off").first().off
    assert worst <= 0.05 * orders


def test_stored_summaries_answer_for_any_period(spark):
    folder = tables("sf0.01")
    lines = jobs.cancellation_lines(spark, folder).select("cancelled_date", "external_order_id").distinct().toPandas()
    found = {r.cancelled_date: r for r in jobs.rolling_cancelled_orders(spark, folder).collect()}
    assert set(found) == set(lines.cancelled_date)

    def exact(first, last):
        return lines[(lines.cancelled_date >= first) & (lines.cancelled_date <= last)].external_order_id.nunique()

    for day, row in found.items():
        for days in (28, 84):
            known = exact(day - timedelta(days=days - 1), day)
            assert abs(row[f"approx_orders_{days}_days"] - known) <= 0.05 * known, (day, days)
    summaries = approx.daily_order_summaries(jobs.cancellation_lines(spark, folder))
    quarter = date(2024, 1, 1), date(2024, 3, 31)
    assert abs(approx.orders_in_period(summaries, *quarter).first()[0] - exact(*quarter)) <= 0.05 * exact(*quarter)
    assert approx.orders_in_period(summaries, date(1950, 1, 1), date(1950, 1, 2)).first()[0] == 0
