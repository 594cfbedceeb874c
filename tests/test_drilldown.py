"""Finer views agree with the reports they break down."""

from __future__ import annotations

from datetime import date

from conftest import tables
from pyspark.sql import functions as F

from rescind import jobs
from rescind.config import as_config
from rescind.operators import classify, merge

AS_OF = date(2027, 1, 10)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_stores_add_up_to_the_daily_value(spark):
    folder = tables("sf0.001")
    stores = jobs.store_rejection_by_store(spark, folder, AS_OF)
    daily = jobs.store_cancellation_share(spark, folder, AS_OF).select("cancelled_date", "store_cancellation_amount")
    assert _rows(stores.groupBy("cancelled_date").agg(F.sum("store_cancellation_amount"))) == _rows(daily)
    assert stores.count() == stores.select("cancelled_date", "str_id").distinct().count()


def test_levels_count_each_order_once(spark):
    folder = tables("sf0.001")
    found = jobs.fiscal_cancellation_rollup(spark, folder, AS_OF).collect()
    lines = jobs.cancellation_lines(spark, folder, AS_OF).collect()
    total = [r for r in found if r.level == "total" and r.return_reason is None]
    assert [r.cancelled_orders for r in total] == [len({x.external_order_id for x in lines})]
    amounts = {level: sum(r.cancellation_amount or 0 for r in found if r.level == level) for level in ("total", "year", "period", "week")}
    assert len(set(amounts.values())) == 1


def test_reported_and_unreported_lines_are_all(spark):
    folder, cfg = tables("sf0.001"), as_config(None, AS_OF)
    found = jobs.unreported_cancellations(spark, folder, AS_OF).agg(F.sum("cancelled_lines"), F.sum("unreported_lines")).first()
    items = jobs.read_items(spark, folder)
    in_window = items.where((F.col("do_cancelled") > F.lit(cfg.start_ts)) & (F.col("do_cancelled") < F.lit(cfg.cutoff)))
    assert found[0] == in_window.count()
    assert found[1] == in_window.where(~F.coalesce(classify.any_rule(cfg), F.lit(False))).count() > 0


def test_restated_trend_follows_the_merged_lines(spark):
    folder = tables("sf0.001")
    merged = merge.merge_item_updates(jobs.read_items(spark, folder), jobs.read_updates(spark, folder))
    lines = classify.cancellation_lines(merged, as_config(None, AS_OF))
    expected = lines.groupBy("cancelled_date", "return_reason").agg(F.sum("cost").cast("decimal(38,2)"))
    assert _rows(jobs.cancellation_trend_restated(spark, folder, AS_OF).select("cancelled_date", "return_reason", "cost")) == _rows(expected)
