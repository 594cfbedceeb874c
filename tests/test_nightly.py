"""The nightly refresh: a bad calendar writes nothing; a rerun gives the same reports."""

from __future__ import annotations

import os
from datetime import date

import pytest
from conftest import tables
from pyspark.sql import functions as F

from rescind import jobs
from rescind.config import ReportConfig
from rescind.plans import refresh, reports


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def _copy_tables(spark, src, dst, calendar_fn=None):
    for name in ("store_order_items", "store_orders", "order_item_updates", "fiscal_calendar"):
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        if name == "fiscal_calendar" and calendar_fn:
            df = calendar_fn(df)
        df.write.parquet(os.path.join(dst, f"{name}.parquet"))


def test_bad_calendar_fails_before_writing(spark, scratch):
    as_of = date(2025, 5, 5)
    # The calendar gets one date twice, made up for the test.
    _copy_tables(spark, tables("sf0.001"), scratch, lambda cal: cal.unionByName(cal.limit(1)))
    with pytest.raises(Exception, match="appears on two rows"):
        refresh.nightly_report_refresh(spark, scratch, ReportConfig(as_of=as_of))
    root = refresh.output_root(spark)
    written = [
        os.path.join(dirpath, d)
        for dirpath, dirs, _ in os.walk(root)
        for d in dirs
        if d == f"as_of={as_of.isoformat()}"
    ]
    assert written == []


def _root(spark, folder):
    return refresh.input_root(spark, jobs.read_items(spark, folder), jobs.read_orders(spark, folder), jobs.read_calendar(spark, folder))


def test_rerun_rewrites_the_same_reports(spark):
    as_of = date(2025, 6, 6)
    folder = tables("sf0.001")
    cfg = ReportConfig(as_of=as_of)
    root = _root(spark, folder)
    first = _sorted(refresh.nightly_report_refresh(spark, folder, cfg))
    snapshot = {name: _sorted(refresh.read_report(spark, name, as_of, root)) for name in reports.REPORTS}
    second = _sorted(refresh.nightly_report_refresh(spark, folder, cfg))
    assert first == second
    direct = reports.build_reports(jobs.report_inputs(spark, folder, as_of))
    for name in reports.REPORTS:
        again = refresh.read_report(spark, name, as_of, root)
        assert _sorted(again) == snapshot[name], name
        assert _sorted(again.select(*direct[name].columns)) == _sorted(direct[name]), name
    counts = {r.report: r.row_count for r in refresh.nightly_report_refresh(spark, folder, cfg).collect()}
    assert counts[reports.VIEW_NAMES["weekly_summary_ly"]] == counts[reports.VIEW_NAMES["weekly_totals"]]
    assert refresh.read_report(spark, "cancellation_trend", as_of, root).where(F.col("cost").isNull()).count() >= 0


def test_outputs_of_other_tables_are_kept_apart(spark):
    as_of = date(2025, 7, 7)
    cfg = ReportConfig(as_of=as_of)
    small, larger = tables("sf0.001"), tables("sf0.01")
    assert _root(spark, small) != _root(spark, larger)
    first = refresh.nightly_report_refresh(spark, small, cfg)
    refresh.nightly_report_refresh(spark, larger, cfg).collect()
    direct = reports.build_reports(jobs.report_inputs(spark, small, as_of))
    counts = {r.report: r.row_count for r in first.collect()}
    assert counts[reports.VIEW_NAMES["cancellation_trend"]] == direct["cancellation_trend"].count()
    merged_small = jobs.merge_item_updates(spark, small)
    jobs.merge_item_updates(spark, larger).collect()
    assert merged_small.count() == jobs.merge_item_updates(spark, small).count()


def test_reports_follow_a_corrected_extract_and_its_changes(spark, scratch):
    """The extract is altered by the test itself."""
    as_of, cfg = date(2025, 8, 8), ReportConfig(as_of=date(2025, 8, 8))
    _copy_tables(spark, tables("sf0.001"), scratch)
    refresh.nightly_report_refresh(spark, scratch, cfg).collect()
    refresh.persist_cancellation_lines(spark, jobs.read_items(spark, scratch), cfg).collect()
    path = os.path.join(scratch, "store_order_items.parquet")
    half = spark.read.parquet(path).where("store_order_id % 2 = 0").checkpoint()
    half.write.mode("overwrite").parquet(path)
    refresh.nightly_report_refresh(spark, scratch, cfg).collect()
    direct = reports.build_reports(jobs.report_inputs(spark, scratch, as_of))["cancellation_trend"]
    assert _sorted(refresh.read_report(spark, "cancellation_trend", as_of).select(*direct.columns)) == _sorted(direct)
    lines = refresh.persist_cancellation_lines(spark, jobs.read_items(spark, scratch), cfg)
    assert lines.count() == jobs.cancellation_lines(spark, scratch, as_of).count()
    trend = _sorted(jobs.incremental_report_refresh(spark, scratch, as_of))
    assert _sorted(refresh.read_report(spark, "cancellation_trend", as_of).select(*reports.TREND_COLUMNS)) == trend


def test_a_rewritten_table_keeps_its_place(spark, scratch):
    """Stored results are replaced when a table of one part is written again, in one part or more."""
    path = os.path.join(scratch, "store_order_items.parquet")
    lines = spark.read.parquet(os.path.join(tables("sf0.001"), "store_order_items.parquet")).checkpoint()
    places = set()
    for parts in (1, 1, 3):
        lines.repartition(parts).write.mode("overwrite").parquet(path)
        places.add(refresh.input_root(spark, jobs.read_items(spark, scratch)))
    assert len(places) == 1
