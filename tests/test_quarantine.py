"""The split of the order lines loses nothing, and the reports beside it use the accepted lines alone."""

from __future__ import annotations

import os
from datetime import date

import pytest
from conftest import odd_tables, tables
from pyspark.sql import functions as F

from rescind import jobs
from rescind.config import ReportConfig
from rescind.plans import quarantine, refresh, reports


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("odd", [False, True])
def test_both_parts_are_the_whole_table(spark, scratch, odd):
    folder = odd_tables() if odd else tables("sf0.001")
    if folder is None:
        pytest.skip("no odd tables beside the test data")
    items = jobs.read_items(spark, folder)
    accepted, rejected = quarantine.split_order_lines(
        spark, items, jobs.read_orders(spark, folder), jobs.read_calendar(spark, folder), os.path.join(scratch, "split")
    )
    assert _bag(accepted.unionByName(rejected.drop("reasons"))) == _bag(items)
    assert rejected.where(F.size("reasons") == 0).count() == 0 and rejected.count() > 0


def test_reports_use_the_accepted_lines_alone(spark):
    folder, as_of = tables("sf0.001"), date(2026, 3, 3)
    cfg = ReportConfig(as_of=as_of)
    inputs = [jobs.read_items(spark, folder), jobs.read_orders(spark, folder), jobs.read_calendar(spark, folder)]
    refresh.nightly_report_refresh(spark, folder, cfg).collect()
    jobs.order_line_quarantine(spark, folder, as_of).collect()
    accepted = quarantine.with_reasons(*inputs).where(F.size("reasons") == 0).drop("reasons")
    expected = reports.build_reports(reports.ReportInputs(calendar=inputs[2], items=accepted, orders=inputs[1], cfg=cfg))
    untouched = reports.build_reports(jobs.report_inputs(spark, folder, as_of))
    root = quarantine.quarantined_root(spark, *inputs)
    for name, report in expected.items():
        assert _bag(refresh.read_report(spark, name, as_of, root).select(*report.columns)) == _bag(report), name
        assert _bag(refresh.read_report(spark, name, as_of).select(*report.columns)) == _bag(untouched[name]), name
