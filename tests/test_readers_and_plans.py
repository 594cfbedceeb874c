"""Input checks on read, and properties of the physical plans."""

from __future__ import annotations

from datetime import date

import pytest
from conftest import tables
from pyspark.sql import functions as F

from rescind import jobs
from rescind.config import ReportConfig
from rescind.operators import classify
from rescind.plans import reports
from rescind.sources import SchemaMismatch, scan_order_items, scan_store_orders, table_path

CFG = ReportConfig(as_of=date(2027, 1, 10))


def _items(spark):
    return scan_order_items(spark, table_path(tables("sf0.001"), "store_order_items"))


def test_missing_column_fails_the_read(spark):
    raw = spark.read.parquet(table_path(tables("sf0.001"), "store_order_items")).drop("do_cancelled")
    with pytest.raises(SchemaMismatch, match="missing column do_cancelled"):
        scan_order_items(spark, raw)


def test_mistyped_column_fails_the_read(spark):
    raw = spark.read.parquet(table_path(tables("sf0.001"), "store_orders")).withColumn("do_packing", F.lit("x"))
    with pytest.raises(SchemaMismatch, match="do_packing is string"):
        scan_store_orders(spark, raw)


def test_extra_columns_are_dropped_and_rows_kept(spark):
    raw = spark.read.parquet(table_path(tables("sf0.001"), "store_order_items")).withColumn("extra", F.lit(1))
    got = scan_order_items(spark, raw)
    assert "extra" not in got.columns and got.count() == raw.count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sorted(rows):
    """Rows in a total order that tolerates nulls."""
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_trend_scans_order_lines_once_with_pushed_filter(spark):
    df = jobs.cancellation_trend(spark, tables("sf0.001"), as_of=CFG.as_of)
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "FileScan" in line and "store_order_items" in line]
    assert len(scans) == 1
    scan = scans[0]
    assert "PushedFilters: [IsNotNull(do_cancelled), LessThan(do_cancelled," in scan
    read = scan.split("FileScan parquet [", 1)[1].split("]", 1)[0]
    for unused in ("store_order_item_id", "store_order_id", "external_order_id", "sku", "last_modified_ts"):
        assert unused not in read, read


def test_upfront_share_reads_the_delivery_store_alone(spark):
    plan = _plan(jobs.upfront_cancellation_share(spark, tables("sf0.001"), as_of=CFG.as_of))
    (scan,) = [line for line in plan.splitlines() if "FileScan" in line and "store_order_items" in line]
    assert "EqualTo(str_id,9999)" in scan
    for unused in ("modification_description", "ship_status", "quantity_ready_to_collect"):
        assert unused not in scan


def test_no_python_in_report_plans(spark):
    r = jobs.report_inputs(spark, tables("sf0.001"), CFG.as_of)
    for name, df in reports.build_reports(r).items():
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_one_pass_rules_equal_the_union_of_rules(spark):
    items = _items(spark)
    one_pass = _sorted(classify.cancellation_lines(items, CFG).collect())
    union = _sorted(classify.union_of_rules(items, CFG).collect())
    assert one_pass == union
    branches = classify.union_all_branches(items, CFG)
    assert _sorted(branches.drop("branch").collect()) == one_pass


def test_repartitioned_input_changes_nothing(spark):
    cal = jobs.read_calendar(spark, tables("sf0.001"))
    items = _items(spark)
    base = reports.cancellation_trend(reports.ReportInputs(calendar=cal, items=items, cfg=CFG))
    shuffled = reports.cancellation_trend(
        reports.ReportInputs(calendar=cal, items=items.repartition(7, "sku"), cfg=CFG)
    )
    assert _sorted(base.collect()) == _sorted(shuffled.collect())


def test_summary_rows_come_in_chronological_order(spark):
    rows = jobs.weekly_summary_ly(spark, tables("sf0.01"), as_of=CFG.as_of).collect()
    keys = [(r.year is None, r.year, r.period, r.week) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] or 0, k[2] or 0, k[3] or 0))


def test_reconciliation_checks_pass(spark):
    rows = jobs.report_reconciliation(spark, tables("sf0.01"), as_of=CFG.as_of).collect()
    assert len(rows) == 5 and all(r.ok for r in rows), rows
