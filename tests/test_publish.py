"""Reports under names: readable by later sessions, replaced as a whole, built from one scan of the lines."""

from __future__ import annotations

from decimal import Decimal

from conftest import tables

from rescind import jobs
from rescind.plans import publish, reports


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_another_session_reads_the_reports_by_name(spark):
    folder = tables("sf0.001")
    jobs.publish_report_views(spark, folder, "2024-05-05")  # temporary views of the same names
    listed = {r.view_name: (r.row_count, r.cancellation_amount) for r in jobs.publish_lasting_reports(spark, folder, "2025-05-15").collect()}
    built = reports.build_reports(jobs.report_inputs(spark, folder, "2025-05-15"))
    later = spark.newSession()
    for name, view in reports.VIEW_NAMES.items():
        read = later.table(view)
        assert read.columns == built[name].columns and _bag(read) == _bag(built[name]), name
        column = publish.AMOUNTS.get(name)
        costs = [r[column] for r in built[name].collect() if r[column] is not None] if column else []
        assert listed[view] == (built[name].count(), sum(costs, Decimal(0)) if costs else None)


def test_a_later_publication_replaces_the_earlier_one(spark):
    folder = tables("sf0.001")
    jobs.publish_lasting_reports(spark, folder, "2025-06-06")
    jobs.publish_lasting_reports(spark, folder, "2021-01-01")
    built = reports.build_reports(jobs.report_inputs(spark, folder, "2021-01-01"))
    later = spark.newSession()
    for name, view in reports.VIEW_NAMES.items():
        assert _bag(later.table(view)) == _bag(built[name]), name
