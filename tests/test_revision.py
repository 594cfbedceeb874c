"""Updating a trend by its altered rows equals building it anew.

The daily values of the second test are made up.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from conftest import odd_tables, tables
from pyspark.sql import functions as F

from rescind import jobs
from rescind.config import as_config
from rescind.operators import merge, windows
from rescind.plans import refresh, reports, revision

AS_OF = date(2027, 1, 10)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.mark.parametrize("since", [datetime(2027, 1, 5), datetime(2027, 1, 9), datetime(2020, 1, 1), datetime(2030, 1, 1)])
@pytest.mark.parametrize("folder", [tables("sf0.001")] + ([odd_tables()] if odd_tables() else []))
def test_revised_trend_equals_a_rebuild(spark, folder, since):
    cfg = as_config(None, AS_OF)
    deliveries = merge.first_deliveries(jobs.read_updates(spark, folder))
    earlier = deliveries.where(F.col("ingest_ts") < F.lit(since).cast("timestamp_ntz"))
    lines = refresh.current_cancellation_lines(jobs.read_items(spark, folder), earlier, cfg)
    before = reports.cancellation_trend(reports.ReportInputs(calendar=jobs.read_calendar(spark, folder), cfg=cfg, lines=lines))
    altered = jobs.cancellation_trend_revision(spark, folder, AS_OF, since)
    assert _rows(revision.apply_revision(before, altered)) == _rows(jobs.cancellation_trend_restated(spark, folder, AS_OF))
    assert since.year < 2030 or altered.isEmpty()


@pytest.mark.parametrize("change", ["changed", "removed", "added"])
def test_one_day_alters_its_row_and_the_frames_that_hold_it(spark, change):
    rows = []
    for reason in ("a", "b"):
        for i in range(300):
            hit = reason == "a" and i == 100
            cost = Decimal(i * i % 97 + 1)
            was, present = not (hit and change == "added"), not (hit and change == "removed")
            after = cost + 5 if hit and change == "changed" else cost
            rows.append((date(2026, 1, 1) + timedelta(days=i), reason, cost if was else None, after if present else None, was, present))
    days = spark.createDataFrame(rows, "cancelled_date date, return_reason string, cost_before decimal(38,2), cost decimal(38,2), was boolean, present boolean")
    altered = revision.altered_rows(days)
    assert [(r.revision, r["count"]) for r in altered.groupBy("revision").count().orderBy("count").collect()] == [(change, 1), ("baseline", 84)]
    columns = ["cancelled_date", "return_reason", "cost", "moving_cost", "moving_cost_4_weeks"]
    old = windows.trailing_baselines(days.where("was").select(*columns[:2], F.col("cost_before").alias("cost")))
    new = windows.trailing_baselines(days.where("present").select(*columns[:3]))
    assert _rows(revision.apply_revision(old.select(*columns), altered)) == _rows(new.select(*columns))
