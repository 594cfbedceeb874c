"""Generated series for the frame, lag and validation edges."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from rescind.config import ReportConfig
from rescind.operators import windows
from rescind.plans import reports
from rescind.sources import schemas, validated_calendar

DAILY = "cancelled_date date, return_reason string, cost decimal(38,2)"


def daily(spark, costs, step=1):
    start = date(2021, 1, 1)
    rows = [(start + timedelta(days=step * i), "R", None if c is None else Decimal(c)) for i, c in enumerate(costs)]
    return spark.createDataFrame(rows, DAILY)


def baselines(df):
    return [r for r in windows.with_deviations(windows.trailing_baselines(df)).orderBy("cancelled_date").collect()]


def test_frames_count_rows_not_days(spark):
    rows = baselines(daily(spark, list(range(1, 91)), step=2))
    assert rows[-1].moving_cost == pytest.approx(47.5)
    assert rows[-1].moving_cost_4_weeks == pytest.approx(75.5)
    assert rows[0].moving_cost is None and rows[0].var is None


def test_zero_baseline_gives_null_deviation(spark):
    rows = baselines(daily(spark, [0, 10]))
    assert rows[1].moving_cost == 0.0
    assert rows[1].var is None and rows[1].var_4_weeks is None


def test_null_cost_takes_a_slot_but_is_not_averaged(spark):
    rows = baselines(daily(spark, [10, None, 20]))
    assert rows[2].moving_cost == pytest.approx(10.0)
    assert rows[1].var is None


def test_year_ago_counts_rows(spark):
    weeks = [w for w in range(1, 56) if w != 10]
    df = spark.createDataFrame([(2021, 1, w, w) for w in weeks], "year int, period int, week int, v bigint")
    got = {r.week: r.v_ly for r in windows.year_ago(df, ["v"], 52).collect()}
    assert all(got[w] == 0 for w in weeks if w <= 53)
    assert got[54] == 1 and got[55] == 2


def test_year_ago_keeps_null_values(spark):
    rows = [(2021, 1, w, None if w == 1 else w) for w in range(1, 60)]
    df = spark.createDataFrame(rows, "year int, period int, week int, v bigint")
    got = {r.week: r.v_ly for r in windows.year_ago(df, ["v"], 52).collect()}
    assert got[53] is None and got[54] == 2 and got[52] == 0


def test_null_week_sorts_last(spark):
    rows = [(None, None, None, 5), (2021, 2, 10, 1), (2021, 10, 44, 2), (2020, 12, 52, 3)]
    df = spark.createDataFrame(rows, "year int, period int, week int, v bigint")
    got = [(r.year, r.period, r.week) for r in windows.numbered_chronologically(df).collect()]
    assert got == [(2020, 12, 52), (2021, 2, 10), (2021, 10, 44), (None, None, None)]


def _calendar_rows():
    return [(date(2021, 1, 4) + timedelta(days=i), 2021, 3, 7, 28, date(2021, 1, 10), "x") for i in range(7)]


def test_repeated_calendar_date_is_rejected(spark):
    rows = _calendar_rows()
    rows.append(rows[0])
    cal = validated_calendar(spark.createDataFrame(rows, schemas.FISCAL_CALENDAR))
    with pytest.raises(Exception, match="appears on two rows"):
        cal.collect()


def test_calendar_with_missing_field_is_rejected(spark):
    rows = _calendar_rows()
    rows[3] = (rows[3][0], 2021, 3, None, 28, date(2021, 1, 10), "x")
    cal = validated_calendar(spark.createDataFrame(rows, schemas.FISCAL_CALENDAR))
    with pytest.raises(Exception, match="required field is null"):
        cal.collect()


def test_empty_items_give_seven_empty_reports(spark):
    r = reports.ReportInputs(
        calendar=validated_calendar(spark.createDataFrame(_calendar_rows(), schemas.FISCAL_CALENDAR)),
        items=spark.createDataFrame([], schemas.ORDER_ITEMS),
        orders=spark.createDataFrame([], schemas.STORE_ORDERS),
        cfg=ReportConfig(as_of=date(2021, 2, 1)),
    )
    expected_columns = {
        "cancellation_trend": reports.TREND_COLUMNS,
        "store_cancellation_share": reports.STORE_COLUMNS,
        "upfront_cancellation_share": reports.UPFRONT_COLUMNS,
        "combined_amount_share": reports.COMBINED_COLUMNS,
        "cancellation_date_dim": reports.DIM_COLUMNS,
        "weekly_totals": reports.WEEKLY_COLUMNS,
        "weekly_summary_ly": reports.SUMMARY_COLUMNS,
    }
    for name, df in reports.build_reports(r).items():
        assert df.columns == expected_columns[name]
        assert df.count() == 0, name
