"""Hand-built lines with boundary and null cases, and the reports they must give.

Every row here is made up for the test. Reporting day: 2020-07-15, so the
cutoff is 2020-07-14 23:59:59. The calendar covers fiscal 2021 weeks 1 and 2.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from rescind import config as C
from rescind.config import ReportConfig
from rescind.operators import classify
from rescind.plans import reports
from rescind.sources import schemas, validated_calendar

AS_OF = date(2020, 7, 15)
CFG = ReportConfig(as_of=AS_OF)
UP, HD, CC, FREE, NC = C.UPFRONT_REJECTION, C.HD_STORE_REJECTION, C.CC_STORE_REJECTION, C.CC_FREE_DELIVERY, C.NOT_COLLECTED


def ts(text: str | None) -> datetime | None:
    return None if text is None else datetime.strptime("2020-" + text, "%Y-%m-%d %H:%M:%S")


# order, ordered, created, cancelled, store, parent, note, status, ready, price, qty, expected reasons
LINES = [
    ("A", "07-01 10:00:00", "07-01 10:44:59", "07-01 12:00:00", "9999", "0", None, "Open", 0, "10.00", 2, [UP]),
    ("A", "07-01 10:00:00", "07-01 10:44:59", "07-01 12:00:00", "9999", None, None, "Open", 0, "5.00", 1, [UP]),
    ("B", "07-01 10:00:59", "07-01 10:45:00", "07-01 13:00:00", "9999", "0", None, "Open", 0, "30.00", 1, [HD]),
    ("C", "07-01 10:00:00", "07-01 10:05:00", "07-02 09:00:00", "9999", "77", None, "Open", 0, "40.00", 1, [HD]),
    ("D", None, "07-01 10:05:00", "07-02 09:00:00", "9999", "0", None, "Open", 0, "20.00", 1, [HD]),
    ("E", "07-01 10:00:00", "07-01 11:00:00", "07-02 10:00:00", "9996", None, " Cancelled ", " ItemCancelled ", 1, "7.50", 2, [CC, NC]),
    ("B", "07-01 10:00:59", "07-01 11:00:00", "07-02 11:00:00", "9996", None, None, "Open", 0, "8.00", 1, [FREE]),
    ("F", "06-20 08:00:00", "06-20 09:00:00", "07-06 09:00:00", "1001", None, None, "ItemCancelled", 2, "12.00", 1, [NC]),
    ("G", "07-06 08:00:00", "07-06 08:10:00", "07-07 08:00:00", "9999", "0", None, "Open", 0, "50.00", 1, [UP]),
    ("H", "06-29 00:00:00", "06-29 00:00:00", "07-01 09:00:00", "9999", "0", None, "Open", 0, "99.00", 1, []),
    ("I", "07-14 08:00:00", "07-14 09:00:00", "07-14 23:59:59", "9999", "0", None, "Open", 0, "99.00", 1, []),
    ("J", "07-14 08:00:00", "07-14 09:00:00", "07-14 23:59:58", "9999", "0", None, "Open", 0, "9.00", 1, [HD]),
    ("K", "07-02 08:50:00", "07-02 09:00:00", None, "9999", "0", None, "Open", 0, "99.00", 1, []),
    ("L", "07-01 10:00:00", "07-01 10:10:00", "07-02 09:00:00", "1001", None, None, "ItemCancelled", 0, "99.00", 1, []),
]

ORDERS = [
    ("A", "07-01 10:44:59", None),
    ("B", "07-01 10:45:00", "07-01 12:00:00"),
    ("B", "07-01 11:00:00", "07-01 15:00:00"),
    ("C", "07-01 10:05:00", "07-02 08:00:00"),
    ("D", "07-01 10:05:00", "07-02 08:00:00"),
    ("E", "07-01 11:00:00", "07-01 16:00:00"),
    ("K", "07-02 09:00:00", "07-03 09:00:00"),
    ("G", "07-06 08:10:00", "07-06 10:00:00"),
]


def items_df(spark):
    rows = []
    for n, (order, ordered, created, cancelled, store, parent, note, status, ready, price, qty, _) in enumerate(LINES):
        rows.append(
            (n + 1, 100 + n, order, 1, store, None, ts(ordered), ts(created), ts(cancelled), parent, note, status,
             qty, ready, Decimal(price), ts(created))
        )
    return spark.createDataFrame(rows, schemas.ORDER_ITEMS)


def orders_df(spark):
    rows = [(n + 1, order, "1001", None, ts(created), ts(packed), "Packed", ts(created))
            for n, (order, created, packed) in enumerate(ORDERS)]
    return spark.createDataFrame(rows, schemas.STORE_ORDERS)


def calendar_df(spark):
    rows = []
    for i in range(14):
        day = date(2020, 6, 29) + timedelta(days=i)
        week = 1 + i // 7
        rows.append((day, 2021, 1, 1, week, date(2020, 7, 5) + timedelta(days=7 * (week - 1)), day.strftime("%A")))
    return spark.createDataFrame(rows, schemas.FISCAL_CALENDAR)


@pytest.fixture(scope="module")
def inputs(spark):
    return reports.ReportInputs(
        calendar=validated_calendar(calendar_df(spark)), items=items_df(spark), orders=orders_df(spark), cfg=CFG
    )


def d(text: str) -> date:
    return datetime.strptime("2020-" + text, "%Y-%m-%d").date()


def test_reasons_per_line(spark):
    got = sorted(
        (r.external_order_id, r.return_reason, float(r.cost))
        for r in classify.cancellation_lines(items_df(spark), CFG).collect()
    )
    expected = []
    for order, *_, price, qty, reasons in LINES:
        expected += [(order, reason, float(Decimal(price) * qty)) for reason in reasons]
    assert got == sorted(expected)


def test_trend_values(inputs):
    rows = {(r.return_reason, r.cancelled_date): r for r in reports.cancellation_trend(inputs).collect()}
    expected = [
        (UP, "07-01", 25, None, None), (UP, "07-07", 50, 25, 1.0),
        (HD, "07-01", 30, None, None), (HD, "07-02", 60, 30, 1.0), (HD, "07-14", 9, 45, -0.8),
        (CC, "07-02", 15, None, None), (FREE, "07-02", 8, None, None),
        (NC, "07-02", 15, None, None), (NC, "07-06", 12, 15, -0.2),
    ]
    assert len(rows) == len(expected)
    for reason, day, cost, baseline, var in expected:
        r = rows[(reason, d(day))]
        assert float(r.cost) == cost
        for got, want in ((r.moving_cost, baseline), (r.moving_cost_4_weeks, baseline), (r.var, var), (r.var_4_weeks, var)):
            assert (got is None and want is None) or got == pytest.approx(want)
    assert rows[(HD, d("07-14"))].year is None and rows[(HD, d("07-14"))].fy_period_week is None
    assert rows[(UP, d("07-07"))].fy_period_week == "FY21P1W2"


def test_daily_shares(inputs):
    store = {r.cancelled_date: r for r in reports.store_cancellation_share(inputs).collect()}
    assert {k: (float(v.store_cancellation_amount), v.store_cancellation_ordershare) for k, v in store.items()} == {
        d("07-01"): (30.0, 0.5), d("07-02"): (98.0, 2.0), d("07-06"): (12.0, 1.0), d("07-14"): (9.0, None)}
    upfront = {r.cancelled_date: r for r in reports.upfront_cancellation_share(inputs).collect()}
    assert {k: (float(v.upfront_cancellation_amount), v.upfront_cancellation_ordershare) for k, v in upfront.items()} == {
        d("07-01"): (25.0, 0.2), d("07-07"): (50.0, None)}
    combined = reports.combined_amount_share(inputs).collect()
    assert len(combined) == 1
    row = combined[0]
    assert row.cancelled_date == d("07-01")
    assert float(row.total_store_upfront_cancellation_amount) == 55.0
    assert row.total_store_upfront_cancellation_ordershare == pytest.approx(0.7)


def test_weekly_and_summary(inputs):
    summary = reports.weekly_summary_ly(inputs).collect()
    got = [(r.fy_period_week, r.date_range, r.cancelled_orders, r.total_orders, float(r.cancellation_amount))
           for r in summary]
    assert got == [
        ("FY21P1W1", "2020-06-29 -- 2020-07-05", 6, 4, 153.0),
        ("FY21P1W2", "2020-07-06 -- 2020-07-12", 2, 1, 62.0),
        (None, None, 1, None, 9.0),
    ]
    assert all(r.cancelled_orders_ly == 0 and r.total_orders_ly == 0 and r.cancellation_amount_ly == 0 for r in summary)
    assert [r.period_week for r in summary] == ["P1 - W1", "P1 - W2", None]


def test_date_dim(inputs):
    dim = sorted(reports.cancellation_date_dim(inputs).collect(), key=lambda r: r.cancelled_date)
    assert [r.cancelled_date for r in dim] == [d("07-01"), d("07-02"), d("07-06"), d("07-07"), d("07-14")]
    assert dim[-1].year is None and dim[-1].period_week is None and dim[-1].period_number is None
    assert dim[0].period_week == "P1 - W1" and dim[0].period_number == "P1"
