"""The one-plan as_of backfill equals the weekly totals run alone for each as_of."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from conftest import odd_tables, tables

from rescind import jobs
from rescind.config import ReportConfig
from rescind.plans import refresh, reports
from rescind.sources import schemas

FIRST, LAST = date(2026, 12, 22), date(2027, 1, 2)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((v is None, str(v)) for v in t))


def _per_as_of(r_for, first, last):
    rows = []
    day = first
    while day <= last:
        for row in reports.weekly_totals(r_for(day)).collect():
            rows.append((*row, day))
        day += timedelta(days=1)
    return _sorted(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfill_equals_each_as_of_alone(spark, scale):
    folder = odd_tables() if scale == "odd" else tables(scale)
    if folder is None:
        pytest.skip("no odd tables")
    items, orders, cal = jobs.read_items(spark, folder), jobs.read_orders(spark, folder), jobs.read_calendar(spark, folder)
    got = refresh.weekly_totals_by_as_of(items, orders, cal, FIRST, LAST).select(*reports.WEEKLY_COLUMNS, "as_of")

    def inputs(day):
        return reports.ReportInputs(calendar=cal, items=items, orders=orders, cfg=ReportConfig(as_of=day))

    assert _sorted(got.collect()) == _per_as_of(inputs, FIRST, LAST)


def _item(i, created, cancelled, store="9999", status="Delivered", ready=0, order="W00000000001"):
    return (
        i, 100 + i, order, 1, store, "SKU00000001", created - timedelta(hours=2), created, cancelled,
        "0", "note", status, 2, ready, Decimal("5.00"), cancelled or created,
    )


def test_backfill_at_the_cutoff_second(spark):
    # Made-up lines and orders whose times sit on and around 23:59:59.
    t = datetime(2021, 3, 1, 10, 0, 0)
    items = [
        _item(1, t, datetime(2021, 3, 2, 23, 59, 58, 999999)),
        _item(2, t, datetime(2021, 3, 2, 23, 59, 59)),
        _item(3, t, datetime(2021, 3, 2, 23, 59, 59, 500000), order="W00000000002"),
        _item(4, datetime(2021, 3, 3, 23, 59, 59), datetime(2021, 3, 3, 0, 0, 1), order="W00000000003"),
        _item(5, t, datetime(2021, 3, 3, 12, 0, 0), store="1001", status="ItemCancelled", ready=1),
        _item(6, t, None, order="W00000000004"),
    ]
    orders = [
        (100 + i, f"W0000000000{i}", "9999", t, t, p, "Packed", t)
        for i, p in [
            (1, datetime(2021, 3, 2, 23, 59, 58)),
            (2, datetime(2021, 3, 2, 23, 59, 59)),
            (3, datetime(2021, 3, 3, 8, 0, 0)),
            (4, None),
        ]
    ]
    cal = [(date(2021, 3, 1) + timedelta(days=k), 2021, 4, 9, 36, date(2021, 3, 7), "Mon") for k in range(7)]
    items_df = spark.createDataFrame(items, schemas.ORDER_ITEMS)
    orders_df = spark.createDataFrame(orders, schemas.STORE_ORDERS)
    cal_df = spark.createDataFrame(cal, schemas.FISCAL_CALENDAR)
    first, last = date(2021, 3, 2), date(2021, 3, 6)
    got = refresh.weekly_totals_by_as_of(items_df, orders_df, cal_df, first, last).select(*reports.WEEKLY_COLUMNS, "as_of")

    def inputs(day):
        return reports.ReportInputs(calendar=cal_df, items=items_df, orders=orders_df, cfg=ReportConfig(as_of=day))

    want = _per_as_of(inputs, first, last)
    assert _sorted(got.collect()) == want
    assert {row[-1] for row in want} >= {date(2021, 3, 4), date(2021, 3, 5)}


def test_stopped_backfill_resumes_to_the_same_rows(spark, scratch):
    folder = tables("sf0.01")
    items, orders, cal = jobs.read_items(spark, folder), jobs.read_orders(spark, folder), jobs.read_calendar(spark, folder)
    once = refresh.report_as_of_backfill(spark, items, orders, cal, FIRST, LAST, chunk_days=5).collect()
    again = refresh.report_as_of_backfill(spark, items, orders, cal, FIRST, LAST, chunk_days=5).collect()
    part = refresh.report_as_of_backfill(spark, items, orders, cal, FIRST, date(2026, 12, 25), chunk_days=3).collect()
    assert _sorted(once) == _sorted(again)
    assert len(once) == len({(r.as_of, r.year, r.period, r.week) for r in once})
    assert _sorted(part) == _sorted(r for r in once if r.as_of <= date(2026, 12, 25))


def test_long_backfill_reads_the_orders_once(spark, scratch, monkeypatch):
    folder = tables("sf0.001")
    items, orders, cal = jobs.read_items(spark, folder), jobs.read_orders(spark, folder), jobs.read_calendar(spark, folder)
    ranges, real = [], refresh.first_counts
    monkeypatch.setattr(refresh, "first_counts", lambda *a: ranges.append(a[2:4]) or real(*a))
    first, last = date(2026, 10, 5), date(2027, 1, 2)
    cfg = ReportConfig(start_ts=datetime(2026, 6, 1))  # its own folder, so nothing is done yet
    got = refresh.report_as_of_backfill(spark, items, orders, cal, first, last, cfg=cfg).collect()
    assert ranges == [(first, last)]
    for day in (first, date(2026, 11, 5), date(2026, 12, 6), last):  # the first and last days of chunks among them
        alone = reports.weekly_totals(reports.ReportInputs(calendar=cal, items=items, orders=orders, cfg=cfg.with_as_of(day)))
        assert _sorted(r[:-1] for r in got if r.as_of == day) == _sorted(alone.collect())


def test_backfill_before_any_data_is_empty(spark):
    folder = tables("sf0.001")
    items, orders, cal = jobs.read_items(spark, folder), jobs.read_orders(spark, folder), jobs.read_calendar(spark, folder)
    got = refresh.report_as_of_backfill(spark, items, orders, cal, date(2019, 1, 1), date(2019, 1, 3))
    assert got.count() == 0
    assert got.columns == [*reports.WEEKLY_COLUMNS, "as_of"]


def test_changed_parameters_get_their_own_folder(spark):
    folder = tables("sf0.001")
    items, orders, cal = jobs.read_items(spark, folder), jobs.read_orders(spark, folder), jobs.read_calendar(spark, folder)
    day = date(2026, 12, 1)
    plain = refresh.report_as_of_backfill(spark, items, orders, cal, day, day).collect()
    # A later window start drops history, so its totals must differ from the plain run's.
    later = ReportConfig(start_ts=datetime(2026, 11, 1))
    narrow = refresh.report_as_of_backfill(spark, items, orders, cal, day, day, cfg=later).collect()
    want = reports.weekly_totals(reports.ReportInputs(calendar=cal, items=items, orders=orders, cfg=later.with_as_of(day)))
    assert _sorted(r[:-1] for r in narrow) == _sorted(want.collect())
    assert _sorted(narrow) != _sorted(plain)
