"""Results do not depend on the session time zone.

Inputs are wall-clock values, so a session in a zone with daylight-saving
changes must give the same reasons, dates and merge winners as a UTC session.
"""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date, datetime

import pytest
from conftest import tables

from rescind import jobs
from rescind.functions import expressions as X

ZONES = ["America/New_York", "Australia/Lord_Howe", "Asia/Kolkata"]
AS_OF = date(2027, 1, 10)
ONE_MICROSECOND = datetime(1970, 1, 1, 0, 0, 0, 1) - datetime(1970, 1, 1)


@contextmanager
def session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.mark.parametrize("zone", ZONES)
def test_minutes_across_a_clock_change_count_wall_clock_minutes(spark, zone):
    # Made-up times around the 2021-03-14 and 2021-11-07 clock changes in New York.
    rows = [
        (datetime(2021, 3, 14, 1, 50, 0), datetime(2021, 3, 14, 3, 20, 0), 90),
        (datetime(2021, 11, 7, 0, 59, 59), datetime(2021, 11, 7, 1, 30, 0), 31),
        (datetime(2021, 3, 14, 1, 59, 59, 999999), datetime(2021, 3, 14, 2, 0, 0), 1),
    ]
    df = spark.createDataFrame(rows, "start timestamp_ntz, end timestamp_ntz, want int")
    with session_zone(spark, zone):
        got = df.select(X.minutes_crossed("start", "end").alias("m"), "want").collect()
    assert [r.m for r in got] == [r.want for r in got]


@pytest.mark.parametrize("zone", ZONES)
def test_wallclock_micros_is_zone_free(spark, zone):
    df = spark.createDataFrame(
        [(datetime(2021, 3, 14, 2, 30, 0, 123456),), (datetime(1969, 12, 31, 23, 59, 59, 500000),)], "ts timestamp_ntz"
    )
    with session_zone(spark, zone):
        got = [r.u for r in df.select(X.wallclock_micros("ts").alias("u")).collect()]
    epoch = datetime(1970, 1, 1)
    assert got == [
        (datetime(2021, 3, 14, 2, 30, 0, 123456) - epoch) // ONE_MICROSECOND,
        (datetime(1969, 12, 31, 23, 59, 59, 500000) - epoch) // ONE_MICROSECOND,
    ]


@pytest.mark.parametrize("name", ["cancellation_lines", "daily_packed_orders", "merge_item_updates"])
def test_queries_agree_across_zones(spark, name):
    folder = tables("sf0.01")
    fn = getattr(jobs, name)
    args = (spark, folder) if name == "merge_item_updates" else (spark, folder, AS_OF)
    want = _sorted(fn(*args))
    with session_zone(spark, "America/New_York"):
        got = _sorted(fn(*args))
    assert got == want
