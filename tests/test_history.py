"""Line versions: laws that tie them to the current lines, and the lines of an earlier moment."""

from __future__ import annotations

from datetime import datetime

import pytest
from conftest import odd_tables, tables
from pyspark.sql import functions as F

from rescind import jobs
from rescind.operators import history, merge


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("odd", [False, True])
def test_open_versions_are_the_current_lines(spark, odd):
    folder = odd_tables() if odd else tables("sf0.001")
    if folder is None:
        pytest.skip("no odd tables beside the test data")
    versions = jobs.order_line_history(spark, folder).checkpoint()
    items, updates = jobs.read_items(spark, folder), jobs.read_updates(spark, folder)
    current = merge.merge_item_updates(items, updates)
    assert _bag(history.lines_at(versions.where("valid_to is null"), datetime(9000, 1, 1))) == _bag(current)
    assert versions.where("valid_to <= valid_from").count() == 0
    pairs = versions.alias("a").join(versions.alias("b"), "store_order_item_id")
    assert pairs.where("a.valid_from < b.valid_from and (a.valid_to is null or a.valid_to > b.valid_from)").count() == 0
    shuffled = history.order_line_history(items, updates.orderBy(F.desc("update_id"), F.desc("ingest_ts")))
    assert _bag(shuffled.select(*versions.columns)) == _bag(versions)


def test_lines_of_an_earlier_moment(spark):
    folder, moment = tables("sf0.001"), datetime(2027, 1, 4, 12)
    items, updates = jobs.read_items(spark, folder), jobs.read_updates(spark, folder)
    then = merge.merge_item_updates(items, updates.where(F.col("event_ts") <= F.lit(moment.isoformat()).cast("timestamp_ntz")))
    assert _bag(history.lines_at(history.order_line_history(items, updates), moment)) == _bag(then)
