"""The change-feed merge against a brute-force version, and the streaming jobs' restarts.

All lines and changes are made up for the test.
"""

from __future__ import annotations

import os
import shutil
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import tables
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rescind.config import ReportConfig
from rescind.operators import classify, daily, merge
from rescind.plans import refresh
from rescind.sources import schemas, scan_item_updates, scan_order_items, table_path
from rescind.streaming import item_updates as stream

T0 = datetime(2026, 12, 1, 12, 0, 0)


def line(i, modified, qty=1, cancelled=None, status="Delivered"):
    return (i, 10, f"W{i:011d}", 1, "9999", "SKU00000001", T0, T0, cancelled, "0", None, status, qty, 1,
            Decimal("2.50"), modified)


def change(uid, ingest, i, op, event, qty=1, cancelled=None, status="Delivered"):
    image = line(i, None, qty, cancelled, status)[1:15]
    if op == "D":
        image = (10, f"W{i:011d}", 1) + (None,) * 11
    return (uid, ingest, i, op, event, *image)


def h(n):
    return T0 + timedelta(hours=n)


EXTRACT = [
    line(1, h(1)),                   # never changed
    line(2, h(1)), line(2, h(1)),    # copy in the extract, changed later
    line(3, h(5)),                   # a replayed older change must lose
    line(4, h(2)),                   # change at the same time beats the extract row
    line(5, h(1)),                   # deleted
    line(6, h(1)),                   # two changes at the same time: larger update_id wins
    line(8, h(1)),                   # deleted, then re-inserted later
]
UPDATES = [
    change(100, h(10), 2, "U", h(3), qty=2),
    change(100, h(30), 2, "U", h(3), qty=2),          # redelivered copy
    change(101, h(11), 3, "U", h(4), qty=9),          # older than the extract row
    change(102, h(12), 4, "U", h(2), qty=4),
    change(103, h(13), 5, "D", h(3)),
    change(105, h(14), 6, "U", h(3), qty=6),
    change(104, h(15), 6, "U", h(3), qty=7),
    change(106, h(16), 7, "I", h(4), qty=3, cancelled=h(5), status="ItemCancelled"),  # new line
    change(107, h(17), 8, "D", h(2)),
    change(108, h(18), 8, "I", h(6), qty=5),
    change(109, h(40), 2, "U", h(8), qty=8, cancelled=h(8), status="ItemCancelled"),  # arrives late, newest
]


def brute_force(extract, updates):
    """Latest version per line by the documented ranking, one line at a time."""
    best = {}
    for row in extract:
        best.setdefault(row[0], ((row[15], 0, -1, 0), "E", row[1:15]))
    first = {}
    for u in sorted(updates, key=lambda u: u[1]):
        first.setdefault(u[0], u)  # later deliveries of a change are ignored
    for u in first.values():
        rank = ((u[4], 1, u[0], -u[1].timestamp()), u[3], u[5:19])
        if u[2] not in best or rank[0] > best[u[2]][0]:
            best[u[2]] = rank
    return sorted(((i, *img, r[0]) for i, (r, op, img) in best.items() if op != "D"),
                  key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.fixture()
def feed(spark):
    return (spark.createDataFrame(EXTRACT, schemas.ORDER_ITEMS), spark.createDataFrame(UPDATES, schemas.ITEM_UPDATES))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_merge_matches_brute_force(feed):
    items, updates = feed
    merged = rows(merge.merge_item_updates(items, updates))
    assert merged == brute_force(EXTRACT, UPDATES)
    ids = [r[0] for r in merged]
    assert ids == sorted(set(ids)) == [1, 2, 3, 4, 6, 7, 8]
    by_id = {r[0]: r for r in merged}
    assert by_id[2][12] == 8 and by_id[3][12] == 1 and by_id[4][12] == 4 and by_id[6][12] == 6


def test_merge_is_insensitive_to_batching(feed):
    items, updates = feed
    first, second = updates.where("update_id < 104"), updates.where("update_id >= 104")
    changes = merge.first_deliveries(first).unionByName(merge.first_deliveries(second))
    assert rows(merge.merge_item_updates(items, changes)) == rows(merge.merge_item_updates(items, updates))


ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us"),
               "decimal(12,2)": pa.decimal128(12, 2)}
FEED_SCHEMA = pa.schema([(f.name, ARROW_TYPES[f.dataType.simpleString()]) for f in schemas.ITEM_UPDATES.fields])


def _write_feed_files(updates_rows, folder, parts):
    """Split the feed into ``parts`` Parquet files, as a change feed arrives in pieces."""
    os.makedirs(folder, exist_ok=True)
    chunk = -(-len(updates_rows) // parts)
    paths = []
    for k in range(parts):
        part = updates_rows[k * chunk:(k + 1) * chunk]
        if not part:
            continue
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        columns = list(zip(*part))
        pq.write_table(pa.Table.from_arrays([pa.array(c, t.type) for c, t in zip(columns, FEED_SCHEMA)], schema=FEED_SCHEMA), path)
        paths.append(path)
    return paths


def test_stream_merge_survives_stop_and_replay(spark, feed, scratch):
    items, updates = feed
    ordered = sorted(UPDATES, key=lambda u: u[1])
    staged = os.path.join(scratch, "staged")
    files = _write_feed_files(ordered, staged, 4)
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    root = os.path.join(scratch, "state")
    # First run sees only half the files, one per micro-batch; then the rest arrive.
    for path in files[:2]:
        shutil.copy(path, incoming)
    stream.stream_item_updates_merge(spark, items, incoming, root, max_files_per_trigger=1)
    for path in files[2:]:
        shutil.copy(path, incoming)
    stream.stream_item_updates_merge(spark, items, incoming, root, max_files_per_trigger=1)
    # Drop the record of the last finished batch, as if the run stopped before it was committed.
    commits = os.path.join(root, "checkpoint", "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    result = stream.stream_item_updates_merge(spark, items, incoming, root, max_files_per_trigger=1)
    assert rows(result) == rows(merge.merge_item_updates(items, updates))


def test_live_daily_cost_matches_rebuild(spark, feed, scratch):
    items, updates = feed
    cfg = ReportConfig(as_of=date(2027, 1, 20))
    staged = os.path.join(scratch, "feed")
    _write_feed_files(sorted(UPDATES, key=lambda u: u[1]), staged, 3)
    live = stream.live_daily_reason_cost(spark, items, staged, os.path.join(scratch, "live"), cfg, max_files_per_trigger=1)
    merged = merge.merge_item_updates(items, updates)
    expected = daily.daily_reason_cost(classify.cancellation_lines(merged, cfg))
    assert rows(live) == rows(expected)
    assert len(rows(live)) > 0


def test_incremental_refresh_equals_full_rebuild(spark):
    folder = tables("sf0.001")
    cfg = ReportConfig(as_of=date(2027, 1, 20))
    items = scan_order_items(spark, table_path(folder, "store_order_items"))
    updates = scan_item_updates(spark, table_path(folder, "order_item_updates"))
    after = refresh.current_cancellation_lines(items, refresh.add_changes(updates), cfg)
    rebuilt = classify.cancellation_lines(merge.merge_item_updates(items, updates), cfg)
    assert rows(after) == rows(rebuilt)


@pytest.mark.parametrize("every", [1, 2])
def test_compacted_stream_survives_stop_and_replay(spark, feed, scratch, every):
    items, updates = feed
    files = _write_feed_files(sorted(UPDATES, key=lambda u: u[1]), os.path.join(scratch, "staged"), 5)
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    root = os.path.join(scratch, "state")
    for path in files[:3]:
        shutil.copy(path, incoming)
    stream.stream_item_updates_merge(spark, items, incoming, root, max_files_per_trigger=1, compact_every=every)
    for path in files[3:]:
        shutil.copy(path, incoming)
    stream.stream_item_updates_merge(spark, items, incoming, root, max_files_per_trigger=1, compact_every=every)
    assert stream.latest_compaction(spark, root, "changes") is not None
    commits = os.path.join(root, "checkpoint", "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    result = stream.stream_item_updates_merge(spark, items, incoming, root, max_files_per_trigger=1, compact_every=every)
    assert rows(result) == rows(merge.merge_item_updates(items, updates))


def test_compacted_live_daily_cost_matches_rebuild(spark, feed, scratch):
    items, updates = feed
    cfg = ReportConfig(as_of=date(2027, 1, 20))
    staged = os.path.join(scratch, "feed")
    _write_feed_files(sorted(UPDATES, key=lambda u: u[1]), staged, 5)
    live = stream.live_daily_reason_cost(
        spark, items, staged, os.path.join(scratch, "live"), cfg, max_files_per_trigger=1, compact_every=2
    )
    expected = daily.daily_reason_cost(classify.cancellation_lines(merge.merge_item_updates(items, updates), cfg))
    assert rows(live) == rows(expected)


@st.composite
def extract_and_feed(draw):
    """A made-up extract (with copies) and change feed (with replays, redeliveries, ties and deletes)."""
    moments = [h(k) for k in range(6)]
    extract = []
    for i in range(1, draw(st.integers(min_value=1, max_value=12)) + 1):
        row = line(i, draw(st.sampled_from(moments)), qty=draw(st.integers(min_value=0, max_value=3)))
        extract.extend([row] * draw(st.integers(min_value=1, max_value=2)))
    updates = []
    deliveries = 0
    for _ in range(draw(st.integers(min_value=0, max_value=25))):
        deliveries += 1
        ingest = h(100 + deliveries)
        if updates and draw(st.integers(min_value=0, max_value=3)) == 0:
            again = draw(st.sampled_from(updates))
            if draw(st.booleans()):
                updates.append((again[0], ingest, *again[2:]))  # the same change delivered again
            else:
                updates.append(change(again[0], ingest, again[2], "U", again[4], qty=draw(st.integers(0, 9))))
            continue
        uid = draw(st.integers(min_value=1, max_value=40))
        op = draw(st.sampled_from(["I", "U", "U", "D"]))
        updates.append(change(uid, ingest, draw(st.integers(min_value=1, max_value=14)), op,
                              draw(st.sampled_from(moments)), qty=draw(st.integers(min_value=0, max_value=9))))
    return extract, updates


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(case=extract_and_feed())
def test_merge_matches_brute_force_on_generated_feeds(spark, case):
    extract, updates = case
    items = spark.createDataFrame(extract, schemas.ORDER_ITEMS)
    feed_df = spark.createDataFrame(updates, schemas.ITEM_UPDATES)
    assert rows(merge.merge_item_updates(items, feed_df)) == brute_force(extract, updates)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(case=extract_and_feed(), parts=st.integers(min_value=2, max_value=5))
def test_changes_in_any_batches_equal_one_merge(spark, case, parts):
    extract, updates = case
    items = spark.createDataFrame(extract, schemas.ORDER_ITEMS)
    changes = None
    for part in range(parts):
        batch = spark.createDataFrame(updates[part::parts], schemas.ITEM_UPDATES)
        changes = refresh.add_changes(batch, changes)
    assert rows(merge.merge_item_updates(items, changes)) == brute_force(extract, updates)


def test_altered_redeliveries_in_later_batches_change_nothing(spark, feed, scratch):
    """The altered deliveries are made up: other quantities, other lines, and one that turns out to be the first."""
    items, _ = feed
    cfg = ReportConfig(as_of=date(2027, 1, 20))
    cancelled = dict(cancelled=h(5), status="ItemCancelled")
    batches = [
        [change(1, h(10), 1, "U", h(3), qty=2, **cancelled), change(2, h(11), 3, "U", h(6), qty=3, **cancelled)],
        [change(1, h(20), 1, "U", h(9), qty=99, **cancelled), change(2, h(5), 4, "U", h(7), qty=4, **cancelled)],
        [change(1, h(30), 6, "U", h(9), qty=98, **cancelled), change(3, h(31), 6, "U", h(2), qty=5, **cancelled)],
        [change(4, h(40), 6, "U", h(1), qty=7, **cancelled), change(2, h(41), 3, "D", h(9))],
    ]
    updates = [u for batch in batches for u in batch]
    folder = os.path.join(scratch, "feed")
    _write_feed_files(updates, folder, len(batches))
    expected = brute_force(EXTRACT, updates)
    assert rows(stream.stream_item_updates_merge(spark, items, folder, os.path.join(scratch, "merge"), 1, 2)) == expected
    live = stream.live_daily_reason_cost(spark, items, folder, os.path.join(scratch, "live"), cfg, 1, 2)
    merged = spark.createDataFrame(expected, schemas.ORDER_ITEMS)
    assert rows(live) == rows(daily.daily_reason_cost(classify.cancellation_lines(merged, cfg)))
