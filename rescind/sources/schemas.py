"""Declared schemas of the order-management inputs.

Columns are listed in the order the readers return them. Timestamps are
wall-clock values (``timestamp_ntz``); money is ``decimal(12,2)``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One row per order line per fulfilling store.
ORDER_ITEMS = _schema(
    ("store_order_item_id", LongType()),
    ("store_order_id", LongType()),
    ("external_order_id", StringType()),
    ("line_number", IntegerType()),
    ("str_id", StringType()),
    ("sku", StringType()),
    ("order_date", TimestampNTZType()),
    ("do_created", TimestampNTZType()),
    ("do_cancelled", TimestampNTZType()),
    ("parent_shipment_id", StringType()),
    ("modification_description", StringType()),
    ("ship_status", StringType()),
    ("quantity", IntegerType()),
    ("quantity_ready_to_collect", IntegerType()),
    ("unit_price", DecimalType(12, 2)),
    ("last_modified_ts", TimestampNTZType()),
)

# The 14 columns a change carries as the line's new image (store_order_id .. unit_price).
LINE_IMAGE_COLUMNS = [f.name for f in ORDER_ITEMS.fields[1:15]]

# One row per store order (order header per fulfilling store).
STORE_ORDERS = _schema(
    ("store_order_id", LongType()),
    ("external_order_id", StringType()),
    ("str_id", StringType()),
    ("order_date", TimestampNTZType()),
    ("do_created", TimestampNTZType()),
    ("do_packing", TimestampNTZType()),
    ("order_status", StringType()),
    ("last_modified_ts", TimestampNTZType()),
)

# Change feed of order lines, in arrival order.
ITEM_UPDATES = _schema(
    ("update_id", LongType()),
    ("ingest_ts", TimestampNTZType()),
    ("store_order_item_id", LongType()),
    ("op", StringType()),
    ("event_ts", TimestampNTZType()),
    *[(f.name, f.dataType) for f in ORDER_ITEMS.fields[1:15]],
)

# Packing log of the store orders: one row per packing or undone packing.
STORE_PACKINGS = _schema(
    ("packing_event_id", LongType()),
    ("store_order_id", LongType()),
    ("external_order_id", StringType()),
    ("event", StringType()),
    ("event_ts", TimestampNTZType()),
)

# The fiscal calendar as stored.
FISCAL_CALENDAR = _schema(
    ("date", DateType()),
    ("accounting_year", IntegerType()),
    ("accounting_quarter_number", IntegerType()),
    ("accounting_month_number", IntegerType()),
    ("accounting_week_number", IntegerType()),
    ("calendar_week_end_date", DateType()),
    ("day_name", StringType()),
)

# The calendar fields the reports use; every one must be set on every row.
CALENDAR_FIELDS = [
    "date",
    "accounting_year",
    "accounting_month_number",
    "accounting_week_number",
    "calendar_week_end_date",
]
