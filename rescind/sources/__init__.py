"""Readers and declared schemas of the order-management tables."""

from rescind.sources.readers import (
    SchemaMismatch,
    conform,
    fiscal_fields,
    scan_fiscal_calendar,
    scan_item_updates,
    scan_order_items,
    scan_store_orders,
    scan_store_packings,
    table_path,
    validated_calendar,
)

__all__ = [
    "SchemaMismatch",
    "conform",
    "fiscal_fields",
    "scan_fiscal_calendar",
    "scan_item_updates",
    "scan_order_items",
    "scan_store_orders",
    "scan_store_packings",
    "table_path",
    "validated_calendar",
]
