"""Readers for the order-management tables, with their checks on entry.

A reader checks the stored schema against the declared one before any data is
read: a missing column or one whose type cannot be read as declared fails the
read at once. Extra columns are dropped by projection, so they are never read
from Parquet. Values are returned unchanged.

The calendar is also checked row by row: every date once, no missing field.
That check is part of the plan (``raise_error``), so it costs no separate job
and any report that reads a bad calendar fails instead of multiplying rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType, LongType, ShortType, StructType

from rescind.sources import schemas


class SchemaMismatch(ValueError):
    """An input lacks a declared column or stores it with an unreadable type."""


def _widens(stored: DataType, declared: DataType) -> bool:
    """Lossless widenings the readers accept and cast."""
    if isinstance(declared, LongType) and isinstance(stored, (IntegerType, ShortType)):
        return True
    if isinstance(declared, IntegerType) and isinstance(stored, ShortType):
        return True
    if isinstance(declared, DecimalType) and isinstance(stored, DecimalType):
        return stored.scale == declared.scale and stored.precision <= declared.precision
    return False


def conform(df: DataFrame, declared: StructType, what: str) -> DataFrame:
    """Project ``df`` to ``declared``: fail on missing or mistyped columns, drop extras."""
    stored = {f.name.lower(): f for f in df.schema.fields}
    problems, cols = [], []
    for field in declared.fields:
        have = stored.get(field.name.lower())
        if have is None:
            problems.append(f"missing column {field.name}")
        elif have.dataType == field.dataType:
            cols.append(F.col(have.name).alias(field.name))
        elif _widens(have.dataType, field.dataType):
            cols.append(F.col(have.name).cast(field.dataType).alias(field.name))
        else:
            problems.append(
                f"column {field.name} is {have.dataType.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*cols)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (a ``.parquet`` file or folder)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def _load(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    if os.path.sep in source or source.endswith(".parquet") or "://" in source:
        return spark.read.parquet(source)
    return spark.table(source)


def scan_order_items(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Order lines with the 16 declared columns (a path, a table name or a DataFrame)."""
    return conform(_load(spark, source), schemas.ORDER_ITEMS, "store_order_items")


def scan_store_orders(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Store-order headers with the 8 declared columns."""
    return conform(_load(spark, source), schemas.STORE_ORDERS, "store_orders")


def scan_item_updates(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """The order-line change feed with its declared columns."""
    return conform(_load(spark, source), schemas.ITEM_UPDATES, "order_item_updates")


def scan_store_packings(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """The packing log of the store orders with its declared columns."""
    return conform(_load(spark, source), schemas.STORE_PACKINGS, "store_order_packings")


def validated_calendar(calendar: DataFrame) -> DataFrame:
    """Fail any plan that reads a calendar with a repeated date or a missing field.

    A repeated date would multiply every report row joined to it. The check is
    one hash aggregation by date over the calendar (a few thousand rows),
    evaluated lazily inside the plan that reads it.
    """
    cal = conform(calendar, _calendar_fields_schema(), "fiscal_calendar")
    fields = [name for name in schemas.CALENDAR_FIELDS if name != "date"]
    per_date = cal.groupBy("date").agg(
        F.count(F.lit(1)).alias("_rows_of_date"), *[F.first(name).alias(name) for name in fields]
    )
    any_null = F.lit(False)
    for name in schemas.CALENDAR_FIELDS:
        any_null = any_null | F.col(name).isNull()
    ok = (
        F.when(F.col("_rows_of_date") > 1, F.raise_error(F.lit("fiscal_calendar: a date appears on two rows")))
        .when(any_null, F.raise_error(F.lit("fiscal_calendar: a required field is null")))
        .otherwise(F.lit(True))
    )
    return per_date.where(ok).select(*schemas.CALENDAR_FIELDS)


def _calendar_fields_schema() -> StructType:
    return StructType([f for f in schemas.FISCAL_CALENDAR.fields if f.name in schemas.CALENDAR_FIELDS])


def scan_fiscal_calendar(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """The five calendar fields the reports use, checked as in ``validated_calendar``."""
    return validated_calendar(_load(spark, source))


def fiscal_fields(calendar: DataFrame) -> DataFrame:
    """Rename a checked calendar to the report's short names."""
    return calendar.select(
        "date",
        F.col("accounting_year").alias("year"),
        F.col("accounting_month_number").alias("period"),
        F.col("accounting_week_number").alias("week"),
        F.col("calendar_week_end_date").alias("week_end_date"),
    )
