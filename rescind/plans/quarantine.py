"""Split the order lines into usable and rejected ones, and report on the usable ones alone.

Each rejected row keeps its columns and gets the reasons that apply:

* ``value``: unit price or quantity is missing or negative;
* ``date``: it was cancelled on a date that the fiscal calendar lacks;
* ``order``: its store order has no header.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rescind.config import ReportConfig, as_config
from rescind.functions import expressions as X
from rescind.plans import refresh
from rescind.sources import scan_order_items


def with_reasons(items: DataFrame, orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """``items`` with ``reasons``, the list of what is wrong with each row.

    Orders without a header are found by their numbers alone. They are few, so that the wide
    lines need no shuffle where Spark finds the list small enough to broadcast.
    """
    lost = items.select("store_order_id").distinct().join(orders.select("store_order_id"), "store_order_id", "left_anti")
    lost = lost.where("store_order_id is not null").withColumn("_lost", F.lit(True))
    known = calendar.select(F.col("date").alias("_cancelled_on"), F.lit(True).alias("_known"))
    rows = items.withColumn("_cancelled_on", X.day_of("do_cancelled")).join(known, "_cancelled_on", "left").join(lost, "store_order_id", "left")

    def bad(column: str):
        return F.col(column).isNull() | (F.col(column) < 0)

    reasons = {
        "value": bad("unit_price") | bad("quantity"),
        "date": F.col("do_cancelled").isNotNull() & F.col("_known").isNull(),
        "order": F.col("store_order_id").isNull() | F.col("_lost").isNotNull(),
    }
    found = F.array_compact(F.array(*[F.when(wrong, F.lit(reason)) for reason, wrong in reasons.items()]))
    return rows.select(*items.columns, found.alias("reasons"))


def split_order_lines(
    spark: SparkSession, items: DataFrame, orders: DataFrame, calendar: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write accepted and rejected rows side by side below ``path`` in one pass, and return both as read back."""
    rows = with_reasons(items, orders, calendar).withColumn("rejected", F.size("reasons") > 0)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("rejected").parquet(path)
    split = spark.read.schema(rows.schema).parquet(path)
    return split.where(~F.col("rejected")).select(*items.columns), split.where("rejected").select(*items.columns, "reasons")


def order_line_quarantine(
    spark: SparkSession, items: DataFrame, orders: DataFrame, calendar: DataFrame, cfg: ReportConfig | None = None
) -> DataFrame:
    """Split the lines, write the seven reports from the accepted ones, and return one row per rejected line and reason.

    The reports lie apart from those built on all lines: read them with ``quarantined_root``.
    """
    cfg = as_config(cfg)
    path = os.path.join(refresh.input_root(spark, items, orders, calendar), "split_lines")
    accepted, rejected = split_order_lines(spark, items, orders, calendar, path)
    r, root = refresh.stored_inputs(spark, scan_order_items(spark, accepted), orders, calendar, cfg)
    refresh.store_reports(spark, r, root, only_here=True)
    each = rejected.select("store_order_item_id", F.explode("reasons").alias("reason"))
    return each.groupBy("store_order_item_id", "reason").agg(F.count(F.lit(1)).alias("source_rows"))


def quarantined_root(spark: SparkSession, items: DataFrame, orders: DataFrame, calendar: DataFrame) -> str:
    """The output folder of the reports that ``order_line_quarantine`` writes."""
    path = os.path.join(refresh.input_root(spark, items, orders, calendar), "split_lines")
    return refresh.input_root(spark, spark.read.parquet(path), orders, calendar)
