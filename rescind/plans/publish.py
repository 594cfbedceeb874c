"""Publish the seven reports under stable names.

The reports are built and stored first, from order lines that are classified once. The names
then point to the stored rows, so reading a name never rebuilds a report. They are either
temporary, for the rest of a session, or lasting: views of the catalog that every later
session reads. Publishing again points each name to the new run as a whole. Rows of
earlier runs stay in their own folders, so a query that still reads them ends undisturbed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rescind.functions import expressions as X
from rescind.plans import refresh, reports

# The column of each report that adds up to its cancelled value; the date dimension has none.
AMOUNTS = {
    "cancellation_trend": "cost",
    "store_cancellation_share": "store_cancellation_amount",
    "upfront_cancellation_share": "upfront_cancellation_amount",
    "combined_amount_share": "total_store_upfront_cancellation_amount",
    "weekly_totals": "cancellation_amount",
    "weekly_summary_ly": "cancellation_amount",
}


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def publish_report_views(spark: SparkSession, r: reports.ReportInputs, root: str) -> DataFrame:
    """Store the reports and publish them for this session; one row per name with its row count.

    ``r`` and ``root`` come from ``refresh.stored_inputs``.
    """
    run, counts = refresh.store_reports(spark, r, root), []
    for name, view in reports.VIEW_NAMES.items():
        spark.read.parquet(refresh.report_path(run, name, r.cfg.as_of)).createOrReplaceTempView(view)
        counts.append(spark.table(view).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(view).alias("view_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def publish_lasting_reports(
    spark: SparkSession, r: reports.ReportInputs, root: str, database: str | None = None
) -> DataFrame:
    """Store the reports and publish them in the catalog, for this and all later sessions.

    Returns one row per name, as other sessions read it: its row count and its cancelled value.
    The names belong to ``database``, by default the session's current one.
    """
    run, rows = refresh.store_reports(spark, r, root), []
    for name, view in reports.VIEW_NAMES.items():
        # The full name is never taken for a temporary view of the same name.
        lasting = f"spark_catalog.{_quoted(database or spark.catalog.currentDatabase())}.{_quoted(view)}"
        path = refresh.report_path(run, name, r.cfg.as_of)
        columns = ", ".join(map(_quoted, spark.read.parquet(path).columns))
        spark.sql(f"CREATE OR REPLACE VIEW {lasting} AS SELECT {columns} FROM parquet.{_quoted(path)}")
        amount = F.sum(AMOUNTS[name]) if name in AMOUNTS else F.lit(None)
        rows.append(
            spark.table(lasting)
            .agg(F.count(F.lit(1)).alias("row_count"), amount.cast(X.MONEY).alias("cancellation_amount"))
            .select(F.lit(view).alias("view_name"), "row_count", "cancellation_amount")
        )
    return reduce(DataFrame.unionByName, rows)
