"""Reconciliation of the seven reports of one ``as_of``.

Every check compares two figures that correct reports must agree on. All
figures are computed in one aggregation over tagged rows of the reports, so the
checks run as one distributed job and nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rescind.plans import reports

CHECKS = [
    "main_vs_weekly_amount",
    "main_vs_store_upfront_amount",
    "dim_vs_main_dates",
    "combined_dates",
    "summary_vs_weekly_rows",
]
TOLERANCE = 1e-9


def _tag(df: DataFrame, check: str, side: str, value) -> DataFrame:
    return df.select(
        F.lit(check).alias("check_name"),
        F.lit(side).alias("side"),
        (F.col(value) if isinstance(value, str) else value).cast("double").alias("value"),
    )


def reconcile(rep: dict[str, DataFrame]) -> DataFrame:
    """The named checks over already built reports."""
    trend, weekly = rep["cancellation_trend"], rep["weekly_totals"]
    store, upfront = rep["store_cancellation_share"], rep["upfront_cancellation_share"]
    one = F.lit(1)
    trend_dates = trend.select("cancelled_date").distinct()
    shared_dates = store.select("cancelled_date").join(upfront.select("cancelled_date"), "cancelled_date", "inner")
    tagged = [
        _tag(trend, CHECKS[0], "left", "cost"),
        _tag(weekly, CHECKS[0], "right", "cancellation_amount"),
        _tag(trend, CHECKS[1], "left", "cost"),
        _tag(store, CHECKS[1], "right", "store_cancellation_amount"),
        _tag(upfront, CHECKS[1], "right", "upfront_cancellation_amount"),
        _tag(rep["cancellation_date_dim"], CHECKS[2], "left", one),
        _tag(trend_dates, CHECKS[2], "right", one),
        _tag(rep["combined_amount_share"], CHECKS[3], "left", one),
        _tag(shared_dates, CHECKS[3], "right", one),
        _tag(rep["weekly_summary_ly"], CHECKS[4], "left", one),
        _tag(weekly, CHECKS[4], "right", one),
    ]
    spark = trend.sparkSession
    # One empty-valued row per check, so every check appears even on empty reports.
    seed = spark.createDataFrame([(c, "seed", None) for c in CHECKS], "check_name string, side string, value double")
    rows = reduce(DataFrame.unionByName, tagged, seed)
    sums = rows.groupBy("check_name").agg(
        F.coalesce(F.sum(F.when(F.col("side") == "left", F.col("value"))), F.lit(0.0)).alias("left_value"),
        F.coalesce(F.sum(F.when(F.col("side") == "right", F.col("value"))), F.lit(0.0)).alias("right_value"),
    )
    diff = F.abs(F.col("left_value") - F.col("right_value"))
    scale = F.greatest(F.abs(F.col("left_value")), F.abs(F.col("right_value")))
    return sums.select(
        "check_name", "left_value", "right_value", (diff <= F.lit(TOLERANCE) * scale).alias("ok")
    )


def report_reconciliation(r: reports.ReportInputs) -> DataFrame:
    """Build the seven reports of ``r`` and cross-check them."""
    return reconcile(reports.build_reports(r))
