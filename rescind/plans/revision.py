"""Bringing a stored trend report up to date after late changes, by its altered rows alone.

A changed day alters its own row and, through the trailing baselines, the rows of the same
reason whose frames hold that day: at most as many as the longer baseline has rows. Only
these are returned, so a small batch of changes rewrites a small part of a long report.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rescind.config import ReportConfig, as_config
from rescind.functions import expressions as X
from rescind.operators import classify, merge, windows
from rescind.plans import refresh, reports

KEY = ["cancelled_date", "return_reason"]


def daily_values_before_and_after(items: DataFrame, changes: DataFrame, since: datetime, cfg: ReportConfig) -> DataFrame:
    """Value per date and reason without and with the ``changes`` that first arrived at ``since`` or later.

    Columns: the key, ``cost_before`` and ``cost``, and ``was`` and ``present``, which tell whether the
    day has lines. Only lines with a new change are merged twice; their difference is added to the rest.
    """
    deliveries = merge.first_deliveries(changes)
    is_new = F.coalesce(F.col("ingest_ts") >= X.ntz_literal(since), F.lit(False))
    earlier = deliveries.where(~is_new)
    touched = deliveries.where(is_new).select("store_order_item_id").distinct()

    def only_touched(df: DataFrame) -> DataFrame:
        return df.join(touched, "store_order_item_id", "left_semi")

    def counted(lines: DataFrame, stored: int, sign: int) -> DataFrame:
        return lines.select(*KEY, "cost", F.lit(stored).alias("stored"), F.lit(sign).alias("sign"))

    def touched_lines(feed: DataFrame) -> DataFrame:
        return classify.cancellation_lines(merge.merge_item_updates(only_touched(items), only_touched(feed)), cfg)

    lines = (
        counted(refresh.current_cancellation_lines(items, earlier, cfg), 1, 1)
        .unionByName(counted(touched_lines(deliveries), 0, 1))
        .unionByName(counted(touched_lines(earlier), 0, -1))
    )
    priced = F.when(F.col("cost").isNotNull(), F.col("sign"))
    return (
        lines.groupBy(*KEY)
        .agg(
            F.sum(F.when(F.col("stored") == 1, F.col("cost"))).cast(X.MONEY).alias("cost_before"),
            F.sum(F.when(F.col("sign") == 1, F.col("cost")).otherwise(-F.col("cost"))).cast(X.MONEY).alias("cost"),
            (F.sum("stored") > 0).alias("was"),
            (F.sum("sign") > 0).alias("present"),
            F.sum(priced).alias("priced"),
        )
        .select(*KEY, "cost_before", F.when(F.col("priced") > 0, F.col("cost")).alias("cost"), "was", "present")
        .where("was or present")
    )


def _kind(changed: Column) -> Column:
    return (
        F.when(~F.col("present"), "removed").when(~F.col("was"), "added").when(changed, "changed").otherwise("baseline")
    )


def altered_rows(days: DataFrame, long_rows: int = 84, short_rows: int = 28) -> DataFrame:
    """The rows that differ between the trends before and after, with their new baselines and ``revision``.

    ``revision`` is ``added``, ``changed`` (the day's own value), ``baseline`` (earlier days only) or
    ``removed``, whose values are null.
    """
    changed = (F.col("was") != F.col("present")) | ~F.col("cost_before").eqNullSafe(F.col("cost"))
    # Between a row and the nearest changed one, both trends have the same rows, so distances agree.
    frame = Window.partitionBy("return_reason").orderBy("cancelled_date").rowsBetween(-max(long_rows, short_rows), 0)
    marked = days.withColumn("reached", F.max(changed).over(frame)).withColumn("revision", _kind(changed))
    # Removed days stand apart, so they take no slot in a frame.
    rows = windows.trailing_baselines(marked, long_rows, short_rows, by=["return_reason", "present"])
    emptied = {c: F.when(F.col("present"), F.col(c)) for c in ("cost", "moving_cost", "moving_cost_4_weeks")}
    return rows.where("reached").withColumns(emptied).drop("cost_before", "was", "present", "reached")


def trend_revision(
    items: DataFrame, changes: DataFrame, fiscal: DataFrame, since: datetime, cfg: ReportConfig | None = None
) -> DataFrame:
    """Rows of the trend report on current lines that the changes since ``since`` alter, and how (``revision``)."""
    cfg = as_config(cfg)
    days = daily_values_before_and_after(items, changes, since, cfg)
    rows = windows.with_deviations(altered_rows(days, cfg.long_rows, cfg.short_rows))
    return reports.with_fiscal_label(windows.join_fiscal_calendar(rows, fiscal)).select(*reports.TREND_COLUMNS, "revision")


def apply_revision(trend: DataFrame, revision: DataFrame) -> DataFrame:
    """The earlier ``trend`` with its altered rows replaced, added or removed."""
    kept = trend.join(revision.select(*KEY), KEY, "left_anti").select(*trend.columns)
    return kept.unionByName(revision.where("revision <> 'removed'").select(*trend.columns))
