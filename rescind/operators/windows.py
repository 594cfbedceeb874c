"""Trailing baselines, relative deviations, year-ago lags and the calendar join.

These run after aggregation, on day- or week-sized data: a reason has at most
one row per calendar day and the weekly series one row per fiscal week, so a
window partition is bounded by the length of the history, never by order
volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rescind.functions import expressions as X

CHRONOLOGICAL = ["year", "period", "week"]


def trailing_mean(value: str, by: str | list[str], order: str, rows: int) -> Column:
    """Mean of the non-null ``value`` over the ``rows`` rows before the current one.

    Rows, not days: a day without that key takes no slot. A null value takes a
    slot but is not averaged. The exact decimal sum is divided as a double, so
    the mean is exact up to double rounding. Null when no value is available.
    """
    frame = Window.partitionBy(by).orderBy(order).rowsBetween(-rows, -1)
    return X.ratio(F.sum(value).over(frame), F.count(value).over(frame))


def trailing_baselines(
    daily_reason: DataFrame, long_rows: int = 84, short_rows: int = 28, by: str | list[str] = "return_reason"
) -> DataFrame:
    """Add ``moving_cost`` (long frame) and ``moving_cost_4_weeks`` (short frame) per reason, or per ``by``.

    Both frames share one partitioning and order, so Spark evaluates them in a
    single window operator after one sort.
    """
    return daily_reason.select(
        "*",
        trailing_mean("cost", by, "cancelled_date", long_rows).alias("moving_cost"),
        trailing_mean("cost", by, "cancelled_date", short_rows).alias("moving_cost_4_weeks"),
    )


def with_deviations(df: DataFrame) -> DataFrame:
    """``var`` and ``var_4_weeks``: how far cost lies above or below each baseline."""
    return df.withColumns(
        {
            "var": X.relative_deviation("cost", "moving_cost"),
            "var_4_weeks": X.relative_deviation("cost", "moving_cost_4_weeks"),
        }
    )


def chronological_order() -> list[Column]:
    """Year, period, week ascending with the week lacking fiscal fields last."""
    return [F.col(c).asc_nulls_last() for c in CHRONOLOGICAL]


def year_ago(df: DataFrame, measures: list[str], rows: int = 52, by: str | None = None) -> DataFrame:
    """Add ``<measure>_ly``: the value ``rows`` rows earlier in chronological order.

    Positions count rows, so a missing week shifts later comparisons. 0 when no
    such row exists; a null value there stays null. Without ``by`` the window
    is unpartitioned, as the weekly series has one row per fiscal week; with
    ``by`` each value of that column has its own series.
    """
    w = (Window.partitionBy(by) if by else Window).orderBy(*chronological_order())
    return df.withColumns({f"{m}_ly": F.lag(F.col(m), rows, 0).over(w) for m in measures})


def join_fiscal_calendar(df: DataFrame, fiscal: DataFrame, date_col: str = "cancelled_date") -> DataFrame:
    """Attach year, period, week and week-end date; dates missing from the calendar keep nulls.

    The calendar has one row per day (checked by its reader), so the join never
    adds rows. It is left to Spark's size-checked broadcast choice: a calendar
    of a few thousand rows is broadcast, a larger one is shuffled.
    """
    cal = fiscal.withColumnRenamed("date", date_col)
    return df.join(cal, date_col, "left")


def numbered_chronologically(df: DataFrame) -> DataFrame:
    """Add ``position``: the 1-based place in year, period, week order (null week last).

    Rows are returned in that order. Sorting uses the numbers, never the
    unpadded labels, which sort wrongly as text.
    """
    w = Window.orderBy(*chronological_order())
    return df.withColumn("position", F.row_number().over(w).cast("bigint")).orderBy("position")
