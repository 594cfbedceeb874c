"""The seven cancellation reports.

Each report is a function of DataFrames that returns a DataFrame. They share
their early stages, built once in ``ReportInputs``:

* ``lines``: the classified cancellation lines (one pass over order lines);
* ``daily_reason``: value per date and reason;
* ``packed`` / ``created``: distinct orders per day of packing / creation;
* ``fiscal``: the checked calendar with short field names.

Every report aggregates to days before joining, so joins and windows work on
day- or week-sized data. A caller building several reports for one ``as_of``
can hand in stored cancellation lines (see ``plans.refresh``) instead of the
order lines, and no report then rescans the order lines.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rescind.config import ReportConfig, as_config
from rescind.functions import expressions as X
from rescind.operators import classify, daily, windows
from rescind.sources import fiscal_fields

TREND_COLUMNS = [
    "year", "period", "week", "fy_period_week", "cancelled_date", "cost",
    "moving_cost", "var", "moving_cost_4_weeks", "var_4_weeks", "return_reason",
]
STORE_COLUMNS = [
    "year", "period", "week", "cancelled_date", "store_cancellation_amount", "store_cancellation_ordershare",
]
UPFRONT_COLUMNS = [
    "year", "period", "week", "cancelled_date", "upfront_cancellation_amount", "upfront_cancellation_ordershare",
]
COMBINED_COLUMNS = [
    "year", "period", "week", "cancelled_date", "fy_period_week",
    "store_cancellation_amount", "store_cancellation_ordershare",
    "upfront_cancellation_amount", "upfront_cancellation_ordershare",
    "total_store_upfront_cancellation_amount", "total_store_upfront_cancellation_ordershare",
]
DIM_COLUMNS = ["cancelled_date", "year", "week", "period", "period_week", "fy_period_week", "period_number"]
WEEKLY_COLUMNS = [
    "year", "period", "week", "date_range", "cancelled_orders", "total_orders", "cancellation_amount", "fy_period_week",
]
SUMMARY_COLUMNS = WEEKLY_COLUMNS + [
    "cancelled_orders_ly", "total_orders_ly", "cancellation_amount_ly", "period_week", "period_number",
]
WEEKLY_MEASURES = ["cancelled_orders", "total_orders", "cancellation_amount"]
WEEKLY_REASON_COLUMNS = [
    "year", "period", "week", "fy_period_week", "date_range", "return_reason", "cost", "cost_ly",
]


@dataclass
class ReportInputs:
    """Inputs of one report run and the stages the reports share.

    ``items`` may be ``None`` when ``lines`` (stored cancellation lines for
    the same ``as_of``) is given; ``orders`` is only needed by the reports
    that divide by order volume.
    """

    calendar: DataFrame
    items: DataFrame | None = None
    orders: DataFrame | None = None
    cfg: ReportConfig = field(default_factory=ReportConfig)
    lines: DataFrame | None = None
    packed_days: DataFrame | None = None
    created_days: DataFrame | None = None

    def __post_init__(self) -> None:
        self.cfg = as_config(self.cfg)
        self.upfront_lines = self.lines
        if self.lines is None:
            if self.items is None:
                raise ValueError("ReportInputs needs order lines or stored cancellation lines")
            self.lines = classify.cancellation_lines(self.items, self.cfg)
            # Upfront rejections alone need neither the other stores' lines nor the other rules' columns.
            self.upfront_lines = classify.upfront_rejections(self.items, self.cfg)
        self.fiscal = fiscal_fields(self.calendar)

    @property
    def daily_reason(self) -> DataFrame:
        return daily.daily_reason_cost(self.lines)

    @property
    def packed(self) -> DataFrame:
        """Distinct orders packed per day (given, or computed from the store orders)."""
        if self.packed_days is None:
            return daily.daily_packed_orders(self._orders(), self.cfg)
        return self.packed_days

    @property
    def created(self) -> DataFrame:
        """Distinct orders created per day (given, or computed from the store orders)."""
        if self.created_days is None:
            return daily.daily_created_orders(self._orders(), self.cfg)
        return self.created_days

    def _orders(self) -> DataFrame:
        if self.orders is None:
            raise ValueError("this report needs the store orders")
        return self.orders


def with_fiscal_label(df: DataFrame) -> DataFrame:
    """Add the label of the row's fiscal year, period and week."""
    return df.withColumn("fy_period_week", X.fiscal_week_label("year", "period", "week"))


def cancellation_trend(r: ReportInputs) -> DataFrame:
    """Daily value per reason with 84- and 28-row trailing baselines and deviations."""
    cfg = r.cfg
    trend = windows.with_deviations(windows.trailing_baselines(r.daily_reason, cfg.long_rows, cfg.short_rows))
    return with_fiscal_label(windows.join_fiscal_calendar(trend, r.fiscal)).select(*TREND_COLUMNS)


def store_share_daily(r: ReportInputs) -> DataFrame:
    """Store-caused value per date and distinct store-cancelled orders over orders packed."""
    joined = daily.join_daily_denominator(daily.store_daily(r.lines), r.packed, "packing_date")
    return joined.select(
        "cancelled_date",
        "store_cancellation_amount",
        X.ratio("store_cancelled_orders", "total_order_do_packing").alias("store_cancellation_ordershare"),
    )


def upfront_share_daily(r: ReportInputs) -> DataFrame:
    """Upfront-rejected value per date and distinct upfront orders over orders created."""
    joined = daily.join_daily_denominator(daily.upfront_daily(r.upfront_lines), r.created, "created_date")
    return joined.select(
        "cancelled_date",
        "upfront_cancellation_amount",
        X.ratio("upfront_cancelled_orders", "total_order_do_created").alias("upfront_cancellation_ordershare"),
    )


def store_cancellation_share(r: ReportInputs) -> DataFrame:
    """Daily store cancellation value and order share, with fiscal fields."""
    return windows.join_fiscal_calendar(store_share_daily(r), r.fiscal).select(*STORE_COLUMNS)


def upfront_cancellation_share(r: ReportInputs) -> DataFrame:
    """Daily upfront rejection value and order share, with fiscal fields."""
    return windows.join_fiscal_calendar(upfront_share_daily(r), r.fiscal).select(*UPFRONT_COLUMNS)


def both_shares_daily(r: ReportInputs) -> DataFrame:
    """Store and upfront value and order share per cancellation date, side by side.

    The lines are aggregated once for both kinds and, unless the day-sized
    volumes were given, the store orders once for both denominators, so each
    input is scanned once. A kind's columns are null on a date without it;
    ``has_store`` / ``has_upfront`` tell whether the date has lines of that kind.
    """
    per_day = daily.store_upfront_daily(r.lines)
    if r.packed_days is None and r.created_days is None and r.orders is not None:
        volumes = daily.daily_order_volumes(r.orders, r.cfg).withColumnRenamed("day", "cancelled_date")
        joined = per_day.join(volumes, "cancelled_date", "left")
    else:
        joined = daily.join_daily_denominator(per_day, r.packed, "packing_date")
        joined = daily.join_daily_denominator(joined, r.created, "created_date")
    return joined.select(
        "cancelled_date",
        F.col("store_cancelled_orders").isNotNull().alias("has_store"),
        F.col("upfront_cancelled_orders").isNotNull().alias("has_upfront"),
        "store_cancellation_amount",
        X.ratio("store_cancelled_orders", "total_order_do_packing").alias("store_cancellation_ordershare"),
        "upfront_cancellation_amount",
        X.ratio("upfront_cancelled_orders", "total_order_do_created").alias("upfront_cancellation_ordershare"),
    )


def combined_amount_share(r: ReportInputs) -> DataFrame:
    """Store and upfront amounts and shares side by side, on dates with both kinds.

    The amounts are the two share reports' own amounts, which equal the
    per-reason values split into store and upfront columns. Equal to the inner
    join of the two share series on date, computed from one pass over each input.
    """
    both = both_shares_daily(r).where(F.col("has_store") & F.col("has_upfront"))
    totals = both.withColumns(
        {
            "total_store_upfront_cancellation_amount": (
                F.col("store_cancellation_amount") + F.col("upfront_cancellation_amount")
            ).cast(X.MONEY),
            "total_store_upfront_cancellation_ordershare": F.col("store_cancellation_ordershare")
            + F.col("upfront_cancellation_ordershare"),
        }
    )
    return with_fiscal_label(windows.join_fiscal_calendar(totals, r.fiscal)).select(*COMBINED_COLUMNS)


def cancellation_dates(r: ReportInputs) -> DataFrame:
    """Distinct cancellation dates with their fiscal year, week and period."""
    dates = r.lines.select("cancelled_date").distinct()
    return windows.join_fiscal_calendar(dates, r.fiscal).select("cancelled_date", "year", "week", "period")


def cancellation_date_dim(r: ReportInputs) -> DataFrame:
    """Every cancellation date with fiscal fields and display labels, for report filters."""
    return cancellation_dates(r).select(
        "cancelled_date",
        "year",
        "week",
        "period",
        X.period_week_label("period", "week").alias("period_week"),
        X.fiscal_week_label("year", "period", "week").alias("fy_period_week"),
        X.period_label("period").alias("period_number"),
    )


def daily_totals(r: ReportInputs) -> DataFrame:
    """Per date: distinct cancelled orders, orders packed and total value."""
    return daily.daily_cancellation_totals(r.lines, r.packed)


def weekly_rollup(r: ReportInputs) -> DataFrame:
    """Daily totals summed per fiscal week; dates outside the calendar form one null week."""
    with_weeks = windows.join_fiscal_calendar(daily_totals(r), r.fiscal)
    return with_weeks.groupBy("year", "period", "week", "week_end_date").agg(
        F.sum("cancelled_orders").alias("cancelled_orders"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("cancellation_amount").cast(X.MONEY).alias("cancellation_amount"),
    )


def weekly_totals(r: ReportInputs) -> DataFrame:
    """Fiscal-week totals of cancelled orders, orders packed and cancelled value."""
    return with_fiscal_label(weekly_rollup(r).withColumn("date_range", X.week_range_label("week_end_date"))).select(
        *WEEKLY_COLUMNS
    )


def summary_from_weekly(weekly: DataFrame, ly_rows: int = 52) -> DataFrame:
    """Weekly totals beside the same measures ``ly_rows`` rows earlier, in chronological order."""
    lagged = windows.year_ago(weekly, WEEKLY_MEASURES, ly_rows).withColumns(
        {
            "period_week": X.period_week_label("period", "week"),
            "period_number": X.period_label("period"),
        }
    )
    return lagged.select(*SUMMARY_COLUMNS).orderBy(*windows.chronological_order())


def weekly_summary_ly(r: ReportInputs) -> DataFrame:
    """The year-on-year weekly summary."""
    return summary_from_weekly(weekly_totals(r), r.cfg.ly_rows)


def weekly_reason_cost(r: ReportInputs) -> DataFrame:
    """Fiscal-week cancelled value per reason beside the same reason's value 52 weeks earlier.

    Daily values per reason are summed per fiscal week (dates outside the
    calendar form one null week). ``cost_ly`` is the value 52 rows earlier in
    that reason's chronological weekly series, 0 when no such row exists; the
    window is partitioned by reason, so each partition holds one row per week.
    """
    with_weeks = windows.join_fiscal_calendar(r.daily_reason, r.fiscal)
    weekly = with_weeks.groupBy("year", "period", "week", "week_end_date", "return_reason").agg(
        F.sum("cost").cast(X.MONEY).alias("cost")
    )
    lagged = windows.year_ago(weekly, ["cost"], r.cfg.ly_rows, by="return_reason")
    return with_fiscal_label(lagged.withColumn("date_range", X.week_range_label("week_end_date"))).select(
        *WEEKLY_REASON_COLUMNS
    )


REPORTS = {
    "cancellation_trend": cancellation_trend,
    "store_cancellation_share": store_cancellation_share,
    "upfront_cancellation_share": upfront_cancellation_share,
    "combined_amount_share": combined_amount_share,
    "cancellation_date_dim": cancellation_date_dim,
    "weekly_totals": weekly_totals,
    "weekly_summary_ly": weekly_summary_ly,
}

# Published name of each report.
VIEW_NAMES = {
    "cancellation_trend": "cancelled_orders_main",
    "store_cancellation_share": "cancelled_orders_store_cancellation_ordershare",
    "upfront_cancellation_share": "cancelled_orders_upfront_cancellation_ordershare",
    "combined_amount_share": "cancelled_orders_amount_ordershare",
    "cancellation_date_dim": "cancelled_orders_dim_table",
    "weekly_totals": "cancelled_orders_total_week_level",
    "weekly_summary_ly": "cancelled_orders_summary",
}


def build_reports(r: ReportInputs) -> dict[str, DataFrame]:
    """All seven reports of one run, keyed by report name."""
    return {name: fn(r) for name, fn in REPORTS.items()}
