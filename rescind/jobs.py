"""Runnable jobs: each takes a session and the folder holding the tables.

The folder holds ``store_order_items``, ``store_orders``,
``order_item_updates`` and ``fiscal_calendar`` as Parquet. Every job reads
them through the checked readers and returns a DataFrame; ``as_of`` defaults
to today (UTC). Jobs that write (stored lines, nightly output, the streaming
merge) write under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rescind import config as C
from rescind.config import as_config
from rescind.functions import expressions as X
from rescind.operators import approx, classify, daily, history, merge, windows
from rescind.plans import checks, cohorts, drilldown, drivers, packing, publish, quarantine, refresh, reports, revision
from rescind.session import run_together, shared_folder
from rescind.sources import (
    fiscal_fields,
    scan_fiscal_calendar,
    scan_item_updates,
    scan_order_items,
    scan_store_orders,
    scan_store_packings,
    table_path,
)
from rescind.streaming import item_updates as stream

AsOf = date | str | None


# Inputs -----------------------------------------------------------------------


def read_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines of ``tables_dir``, checked on entry."""
    return scan_order_items(spark, table_path(tables_dir, "store_order_items"))


def read_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-order headers of ``tables_dir``, checked on entry."""
    return scan_store_orders(spark, table_path(tables_dir, "store_orders"))


def read_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order-line change feed of ``tables_dir``, checked on entry."""
    return scan_item_updates(spark, table_path(tables_dir, "order_item_updates"))


def read_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checked fiscal calendar of ``tables_dir``."""
    return scan_fiscal_calendar(spark, table_path(tables_dir, "fiscal_calendar"))


def report_inputs(spark: SparkSession, tables_dir: str, as_of: AsOf = None, with_orders: bool = True) -> reports.ReportInputs:
    """Inputs shared by the reports of one ``as_of``; ``with_orders=False`` for reports that need no orders."""
    return reports.ReportInputs(
        calendar=read_calendar(spark, tables_dir),
        items=read_items(spark, tables_dir),
        orders=read_orders(spark, tables_dir) if with_orders else None,
        cfg=as_config(None, as_of),
    )


def _lines(spark: SparkSession, tables_dir: str, as_of: AsOf) -> DataFrame:
    return classify.cancellation_lines(read_items(spark, tables_dir), as_config(None, as_of))


# Scans ------------------------------------------------------------------------


def scan_order_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with their declared schema, checked on entry."""
    return read_items(spark, tables_dir)


def scan_store_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-order headers with their declared schema, checked on entry."""
    return read_orders(spark, tables_dir)


def scan_fiscal_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar fields the reports use; fails on a repeated date or a missing field."""
    return read_calendar(spark, tables_dir)


# Reason rules -----------------------------------------------------------------


def classify_home_delivery(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Cancelled home-delivery lines labelled upfront or store rejection."""
    return classify.classify_home_delivery(read_items(spark, tables_dir), as_config(None, as_of))


def classify_click_collect(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Cancelled click-and-collect lines labelled store rejection or free delivery."""
    return classify.classify_click_collect(read_items(spark, tables_dir), as_config(None, as_of))


def classify_not_collected(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Lines of any store cancelled after units were made ready for collection."""
    return classify.classify_not_collected(read_items(spark, tables_dir), as_config(None, as_of))


def cancellation_lines(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Every cancelled line with its reason, cost and date, from one pass over the lines."""
    return _lines(spark, tables_dir, as_of)


def union_all_branches(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """The three rules' rows with the rule each came from, duplicates kept."""
    return classify.union_all_branches(read_items(spark, tables_dir), as_config(None, as_of))


def case_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both two-way reason labels for every line, with no store or date filter."""
    return classify.case_classify(read_items(spark, tables_dir))


def filter_reason_in(spark: SparkSession, tables_dir: str, as_of: AsOf = None, reasons=C.STORE_REASONS) -> DataFrame:
    """Cancellation lines with one of ``reasons`` (default: the four store-caused ones)."""
    return classify.filter_reason_in(_lines(spark, tables_dir, as_of), reasons)


def filter_reason_not_in(
    spark: SparkSession, tables_dir: str, as_of: AsOf = None, reasons=C.UPFRONT_REASONS
) -> DataFrame:
    """Cancellation lines with none of ``reasons`` (default: drop upfront rejections)."""
    return classify.filter_reason_not_in(_lines(spark, tables_dir, as_of), reasons)


# Line filters and expressions -----------------------------------------------------


def filter_reporting_window(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Lines whose distribution order was created strictly inside the reporting window."""
    cfg = as_config(None, as_of)
    items = read_items(spark, tables_dir)
    return items.where(X.in_window("do_created", cfg.start_ts, cfg.cutoff)).select("store_order_item_id", "do_created")


def filter_store_channel(spark: SparkSession, tables_dir: str, store: str = "9999") -> DataFrame:
    """Lines fulfilled by one channel node, by exact store code."""
    items = read_items(spark, tables_dir)
    return items.where(F.col("str_id") == F.lit(store)).select("store_order_item_id", "str_id")


def filter_cancelled(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Lines with a cancellation time before the cutoff (no lower bound)."""
    cfg = as_config(None, as_of)
    items = read_items(spark, tables_dir)
    return items.where(X.before_cutoff("do_cancelled", cfg.cutoff)).select("store_order_item_id", "do_cancelled")


def filter_no_parent_shipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of an original shipment: parent ``'0'`` or missing."""
    items = read_items(spark, tables_dir)
    return items.where(X.no_parent_shipment("parent_shipment_id")).select("store_order_item_id", "parent_shipment_id")


def filter_ready_to_collect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with a positive quantity made ready for collection."""
    items = read_items(spark, tables_dir)
    return items.where(X.positive("quantity_ready_to_collect")).select(
        "store_order_item_id", "quantity_ready_to_collect"
    )


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line in the report's line shape: order number, cost, cancellation date."""
    items = read_items(spark, tables_dir)
    return items.select(
        "external_order_id",
        X.line_cost("unit_price", "quantity").alias("cost"),
        X.day_of("do_cancelled").alias("cancelled_date"),
    )


def str_trim_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each line's note and status equal the rule words after trimming spaces."""
    items = read_items(spark, tables_dir)
    return items.select(
        "store_order_item_id",
        X.trimmed_equals("modification_description", C.CANCELLED_NOTE).alias("description_is_cancelled"),
        X.trimmed_equals("ship_status", C.ITEM_CANCELLED_STATUS).alias("status_is_item_cancelled"),
    )


def date_of_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's cancellation day."""
    items = read_items(spark, tables_dir)
    return items.select("store_order_item_id", X.day_of("do_cancelled").alias("cancelled_date"))


def date_diff_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute boundaries crossed from customer order to distribution-order creation."""
    items = read_items(spark, tables_dir)
    return items.select(
        "store_order_item_id",
        X.minutes_crossed("order_date", "do_created").alias("order_to_created_minutes"),
    )


def math_line_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's value, unit price times quantity."""
    items = read_items(spark, tables_dir)
    return items.select("store_order_item_id", X.line_cost("unit_price", "quantity").alias("cost"))


# Calendar labels ----------------------------------------------------------------


def _fiscal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fiscal_fields(read_calendar(spark, tables_dir))


def str_fiscal_week_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each calendar day with its compact fiscal week label, such as FY21P1W2."""
    return _fiscal(spark, tables_dir).select("date", X.fiscal_week_label("year", "period", "week").alias("fy_period_week"))


def str_period_week_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each calendar day with its period-and-week label, such as 'P1 - W2'."""
    return _fiscal(spark, tables_dir).select("date", X.period_week_label("period", "week").alias("period_week"))


def str_period_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each calendar day with its period label, such as 'P1'."""
    return _fiscal(spark, tables_dir).select("date", X.period_label("period").alias("period_number"))


def date_week_range_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fiscal week end with its Monday-to-Sunday date-range label."""
    weeks = _fiscal(spark, tables_dir).select("week_end_date").distinct()
    return weeks.select("week_end_date", X.week_range_label("week_end_date").alias("date_range"))


# Daily aggregates ----------------------------------------------------------------


def daily_reason_cost(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Cancelled value per cancellation date and reason."""
    return daily.daily_reason_cost(_lines(spark, tables_dir, as_of))


def daily_packed_orders(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Distinct orders packed per day over all stores."""
    return daily.daily_packed_orders(read_orders(spark, tables_dir), as_config(None, as_of))


def daily_created_orders(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Distinct orders created per day over all stores."""
    return daily.daily_created_orders(read_orders(spark, tables_dir), as_config(None, as_of))


def daily_cancellation_totals(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per date: distinct cancelled orders, orders packed and total cancelled value."""
    return reports.daily_totals(report_inputs(spark, tables_dir, as_of))


def agg_sum(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Total cancelled value per date, summed from the per-reason values."""
    return daily.agg_sum(daily.daily_reason_cost(_lines(spark, tables_dir, as_of)))


def agg_count_distinct(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Exact distinct cancelled orders per cancellation date."""
    return daily.agg_count_distinct(_lines(spark, tables_dir, as_of))


def agg_distinct_with_sum(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Distinct store-cancelled orders and store-caused value per date, in one grouping."""
    return daily.store_daily(_lines(spark, tables_dir, as_of))


def agg_conditional_sum(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Each day's value split into store-caused and upfront columns."""
    return daily.agg_conditional_sum(daily.daily_reason_cost(_lines(spark, tables_dir, as_of)))


def math_order_share(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Cancelled orders over orders packed, per cancellation date."""
    return daily.math_order_share(reports.daily_totals(report_inputs(spark, tables_dir, as_of)))


def join_daily_denominator(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Store-cancelled orders per date beside that day's packed orders."""
    r = report_inputs(spark, tables_dir, as_of)
    joined = daily.join_daily_denominator(daily.store_daily(r.lines), r.packed, "packing_date")
    return joined.select("cancelled_date", "store_cancelled_orders", "total_order_do_packing")


def join_daily_metrics_inner(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Store and upfront shares on the dates that have both kinds.

    Equal to ``daily.join_daily_metrics_inner`` over the two share series, but
    both series come from one aggregation, so each input is scanned once.
    """
    both = reports.both_shares_daily(report_inputs(spark, tables_dir, as_of))
    return both.where(F.col("has_store") & F.col("has_upfront")).select(
        "cancelled_date", "store_cancellation_ordershare", "upfront_cancellation_ordershare"
    )


def join_daily_metrics_left(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Every cancellation date with the store and upfront shares where they exist.

    Equal to ``daily.join_daily_metrics_left`` of the cancellation dates and the
    two share series; the one-pass aggregation already has one row per date.
    """
    both = reports.both_shares_daily(report_inputs(spark, tables_dir, as_of))
    return both.select("cancelled_date", "store_cancellation_ordershare", "upfront_cancellation_ordershare")


def agg_sum_of_expression(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per shared date: total store plus upfront amount and order share."""
    combined = reports.combined_amount_share(report_inputs(spark, tables_dir, as_of))
    return combined.select(
        "cancelled_date",
        F.col("total_store_upfront_cancellation_amount").alias("total_amount"),
        F.col("total_store_upfront_cancellation_ordershare").alias("total_ordershare"),
    )


def agg_weekly_reaggregate(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Daily cancellation totals summed per fiscal week."""
    return reports.weekly_rollup(report_inputs(spark, tables_dir, as_of)).select(
        "year", "period", "week", "week_end_date", "cancelled_orders", "total_orders", "cancellation_amount"
    )


def distinct_rows(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Distinct cancellation dates with their fiscal year, week and period."""
    return reports.cancellation_dates(report_inputs(spark, tables_dir, as_of, with_orders=False))


# Windows ---------------------------------------------------------------------------


def _baselines(spark: SparkSession, tables_dir: str, as_of: AsOf) -> DataFrame:
    cfg = as_config(None, as_of)
    daily_reason = daily.daily_reason_cost(classify.cancellation_lines(read_items(spark, tables_dir), cfg))
    return windows.trailing_baselines(daily_reason, cfg.long_rows, cfg.short_rows)


def window_trailing_avg_84(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Daily value per reason with its mean over the previous 84 rows."""
    return _baselines(spark, tables_dir, as_of).select("cancelled_date", "return_reason", "cost", "moving_cost")


def window_trailing_avg_28(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Daily value per reason with its mean over the previous 28 rows."""
    return _baselines(spark, tables_dir, as_of).select(
        "cancelled_date", "return_reason", "cost", "moving_cost_4_weeks"
    )


def window_relative_deviation(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """How far each day's value per reason lies from its two trailing baselines."""
    return windows.with_deviations(_baselines(spark, tables_dir, as_of)).select(
        "cancelled_date", "return_reason", "var", "var_4_weeks"
    )


def window_lag_52(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Each fiscal week's measures 52 rows earlier in chronological order (0 when none)."""
    r = report_inputs(spark, tables_dir, as_of)
    lagged = windows.year_ago(reports.weekly_totals(r), reports.WEEKLY_MEASURES, r.cfg.ly_rows)
    return lagged.select("year", "period", "week", "cancelled_orders_ly", "total_orders_ly", "cancellation_amount_ly")


def join_fiscal_calendar(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Daily value per reason with fiscal fields; dates missing from the calendar keep nulls."""
    r = report_inputs(spark, tables_dir, as_of, with_orders=False)
    return windows.join_fiscal_calendar(r.daily_reason, r.fiscal).select(
        "cancelled_date", "return_reason", "cost", "year", "period", "week", "week_end_date"
    )


def sort_chronological(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Weekly totals numbered and returned in year, period, week order, null week last."""
    weekly = reports.weekly_totals(report_inputs(spark, tables_dir, as_of))
    return windows.numbered_chronologically(weekly).select("position", "year", "period", "week", "fy_period_week")


# The seven reports -----------------------------------------------------------------


def cancellation_trend(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """The main trend report: daily value per reason, trailing baselines, deviations, fiscal labels."""
    return reports.cancellation_trend(report_inputs(spark, tables_dir, as_of, with_orders=False))


def store_cancellation_share(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Daily store-caused value and store-cancelled orders over orders packed."""
    return reports.store_cancellation_share(report_inputs(spark, tables_dir, as_of))


def upfront_cancellation_share(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Daily upfront-rejection value and upfront-rejected orders over orders created."""
    return reports.upfront_cancellation_share(report_inputs(spark, tables_dir, as_of))


def combined_amount_share(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Store and upfront amounts and shares side by side on dates with both."""
    return reports.combined_amount_share(report_inputs(spark, tables_dir, as_of))


def cancellation_date_dim(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Date dimension of all cancellation dates with fiscal fields and labels."""
    return reports.cancellation_date_dim(report_inputs(spark, tables_dir, as_of, with_orders=False))


def weekly_totals(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Fiscal-week totals of cancelled orders, orders packed and cancelled value."""
    return reports.weekly_totals(report_inputs(spark, tables_dir, as_of))


def weekly_summary_ly(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Weekly totals beside the same measures 52 weeks earlier, in chronological order."""
    return reports.weekly_summary_ly(report_inputs(spark, tables_dir, as_of))


def weekly_reason_cost(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Fiscal-week cancelled value per reason beside the value 52 weeks earlier."""
    return reports.weekly_reason_cost(report_inputs(spark, tables_dir, as_of, with_orders=False))


# Finer views --------------------------------------------------------------------------


def store_rejection_by_store(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Daily store-caused cancelled orders and value per store code."""
    return drilldown.store_rejection_by_store(read_items(spark, tables_dir), as_config(None, as_of))


def unreported_cancellations(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Cancelled lines and value per day and store that no reason covers."""
    return drilldown.unreported_cancellations(read_items(spark, tables_dir), as_config(None, as_of))


def fiscal_cancellation_rollup(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Distinct cancelled orders and value at every fiscal level, by reason and for all reasons."""
    r = report_inputs(spark, tables_dir, as_of, with_orders=False)
    return drilldown.fiscal_cancellation_rollup(r.lines, r.fiscal)


def cancellation_deviation_drivers(spark: SparkSession, tables_dir: str, as_of: AsOf = None, k: int = 3) -> DataFrame:
    """The stores that moved each day's cancelled value away from its baseline, and the items within them."""
    return drivers.cancellation_deviation_drivers(read_items(spark, tables_dir), as_config(None, as_of), k)


def repacking_share_restatement(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Store cancellation share over the orders packed each day, as seen that evening and as seen now."""
    packings = scan_store_packings(spark, table_path(tables_dir, "store_order_packings"))
    cfg = as_config(None, as_of)
    return packing.repacking_share_restatement(daily.store_daily(_lines(spark, tables_dir, as_of)), packings, cfg)


def order_cancellation_cohorts(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Of the orders created in each fiscal week, how many were cancelled within how many days."""
    r = report_inputs(spark, tables_dir, as_of)
    return cohorts.order_cancellation_cohorts(r.orders, r.lines, r.fiscal, r.cfg)


def cancellation_trend_restated(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """The trend report on the current order lines, late changes included."""
    cfg = as_config(None, as_of)
    lines = refresh.current_cancellation_lines(read_items(spark, tables_dir), read_updates(spark, tables_dir), cfg)
    return reports.cancellation_trend(
        reports.ReportInputs(calendar=read_calendar(spark, tables_dir), orders=None, cfg=cfg, lines=lines)
    )


def cancellation_trend_revision(
    spark: SparkSession, tables_dir: str, as_of: AsOf = None, since: datetime | None = None
) -> DataFrame:
    """Rows of ``cancellation_trend_restated`` altered by the line changes that arrived from ``since`` on.

    By default these are the changes since the start of the day before ``as_of``.
    """
    cfg = as_config(None, as_of)
    since = since or datetime.combine(cfg.report_day - timedelta(days=1), time())
    fiscal = fiscal_fields(read_calendar(spark, tables_dir))
    return revision.trend_revision(read_items(spark, tables_dir), read_updates(spark, tables_dir), fiscal, since, cfg)


# Approximate dashboards ------------------------------------------------------------


def approx_daily_cancelled_orders(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Sketch-estimated distinct cancelled orders per cancellation date."""
    return approx.approx_daily_cancelled_orders(_lines(spark, tables_dir, as_of))


def approx_store_cancellation_share(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Sketch-estimated daily store cancellation share."""
    r = report_inputs(spark, tables_dir, as_of)
    return approx.approx_store_cancellation_share(r.lines, r.orders, r.cfg)


def rolling_cancelled_orders(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Estimated distinct cancelled orders over the last 28 and 84 days, from daily summaries stored for ``as_of``."""
    summaries = refresh.store_order_summaries(spark, read_items(spark, tables_dir), as_config(None, as_of))
    return approx.rolling_cancelled_orders(summaries)


# Change feed ------------------------------------------------------------------------


def merge_item_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current line table: the extract with the change feed applied; written to the shared folder."""
    merged = merge.merge_item_updates(read_items(spark, tables_dir), read_updates(spark, tables_dir))
    return merge.write_current_lines(spark, merged)


def order_line_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each order line with the time it was valid; written to the shared folder."""
    return history.write_history(spark, read_items(spark, tables_dir), read_updates(spark, tables_dir))


def late_change_restatement(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Days and reasons whose cancelled value changed once the change feed was applied."""
    return refresh.late_change_restatement(read_items(spark, tables_dir), read_updates(spark, tables_dir), as_config(None, as_of))


def stream_item_updates_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming merge over the whole change feed and return the current line table."""
    return stream.run_stream_merge(
        spark,
        read_items(spark, tables_dir),
        table_path(tables_dir, "order_item_updates"),
    )


def live_daily_reason_cost(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Run the streaming daily-value maintenance over the whole feed and return its table."""
    return stream.run_live_daily_reason_cost(
        spark,
        read_items(spark, tables_dir),
        table_path(tables_dir, "order_item_updates"),
        as_config(None, as_of),
    )


# Runs that write --------------------------------------------------------------------


def persist_cancellation_lines(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Classify the lines once and store them for ``as_of``; returns the stored rows."""
    return refresh.persist_cancellation_lines(spark, read_items(spark, tables_dir), as_config(None, as_of))


def _stored_inputs(spark: SparkSession, tables_dir: str, as_of: AsOf):
    return refresh.stored_inputs(
        spark, read_items(spark, tables_dir), read_orders(spark, tables_dir), read_calendar(spark, tables_dir), as_config(None, as_of)
    )


def publish_report_views(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Publish the seven reports as named views of this session; one row per view with its row count."""
    return publish.publish_report_views(spark, *_stored_inputs(spark, tables_dir, as_of))


def publish_lasting_reports(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Publish the seven reports in the catalog for all later sessions; one row per name with its rows and value."""
    return publish.publish_lasting_reports(spark, *_stored_inputs(spark, tables_dir, as_of))


def nightly_report_refresh(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Validate inputs, build and write all seven reports for ``as_of``; one row per report."""
    return refresh.nightly_report_refresh(spark, tables_dir, as_config(None, as_of))


def order_line_quarantine(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Split the lines into accepted and rejected ones, report on the accepted, return what was rejected and why."""
    return quarantine.order_line_quarantine(
        spark, read_items(spark, tables_dir), read_orders(spark, tables_dir), read_calendar(spark, tables_dir), as_config(None, as_of)
    )


def incremental_report_refresh(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Apply the change feed, rewrite the seven reports for ``as_of``, return the new trend."""
    return refresh.incremental_report_refresh(
        spark,
        items=read_items(spark, tables_dir),
        updates=read_updates(spark, tables_dir),
        orders=read_orders(spark, tables_dir),
        calendar=read_calendar(spark, tables_dir),
        cfg=as_config(None, as_of),
    )


def report_as_of_backfill(
    spark: SparkSession, tables_dir: str, first_as_of: AsOf = None, last_as_of: AsOf = None
) -> DataFrame:
    """Weekly totals as they stood on each day from ``first_as_of`` to ``last_as_of``.

    Defaults cover the last seven days up to today.
    """
    return refresh.report_as_of_backfill(
        spark,
        items=read_items(spark, tables_dir),
        orders=read_orders(spark, tables_dir),
        calendar=read_calendar(spark, tables_dir),
        first_as_of=first_as_of,
        last_as_of=last_as_of,
    )


def report_reconciliation(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Cross-check the seven reports of one ``as_of``.

    The checked calendar, the classified lines and the day-sized order
    volumes are checkpointed to the shared folder first, so the seven reports
    read each input once instead of once per report.
    """
    shared_folder(spark)
    r = report_inputs(spark, tables_dir, as_of)
    calendar, lines, volumes = run_together(
        r.calendar.checkpoint,
        r.lines.checkpoint,
        daily.daily_order_volumes(r.orders, r.cfg).checkpoint,
    )
    packed, created = daily.split_order_volumes(volumes)
    stored = reports.ReportInputs(
        calendar=calendar,
        orders=r.orders,
        cfg=r.cfg,
        lines=lines,
        packed_days=packed,
        created_days=created,
    )
    return checks.report_reconciliation(stored)


