"""Finer views of cancellations: by store, by fiscal level, and what no reason covers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rescind.config import ReportConfig, as_config
from rescind.functions import expressions as X
from rescind.operators import classify, daily, windows

FISCAL_LEVELS = {"total": [], "year": ["year"], "period": ["year", "period"], "week": ["year", "period", "week"]}


def store_rejection_by_store(items: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """Store-caused cancelled orders and value per day and store code.

    An order over two stores counts once in each. A missing code is a group of its own.
    """
    lines = daily.filter_store_lines(classify.cancellation_lines(items, cfg, keep=("str_id",)))
    return lines.groupBy("cancelled_date", "str_id").agg(
        F.countDistinct("external_order_id").alias("store_cancelled_orders"),
        F.sum("cost").cast(X.MONEY).alias("store_cancellation_amount"),
    )


def unreported_cancellations(items: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """Cancelled lines per day and store, and how many of them, and of their value, have no reason."""
    cfg = as_config(cfg)
    missed = ~F.coalesce(classify.any_rule(cfg), F.lit(False))
    lines = items.where(X.in_window("do_cancelled", cfg.start_ts, cfg.cutoff)).select(
        X.day_of("do_cancelled").alias("cancelled_date"),
        "str_id",
        "external_order_id",
        X.line_cost().alias("cost"),
        missed.alias("missed"),
    )
    return lines.groupBy("cancelled_date", "str_id").agg(
        F.count("*").alias("cancelled_lines"),
        F.count_if("missed").alias("unreported_lines"),
        F.countDistinct(F.when(F.col("missed"), F.col("external_order_id"))).alias("unreported_orders"),
        F.sum("cost").cast(X.MONEY).alias("cancelled_amount"),
        F.sum(F.when(F.col("missed"), F.col("cost"))).cast(X.MONEY).alias("unreported_amount"),
    )


def fiscal_cancellation_rollup(lines: DataFrame, fiscal: DataFrame) -> DataFrame:
    """Distinct cancelled orders and value per fiscal week, period, year and overall, by reason and for all.

    ``fiscal`` holds the calendar's fiscal fields. An order counts once in every
    row, however many days or lines it has there.
    """
    dated = windows.join_fiscal_calendar(lines, fiscal)
    reason = F.col("return_reason")
    sets = [[*map(F.col, fields), *extra] for fields in FISCAL_LEVELS.values() for extra in ([], [reason])]
    depth = 3 - F.grouping("year") - F.grouping("period") - F.grouping("week")
    level = F.element_at(F.array(*map(F.lit, FISCAL_LEVELS)), depth.cast("int") + 1)
    return dated.groupingSets(sets, "year", "period", "week", "return_reason").agg(
        level.alias("level"),
        F.countDistinct("external_order_id").alias("cancelled_orders"),
        F.sum("cost").cast(X.MONEY).alias("cancellation_amount"),
    ).select("level", "year", "period", "week", "return_reason", "cancelled_orders", "cancellation_amount")
