"""Approximate distinct counts for dashboards over full history.

``hll_sketch_agg`` keeps a HyperLogLog sketch per group, which counts small
groups exactly and has a bounded size for large ones. Sketches merge on the map
side, so the shuffle carries one small sketch per day and task instead of every
distinct (day, order) pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rescind.config import ReportConfig, as_config
from rescind.functions import expressions as X
from rescind.operators import daily

# 2^14 registers: a relative standard deviation of about 0.7%, so a 5% error is
# seven standard deviations away.
SKETCH_LOG_REGISTERS = 14


def _approx_orders() -> Column:
    # A group without an order number has no sketch.
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("external_order_id", SKETCH_LOG_REGISTERS)), F.lit(0))


def approx_daily_cancelled_orders(lines: DataFrame) -> DataFrame:
    """Estimated distinct cancelled orders per cancellation date (the dates are exact)."""
    return lines.groupBy("cancelled_date").agg(_approx_orders().cast("double").alias("approx_cancelled_orders"))


def approx_store_cancellation_share(lines: DataFrame, orders: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """Estimated store cancellation share: estimated store-cancelled orders over estimated packed orders."""
    cfg = as_config(cfg)
    store = daily.filter_store_lines(lines).groupBy("cancelled_date").agg(
        _approx_orders().alias("approx_store_orders")
    )
    packed = (
        orders.where(X.in_window("do_packing", cfg.start_ts, cfg.cutoff))
        .groupBy(X.day_of("do_packing").alias("cancelled_date"))
        .agg(_approx_orders().alias("approx_packed_orders"))
    )
    return store.join(packed, "cancelled_date", "left").select(
        "cancelled_date",
        X.ratio("approx_store_orders", "approx_packed_orders").alias("approx_store_cancellation_ordershare"),
    )


def daily_order_summaries(lines: DataFrame) -> DataFrame:
    """One sketch of the distinct cancelled orders per cancellation date, to be stored and merged for any period."""
    return lines.groupBy("cancelled_date").agg(F.hll_sketch_agg("external_order_id", SKETCH_LOG_REGISTERS).alias("orders"))


def orders_in_period(summaries: DataFrame, first, last) -> DataFrame:
    """Estimated distinct cancelled orders from ``first`` to ``last``, both included, from stored summaries."""
    within = F.col("cancelled_date").between(X.date_literal(first), X.date_literal(last))
    merged = F.hll_sketch_estimate(F.hll_union_agg("orders"))
    return summaries.where(within).agg(F.coalesce(merged, F.lit(0)).cast("double").alias("approx_orders"))


def rolling_cancelled_orders(summaries: DataFrame, periods: tuple[int, ...] = (28, 84)) -> DataFrame:
    """Estimated distinct cancelled orders over the calendar days that end with each cancellation date.

    The window is not partitioned: it holds one summary of bounded size per day of history.
    """
    day = F.datediff("cancelled_date", X.date_literal("1970-01-01"))

    def estimate(days: int) -> Column:
        merged = F.hll_union_agg("orders").over(Window.orderBy(day).rangeBetween(1 - days, 0))
        return F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).cast("double").alias(f"approx_orders_{days}_days")

    return summaries.select("cancelled_date", *map(estimate, periods))
