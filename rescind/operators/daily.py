"""Daily aggregates of cancellation lines and of order activity.

Every aggregate here groups by day, so its output has at most one row per day
(per reason) however large the inputs grow, and every later join is day-sized.
Exact distinct counts use Spark's distinct-aggregate rewrite: the map side
first reduces rows to distinct (day, order) pairs, so one hot order or day is
collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rescind import config as C
from rescind.config import ReportConfig, as_config
from rescind.functions import expressions as X


def daily_reason_cost(lines: DataFrame) -> DataFrame:
    """Cancelled value per cancellation date and reason (null when every cost is null)."""
    return lines.groupBy("cancelled_date", "return_reason").agg(F.sum("cost").cast(X.MONEY).alias("cost"))


def daily_distinct_orders(orders: DataFrame, ts_col: str, cfg: ReportConfig | None, day_name: str, count_name: str) -> DataFrame:
    """Distinct customer orders per day of ``ts_col``, over all stores, for times in window."""
    cfg = as_config(cfg)
    return (
        orders.where(X.in_window(ts_col, cfg.start_ts, cfg.cutoff))
        .groupBy(X.day_of(ts_col).alias(day_name))
        .agg(F.countDistinct("external_order_id").alias(count_name))
    )


def daily_packed_orders(orders: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """Distinct orders packed per day: the store cancellation share's denominator."""
    return daily_distinct_orders(orders, "do_packing", cfg, "packing_date", "total_order_do_packing")


def daily_created_orders(orders: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """Distinct orders created per day: the upfront cancellation share's denominator."""
    return daily_distinct_orders(orders, "do_created", cfg, "created_date", "total_order_do_created")


def agg_count_distinct(lines: DataFrame) -> DataFrame:
    """Exact distinct cancelled orders per cancellation date, over all reasons."""
    return lines.groupBy("cancelled_date").agg(F.countDistinct("external_order_id").alias("cancelled_orders"))


def agg_distinct_with_sum(lines: DataFrame, prefix: str = "store") -> DataFrame:
    """Distinct orders and summed cost per cancellation date, in one grouping."""
    return lines.groupBy("cancelled_date").agg(
        F.countDistinct("external_order_id").alias(f"{prefix}_cancelled_orders"),
        F.sum("cost").cast(X.MONEY).alias(f"{prefix}_cancellation_amount"),
    )


def filter_store_lines(lines: DataFrame) -> DataFrame:
    """Store-caused lines: every reason but the upfront rejection."""
    return lines.where(~F.col("return_reason").isin(*C.UPFRONT_REASONS))


def filter_upfront_lines(lines: DataFrame) -> DataFrame:
    """Upfront-rejected lines."""
    return lines.where(F.col("return_reason").isin(*C.UPFRONT_REASONS))


def store_daily(lines: DataFrame) -> DataFrame:
    """Distinct store-cancelled orders and store-caused value per date."""
    return agg_distinct_with_sum(filter_store_lines(lines), "store")


def upfront_daily(lines: DataFrame) -> DataFrame:
    """Distinct upfront-rejected orders and their value per date."""
    return agg_distinct_with_sum(filter_upfront_lines(lines), "upfront")


def store_upfront_daily(lines: DataFrame) -> DataFrame:
    """Store-caused and upfront distinct orders and value per date, from one pass over the lines.

    Each line has exactly one kind (its reason decides), so one distinct
    aggregation keyed by (date, kind) counts both kinds; a second, day-sized
    aggregation puts them side by side. A kind's columns are null on a date
    without lines of that kind (its order count is never null otherwise).
    """
    is_upfront = F.col("return_reason").isin(*C.UPFRONT_REASONS)
    per_kind = lines.groupBy("cancelled_date", is_upfront.alias("is_upfront")).agg(
        F.countDistinct("external_order_id").alias("orders"),
        F.sum("cost").cast(X.MONEY).alias("amount"),
    )
    up = F.col("is_upfront")
    return per_kind.groupBy("cancelled_date").agg(
        F.max(F.when(~up, F.col("orders"))).alias("store_cancelled_orders"),
        F.max(F.when(~up, F.col("amount"))).alias("store_cancellation_amount"),
        F.max(F.when(up, F.col("orders"))).alias("upfront_cancelled_orders"),
        F.max(F.when(up, F.col("amount"))).alias("upfront_cancellation_amount"),
    )


def daily_order_volumes(orders: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """Distinct orders packed and created per day, from one pass over the store orders.

    Each order yields up to two (kind, day) events, one per timestamp inside
    the window; one distinct aggregation keyed by (day, kind) counts both and
    a day-sized aggregation puts them side by side. Columns as in
    ``daily_packed_orders`` and ``daily_created_orders``, keyed by ``day``.
    """
    cfg = as_config(cfg)
    packed = X.in_window("do_packing", cfg.start_ts, cfg.cutoff)
    created = X.in_window("do_created", cfg.start_ts, cfg.cutoff)
    events = F.array(
        F.when(packed, F.struct(F.lit(True).alias("is_packing"), X.day_of("do_packing").alias("day"))),
        F.when(created, F.struct(F.lit(False).alias("is_packing"), X.day_of("do_created").alias("day"))),
    )
    exploded = orders.where(packed | created).select(
        "external_order_id", F.explode(F.filter(events, lambda e: e.isNotNull())).alias("e")
    )
    per_kind = exploded.groupBy(F.col("e.day").alias("day"), F.col("e.is_packing").alias("is_packing")).agg(
        F.countDistinct("external_order_id").alias("orders")
    )
    pk = F.col("is_packing")
    return per_kind.groupBy("day").agg(
        F.max(F.when(pk, F.col("orders"))).alias("total_order_do_packing"),
        F.max(F.when(~pk, F.col("orders"))).alias("total_order_do_created"),
    )


def split_order_volumes(volumes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``daily_order_volumes`` as the two series of ``daily_packed_orders`` and ``daily_created_orders``."""
    packed = volumes.where(F.col("total_order_do_packing").isNotNull()).select(
        F.col("day").alias("packing_date"), "total_order_do_packing"
    )
    created = volumes.where(F.col("total_order_do_created").isNotNull()).select(
        F.col("day").alias("created_date"), "total_order_do_created"
    )
    return packed, created


def agg_sum(daily_reason: DataFrame) -> DataFrame:
    """Total cancelled value per date, summed over the per-reason rows."""
    return daily_reason.groupBy("cancelled_date").agg(F.sum("cost").cast(X.MONEY).alias("cancellation_amount"))


def agg_conditional_sum(daily_reason: DataFrame) -> DataFrame:
    """Each day's value split into store-caused and upfront columns (null when a group is absent)."""
    reason = F.col("return_reason")
    return daily_reason.groupBy("cancelled_date").agg(
        F.sum(F.when(reason.isin(*C.STORE_REASONS), F.col("cost"))).cast(X.MONEY).alias("store_cancellation_amount"),
        F.sum(F.when(reason.isin(*C.UPFRONT_REASONS), F.col("cost"))).cast(X.MONEY).alias("upfront_cancellation_amount"),
    )


def join_daily_denominator(daily: DataFrame, volume: DataFrame, volume_day: str) -> DataFrame:
    """Attach a day's order volume to that day's cancellations; days without volume get null."""
    return daily.join(volume.withColumnRenamed(volume_day, "cancelled_date"), "cancelled_date", "left")


def daily_cancellation_totals(lines: DataFrame, packed: DataFrame) -> DataFrame:
    """Per date: distinct cancelled orders of all reasons, orders packed that day, total value."""
    per_day = lines.groupBy("cancelled_date").agg(
        F.countDistinct("external_order_id").alias("cancelled_orders"),
        F.sum("cost").cast(X.MONEY).alias("cancellation_amount"),
    )
    return join_daily_denominator(per_day, packed, "packing_date").select(
        "cancelled_date",
        "cancelled_orders",
        F.col("total_order_do_packing").alias("total_orders"),
        "cancellation_amount",
    )


def math_order_share(totals: DataFrame) -> DataFrame:
    """Cancelled orders over orders packed, per date; null when nothing was packed."""
    return totals.select("cancelled_date", X.ratio("cancelled_orders", "total_orders").alias("order_share"))


def join_daily_metrics_inner(*daily: DataFrame) -> DataFrame:
    """Align daily series on the dates they all share."""
    out = daily[0]
    for other in daily[1:]:
        out = out.join(other, "cancelled_date", "inner")
    return out


def join_daily_metrics_left(base: DataFrame, *daily: DataFrame) -> DataFrame:
    """Keep every date of ``base`` and attach the other series where they exist."""
    out = base
    for other in daily:
        out = out.join(other, "cancelled_date", "left")
    return out
