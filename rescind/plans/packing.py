"""The store cancellation share against orders as they were packed then, and as they stand packed now.

A store order can be unpacked and packed again on a later day. Its header keeps only the packing that stands
at the extract, so the day of the first packing loses the order from its denominator afterwards. The
packing log shows both views side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rescind.config import ReportConfig, as_config
from rescind.functions import expressions as X

PACKED, UNPACKED = "Packed", "Unpacked"


def daily_standing_packings(packings: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """Per day: distinct orders that stood as packed on it that evening, and that still do at the cutoff.

    Only the last event of a store order on a day decides about that evening, and only its last
    event of all about now. Copies of an event change neither.
    """
    cfg = as_config(cfg)
    events = packings.where(F.col("event").isin(PACKED, UNPACKED) & X.in_window("event_ts", cfg.start_ts, cfg.cutoff))
    last = F.max(F.struct("event_ts", "packing_event_id", "event", "external_order_id")).alias("last")
    evenings = events.groupBy("store_order_id", X.day_of("event_ts").alias("day")).agg(last)
    following = F.lead("day").over(Window.partitionBy("store_order_id").orderBy("day"))
    standing = evenings.withColumn("stands", following.isNull()).where(F.col("last.event") == PACKED)
    order = F.col("last.external_order_id")
    return standing.groupBy("day").agg(
        F.countDistinct(order).alias("packed_orders_then"),
        F.countDistinct(F.when(F.col("stands"), order)).alias("packed_orders_now"),
    )


def repacking_share_restatement(store_daily: DataFrame, packings: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """Store-cancelled orders of each date over the orders packed on it, as seen then and now.

    ``store_daily`` is the result of ``daily.store_daily``. Days without packings count 0, and their shares are null.
    """
    packed = daily_standing_packings(packings, cfg).withColumnRenamed("day", "cancelled_date")
    sides = ("then", "now")
    joined = store_daily.join(packed, "cancelled_date", "left").withColumns(
        {f"packed_orders_{side}": F.coalesce(f"packed_orders_{side}", F.lit(0)) for side in sides}
    )
    return joined.select(
        "cancelled_date",
        "store_cancelled_orders",
        *[f"packed_orders_{side}" for side in sides],
        *[X.ratio("store_cancelled_orders", f"packed_orders_{side}").alias(f"ordershare_{side}") for side in sides],
    )
