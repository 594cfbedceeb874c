"""What moved a day's cancelled value away from its baseline: the stores behind it, and the items within them.

A deviation is a day's value less its trailing mean over earlier days with a value. The same
difference, taken for one store, is the store's contribution, and all contributions add up to the
deviation. The search goes top-down: items are only followed for the stores that matter on a day.

Lines are summed by day, store and item first. What is then spread over the days that a sum
reaches grows with the number of such sums, not with order volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rescind.config import ReportConfig, as_config
from rescind.functions import expressions as X
from rescind.operators import classify, daily
from rescind.session import shared_folder

DAY = ["return_reason", "day_number"]


def _days(lines: DataFrame, rows: int) -> DataFrame:
    """Each reason's dates, numbered, with their value and the value and number of the dates in their baseline."""
    series = Window.partitionBy("return_reason").orderBy("cancelled_date")
    frame = series.rowsBetween(-rows, -1)
    return daily.daily_reason_cost(lines).select(
        "return_reason",
        "cancelled_date",
        F.row_number().over(series).alias("day_number"),
        F.col("cost").alias("day_cost"),
        F.sum("cost").over(frame).alias("base_cost"),
        F.count("cost").over(frame).alias("base_days"),
    )


def _contributions(sums: DataFrame, reached: Column, targets: DataFrame, group: list[str]) -> DataFrame:
    """Per target day and group: ``cost`` on the day and ``base``, the cost on all its baseline dates.

    ``reached`` lists the days that a sum counts for: its own, and those whose baseline it is in.
    """
    spread = sums.select("return_reason", *group, "cost", F.col("day_number").alias("own"), F.explode(reached).alias("day_number"))
    today = F.col("own") == F.col("day_number")
    return (
        spread.join(targets.select(*DAY, "base_days"), DAY)
        .groupBy(*DAY, "base_days", *group)
        .agg(
            F.sum(F.when(today, F.col("cost")).otherwise(0)).cast(X.MONEY).alias("cost"),
            F.sum(F.when(today, 0).otherwise(F.col("cost"))).cast(X.MONEY).alias("base"),
        )
        # The exact contribution, times the number of baseline dates.
        .withColumn("weight", F.col("cost") * F.col("base_days") - F.col("base"))
    )


def _ranked(contributions: DataFrame, within: list[str], code: str, rank: str, k: int) -> DataFrame:
    """The ``k`` largest contributions; equal ones by code, null last."""
    order = Window.partitionBy(*within).orderBy(F.abs("weight").desc(), F.col(code).asc_nulls_last())
    return contributions.withColumn(rank, F.row_number().over(order)).where(F.col(rank) <= k)


def _same_store(one: str, other: str) -> Column:
    """Both sides have the same reason and store, a missing store included."""
    return (F.col(f"{one}.return_reason") == F.col(f"{other}.return_reason")) & F.col(f"{one}.str_id").eqNullSafe(F.col(f"{other}.str_id"))


def cancellation_deviation_drivers(items: DataFrame, cfg: ReportConfig | None = None, k: int = 3) -> DataFrame:
    """The ``k`` stores behind each day's deviation per reason (``item_rank`` 0), and the ``k`` items behind each of them.

    Stores and items take part on a day if they have lines on it or on a date of its baseline.
    """
    cfg = as_config(cfg)
    shared_folder(items.sparkSession)
    lines = classify.cancellation_lines(items, cfg, keep=("str_id", "sku"))
    sums = lines.groupBy("return_reason", "cancelled_date", "str_id", "sku").agg(F.sum("cost").cast(X.MONEY).alias("cost")).checkpoint()
    days = _days(sums, cfg.long_rows).checkpoint()
    # A date without any value is in no baseline.
    last = F.when(F.col("day_cost").isNull(), F.col("day_number")).otherwise(F.col("day_number") + cfg.long_rows)
    numbers = days.select("return_reason", "cancelled_date", "day_number", last.alias("last_day"))
    sums = sums.na.fill(0, ["cost"]).join(numbers, ["return_reason", "cancelled_date"])
    targets = days.where("day_cost is not null and base_days > 0")

    per_store = sums.groupBy("return_reason", "str_id", "day_number", "last_day").agg(F.sum("cost").cast(X.MONEY).alias("cost"))
    stores = _contributions(per_store, F.sequence("day_number", "last_day"), targets, ["str_id"])
    stores = _ranked(stores, DAY, "str_id", "store_rank", k).checkpoint()

    # The days on which a store is among the first, one list per reason and store.
    leading = stores.groupBy("return_reason", "str_id").agg(F.collect_list("day_number").alias("leads"))
    followed = sums.alias("s").join(leading.alias("l"), _same_store("s", "l")).select("s.*", "leads")
    reached = F.filter("leads", lambda day: day.between(F.col("day_number"), F.col("last_day")))
    within = _ranked(_contributions(followed, reached, targets, ["str_id", "sku"]), [*DAY, "str_id"], "sku", "item_rank", k)
    ranks = stores.select(*DAY, "str_id", "store_rank").alias("r")
    same_day = _same_store("i", "r") & (F.col("i.day_number") == F.col("r.day_number"))
    items_found = within.alias("i").join(ranks, same_day).select("i.*", "store_rank")

    found = stores.withColumns({"sku": F.lit(None).cast("string"), "item_rank": F.lit(0)}).unionByName(items_found)
    deviation = F.col("day_cost").cast("double") - X.ratio("base_cost", "base_days")
    return found.drop("base_days").join(targets, DAY).select(
        "cancelled_date",
        "return_reason",
        "store_rank",
        "item_rank",
        "str_id",
        "sku",
        "cost",
        X.ratio("base", "base_days").alias("baseline"),
        X.ratio("weight", "base_days").alias("contribution"),
        deviation.alias("deviation"),
    )
