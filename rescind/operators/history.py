"""Every version of each order line with the time it was valid.

The extract and the change feed give a line's versions. Each is valid from its own time until the
line's next version; the last one has no end. A deletion ends the version before it and is no version
of its own, and a later change brings the line back. So the rows without an end are the current lines,
and the rows that hold at any moment are the lines as they stood then.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rescind.functions import expressions as X
from rescind.operators import merge
from rescind.session import input_location, shared_folder
from rescind.sources.schemas import LINE_IMAGE_COLUMNS, ORDER_ITEMS

HISTORY_COLUMNS = ["store_order_item_id", "valid_from", "valid_to", *LINE_IMAGE_COLUMNS]


def order_line_history(items: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per version of a line, from the extract ``items`` and the change feed ``updates``.

    Of versions with equal times one stays: a change rather than the extract's row, then the larger
    ``update_id``. Grouping by line and time removes copies before the shuffle; the window then sorts a line's few versions.
    """
    candidates = merge.extract_candidates(items).unionByName(merge.change_candidates(updates))
    version = F.struct(*[c for c in merge.CANDIDATE_COLUMNS if c not in ("store_order_item_id", "version_ts")])
    versions = candidates.groupBy("store_order_item_id", "version_ts").agg(F.max(version).alias("v"))
    following = F.lead("version_ts").over(Window.partitionBy("store_order_item_id").orderBy("version_ts"))
    return (
        versions.withColumn("valid_to", following)
        .where(F.col("v.op") != F.lit(merge.DELETE_OP))
        .select("store_order_item_id", F.col("version_ts").alias("valid_from"), "valid_to", *[F.col(f"v.{c}").alias(c) for c in LINE_IMAGE_COLUMNS])
    )


def lines_at(history: DataFrame, moment) -> DataFrame:
    """The order lines as they stood at ``moment``, with the columns of the extract."""
    at = X.ntz_literal(moment)
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(held).withColumnRenamed("valid_from", "last_modified_ts").select(*ORDER_ITEMS.fieldNames())


def write_history(spark: SparkSession, items: DataFrame, updates: DataFrame) -> DataFrame:
    """Write the history to the shared folder and return it as read back.

    Current versions lie apart from ended ones, so reading the lines of today skips the past.
    """
    path = os.path.join(shared_folder(spark), "rescind", f"order_line_history-{input_location(items, updates)}")
    history = order_line_history(items, updates).withColumn("is_current", F.col("valid_to").isNull())
    history.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("is_current").parquet(path)
    return spark.read.schema(history.schema).parquet(path).select(*HISTORY_COLUMNS)
