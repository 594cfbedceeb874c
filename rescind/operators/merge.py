"""Apply the order-line change feed to the line extract.

Each candidate version of a line is ranked by ``(version time, is a change,
update_id, earlier arrival)``: extract rows carry ``last_modified_ts``,
changes their ``event_ts``. The winner per line is the largest rank, so

* a change that happened before the extract row's last change (a replay) loses,
* on equal times a change beats the extract row, and the larger ``update_id``
  wins among changes,
* of several deliveries of one ``update_id`` only the first to arrive counts,
  whatever the later ones hold,
* a ``D`` winner removes the line.

Picking a maximum is associative and ignores arrival order, so the same
function merges one big batch, many micro-batches, or a replayed batch with
identical results. Spark computes it as one aggregation keyed by line id, with
partial aggregation before the shuffle, so redeliveries and copies of a hot
line collapse on the map side.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rescind.functions import expressions as X
from rescind.sources.schemas import LINE_IMAGE_COLUMNS, ORDER_ITEMS

# Columns of a version candidate, in rank order first, then the line image.
RANK = ["version_ts", "is_change", "update_id", "arrival_rank"]
CANDIDATE_COLUMNS = ["store_order_item_id", *RANK, "op", *LINE_IMAGE_COLUMNS]
EXTRACT_OP = "E"
DELETE_OP = "D"


def extract_candidates(items: DataFrame) -> DataFrame:
    """Extract rows as version candidates ranked by ``last_modified_ts``."""
    return items.select(
        "store_order_item_id",
        F.col("last_modified_ts").alias("version_ts"),
        F.lit(0).alias("is_change"),
        F.lit(None).cast("bigint").alias("update_id"),
        F.lit(None).cast("bigint").alias("arrival_rank"),
        F.lit(EXTRACT_OP).alias("op"),
        *LINE_IMAGE_COLUMNS,
    )


def first_deliveries(updates: DataFrame) -> DataFrame:
    """One row per ``update_id``: the delivery that arrived first."""
    rest = [c for c in updates.columns if c not in ("update_id", "ingest_ts")]
    return (
        updates.groupBy("update_id")
        .agg(F.min(F.struct("ingest_ts", *rest)).alias("first"))
        .select(*[c if c == "update_id" else F.col(f"first.{c}").alias(c) for c in updates.columns])
    )


def change_candidates(updates: DataFrame) -> DataFrame:
    """Changes as version candidates ranked by ``event_ts`` and ``update_id``, each change once."""
    return first_deliveries(updates).select(
        "store_order_item_id",
        F.col("event_ts").alias("version_ts"),
        F.lit(1).alias("is_change"),
        "update_id",
        # Larger for an earlier arrival, so the first delivery of a change wins.
        (-X.wallclock_micros("ingest_ts")).alias("arrival_rank"),
        "op",
        *LINE_IMAGE_COLUMNS,
    )


def latest_versions(candidates: DataFrame) -> DataFrame:
    """The winning candidate per line id (deletes included)."""
    payload = F.struct(*[F.col(c) for c in CANDIDATE_COLUMNS[1:]])
    return (
        candidates.groupBy("store_order_item_id")
        .agg(F.max(payload).alias("w"))
        .select("store_order_item_id", *[F.col(f"w.{c}").alias(c) for c in CANDIDATE_COLUMNS[1:]])
    )


def current_lines(winners: DataFrame) -> DataFrame:
    """Drop deleted lines and shape winners as order lines (version time as ``last_modified_ts``)."""
    return winners.where(F.col("op") != F.lit(DELETE_OP)).select(
        "store_order_item_id",
        *LINE_IMAGE_COLUMNS,
        F.col("version_ts").alias("last_modified_ts"),
    )


def merge_item_updates(items: DataFrame, updates: DataFrame) -> DataFrame:
    """The current line table: one row per surviving line id, holding its latest version."""
    candidates = extract_candidates(items).unionByName(change_candidates(updates))
    return current_lines(latest_versions(candidates)).select(*ORDER_ITEMS.fieldNames())


def merge_winners(items: DataFrame, winners: DataFrame) -> DataFrame:
    """Like ``merge_item_updates`` with changes already reduced to their winners."""
    candidates = extract_candidates(items).unionByName(winners.select(*CANDIDATE_COLUMNS))
    return current_lines(latest_versions(candidates)).select(*ORDER_ITEMS.fieldNames())


def write_current_lines(spark: SparkSession, merged: DataFrame, name: str = "current_lines") -> DataFrame:
    """Write the merged line table to the shared folder and return it as read back.

    The folder is named by the inputs' fingerprint, so merging other tables
    never overwrites it while its rows are still being read.
    """
    from rescind.session import input_fingerprint, shared_folder

    path = os.path.join(shared_folder(spark), "rescind", f"{name}-{input_fingerprint(spark, merged)}")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*ORDER_ITEMS.fieldNames())

