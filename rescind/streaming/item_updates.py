"""Streaming application of the order-line change feed.

The feed is read with Structured Streaming and handled per micro-batch in
``foreachBatch``. Each batch writes only its own output folder
(``.../batch=<id>``), computed from the batch and from the folders of earlier
batches, and overwrites it when Spark replays the batch after a stop. The
stream's checkpoint records which batches are done, so a restart resumes
where it stopped: nothing is lost and nothing is applied twice.

Two tables are maintained, and a third lets a batch find the extract's lines:

* ``changes``: per batch, the first delivery of each of its changes. The current
  line table is the extract merged with all of them. Merging takes the first delivery
  of a change and the latest version of a line, so batch boundaries, redeliveries
  (altered ones too) and late arrivals do not change the result, and a late change
  never overwrites a newer one.
* ``daily``: per batch, the change to value, line count and valued-line count
  of each (cancellation date, reason) pair caused by the batch, plus a base
  folder holding the extract's own figures. Summing the folders gives the live
  daily value per reason, old days included; pairs whose count drops to zero
  disappear.
* ``extract``: the order lines in blocks of neighbouring ids, written once. A batch reads
  only the blocks that hold its lines, mostly the latest ones, instead of the whole extract.

No watermark is used: a change of any age must still be applied, so there is
no point after which a line's state could be dropped.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rescind.config import ReportConfig, as_config
from rescind.functions import expressions as X
from rescind.operators import classify, merge
from rescind.session import input_fingerprint, path_version, shared_folder
from rescind.sources.schemas import ITEM_UPDATES, ORDER_ITEMS

BASE_BATCH = -1
# Batch folders are folded into one compacted folder after this many batches.
COMPACT_EVERY = 32
# Most folders that the extract's lines are kept in for single batches.
LINE_BLOCKS = 1000


def state_folder(spark: SparkSession, name: str, items: DataFrame, *key: str) -> str:
    """A folder under the shared folder, named after the job, the line extract's files and ``key``."""
    digest = input_fingerprint(spark, items, extra="|".join(key))
    return os.path.join(shared_folder(spark), "rescind", "stream", f"{name}-{digest}")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _batch_path(root: str, table: str, batch_id: int) -> str:
    return os.path.join(root, table, f"batch={batch_id}")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _compact_path(root: str, table: str, upto: int) -> str:
    return os.path.join(root, f"{table}_compact", f"upto={upto}")


def latest_compaction(spark: SparkSession, root: str, table: str, before: int | None = None) -> int | None:
    """The last batch folded into a complete compacted folder of ``table`` (below ``before`` if given)."""
    hpath, fs = _fs_path(spark, os.path.join(root, f"{table}_compact"))
    if not fs.exists(hpath):
        return None
    done = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not name.startswith("upto="):
            continue
        upto = int(name.split("=", 1)[1])
        if (before is None or upto < before) and _exists(spark, os.path.join(_compact_path(root, table, upto), "_SUCCESS")):
            done.append(upto)
    return max(done) if done else None


def read_batches(spark: SparkSession, root: str, table: str, before: int | None = None) -> DataFrame | None:
    """Everything written to ``table`` by completed batches (only those before ``before`` if given).

    That is the latest complete compacted folder plus the batch folders after
    it, so the amount read is bounded by the compacted table and
    ``compact_every`` batches, not by the number of batches so far.
    """
    upto = latest_compaction(spark, root, table, before)
    parts = [] if upto is None else [spark.read.parquet(_compact_path(root, table, upto))]
    path = os.path.join(root, table)
    if _exists(spark, path):
        keep = F.lit(True)
        if upto is not None:
            keep = keep & (F.col("batch") > F.lit(upto))
        if before is not None:
            keep = keep & (F.col("batch") < F.lit(before))
        parts.append(spark.read.parquet(path).where(keep).drop("batch"))
    return reduce(DataFrame.unionByName, parts) if parts else None


def compact_if_due(spark: SparkSession, root: str, table: str, batch_id: int, every: int, fold) -> None:
    """After every ``every``-th batch, fold all of ``table`` so far into one compacted folder.

    The source is the previous compaction, the batch folders since and this
    batch's folder, never the folder being written, so replaying a batch
    rewrites the same compacted rows. Readers ignore a folder without its
    ``_SUCCESS`` marker.
    """
    if every <= 0 or (batch_id + 1) % every:
        return
    this_batch = spark.read.parquet(_batch_path(root, table, batch_id))
    earlier = read_batches(spark, root, table, before=batch_id)
    source = this_batch if earlier is None else earlier.unionByName(this_batch)
    fold(source).write.mode("overwrite").parquet(_compact_path(root, table, batch_id))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def feed_version(spark: SparkSession, updates_source: str) -> str:
    """What names the feed: its folder, or the present state of a single file.

    A stream reads each path once, so a file that is replaced has to be a new
    feed to be read again. New files in a folder continue the same feed.
    """
    return path_version(spark, updates_source) if _is_file(spark, updates_source) else updates_source


def feed_stream(spark: SparkSession, updates_source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as a stream of Parquet files, with its declared schema.

    ``updates_source`` is the folder the feed's files arrive in, or a single
    file (then its folder is watched for that file name only).
    """
    reader = spark.readStream.schema(ITEM_UPDATES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, updates_source):
        folder, name = os.path.split(updates_source.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(updates_source)


def _run(stream_df: DataFrame, checkpoint: str, handler) -> None:
    query = (
        stream_df.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# The current line table ---------------------------------------------------------------


def current_line_table(spark: SparkSession, items: DataFrame, root: str) -> DataFrame:
    """The extract merged with the changes of every completed batch."""
    changes = read_batches(spark, root, "changes")
    return merge.merge_item_updates(items, _empty_feed(spark) if changes is None else changes)


def _empty_feed(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ITEM_UPDATES)


def stream_item_updates_merge(
    spark: SparkSession,
    items: DataFrame,
    updates_source: str,
    root: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Consume the feed under ``root`` and return the current line table.

    Can be stopped and started again with the same ``root`` at any point.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge.first_deliveries(batch).write.mode("overwrite").parquet(_batch_path(root, "changes", batch_id))
        compact_if_due(spark, root, "changes", batch_id, compact_every, merge.first_deliveries)

    _run(feed_stream(spark, updates_source, max_files_per_trigger), os.path.join(root, "checkpoint"), handle)
    return current_line_table(spark, items, root)


def run_stream_merge(spark: SparkSession, items: DataFrame, updates_source: str) -> DataFrame:
    """Stream the whole feed and write the resulting current line table to the shared folder."""
    root = state_folder(spark, "merge", items, feed_version(spark, updates_source))
    current = stream_item_updates_merge(spark, items, updates_source, root)
    path = os.path.join(root, "current_lines")
    current.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*ORDER_ITEMS.fieldNames())


# Live daily value per reason ------------------------------------------------------------


def contributions(lines: DataFrame, cfg: ReportConfig, sign: int) -> DataFrame:
    """Signed value, line count and valued-line count per (date, reason) of some order lines."""
    cls = classify.cancellation_lines(lines, cfg)
    s = F.lit(sign)
    return cls.groupBy("cancelled_date", "return_reason").agg(
        (F.coalesce(F.sum("cost"), F.lit(0)) * s).cast(X.MONEY).alias("cost_sum"),
        (F.count(F.lit(1)) * s).alias("line_count"),
        (F.count("cost") * s).alias("valued_count"),
    )


def daily_from_contributions(parts: DataFrame) -> DataFrame:
    """Daily value per reason from summed contributions; empty pairs disappear."""
    totals = parts.groupBy("cancelled_date", "return_reason").agg(
        F.sum("cost_sum").alias("cost_sum"),
        F.sum("line_count").alias("line_count"),
        F.sum("valued_count").alias("valued_count"),
    )
    return totals.where(F.col("line_count") > 0).select(
        "cancelled_date",
        "return_reason",
        F.when(F.col("valued_count") > 0, F.col("cost_sum")).cast(X.MONEY).alias("cost"),
    )


def fold_contributions(parts: DataFrame) -> DataFrame:
    """Summed contributions per (date, reason), in the shape of one batch's contributions."""
    return parts.groupBy("cancelled_date", "return_reason").agg(
        F.sum("cost_sum").cast(X.MONEY).alias("cost_sum"),
        F.sum("line_count").alias("line_count"),
        F.sum("valued_count").alias("valued_count"),
    )


def write_line_blocks(items: DataFrame, path: str, blocks: int = LINE_BLOCKS) -> None:
    """Write the extract in at most ``blocks`` folders of neighbouring line ids."""
    first, last = items.agg(F.min("store_order_item_id"), F.max("store_order_item_id")).first()
    width = ((last or 0) - (first or 0)) // blocks + 1
    blocked = items.withColumn("block", _block("store_order_item_id", first or 0, width))
    described = blocked.withColumns({"first_id": F.lit(first or 0).cast("long"), "width": F.lit(width).cast("long")})
    described.repartition("block").write.mode("overwrite").partitionBy("block").parquet(path)


def _block(line_id: str, first: int, width: int):
    return F.floor((F.col(line_id) - F.lit(first)) / F.lit(width)).cast("long")


def find_lines(spark: SparkSession, path: str, ids: DataFrame) -> DataFrame:
    """The extract's rows of the lines in ``ids``, from the blocks that hold them."""
    table = spark.read.parquet(path)
    layout = table.select("first_id", "width").first()
    if layout is None:
        return table.select(*ORDER_ITEMS.fieldNames())
    # As many numbers as there are blocks, at most.
    blocks = [r.block for r in ids.select(_block("store_order_item_id", *layout).alias("block")).distinct().where(f"block between 0 and {LINE_BLOCKS}").collect()]
    return table.where(F.col("block").isin(blocks)).join(ids, "store_order_item_id", "left_semi").select(*ORDER_ITEMS.fieldNames())


def before_and_after(spark: SparkSession, extract: str, earlier: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines that the changes ``new`` concern, as they were after the changes ``earlier`` and as they are now.

    A new delivery may be older than the one known so far, and name another line. So the lines of
    both count, and every change on these lines is judged by all its deliveries.
    """
    line, update = "store_order_item_id", "update_id"
    again = earlier.join(new.select(update), update, "left_semi")
    ids = new.select(line).unionByName(again.select(line)).distinct().checkpoint()
    concerned = earlier.join(ids, line, "left_semi").select(update).unionByName(new.select(update)).distinct()
    known = earlier.join(concerned, update, "left_semi").checkpoint()
    lines = find_lines(spark, extract, ids).checkpoint()
    states = [merge.change_candidates(changes).join(ids, line, "left_semi") for changes in (known, known.unionByName(new))]
    return tuple(merge.merge_winners(lines, state) for state in states)


def live_daily_reason_cost(
    spark: SparkSession,
    items: DataFrame,
    updates_source: str,
    root: str,
    cfg: ReportConfig | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Maintain daily value per reason under ``root`` while the feed streams in.

    Each batch subtracts the contributions of its lines' previous versions and
    adds those of their new versions.
    """
    cfg = as_config(cfg)
    shared_folder(spark)
    extract, base = os.path.join(root, "extract"), _batch_path(root, "daily", BASE_BATCH)
    if not _exists(spark, os.path.join(base, "_SUCCESS")):
        write_line_blocks(items, extract)
        contributions(merge.merge_item_updates(items, _empty_feed(spark)), cfg, +1).write.mode("overwrite").parquet(base)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge.first_deliveries(batch).write.mode("overwrite").parquet(_batch_path(root, "changes", batch_id))
        new = spark.read.schema(ITEM_UPDATES).parquet(_batch_path(root, "changes", batch_id))
        earlier = read_batches(spark, root, "changes", before=batch_id)
        earlier = _empty_feed(spark) if earlier is None else earlier.select(*ITEM_UPDATES.fieldNames())
        before, after = before_and_after(spark, extract, earlier, new)
        delta = contributions(after, cfg, +1).unionByName(contributions(before, cfg, -1))
        delta.write.mode("overwrite").parquet(_batch_path(root, "daily", batch_id))
        compact_if_due(spark, root, "changes", batch_id, compact_every, merge.first_deliveries)
        compact_if_due(spark, root, "daily", batch_id, compact_every, fold_contributions)

    _run(feed_stream(spark, updates_source, max_files_per_trigger), os.path.join(root, "checkpoint"), handle)
    return daily_from_contributions(read_batches(spark, root, "daily").drop("batch"))


def run_live_daily_reason_cost(
    spark: SparkSession, items: DataFrame, updates_source: str, cfg: ReportConfig | None = None
) -> DataFrame:
    """Stream the whole feed into a live daily table in the shared folder and return it."""
    cfg = as_config(cfg)
    root = state_folder(spark, "daily", items, feed_version(spark, updates_source), repr(cfg))
    return live_daily_reason_cost(spark, items, updates_source, root, cfg)
