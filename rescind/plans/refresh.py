"""Runs that write: stored lines, the nightly refresh, incremental refresh, backfill.

Everything is written under ``<shared folder>/rescind`` (the shared folder is
``spark.checkpoint.dir``), in folders named by where the inputs are stored, so a
run over corrected inputs replaces the output of the run before. The seven
reports of a run are written side by side in a new folder; a small file per
``as_of`` then names that folder as the current one. Readers therefore see all
reports of one run, and those of the earlier run until a new one is complete.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import replace
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rescind.config import ReportConfig, as_config, today_utc
from rescind.functions import expressions as X
from rescind.operators import approx, classify, daily, merge, windows
from rescind.plans import reports
from rescind.session import input_fingerprint, input_location, run_together, shared_folder
from rescind.sources import (
    fiscal_fields,
    scan_fiscal_calendar,
    scan_order_items,
    scan_store_orders,
    table_path,
)

LINES_TABLE = "cancellation_lines"
ORDER_SUMMARIES_TABLE = "daily_order_summaries"
LINE_CHANGES_TABLE = "line_changes"


def output_root(spark: SparkSession) -> str:
    return os.path.join(shared_folder(spark), "rescind")


def input_root(spark: SparkSession, *frames: DataFrame) -> str:
    """The output folder of runs over the inputs behind ``frames``.

    Named by where the inputs are stored, so runs over other tables never
    touch these outputs, while a rerun replaces them, changed inputs included.
    """
    return os.path.join(output_root(spark), f"inputs-{input_location(*frames)}")


def _current_file(root: str, as_of: date) -> str:
    return os.path.join(root, "current", f"{as_of.isoformat()}.txt")


def publish_run(spark: SparkSession, as_of: date, run: str, *roots: str) -> None:
    """Make ``run`` the current folder for ``as_of`` below each of ``roots``."""
    for folder in roots:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_current_file(folder, as_of))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        out = fs.create(path, True)
        out.write(bytearray(run.encode()))
        out.close()


def current_run(spark: SparkSession, as_of: date, root: str | None = None) -> str:
    """The folder of the last complete run for ``as_of``, over the inputs of ``root`` or over any."""
    return spark.read.text(_current_file(root or output_root(spark), as_of)).first()[0]


def write_as_of(df: DataFrame, path: str, as_of: date) -> None:
    """Write ``df`` as the ``as_of`` partition of ``path``, replacing only that partition.

    The partition folder is written as a whole, so an empty result still
    leaves a readable (empty) partition and replaces any earlier rows.
    """
    df.write.mode("overwrite").parquet(os.path.join(path, f"as_of={as_of.isoformat()}"))


def read_as_of(spark: SparkSession, path: str, as_of: date) -> DataFrame:
    """One ``as_of`` partition of a table written by ``write_as_of`` (partition pruned)."""
    return spark.read.parquet(path).where(F.col("as_of") == X.date_literal(as_of))


# Stored cancellation lines ---------------------------------------------------------------


def persist_cancellation_lines(
    spark: SparkSession, items: DataFrame, cfg: ReportConfig | None = None, path: str | None = None
) -> DataFrame:
    """Classify the order lines once and store them for ``as_of``; returns the stored rows.

    Reports built from the stored lines equal reports built from the order
    lines, and none of them rescans the order lines.
    """
    cfg = as_config(cfg)
    path = path or os.path.join(input_root(spark, items), LINES_TABLE)
    write_as_of(classify.cancellation_lines(items, cfg), path, cfg.as_of)
    return read_as_of(spark, path, cfg.as_of).select(*classify.LINE_COLUMNS, "as_of")


def store_order_summaries(spark: SparkSession, items: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """Store one mergeable summary of the cancelled orders per date for ``as_of``, and return them as read back."""
    cfg = as_config(cfg)
    path = os.path.join(input_root(spark, items), ORDER_SUMMARIES_TABLE)
    write_as_of(approx.daily_order_summaries(classify.cancellation_lines(items, cfg)), path, cfg.as_of)
    return read_as_of(spark, path, cfg.as_of).drop("as_of")


def _stored_inputs(
    spark: SparkSession,
    stored_lines: DataFrame,
    orders: DataFrame,
    calendar: DataFrame,
    cfg: ReportConfig,
    volumes: DataFrame | None = None,
) -> reports.ReportInputs:
    """Report inputs over stored lines, with the day-sized order volumes computed and checkpointed once."""
    if volumes is None:
        volumes = daily.daily_order_volumes(orders, cfg).checkpoint()
    packed, created = daily.split_order_volumes(volumes)
    return reports.ReportInputs(
        calendar=calendar,
        orders=orders,
        cfg=cfg,
        lines=stored_lines.select(*classify.LINE_COLUMNS),
        packed_days=packed,
        created_days=created,
    )


def report_path(run: str, name: str, as_of: date) -> str:
    """Where a run folder holds the rows of one report."""
    return os.path.join(run, reports.VIEW_NAMES[name], f"as_of={as_of.isoformat()}")


def new_run(root: str) -> str:
    """A run folder that nothing was written to yet."""
    return os.path.join(root, "runs", uuid.uuid4().hex)


def store_reports(
    spark: SparkSession, r: reports.ReportInputs, root: str, run: str | None = None, only_here: bool = False
) -> str:
    """Write the seven reports of ``r`` to a new run folder, make it the current one and return it.

    With ``only_here`` it is current for readers who name ``root``, not for all others. The summary is built from the weekly report as written.
    """
    as_of, run = r.cfg.as_of, run or new_run(root)
    paths = {name: os.path.join(run, view) for name, view in reports.VIEW_NAMES.items()}
    independent = [(name, fn) for name, fn in reports.REPORTS.items() if name != "weekly_summary_ly"]
    # Each report is a separate, day-sized job; submitting them together lets
    # the scheduler run their tasks side by side instead of one job at a time.
    run_together(*[partial(write_as_of, fn(r), paths[name], as_of) for name, fn in independent])
    weekly = read_as_of(spark, paths["weekly_totals"], as_of).drop("as_of")
    write_as_of(reports.summary_from_weekly(weekly, r.cfg.ly_rows), paths["weekly_summary_ly"], as_of)
    publish_run(spark, as_of, run, root, *([] if only_here else [output_root(spark)]))
    return run


def write_reports(spark: SparkSession, r: reports.ReportInputs, root: str) -> DataFrame:
    """``store_reports``, returning one row per report with its row count."""
    as_of, run = r.cfg.as_of, store_reports(spark, r, root)
    counts = [
        spark.read.parquet(report_path(run, name, as_of))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(view).alias("report"), X.date_literal(as_of).alias("as_of"), "row_count")
        for name, view in reports.VIEW_NAMES.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def read_report(spark: SparkSession, name: str, as_of: date, root: str | None = None) -> DataFrame:
    """A published report for one ``as_of``, with its own columns.

    ``root`` (see ``input_root``) picks the inputs; without it, the last run over any inputs is read.
    """
    path = os.path.join(current_run(spark, as_of, root), reports.VIEW_NAMES[name])
    df = read_as_of(spark, path, as_of).drop("as_of")
    if name == "weekly_summary_ly":
        return df.select(*reports.SUMMARY_COLUMNS)
    return df


def nightly_report_refresh(spark: SparkSession, tables_dir: str, cfg: ReportConfig | None = None) -> DataFrame:
    """Validate the inputs, then build and write all seven reports for one ``as_of``.

    Schema checks fail at read time and the calendar check is forced before
    anything is written, so a bad input writes nothing. The order lines are
    classified once into the stored lines; the reports read those.
    """
    cfg = as_config(cfg)
    items = scan_order_items(spark, table_path(tables_dir, "store_order_items"))
    orders = scan_store_orders(spark, table_path(tables_dir, "store_orders"))
    calendar = scan_fiscal_calendar(spark, table_path(tables_dir, "fiscal_calendar"))
    return write_reports(spark, *stored_inputs(spark, items, orders, calendar, cfg))


def stored_inputs(
    spark: SparkSession, items: DataFrame, orders: DataFrame, calendar: DataFrame, cfg: ReportConfig
) -> tuple[reports.ReportInputs, str]:
    """Report inputs over lines classified and stored once, and the output folder of runs over these tables."""
    root = input_root(spark, items, orders, calendar)
    # Checkpointing runs the calendar check once, before anything is written,
    # and lets all seven reports read the checked calendar without rechecking.
    calendar = calendar.checkpoint()
    stored, volumes = run_together(
        partial(persist_cancellation_lines, spark, items, cfg, os.path.join(root, LINES_TABLE)),
        lambda: daily.daily_order_volumes(orders, cfg).checkpoint(),
    )
    return _stored_inputs(spark, stored, orders, calendar, cfg, volumes), root


# Change feed ---------------------------------------------------------------------------------


def current_cancellation_lines(items: DataFrame, changes: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Classified lines of the current line table, given the change feed or its stored ``add_changes``.

    Lines without a change are classified first, which leaves a few cancelled
    ones of which copies have to be removed. Only changed lines are merged.
    """
    winners = merge.latest_versions(merge.change_candidates(changes))
    changed = winners.select("store_order_item_id")
    key = ["store_order_item_id", "return_reason"]
    unchanged = classify.cancellation_lines(
        items.join(changed, "store_order_item_id", "left_anti"), cfg, keep=("store_order_item_id",)
    ).dropDuplicates(key)
    touched = items.join(changed, "store_order_item_id", "left_semi")
    merged = classify.cancellation_lines(merge.merge_winners(touched, winners), cfg, keep=("store_order_item_id",))
    return unchanged.unionByName(merged).drop("store_order_item_id")


def add_changes(updates: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """The first delivery of every change in ``updates`` and in the ``earlier`` batches.

    ``earlier`` is the result for the batches before. Every change is kept, as it may be delivered
    again, altered, at any later time. The order of batches does not matter.
    """
    return merge.first_deliveries(updates if earlier is None else updates.unionByName(earlier))


def incremental_report_refresh(
    spark: SparkSession,
    items: DataFrame,
    updates: DataFrame,
    orders: DataFrame,
    calendar: DataFrame,
    cfg: ReportConfig | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Bring the seven published reports of ``as_of`` up to date after a batch of line changes.

    ``earlier`` holds the changes of earlier batches since the extract, as
    ``read_changes`` returns them after the refresh before. The reports equal
    a full rebuild on the merged lines; the refreshed trend report is returned.
    """
    cfg = as_config(cfg)
    root = input_root(spark, items, orders, calendar)
    run = new_run(root)
    add_changes(updates, earlier).write.parquet(os.path.join(run, LINE_CHANGES_TABLE))
    changes = spark.read.parquet(os.path.join(run, LINE_CHANGES_TABLE))
    lines = current_cancellation_lines(items, changes, cfg).checkpoint()
    # Reports and changes become current together, so the next batch never starts from older changes.
    store_reports(spark, _stored_inputs(spark, lines, orders, calendar, cfg), root, run)
    return read_report(spark, "cancellation_trend", cfg.as_of, root).select(*reports.TREND_COLUMNS)


def read_changes(spark: SparkSession, root: str, as_of: date) -> DataFrame:
    """The line changes behind the reports of the last incremental refresh for ``as_of``."""
    return spark.read.parquet(os.path.join(current_run(spark, as_of, root), LINE_CHANGES_TABLE))


def late_change_restatement(items: DataFrame, changes: DataFrame, cfg: ReportConfig | None = None) -> DataFrame:
    """Days and reasons whose cancelled value changed once the line ``changes`` were applied.

    A pair absent or null on one side differs from any value on the other; the
    change takes a missing value as 0.
    """
    cfg = as_config(cfg)
    before = daily.daily_reason_cost(classify.cancellation_lines(items, cfg)).withColumnRenamed("cost", "cost_before")
    after = daily.daily_reason_cost(current_cancellation_lines(items, changes, cfg)).withColumnRenamed("cost", "cost_after")
    both = before.join(after, ["cancelled_date", "return_reason"], "full_outer")
    changed = ~F.col("cost_before").eqNullSafe(F.col("cost_after"))
    return both.where(changed).select(
        "cancelled_date",
        "return_reason",
        "cost_before",
        "cost_after",
        (F.coalesce("cost_after", F.lit(0)) - F.coalesce("cost_before", F.lit(0))).cast(X.MONEY).alias("cost_change"),
    )


# Backfill -----------------------------------------------------------------------------

# As_of days written together; a stopped backfill redoes at most one chunk.
BACKFILL_CHUNK_DAYS = 31
BACKFILL_SCHEMA = (
    "year int, period int, week int, date_range string, cancelled_orders bigint, total_orders bigint, "
    "cancellation_amount decimal(38,2), fy_period_week string, as_of date"
)


def _as_of_range(bucket: Column, last: date) -> Column:
    """The as_of days from ``bucket`` to ``last``: the runs a row first counted in ``bucket`` reaches."""
    return F.explode(F.sequence(bucket, X.date_literal(last))).alias("as_of")


def first_counts(
    items: DataFrame, orders: DataFrame, first: date, last: date, cfg: ReportConfig | None = None
) -> tuple[DataFrame, DataFrame]:
    """New cancelled orders and value, and new packed orders, per date and first as_of that counts them.

    Lines and store orders are classified once, for ``last``; each row carries
    the first as_of that counts it (``first_as_of``), raised to ``first`` for
    the history every run shares. An order counts on a date from the earliest
    first as_of of its lines there; a line's cost from its own. Both results
    are day-sized (dates times days in the range) whatever the order volume.
    """
    cfg = as_config(cfg, last)
    floor = X.date_literal(first)
    lines = classify.lines_with_first_as_of(items, cfg).select(
        "cancelled_date", "external_order_id", "cost", F.greatest("first_as_of", floor).alias("bucket")
    )
    per_order_bucket = lines.groupBy("cancelled_date", "external_order_id", "bucket").agg(
        F.sum("cost").alias("cost_sum"),
        F.count("cost").alias("cost_count"),
    )
    order_first = F.min("bucket").over(Window.partitionBy("cancelled_date", "external_order_id"))
    cancelled = (
        per_order_bucket.withColumn("is_order_first", F.col("bucket") == order_first)
        .groupBy("cancelled_date", "bucket")
        .agg(
            F.count_if(F.col("is_order_first") & F.col("external_order_id").isNotNull()).alias("new_orders"),
            F.sum("cost_sum").alias("cost_sum"),
            F.sum("cost_count").alias("cost_count"),
        )
    )
    packing = orders.where(X.in_window("do_packing", cfg.start_ts, cfg.cutoff)).select(
        X.day_of("do_packing").alias("cancelled_date"),
        "external_order_id",
        F.greatest(X.first_as_of_after("do_packing"), floor).alias("bucket"),
    )
    packed = (
        packing.groupBy("cancelled_date", "external_order_id")
        .agg(F.min("bucket").alias("bucket"))
        .groupBy("cancelled_date", "bucket")
        .agg(F.count(F.lit(1)).alias("new_orders"))
    )
    return cancelled, packed


def daily_totals_by_as_of(cancelled: DataFrame, packed: DataFrame, first: date, last: date) -> DataFrame:
    """``daily_cancellation_totals`` for every as_of from ``first`` to ``last``.

    ``cancelled`` and ``packed`` are the ``first_counts`` of a range that holds these days. Each
    count is expanded over the as_of days that it reaches.
    """

    def reached(counts: DataFrame) -> DataFrame:
        since = F.greatest("bucket", X.date_literal(first))
        return counts.where(F.col("bucket") <= X.date_literal(last)).select("*", _as_of_range(since, last))

    totals = (
        reached(cancelled)
        .groupBy("cancelled_date", "as_of")
        .agg(
            F.sum("new_orders").alias("cancelled_orders"),
            F.when(F.sum("cost_count") > 0, F.sum("cost_sum")).cast(X.MONEY).alias("cancellation_amount"),
        )
    )
    volumes = reached(packed).groupBy("cancelled_date", "as_of").agg(F.sum("new_orders").alias("total_orders"))
    return totals.join(volumes, ["cancelled_date", "as_of"], "left").select(
        "as_of", "cancelled_date", "cancelled_orders", "total_orders", "cancellation_amount"
    )


def weekly_totals_by_as_of(
    items: DataFrame, orders: DataFrame, calendar: DataFrame, first: date, last: date, cfg: ReportConfig | None = None
) -> DataFrame:
    """``weekly_totals`` for every as_of from ``first`` to ``last``, with ``as_of``, in one plan."""
    return weekly_totals_from_counts(*first_counts(items, orders, first, last, cfg), calendar, first, last)


def weekly_totals_from_counts(
    cancelled: DataFrame, packed: DataFrame, calendar: DataFrame, first: date, last: date
) -> DataFrame:
    """``weekly_totals_by_as_of`` from the ``first_counts`` of a range that holds these days."""
    per_day = daily_totals_by_as_of(cancelled, packed, first, last)
    with_weeks = windows.join_fiscal_calendar(per_day, fiscal_fields(calendar))
    weekly = with_weeks.groupBy("as_of", "year", "period", "week", "week_end_date").agg(
        F.sum("cancelled_orders").alias("cancelled_orders"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("cancellation_amount").cast(X.MONEY).alias("cancellation_amount"),
    )
    return weekly.select(
        *reports.WEEKLY_COLUMNS[:3],
        X.week_range_label("week_end_date").alias("date_range"),
        *reports.WEEKLY_COLUMNS[4:7],
        X.fiscal_week_label("year", "period", "week").alias("fy_period_week"),
        "as_of",
    )


def _chunks(first: date, last: date, size: int) -> list[tuple[date, date]]:
    out, lo = [], first
    while lo <= last:
        hi = min(last, lo + timedelta(days=size - 1))
        out.append((lo, hi))
        lo = hi + timedelta(days=1)
    return out


def report_as_of_backfill(
    spark: SparkSession,
    items: DataFrame,
    orders: DataFrame,
    calendar: DataFrame,
    first_as_of: date | str | None = None,
    last_as_of: date | str | None = None,
    cfg: ReportConfig | None = None,
    chunk_days: int = BACKFILL_CHUNK_DAYS,
) -> DataFrame:
    """Weekly totals as they stood on each ``as_of`` from ``first_as_of`` to ``last_as_of``.

    The order tables are read once, into day-sized counts. The range is cut
    into chunks of ``chunk_days`` days; each is expanded from these counts,
    written as ``as_of`` partitions with dynamic overwrite, then marked done.
    A restarted backfill skips the marked chunks and rewrites a chunk it was
    stopped in, so it ends with the same rows and no as_of twice.
    """
    last = date.fromisoformat(last_as_of) if isinstance(last_as_of, str) else (last_as_of or today_utc())
    first = date.fromisoformat(first_as_of) if isinstance(first_as_of, str) else (first_as_of or last - timedelta(days=6))
    params = repr(replace(as_config(cfg, last), as_of=None))
    digest = input_fingerprint(spark, items, orders, calendar, extra=params)
    root = os.path.join(output_root(spark), "backfill", f"weekly_totals-{digest}")
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs = jvm.org.apache.hadoop.fs.Path(root).getFileSystem(conf)
    open_chunks = []
    for lo, hi in _chunks(first, last, max(1, chunk_days)):
        marker = jvm.org.apache.hadoop.fs.Path(os.path.join(root, "_chunks", f"{lo.isoformat()}_{hi.isoformat()}"))
        if not fs.exists(marker):
            open_chunks.append((lo, hi, marker))
    if open_chunks:
        shared_folder(spark)
        counts = first_counts(items, orders, open_chunks[0][0], open_chunks[-1][1], cfg)
        if len(open_chunks) > 1:
            counts = run_together(*[df.checkpoint for df in counts])
    for lo, hi, marker in open_chunks:
        (
            weekly_totals_from_counts(*counts, calendar, lo, hi)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("as_of")
            .parquet(root)
        )
        fs.create(marker, True).close()
    if first > last:
        return spark.createDataFrame([], BACKFILL_SCHEMA)
    out = spark.read.schema(BACKFILL_SCHEMA).parquet(root).where(
        (F.col("as_of") >= X.date_literal(first)) & (F.col("as_of") <= X.date_literal(last))
    )
    return out.select(*reports.WEEKLY_COLUMNS, F.col("as_of").cast("date").alias("as_of"))
