"""Cutting lineage and size-checked broadcasts, shared by the text operators."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rescind.session import shared_folder

#: Most rows of a few numbers each that are sent to every executor.
BROADCAST_ROWS = 1_000_000
#: Most ids that are sent to every executor as they are; of more ids, a filter is sent.
FEW_IDS = 50_000
#: Bits for each id in a filter. One in so many other ids passes it.
FILTER_BITS = 32
#: Most bits of a filter (16 MB). With more ids, more others pass it.
MOST_FILTER_BITS = 1 << 27

#: Bytes of rows that a task hands to Python at once, unless a single row has more.
BATCH_BYTES = 8 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession):
    """Bound the bytes of each batch that jobs started within send to Python, as long texts make 10,000 rows too many."""
    before = spark.conf.get(_BATCH_SETTING, None)
    spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, before) if before else spark.conf.unset(_BATCH_SETTING)


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder, so a lost executor loses no work."""
    shared_folder(df.sparkSession)
    with small_batches(df.sparkSession):
        return df.checkpoint()


def broadcast_if_small(df: DataFrame, rows: int, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its counted ``rows`` are within ``limit``, else left to a shuffled join."""
    return F.broadcast(df) if rows <= limit else df


def _possible(rows: DataFrame, ids: DataFrame, count: int) -> tuple[DataFrame, Column]:
    """``rows`` joined with a filter of bits, and whether the filter has the bit of a row's ``doc_id``."""
    places = min(FILTER_BITS * max(1, count), MOST_FILTER_BITS)
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(places)) + 1
    bits = (
        ids.select(place.alias("place"))
        .groupBy(F.bitmap_bucket_number("place").alias("_bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("_bits"))
    )
    placed = rows.withColumns({"_bucket": F.bitmap_bucket_number(place), "_bit": F.bitmap_bit_position(place).cast("int")})
    byte = "cast(conv(hex(substring(_bits, _bit div 8 + 1, 1)), 16, 10) as int)"
    held = F.col("doc_id").isNotNull() & F.coalesce(F.expr(f"shiftright({byte}, _bit % 8) % 2 = 1"), F.lit(False))
    return placed.join(F.broadcast(bits), "_bucket", "left"), held


def with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is in ``ids``; if those are many, also about one in ``FILTER_BITS`` of the others.

    Of many ids, only a few bits each are sent to the executors, and no row is shuffled.
    """
    count = ids.count()
    if count <= FEW_IDS:
        return rows.join(F.broadcast(ids), "doc_id", "left_semi").select(*rows.columns)
    marked, held = _possible(rows, ids, count)
    return marked.where(held).select(*rows.columns)


def without_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is not in ``ids``; only those that a filter of few bits can't tell are shuffled."""
    count = ids.count()
    if count <= FEW_IDS:
        return rows.join(F.broadcast(ids), "doc_id", "left_anti").select(*rows.columns)
    marked, held = _possible(rows, ids, count)
    unclear = marked.where(held).select(*rows.columns).join(ids.hint("merge"), "doc_id", "left_anti")
    return marked.where(~held).select(*rows.columns).union(unclear.select(*rows.columns))


def plain_text(column: str = "text"):
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))
