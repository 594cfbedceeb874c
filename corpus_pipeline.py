"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, tables folder) and returns a DataFrame that is written
as Parquet before the next stage reads it. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from rescind.llm import bpe, decontaminate, jaccard_join, line_dedup, toxicity
from rescind.llm.queries import byte_pair_vocabulary, table
from rescind.session import shared_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below a half, by a model learned from all labels."""
    model = toxicity.fit(docs, table(spark, folder, "labels"))
    scored = docs.withColumn("_toxicity", toxicity.score_text(model)["score"])
    return scored.where("_toxicity < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the runs of lines that stood in an earlier document; those left with no text go."""
    cut = line_dedup.remove_repeated_lines(docs)
    return (
        cut.where(F.col("removed_runs").isNull() | F.col("text").rlike("\\S"))
        .withColumn("n_chars", F.when(F.col("removed_runs").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))
        .select(*docs.columns)
    )


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each class of near duplicates."""
    return jaccard_join.keep_first(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontaminate.remove_contaminated(docs, table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids beside its columns, without the text that they stand for."""
    return docs.withColumn("token_ids", bpe.encode_text(byte_pair_vocabulary())).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each result is written to the shared checkpoint folder."""
    docs = table(spark, folder, "documents")
    out = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
