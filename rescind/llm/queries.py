"""The text operators applied to whole tables, each as one function of (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rescind.llm import (
    alignment,
    bpe,
    decontaminate,
    fill_in_middle,
    fingerprints,
    line_dedup,
    pieces,
    quality,
    secrets,
    token_counts,
    toxicity,
    url_filter,
)
from rescind.llm.storage import materialize


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (score of a half or more), passages."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit(docs, table(spark, folder, "labels").where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), toxicity.score_text(model).alias("t")).select(
        "doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.passages"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the runs of 50 or more words cut that stood in an earlier one."""
    return line_dedup.remove_repeated_lines(table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every overlap of a document with a benchmark item."""
    return decontaminate.find_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def byte_pair_vocabulary() -> str:
    """The 50,000-merge byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document and digests of its ids and of the text they decode to."""
    docs = table(spark, folder, "documents")
    return docs.select("doc_id", bpe.round_trip(byte_pair_vocabulary()).alias("t")).select("doc_id", "t.*")


#: Which sites may be read, as an example of a crawl's rules.
URL_RULES = [
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).drop("url")


def section_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document with its source as a heading, and of each of its lines."""
    counted = token_counts.count_tokens(byte_pair_vocabulary(), ["source", "text"])
    return table(spark, folder, "documents").select("doc_id", counted.alias("t")).select("doc_id", "t.*")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to the next document."""
    return fingerprints.compare_with_edited(table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, digest and spans."""
    return secrets.summarize(secrets.find_secrets(table(spark, folder, "documents")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted (score of 0.3 or more)."""
    described = quality.describe(table(spark, folder, "documents"))
    rules = quality.fit(described, table(spark, folder, "labels").where(~held_out()))
    return described.select("doc_id", held_out().alias("held_out"), rules.score("s.").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def piece_model() -> bytes:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def piece_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece count of every document and digests of its ids and of the text they decode to."""
    docs = table(spark, folder, "documents")
    return docs.select("doc_id", pieces.round_trip(piece_model()).alias("t")).select("doc_id", "t.*")


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Form and cuts of every document's fill-in-the-middle text, with digests of it and of the text restored from it."""
    docs = table(spark, folder, "documents").select("doc_id", fill_in_middle.fill_in_middle(seed=7).alias("t"))
    return docs.select("doc_id", "t.*").select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restore("output", "form"), 256).alias("restored_sha256"),
    )


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level tokens and the pieces of every document group, and how common its links are in the corpus."""
    docs = table(spark, folder, "documents")
    aligned = docs.select("doc_id", alignment.align_text(byte_pair_vocabulary(), piece_model()).alias("t")).select("doc_id", "t.*")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = materialize(aligned.withColumn("groups_sha256", digest).drop("groups"))
    scored = aligned.withColumn("s", alignment.score_links(alignment.count_links(aligned)))
    return scored.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "s.n_best", "s.count_sum", "groups_sha256"
    )
