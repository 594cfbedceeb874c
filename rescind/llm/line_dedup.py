"""Removing runs of lines that already stood in an earlier document or place.

The shortest run that counts is given in words. Two kinds of windows of lines reach it:
from every line on, the fewest lines that do, and up to every line, the fewest lines that
do. Every repeated run that is long enough is covered by such windows inside it, from its
first line to its last, so looking windows up finds whole runs, also where a run or a text
ends in short lines. Each window has its smallest line hash as fingerprint; only windows
whose fingerprint occurs again are compared with the earliest place that has the same
window. Matching windows join up into runs, and all but the first occurrence (by document
id, then position) is deleted.

Empty lines belong to the line above. Texts shorter than the shortest run, null and
empty texts stay as they are. Documents with equal ids are treated as one stream of
lines in an arbitrary but fixed order, so ids should be unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec, functions as F

from rescind.llm.storage import materialize, plain_text

#: Shortest run, in words, that is removed when it repeats.
LEAST_WORDS = 50
_LINE_BREAK = "\n(?=[^\n])"


def split_lines(text: str | Column = "text") -> Column:
    """The lines of a text, each with the empty lines below it."""
    return F.split(text, _LINE_BREAK, -1)


def line_windows(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The shortest windows of lines from and up to every line that reach ``least_words``.

    Columns: doc_id, first and last line, fingerprint and content hashes.
    """
    blank = F.lit(" \t\r\n")  # at a line's end, it makes no difference
    lines = docs.select("doc_id", F.posexplode(split_lines()).alias("line", "content")).select(
        "doc_id",
        "line",
        F.xxhash64(F.rtrim("content", blank)).alias("hash"),
        F.hash(F.rtrim("content", blank)).alias("check"),
        F.greatest(F.regexp_count("content", F.lit("\\S+")), F.lit(1)).cast("long").alias("words"),
    )
    text = Window.partitionBy("doc_id")
    placed = (
        lines.withColumn("through", F.sum("words").over(text.orderBy("line")))
        .withColumn("before", F.col("through") - F.col("words"))
        .withColumn("total", F.sum("words").over(text))
    )
    onward = text.orderBy("before").rangeBetween(0, least_words - 1)
    back = text.orderBy("through").rangeBetween(1 - least_words, 0)

    def window(over: WindowSpec) -> Column:
        return F.struct(
            F.min("line").over(over).alias("first"),
            F.max("line").over(over).alias("last"),
            F.min("hash").over(over).alias("fingerprint"),
            F.collect_list(F.struct("hash", "check")).over(over).alias("stretch"),
        )

    reaches = F.col("total") - F.col("before") >= least_words
    # If a window up to a line is too short without that line, it is also the one from its first line on.
    differs = F.col("before") - F.min("before").over(back) >= least_words
    return (
        placed.select("doc_id", F.array(F.when(reaches, window(onward)), F.when(differs, window(back))).alias("windows"))
        .select("doc_id", F.explode("windows").alias("w"))
        .where("w is not null")
        .select(
            "doc_id",
            "w.first",
            "w.last",
            "w.fingerprint",
            F.xxhash64("w.stretch").alias("stretch"),
            F.hash("w.stretch").alias("check"),
        )
    )


def repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Runs of lines that stood earlier: doc_id, first_line, last_line (counted from 0)."""
    windows = materialize(line_windows(docs, least_words))
    shared = windows.groupBy("fingerprint").count().where("count > 1").select("fingerprint")
    around = windows.join(shared, "fingerprint", "left_semi")
    same = ["fingerprint", "stretch", "check"]
    earliest = around.groupBy(*same).agg(
        F.min(F.struct("doc_id", "first")).alias("origin"), F.count("*").alias("places")
    )
    later = around.join(earliest.where("places > 1"), same).where(
        (F.col("doc_id") != F.col("origin.doc_id")) | (F.col("first") != F.col("origin.first"))
    )
    text = Window.partitionBy("doc_id").orderBy("first", "last")
    new_run = F.coalesce(F.col("first") > F.lag("last").over(text) + 1, F.lit(True))
    return (
        later.select("doc_id", "first", "last", new_run.cast("int").alias("new"))
        .withColumn("run", F.sum("new").over(text))
        .groupBy("doc_id", "run")
        .agg(F.min("first").alias("first_line"), F.max("last").alias("last_line"))
        .drop("run")
    )


def remove_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with later repeats cut from ``text``, and the cut runs in ``removed_runs`` (null if none)."""
    runs = (
        repeated_runs(docs.select("doc_id", plain_text().alias("text")), least_words)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("first_line", "last_line"))).alias("removed_runs"))
    )
    kept = F.filter(
        split_lines(),
        lambda _, i: ~F.exists("removed_runs", lambda run: i.between(run["first_line"], run["last_line"])),
    )
    return (
        docs.drop("removed_runs")
        .join(runs, "doc_id", "left")
        .withColumn("text", F.when(F.col("removed_runs").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .select(*docs.drop("removed_runs").columns, "removed_runs")
    )
