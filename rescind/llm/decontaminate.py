"""Documents that hold passages of benchmark items, found by spaced seeds.

A seed is a fixed mask over consecutive words: only the words at its ones are hashed,
so a word replaced at a gap still gives the same hash. Hashes of all positions of the
items are joined with those of all positions of the documents. Around every hit the
item is laid over the document and compared word by word; an overlap counts if some
``WINDOW`` consecutive words agree in ``AGREE`` places or more. Of an item with fewer words
than that, all must agree.

Words are runs of letters and digits in lower case. Items of fewer than six
words, like null and empty texts, are too short to tell from chance and match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from rescind.llm.storage import broadcast_if_small, materialize, plain_text, with_ids, without_ids

#: Masks of six words each. Whichever three of ``WINDOW`` words are replaced, one of the masks fits between them.
MASKS = ("111111", "111001011", "11010111", "1101100011", "1110000000111")
WINDOW = 13
AGREE = 10


def word_hashes(text: str | Column = "text") -> Column:
    """Hashes of a text's words, in order."""
    words = F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def seeds(texts: DataFrame, key: str) -> DataFrame:
    """(key, position, seed) of every mask at every position of ``words``."""
    span = max(map(len, MASKS))
    # Beyond the end there is nothing to hash, so a mask that would reach there gives no seed.
    shifted = [F.slice("words", i + 1, F.greatest(F.size("words") - i, F.lit(0))).alias(f"w{i}") for i in range(span)]
    placed = texts.select(key, F.posexplode(F.arrays_zip(*shifted)).alias("position", "w"))

    def seed(number: int, mask: str) -> Column:
        picked = [F.col(f"w.w{i}") for i, one in enumerate(mask) if one == "1"]
        return F.when(picked[-1].isNotNull(), F.xxhash64(F.lit(number), *picked))

    return placed.select(
        key, "position", F.explode(F.array(*(seed(n, mask) for n, mask in enumerate(MASKS)))).alias("seed")
    ).where("seed is not null")


def find_overlaps(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Overlaps of ``docs`` (doc_id, text) with ``items`` (item_id, text).

    One row for each document, item and alignment: doc_id, item_id, first_word (of the
    item's start in the document, negative if cut off), agreeing words and compared words.
    """
    texts = docs.select("doc_id", word_hashes(plain_text()).alias("words"))
    known = items.where(F.col("item_id").isNotNull()).select("item_id", word_hashes(plain_text()).alias("item_words"))
    marks = materialize(
        seeds(known.withColumnRenamed("item_words", "words"), "item_id")
        .withColumnRenamed("position", "at")
        .distinct()
    )
    hits = materialize(
        seeds(texts, "doc_id")
        .join(broadcast_if_small(marks, marks.count()), "seed")
        .select("doc_id", "item_id", (F.col("position") - F.col("at")).alias("first_word"))
        .distinct()
    )
    touched = materialize(hits.select("doc_id").distinct())
    read = with_ids(docs, touched).select("doc_id", word_hashes(plain_text()).alias("words"))
    first, length = F.greatest("first_word", F.lit(0)), F.size("item_words")
    skipped = first - F.col("first_word")
    pairs = (
        hits.join(known, "item_id")
        .join(read, "doc_id")
        .withColumn("compared", F.least(length - skipped, F.size("words") - first))
        .withColumn(
            "same",
            F.zip_with(
                F.slice("words", first + 1, F.col("compared")),
                F.slice("item_words", skipped + 1, F.col("compared")),
                lambda a, b: F.when(a == b, 1).otherwise(0),
            ),
        )
    )
    sums = F.transform(
        F.sequence(F.lit(1), F.greatest(F.col("compared") - WINDOW + 1, F.lit(1))),
        lambda i: F.aggregate(F.slice("same", i, WINDOW), F.lit(0), lambda total, x: total + x),
    )
    return pairs.where(F.array_max(sums) >= F.least(F.lit(AGREE), length)).select(
        "doc_id",
        "item_id",
        "first_word",
        F.aggregate("same", F.lit(0), lambda total, x: total + x).alias("agreeing"),
        "compared",
    )


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that overlap with an item."""
    found = materialize(find_overlaps(docs, items).select("doc_id").distinct())
    return without_ids(docs, found)
