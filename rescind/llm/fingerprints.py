"""Short fingerprints whose likeness estimates how much two texts share (one-permutation MinHash).

Each five-word shingle is hashed once. The hash picks one of ``BINS`` bins and every bin
keeps its smallest value. An empty bin borrows from a filled one that a fixed random
sequence of probes finds first, the same for every text (optimal densification). Each bin's
value is hashed together with the bin's number, so that bins with the same borrowed value
agree or differ independently, and the four lowest bits are kept, as one hexadecimal digit.
Unrelated bins agree once in sixteen times by chance, which ``likeness`` corrects.

Words are lower-cased and split at white space; a text with fewer than five is one
shingle as a whole. A text without words, or null, has the fingerprint of dashes: it is
fully alike to its equals and not at all to others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from rescind.llm.storage import plain_text

BINS = 128
WORDS = 5
#: Documents between two neighbouring cuts of the id range, about, and most groups that the cuts make.
GROUP, GROUPS = 2_000, 50_000
_SEED = 17


def fingerprint(text: str | Column = "text") -> Column:
    """Column of a text's fingerprint: ``BINS`` hexadecimal digits."""
    # A one-element array gives an intermediate result a name, so that it is computed once.
    words = F.filter(F.split(F.lower(text), "[ \\t-\\r]+"), lambda w: w != "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.transform(F.array(hashed), _from_words)[0]


def _from_words(words: Column) -> Column:
    size = F.size(words)
    starts = F.sequence(F.lit(1), F.greatest(size - WORDS + 1, F.lit(1)))
    # The bin is the hash's upper part, so sorting brings each bin's smallest value to its front.
    hashes = F.sort_array(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WORDS))))
    return F.when(size == 0, "-" * BINS).otherwise(F.transform(F.array(hashes), _from_hashes)[0])


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BINS.bit_length() + 1).cast("int")


def _from_hashes(hashes: Column) -> Column:
    fronts = F.filter(hashes, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(hashes, i - 1))))
    filled = F.map_from_arrays(F.transform(fronts, _bin), fronts)
    return F.transform(F.array(filled), _from_filled)[0]


def _from_filled(filled: Column) -> Column:
    bins = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.try_element_at(filled, b))
    return F.transform(F.array(bins), _densified)[0]


def _densified(bins: Column) -> Column:
    def probe(b: Column, turn: Column) -> Column:
        # An odd step visits every bin once in as many turns as there are bins.
        mixed = F.hash(b, F.lit(_SEED))
        step = F.shiftright(mixed, 12).bitwiseAND(BINS // 2 - 1) * 2 + 1
        return F.get(bins, (mixed.bitwiseAND(BINS - 1) + step * turn).bitwiseAND(BINS - 1))

    def borrowed(b: Column, first: int, last: int) -> Column:
        turns = F.transform(F.sequence(F.lit(first), F.lit(last)), lambda turn: probe(b, turn))
        return F.get(F.filter(turns, lambda x: x.isNotNull()), F.lit(0))

    def digit(x: Column, b: Column) -> Column:
        # Later probes are only made where the earlier ones found nothing.
        value = F.coalesce(x, borrowed(b, 0, 5), borrowed(b, 6, 29), borrowed(b, 30, BINS - 1))
        return F.hex(F.xxhash64(value, b).bitwiseAND(15))

    return F.array_join(F.transform(bins, digit), "")


def likeness(one: str | Column, other: str | Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the shingle sets behind two fingerprints."""
    one, other = (F.col(x) if isinstance(x, str) else x for x in (one, other))
    same = F.size(F.filter(F.zip_with(F.split(one, ""), F.split(other, ""), lambda a, b: a == b), lambda equal: equal))
    share = same / F.lit(float(BINS))
    return F.when(one == other, 1.0).otherwise(F.greatest((share - 1 / 16) / (1 - 1 / 16), F.lit(0.0)))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` of the document that follows in descending doc_id; the first follows the last.

    The ids are cut into groups at some of the ids themselves. Each group is put in order on
    its own, and the document at its upper cut is also sent to the group above as its last.
    Documents without an id are left out.
    """
    docs = docs.where("doc_id is not null")
    count, top = docs.agg(F.count("*"), F.max("doc_id")).first()
    parts = min(count // GROUP + 1, GROUPS)
    found = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], max(10_000, 10 * parts))).first()
    cuts = sorted({*(found[0] or []), top} if parts > 1 else {top})
    # One text constant is quicker to plan than an array of thousands.
    known = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>")
    steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
    # Binary search: how many cuts lie below the id.
    group = F.aggregate(
        F.array(*map(F.lit, steps)),
        F.lit(0),
        lambda at, step: F.when(F.get(known, at + step - 1) < F.col("doc_id"), at + step).otherwise(at),
    )
    placed = docs.withColumn("_group", group)
    at_cut = F.get(known, F.col("_group")) == F.col("doc_id")
    above = (F.col("_group") + 1) % len(cuts)
    own, copy = (F.struct(g.alias("group"), F.lit(c).alias("copy")) for g, c in ((F.col("_group"), False), (above, True)))
    sent = placed.withColumn("_to", F.explode(F.when(at_cut, F.array(own, copy)).otherwise(F.array(own))))
    order = Window.partitionBy("_to.group").orderBy("_to.copy", F.desc("doc_id"))
    following = sent.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return following.where("not _to.copy").drop("_group", "_to")


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of a copy whose second half comes from the next document.

    The last half of the characters (rounded down) is replaced by as many from the start of
    the next document in descending doc_id, or by all it has. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    """
    marked = docs.select("doc_id", plain_text().alias("text")).withColumn("fingerprint", fingerprint())
    size = F.length("text").cast("long")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (size - half).cast("int")), F.substring("next_text", F.lit(1), half))
    both = with_next(marked, ["text", "fingerprint"]).select(
        "doc_id",
        size.alias("n_chars"),
        edited.alias("edited"),
        "fingerprint",
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        fingerprint("edited").alias("edited_fingerprint"),
        "near_next",
    ).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        "near_next",
    )
