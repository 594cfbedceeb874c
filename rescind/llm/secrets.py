"""Secrets in texts: known patterns, and strings too random to be writing.

Three kinds are found by pattern: values assigned to names such as ``password``
(``assign``), access key ids (``access``) and long hexadecimal strings (``hex``).

Further strings of 20 or more key characters (``random``) are put through a battery of
tests. Three ask how likely writing is to look like that, paths, slugs and names such as
``getUserName`` included: in writing, words and numbers are long (runs), some letters are
rare (two-cell chi-squared in its likelihood form), and vowels and consonants alternate
(serial correlation). Each bounds that chance by the length of the string, and their product
is the chance that the string is writing. A string is reported if it stands out among all
strings of all documents (Benjamini and Hochberg's bound on the share of false finds, under
which longer strings prove more), and if nothing speaks against chance as its author: its
characters are spread evenly over the alphabet of its inferred encoding (chi-squared), and
the codes of neighbours are not correlated.

Null and empty texts hold no secrets. Positions count code points, ends are exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from rescind.llm.storage import materialize, plain_text

#: Kind, pattern, group whose length counts, and its least length.
PATTERNS = (
    ("assign", "(?i:(password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    # Shorter runs fail anyway, so they are not matched in the first place.
    ("hex", "[0-9a-f]{32,}", 0, 32),
)
STRINGS = "[A-Za-z0-9+/_=-]{20,}"
#: In writing, with a margin: share of places where a word or number begins, share of rare letters
#: among all, and share of neighbouring letters of which one is a vowel.
BEGINNINGS, RARE, ALTERNATING = 0.17, 0.08, 0.62
#: Largest expected share of false finds among the random strings.
FALSE_FINDS = 0.01
#: Standard errors beyond which a test speaks against chance, at about one in a thousand.
LIMIT = 3.2
_SPAN = "array<struct<start:int,end:int,value:string>>"


def spans(text: Column, pattern: str, group: int, least: int) -> Column:
    """All matches of a pattern whose ``group`` has ``least`` characters or more, as array<struct<start, end, value>>."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    # Where each match ends: all that stands between matches, and the matches, add up.
    ends = F.aggregate(
        F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("gap"), matches.alias("match")),
        F.array(F.lit(0)),
        lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + F.length(x["gap"]) + F.length(x["match"]))),
    )
    placed = F.zip_with(
        F.arrays_zip(matches.alias("match"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value")),
        F.slice(ends, 2, F.size(matches)),
        lambda x, end: F.struct(
            (end - F.length(x["match"])).alias("start"), end.alias("end"), x["value"].alias("value")
        ),
    )
    found = F.filter(placed, lambda s: F.length(s["value"]) >= least)
    return F.when(F.rlike(text, F.lit(pattern)), found).otherwise(F.array()).cast(_SPAN)


def _log_chance(count: Column, places: Column, share: float, above: bool = True) -> Column:
    """Log of an upper bound on the chance of ``count`` or more (or fewer) hits at ``places`` where each has the chance ``share``."""
    found = F.greatest(F.least(F.try_divide(count, places), F.lit(1 - 1e-9)), F.lit(1e-9))
    surprise = found * F.log(found / share) + (1 - found) * F.log((1 - found) / (1 - share))
    telling = found > share if above else found < share
    return F.when((places > 0) & telling, -places * surprise).otherwise(0.0)


def writing_log_chance(value: Column) -> Column:
    """Log of an upper bound on the chance that writing has words as short, letters as rare and vowels as clustered."""

    def test(letters: Column) -> Column:
        words = F.regexp_count(value, F.lit("[A-Z]?[a-z]+|[A-Z]+|[0-9]+"))
        rare = F.regexp_count(letters, F.lit("[jkqvwxyz]"))
        changes = F.regexp_count(letters, F.lit("[aeiou]+|[^aeiou]+")) - 1
        return (
            _log_chance(words - 1, F.length(value) - 1, BEGINNINGS)
            + _log_chance(rare, F.length(letters), RARE)
            + _log_chance(changes, F.length(letters) - 1, ALTERNATING, above=False)
        )

    return _with(F.lower(F.regexp_replace(value, "[^A-Za-z]", "")), test)


def alphabet_size(value: Column) -> Column:
    """Number of characters in the encoding that a string seems to use."""
    sizes = (("^[0-9]+$", 10), ("^([0-9a-f]+|[0-9A-F]+)$", 16), ("^[A-Z2-7]+=*$", 32), ("^([0-9a-z]+|[0-9A-Z]+)$", 36), ("^[0-9A-Za-z]+$", 62))
    found = F.lit(64)
    for pattern, size in reversed(sizes):
        found = F.when(F.rlike(value, F.lit(pattern)), size).otherwise(found)
    return found


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _add(total: Column, x: Column) -> Column:
    return total + x


def evenly_spread(value: Column) -> Column:
    """Chi-squared test: true unless the characters are unevenly spread over the inferred alphabet."""
    n = F.length(value).cast("double")
    squares = F.aggregate(
        F.array_distinct(F.split(value, "")),
        F.lit(0.0),
        lambda total, c: total + F.pow(n - F.length(F.replace(value, c, F.lit(""))), F.lit(2.0)),
    )

    def test(freedom: Column) -> Column:
        # Wilson and Hilferty: the cube root of chi-squared is nearly normal.
        spread = 2 / (9 * freedom)
        return F.cbrt(((freedom + 1) * squares / n - n) / freedom) < 1 - spread + LIMIT * F.sqrt(spread)

    return _with(alphabet_size(value) - 1.0, test)


def uncorrelated(value: Column) -> Column:
    """Serial-correlation test: true unless each character says something about the next."""

    def centred(codes: Column) -> Column:
        return _with(F.aggregate(codes, F.lit(0.0), _add) / F.size(codes), lambda mean: F.transform(codes, lambda c: c - mean))

    def test(codes: Column) -> Column:
        products = F.zip_with(codes, F.slice(codes, 2, F.size(codes)), lambda a, b: F.coalesce(a * b, F.lit(0.0)))
        squares = F.aggregate(codes, F.lit(0.0), lambda total, c: total + c * c)
        return F.abs(F.aggregate(products, F.lit(0.0), _add)) * F.sqrt(F.size(codes)) <= LIMIT * squares

    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c).cast("double"))
    return _with(_with(codes, centred), test)


def _listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas, in order of start and kind."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _named(found: Column, rank: int) -> Column:
    """Spans with their kind and its place among the kinds."""
    kind = [*(k for k, *_ in PATTERNS), "random"][rank]
    return F.transform(
        found,
        lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")),
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document: doc_id and ``secrets``, array<struct<start, rank, end, kind>> in order, ``rank`` being the kind's place."""
    text = docs.select("doc_id", plain_text().alias("text"))
    kinds = [_named(spans(F.col("text"), pattern, group, least), rank) for rank, (_, pattern, group, least) in enumerate(PATTERNS)]
    strings = F.transform(
        spans(F.col("text"), STRINGS, 0, 20),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), writing_log_chance(s["value"]).alias("chance")),
    )
    found = materialize(
        text.select("doc_id", F.concat(*kinds).alias("known"), strings.alias("strings")).select(
            "doc_id",
            "known",
            F.size("strings").alias("tested"),
            F.filter("strings", lambda s: s["chance"] < -3).alias("strings"),
        )
    )
    tested = found.agg(F.sum("tested")).first()[0] or 0
    bins = (
        found.select(F.explode("strings.chance").alias("chance"))
        .groupBy(F.greatest(F.ceil(F.col("chance") * 4), F.lit(-4000)).alias("bin"))
        .count()
        .orderBy("bin")
        .collect()
    )
    bound, smaller = float("-inf"), 0
    for row in bins:
        smaller += row["count"]
        if math.exp(row["bin"] / 4) * tested <= FALSE_FINDS * smaller:
            bound = row["bin"] / 4

    def clear(s: Column) -> Column:
        return ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))

    random = _named(F.filter("strings", lambda s: (s["chance"] <= bound) & clear(s) & evenly_spread(s["value"]) & uncorrelated(s["value"])), len(PATTERNS))
    return found.select("doc_id", F.array_sort(F.concat("known", random)).alias("secrets"))


def summarize(found: DataFrame) -> DataFrame:
    """Counts by pattern, a digest of the spans found by pattern, and all spans as text."""
    known = F.filter("secrets", lambda s: s["rank"] < len(PATTERNS))

    def count(rank: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")

    counts = [count(rank).alias(f"n_{kind}") for rank, (kind, *_) in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
