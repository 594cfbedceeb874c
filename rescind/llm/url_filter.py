"""Allow or block URLs by rules, and by character language models where no rule fits.

URLs that a rule decides are the examples: one smoothed variable-order Markov model is
learned from the accepted ones and one from the rejected ones. A character's probability
mixes the counts after the characters before it, from none to as many as the examples hold
at least twice, the longest such context weighing most (Witten-Bell smoothing). Contexts
may reach back to the URL's start; each length tried is about half as long again as the
one before, so a URL has few more contexts than characters. A URL's score is the difference
of its log-likelihoods under the two models per character. A fifth of the examples is kept
back to calibrate the score at which both verdicts are equally likely.

The counts grow with the examples, so they are a table. URLs are scored in groups: a
group's distinct contexts are looked up by a join.

Letters are read in lower case. A URL without characters after ``://`` gives no evidence
and is allowed, and so is every URL if examples of one kind are missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from rescind.llm.calibration import fit_logistic
from rescind.llm.storage import materialize
from rescind.llm.words import lower_ascii, mix

#: Characters that are scored together, about.
GROUP = 200_000
_BASE = 0x9E3779B97F4A7C15
_COUNTS = "context long, symbol int, accepted long, rejected long"


@dataclass(frozen=True)
class Rule:
    """A host, which stands for its subdomains too, and the beginning of a path."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_and_path(url: str | Column = "url") -> tuple[Column, Column]:
    """The host (A-Z in lower case) and the path of a URL; both empty without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    at = F.locate("://", F.coalesce(url, F.lit("")))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def fitting_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as struct<rule, verdict>, or null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        named = F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, named).otherwise(found)
    return found


def _symbols(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes after ``://`` of all URLs in one array, a 0 before each URL, and each URL's length with it."""
    raw = [b"\0" + (u.as_py() or "").partition("://")[2].encode() for u in urls]
    return lower_ascii()[np.frombuffer(b"".join(raw), dtype=np.uint8)], np.array([len(r) for r in raw], dtype=np.int64)


def _contexts(symbols: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each context length, the places with so many symbols before them and the hashes of these symbols."""
    place = np.arange(len(symbols)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    up, down = (np.full(len(symbols) + 1, b, dtype=np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    up, down = np.multiply.accumulate(up), np.multiply.accumulate(down)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * up[:-1])])
    at, length = np.flatnonzero(place > 0), 0
    while len(at):
        yield at, mix((sums[at] - sums[at - length]) * down[at - length] + np.uint64(length))
        length += 1 + length // 2
        at = at[place[at] >= length]


def _with_symbol(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return mix(contexts + (symbols.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))


def _count_symbols(batches):
    for batch in batches:
        size = np.cumsum([len(u.as_py()) for u in batch.column("url")]) // (5 * GROUP)
        for part in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(size)) + 1):
            rows = batch.slice(part[0], len(part)) if len(part) else batch
            symbols, lengths = _symbols(rows.column("url"))
            accepted = np.repeat(rows.column("accepted").to_numpy(zero_copy_only=False).astype(bool), lengths)
            for at, contexts in _contexts(symbols, lengths):
                _, first, same = np.unique(_with_symbol(contexts, symbols[at]), return_index=True, return_inverse=True)
                kinds = [np.bincount(same[accepted[at] == kind], minlength=len(first)) for kind in (True, False)]
                columns = [contexts[first].view(np.int64), symbols[at][first].astype(np.int32), *kinds]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["context", "symbol", "accepted", "rejected"])


def count_symbols(examples: DataFrame) -> DataFrame:
    """Contexts that occur twice or more in ``examples`` (url, accepted): their counts, and those of each symbol after them."""
    return (
        examples.mapInArrow(_count_symbols, _COUNTS)
        .repartition("context")
        .groupBy("context", "symbol")
        .agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
        .groupBy("context")
        .agg(
            F.sum("accepted").alias("accepted"),
            F.sum("rejected").alias("rejected"),
            F.collect_list(F.struct("symbol", "accepted", "rejected")).alias("next"),
        )
        .where("accepted + rejected > 1")
    )


def _wanted(urls: pa.Table) -> pa.Table:
    found = [np.unique(contexts) for _, contexts in _contexts(*_symbols(urls["url"]))]
    contexts = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
    return pa.table({"group": pa.array(np.full(len(contexts), urls["group"][0].as_py())), "context": contexts})


def _score(urls: pa.Table, counts: pa.Table) -> pa.Table:
    symbols, lengths = _symbols(urls["url"])
    counts = counts.take(np.argsort(counts["context"].to_numpy().view(np.uint64)))
    known = counts["context"].to_numpy().view(np.uint64)
    owner = np.repeat(np.arange(len(known)), pc.list_value_length(counts["next"]).to_numpy())
    following = pc.list_flatten(counts["next"])
    pairs = _with_symbol(known[owner], pc.struct_field(following, "symbol").to_numpy())
    order = np.argsort(pairs)
    pairs = pairs[order]
    gain = np.zeros(len(symbols))
    for kind, sign in (("accepted", 1), ("rejected", -1)):
        total, n = counts[kind].to_numpy(), pc.struct_field(following, kind).to_numpy()
        kinds = np.bincount(owner, n > 0, len(known))
        n = n[order]
        likely = np.full(len(symbols), 1 / 256)
        for at, contexts in _contexts(symbols, lengths):
            row = np.minimum(np.searchsorted(known, contexts), max(len(known) - 1, 0))
            held = known[row] == contexts if len(known) else np.zeros(len(at), dtype=bool)
            if not held.any():
                break  # nor is any longer context known
            at, row, both = at[held], row[held], _with_symbol(contexts[held], symbols[at[held]])
            pair = np.minimum(np.searchsorted(pairs, both), len(pairs) - 1)
            seen = np.where(pairs[pair] == both, n[pair], 0)
            mixed = (seen + kinds[row] * likely[at]) / np.maximum(total[row] + kinds[row], 1)
            likely[at] = np.where(total[row] > 0, mixed, likely[at])
        gain += sign * np.log(likely)
    sums, ends = np.concatenate([[0], np.cumsum(gain)]), np.cumsum(lengths)
    return pa.table({"url": urls["url"], "score": (sums[ends] - sums[ends - lengths]) / np.maximum(lengths - 1, 1)})


def score_urls(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """Every distinct ``url`` with its score under the models that ``counts`` describes."""
    urls = urls.where("url is not null").select("url").distinct()
    groups = (urls.agg(F.sum(F.length("url"))).first()[0] or 0) // GROUP + 1
    grouped = materialize(urls.select("url", F.pmod(F.xxhash64("url"), F.lit(groups)).alias("group")))
    wanted = grouped.groupBy("group").applyInArrow(_wanted, "group long, context long")
    found = wanted.join(counts, "context")
    return grouped.groupBy("group").cogroup(found.groupBy("group")).applyInArrow(_score, "url string, score double")


def calibrate(scored: DataFrame) -> tuple[float, float]:
    """Slope and offset of the probability that a URL is acceptable, from ``scored`` (accepted, score)."""
    bins = scored.groupBy(F.col("accepted").cast("int").alias("y"), F.round("score", 2).alias("x")).count().toPandas()
    if bins["y"].nunique() < 2:
        return 1.0, 0.0
    x, y, weight = (bins[c].to_numpy(dtype=float) for c in ("x", "y", "count"))
    # Both kinds weigh the same, so that the commoner one is no default.
    weight = weight / np.where(y == 1, weight[y == 1].sum(), weight[y == 0].sum()) * weight.sum() / 2
    slope, offset = fit_logistic(x, y, weight)
    return float(slope), float(offset)


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule, verdict and probability of being acceptable; older columns of these names go."""
    new = ["host", "path", "rule", "verdict", "probability"]
    host, path = host_and_path(url)
    placed = pages.drop(*new).withColumns({"host": host, "path": path})
    placed = placed.withColumn("_rule", fitting_rule(rules, F.col("host"), F.col("path")))
    judged = placed.withColumn("probability", F.lit(1.0))
    if rules:
        examples = placed.where(F.col("_rule").isNotNull() & F.col(url).isNotNull()).select(
            F.col(url).alias("url"), (F.col("_rule.verdict") == "allow").alias("accepted")
        )
        kept_back = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
        counts = materialize(count_symbols(examples.where(~kept_back)))
        if all(counts.agg(F.sum("accepted"), F.sum("rejected")).first()):
            scores = materialize(score_urls(placed.select(F.col(url).alias("url")), counts))
            slope, offset = calibrate(examples.where(kept_back).join(scores, "url"))
            probability = 1 / (1 + F.exp(-(F.col("_score") * slope + offset)))
            found = scores.select(F.col("url").alias("_url"), F.col("score").alias("_score"))
            judged = placed.join(found, F.col(url) == F.col("_url"), "left").withColumn(
                "probability", F.when(F.col("host") == "", 1.0).otherwise(probability)
            )
    return judged.withColumns(
        {
            "rule": F.col("_rule.rule"),
            "verdict": F.coalesce("_rule.verdict", F.when(F.col("probability") >= 0.5, "allow").otherwise("block")),
        }
    ).select(*[c for c in pages.columns if c not in new], *new)
