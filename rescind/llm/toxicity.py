"""Toxic passages and a toxicity score per document, from word log-odds and extreme-value statistics.

Training counts every word in toxic and in clean labelled texts. A word's score is
its log-odds under a Dirichlet prior drawn from all training words, less three
standard errors, as very many words are tested. The errors follow from the number of texts that hold the word, as
one text repeats its own words. Words whose odds may well be less than double get
one common slightly negative score. A toxic passage is then a stretch of words whose
scores add up to more than chance allows: a linear-time scan finds all maximal
ones, and a Gumbel law fitted to clean texts turns a passage's sum into the number
of passages as strong that a clean text of the same length would hold (its
``e_value``). The document's score follows from its strongest passage.

Null and empty texts hold no passage and get the lowest evidence. Without labelled
texts of both kinds nothing can be learned: every score is 0.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from rescind.llm.calibration import fit_logistic
from rescind.llm.storage import materialize
from rescind.llm.words import Words, hash_words, not_letters

#: Most labelled texts that training reads; beyond it, an even sample by id. It also bounds the words that the model holds.
TRAINING_TEXTS = 500_000
#: Weight of the prior, in words.
PRIOR_WORDS = 1000.0
#: Least score, either way, that a word keeps.
LEAST_SCORE = float(np.log(2))
#: Score of a word without evidence: a passage may bridge some dozens of them.
NEUTRAL = -0.02
#: Evidence (minus the log of an e-value) that is as good as certain.
ENOUGH = 12.0

RESULT = "struct<score double, n_words int, passages array<struct<start int, end int, e_value double>>>"
_PASSAGE = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("e_value", pa.float64())])


@dataclass
class ToxicityModel:
    """Word scores, the Gumbel law of clean texts (``rate``, ``scale``) and the final logistic curve."""

    words: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0))
    other: float = NEUTRAL
    rate: float = 1.0
    scale: float = 1.0
    slope: float = 0.0
    offset: float = -np.inf
    e_value: float = 0.01

    def steps(self, words: Words) -> np.ndarray:
        """The score of every word."""
        if not len(self.words):
            return np.full(len(words.hash), self.other)
        keys = words.hash.view(np.int64)
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        return np.where(self.words[at] == keys, self.scores[at], self.other)

    def evidence(self, best, n_words):
        """Minus the log of the e-value of a passage with sum ``best`` in a text of ``n_words``."""
        return self.rate * best - np.log(self.scale * np.maximum(n_words, 1))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        """The document's score; beyond ``ENOUGH`` more evidence adds nothing."""
        if not np.isfinite(self.offset):
            return np.zeros(len(evidence))
        return 1 / (1 + np.exp(-(self.slope * np.minimum(evidence, ENOUGH) + self.offset)))


def strongest(words: Words, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text of a chunk: the largest sum of consecutive steps (0 at least) and the number of words."""
    n = np.bincount(words.row, minlength=words.last - words.first)
    best = np.zeros(len(n))
    if len(steps):
        # Each text starts far below the one before, so the running minimum begins anew.
        apart = words.row * (np.abs(steps).sum() + 1.0)
        sums = np.cumsum(steps)
        gain = sums - apart - np.minimum.accumulate(sums - steps - apart)
        filled = np.flatnonzero(n)
        starts = np.concatenate([[0], np.cumsum(n[filled])[:-1]])
        best[filled] = np.maximum(np.maximum.reduceat(gain, starts), 0)
    return best, n


def maximal_segments(steps: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, sum) of a sequence, in one linear pass.

    A segment is maximal if no part of it sums to more and no longer one that
    contains it has that property.
    """
    found: list[tuple[int, int, float, float]] = []  # start, end, sum before, sum up to the end
    total = 0.0
    for i, step in enumerate(steps.tolist()):
        before, total = total, total + step
        if step <= 0:
            continue
        start, low = i, before
        while True:
            # Segments whose left sum is not below this one's can't be joined from here.
            j = len(found) - 1
            skipped = []
            while j >= 0 and found[j][2] >= low:
                skipped.append(j)
                j -= 1
            if j < 0 or found[j][3] >= total:
                break
            start, low = found[j][0], found[j][2]
            del found[j:]
        found.append((start, i + 1, low, total))
    return [(a, b, high - low) for a, b, low, high in found]


def score_text(model: ToxicityModel, column: str | Column = "text") -> Column:
    """Column of ``score`` (0 to 1), ``n_words`` and the significant ``passages`` of a text.

    Passages are given in code points, end exclusive, with their e-values.
    """

    @F.arrow_udf(RESULT)
    def scored(texts: pa.Array) -> pa.Array:
        scores, lengths, passages = [], [], []
        for words in hash_words(texts, not_letters()):
            steps = model.steps(words)
            best, n = strongest(words, steps)
            evidence = model.evidence(best, n)
            scores.append(model.probability(evidence))
            lengths.append(n)
            found: list[list[dict]] = [[] for _ in n]
            bounds = np.concatenate([[0], np.cumsum(n)])
            for row in np.flatnonzero((evidence >= -np.log(model.e_value)) & (best > 0)):
                own = slice(bounds[row], bounds[row + 1])
                raw = texts[int(words.first + row)].as_py().encode()
                for a, b, total in maximal_segments(steps[own]):
                    strength = float(model.evidence(total, n[row]))
                    if strength >= -np.log(model.e_value):
                        start = len(raw[: words.start[own][a]].decode())
                        end = start + len(raw[words.start[own][a] : words.end[own][b - 1]].decode())
                        found[row].append({"start": start, "end": end, "e_value": float(np.exp(-strength))})
            passages += found
        return pa.StructArray.from_arrays(
            [
                pa.array(np.concatenate(scores) if scores else [], pa.float64()),
                pa.array(np.concatenate(lengths) if lengths else [], pa.int32()),
                pa.array(passages, pa.list_(_PASSAGE)),
            ],
            ["score", "n_words", "passages"],
        )

    return scored(F.col(column) if isinstance(column, str) else column)


_COUNTS = ["toxic", "clean", "toxic_texts", "clean_texts"]


def _count_words(batches):
    """Per batch and word: its occurrences in toxic and in clean texts, and how many of each hold it."""
    for batch in batches:
        toxic = np.asarray(batch.column("label").to_numpy(zero_copy_only=False), dtype=bool)
        parts = []
        for words in hash_words(batch.column("text"), not_letters()):
            order = np.lexsort((words.hash, words.row))
            row, word = words.row[order], words.hash[order]
            first = np.ones(len(row), dtype=bool)  # in its text
            first[1:] = (row[1:] != row[:-1]) | (word[1:] != word[:-1])
            parts.append((word, toxic[words.first + row], first))
        if parts:
            word, bad, first = (np.concatenate(x) for x in zip(*parts))
            keys, at = np.unique(word, return_inverse=True)
            counts = [np.bincount(at[rows], minlength=len(keys)) for rows in (bad, ~bad, bad & first, ~bad & first)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), *(pa.array(x, pa.int64()) for x in counts)], ["word", *_COUNTS]
            )


def training_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """(text, label) of at most about ``limit`` labelled documents, an even sample by id."""
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(F.col(label) == 1).alias("label"))
    share = min(1.0, limit / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "label")


def _fit_gumbel(best, n, weight) -> tuple[float, float]:
    """Rate and scale under which the clean texts' strongest sums are likeliest."""
    total, choice = weight.sum(), (-np.inf, 1.0, 1.0)
    for rate in np.arange(0.3, 1.55, 0.05):
        scale = total / (weight * n * np.exp(-rate * best)).sum()
        choice = max(choice, (total * np.log(rate * scale) - rate * (weight * best).sum(), rate, scale))
    return choice[1], choice[2]


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", training_texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Learn a model from ``labels`` (doc_id and a 0/1 ``label``) on the texts of ``docs``.

    Null labels are skipped and repeated ones count once.
    """
    train = training_rows(docs, labels, label, training_texts)
    counts = materialize(
        train.mapInArrow(_count_words, "word long, " + ", ".join(f"{c} long" for c in _COUNTS))
        .groupBy("word")
        .agg(*(F.sum(c).alias(c) for c in _COUNTS))
    )
    toxic, clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic or not clean:
        return ToxicityModel()
    prior = 1.0 + PRIOR_WORDS * (F.col("toxic") + F.col("clean")) / float(toxic + clean)
    odds = F.log((F.col("toxic") + prior) / float(toxic)) - F.log((F.col("clean") + prior) / float(clean))
    error = F.sqrt(1 / (F.col("toxic_texts") + 1.0) + 1 / (F.col("clean_texts") + 1.0))
    kept = (
        counts.withColumn("score", F.signum(odds) * (F.abs(odds) - 3 * error))
        .where(F.abs(odds) - 3 * error > LEAST_SCORE)
        .select("word", "score")
        .toPandas()
        .sort_values("word")
    )
    model = ToxicityModel(kept["word"].to_numpy(), kept["score"].to_numpy())

    @F.arrow_udf("struct<best double, n_words int>")
    def measured(texts: pa.Array) -> pa.Array:
        parts = [strongest(w, model.steps(w)) for w in hash_words(texts, not_letters())]
        best, n = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0), np.zeros(0))
        return pa.StructArray.from_arrays([pa.array(best), pa.array(n, pa.int32())], ["best", "n_words"])

    # A histogram of bounded size stands for the training texts from here on.
    bins = (
        train.select("label", measured("text").alias("m"))
        .groupBy(
            F.col("label").cast("int").alias("y"),
            F.round(F.least(F.col("m.best"), F.lit(500.0)) * 4).alias("best"),
            F.round(F.log(F.col("m.n_words") + 1.0) * 4).alias("length"),
        )
        .count()
        .toPandas()
    )
    best, n = bins["best"].to_numpy() / 4, np.maximum(np.exp(bins["length"].to_numpy() / 4) - 1, 1)
    y, weight = bins["y"].to_numpy(), bins["count"].to_numpy(dtype=float)
    model.rate, model.scale = _fit_gumbel(best[y == 0], n[y == 0], weight[y == 0])
    model.slope, model.offset = fit_logistic(np.minimum(model.evidence(best, n), ENOUGH), y, weight)
    return model
