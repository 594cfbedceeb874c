"""Text quality from a sparse ensemble of readable rules.

A few statistics describe every text: its length, the shares of letters, capitals,
digits, signs and line breaks, how long its words are and how often they repeat. Shallow
trees are grown on the labelled texts; every path from a root is a rule, a conjunction of
bounds on statistics. A logistic model with a lasso penalty then weighs the rules and
leaves most at zero. What remains is compiled into one column expression, so scoring
needs no model at run time, and each rule can be read.

Null and empty texts have all statistics at zero and are scored like others. Without
labels of both kinds no rule can be learned, and every text gets the share of good labels
(a half if there are none).
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F, types as T

from rescind.llm.storage import materialize
from rescind.llm.words import hash_words, white_space

STATISTICS = (
    "log_bytes",
    "lower",
    "upper",
    "digits",
    "spaces",
    "breaks",
    "other_script",
    "sentence_signs",
    "odd_signs",
    "word_length",
    "distinct_words",
    "words_a_line",
)
TREES = 10
DEPTH = 3
#: Strength of the lasso penalty.
PENALTY = 0.002


def _byte_classes() -> np.ndarray:
    """For each byte, the place of its class in ``STATISTICS`` from ``lower`` on."""
    table = np.full(256, 7, dtype=np.int64)  # odd signs
    table[97:123], table[65:91], table[48:58] = 0, 1, 2
    table[[32, 9]], table[[10, 11, 12, 13]] = 3, 4
    table[128:] = 5
    table[[ord(c) for c in ".,;:?!'\"()-"]] = 6
    return table


@F.arrow_udf(T.StructType([T.StructField(name, T.DoubleType()) for name in STATISTICS]))
def statistics(texts: pa.Array) -> pa.Array:
    """The statistics of each text, in bytes of UTF-8 and words between white space."""
    classes, rows = _byte_classes(), []
    texts = texts.fill_null("")
    for words in hash_words(texts, white_space()):
        bounds = np.concatenate([[0], np.cumsum(np.bincount(words.row, minlength=words.last - words.first))])
        for i in range(words.last - words.first):
            raw = np.frombuffer(texts[words.first + i].as_buffer(), dtype=np.uint8)
            own = slice(bounds[i], bounds[i + 1])
            n = bounds[i + 1] - bounds[i]
            counts = np.bincount(classes[raw], minlength=8)
            length = (words.end[own] - words.start[own]).sum()
            distinct = len(set(words.hash[own].tolist()))
            rows.append(
                [np.log1p(len(raw)), *(counts / max(len(raw), 1)), length / max(n, 1), distinct / max(n, 1), n / (counts[4] + 1)]
            )
    columns = np.array(rows, dtype=float).reshape(-1, len(STATISTICS)).T
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], list(STATISTICS))


def tree_rules(description: str) -> set[str]:
    """Every path of Spark's printed trees as an SQL condition, with one pair of bounds a statistic."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)", line)
        if not found:
            continue
        indent, feature, sign, bound = len(found[1]), int(found[2]), found[3], float(found[4])
        path = [step for step in path if step[0] < indent] + [(indent, feature, sign, bound)]
        bounds: dict[tuple[int, str], float] = {}
        for _, feature, sign, bound in path:
            tighter = min if sign == "<=" else max
            bounds[feature, sign] = tighter(bound, bounds.get((feature, sign), bound))
        rules.add(" AND ".join(f"{STATISTICS[f]} {sign} {b!r}D" for (f, sign), b in sorted(bounds.items())))
    return rules


@dataclass
class RuleEnsemble:
    """Weighted rules; ``weights`` maps an SQL condition over the statistics to its log-odds."""

    weights: dict[str, float]
    offset: float

    def score(self, prefix: str = "") -> Column:
        """The probability of good quality as a column expression over the statistics below ``prefix``."""
        total = F.lit(self.offset)
        for rule, weight in self.weights.items():
            condition = re.sub(r"\b([a-z][a-z_]+) (<=|>)", rf"{prefix}\1 \2", rule)
            total = total + F.when(F.expr(condition), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit(described: DataFrame, labels: DataFrame, label: str = "quality", seed: int = 7) -> RuleEnsemble:
    """Learn from ``described`` (doc_id and a struct ``s`` of statistics) and ``labels`` (doc_id, 0/1 ``label``)."""
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    train = materialize(described.join(known, "doc_id").select("s.*", "label"))
    total, good = train.agg(F.count("*"), F.sum("label")).first()
    if not good or good == total:
        share = min(max((good or 0) / total if total else 0.5, 1e-6), 1 - 1e-6)
        return RuleEnsemble({}, float(np.log(share / (1 - share))))
    inputs = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(train)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, subsamplingRate=0.7).fit(inputs)
    rules = sorted(tree_rules(forest.toDebugString))
    held = train.select("label", *(F.expr(rule).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)))
    table = materialize(
        VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features")
        .transform(held)
        .select("features", "label")
    )
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=25).fit(table)
    weights = {rule: float(w) for rule, w in zip(rules, lasso.coefficients.toArray()) if abs(w) > 1e-9}
    return RuleEnsemble(weights, float(lasso.intercept))


def describe(docs: DataFrame) -> DataFrame:
    """(doc_id, s) with the statistics of every text, computed once."""
    return materialize(docs.select("doc_id", statistics("text").alias("s")))
