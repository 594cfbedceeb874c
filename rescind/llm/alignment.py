"""Align the tokens that two tokenizers cut the same text into, and count which ids end together.

Tokens of the two sides that share bytes belong together. Each token points to the overlapping
token that reaches farthest right, or to itself where both sides end at the same byte. Following
pointers twice as far in every step, all at once, leads each token to the last one of its group,
which names the group. So a group is the shortest stretch of text that both sides cut alike.

The last two tokens of a group are linked. The count of a pair of ids is the number of its links in
the whole corpus. As linked tokens end at the same byte, one is the end of the other, and a token has no more
ends than bytes. The table of counts is thus bounded by the bytes of both vocabularies,
whatever the corpus, and can be sent to every task.

Both sides start with a space. Texts that are null or empty, or that one side does not give back
byte by byte, have no tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from rescind.llm.bpe import byte_pair_codec
from rescind.llm.pieces import piece_codec
from rescind.llm.ragged import list_array, text_slices

RESULT = "struct<n_a long, n_b long, n_groups long, groups string, link_a array<int>, link_b array<int>>"
_NONE = np.zeros(0, dtype=np.int64)


def overlap_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of either side, as the number of its last token on side b.

    The ends are byte offsets, ascending, and both sides end at the same byte.
    """
    n = len(ends_b)
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    # Side b is numbered from 0 and side a from n on.
    reach = np.concatenate([np.where(ends_a[over_b] == ends_b, np.arange(n), n + over_b), over_a])
    while not np.array_equal(further := reach[reach], reach):
        reach = further
    return reach[n:], reach[:n]


def _labels(size: int, between: str, last: str) -> np.ndarray:
    """Every id in decimal, followed by one of two separators."""
    return np.array([f"{i}{end}" for end in (between, last) for i in range(size)], dtype=object)


def align_text(vocabulary: str, model: bytes, column: str | Column = "text") -> Column:
    """Column of token counts, ``groups`` and links of a text.

    Side a is a byte-level vocabulary (see ``bpe``), side b a SentencePiece model (see ``pieces``).
    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: the ids of each group, side a first.
    """

    @F.arrow_udf(RESULT)
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codecs = byte_pair_codec(vocabulary, special=False), piece_codec(model)
        lengths = codecs[0].lengths, codecs[1].byte_lengths
        labels = _labels(len(lengths[0]), ",", "|"), _labels(len(lengths[1]), ",", ";")
        for texts in batches:
            for part in text_slices(texts):
                raw = [f" {text}".encode() if text else b"" for text in part]
                rows = [codecs[0].encode([f" {text}" if text else "" for text in part]), codecs[1].encode(part)]
                same = [all(c.raw(ids) == text for c, ids in zip(codecs, pair)) for text, *pair in zip(raw, *rows)]
                rows = [[ids if ok else _NONE for ids, ok in zip(side, same)] for side in rows]
                ids = [np.concatenate([_NONE, *side]).astype(np.int64) for side in rows]
                ends = [np.cumsum(length[i]) for length, i in zip(lengths, ids)]
                group = overlap_groups(*ends)
                last = [np.append(g[1:] != g[:-1], True)[: len(g)] for g in group]
                a, b = (np.flatnonzero(x) for x in last)
                # A group's tokens of side a go before those of side b.
                number = [np.cumsum(x) - x for x in last]
                places = np.arange(len(ids[0])) + np.append(0, b + 1)[number[0]], np.arange(len(ids[1])) + (a + 1)[number[1]]
                words = np.empty(len(ids[0]) + len(ids[1]), dtype=object)
                for k in (0, 1):
                    words[places[k]] = labels[k][ids[k] + last[k] * len(lengths[k])]
                n = [np.array([len(x) for x in side], dtype=np.int64) for side in rows]
                bounds = np.append(0, np.cumsum(n[0] + n[1])).tolist()
                cuts = np.searchsorted(b, np.cumsum(n[1]))
                yield pa.StructArray.from_arrays(
                    [
                        *(pa.array(x) for x in n),
                        pa.array(np.diff(cuts, prepend=0)),
                        pa.array(["".join(words[s:e])[:-1] for s, e in zip(bounds, bounds[1:])], pa.string()),
                        list_array(np.split(ids[0][a], cuts[:-1])),
                        list_array(np.split(ids[1][b], cuts[:-1])),
                    ],
                    ["n_a", "n_b", "n_groups", "groups", "link_a", "link_b"],
                )

    return aligned(F.col(column) if isinstance(column, str) else column)


def count_links(aligned: DataFrame) -> DataFrame:
    """(a, b, links, best): how often each pair of ids is linked, and whether no other pair of b is linked more often."""
    pairs = aligned.select(F.explode(F.arrays_zip("link_a", "link_b")).alias("p"))
    counts = pairs.groupBy(F.col("p.link_a").alias("a"), F.col("p.link_b").alias("b")).agg(F.count("*").alias("links"))
    return counts.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))


def score_links(counts: DataFrame) -> Column:
    """Column of ``n_best`` and ``count_sum`` over the links of a text, by the table of ``count_links``."""
    table = counts.select((F.col("a") * F.lit(1 << 32) + F.col("b")).alias("pair"), "links", "best").toPandas()
    table = table.sort_values("pair")
    pairs, links, best = (table[c].to_numpy() for c in ("pair", "links", "best"))

    @F.arrow_udf("struct<n_best long, count_sum long>")
    def scored(a: pa.Array, b: pa.Array) -> pa.Array:
        at = np.searchsorted(pairs, a.flatten().to_numpy().astype(np.int64) << 32 | b.flatten().to_numpy())
        bounds = np.append(0, np.cumsum(a.value_lengths().to_numpy()))
        sums = [np.append(0, np.cumsum(x[at]))[bounds] for x in (best.astype(np.int64), links)]
        return pa.StructArray.from_arrays([pa.array(np.diff(s)) for s in sums], ["n_best", "count_sum"])

    return scored(F.col("link_a"), F.col("link_b"))
