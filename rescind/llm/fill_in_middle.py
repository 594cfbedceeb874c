"""Rearrange texts for fill-in-the-middle training: cut each into prefix, middle and suffix, the middle last.

Cuts lie between lines, so a cut is a rank among a text's line boundaries and its place has to be
looked up. The boundaries of many texts form one ascending list, which is held as a learned
index: straight segments, each fitted through as many boundaries as it passes within ``ERROR``
characters, and for every boundary the small distance left, one byte each. A segment predicts
where a cut lies and the stored distance corrects the prediction exactly.

Which lines are cut, and which of two orders the parts take, follows from a hash of the document's id and
a seed, so a rerun gives the same result. Texts that hold a mark, and empty ones, stay plain.
Null reads as the empty text, a null id as an empty one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from rescind.llm.ragged import text_slices

#: Most characters by which a segment may miss a boundary.
ERROR = 100
#: What stands before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
RESULT = "struct<n long, form string, prefix_chars long, middle_chars long, output string>"


class RankIndex:
    """Ascending offsets, found by their rank."""

    def __init__(self, offsets: np.ndarray):
        firsts, slopes, at = [], [], 0
        while at < len(offsets):
            length, slope = self._longest_segment(offsets, at)
            firsts.append(at)
            slopes.append(slope)
            at += length
        self.firsts, self.slopes = np.array(firsts, dtype=np.int64), np.array(slopes)
        self.bases = offsets[self.firsts]
        self.distances = (offsets - self._predict(np.arange(len(offsets)))).astype(np.int8)

    @staticmethod
    def _longest_segment(offsets: np.ndarray, at: int) -> tuple[int, float]:
        """How many offsets from ``at`` on one line passes closely enough, and its slope."""
        width = 64
        while True:
            rise = offsets[at + 1 : at + 1 + width] - offsets[at]
            steps = np.arange(1, len(rise) + 1)
            # The slopes that still fit all offsets so far.
            low = np.maximum.accumulate((rise - ERROR) / steps)
            high = np.minimum.accumulate((rise + ERROR) / steps)
            fits = int(np.searchsorted(low > high, True))
            if fits < width or at + 1 + width >= len(offsets):
                return fits + 1, (low[fits - 1] + high[fits - 1]) / 2 if fits else 0.0
            width *= 4

    def _predict(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.firsts, ranks, "right") - 1
        return self.bases[segment] + np.rint(self.slopes[segment] * (ranks - self.firsts[segment])).astype(np.int64)

    def look_up(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets at ``ranks``."""
        return self._predict(ranks) + self.distances[ranks]


def line_boundaries(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Where the lines of all texts, one after the other, begin and end in characters; and the lines of each text."""
    data = np.frombuffer("".join(texts).encode(), dtype=np.uint8)
    ends = np.cumsum([len(text) for text in texts])
    breaks = np.cumsum(data & 0xC0 != 0x80)[data == ord("\n")]
    after = np.union1d(breaks, ends[ends > 0])
    return np.concatenate([[0], after]), np.bincount(np.searchsorted(ends, after), minlength=len(texts))


def fill_in_middle(seed: int, doc_id: str = "doc_id", text: str = "text", percent: int = 100, suffix_first: int = 50) -> Column:
    """Column of ``n`` lines, ``form``, ``prefix_chars``, ``middle_chars`` and the rearranged ``output`` of a text.

    ``percent`` of the documents are rearranged; of those, ``suffix_first`` percent take the form
    ``spm`` (suffix, prefix, middle), the others ``psm``. The form of all others is ``plain``.
    """
    before_prefix, before_suffix, before_middle = MARKS

    @F.arrow_udf(RESULT)
    def rearranged(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ids, column in batches:
            done = 0
            for texts in text_slices(column):
                boundaries, n = line_boundaries(texts)
                digests = [hashlib.sha256(f"{seed}:{i.as_py() or ''}".encode()).hexdigest() for i in ids[done : done + len(texts)]]
                done += len(texts)
                draws = np.array([[int(d[k : k + 8], 16) for k in (0, 8, 16, 24)] for d in digests])
                ranks = np.cumsum(n) - n + np.sort(draws[:, :2] % (n + 1)[:, None], axis=1).T
                starts = np.cumsum([0, *map(len, texts)])[:-1]
                cuts = (RankIndex(boundaries).look_up(ranks) - starts).T.tolist()
                rows = []
                for text, lines, (a, b), (_, _, chosen, order) in zip(texts, n.tolist(), cuts, draws.tolist()):
                    if not text or any(mark in text for mark in MARKS) or chosen % 100 >= percent:
                        rows.append((lines, "plain", None, None, text))
                        continue
                    prefix, suffix = before_prefix + text[:a], before_suffix + text[b:]
                    form, parts = ("spm", suffix + prefix) if order % 100 < suffix_first else ("psm", prefix + suffix)
                    rows.append((lines, form, a, b - a, parts + before_middle + text[a:b]))
                types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
                yield pa.StructArray.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows), types)],
                    ["n", "form", "prefix_chars", "middle_chars", "output"],
                )

    return rearranged(F.col(doc_id).cast("string"), F.col(text))


def restore(output: str | Column, form: str | Column) -> Column:
    """Column of the original text, from a rearranged one and its form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join(map(re.escape, MARKS)), -1)
    one, two, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    forms = {"psm": F.concat(one, middle, two), "spm": F.concat(two, middle, one)}
    return reduce(lambda rest, x: F.when(form == x[0], x[1]).otherwise(rest), forms.items(), output)
