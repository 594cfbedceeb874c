"""Lists of different lengths held in flat arrays, and work on Arrow batches in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Characters that are worked on together, unless a single text has more.
SLICE_CHARS = 2_000_000


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of ``values`` from each start on, one after the other."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def text_slices(texts: pa.Array, chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Lists of consecutive texts of about ``chars`` together; null reads as the empty text."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def list_array(rows: list[np.ndarray]) -> pa.Array:
    """The rows as one Arrow array of lists of 32-bit integers."""
    bounds = np.concatenate([[0], np.cumsum([len(row) for row in rows])])
    values = np.concatenate([np.zeros(0, np.int32), *rows]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


class WordIds:
    """Token ids of words seen before, up to a bounded number of words.

    ``encode`` turns a list of new words into all their ids and where each word's ids end.
    """

    def __init__(self, encode, most_words: int):
        self.encode, self.most_words = encode, most_words
        self.forget()

    def forget(self) -> None:
        self.numbers: dict = {}
        self.ids, self.ends = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def look_up(self, texts: Iterable[list]) -> list[np.ndarray]:
        """The ids of each text, given as its words."""
        if len(self.numbers) > self.most_words:
            self.forget()
        numbers, new = self.numbers, []
        rows = []
        for words in texts:
            for word in words:
                if word not in numbers:
                    numbers[word] = len(numbers)
                    new.append(word)
            rows.append(np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words)))
        if new:
            ids, ends = self.encode(new)
            self.ends = np.concatenate([self.ends, ends + len(self.ids)])
            self.ids = np.concatenate([self.ids, ids])
        return [gather(self.ids, self.ends[row], self.ends[row + 1] - self.ends[row]) for row in rows]
