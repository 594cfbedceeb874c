"""Byte-pair encoding and decoding with a public byte-level vocabulary.

The new words of some texts are laid out as one sequence of symbols. An index maps
each rank of the merge list to all positions where its pair stands. Ranks are applied
in ascending order, each to all its positions at once; every merge makes new pairs with
its neighbours, whose positions join the lists of their ranks. A merged symbol only
occurs in pairs of later ranks, so one sweep encodes every word.

A batch is worked through in slices, and words seen before are taken from a cache of bounded size. Null reads as the empty text,
which has no tokens. Ids equal those of the ``tokenizers`` library for the same file,
special tokens in the text included.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, functions as F

from rescind.llm.ragged import WordIds, gather, list_array, text_slices

#: Words whose ids a task keeps between texts.
KEPT_WORDS = 400_000
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, mapped to the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BpeCodec:
    """Encodes and decodes texts with the vocabulary of a ``tokenizers`` JSON file.

    Without ``special``, the strings of special tokens are plain text.
    """

    def __init__(self, definition: str, special: bool = True):
        file = json.loads(definition)
        vocabulary, merges = file["model"]["vocab"], file["model"]["merges"]
        symbols = byte_symbols()
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        special = special and bool(self.special)
        self.first = np.zeros(256, dtype=np.int64)
        for char, byte in symbols.items():
            self.first[byte] = vocabulary[char]
        self.bytes = [b""] * (1 + max(*vocabulary.values(), *self.special.values()))
        for token, i in vocabulary.items():
            self.bytes[i] = bytes(symbols[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.flat = np.frombuffer(b"".join(self.bytes), dtype=np.uint8)
        self.lengths = np.array([len(b) for b in self.bytes], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.left = np.array([vocabulary[a] for a, _ in merges])
        self.right = np.array([vocabulary[b] for _, b in merges])
        self.merged = np.array([vocabulary[a + b] for a, b in merges])
        pairs = self.left << 32 | self.right
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.pattern = regex.compile(_SPLIT)
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if special else None
        self.words = WordIds(self._encode_new, KEPT_WORDS)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or -1."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.order[at], -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and where each word's ids end."""
        raw = [w.encode() for w in words]
        lengths = np.array([len(w) for w in raw], dtype=np.int64)
        # A symbol of -1 follows every word, so no pair reaches across.
        ends = np.cumsum(lengths + 1)
        symbols = self.first[np.frombuffer(b"\0".join([*raw, b""]), dtype=np.uint8)]
        symbols[ends - 1] = -1
        after = np.arange(1, len(symbols) + 1)
        before = np.arange(-1, len(symbols) - 1)
        index: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def note(positions: np.ndarray) -> None:
            """Add the pairs that begin at ``positions`` to the index."""
            ranks = self._ranks(symbols[positions], symbols[after[positions]])
            known = ranks >= 0
            positions, ranks = positions[known], ranks[known]
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            bounds = [0, *cuts.tolist(), len(ranks)]
            for a, b in zip(bounds, bounds[1:]):
                if b > a:
                    rank = int(ranks[a])
                    if rank not in index:
                        index[rank] = []
                        heapq.heappush(waiting, rank)
                    index[rank].append(positions[a:b])

        real = symbols >= 0
        note(np.flatnonzero(real[:-1] & real[1:]))
        while waiting:
            rank = heapq.heappop(waiting)
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            left, right = self.left[rank], self.right[rank]
            at = np.sort(at[(symbols[at] == left) & (symbols[after[at]] == right)])
            at = at[np.concatenate([[True], at[1:] != at[:-1]])] if len(at) else at
            if left == right and len(at) > 1:
                # In a row of equal symbols every other pair is taken, from the left.
                new_row = np.concatenate([[True], after[at[:-1]] != at[1:]])
                row_start = np.maximum.accumulate(np.where(new_row, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - row_start) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbols[at] = self.merged[rank]
            symbols[gone] = -2
            after[at] = after[gone]
            before[after[at]] = at
            previous = before[at]
            previous = previous[previous >= 0]
            note(np.concatenate([previous[symbols[previous] >= 0], at[symbols[after[at]] >= 0]]))
        kept = symbols >= 0
        return symbols[kept].astype(np.uint32), np.cumsum(kept)[ends - 1]

    def _encode_new(self, words: list) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode_words``, with special tokens given as tuples."""
        ids, ends = self.encode_words(["" if isinstance(w, tuple) else w for w in words])
        marks = [i for i, w in enumerate(words) if isinstance(w, tuple)]
        if marks:
            ids = np.insert(ids, ends[marks], [self.special[words[i][0]] for i in marks])
            ends = ends + np.cumsum(np.isin(np.arange(len(words)), marks))
        return ids, ends

    def _split(self, text: str) -> list:
        """The words of a text, special tokens as tuples."""
        if self.parts is None or not any(s in text for s in self.special):
            return self.pattern.findall(text)
        words = []
        for i, part in enumerate(self.parts.split(text)):
            words += [(part,)] if i % 2 else self.pattern.findall(part)
        return words

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        return self.words.look_up(map(self._split, texts))

    def raw(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return gather(self.flat, self.starts[ids], self.lengths[ids]).tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, special tokens included; broken characters become U+FFFD."""
        return self.raw(ids).decode(errors="replace")


_CODECS: dict[tuple[str, bool], BpeCodec] = {}


def byte_pair_codec(definition: str, special: bool = True) -> BpeCodec:
    """The worker's codec for a vocabulary, built once."""
    key = hashlib.sha256(definition.encode()).hexdigest(), special
    if key not in _CODECS:
        _CODECS[key] = BpeCodec(definition, special)
    return _CODECS[key]


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file, read where the job is started and sent along with it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_text(vocabulary: str, column: str | Column = "text") -> Column:
    """Column of token ids of a text."""

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in text_slices(texts):
                yield list_array(byte_pair_codec(vocabulary).encode(part))

    return encoded(F.col(column) if isinstance(column, str) else column)


def decode_ids(vocabulary: str, column: str | Column) -> Column:
    """Column of the text that token ids stand for; null ids give a null text."""

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        codec = byte_pair_codec(vocabulary)
        return pa.array([codec.decode(x.values.to_numpy()) if x.is_valid else None for x in ids], pa.string())

    return decoded(F.col(column) if isinstance(column, str) else column)


def round_trip(vocabulary: str, column: str | Column = "text") -> Column:
    """Column of ``n_tokens`` and SHA-256 digests of the ids (little-endian, 32 bits) and of the decoded text."""

    @F.arrow_udf("struct<n_tokens long, ids_sha256 string, decoded_sha256 string>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = byte_pair_codec(vocabulary)
        for texts in batches:
            for part in text_slices(texts):
                rows = codec.encode(part)
                ids = [hashlib.sha256(row.astype("<u4").tobytes()).hexdigest() for row in rows]
                decoded = [hashlib.sha256(codec.decode(row).encode()).hexdigest() for row in rows]
                yield pa.StructArray.from_arrays(
                    [pa.array([len(row) for row in rows], pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                    ["n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return digests(F.col(column) if isinstance(column, str) else column)
