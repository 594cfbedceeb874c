"""Encoding and decoding with a public SentencePiece vocabulary of the byte-pair type.

A text is encoded by applying the vocabulary's merges, best first. No simulation of the
merges is needed, though: whatever follows, the pieces of a prefix end in one certain
piece. A table holds this last piece for every prefix of a word. An automaton finds all
pieces that end at a place; the right one is the one that stays apart from the last piece
of the prefix before it, which follows from how the two are built. Read from the end
backwards, the table gives the ids.

Two pieces stay apart if their merges, undone step by step, never show a pair at the border
that would have been merged first. Texts are divided into words where no piece reaches across: before
a space, around line breaks, and between letters and other characters. Their ids are kept for the next texts.

Characters outside the vocabulary become byte pieces. Null reads as the empty text, which has
no ids. Ids and decoded texts equal those of the ``sentencepiece`` library.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F
from sentencepiece import SentencePieceProcessor

from rescind.llm.ragged import WordIds, gather, list_array, text_slices

#: Words whose ids, and pairs of pieces whose border, a task keeps.
KEPT_WORDS = 400_000
KEPT_PAIRS = 300_000
SPACE = "▁"
#: Letters or other characters after spaces, or a line break. A piece joins ² with a full stop, so ² is no letter.
_WORD = re.compile(rf"{SPACE}*(?:[^\W\d_²]+|(?:[\d_²]|[^\w{SPACE}\n])+)|{SPACE}+|\n")
_NEVER = 1 << 60


def _replace_one_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    """One replacement character for every byte that belongs to no character."""
    return "�", error.start + 1


codecs.register_error("replace-one-byte", _replace_one_byte)


class PieceCodec:
    """Encodes and decodes texts with a serialized SentencePiece model."""

    def __init__(self, model: bytes):
        known = SentencePieceProcessor(model_proto=model)
        every = range(known.vocab_size())
        names = [known.id_to_piece(i) for i in every]
        special = [known.is_byte(i) or known.is_control(i) or known.is_unknown(i) or known.is_unused(i) for i in every]
        self.byte = {int(names[i][3:5], 16): i for i in every if known.is_byte(i)}
        self.names = {names[i]: i for i in every if not special[i]}
        if any(len(_WORD.findall(name)) > 1 for name in self.names):
            raise ValueError("a piece reaches across the borders of words")
        self.lengths = [len(name) for name in names]
        self.bytes = [b"" if known.is_control(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        self.bytes[known.unk_id()] = " ⁇ ".encode()
        for byte, i in self.byte.items():
            self.bytes[i] = bytes([byte])
        self.flat = np.frombuffer(b"".join(self.bytes), dtype=np.uint8)
        self.byte_lengths = np.array([len(b) for b in self.bytes], dtype=np.int64)
        self.starts = np.cumsum(self.byte_lengths) - self.byte_lengths
        self.spaced = np.array([name.startswith(SPACE) for name in names])
        self._learn_merges({i: -known.get_score(i) for i in self.names.values()})
        self.apart: dict[tuple[int, int], bool] = {}
        self.words = WordIds(self._encode_words, KEPT_WORDS)

    def _learn_merges(self, costs: dict[int, float]) -> None:
        """Find which two pieces each piece is merged from, and when; equal costs are merged from the left."""
        self.rank = dict.fromkeys(range(len(self.lengths)), -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        self.automaton = ahocorasick.Automaton()
        order = {cost: rank for rank, cost in enumerate(sorted(set(costs.values())))}
        for name, piece in sorted(self.names.items(), key=lambda x: (costs[x[1]], len(x[0]))):
            if len(name) > 1:
                halves = ((self.names.get(name[:k], -1), self.names.get(name[k:], -1)) for k in range(1, len(name)))
                pair = next((h for h in halves if min(h) >= 0 and self._reached(h) and self._stay_apart(*h)), None)
                if pair is None:
                    continue  # never made by any merge
                self.parts[piece], self.rank[piece] = pair, order[costs[piece]]
                self.merges[pair] = self.rank[piece]
            self.automaton.add_word(name, piece)
        self.automaton.make_automaton()

    def _reached(self, pair: tuple[int, int]) -> bool:
        return all(self.lengths[p] == 1 or p in self.parts for p in pair)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether the border between two pieces outlasts all merges of the text that they stand for."""
        # Ranks at which the pieces at the border were merged into larger ones.
        left_until = right_until = _NEVER
        while True:
            rank = self.merges.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until:
                return False
            # Undo the later merge; of equal ones, the right one came later.
            if right in self.parts and self.rank[right] >= self.rank[left]:
                right_until, right = self.rank[right], self.parts[right][0]
            elif left in self.parts:
                left_until, left = self.rank[left], self.parts[left][1]
            else:
                return True

    def _encode_word(self, word: str) -> list[int]:
        """The ids of one word, last to first."""
        last = [-1] * len(word)
        apart, lengths = self.apart, self.lengths
        for end, piece in self.automaton.iter(word):
            if last[end] >= 0:
                continue
            before = end - lengths[piece]
            if before >= 0 and last[before] >= 0:
                pair = last[before], piece
                if pair not in apart:
                    apart[pair] = self._stay_apart(*pair)
                if not apart[pair]:
                    continue
            last[end] = piece
        ids, at = [], len(word) - 1
        while at >= 0:
            piece = last[at]
            if piece >= 0:
                ids.append(piece)
                at -= lengths[piece]
            else:
                ids += [self.byte[b] for b in reversed(word[at].encode())]
                at -= 1
        return ids

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.apart) > KEPT_PAIRS:
            self.apart.clear()
        ids, ends = [], []
        for word in words:
            ids += reversed(self._encode_word(word))
            ends.append(len(ids))
        return np.array(ids, dtype=np.uint32), np.array(ends, dtype=np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        return self.words.look_up(_WORD.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts)

    def raw(self, ids: np.ndarray) -> bytes:
        """The bytes of all pieces, the leading space that every text gets included."""
        return gather(self.flat, self.starts[ids], self.byte_lengths[ids]).tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that make no character become U+FFFD each."""
        text = self.raw(ids).decode(errors="replace-one-byte")
        shown = ids[self.byte_lengths[ids] > 0]
        return text[1:] if len(shown) and self.spaced[shown[0]] else text


_CODECS: dict[str, PieceCodec] = {}


def piece_codec(model: bytes) -> PieceCodec:
    """The worker's codec for a model, built once."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _CODECS:
        _CODECS[key] = PieceCodec(model)
    return _CODECS[key]


def encode_text(model: bytes, column: str | Column = "text") -> Column:
    """Column of piece ids of a text; ``model`` is the content of a SentencePiece model file."""

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in text_slices(texts):
                yield list_array(piece_codec(model).encode(part))

    return encoded(F.col(column) if isinstance(column, str) else column)


def decode_ids(model: bytes, column: str | Column) -> Column:
    """Column of the text that piece ids stand for; null ids give a null text."""

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        codec = piece_codec(model)
        return pa.array([codec.decode(x.values.to_numpy()) if x.is_valid else None for x in ids], pa.string())

    return decoded(F.col(column) if isinstance(column, str) else column)


def round_trip(model: bytes, column: str | Column = "text") -> Column:
    """Column of ``n_tokens`` and SHA-256 digests of the decimal ids, joined by commas, and of the decoded text."""

    @F.arrow_udf("struct<n_tokens long, ids_sha256 string, decoded_sha256 string>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = piece_codec(model)
        for texts in batches:
            for part in text_slices(texts):
                rows = codec.encode(part)
                ids = (",".join(map(str, row.tolist())) for row in rows)
                yield pa.StructArray.from_arrays(
                    [
                        pa.array([len(row) for row in rows], pa.int64()),
                        pa.array([hashlib.sha256(x.encode()).hexdigest() for x in ids], pa.string()),
                        pa.array([hashlib.sha256(codec.decode(row).encode()).hexdigest() for row in rows], pa.string()),
                    ],
                    ["n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return digests(F.col(column) if isinstance(column, str) else column)
