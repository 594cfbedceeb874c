"""Piece encoding, fill-in-the-middle texts and token alignment against plain versions and the public libraries.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from bisect import bisect
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rescind.llm import alignment, bpe, fill_in_middle, pieces, queries

ODD = [None, "", " ", "a", "\n", "\n\n\nx", "one\ntwo\r\nthree", "a▁b", "  a  \n", "holds <S> a mark", "<|endoftext|> </s> <0x41>"]
ODD += ["é́ 日本\U0001F600\U00013000\0", " " * 70 + "x", "long " * 30_000, "z" * 50_000, "\n" * 3_000]


def docs(spark, texts):
    """Documents with further columns, one of them named like a result."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], "doc_id long, text string, form string, lang string")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    words = ["the", "lines", "naïve", "12", "(see)", "größer", "int'l", "  ", "\t", "日本"]
    made = [re.sub(" +\n", "\n", " ".join(rng.choices([*words, "\n"], k=rng.randint(1, 80)))) for _ in range(60)]
    return [*ODD, *made, made[0], made[0]]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=queries.piece_model())


def test_pieces_equal_the_library(library):
    codec, rng = pieces.PieceCodec(queries.piece_model()), random.Random(13)
    names = list(codec.names)
    texts = [t for t in ODD if t is not None]
    texts += ["".join(rng.choices(names, k=rng.randint(0, 9))).replace("▁", " ") for _ in range(4000)]
    texts += ["".join(rng.choices("eaint rs\n ²é\0日", k=rng.randint(0, 60))) for _ in range(4000)]
    for text, ids in zip(texts, codec.encode(texts)):
        assert ids.tolist() == library.encode(text), text
        assert codec.decode(ids) == library.decode(ids.tolist())
    for _ in range(2000):
        ids = [rng.choice([0, rng.randint(3, 258), rng.randint(259, 31_999)]) for _ in range(rng.randint(0, 8))]
        assert codec.decode(np.array(ids, dtype=np.int64)) == library.decode(ids), ids


def test_piece_columns(spark, library, texts):
    model = queries.piece_model()
    table = docs(spark, texts).select("text", pieces.encode_text(model).alias("ids"), pieces.round_trip(model).alias("t"))
    for row in table.select("*", pieces.decode_ids(model, "ids").alias("back")).collect():
        ids = library.encode(row.text or "")
        assert row.ids == ids and row.back == library.decode(ids) and row.t.n_tokens == len(ids)
        assert row.t.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.t.decoded_sha256 == hashlib.sha256(row.back.encode()).hexdigest()


@pytest.mark.parametrize("longest", [1, 9, 5_000])
def test_rank_index_is_exact(longest):
    rng = np.random.default_rng(14)
    for n in (1, 2, 65, 5_000):
        offsets = np.cumsum(rng.integers(0, longest, n) ** rng.integers(1, 3, n))
        index = fill_in_middle.RankIndex(offsets)
        assert (index.look_up(np.arange(n)) == offsets).all()
        assert longest > 1 or len(index.firsts) == 1


@pytest.mark.parametrize("percent", [100, 40])
def test_fill_in_middle_equals_a_plain_version(spark, texts, percent):
    table = docs(spark, texts).select("doc_id", "text", fill_in_middle.fill_in_middle(3, percent=percent).alias("t"))
    forms = Counter()
    for row in table.select("*", fill_in_middle.restore("t.output", "t.form").alias("back")).collect():
        text = row.text or ""
        digest = hashlib.sha256(f"3:{row.doc_id}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
        prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
            expected = (len(lines), "plain", None, None, text)
        elif h[3] % 100 < 50:
            expected = (len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = (len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert tuple(row.t) == expected and row.back == text
        forms[row.t.form] += 1
    assert min(forms["spm"], forms["psm"], forms["plain"]) > 2


def test_groups_and_links_equal_a_plain_version(spark, library, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    known.encode_special_tokens = True
    chars = bpe.byte_symbols()
    expected, counts = [], Counter()
    for text in texts:
        ids = known.encode(f" {text}", add_special_tokens=False).ids if text else [], library.encode(text or "")
        ends = [0], [0]
        for token in ids[0]:
            ends[0].append(ends[0][-1] + len(bytes(chars[c] for c in known.id_to_token(token))))
        for token in ids[1]:
            size = 1 if library.is_byte(token) else len(library.id_to_piece(token).replace("▁", " ").encode())
            ends[1].append(ends[1][-1] + size)
        if not text or "▁" in text:
            expected.append((0, 0, "", []))
            continue
        shared = sorted(set(ends[0]) & set(ends[1]))
        groups, links = [], []
        for a, b in zip(shared, shared[1:]):
            sides = [i[bisect(e, a) - 1 : bisect(e, b) - 1] for i, e in zip(ids, ends)]
            groups.append("|".join(",".join(map(str, side)) for side in sides))
            links.append((sides[0][-1], sides[1][-1]))
        counts.update(links)
        expected.append((len(ids[0]), len(ids[1]), ";".join(groups), links))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    aligned = docs(spark, texts).select("doc_id", alignment.align_text(bpe.read_vocabulary(path), queries.piece_model()).alias("t"))
    aligned = aligned.select("doc_id", "t.*")
    table = alignment.count_links(aligned)
    assert {(r.a, r.b): (r.links, r.best) for r in table.collect()} == {p: (n, n == best[p[1]]) for p, n in counts.items()}
    for row in aligned.withColumn("s", alignment.score_links(table)).collect():
        n_a, n_b, groups, links = expected[row.doc_id]
        assert (row.n_a, row.n_b, row.groups, row.n_groups) == (n_a, n_b, groups, len(links)), row.doc_id
        assert tuple(row.s) == (sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))


def test_empty_tables(spark):
    none = docs(spark, ["x"]).limit(0)
    aligned = none.select(alignment.align_text(queries.byte_pair_vocabulary(), queries.piece_model()).alias("t")).select("t.*")
    assert aligned.select(alignment.score_links(alignment.count_links(aligned))).count() == 0
    assert none.select(fill_in_middle.fill_in_middle(1), pieces.round_trip(queries.piece_model())).collect() == []
