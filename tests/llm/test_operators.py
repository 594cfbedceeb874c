"""The text operators against brute-force versions, round trips and odd rows.

All texts, labels, URLs and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rescind.llm import (
    bpe,
    decontaminate,
    fingerprints,
    line_dedup,
    quality,
    queries,
    secrets,
    token_counts,
    toxicity,
    url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(words))


def corpus(spark, texts):
    return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [sentence(rng, 120) for _ in range(6)]
    shared = sentence(rng, 30) + "\n" + sentence(rng, 35)
    out = [None, "", " \n ", "one", "One", "two words", *base]
    out += [base[0], base[0].upper()]  # the same words
    for text in base[:4]:
        words = text.split()
        words[60] = "changed"
        out.append(" ".join(words))
    out += [sentence(rng, 20) + "\n" + shared + "\n\n" + sentence(rng, 20) for _ in range(3)]
    out += [shared, "\n\n" + shared + "\n" + sentence(rng, 60), "x " * 30_000]
    return out


def test_line_dedup_equals_brute_force(spark, texts):
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(corpus(spark, texts)).collect()}
    seen: set = set()
    for i, text in enumerate(texts):
        lines = re.split("\n(?=[^\n])", text or "")
        gone = set()
        for a in range(len(lines)):
            words = 0
            for b in range(a, len(lines)):
                words += max(1, len(lines[b].split()))
                if words >= 50:
                    stretch = tuple(line.rstrip() for line in lines[a : b + 1])
                    gone |= set(range(a, b + 1)) if stretch in seen else set()
                    seen.add(stretch)
        expected = text if not gone else "\n".join(line for k, line in enumerate(lines) if k not in gone)
        assert found[i] == expected, i


@pytest.mark.parametrize("lengths", [(60, 30), (30, 60), (20, 70, 10, 5), (20, 20, 20, 20, 49), (60, 1, 1, 60, 1)])
def test_repeated_runs_go_to_their_last_line(spark, lengths):
    rng = random.Random(10)
    text = "\n".join(sentence(rng, n) for n in lengths)
    before, after = sentence(rng, 7), sentence(rng, 8)
    docs = corpus(spark, [text, text, f"{before}\n{text}\n{after}"])
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert found == {0: text, 1: "", 2: f"{before}\n{after}"}


def test_overlaps_survive_replaced_words(spark):
    rng = random.Random(1)
    items = [sentence(rng, 30), "too short", None, ""]
    words = items[0].split()
    words[9] = words[20] = "other"
    docs = [sentence(rng, 50) + " " + " ".join(words) + ". " + sentence(rng, 9), sentence(rng, 80), items[0][:-40], None, "", "too short"]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, r.agreeing) for r in decontaminate.find_overlaps(corpus(spark, docs), table).collect()}
    assert set(found) == {(0, 0), (2, 0)}
    assert found[0, 0] == (50, 28)
    kept = decontaminate.remove_contaminated(corpus(spark, docs), table)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]


@pytest.mark.parametrize("words", [6, 9])
def test_short_items_are_found_word_for_word(spark, words):
    rng = random.Random(11)
    item = sentence(rng, words)
    docs = [f"{sentence(rng, 20)} {item} {sentence(rng, 20)}", f"{sentence(rng, 20)} {item.rpartition(' ')[0]} changed"]
    table = spark.createDataFrame([(0, item)], "item_id long, text string")
    assert [(r.doc_id, r.agreeing) for r in decontaminate.find_overlaps(corpus(spark, docs), table).collect()] == [(0, words)]


def test_masks_fit_between_any_replaced_words():
    window = decontaminate.WINDOW
    fits = [{at + i for i, one in enumerate(m) if one == "1"} for m in decontaminate.MASKS for at in range(window - len(m) + 1)]
    for replaced in itertools.combinations(range(window), window - decontaminate.AGREE):
        assert any(places.isdisjoint(replaced) for places in fits), replaced


def test_byte_pairs_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    codec, known = bpe.BpeCodec(bpe.read_vocabulary(path)), Tokenizer.from_file(path)
    rng = random.Random(2)
    texts = ["", "aaaaaaa aaaa", "a<|endoftext|><|endoftext|> b", "naïve 日本 ½ \x85 ​", "z" * 5000]
    texts += ["".join(rng.choices("aab he int'sl  \n12éß", k=rng.randint(0, 50))) for _ in range(3000)]
    for text, ids, expected in zip(texts, codec.encode(texts), known.encode_batch(texts, add_special_tokens=False)):
        assert ids.tolist() == expected.ids, text
        assert codec.decode(ids) == text
    vocabulary = bpe.read_vocabulary(path)
    rows = corpus(spark, [None, *texts[:5]]).select("text", bpe.encode_text(vocabulary).alias("ids"))
    for row in rows.select("text", "ids", bpe.decode_ids(vocabulary, "ids").alias("back")).collect():
        assert row.back == (row.text or "") and bool(row.ids) == bool(row.text)


def test_rules_and_models_judge_urls(spark):
    rules = [url_filter.Rule("good.org", "/", "allow"), url_filter.Rule("good.org", "/bad/", "block"), url_filter.Rule("spam.net", "/", "block")]
    rows = [(f"https://a.good.org/page/{i}", "allow") for i in range(60)] + [(f"http://spam.net/win-cash/{i}", "block") for i in range(60)]
    rows += [("http://GOOD.org/bad/1?x", "block"), ("http://xgood.com/page/7", "allow"), ("http://spam.example/win-cash/7", "block"), (None, "allow"), ("no scheme", "allow")]
    pages = spark.createDataFrame([(i, u, v, "old") for i, (u, v) in enumerate(rows)], "page_id int, url string, expected string, host string")
    found = url_filter.judge_urls(pages, rules).collect()
    assert len(found) == len(rows)
    assert all(r.verdict == r.expected for r in found), [r for r in found if r.verdict != r.expected]
    assert {r.rule for r in found if r.url == "http://GOOD.org/bad/1?x"} == {"good.org/bad/"}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_url_models_learn_digits_after_long_contexts(spark):
    verdicts = {("alpha", 1): "block", ("alpha", 2): "allow", ("gamma", 1): "allow", ("gamma", 2): "block"}
    rules = [url_filter.Rule("org", f"/{part}/section/{digit}", verdict) for (part, digit), verdict in verdicts.items()]
    hosts = [f"{name}{i}.{end}" for name in ("blue", "green") for i in range(40) for end in ("org", "net")]
    rows = [(f"http://{host}/{part}/section/{digit}", verdict) for (part, digit), verdict in verdicts.items() for host in hosts]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "url string, expected string"), rules).collect()
    assert sum(r.rule is None for r in found) == len(rows) // 2
    assert all(r.verdict == r.expected for r in found), [r for r in found if r.verdict != r.expected]


@pytest.mark.parametrize("crossing", ["begins", "ends"])
def test_section_counts_equal_a_plain_version(spark, crossing):
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    known.encode_special_tokens = True
    docs = corpus(spark, ["A line.\n\n\nÜber  uns\n", None, "", "one", "<|endoftext|>\n \n  x", "a\n" + " " * 2_000_000 + "b"])
    found = docs.select("*", token_counts.count_tokens(queries.byte_pair_vocabulary(), ["source", "text"], crossing).alias("t"))
    for row in found.collect():
        record = f"{row.source}\n{row.text or ''}"
        assert "\n".join(record[s.start : s.end] for s in row.t.sections) == record
        assert [(s.field, s.line) for s in row.t.sections] == [("source", 0), *(("text", i) for i in range(record.count("\n")))]
        assert sum(s.n_tokens for s in row.t.sections) == row.t.n_tokens
        if len(record) < 1000:
            expected = [0] * len(row.t.sections)
            for a, b in known.encode(record, add_special_tokens=False).offsets:
                expected[record[: a if crossing == "begins" else b - 1].count("\n")] += 1
            assert [s.n_tokens for s in row.t.sections] == expected, record


def test_fingerprints_estimate_overlap(spark):
    rng = random.Random(3)
    words = sentence(rng, 600).split()
    docs = [None, "", "a b", " ".join(words), " ".join(words), " ".join(words[:300] + sentence(rng, 300).split())]
    rows = {r.doc_id: r for r in fingerprints.compare_with_edited(corpus(spark, docs)).collect()}
    assert rows[0].fingerprint == rows[1].fingerprint and rows[3].fingerprint == rows[4].fingerprint
    assert rows[4].near_next == 1.0 and rows[3].near_next < 0.1 and rows[2].near_next == 0.0
    assert abs(rows[5].near_next - 1 / 3) < 0.15
    assert fingerprints.compare_with_edited(corpus(spark, docs[:1])).count() == 1


def test_different_short_texts_are_not_alike(spark):
    rng = random.Random(17)
    docs = list({sentence(rng, 1 + i % 3) + str(i) for i in range(400)}) + [None, "é" * 7, "", "x " * 500_001]
    rows = {r.doc_id: r for r in fingerprints.compare_with_edited(corpus(spark, docs)).collect()}
    assert max(r.near_next for r in rows.values()) <= 0.3
    for i, text in enumerate(docs):
        text, following = text or "", docs[i - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert rows[i].n_chars == len(text) and rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


@pytest.mark.parametrize("groups", [50_000, 3])
def test_next_document_across_groups(spark, monkeypatch, groups):
    monkeypatch.setattr(fingerprints, "GROUP", 7)
    monkeypatch.setattr(fingerprints, "GROUPS", groups)
    ids = random.Random(4).sample(range(10**9), 100)
    found = fingerprints.with_next(spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string"), ["text"])
    order = sorted(ids, reverse=True)
    assert {r.doc_id: int(r.next_text) for r in found.collect()} == dict(zip(order, order[1:] + order[:1]))


def test_secrets_by_pattern_and_by_chance(spark):
    rng = random.Random(6)
    key = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40))
    texts = [
        None,
        "",
        "é Password: 'hunter2hunter2' token=short secret=token: abcdefghijkl",
        "AKIA" + "A1" * 8 + " " + "0123456789abcdef" * 2 + "x",
        f"see {key} and averyveryverylongwordofwriting",
    ]
    found = {r.doc_id: r for r in secrets.summarize(secrets.find_secrets(corpus(spark, texts))).collect()}
    for i, text in enumerate(texts):
        spans = []
        pattern = r"(?i:(password|passwd|secret|token|api_?key))[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)"
        spans += [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if len(m[2]) >= 8]
        spans += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
        spans += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
        if i == 4:
            spans.append((4, 3, "random:4:44"))
        assert found[i].spans == ",".join(s for *_, s in sorted(spans)), i


def test_random_strings_stand_out_from_paths_and_names(spark):
    rng = random.Random(18)
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).get_vocab()
    words = sorted(w[1:] for w, i in known.items() if i < 20_000 and re.fullmatch("Ġ[a-z]{3,11}", w))
    upper, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    alphabets = [upper + "234567", upper.lower() + digits, upper + upper.lower() + digits, upper + upper.lower() + digits + "+/"]
    texts = []
    for _ in range(300):
        some = rng.choices(words, k=6)
        texts += [f"news/{rng.randint(1990, 2030)}/{rng.randint(10, 12)}/{'-'.join(some[:4])}", "-".join(some), "".join(map(str.title, some)), "_".join(some).upper()]
        texts += ["".join(rng.choices(alphabet, k=32)) for alphabet in alphabets]
    found = {r.doc_id for r in secrets.find_secrets(corpus(spark, texts)).collect() if any(s.kind == "random" for s in r.secrets)}
    shares = [sum(i in found for i in range(kind, len(texts), 8)) / 300 for kind in range(8)]
    assert max(shares[:4]) < 0.01 and min(shares[4:]) >= 0.9, shares


def test_maximal_segments_by_brute_force():
    rng = random.Random(8)
    for _ in range(200):
        steps = np.array([rng.choice([-3, -2, -1, 1, 2, 4]) for _ in range(rng.randint(0, 14))], dtype=float)
        expected = []

        def split(a: int, b: int) -> None:
            """The best segment, then the same left and right of it."""
            sums = [(steps[i:j].sum(), i - j, -i, i, j) for i in range(a, b) for j in range(i + 1, b + 1)]
            if sums and max(sums)[0] > 0:
                total, *_, i, j = max(sums)
                split(a, i)
                expected.append((i, j, total))
                split(j, b)

        split(0, len(steps))
        found = toxicity.maximal_segments(steps)
        assert sum(t for *_, t in found) == sum(t for *_, t in expected)


def test_learned_scores_on_held_out_texts(spark):
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(600):
        text, toxic, poor = sentence(rng, 80), i % 4 == 0, i % 3 == 0
        if toxic:
            text = text.replace(" ", " vile ", 3).replace(" ", " rotten ", 2)
        rows.append(text.upper() if poor else text)
        labels.append((i, int(not poor), int(toxic)))
    docs = corpus(spark, [*rows, None, ""])
    known = spark.createDataFrame([*labels, (700, None, None)], "doc_id long, quality int, toxic int")
    learned = known.where(~queries.held_out())
    model = toxicity.fit(docs, learned)
    described = quality.describe(docs)
    rules = quality.fit(described, learned)
    toxic = {r.doc_id: r.t for r in docs.select("doc_id", toxicity.score_text(model).alias("t")).collect()}
    good = {r.doc_id: r.score for r in described.select("doc_id", rules.score("s.").alias("score")).collect()}
    assert len(toxic) == len(good) == 602 and all(0 <= x <= 1 for x in good.values())
    held = [x for x in labels if zlib.crc32(str(x[0]).encode()) % 5 == 0]
    assert np.mean([(toxic[i].score >= 0.5) == bool(bad) for i, _, bad in held]) > 0.95
    assert np.mean([(good[i] >= 0.5) == bool(fine) for i, fine, _ in held]) > 0.95
    assert all(toxic[i].passages for i, _, bad in held if bad and toxic[i].score >= 0.9)


def test_every_telling_word_is_kept(spark):
    words = [f"bad{i}" for i in range(110_000)]
    rows = [" ".join(words[i % 2 :: 2]) if i < 24 else "ok " * 200_000 for i in range(60)]
    labels = spark.createDataFrame([(i, int(i < 24)) for i in range(60)], "doc_id long, toxic int")
    assert len(toxicity.fit(corpus(spark, rows), labels).words) >= 110_000


def test_nothing_to_learn_from(spark):
    docs, none = corpus(spark, ["a text", None]), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    scored = docs.select(toxicity.score_text(toxicity.fit(docs, none))["score"].alias("s"))
    assert [r.s for r in scored.collect()] == [0.0, 0.0]
    assert quality.fit(quality.describe(docs), none).weights == {}


def test_repeated_rows_and_missing_ids(spark):
    item = sentence(random.Random(19), 40)
    rows = [(1, item), (1, item), (2, "password=made-up-1"), (2, "password=made-up-1"), (None, item), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "made up", 0, "x") for i, t in rows], f"{SCHEMA}, fingerprint string")
    assert sorted(r.doc_id for r in fingerprints.compare_with_edited(docs).collect()) == [1, 1, 2, 2]
    found = secrets.summarize(secrets.find_secrets(docs)).collect()
    assert sorted((r.doc_id or 0, r.n_assign) for r in found) == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 1), (2, 1)]
    items = spark.createDataFrame([(0, item), (0, item), (None, None)], "item_id long, text string")
    kept = decontaminate.remove_contaminated(docs, items).where("doc_id is not null")
    assert [r.doc_id for r in kept.collect()] == [2, 2] and kept.columns == docs.columns
