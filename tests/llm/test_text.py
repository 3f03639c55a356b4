"""Rules, models, extraction, tokens and packing against plain re-computations; all rows are made up."""

from __future__ import annotations

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from loadsmith.llm import bpe, language_model, main_text, packing, quality_model, quality_rules, secret_scan
from loadsmith.llm.hashing import WordHasher
from loadsmith.llm.html_blocks import blocks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHAPE = "doc_id long, text string, lang string, _words string, row long"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    words = ["the", "of", "and", "to", "in", "a", "is", *("".join(rng.choice("etaoin") for _ in range(6)) for _ in range(80))]
    texts = [" ".join(rng.choice(words) for _ in range(n)) + "." for n in [60, 90, 200] * 12]
    texts += [" ".join(w + "$$$" for w in texts[0].split()), "the same words " * 40, "a\nb\na\n\n \nA b\na", None, "", "  ", "中文 é'll it's x" * 9]
    return [(i, t, ["en", None, "xx"][i % 3], None, 1) for i, t in enumerate(texts)]


def test_quality_counts(spark, rows):
    got = {r.doc_id: r for r in quality_rules.rate(spark.createDataFrame(rows, SHAPE)).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = list(zip(words, words[1:], words[2:]))
        seen = collections.Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)
    assert not got[36].kept and sum(got[i].kept for i in range(36)) >= 34


def test_keep_good_returns_whole_rows(spark, rows):
    docs = spark.createDataFrame(rows, SHAPE)
    kept = {r.doc_id for r in quality_rules.rate(docs).where("kept").collect()}
    good = quality_rules.keep_good(docs)
    assert good.columns == docs.columns and {r.doc_id for r in good.collect()} == kept
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_good_texts_without_a_supported_language_stay(spark):
    rng = random.Random(8)
    common = quality_rules.COMMON_WORDS | {"it": ["di", "che", "il", "per", "non", "sono", "della", "alla", "nel", "gli"]}
    other = {lang: ["".join(rng.choice("etaoinrs") for _ in range(6)) for _ in range(60)] for lang in common}
    text = lambda lang: " ".join(rng.choice(common[lang] if rng.random() < 0.5 else other[lang]) for _ in range(150)) + "."
    known = [(text(lang), lang) for lang, n in (("en", 60), ("de", 10), ("es", 10), ("fr", 10)) for _ in range(n)]
    unknown = [(text(lang), given) for lang in common for given in (None, "it") for _ in range(3)]
    symbols = [(" ".join(w + "$$$" for w in text("de").split()), None)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(known + unknown + symbols)], "doc_id long, text string, lang string")
    dropped = {r.doc_id for r in quality_rules.rate(docs).where("not kept").collect()}
    assert dropped == {len(known + unknown)}


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def test_encoder_equals_the_tokenizer(name):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))
    known, own, rng = tiktoken.Encoding("x", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), bpe.Encoder(ranks), random.Random(4)
    texts = ["".join(rng.choice(" \n\t'sdlrevmt19٣é!?\" 　中\x1c\r😀<") for _ in range(rng.randrange(50))) for _ in range(3000)]
    texts += ["", "x" * 5000, "<|endoftext|>"]
    ids = list(own.encode(texts))
    assert ids == [np.array(known.encode_ordinary(t), "<u4").tobytes() for t in texts]
    assert [own.decode(x).decode() for x in ids] == texts


def test_packing(spark, rows):
    docs = spark.createDataFrame(rows, SHAPE)
    pieces = packing.pack(docs, packing.default_vocabulary(), length=64).collect()
    encoder = bpe.Encoder(bpe.read_ranks(packing.default_vocabulary()))
    for (i, *_), ids in zip(rows, encoder.encode([r[1] or "" for r in rows])):
        ids, at = ids + bytes(4), 0
        for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids) // 4)
            assert p.ids_crc32 == zlib.crc32(ids[4 * at:4 * (at + p.length)])
            assert p.ids == np.frombuffer(ids[4 * at:4 * (at + p.length)], "<u4").tolist()
            at += p.length
        assert at == len(ids) // 4
    by = collections.defaultdict(list)
    for p in pieces:
        by[p.sequence_id].append((p.offset, p.length))
    for parts in by.values():
        ends = [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64 and ends[-1].bit_count() == 1
    assert packing.pack(docs.limit(0), packing.default_vocabulary()).count() == 0


def test_hilbert_neighbours_touch():
    places = {packing.hilbert_key([x, y, z], 3): (x, y, z) for x in range(8) for y in range(8) for z in range(8)}
    assert sorted(places) == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(places[k], places[k + 1])) == 1 for k in range(511))


@pytest.mark.parametrize("table_mb", [256, 0])
def test_language_model(spark, rows, table_mb):
    docs = spark.createDataFrame(rows, SHAPE)
    got = {r.doc_id: r for r in language_model.score(docs, F.col("doc_id") % 4 != 1, max_table_mb=table_mb).collect()}
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    tokens = {i: [*WORD.findall((t or "").translate(lower)), None] for i, t, *_ in rows}
    counts = collections.Counter(w for i, ws in tokens.items() if i % 4 != 1 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words)
        assert got[i].base_score == pytest.approx(base) and got[i].train_tokens == n and got[i].score < 0
        assert (got[i].n_tokens, got[i].n_known) == (len(words), sum(counts[w] > 0 for w in words))


def test_filter_in_slices_gives_the_same_scores(spark, rows):
    docs = spark.createDataFrame(rows, SHAPE)
    whole, sliced = ({r.doc_id: r for r in language_model.score(docs, F.col("doc_id") % 4 != 1, max_filter_mb=mb).collect()} for mb in (512, 0))
    assert len(whole) == len(rows) and whole.keys() == sliced.keys()
    assert all(sliced[i].score == pytest.approx(whole[i].score) and sliced[i].n_known == whole[i].n_known for i in whole)


def test_quality_model_learns(spark):
    rng = random.Random(5)
    text = lambda good: " ".join(rng.choice(["fine", "well", "the", "of"] if good else ["bad", "the", "of", "xx##"]) for _ in range(20))
    rows = [(i, text(i % 2), i % 2) for i in range(300)]
    known = spark.createDataFrame([*rows[:200], (None, None, None), (999, None, 1)], "id long, text string, label int")
    weights = quality_model.train(known, known)
    scored = quality_model.score(spark.createDataFrame([*rows[200:], (None, None, 0)], "doc_id long, text string, label int"), weights).collect()
    assert len(scored) == 101 and sum(r.predicted == r.doc_id % 2 for r in scored if r.doc_id) >= 98


def test_word_hashes():
    own = WordHasher()
    a, b = own(b"one two  two\n"), own("é two one".encode())
    assert len(a) == 3 and a[1] == a[2] == b[1] and a[0] == b[2] and len({*a, *b}) == 3 and len(own(b" ")) == 0


def test_main_text(spark):
    model = main_text.train()
    rng = random.Random(123)
    pages = [main_text.made_up_page(rng) for _ in range(60)]
    expected = [" ".join(b.text for b, own in zip(blocks(html), labels) if own) for html, labels in pages]
    got = {r.page_id: r for r in main_text.extract(spark.createDataFrame(
        [*((i, html) for i, (html, _) in enumerate(pages)), (60, None), (61, "")], "page_id long, html string"), model).collect()}
    assert sum(got[i].text == t for i, t in enumerate(expected)) >= 57
    assert got[60].text == got[61].text == "" and all(r.n_chars == len(r.text) for r in got.values())


def test_blocks():
    page = '<p>a &amp; <b>b</b>c<br>d<script>if (a<b) "</p>"</script><!-- x --><ul><li>e<li> f\n g</ul><a href="x>y">h</a>'
    assert [b.text for b in blocks(page)] == ["a & bc", "d", "e", "f g", "h"]


def test_secret_scan(spark):
    # Credentials made up for this test.
    key, token = "AKIA" + "QX7Z" * 4, "9f86d081884c7d65" * 2 + "9a2feaa0"
    text = f"the key {key} is, token = \"{token}\" and again {token}, see static/report-data12.html or jo@mail1.example.com"
    docs = spark.createDataFrame([(1, text, "x"), (2, None, None), (3, "", ""), (4, "plain words", "y")], "doc_id long, text string, found string")
    forest = secret_scan.train(secret_scan.made_up_findings(spark))
    found = secret_scan.judge(secret_scan.findings(docs), forest).collect()
    assert all(text[r.start:r.start + len(r.found)] == r.found for r in found)
    assert {r.found for r in found if r.is_secret} >= {key, token} and not any(r.is_secret for r in found if "." in r.found)
    masked = {r.doc_id: r for r in secret_scan.mask_secrets(docs, forest).collect()}
    assert key not in masked[1].text and token not in masked[1].text and masked[1].text.count("[SECRET]") == 3
    assert masked[2].text is None and masked[3].text == "" and masked[4] == (4, "plain words", "y")


def test_short_and_symbol_secrets_are_masked(spark):
    # Credentials made up for this test.
    secret = {"password=Summer2024!": "Summer2024!", "pwd: hunter2": "hunter2", 'db_password = "Xk9#mQ2$vL7!pR4&"': "Xk9#mQ2$vL7!pR4&",
              "postgres://app:s3cr3tPw@db/x": "s3cr3tPw", "token=abcdefQWERTYuiopASDFgh": "abcdefQWERTYuiopASDFgh",
              "my_access_token_1='aB3 dE5$'": "aB3 dE5$", '{"password":"q7Rt!","user":"x"}': "q7Rt!", "Authorization: Bearer abcdefQWERTYuiopASDFgh": "abcdefQWERTYuiopASDFgh"}
    plain = ["the password: required for all", "password=${DB_PASSWORD}", "ssh://git@example.org/x", 'password=""', "a token: the smallest unit"]
    docs = spark.createDataFrame([(i, f"set {t} here") for i, t in enumerate([*secret, *plain])], "doc_id long, text string")
    found = {(r.doc_id, r.found) for r in secret_scan.findings(docs).collect()}
    assert found >= {(i, value) for i, value in enumerate(secret.values())}
    masked = [r.text for r in secret_scan.mask_secrets(docs).orderBy("doc_id").collect()]
    assert masked == [*(f"set {t.replace(value, '[SECRET]')} here" for t, value in secret.items()), *(f"set {t} here" for t in plain)]
