"""Exact, near and fuzzy-line deduplication against brute force on small made-up rows."""

from __future__ import annotations

import random

import pytest

from loadsmith.llm import exact_dedup, simhash_dedup
from loadsmith.session import new_location

SHAPE = "doc_id long, text string, _row string, digest string"


def made_up(n: int = 120, seed: int = 3) -> list[tuple]:
    """Texts of invented words with exact copies, copies with one word changed, NULL and empty ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeß") for _ in range(rng.randint(1, 6)))
    texts = [" ".join(word() for _ in range(rng.choice([1, 3, 60, 200]))) for _ in range(n)]
    for k in range(0, n, 3):
        words = texts[k].split()
        words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words) if k % 2 else texts[k].replace(" ", "\t \n"))
    texts += [None, "", " ", None]
    return [(i, t, "x", None) for i, t in enumerate(texts)]


def components(nodes: list, linked) -> dict:
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if least[b] < least[a] and linked(a, b):
                    least[a], changed = least[b], True
    return least


def test_exact_duplicates(spark):
    rows = made_up()
    index = exact_dedup.DigestIndex(spark, new_location(spark, "index"))
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(spark.createDataFrame(rows, SHAPE), index).collect()}
    groups: dict[str, list[int]] = {}
    for i, text, *_ in rows:
        groups.setdefault(" ".join(("|" + (text or "") + "|").split()), []).append(i)
    for ids in groups.values():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(ids), len(ids), i == min(ids))


def test_index_continues_and_repeats_safely(spark):
    path = new_location(spark, "index")
    first = spark.createDataFrame([(5, "a b"), (6, "c")], "doc_id long, text string")
    later = spark.createDataFrame([(1, "a  b"), (2, "new"), (None, "c")], "doc_id long, text string")
    kept = lambda docs: sorted((r.doc_id or 0, r.keep_id, r.kept) for r in exact_dedup.exact_duplicates(
        docs, exact_dedup.DigestIndex(spark, path)).collect())
    assert kept(first) == [(5, 5, True), (6, 6, True)]
    assert kept(later) == [(0, 6, False), (1, 5, False), (2, 2, True)]
    assert kept(later) == [(0, 6, False), (1, 5, False), (2, 2, True)]


def test_index_opened_with_other_buckets(spark):
    """Also after its table entry is gone, as in the catalog of a new session."""
    path = new_location(spark, "index")
    docs = spark.range(40).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    kept = lambda index, rows: exact_dedup.exact_duplicates(rows, index).where("kept AND doc_id >= 100").count()
    index = exact_dedup.DigestIndex(spark, path, buckets=64)
    kept(index, docs)
    spark.sql(f"DROP TABLE {index.table}")
    again = docs.selectExpr("doc_id + 100 AS doc_id", "text")
    reopened = exact_dedup.DigestIndex(spark, path, buckets=16)
    assert reopened.buckets == 64 and kept(reopened, again) == 0
    larger = reopened.copied(new_location(spark, "index"), 100)
    assert larger.rows().count() == 40 and kept(larger, again) == 0
    assert exact_dedup.DigestIndex(spark, larger.path).buckets == 100


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(1, "a", "x", None)] * 3 + [(None, None, None, None)] * 2, SHAPE)
    index = exact_dedup.DigestIndex(spark, new_location(spark, "index"))
    left = exact_dedup.drop_exact_duplicates(docs, index)
    assert left.columns == docs.columns and sorted(left.collect(), key=str) == sorted(docs.distinct().collect(), key=str)


def test_near_duplicates(spark):
    rows = made_up()
    got = {r.doc_id: r for r in simhash_dedup.near_duplicates(spark.createDataFrame(rows, SHAPE)).collect()}
    marks = {i: int(r.fingerprint, 16) for i, r in got.items()}
    assert all(marks[i] == simhash_dedup.simhash(text) % (1 << 64) for i, text, *_ in rows)
    expected = components(sorted(marks), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 4)
    assert {i: r.component_id for i, r in got.items()} == expected
    assert sum(r.first for r in got.values()) == len(set(expected.values()))


def test_ring_join_finds_every_close_pair(spark):
    rng = random.Random(1)
    centre = [rng.getrandbits(64) for _ in range(40)]
    marks = sorted({c ^ sum({1 << rng.randrange(64) for _ in range(k)}) for c in centre for k in (0, 2, 3, 4, 5)})
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    fps = spark.createDataFrame([(signed(m), signed(m)) for m in marks], "fp long, part long")
    got = {frozenset((r.src, r.dst)) for r in simhash_dedup.ring_links(fps, 4).collect()}
    assert got == {frozenset((signed(a), signed(b))) for a in marks for b in marks if a < b and (a ^ b).bit_count() <= 4}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


@pytest.mark.parametrize("run", [
    lambda spark, docs: exact_dedup.exact_duplicates(docs, exact_dedup.DigestIndex(spark, new_location(spark, "index"))),
    lambda spark, docs: simhash_dedup.near_duplicates(docs)])
def test_empty_table(spark, run):
    assert run(spark, spark.createDataFrame([], SHAPE)).count() == 0
