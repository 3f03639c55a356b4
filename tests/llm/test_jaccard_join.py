"""The Jaccard join against comparing all pairs of small made-up documents."""

from __future__ import annotations

import random

import pytest

from loadsmith.llm import jaccard_join

from .test_dedup import components

SHAPE = "doc_id long, text string, n string, digest string, set string"


def made_up(seed: int) -> list[tuple]:
    """Invented texts with chains of edited copies, a passage many share, short, empty and NULL texts, repeated rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefß") for _ in range(rng.randint(1, 5)))
    text = lambda n: [word() for _ in range(n)]
    passage, texts = text(40), []
    for _ in range(25):
        words = text(rng.choice([4, 8, 30, 60, 200]))
        for _ in range(rng.choice([1, 2, 12])):  # every copy of the last one, so that the ends of a chain aren't similar
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(rng.choice([1, 1, 2])):
                at = rng.randrange(len(words))
                words[at:at + 1] = rng.choice([[word()], [], [words[at], word()]])
            words = words or text(1)
        texts.append(" ".join(passage + text(rng.choice([2, 8, 10, 12]))))
    texts += [None, "", " \t", "one two", "ONE\ntwo", "two one", texts[0].upper(), " ".join(["again"] * 500)]
    rng.shuffle(texts)
    rows = [(i, t, "x", None, None) for i, t in enumerate(texts)]
    return rows + rows[:3]


def gram_set(text: str | None) -> frozenset:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.mark.parametrize("seed", [1, 2])
def test_links_equal_brute_force(spark, seed):
    rows = made_up(seed)
    sets = {r[0]: gram_set(r[1]) for r in rows}
    linked = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    least = components(list(sets), linked)
    got = jaccard_join.similar_sets(spark.createDataFrame(rows, SHAPE).repartition(4)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == sorted((r[0], len(sets[r[0]]), least[r[0]]) for r in rows)


def test_members_are_compared_when_their_heads_are_not_similar(spark):
    base = [f"w{i}" for i in range(104)]  # made-up words
    rows = [(i, " ".join(base[:104 - i] + [f"x{i}_{k}" for k in range(i)]), "", "", "") for i in range(0, 60, 2)]
    got = jaccard_join.similar_sets(spark.createDataFrame(rows, SHAPE)).collect()
    sets = {r[0]: gram_set(r[1]) for r in rows}
    least = components(list(sets), lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    assert {r.doc_id: r.component_id for r in got} == least


def test_dense_groups_need_few_comparisons(spark, monkeypatch):
    rng = random.Random(5)
    rows = []
    for i in range(150):  # made-up words, with four of them replaced: about the least similarity that links two texts
        words = [f"w{k}" for k in range(320)]
        for at in rng.sample(range(320), 4):
            words[at] = f"x{i}_{at}"
        rows.append((i, " ".join(words), "", "", ""))
    counts, compared = [], jaccard_join.compared
    monkeypatch.setattr(jaccard_join, "compared", lambda pairs, *rest: counts.append(pairs.count()) or compared(pairs, *rest))
    got = jaccard_join.similar_sets(spark.createDataFrame(rows, SHAPE)).collect()
    sets = {r[0]: gram_set(r[1]) for r in rows}
    least = components(list(sets), lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    assert {r.doc_id: r.component_id for r in got} == least
    assert sum(counts) <= 12 * len(rows), counts


def test_no_ids_and_no_rows(spark):
    assert jaccard_join.similar_sets(spark.createDataFrame([], SHAPE)).collect() == []
    rows = [(None, "a b", "", "", ""), (None, "a  b", "", "", ""), (4, "A b", "", "", ""), (None, "c", "", "", "")]
    got = jaccard_join.similar_sets(spark.createDataFrame(rows, SHAPE)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 4), (0, 4), (4, 4)]
