"""Whitening and codes of embeddings against direct computation on small made-up vectors."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from loadsmith.llm import exact_spectrum, vector_codes, whitening

SHAPE = "vec_id long, embedding array<float>, label int, n string, code string"


def made_up(n: int = 150, length: int = 12, seed: int = 5) -> list[tuple]:
    """Vectors with repeated rows, one repeated dimension, NULL and odd components, and another length."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        v = [float(np.float32(rng.gauss(0, 0.1 + 0.05 * k))) for k in range(length)]
        v[3] = v[2]
        rows.append((i, v, rng.choice([None, 1, 2]), "x", "y"))
    rows += [(i, rows[7][1], 3, "x", "y") for i in range(n, n + 40)]
    odd = [None, [], [None] * length, [float("nan")] + [0.0] * (length - 1), [float("inf")] + [0.0] * (length - 1), [0.5] * 3]
    return rows + [(n + 100 + i, v, None, None, None) for i, v in enumerate(odd)] + rows[:2]


def usable(rows: list[tuple], length: int = 12) -> list[tuple]:
    return [r for r in rows if r[1] and len(r[1]) == length and all(v is not None and math.isfinite(v) for v in r[1])]


def test_whitening(spark):
    rows = made_up()
    vectors = spark.createDataFrame(rows, SHAPE).repartition(5)
    got = whitening.whiten(vectors, whitening.fit(vectors)).collect()
    x = {r[0]: [math.floor(64 * v) + 1000000 for v in r[1]] for r in usable(rows)}
    once = np.array(sorted(set(map(tuple, x.values()))), object)
    n, sums = len(once), once.sum(axis=0)
    centred = (once * n - sums).astype(float) / n
    values, vectors_ = np.linalg.eigh(centred.T @ centred / n)
    values, vectors_ = values[::-1], vectors_[:, ::-1]
    parts = 11  # one dimension is repeated
    assert len(got) == len(usable(rows)) * parts
    for r in got:
        apart = np.array(x[r.vec_id], object) * n - sums
        assert (r.n, int(r.deviation)) == (n, int((apart * apart).sum()))
        expected = (apart.astype(float) / n) @ vectors_[:, r.component - 1] / math.sqrt(values[r.component - 1])
        assert abs(abs(r.whitened) - abs(expected)) < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    signs = defaultdict(set)
    for r in got:
        expected = (np.array(x[r.vec_id], float) - sums.astype(float) / n) @ vectors_[:, r.component - 1]
        if abs(expected) > 1e-6:
            signs[r.component].add(expected * r.whitened > 0)
    assert all(len(s) == 1 for s in signs.values())


def test_whitening_without_variance(spark):
    for rows in ([], [(1, [0.5, 0.5], 1, "", ""), (2, [0.5, 0.5], 1, "", "")], [(1, None, 1, "", "")]):
        vectors = spark.createDataFrame(rows, SHAPE)
        assert whitening.whiten(vectors, whitening.fit(vectors)).collect() == []


def test_whitening_of_huge_numbers(spark):
    rows = [(i, [v, 1.0], 1, "", "") for i, v in enumerate([3e30, -3e30, 1e9, 2e9, 5.0])]
    vectors = spark.createDataFrame(rows, SHAPE)
    got = whitening.whiten(vectors, whitening.fit(vectors)).collect()
    assert len(got) == 5 and all(math.isfinite(r.whitened) for r in got)


def test_exact_polynomial_and_repeated_roots():
    matrix = [[2, 1, 1], [1, 2, 1], [1, 1, 2]]  # roots 4, 1 and 1
    primes = exact_spectrum.primes_below(1 << 31, 3)
    assert all(pow(3, p - 1, p) == 1 for p in primes)
    coefficients = exact_spectrum.from_remainders({p: exact_spectrum.polynomial_modulo(np.array(matrix), p) for p in primes})
    assert coefficients == [-4, 9, -6, 1]
    roots, scale = exact_spectrum.largest_roots(coefficients, 3)
    assert [float(Fraction(r, 1 << scale)) for r in roots] == [4.0, 1.0, 1.0]
    vectors = exact_spectrum.null_vectors(matrix, roots, scale)
    assert np.allclose(vectors @ vectors.T, np.eye(3), atol=1e-15)
    assert np.allclose(np.array(matrix) @ vectors.T, vectors.T * [4, 1, 1], atol=1e-14)


def plain_codes(rows: list[tuple], parts: int, size: int, rounds: int = 2):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted(((r[0], [math.floor(256 * v) for v in r[1]]) for r in usable(rows)), key=lambda r: r)
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, v in kept[:size]] for p in range(parts)]
    nearest = lambda v, book: min((sum((a - b) ** 2 for a, b in zip(v, e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = defaultdict(list)
            for _, v in kept:
                groups[nearest(cut(v, p), book)[1]].append(cut(v, p))
            for k, members in groups.items():
                book[k] = [sum(c) // len(members) for c in zip(*members)]
    found = [(i, [nearest(cut(v, p), books[p]) for p in range(parts)]) for i, v in kept]
    text = ",".join(str(c) for book in books for entry in book for c in entry)
    return sorted((i, "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found), hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("size", [1, 20, 64])
def test_codes(spark, size):
    rows = made_up()
    vectors = spark.createDataFrame(rows, SHAPE).repartition(5)
    books = vector_codes.fit(vectors, parts=4, entries=size)
    coded = vector_codes.encode(vectors, books)
    assert coded.columns == ["vec_id", "label", "n", "code", "error"]
    expected, digest = plain_codes(rows, 4, size)
    assert sorted((r.vec_id, r.code, r.error) for r in coded.collect()) == expected
    assert books.digest() == digest


def test_codes_of_nothing_and_of_huge_numbers(spark):
    for rows in ([], [(1, None, 1, "", "")]):
        vectors = spark.createDataFrame(rows, SHAPE)
        assert vector_codes.encode(vectors, vector_codes.fit(vectors)).collect() == []
    vectors = spark.createDataFrame([(1, [3e38] * 5, 1, "", ""), (2, [-3e38] * 5, 1, "", "")], SHAPE)
    assert [r.error for r in vector_codes.encode(vectors, vector_codes.fit(vectors, entries=1)).collect()][0] > 0
