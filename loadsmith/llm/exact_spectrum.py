"""Eigenvalues and eigenvectors of integer covariance matrices, from the exact characteristic polynomial.

The polynomial is found modulo many primes, by reduction to Hessenberg form,
and put together by Chinese remaindering.  All roots of a symmetric matrix are
real, so the number of roots above a point is exactly the number of sign
changes among the coefficients of the polynomial shifted there: halving
intervals with that count isolates every root, repeated ones included.  An
eigenvector spans the null space of the matrix less its root; inverse iteration
with many more digits than a double finds it.
"""

from __future__ import annotations

from math import comb, isqrt

import numpy as np

EXTRA_BITS = 160  # precision of roots and vectors beyond the size of the matrix


def primes_below(limit: int, count: int) -> list[int]:
    """The ``count`` largest primes under ``limit`` (at most 2**31)."""
    small = np.flatnonzero(np.bincount(np.concatenate([np.arange(k * k, isqrt(limit) + 1, k) for k in range(2, isqrt(isqrt(limit)) + 1)]),
                                       minlength=isqrt(limit) + 1) == 0)[2:]
    found: list[int] = []
    while len(found) < count and limit > 1 << 20:
        low = limit - (1 << 14)
        free = np.ones(1 << 14, bool)
        for p in small.tolist():
            free[-low % p::p] = False
        found += (np.flatnonzero(free)[::-1] + low).tolist()
        limit = low
    return found[:count]


def coefficient_bound(matrix: list[list[int]]) -> int:
    """No coefficient of the characteristic polynomial of a positive semidefinite matrix is larger."""
    n, trace = len(matrix), sum(row[i] for i, row in enumerate(matrix))
    return max(comb(n, k) * (trace // n + 1) ** k for k in range(n + 1))


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo a prime under 2**31, the constant first."""
    h, n = matrix.astype(np.int64) % p, len(matrix)
    for k in range(n - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        if pivot != k + 1:
            h[[k + 1, pivot]] = h[[pivot, k + 1]]
            h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % p).sum(axis=1)) % p
    minors = np.zeros((n + 1, n + 1), np.int64)  # row k: the polynomial of the leading k rows and columns
    minors[0, 0] = 1
    chain = np.zeros(0, np.int64)  # products of the entries under the diagonal, down to row k
    for k in range(n):
        chain = np.append(chain * h[k, k - 1] % p if k else chain, 1)
        minors[k + 1, 1:] = minors[k, :-1]
        minors[k + 1] = (minors[k + 1] - (minors[:k + 1] * (chain * h[:k + 1, k] % p)[:, None] % p).sum(axis=0)) % p
    return minors[n]


def from_remainders(remainders: dict[int, np.ndarray]) -> list[int]:
    """Integers, signed, from their remainders by several primes."""
    product = 1
    for p in remainders:
        product *= p
    size = len(next(iter(remainders.values())))
    sums = [0] * size
    for p, values in remainders.items():
        rest = product // p
        share = rest * pow(rest, -1, p)
        sums = [s + share * int(v) for s, v in zip(sums, values)]
    return [s % product - product if 2 * (s % product) > product else s % product for s in sums]


def roots_above(coefficients: list[int], point: int, scale: int) -> int:
    """How many roots lie above ``point / 2**scale``, for a polynomial with real roots only."""
    n = len(coefficients) - 1
    shifted = [c << scale * (n - k) for k, c in enumerate(coefficients)]  # roots multiplied by 2**scale
    for i in range(n):
        for k in range(n - 1, i - 1, -1):
            shifted[k] += point * shifted[k + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], count: int) -> tuple[list[int], int]:
    """The ``count`` largest roots, falling and with repeats, as integers over ``2**scale``.

    Every root is correct to ``EXTRA_BITS`` binary places more than the largest root has digits.
    """
    n = len(coefficients) - 1
    top = -coefficients[n - 1] + 1  # all roots lie between 0 and their sum
    scale = EXTRA_BITS
    sign_at = lambda point: _horner(coefficients, point, scale) > 0
    roots: list[int] = []
    intervals = [(-1 << scale, top << scale, min(n, n), 0)]  # above low: ``inside + higher`` roots, above high: ``higher``
    while intervals:
        low, high, inside, higher = intervals.pop()
        if inside == 0 or higher >= count:
            continue
        if high - low <= 1:
            roots += [high] * inside
        elif inside == 1:  # one simple root: its sign is enough
            above = sign_at(high)
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (low, middle) if sign_at(middle) == above else (middle, high)
            roots.append(high)
        else:
            middle = (low + high) // 2
            above = roots_above(coefficients, middle, scale) - higher
            intervals += [(low, middle, inside - above, higher + above), (middle, high, above, higher)]
    return sorted(roots, reverse=True)[:count], scale


def _horner(coefficients: list[int], point: int, scale: int) -> int:
    """The polynomial at ``point / 2**scale``, times a power of two."""
    value = 0
    for k, c in enumerate(reversed(coefficients)):
        value = value * point + (c << scale * k)
    return value


def null_vectors(matrix: list[list[int]], roots: list[int], scale: int) -> np.ndarray:
    """Unit eigenvectors (rows) for falling ``roots`` of a symmetric matrix, as doubles."""
    n = len(matrix)
    bits = EXTRA_BITS + max(1, max(abs(v) for row in matrix for v in row)).bit_length()
    one = 1 << bits
    found: list[np.ndarray] = []

    def unit(v: np.ndarray) -> np.ndarray:
        v = v * one // max(1, max(abs(v)))  # keep the digits of very small vectors
        return v * one // isqrt(int((v * v).sum()))

    for k, root in enumerate(roots):
        solve = _solver(np.array(matrix, object) * one, (root << bits) >> scale, bits)
        v = unit(np.array([((i + 1) * 7919 + k * 104729) % 1009 - 504 for i in range(n)], object) * one)
        for _ in range(3):
            for other in found:  # for repeated roots; other vectors are at right angles anyway
                v = v - other * (int((v * other).sum()) >> bits) // one
            v = unit(solve(v))
        for other in found:
            v = v - other * (int((v * other).sum()) >> bits) // one
        found.append(unit(v))
    return np.array([[int(x) / one for x in v] for v in found]).reshape(len(roots), n)


def _solver(matrix: np.ndarray, root: int, bits: int):
    """Solve (matrix - root) x = v by elimination with row exchanges, in fixed-point numbers."""
    n, one = len(matrix), 1 << bits
    a = matrix.copy()
    a[np.arange(n), np.arange(n)] -= root
    steps = []
    for k in range(n):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        if a[k, k] == 0:
            a[k, k] = 1  # the smallest number: a singular matrix stays solvable, in the direction of its null space
        factors = a[k + 1:, k] * one // a[k, k]
        a[k + 1:, k:] -= factors[:, None] * a[k, k:] // one
        steps.append((pivot, factors))

    def solve(v: np.ndarray) -> np.ndarray:
        x = v.copy()
        for k, (pivot, factors) in enumerate(steps):
            x[k], x[pivot] = x[pivot], x[k]
            x[k + 1:] -= factors * x[k] // one
        for k in range(n - 1, -1, -1):
            x[k] = (x[k] * one - int((a[k, k + 1:] * x[k + 1:]).sum())) // a[k, k]
        return x

    return solve
