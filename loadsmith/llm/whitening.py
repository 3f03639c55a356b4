"""Whitening of embeddings along exactly known principal components.

Components are rounded down to a grid of integers, so that the scatter matrix of
all distinct vectors is a matrix of integers without any rounding, whatever the
partitioning.  Its characteristic polynomial, roots and eigenvectors follow
from it to the last digit of a double (see ``exact_spectrum``).  The heavy parts
are spread over tasks: sums by partition, the polynomial by primes, vectors by roots.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import exact_spectrum as spectrum
from .common import stored
from .vectors import common_length, on_grid

GRID = 64
LIMIT = 1 << 53
LIMB = 20  # bits of a number whose products stay exact in sums of doubles


@dataclass
class Whitening:
    """A fitted transformation: ``(x - sums / n) @ components.T / sqrt(eigenvalues)`` for vectors x on the grid."""

    n: int
    sums: list[int]
    components: np.ndarray
    scales: np.ndarray
    explained: list[float]
    identity_error: float = 0.0

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exact."""
        largest = self.n * max(1, int(np.abs(x).max(initial=0))) + max(map(abs, self.sums), default=0)
        if largest < 1 << 62:
            return self.n * x - np.array(self.sums, np.int64)
        return self.n * x.astype(object) - np.array(self.sums, object)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return (self.deviations(x) / self.n).astype(float) @ self.components.T / self.scales


def products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` in exact integers."""
    total = np.zeros((x.shape[1],) * 2, object)
    for at in range(0, len(x), 1 << 12):
        part, limbs = x[at:at + (1 << 12)], []
        while np.abs(part).max(initial=0) >= 1 << LIMB:
            limbs.append(part & ((1 << LIMB) - 1))
            part = part >> LIMB
        limbs = [limb.astype(float) for limb in [*limbs, part]]
        for i, a in enumerate(limbs):
            for k, b in enumerate(limbs):
                total += (a.T @ b).astype(np.int64).astype(object) << LIMB * (i + k)
    return total


def summed(rows: DataFrame, kind: str, matrix_of, size: int) -> list:
    """The sum over all batches of the square matrices that ``matrix_of`` makes of a batch, row by row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(matrix_of, batches), np.zeros((size, size), object if kind.startswith("decimal") else float))
        values = pa.array(total.ravel().tolist(), pa.decimal128(38, 0) if kind.startswith("decimal") else pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size, dtype=np.int32)), values], ["cell", "value"])

    cells = rows.mapInArrow(run, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    out = [0] * (size * size)  # as many cells as the matrix has, whatever the number of rows
    for cell in cells:
        out[cell.cell] = cell.value
    return out


def unpacked(batch: pa.RecordBatch, length: int) -> np.ndarray:
    """The integer vectors packed into the batch's column ``x``."""
    rows = [v.as_py() for v in batch.column("x")]
    return np.array([np.frombuffer(v, f"<i{len(v) // length}") for v in rows], np.int64).reshape(len(rows), length)


def distinct_vectors(vectors: DataFrame, vector_col: str, length: int) -> DataFrame:
    """Every distinct vector on the grid once, as column ``x`` of packed integers of the least width."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = on_grid(batch.column(0), length, GRID, LIMIT)[1]
            width = np.select([np.abs(x).max(axis=1, initial=0) < 1 << b for b in (7, 15, 31)], [1, 2, 4], 8)
            yield pa.RecordBatch.from_arrays([pa.array([v.astype(f"<i{w}").tobytes() for v, w in zip(x, width.tolist())], pa.binary())], ["x"])

    return vectors.select(vector_col).mapInArrow(run, "x binary").distinct()


def eigen(spark: SparkSession, matrix: list[list[int]], count: int) -> tuple[list[float], list[float], np.ndarray]:
    """The largest positive eigenvalues of an integer scatter matrix, their shares of the trace, and unit eigenvectors."""
    primes = spectrum.primes_below(1 << 31, spectrum.coefficient_bound(matrix).bit_length() // 30 + 2)
    sent = spark.sparkContext.broadcast(matrix)  # as large as the square of the vectors' length
    tasks = spark.sparkContext.defaultParallelism

    def remainders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [spectrum.polynomial_modulo(np.array([[v % p for v in row] for row in sent.value]), p).tolist()
                     for p in batch.column("id").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(pa.int64()))], ["p", "rest"])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in batch.column("id").to_pylist():
                found = spectrum.null_vectors(sent.value, groups[first], scale)
                yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([found.ravel().tolist()], pa.list_(pa.float64()))], ["at", "v"])

    spread = lambda ids: spark.createDataFrame([(i,) for i in ids], "id long").repartition(min(tasks, len(ids)))
    rests = {r.p: np.array(r.rest) for r in spread(primes).mapInArrow(remainders, "p long, rest array<bigint>").collect()}
    roots, scale = spectrum.largest_roots(spectrum.from_remainders(rests), count)
    roots = [r for r in roots if r > 1 << scale - 64]  # others are zero: a nonzero root of such a matrix isn't that small
    if not roots:
        return [], [], np.zeros((0, len(matrix)))
    groups: dict[int, list[int]] = {}  # roots too close to be told apart by their vectors are solved together
    first = 0
    for k, root in enumerate(roots):
        if k and (roots[k - 1] - root) << 60 > roots[k - 1]:
            first = k
        groups.setdefault(first, []).append(root)
    solved = {r.at: r.v for r in spread(list(groups)).mapInArrow(vectors, "at long, v array<double>").collect()}
    trace = sum(row[i] for i, row in enumerate(matrix)) << scale
    found = np.concatenate([np.reshape(solved[k], (-1, len(matrix))) for k in sorted(groups)])
    return [r / (1 << scale) for r in roots], [r / trace for r in roots], found


def fit(vectors: DataFrame, vector_col: str = "embedding", count: int = 16) -> Whitening:
    """Fit to all distinct vectors of a table."""
    length = common_length(vectors, vector_col)
    if not length:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), [])
    rows = stored(distinct_vectors(vectors, vector_col, length), "distinct_vectors")
    with_one = lambda batch: products(np.insert(unpacked(batch, length), 0, 1, axis=1))
    size = length + 1
    sums = [int(v) for v in summed(rows, "decimal(38,0)", with_one, size)]  # of 1, x and x times x
    n, totals = sums[0], sums[1:size]
    matrix = [[n * sums[size * (i + 1) + k + 1] - totals[i] * totals[k] for k in range(length)] for i in range(length)]
    if n == 0:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), [])
    values, shares, components = eigen(vectors.sparkSession, matrix, count)
    fitted = Whitening(n, totals, components, np.sqrt(np.array(values)) / n, shares)

    def spread(batch: pa.RecordBatch) -> np.ndarray:
        white = fitted(unpacked(batch, length))
        return white.T @ white

    if values:
        covariance = np.reshape(summed(rows, "double", spread, len(values)), (len(values),) * 2) / n
        fitted.identity_error = float(np.abs(covariance - np.eye(len(values))).max())
    return fitted


def whiten(vectors: DataFrame, fitted: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every usable vector on the fitted components.

    One row per vector and component: the id column, ``component`` (from 1, by
    falling eigenvalue), ``n`` (distinct vectors of the fit), ``deviation``
    (squared length of ``n * x - sums``, exact; NULL beyond 38 digits),
    ``whitened``, ``explained`` (share of the variance) and ``identity_error``
    (how far the covariance of the whitened fit is from the identity).

    Vectors that are NULL, hold NULL, NaN or infinite components or differ from
    the usual length give no rows; repeated rows each give theirs.  Components
    without variance are left out, so a table of equal vectors gives no rows,
    like an empty table.
    """
    length, parts = len(fitted.sums), len(fitted.scales)
    sent = vectors.sparkSession.sparkContext.broadcast(vars(fitted))  # as large as the vectors' length times the components

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Whitening(**sent.value)  # sent as plain fields: workers can read them without this package
        for batch in batches:
            rows, x = on_grid(batch.column("vector"), length, GRID, LIMIT)
            apart = model.deviations(x)
            if np.abs(apart).max(initial=0) < 1 << 27 and length < 1 << 8:
                squares = pa.array((apart * apart).sum(axis=1).astype(np.int64)).cast(pa.decimal128(38, 0))
            else:
                wide = apart.astype(object)
                squares = pa.array([v if v < 10 ** 38 else None for v in (wide * wide).sum(axis=1)], pa.decimal128(38, 0))
            at = pa.array(np.repeat(np.arange(len(rows)), parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows)).take(at), pa.array(np.tile(np.arange(1, parts + 1, dtype=np.int32), len(rows))),
                 squares.take(at), pa.array(model(x).ravel()), pa.array(np.tile(np.array(model.explained, float), len(rows)))],
                ["id", "component", "deviation", "whitened", "explained"])

    kind = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    if not parts:
        rows = rows.limit(0)
    return rows.mapInArrow(run, f"id {kind}, component int, deviation decimal(38,0), whitened double, explained double").select(
        F.col("id").alias(id_col), "component", F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(fitted.identity_error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings of a folder on their 16 main components; a ``deviation`` too large for a long is NULL."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    return whiten(vectors, fit(vectors)).withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
