"""Compression of embeddings to one short code per part of the vector.

Each part position has a codebook of typical parts, refined in a few rounds of
assigning every part to its nearest entry and averaging.  Nearest entries are
found by Orchard's search: every entry keeps the others sorted by distance from
it.  A search walks the list of the best entry so far, jumps to the list of any
better one, passes over entries seen before, and stops when the next entry is
more than twice as far from the best one as the part itself is.  Everything is
counted in integers, so results don't depend on partitioning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import stored
from .vectors import common_length, on_grid

GRID = 256


@dataclass
class Codebooks:
    """Entries as an array of (part, entry, position), for vectors of ``length`` components."""

    entries: np.ndarray
    length: int

    @property
    def limit(self) -> int:
        """Integers up to this one keep the squared distances of whole vectors within 63 bits."""
        return isqrt((1 << 63) // max(1, self.entries.shape[0] * self.entries.shape[2])) // 2 - 1

    def cut(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of usable vectors and their parts as (row, part, position)."""
        rows, x = on_grid(column, self.length, GRID, self.limit)
        parts, _, width = self.entries.shape
        return rows, np.pad(x, ((0, 0), (0, parts * width - self.length))).reshape(len(rows), parts, width)

    def digest(self) -> str:
        """SHA-256 of all integers by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


class Orchard:
    """Nearest entries for parts of every position at once."""

    def __init__(self, books: Codebooks):
        parts, size, width = books.entries.shape
        apart = books.entries[:, :, None] - books.entries[:, None]
        apart = (apart * apart).sum(axis=3)
        order = np.argsort(apart, axis=2, kind="stable")
        # One list after another for all positions, so that a search needs a single number per place.
        self.size, self.flat = size, books.entries.reshape(parts * size, width)
        self.lists = (order + np.arange(parts)[:, None, None] * size).ravel()
        # Twice as far is four times the square: the least squared distance from which a search goes on to this place.
        self.reach = (np.take_along_axis(apart, order, axis=2).ravel() + 3) // 4

    def __call__(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry (the lower one on ties) and its squared distance, for (row, part, position)."""
        rows, parts, width = x.shape
        points = x.reshape(rows * parts, width)
        best = np.tile(np.arange(parts) * self.size, rows)
        distance = self._apart(points, best)
        seen = np.zeros((rows * parts, self.size), bool)
        open_, place = np.arange(rows * parts), np.zeros(rows * parts, np.int64)
        while len(open_):
            at = best[open_] * self.size + place
            going = self.reach[at] <= distance[open_]
            open_, place, at = open_[going], place[going] + 1, at[going]
            entry = self.lists[at]
            new = np.flatnonzero(~seen[open_, entry % self.size])
            who, entry = open_[new], entry[new]
            seen[who, entry % self.size] = True
            found = self._apart(points[who], entry)
            better = (found < distance[who]) | ((found == distance[who]) & (entry < best[who]))
            best[who[better]], distance[who[better]] = entry[better], found[better]
            place[new[better]] = 0
            left = place < self.size
            open_, place = open_[left], place[left]
        return (best % self.size).reshape(rows, parts), distance.reshape(rows, parts)

    def _apart(self, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
        apart = points - self.flat[entries]
        return np.einsum("ij,ij->i", apart, apart)


def first_codebooks(vectors: DataFrame, id_col: str, vector_col: str, parts: int, entries: int) -> Codebooks:
    """The parts of the usable vectors with the smallest ids."""
    length = common_length(vectors, vector_col)
    width = -(-length // parts)
    value = F.col(vector_col)
    whole = (F.size(value) == length) & F.forall(value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(whole).orderBy(F.col(id_col).asc_nulls_last(), value).limit(entries).select(value.alias("v")).collect()
    books = Codebooks(np.zeros((parts, len(rows), width), np.int64), length)
    if rows:
        books.entries = books.cut(pa.array([r.v for r in rows], pa.list_(pa.float64())))[1].transpose(1, 0, 2)
    return books


def refined(vectors: DataFrame, vector_col: str, books: Codebooks) -> Codebooks:
    """Codebooks whose entries are the means, rounded down, of the parts nearest to them; unused entries stay."""
    sent = vectors.sparkSession.sparkContext.broadcast(vars(books))  # as many entries as the codebooks have
    parts, size, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Codebooks(**sent.value)  # sent as plain fields: workers can read them without this package
        search = Orchard(own)
        sums = np.zeros((parts * size, width + 1), object)
        for batch in batches:
            x = own.cut(batch.column(0))[1]
            slot = (search(x)[0] + np.arange(parts) * size).ravel()
            order = np.argsort(slot, kind="stable")
            used, starts = np.unique(slot[order], return_index=True)
            if len(used):
                counted = np.insert(x.reshape(-1, width), 0, 1, axis=1)[order]
                sums[used] += np.add.reduceat(counted, starts, axis=0)
        cells = np.flatnonzero(sums.ravel() != 0)
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(sums.ravel()[cells].tolist(), pa.decimal128(38, 0))],
                                         ["cell", "value"])

    cells = (vectors.select(vector_col).mapInArrow(run, "cell int, value decimal(38,0)")
             .groupBy("cell").agg(F.sum("value").alias("value")).collect())  # one row per number of the codebooks at most
    sums = np.zeros(parts * size * (width + 1), object)
    for cell in cells:
        sums[cell.cell] = int(cell.value)
    sums = sums.reshape(parts, size, width + 1)
    counts = sums[:, :, :1]
    means = np.where(counts == 0, books.entries, sums[:, :, 1:] // np.where(counts == 0, 1, counts))
    return Codebooks(means.astype(np.int64), books.length)


def fit(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 16, entries: int = 64,
        rounds: int = 2) -> Codebooks:
    """Codebooks for a table of vectors."""
    books = first_codebooks(vectors, id_col, vector_col, parts, entries)
    for _ in range(rounds if books.entries.size else 0):
        books = refined(vectors, vector_col, books)
    return books


def encode(vectors: DataFrame, books: Codebooks, vector_col: str = "embedding") -> DataFrame:
    """All columns but the vector, with ``code`` (two hex digits per part) and ``error`` (squared distance to the entries).

    Vectors that are NULL, hold NULL, NaN or infinite components or differ from
    the usual length are left out; repeated rows are coded each.  If the length
    isn't a multiple of the number of parts, zeros fill the last one.  Components
    too large for exact distances (at 64 components, over 740,000 or so) count as
    that limit.  An empty table gives no rows.  The new columns replace columns of their names.
    """
    sent = vectors.sparkSession.sparkContext.broadcast(vars(books))  # as many entries as the codebooks have
    others = [c for c in vectors.columns if c.lower() not in {vector_col.lower(), "code", "error"}]
    names = [f"c{k}" for k in range(len(others))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Codebooks(**sent.value)
        search = Orchard(own) if own.entries.size else None
        for batch in batches:
            rows, x = own.cut(batch.column("vector")) if search else (np.zeros(0, np.int64), None)
            nearest, distance = search(x) if len(rows) else (np.zeros((0, 1), np.int64), np.zeros((0, 1), np.int64))
            kept = [batch.column(c).take(pa.array(rows)) for c in names]
            codes = pa.array([row.tobytes().hex() for row in nearest.astype(np.uint8)], pa.string())
            yield pa.RecordBatch.from_arrays([*kept, codes, pa.array(distance.sum(axis=1))], [*names, "code", "error"])

    shape = ", ".join(f"{n} {vectors.schema[c].dataType.simpleString()}" for n, c in zip(names, others))
    coded = (vectors.select(*[F.col(c).alias(n) for n, c in zip(names, others)], F.col(vector_col).alias("vector"))
             .mapInArrow(run, ", ".join(filter(None, [shape, "code string, error bigint"]))))
    return coded.select(*[F.col(n).alias(c) for n, c in zip(names, others)], "code", "error")


def coded_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings of a folder, with the total error among the vectors of each label."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding", "label")
    books = fit(vectors)
    coded = stored(encode(vectors, books), "vector_codes")
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
