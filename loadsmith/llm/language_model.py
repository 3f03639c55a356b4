"""Language-model scores from a log-frequency Bloom filter.

Words and word pairs of the training texts are counted over the whole corpus.
A pair's or word's count is rounded to a power of two, and the filter holds one
entry for each power up to it; asking for one power after the other until an
entry is missing gives the count back.  The filter grows with the corpus, so
scores are as exact for a large one.  It is broadcast up to a given size; a
larger one stays in stored slices, which n-grams are sent to.

Counts travel as sorted blocks of hashes, combined within tasks first and then
by slices of the hash space, so frequent words make no large groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, stored
from .hashing import WordHasher, mixed, pairs
from .simhash_dedup import LOWER

END = np.uint64(1)  # stands for the end of a text, and for what comes before its first word
SLICES = 256
PROBES = 3
BITS_PER_ENTRY = 10
TOKENS_AT_ONCE = 4_000_000
BLOCK = "slice int, kind int, keys binary, counts binary"


def tokens(text: str | None, hasher: WordHasher) -> np.ndarray:
    """Hashes of the words of a text, lower-cased (A-Z only), and of its end."""
    return np.append(hasher((text or "").encode("utf-8", "surrogatepass").translate(LOWER)), END)


def with_history(words: np.ndarray) -> np.ndarray:
    """Hashes of every word with the one before it."""
    return pairs(np.concatenate([[END], words[:-1]]), words)


def slice_of(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys) >> np.uint64(56)).astype(np.int32)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts, first)


def blocks(kind: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[tuple]:
    part = slice_of(keys)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(SLICES + 1))
    for s, (a, b) in enumerate(zip(edges, edges[1:])):
        if a < b:
            yield s, kind, keys[order[a:b]].tobytes(), counts[order[a:b]].astype(np.uint64).tobytes()


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    s, kind, keys, counts = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(s, pa.int32()), pa.array(kind, pa.int32()), pa.array(keys, pa.binary()),
                                       pa.array(counts, pa.binary())], ["slice", "kind", "keys", "counts"])


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Counts of all words (``kind`` 1) and word pairs (2) of ``text``, as one block per slice and kind."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = WordHasher(), [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            for kind, parts in ((1, held), (2, [with_history(w) for w in held])):
                keys, counts = np.unique(np.concatenate(parts), return_counts=True)
                yield as_batch(list(blocks(kind, keys, counts)))

        for batch in batches:
            for text in batch.column("text"):
                held.append(tokens(text.as_py(), hasher))
                size += len(held[-1])
                if size >= TOKENS_AT_ONCE:
                    yield from flush()
                    held, size = [], 0
        if held:
            yield from flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in b.to_pylist()]
        keys, counts = (np.concatenate([np.frombuffer(r[c], np.uint64) for r in rows]) for c in ("keys", "counts"))
        keys, counts = summed(keys, counts)
        yield as_batch([(rows[0]["slice"], rows[0]["kind"], keys.tobytes(), counts.tobytes())])

    return texts.select("text").mapInArrow(count, BLOCK).groupBy("slice", "kind").applyInArrow(lambda t: next_table(merge, t), BLOCK)


def next_table(merge, table: pa.Table) -> pa.Table:
    return pa.Table.from_batches(merge(iter(table.to_batches())))


def positions(keys: np.ndarray, level: np.ndarray | int, size: int) -> Iterator[np.ndarray]:
    """Places of an entry (a key and a power of two) in a slice of ``size`` bits."""
    h = mixed(keys + np.uint64(0x51ED270B) * np.asarray(level, np.uint64))
    for k in range(PROBES):
        yield (h + np.uint64(k) * ((h >> np.uint64(33)) | np.uint64(1))) % np.uint64(size)


def levels(counts: np.ndarray) -> np.ndarray:
    """1 for a count of 1, 2 for 2 and 3, 3 for 4 to 7, and so on."""
    return np.floor(np.log2(counts)).astype(np.int64) + 1


class Filter:
    """Counts of n-grams, rounded to powers of two."""

    def __init__(self, size: int, slices: np.ndarray):
        self.size, self.slices = size, slices  # bits of a slice; one row of bytes per slice

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The middle of the range that each count lies in; 0 for n-grams not in the filter."""
        level, left, part = np.zeros(len(keys), np.int64), np.arange(len(keys)), slice_of(keys)
        power = 1
        while len(left):
            there = np.ones(len(left), bool)
            for at in positions(keys[left], power, self.size):
                there &= (self.slices[part[left], (at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            left = left[there]
            level[left] = power
            power += 1
        return np.where(level > 0, (3 * 2.0 ** (level - 1) - 1) / 2, 0.0)


def slice_size(counted: DataFrame) -> int:
    """Bits that each slice of the filter of stored counts needs."""
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column("slice"), pa.array(
                [int(levels(np.frombuffer(c.as_py(), np.uint64)).sum()) for c in b.column("counts")], pa.int64())], ["slice", "n"])

    most = counted.select("slice", "counts").mapInArrow(entries, "slice int, n bigint").groupBy("slice").agg(
        F.sum("n").alias("n")).agg(F.max("n")).first()[0] or 1
    return (most * BITS_PER_ENTRY // 64 + 1) * 64


def filter_slices(counted: DataFrame, size: int) -> DataFrame:
    """The filter of stored counts, one row per slice."""
    def fill(table: pa.Table) -> pa.Table:
        bits = np.zeros(size, bool)
        for keys, counts in zip(table["keys"].to_pylist(), table["counts"].to_pylist()):
            keys, top = np.frombuffer(keys, np.uint64), levels(np.frombuffer(counts, np.uint64))
            power = 1
            while len(keys):
                for at in positions(keys, power, size):
                    bits[at] = True
                power += 1
                keys, top = keys[top >= power], top[top >= power]
        return pa.table({"slice": pa.array([table["slice"][0].as_py()], pa.int32()),
                         "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    return counted.groupBy("slice").applyInArrow(fill, "slice int, bits binary")


def build_filter(counted: DataFrame, size: int) -> np.ndarray:
    """The bytes of all slices of the filter in memory."""
    slices = np.zeros((SLICES, size // 8), np.uint8)
    for row in filter_slices(counted, size).toLocalIterator():
        slices[row.slice] = np.frombuffer(row.bits, np.uint8)
    return slices


def totals(counted: DataFrame) -> tuple[int, int]:
    """Number of training tokens and of distinct ones."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [np.frombuffer(c.as_py(), np.uint64) for c in b.column("counts")]
            yield pa.RecordBatch.from_arrays([pa.array([int(c.sum()) for c in found], pa.int64()), pa.array([len(c) for c in found], pa.int64())], ["n", "v"])

    row = counted.where("kind = 1").select("counts").mapInArrow(add, "n bigint, v bigint").agg(F.sum("n"), F.sum("v")).first()
    return row[0] or 0, row[1] or 0


def word_table(counted: DataFrame, words: int, max_mb: int) -> tuple[np.ndarray, np.ndarray] | None:
    """All words in order with their exact counts, if they fit in ``max_mb``."""
    if words * 16 > max_mb << 20:
        return None
    keys, counts = np.zeros(words, np.uint64), np.zeros(words, np.uint64)
    at = 0
    for row in counted.where("kind = 1").select("keys", "counts").toLocalIterator():
        n = len(row["keys"]) // 8
        keys[at:at + n], counts[at:at + n] = np.frombuffer(row["keys"], np.uint64), np.frombuffer(row["counts"], np.uint64)
        at += n
    order = np.argsort(keys)
    return keys[order], counts[order]


def looked_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Counts of sorted keys; 0 for unknown ones."""
    known, counts = table
    if not len(known):
        return np.zeros(len(keys))
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, counts[at], 0).astype(float)


def joined_base(rows: DataFrame, counted: DataFrame) -> DataFrame:
    """``row``, ``known`` and ``logs`` by a join of every document's distinct words with the counts.

    The way for vocabularies too large to broadcast.
    """
    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for b in batches:
            for row, text in zip(b.column("row").to_pylist(), b.column("text")):
                keys, n = np.unique(tokens(text.as_py(), hasher), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), row, np.int64)), pa.array(keys.view(np.int64)), pa.array(n)], ["row", "key", "n"])

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for keys, counts in zip(b.column("keys"), b.column("counts")):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(x.as_py(), np.int64)) for x in (keys, counts)], ["key", "c"])

    table = counted.where("kind = 1").select("keys", "counts").mapInArrow(entries, "key bigint, c bigint")
    count = F.coalesce("c", F.lit(0))
    return (rows.select("row", "text").mapInArrow(occurrences, "row bigint, key bigint, n bigint").join(table, "key", "left")
            .groupBy("row").agg(F.sum(F.when(count > 0, F.col("n")).otherwise(0)).alias("known"),
                                F.sum(F.col("n") * F.log10(count + 0.5)).alias("logs")))


class Answers:
    """Counts that the filter gave for the n-grams of some texts."""

    def __init__(self, found: list[tuple[bytes, bytes]]):
        keys, counts = (np.concatenate([np.frombuffer(x[k], t) for x in found]) for k, t in ((0, np.uint64), (1, np.float64)))
        order = np.argsort(keys)
        self.table = keys[order], counts[order]

    def counts(self, keys: np.ndarray) -> np.ndarray:
        return looked_up(self.table, keys)


def with_answers(rows: DataFrame, slices: DataFrame, size: int, score_part, shape: str) -> DataFrame:
    """Score stored texts by a filter too large to broadcast.

    The distinct n-grams of every 1000 rows go to the slices they belong to,
    and their counts come back to the texts.  Sorting puts each slice before its
    n-grams and the counts before their texts, so both are read as streams.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            chunks = batch.column("chunk").to_numpy()
            for chunk in np.unique(chunks):
                texts = [tokens(batch.column("text")[int(i)].as_py(), hasher) for i in np.flatnonzero(chunks == chunk)]
                keys = np.unique(np.concatenate([[END], *texts, *map(with_history, texts)]).astype(np.uint64))
                asked = [(s, k) for s, _, k, _ in blocks(0, keys, np.ones(len(keys)))]
                yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in asked], pa.int32()), pa.array([chunk] * len(asked), pa.int64()),
                                                  pa.array([k for _, k in asked], pa.binary())], ["slice", "chunk", "data"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, model = -1, None
        for batch in batches:
            out = []
            for part, chunk, data in zip(*(batch.column(c) for c in ("slice", "chunk", "data"))):
                part, chunk, data = part.as_py(), chunk.as_py(), data.as_py()
                if chunk < 0:
                    at, model = part, Filter(size, np.broadcast_to(np.frombuffer(data, np.uint8), (SLICES, size // 8)))
                else:
                    keys = np.frombuffer(data, np.uint64)
                    out.append((chunk, data, (model.counts(keys) if at == part else np.zeros(len(keys))).tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.binary(), pa.binary()))],
                                                 ["chunk", "keys", "counts"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, at, found, model = WordHasher(), None, [], None
        for batch in batches:
            chunks, is_text = batch.column("chunk").to_numpy(), batch.column("row").is_valid().to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero((chunks[1:] != chunks[:-1]) | (is_text[1:] != is_text[:-1])) + 1), len(chunks)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                if chunks[a] != at:
                    at, found, model = chunks[a], [], None
                part = batch.slice(a, b - a)
                if is_text[a]:
                    model = model or Answers(found)
                    yield score_part(part, model, hasher)
                else:
                    found += zip(part.column("keys").to_pylist(), part.column("counts").to_pylist())

    texts = rows.withColumn("chunk", F.floor(F.col("row") / 1000).cast("long"))
    asked = texts.select("chunk", "text").mapInArrow(ask, "slice int, chunk bigint, data binary")
    sent = slices.select("slice", F.lit(-1).cast("long").alias("chunk"), F.col("bits").alias("data")).unionByName(asked)
    counts = sent.repartition("slice").sortWithinPartitions("slice", "chunk").mapInArrow(answer, "chunk bigint, keys binary, counts binary")
    return (counts.unionByName(texts, allowMissingColumns=True).repartition("chunk")
            .sortWithinPartitions("chunk", F.col("row").asc_nulls_first()).mapInArrow(finish, shape))


def score(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", pair_share: float = 0.4,
          max_filter_mb: int = 512, max_table_mb: int = 256) -> DataFrame:
    """Score every text by a model of the texts for which ``training`` holds.

    One row per input row: the id column, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (from exact word counts with 0.5 added to each) and
    ``score``, the log10 probability by the filter's counts: a word's share
    after the word before it, weighted ``pair_share``, and its share overall.
    NULL counts as empty, which is just an end.  Without training texts every
    token is unknown.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    counted = stored(count_ngrams(docs.where(training).select(F.col(text_col).alias("text"))), "ngram_counts")
    total, distinct = totals(counted)
    table, spark = word_table(counted, distinct, max_table_mb), docs.sparkSession
    size = slice_size(counted)
    fits = size * SLICES <= max_filter_mb << 23
    # Plain arrays: workers can read them without this package.
    sent = spark.sparkContext.broadcast((build_filter(counted, size) if fits else None, table))
    whole = max(total + 0.5 * (distinct + 1), 1.0)

    def score_part(part: pa.RecordBatch, model: Filter | Answers, hasher: WordHasher) -> pa.RecordBatch:
        exact = sent.value[1]
        texts = [tokens(t.as_py(), hasher) for t in part.column("text")]
        starts = np.cumsum([0, *map(len, texts)])[:-1]
        distinct_words, place = np.unique(np.concatenate(texts), return_inverse=True)
        rough = model.counts(distinct_words)[place]
        before = np.concatenate([[0.0], rough[:-1]])
        before[starts] = model.counts(np.array([END]))[0]
        both = model.counts(np.concatenate([with_history(t) for t in texts]))
        share = np.minimum(both / np.maximum(before, 1), 1) * pair_share + (1 - pair_share) * np.minimum((rough + 0.5) / whole, 1)
        columns = [np.diff(np.append(starts, len(place))), np.add.reduceat(np.log10(share), starts)]
        if exact is not None:
            c = looked_up(exact, distinct_words)[place]
            columns += [np.add.reduceat((c > 0).astype(np.int64), starts), np.add.reduceat(np.log10(c + 0.5), starts)]
        return pa.RecordBatch.from_arrays([part.column("row"), part.column("id"), *map(pa.array, columns)],
                                          ["row", "id", "n_tokens", "score", "known", "logs"][:2 + len(columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, model = WordHasher(), Filter(size, sent.value[0])
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                yield score_part(batch.slice(first, 1000), model, hasher)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shape = f"row bigint, id {kind}, n_tokens bigint, score double"
    if table is not None:
        shape += ", known bigint, logs double"
    if table is None or not fits:
        rows = stored(rows, "scored_texts")
    scored = rows.mapInArrow(run, shape) if fits else with_answers(
        rows, stored(filter_slices(counted, size), "filter_slices"), size, score_part, shape)
    if table is None:
        scored = scored.join(joined_base(rows, counted), "row")
    return scored.select(F.col("id").alias(id_col), "n_tokens", F.col("known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                         (F.col("logs") - F.col("n_tokens") * float(np.log10(whole))).alias("base_score"), "score")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents of a folder by a model of four fifths of them."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return score(documents(spark, folder), part != 1).select(
        "doc_id", (part == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
