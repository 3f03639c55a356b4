"""Packing of documents into training sequences along a space-filling curve.

Every document becomes a hashed vector of its tokens, projected to three
dimensions and placed on a Hilbert curve.  Documents are range-sorted by their
place on the curve, so neighbours have similar words, and their tokens are cut
into sequences one after the other.  What is left at the end of a partition is
cut into sequences whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .bpe import read_ranks
from .common import documents, stored

END_ID = 0
DIMENSIONS, LEVELS = 3, 16
SLOTS = 4096
CACHED_WORDS = 500_000
# How the vocabulary splits texts before it merges bytes.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_STARTS = re.compile(r" (?=\S)")


class WordEncoder(dict):
    """Encodes texts word by word and remembers the ids of each word, as 16-bit numbers.

    A space before a word always starts a new token, so the words of a text can
    be encoded apart: keys are words without that space.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.merge = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = array("H", self.merge(" " + word)).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        first, *words = WORD_STARTS.split(text)
        return array("H", self.merge(first)).tobytes() + b"".join(map(self.__getitem__, words))


def hilbert_key(point: list[int], bits: int = LEVELS) -> int:
    """Place of a grid point on the Hilbert curve: points next to each other there are close in space."""
    x, top = list(point), 1 << (bits - 1)
    q = top
    while q > 1:  # undo the rotations and reflections of each level
        low = q - 1
        for i in range(len(x)):
            if x[i] & q:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[i]) & low
                x[0] ^= swap
                x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn, q = 0, top
    while q > 1:
        if x[-1] & q:
            turn ^= q - 1
        q >>= 1
    key = 0
    for bit in range(bits - 1, -1, -1):
        for value in x:
            key = key << 1 | (value ^ turn) >> bit & 1
    return key


def curve_place(ids: np.ndarray, projection: np.ndarray) -> int:
    """Hilbert key of a document's hashed token vector."""
    counts = np.bincount(ids % SLOTS, minlength=SLOTS).astype(float)
    point = counts @ projection / max(1.0, float(np.sqrt(counts @ counts)))
    return hilbert_key(np.minimum((np.tanh(point / 2) + 1) / 2 * (1 << LEVELS), (1 << LEVELS) - 1).astype(int).tolist())


class Packer:
    """Cuts the documents of one partition into sequences and yields their pieces."""

    def __init__(self, first_sequence: int, length: int):
        self.sequence, self.length = first_sequence, length
        self.open: list[tuple] = []  # pieces of the sequence being filled: doc_id, start, ids, doc_tokens
        self.fill = 0

    def add(self, doc_id, ids: np.ndarray) -> Iterator[tuple]:
        at = 0
        while at < len(ids):
            part = ids[at:at + self.length - self.fill]
            self.open.append((doc_id, at, part, len(ids)))
            self.fill += len(part)
            at += len(part)
            if self.fill == self.length:
                yield from self.close(self.length)

    def close(self, length: int) -> Iterator[tuple]:
        """Give out one sequence of ``length`` ids from the open pieces."""
        offset = 0
        while offset < length:
            doc_id, start, ids, total = self.open.pop(0)
            take = min(len(ids), length - offset)
            if take < len(ids):
                self.open.insert(0, (doc_id, start + take, ids[take:], total))
            yield doc_id, start, ids[:take], total, self.sequence, offset
            offset += take
        self.fill -= length
        self.sequence += 1

    def finish(self) -> Iterator[tuple]:
        while self.fill:
            yield from self.close(1 << (self.fill.bit_length() - 1))


def pack(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
         length: int = 1024, digests_only: bool = False) -> DataFrame:
    """Pack all documents into sequences of ``length`` ids or, at the end of a partition, a power of two.

    A document is its token ids and an end id, so an empty or NULL text is one
    id.  One row per piece: the id column, ``start`` (the document's ids before
    the piece), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and the
    token ``ids`` themselves, which ``digests_only`` leaves out.  Every id lies
    in exactly one piece; rows that repeat a document are packed each.  An empty
    table gives no rows.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(vocabulary))
    kind = docs.schema[id_col].dataType.simpleString()
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(ranks.value)
        projection = np.random.default_rng(7).choice([-1.0, 1.0], (SLOTS, DIMENSIONS))
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                ids = [encoder.encode(t or "") + b"\0\0" for t in part.column("text").to_pylist()]  # the end id last
                places = [curve_place(np.frombuffer(x, "<u2"), projection) for x in ids]
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("id"), pa.array(places, pa.int64()),
                                                  pa.array(ids, pa.binary())], ["row", "id", "place", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 36, length)

        def batch_of(pieces: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
            doc_ids, starts, ids, *places = zip(*pieces)
            sizes, whole = [len(x) for x in ids], np.concatenate(ids).astype("<i4")
            ends = np.cumsum([0, *sizes])
            digests = [zlib.crc32(whole[a:b]) for a, b in zip(ends, ends[1:])]
            columns = [pa.array(doc_ids, id_type), *(pa.array(c, pa.int64()) for c in (starts, sizes, digests, *places))]
            if not digests_only:
                columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(whole)))
            return pa.RecordBatch.from_arrays(columns, names[:len(columns)])

        id_type = None
        for batch in batches:
            id_type = batch.schema.field("id").type
            pieces = [p for doc_id, ids in zip(batch.column("id").to_pylist(), batch.column("ids"))
                      for p in packer.add(doc_id, np.frombuffer(ids.as_buffer(), "<u2"))]
            if pieces:
                yield batch_of(pieces, id_type)
        if rest := list(packer.finish()):
            yield batch_of(rest, id_type)

    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    tokens = stored(source.mapInArrow(tokenise, f"row bigint, id {kind}, place bigint, ids binary"), "document_tokens")
    # The row number splits equal places, so copies of one text can't fill a partition.
    ordered = tokens.repartitionByRange("place", "row").sortWithinPartitions("place", "row").select("id", "ids")
    shape = f"id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint" + ("" if digests_only else ", ids array<int>")
    return ordered.mapInArrow(cut, shape).withColumnRenamed("id", id_col)


def pack_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Places and digests of all documents of a folder in sequences of at most 1024 ids."""
    return pack(documents(spark, folder), vocabulary or default_vocabulary(), digests_only=True)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
