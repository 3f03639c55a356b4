"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

Texts are cut into pieces without a regular expression.  Every code point gets
a symbol from its Unicode class and its neighbours; a small automaton reads
the symbols and says where pieces start.  The automaton's steps are functions
on its states, and composing functions is associative, so a text is cut into
rows that are composed side by side, combined by a prefix scan and then
replayed together.  Each distinct piece is merged into tokens once and cached.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents

LETTER, NUMBER, OTHER, SHORT, LONG, SPACE_RUN, SPACE, BREAK, END = range(9)
# States: nothing open, open run of letters, numbers, others or white space, a
# space that belongs to the next run, two or one letters of a contraction to come.
FRESH, IN_L, IN_N, IN_O, IN_W, JOINED, TWO, ONE = range(8)
CACHED_PIECES = 800_000
CHARS_AT_ONCE = 1 << 20


def automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a piece starts, by symbol and state."""
    step, cut = np.zeros((9, 8), np.uint8), np.ones((9, 8), bool)
    for symbol, run in ((LETTER, IN_L), (NUMBER, IN_N), (OTHER, IN_O), (SPACE_RUN, IN_W)):
        step[symbol] = run
        cut[symbol, run] = False
        if symbol != SPACE_RUN:
            cut[symbol, JOINED] = False
    step[LETTER, TWO], step[LETTER, ONE] = ONE, FRESH
    cut[LETTER, [TWO, ONE]] = False
    # An apostrophe opens a contraction only where it isn't part of a run of other characters.
    for symbol, state in ((SHORT, ONE), (LONG, TWO)):
        step[symbol] = state
        step[symbol, [IN_O, JOINED]] = IN_O
        cut[symbol, [IN_O, JOINED]] = False
    step[SPACE], step[BREAK], step[END] = JOINED, FRESH, FRESH
    return step.ravel(), cut.ravel()


def code_point_classes() -> np.ndarray:
    """Letter, number, white space (as ``SPACE_RUN``) or other, for every code point.

    The tokenizer's library says which is which, as its tables know letters that Python's may not know yet.
    """
    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single_bytes = {bytes([b]): b for b in range(256)}
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACE_RUN)):
        finder = tiktoken.Encoding("classes", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        found = bytes(finder.encode_ordinary(every)).decode()  # the parts that match, one id a byte
        table[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return table


def symbols(points: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """One symbol per code point of a text that ends with the mark 0x110000 (``END``)."""
    kind = np.append(classes, END)[points]
    nxt = np.append(kind[1:], END)
    white = kind == SPACE_RUN
    last = white & (nxt != SPACE_RUN) & (nxt != END)
    kind[last] = np.where(points[last] == 32, SPACE, BREAK)
    marks = np.flatnonzero(points == 39)
    if len(marks):
        padded = np.append(points, [0, 0])
        one, two = padded[marks + 1], padded[marks + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        kind[marks[short]], kind[marks[long]] = SHORT, LONG
    return kind


def piece_starts(kind: np.ndarray, step: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """Positions where pieces start, by an associative scan over the automaton's transition functions."""
    n = len(kind)
    width = max(1, min(256, n))
    rows = -(-n // width)
    base = np.full(rows * width, END * 8, np.int32)
    base[:n] = kind.astype(np.int32) * 8
    columns = np.ascontiguousarray(base.reshape(rows, width).T)
    maps = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for column in columns:  # the function of each row of text
        maps = step[column[:, None] + maps]
    reach = 1
    while reach < rows:  # of all rows up to each one
        maps = np.concatenate([maps[:reach], np.take_along_axis(maps[reach:], maps[:-reach], axis=1)])
        reach *= 2
    state = np.concatenate([[FRESH], maps[:-1, FRESH]]).astype(np.uint8)
    starts = np.empty((width, rows), bool)
    for k, column in enumerate(columns):
        at = column + state
        starts[k], state = cut[at], step[at]
    return np.flatnonzero(starts.T.ravel()[:n])


class PieceCache(dict):
    """Piece to its token ids as bytes; merges a piece when it is first asked for."""

    def __init__(self, ranks: dict[bytes, int], dtype: str):
        super().__init__()
        self.kind = {"<u2": "H", "<u4": "I"}[dtype]
        self.merge = tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = self[piece] = array(self.kind, self.merge(piece)).tobytes()
        return ids


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a vocabulary file (one base64 token and its id a line) with their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Encodes texts to token ids and back; made once per task from a vocabulary and, if at hand, the ``code_point_classes``."""

    def __init__(self, ranks: dict[bytes, int], dtype: str = "<u4", classes: np.ndarray | None = None):
        self.tables = code_point_classes() if classes is None else classes, *automaton()
        self.cache, self.dtype = PieceCache(ranks, dtype), dtype
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian numbers."""
        group: list[str] = []
        size = 0
        for k, text in enumerate(texts):
            group.append(text)
            size += len(text)
            if size >= CHARS_AT_ONCE or k == len(texts) - 1:
                yield from self._encode(group)
                group, size = [], 0

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        classes, step, cut = self.tables
        joined = "".join(texts)
        ends = np.cumsum([len(t) + 1 for t in texts])
        points = np.full(ends[-1], 0x110000, np.uint32)
        inside = np.ones(len(points), bool)
        inside[ends - 1] = False
        points[inside] = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        at = piece_starts(symbols(points, classes), step, cut)
        at_end = np.searchsorted(at, ends - 1)  # the end marks are pieces of their own
        shift = np.cumsum(~inside)[at] - (~inside)[at]  # end marks before each piece: not in the joined text
        places = (at - shift).tolist()
        first = 0
        for last in at_end.tolist():
            own = places[first:last + 1]
            yield b"".join(map(self.cache.__getitem__, [joined[a:b] for a, b in zip(own, own[1:])]))
            first = last + 1

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, self.dtype).tolist()))


def encode_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every document of a folder and the bytes they decode to, as counts and digests."""
    return encoded(documents(spark, folder), vocabulary or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def encoded(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
            with_ids: bool = False) -> DataFrame:
    """Encode every text and decode the ids again.

    One row per input row: the id column, ``n_tokens``, ``ids_sha256`` (of the
    ids as little-endian 32-bit numbers), ``decoded_sha256`` and, if asked for,
    ``ids``.  NULL counts as empty, which has no tokens.  The vocabulary is a
    file of a fixed size, sent to the executors as a broadcast.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast((read_ranks(vocabulary), code_point_classes()))
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, classes = sent.value
        encoder = Encoder(ranks, classes=classes)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            rows = []
            for ids in encoder.encode(texts):
                numbers = np.frombuffer(ids, "<u4") if with_ids else None
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest(), numbers))
            counts, id_marks, text_marks, numbers = zip(*rows) if rows else ((), (), (), ())
            columns = [batch.column("id"), pa.array(counts, pa.int64()), pa.array(id_marks, pa.string()), pa.array(text_marks, pa.string())]
            names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if with_ids:
                columns.append(pa.array(numbers, pa.list_(pa.int64())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    shape = f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<bigint>" * with_ids
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, shape)
            .withColumnRenamed("id", id_col))
