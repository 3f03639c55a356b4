"""SimHash near-duplicate detection with pigeonring filtering.

Texts become 64-bit fingerprints of their word shingles; documents whose
fingerprints differ in few bits are linked, directly or through others.  All
work after the fingerprints happens on distinct fingerprints, so a text copied
a million times counts once.

Finding the links: the 64 bits are a ring of ``max_bits + 1`` segments.  If two
fingerprints differ in at most ``max_bits`` bits, some segment starts a chain
in which the first k segments together differ in at most
``k * max_bits / segments`` bits, for every k.  The first segment of such a
chain is equal and the second differs in one bit at most, so one of its halves
is equal too: these bits are the join key, and the rest of the chain is
checked before the full distance.  Fingerprints that agree outside one group
of ``max_bits`` neighbouring bits are linked first, by grouping; the join then
skips pairs that are already connected, which keeps dense groups of near
copies from producing all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .common import documents, keep_rows, numbered, stored

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SEED = 42
BITS = 64


def simhash(text: str | None, shingle: int = 4) -> int:
    """Fingerprint of a text as a signed 64-bit number; a text without words gives 0.

    Words are lower-cased (A-Z only) and hashed in runs of ``shingle``,
    repeats included; a shorter text is hashed as one run.  A bit is set if it
    is set in more than half of the hashes.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined, n = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:len(words) - n].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[n - 1:] - 1).tolist())], dtype="<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None,
                 shingle: int = 4) -> DataFrame:
    """``row``, ``_id`` and fingerprint ``fp`` of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [simhash(text.as_py(), shingle) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("_id"), pa.array(marks, pa.int64())],
                                             ["row", "_id", "fp"])

    row = F.col(row_col) if row_col else F.monotonically_increasing_id()
    rows = docs.select(row.alias("row"), F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"row bigint, _id {kind}, fp bigint")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _mask(low: int, width: int) -> int:
    return ((1 << width) - 1) << low


def ring(max_bits: int) -> list[list[int]]:
    """For every start segment, the masks of the first 1, 2, ... segments of the ring from there."""
    parts = max_bits + 1
    edges = [BITS * k // parts for k in range(parts + 1)]
    segments = [_mask(a, b - a) for a, b in zip(edges, edges[1:])]
    return [[sum(segments[(i + k) % parts] for k in range(n)) for n in range(1, parts + 1)] for i in range(parts)]


def halves(mask: int) -> tuple[int, int]:
    """A mask of neighbouring bits cut into two."""
    low, width = (mask & -mask).bit_length() - 1, mask.bit_count()
    return _mask(low, width // 2), _mask(low + width // 2, width - width // 2)


def close_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints that agree outside one group of ``max_bits`` neighbouring bits.

    A group of them holds at most ``2 ** max_bits`` fingerprints, so it can be gathered.
    """
    groups = [_mask(a, min(max_bits, BITS - a)) for a in range(0, BITS, max_bits)]
    keys = F.array(*[F.struct(F.lit(k).alias("group"), F.col("fp").bitwiseAND(F.lit(_signed(~m & _mask(0, BITS)))).alias("rest"))
                     for k, m in enumerate(groups)])
    return (fps.select("fp", F.explode(keys).alias("key")).groupBy("key.group", "key.rest")
            .agg(F.collect_list("fp").alias("members")).where(F.size("members") > 1)
            .select(F.array_min("members").alias("src"), F.explode("members").alias("dst")).where("src <> dst"))


def ring_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links of at most ``max_bits`` bits between fingerprints (``fp``) of different ``part``."""
    keys = []
    for i, chain in enumerate(ring(max_bits)):
        second = halves(chain[1] & ~chain[0]) if len(chain) > 1 else (0,)
        for k, half in enumerate(second):
            chains = F.array(*[F.lit(_signed(m)) for m in chain])
            keys.append(F.struct(F.lit(2 * i + k).alias("place"),
                                 F.col("fp").bitwiseAND(F.lit(_signed(chain[0] | half))).alias("bits"), chains.alias("chains")))
    sides = fps.select("fp", "part", F.explode(F.array(*keys)).alias("key"))
    a = sides.select(F.col("key.place").alias("place"), F.col("key.bits").alias("bits"), F.col("fp").alias("fp_a"),
                     F.col("part").alias("part_a"), F.col("key.chains").alias("chains"))
    b = sides.select(F.col("key.place").alias("place"), F.col("key.bits").alias("bits"), F.col("fp").alias("fp_b"),
                     F.col("part").alias("part_b"))
    apart = F.col("fp_a").bitwiseXOR(F.col("fp_b"))
    near = (F.col("fp_a") < F.col("fp_b")) & (F.col("part_a") != F.col("part_b"))
    for n in range(1, max_bits + 1):  # the last chain is the whole ring: the full distance
        near &= F.bit_count(apart.bitwiseAND(F.col("chains")[n])) <= (n + 1) * max_bits // (max_bits + 1)
    return (a.join(b, (a.place == b.place) & (a.bits == b.bits) & near)
            .select(F.col("part_a").alias("src"), F.col("part_b").alias("dst")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None,
                    shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    One row per input row: ``row``, the id column, ``fingerprint`` (16 hex
    digits), ``component_id`` (smallest id of the group) and ``first`` (true for
    the one row that stands for its group).  Texts without words (NULL, empty)
    have fingerprint zero, which is linked like any other.  A NULL id never
    becomes a group's smallest id unless the group has no other.  An empty
    table gives no rows.
    """
    rows = stored(fingerprints(docs, id_col, text_col, row_col, shingle), "fingerprints")
    fps = stored(rows.groupBy("fp").agg(F.min("_id").alias("least"),
                                        F.coalesce(F.min_by("row", "_id"), F.min("row")).alias("first_row")), "distinct_fingerprints")
    close = connected_components(close_links(fps, max_bits))
    parts = stored(fps.join(close.withColumnRenamed("node", "fp"), "fp", "left")
                   .select("fp", "least", "first_row", F.coalesce("component", "fp").alias("part")), "fingerprint_parts")
    joined = connected_components(ring_links(parts, max_bits))
    named = parts.join(joined.withColumnRenamed("node", "part"), "part", "left").withColumn(
        "part", F.coalesce("component", "part"))
    groups = named.groupBy("part").agg(F.min("least").alias("component_id"),
                                       F.coalesce(F.min_by("first_row", "least"), F.min("first_row")).alias("first_row"))
    # Written out so that the last join shuffles both sides itself: Spark can then split the rows of a frequent fingerprint.
    labels = stored(named.select("fp", "part").join(groups, "part").drop("part"), "fingerprint_groups")
    return rows.join(labels, "fp").select(
        "row", F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id",
        (F.col("row") == F.col("first_row")).alias("first"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                         max_bits: int = 4) -> DataFrame:
    """One document of each group of near duplicates, with all its columns."""
    table, row = numbered(docs, "near_dedup_input")
    return keep_rows(table, row, near_duplicates(table, id_col, text_col, row, shingle, max_bits).where("first"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near duplicates among all documents of a folder."""
    return near_duplicates(documents(spark, folder)).drop("row", "first")
