"""Exact Jaccard join of documents on their sets of word n-grams, skipping by relations between sets.

Two sets that are similar enough share one of their first n-grams in any common
order; rare ones come first here.  An inverted index of these n-grams lists the
candidates.  Sets that resemble each other would fill its lists with all their
pairs, so two kinds of relations are used to skip work:

* Every set joins a *head*, a highly similar set found by equal min-hashes and
  compared exactly, and sets linked this way need no further links among each other.  An index list holds one block per head, with the ranges of
  sizes and positions of the sets in it.  Blocks whose ranges exclude each
  other are skipped whole.
* Every head is first compared with the few others that seem nearest to it.
  Links join the parts that are linked already, and heads of one part aren't
  compared any more.  A dense group thus needs some comparisons per head, not
  one per pair.
* The overlap of two heads is computed once.  The answers of their members
  follow from it: members differ from their heads in known numbers of n-grams,
  which bounds their overlap.  Only members of unlinked heads that could still
  be similar by this bound are compared themselves.

No link between different documents is lost, and equal sets count once.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .common import documents, sent_if_small, stored
from .hashing import WordHasher, mixed

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SLOT_BITS, BLOCK_BITS = 23, 18  # counters of n-grams by hash, a fixed number of them, and how many of them make a row
MIN_HASHES = 6
HEAD_SHARE = 20  # a head lacks at most one in so many n-grams of a member, so that its answers say much about the member's
NEAREST = 4  # how many of the nearest others a head is compared with before the rest


def ngram_set(text: str | None, words: int, hasher: WordHasher) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams; A-Z are lower-cased, and a shorter text is one n-gram."""
    found = hasher((text or "").encode("utf-8", "surrogatepass").translate(LOWER))
    size = min(words, len(found))
    if not size:
        return found
    sums = np.full(len(found) - size + 1, size, np.uint64)
    for k in range(size):
        sums = mixed(sums * np.uint64(0x9FB21C651E98DF25) + found[k:k + len(sums)])
    return np.unique(sums)


def digest_of(grams: np.ndarray) -> bytes:
    return hashlib.blake2b(grams.tobytes(), digest_size=16).digest()


def described(docs: DataFrame, words: int) -> DataFrame:
    """``key``, ``id``, set size ``n`` and ``digest`` of every document, and counters of n-grams as further rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counts = WordHasher(), np.zeros(1 << SLOT_BITS, np.uint16)
        for batch in batches:
            sizes, digests = [], []
            for text in batch.column("text"):
                grams = ngram_set(text.as_py(), words, hasher)
                slots = grams >> np.uint64(64 - SLOT_BITS)
                counts[slots] += counts[slots] < 65535  # n-grams of one document in the same slot count once
                sizes.append(len(grams))
                digests.append(digest_of(grams))
            n = len(sizes)
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("id"), pa.array(sizes, pa.int32()), pa.array(digests, pa.binary()),
                                              pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names)
        for block, part in enumerate(counts.reshape(-1, 1 << BLOCK_BITS)):
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, id_type), pa.nulls(1, pa.int32()), pa.nulls(1, pa.binary()),
                                                  pa.array([block], pa.int32()), pa.array([zlib.compress(part.tobytes(), 1)], pa.binary())], names)

    names = ["key", "id", "n", "digest", "block", "counts"]
    id_type = pa.schema(docs.select("id").limit(0).toArrow().schema).field("id").type
    return docs.mapInArrow(run, f"key bigint, id {docs.schema['id'].dataType.simpleString()}, n int, digest binary, block int, counts binary")


def rarity(described_rows: DataFrame) -> np.ndarray:
    """How common the n-grams of every slot are, on a logarithmic scale."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
                sums.setdefault(block, np.zeros(1 << BLOCK_BITS))
                sums[block] += np.frombuffer(zlib.decompress(counts.as_py()), np.uint16)
        for block, total in sums.items():
            levels = np.minimum(255, np.log2(1 + total) * 6).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([levels.tobytes()], pa.binary())], ["block", "levels"])

    levels = np.zeros((1 << SLOT_BITS - BLOCK_BITS, 1 << BLOCK_BITS), np.uint8)
    parts = described_rows.where("block is not null").select("block", "counts").repartition(len(levels), "block")
    for row in parts.mapInArrow(run, "block int, levels binary").toLocalIterator():  # 2 ** SLOT_BITS bytes in all
        levels[row.block] = np.frombuffer(row.levels, np.uint8)
    return levels.ravel()


def lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """Arrays of hashes as an Arrow column."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()), pa.array(np.concatenate(arrays).view(np.int64)))


def ordered_sets(docs: DataFrame, levels: np.ndarray, words: int, percent: int) -> DataFrame:
    """``key``, ``digest`` and size ``n`` of every document's set, its rarest n-grams ``first``, for the index, min-hashes ``marks``
    and ``bits``: of each of 256 groups of n-grams, whether the set has an odd number."""
    sent = docs.sparkSession.sparkContext.broadcast(levels)  # 2 ** SLOT_BITS bytes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, order = WordHasher(), sent.value
        seeds = mixed(np.arange(1, MIN_HASHES + 1, dtype=np.uint64))
        for batch in batches:
            sets = [(key, grams) for key, text in zip(batch.column("key").to_pylist(), batch.column("text"))
                    if len(grams := ngram_set(text.as_py(), words, hasher))]
            if sets:
                first = [s[np.argsort(order[s >> np.uint64(64 - SLOT_BITS)], kind="stable")][:len(s) - -(-percent * len(s) // 100) + 1] for _, s in sets]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _ in sets], pa.int64()), pa.array([digest_of(s) for _, s in sets], pa.binary()),
                     pa.array([len(s) for _, s in sets], pa.int32()), lists(first),
                     lists([np.array([mixed(s ^ seed).min() for seed in seeds]) for _, s in sets]),
                     lists([np.packbits(np.bincount(s.view(np.uint8)[::8], minlength=256) & 1).view(np.uint64) for _, s in sets])],
                    ["key", "digest", "n", "first", "marks", "bits"])

    return docs.select("key", "text").mapInArrow(run, "key bigint, digest binary, n int, first array<bigint>, marks array<bigint>, bits array<bigint>")


def whole_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """All n-grams ``grams`` of the wanted sets, from the texts of their documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            found = [ngram_set(text.as_py(), words, hasher) for text in batch.column("text")]
            same = [digest_of(s) == d.as_py() for s, d in zip(found, batch.column("digest"))]  # not another text with an equal key
            if any(same):
                yield pa.RecordBatch.from_arrays([batch.column("set").filter(pa.array(same)), lists([s for s, ok in zip(found, same) if ok])],
                                                 ["set", "grams"])

    return docs.join(sent_if_small(wanted), "key").select("set", "digest", "text").mapInArrow(run, "set bigint, grams array<bigint>")


def alike(shared: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    """Whether two sets of these sizes are similar enough, given (a bound of) the size of their intersection."""
    return shared * (100 + percent) >= (n_a.cast("long") + n_b) * percent


def groups_apart(bits_a: str, bits_b: str) -> Column:
    """How many groups of n-grams have an odd number in one set only; each holds an n-gram that the other set lacks."""
    return sum(F.bit_count(F.col(bits_a)[k].bitwiseXOR(F.col(bits_b)[k])) for k in range(4))


def near_enough(apart: Column, sizes: Column, percent: int) -> Column:
    """Whether two sets can be similar enough if they differ in at least ``apart`` n-grams; ``sizes`` is the sum of theirs."""
    return apart * (100 + percent) <= sizes * (100 - percent)


def compared(pairs: DataFrame, sets: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """Pairs ``a`` and ``b`` of set numbers with the size of their intersection, ``shared``, and their sizes ``n_a`` and ``n_b``."""
    wanted = stored(sets.select("set", "key", "digest").join(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct(), "set"), "wanted_sets")
    # A repeated row gives its set more than once.
    whole = stored(whole_sets(docs, wanted, words).dropDuplicates(["set"]), "whole_sets")
    side = lambda x: whole.select(F.col("set").alias(x), F.col("grams").alias(f"grams_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", F.size(F.array_intersect("grams_a", "grams_b")).alias("shared"), F.size("grams_a").alias("n_a"), F.size("grams_b").alias("n_b"))


def similar_leads(sets: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a`` to ``b`` between sets and one set, the lead, of each group with an equal min-hash.

    Every min-hash has leads of its own, so that groups of similar sets hang together even
    if many of them aren't similar to a single lead.  ``extra`` n-grams of ``a`` are missing in ``b``.
    """
    marked = sets.select("set", "n", F.posexplode("marks").alias("k", "mark"))
    leads = marked.groupBy("k", "mark").agg(F.min(F.struct(F.xxhash64("set", "k").alias("order"), "set", "n")).alias("lead"),
                                            F.count(F.lit(1)).alias("size")).where("size > 1")
    found = (marked.join(leads, ["k", "mark"]).where(F.col("set") != F.col("lead.set"))
             .where(alike(F.least("n", "lead.n"), F.col("n"), F.col("lead.n"), percent))
             .select(F.col("set").alias("a"), F.col("lead.set").alias("b"), (F.col("n") + F.col("lead.n")).alias("sizes")).distinct())
    side = lambda x: sets.select(F.col("set").alias(x), F.col("bits").alias(f"bits_{x}"))
    pairs = stored(found.join(side("a"), "a").join(side("b"), "b").where(near_enough(groups_apart("bits_a", "bits_b"), F.col("sizes"), percent))
                   .select("a", "b"), "lead_candidates")
    return stored(compared(pairs, sets, docs, words).where(alike(F.col("shared"), F.col("n_a"), F.col("n_b"), percent))
                  .select("a", "b", (F.col("n_a") - F.col("shared")).alias("extra"), "n_a", (F.col("n_a") + F.col("n_b") - 2 * F.col("shared")).alias("apart")), "similar_leads")


def heads(sets: DataFrame, leads: DataFrame) -> DataFrame:
    """``set``, its size ``n``, its ``head`` (a lead, or itself), ``extra``, how many of its n-grams the head lacks,
    ``apart``, how many n-grams only one of them has, and linked ``part``."""
    parts = connected_components(leads.select(F.col("a").alias("src"), F.col("b").alias("dst"))).withColumnRenamed("node", "set")
    best = leads.where(F.col("extra") * HEAD_SHARE <= F.col("n_a")).groupBy(F.col("a").alias("set")).agg(F.min(F.struct(F.col("b").alias("head"), "extra", "apart")).alias("best"))
    return stored(sets.select("set", "n").join(best, "set", "left").join(parts, "set", "left").select(
        "set", "n", F.coalesce("best.head", "set").alias("head"), F.coalesce("best.extra", F.lit(0)).alias("extra"), F.coalesce("best.apart", F.lit(0)).alias("apart"),
        F.coalesce("component", "set").alias("part")), "heads")


def head_pairs(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of heads not linked yet whose members may be similar, by the blocks of the index, and how far they seem ``apart``."""
    entries = (sets.select("set", "n", F.posexplode("first").alias("place", "gram"))
               .join(members.select("set", "head", "part", "apart"), "set").select("gram", "head", "part", "n", "apart", (F.col("n") - F.col("place")).alias("left")))
    several = stored(entries.groupBy("gram").agg(F.min("part").alias("low"), F.max("part").alias("high"))
                     .where("low < high").select("gram"), "shared_ngrams")
    blocks = stored(entries.join(sent_if_small(several), "gram", "left_semi").groupBy("gram", "part", "head").agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.max("left").alias("left"), F.max("apart").alias("apart"))
                    .join(sets.select(F.col("set").alias("head"), "bits"), "head"), "index_blocks")
    a = blocks.select("gram", *[F.col(c).alias(f"{c}_a") for c in ("head", "part", "least", "most", "left", "apart", "bits")])
    b = blocks.select("gram", *[F.col(c).alias(f"{c}_b") for c in ("head", "part", "least", "most", "left", "apart", "bits")])
    # From the first n-gram that two sets share, at most the rest of the shorter rest is shared.
    enough = alike(F.least("left_a", "left_b", "most_a", "most_b"), F.col("least_a"), F.col("least_b"), percent)
    apart = groups_apart("bits_a", "bits_b")
    enough &= near_enough(apart - F.col("apart_a") - F.col("apart_b"), F.col("most_a") + F.col("most_b"), percent)
    return stored(a.join(b, "gram").where((F.col("part_a") != F.col("part_b")) & (F.col("head_a") < F.col("head_b")) & enough)
                  .select(F.col("head_a").alias("a"), F.col("head_b").alias("b"), apart.alias("apart")).distinct(), "head_pairs")


def nearest(pairs: DataFrame) -> DataFrame:
    """The pairs ``a`` and ``b`` in which one head is among those that seem nearest to the other."""
    place = F.row_number().over(Window.partitionBy("head").orderBy("apart", F.xxhash64("a", "b")))
    return (pairs.select("a", "b", "apart", F.explode(F.array("a", "b")).alias("head")).withColumn("place", place)
            .where(F.col("place") <= NEAREST).select("a", "b").distinct())


def with_parts(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs of sets that lie in different parts, with ``part_a`` and ``part_b``."""
    side = lambda x: members.select(F.col("set").alias(x), F.col("part").alias(f"part_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where("part_a <> part_b")


def joined_parts(members: DataFrame, links: DataFrame) -> DataFrame:
    """The members, with the parts joined that links ``a`` to ``b`` lead between."""
    between = stored(with_parts(links, members).select(F.col("part_a").alias("src"), F.col("part_b").alias("dst")).distinct(), "part_links")
    parts = connected_components(between).withColumnRenamed("node", "part")
    return stored(members.join(parts, "part", "left").withColumn("part", F.coalesce("component", "part")).drop("component"), "joined_parts")


def member_pairs(judged: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs of members of unlinked heads that may be similar, by the heads' overlap and their own differences."""
    groups = members.groupBy("head").agg(F.max("extra").alias("extra"), F.min("n").alias("n"))
    info = stored(groups.join(members.select(F.col("set").alias("head"), "part"), "head"), "head_groups")
    side = lambda x: info.select(*[F.col(c).alias(f"{c}_{x}") for c in ("extra", "part")], F.col("n").alias(f"least_{x}"), F.col("head").alias(x))
    open_ = (judged.join(side("a"), "a").join(side("b"), "b").where("part_a <> part_b and extra_a + extra_b > 0")
             .where(alike(F.col("shared") + F.col("extra_a") + F.col("extra_b"), F.col("least_a"), F.col("least_b"), percent))
             .select("a", "b", "shared"))
    x = members.select(F.col("head").alias("a"), F.col("set").alias("x"), F.col("n").alias("n_x"), F.col("extra").alias("extra_x"))
    z = members.select(F.col("head").alias("b"), F.col("set").alias("z"), F.col("n").alias("n_z"), F.col("extra").alias("extra_z"))
    bound = F.least(F.col("shared") + F.col("extra_x") + F.col("extra_z"), "n_x", "n_z")
    return stored(open_.join(x, "a").join(z, "b").where(alike(bound, F.col("n_x"), F.col("n_z"), percent)).select(
        F.col("x").alias("a"), F.col("z").alias("b")), "member_pairs")


def similar_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of word n-grams have a Jaccard similarity of at least ``percent`` / 100.

    One row per input row: the id column, ``n_shingles`` (size of the set) and
    ``component_id`` (smallest id reachable by links, itself included).
    Documents without words (NULL, empty, white space) are linked with nothing.
    Repeated rows and ids are linked like other documents, NULL ids are never the
    smallest unless a group has no other, and an empty table gives no rows.
    """
    table = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = stored(described(table, words), "document_sets")
    marks = rows.where("block is null").select("id", "n", "digest", "key")
    firsts = stored(marks.where("n > 0").groupBy("digest").agg(F.min("key").alias("key"), F.min("id").alias("least")), "distinct_sets")
    copies = stored(marks.select("key").join(firsts.select("key"), "key", "left_anti").distinct(), "set_copies")
    sets = stored(ordered_sets(table.join(sent_if_small(copies), "key", "left_anti"), rarity(rows), words, percent)
                  .withColumn("set", F.monotonically_increasing_id()), "ordered_sets")
    leads = similar_leads(sets, table, words, percent)
    members = heads(sets, leads)
    linked = alike(F.col("shared"), F.col("n_a"), F.col("n_b"), percent)
    pairs = head_pairs(sets, members, percent)
    near = stored(nearest(pairs), "nearest_pairs")
    first = stored(compared(near, sets, table, words), "judged_nearest")
    members = joined_parts(members, first.where(linked))
    rest = stored(with_parts(pairs.join(near, ["a", "b"], "left_anti"), members).select("a", "b"), "other_pairs")
    others = stored(compared(rest, sets, table, words), "judged_pairs")
    members = joined_parts(members, others.where(linked))
    more = compared(member_pairs(first.unionByName(others).where(~linked), members, percent), sets, table, words).where(linked)
    members = joined_parts(members, more)
    named = sets.select("set", "digest").join(firsts, "digest").join(members.select("set", "part"), "set")
    groups = named.groupBy("part").agg(F.min("least").alias("component_id"))
    labels = stored(named.join(groups, "part").groupBy("digest").agg(F.min("component_id").alias("component_id")), "set_groups")
    return marks.join(labels, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents of a folder that share most of their runs of five words."""
    return similar_sets(documents(spark, folder))
