"""Exact deduplication against a persistent index of text digests.

The index is a parquet table bucketed and sorted by digest.  A batch of
documents is reduced to one row per digest, anti-joined with the index by a
sort-merge join that reads the index without shuffling it, and the digests not
yet known are appended.  Only digests and ids are shuffled, never texts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_location
from ..sources.sinks import write_text
from .common import GAP, documents, keep_rows, numbered, stored


def text_digest(text) -> F.Column:
    """SHA-256 of the text with every run of white space replaced by one space; NULL counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), GAP, " "), 256))


def bucket_count(spark: SparkSession, path: str, wanted: int) -> int:
    """The number of buckets of the index at ``path``; ``wanted`` is noted there if it is new."""
    notes = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_buckets-*")  # table readers skip names that start with "_"
    found = notes.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(notes)
    if found:
        return int(found[0].getPath().getName().removeprefix("_buckets-"))
    write_text(spark, f"{path}/_buckets-{wanted}", "")
    return wanted


class DigestIndex:
    """Digests of all texts taken in so far, each with the id of the document that was kept for it.

    The table lives at ``path``; opening the same path again, also from another
    session, continues the same index.  ``buckets`` counts when the index is
    first made; an existing one keeps its number, which a file beside its data
    names.  ``copied`` gives an index that has outgrown its buckets more of them.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: T.DataType | None = None, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, bucket_count(spark, path, buckets)
        self.table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
        kind = (id_type or T.LongType()).simpleString()
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {kind}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}'")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append_new(self, groups: DataFrame) -> None:
        """Add the digests of ``groups`` (unique ``digest`` with ``keep_id``) that the index doesn't hold yet."""
        fresh = groups.join(self.rows().hint("merge"), "digest", "left_anti").select("digest", "keep_id")
        fresh.repartition(self.buckets, "digest").write.insertInto(self.table)

    def copied(self, path: str, buckets: int) -> DigestIndex:
        """A new index at ``path`` with the same digests in another number of buckets."""
        kind = self.rows().schema["keep_id"].dataType
        new = DigestIndex(self.spark, path, kind, buckets)
        new.append_new(self.rows())
        return new


def exact_duplicates(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text",
                     row_col: str | None = None) -> DataFrame:
    """Decide for every document whether its text is new, and append new texts to the index.

    One row per input row: ``row`` (its number, from ``row_col`` if given), the
    id column, ``keep_id`` (the document that stays for this text: the one in
    the index, else the smallest id of the batch), ``group_size`` (rows of this
    batch with the text), ``kept`` and ``text_sha256``.  NULL texts count as
    empty.  Of rows that repeat an id and a text one stays; a NULL id loses to
    any other.  Loading a batch again gives the same decisions, since a
    document in the index is recognised by its id.  An empty table gives no rows.
    """
    row = F.col(row_col) if row_col else F.monotonically_increasing_id()
    rows = stored(docs.select(row.alias("row"), F.col(id_col).alias("_id"), text_digest(F.col(text_col)).alias("digest")),
                  "digests")
    groups = stored(rows.groupBy("digest").agg(
        F.min("_id").alias("keep_id"), F.coalesce(F.min_by("row", "_id"), F.min("row")).alias("first_row"),
        F.count(F.lit(1)).alias("group_size")), "digest_groups")
    index.append_new(groups)
    known = index.rows().withColumnRenamed("keep_id", "known_id")
    # Written out so that the last join shuffles both sides itself: Spark can then split the rows of a frequent text.
    decided = stored(groups.join(known.hint("merge"), "digest").select(
        "digest", "group_size", F.col("known_id").alias("keep_id"),
        F.when(F.col("known_id").eqNullSafe(F.col("keep_id")), F.col("first_row")).alias("kept_row")), "digest_decisions")
    return rows.join(decided, "digest").select(
        "row", F.col("_id").alias(id_col), "keep_id", "group_size",
        F.col("row").eqNullSafe(F.col("kept_row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """The documents whose text is new, with all their columns."""
    table, row = numbered(docs, "dedup_input")
    return keep_rows(table, row, exact_duplicates(table, index, id_col, text_col, row).where("kept"))


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents of a folder, decided against a new index."""
    docs = documents(spark, folder)
    index = DigestIndex(spark, new_location(spark, "digest_index"), docs.schema["doc_id"].dataType)
    return exact_duplicates(docs, index).drop("row")
