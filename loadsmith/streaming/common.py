"""Stream sources and an exactly-once versioned table for ``foreachBatch`` sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.sinks import append_rows, new_attempt, path_exists, rebalanced, write_table
from ..sources.tables import SCHEMAS


# Files a micro-batch takes at most, so that the first one isn't the whole history.
MAX_FILES = 1000


def stream_table(spark: SparkSession, folder: str, name: str, glob: str | None = None,
                 max_files: int | None = MAX_FILES) -> DataFrame:
    """Stream the parquet files of table ``name`` arriving in ``folder``, with its declared schema.

    The table may be one file, a folder of part files, or several of either
    whose names go on with a digit, ``-`` or ``_`` and a digit after the table's name.
    A micro-batch takes at most ``max_files`` files (None: all that have arrived).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/" + (glob or f"{name}{{,[0-9]*,[-_][0-9]*}}.parquet"))


def run_available(writer) -> None:
    """Process everything available now, then stop (the query can be restarted later)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


COMMIT_SCHEMA = T.StructType([T.StructField("epoch", T.LongType()), T.StructField("attempt", T.StringType())])


class CommitLog:
    """Append-only log of (epoch, attempt) pairs whose outputs are complete.

    A micro-batch writes its outputs into a new attempt folder and then appends
    one row here.  A batch replayed after a failure writes a new attempt;
    readers take one committed attempt per epoch, so nothing is read twice and
    no earlier file is ever removed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def record(self, epoch: int, attempt: str) -> None:
        append_rows(self.spark.createDataFrame([(epoch, attempt)], COMMIT_SCHEMA), self.path)

    def committed(self, before: int | None = None) -> DataFrame:
        """One committed attempt per epoch (optionally only epochs before ``before``)."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.path)
        if before is not None:
            log = log.where(F.col("epoch") < before)
        return log.groupBy("epoch").agg(F.max("attempt").alias("attempt"))


def read_committed(spark: SparkSession, path: str, log: CommitLog, schema: T.StructType,
                   before: int | None = None) -> DataFrame:
    """Rows of ``<path>/epoch=<e>/attempt=<a>`` folders whose (epoch, attempt) is committed (optionally only epochs before ``before``)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType()),
                                               T.StructField("attempt", T.StringType())])
    data = spark.read.schema(full).option("basePath", path).parquet(path)
    return data.join(log.committed(before), ["epoch", "attempt"], "left_semi").select(*schema.fieldNames())


class VersionedTable:
    """A table rewritten per micro-batch, safe to replay after a failure.

    Each version is written to a new ``<path>/versions/epoch=e/attempt=a``
    folder and then recorded in the commit log.  A batch reads the newest
    committed version older than itself, so replaying a batch gives the same
    result and a half-written version is never read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 initial: Callable[[], DataFrame]):
        self.spark, self.path, self.schema, self.initial = spark, path, schema, initial
        self.log = CommitLog(spark, f"{path}/commits")

    def latest(self, before: int | None = None) -> DataFrame:
        newest = self.log.committed(before).orderBy(F.col("epoch").desc()).limit(1).collect()
        if not newest:
            return self.initial()
        epoch, attempt = newest[0].epoch, newest[0].attempt
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/versions/epoch={epoch}/attempt={attempt}")

    def commit(self, df: DataFrame, epoch: int) -> None:
        attempt = new_attempt()
        write_table(df.select(*self.schema.fieldNames()), f"{self.path}/versions/epoch={epoch}/attempt={attempt}")
        self.log.record(epoch, attempt)


BUCKET_COMMIT_SCHEMA = T.StructType([T.StructField("epoch", T.LongType()), T.StructField("attempt", T.StringType()),
                                     T.StructField("bucket", T.IntegerType())])


class BucketedTable:
    """A keyed table split into hash buckets; a micro-batch rewrites only the buckets it touches.

    Version data lives in ``<path>/versions/epoch=e/attempt=a/bucket=b``; the
    commit log records which (epoch, attempt) holds each bucket.  The current
    table is, per bucket, the newest committed copy, or the initial table's
    rows for buckets never rewritten.  A replayed batch writes a new attempt,
    and nothing written earlier is removed.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str,
                 initial: Callable[[], DataFrame], buckets: int = 64):
        self.spark, self.path, self.schema, self.key = spark, path, schema, key
        self.initial, self.buckets = initial, buckets

    def bucket_of(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int"))

    def _log(self, before: int | None) -> DataFrame:
        if not path_exists(self.spark, f"{self.path}/commits"):
            return self.spark.createDataFrame([], BUCKET_COMMIT_SCHEMA)
        log = self.spark.read.schema(BUCKET_COMMIT_SCHEMA).parquet(f"{self.path}/commits")
        if before is not None:
            log = log.where(F.col("epoch") < before)
        newest = F.max(F.struct("epoch", "attempt")).alias("_v")
        return log.groupBy("bucket").agg(newest).select("bucket", "_v.epoch", "_v.attempt")

    def current(self, before: int | None = None, buckets: DataFrame | None = None) -> DataFrame:
        """The table as of the newest commits before ``before``, optionally only some buckets."""
        log = self._log(before)
        if buckets is not None:
            log = log.join(buckets, "bucket", "left_semi")
        initial = self.bucket_of(self.initial())
        if buckets is not None:
            initial = initial.join(buckets, "bucket", "left_semi")
        # One log row per bucket at most: a bounded table.
        initial = initial.join(F.broadcast(log.select("bucket")), "bucket", "left_anti")
        parts = [initial.select(*self.schema.fieldNames())]
        if path_exists(self.spark, f"{self.path}/versions"):
            full = T.StructType(list(self.schema.fields) + [T.StructField("epoch", T.LongType()),
                                                            T.StructField("attempt", T.StringType()),
                                                            T.StructField("bucket", T.IntegerType())])
            written = (self.spark.read.schema(full).option("basePath", f"{self.path}/versions")
                       .parquet(f"{self.path}/versions"))
            parts.append(written.join(F.broadcast(log), ["epoch", "attempt", "bucket"], "left_semi")
                         .select(*self.schema.fieldNames()))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def put(self, rows: DataFrame, epoch: int) -> None:
        """Add ``rows``, each in place of the stored row of its key (NULL is a key too)."""
        rows = self.bucket_of(rows).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = rows.select("bucket").distinct()
            current, keys = self.current(before=epoch, buckets=touched), rows.select(F.col(self.key).alias("_put"))
            kept = current.join(keys, current[self.key].eqNullSafe(keys["_put"]), "left_anti")
            self.commit(kept.unionByName(rows.select(*self.schema.fieldNames())), touched, epoch)
        finally:
            rows.unpersist()

    def commit(self, rows: DataFrame, touched: DataFrame, epoch: int) -> None:
        """Write the full new content of the ``touched`` buckets, then record them."""
        attempt = new_attempt()
        bucketed = self.bucket_of(rows).select(*self.schema.fieldNames(), "bucket")
        write_table(rebalanced(bucketed, "bucket"), f"{self.path}/versions/epoch={epoch}/attempt={attempt}",
                    partition_by=["bucket"])
        log = touched.select(F.lit(epoch).cast("long").alias("epoch"), F.lit(attempt).alias("attempt"),
                             F.col("bucket").cast("int"))
        append_rows(log, f"{self.path}/commits")
