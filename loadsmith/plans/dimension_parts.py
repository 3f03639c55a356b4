"""The counterparty dimension kept in buckets by business key.

Every bucket is a folder of its own.  A load classifies the keys of its
snapshot against the latest versions, which needs a few columns of the
dimension, and then writes only the buckets in which it opens or closes a
version, to new folders.  The other buckets keep their files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.dimensions import scd_classify, scd_rewrite
from ..session import new_location
from ..sources.sinks import rebalanced, write_table
from ..sources.tables import read_table
from .dimension import DIMENSION_SCHEMA, KEY, TRACKED_ATTRIBUTES, quarantined_snapshot_rows

CHANGES = ["insert", "update", "reactivate", "terminate"]


class BucketedDimension:
    """Where the current files of every bucket lie: ``<path>/written=<n>/bucket=<b>``, n counting the writes."""

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.current: dict[int, int] = {}  # bucket to write; as many entries as buckets
        self.times: list[dt.datetime | None] = []
        self.last_id = 0

    def bucket_of(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The rows of some buckets, or all, with ``written`` and ``bucket``."""
        schema = T.StructType([*DIMENSION_SCHEMA.fields, T.StructField("written", T.IntegerType()), T.StructField("bucket", T.IntegerType())])
        paths = [f"{self.path}/written={n}/bucket={b}" for b, n in self.current.items() if buckets is None or b in buckets]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)

    def write(self, rows: DataFrame, at: dt.datetime | None) -> None:
        """Put ``rows`` in place of all rows of the buckets they fall in."""
        written = len(self.times)
        target = f"{self.path}/written={written}"
        write_table(rebalanced(rows.select(*DIMENSION_SCHEMA.fieldNames(), self.bucket_of(F.col(KEY)).alias("bucket")), "bucket"),
                    target, partition_by=["bucket"])
        self.times.append(at)
        schema = T.StructType([T.StructField("taba_ldd_id", T.LongType()), T.StructField("bucket", T.IntegerType())])
        for row in self.spark.read.schema(schema).parquet(target).groupBy("bucket").agg(F.max("taba_ldd_id").alias("top")).collect():
            self.current[row.bucket] = written
            self.last_id = max(self.last_id, row.top)

    def apply(self, snapshot: DataFrame, at: dt.datetime) -> list[int]:
        """Apply one full snapshot; returns the buckets that it changed."""
        classified = (scd_classify(snapshot, self.read(), KEY, TRACKED_ATTRIBUTES).where(F.col("action").isin(CHANGES))
                      .withColumn("bucket", self.bucket_of(F.col(KEY))).checkpoint(eager=True))
        changed = [r.bucket for r in classified.select("bucket").distinct().collect()]
        if changed:
            part = self.read(changed).select(*DIMENSION_SCHEMA.fieldNames())
            self.write(scd_rewrite(classified, part, KEY, TRACKED_ATTRIBUTES, at, self.last_id), at)
        return changed

    def with_times(self) -> DataFrame:
        """All versions with their ``bucket`` and ``rewritten_at``, the time of the load that last changed the bucket."""
        times = self.spark.createDataFrame(list(enumerate(self.times)), "written int, rewritten_at timestamp_ntz")
        return self.read().join(F.broadcast(times), "written").drop("written")  # one row per load


def counterparty_dimension_bucketed(spark: SparkSession, root: str, buckets: int = 64, out: str | None = None) -> DataFrame:
    """The stored dimension after all snapshot loads, of which each rewrites only the buckets it changes.

    Snapshot rows with NULL or conflicting keys go to ``<out>/quarantine`` and leave their key as it is.
    """
    out = out or new_location(spark, "dimension", "bucketed")
    snapshots = read_table(spark, root, "cpty_snapshot")
    write_table(quarantined_snapshot_rows(snapshots), f"{out}/quarantine", partition_by=["load_id"])
    table = BucketedDimension(spark, f"{out}/dimension", buckets)
    table.write(read_table(spark, root, "dim_counterparty"), None)
    for load in read_table(spark, root, "load_calendar").orderBy("load_ts").collect():  # a small table of fixed size
        table.apply(snapshots.where(F.col("load_id") == load.load_id), load.load_ts)
    return table.with_times()
