"""Feed files taken in one by one as they land in a folder, each in a micro-batch of its own."""

from __future__ import annotations

import json
import time
from collections.abc import Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..plans.feed import CLEAN_SCHEMA, validated_feed
from ..sources.sinks import new_attempt, path_exists, write_text
from ..sources.tables import SCHEMAS

WHOLE_STAGE = "spark.sql.codegen.wholeStage"
PARTS = [T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())]
BATCH_SCHEMA = T.StructType([*PARTS, T.StructField("seconds", T.DoubleType())])
ARRIVED_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("source_file", T.StringType()), *PARTS])


def take_in_files(spark: SparkSession, landing: str, out: str, lanes: Sequence[str] = ("*.parquet",)) -> None:
    """Validate every new file of ``landing`` and append its rows to the clean table in ``out``.

    Each micro-batch takes one file.  It writes the rows to a new folder and then
    a record with the seconds it took, which makes them visible.  A batch that
    was cut off is repeated by the next run, and only one complete attempt is read.
    Small files leave most of a cluster idle, so files can arrive in several
    ``lanes``, patterns of paths without common files, each a stream of its own.
    Their number and order must stay the same between runs.

    The checks of all fields in one generated method are too long for the JVM to
    compile, so the streams run without whole-stage code generation.
    """
    def start(lane: int, pattern: str) -> StreamingQuery:
        def sink(batch: DataFrame, number: int) -> None:
            started, attempt, batch_id = time.monotonic(), new_attempt(), number * len(lanes) + lane
            # The record below makes the rows visible; a marker file would be one more file per batch.
            (batch.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
             .parquet(f"{out}/clean/batch_id={batch_id}/attempt={attempt}"))
            record = {"batch_id": batch_id, "attempt": attempt, "seconds": max(time.monotonic() - started, 1e-6)}
            write_text(spark, f"{out}/batches/{batch_id}-{attempt}.json", json.dumps(record))

        files = spark.readStream.schema(SCHEMAS["trade_feed"]).option("maxFilesPerTrigger", 1).parquet(f"{landing}/{pattern}")
        checked = validated_feed(files, keep=["row_id", "source_file"]).select(*CLEAN_SCHEMA.fieldNames(), "source_file")
        return (checked.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/_checkpoint/{lane}")
                .trigger(availableNow=True).start())

    before = spark.conf.get(WHOLE_STAGE)
    spark.conf.set(WHOLE_STAGE, "false")
    try:
        queries = [start(lane, pattern) for lane, pattern in enumerate(lanes)]  # each keeps the settings of its start
    finally:
        spark.conf.set(WHOLE_STAGE, before)
    failures = []
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException as error:  # the other lanes go on to their ends
            failures.append(error)
    if failures:
        raise failures[0]


def arrived_rows(spark: SparkSession, out: str) -> DataFrame:
    """The clean table with ``source_file``, ``batch_id`` and the ``seconds`` its micro-batch took."""
    if not path_exists(spark, f"{out}/clean"):
        return spark.createDataFrame([], T.StructType([*ARRIVED_SCHEMA.fields, BATCH_SCHEMA["seconds"]])).drop("attempt")
    batches = (spark.read.schema(BATCH_SCHEMA).json(f"{out}/batches").groupBy("batch_id")
               .agg(F.max_by("seconds", "attempt").alias("seconds"), F.max("attempt").alias("attempt")))
    rows = spark.read.schema(ARRIVED_SCHEMA).option("basePath", f"{out}/clean").parquet(f"{out}/clean")
    return rows.join(batches, ["batch_id", "attempt"]).drop("attempt")


def file_arrivals(spark: SparkSession, out: str) -> DataFrame:
    """One row per file taken in: its micro-batch, rows, failing rows and the seconds that the micro-batch took."""
    return arrived_rows(spark, out).groupBy("source_file", "batch_id").agg(
        F.count(F.lit(1)).alias("feed_rows"), F.count_if(F.col("error_flag") == "E").alias("failing_rows"), F.max("seconds").alias("seconds"))
