"""Streaming jobs.  Each keeps its progress in a checkpoint under its output
folder, so running it again after a stop resumes without loss or repeats."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.validation import error_rows
from ..operators.changes import split_rejects
from ..plans.dimension import DIMENSION_SCHEMA, apply_snapshot
from ..plans.feed import CLEAN_SCHEMA, ERROR_LOG_SCHEMA, FEED_RULES, clean_columns, validated_feed
from ..plans.positions import CHANGE_VALUES, POSITIONS_SCHEMA
from ..plans.trades import LAST_TRADE_PRODUCT_TYPES, LAST_TRADE_QUANTITIES, LAST_TRADE_SCHEMA
from ..session import new_location
from ..sources.sinks import append_rows, new_attempt, path_exists, write_table
from ..sources.tables import SCHEMAS, read_table
from .common import MAX_FILES, BucketedTable, CommitLog, VersionedTable, read_committed, run_available, stream_table


def feed_stream_ingest(spark: SparkSession, root: str, out: str | None = None,
                       source: str | None = None, max_files: int | None = MAX_FILES) -> DataFrame:
    """Validate feed rows as they arrive; append clean rows and failing rows per micro-batch.

    Each micro-batch writes its own partition of the clean table and of the
    error log, overwriting it when the batch is replayed, so rows are never
    lost or written twice across restarts.  Returns the clean table.
    """
    out = out or new_location(spark, "streams", "feed_ingest")

    log = CommitLog(spark, f"{out}/commits")

    def sink(batch: DataFrame, epoch: int) -> None:
        checked = validated_feed(batch, keep_raw=True).persist(StorageLevel.MEMORY_AND_DISK)
        attempt = new_attempt()
        try:
            write_table(clean_columns(checked), f"{out}/clean/epoch={epoch}/attempt={attempt}")
            write_table(error_rows(checked, FEED_RULES, ["row_id"]), f"{out}/errors/epoch={epoch}/attempt={attempt}")
        finally:
            checked.unpersist()
        log.record(epoch, attempt)

    stream = stream_table(spark, source or root, "trade_feed", max_files=max_files)
    run_available(stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/_checkpoint"))
    return read_committed(spark, f"{out}/clean", log, CLEAN_SCHEMA)


def feed_stream_errors(spark: SparkSession, out: str) -> DataFrame:
    """The error log written by ``feed_stream_ingest`` into ``out``."""
    return read_committed(spark, f"{out}/errors", CommitLog(spark, f"{out}/commits"), ERROR_LOG_SCHEMA)


def stream_last_trade_per_code(spark: SparkSession, root: str, out: str | None = None,
                               source: str | None = None, max_files: int | None = MAX_FILES) -> DataFrame:
    """Keep the last qualifying trade per code while trades stream in, in any order.

    The per-code maximum lives in the streaming state store (checkpointed); each
    micro-batch rewrites only the buckets of the codes whose last trade changed.
    """
    out = out or new_location(spark, "streams", "last_trade_per_code")
    table = BucketedTable(spark, f"{out}/table", LAST_TRADE_SCHEMA, "sor_trans_code",
                          lambda: spark.createDataFrame([], LAST_TRADE_SCHEMA))
    trades = stream_table(spark, source or root, "trades", max_files=max_files)
    keep = (F.col("product_type").isin(*LAST_TRADE_PRODUCT_TYPES)
            & F.col("trade_qty").isin(*LAST_TRADE_QUANTITIES))
    latest = (trades.where(keep).groupBy("sor_trans_code")
              .agg(F.max(F.struct("sor_trans_id", "trade_time", "trade_price", "trans_netamount")).alias("t"))
              .select("sor_trans_code", F.col("t.sor_trans_id").alias("sor_trans_id"),
                      F.to_date("t.trade_time").alias("trade_day"), F.col("t.trade_price").alias("trade_price"),
                      F.col("t.trans_netamount").alias("trans_netamount")))

    run_available(latest.writeStream.outputMode("update").foreachBatch(table.put)
                  .option("checkpointLocation", f"{out}/_checkpoint"))
    return table.current()


def stream_position_upserts(spark: SparkSession, root: str, out: str | None = None,
                            source: str | None = None, buckets: int = 64, max_files: int | None = MAX_FILES) -> DataFrame:
    """Merge the position change stream into the positions table, batch by batch.

    Per key the batch's last valid change wins: a delete removes the row;
    otherwise the row takes the change's values and keeps the stored
    attributes unless the key was deleted earlier.  Rejected changes go to a
    log.  The table is kept in hash buckets of the key, and a micro-batch
    rewrites only the buckets its keys fall in.
    """
    out = out or new_location(spark, "streams", "position_upserts")
    table = BucketedTable(spark, f"{out}/table", POSITIONS_SCHEMA, "position_id",
                          lambda: read_table(spark, root, "positions"), buckets)
    rejects = CommitLog(spark, f"{out}/rejected_commits")
    attributes = [c for c in POSITIONS_SCHEMA.fieldNames() if c != "position_id" and c not in CHANGE_VALUES]

    def sink(batch: DataFrame, epoch: int) -> None:
        forwarded, rejected = split_rejects(batch)
        attempt = new_attempt()
        write_table(rejected, f"{out}/rejected/epoch={epoch}/attempt={attempt}")
        rejects.record(epoch, attempt)
        # Deletes only matter for keys whose last change is another one: then all of them came earlier.
        per_key = forwarded.groupBy("position_id").agg(
            F.max(F.struct("change_seq", "op", *CHANGE_VALUES)).alias("c"),
            F.count_if(F.col("op") == 2).alias("_deletes"))
        per_key = table.bucket_of(per_key).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = per_key.select("bucket").distinct()
            current = table.current(before=epoch, buckets=touched)
            untouched = current.join(per_key.select("position_id"), "position_id", "left_anti")
            changed = (per_key.where(F.col("c.op") != 2)
                       .join(current.select("position_id", *attributes), "position_id", "left")
                       .select("position_id",
                               *[F.when(F.col("_deletes") == 0, F.col(a)).alias(a) for a in attributes],
                               *[F.col(f"c.{v}").alias(v) for v in CHANGE_VALUES]))
            table.commit(untouched.unionByName(changed.select(*POSITIONS_SCHEMA.fieldNames())), touched, epoch)
        finally:
            per_key.unpersist()

    changes = stream_table(spark, source or root, "position_changes", max_files=max_files)
    run_available(changes.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/_checkpoint"))
    return table.current()


def stream_rejected_changes(spark: SparkSession, out: str) -> DataFrame:
    """The changes that ``stream_position_upserts`` rejected into ``out``, each once."""
    return read_committed(spark, f"{out}/rejected", CommitLog(spark, f"{out}/rejected_commits"),
                          SCHEMAS["position_changes"])


HOURLY_SCHEMA = T.StructType([
    T.StructField("trans_code", T.StringType()), T.StructField("hour_start", T.TimestampNTZType()),
    T.StructField("hour_end", T.TimestampNTZType()), T.StructField("feed_rows", T.LongType())])


def feed_volume_by_hour_stream(spark: SparkSession, root: str, out: str | None = None,
                               source: str | None = None, delay: str = "2 hours",
                               max_files: int | None = None) -> DataFrame:
    """Feed rows per trade code and arrival hour; an hour is final once the watermark passes it.

    Rows arriving later than ``delay`` behind the newest arrival are dropped; the
    file sink appends only closed hours, exactly once.  By default a micro-batch
    takes all files that have arrived, as the order of files would otherwise
    decide which rows of a backlog are late.
    """
    out = out or new_location(spark, "streams", "feed_volume_by_hour")
    feed = stream_table(spark, source or root, "trade_feed", max_files=max_files)
    counts = (feed.withColumn("arrived", F.col("received_at").cast("timestamp"))
              .withWatermark("arrived", delay)
              .groupBy(F.window("arrived", "1 hour"), "trans_code").agg(F.count(F.lit(1)).alias("feed_rows"))
              .select("trans_code", F.col("window.start").cast("timestamp_ntz").alias("hour_start"),
                      F.col("window.end").cast("timestamp_ntz").alias("hour_end"), "feed_rows"))
    run_available(counts.writeStream.outputMode("append").format("parquet")
                  .option("path", f"{out}/hours").option("checkpointLocation", f"{out}/_checkpoint"))
    return spark.read.schema(HOURLY_SCHEMA).parquet(f"{out}/hours")


COUNTERPARTY_PROGRESS = T.StructType([T.StructField("epoch", T.LongType()),
                                      T.StructField("load_ts", T.TimestampNTZType())])


def stream_counterparty_loads(spark: SparkSession, root: str, out: str | None = None,
                              source: str | None = None, max_files: int | None = MAX_FILES) -> DataFrame:
    """Apply counterparty snapshot rows to the dimension load by load as they stream in.

    Arriving rows are staged.  A load is complete once rows of a later
    calendar load arrive; every micro-batch then applies, in time order, the
    complete loads not yet applied (calendar loads without rows are empty
    snapshots, which close every open version) and commits the dimension.
    The result is the committed dimension with the loads still open (the
    newest ones) applied on top, so it equals applying every load seen so far;
    rows of a load arriving after it has been applied are too late: they are
    not applied but reported by ``late_counterparty_rows``.
    """
    out = out or new_location(spark, "streams", "counterparty_loads")
    table = VersionedTable(spark, f"{out}/table", DIMENSION_SCHEMA,
                           lambda: read_table(spark, root, "dim_counterparty"))
    staged_log = CommitLog(spark, f"{out}/staged_commits")
    calendar = read_table(spark, root, "load_calendar")
    snapshot_schema = SCHEMAS["cpty_snapshot"]

    def staged() -> DataFrame:
        return read_committed(spark, f"{out}/staged", staged_log, snapshot_schema)

    def apply_loads(state: DataFrame, rows: DataFrame, loads: list, step_root: str) -> DataFrame:
        for load in loads:
            snapshot = rows.where(F.col("load_id") == load.load_id)
            step = f"{step_root}/{new_attempt()}"
            write_table(apply_snapshot(spark, state, snapshot, load.load_ts), step)
            state = spark.read.schema(DIMENSION_SCHEMA).parquet(step)
        return state

    def sink(batch: DataFrame, epoch: int) -> None:
        attempt = new_attempt()
        done = _applied_until(spark, out, epoch)
        applied = calendar.where(F.col("load_ts") <= F.lit(done)).select("load_id")
        write_table(batch, f"{out}/staged/epoch={epoch}/attempt={attempt}")
        write_table(batch.join(applied, "load_id", "left_semi"), f"{out}/late/epoch={epoch}/attempt={attempt}")
        staged_log.record(epoch, attempt)
        rows = staged()
        newest = rows.join(calendar, "load_id").agg(F.max("load_ts")).first()[0]
        complete = calendar.where(F.col("load_ts") < F.lit(newest)) if newest is not None else None
        if complete is None:
            return
        if done is not None:
            complete = complete.where(F.col("load_ts") > F.lit(done))
        # The calendar is a small, fixed-size table; its rows drive the load loop.
        loads = complete.orderBy("load_ts").collect()
        if not loads:
            return
        state = apply_loads(table.latest(before=epoch), rows, loads, f"{out}/work/epoch={epoch}")
        table.commit(state, epoch)
        append_rows(spark.createDataFrame([(epoch, loads[-1].load_ts)], COUNTERPARTY_PROGRESS), f"{out}/progress")

    snapshots = stream_table(spark, source or root, "cpty_snapshot", max_files=max_files)
    run_available(snapshots.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/_checkpoint"))
    rows = staged()
    newest = rows.join(calendar, "load_id").agg(F.max("load_ts")).first()[0]
    done = _applied_until(spark, out, None)
    if newest is None or (done is not None and done >= newest):
        return table.latest()
    open_loads = calendar.where(F.col("load_ts") <= F.lit(newest))
    if done is not None:
        open_loads = open_loads.where(F.col("load_ts") > F.lit(done))
    return apply_loads(table.latest(), rows, open_loads.orderBy("load_ts").collect(), f"{out}/view/{new_attempt()}")


def late_counterparty_rows(spark: SparkSession, out: str) -> DataFrame:
    """Snapshot rows that reached ``stream_counterparty_loads`` after their load had been applied."""
    return read_committed(spark, f"{out}/late", CommitLog(spark, f"{out}/staged_commits"), SCHEMAS["cpty_snapshot"])


def _applied_until(spark: SparkSession, out: str, epoch: int | None):
    if not path_exists(spark, f"{out}/progress"):
        return None
    progress = spark.read.schema(COUNTERPARTY_PROGRESS).parquet(f"{out}/progress")
    if epoch is not None:
        progress = progress.where(F.col("epoch") < epoch)
    return progress.agg(F.max("load_ts")).first()[0]


STREAM_POSITION_UPSERTS_SQL = """
WITH v AS (SELECT * FROM position_changes WHERE op IN (0, 1, 2)),
     c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY position_id ORDER BY change_seq DESC) AS rn
                          FROM v) WHERE rn = 1),
     d AS (SELECT DISTINCT v.position_id FROM v JOIN c USING (position_id)
           WHERE v.op = 2 AND v.change_seq < c.change_seq)
SELECT p.* FROM positions p WHERE p.position_id NOT IN (SELECT position_id FROM c)
UNION ALL
SELECT c.position_id,
       CASE WHEN d.position_id IS NULL THEN p.actual_date END,
       CASE WHEN d.position_id IS NULL THEN p.instrument_isin_key END,
       CASE WHEN d.position_id IS NULL THEN p.custody_account_key END,
       c.nominal_eur_val, c.interval_type,
       CASE WHEN d.position_id IS NULL THEN p.first_payment_date END,
       CASE WHEN d.position_id IS NULL THEN p.last_payment_date END,
       c.amortization_type_tr
FROM c LEFT JOIN positions p ON p.position_id = c.position_id LEFT JOIN d ON d.position_id = c.position_id
WHERE c.op <> 2
"""
