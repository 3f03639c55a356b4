"""A ledger of position changes, posted while they stream in once their transaction group is committed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.changes import AFTER_MARKERS, BEFORE_MARKERS, DELETE, commit_groups, is_rejected, split_rejects
from ..operators.ordered import with_neighbours
from ..plans.positions import CHANGE_VALUES
from ..session import new_location
from ..sources.sinks import new_attempt, write_error_log, write_table
from ..sources.tables import MONEY, SCHEMAS, read_table
from .common import MAX_FILES, CommitLog, read_committed, run_available, stream_table

LEDGER_COLUMNS = ["change_seq", "batch_id", "position_id", "kind", "old_nominal", "new_nominal"]
# A ledger row also keeps its change, from which the next one of the position starts.
POSTED_SCHEMA = T.StructType([
    *[SCHEMAS["position_changes"][c] for c in ("change_seq", "batch_id", "position_id", "op")],
    T.StructField("kind", T.StringType()), T.StructField("old_nominal", MONEY), T.StructField("new_nominal", MONEY),
    *[SCHEMAS["position_changes"][c] for c in CHANGE_VALUES]])
# Changes that wait; ``committed`` is true if only an earlier change of their position holds them up.
HELD_SCHEMA = T.StructType([*SCHEMAS["position_changes"].fields, T.StructField("committed", T.BooleanType())])


def decided(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(changes of committed groups, changes of groups that are still open) among rows held and new.

    A group is open if it is its batch's last one and doesn't end with an
    *_AFTER marker: the next row to come may still roll it back.
    """
    marked = lambda markers: F.max(F.when(F.col("marker").isin(*markers), F.col("change_seq")))
    waiting = rows.where("committed IS NULL")
    ends = waiting.groupBy("batch_id").agg(marked(AFTER_MARKERS).alias("_after"), marked(BEFORE_MARKERS).alias("_before"))
    is_open = ((F.col("change_seq") > F.coalesce("_after", F.lit(-1))) & (F.col("change_seq") >= F.coalesce("_before", F.lit(-1))))
    bounded = waiting.join(ends, "batch_id").withColumn("_open", is_open).drop("_after", "_before")
    closed = commit_groups(bounded, "batch_id", "change_seq").where(~F.col("_open")).drop("_open")
    return closed.select(*rows.columns).unionByName(rows.where("committed")), bounded.where("_open").select(*rows.columns)


def posted(changes: DataFrame, states: DataFrame) -> DataFrame:
    """Ledger rows of ``changes``, each with the state before and after it.

    ``states`` holds the values of the positions that exist before the first of them.
    """
    near = with_neighbours(changes, ["position_id"], "change_seq", ["op", *CHANGE_VALUES])
    stored = states.select("position_id", F.struct(*CHANGE_VALUES).alias("_stored"))
    earlier = F.when(F.col("_prev.op") != DELETE, F.struct(*[F.col(f"_prev.{v}").alias(v) for v in CHANGE_VALUES]))
    removes = F.col("op") == DELETE
    old = F.col("_old")
    kind = (F.when(removes, F.when(old.isNull(), "missing").otherwise("delete")).when(old.isNull(), "insert")
            .when(old.eqNullSafe(F.struct(*CHANGE_VALUES)), "unchanged").otherwise("update"))
    return (near.join(stored, "position_id", "left")
            .withColumn("_old", F.when(F.col("_prev").isNull(), F.col("_stored")).otherwise(earlier))
            .withColumn("kind", kind).withColumn("old_nominal", F.col("_old.nominal_eur_val"))
            .withColumn("new_nominal", F.when(~removes, F.col("nominal_eur_val"))).select(*POSTED_SCHEMA.fieldNames()))


def latest_states(ledger: DataFrame, positions: DataFrame, keys: DataFrame) -> DataFrame:
    """Values of the positions in ``keys`` after their newest ledger row, or as stored if they have none."""
    newest = (ledger.join(keys, "position_id", "left_semi").groupBy("position_id")
              .agg(F.max(F.struct("change_seq", "op", *CHANGE_VALUES)).alias("_c")))
    stored = positions.join(keys, "position_id", "left_semi").join(newest, "position_id", "left_anti")
    return stored.select("position_id", *CHANGE_VALUES).unionByName(
        newest.where(F.col("_c.op") != DELETE).select("position_id", *[F.col(f"_c.{v}").alias(v) for v in CHANGE_VALUES]))


def stream_position_ledger(spark: SparkSession, root: str, out: str | None = None, source: str | None = None,
                           max_files: int | None = MAX_FILES) -> DataFrame:
    """Post position changes of committed groups, each with its kind and the nominal before and after.

    Changes arrive in the order of ``change_seq``.  A group that the next
    micro-batch may still roll back waits, and so do later changes of its
    positions, as their old values depend on it.  A micro-batch appends its
    ledger rows, what has to wait and the rejected changes to a new folder each,
    and one commit record makes them count, so a replay after a stop posts
    nothing twice.  A position's state is its newest ledger row.  The result is
    the ledger with the waiting changes posted on top, as a batch that ends now
    commits its last group.
    """
    out = out or new_location(spark, "streams", "position_ledger")
    log, positions = CommitLog(spark, f"{out}/commits"), read_table(spark, root, "positions")

    def ledger(before: int | None = None) -> DataFrame:
        return read_committed(spark, f"{out}/ledger", log, POSTED_SCHEMA, before)

    def held(before: int | None = None) -> DataFrame:
        newest = log.committed(before).orderBy(F.col("epoch").desc()).limit(1).collect()
        if not newest:
            return spark.createDataFrame([], HELD_SCHEMA)
        return spark.read.schema(HELD_SCHEMA).parquet(f"{out}/held/epoch={newest[0].epoch}/attempt={newest[0].attempt}")

    def post(changes: DataFrame, before: int | None = None) -> DataFrame:
        return posted(changes, latest_states(ledger(before), positions, changes.select("position_id").distinct()))

    def sink(batch: DataFrame, epoch: int) -> None:
        attempt = new_attempt()
        place = lambda name: f"{out}/{name}/epoch={epoch}/attempt={attempt}"
        write_error_log(split_rejects(batch)[1], place("rejected"))
        committed, still_open = decided(held(epoch).unionByName(batch.withColumn("committed", F.lit(None).cast("boolean"))))
        valid = ~is_rejected(F.col("op"))
        first_open = still_open.where(valid).groupBy("position_id").agg(F.min("change_seq").alias("_first"))
        ready = committed.where(valid).join(first_open, "position_id", "left").withColumn(
            "committed", F.coalesce(F.col("change_seq") > F.col("_first"), F.lit(False))).select(*HELD_SCHEMA.fieldNames())
        # Written once: what waits is marked, and the rest is posted from there.
        steps = spark.read.schema(HELD_SCHEMA).parquet(write_table(ready, place("decided")))
        write_table(still_open.unionByName(steps.where("committed")), place("held"))
        write_table(post(steps.where("NOT committed"), epoch), place("ledger"))
        log.record(epoch, attempt)

    changes = stream_table(spark, source or root, "position_changes", max_files=max_files)
    run_available(changes.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/_checkpoint"))
    waiting = held().where(~is_rejected(F.col("op"))).drop("committed")
    return ledger().select(*LEDGER_COLUMNS).unionByName(post(waiting).select(*LEDGER_COLUMNS))


def stream_ledger_rejects(spark: SparkSession, out: str) -> DataFrame:
    """The changes that ``stream_position_ledger`` rejected into ``out``, each once."""
    return read_committed(spark, f"{out}/rejected", CommitLog(spark, f"{out}/commits"), SCHEMAS["position_changes"])
