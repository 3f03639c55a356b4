"""The whole warehouse rebuilt from its sources in one run and published together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.validation import error_rows
from ..operators import schedules
from ..operators.changes import apply_changes, split_rejects
from ..operators.nested import fixing_rows
from ..session import new_location
from ..sources.sinks import publish_load, read_back, read_published, write_table
from ..sources.tables import read_table
from .counterparties import matchcode_account_chain
from .dimension import quarantined_snapshot_rows, replay_loads
from .feed import FEED_RULES, clean_columns, validated_feed
from .instruments import FIXING_SCHEMA, parent_columns, parsed_documents
from .positions import CHANGE_VALUES, POSITION_KEYS, POSITIONS_SCHEMA
from .trades import trade_fact_load

LOAD = "warehouse"


def diverted(target: str) -> str:
    """Name of the error log of a target table."""
    return f"{target}_errors"


def warehouse_outputs(spark: SparkSession, root: str, out: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """(target tables, error logs) by target.  What several of them read is written to ``out`` first."""
    kept = lambda df, name: read_back(spark, write_table(df, f"{out}/{name}"), df.schema)
    feed = kept(validated_feed(read_table(spark, root, "trade_feed"), keep_raw=True), "validated_feed")
    forwarded, rejected = split_rejects(read_table(spark, root, "position_changes"))
    positions = read_back(spark, write_table(apply_changes(
        read_table(spark, root, "positions"), forwarded, "position_id", "change_seq", CHANGE_VALUES, "update_else_insert"),
        f"{out}/positions"), POSITIONS_SCHEMA)
    plan, unscheduled = schedules.repayment_schedule(positions, POSITION_KEYS)
    documents = parsed_documents(spark, root)
    well_formed = documents.where("well_formed")
    snapshots = read_table(spark, root, "cpty_snapshot").join(read_table(spark, root, "load_calendar"), "load_id", "left_semi")
    targets = {
        "clean_feed": clean_columns(feed),
        "trade_fact": trade_fact_load(spark, root, f"{out}/star"),
        "counterparty_dimension": replay_loads(spark, root, read_table(spark, root, "dim_counterparty"), f"{out}/dimension"),
        "matchcode_lookup": matchcode_account_chain(spark, root).select("matchcode", "ucndg"),
        "positions": positions,
        "repayment_schedule": plan,
        "instruments": parent_columns(well_formed),
        "fixings": fixing_rows(well_formed, ["doc_id"]).select(*FIXING_SCHEMA.fieldNames()),
    }
    errors = {
        "clean_feed": error_rows(feed, FEED_RULES, ["row_id"]),
        # Published tables name the load that published them in load_id.
        "counterparty_dimension": quarantined_snapshot_rows(snapshots).withColumnRenamed("load_id", "snapshot_load_id"),
        "positions": rejected,
        "repayment_schedule": unscheduled,
        "instruments": documents.where("NOT well_formed").select("doc_id", "received_at", "payload"),
    }
    return targets, errors


def warehouse_rebuild(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild every table of the warehouse, publish them together and report the rows written and diverted.

    Targets are the clean feed, the trade fact, the counterparty dimension
    after all loads, the match-code lookup, the positions after their changes
    with the repayment schedule that follows from them, and the instruments with
    their fixings.  Source rows that can't be loaded go to an error log beside
    their target.  Readers of ``out`` (``read_published``) see all new tables
    and logs or, if the run stops early, those of the run before.
    """
    out = out or new_location(spark, "warehouse")
    targets, errors = warehouse_outputs(spark, root, new_location(spark, "warehouse_steps"))
    outputs = targets | {diverted(name): rows for name, rows in errors.items()}
    feed_rows = read_table(spark, root, "trade_feed").count()
    publish_load(spark, out, LOAD, outputs, {"the clean feed keeps every row": lambda tables: tables["clean_feed"].count() == feed_rows})

    def counted(name: str, target: str, column: str) -> DataFrame:
        rows = read_published(spark, out, name, outputs[name].schema).agg(F.count(F.lit(1)).alias("n"))
        return rows.select(F.lit(target).alias("target"), *[(F.col("n") if c == column else F.lit(0).cast("long")).alias(c)
                                                          for c in ("written_rows", "diverted_rows")])

    counts = [counted(name, name, "written_rows") for name in targets] + [counted(diverted(name), name, "diverted_rows") for name in errors]
    return reduce(DataFrame.unionByName, counts).groupBy("target").agg(
        F.sum("written_rows").alias("written_rows"), F.sum("diverted_rows").alias("diverted_rows"))
