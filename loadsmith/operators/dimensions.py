"""Type 2 dimension maintenance from full snapshots.

A snapshot is compared with the latest stored version of each business key.
New keys and keys that return after termination get a new open version; a
changed hash closes the open version and opens a successor; an open key
missing from the snapshot is closed.  Closed ranges never change.  Ranges are
half-open ``[valid_from, valid_to)`` and an open range has a NULL ``valid_to``.

Keys with conflicting snapshot rows (more than one distinct row in one load)
and rows with a NULL key are quarantined and leave their key untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import ntz_lit
from ..functions.hashing import row_hash
from .keys import assign_surrogate_keys

ACTIONS = ["insert", "update", "unchanged", "reactivate", "terminate", "error"]


def snapshot_keys(snapshot: DataFrame, key: str, tracked: Sequence[str],
                  carry: Sequence[str] = ("msg_id",)) -> DataFrame:
    """One row per non-NULL key of one load: attributes, hash and a conflict flag.

    Exact repeats count once; a key with several distinct rows is a conflict and
    gets NULL attributes and hash.
    """
    rows = snapshot.where(F.col(key).isNotNull()).select(key, *carry, *tracked).distinct()
    per_key = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.any_value(F.struct(*carry, *tracked)).alias("_row"))
    conflict = F.col("_rows") > 1
    return per_key.select(
        key, conflict.alias("conflict"),
        *[F.when(~conflict, F.col(f"_row.{c}")).alias(c) for c in [*carry, *tracked]],
        F.when(~conflict, row_hash(*[F.col(f"_row.{c}") for c in tracked])).alias("snapshot_hash"))


def latest_versions(dimension: DataFrame, key: str, id_col: str = "taba_ldd_id",
                    flag: str = "active_flag", hash_col: str = "md5_hash") -> DataFrame:
    """Per key the version with the highest id: id, flag and hash (map-side combined)."""
    top = F.max(F.struct(id_col, flag, hash_col)).alias("_top")
    return dimension.groupBy(key).agg(top).select(
        key, F.col(f"_top.{id_col}").alias("dimension_id"),
        F.col(f"_top.{flag}").alias("dimension_flag"),
        F.col(f"_top.{hash_col}").alias("dimension_hash"))


def align_snapshots(keys: DataFrame, latest: DataFrame, key: str) -> DataFrame:
    """Full outer pairing of snapshot keys and latest versions, with a presence marker per side."""
    left = keys.withColumn("in_snapshot", F.lit(True))
    right = latest.withColumn("in_dimension", F.lit(True))
    return left.join(right, key, "full_outer").withColumns({
        "in_snapshot": F.coalesce("in_snapshot", F.lit(False)),
        "in_dimension": F.coalesce("in_dimension", F.lit(False))})


def classify(aligned: DataFrame) -> Column:
    """insert, update, unchanged, reactivate, terminate or error for each aligned key."""
    open_ = F.col("dimension_flag") == "Y"
    return (F.when(F.col("conflict"), F.lit("error"))
            .when(F.col("in_snapshot") & ~F.col("in_dimension"), F.lit("insert"))
            .when(F.col("in_snapshot") & open_ & (F.col("snapshot_hash") != F.col("dimension_hash")),
                  F.lit("update"))
            .when(F.col("in_snapshot") & open_, F.lit("unchanged"))
            .when(F.col("in_snapshot"), F.lit("reactivate"))
            .when(open_, F.lit("terminate"))
            .otherwise(F.lit("unchanged")))


def scd_classify(snapshot: DataFrame, dimension: DataFrame, key: str,
                 tracked: Sequence[str]) -> DataFrame:
    """Aligned keys with their ``action``."""
    aligned = align_snapshots(snapshot_keys(snapshot, key, tracked), latest_versions(dimension, key), key)
    return aligned.withColumn("action", classify(aligned))


# Router groups: a key goes to every group whose actions include its own.
ROUTES = {"INSERT": ["insert", "update", "reactivate"], "UPDATE": ["update"],
          "UPDATE_OLD": ["terminate"]}


def route_rows(df: DataFrame, action: str = "action") -> DataFrame:
    """One row per (key row, matching router group) in column ``route``."""
    groups = [F.when(F.col(action).isin(*acts), F.lit(name)) for name, acts in ROUTES.items()]
    return df.withColumn("route", F.explode(F.array_compact(F.array(*groups))))


def scd_apply(snapshot: DataFrame, dimension: DataFrame, key: str, tracked: Sequence[str],
              load_ts, next_id_after: int) -> DataFrame:
    """The whole dimension after one snapshot load (same columns as ``dimension``)."""
    # Closes and new versions both derive from the per-key classification:
    # checkpoint it (one small row per key) so the dimension is aggregated once.
    classified = scd_classify(snapshot, dimension, key, tracked).checkpoint(eager=True)
    return scd_rewrite(classified, dimension, key, tracked, load_ts, next_id_after)


def scd_rewrite(classified: DataFrame, dimension: DataFrame, key: str, tracked: Sequence[str],
                load_ts, next_id_after: int) -> DataFrame:
    """``dimension``, or a part of it, with the versions closed and opened that its classified keys ask for.

    Closed versions get flag 'N' and ``valid_to = load_ts``; new versions get
    ids above ``next_id_after`` in key order, flag 'Y' and ``valid_from = load_ts``.
    """
    closes = (classified.where(F.col("action").isin("update", "terminate"))
              .select(F.col("dimension_id").alias("taba_ldd_id"), F.lit(True).alias("_close")))
    close = F.coalesce(F.col("_close"), F.lit(False))
    changed = {"active_flag": F.when(close, F.lit("N")).otherwise(F.col("active_flag")),
               "valid_to": F.when(close, ntz_lit(load_ts)).otherwise(F.col("valid_to"))}
    kept = dimension.join(closes, "taba_ldd_id", "left").select(
        *[changed[c].alias(c) if c in changed else F.col(c) for c in dimension.columns])
    opened = classified.where(F.col("action").isin("insert", "update", "reactivate")).select(
        key, "msg_id", F.col("snapshot_hash").alias("md5_hash"), *tracked,
        F.lit("Y").alias("active_flag"), ntz_lit(load_ts).alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    opened = assign_surrogate_keys(opened, [key], next_id_after, name="taba_ldd_id")
    return kept.unionByName(opened.select(*dimension.columns))


def scd_terminate(classified: DataFrame, key: str, load_ts) -> DataFrame:
    """Open latest versions whose key is missing from the snapshot, closed at ``load_ts``."""
    return classified.where(F.col("action") == "terminate").select(
        F.col("dimension_id").alias("taba_ldd_id"), key, F.lit("N").alias("active_flag"),
        ntz_lit(load_ts).alias("valid_to"))


def scd_history(snapshots: DataFrame, loads: DataFrame, key: str, tracked: Sequence[str],
                load_id: str = "load_id", load_ts: str = "load_ts",
                carry: Sequence[str] = ("msg_id",)) -> DataFrame:
    """Validity history of every key over all loads, in one pass (gaps and islands).

    Equivalent to applying every load in ``load_ts`` order to an empty
    dimension, but with per-key windows over at most one row per load instead
    of a rewrite of the dimension per load.  The state after each load is the
    snapshot hash when present, the previous state when the key is quarantined,
    and closed when the key is absent (a gap in the key's loads).  A version
    starts wherever the state becomes a hash different from the one before; it
    ends at the load after its last row.
    """
    w_cal = Window.orderBy(load_ts)
    # The load calendar is small and bounded, so its ordering needs no partitioning.
    calendar = loads.select(load_id, load_ts,
                            F.row_number().over(w_cal).alias("idx"),
                            F.lead(load_ts).over(w_cal).alias("next_ts"))
    rows = snapshots.where(F.col(key).isNotNull()).select(load_id, key, *carry, *tracked).distinct()
    per = rows.groupBy(load_id, key).agg(F.count(F.lit(1)).alias("_n"),
                                         F.any_value(F.struct(*tracked)).alias("_row"))
    per = per.join(F.broadcast(calendar), load_id)
    present = F.col("_n") == 1
    h = row_hash(*[F.col(f"_row.{c}") for c in tracked])
    w = Window.partitionBy(key).orderBy("idx")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    prev_idx = F.lag("idx").over(w)
    reset = present | prev_idx.isNull() | (prev_idx != F.col("idx") - 1)
    staged = per.select(key, "idx", load_ts, "next_ts", "_row", present.alias("present"),
                        F.when(present, h).alias("h"), reset.alias("reset"),
                        (prev_idx == F.col("idx") - 1).alias("adjacent"))
    staged = staged.withColumn(
        "s", F.last(F.when(F.col("reset"), F.struct(F.col("h").alias("v"))), ignorenulls=True)
        .over(running)["v"])
    staged = staged.withColumn("before", F.when(F.col("adjacent"), F.lag("s").over(w)))
    start = F.col("s").isNotNull() & (F.col("before").isNull() | (F.col("before") != F.col("s")))
    staged = staged.withColumn("start", start).withColumn(
        "vid", F.sum(F.col("start").cast("int")).over(running))
    versions = (staged.where(F.col("s").isNotNull())
                .groupBy(key, "vid").agg(
                    F.min(F.struct("idx", load_ts, "_row", "s")).alias("_first"),
                    F.max(F.struct("idx", "next_ts")).alias("_last")))
    return versions.select(
        key, *[F.col(f"_first._row.{c}").alias(c) for c in tracked],
        F.col("_first.s").alias("md5_hash"),
        F.when(F.col("_last.next_ts").isNull(), F.lit("Y")).otherwise(F.lit("N")).alias("active_flag"),
        F.col(f"_first.{load_ts}").alias("valid_from"), F.col("_last.next_ts").alias("valid_to"))


def changed_by_load(history: DataFrame, snapshot: DataFrame, key: str, tracked: Sequence[str], at, loads: DataFrame,
                    quarantined: DataFrame, load_id: str = "load_id", load_ts: str = "load_ts") -> DataFrame:
    """The keys whose history changes when the snapshot taken at time ``at`` is added to it afterwards.

    ``loads`` lists the loads that ``history`` is made of and ``quarantined`` the
    keys (with their load) that these loads left as they were.  One row per key:
    ``new``, its attributes and hash after the late load (NULL if it is absent),
    and ``until``, the time of the first later load that sets the key's state
    itself (NULL if there is none).
    """
    states = snapshot_keys(snapshot, key, tracked).select(
        key, "conflict", F.struct(*tracked, F.col("snapshot_hash").alias("md5_hash")).alias("new"))
    at = ntz_lit(at)
    open_then = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    before = history.where(open_then).select(key, F.col("md5_hash").alias("_old"))
    changed = (states.join(before, key, "full_outer")
               .where(~F.coalesce("conflict", F.lit(False)) & ~F.col("new.md5_hash").eqNullSafe(F.col("_old"))))
    # The calendar is small and bounded, so its ordering needs no partitioning.
    later = loads.where(F.col(load_ts) > at).select(
        load_id, F.col(load_ts).alias("until"), F.row_number().over(Window.orderBy(load_ts)).alias("_place"))
    skipped = quarantined.join(F.broadcast(later), load_id).select(key, "_place").distinct()
    in_a_row = F.row_number().over(Window.partitionBy(key).orderBy("_place"))
    waits = (skipped.withColumn("_rank", in_a_row).where("_rank = _place")
             .groupBy(key).agg((F.max("_place") + 1).alias("_place")))
    return (changed.join(waits, key, "left").withColumn("_place", F.coalesce("_place", F.lit(1)))
            .join(F.broadcast(later.select("_place", "until")), "_place", "left").select(key, "new", "until"))


def splice_versions(history: DataFrame, changed: DataFrame, key: str, tracked: Sequence[str], at) -> DataFrame:
    """The new versions of the keys that ``changed_by_load`` gave, from their old ones.

    The time from ``at`` to ``until`` is cut out of a key's versions and given to
    its state in the late load; neighbours with equal values then become one.
    """
    values, at = [*tracked, "md5_hash"], ntz_lit(at)
    piece = lambda start, end: F.struct(start.alias("start"), end.alias("end"))
    begin, end, until = F.col("valid_from"), F.col("valid_to"), F.col("until")
    left = F.when(begin < at, piece(begin, F.least(end, at)))  # least() skips a NULL end
    right = F.when(until.isNotNull() & (end.isNull() | (end > until)), piece(F.greatest(begin, until), end))
    kept = (history.join(changed.select(key, "until"), key)
            .select(key, *values, F.inline(F.array_compact(F.array(left, right)))))
    added = changed.where("new IS NOT NULL").select(key, "new.*", at.alias("start"), F.col("until").alias("end"))
    order = Window.partitionBy(key).orderBy("start")  # at most one version per load
    follows = F.lag("md5_hash").over(order).eqNullSafe(F.col("md5_hash")) & F.lag("end").over(order).eqNullSafe(F.col("start"))
    joined = (kept.unionByName(added).withColumn("_new", (~follows).cast("int"))
              .withColumn("_version", F.sum("_new").over(order)))
    versions = joined.groupBy(key, "_version").agg(F.min(F.struct("start", *values)).alias("_first"),
                                                   F.max(F.struct("start", "end"))["end"].alias("valid_to"))
    return versions.select(key, *[F.col(f"_first.{c}").alias(c) for c in values],
                           F.when(F.col("valid_to").isNull(), "Y").otherwise("N").alias("active_flag"),
                           F.col("_first.start").alias("valid_from"), "valid_to")
