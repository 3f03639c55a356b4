"""Counterparty snapshots compared with one another, and snapshots that arrive after later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.dimensions import changed_by_load, scd_history, splice_versions
from ..session import new_location
from ..sources.sinks import write_table
from ..sources.tables import TRACKED_ATTRIBUTES, read_table
from .dimension import KEY, calendar_load, quarantined_snapshot_rows

HISTORY_COLUMNS = [KEY, *TRACKED_ATTRIBUTES, "md5_hash", "active_flag", "valid_from", "valid_to"]


def kept(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read from there."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def add_late_load(history: DataFrame, snapshots: DataFrame, load_id: int, at, loads: DataFrame, quarantined: DataFrame,
                  out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Work one snapshot into the history made of the other ``loads``, whatever its place among them.

    Only the keys are spliced that the snapshot shows in another state than the
    history.  Returns these keys, their new versions and the whole corrected
    history, which is written to ``<out>/history``.
    """
    snapshot = snapshots.where(F.col("load_id") == load_id)
    changed = kept(changed_by_load(history, snapshot, KEY, TRACKED_ATTRIBUTES, at, loads, quarantined), f"{out}/changed_keys")
    spliced = kept(splice_versions(history, changed, KEY, TRACKED_ATTRIBUTES, at), f"{out}/spliced")
    untouched = history.join(changed.select(KEY), KEY, "left_anti")
    return changed, spliced, kept(untouched.unionByName(spliced).select(*HISTORY_COLUMNS), f"{out}/history")


def late_counterparty_load(spark: SparkSession, root: str, late_load: int = 4, out: str | None = None) -> DataFrame:
    """The versions that change when the snapshot ``late_load`` arrives after all the others.

    One row per version that is ``added``, ``removed`` or ``re-dated``, with its
    end in the old and the new history.  The corrected history is kept at
    ``<out>/corrected/history``; snapshot rows with NULL or conflicting keys at
    ``<out>/quarantine``.
    """
    out = out or new_location(spark, "dimension", "late_load")
    _, at = calendar_load(spark, root, late_load)
    snapshots = read_table(spark, root, "cpty_snapshot")
    others = read_table(spark, root, "load_calendar").where(F.col("load_id") != late_load)
    quarantined = kept(quarantined_snapshot_rows(snapshots), f"{out}/quarantine")
    conflicts = quarantined.where(F.col(KEY).isNotNull()).select("load_id", KEY).distinct()
    old = kept(scd_history(snapshots, others, KEY, TRACKED_ATTRIBUTES).select(*HISTORY_COLUMNS), f"{out}/history")
    changed, spliced, _ = add_late_load(old, snapshots, late_load, at, others, conflicts, f"{out}/corrected")
    side = lambda df, name: df.select(KEY, "valid_from", F.struct(*TRACKED_ATTRIBUTES, "valid_to").alias(name))
    both = side(old.join(changed.select(KEY), KEY, "left_semi"), "old").join(side(spliced, "new"), [KEY, "valid_from"], "full_outer")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(~F.col("old.valid_to").eqNullSafe(F.col("new.valid_to")), "re-dated"))
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        KEY, "valid_from", "change", *[F.coalesce(f"new.{c}", f"old.{c}").alias(c) for c in TRACKED_ATTRIBUTES],
        F.col("old.valid_to").alias("old_valid_to"), F.col("new.valid_to").alias("new_valid_to"))


def counterparty_change_log(spark: SparkSession, root: str, parts: int = 4096, out: str | None = None) -> DataFrame:
    """Every key and attribute that differs between one snapshot load and the load before it.

    Each load is cut into ``parts`` by key, and a checksum of every part is kept
    at ``<out>/checksums``.  Rows are compared only in parts whose checksums
    differ, so loads that repeat most of the one before them cost little more
    than their checksums.  A key with conflicting rows in either load gives no
    row; one that appears or vanishes gives a single row for ``bus_key``.
    """
    out = out or new_location(spark, "dimension", "change_log")
    # The calendar is small and bounded, so its ordering needs no partitioning.
    places = read_table(spark, root, "load_calendar").select("load_id", F.row_number().over(Window.orderBy("load_ts")).alias("place"))
    rows = read_table(spark, root, "cpty_snapshot").where(F.col(KEY).isNotNull()).distinct()
    keys = (rows.groupBy("load_id", KEY).agg(F.count(F.lit(1)).alias("n"), F.any_value(F.struct(*TRACKED_ATTRIBUTES)).alias("row"))
            .join(F.broadcast(places), "load_id")
            .select("place", F.pmod(F.xxhash64(KEY), F.lit(parts)).cast("int").alias("part"), KEY,
                    (F.col("n") == 1).alias("clean"), F.when(F.col("n") == 1, F.col("row")).alias("row")))
    states = kept(keys.repartition("place", "part").sortWithinPartitions("place", "part"), f"{out}/states")
    # NULLs are skipped by hash functions, so every value comes with a mark of its presence.
    values = [F.col(KEY), F.col("clean"), *[c for a in TRACKED_ATTRIBUTES for c in (F.col(f"row.{a}").isNull(), F.col(f"row.{a}"))]]
    digest = F.md5(F.to_json(F.struct(*[v.alias(f"v{i}") for i, v in enumerate(values)])))
    half = lambda start: F.sum(F.conv(F.substring(digest, start, 15), 16, 10).cast("decimal(20,0)"))
    checksums = kept(states.groupBy("place", "part").agg(half(1).alias("low"), half(16).alias("high"), F.count(F.lit(1)).alias("keys")),
                     f"{out}/checksums")
    sums = F.struct("low", "high", "keys")
    later = checksums.select("place", "part", sums.alias("now"))
    earlier = checksums.select((F.col("place") + 1).alias("place"), "part", sums.alias("then"))
    loads = F.broadcast(places.where("place > 1"))
    differing = later.join(earlier, ["place", "part"], "full_outer").where(~F.col("now").eqNullSafe(F.col("then"))).select("place", "part")
    side = lambda shift, name: (states.withColumn("place", F.col("place") + shift).join(differing, ["place", "part"], "left_semi")
                                .select("place", KEY, F.struct("clean", "row").alias(name)))
    pairs = side(0, "new").join(side(1, "old"), ["place", KEY], "full_outer").join(loads, "place")
    clean = F.coalesce("new.clean", F.lit(True)) & F.coalesce("old.clean", F.lit(True))
    entry = lambda name, old, new: F.struct(F.lit(name).alias("attribute"), old.alias("old_value"), new.alias("new_value"))
    whole = entry(KEY, F.when(F.col("old").isNotNull(), F.col(KEY)), F.when(F.col("new").isNotNull(), F.col(KEY)))
    fields = [F.when(~F.col(f"old.row.{a}").eqNullSafe(F.col(f"new.row.{a}")), entry(a, F.col(f"old.row.{a}"), F.col(f"new.row.{a}")))
              for a in TRACKED_ATTRIBUTES]
    one_sided = F.col("old").isNull() | F.col("new").isNull()
    return pairs.where(clean).select("load_id", KEY, F.inline(F.when(one_sided, F.array(whole)).otherwise(F.array_compact(F.array(*fields)))))


COUNTERPARTY_CHANGE_LOG_SQL = """
WITH l AS (SELECT load_id, row_number() OVER (ORDER BY load_ts) AS i FROM load_calendar),
     k AS (SELECT i, bus_key, count(*) AS n, any_value({'status': status, 'segment': segment,
                  'country_code': country_code, 'rating': rating}) AS r
           FROM (SELECT DISTINCT * FROM cpty_snapshot WHERE bus_key IS NOT NULL) JOIN l USING (load_id) GROUP BY 1, 2),
     p AS (SELECT coalesce(a.i, b.i + 1) AS i, coalesce(a.bus_key, b.bus_key) AS bus_key, a.r AS new, b.r AS old,
                  a.n AS new_rows, b.n AS old_rows
           FROM k a FULL JOIN k b ON a.i = b.i + 1 AND a.bus_key = b.bus_key),
     c AS (SELECT load_id, p.* FROM p JOIN l USING (i)
           WHERE i > 1 AND coalesce(new_rows, 1) = 1 AND coalesce(old_rows, 1) = 1)
SELECT load_id, bus_key, 'bus_key' AS attribute, CASE WHEN old_rows = 1 THEN bus_key END AS old_value,
       CASE WHEN new_rows = 1 THEN bus_key END AS new_value FROM c WHERE old_rows IS NULL OR new_rows IS NULL
UNION ALL SELECT load_id, bus_key, a.name, a.old, a.new
FROM (SELECT load_id, bus_key, unnest([{'name': 'status', 'old': old.status, 'new': new.status},
             {'name': 'segment', 'old': old.segment, 'new': new.segment},
             {'name': 'country_code', 'old': old.country_code, 'new': new.country_code},
             {'name': 'rating', 'old': old.rating, 'new': new.rating}]) AS a
      FROM c WHERE old_rows = 1 AND new_rows = 1) WHERE a.old IS DISTINCT FROM a.new
"""
