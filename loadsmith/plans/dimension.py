"""Counterparty dimension jobs: classification, loads, replay, rebuild and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import ntz_lit
from ..functions.hashing import row_hash
from ..operators.dimensions import (latest_versions, route_rows, scd_apply, scd_classify,
                                    scd_history, scd_terminate, snapshot_keys, align_snapshots)
from ..operators.selection import version_heads
from ..session import new_location
from ..sources.sinks import read_back, write_table
from ..sources.tables import SCHEMAS, TRACKED_ATTRIBUTES, read_table

KEY = "bus_key"
DIMENSION_SCHEMA = SCHEMAS["dim_counterparty"]


def calendar_load(spark: SparkSession, root: str, load_id: int | None) -> tuple[int, dt.datetime]:
    """The chosen load (default the first by id) and its load time."""
    calendar = read_table(spark, root, "load_calendar")
    if load_id is None:
        row = calendar.orderBy("load_id").select("load_id", "load_ts").first()
    else:
        row = calendar.where(F.col("load_id") == load_id).select("load_id", "load_ts").first()
    if row is None:
        raise ValueError(f"load {load_id} is not in the load calendar")
    return row.load_id, row.load_ts


def _snapshot(spark: SparkSession, root: str, load_id: int) -> DataFrame:
    return read_table(spark, root, "cpty_snapshot").where(F.col("load_id") == load_id)


def _classified(spark: SparkSession, root: str, load_id: int | None) -> tuple[DataFrame, dt.datetime]:
    lid, ts = calendar_load(spark, root, load_id)
    dim = read_table(spark, root, "dim_counterparty")
    return scd_classify(_snapshot(spark, root, lid), dim, KEY, TRACKED_ATTRIBUTES), ts


def counterparty_row_hash(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of the tracked attributes of every distinct snapshot row."""
    rows = read_table(spark, root, "cpty_snapshot").where(F.col(KEY).isNotNull()).distinct()
    return rows.select("load_id", KEY, row_hash(*TRACKED_ATTRIBUTES).alias("md5_hash"))


def _sql_hash(prefix: str = "") -> str:
    parts = [f"CASE WHEN {prefix}{c} IS NULL THEN 'N' ELSE length({prefix}{c}) || ':' || {prefix}{c} END"
             for c in TRACKED_ATTRIBUTES]
    return "md5(" + " || ".join(parts) + ")"


COUNTERPARTY_ROW_HASH_SQL = f"""
SELECT load_id, bus_key, {_sql_hash()} AS md5_hash
FROM (SELECT DISTINCT * FROM cpty_snapshot WHERE bus_key IS NOT NULL)
"""


def snapshot_dimension_alignment(spark: SparkSession, root: str, load_id: int | None = None) -> DataFrame:
    """One load's keys paired with the latest stored version, keeping keys missing on either side."""
    lid, _ = calendar_load(spark, root, load_id)
    keys = snapshot_keys(_snapshot(spark, root, lid), KEY, TRACKED_ATTRIBUTES)
    latest = latest_versions(read_table(spark, root, "dim_counterparty"), KEY)
    return align_snapshots(keys, latest, KEY).select(
        KEY, "in_snapshot", "in_dimension", "snapshot_hash", "dimension_hash", "dimension_flag",
        "dimension_id")


def _alignment_sql(load: str) -> str:
    return f"""
WITH s AS (SELECT bus_key, count(*) AS n, any_value({_sql_hash()}) AS h
           FROM (SELECT DISTINCT * FROM cpty_snapshot WHERE load_id = {load} AND bus_key IS NOT NULL)
           GROUP BY bus_key),
     d AS (SELECT bus_key, taba_ldd_id, active_flag, md5_hash FROM (
             SELECT *, row_number() OVER (PARTITION BY bus_key ORDER BY taba_ldd_id DESC) AS rn
             FROM dim_counterparty) WHERE rn = 1)
SELECT coalesce(s.bus_key, d.bus_key) AS bus_key, s.bus_key IS NOT NULL AS in_snapshot,
       d.bus_key IS NOT NULL AS in_dimension, CASE WHEN s.n = 1 THEN s.h END AS snapshot_hash,
       d.md5_hash AS dimension_hash, d.active_flag AS dimension_flag, d.taba_ldd_id AS dimension_id,
       coalesce(s.n > 1, false) AS conflict
FROM s FULL OUTER JOIN d ON s.bus_key = d.bus_key
"""


FIRST_LOAD = "(SELECT min(load_id) FROM load_calendar)"
FIRST_LOAD_TS = "(SELECT load_ts FROM load_calendar ORDER BY load_id LIMIT 1)"

SNAPSHOT_DIMENSION_ALIGNMENT_SQL = f"""
SELECT bus_key, in_snapshot, in_dimension, snapshot_hash, dimension_hash, dimension_flag, dimension_id
FROM ({_alignment_sql(FIRST_LOAD)})
"""

_ACTION_SQL = """
CASE WHEN conflict THEN 'error'
     WHEN in_snapshot AND NOT in_dimension THEN 'insert'
     WHEN in_snapshot AND dimension_flag = 'Y' AND snapshot_hash <> dimension_hash THEN 'update'
     WHEN in_snapshot AND dimension_flag = 'Y' THEN 'unchanged'
     WHEN in_snapshot THEN 'reactivate'
     WHEN dimension_flag = 'Y' THEN 'terminate'
     ELSE 'unchanged' END"""

CLASSIFIED_SQL = f"SELECT *, {_ACTION_SQL} AS action FROM ({_alignment_sql(FIRST_LOAD)})"


def counterparty_load_classification(spark: SparkSession, root: str, load_id: int | None = None) -> DataFrame:
    """Each key of one load labelled insert, update, terminate, reactivate, unchanged or error."""
    classified, _ = _classified(spark, root, load_id)
    return classified.select(KEY, "action")


COUNTERPARTY_LOAD_CLASSIFICATION_SQL = f"SELECT bus_key, action FROM ({CLASSIFIED_SQL})"


def route_snapshot_groups(spark: SparkSession, root: str, load_id: int | None = None) -> DataFrame:
    """Each key of one load in every router group it matches: INSERT, UPDATE, UPDATE_OLD."""
    classified, _ = _classified(spark, root, load_id)
    return route_rows(classified).select(KEY, "route")


ROUTE_SNAPSHOT_GROUPS_SQL = f"""
SELECT bus_key, 'INSERT' AS route FROM ({CLASSIFIED_SQL}) WHERE action IN ('insert', 'update', 'reactivate')
UNION ALL SELECT bus_key, 'UPDATE' FROM ({CLASSIFIED_SQL}) WHERE action = 'update'
UNION ALL SELECT bus_key, 'UPDATE_OLD' FROM ({CLASSIFIED_SQL}) WHERE action = 'terminate'
"""


def counterparty_terminations(spark: SparkSession, root: str, load_id: int | None = None) -> DataFrame:
    """Open latest versions whose key is missing from the load, closed at the load time."""
    classified, ts = _classified(spark, root, load_id)
    return scd_terminate(classified, KEY, ts)


COUNTERPARTY_TERMINATIONS_SQL = f"""
SELECT dimension_id AS taba_ldd_id, bus_key, 'N' AS active_flag, {FIRST_LOAD_TS} AS valid_to
FROM ({CLASSIFIED_SQL}) WHERE action = 'terminate'
"""


def quarantined_snapshot_rows(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows with a NULL key or a key with conflicting rows, with the reason."""
    distinct_rows = snapshot.where(F.col(KEY).isNotNull()).distinct()
    conflicts = (distinct_rows.groupBy("load_id", KEY).agg(F.count(F.lit(1)).alias("_n"))
                 .where(F.col("_n") > 1).select("load_id", KEY))
    null_keys = snapshot.where(F.col(KEY).isNull()).withColumn("reason", F.lit("null_key"))
    conflicting = snapshot.join(conflicts, ["load_id", KEY], "left_semi").withColumn(
        "reason", F.lit("conflicting_rows"))
    return null_keys.unionByName(conflicting)


def apply_snapshot(spark: SparkSession, dimension: DataFrame, snapshot: DataFrame,
                   load_ts: dt.datetime) -> DataFrame:
    """The dimension after one load; new ids go above the current maximum id."""
    top = dimension.agg(F.max("taba_ldd_id")).first()[0]
    return scd_apply(snapshot, dimension, KEY, TRACKED_ATTRIBUTES, load_ts, int(top or 0))


def counterparty_dimension_load(spark: SparkSession, root: str, load_id: int | None = None,
                                out: str | None = None) -> DataFrame:
    """Apply one full snapshot to the stored dimension; write quarantine and the new state."""
    out = out or new_location(spark, "dimension", "load")
    lid, ts = calendar_load(spark, root, load_id)
    snapshot = _snapshot(spark, root, lid)
    write_table(quarantined_snapshot_rows(snapshot), f"{out}/quarantine")
    dim = read_table(spark, root, "dim_counterparty")
    path = write_table(apply_snapshot(spark, dim, snapshot, ts), f"{out}/dimension")
    return read_back(spark, path, DIMENSION_SCHEMA)


COUNTERPARTY_DIMENSION_LOAD_SQL = f"""
WITH c AS ({CLASSIFIED_SQL}),
     s AS (SELECT * FROM (SELECT DISTINCT * FROM cpty_snapshot WHERE load_id = {FIRST_LOAD})
           WHERE bus_key IS NOT NULL),
     mx AS (SELECT max(taba_ldd_id) AS m FROM dim_counterparty)
SELECT d.taba_ldd_id, d.msg_id, d.bus_key, d.md5_hash, d.status, d.segment, d.country_code, d.rating,
       CASE WHEN c.action IN ('update', 'terminate') THEN 'N' ELSE d.active_flag END AS active_flag,
       d.valid_from,
       CASE WHEN c.action IN ('update', 'terminate') THEN {FIRST_LOAD_TS} ELSE d.valid_to END AS valid_to
FROM dim_counterparty d LEFT JOIN c ON c.dimension_id = d.taba_ldd_id
UNION ALL
SELECT (SELECT m FROM mx) + row_number() OVER (ORDER BY c.bus_key), s.msg_id, c.bus_key, c.snapshot_hash,
       s.status, s.segment, s.country_code, s.rating, 'Y', {FIRST_LOAD_TS}, CAST(NULL AS TIMESTAMP)
FROM c JOIN s ON s.bus_key = c.bus_key
WHERE c.action IN ('insert', 'update', 'reactivate')
"""


def _calendar_rows(spark: SparkSession, root: str) -> list:
    # The load calendar is a small, fixed-size table: its rows drive the load loop.
    return read_table(spark, root, "load_calendar").orderBy("load_ts").select("load_id", "load_ts").collect()


def replay_loads(spark: SparkSession, root: str, dimension: DataFrame, out: str) -> DataFrame:
    """Apply every calendar load in time order, writing the dimension between loads."""
    snapshots = read_table(spark, root, "cpty_snapshot")
    # Quarantine of every load in one pass: rows are grouped by (load, key) anyway.
    write_table(quarantined_snapshot_rows(snapshots), f"{out}/quarantine", partition_by=["load_id"])
    state = dimension
    for i, load in enumerate(_calendar_rows(spark, root)):
        snapshot = snapshots.where(F.col("load_id") == load.load_id)
        path = write_table(apply_snapshot(spark, state, snapshot, load.load_ts), f"{out}/state/{i:05d}")
        state = read_back(spark, path, DIMENSION_SCHEMA)
    return state


def counterparty_dimension_replay(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The stored dimension brought up to date by applying every snapshot load in order."""
    out = out or new_location(spark, "dimension", "replay")
    return replay_loads(spark, root, read_table(spark, root, "dim_counterparty"), out)


def counterparty_history_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """The full validity history rebuilt from all snapshot loads, starting empty."""
    history = scd_history(read_table(spark, root, "cpty_snapshot"),
                          read_table(spark, root, "load_calendar"), KEY, TRACKED_ATTRIBUTES)
    return history.select(KEY, *TRACKED_ATTRIBUTES, "md5_hash", "active_flag", "valid_from", "valid_to")


def active_counterparties_per_load(spark: SparkSession, root: str) -> DataFrame:
    """Active, opened, closed and reactivated counts after each load of the rebuilt history."""
    history = counterparty_history_rebuild(spark, root)
    by_key = Window.partitionBy(KEY).orderBy("valid_from")
    prev_to = F.lag("valid_to").over(by_key)
    versions = history.select("valid_from", "valid_to",
                              (prev_to.isNotNull() & (prev_to < F.col("valid_from"))).alias("reactivated"))
    opens = versions.groupBy(F.col("valid_from").alias("ts")).agg(
        F.count(F.lit(1)).alias("opened"), F.count_if("reactivated").alias("reactivated"))
    closes = (versions.where(F.col("valid_to").isNotNull())
              .groupBy(F.col("valid_to").alias("ts")).agg(F.count(F.lit(1)).alias("closed")))
    calendar = read_table(spark, root, "load_calendar").select("load_id", "load_ts")
    # One row per calendar load: the running count needs no partitioning.
    per_load = (calendar.join(opens, calendar.load_ts == opens.ts, "left").drop("ts")
                .join(closes, calendar.load_ts == closes.ts, "left").drop("ts")
                .fillna(0, ["opened", "reactivated", "closed"]))
    running = Window.orderBy("load_ts").rowsBetween(Window.unboundedPreceding, 0)
    return per_load.select(
        "load_id", "load_ts",
        (F.sum("opened").over(running) - F.sum("closed").over(running)).cast("long").alias("active"),
        F.col("opened").cast("long"), F.col("closed").cast("long"), F.col("reactivated").cast("long"))


def counterparties_active_as_of(spark: SparkSession, root: str,
                                at: dt.datetime = dt.datetime(2023, 6, 30)) -> DataFrame:
    """Dimension versions active at ``at`` (half-open ranges)."""
    dim = read_table(spark, root, "dim_counterparty")
    active = (F.col("valid_from") <= ntz_lit(at)) & (
        F.col("valid_to").isNull() | (ntz_lit(at) < F.col("valid_to")))
    return dim.where(active).select("taba_ldd_id", KEY, *TRACKED_ATTRIBUTES)


COUNTERPARTIES_ACTIVE_AS_OF_SQL = """
SELECT taba_ldd_id, bus_key, status, segment, country_code, rating FROM dim_counterparty
WHERE valid_from <= TIMESTAMP '2023-06-30 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2023-06-30 00:00:00' < valid_to)
"""


def dimension_version_heads(spark: SparkSession, root: str) -> DataFrame:
    """Highest version id per (message, key, hash), sorted by key."""
    dim = read_table(spark, root, "dim_counterparty")
    return version_heads(dim, ["msg_id", KEY, "md5_hash"], "taba_ldd_id").orderBy(KEY)


DIMENSION_VERSION_HEADS_SQL = """
SELECT max(taba_ldd_id) AS taba_ldd_id, msg_id, bus_key, md5_hash FROM dim_counterparty
GROUP BY msg_id, bus_key, md5_hash ORDER BY bus_key
"""


def dimension_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Versions that break the history rules, one row per version and problem.

    Overlaps are found without pairing versions: in start order, a non-empty
    range overlaps an earlier one when the running maximum end before it is
    past its start, and a later one when the next non-empty start is before
    its end.
    """
    dim = read_table(spark, root, "dim_counterparty")
    nonempty = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    far = F.lit(dt.datetime(9999, 12, 31)).cast("timestamp_ntz")
    end = F.when(nonempty, F.coalesce("valid_to", far))
    start_if = F.when(nonempty, F.col("valid_from"))
    by_key = Window.partitionBy(KEY)
    ordered = by_key.orderBy("valid_from", "taba_ldd_id")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    after = ordered.rowsBetween(1, Window.unboundedFollowing)
    flagged = dim.select(
        "taba_ldd_id", KEY,
        (F.count_if(F.col("active_flag") == "Y").over(by_key) > 1) & (F.col("active_flag") == "Y"),
        nonempty & ((F.max(end).over(before) > F.col("valid_from"))
                    | (F.min(start_if).over(after) < F.coalesce("valid_to", far))),
        F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from")),
        ((F.col("active_flag") == "Y") & F.col("valid_to").isNotNull())
        | ((F.col("active_flag") == "N") & F.col("valid_to").isNull()),
        ~F.coalesce(F.col("active_flag").isin("Y", "N"), F.lit(False)),
        ~F.coalesce(F.col("md5_hash") == row_hash(*TRACKED_ATTRIBUTES), F.lit(False)),
    ).toDF("taba_ldd_id", KEY, "many_active", "overlap", "bad_range", "open_closed", "bad_flag", "bad_hash")
    problems = ["many_active", "overlap", "bad_range", "open_closed", "bad_flag", "bad_hash"]
    entries = F.array(*[F.when(F.col(p), F.lit(p)) for p in problems])
    return flagged.select("taba_ldd_id", KEY, F.explode(F.array_compact(entries)).alias("problem"))


DIMENSION_INTEGRITY_CHECK_SQL = f"""
WITH d AS (SELECT *, coalesce(valid_to, TIMESTAMP '9999-12-31') AS e,
                  (valid_to IS NULL OR valid_to > valid_from) AS ne FROM dim_counterparty)
SELECT taba_ldd_id, bus_key, 'many_active' AS problem FROM d
WHERE active_flag = 'Y' AND (SELECT count(*) FROM d x WHERE x.bus_key = d.bus_key AND x.active_flag = 'Y') > 1
UNION ALL
SELECT taba_ldd_id, bus_key, 'overlap' FROM d
WHERE ne AND EXISTS (SELECT 1 FROM d x WHERE x.bus_key = d.bus_key AND x.taba_ldd_id <> d.taba_ldd_id
                     AND x.ne AND x.valid_from < d.e AND d.valid_from < x.e)
UNION ALL
SELECT taba_ldd_id, bus_key, 'bad_range' FROM d WHERE valid_to IS NOT NULL AND valid_to <= valid_from
UNION ALL
SELECT taba_ldd_id, bus_key, 'open_closed' FROM d
WHERE (active_flag = 'Y' AND valid_to IS NOT NULL) OR (active_flag = 'N' AND valid_to IS NULL)
UNION ALL
SELECT taba_ldd_id, bus_key, 'bad_flag' FROM d WHERE active_flag IS NULL OR active_flag NOT IN ('Y', 'N')
UNION ALL
SELECT taba_ldd_id, bus_key, 'bad_hash' FROM d WHERE md5_hash IS DISTINCT FROM {_sql_hash()}
"""


def snapshot_load_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar load: rows, keys, NULL keys, repeats and conflicting keys that arrived."""
    snapshot = read_table(spark, root, "cpty_snapshot")
    distinct_rows = snapshot.groupBy(*snapshot.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_load = distinct_rows.groupBy("load_id").agg(
        F.sum("_copies").alias("snapshot_rows"), F.count(F.lit(1)).alias("_distinct"),
        F.count_distinct(KEY).alias("distinct_keys"),
        F.sum(F.when(F.col(KEY).isNull(), F.col("_copies")).otherwise(0)).alias("null_keys"))
    conflicts = (distinct_rows.where(F.col(KEY).isNotNull()).groupBy("load_id", KEY)
                 .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
                 .groupBy("load_id").agg(F.count(F.lit(1)).alias("conflicting_keys")))
    calendar = read_table(spark, root, "load_calendar").select("load_id", "load_ts")
    out = calendar.join(per_load, "load_id", "left").join(conflicts, "load_id", "left")
    return out.select(
        "load_id", "load_ts",
        F.coalesce("snapshot_rows", F.lit(0)).cast("long").alias("snapshot_rows"),
        F.coalesce("distinct_keys", F.lit(0)).cast("long").alias("distinct_keys"),
        F.coalesce("null_keys", F.lit(0)).cast("long").alias("null_keys"),
        (F.coalesce("snapshot_rows", F.lit(0)) - F.coalesce("_distinct", F.lit(0))).cast("long")
        .alias("repeated_rows"),
        F.coalesce("conflicting_keys", F.lit(0)).cast("long").alias("conflicting_keys"))


SNAPSHOT_LOAD_PROFILE_SQL = """
WITH r AS (SELECT load_id, count(*) AS n, count(DISTINCT bus_key) AS k,
                  count(*) FILTER (WHERE bus_key IS NULL) AS nk FROM cpty_snapshot GROUP BY load_id),
     d AS (SELECT load_id, count(*) AS dn FROM (SELECT DISTINCT * FROM cpty_snapshot) GROUP BY load_id),
     c AS (SELECT load_id, count(*) AS ck FROM (
             SELECT load_id, bus_key FROM (SELECT DISTINCT * FROM cpty_snapshot WHERE bus_key IS NOT NULL)
             GROUP BY load_id, bus_key HAVING count(*) > 1) GROUP BY load_id)
SELECT l.load_id, l.load_ts, coalesce(r.n, 0) AS snapshot_rows, coalesce(r.k, 0) AS distinct_keys,
       coalesce(r.nk, 0) AS null_keys, coalesce(r.n, 0) - coalesce(d.dn, 0) AS repeated_rows,
       coalesce(c.ck, 0) AS conflicting_keys
FROM load_calendar l LEFT JOIN r USING (load_id) LEFT JOIN d USING (load_id) LEFT JOIN c USING (load_id)
"""
