"""Change feeds: tagging, applying inserts/updates/deletes, commit groups and change kinds.

Only the latest valid change of a key applies in one call; it is found with a
map-side combined ``max(struct(seq, ...))`` aggregation, so a hot key does not
concentrate in one task.  Parquet tables are not updated in place: every mode
returns the next table state for the caller to write to a new location.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordered import DEFAULT_WIDTH, with_neighbours, with_running_sum

# Operation codes of a change row.
INSERT, UPDATE, DELETE, REJECT = 0, 1, 2, 3
VALID_OPS = [INSERT, UPDATE, DELETE]

# Transaction markers of an ordered change stream; anything else continues the group.
COMMIT_BEFORE, COMMIT_AFTER = "COMMIT_BEFORE", "COMMIT_AFTER"
ROLLBACK_BEFORE, ROLLBACK_AFTER = "ROLLBACK_BEFORE", "ROLLBACK_AFTER"
BEFORE_MARKERS = [COMMIT_BEFORE, ROLLBACK_BEFORE]
AFTER_MARKERS = [COMMIT_AFTER, ROLLBACK_AFTER]

MODES = ["update", "update_as_insert", "update_else_insert"]


def is_rejected(op: Column) -> Column:
    """A change is rejected when its operation is missing or not insert, update or delete."""
    return op.isNull() | ~op.isin(*VALID_OPS)


def split_rejects(changes: DataFrame, op: str = "op") -> tuple[DataFrame, DataFrame]:
    """(forwarded, rejected) changes."""
    bad = is_rejected(F.col(op))
    return changes.where(~bad), changes.where(bad)


def tag_operations(changes: DataFrame, target_keys: DataFrame, key: str, op: str = "op") -> DataFrame:
    """Adds ``tag``: the operation when it fits the target, else 3 (reject).

    Inserts of existing keys and updates or deletes of missing keys are
    rejected; existence is judged against the target as stored.
    """
    keys = target_keys.select(F.col(key).alias("_k")).distinct()
    joined = changes.join(keys, F.col(key) == F.col("_k"), "left")
    exists = F.col("_k").isNotNull()
    o = F.col(op)
    tag = (F.when(is_rejected(o), REJECT).when((o == INSERT) & exists, REJECT)
           .when(o.isin(UPDATE, DELETE) & ~exists, REJECT).otherwise(o))
    return joined.withColumn("tag", tag.cast("int")).drop("_k")


def latest_valid_change(changes: DataFrame, key: str, seq: str, values: Sequence[str],
                        op: str = "op") -> DataFrame:
    """Per key the valid change with the highest sequence: key, op and values."""
    valid = changes.where(~is_rejected(F.col(op)))
    top = F.max(F.struct(seq, op, *values)).alias("_c")
    return valid.groupBy(key).agg(top).select(
        key, F.col(f"_c.{op}").alias("_op"), *[F.col(f"_c.{v}").alias(f"_new_{v}") for v in values])


def apply_changes(target: DataFrame, changes: DataFrame, key: str, seq: str, values: Sequence[str],
                  mode: str = "update", op: str = "op") -> DataFrame:
    """The target after its keys' latest valid changes, as a multiset of target rows.

    * ``update``: inserts append without a key check, updates replace the
      values of existing rows (nothing for a missing key), deletes remove the key;
    * ``update_as_insert``: updates append a row like inserts;
    * ``update_else_insert``: inserts and updates set the values of an existing
      key or add the key when missing (an upsert).
    Appended rows carry the key and the changed values; other columns are NULL.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    latest = latest_valid_change(changes, key, seq, values, op)
    o = F.col("_op")
    joined = target.join(latest, key, "left")
    fresh = latest.select(*[F.col(c) if c == key else F.col(f"_new_{c}").alias(c) if c in values
                            else F.lit(None).cast(target.schema[c].dataType).alias(c) for c in target.columns], "_op")
    replaced = {"update": [UPDATE], "update_as_insert": [], "update_else_insert": [INSERT, UPDATE]}[mode]
    new = F.coalesce(o.isin(replaced), F.lit(False)) if replaced else F.lit(False)
    kept = joined.where(o.isNull() | (o != DELETE)).select(
        *[F.when(new, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in values else F.col(c) for c in target.columns])
    # Appended rows come from the changes, one per key, however often the key is stored.
    if mode == "update_else_insert":
        added = fresh.where(o.isin(INSERT, UPDATE)).join(target.select(key), key, "left_anti")
    else:
        added = fresh.where(o.isin([INSERT] if mode == "update" else [INSERT, UPDATE]))
    return kept.unionByName(added.select(*target.columns))


def update_as_insert(target: DataFrame, changes: DataFrame, key: str, seq: str, values: Sequence[str],
                     op: str = "op") -> DataFrame:
    """``apply_changes`` in the mode where updates append rows like inserts."""
    return apply_changes(target, changes, key, seq, values, "update_as_insert", op)


def update_else_insert(target: DataFrame, changes: DataFrame, key: str, seq: str, values: Sequence[str],
                       op: str = "op") -> DataFrame:
    """``apply_changes`` as an upsert: set the values of an existing key, add a missing one."""
    return apply_changes(target, changes, key, seq, values, "update_else_insert", op)


def commit_groups(df: DataFrame, batch: str, seq: str, marker: str = "marker",
                  width: int = DEFAULT_WIDTH) -> DataFrame:
    """Rows of committed transaction groups, cut at commit and rollback markers.

    Within a batch in sequence order, a group starts at the first row, at every
    *_BEFORE row and after every *_AFTER row.  Its outcome is its last row's
    *_AFTER marker, else the *_BEFORE marker that starts the next group, else
    commit.  Markers compare exactly; other values continue the group.

    Neighbouring rows and group numbers come from bucketed windows, and each
    group's outcome is joined back from a map-side combined aggregate, so a
    batch holding most of the rows is still spread over many tasks.
    """
    m = F.col(marker)
    flagged = df.withColumn("_af", F.coalesce(m.isin(*AFTER_MARKERS), F.lit(False))) \
        .withColumn("_bf", F.coalesce(m.isin(*BEFORE_MARKERS), F.lit(False)))
    near = with_neighbours(flagged, [batch], seq, ["_af", marker], width)
    prev_after = F.coalesce(F.col("_prev._af"), F.lit(True))
    next_marker = F.col(f"_next.{marker}")
    next_before = F.coalesce(next_marker.isin(*BEFORE_MARKERS), F.lit(False))
    staged = near.withColumn("_start", (F.col("_bf") | prev_after).cast("int"))
    staged = with_running_sum(staged, [batch], seq, "_start", "_gid", width)
    last_in_group = F.col("_next").isNull() | next_before | F.col("_af")
    outcome = (F.when(F.col("_af"), m).when(next_before, next_marker).otherwise(F.lit(COMMIT_AFTER)))
    outcomes = (staged.where(last_in_group).groupBy(batch, "_gid")
                .agg(F.max(outcome).alias("_outcome")))
    committed = outcomes.where(F.col("_outcome").startswith("COMMIT")).select(batch, "_gid")
    return staged.join(committed, [batch, "_gid"], "left_semi").drop(
        "_af", "_bf", "_prev", "_next", "_start", "_gid")


def track_changes(changes: DataFrame, state: DataFrame, key: str, seq: str,
                  values: Sequence[str], width: int = DEFAULT_WIDTH) -> DataFrame:
    """Adds ``kind``: insert, update or unchanged against the state left by earlier rows.

    The state of a key starts as its stored values (``state``) and takes the
    values of every earlier change row; NULL equals NULL.  The previous change
    of a key comes from bucketed windows, so a key with very many changes is
    not sorted in one task.
    """
    stored = state.select(key, F.struct(*values).alias("_stored"))
    near = with_neighbours(changes, [key], seq, list(values), width)
    joined = near.join(stored, key, "left")
    current = F.struct(*values)
    previous = F.when(F.col("_prev").isNotNull(), F.struct(*[F.col(f"_prev.{v}").alias(v) for v in values]))
    before = F.coalesce(previous, F.col("_stored"))
    kind = (F.when(before.isNull(), F.lit("insert"))
            .when(before.eqNullSafe(current), F.lit("unchanged")).otherwise(F.lit("update")))
    return joined.withColumn("kind", kind).drop("_stored", "_prev", "_next")
