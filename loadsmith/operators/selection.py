"""Record selection: latest row per key, priority picks, group maxima and top-k.

Top-1 selections are written as aggregations of ``max(struct(order, payload))``
rather than windows: the hash aggregate combines map-side, so a key holding a
large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   columns: Sequence[str], where: Column | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values, after filtering.

    The filter runs before ranking, so an older qualifying row beats a newer one
    that does not qualify.  Rows equal in ``order_by`` must be copies of each other.
    Ordered by a single column (never NULL), fixed-width values need no sort:
    each is a ``max_by`` in one hash aggregate.
    """
    if where is not None:
        df = df.where(where)
    payload = [c for c in columns if c not in order_by and c not in keys]
    if len(order_by) == 1:
        return df.groupBy(*keys).agg(F.max(order_by[0]).alias(order_by[0]),
                                     *[F.max_by(c, order_by[0]).alias(c) for c in payload])
    top = F.max(F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in payload]))
    return (df.groupBy(*keys).agg(top.alias("_top"))
            .select(*keys, *[F.col(f"_top.{c}").alias(c) for c in [*order_by, *payload]]))


def pick_by_priority(df: DataFrame, keys: Sequence[str], rank: Column,
                     tiebreak: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """One row per key: smallest ``rank``, then smallest ``tiebreak`` values.

    ``tiebreak`` columns order ascending with NULL first; pass
    ``c.isNull()`` before ``c`` to put NULL last.
    """
    order = [rank.alias("_rank"), *[t.alias(f"_t{i}") for i, t in enumerate(tiebreak)]]
    best = F.min(F.struct(*order, *[F.col(c) for c in columns]))
    return (df.groupBy(*keys).agg(best.alias("_best"))
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns],
                    F.col("_best._rank").alias("priority")))


def keep_group_max(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """All rows whose ``col`` equals the maximum of their group; ties stay.

    Written with ``rank() == 1`` so Spark applies its window group limit on both
    sides of the shuffle: only each map partition's top rows are exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(col).desc())
    return df.where(F.col(col).isNotNull()).withColumn("_rk", F.rank().over(w)) \
        .where(F.col("_rk") == 1).drop("_rk")


def group_max(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
              names: Sequence[str] | None = None) -> DataFrame:
    """Independent maxima of several columns per group (possibly from different rows)."""
    names = names or [f"max_{c}" for c in columns]
    return df.groupBy(*keys).agg(*[F.max(c).alias(n) for c, n in zip(columns, names)])


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    distinct_on: str) -> DataFrame:
    """Top ``n`` rows per group by ``order``, counting copies (equal ``distinct_on``) once.

    ``dense_rank`` gives copies one rank, so the pre-shuffle group limit keeps at
    most ``n`` distinct rows per group and partition; copies are dropped after,
    on the small result, and ``rank`` is numbered from 1.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    limited = df.withColumn("_dr", F.dense_rank().over(w)).where(F.col("_dr") <= n).drop("_dr")
    unique = limited.dropDuplicates([*keys, distinct_on])
    return unique.withColumn("rank", F.row_number().over(w).cast("int"))


def version_heads(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Highest id per group of ``keys`` (for example message, business key and hash)."""
    return df.groupBy(*keys).agg(F.max(id_col).alias(id_col)).select(id_col, *keys)


def latest_pending(history: DataFrame, staging: DataFrame, keys: Sequence[str], version: str,
                   pending: Column, columns: Sequence[str]) -> DataFrame:
    """Newest version rows of every key staged with a ``pending`` row; ties kept, copies once."""
    staged = staging.where(pending).select(*keys).distinct()
    rows = history.join(staged, list(keys), "left_semi")
    return keep_group_max(rows, keys, version).select(*columns).distinct()


def active_contracts(df: DataFrame, as_of, sec_type: str, key: str = "isin", id_col: str = "id",
                     expiry: str = "con_expiry", columns: Sequence[str] = ("position_maturity",)) -> DataFrame:
    """Per key, the unexpired row of ``sec_type`` holding both the highest id and the latest expiry.

    Both maxima and the highest-id row come from one map-side combined
    aggregation; a key whose highest id is not on its latest expiry gives no row.
    """
    live = df.where((F.col("sec_type") == sec_type) & (F.to_date(expiry) > F.lit(as_of))
                    & F.col(key).isNotNull())
    per_key = live.groupBy(key).agg(F.max(F.struct(id_col, expiry, *columns)).alias("_top"),
                                    F.max(expiry).alias("_max_expiry"))
    return (per_key.where(F.col(f"_top.{expiry}") == F.col("_max_expiry"))
            .select(F.col(f"_top.{id_col}").alias(id_col), key, *[F.col(f"_top.{c}").alias(c) for c in columns]))
