"""Surrogate keys that are dense, ordered and independent of partitioning.

A global ``row_number`` would pull every row into one task.  Instead the rows
are range-partitioned on the order key, each partition's row count is summed
into an offset (one small row per partition, broadcast back), and the position
inside the sorted partition is added.  The numbered partitions are
checkpointed first, so counts and positions come from the same materialised
data even if a task or executor is lost and recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the record index in the low 33 bits


def assign_surrogate_keys(df: DataFrame, order_by: Sequence[str], start: int = 0,
                          name: str = "surrogate_key", partitions: int | None = None) -> DataFrame:
    """Number rows start+1, start+2, ... in ``order_by`` order (ties in arbitrary order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.select(
        "*",
        F.shiftright(F.col("_mid"), _POSITION_BITS).alias("_part"),
        (F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))).alias("_pos"),
    ).drop("_mid").checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # One row per range partition: a bounded table, safe to broadcast.
    numbered = ranged.join(F.broadcast(offsets), "_part")
    key = F.lit(start) + F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + F.lit(1)
    return numbered.withColumn(name, key.cast("long")).drop("_part", "_pos", "_offset")
