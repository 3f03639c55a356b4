"""Connected components of an undirected graph held as an edge DataFrame.

Minimum-label propagation: every node starts with its own id as label and
repeatedly takes the smallest label among itself and its neighbours.  Each
round is one join of edges to labels plus map-side combined ``min``
aggregations, so a node with very many edges is split by adaptive skew
handling instead of landing whole in one task.  A smaller label found by any
node is passed on to the node that its old label names, and every label then
jumps to the label of the node it names, so that long chains settle in few
rounds.  The loop runs until no label changes.

Each round's labels are written and read back.  That cuts the lineage, and the
planner takes their size from the files: a checkpoint keeps the size estimated
from the plan, a product over all joins so far, whose digits double each round.  Files
are much smaller than their rows in memory, so the joins are marked as merges:
no table of labels is collected on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_location
from ..sources.sinks import read_back, write_table


def _written(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return read_back(spark, write_table(df, new_location(spark, "components")), df.schema)


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Returns ``node`` and ``component`` (the smallest node id of its component)."""
    both = _written(edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
                    .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
                    .where(F.col("a") != F.col("b")).distinct())
    labels = _written(edges.select(F.col(src).alias("node")).unionByName(edges.select(F.col(dst).alias("node")))
                      .distinct().withColumn("component", F.col("node")))
    while True:
        offers = (both.join(labels.withColumnRenamed("node", "a").hint("merge"), "a")
                  .select(F.col("b").alias("node"), F.col("component").alias("offer")))
        best = offers.groupBy("node").agg(F.min("offer").alias("offer"))
        stepped = labels.join(best.hint("merge"), "node", "left").select(
            "node", F.least("component", F.coalesce("offer", "component")).alias("component"),
            F.col("component").alias("_before"))
        # The smallest label known to a node or to those it labelled; all of them are in the same component.
        hop = (stepped.select(F.explode(F.array("node", "_before")).alias("_via"), "component")
               .groupBy("_via").agg(F.min("component").alias("_hop")))
        updated = _written(stepped.join(hop.hint("merge"), stepped.component == hop._via, "left").select(
            "node", F.least("component", F.coalesce("_hop", "component")).alias("component"),
            (F.least("component", F.coalesce("_hop", "component")) < F.col("_before")).alias("_changed")))
        labels = updated.drop("_changed")
        if updated.where("_changed").isEmpty():
            return labels
