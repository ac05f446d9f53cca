"""Connected components of an edge table, as DataFrame iterations.

Each round every node takes the smallest label among itself and its
neighbours, then jumps to its label's label (pointer jumping), which halves
chain lengths per round.  Minima come from partially aggregated ``groupBy``s,
so a hub node is never gathered into one task.  Each round's labels are
checkpointed to the shared folder: lineage stays short and a lost executor
costs one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component): ``component`` is the smallest node id in the
    node's component.  Every node of an edge appears once."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).where(F.col("a") != F.col("b")).distinct()
    both = both.checkpoint(eager=True)
    labels = edges.select(F.col(src).alias("node")).unionByName(edges.select(F.col(dst).alias("node"))).distinct()
    labels = labels.withColumn("label", F.col("node")).checkpoint(eager=True)
    changed = 1
    while changed:
        nb = both.join(labels.select(F.col("node").alias("b"), F.col("label").alias("nl")), "b").groupBy("a").agg(F.min("nl").alias("nl"))
        step = labels.join(nb, labels["node"] == nb["a"], "left").select(
            "node", F.least("label", F.coalesce("nl", "label")).alias("label"))
        jumped = step.join(step.select(F.col("node").alias("label"), F.col("label").alias("l2")), "label", "left").select(
            "node", F.least("label", F.coalesce("l2", "label")).alias("label"))
        jumped = jumped.checkpoint(eager=True)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
    return labels.select("node", F.col("label").alias("component"))
