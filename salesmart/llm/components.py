"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.storage import materialize


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected with, for every node in ``edges`` (a, b).

    In each round a node takes the smallest label around it, hands it to the node that its old label names, and
    then follows labels one step. So paths shorten by half or more, and a few rounds do. Every round is written
    below ``folder``. Nothing is gathered by node but a minimum.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct(), f"{folder}/edges")
    labels = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("component")).withColumnRenamed("a", "node"), f"{folder}/0")
    k, changed = 0, True
    while changed:
        k += 1
        near = both.join(labels, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "component")
        around = near.groupBy("node").agg(F.min("component").alias("least"))
        old = labels.join(around, "node").select("node", "component", F.least("least", "component").alias("new"))
        handed = old.select("node", "new", F.col("component").alias("before")).union(old.select("component", "new", F.lit(None)))
        hooked = handed.groupBy("node").agg(F.min("new").alias("component"), F.max("before").alias("before"))
        upper = hooked.select(F.col("node").alias("component"), F.col("component").alias("upper"))
        jumped = hooked.join(upper, "component").select("node", F.col("upper").alias("component"), (F.col("upper") != F.col("before")).alias("changed"))
        now = materialize(jumped, f"{folder}/{k}")
        changed = bool(now.where("changed").limit(1).count())
        labels = now.drop("changed")
    return labels
