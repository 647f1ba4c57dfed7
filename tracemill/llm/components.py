"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.operators.common import snapshot


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes of ``edges (a, b)``.

    Every round gives a node the smallest label around it and then the label of
    that label, so long chains shrink by half. Labels are kept in shared storage
    after each round; the number of rounds grows with the logarithm of the
    longest path.
    """
    both = snapshot(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = snapshot(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
        .select("node", F.least("node", "b").alias("component"), F.lit(True).alias("changed")), "labels"
    )
    while labels.where("changed").limit(1).count():
        near = both.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        least = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("further"))
        labels = snapshot(
            least.join(jump, "via").select("node", F.least("via", "further").alias("component"), (F.least("via", "further") != F.col("old")).alias("changed")), "labels"
        )
    return labels.select("node", "component")
