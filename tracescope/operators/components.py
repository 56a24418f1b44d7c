"""Connected components of an edge table, by label propagation with shortcuts.

Every node starts with the smallest id among itself and its neighbours.
Each round takes the smallest label of the neighbours and then replaces
each label by its label's own label, so chains shorten by half or more per
round instead of by one link.  Labels are checkpointed every round to the
session's shared folder: lineage stays one round deep and losing an
executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracescope.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has an edge; component is its smallest node.

    Edges are undirected and may repeat; edges with a NULL end and loops count as no edge.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    one_way = edges.filter(f"`{a}` IS NOT NULL AND `{b}` IS NOT NULL AND `{a}` <> `{b}`").select(
        F.col(a).alias("node"), F.col(b).alias("other")
    )
    links = one_way.union(one_way.select("other", "node")).distinct().checkpoint()
    labels = links.groupBy("node").agg(F.least("node", F.min("other")).alias("component")).checkpoint()
    while True:
        others = labels.select(F.col("node").alias("other"), F.col("component").alias("offer"))
        best = links.join(others, "other").groupBy("node").agg(F.min("offer").alias("offer"))
        nearer = labels.join(best, "node").select("node", "component", F.least("component", "offer").alias("nearer"))
        roots = labels.select(F.col("node").alias("nearer"), F.col("component").alias("root"))
        updated = nearer.join(roots, "nearer").select(
            "node", F.least("nearer", "root").alias("component"), (F.least("nearer", "root") < F.col("component")).alias("moved")
        ).checkpoint()
        labels = updated.select("node", "component")
        if updated.filter("moved").isEmpty():
            return labels
