"""Connected components of a bipartite graph of nodes linked through shared tokens.

Nodes (for example accounts) are linked when they share a token (a device or an
address). Every node starts with its own id as label. Each round looks at whole
labels: every label takes the smallest label it meets through any token of any
of its nodes, then the label of that label (pointer jumping), and all its nodes
follow. A chain of n nodes needs about log n rounds in any order of ids. When no
label moves, every node carries the smallest node id of its component.

Tokens and labels are reduced per task before each shuffle, so neither a token
shared by a huge number of nodes nor a giant component is gathered anywhere.
Each round is written to the session's shared folder and read again. That cuts the
lineage, so a lost executor costs one round at most, and gives the planner true
sizes; those of a checkpoint are estimated from all joins before it and explode.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kasira.session import job_dir


def component_labels(edges: DataFrame, node: str = "node", token: str = "token") -> DataFrame:
    """``(node, component)`` for every node of ``edges(node, token)``; rows with a null are ignored.

    ``component`` is the smallest node id of the component in the column's sort
    order (binary order for strings).
    """
    folder, steps = job_dir(edges.sparkSession, "components"), count()

    def stored(table: DataFrame) -> DataFrame:
        path = f"{folder}/{next(steps)}"
        table.write.parquet(path)
        return table.sparkSession.read.parquet(path)

    e = stored(edges.select(F.col(node).alias("n"), F.col(token).alias("t")).where(
        F.col("n").isNotNull() & F.col("t").isNotNull()
    ).distinct())
    labels = e.select("n").distinct().withColumn("label", F.col("n"))
    while True:
        met = e.join(labels, "n").select("t", "label").distinct()
        smallest = met.groupBy("t").agg(F.min("label").alias("least"))
        moves = stored(met.join(smallest, "t").groupBy("label").agg(F.min("least").alias("to")).where(
            F.col("to") < F.col("label")))
        if moves.isEmpty():
            return labels.select(F.col("n").alias(node), F.col("label").alias("component"))
        onward = moves.select(F.col("label").alias("to"), F.col("to").alias("then"))
        jumped = moves.join(onward, "to", "left").select("label", F.coalesce("then", "to").alias("new"))
        labels = stored(labels.join(jumped, "label", "left").select("n", F.coalesce("new", "label").alias("label")))


def connected_components(edges: DataFrame, node: str = "node", token: str = "token") -> DataFrame:
    """``component_labels`` with the number of nodes of each component as ``component_size``."""
    labels = component_labels(edges, node, token)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(node, "component", "component_size")
