"""Connected components of an undirected graph held as an edge DataFrame.

Min-label propagation with pointer jumping: every vertex takes the least label among
itself and its neighbours, then the label of its label. Each round is a pair of joins
and a grouped minimum; the labels are written to the checkpoint folder every round so
the plan does not grow, and the loop ends when a round changes no label (one number is
brought to the Spark driver per round). Rounds grow with the logarithm of component
diameters in practice, not with the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.session import materialize


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst`` (same type).
    Returns ``id, component`` where ``component`` is the least id of the component."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = materialize(both.filter(F.col("src") != F.col("dst")).distinct())
    labels = materialize(vertices.select("id", F.col("id").alias("component")).distinct())
    while True:
        via_neighbours = both.join(labels.withColumnRenamed("id", "dst"), "dst").groupBy(
            F.col("src").alias("id")
        ).agg(F.min("component").alias("_n"))
        merged = labels.join(via_neighbours, "id", "left").select(
            "id", F.least("component", F.coalesce("_n", "component")).alias("component")
        )
        hop = merged.select(F.col("id").alias("component"), F.col("component").alias("_hop"))
        jumped = merged.join(hop, "component", "left").select(
            "id", F.least("component", F.coalesce("_hop", "component")).alias("component")
        )
        jumped = materialize(jumped)
        changed = jumped.join(labels.withColumnRenamed("component", "_old"), "id").filter(
            F.col("component") != F.col("_old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels
